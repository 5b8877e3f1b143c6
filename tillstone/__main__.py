"""Run a job: ``python -m tillstone --help``."""

from tillstone.cli import main

if __name__ == "__main__":
    main()
