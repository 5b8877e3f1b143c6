"""Entry point for ``python -m tillstone.llm`` and spark-submit."""

from tillstone.llm.cli import main

if __name__ == "__main__":
    main()
