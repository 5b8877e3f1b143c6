"""WARC 1.1 archives (ISO 28500) as a table with one row per chunk of a record's payload."""
