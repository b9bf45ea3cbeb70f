"""Readers and writers: Parquet extracts, workbooks, delimited text, staging."""
