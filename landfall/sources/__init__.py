"""Readers and writers: Parquet tables, SAS files, strict text feeds and relational databases."""
