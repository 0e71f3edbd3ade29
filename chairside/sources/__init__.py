"""Readers and writers for Parquet tables, CSV exports, workbooks and relational databases."""
