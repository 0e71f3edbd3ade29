"""Data quality checks that replace database constraints, which Parquet tables do not support."""
