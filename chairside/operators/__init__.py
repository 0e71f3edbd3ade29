"""Relational operators that Spark lacks, or whose naive implementation moves all rows to a single partition."""
