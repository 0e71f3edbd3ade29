"""Column profiling and row previews for any DataFrame."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile_columns(df: DataFrame) -> DataFrame:
    """Return the data type, total row count and non-null count for each column in a single scan."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count(name).alias("non_null"),
        )
        for name, data_type in df.dtypes
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def preview(df: DataFrame, order_by: Sequence[str], rows: int = 5) -> DataFrame:
    """Return the first rows sorted by `order_by`, nulls last. Each task retains only its local top N."""
    return df.orderBy(*[F.asc_nulls_last(name) for name in order_by]).limit(rows)
