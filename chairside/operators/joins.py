"""Joins that handle data skew caused by hot or null join keys."""

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chairside.operators.aggregates import first_per_key
from chairside.operators.reuse import materialize

# Session config key for the maximum size of a broadcast lookup table, in bytes.
BROADCAST_LIMIT = "spark.chairside.broadcastLimit"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20

# These affect only the partition balance of a salted join, never its result. A key outside the top 1,000 accounts
# for less than 0.1% of the rows and is not salted.
MAX_HOT_KEYS = 1_000
ROWS_PER_SALT = 10_000
MAX_SALTS = 10_000

_BYTES_PER_FIELD = 16


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    base: DataFrame | None = None,
) -> DataFrame:
    """Left join `df` to `lookup_df`, which must have at most one row per key.

    Measures `lookup_df` first, then broadcasts it if it is small and salts hot keys otherwise. When chaining
    lookups, pass the original input as `base` so that hot key detection does not recompute earlier joins.
    """
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(key), "left")
    return salted_lookup_join(df, lookup_df, key, base=base)


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether a flat DataFrame's estimated in-memory size is within the session's broadcast limit."""
    string_cols = [name for name, data_type in df.dtypes if data_type == "string"]
    row_bytes = F.octet_length(F.concat_ws("", *string_cols)) + _BYTES_PER_FIELD * len(
        df.columns
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= _broadcast_limit(df)


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    rows_per_salt: int = ROWS_PER_SALT,
    base: DataFrame | None = None,
) -> DataFrame:
    """Left join with a shuffle, salting the hot keys of `df` to distribute them across tasks.

    Only lookup rows for hot keys are replicated. The salt is derived from the input partition ID. Unlike a
    random number, it is stable across task retries, and unlike a hash, it separates duplicate rows.
    """
    key = list(key)
    salt_count = F.least(F.ceil(F.col("_rows") / rows_per_salt), F.lit(MAX_SALTS)).cast(
        "int"
    )
    source_df = df if base is None else base
    counts = (
        source_df.groupBy(*key)
        .agg(F.count("*").alias("_rows"))
        .filter(F.col("_rows") > rows_per_salt)
    )
    hot_keys = materialize(
        counts.orderBy(F.desc("_rows"))
        .limit(MAX_HOT_KEYS)
        .select(*key, salt_count.alias("_salts"))
    )

    salt_buckets = F.coalesce("_salts", F.lit(1))
    has_null_key = reduce(or_, [F.isnull(name) for name in key])
    salted_df = df.join(F.broadcast(hot_keys), key, "left").withColumn(
        "_salt",
        F.spark_partition_id()
        % F.when(has_null_key, MAX_SALTS).otherwise(salt_buckets),
    )
    replicated_df = lookup_df.join(F.broadcast(hot_keys), key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_buckets - 1))
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts"), [*key, "_salt"], "left")
        .drop("_salt")
    )


def unseen_rows(
    existing: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    precedence: Sequence[str] = (),
) -> DataFrame:
    """Return the rows for an insert-if-absent: the first incoming row for each key not in `existing`.

    Key comparison is null-safe. See `first_per_key` for the deduplication order.
    """
    existing_keys, join_condition = _null_safe_join_keys(
        prefilter_by_incoming_keys(existing, incoming, key), key
    )
    return first_per_key(incoming, key, precedence).join(
        existing_keys, join_condition, "left_anti"
    )


def prefilter_by_incoming_keys(
    existing: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Prefilter `existing` for a join, keeping at least the rows whose key is in `incoming`.

    For a small batch and a large table, a broadcast semi join on the batch's keys avoids shuffling the
    full history on every load. Otherwise the table is returned unchanged.
    """
    incoming_keys, join_condition = _null_safe_join_keys(incoming, key)
    if existing.count() * _BYTES_PER_FIELD > _broadcast_limit(
        existing
    ) and fits_broadcast(incoming_keys):
        return existing.join(F.broadcast(incoming_keys), join_condition, "left_semi")
    return existing


def _null_safe_join_keys(df: DataFrame, key: Sequence[str]) -> tuple[DataFrame, Column]:
    """Return the aliased key columns of `df` and a null-safe join condition matching them to `key`."""
    keys_df = df.select(*[F.col(name).alias(f"_other_{name}") for name in key])
    return keys_df, reduce(
        and_, [F.col(name).eqNullSafe(F.col(f"_other_{name}")) for name in key]
    )


def _broadcast_limit(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(BROADCAST_LIMIT, str(DEFAULT_BROADCAST_LIMIT)))
