"""Generic table constraints. Each check returns its violations; `require_no_violations` raises if there are any."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chairside.functions.text import ColumnOrName, as_column, is_not_blank
from chairside.operators.reuse import evaluate_once_per_group

# Parses a string column, returning null for invalid values.
Parser = Callable[[Column], Column]


class ConstraintViolation(Exception):
    """A check found violations. Values may contain PII, so they appear in `violations` but not in the message."""

    def __init__(self, constraint: str, count: int, violations: DataFrame) -> None:
        super().__init__(f"{constraint}: {count} violation(s)")
        self.violations = violations


def require_no_violations(violations: DataFrame, constraint: str) -> None:
    """Raise `ConstraintViolation` if a check returned any rows."""
    if count := violations.count():
        raise ConstraintViolation(constraint, count, violations)


def check_primary_key(df: DataFrame, key: ColumnOrName) -> DataFrame:
    """Return each null or duplicate `key_value` with its `row_count`."""
    key_counts = df.groupBy(as_column(key).alias("key_value")).agg(
        F.count("*").alias("row_count")
    )
    violations = key_counts.filter(F.isnull("key_value") | (F.col("row_count") > 1))
    return violations.select(F.col("key_value").cast("string"), "row_count")


def check_foreign_key(
    child: DataFrame,
    column: str,
    parent: DataFrame,
    match: Column | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return each `value` of `column` missing from the single-column `parent`, with its `row_count`. Null keys pass.

    `match` is an optional join key expression derived from `column`; it defaults to the column itself. Both sides
    are deduplicated before the join.
    """
    match = F.col(column) if match is None else match
    child_keys = child.groupBy(*by, column).agg(
        evaluate_once_per_group(match).alias("_key"), F.count("*").alias("row_count")
    )
    orphans = child_keys.filter(F.isnotnull("_key")).join(
        parent.toDF("_key").distinct(), "_key", "left_anti"
    )
    return orphans.select(*by, F.col(column).alias("value"), "row_count")


def check_not_null(df: DataFrame, required: Sequence[str], id_column: str) -> DataFrame:
    """Return the `column_name` and `row_id` of each null in a required column."""
    null_columns = F.array_compact(
        F.array(*[F.when(F.isnull(name), name) for name in required])
    )
    return df.filter(any_null(required)).select(
        F.explode(null_columns).alias("column_name"),
        F.col(id_column).cast("string").alias("row_id"),
    )


def any_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when any of the columns is null."""
    return reduce(or_, [F.isnull(name) for name in columns])


def check_allowed_values(
    df: DataFrame, column: str, allowed: Sequence[str], id_column: str
) -> DataFrame:
    """Return the `row_id` and `value` of each row whose lowercased value is not in `allowed`. Nulls pass."""
    violations = df.filter(~F.lower(column).isin(*allowed))
    return violations.select(
        F.col(id_column).cast("string").alias("row_id"), F.col(column).alias("value")
    )


def check_types(
    df: DataFrame,
    max_lengths: Mapping[str, int],
    parsers: Mapping[str, Mapping[str, Parser]],
) -> DataFrame:
    """Return the `column_name`, `problem`, `value` and `row_count` of each violation, using a single scan.

    The problem is "length" for strings over their limit. `parsers` maps every other problem name to its parsers by
    column; a value is reported when it is not blank but fails to parse.
    """
    rules = [
        (name, "length", F.length(name) > limit) for name, limit in max_lengths.items()
    ]
    rules += [
        (name, problem, is_not_blank(name) & parse(F.col(name)).isNull())
        for problem, column_parsers in parsers.items()
        for name, parse in column_parsers.items()
    ]
    checks = [
        F.when(is_invalid, F.array(F.lit(name), F.lit(problem), name))
        for name, problem, is_invalid in rules
    ]
    violations = df.select(F.explode(F.array(*checks)).alias("finding")).filter(
        F.isnotnull("finding")
    )
    group_columns = [
        F.col("finding")[index].alias(name)
        for index, name in enumerate(("column_name", "problem", "value"))
    ]
    return violations.groupBy(*group_columns).agg(F.count("*").alias("row_count"))
