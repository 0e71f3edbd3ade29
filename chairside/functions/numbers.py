"""Numeric parsing and exact monetary arithmetic. Malformed strings return null instead of raising an error."""

from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from chairside.functions.text import ColumnOrName, as_column
from chairside.layouts import BIGINT, MONEY, MONEY_TOTAL

# A cast alone would also accept exponents, tabs and a decimal point without digits.
_INTEGER_PATTERN = r"\A *[+-]?\d+ *\z"
_DOT_DECIMAL_PATTERN = r"\A *[+-]?\d+(?:\.\d+)? *\z"


class MoneyFormat(Enum):
    """Number format of a source's amounts. It is never inferred, because `247.0` is valid in both formats."""

    PLAIN = "plain"  # 1234.56
    EUROPEAN = "european"  # 1.234,56


def parse_whole(text: ColumnOrName, data_type: DataType = BIGINT) -> Column:
    """Parse an integer with an optional sign."""
    text = as_column(text)
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def parse_money(
    text: ColumnOrName, money_format: MoneyFormat, data_type: DecimalType = MONEY
) -> Column:
    """Parse an amount and round it to cents, half away from zero."""
    text = as_column(text)
    if MoneyFormat(money_format) is MoneyFormat.EUROPEAN:
        text = F.replace(F.replace(text, F.lit("."), F.lit("")), F.lit(","), F.lit("."))
    return F.when(text.rlike(_DOT_DECIMAL_PATTERN), text.try_cast(data_type))


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, places: int = 2
) -> Column:
    """Divide integers or decimals and round once, half away from zero. Division by zero returns null.

    Spark's `/` and `avg` round to six places first, so double rounding can turn 0.0049995 into 0.01.
    Truncating the quotient one digit past `places` avoids this.
    """
    scale = 10 ** (places + 1)
    scaled = as_column(numerator).cast("decimal(32,2)") * scale
    truncated = F.try_divide(scaled - F.try_mod(scaled, denominator), denominator)
    return (truncated / scale).cast(f"decimal(18,{places})")


def percentage(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `numerator` as a percentage of `denominator`, rounded once to two decimal places."""
    return rounded_ratio(as_column(numerator) * 100, denominator)


def money_sum(amount: ColumnOrName) -> Column:
    """Sum amounts, returning null if there are none."""
    return F.sum(amount).cast(MONEY_TOTAL)


def money_sum_or_zero(amount: ColumnOrName) -> Column:
    """Sum amounts, returning 0 if there are none."""
    return F.coalesce(money_sum(amount), F.lit(0))


def count_sum(count: ColumnOrName) -> Column:
    """Sum partial counts, returning 0 if there are none."""
    return F.coalesce(F.sum(count), F.lit(0))


def log_scale_bucket(value: ColumnOrName, resolution: int) -> Column:
    """Assign values to order-preserving logarithmic buckets with a relative width of about 1/`resolution`.

    Values of up to 18 digits map to fewer than 84 * `resolution` buckets, regardless of cardinality.
    Negative values, zero and positive values never share a bucket.
    """
    value = as_column(value).cast("double")
    return F.signum(value).cast("long") * F.ceil(F.log1p(F.abs(value)) * resolution)
