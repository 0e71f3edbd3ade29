"""String helpers for blanks, ID padding and case. Trimming removes spaces only, not tabs or non-breaking spaces."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_not_blank(text: ColumnOrName) -> Column:
    """Check whether a string contains any character other than a space."""
    return F.trim(text) != ""


def blank_to_null(text: ColumnOrName) -> Column:
    """Replace empty or space-only strings with null."""
    return F.when(is_not_blank(text), as_column(text))


def folded(text: ColumnOrName) -> Column:
    """Trim and lowercase manually entered text for comparison. Accents are preserved."""
    return F.lower(F.trim(text))


def pad_id(value: ColumnOrName, width: int) -> Column:
    """Left-pad an ID with zeros to `width`. Longer IDs are not truncated, to avoid key collisions."""
    text = as_column(value).cast("string")
    return F.lpad(text, F.greatest(F.length(text), F.lit(width)), "0")
