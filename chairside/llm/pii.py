"""Replace PII in text with format-preserving pseudonyms, using only native Spark expressions.

Each value is matched by a regex, validated, parsed as a mixed-radix number, permuted under a secret key (see
`feistel`) and rendered in its original format. A card number therefore maps to another valid card number, and a date
to another valid date. The mapping is deterministic across documents and runs, needs no lookup table or shuffle, and
is collision-free within a format.
"""

import hashlib
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chairside.llm.feistel import permute
from chairside.llm.frames import let, unpack_documents
from chairside.llm.pii_formats import FORMATS, PII_PREFILTER_PATTERN, PiiFormat

# A match cannot start or end inside a word or a dotted number, but a date may be followed by a time.
_BEFORE = r"(?<![A-Za-z0-9])(?<!\d\.)"
_AFTER = r"(?:(?![A-Za-z0-9]|\.\d)|(?=T\d\d:))"


def pseudonymize(
    documents: DataFrame,
    key: str,
    kinds: Sequence[str] | None = None,
    kinds_column: str | None = "pii_kinds",
) -> DataFrame:
    """Pseudonymize the given `kinds` of PII (default: all) in `text`, and list each value's kind in `kinds_column`.

    Supports email addresses, phone, card, bank account and national id numbers, IPv4 addresses, dates and access
    keys. Values that fail validation, such as a 16-digit number with a bad Luhn digit or 30 February, are unchanged.
    Text length is always preserved. Null text stays null, and null or empty text has no kinds. Rows are processed
    independently, so duplicate rows give duplicate results and empty input gives empty output. An input column
    matching `kinds_column` is overwritten, and all others pass through.

    Anyone with `key` or access to the query plans can reverse the pseudonyms. As with any random permutation, a value
    maps to itself with probability 1/N, where N is the number of possible values in its format.
    """
    formats = [fmt for fmt in FORMATS if kinds is None or fmt.kind in kinds]
    if not key or not formats or set(kinds or ()) - {fmt.kind for fmt in formats}:
        raise ValueError(
            f"Pseudonyms need a key and some of the kinds {sorted({fmt.kind for fmt in FORMATS})}"
        )
    secret = F.lit(hashlib.sha256(key.encode()).hexdigest())
    pattern = F.lit(f"{_BEFORE}(?:{'|'.join(fmt.pattern for fmt in formats)}){_AFTER}")
    text = F.col("row.text")

    candidates = F.when(
        text.rlike(PII_PREFILTER_PATTERN), F.regexp_extract_all(text, pattern, 0)
    ).otherwise(F.array())
    replacements = F.transform(
        candidates, lambda value: _pseudonymize_value(value, secret, formats)
    )
    # The explode generator prevents Spark from inlining the search expression at every reference.
    scanned = documents.select(F.struct("*").alias("row"))
    scanned = scanned.select(
        "row", F.explode_outer(F.array(replacements)).alias("found")
    )

    replaced_kinds = F.array_compact("found.kind")
    text_parts = F.zip_with(
        F.split(text, pattern),
        F.col("found.text"),
        lambda gap, value: F.concat_ws("", gap, value),
    )
    output_columns = {
        "text": F.when(
            F.size(replaced_kinds) > 0, F.array_join(text_parts, "")
        ).otherwise(text)
    }
    output_columns |= {kinds_column: replaced_kinds} if kinds_column else {}
    return unpack_documents(scanned.withColumns(output_columns), output_columns)


def _pseudonymize_value(
    value: Column, secret: Column, formats: Sequence[PiiFormat]
) -> Column:
    """Return a struct of the value's `kind` and replacement `text`, or (null, `value`) if it fails validation."""
    checks = [
        F.when(value.rlike(f"^(?:{fmt.pattern})$"), fmt.is_valid(value))
        for fmt in formats
    ]
    first_valid_index = F.coalesce(
        *[F.when(check, index) for index, check in enumerate(checks)]
    )

    def build_replacement(format_index: Column) -> Column:
        def dispatch_by_format(build_expr: Callable[[PiiFormat], Column]) -> Column:
            branches = [
                (format_index == index, build_expr(fmt))
                for index, fmt in enumerate(formats)
            ]
            return reduce(
                lambda acc, branch: acc.when(*branch),
                branches[1:],
                F.when(*branches[0]),
            )

        def permute_digits(parts: Column) -> Column:
            tweaked_key = F.concat_ws(
                ":", secret, kind, parts["radix"].cast("array<string>")
            )
            return let(
                tweaked_key,
                lambda bound_key: permute(parts["digit"], parts["radix"], bound_key),
            )

        kind = dispatch_by_format(lambda fmt: F.lit(fmt.kind))
        digits = let(dispatch_by_format(lambda fmt: fmt.read(value)), permute_digits)
        pseudonym = let(
            digits,
            lambda bound_digits: dispatch_by_format(
                lambda fmt: fmt.write(value, bound_digits)
            ),
        )
        return F.struct(
            kind.alias("kind"),
            F.when(format_index.isNotNull(), pseudonym).otherwise(value).alias("text"),
        )

    return let(first_valid_index, build_replacement)
