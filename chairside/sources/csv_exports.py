"""Parse the clinics' CSV exports into records.

The separator, column set and column order vary by file, while Spark's CSV reader applies one separator and one
column order to all files. Whole files are therefore distributed across tasks and parsed by Arrow's CSV reader;
type conversion and validation happen in Spark.
"""

import csv
import re
import sys
import uuid
from collections import deque
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.csv as arrow_csv
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField, StructType

from chairside.functions.numbers import MoneyFormat, parse_money, parse_whole
from chairside.functions.text import is_not_blank
from chairside.layouts import BIGINT, TEXT, TableSpec, build_schema

# Pickle by value so that executors can run `_split_files` without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps alternative header names, after trimming and lowercasing, to canonical column names.
HEADER_ALIASES = {"motivo_rechazo": "motivo_del_rechazo", "¿enviado?": "enviado"}

# Identifies a record's source. Record numbers start at 1 within each file.
LINEAGE_SCHEMA = build_schema(file_id=BIGINT, file_name=TEXT, record_no=BIGINT)

# Captures the header, skipping any byte-order mark and leading empty lines.
FIRST_RECORD_PATTERN = re.compile(rb'(?:\xef\xbb\xbf)?[\r\n]*((?:"[^"]*"|[^\r\n])*)')

# Record pattern for each separator. Quoting can only begin at the start of a field; an unclosed quote runs to EOF.
RECORD_PATTERNS = {
    separator: re.compile(
        rb'(?:[^"\r\n]++|(?<=[^%b\r\n])"|"(?:[^"]++|"")*+(?:"|\Z))++'
        % separator.encode()
    )
    for separator in ",;"
}

_RECORDS_PER_BATCH = 10_000


def split_records(
    files: DataFrame,
    columns: Sequence[str],
    *,
    required: Sequence[str] = (),
    keep_refused_text: bool = True,
) -> DataFrame:
    """Parse landed files into one row per record: the `LINEAGE_SCHEMA` columns, `reason`, `text` and `columns`.

    Columns are matched by header name; missing columns and empty fields are null. A record with the wrong number of
    fields or invalid UTF-8 is rejected, and has a `reason` and its raw `text` instead of values. An unclosed quote
    turns the rest of the file into one rejected record, reported as one row per line. A file whose header is not
    UTF-8, or lacks a `required` column, produces a single row with a reason and no record number.
    """
    string_fields = dict.fromkeys(["reason", "text", *columns], TEXT)
    schema = StructType([*LINEAGE_SCHEMA, *build_schema(**string_fields)])
    split_fn = partial(
        _split_files,
        columns=list(columns),
        required=list(required),
        keep_text=keep_refused_text,
    )
    return files.mapInArrow(split_fn, schema)


def read_export_records(files: DataFrame, spec: TableSpec) -> DataFrame:
    """Run `split_records` and cast to the spec's types. Records with an unparseable number are also rejected."""
    records = split_records(files, spec.schema.names)
    parsed_numbers = {
        field.name: parse_number(field)
        for field in spec.schema
        if field.dataType != TEXT
    }
    parse_errors = [
        F.when(
            is_not_blank(name) & parsed_numbers[name].isNull(),
            f"{name} is not a number",
        )
        for name in parsed_numbers
    ]
    raw_json = F.when(
        F.isnotnull("reason") & F.isnotnull("record_no"),
        F.to_json(F.struct(*spec.schema.names)),
    )
    return (
        records.withColumn("reason", F.coalesce("reason", *parse_errors))
        .withColumn("text", F.coalesce("text", raw_json))
        .withColumns(parsed_numbers)
    )


def parse_number(field: StructField) -> Column:
    """Parse the string column `field.name` as the field's numeric type."""
    if isinstance(field.dataType, DecimalType):
        return parse_money(field.name, MoneyFormat.PLAIN, field.dataType)
    return parse_whole(field.name, field.dataType)


def _split_files(
    batches: Iterator[pa.RecordBatch],
    columns: list[str],
    required: list[str],
    keep_text: bool,
) -> Iterator[pa.RecordBatch]:
    types = {
        "record_no": pa.int64(),
        **dict.fromkeys(["reason", "text", *columns], pa.string()),
    }
    for batch in batches:
        for index in range(len(batch)):
            (chunk,) = batch.slice(index, 1).to_pylist()
            for table in filter(len, _split_chunk(chunk, columns, required)):
                table = table.select(
                    [name for name in table.column_names if keep_text or name != "text"]
                )
                lineage = {
                    name: pa.repeat(batch[name][index], len(table))
                    for name in LINEAGE_SCHEMA.names
                    if name not in types
                }
                values = {
                    name: (
                        table[name]
                        if name in table.column_names
                        else pa.nulls(len(table), data_type)
                    )
                    for name, data_type in types.items()
                }
                yield from pa.table(lineage | values).to_batches(_RECORDS_PER_BATCH)


def _split_chunk(
    chunk: dict, columns: list[str], required: list[str]
) -> list[pa.Table]:
    """Parse a file or chunk into tables of valid and rejected records, each with only its applicable columns."""

    def reject_file(reason: str) -> list[pa.Table]:
        return [pa.table({"reason": [reason]})] if chunk["piece_no"] == 0 else []

    header_match = FIRST_RECORD_PATTERN.match(chunk["content"])
    separator = ";" if b";" in header_match[1] else ","
    try:
        raw_header = next(csv.reader([header_match[1].decode()], delimiter=separator))
    except (UnicodeDecodeError, csv.Error):
        # The exception messages contain raw data, so they are not propagated.
        return reject_file("the file is not UTF-8 CSV")
    header = [
        HEADER_ALIASES.get(name, name)
        for name in (name.strip(" ").lower() for name in raw_header)
    ]
    if missing := [name for name in required if name.lower() not in header]:
        return reject_file(f"the header lacks {', '.join(missing)}")
    if not header:
        return []

    body = chunk["content"][header_match.end() :]
    first_record_no = chunk["records_before"] + 1
    if chunk["unclosed"]:
        return [_reject_unclosed_quote_lines(body, first_record_no)]
    records, rejected = _read_records(body, separator, len(header), first_record_no)
    matched_columns = {
        name: records.column(header.index(name)) for name in columns if name in header
    }
    return [pa.table({"record_no": records["record_no"]} | matched_columns), *rejected]


def _read_records(
    body: bytes, separator: str, num_columns: int, first_record_no: int
) -> tuple[pa.Table, list[pa.Table]]:
    """Return the valid records (fields and `record_no`) and tables of rejected ones (`record_no`, `reason`, `text`)."""
    text, invalid_marker = _mark_invalid_utf8(body)
    malformed = []

    def reject_row(row: arrow_csv.InvalidRow) -> str:
        reason = f"{row.actual_columns} fields where the header has {num_columns}"
        row_text = (
            row.text.replace(invalid_marker, "\ufffd") if invalid_marker else row.text
        )
        malformed.append(
            {
                "record_no": first_record_no + row.number - 1,
                "reason": reason,
                "text": row_text,
            }
        )
        return "skip"

    # Arrow reads an unclosed quoted field through to EOF. Detect that with a sentinel record, which is consumed too.
    sentinel = separator * num_columns
    buffer = pa.py_buffer(text + f"\n{sentinel}".encode())
    names = [str(position) for position in range(num_columns)]
    records = arrow_csv.read_csv(
        buffer,
        # A record cannot exceed the block size, so read the whole input as a single block.
        arrow_csv.ReadOptions(
            column_names=names, block_size=buffer.size, use_threads=False
        ),
        arrow_csv.ParseOptions(
            delimiter=separator, newlines_in_values=True, invalid_row_handler=reject_row
        ),
        arrow_csv.ConvertOptions(
            column_types=dict.fromkeys(names, pa.string()),
            null_values=[""],
            strings_can_be_null=True,
        ),
    )
    if (
        not malformed
        or malformed[-1]["text"] != sentinel
        or malformed.pop()["record_no"]
        < first_record_no + len(records) + len(malformed)
    ):
        tail_start = deque(RECORD_PATTERNS[separator].finditer(body), maxlen=1)[
            0
        ].start()
        records, rejected = _read_records(
            body[:tail_start], separator, num_columns, first_record_no
        )
        return records, [
            *rejected,
            _reject_unclosed_quote_lines(
                body[tail_start:],
                first_record_no + len(records) + sum(map(len, rejected)),
            ),
        ]

    row_indices = np.delete(
        np.arange(len(records) + len(malformed)),
        [row["record_no"] - first_record_no for row in malformed],
    )
    records = records.append_column(
        "record_no", pa.array(row_indices + first_record_no)
    )
    rejected = [pa.Table.from_pylist(malformed)]
    if not invalid_marker:
        return records, rejected
    lines = pc.binary_join_element_wise(
        *records.columns[:num_columns], separator, null_handling="replace"
    )
    has_invalid_utf8 = pc.match_substring(lines, invalid_marker)
    error_columns = {
        "record_no": records["record_no"],
        "text": pc.replace_substring(lines, invalid_marker, "\ufffd"),
    }
    error_columns["reason"] = pa.repeat("the record is not UTF-8", len(records))
    return records.filter(pc.invert(has_invalid_utf8)), [
        *rejected,
        pa.table(error_columns).filter(has_invalid_utf8),
    ]


def _mark_invalid_utf8(body: bytes) -> tuple[bytes, str | None]:
    """Replace invalid UTF-8 bytes with a unique marker. Return the result and the marker (None if all were valid)."""
    try:
        body.decode()
    except UnicodeDecodeError:
        invalid_marker = uuid.uuid4().hex
        return (
            re.sub(
                r"[\udc80-\udcff]",
                invalid_marker,
                body.decode(errors="surrogateescape"),
            ).encode(),
            invalid_marker,
        )
    return body, None


def _reject_unclosed_quote_lines(tail: bytes, record_no: int) -> pa.Table:
    lines = [line.decode(errors="replace") for line in tail.splitlines() if line]
    reason = pa.repeat("a quote is never closed", len(lines))
    return pa.table(
        {"record_no": pa.repeat(record_no, len(lines)), "reason": reason, "text": lines}
    )
