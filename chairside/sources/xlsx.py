"""Extract cell text from an .xlsx file. Styles are used only to distinguish dates from numbers."""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# Exceptions that can be raised when reading a truncated, encrypted or corrupt workbook.
CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    ValueError,
    OverflowError,
    RuntimeError,
)

# IDs of the built-in date and time number formats (ECMA-376 part 1, 18.8.30).
_DATE_FORMAT_IDS = {*range(14, 23), *range(45, 48)}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')

_RELATIONSHIP_ID = (
    "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
)


class Workbook:
    """A reader for an in-memory .xlsx workbook."""

    def __init__(self, content: bytes) -> None:
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        self._book = ElementTree.fromstring(self._archive.read("xl/workbook.xml"))
        self._strings = [
            _extract_text(item)
            for item in self._part("xl/sharedStrings.xml").iterfind("{*}si")
        ]
        self._date_styles = _date_styles(self._part("xl/styles.xml"))
        self._from_1904 = any(
            item.get("date1904") in ("1", "true")
            for item in self._book.iterfind("{*}workbookPr")
        )

    def sheets(self) -> Iterator[tuple[str, list[list[str | None]]]]:
        """Yield each sheet's name and rows in tab order, omitting leading and trailing empty rows."""
        targets = {
            rel.get("Id"): rel.attrib["Target"]
            for rel in self._part("xl/_rels/workbook.xml.rels")
        }
        for sheet in self._book.iterfind("{*}sheets/{*}sheet"):
            member = posixpath.normpath(
                posixpath.join("xl", targets[sheet.get(_RELATIONSHIP_ID)])
            )
            yield sheet.attrib["name"], self._rows(member.lstrip("/"))

    def _rows(self, member: str) -> list[list[str | None]]:
        cells_by_row, row_no = {}, 0
        for _, row in ElementTree.iterparse(self._archive.open(member)):
            if row.tag.rpartition("}")[2] == "row":
                row_no = int(row.get("r", row_no + 1))
                column_no = 0
                for cell in _children(row, "c"):
                    column_no = _column_number(cell.get("r", "")) or column_no + 1
                    if text := self._cell_text(cell):
                        cells_by_row.setdefault(row_no, {})[column_no] = text
                row.clear()
        if not cells_by_row:
            return []
        columns = range(1, max(max(cells) for cells in cells_by_row.values()) + 1)
        return [
            [cells_by_row.get(row, {}).get(column) for column in columns]
            for row in range(min(cells_by_row), max(cells_by_row) + 1)
        ]

    def _cell_text(self, cell: Element) -> str | None:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            return "".join(map(_extract_text, _children(cell, "is")))
        value = values[0].text if (values := _children(cell, "v")) else None
        if not value or cell_type not in ("s", "b", "n"):
            return value and _unescape(value)
        if cell_type == "s":
            return self._strings[int(value)]
        if cell_type == "b":
            return str(value == "1")
        if int(cell.get("s", 0)) in self._date_styles:
            return self._timestamp(float(value)).isoformat(" ")
        return format(Decimal(repr(float(value) + 0.0)).normalize(), "f")

    def _timestamp(self, serial: float) -> datetime:
        # Excel's 1900 date system wrongly treats 1900 as a leap year, with 29 February as serial 60.
        epoch = (
            datetime(1904, 1, 1)
            if self._from_1904
            else datetime(1899, 12, 31 if serial < 60 else 30)
        )
        return epoch + timedelta(seconds=(serial * 86_400 + 0.5) // 1)

    def _part(self, member: str) -> Element:
        exists = member in self._archive.namelist()
        return (
            ElementTree.fromstring(self._archive.read(member))
            if exists
            else Element("absent")
        )


def _children(element: Element, name: str) -> list[Element]:
    """Return the children with this tag name in any namespace, avoiding the cost of an XPath lookup per cell."""
    return [child for child in element if child.tag.rpartition("}")[2] == name]


def _extract_text(item: Element) -> str:
    """Extract plain or rich text, excluding phonetic hints."""
    runs = [item, *_children(item, "r")]
    return "".join(
        [_unescape(node.text or "") for run in runs for node in _children(run, "t")]
    )


def _unescape(text: str) -> str:
    """Decode XLSX escapes for UTF-16 code units that XML cannot store, such as `_x000D_` for a carriage return."""
    if "_x" not in text:
        return text
    code_units = re.sub(
        "_x([0-9A-Fa-f]{4})_", lambda match: chr(int(match[1], 16)), text
    )
    return code_units.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _date_styles(styles: Element) -> set[int]:
    date_formats = _DATE_FORMAT_IDS | {
        int(custom_format.attrib["numFmtId"])
        for custom_format in styles.iterfind("{*}numFmts/{*}numFmt")
        if re.search(
            "[dmyhs]",
            _FORMAT_LITERALS.sub("", custom_format.get("formatCode", "")).lower(),
        )
    }
    cell_styles = enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
    return {
        index
        for index, style in cell_styles
        if int(style.get("numFmtId", 0)) in date_formats
    }


def _column_number(cell_ref: str) -> int:
    """Return the column number of a cell reference: 1 for "A7", 27 for "AA7" and 0 for an empty string."""
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number
