"""Workbook conversion tests using synthetic XLSX files, some of them deliberately corrupted."""

import io
import zipfile
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from chairside.plans.sheets import listing, load_workbooks
from chairside.sources import filesystem
from chairside.sources.landing import read_landed_files
from chairside.sources.workbooks import (
    convert_workbooks,
    read_converted_cells,
    read_sheet_rows,
)
from chairside.sources.xlsx import Workbook
from tests.support import rows_of

MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_XMLNS = (
    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
)

# Cell styles: 0 is general, 1 a built-in date, 2 a custom date, and 3 a number whose unit resembles a date format.
STYLES = """
<numFmts>
  <numFmt numFmtId="164" formatCode="dd/mm/yyyy"/><numFmt numFmtId="165" formatCode='[Red]0 "days"'/>
</numFmts>
<cellXfs><xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>
"""
SHARED_STRINGS = "<si><t> 007 </t></si><si><r><t>en </t></r><r><t>negrita</t></r><rPh><t>hint</t></rPh></si>"


def build_workbook(sheets: dict[str, str], properties: str = "") -> bytes:
    """Build an XLSX file in memory, numbering sheet files in reverse tab order to simulate reordered tabs."""
    numbered_sheets = list(zip(range(len(sheets), 0, -1), sheets))
    tabs = "".join(
        f'<sheet name="{name}" r:id="r{number}"/>' for number, name in numbered_sheets
    )
    rels = "".join(
        f'<Relationship Id="r{number}" Target="/xl/s{number}.xml"/>'
        for number, _ in numbered_sheets
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr(
            "xl/workbook.xml",
            f"<workbook {MAIN_XMLNS} {RELATIONSHIPS_XMLNS}>{properties}<sheets>{tabs}</sheets></workbook>",
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels", f"<Relationships>{rels}</Relationships>"
        )
        archive.writestr(
            "xl/styles.xml", f"<styleSheet {MAIN_XMLNS}>{STYLES}</styleSheet>"
        )
        archive.writestr(
            "xl/sharedStrings.xml", f"<sst {MAIN_XMLNS}>{SHARED_STRINGS}</sst>"
        )
        for number, name in numbered_sheets:
            sheet_xml = f"<worksheet {MAIN_XMLNS}><sheetData>{sheets[name]}</sheetData></worksheet>"
            archive.writestr(f"xl/s{number}.xml", sheet_xml)
    return buffer.getvalue()


def text(address: str, value: str) -> str:
    return f'<c r="{address}" t="inlineStr"><is><t>{value}</t></is></c>'


@pytest.mark.parametrize(
    ("cell", "expected"),
    [
        ('t="s"><v>0</v>', " 007 "),
        ('t="s"><v>1</v>', "en negrita"),
        ('t="str"><f>A2</f><v>01</v>', "01"),
        ('t="inlineStr"><is><t>a_x000D_b_x005F_x0041_</t></is>', "a\rb_x0041_"),
        ('t="b"><v>1</v>', "True"),
        ("><v>3150.0</v>", "3150"),
        ("><v>80.499999999999997</v>", "80.5"),
        ("><v>1E-7</v>", "0.0000001"),
        ('s="1"><v>46023.999999</v>', "2026-01-02 00:00:00"),
        ('s="2"><v>59.5</v>', "1900-02-28 12:00:00"),
        ('s="3"><v>12</v>', "12"),
    ],
)
def test_converts_cell_values_to_strings(cell, expected):
    assert list(
        Workbook(build_workbook({"a": f"<row><c {cell}</c></row>"})).sheets()
    ) == [("a", [[expected]])]


def test_supports_1904_date_system():
    content = build_workbook(
        {"a": '<row><c s="1"><v>1</v></c></row>'}, '<workbookPr date1904="1"/>'
    )
    assert list(Workbook(content).sheets()) == [("a", [["1904-01-02 00:00:00"]])]


def test_converts_sheets_to_separate_csv_files_and_reports_corrupt_workbooks(
    spark, tmp_path
):
    note = ' dijo "sí",\nluego\\ '
    rows = f'<row r="1">{text("A1", "id")}{text("C1", " nota ")}</row><row r="3">{text("C3", note)}</row>'
    valid_xlsx = build_workbook({"vacía": "", " citas  de hoy ": rows})
    files = {
        "libro_1": valid_xlsx,
        "_libro_2": valid_xlsx,
        "libro_3": valid_xlsx[:200],
        "libro_4": build_workbook({"a": rows, "b": "<row"}),
    }
    files["libro_5"] = b""
    (tmp_path / "landing").mkdir()
    for name, content in files.items():
        (tmp_path / "landing" / f"{name}.xlsx").write_bytes(content)

    output_dir = convert_workbooks(
        spark,
        f"{tmp_path}/landing",
        f"{tmp_path}/out",
        ["libro_1.xlsx", "libro_9.xlsx"],
    )

    expected = [
        (file_id, 2, 3, 3, "citas__de_hoy", " nota ", note) for file_id in (1, 2)
    ]
    assert rows_of(read_converted_cells(spark, output_dir)) == expected
    csv_contents = [
        file.read_text("utf-8") for file in Path(output_dir).rglob("citas__de_hoy.csv")
    ]
    assert (
        csv_contents
        == ['"id",""," nota "\n"","",""\n"",""," dijo ""sí"",\nluego\\ "\n'] * 2
    )
    assert rows_of(spark.read.parquet(f"{output_dir}/problems")) == [
        ("libro_3.xlsx", "damaged (BadZipFile)"),
        ("libro_4.xlsx", "damaged (ParseError)"),
        ("libro_5.xlsx", "missing or empty"),
        ("libro_9.xlsx", "missing or empty"),
    ]


def test_loads_workbook_into_typed_silver_tables(spark, tmp_path):
    def build_sheet(*rows):
        return "".join(
            f"<row>{''.join(map(text, 'ABCDEF', row.split('|')))}</row>" for row in rows
        )

    invoices = build_sheet(
        " ID_Factura |importe|a;b|fecha_factura|id_paciente",
        "F1|10.005|x|2026-01-02 03:04:05|007",
        "||||",
        "F2|diez||2026-01-02 03:04:05|007",
        "F3| ||2026-02-30 00:00:00|007",
        "||only an unknown column||",
    )
    (tmp_path / "in").mkdir()
    (tmp_path / "in/libro_7.xlsx").write_bytes(
        build_workbook({" facturas  silver": invoices, "notas": build_sheet("a")})
    )
    tables = load_workbooks(spark, f"{tmp_path}/in", f"{tmp_path}/out")

    assert rows_of(listing(tables)) == [
        (7, "facturas_silver", "F1|2026-01-02 03:04:05|007|||||||||10.01|")
    ]
    assert rows_of(tables["quarantine"].select("row_no", "reason")) == [
        (4, "importe is unreadable"),
        (5, "fecha_factura is unreadable"),
        (6, "id_factura is missing"),
    ]
    assert rows_of(tables["problems"]) == [
        ("libro_7.xlsx", "sheet notas is not loaded")
    ]


def test_mounted_output_matches_remote_output_without_renames(spark, tmp_path):
    sheet_names = ["citas", " ", "_.año", "../a/b:c=50%+[x]{y}#?*^'\\"]
    (tmp_path / "in").mkdir()
    (tmp_path / "store").mkdir()
    rows = f"<row>{text('A1', 'id')}</row><row>{text('A2', 'ñ')}</row>"
    (tmp_path / "in/libro =1_7.xlsx").write_bytes(
        build_workbook(dict.fromkeys(sheet_names, rows))
    )
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.sheets.link./store", (tmp_path / "store").as_uri()
    )

    def read_csv_files(directory):
        return {
            file.relative_to(directory): file.read_bytes()
            for file in directory.rglob("*.csv")
        }

    remote_dir = convert_workbooks(spark, f"{tmp_path}/in", "viewfs://sheets/store/out")
    with mock.patch.object(
        filesystem, "rename", side_effect=AssertionError("renamed outside a task")
    ):
        mounted_dir = convert_workbooks(spark, f"{tmp_path}/in", f"{tmp_path}/out 100%")

    assert len(read_csv_files(tmp_path / "out 100%")) == len(sheet_names)
    assert read_csv_files(tmp_path / "out 100%") == read_csv_files(
        tmp_path / "store/out"
    )
    expected = [
        (7, sheet_no, 2, 1, name.strip(), "id", "ñ")
        for sheet_no, name in enumerate(sheet_names, 1)
    ]
    assert (
        rows_of(read_converted_cells(spark, mounted_dir))
        == rows_of(read_converted_cells(spark, remote_dir))
        == expected
    )


def test_largest_workbooks_are_distributed_across_tasks(spark, tmp_path):
    for file_id in range(16 * spark.sparkContext.defaultParallelism):
        rows = "<row><c><v>1</v></c></row>" * (50 if file_id < 12 else 1)
        (tmp_path / f"libro_{file_id}.xlsx").write_bytes(build_workbook({"a": rows}))

    rows = read_sheet_rows(read_landed_files(spark, str(tmp_path), "*.xlsx"))
    partition_ids = rows_of(rows.filter("row_no = 50").select(F.spark_partition_id()))
    assert (
        len(partition_ids) == 12 and max(map(partition_ids.count, partition_ids)) <= 6
    )
