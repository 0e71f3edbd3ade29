"""Tests for CSV ingestion and export. All personal data is synthetic, and some records are deliberately corrupt."""

import csv
import random
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from chairside.functions.numbers import MoneyFormat
from chairside.layouts import (
    APPOINTMENTS,
    INVOICES,
    PROFESSIONALS,
    QUOTATIONS,
    LayoutError,
)
from chairside.plans.anonymize import anonymize, anonymize_patient_exports
from chairside.plans.silver import SilverStore, load_quote_files
from chairside.session import session_settings
from chairside.sources.csv_exports import read_export_records, split_records
from chairside.sources.csv_pieces import WHOLE_FILE_LIMIT, read_exports
from chairside.sources.csv_tables import export_csv, read_csv
from chairside.sources.landing import with_file_metadata
from chairside.sources.queries import export_appointments_csv
from chairside.sources.sql import EXPORTED_APPOINTMENTS
from tests.support import assert_same_rows, create_df, rows_of, run_sql


def create_files_df(spark, *contents):
    rows = [
        (f"landing/file_{file_id}.csv", content)
        for file_id, content in enumerate(contents)
    ]
    return with_file_metadata(create_df(spark, "path string, content binary", rows))


def write_files(folder: Path, **files: str) -> str:
    folder.mkdir(exist_ok=True)
    for name, text in files.items():
        (folder / f"{name}.csv").write_bytes(text.encode(errors="surrogateescape"))
    return str(folder)


@pytest.mark.parametrize(
    ("content", "expected"),
    [
        ('\N{BOM} B ;extra;A\r\n"x;""y""\r\nz";1;007\r\n', [("007", 'x;"y"\r\nz')]),
        (
            'a,b\n\n back\\ ,5" de largo\n,\n"",""',
            [(" back\\ ", '5" de largo'), (None, None), (None, None)],
        ),
        ("\n\na\nNULL\n \n", [("NULL", None), (" ", None)]),
        ('"a","a"\nfirst,second\n', [("first", None)]),
        ("a,b\n" + "ñ" * 20_000_000 + ",1\n", [("ñ" * 20_000_000, "1")]),
        ("c,d\n1,2\n", [(None, None)]),
        ("a,b\r\n", []),
        ("a,b", []),
        ("\N{BOM}", []),
    ],
    ids=range(9),
)
def test_fields_are_mapped_by_header_name_and_kept_verbatim(spark, content, expected):
    records_df = split_records(create_files_df(spark, content.encode()), ["a", "b"])
    assert rows_of(records_df.select("record_no", "reason", "a", "b")) == [
        (record_no, None, *fields) for record_no, fields in enumerate(expected, 1)
    ]


def test_malformed_records_and_files_are_rejected_with_location_and_reason(spark):
    invoices_csv = b'importe,cp\n1.005, 7 \n\n"1\n",2,3\ndiez,7\n \n5,9999999999\n , \n'
    records_df = read_export_records(
        create_files_df(spark, invoices_csv, "año,cp\n".encode("latin-1")), INVOICES
    )
    assert rows_of(records_df.select("file_id", "record_no", "reason", "text")) == [
        (0, 1, None, None),
        (0, 2, "3 fields where the header has 2", '"1\n",2,3'),
        (0, 3, "importe is not a number", '{"cp":"7","importe":"diez"}'),
        (0, 4, "1 fields where the header has 2", " "),
        (0, 5, "cp is not a number", '{"cp":"9999999999","importe":"5"}'),
        (0, 6, None, None),
        (1, None, "the file is not UTF-8 CSV", None),
    ]
    assert rows_of(records_df.filter("reason IS NULL").select("importe", "cp")) == [
        (Decimal("1.01"), 7),
        (None, None),
    ]


def test_chunked_reads_match_whole_file_reads(spark, tmp_path):
    rng = random.Random(2)
    fields = [
        "",
        "ñ",
        '5" de largo',
        '"a;b,c"',
        '""',
        '"\n"',
        '"uno\r\n\n""dos"";\n,tres"',
        '"x\n""\ny\n"',
        '"a"b"',
    ]

    def generate_csv(separator):
        records = [
            separator.join(rng.choices(fields, k=rng.choice([2, 2, 2, 3])))
            for _ in range(600)
        ]
        records[300], records[400] = (
            f"bad \udcff byte{separator}x",
            "bad \udcff byte alone",
        )
        return "\r\n".join(
            [
                f"\N{BOM}b{separator}a",
                *records,
                f'x{separator}"never closed',
                *["and, on"] * 400,
            ]
        )

    landing_dir = write_files(
        tmp_path / "a b",
        **{
            "año 1+_1": generate_csv(","),
            "x_2": generate_csv(";"),
            "x_3": "a,b\n1,2\n",
        },
    )

    def read_sizes_and_records():
        chunks_df = read_exports(spark, landing_dir, "*.csv")
        return [len(chunk.content) for chunk in chunks_df.collect()], rows_of(
            split_records(chunks_df, ["a", "b"])
        )

    file_sizes, whole_file_rows = read_sizes_and_records()
    small_split_config = {
        "spark.sql.files.maxPartitionBytes": "2000",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with session_settings(spark, {WHOLE_FILE_LIMIT: "100", **small_split_config}):
        chunk_sizes, chunked_rows = read_sizes_and_records()
    assert chunked_rows == whole_file_rows
    assert len(file_sizes) == 3 and len(chunk_sizes) > 100 and max(chunk_sizes) < 2000
    assert [
        row[2] for row in whole_file_rows if row[3] == "the record is not UTF-8"
    ] == [301, 301]
    assert [
        row[2] for row in whole_file_rows if row[3] == "a quote is never closed"
    ] == [601] * 802


def test_reload_overwrites_silver_tables(spark, tmp_path):
    staff_csv = "nombre_profesional;especialidad\nAna Uno;General\nroto\n"
    landing_dir = write_files(
        tmp_path / "landing",
        profesionales_silver_1=staff_csv,
        profesionales_silver_2=staff_csv,
        otros_3=staff_csv,
    )
    silver = SilverStore(spark, f"{tmp_path}/silver")
    for _ in range(2):
        silver.replace_from(landing_dir)

    assert rows_of(silver.listing()) == [
        (file_id, "profesionales", "Ana Uno|General") for file_id in (1, 2)
    ]
    assert rows_of(silver.quarantine().select("file_id", "text")) == [
        (1, "roto"),
        (2, "roto"),
    ]
    assert silver.tables()["professionals"].schema == PROFESSIONALS.schema
    assert silver.tables()["quotations"].schema == QUOTATIONS.schema


def test_quote_loader_accepts_column_aliases_and_uses_given_money_format(
    spark, tmp_path
):
    quotes_csv = "id_presupuesto,motivo_rechazo,¿Enviado?,cobro_total_IVA\n1,Caro,Sí,247.0\n ,,,1\n"
    landing_dir = write_files(tmp_path / "landing", presupuestos_silver_1=quotes_csv)
    gold_df = load_quote_files(
        spark, landing_dir, f"{tmp_path}/quotes", MoneyFormat.PLAIN
    )
    assert rows_of(
        gold_df.select("nombre_presupuesto", "motivo", "importe_presupuesto_iva")
    ) == [(None, "Caro", 247)]


def test_anonymization_writes_no_direct_identifiers(spark, tmp_path):
    landing_dir = write_files(
        tmp_path / "landing",
        pacientes_bronze_1=" nombre ;APELLIDOS;DNI;id_paciente\nSECRETO;SECRETO;SECRETO; 007\nSECRETO;SECRETO\n",
        pacientes_bronze_2="Nombre;Apellidos;Documento;id_paciente\nSECRETO;SECRETO;SECRETO;8\n",
        pacientes_bronze_3='Nombre;Apellidos;DNI;calle\nSECRETO;;;"sin cerrar\nSECRETO;SECRETO;SECRETO;Mayor\n',
    )
    result = anonymize_patient_exports(spark, landing_dir, f"{tmp_path}/out")

    assert rows_of(result.patients.select("file_id", "id_paciente")) == [(1, " 007")]
    assert rows_of(result.refused.drop("file_name")) == [
        (1, 2, "2 fields where the header has 4"),
        (2, None, "the header lacks DNI"),
        (3, 1, "a quote is never closed"),
    ]
    assert not any(
        b"SECRETO" in file.read_bytes()
        for file in (tmp_path / "out").rglob("*")
        if file.is_file()
    )


def test_splitting_large_export_leaves_no_plaintext_identifiers_in_scratch(
    spark, tmp_path, monkeypatch
):
    records = "".join(
        f'"dos\nlineas";SECRETO;SECRETO;SECRETO;{patient_id}\n'
        for patient_id in range(300)
    )
    landing_dir = write_files(
        tmp_path / "landing",
        pacientes_bronze_1=f"calle;Nombre;Apellidos;DNI;id_paciente\n{records}",
    )
    scratch_dirs = (f"{tmp_path}/scratch/{i}" for i in range(100))
    monkeypatch.setattr(
        "chairside.operators.reuse.scratch_folder", lambda *_: next(scratch_dirs)
    )
    size_limit_keys = (
        WHOLE_FILE_LIMIT,
        "spark.sql.sources.binaryFile.maxLength",
        "spark.sql.files.maxPartitionBytes",
    )
    with session_settings(spark, dict.fromkeys(size_limit_keys, "1000")):
        patients_df = anonymize_patient_exports(
            spark, landing_dir, f"{tmp_path}/out"
        ).patients

    assert sorted(int(row.id_paciente) for row in patients_df.collect()) == list(
        range(300)
    )
    scratch_contents = [
        str(pq.read_table(file).to_pylist())
        for file in (tmp_path / "scratch").rglob("*.parquet")
    ]
    assert scratch_contents and not any(
        "SECRETO" in content for content in scratch_contents
    )


def test_anonymize_raises_on_missing_identifier_column(spark):
    df = create_df(
        spark, "`dni ` string, NOMBRE string, edad string", [("x", "x", "30")]
    )
    assert anonymize(df, ["DNI", "Nombre"]).columns == ["edad"]
    with pytest.raises(LayoutError, match="apellidos"):
        anonymize(df)


@pytest.mark.parametrize("separator", ",;")
def test_export_round_trips_arbitrary_text_with_spark_and_stdlib_readers(
    spark, tmp_path, separator
):
    rng = random.Random(5)
    tokens = [
        '"',
        '"',
        ",",
        ";",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "0",
        "ñ",
        "🦷",
        "\N{BOM}",
        "\0",
        "null",
    ]
    rows = [
        ["".join(rng.choices(tokens, k=rng.randrange(5))) or None for _ in "abc"]
        for _ in range(4000)
    ]
    df = create_df(spark, "a string, b string, c string", rows)
    folder = export_csv(df, f"{tmp_path}/export", separator)

    stdlib_rows = []
    for file in Path(folder).glob("*.csv"):
        with file.open(newline="", encoding="utf-8") as handle:
            header, *records = csv.reader(handle, delimiter=separator, strict=True)
        assert header == df.columns
        stdlib_rows += [[field or None for field in record] for record in records]
    assert_same_rows(stdlib_rows, rows)
    assert_same_rows(read_csv(spark, folder, df.schema, separator).collect(), rows)


def test_latest_successful_appointments_export_replaces_previous(
    spark, small_dir, data_dir, tmp_path
):
    export_appointments_csv(spark, small_dir, str(tmp_path))
    export_appointments_csv(spark, data_dir, str(tmp_path))
    with pytest.raises(Exception, match="stopped"):
        export_csv(
            spark.range(8).filter("assert_true(id < 7, 'stopped') IS NULL"),
            str(tmp_path),
        )
    current_df = read_csv(spark, f"{tmp_path}/current", APPOINTMENTS.schema)
    assert_same_rows(current_df.collect(), run_sql(data_dir, EXPORTED_APPOINTMENTS)[1])


def test_export_does_not_overwrite_unmanaged_directory(spark, tmp_path):
    (tmp_path / "current").mkdir()
    with pytest.raises(FileExistsError):
        export_csv(spark.range(1), str(tmp_path))
