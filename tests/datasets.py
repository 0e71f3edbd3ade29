"""Builders for test input tables. All values are synthetic, and many are deliberately malformed."""

import random
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType

from chairside.layouts import TABLE_SPECS, TEXT, TIMESTAMP

DAYS = [
    "5/1/2026",
    "05/01/2026",
    " 31/01/2026 ",
    "1/4/2026",
    "29/02/2028",
    "31/12/2025",
    "1/1/2027",
]
DAYS += [
    "30/6/2027",
    "01/07/2027",
    "15/12/2027",
    "31/02/2026",
    "07/05/26",
    "46120",
    "-",
    "1/1/0000",
]
DAYS += [
    "\t1/4/2026",
    "1/4/2026\n",
    "2026-04-01",
    " 2027-09-30 ",
    "2026-4-1",
    "2026-02-30",
]
PLAIN_AMOUNTS = [
    "45",
    " 45.5 ",
    "0",
    "0.004",
    "0.005",
    "-20.125",
    "+7.10",
    "45,5",
    "n/d",
    "1e3",
    ".5",
    "9" * 17,
]
EUROPEAN_AMOUNTS = [
    "1.234,56",
    "80,5",
    " 100 ",
    "247.0",
    "-3,005",
    "1,2,3",
    "a convenir",
    "99.999.999.999",
]
STAFF = ["Ana Uno", " Ana Uno", "ANA UNO ", "Íñigo Dos", "Inigo Dos", "Sin Citas"]
LABELS = [
    "001 - Limpieza",
    "002 - Limpieza - Fase 1",
    "003 -  Ortodoncia ",
    "Revisión",
    "4 - ",
    "5 - - x",
]
LABELS += ["006 - ｚ", "007 - 🦷", "8 - " + "muy largo " * 30]
STATUSES = [
    "attended",
    "attended",
    " Attended ",
    "cancelled",
    "NO_SHOW",
    "scheduled",
    "attended\t",
    "moved",
]
TIMES = ["0:00", "9:00", " 09:30 ", "10:00", "10:15", "23:59", "24:00", "9:5", "tarde"]

TEXT_VALUES = {
    "cita": DAYS,
    "vencimiento": DAYS,
    "hora_inicio": TIMES,
    "hora_fin": TIMES,
    "estado": STATUSES + ["Aceptado", "enviado "],
    "estado_presupuesto": [
        "accepted",
        "ACCEPTED",
        "rejected",
        "pending",
        "accepted ",
        "lost",
    ],
    "estado_tratamiento": ["En curso", "FINALIZADO", "previo ", "Raro"],
    "paciente": ["00001", "00002", "2", "00003", "00009", "123456", "00000"],
    "id_paciente": [
        "00001",
        "2",
        "00002",
        "00003",
        "4",
        "5",
        "123456",
        "123457",
        "0",
        " 3",
        "12345678901",
    ],
    "id_presupuesto": [str(number) for number in range(25)]
    + [" 7 ", "12-bis", "9" * 20],
    "id_factura": [f"F{number}" for number in range(40)],
    "id_cita": [f"C{number}" for number in range(40)],
    "id_tratamiento": ["007", "7", "010", "L1-3", "1234"],
    "edad": ["7", " 29 ", "30", "+64", "34 años", "3000000000", "5.0"],
    "movil": ["000111222", "000 111 222", "000333444"],
    "nif": [f"zz{number}" for number in range(300)] + [" ZZ1 "],
    "profesional": [
        "Dra. Ana Uno",
        "ana uno ",
        "DR. ÍÑIGO DOS",
        "Dra.Ana Uno",
        "Dr. ",
        "Ddra. r. Ana Uno",
    ],
    "nombre_profesional": STAFF,
    "tratamiento": LABELS,
    "total_cobro": PLAIN_AMOUNTS,
    "cobro_total": EUROPEAN_AMOUNTS,
    "cobro_total_iva": EUROPEAN_AMOUNTS,
    "observaciones": [
        'dijo "hola", y',
        "a\\",
        '\\"',
        "uno\ndos",
        "uno\r\ndos\r",
        '"',
        "#",
        "\t",
        "ñ" * 5000,
    ],
}
OTHER_TEXT = ["a", "B ", " ñandú", "9", "10", "\N{NBSP}"]
AMOUNTS = [
    Decimal(text)
    for text in ("0", "0.01", "45.50", "45.50", "-45.50", "120", "999.99", "250000")
]
TIMESTAMPS = [
    datetime(2026, 1, 31, 23, 59, 59),
    datetime(2026, 1, 31, 0, 0),
    datetime(2026, 9, 27, 2, 30),
]
TIMESTAMPS += [datetime(2027, 1, 1, 12, 0), datetime(2025, 10, 3, 8, 0)]
NUMBERS = [0, 1, 1, 2, 3, 4, 7, 9, 30, 31, -2, 123456, 123457]


def write_tables(folder: Path, **rows: list[dict]) -> str:
    """Write every input table to `folder` as Parquet. Omitted tables are empty and omitted columns are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, spec in TABLE_SPECS.items():
        table = pa.Table.from_pylist(rows.get(name, []), to_arrow_schema(spec.schema))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def write_edge_case_tables(folder: Path, seed: int = 7) -> str:
    """Write tables with nulls, blanks, malformed values and key collisions. A third of each duplicates one row."""
    rng = random.Random(seed)
    tables = {}
    for name, spec in TABLE_SPECS.items():
        num_rows = {"patients": 24, "professionals": 14}.get(name, 240)
        rows = [
            {field.name: _random_value(rng, field) for field in spec.schema}
            for _ in range(num_rows)
        ]
        rows += [dict(rows[0]) for _ in range(num_rows // 2)] + [
            dict.fromkeys(spec.schema.names)
        ]
        rng.shuffle(rows)
        for row_id, row in enumerate(rows):
            if "lote" in row:
                row["lote"] = rng.choice([1, 2, 6, 7, 11, 12])
                row.update(
                    {
                        key: row_id
                        for key in ("id_cobro", "id_registro_interno")
                        if key in row
                    }
                )
        tables[name] = rows
    return write_tables(folder, **tables)


def _random_value(rng, field):
    if rng.random() < 0.12:
        return rng.choice([None, "", "  "]) if field.dataType == TEXT else None
    if field.dataType == TEXT:
        return rng.choice(
            DAYS
            if field.name.startswith("fecha_")
            else TEXT_VALUES.get(field.name, OTHER_TEXT)
        )
    if isinstance(field.dataType, DecimalType):
        return rng.choice(AMOUNTS)
    return rng.choice(TIMESTAMPS if field.dataType == TIMESTAMP else NUMBERS)
