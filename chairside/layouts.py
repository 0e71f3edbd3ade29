"""Schema definitions for the input tables. Column names match the clinics' Spanish exports."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)
LEDGER_MONEY = DecimalType(12, 2)


class LayoutError(ValueError):
    """Raised when a table's columns or types do not match its declared schema."""


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class TableSpec:
    """An input table's name, schema and CSV export filename prefix."""

    name: str
    schema: StructType
    export_name: str | None = None

    def check(self, df: DataFrame) -> DataFrame:
        """Validate `df` against the schema and select the declared columns.

        Raises `LayoutError` listing every missing column and type mismatch.
        """
        actual_types = dict(df.dtypes)
        mismatches = [
            f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
            for field in self.schema
            if actual_types.get(field.name) != field.dataType.simpleString()
        ]
        if mismatches:
            raise LayoutError(f"{self.name}: {'; '.join(mismatches)}")
        return df.select(*self.schema.names)


APPOINTMENTS = TableSpec(
    "appointments",
    build_schema(
        cita=TEXT,
        hora_inicio=TEXT,
        hora_fin=TEXT,
        duracion_cita=TEXT,
        estado=TEXT,
        paciente=TEXT,
        telefono=TEXT,
        profesional=TEXT,
        gabinete=TEXT,
        tratamiento=TEXT,
        tipo_de_cita=TEXT,
        observaciones=TEXT,
    ),
    export_name="citas",
)

INVOICES = TableSpec(
    "invoices",
    build_schema(
        id_factura=TEXT,
        fecha_factura=TEXT,
        id_paciente=BIGINT,
        nif=TEXT,
        localidad=TEXT,
        cp=INT,
        pais=TEXT,
        tratamiento=TEXT,
        fecha_tratamiento=TEXT,
        dias_hasta_facturacion=INT,
        profesional=TEXT,
        metodo_de_pago=TEXT,
        importe=MONEY,
        importe_iva=MONEY,
    ),
    export_name="facturas",
)

PAYMENTS = TableSpec(
    "payments",
    build_schema(
        id_cobro=BIGINT,
        fecha_cobro=TEXT,
        id_paciente=BIGINT,
        cobro_tratamiento=TEXT,
        metodo_de_pago=TEXT,
        tratamiento=TEXT,
        fecha_tratamiento=TEXT,
        facturado=TEXT,
        pago_completo=TEXT,
        pago_pendiente=TEXT,
        profesional=TEXT,
        total_cobro=TEXT,
    ),
    export_name="cobros",
)

PATIENTS = TableSpec(
    "patients",
    build_schema(
        id_paciente=TEXT,
        fecha_nacimiento=TEXT,
        edad=TEXT,
        calle=TEXT,
        localidad=TEXT,
        cp=TEXT,
        pais=TEXT,
        movil=TEXT,
        sexo=TEXT,
        fecha_alta=TEXT,
    ),
    export_name="pacientes",
)

QUOTATIONS = TableSpec(
    "quotations",
    build_schema(
        id_presupuesto=TEXT,
        nombre_presupuesto=TEXT,
        id_paciente=TEXT,
        estado_presupuesto=TEXT,
        motivo_del_rechazo=TEXT,
        fecha_inicio=TEXT,
        estado=TEXT,
        tarifa=TEXT,
        vencimiento=TEXT,
        enviado=TEXT,
        cobro_total=TEXT,
        cobro_total_iva=TEXT,
    ),
    export_name="presupuestos",
)

TREATMENTS = TableSpec(
    "treatments",
    build_schema(
        id_tratamiento=TEXT,
        id_paciente=TEXT,
        dientes=TEXT,
        nro_dientes=TEXT,
        fecha_inicio=TEXT,
        fecha_fin=TEXT,
        profesional=TEXT,
        estado_tratamiento=TEXT,
    ),
    export_name="tratamientos",
)

PROFESSIONALS = TableSpec(
    "professionals",
    build_schema(nombre_profesional=TEXT, especialidad=TEXT),
    export_name="profesionales",
)

# The legacy tables have typed columns and arrive in numbered batches; `lote` is the batch number.
LEGACY_INVOICES = TableSpec(
    "legacy_invoices",
    build_schema(
        id_factura=TEXT,
        fecha_factura=TIMESTAMP,
        id_paciente=TEXT,
        nif=TEXT,
        localidad=TEXT,
        cp=TEXT,
        pais=TEXT,
        id_tratamiento=TEXT,
        nombre_tratamiento=TEXT,
        profesional=TEXT,
        metodo_de_pago=TEXT,
        importe=LEDGER_MONEY,
        importe_iva=LEDGER_MONEY,
        lote=INT,
    ),
)

LEGACY_PAYMENTS = TableSpec(
    "legacy_payments",
    build_schema(
        id_cobro=BIGINT,
        fecha_cobro=TIMESTAMP,
        id_paciente=BIGINT,
        cobro_tratamiento=LEDGER_MONEY,
        metodo_de_pago=TEXT,
        id_tratamiento=BIGINT,
        nombre_tratamiento=TEXT,
        pago_pendiente=LEDGER_MONEY,
        profesional=TEXT,
        total_cobro=LEDGER_MONEY,
        lote=INT,
    ),
)

LEGACY_TREATMENTS = TableSpec(
    "legacy_treatments",
    build_schema(
        id_registro_interno=BIGINT,
        id_tratamiento=TEXT,
        nombre_tratamiento=TEXT,
        nro_dientes=INT,
        fecha_inicio=TIMESTAMP,
        fecha_fin=TIMESTAMP,
        profesional=TEXT,
        estado_tratamiento=TEXT,
        lote=INT,
    ),
)

LEGACY_APPOINTMENTS = TableSpec(
    "legacy_appointments",
    build_schema(
        id_cita=TEXT,
        id_paciente=TEXT,
        profesional=TEXT,
        id_tratamiento=TEXT,
        fecha_cita=TIMESTAMP,
        estado=TEXT,
        lote=INT,
    ),
)

SILVER_TABLE_SPECS = (
    APPOINTMENTS,
    INVOICES,
    PAYMENTS,
    PATIENTS,
    QUOTATIONS,
    TREATMENTS,
    PROFESSIONALS,
)
LEGACY_TABLE_SPECS = (
    LEGACY_INVOICES,
    LEGACY_PAYMENTS,
    LEGACY_TREATMENTS,
    LEGACY_APPOINTMENTS,
)
TABLE_SPECS = {spec.name: spec for spec in SILVER_TABLE_SPECS + LEGACY_TABLE_SPECS}
