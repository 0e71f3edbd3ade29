"""DuckDB reference queries that compute each audit's expected result from the input tables."""

from chairside.functions import sql
from chairside.layouts import SILVER_TABLE_SPECS, TEXT

PRIMARY_KEY_VIOLATIONS = sql.union_all(
    [
        f"""
        SELECT '{table}' AS table_name, CASE WHEN {sql.is_not_blank(key)} THEN {key} END AS key_value,
               count(*) AS row_count
        FROM {table} GROUP BY 2 HAVING key_value IS NULL OR row_count > 1
        """
        for table, key in (
            ("patients", sql.patient_key("id_paciente")),
            ("professionals", sql.normalize_text("nombre_profesional")),
            ("payments", "id_cobro::VARCHAR"),
            ("quotations", "id_presupuesto"),
            ("legacy_invoices", "id_factura"),
            ("legacy_appointments", "id_cita"),
        )
    ]
)

FOREIGN_KEY_VIOLATIONS = f"""
WITH d AS (
    SELECT 'invoices' AS table_name, {sql.zero_pad("id_paciente")} AS patient, profesional, tratamiento,
           {sql.day("fecha_factura")} AS fecha
    FROM invoices
    UNION ALL
    SELECT 'payments', {sql.zero_pad("id_paciente")}, profesional, tratamiento, {sql.day("fecha_cobro")}
    FROM payments
), failing AS (
    SELECT table_name, 'patient' AS relation, patient AS value
    FROM d ANTI JOIN patients ON patient = {sql.patient_key("id_paciente")}
    UNION ALL
    SELECT table_name, 'professional', profesional
    FROM d ANTI JOIN professionals ON {sql.staff_key("profesional")} = {sql.normalize_text("nombre_profesional")}
    UNION ALL
    SELECT table_name, 'treatment', tratamiento FROM d ANTI JOIN invoices USING (tratamiento)
    UNION ALL
    SELECT table_name, 'date', fecha::VARCHAR FROM d WHERE year(fecha) NOT IN (2026, 2027)
)
SELECT *, count(*) AS row_count FROM failing WHERE value IS NOT NULL GROUP BY ALL
"""

MISSING_REQUIRED_VALUES = sql.union_all(
    [
        f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, {id_column}::VARCHAR AS row_id
        FROM {table} WHERE {column} IS NULL
        """
        for table, id_column, columns in (
            (
                "legacy_treatments",
                "id_registro_interno",
                ("nombre_tratamiento", "fecha_inicio"),
            ),
            (
                "legacy_invoices",
                "id_factura",
                ("id_factura", "fecha_factura", "id_paciente"),
            ),
            ("quotations", "id_presupuesto", ("id_presupuesto", "id_paciente")),
        )
        for column in columns
    ]
)

UNKNOWN_STATUSES = """
SELECT 'legacy_treatments' AS table_name, id_registro_interno::VARCHAR AS row_id, estado_tratamiento AS status
FROM legacy_treatments
WHERE lower(status) NOT IN ('en curso', 'finalizado', 'nuevo', 'previsto', 'cancelado', 'previo', 'pendiente')
UNION ALL
SELECT 'quotations', id_presupuesto, estado
FROM quotations
WHERE lower(estado) NOT IN ('aceptado', 'pendiente', 'rechazado', 'enviado')
"""

_TEXT_VALUES = sql.union_all(
    [
        f"""
        SELECT '{spec.name}' AS table_name, '{field.name}' AS column_name, {field.name} AS value
        FROM {spec.name}
        """
        for spec in SILVER_TABLE_SPECS
        for field in spec.schema
        if field.dataType == TEXT
    ]
)

TYPE_AND_LENGTH_VIOLATIONS = f"""
WITH texts AS (SELECT *, table_name || '.' || column_name AS place FROM ({_TEXT_VALUES})), problems AS (
    SELECT *, 'length' AS problem FROM texts
    WHERE length(value) > CASE
        WHEN place = 'appointments.observaciones' THEN 500
        WHEN place = 'appointments.tratamiento' THEN 200
        WHEN place IN ('patients.calle', 'professionals.nombre_profesional') THEN 100
        WHEN place IN ('patients.movil', 'patients.sexo') THEN 20
        WHEN place IN ('patients.id_paciente', 'patients.edad', 'patients.cp') THEN 10
        ELSE 50 END
    UNION ALL
    SELECT *, 'date' FROM texts
    WHERE {sql.is_not_blank("value")} AND CASE
        WHEN column_name = 'cita' THEN {sql.parse_appointment_date("value")} IS NULL
        WHEN starts_with(column_name, 'fecha_') OR column_name = 'vencimiento' THEN {sql.day("value")} IS NULL
        END
    UNION ALL
    SELECT *, 'number' FROM texts
    WHERE {sql.is_not_blank("value")} AND CASE
        WHEN place = 'patients.edad' THEN {sql.whole("value", "INTEGER")} IS NULL
        WHEN place = 'quotations.id_presupuesto' THEN {sql.whole("value")} IS NULL
        WHEN place = 'payments.total_cobro' THEN {sql.parse_dot_decimal("value")} IS NULL
        WHEN starts_with(place, 'quotations.cobro_total') THEN {sql.european("value")} IS NULL
        END
)
SELECT table_name, column_name, problem, value, count(*) AS row_count FROM problems GROUP BY ALL
"""
