"""DuckDB SQL definitions of the warehouse tables over the silver layer. IDs with no defined ordering are omitted."""

from chairside.functions import sql

CLEAN_APPOINTMENTS = f"""
SELECT {sql.parse_appointment_date("cita")} AS fecha_cita, hora_inicio, hora_fin, duracion_cita, estado, paciente,
       telefono, lower(profesional) AS profesional, gabinete, tratamiento, tipo_de_cita,
       observaciones AS observacion
FROM appointments
"""

CLEAN_PAYMENTS = f"""
SELECT id_cobro, {sql.day("fecha_cobro")} AS fecha_cobro, {sql.day("fecha_tratamiento")} AS fecha_tratamiento,
       id_paciente, tratamiento, metodo_de_pago, facturado, pago_completo, pago_pendiente,
       lower(profesional) AS profesional, {sql.parse_dot_decimal("total_cobro")} AS total_cobro
FROM payments
WHERE {sql.parse_dot_decimal("payments.total_cobro")} IS NOT NULL
"""

CLEAN_INVOICES = f"""
SELECT id_factura, {sql.day("fecha_factura")} AS fecha_factura,
       {sql.day("fecha_tratamiento")} AS fecha_tratamiento, id_paciente, nif, localidad, cp, tratamiento,
       dias_hasta_facturacion, lower(profesional) AS profesional, metodo_de_pago AS metodo_pago,
       importe, importe_iva
FROM invoices
"""

CLEAN_QUOTES = f"""
SELECT {sql.whole("id_presupuesto")} AS id_presupuesto, nombre_presupuesto, id_paciente,
       lower(estado_presupuesto) AS estado, motivo_del_rechazo AS motivo,
       {sql.day("fecha_inicio")} AS fecha_presupuesto, {sql.day("vencimiento")} AS fecha_vencimiento,
       {sql.european("cobro_total")} AS importe_presupuesto,
       {sql.european("cobro_total_iva")} AS importe_presupuesto_iva
FROM quotations
WHERE {sql.is_not_blank("quotations.id_presupuesto")}
"""

CLEAN_PROFESSIONALS = f"""
SELECT row_number() OVER (ORDER BY p.nombre_profesional NULLS LAST, p.especialidad NULLS LAST)
           AS id_profesional,
       {sql.trimmed("nombre_profesional")} AS nombre_profesional,
       {sql.trimmed("especialidad")} AS especialidad
FROM professionals p
"""

CLEAN_TREATMENTS = f"""
SELECT id_tratamiento, id_paciente, dientes, nro_dientes, {sql.day("fecha_inicio")} AS fecha_inicio,
       {sql.day("fecha_fin")} AS fecha_fin, lower(profesional) AS profesional,
       lower(estado_tratamiento) AS estado_tratamiento
FROM treatments
"""

CLEAN_PATIENTS = f"""
SELECT {sql.zero_pad("id_paciente")} AS id_paciente, {sql.day("fecha_nacimiento")} AS fecha_nacimiento,
       {sql.whole("edad", "INTEGER")} AS edad, {sql.trimmed("calle")} AS calle,
       upper({sql.trimmed("localidad")}) AS localidad, cp, pais, movil, {sql.normalize_text("sexo")} AS sexo,
       {sql.day("fecha_alta")} AS fecha_alta
FROM patients
WHERE {sql.is_not_blank("patients.id_paciente")}
"""

DIM_PATIENT = f"""
SELECT row_number() OVER (ORDER BY nombre_paciente) AS id_paciente_sk, *
FROM (
    SELECT id_paciente AS nombre_paciente, max(movil) AS telefono, max(edad) AS edad, max(sexo) AS sexo,
           max(localidad) AS localidad, max(COLUMNS('^fecha_'))
    FROM ({CLEAN_PATIENTS})
    GROUP BY ALL
)
"""

DIM_PROFESSIONAL = f"""
SELECT id_profesional AS id_profesional_sk, id_profesional, nombre_profesional AS nombre_completo,
       especialidad AS tipo_profesional
FROM ({CLEAN_PROFESSIONALS})
"""

DIM_TREATMENT = """
SELECT row_number() OVER (ORDER BY id_tratamiento NULLS LAST) AS id_tratamiento_sk, id_tratamiento,
       max(dientes) AS tipo_dientes, max(nro_dientes) AS numero_dientes,
       max(lower(estado_tratamiento)) AS estado_tratamiento
FROM treatments
GROUP BY id_tratamiento
"""

DIM_TREATMENT_LABEL = f"""
SELECT row_number() OVER (ORDER BY tratamiento NULLS LAST) AS id_tratamiento_fact_sk,
       tratamiento AS tratamiento_raw, {sql.extract_treatment_name("tratamiento")} AS tratamiento_limpio
FROM invoices
GROUP BY tratamiento
"""

DIM_DATE = f"""
WITH years AS (
    SELECT unnest([2026, 2027]) AS y
    UNION SELECT year(fecha_factura) FROM ({CLEAN_INVOICES})
    UNION SELECT year(fecha_cobro) FROM ({CLEAN_PAYMENTS}) WHERE total_cobro > 0
), days AS (
    SELECT unnest(range(make_date(min(y), 1, 1), make_date(max(y) + 1, 1, 1), INTERVAL 1 DAY))::DATE AS fecha
    FROM years
)
SELECT fecha, year(fecha)::INTEGER AS anio, quarter(fecha)::INTEGER AS trimestre,
       month(fecha)::INTEGER AS mes, day(fecha)::INTEGER AS dia, {sql.month_name("mes")} AS nombre_mes,
       {sql.weekday_name("fecha")} AS nombre_dia, week(fecha)::INTEGER AS semana
FROM days
"""

_FACT_KEYS = f"""
(SELECT id_paciente_sk FROM ({DIM_PATIENT}) WHERE nombre_paciente = {sql.zero_pad("d.id_paciente")})
    AS id_paciente_sk,
(SELECT min(id_profesional_sk) FROM ({DIM_PROFESSIONAL})
 WHERE lower(nombre_completo) = {sql.staff_key("d.profesional")}) AS id_profesional_sk,
(SELECT id_tratamiento_fact_sk FROM ({DIM_TREATMENT_LABEL}) WHERE tratamiento_raw = d.tratamiento)
    AS id_tratamiento_fact_sk
"""

FACT_INVOICES = f"""
SELECT {_FACT_KEYS}, fecha_factura AS fecha, importe AS ingreso, importe_iva, metodo_pago
FROM ({CLEAN_INVOICES}) d
"""

FACT_PAYMENTS = f"""
SELECT {_FACT_KEYS}, fecha_cobro AS fecha, total_cobro AS ingreso, metodo_de_pago
FROM ({CLEAN_PAYMENTS}) d
WHERE total_cobro > 0
"""

STAFF_NAMES = f"""
SELECT {sql.normalize_text("nombre_profesional")} AS staff_key,
       {sql.trimmed("min(nombre_profesional)")} AS professional
FROM professionals
GROUP BY ALL
"""

# Invoice rows enriched with the KPI grouping columns; unmatched lookups yield null.
DESCRIBED_INVOICES = f"""
SELECT i.*, {sql.month_start("fecha_factura")} AS month_start,
       {sql.extract_treatment_name("tratamiento")} AS treatment, nombre_paciente, edad AS age, professional
FROM ({CLEAN_INVOICES}) i
LEFT JOIN ({DIM_PATIENT}) ON nombre_paciente = {sql.zero_pad("id_paciente")}
LEFT JOIN ({STAFF_NAMES}) ON staff_key = {sql.staff_key("profesional")}
"""

# Appointments that have a patient and a date, with their status normalized.
DATED_VISITS = f"""
SELECT paciente, fecha_cita, {sql.normalize_text("estado")} AS status
FROM ({CLEAN_APPOINTMENTS})
WHERE {sql.is_not_blank("paciente")} AND fecha_cita IS NOT NULL
"""
