"""DuckDB SQL for the expected contents of each incremental table after all loads, without the ledger surrogate key."""

from chairside.functions import sql

MERGED_PATIENTS = """
SELECT DISTINCT ON (id_paciente) id_paciente, nif, localidad, cp, pais
FROM (SELECT * FROM legacy_invoices UNION ALL BY NAME SELECT id_paciente FROM quotations)
WHERE id_paciente IS NOT NULL
ORDER BY lote, nif, localidad, cp, pais
"""

MERGED_TREATMENTS = """
SELECT DISTINCT ON (id_tratamiento) id_tratamiento, nombre_tratamiento
FROM (SELECT *, 1 AS feed FROM legacy_treatments UNION ALL BY NAME SELECT *, 2 AS feed FROM legacy_invoices)
WHERE id_tratamiento IS NOT NULL AND nombre_tratamiento IS NOT NULL
ORDER BY lote, feed, nombre_tratamiento
"""

MERGED_PROFESSIONALS = """
SELECT profesional AS nombre_profesional, min(lote) AS lote
FROM (
    SELECT profesional, lote FROM legacy_treatments
    UNION ALL SELECT profesional, lote FROM legacy_invoices
    UNION ALL SELECT profesional, lote FROM legacy_payments
)
WHERE profesional IS NOT NULL
GROUP BY profesional
"""

OBSERVED_DATES = f"""
SELECT fecha, day(fecha)::INTEGER AS dia, week(fecha)::INTEGER AS semana, month(fecha)::INTEGER AS mes,
       year(fecha)::INTEGER AS anio, quarter(fecha)::INTEGER AS trimestre, (mes + 3) // 4 AS cuatrimestre,
       {sql.weekday_name("fecha")} AS dia_semana_texto, {sql.month_name("mes")} AS mes_texto
FROM (
    SELECT fecha_inicio::DATE AS fecha FROM legacy_treatments
    UNION SELECT fecha_factura::DATE FROM legacy_invoices
    UNION SELECT fecha_cobro::DATE FROM legacy_payments
    UNION SELECT {sql.day("fecha_inicio")} FROM quotations
)
WHERE fecha IS NOT NULL
"""

MERGED_APPOINTMENTS = """
SELECT DISTINCT ON (id_cita) id_cita, id_paciente, profesional AS id_profesional, id_tratamiento,
       fecha_cita::DATE AS fecha_cita, estado AS estado_cita
FROM legacy_appointments
WHERE id_cita IS NOT NULL
ORDER BY lote, 2, 3, 4, 5, 6
"""

LEDGER = f"""
WITH documents AS (
    SELECT 'Factura' AS tipo_registro, id_factura AS document, lote, fecha_factura::DATE AS fecha_evento,
           id_paciente, id_tratamiento, profesional AS id_profesional, id_factura AS id_factura_ref,
           importe AS importe_facturado, importe_iva AS iva_facturado, 0 AS importe_cobrado,
           0 AS pago_pendiente_actual, 0 AS monto_presupuestado
    FROM legacy_invoices
    UNION ALL BY NAME
    SELECT 'Cobro' AS tipo_registro, id_cobro::VARCHAR AS document, lote, fecha_cobro::DATE AS fecha_evento,
           {sql.zero_pad("id_paciente")} AS id_paciente, {sql.zero_pad("id_tratamiento", 3)} AS id_tratamiento,
           profesional AS id_profesional, id_cobro AS id_cobro_ref, total_cobro AS importe_cobrado,
           pago_pendiente AS pago_pendiente_actual, metodo_de_pago AS metodo_pago, 0 AS importe_facturado,
           0 AS iva_facturado, 0 AS monto_presupuestado
    FROM legacy_payments
    UNION ALL BY NAME
    SELECT 'Presupuesto' AS tipo_registro, id_presupuesto AS document,
           {sql.day("fecha_inicio")} AS fecha_evento, id_paciente, id_presupuesto AS id_presupuesto_ref,
           {sql.european("cobro_total", 12)} AS monto_presupuestado, estado AS estado_presupuesto,
           enviado AS es_enviado, 0 AS importe_facturado, 0 AS iva_facturado, 0 AS importe_cobrado,
           0 AS pago_pendiente_actual
    FROM quotations
)
SELECT DISTINCT ON (tipo_registro, document)
       fecha_evento, id_paciente, id_tratamiento, id_profesional, id_factura_ref, importe_facturado,
       iva_facturado, id_cobro_ref, importe_cobrado, pago_pendiente_actual, metodo_pago, id_presupuesto_ref,
       monto_presupuestado, estado_presupuesto, es_enviado, tipo_registro
FROM documents
WHERE {sql.is_not_blank("document")} AND fecha_evento IS NOT NULL
ORDER BY lote, fecha_evento, id_paciente, id_tratamiento, id_profesional, importe_facturado, iva_facturado,
         importe_cobrado, pago_pendiente_actual, metodo_pago, monto_presupuestado, estado_presupuesto,
         es_enviado
"""

LATE_MONTH_CHANGES = f"""
WITH usable AS (
    SELECT *, {sql.month_start("fecha_factura")} AS month_start
    FROM legacy_invoices WHERE id_factura IS NOT NULL AND fecha_factura IS NOT NULL
), states AS (
    SELECT DISTINCT ON (state, id_factura) *
    FROM (SELECT 'before' AS state, * FROM usable WHERE lote <= 11 UNION ALL SELECT 'after', * FROM usable)
    ORDER BY lote DESC, fecha_factura DESC, importe DESC NULLS LAST
)
SELECT month_start, count(*) FILTER (state = 'before') AS invoices_before,
       {sql.total_or_zero("if(state = 'before', importe, 0)")} AS revenue_before,
       count(*) FILTER (state = 'after') AS invoices_after,
       {sql.total_or_zero("if(state = 'after', importe, 0)")} AS revenue_after
FROM states
GROUP BY month_start
"""
