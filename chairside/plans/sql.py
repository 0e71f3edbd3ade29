"""DuckDB SQL queries that reproduce each end-to-end job's summary from the input tables."""

from chairside.functions import sql
from chairside.kpis import sql as kpis
from chairside.ledger import sql as ledger
from chairside.warehouse import sql as warehouse

WAREHOUSE_CONTROL_TOTALS = sql.union_all(
    [
        f"SELECT '{name}' AS table_name, count(*) AS row_count, {sql.total(amount)} AS amount FROM ({query})"
        for name, query, amount in (
            ("citas_gold", warehouse.CLEAN_APPOINTMENTS, "NULL"),
            ("cobros_gold", warehouse.CLEAN_PAYMENTS, "total_cobro"),
            ("facturas_gold", warehouse.CLEAN_INVOICES, "importe"),
            ("pacientes_gold", warehouse.CLEAN_PATIENTS, "NULL"),
            ("presupuestos_gold", warehouse.CLEAN_QUOTES, "NULL"),
            ("profesionales_gold", warehouse.CLEAN_PROFESSIONALS, "NULL"),
            ("tratamientos_gold", warehouse.CLEAN_TREATMENTS, "NULL"),
            ("dim_paciente", warehouse.DIM_PATIENT, "NULL"),
            ("dim_profesional", warehouse.DIM_PROFESSIONAL, "NULL"),
            ("dim_tratamiento", warehouse.DIM_TREATMENT, "NULL"),
            ("dim_tratamiento_fact", warehouse.DIM_TREATMENT_LABEL, "NULL"),
            ("dim_fecha", warehouse.DIM_DATE, "NULL"),
            ("fact_facturacion", warehouse.FACT_INVOICES, "ingreso"),
            ("fact_cobros", warehouse.FACT_PAYMENTS, "ingreso"),
        )
    ]
)

VIEW_CONTROL_TOTALS = sql.union_all(
    [
        f"SELECT '{name}' AS view_name, count(*) AS row_count, {sql.total(column)} AS total FROM ({query})"
        for name, query, column in (
            ("vw_facturacion_total", kpis.REVENUE_TOTALS, "facturacion_total"),
            ("vw_facturacion_mensual", kpis.MONTHLY_REVENUE, "facturacion"),
            ("vw_ingreso_medio_paciente", kpis.REVENUE_PER_PATIENT, "total_ingresos"),
            ("vw_ingreso_medio_cita", kpis.REVENUE_TOTALS, "ticket_medio"),
            ("vw_ventas_tratamiento", kpis.TREATMENT_SALES, "ingresos"),
            ("vw_tasa_aceptacion", kpis.QUOTE_ACCEPTANCE, "tasa_aceptacion"),
            ("vw_estado_citas", kpis.APPOINTMENT_STATUS_SHARE, "total"),
            ("vw_pacientes_nuevos", kpis.NEW_PATIENTS_BY_MONTH, "nuevos_pacientes"),
            ("vw_dias_facturacion", kpis.BILLING_DELAY, "media_dias"),
            (
                "vw_ticket_medio_profesional",
                kpis.REVENUE_BY_PROFESSIONAL,
                "ticket_medio",
            ),
            ("vw_facturacion_profesional", kpis.REVENUE_BY_PROFESSIONAL, "facturacion"),
        )
    ]
)

_MONTH = "printf('%04d-%02d', anio, mes)"
_ORDER_BY_VALUE = "value DESC NULLS LAST, label NULLS LAST"
_ANALYSES = (
    (kpis.REVENUE_TOTALS, "NULL", "facturacion_total", _ORDER_BY_VALUE),
    (kpis.MONTHLY_REVENUE, _MONTH, "facturacion", "label"),
    (kpis.MONTHLY_REVENUE, _MONTH, "facturacion", _ORDER_BY_VALUE),
    (kpis.TOP_PATIENTS_BY_SPEND, "nombre_paciente", "total_gastado", _ORDER_BY_VALUE),
    (kpis.TOP_RECURRING_PATIENTS, "nombre_paciente", "num_cobros", _ORDER_BY_VALUE),
    (kpis.ACTIVE_PATIENTS_BY_MONTH, _MONTH, "pacientes_activos", "label"),
    (kpis.TREATMENT_SALES, "tratamiento_limpio", "ingresos", _ORDER_BY_VALUE),
    (kpis.TREATMENT_SALES, "tratamiento_limpio", "ticket_medio", _ORDER_BY_VALUE),
    (kpis.COLLECTIONS_BY_PROFESSIONAL, "profesional", "total_cobrado", _ORDER_BY_VALUE),
    (kpis.REVENUE_PER_PATIENT, "nombre_paciente", "total_ingresos", _ORDER_BY_VALUE),
    (kpis.REVENUE_TOTALS, "NULL", "ticket_medio", _ORDER_BY_VALUE),
    (kpis.APPOINTMENT_STATUS_SHARE, "estado", "porcentaje", _ORDER_BY_VALUE),
    (kpis.BILLING_DELAY_RANGE, "NULL", "media_redondeada", _ORDER_BY_VALUE),
    (kpis.COLLECTIONS_BY_PAYMENT_METHOD, "metodo_de_pago", "total", _ORDER_BY_VALUE),
)

REPORT_OVERVIEW = sql.union_all([f"""
        SELECT {query_no} AS query_no, row_number() OVER (ORDER BY {order_by}) AS position, *
        FROM (SELECT {label}::VARCHAR AS label, {value}::DECIMAL(28, 2) AS value FROM ({query}))
        """ for query_no, (query, label, value, order_by) in enumerate(_ANALYSES, 1)])

_IS_ORPHAN = """
(id_paciente IS NOT NULL AND id_paciente NOT IN (SELECT id_paciente FROM dim_paciente))
OR (id_tratamiento IS NOT NULL AND id_tratamiento NOT IN (SELECT id_tratamiento FROM dim_tratamiento))
OR (id_profesional IS NOT NULL AND id_profesional NOT IN (SELECT nombre_profesional FROM dim_profesional))
"""

LEDGER_STAR_SUMMARY = f"""
WITH dim_paciente AS ({ledger.MERGED_PATIENTS}), dim_tratamiento AS ({ledger.MERGED_TREATMENTS}),
     dim_profesional AS ({ledger.MERGED_PROFESSIONALS}), dim_tiempo AS ({ledger.OBSERVED_DATES})
SELECT 'dim_citas' AS table_name, count(*) AS row_count, count(*) FILTER ({_IS_ORPHAN}) AS orphan_rows
FROM ({ledger.MERGED_APPOINTMENTS})
UNION ALL
SELECT 'fact_ledger', count(*),
       count(*) FILTER ({_IS_ORPHAN} OR fecha_evento NOT IN (SELECT fecha FROM dim_tiempo))
FROM ({ledger.LEDGER})
UNION ALL SELECT 'dim_paciente', count(*), 0 FROM dim_paciente
UNION ALL SELECT 'dim_tratamiento', count(*), 0 FROM dim_tratamiento
UNION ALL SELECT 'dim_profesional', count(*), 0 FROM dim_profesional
UNION ALL SELECT 'dim_tiempo', count(*), 0 FROM dim_tiempo
"""

_LEGACY_NAME = "string_split(nombre_tratamiento, ' - ')[1]"

BRANCH_ACTIVITY = f"""
WITH history (day, patient, name, booked, invoiced, paid) AS (
    SELECT fecha_cita, paciente, {sql.extract_treatment_name("tratamiento")}, 1, NULL, NULL
    FROM ({warehouse.CLEAN_APPOINTMENTS})
    UNION ALL
    SELECT fecha_factura, id_paciente::VARCHAR, {sql.extract_treatment_name("tratamiento")}, NULL, importe, NULL
    FROM ({warehouse.CLEAN_INVOICES})
    UNION ALL
    SELECT fecha_cobro, id_paciente::VARCHAR, {sql.extract_treatment_name("tratamiento")}, NULL, NULL, total_cobro
    FROM ({warehouse.CLEAN_PAYMENTS}) WHERE total_cobro > 0
    UNION ALL
    SELECT fecha_cita, id_paciente, {_LEGACY_NAME}, 1, NULL, NULL
    FROM ({ledger.MERGED_APPOINTMENTS}) LEFT JOIN ({ledger.MERGED_TREATMENTS}) USING (id_tratamiento)
    UNION ALL
    SELECT fecha_factura::DATE, id_paciente, {_LEGACY_NAME}, NULL, importe, NULL
    FROM legacy_invoices WHERE id_factura IS NOT NULL AND fecha_factura IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id_factura ORDER BY lote DESC, fecha_factura DESC, importe DESC, id_paciente, nombre_tratamiento
    ) = 1
    UNION ALL
    SELECT fecha_cobro::DATE, id_paciente::VARCHAR, {_LEGACY_NAME}, NULL, NULL, total_cobro
    FROM legacy_payments WHERE total_cobro > 0
)
SELECT {sql.month_start("day")} AS month_start, {sql.normalize_text("name")} AS treatment, count(booked) AS appointments,
       {sql.total_or_zero("invoiced")} AS billed, {sql.total_or_zero("paid")} AS collected,
       count(DISTINCT {sql.patient_key("patient")}) AS patients
FROM history
GROUP BY 1, 2
"""
