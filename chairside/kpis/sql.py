"""Reference DuckDB SQL for each KPI query, run against the silver tables."""

from chairside.functions import sql
from chairside.warehouse.sql import (
    CLEAN_APPOINTMENTS,
    CLEAN_PAYMENTS,
    CLEAN_QUOTES,
    DATED_VISITS,
    DESCRIBED_INVOICES,
    DIM_PATIENT,
    STAFF_NAMES,
)

_REVENUE = sql.total("importe")
_TICKET = sql.mean("importe")
_DATED_INVOICES = (
    f"SELECT * FROM ({DESCRIBED_INVOICES}) WHERE fecha_factura IS NOT NULL"
)
_YEAR_AND_MONTH = (
    "year(month_start)::INTEGER AS anio, month(month_start)::INTEGER AS mes"
)
_MONTH_SERIES = "unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE"
_FIRST_MONTHS = f"""
SELECT paciente, {sql.month_start("min(fecha_cita)")} AS month_start FROM ({CLEAN_APPOINTMENTS}) GROUP BY ALL
"""

REVENUE_TOTALS = (
    f"SELECT {_REVENUE} AS facturacion_total, {_TICKET} AS ticket_medio FROM invoices"
)

MONTHLY_REVENUE = f"""
SELECT {_YEAR_AND_MONTH}, {sql.month_name("mes")} AS nombre_mes, {_REVENUE} AS facturacion,
       rank() OVER (ORDER BY sum(importe) DESC NULLS LAST)::INTEGER AS revenue_rank
FROM ({_DATED_INVOICES})
GROUP BY month_start
ORDER BY month_start
"""

BEST_MONTHS = f"SELECT anio, mes, facturacion FROM ({MONTHLY_REVENUE}) ORDER BY revenue_rank, anio, mes"

REVENUE_GROWTH = f"""
WITH dated AS ({_DATED_INVOICES}), months AS (
    SELECT month_start, {sql.total_or_zero("importe")} AS revenue,
           lag(revenue) OVER (ORDER BY month_start) AS previous
    FROM (SELECT {_MONTH_SERIES} AS month_start FROM dated) LEFT JOIN dated USING (month_start)
    GROUP BY month_start
)
SELECT month_start, revenue, (revenue - previous)::DECIMAL(28, 2) AS change,
       {sql.percentage("revenue - previous", "previous")} AS change_pct
FROM months
"""

REVENUE_BY_FOUR_MONTHS = f"""
SELECT year(month_start)::INTEGER AS anio, ((month(month_start) + 3) // 4)::INTEGER AS cuatrimestre,
       {_REVENUE} AS facturacion
FROM ({_DATED_INVOICES})
GROUP BY ALL
"""

REVENUE_BY_PROFESSIONAL = f"""
SELECT professional AS profesional, count(*) AS num_cobros, {_REVENUE} AS facturacion,
       {_TICKET} AS ticket_medio
FROM ({DESCRIBED_INVOICES})
WHERE professional IS NOT NULL
GROUP BY professional
ORDER BY facturacion DESC NULLS LAST
"""

COLLECTIONS_BY_PROFESSIONAL = f"""
SELECT professional AS profesional, {sql.total("total_cobro")} AS total_cobrado
FROM ({CLEAN_PAYMENTS}) p JOIN ({STAFF_NAMES}) ON staff_key = {sql.staff_key("p.profesional")}
WHERE total_cobro > 0
GROUP BY professional
ORDER BY total_cobrado DESC
"""

COLLECTIONS_BY_PAYMENT_METHOD = f"""
SELECT metodo_de_pago, {sql.total("total_cobro")} AS total
FROM ({CLEAN_PAYMENTS})
WHERE total_cobro > 0
GROUP BY ALL
ORDER BY total DESC
"""

TREATMENT_SALES = f"""
SELECT treatment AS tratamiento_limpio, count(*) AS num_ventas, {_REVENUE} AS ingresos,
       {sql.percentage("sum(importe)", "sum(sum(importe)) OVER ()")} AS pct_ingresos,
       {_TICKET} AS ticket_medio
FROM ({DESCRIBED_INVOICES})
WHERE treatment IS NOT NULL
GROUP BY treatment
ORDER BY ingresos DESC NULLS LAST
"""

BEST_SELLING_TREATMENTS = f"""
SELECT tratamiento_limpio, num_ventas, ingresos FROM ({TREATMENT_SALES}) ORDER BY 3 DESC NULLS LAST, 1
"""

TICKET_BY_TREATMENT = f"""
SELECT tratamiento_limpio, num_ventas, ticket_medio FROM ({TREATMENT_SALES}) ORDER BY 3 DESC NULLS LAST, 1
"""

TREATMENT_RANKINGS = f"""
SELECT tratamiento_limpio AS treatment, num_ventas AS sales,
       rank() OVER (ORDER BY num_ventas DESC)::INTEGER AS most_sold_rank,
       rank() OVER (ORDER BY num_ventas)::INTEGER AS least_sold_rank
FROM ({TREATMENT_SALES})
"""

REVENUE_CONCENTRATION = f"""
SELECT row_number() OVER best_first::INTEGER AS k, tratamiento_limpio AS treatment, ingresos AS revenue,
       sum(ingresos) OVER best_first::DECIMAL(28, 2) AS top_revenue,
       {sql.percentage("sum(ingresos) OVER best_first", "sum(ingresos) OVER ()")} AS top_share_pct
FROM ({TREATMENT_SALES})
WHERE ingresos IS NOT NULL
WINDOW best_first AS (ORDER BY ingresos DESC, tratamiento_limpio)
"""

REVENUE_PER_PATIENT = f"""
SELECT nombre_paciente, {_REVENUE} AS total_ingresos, count(*) AS num_cobros, {_TICKET} AS ingreso_medio
FROM ({DESCRIBED_INVOICES})
WHERE nombre_paciente IS NOT NULL
GROUP BY ALL
"""

PATIENT_SPEND_RANKING = f"""
SELECT nombre_paciente, num_cobros, total_ingresos AS total_gastado, ingreso_medio
FROM ({REVENUE_PER_PATIENT})
ORDER BY 3 DESC NULLS LAST, 1
"""

TOP_PATIENTS_BY_SPEND = f"""
SELECT nombre_paciente, total_ingresos AS total_gastado, num_cobros
FROM ({REVENUE_PER_PATIENT})
ORDER BY 2 DESC NULLS LAST, 1
LIMIT 5
"""

TOP_RECURRING_PATIENTS = f"""
SELECT nombre_paciente, num_cobros, total_ingresos AS total_cobrado
FROM ({REVENUE_PER_PATIENT})
ORDER BY 2 DESC, 1
LIMIT 5
"""

ACTIVE_PATIENTS_BY_MONTH = f"""
SELECT {_YEAR_AND_MONTH}, count(DISTINCT nombre_paciente) AS pacientes_activos
FROM ({_DATED_INVOICES})
GROUP BY month_start
ORDER BY month_start
"""

PATIENT_AGE_BANDS = f"""
SELECT {sql.age_band("edad")} AS age_band, count(*) AS patients,
       {sql.percentage("count(*)", "sum(count(*)) OVER ()")} AS share_pct
FROM ({DIM_PATIENT})
GROUP BY age_band
"""

QUOTE_ACCEPTANCE = f"""
SELECT count(*) AS total_presupuestos,
       count(*) FILTER (estado = 'accepted') AS aceptados,
       count(*) FILTER (estado = 'rejected') AS rechazados,
       {sql.percentage("aceptados", "total_presupuestos")} AS tasa_aceptacion,
       {sql.mean("if(estado = 'accepted', importe_presupuesto, NULL)")} AS precio_medio_aceptados,
       {sql.mean("if(estado = 'rejected', importe_presupuesto, NULL)")} AS precio_medio_rechazados
FROM ({CLEAN_QUOTES})
"""

APPOINTMENT_STATUS_SHARE = f"""
SELECT estado, count(*) AS total,
       {sql.percentage("count(*)", "SELECT count(*) FROM appointments")} AS porcentaje
FROM appointments
GROUP BY estado
"""

APPOINTMENT_LOSS = f"""
SELECT count(*) AS booked,
       count(*) FILTER (status = 'attended') AS attended,
       count(*) FILTER (status = 'cancelled') AS cancelled,
       count(*) FILTER (status = 'no_show') AS no_show,
       cancelled + no_show AS lost,
       {sql.percentage("attended", "booked")} AS attended_pct,
       {sql.percentage("cancelled", "booked")} AS cancelled_pct,
       {sql.percentage("no_show", "booked")} AS no_show_pct,
       {sql.percentage("lost", "booked")} AS lost_pct,
       count(DISTINCT paciente) FILTER (status = 'attended' AND {sql.is_not_blank("paciente")}) AS patients_seen
FROM (SELECT paciente, {sql.normalize_text("estado")} AS status FROM appointments)
"""

# The exact counts that `approx_active_patients` estimates.
EXACT_ACTIVE_PATIENTS = sql.union_all(
    [
        f"""
        SELECT '{grain}' AS grain, {period_start}::DATE AS period_start, count(*) AS visits,
               count(DISTINCT paciente) AS patients
        FROM ({DATED_VISITS}) WHERE status = 'attended' {group_by_clause}
        """
        for grain, period_start, group_by_clause in (
            ("day", "fecha_cita", "GROUP BY 2"),
            ("month", "date_trunc('month', fecha_cita)", "GROUP BY 2"),
            ("year", "date_trunc('year', fecha_cita)", "GROUP BY 2"),
            ("all", "NULL", ""),
        )
    ]
)

NEW_PATIENTS_BY_MONTH = f"""
SELECT {_YEAR_AND_MONTH}, count(*) AS nuevos_pacientes
FROM ({_FIRST_MONTHS})
GROUP BY month_start
ORDER BY month_start NULLS LAST
"""

ACQUISITION_TREND = f"""
WITH firsts AS ({_FIRST_MONTHS}), months AS (
    SELECT month_start, count(firsts.month_start) AS new_patients
    FROM (SELECT {_MONTH_SERIES} AS month_start FROM firsts) LEFT JOIN firsts USING (month_start)
    GROUP BY month_start
)
SELECT *, new_patients - lag(new_patients) OVER (ORDER BY month_start) AS change,
       sum(new_patients) OVER ()::BIGINT AS period_total,
       {sql.ratio("sum(new_patients) OVER ()", "count(*) OVER ()")} AS monthly_mean
FROM months
"""

NEW_VS_RETURNING = f"""
WITH seen AS (
    SELECT DISTINCT paciente, {sql.month_start("fecha_cita")} AS month_start
    FROM ({CLEAN_APPOINTMENTS}) WHERE fecha_cita IS NOT NULL
)
SELECT seen.month_start,
       count(*) FILTER (seen.month_start = firsts.month_start) AS new_patients,
       count(*) FILTER (seen.month_start > firsts.month_start) AS returning_patients,
       {sql.percentage("new_patients", "count(*)")} AS new_pct,
       {sql.percentage("returning_patients", "count(*)")} AS returning_pct
FROM seen JOIN ({_FIRST_MONTHS}) firsts ON seen.paciente IS NOT DISTINCT FROM firsts.paciente
GROUP BY seen.month_start
"""

COHORT_RETENTION = f"""
WITH attended AS (SELECT * FROM ({DATED_VISITS}) WHERE status = 'attended'), cohorts AS (
    SELECT paciente, {sql.month_start("min(fecha_cita)")} AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM attended GROUP BY paciente
)
SELECT cohort_month, date_diff('month', cohort_month, fecha_cita)::INTEGER AS months_since, cohort_size,
       count(DISTINCT paciente) AS active_patients,
       {sql.percentage("active_patients", "cohort_size")} AS retention_pct
FROM attended JOIN cohorts USING (paciente)
GROUP BY 1, 2, 3
"""

_DELAYS = "(SELECT dias_hasta_facturacion AS delay FROM invoices)"

BILLING_DELAY = f"""
SELECT {sql.mean("delay", 1)} AS media_dias, sum(delay) / nullif(count(delay), 0) AS media_exacta,
       median(delay)::DOUBLE AS mediana_dias, min(delay) AS min_dias, max(delay) AS max_dias,
       count(*) FILTER (delay = 0) AS facturados_mismo_dia,
       {sql.percentage("facturados_mismo_dia", "count(*)")} AS pct_mismo_dia,
       count(*) FILTER (delay > 30) AS facturados_con_retraso
FROM {_DELAYS}
"""

BILLING_DELAY_RANGE = f"""
SELECT sum(delay) / nullif(count(delay), 0) AS media_dias, min(delay) AS min_dias, max(delay) AS max_dias,
       {sql.mean("delay")} AS media_redondeada
FROM {_DELAYS}
"""

_TOP_TWO = f"SELECT sum(ingresos) FROM ({TREATMENT_SALES} LIMIT 2)"

KPI_SCORECARD = f"""
SELECT (SELECT {_REVENUE} FROM invoices) AS total_revenue,
       (SELECT {sql.percentage(_TOP_TWO, "sum(ingresos)")} FROM ({TREATMENT_SALES})) AS top_two_pct,
       (SELECT tasa_aceptacion FROM ({QUOTE_ACCEPTANCE})) AS acceptance_pct,
       (SELECT lost_pct FROM ({APPOINTMENT_LOSS})) AS lost_pct,
       (SELECT count(month_start) FROM ({_FIRST_MONTHS})) AS new_patients,
       (SELECT media_redondeada FROM ({BILLING_DELAY_RANGE})) AS mean_delay_days
"""

DASHBOARD_REVENUE_CUBE = f"""
SELECT grouping(month_start, professional, treatment)::INTEGER AS level, month_start, professional, treatment,
       count(*) AS sales, {_REVENUE} AS revenue, count(DISTINCT id_paciente) AS patients
FROM ({DESCRIBED_INVOICES})
GROUP BY CUBE (month_start, professional, treatment)
HAVING sales > 0
"""

BILLING_DELAY_BY_MONTH = f"""
SELECT month_start, count(*) AS invoice_rows, {sql.mean("dias_hasta_facturacion")} AS mean_stated_days,
       {sql.mean("measured")} AS mean_measured_days,
       count(*) FILTER (dias_hasta_facturacion <> measured) AS disagreeing,
       count(*) FILTER (measured > 30) AS late
FROM (SELECT *, fecha_factura - fecha_tratamiento AS measured FROM ({_DATED_INVOICES}))
GROUP BY month_start
"""

QUOTE_REJECTION_REASONS = f"""
SELECT nullif(nullif({sql.normalize_text("motivo")}, ''), '-') AS reason, count(*) AS quotes,
       {sql.total("importe_presupuesto")} AS quoted,
       {sql.percentage("count(*)", "sum(count(*)) OVER ()")} AS quotes_pct,
       {sql.percentage("quoted", "sum(quoted) OVER ()")} AS quoted_pct
FROM ({CLEAN_QUOTES})
WHERE estado = 'rejected'
GROUP BY reason
"""
