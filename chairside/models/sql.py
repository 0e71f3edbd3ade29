"""DuckDB reference queries for each model's expected rows and the baselines it is evaluated against."""

from chairside.functions import sql
from chairside.warehouse.sql import CLEAN_APPOINTMENTS, DESCRIBED_INVOICES

SCORE_FROM_DATE = "DATE '2027-07-01'"

AGES_AND_AMOUNTS = f"SELECT age, importe FROM ({DESCRIBED_INVOICES}) WHERE age IS NOT NULL AND importe IS NOT NULL"

PATIENTS_TO_SEGMENT = f"""
SELECT nombre_paciente AS patient_id, age, count(*) AS sales, sum(importe) AS revenue
FROM ({DESCRIBED_INVOICES})
WHERE age IS NOT NULL
GROUP BY ALL
HAVING revenue > 0
"""

_HISTORICAL_LOST_RATE = f"avg(lost::INTEGER) FILTER (fecha_cita < {SCORE_FROM_DATE})"

RISK_BY_VISIT_TYPE = f"""
SELECT paciente, fecha_cita AS visit_date, hora_inicio, {sql.normalize_text("estado")} <> 'attended' AS lost,
       coalesce({_HISTORICAL_LOST_RATE} OVER (PARTITION BY tipo_de_cita), 0) AS risk,
       {_HISTORICAL_LOST_RATE} OVER () AS overall_risk
FROM ({CLEAN_APPOINTMENTS})
WHERE {sql.normalize_text("estado")} IN ('attended', 'cancelled', 'no_show')
QUALIFY fecha_cita >= {SCORE_FROM_DATE}
"""

QUOTES_TO_SCORE = f"""
SELECT id_presupuesto AS quote_id, {sql.day("fecha_inicio")} AS quote_date, lower(estado_presupuesto) AS status,
       {sql.european("cobro_total")} AS amount
FROM quotations
WHERE {sql.is_not_blank("id_presupuesto")} AND quote_date >= {SCORE_FROM_DATE}
  AND status IN ('accepted', 'rejected', 'pending')
"""

_HISTORICAL_MEAN = f"avg(importe) FILTER (fecha_factura < {SCORE_FROM_DATE})"

AMOUNT_BY_TREATMENT_MEAN = f"""
SELECT id_factura, fecha_factura AS invoice_date, treatment, importe AS actual,
       coalesce(if(treatment IS NULL, NULL, {_HISTORICAL_MEAN} OVER (PARTITION BY treatment)), {_HISTORICAL_MEAN} OVER ())
           AS prediction
FROM ({DESCRIBED_INVOICES})
WHERE importe IS NOT NULL
QUALIFY fecha_factura >= {SCORE_FROM_DATE}
"""

DAILY_DEMAND = f"SELECT fecha_cita AS visit_date, count(*) AS actual FROM ({CLEAN_APPOINTMENTS}) GROUP BY ALL"
