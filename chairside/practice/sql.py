"""Brute-force DuckDB reference queries for the operational reports, over the silver tables."""

from chairside.functions import sql
from chairside.kpis.sql import TREATMENT_SALES
from chairside.warehouse.sql import (
    CLEAN_APPOINTMENTS,
    CLEAN_INVOICES,
    CLEAN_PATIENTS,
    CLEAN_PAYMENTS,
    CLEAN_QUOTES,
    DATED_VISITS,
    DESCRIBED_INVOICES,
    DIM_PATIENT,
)

_PATIENT_APPOINTMENTS = (
    f"({CLEAN_APPOINTMENTS}) WHERE {sql.patient_key('paciente')} = p.nombre_paciente"
)
_MATCHES_PATIENT = f"{sql.patient_key('id_paciente')} = p.nombre_paciente"
_STATUS = sql.normalize_text("estado")

PATIENT_ACCOUNT_SUMMARY = f"""
SELECT *, (billed - collected + refunded)::DECIMAL(28, 2) AS balance
FROM (
    SELECT nombre_paciente AS patient_id,
           (SELECT count(*) FROM {_PATIENT_APPOINTMENTS} AND {_STATUS} = 'attended') AS visits,
           (SELECT count(*) FROM {_PATIENT_APPOINTMENTS} AND {_STATUS} IN ('cancelled', 'no_show')) AS lost,
           (SELECT max(fecha_cita) FROM {_PATIENT_APPOINTMENTS} AND {_STATUS} = 'attended') AS last_visit,
           (SELECT count(*) FROM ({CLEAN_QUOTES}) WHERE {_MATCHES_PATIENT} AND estado = 'accepted') AS accepted_quotes,
           (SELECT {sql.total_or_zero("importe")} FROM invoices WHERE {_MATCHES_PATIENT}) AS billed,
           (SELECT {sql.total_or_zero("greatest(total_cobro, 0)")} FROM ({CLEAN_PAYMENTS}) WHERE {_MATCHES_PATIENT})
               AS collected,
           (SELECT {sql.total_or_zero("greatest(-total_cobro, 0)")} FROM ({CLEAN_PAYMENTS}) WHERE {_MATCHES_PATIENT})
               AS refunded
    FROM ({DIM_PATIENT}) p
)
"""

MONTHLY_QUOTED_BILLED_COLLECTED = f"""
WITH documents AS (
    SELECT fecha_presupuesto AS fecha, importe_presupuesto AS price, estado FROM ({CLEAN_QUOTES})
    UNION ALL BY NAME
    SELECT fecha_factura AS fecha, importe FROM ({CLEAN_INVOICES})
    UNION ALL BY NAME
    SELECT {sql.day("fecha_cobro")} AS fecha, {sql.parse_dot_decimal("total_cobro")} AS paid FROM payments
)
SELECT {sql.month_start("fecha")} AS month_start, {sql.total_or_zero("price")} AS quoted,
       {sql.total_or_zero("if(estado = 'accepted', price, 0)")} AS accepted,
       {sql.total_or_zero("importe")} AS billed, {sql.total_or_zero("paid")} AS net_collected,
       sum(billed - net_collected) OVER (ORDER BY month_start)::DECIMAL(28, 2) AS outstanding
FROM documents
WHERE fecha IS NOT NULL
GROUP BY month_start
"""

PATIENT_RECALL_LIST = f"""
WITH visits AS (
    SELECT {sql.zero_pad("paciente")} AS patient_id, fecha_cita, status,
           max(fecha_cita) FILTER (status = 'attended') OVER () AS today
    FROM ({DATED_VISITS})
)
SELECT patient_id, max(fecha_cita) AS last_visit, min(today - fecha_cita)::INTEGER AS days_since,
       any_value(telefono) AS phone
FROM visits LEFT JOIN ({DIM_PATIENT}) ON nombre_paciente = patient_id
WHERE status = 'attended'
  AND patient_id NOT IN (SELECT patient_id FROM visits WHERE status = 'scheduled' AND fecha_cita >= today)
GROUP BY patient_id
HAVING days_since > 180
"""

LOST_APPOINTMENT_REBOOKING = f"""
WITH visits AS ({DATED_VISITS})
SELECT lost.paciente AS patient_id, lost.fecha_cita AS lost_date, lost.status,
       kept.fecha_cita AS next_visit, (kept.fecha_cita - lost.fecha_cita)::INTEGER AS wait_days
FROM (SELECT * FROM visits WHERE status IN ('cancelled', 'no_show')) lost
ASOF LEFT JOIN (SELECT * FROM visits WHERE status = 'attended') kept
    ON lost.paciente = kept.paciente AND lost.fecha_cita <= kept.fecha_cita
"""

ROOM_OCCUPANCY = f"""
WITH slots AS (
    SELECT gabinete AS room, fecha_cita AS visit_date, {sql.minute("hora_inicio")} AS opens,
           {sql.minute("hora_fin")} AS closes
    FROM ({CLEAN_APPOINTMENTS})
    WHERE {sql.is_not_blank("gabinete")} AND fecha_cita IS NOT NULL AND {_STATUS} IS DISTINCT FROM 'cancelled'
), minutes AS (
    SELECT room, visit_date, m, count(*) AS depth, count(*) FILTER (m = opens) AS starting
    FROM (SELECT *, unnest(range(opens, closes)) AS m FROM slots)
    GROUP BY room, visit_date, m
)
SELECT room, visit_date, sum(starting)::BIGINT AS slots, sum(depth)::BIGINT AS booked_minutes,
       count(*)::INTEGER AS busy_minutes, (max(m) - min(m) + 1 - count(*))::INTEGER AS idle_minutes,
       max(depth) AS peak_overlap
FROM minutes
GROUP BY ALL
"""

QUOTE_TO_INVOICE_CONVERSION = f"""
WITH quotes AS (
    SELECT id_presupuesto AS quote_id, {sql.patient_key("id_paciente")} AS patient_id,
           lower(estado_presupuesto) AS status, {sql.day("fecha_inicio")} AS valid_from,
           {sql.day("vencimiento")} AS valid_to
    FROM quotations
    WHERE {sql.is_not_blank("id_presupuesto")}
)
SELECT *
FROM quotes, LATERAL (
    SELECT count(*) AS invoice_rows, {sql.total_or_zero("importe")} AS billed,
           (min(fecha_factura) - valid_from)::INTEGER AS days_to_invoice
    FROM ({CLEAN_INVOICES})
    WHERE {sql.zero_pad("id_paciente")} = patient_id AND importe > 0
      AND fecha_factura BETWEEN valid_from AND valid_to
)
WHERE patient_id IS NOT NULL AND valid_from IS NOT NULL AND valid_to IS NOT NULL
"""

TREATMENT_MIX_BY_AGE = f"""
SELECT {sql.age_band("age")} AS age_band, treatment, count(*) AS sales, {sql.total("importe")} AS revenue,
       {sql.percentage("revenue", "sum(revenue) OVER (PARTITION BY age_band)")} AS share_pct,
       rank() OVER (PARTITION BY age_band ORDER BY revenue DESC)::INTEGER AS revenue_rank
FROM ({DESCRIBED_INVOICES})
WHERE treatment IS NOT NULL AND importe IS NOT NULL
GROUP BY age_band, treatment
"""

DUPLICATE_PATIENT_LINKS = f"""
WITH RECURSIVE records AS ({CLEAN_PATIENTS}), contacts AS (
    SELECT DISTINCT id_paciente AS id, nullif(replace(movil, ' ', ''), '') AS phone, fecha_nacimiento
    FROM records
), tax_ids AS (
    SELECT DISTINCT {sql.zero_pad("id_paciente")} AS id, nullif(upper({sql.trimmed("nif")}), '') AS tax_id
    FROM invoices WHERE id IN (SELECT id_paciente FROM records)
), links AS (
    SELECT a.id AS one, b.id AS other FROM contacts a JOIN contacts b USING (phone, fecha_nacimiento)
    UNION
    SELECT a.id, b.id FROM tax_ids a JOIN tax_ids b USING (tax_id)
), reachable(patient_id, relative) AS (
    SELECT id_paciente, id_paciente FROM records
    UNION
    SELECT patient_id, other FROM reachable JOIN links ON relative = one
)
SELECT patient_id, min(relative) AS person_id, count(*) AS id_count FROM reachable GROUP BY patient_id
"""

RECEIVABLES_AGING = f"""
WITH charges AS (
    SELECT id_paciente, fecha_factura, importe, DATE '2027-12-31' - fecha_factura AS age,
           sum(importe) OVER (PARTITION BY id_paciente ORDER BY fecha_factura ROWS UNBOUNDED PRECEDING) AS so_far
    FROM ({CLEAN_INVOICES})
    WHERE importe > 0 AND id_paciente IS NOT NULL
), debts AS (
    SELECT *, least(
        importe,
        so_far
        - (SELECT coalesce(sum(total_cobro), 0) FROM ({CLEAN_PAYMENTS}) WHERE id_paciente = c.id_paciente)
        + (SELECT coalesce(sum(importe), 0) FROM invoices WHERE id_paciente = c.id_paciente AND importe < 0)
    ) AS unpaid
    FROM charges c
)
SELECT id_paciente, min(fecha_factura) AS oldest_unpaid, {sql.total("unpaid")} AS owed,
       {sql.total("if(age < 0, unpaid, 0)")} AS postdated,
       {sql.total("if(age BETWEEN 0 AND 30, unpaid, 0)")} AS up_to_30_days,
       {sql.total("if(age BETWEEN 31 AND 90, unpaid, 0)")} AS up_to_90_days,
       {sql.total("if(age > 90, unpaid, 0)")} AS over_90_days,
       {sql.total("if(age IS NULL, unpaid, 0)")} AS undated
FROM debts
WHERE unpaid > 0
GROUP BY id_paciente
"""

LOST_APPOINTMENT_COST = f"""
SELECT treatment, count(*) AS lost, ticket_medio AS average_ticket,
       (lost * ticket_medio)::DECIMAL(28, 2) AS revenue_at_stake
FROM (SELECT {sql.extract_treatment_name("tratamiento")} AS treatment, {_STATUS} AS status FROM appointments)
LEFT JOIN ({TREATMENT_SALES}) ON tratamiento_limpio = treatment
WHERE status IN ('cancelled', 'no_show')
GROUP BY treatment, ticket_medio
"""

NEW_PEOPLE_BY_MONTH = f"""
WITH visits AS (
    SELECT {sql.zero_pad("paciente")} AS id, coalesce(person_id, id) AS person, fecha_cita
    FROM ({DATED_VISITS}) LEFT JOIN ({DUPLICATE_PATIENT_LINKS}) ON patient_id = {sql.zero_pad("paciente")}
), firsts AS (
    SELECT 'id' AS kind, min(fecha_cita) AS first_visit FROM visits GROUP BY id
    UNION ALL
    SELECT 'person', min(fecha_cita) FROM visits GROUP BY person
)
SELECT {sql.month_start("first_visit")} AS month_start, count(*) FILTER (kind = 'id') AS new_ids,
       count(*) FILTER (kind = 'person') AS new_people
FROM firsts
GROUP BY month_start
"""

VISIT_BILLING_AUDIT = f"""
WITH visits AS (
    SELECT {sql.patient_key("paciente")} AS patient_id, {sql.parse_appointment_date("cita")} AS visit_date, count(*) AS visits
    FROM appointments WHERE {_STATUS} = 'attended' GROUP BY ALL
), charges AS (
    SELECT {sql.patient_key("id_paciente")} AS patient_id, fecha_tratamiento AS visit_date, count(*) AS charges,
           sum(importe) AS amount, min(fecha_factura) AS first_invoice
    FROM ({CLEAN_INVOICES}) GROUP BY ALL
)
SELECT patient_id, visit_date, coalesce(visits, 0) AS attended, coalesce(charges, 0) AS invoice_rows,
       coalesce(amount, 0)::DECIMAL(28, 2) AS billed,
       CASE WHEN charges IS NULL THEN 'not_billed' WHEN visits IS NULL THEN 'no_visit' ELSE 'matched' END AS state,
       (first_invoice - visit_date)::INTEGER AS days_to_invoice
FROM visits FULL JOIN charges USING (patient_id, visit_date)
WHERE patient_id IS NOT NULL AND visit_date IS NOT NULL
"""

TREATMENT_PROGRESS = f"""
WITH described AS (
    SELECT id_tratamiento, coalesce({sql.normalize_text("estado_tratamiento")}, '') AS status,
           ({sql.day("fecha_fin")}) - ({sql.day("fecha_inicio")}) AS span,
           if(status = 'finalizado' AND span >= 0, span, NULL) AS duration
    FROM treatments
)
SELECT id_tratamiento, count(*) AS treatments, count_if(status = 'finalizado')::BIGINT AS finished,
       count_if(status = 'en curso')::BIGINT AS in_progress, count_if(status = 'cancelado')::BIGINT AS cancelled,
       {sql.percentage("finished", "count(*)")} AS completion_pct, count(duration) AS timed,
       {sql.mean("duration")} AS mean_days, median(duration)::DECIMAL(18, 1) AS median_days,
       max(duration)::INTEGER AS max_days
FROM described
GROUP BY id_tratamiento
"""
