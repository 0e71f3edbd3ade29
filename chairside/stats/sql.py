"""Brute-force DuckDB reference queries that define each exact statistic over the silver tables."""

from chairside.functions import sql
from chairside.warehouse.sql import DESCRIBED_INVOICES, FACT_INVOICES

FACT_COLUMN_PROFILE = f"WITH fact AS (SELECT 1 AS id_fact, * FROM ({FACT_INVOICES}))\n" + sql.union_all(
    [
        f"""
        SELECT '{name}' AS column_name, '{data_type}' AS data_type, count(*) AS row_count,
               count({name}) AS non_null
        FROM fact
        """
        for data_type, names in (
            (
                "bigint",
                (
                    "id_fact",
                    "id_paciente_sk",
                    "id_profesional_sk",
                    "id_tratamiento_fact_sk",
                ),
            ),
            ("date", ("fecha",)),
            ("decimal(18,2)", ("ingreso", "importe_iva")),
            ("string", ("metodo_pago",)),
        )
        for name in names
    ]
)

REVENUE_SUMMARY = sql.union_all(
    [
        f"""
        SELECT '{name}' AS column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS stddev,
               var_samp(v) AS variance, min(v)::DOUBLE AS minimum, quantile_cont(v::DOUBLE, 0.25) AS q25,
               quantile_cont(v::DOUBLE, 0.5) AS median, quantile_cont(v::DOUBLE, 0.75) AS q75,
               max(v)::DOUBLE AS maximum, {sql.mean("v")} AS mean_marker,
               round(quantile_cont(v::DECIMAL(22, 4), 0.5), 2)::DECIMAL(18, 2) AS median_marker
        FROM (SELECT {column} AS v FROM invoices)
        """ for name, column in (("ingreso", "importe"), ("importe_iva", "importe_iva"))
    ]
)

REVENUE_HISTOGRAM = """
WITH cents AS (
    SELECT (importe::DECIMAL(22, 2) * 100)::HUGEINT AS v FROM invoices WHERE importe IS NOT NULL
), span AS (
    SELECT count(*) AS n, min(v) AS low, max(v) - min(v) AS spread, spread / 5000 AS width
    FROM cents HAVING n > 0
), binned AS (
    SELECT if(spread = 0, 1, least(50 * (v - low) // spread + 1, 50)) AS bin FROM cents, span
)
SELECT k::INTEGER AS bin_no, low / 100 + (k - 1) * width AS lower_edge, low / 100 + k * width AS upper_edge,
       frequency, frequency / nullif(n * width, 0) AS density
FROM span, generate_series(1, 50) bins(k), LATERAL (SELECT count(*) AS frequency FROM binned WHERE bin = k)
WHERE spread > 0 OR k = 1
"""

REVENUE_DENSITY = """
WITH amounts AS (SELECT importe::DOUBLE AS v FROM invoices WHERE importe IS NOT NULL), span AS (
    SELECT count(*) AS n, min(v) AS low, max(v) AS high, stddev_samp(v) * pow(n, -0.2) AS h
    FROM amounts HAVING low < high
), curve AS (
    SELECT k, low + k * (high - low) / 499 AS x,
           sum(exp(-pow((low + k * (high - low) / 499 - v) / h, 2) / 2) / (n * h * sqrt(2 * pi()))) AS height
    FROM span, range(500) grid(k), amounts
    GROUP BY 1, 2
)
SELECT (k + 1)::INTEGER AS point_no, x, if(height < 1e-15, 0, height) AS density FROM curve
"""

AMOUNTS_PER_TREATMENT = f"""
SELECT treatment, list(importe) AS amounts
FROM ({DESCRIBED_INVOICES})
WHERE treatment IS NOT NULL AND importe IS NOT NULL
GROUP BY treatment
"""

AGE_OBSERVATIONS = f"""
SELECT * FROM (
    SELECT id_factura, id_paciente, coalesce(age, median(age) OVER ())::DOUBLE AS edad,
           age IS NULL AS imputed, importe AS ingreso
    FROM ({DESCRIBED_INVOICES})
)
WHERE edad IS NOT NULL AND ingreso IS NOT NULL
"""

REVENUE_VS_AGE = f"""
WITH observations AS (
    SELECT edad, ingreso::DOUBLE AS y,
           ('0x' || md5('42:' || coalesce(id_factura, ''))[:8])::BIGINT < 0.2 * 4294967296 AS is_test
    FROM ({AGE_OBSERVATIONS})
), line AS (
    SELECT count(*) AS train_rows,
           CASE WHEN count(DISTINCT edad) > 1 THEN covar_pop(y, edad) / var_pop(edad) END AS slope,
           avg(y) - slope * avg(edad) AS intercept
    FROM observations WHERE NOT is_test
), errors AS (
    SELECT count(*) AS test_rows, avg(abs(y - intercept - slope * edad)) AS mae,
           avg(pow(y - intercept - slope * edad, 2)) AS mse, 1 - mse / nullif(var_pop(y), 0) AS r2
    FROM observations, line WHERE is_test
)
SELECT train_rows, test_rows, slope, intercept, r2, mae, mse, sqrt(mse) AS rmse FROM line, errors
"""
