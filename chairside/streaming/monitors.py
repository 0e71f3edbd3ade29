"""Streaming jobs that maintain KPIs. Each consumes silver rows and partially aggregates them before the shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chairside.functions.clinic import LOST_OUTCOMES, outcome, staff_key
from chairside.functions.dates import month_start, parse_day
from chairside.functions.numbers import money_sum, percentage
from chairside.kpis.acquisition import first_visits, new_patients_per_month
from chairside.kpis.totals import roll_up, build_staff_lookup, totals
from chairside.layouts import BIGINT, DATE, MONEY, MONEY_TOTAL, TEXT, build_schema
from chairside.operators.aggregates import union_all
from chairside.operators.reuse import select_without_pushdown
from chairside.sources.tables import StoredTable
from chairside.streaming.base import ROCKSDB_STATE_STORE_CONFIG, ChangeLog, StreamJob
from chairside.warehouse.cleaning import paid_amount, clean_appointments_without_ids

PERIOD_DAYS = 7


class MonthlyRevenueMonitor(StreamJob):
    """Tracks sales and revenue per month and professional. Names not on the staff list are grouped under null."""

    @property
    def table(self) -> StoredTable:
        """The result table, overwritten by every batch."""
        schema = build_schema(
            month_start=DATE, professional=TEXT, sales=BIGINT, revenue=MONEY_TOTAL
        )
        return StoredTable(self.spark, f"{self.path}/result", schema)

    def start(self, invoices: DataFrame, professionals: DataFrame) -> StreamingQuery:
        """Start the query. State keeps raw names, so staff list corrections also apply to earlier invoices."""

        def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
            joined_df = batch_df.join(
                build_staff_lookup(professionals),
                staff_key("profesional") == F.col("staff_key"),
                "left",
            )
            monthly_df = roll_up(
                joined_df, "month_start", F.col("nombre_completo").alias("professional")
            )
            self.table.replace(monthly_df.dropna(subset="month_start").drop("priced"))

        with_month_df = invoices.withColumn(
            "month_start", month_start(parse_day("fecha_factura"))
        )
        return self._run(
            totals(with_month_df, "importe", "month_start", "profesional"),
            "complete",
            write_batch,
        )

    def result(self) -> DataFrame:
        """Return the metrics as of the last completed batch."""
        return self.table.read()


class AppointmentLossMonitor(StreamJob):
    """Tracks the percentage of lost appointments over a seven-day sliding window starting on each calendar day."""

    @property
    def table(self) -> StoredTable:
        """The result table, overwritten by every batch."""
        schema = build_schema(
            period_start=DATE, booked=BIGINT, lost=BIGINT, lost_pct=MONEY
        )
        return StoredTable(self.spark, f"{self.path}/result", schema)

    def start(self, appointments: DataFrame) -> StreamingQuery:
        """Start the query with one state row per day. Unlike `F.window`, it explodes daily totals, not appointments."""

        def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
            period_starts = F.sequence(
                F.date_sub("fecha_cita", PERIOD_DAYS - 1), "fecha_cita"
            )
            period_totals_df = (
                batch_df.withColumn("period_start", F.explode(period_starts))
                .groupBy("period_start")
                .agg(F.sum("booked").alias("booked"), F.sum("lost").alias("lost"))
            )
            self.table.replace(
                period_totals_df.withColumn("lost_pct", percentage("lost", "booked"))
            )

        daily_totals_df = (
            clean_appointments_without_ids(appointments)
            .groupBy("fecha_cita")
            .agg(
                F.count("*").alias("booked"),
                F.count_if(outcome("estado").isin(*LOST_OUTCOMES)).alias("lost"),
            )
        )
        return self._run(daily_totals_df, "complete", write_batch)

    def result(self) -> DataFrame:
        """Return the metrics as of the last completed batch."""
        return self.table.read()


class NewPatientMonitor(StreamJob):
    """Tracks new patients per month. A late-arriving appointment can move a patient to an earlier month."""

    @property
    def first_visits(self) -> ChangeLog:
        """Each patient's earliest appointment so far."""
        schema = build_schema(paciente=TEXT, first_visit=DATE)
        return ChangeLog(
            self.spark, f"{self.path}/first_visits", schema, key=["paciente"]
        )

    def start(self, appointments: DataFrame) -> StreamingQuery:
        """Start the query. State holds one date per patient, and each batch upserts only the patients it contains."""
        first_visits_df = first_visits(clean_appointments_without_ids(appointments))
        return self._run(
            first_visits_df,
            "update",
            self.first_visits.upsert,
            ROCKSDB_STATE_STORE_CONFIG,
        )

    def result(self) -> DataFrame:
        """Return the metrics as of the last completed batch."""
        return new_patients_per_month(self.first_visits.read())


class PaymentReconciliation(StreamJob):
    """Reconciles billed and paid amounts by patient, treatment and date, regardless of arrival order."""

    KEY = ("patient_id", "label", "treatment_date")

    @property
    def balances(self) -> ChangeLog:
        """The running `billed` and `paid` totals. Each is null until its stream has a row for the key."""
        schema = build_schema(
            patient_id=BIGINT,
            label=TEXT,
            treatment_date=DATE,
            billed=MONEY_TOTAL,
            paid=MONEY_TOTAL,
        )
        return ChangeLog(self.spark, f"{self.path}/balances", schema, self.KEY)

    def start(self, invoices: DataFrame, payments: DataFrame) -> StreamingQuery:
        """Union both streams and sum by key. A join would keep every row in state and fan out on instalments."""

        def select_keyed_amounts(df: DataFrame, amount: Column) -> DataFrame:
            key_exprs = (
                F.col("id_paciente"),
                F.col("tratamiento"),
                parse_day("fecha_tratamiento"),
            )
            return select_without_pushdown(
                df,
                *[expr.alias(name) for name, expr in zip(self.KEY, key_exprs)],
                amount,
            ).dropna()

        billed = F.col("importe").alias("billed")
        paid = paid_amount().alias("paid")
        union_df = union_all(
            [
                select_keyed_amounts(invoices, billed),
                select_keyed_amounts(payments, paid),
            ]
        )
        sums_df = union_df.groupBy(*self.KEY).agg(
            money_sum("billed").alias("billed"), money_sum("paid").alias("paid")
        )
        return self._run(
            sums_df, "update", self.balances.upsert, ROCKSDB_STATE_STORE_CONFIG
        )

    def result(self) -> DataFrame:
        """Return each treatment's totals and `state`: not_invoiced, unpaid, settled, underpaid or overpaid."""
        billed, paid = F.col("billed"), F.col("paid")
        payment_status = (
            F.when(billed.isNull(), "not_invoiced")
            .when(paid.isNull(), "unpaid")
            .when(paid == billed, "settled")
            .when(paid < billed, "underpaid")
            .otherwise("overpaid")
        )
        amount_columns = [
            F.coalesce(name, F.lit(0)).alias(name) for name in ("billed", "paid")
        ]
        return self.balances.read().select(
            *self.KEY, *amount_columns, payment_status.alias("state")
        )
