"""Load batches into the ledger star schema. Tables are append-only, and loads can safely overlap or be rerun."""

from collections.abc import Collection, Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.layouts import QUOTATIONS
from chairside.ledger.model import (
    FACT_LEDGER,
    QUARANTINE,
    MergeTableSpec,
    select_with_quarantine,
)
from chairside.operators.aggregates import first_per_key, union_all
from chairside.operators.joins import unseen_rows
from chairside.session import run_concurrently
from chairside.sources.tables import StoredTable, with_defaults
from chairside.warehouse.model import Tables


@dataclass(frozen=True)
class Load:
    """A range of batch numbers from `after` (exclusive) to `until` (inclusive). Both bounds are optional.

    Quotes have no batch number, so a load includes all of them or none. Batches must be complete when they arrive.
    """

    after: int | None = None
    until: int | None = None
    quotes: bool = False

    def rows_of(self, df: DataFrame) -> DataFrame:
        """Filter a source table to the batches in this range."""
        if self.after is not None:
            df = df.filter(F.col("lote") > self.after)
        if self.until is not None:
            df = df.filter(F.col("lote") <= self.until)
        return df

    def numbers_in(self, *source_dfs: DataFrame) -> set[int | None]:
        """Collect the distinct batch numbers received so far in this range. There are only six per year."""
        batches_df = union_all(
            self.rows_of(df).select("lote") for df in source_dfs
        ).distinct()
        return {row.lote for row in batches_df.collect()}

    def select(self, tables: Tables, names: Iterable[str]) -> Tables:
        """Return the named source tables, each filtered to this range."""
        return {
            name: (
                tables[name].filter(F.lit(self.quotes))
                if name == QUOTATIONS.name
                else self.rows_of(tables[name])
            )
            for name in names
        }


def in_batches(batch_numbers: Collection) -> Column:
    """Return a null-safe predicate that checks whether `lote` is in `batch_numbers`."""
    is_listed = F.col("lote").isin(
        [number for number in batch_numbers if isinstance(number, int)]
    )
    return F.when(F.isnull("lote"), None in batch_numbers).otherwise(is_listed)


class LedgerStar:
    """Stores the incremental model's tables and their quarantine tables under one root path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def table(self, spec: MergeTableSpec) -> StoredTable:
        """Return the stored table for `spec`."""
        return StoredTable(
            self.spark, f"{self.path}/{spec.name}", spec.schema, spec.defaults
        )

    def quarantine(self, spec: MergeTableSpec) -> StoredTable:
        """Return the quarantine table that holds the rejected input rows for `spec`."""
        return StoredTable(
            self.spark, f"{self.path}/quarantine/{spec.name}", QUARANTINE
        )

    def merge(self, spec: MergeTableSpec, tables: Tables, batch_range: Load) -> None:
        """Insert the rows in `batch_range` whose keys are not already in the target table."""
        source_tables = batch_range.select(tables, spec.inputs)
        candidate_dfs = [build_fn(source_tables) for build_fn in spec.candidates]
        if spec.quarantines:
            run_concurrently(
                self.spark,
                lambda: self._set_aside(spec, *candidate_dfs),
                lambda: self._insert_if_absent(
                    spec, *map(_filter_valid_rows, candidate_dfs)
                ),
            )
        else:
            self._insert_if_absent(spec, *candidate_dfs)

    def append_payments(self, payments_df: DataFrame, batch_range: Load) -> None:
        """Idempotently append the dated payments in `batch_range` to the ledger, without checking existing keys.

        Each append records its batch numbers, and later appends skip them. `merge` does not record batches, so load
        each batch through only one of the two methods. Columns that payments do not supply take the ledger's defaults.
        """
        new_batches = (
            batch_range.numbers_in(payments_df) - self.table(FACT_LEDGER).deliveries()
        )
        candidates = select_with_quarantine(
            {"legacy_payments": batch_range.rows_of(payments_df)},
            "legacy_payments",
            F.when(F.isnull("fecha_cobro"), "no date"),
            lote="lote",
            id_cobro_ref="id_cobro",
            fecha_evento=F.col("fecha_cobro").cast("date"),
            importe_cobrado="total_cobro",
            tipo_registro=F.lit("Cobro"),
        )
        new_payments_df = (
            _filter_valid_rows(candidates).filter(in_batches(new_batches)).drop("lote")
        )
        run_concurrently(
            self.spark,
            lambda: self._set_aside(FACT_LEDGER, candidates),
            lambda: self._append(FACT_LEDGER, new_payments_df, new_batches),
        )

    def _insert_if_absent(
        self, spec: MergeTableSpec, *candidate_dfs: DataFrame
    ) -> None:
        """Insert rows with new keys, deduplicating each DataFrame before widening it to the table schema."""
        table = self.table(spec)
        deduplicate = (
            partial(unseen_rows, table.read())
            if table.versions.live()
            else first_per_key
        )

        def get_new_rows(df: DataFrame) -> DataFrame:
            key = [name for name in spec.key if name in df.columns]
            order_by = [name for name in spec.precedence if name in df.columns]
            return with_defaults(
                deduplicate(df, key, order_by), spec.schema, spec.defaults
            ).select(*spec.schema.names)

        self._append(spec, union_all(map(get_new_rows, candidate_dfs)))

    def _append(
        self, spec: MergeTableSpec, df: DataFrame, batch_numbers: Collection = ()
    ) -> None:
        table = self.table(spec)
        if spec.serial:
            # Surrogate keys are assigned at write time and may have gaps, so tasks do not need to coordinate.
            max_id = table.read().agg(F.coalesce(F.max(spec.serial), F.lit(0))).scalar()
            df = df.withColumn(
                spec.serial, max_id + 1 + F.monotonically_increasing_id()
            )
        table.append(df, deliveries=batch_numbers)

    def _set_aside(self, spec: MergeTableSpec, *candidate_dfs: DataFrame) -> None:
        """Quarantine newly rejected rows. Records include their batch number, so an existing match is a replay."""
        quarantine = self.quarantine(spec)
        rejected_df = union_all(
            df.filter(F.isnotnull("reason")).select(*QUARANTINE.names)
            for df in candidate_dfs
        )
        quarantine.append(
            rejected_df.exceptAll(quarantine.read())
            if quarantine.versions.live()
            else rejected_df
        )


def _filter_valid_rows(candidates: DataFrame) -> DataFrame:
    return candidates.filter(F.isnull("reason")).drop(*QUARANTINE.names)
