"""Read, replace and append to Parquet tables."""

import json
from collections.abc import Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chairside.layouts import TableSpec, LayoutError
from chairside.session import run_concurrently
from chairside.sources import filesystem
from chairside.sources.versions import VersionStore

_DELIVERIES_FILE = "_DELIVERIES"


def read_table(spark: SparkSession, data_dir: str, layout: TableSpec) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` with its declared schema; raise `LayoutError` if a column is missing.

    Spark would read a missing column as null. Column names come from one file's footer to avoid a schema inference job.
    """
    df = spark.read.schema(layout.schema).parquet(
        filesystem.literal(f"{data_dir}/{layout.name}.parquet")
    )
    files = df._jdf.inputFiles()
    if len(files) and not set(layout.schema.names) <= filesystem.parquet_columns(
        spark, files[0]
    ):
        return read_checked_table(spark, data_dir, layout)
    return df


def read_checked_table(
    spark: SparkSession, data_dir: str, layout: TableSpec
) -> DataFrame:
    """Like `read_table`, but also validate the stored column types against the declared schema."""
    return layout.check(read_folder(spark, f"{data_dir}/{layout.name}.parquet"))


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a Parquet folder, inferring its schema."""
    return spark.read.parquet(filesystem.literal(folder))


def read_folders(
    spark: SparkSession, schema: StructType, folders: Sequence[str]
) -> DataFrame:
    """Read Parquet folders as one DataFrame. With no folders, return an empty one that Spark can prune from joins."""
    df = spark.read.schema(schema).parquet(*map(filesystem.literal, folders))
    return df if folders else df.filter(F.lit(False))


def with_defaults(
    df: DataFrame, schema: StructType, defaults: Mapping[str, object]
) -> DataFrame:
    """Add the `schema` columns missing from `df`, filled with their default value or null."""
    missing = [field for field in schema if field.name not in df.columns]
    return df.withColumns(
        {
            field.name: F.lit(defaults.get(field.name)).cast(field.dataType)
            for field in missing
        }
    )


class StoredTable:
    """A table with a declared schema, column defaults and atomic writes."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        defaults: Mapping[str, object] | None = None,
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.defaults = defaults or {}
        self.versions = VersionStore(spark, path)

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        return read_folders(self.spark, self.schema, self.versions.live())

    def deliveries(self) -> set[int | str | None]:
        """Return the delivery IDs recorded by the writes in the current snapshot."""
        return self._deliveries_in(self.versions.live())

    def append(
        self, df: DataFrame, load: str | None = None, deliveries: Collection = ()
    ) -> None:
        """Append rows. Passing a `load` name makes the append idempotent."""
        if not self.versions.has_load(load):
            with self.versions.write(full=False, load=load) as folder:
                self._write(df, folder, deliveries)

    def append_batch(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch idempotently. The cost is independent of the number of earlier batches."""
        if folder := self.versions.batch_folder(batch_id):
            self._write(df, folder)
            self.versions.commit(folder)

    def replace(self, df: DataFrame, deliveries: Collection = ()) -> None:
        """Replace the table's contents with `df`, which may be derived from the table itself."""
        with self.versions.write() as folder:
            self._write(df, folder, deliveries)

    def compact(self) -> None:
        """Compact the live versions into one with the same rows. Safe to run while a stream is appending."""

        def rewrite(sources: list[str], target: str) -> None:
            self._write(
                read_folders(self.spark, self.schema, sources),
                target,
                self._deliveries_in(sources),
            )

        self.versions.compact(rewrite)

    def _deliveries_in(self, folders: Sequence[str]) -> set[int | str | None]:
        paths = [f"{folder}/{_DELIVERIES_FILE}" for folder in folders]
        manifests = [
            filesystem.read_text(self.spark, path)
            for path in paths
            if filesystem.exists(self.spark, path)
        ]
        return {delivery for manifest in manifests for delivery in json.loads(manifest)}

    def _write(self, df: DataFrame, folder: str, deliveries: Collection = ()) -> None:
        self._conform(df).write.parquet(folder)
        if deliveries:
            filesystem.create_file(
                self.spark, f"{folder}/{_DELIVERIES_FILE}", json.dumps(list(deliveries))
            )

    def _conform(self, df: DataFrame) -> DataFrame:
        if extra_columns := [
            name for name in df.columns if name not in self.schema.names
        ]:
            raise LayoutError(
                f"{self.versions.path} has no column {', '.join(extra_columns)}"
            )
        return with_defaults(df, self.schema, self.defaults).to(self.schema)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at `path` with `df` and read it back."""
    table = StoredTable(df.sparkSession, path, df.schema)
    table.replace(df)
    return table.read()


def replace_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], path: str
) -> dict[str, DataFrame]:
    """Publish several tables at `path` as one version, with a subfolder per table name, and read them back."""
    with VersionStore(spark, path).write() as folder:
        stored = run_concurrently(
            spark,
            *[partial(store, df, f"{folder}/{name}") for name, df in tables.items()],
        )
    return dict(zip(tables, stored))


def store(df: DataFrame, folder: str) -> DataFrame:
    """Write `df` to a new Parquet folder and read it back."""
    df.write.parquet(folder)
    return read_folders(df.sparkSession, df.schema, [folder])


def read_published(spark: SparkSession, path: str, table_name: str = "") -> DataFrame:
    """Read the latest `replace_table` output at `path`, or `table_name` from the latest `replace_tables` output."""
    return read_folder(spark, f"{VersionStore(spark, path).latest()}/{table_name}")
