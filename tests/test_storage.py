from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from chairside.layouts import (
    BIGINT,
    MONEY,
    PROFESSIONALS,
    TEXT,
    LayoutError,
    build_schema,
)
from chairside.session import (
    CHECKPOINT_DIR,
    run_concurrently,
    scratch_folder,
    session_settings,
)
from chairside.sources.tables import (
    StoredTable,
    read_published,
    read_table,
    replace_table,
    replace_tables,
)
from tests.support import create_df, rows_of


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(
        spark,
        f"{tmp_path}/a table",
        build_schema(id=BIGINT, amount=MONEY, note=TEXT),
        {"amount": 0},
    )


def create_failing_df(spark):
    """Return a DataFrame whose last task fails after the others have written their files."""
    return spark.range(8, numPartitions=8).filter(
        F.assert_true(F.col("id") < 7, "stopped").isNull()
    )


def test_append_fills_missing_columns_with_defaults_and_preserves_nulls(spark, table):
    table.append(create_df(spark, "id int", [(1,)]))
    table.append(create_df(spark, "amount decimal(18,2), id long", [(None, 2)]))
    assert rows_of(table.read()) == [(1, Decimal("0.00"), None), (2, None, None)]
    assert table.read().schema == table.schema


def test_append_rejects_column_not_in_schema(spark, table):
    with pytest.raises(LayoutError, match="amout"):
        table.append(create_df(spark, "id long, amout int", [(1, 5)]))


def test_append_is_atomic_and_idempotent(spark, table):
    with pytest.raises(Exception, match="stopped"):
        table.append(create_failing_df(spark), load="first")
    assert table.read().isEmpty()
    for _ in range(2):
        table.append(spark.range(8), load="first")
    assert table.read().count() == 8


def test_replacing_table_from_itself_preserves_load_history(spark, table):
    table.append(spark.range(4), load="first")
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("id < 2"))
    table.append(spark.range(4), load="first")
    assert (snapshot_df.count(), table.read().count()) == (4, 2)


def test_replace_tables_is_atomic(spark, tmp_path):
    replace_tables(spark, {"a": spark.range(1), "b": spark.range(1)}, str(tmp_path))
    with pytest.raises(Exception, match="stopped"):
        replace_tables(
            spark, {"a": spark.range(5), "b": create_failing_df(spark)}, str(tmp_path)
        )
    assert read_published(spark, str(tmp_path), "a").count() == 1


def test_publishing_preserves_unrelated_files_at_destination(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileNotFoundError):
        read_published(spark, str(tmp_path))
    for size in (3, 2):
        replace_table(spark.range(size), str(tmp_path))
    assert read_published(spark, str(tmp_path)).count() == 2
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_destination_path_is_not_treated_as_glob(spark, tmp_path):
    path = f"{tmp_path}/out[2026] {{a,b}}*"
    assert [replace_table(spark.range(size), path).count() for size in (5, 3)] == [5, 3]
    assert read_published(spark, path).count() == 3


def test_renamed_input_column_raises_schema_mismatch(spark, tmp_path):
    professionals_df = create_df(
        spark, "nombre_profesional string, speciality string", [("Ana Uno", "General")]
    )
    professionals_df.write.parquet(f"{tmp_path}/a b/professionals.parquet")
    with pytest.raises(LayoutError, match="especialidad"):
        read_table(spark, f"{tmp_path}/a b", PROFESSIONALS)


def test_schema_error_lists_all_mismatches(spark):
    with pytest.raises(
        LayoutError,
        match="nombre_profesional should be string but is int; especialidad .* missing",
    ):
        PROFESSIONALS.check(create_df(spark, "nombre_profesional int", [(1,)]))


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    first_path = scratch_folder(spark, "step")
    second_path = scratch_folder(spark, "step")
    assert first_path != second_path and first_path.startswith(checkpoint_dir)


def test_scratch_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match=CHECKPOINT_DIR):
        scratch_folder(spark, "step")


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, lambda: 1) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)


def test_session_settings_are_restored_on_exit(spark):
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "spark.chairside.unset": "x"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("spark.chairside.unset", None) is None
