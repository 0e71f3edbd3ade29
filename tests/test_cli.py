from chairside.cli import main, discover_queries
from chairside.sources.tables import read_published


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_queries())
    assert all(line.endswith(".") for line in lines)


def test_query_publishes_parquet_and_csv(spark, small_dir, tmp_path):
    assert (
        main(
            [
                "query",
                small_dir,
                "revenue_totals",
                "--output",
                f"{tmp_path}/a",
                "--csv",
                f"{tmp_path}/b",
            ]
        )
        == 0
    )
    total = read_published(spark, f"{tmp_path}/a").first().facturacion_total
    assert f'"{total}"' in next(tmp_path.glob("b/*/*.csv")).read_text()


def test_audit_fails_only_on_violations(spark, awkward_dir, empty_dir, capsys):
    assert main(["audit", empty_dir, "check_allowed_statuses"]) == 0
    assert main(["audit", awkward_dir, "check_allowed_statuses"]) == 1
    assert "violation(s)" in capsys.readouterr().err


def test_sql_queries_warehouse_built_from_exports(spark, tmp_path, capsys):
    landing_dir = tmp_path / "landing"
    warehouse_dir = f"{tmp_path}/warehouse"
    landing_dir.mkdir()
    (landing_dir / "facturas_silver_1.csv").write_text(
        "tratamiento ;importe\n1 - Higiene;50\n2 - Higiene;60.5\n"
    )

    assert main(["sql", warehouse_dir, "SELECT 1"]) == 1
    assert (
        main(
            [
                "build-warehouse",
                str(landing_dir),
                warehouse_dir,
                "--from-exports",
                "--quote-format",
                "plain",
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "sql",
                warehouse_dir,
                "SELECT tratamiento_limpio || '=' || ingresos FROM vw_ventas_tratamiento",
            ]
        )
        == 0
    )
    assert "Higiene=110.50" in capsys.readouterr().out
