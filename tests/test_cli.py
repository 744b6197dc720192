"""End-to-end CLI tests, from ingesting synthetic CSV files to querying the warehouse with SQL."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pytest

from starmill.cli import EXIT_CHECKS_FAILED, main
from starmill.jobs import JOBS
from starmill.schemas import GOLD, SALES, SILVER
from starmill.storage.warehouse import Warehouse
from tests.support import collect_sorted_rows, write_text

FILES = {
    "source_crm/cust_info.csv": ["header", "7,AW7, Ada,Moss,M,F,2024-01-01"],
    "source_crm/prd_info.csv": ["header", "1,CA-TE-T-1,Tent,40,M ,2020-01-01,"],
    "source_crm/sales_details.csv": [
        "header",
        "SO1,T-1,7,20240105,20240107,20240110,,2,60",
        "SO2,T-1,8,0,0,0,5,1,5",
    ],
    "source_erp/LOC_A101.csv": ["HEADER", "AW-7,DE"],
    "source_erp/PX_CAT_G1V2.csv": ["HEADER", "CA_TE,Camping,Tents,No"],
}


@pytest.fixture(scope="module")
def location(spark, tmp_path_factory):
    source_dir = tmp_path_factory.mktemp("delivery")
    location = str(tmp_path_factory.mktemp("warehouse"))
    for name, lines in FILES.items():
        write_text(source_dir / name, lines)
    options = [f"--source={source_dir}", f"--warehouse={location}", "--time=2024-02-01"]
    assert main(["run", "warehouse_refresh", *options]) == 0
    return location


def test_list_describes_every_job(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(JOBS)


def test_every_job_is_documented():
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in JOBS if f"`{name}`" not in job_docs] == []


@pytest.mark.parametrize("schema", ["gold", "gold_live"])
def test_sql_reads_tables_and_views(spark, location, tmp_path, schema):
    query = f"SELECT country, sales FROM {schema}.fact_sales LEFT JOIN {schema}.dim_customers USING (customer_key)"
    assert (
        main(["sql", query, f"--warehouse={location}", f"--output={tmp_path / 'out'}"])
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "out"))) == [
        ("Germany", 120),
        (None, 5),
    ]


def test_job_reads_warehouse_and_accepts_parameters(location, capsys):
    assert (
        main(
            [
                "run",
                "customer_lookup",
                f"--warehouse={location}",
                "--set",
                "customer_id=7",
            ]
        )
        == 0
    )
    assert "Married" in capsys.readouterr().out


def test_failed_checks_exit_nonzero_only_in_strict_mode(location):
    assert main(["run", "gold_quality_suite", f"--warehouse={location}"]) == 0
    assert (
        main(["run", "gold_quality_suite", f"--warehouse={location}", "--strict"])
        == EXIT_CHECKS_FAILED
    )


def test_restarting_completed_batch_is_noop(spark, location):
    assert main(["run", "warehouse_load", f"--warehouse={location}", "--restart"]) == 0
    warehouse = Warehouse(spark, location)
    assert warehouse.table(SILVER[SALES]).current().number == 1
    assert warehouse.audit.last_batch().time == datetime(2024, 2, 1)


def test_audit_lists_every_loaded_table(location, capsys):
    assert main(["audit", f"--warehouse={location}", "--show=100"]) == 0
    output = capsys.readouterr().out
    assert all(name in output for name in (*SILVER, *GOLD))


def test_compaction_leaves_old_data_directory_unused(location, capsys):
    def list_unused_dirs():
        assert main(["tables", f"--warehouse={location}", "--unused"]) == 0
        return set(capsys.readouterr().out.splitlines())

    unused_before = list_unused_dirs()
    assert main(["compact", "gold.fact_sales", f"--warehouse={location}"]) == 0
    assert main(["tables", f"--warehouse={location}"]) == 0
    # One file for January, and one for the sales line with no matching customer yet.
    assert "gold.fact_sales version 2 2 files" in " ".join(
        capsys.readouterr().out.split()
    )
    (superseded_dir,) = list_unused_dirs() - unused_before
    assert "/gold/fact_sales/data-" in superseded_dir


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["bronze_load"], "needs --source"),
        (["gold_preview", "--source=x", "--set", "size=1"], "parameters are: rows"),
        (["gold_preview", "--source=x", "--set", "rows=few"], "bad value for rows"),
        (["silver_load", "--source=x", "--restart"], "no batch to restart"),
    ],
)
def test_invalid_arguments_exit_with_error_message(spark, capsys, arguments, message):
    with pytest.raises(SystemExit):
        main(["run", *arguments])
    assert message in capsys.readouterr().err
