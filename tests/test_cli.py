"""End-to-end CLI tests that run every job against a small local deployment."""

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_matches_sql_definition
from waybill import cli
from waybill.deployment import Deployment
from waybill.lake import Lake

CONFIG = """
[lake]
root = "${SITE}/lake"
overrides = { "landing/orders" = "${SITE}/order_drop" }

[sources.orders]
url = "jdbc:derby:memory:site;create=true"
table = "orders"

[sources.inventory]
connector = "text"
options = { path = "${SITE}/documents.jsonl" }

[sources.status]
connector = "text"
options = { path = "${SITE}/status" }

[sources.gps]
connector = "text"
options = { path = "${SITE}/gps" }

[sources.uploads]
root = "${SITE}/uploads"

[sinks]
status = { connector = "text", options = { path = "${SITE}/status_out" } }
gps = { connector = "text", options = { path = "${SITE}/gps_out" } }
"""


def test_all_jobs_run_from_single_config(spark, data_root, tmp_path, monkeypatch):
    input_dir = data_root / "sf0.001"

    def read_column_as_lines(table_name: str, column: str) -> bytes:
        values = (
            pq.read_table(input_dir / f"{table_name}.parquet")[column]
            .cast("binary")
            .to_pylist()
        )
        return b"\n".join(values)

    files = {
        "site.toml": CONFIG.encode(),
        "documents.jsonl": read_column_as_lines("inventory_docs", "doc"),
        "status/1": read_column_as_lines("status_messages", "payload"),
        "gps/1": read_column_as_lines("gps_messages", "payload"),
        "uploads/depot/gps/a.csv": b"lat\n1\n",
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
    # Derby runs embedded in the test's JVM, so no database server is needed.
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    orders = spark.read.parquet(str(input_dir / "orders_source.parquet"))
    orders.write.jdbc("jdbc:derby:memory:site;create=true", "orders")
    monkeypatch.setenv("SITE", str(tmp_path))

    for job in cli.JOBS:
        cli.main(
            ["run", job, "--config", str(tmp_path / "site.toml"), "--seconds", "0"]
        )

    lake = Lake(spark, str(tmp_path / "lake"))
    assert list((tmp_path / "order_drop").glob("orders_data_*.csv"))
    published_count = spark.read.text(str(tmp_path / "status_out")).count()
    assert published_count == lake.curated("status").read().count() > 0
    assert lake.curated("gps").read().count() > 0


def test_query_command_writes_result(spark, sample_dir, tmp_path):
    output_dir = str(tmp_path / "result")
    cli.main(
        ["query", "order_value_rollup", "--data", sample_dir, "--output", output_dir]
    )
    assert_matches_sql_definition(
        spark.read.parquet(output_dir), "order_value_rollup", sample_dir
    )


def test_list_command_describes_all_jobs_and_queries(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(cli.JOBS) + len(cli.QUERIES) and all(
        s.endswith(".") for s in lines
    )


def test_error_names_missing_config_section(spark):
    with pytest.raises(ValueError, match=r"\[sources.gps\]"):
        Deployment(spark, {"lake": {"root": "unused"}}).source("gps")
