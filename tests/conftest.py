"""Shared fixtures, including the Spark session and sample tables with edge-case rows."""

import pytest
from pyspark.sql import DataFrameWriter

from perilgrid.plans.lake import Lake
from perilgrid.session import build_session
from tests.awkward import write_edge_case_tables
from tests.compare import connect, sample_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Results must not depend on the time zone, so test in one with daylight saving time.
            "spark.sql.session.timeZone": "America/New_York",
            # Hundreds of tiny jobs run fastest with small buffers and the C2 JIT compiler disabled.
            "spark.driver.memory": "2g",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC -Xmn400m"
            " -XX:ReservedCodeCacheSize=400m -Djdk.lang.Process.launchMechanism=VFORK",
            "spark.buffer.pageSize": "1m",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("tables")
    write_edge_case_tables(sample_dir("sf0.001"), output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def duck(data_dir):
    with connect(data_dir) as connection:
        yield connection


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def plans(monkeypatch, capsys):
    """Capture the physical plans of a DataFrame and all preceding Parquet writes."""
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **options):
        writer._df.explain()
        original_write(writer, *args, **options)

    def collect_plans(df) -> str:
        df.explain()
        return capsys.readouterr().out

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return collect_plans
