"""End-to-end tests that run CLI commands as a scheduler would, on small synthetic inputs."""

import json

import pyarrow.parquet as pq
import pytest

from perilgrid.cli import STREAMS, main
from perilgrid.feeds import USGS
from perilgrid.jobs import audits
from perilgrid.sources.inputs import read_input
from perilgrid.sources.schemas import INPUTS
from perilgrid.streaming import severe
from tests.rows import BASE_TIME, create_arrow_table, make_record, make_response, values


@pytest.fixture
def inputs(spark, tmp_path):
    feature = {
        "id": "polled",
        "geometry": {"coordinates": [1, 2]},
        "properties": {"mag": 7},
    }
    rows_by_table = {
        USGS.table: [make_record(USGS, magnitude=6.5)],
        "feed_responses": [make_response("usgs", json.dumps({"features": [feature]}))],
        "poller_runs": [
            {"run_id": 1, "source": "usgs", "status": "ERROR", "run_time": BASE_TIME}
        ],
    }
    for name, schema in INPUTS.items():
        pq.write_table(
            create_arrow_table(schema, rows_by_table.get(name, [])),
            tmp_path / f"{name}.parquet",
        )
    return ["--input", str(tmp_path)]


def test_refresh_then_publish(spark, inputs, tmp_path):
    lake_args = ["--lake", str(tmp_path / "lake")]
    assert main(["refresh", *inputs, *lake_args, "--database", "from_cli"]) == 0
    assert values(spark.table("from_cli.quality_results"), "passed") == [True] * 8
    reconciliation = audits.reconcile_counts(
        spark, str(tmp_path), str(tmp_path / "lake")
    )
    assert values(reconciliation, "silver_rows", "balanced") == [(0, True)] * 4 + [
        (1, True)
    ]
    output_args = ["--to", str(tmp_path / "a"), "--mirror", str(tmp_path / "b")]
    assert main(["publish", *lake_args, *output_args]) == 0
    exported = pq.read_table(tmp_path / "b" / "gold_event_exposure").to_pylist()
    assert [json.loads(row["extra"])["magnitude"] for row in exported] == [6.5]


def test_ingest_then_backfill_and_expire(spark, inputs, tmp_path, capsys):
    lake_args = ["--lake", str(tmp_path / "lake"), "--database", "polled"]
    assert main(["ingest", *inputs, *lake_args]) == 0
    manual_upload_path = (
        tmp_path / "lake" / "raw" / "source=usgs" / "date=2024-01-25" / "upload.parquet"
    )
    pq.write_table(
        create_arrow_table(USGS.fields, [make_record(USGS, magnitude=6.0)]),
        manual_upload_path,
    )
    assert main(["backfill", *lake_args, "--source", "usgs", "worldpop"]) == 0
    assert main(["refresh", *lake_args, "--from-landing"]) == 0
    assert main(["compact", *lake_args]) == 0
    assert len(spark.table("polled.silver_hazard_events").collect()) == 2
    assert main(["expire", *lake_args, "--as-of", "2025-01-01"]) == 0
    assert "source=usgs/date=2024-01-25" in capsys.readouterr().out
    assert spark.table("polled.raw_usgs").isEmpty()
    exposure = spark.table("polled.gold_event_exposure")
    assert values(exposure, "hazard_id") == ["usgs_polled", "usgs_q"]


def test_all_streams_start_and_process_available_data(spark, inputs, tmp_path, lake):
    for table in ("feed_responses", USGS.table):
        read_input(spark, str(tmp_path), table).write.parquet(
            f"{lake.root}/inbox/{table}"
        )
    lake.population.replace(read_input(spark, str(tmp_path), "population_cells"))
    for name in STREAMS:
        assert main(["stream", name, "--lake", lake.root]) == 0
    assert values(lake.landing("usgs").typed(), "event_id") == ["polled"]
    assert values(lake.events(), "hazard_id") == ["usgs_q"]
    assert values(severe.read_notices(lake), "hazard_id") == ["usgs_q"]
    assert values(severe.daily_exposure_table(lake).read(), "event_count") == [1]


def test_alert_sets_exit_code(inputs):
    assert main(["alert", *inputs, "--as-of", "2024-01-25T14:30+02:00"]) == 1
    assert main(["alert", *inputs, "--as-of", "2024-01-25T14:30"]) == 0


def test_failed_command_raises_logs_and_triggers_alert(inputs, tmp_path):
    lake_args = ["--lake", str(tmp_path / "unbuilt")]
    with pytest.raises(FileNotFoundError):
        main(["publish", *lake_args, "--to", str(tmp_path / "a")])
    assert main(["alert", *inputs]) == 0
    assert main(["alert", *inputs, *lake_args]) == 1


def test_runs_job_by_name(inputs, tmp_path):
    assert main(["run", "conform_usgs", *inputs, "--save", str(tmp_path / "out")]) == 0
    assert pq.read_table(tmp_path / "out")["severity_level"].to_pylist() == ["high"]
