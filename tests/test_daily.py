"""End-to-end tests of the daily pipeline, run through the CLI as a scheduler would."""

import csv
import datetime as dt
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakewarden.cli import main
from lakewarden.operators.payload_schema import NoPayloadSchemaError
from lakewarden.plans.daily import FeedPaths, land_and_promote, run_daily
from lakewarden.plans.publish import publish_feed, publish_table
from lakewarden.sources.record_stream import read_record_stream
from lakewarden.sources.results import METRICS, Run, read_results
from lakewarden.sources.tables import read_table
from tests.builders import make_df
from tests.compare import assert_rows

CELLS = st.text(st.characters(codec="utf-8"))


@pytest.fixture
def cli(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to the test's temporary directory."""
    (tmp_path / "drop/cases").mkdir(parents=True)
    (tmp_path / "drop/cases/monday.csv").write_text('id,note\n1,"a\nb"\n2,\n')
    return lambda command: main(command.replace("@", f"{tmp_path}/").split())


def test_daily_pipeline_ingests_incrementally(spark, tmp_path, cli, capsys):
    daily_command = "daily @drop/cases cases @lake --run health intake cases --time "
    assert cli(daily_command + "2024-03-05T04:07") == 0
    (tmp_path / "drop/cases/tuesday.csv").write_text("id,variant\n3,b\n")
    assert cli(daily_command + "2024-03-06T04:07") == 0
    assert capsys.readouterr().out.split() == ["Success", "Success"]
    assert_rows(
        read_table(spark, f"{tmp_path}/lake/bronze/cases"),
        [
            (2024, 3, 5, None, "1", "a\nb", None),
            (2024, 3, 5, None, "2", "", None),
            (2024, 3, 6, None, "3", None, "b"),
        ],
    )

    cli("report @lake/quality @report --name status")
    status_df = read_table(spark, f"{tmp_path}/report").select("run_at", "status")
    assert_rows(status_df, [(dt.datetime(2024, 3, 6, 4, 7), "Success")])


@given(st.lists(st.tuples(CELLS, CELLS), min_size=5))
@settings(max_examples=3)
def test_arbitrary_csv_rows_reach_bronze_unchanged(spark, tmp_path_factory, rows):
    base_dir = tmp_path_factory.mktemp("chain")
    (base_dir / "drop/cases").mkdir(parents=True)
    with open(
        base_dir / "drop/cases/rows.csv", "w", encoding="utf-8", newline=""
    ) as file:
        csv.writer(file).writerows([("a", "b"), *rows])
    paths = FeedPaths(f"{base_dir}/lake", "cases")
    publish_feed(spark, f"{base_dir}/drop", paths.stream)
    bronze_df = land_and_promote(read_record_stream(spark, paths.stream), paths)
    assert_rows(bronze_df.select("a", "b"), rows)


def test_backlog_is_drained_in_bounded_batches(spark, tmp_path, configure):
    paths = FeedPaths(str(tmp_path), "ids")
    publish_table(spark.range(0, 600, 1, 3), paths.stream, feed="ids")
    configure("spark.sql.files.maxPartitionBytes", 64)
    configure("spark.sql.files.maxPartitionNum", 1)
    bronze_df = land_and_promote(read_record_stream(spark, paths.stream), paths)
    assert_rows(bronze_df.select("id"), [(i,) for i in range(600)])
    for stage in ("land", "promote"):
        assert len(list(Path(paths.checkpoint(stage)).glob("commits/[0-9]*"))) == 3


def test_cli_passes_formats_options_and_date_range_to_jobs(
    spark, tmp_path, cli, capsys
):
    def read_size_metrics():
        size_metrics_df = read_results(
            spark, f"{tmp_path}/lake/quality", METRICS
        ).filter("name = 'Size'")
        return size_metrics_df.select("table_name", "day", "value")

    format_run_args = "--run health intake {} --time 2024-03-0{}T04:07".format
    daily_command = "daily @drop/cases cases @lake --stream-format json"
    daily_command += " --format orc --option compression=zlib"
    cli(f"{daily_command} {format_run_args('cases', 5)}")
    (tmp_path / "drop/cases/tuesday.csv").write_text("id,note\n-3,x\n")
    cli(f"{daily_command} {format_run_args('cases', 6)} --check-from 2024-03-06")
    assert list(tmp_path.glob("lake/bronze/**/*.zlib.orc"))
    assert list(tmp_path.glob("lake/streams/**/*.json"))
    cli(f"recheck @lake/bronze/cases @lake/quality {format_run_args('cases', 6)}")

    csv_args = "--format csv --option header=true --option multiLine=true"
    cli(f"quality @drop/cases @lake/quality {csv_args} {format_run_args('dropped', 7)}")
    source_df = make_df(
        spark, "day int, note string", [(1, ""), (1, ""), (None, None), (2, "x")]
    )
    source_df.write.orc(f"{tmp_path}/foreign")
    for _ in range(2):
        cli(f"import @foreign copy @other --format orc {format_run_args('foreign', 7)}")
    imported_df = read_table(spark, f"{tmp_path}/other/bronze/copy")
    assert_rows(imported_df.select("payload_day", "note"), source_df.collect())
    assert_rows(
        read_size_metrics(),
        [("cases", "05", 2.0), ("cases", "06", 1.0), ("dropped", "07", 3.0)],
    )
    assert (
        capsys.readouterr().out.split() == ["Success"] * 2 + ["Error"] + ["Success"] * 3
    )


def test_failed_stage_stops_downstream_stages(spark, tmp_path):
    (tmp_path / "drop").mkdir()
    (tmp_path / "drop/notes.log").write_text("plain text\n")
    paths = FeedPaths(f"{tmp_path}/lake", "notes")
    with pytest.raises(NoPayloadSchemaError):
        run_daily(spark, f"{tmp_path}/drop", paths, Run("health", "intake", "notes"))
    assert read_table(spark, paths.raw_zone).count() == 1
    assert not (tmp_path / "lake/quality").exists()


def test_stages_can_be_run_individually(spark, tmp_path, cli):
    cli("publish @drop @stream")
    cli("land @stream @raw @landed --date 2024-03-05")
    cli(
        "promote @raw cases @bronze @promoted --date 2024-03-05 --infer first --format versioned"
    )
    cli("backfill @raw cases @bronze 2024-03-01 2024-03-31")
    cli("compact @bronze")
    assert_rows(read_table(spark, f"{tmp_path}/bronze").select("id"), [("1",), ("2",)])
    assert cli("quality @bronze @results --run health intake cases") == 0

    catalog_df = make_df(
        spark,
        "rule_id int, table_name string, column_name string, kind string, threshold double, "
        "check_name string, check_level string, enable string, allowed array<string>",
        [(1, "cases", "note", "integral", 1.0, "notes", "Error", "Y", None)],
    )
    catalog_df.write.parquet(f"{tmp_path}/catalog")
    assert cli("verify @bronze @catalog @results --run health intake cases") == 1
