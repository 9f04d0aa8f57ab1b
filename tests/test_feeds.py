import csv
import io
import json
import random

import pytest
from pyspark.errors import PySparkException

from lakewarden.operators import csv_rows
from lakewarden.operators.csv_rows import assemble_rows
from lakewarden.sources import feeds
from tests.builders import finished_stages, make_df, physical_plan
from tests.compare import assert_rows

REPORTS_CSV = '''report_date,region,cases,note
2024-03-01,north,10,ok
2024-03-01,south,,"a, b"

2024-03-02,north,7,"said ""hi""",surplus
2024-03-02,east,-1
'''


def make_random_csv(seed, rows):
    """Return random CSV text with quotes, commas and newlines, and its ``csv.reader`` rows."""
    rng = random.Random(seed)
    output = io.StringIO()
    writer = csv.writer(output, lineterminator="\n")
    writer.writerow(["plain", 'two\n"lines"', f"only in {seed}"])
    for _ in range(rows):
        cells = [
            "".join(rng.choices('ab é,"\n\\', k=rng.randint(0, 8))) for _ in range(4)
        ]
        writer.writerow(cells[: rng.randint(0, 4)])
    text = "\n" + output.getvalue()
    return text, [row for row in csv.reader(io.StringIO(text)) if row]


def test_csv_rows_are_parsed_with_per_file_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text(REPORTS_CSV)
    (tmp_path / "b+c %20.CSV").write_bytes(
        '\ufeff"cases",region\r\n" 3",""\r\n'.encode()
    )
    (tmp_path / "empty.csv").write_text("")
    (tmp_path / "header.csv").write_text("never,used\n")
    (tmp_path / "other.log").write_text("not,csv\n1,2\n")
    df = feeds.read_csv_feed(spark, str(tmp_path))
    assert df.columns == ["source", "cases", "note", "region", "report_date"]
    assert_rows(
        df,
        [
            ("a.csv", "10", "ok", "north", "2024-03-01"),
            ("a.csv", None, "a, b", "south", "2024-03-01"),
            ("a.csv", "7", 'said "hi"', "north", "2024-03-02"),
            ("a.csv", "-1", None, "east", "2024-03-02"),
            ("b+c %20.CSV", " 3", None, None, None),
        ],
    )


def test_keep_empty_distinguishes_empty_from_missing_cells(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y,z\n1,\n")
    df = feeds.read_csv_feed(
        spark, str(tmp_path / "a.csv"), ["y", "z", "Y"], keep_empty=True
    )
    assert_rows(df, [("a.csv", "", None, None)])


@pytest.mark.parametrize("split_bytes", [29, 1000, 2**27])
def test_rows_do_not_depend_on_file_split_boundaries(
    spark, tmp_path, configure, split_bytes
):
    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    expected = []
    for seed in range(2):
        text, (header, *rows) = make_random_csv(seed, rows=80)
        (tmp_path / f"{seed}.csv").write_text(text)
        records = [dict(zip(header, [*row, None, None])) for row in rows]
        payloads = [
            json.dumps(r, ensure_ascii=False, separators=(",", ":")) for r in records
        ]
        expected += [(f"{seed}.csv", payload) for payload in payloads]
    assert_rows(feeds.read_feed(spark, str(tmp_path)), expected)


def test_format_depends_only_on_file_extension_or_explicit_argument(spark, tmp_path):
    (tmp_path / "csv_export").mkdir()
    (tmp_path / "csv_export" / "a.json").write_text('a,b\n\n "1,2 \nlast')
    lines = [("a,b",), ("",), (' "1,2 ',), ("last",)]
    assert_rows(feeds.read_feed(spark, str(tmp_path)).select("data"), lines)
    assert_rows(feeds.read_line_feed(spark, str(tmp_path)).select("data"), lines)
    assert feeds.read_feed(spark, str(tmp_path), "csv").count() == 1
    with pytest.raises(ValueError, match="format"):
        feeds.read_feed(spark, str(tmp_path), "xml")


@pytest.mark.parametrize("spelling", ["{}", "{}/", "file:{}", "file://{}"])
def test_source_paths_are_relative_for_any_input_path_format(spark, tmp_path, spelling):
    feed_dir = tmp_path / "old é 🧪"
    (feed_dir / "a b").mkdir(parents=True)
    (feed_dir / "a b" / "c.log").write_text("x")
    assert_rows(
        feeds.read_line_feed(spark, spelling.format(feed_dir)), [("a b/c.log", "x")]
    )


def test_quoted_crlf_is_preserved_in_payloads_and_normalized_in_columns(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_bytes(b'\r\na,b\r\n"x\r\n\r\ny","z\r"\r\n\r\n')
    payloads_df = feeds.read_feed(spark, str(tmp_path)).select("data")
    assert_rows(payloads_df, [(r'{"a":"x\r\n\r\ny","b":"z\r"}',)])
    assert_rows(feeds.read_csv_feed(spark, str(tmp_path)), [("a.csv", "x\n\ny", "z\r")])


def test_single_line_rows_are_not_shuffled_or_checkpointed(
    spark, tmp_path, monkeypatch
):
    materialize, row_counts = csv_rows.materialize, []

    def materialize_spy(df):
        row_counts.append(df.count())
        return materialize(df)

    monkeypatch.setattr(csv_rows, "materialize", materialize_spy)
    (tmp_path / "a.csv").write_text("a,b\n" + '1,"x, y"\n' * 1000)
    payloads_df = feeds.read_feed(spark, str(tmp_path))
    assert payloads_df.count() == 1000 and max(row_counts) == 1
    assert "Exchange hashpartitioning" not in physical_plan(payloads_df)


def test_blocks_with_multiline_cells_are_fetched_and_sorted_once(spark, tmp_path):
    (tmp_path / "a.csv").write_text('a\n"x\n\ny"\n\n' + "1\n" * 1000)
    with finished_stages(spark) as stages:
        payloads_df = feeds.read_feed(spark, str(tmp_path)).select("data")
        assert_rows(payloads_df, [(r'{"a":"x\n\ny"}',), *[('{"a":"1"}',)] * 1000])
    shuffle_write_records = sum(stage.shuffleWriteRecords() for stage in stages)
    assert sum(stage.shuffleReadRecords() for stage in stages) == shuffle_write_records


def test_format_is_inferred_only_from_csv_only_globs():
    for pattern in (feeds.CSV_GLOB, "*.csv", "{a,b}-?.CSV"):
        assert feeds.infer_format_from_glob(pattern) == "csv"
    for pattern in ("*", "*csv", "*.csv*", "*.cs?", "{*.log,*.csv}", "*.[ct]sv"):
        assert feeds.infer_format_from_glob(pattern) is None


def test_file_splits_are_stable_when_config_changes_between_passes(
    spark, tmp_path, configure
):
    (tmp_path / "a.csv").write_text("a\n" + "1\n" * 100)
    payloads_df = feeds.read_feed(spark, str(tmp_path))
    configure("spark.sql.files.maxPartitionBytes", 29)
    assert_rows(payloads_df, [("a.csv", '{"a":"1"}')] * 100)


def test_line_added_after_first_pass_fails_the_job(spark, tmp_path):
    (tmp_path / "a.csv").write_text("a\n111\n")
    payloads_df = feeds.read_feed(spark, str(tmp_path))
    (tmp_path / "a.csv").write_text("a\n1\n2\n")
    with pytest.raises(PySparkException, match="a.csv was split differently"):
        payloads_df.collect()


def test_hidden_files_raise_error_listing_their_paths(spark, tmp_path):
    for (
        name
    ) in "a.csv _b.csv x/.c.csv _export/y/d.csv _SUCCESS _k=v/e.csv _f.log".split():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("h\n1\n")
    with pytest.raises(
        feeds.HiddenFilesError, match=r"\['_b.csv', '_export/y/d.csv', 'x/.c.csv'\]"
    ):
        feeds.read_csv_feed(spark, str(tmp_path))
    with pytest.raises(feeds.HiddenFilesError):
        feeds.read_feed(spark, f"{tmp_path}/_f.log")
    sources_df = feeds.scan_files(spark, str(tmp_path), ignore=["_*", ".c.csv"]).select(
        "source"
    )
    assert_rows(sources_df.distinct(), [("a.csv",), ("_k=v/e.csv",)])


def test_duplicate_header_names_preserve_all_cells(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,x\n1,2\n")
    assert feeds.read_feed(spark, str(tmp_path)).first().data == '{"x":"1","x#2":"2"}'


def test_unclosed_quote_raises_when_row_exceeds_max_bytes(spark):
    lines = ["h", '"open', *["more"] * 50]
    lines_df = make_df(
        spark,
        "source string, block int, position int, line string",
        [("bad.csv", i // 10, i, line) for i, line in enumerate(lines)],
    )
    with pytest.raises(PySparkException, match="unclosed quote in bad.csv"):
        assemble_rows(lines_df, max_row_bytes=100).collect()


def test_validation_counts_match_csv_module(spark):
    text, (header, *rows) = make_random_csv(3, rows=200)
    lines_by_file = {
        1: text.split("\n")[:-1],
        2: ["", 'x"'],
        4: ["", "a,b"],
        5: ["a", "1"],
        9: ["?"],
    }
    object_keys = {1: "a.CSV", 2: "csv/b.log", 3: "c.csv", 4: "d.csv", 5: "e.csv"}
    files_df = make_df(
        spark,
        "file_id int, object_key string, feed string",
        [(*item, "f") for item in object_keys.items()],
    )
    lines_df = make_df(
        spark,
        "file_id int, line_no bigint, line string",
        [
            (file_id, 3 * i - 20, line)
            for file_id, lines in lines_by_file.items()
            for i, line in enumerate(lines)
        ],
    )
    short_row_count = sum(len(row) < len(header) for row in rows)
    long_row_count = sum(len(row) > len(header) for row in rows)
    assert_rows(
        feeds.validate_files(files_df, lines_df, lines_per_block=7),
        [
            (
                1,
                "csv",
                len(lines_by_file[1]),
                len(rows),
                3,
                short_row_count,
                long_row_count,
                "ragged",
            ),
            (2, "lines", 2, 2, None, 0, 0, "ok"),
            (3, "csv", 0, 0, None, 0, 0, "empty"),
            (4, "csv", 2, 0, 2, 0, 0, "empty"),
            (5, "csv", 2, 1, 1, 0, 0, "ok"),
        ],
    )
