"""Test incremental ingestion. All click files written here, including the malformed lines, are synthetic."""

import shutil
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit, raise_error

from clickmill.jobs import features, ingestion
from clickmill.jobs.sql import load_statement
from clickmill.session import create_small_df
from clickmill.sources.append_log import AppendLog
from clickmill.sources.workspace import Workspace
from clickmill.streaming.deliveries import CsvIngestStream
from tests.helpers import assert_same_rows, run_sql
from tests.made_up_tables import BOM, write_table

CLICK_TIME = "2024-01-01 04:00:00"


def get_parquet_mtimes(data_dir):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(data_dir).glob("*.parquet/*/*.parquet")
    }


def test_second_batch_writes_only_new_rows(spark, workspace, tmp_path):
    (input_dir := tmp_path / "inbox").mkdir()
    (input_dir / "m.csv").write_text(
        f"ip,app,click_time,is_attributed\n1,1,{CLICK_TIME},0\ncut\rshort\n\n2,1,{CLICK_TIME},1"
    )
    (input_dir / "n.csv").write_text(
        f"{BOM}click_time,app,ip,click_id\r\n{CLICK_TIME},1,3,7\r\n{CLICK_TIME},1,4,7\r\n"
    )
    first_batch_rows = ingestion.stream_csv_deliveries(
        spark, "", workspace.root, str(input_dir)
    ).collect()
    data_dir = workspace.read_report("stream_csv_deliveries")["data_dir"]
    mtimes_before = get_parquet_mtimes(data_dir)

    (input_dir / "a.csv").write_text(
        f"is_attributed,click_id,ip,app,click_time\n0,9,5,1,{CLICK_TIME}"
    )
    (input_dir / "b.csv").write_text(
        f"click_id,ip,app,click_time\n7,6,1,{CLICK_TIME}\n9,7,1,{CLICK_TIME}"
    )
    (input_dir / "c.csv").write_text(f"ip,app,click_time\n8,1,{CLICK_TIME}")
    lines_df = ingestion.stream_csv_deliveries(
        spark, "", workspace.root, str(input_dir)
    )
    assert set(first_batch_rows) < set(lines_df.collect())
    assert sorted(
        map(
            tuple,
            lines_df.select(
                "chunk_no", "file_position", "status", "position", "ip"
            ).collect(),
        )
    ) == [
        (0, 0, "train", 0, 1),
        (0, 1, "invalid", None, None),
        (0, 2, "train", 1, 2),
        (1, 0, "test", 0, 3),
        (1, 1, "repeat", None, 4),
        (2, 0, "train", 2, 5),
        (3, 0, "repeat", None, 6),
        (3, 1, "test", 1, 7),
        (4, 0, "unidentified", None, 8),
    ]
    mtimes_after = get_parquet_mtimes(data_dir)
    assert mtimes_before.items() < mtimes_after.items()
    new_paths = [
        str(path)
        for path in mtimes_after.keys() - mtimes_before.keys()
        if "files.parquet" not in path.parts
    ]
    assert spark.read.schema("path string").parquet(*new_paths).count() == 4
    quarantine_df = (
        CsvIngestStream(workspace).log.read("quarantine").where(col("chunk_no") < 2)
    )
    assert sorted(row.line for row in quarantine_df.collect()) == [
        f"{CLICK_TIME},1,4,7\r",
        "cut\rshort",
    ]
    assert features.features_basic(spark, data_dir).count() == 5


@pytest.mark.usefixtures("always_slice", "uncoalesced")
def test_ingestion_is_idempotent_after_crash_and_redelivery(
    spark, workspace, tmp_path, monkeypatch
):
    files = {
        "": [
            "ip,app,click_time,is_attributed",
            *(f"{BOM * (n % 3)}{n},1,{CLICK_TIME},1" for n in range(90)),
        ],
        "_é */[1]=%"
        + "long"
        * 90: [
            "click_id,ip,app,click_time",
            *(f"{n % 7},{n},1,{CLICK_TIME}" for n in range(60)),
        ],
        "\N{REPLACEMENT CHARACTER}": [
            "ip,click_id,app,click_time",
            f"1,3,1,{CLICK_TIME}",
            f"1,8,1,{CLICK_TIME}",
        ],
        "\N{GRINNING FACE}": [
            "ip,click_id,app,click_time",
            f"2,8,1,{CLICK_TIME}",
            "two\nlines",
        ],
    }
    lines = [
        dict(path=path, line_no=2 * i, line=line)
        for path in files
        for i, line in enumerate(files[path])
    ]
    write_table(tmp_path, "log_lines", lines[::-1])
    original_move_in = Workspace.move_in

    def failing_move_in(self, source, name):
        if "test_log" in name:
            raise OSError("made-up crash")
        original_move_in(self, source, name)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(Workspace, "move_in", failing_move_in)
        ingestion.stream_csv_deliveries(
            spark, str(tmp_path), workspace.root, deliveries=2
        )
    input_dir = Path(CsvIngestStream(workspace).inbox)
    for i, batch_dir in enumerate(
        [*input_dir.iterdir(), *2 * list(input_dir.parent.glob("staging/*/arrival=1"))]
    ):
        shutil.copytree(batch_dir, input_dir / f"again-{i}")
    actual = ingestion.stream_csv_deliveries(
        spark, str(tmp_path), workspace.root
    ).toArrow()
    assert_same_rows(
        actual, run_sql(str(tmp_path), load_statement("stream_csv_deliveries"))
    )


def test_reimport_does_not_rewrite_existing_files(spark, awkward_dir, workspace):
    n_clicks = ingestion.import_click_logs(spark, awkward_dir, workspace.root).count()
    mtimes_before = get_parquet_mtimes(workspace.path("logs"))
    assert (
        ingestion.import_click_logs(spark, awkward_dir, workspace.root).count()
        == n_clicks
    )
    mtimes_after = get_parquet_mtimes(workspace.path("logs"))
    assert mtimes_before.items() <= mtimes_after.items()
    assert (
        spark.read.schema("ip bigint")
        .parquet(*map(str, mtimes_after.keys() - mtimes_before.keys()))
        .count()
        == 0
    )


def test_failed_append_commits_no_partial_data(spark, workspace):
    schemas = {"one": "id bigint", "other": "id bigint"}
    df = create_small_df(spark, [(1,)], "id bigint")
    AppendLog(workspace, "log", schemas).append({"one": df}, added=1)
    with pytest.raises(Exception, match="made-up"):
        failing_df = df.select(raise_error(lit("made-up")).cast("long").alias("id"))
        AppendLog(workspace, "log", schemas).append(
            {"one": df, "other": failing_df}, added=2
        )
    log = AppendLog(workspace, "log", schemas)
    log.append({"other": df}, added=1)
    assert (log.read("one").count(), log.read("other").count(), log.totals) == (
        1,
        1,
        {"added": 2},
    )
