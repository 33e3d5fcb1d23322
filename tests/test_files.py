from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col

from clickmill.jobs import features, ingestion, score_files
from clickmill.session import shared_folder, create_small_df
from clickmill.sources.click_files import ingest, read_lines
from clickmill.sources.csv_tables import read_csv, save_submission
from clickmill.sources.score_files import save_model_scores
from clickmill.sources.tables import read_table
from clickmill.sources.workspace import Workspace
from tests.helpers import read_csv_parts, read_csv_rows, frame
from tests.made_up_tables import N_TEST, N_VALID_LINES


def test_interrupted_write_preserves_previous_version(spark, workspace):
    workspace.save_table("numbers", spark.range(3))

    def interrupted_write(path):
        spark.range(5).write.parquet(path)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        workspace.publish("numbers", interrupted_write)
    assert workspace.load_table("numbers").count() == 3
    workspace.save_table("numbers", workspace.load_table("numbers").where("id > 0"))
    assert workspace.load_table("numbers").count() == 2
    with pytest.raises(FileNotFoundError):
        workspace.load_table("absent")


def test_workspace_defaults_to_unique_path_under_checkpoint_dir(spark):
    assert shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")
    assert Workspace(spark).root.startswith(shared_folder(spark))
    assert Workspace(spark).root != Workspace(spark).root


def test_cluster_without_checkpoint_dir_raises():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_spark)


@pytest.mark.parametrize(
    ("decimals", "expected"),
    [
        (3, ["1,0.000", "2,0.062", "3,1.000", "4,"]),
        (9, ["1,0.000000001", "2,0.062500000", "3,1.000000000", "4,"]),
    ],
)
def test_save_submission_writes_single_sorted_file_with_fixed_decimals(
    spark, workspace, decimals, expected
):
    scores = create_small_df(
        spark,
        [(4, None), (2, 0.0625), (3, 1.0), (1, 1e-9)],
        "click_id bigint, is_attributed double",
    )
    save_submission(
        workspace,
        "made",
        scores.repartition(3),
        decimals=decimals,
        gzip=True,
        single_file=True,
    )
    output_dir = workspace.require("submissions/made")
    assert read_csv_parts(output_dir) == [["click_id,is_attributed", *expected]]
    assert [path.suffix for path in Path(output_dir).glob("part-*")] == [".gz"]


def test_read_csv_rejects_mismatched_column_order(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text("app,ip\n1,2\n")
    with pytest.raises(Exception, match="swapped.csv"):
        read_csv(spark, str(tmp_path), "ip bigint, app int").collect()


def test_ingestion_quarantines_invalid_lines_and_is_idempotent(
    spark, awkward_dir, workspace
):
    lines = read_table(spark, awkward_dir, "log_lines")
    ingest(workspace, "ingested", lines.where(col("path") == "in/b.csv"))
    for _ in range(2):
        ingested = frame(ingest(workspace, "ingested", lines))
        assert not ingested.duplicated(["path", "line_no"]).any()
        assert ingested.valid.sum() == N_VALID_LINES
    quarantine = frame(
        spark.read.parquet(*map(str, Path(workspace.root).rglob("table=quarantine")))
    )
    assert (
        len(quarantine)
        == (~ingested.valid).sum()
        == len(quarantine.merge(frame(lines)))
    )


def test_ingestion_maps_columns_by_each_file_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("ip,app,click_time\n1,2,2024-01-01 00:00:00\n")
    (tmp_path / "b.csv").write_text("click_time,app,ip\r\n2024-01-01 00:00:00,2,1\r\n")
    result = ingestion.ingest_click_files(spark, "", csv_dir=str(tmp_path)).collect()
    assert [(row.line_no, row.valid, row.ip, row.app) for row in result] == [
        (2, True, 1, 2)
    ] * 2


def test_imported_logs_are_chunked_and_readable_by_downstream_jobs(
    spark, awkward_dir, workspace
):
    imported = frame(
        ingestion.import_click_logs(spark, awkward_dir, workspace.root, chunk_rows=25)
    )
    assert imported[imported.split == "test"].chunk_no.value_counts().to_dict() == {
        0: 25,
        1: 25,
        2: 10,
    }
    data_dir = workspace.read_report("import_click_logs")["data_dir"]
    assert features.features_basic(spark, data_dir).count() == N_VALID_LINES


def test_read_lines_preserves_order_across_file_splits(spark, tmp_path, always_slice):
    (tmp_path / "long.csv").write_text(
        "".join(f"{number}\n" for number in range(1, 3_001))
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        lines = read_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(lines) == 3_000
    assert all(row.line == str(row.line_no) for row in lines)


def test_published_and_plain_csv_score_files_are_paired_by_model_name(spark, workspace):
    schema = "split string, id bigint, is_attributed int, score double"
    for score in (0.9, 0.25):
        scored_df = create_small_df(
            spark, [("train", 1, 0, score), ("test", 1, None, 0.5)], schema
        )
        save_model_scores(workspace, "ours", scored_df)
    root = Path(workspace.root)
    (root / "oof/a+b c_oof.csv").write_text(
        "row_id,is_attributed,is_attributed_oof\n7,1,0.75\n"
    )
    (root / "oof_test/a+b c_oof_test.csv").write_text("click_id,is_attributed\n8,\n")
    (root / "oof_test/lone_oof_test.csv").write_text("click_id,is_attributed\n8,0.1\n")
    result = score_files.pair_prediction_files(
        spark, "", workspace.root, csv_dir=workspace.root
    ).collect()
    assert set(map(tuple, result)) == {
        ("ours", "train", 1, 0.25),
        ("ours", "test", 1, 0.5),
        ("a+b c", "train", 7, 0.75),
        ("a+b c", "test", 8, None),
    }
    assert read_csv_rows(workspace.require("reports/unpaired_files")) == [
        "oof_test/lone_oof_test.csv"
    ]


def test_align_scores_rejects_files_with_wrong_row_count(spark, awkward_dir, workspace):
    score_files.align_scores_by_position(spark, awkward_dir, workspace.root)
    output_dir = workspace.require("submissions/aligned")
    assert len(list(Path(output_dir).glob("file=*"))) == 1
    assert read_csv_parts(output_dir)[0][0] == "click_id,is_attributed"
    assert len(read_csv_rows(output_dir)) == N_TEST
    rejected = sorted(read_csv_rows(workspace.require("reports/rejected_files")))
    assert rejected == [f"v/long.csv,{N_TEST + 1}", f"v/short.csv,{N_TEST - 1}"]
