"""Small synthetic test tables that deliberately cover edge cases.

The data is skewed: one IP accounts for over a third of the clicks, including a block of duplicates
within a single second. It also has nulls, boundary values, late-arriving rows, gaps in IDs and chunk
numbers, a daylight-saving gap, a month boundary, duplicate and missing score rows, and malformed CSV
lines. The conversion rate is low, about 3%, as the models' class weights assume.
"""

from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

N_TRAIN, N_TEST = 12_000, 400
HOT_IP = 2**32 - 1
CONVERTING_APPS = (9, 65535)
TRAIN_CHUNKS = (2, 3, 10, 11)
# 02:30 on this day does not exist in New York.
DST_GAP_TIME = datetime(2024, 3, 10, 2, 30)

_CLICK_FIELDS = {
    "ip": pa.int64(),
    "app": pa.int32(),
    "device": pa.int32(),
    "os": pa.int32(),
    "channel": pa.int32(),
}
_TIMESTAMP_TYPE = pa.timestamp("us")
_TEST_SCORE_FIELDS = {
    "click_id": pa.int64(),
    "path": pa.string(),
    "is_attributed": pa.float64(),
}
TABLE_SCHEMAS = {
    "train_log": {
        "row_id": pa.int64(),
        **_CLICK_FIELDS,
        "click_time": _TIMESTAMP_TYPE,
        "attributed_time": _TIMESTAMP_TYPE,
    }
    | {"is_attributed": pa.int32(), "chunk_no": pa.int32()},
    "test_log": {
        "click_id": pa.int64(),
        **_CLICK_FIELDS,
        "click_time": _TIMESTAMP_TYPE,
        "chunk_no": pa.int32(),
    },
    "log_lines": {"path": pa.string(), "line_no": pa.int64(), "line": pa.string()},
    "oof_scores": {"row_id": pa.int64(), "path": pa.string(), "fold": pa.int32()}
    | {"is_attributed": pa.int32(), "is_attributed_oof": pa.float64()},
    "oof_test_scores": _TEST_SCORE_FIELDS,
    "submissions": _TEST_SCORE_FIELDS,
    "score_vectors": {
        "path": pa.string(),
        "line_pos": pa.int64(),
        "score": pa.float64(),
    },
    "documents": {"doc_id": pa.int64(), "text": pa.string()},
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
}

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
# Synthetic input files. Most of these lines are intentionally malformed.
RAW_CSV_FILES = {
    "in/b.csv": [
        None,
        f"{BOM}\r",
        f"{BOM}click_time,remark,app,ip,ip,os,is_attributed\r",
        "2024-03-10 02:30:00,café,65535,4294967295,x,,1\r",
        "2024-02-29 23:59:59,,007,0000000000000000000000001,,0,0",
        "2024-02-29 23:59:59,,007,0000000000000000000000001,,0,0",
        "2023-02-29 10:00:00,,1,1,,1,0",
        "2024-01-01 24:00:00,,1,1,,1,0",
        "2024-01-01 10:00:60,,1,1,,1,0",
        "2024-1-1 10:00:00,,1,1,,1,0",
        "2024-01-01T10:00:00,,1,1,,1,0",
        "2024-01-01 10:00:00,,65536,1,,1,0",
        "2024-01-01 10:00:00,,1,4294967296,,1,0",
        "2024-01-01 10:00:00,,1,99999999999999999999999,,1,0",
        "2024-01-01 10:00:00,,-1,1,,1,0",
        "2024-01-01 10:00:00,,1.0,1,,1,0",
        "2024-01-01 10:00:00,, 1,1,,1,0",
        "2024-01-01 10:00:00,,١,1,,1,0",
        "2024-01-01 10:00:00,,,1,,1,0",
        "2024-01-01 10:00:00,,1,1,,1,",
        "2024-01-01 10:00:00,,1,1,,1,2",
        "2024-01-01 10:00:00,,1,1,,1,0\r\r",
        "2024-01-01 10:00:00,,1,1,,1,0,",
        "2024-01-01 10:00:00,,1",
        "click_time,remark,app,ip,ip,os,is_attributed",
        "",
    ],
    "in/B.csv": [
        "click_id,ip,app,click_time",
        *(f"{n},5,6,2024-01-01 00:00:00" for n in range(60)),
        ",5,6,x",
    ],
    "in/no_app.csv": ["ip,click_time", "1,2024-01-01 00:00:00"],
    "in/header_only.csv": ["ip,app,click_time"],
    "in/blank.csv": ["", None],
}
N_VALID_LINES = 63

SPECIAL_CHARS_MODEL_NAME = "_Wéird +%/[1]*"


def write_table(data_dir: Path, name: str, rows: list[dict]) -> None:
    pq.write_table(
        pa.Table.from_pylist(rows, pa.schema(TABLE_SCHEMAS[name])),
        Path(data_dir) / f"{name}.parquet",
    )


def write_tables(data_dir: Path) -> None:
    rng = np.random.default_rng(7)
    train = _clicks(rng, N_TRAIN, "row_id", TRAIN_CHUNKS)
    test = _clicks(rng, N_TEST, "click_id", (2, 5))
    paired_models = ("trees", "net", "factor", SPECIAL_CHARS_MODEL_NAME)
    oof_paths = [f"oof/{model}_oof.csv" for model in (*paired_models, "draft", "")]
    test_paths = [
        f"oof_test/{model}_oof_test.csv" for model in (*paired_models, "Draft", "")
    ]
    submission_paths = [
        f"output/{name}.csv" for name in ("trees_a", "trees_b", "online", "stacked")
    ]
    vector_lengths = {
        "v/whole.csv": N_TEST,
        "v/short.csv": N_TEST - 1,
        "v/long.csv": N_TEST + 1,
    }
    tables = {
        "train_log": train,
        "test_log": test,
        "log_lines": [
            {"path": path, "line_no": 3 * line_idx, "line": line}
            for path, lines in RAW_CSV_FILES.items()
            for line_idx, line in enumerate(lines)
        ],
        "oof_scores": _make_score_rows(
            rng, train, "row_id", "is_attributed_oof", oof_paths
        )
        + [
            {
                "row_id": 1,
                "path": "elsewhere/unscored.csv",
                "fold": 0,
                "is_attributed": 1,
            }
        ],
        "oof_test_scores": _make_score_rows(
            rng, test, "click_id", "is_attributed", test_paths
        ),
        "submissions": _make_score_rows(
            rng, test, "click_id", "is_attributed", submission_paths
        ),
        "score_vectors": [
            {
                "path": path,
                "line_pos": 5 * line_idx,
                "score": None if line_idx % 50 == 0 else round(rng.random(), 1),
            }
            for path, length in vector_lengths.items()
            for line_idx in range(length)
        ],
        **_make_document_tables(rng),
    }
    for name, rows in tables.items():
        write_table(
            data_dir, name, [rows[index] for index in rng.permutation(len(rows))]
        )


def _clicks(rng, n_rows: int, id_column: str, chunks: tuple[int, ...]) -> list[dict]:
    def random_choice(*values):
        return values[rng.integers(len(values))]

    other_apps = (0, 2, 10, 11 if id_column == "row_id" else 77)
    clicks = []
    for row_idx, click_id in enumerate(np.cumsum(rng.integers(1, 4, n_rows)).tolist()):
        click = {
            "ip": HOT_IP if rng.random() < 0.3 else int(rng.integers(60)),
            "app": random_choice(
                *(CONVERTING_APPS if rng.random() < 0.1 else other_apps)
            ),
            "device": random_choice(0, 0, 0, 1, None),
            "os": random_choice(1, 2, 65535, None),
            "channel": random_choice(1, 5, 100, None),
            "click_time": datetime(2024, 2, 29)
            + timedelta(minutes=10 * int(rng.integers(400))),
        }
        if row_idx % 8 == 0:
            click = {
                "ip": HOT_IP,
                "app": 2,
                "device": None,
                "os": 1,
                "channel": None,
                "click_time": DST_GAP_TIME,
            }
        label = int(rng.random() < (0.3 if click["app"] in CONVERTING_APPS else 0.003))
        chunk_no = chunks[row_idx * len(chunks) // n_rows]
        clicks.append(
            {id_column: click_id, **click, "is_attributed": label, "chunk_no": chunk_no}
        )
    return clicks


def _make_score_rows(
    rng, clicks: list[dict], id_column: str, score_column: str, paths: list[str]
) -> list[dict]:
    rows = []
    for index, path in enumerate(paths):
        for click in [*clicks, {id_column: 10**12, "is_attributed": 0}]:
            score = round(
                float(
                    np.clip(
                        0.2 + 0.4 * click["is_attributed"] + rng.normal(0, 0.2), 0, 1
                    )
                ),
                1 + 3 * index,
            )
            row = {**click, "path": path, "fold": int(rng.integers(3))}
            row[score_column] = None if rng.random() < 0.02 else score
            rows += [row] * int(rng.choice([0, 1, 2], p=[0.02, 0.9, 0.08]))
    return rows


def _make_document_tables(rng) -> dict[str, list[dict]]:
    documents = [{"doc_id": 1_000, "text": None}]
    labels = [{"doc_id": 2_000, "quality": 1, "toxic": 1}]
    for doc_id in range(200):
        quality = int(rng.random() < 0.6)
        toxic = int(rng.random() < 0.3)
        words = (
            [f"word{word_id}" for word_id in rng.integers(50, size=30)]
            + ["Tidy"] * quality
            + ["grümpy!"] * toxic
        )
        documents.append({"doc_id": doc_id, "text": " ".join(words)})
        if doc_id < 160:
            labels.append(
                {
                    "doc_id": doc_id,
                    "quality": quality if doc_id else 7,
                    "toxic": toxic if doc_id else None,
                }
            )
    return {"documents": documents, "labels": labels}
