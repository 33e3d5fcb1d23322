import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from clickmill.session import materialized
from clickmill.sources.workspace import Workspace
from clickmill.streaming.monitoring import update_ema
from tests.made_up_tables import TRAIN_CHUNKS


def predict_scores(weights, clicks):
    return 1 / (1 + np.exp(-weights[np.stack(clicks.token_buckets)].sum(axis=1)))


def compute_sample_weights(clicks):
    return np.where(clicks.is_attributed == 1, 1, 0.2) * np.where(
        clicks.hour.isin([4, 5, 10, 13, 14]), 1, 0.5
    )


@pytest.fixture
def run_with_a_crash(spark, awkward_dir, workspace, monkeypatch):
    """Run a job, inject a failure after its second chunk is written but before it is marked finished, then restart."""
    original_make_folder = Workspace.make_folder

    def failing_make_folder(self, name):
        if "/finished/" in name and name.endswith(f"={TRAIN_CHUNKS[1]}"):
            raise OSError("made-up crash")
        return original_make_folder(self, name)

    def run(job):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up crash"
        ):
            patch.setattr(Workspace, "make_folder", failing_make_folder)
            job(spark, awkward_dir, workspace.root)
        return job(spark, awkward_dir, workspace.root)

    return run


def test_update_ema_skips_null_values():
    ema, history = None, []
    for auc in (None, 0.9, 0.8, None, 0.7):
        history.append(ema := update_ema(ema, auc))
    assert history == pytest.approx([None, 0.9, 0.88, 0.88, 0.844])
