"""Test that results are unchanged when shuffle files are lost mid-job, as happens on executor loss."""

import threading
import time
from contextlib import contextmanager

import pytest
from py4j.protocol import Py4JJavaError

from clickmill.jobs import get_job_registry
from clickmill.jobs.sql import load_statement
from tests.helpers import assert_same_rows, run_sql


@contextmanager
def losing_shuffle_files(spark):
    """Unregister each new shuffle's map outputs once, shortly after the first output is written."""
    tracker = spark._jsc.sc().env().mapOutputTracker()
    first_shuffle_id = spark._jsc.sc().newShuffleId() + 1
    lost_ids, stop_event = set(), threading.Event()

    def drop_shuffle_outputs():
        while not stop_event.is_set():
            for shuffle_id in (
                set(
                    range(first_shuffle_id, max(lost_ids, default=first_shuffle_id) + 8)
                )
                - lost_ids
            ):
                if tracker.getNumAvailableOutputs(shuffle_id):
                    time.sleep(0.02)
                    try:
                        tracker.unregisterAllMapAndMergeOutput(shuffle_id)
                    except Py4JJavaError:
                        continue
                    lost_ids.add(shuffle_id)

    fault_injector = threading.Thread(target=drop_shuffle_outputs)
    fault_injector.start()
    try:
        yield lost_ids
    finally:
        stop_event.set()
        fault_injector.join()


@pytest.mark.parametrize(
    "name", ["click_history_counts", "build_named_dataset", "roc_auc", "blend_rank"]
)
def test_recomputed_stages_produce_same_rows(
    spark, awkward_dir, always_slice, uncoalesced, name
):
    with losing_shuffle_files(spark) as lost_ids:
        result = get_job_registry()[name](spark, awkward_dir).toArrow()
    assert lost_ids
    assert_same_rows(result, run_sql(awkward_dir, load_statement(name)))
