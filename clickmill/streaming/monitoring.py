"""Monitor model quality on a streaming click log."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clickmill.operators.metrics import roc_auc
from clickmill.sources.workspace import Workspace
from clickmill.streaming.chunks import Chunk
from clickmill.streaming.sinks import ChunkLedger

# Weight of the latest AUC in the exponential moving average (EMA).
EMA_ALPHA = 0.2


def update_ema(ema: float | None, auc: float | None) -> float | None:
    """Return the EMA updated with ``auc``. An undefined AUC leaves it unchanged."""
    if ema is None or auc is None:
        return auc if ema is None else ema
    return (1 - EMA_ALPHA) * ema + EMA_ALPHA * auc


class AucMonitor:
    """Records the exact AUC of every second chunk and its exponential moving average in a metrics table."""

    def __init__(self, workspace: Workspace, name: str):
        self._ledger = ChunkLedger(
            workspace,
            name,
            "chunk_no int, n_scored bigint, auc double, running_auc double",
        )

    @staticmethod
    def is_due(chunk: Chunk) -> bool:
        return chunk.place % 2 == 1

    def observe(self, chunk: Chunk, scored_df: DataFrame) -> None:
        """Record a chunk's metrics. Call for every chunk; the labelled scores are read only if an evaluation is due."""
        ema = self._ledger.record(chunk.previous).get("running_auc")
        if self.is_due(chunk):
            n_positives, n_negatives, auc = roc_auc(scored_df).first()
            self._ledger.write(
                chunk,
                n_scored=n_positives + n_negatives,
                auc=auc,
                running_auc=update_ema(ema, auc),
            )
        else:
            self._ledger.write(chunk, running_auc=ema)

    def evaluations(self) -> DataFrame:
        return self._ledger.read().dropna(subset="n_scored")
