"""Mix sources by target weight, meeting each source's token budget exactly when possible with whole documents.

Each source is repeated for as many full epochs as fit in its target. Filling the remainder is a subset-sum
problem, solved on the source's histogram of exact document lengths. The histogram stays small regardless of
document count: n distinct lengths require at least n(n - 1) / 2 words. The solution is a document quota per
length, filled in seeded random order. The texts are only joined to a table with one row per source and length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    regexp_count,
    when,
)

from clickmill.functions.hashing import random_sort_key
from clickmill.llm.rows import packed_column, sanitize_text, packed, unpack_rows
from clickmill.operators.lookups import Lookup, null_safe_join
from clickmill.operators.ordering import with_position
from clickmill.session import materialized

_HISTOGRAM_KEYS = ["source", "size"]


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace; null text gives 0."""
    return regexp_count(sanitize_text(text), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    budget_share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add each document's ``size``, its source's ``source_size`` and ``target``, and its ``repeats`` in the mix.

    ``documents`` must have ``doc_id`` and ``source``; ``weights`` has one ``source`` and ``weight`` row per source.
    ``size`` is the document length in tokens and defaults to the word count of ``text``. The total budget is
    ``budget_share`` times the total size, allocated to sources by weight. Each target is capped at ``max_repeats``
    times the source's size, and the excess is redistributed to the other sources. The result is deterministic
    for a given seed, regardless of partitioning.

    A null source is treated as a regular source, and a source without a weight has target 0. Documents with a
    null size or text have size 0 and are never selected. If two totals are equally close to a target, the
    smaller is used. Rows with the same id, source and size are all counted and get the same ``repeats``. Empty
    input gives empty output. Other columns are preserved unless they share a name with an output column, which
    overwrites them.
    """
    plan = _build_mix_plan(documents, weights, size, budget_share, max_repeats, seed)
    return unpack_rows(plan, "size", "source_size", "target", "repeats")


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    budget_share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each row of ``documents``, unchanged, repeated as many times as :func:`plan_mix` specifies."""
    plan = _build_mix_plan(documents, weights, size, budget_share, max_repeats, seed)
    repeated_rows = plan.withColumn("copy", explode(array_repeat(lit(0), "repeats")))
    return repeated_rows.select(
        *(packed_column(name).alias(name) for name in documents.columns)
    )


def with_source_targets(
    sources: DataFrame, budget_share: float, max_repeats: int
) -> DataFrame:
    """Add a ``target`` column to a DataFrame with ``source_size`` and ``weight``.

    Uses water-filling: the target per unit of weight is raised until no more sources reach their cap. Each
    iteration is a single aggregation, so this scales to any number of sources.
    """
    cap = col("source_size") * max_repeats
    weight = col("weight")
    target_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = cap <= weight * target_per_weight
        total_size, capped_size, uncapped_weight, n_capped = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
            count_if(is_capped),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(cap.cast("double"), weight * target_per_weight)
            )
        target_per_weight = max(
            target_per_weight,
            (budget_share * total_size - (capped_size or 0)) / uncapped_weight,
        )
        prev_n_capped = n_capped


def select_counts_for_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Return how many documents of each length to select so that their total is closest to ``budget``.

    ``lengths`` must be ascending, and ``counts`` gives the number of documents available for each length.

    To preserve the source's length distribution, as much of the budget as possible is allocated proportionally, and a
    knapsack solver fills the remainder. The remainder grows until the total is provably optimal: either no closer
    multiple of the lengths' GCD exists, or the solver was given the entire budget.
    """
    total_size = int(lengths @ counts)
    gcd = max(int(np.gcd.reduce(lengths)), 1)
    budget = min(budget, total_size)
    knapsack_budget = 2 * int(lengths[-1])
    while True:
        # Flooring cumulative counts, longest first, carries fractions to shorter lengths, so the total never overshoots.
        cumulative_counts = np.floor(
            np.cumsum(counts[::-1])
            * (max(budget - knapsack_budget, 0) / max(total_size, 1))
        )
        selected = np.minimum(
            np.diff(cumulative_counts.astype(counts.dtype), prepend=0)[::-1], counts
        )
        selected += _solve_knapsack(
            lengths, counts - selected, budget - int(lengths @ selected)
        )
        if (
            knapsack_budget >= budget
            or -gcd <= 2 * (int(lengths @ selected) - budget) < gcd
        ):
            return selected
        knapsack_budget *= 4


def _solve_knapsack(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Return the per-length counts whose total is closest to ``budget``.

    Uses dynamic programming over bundles of ..., 4, 2 and 1 equal-length documents. While adding bundles of 2^k,
    sums are stored in units of 2^k, and sums too low for the smaller bundles to make up are pruned. This bounds
    the DP table to a small multiple of the sum of the distinct lengths, regardless of the budget.
    """
    slack = min(budget, int(lengths[-1]))
    usable_counts = np.minimum(counts, (budget + slack) // np.maximum(lengths, 1)) * (
        lengths > 0
    )
    unprocessed_size = int(lengths @ usable_counts)
    sums = np.zeros(1, np.int64)
    dp_tables = []
    for power, indices in reversed(
        list(enumerate(_iter_binary_bundles(usable_counts)))
    ):
        sums = 2 * sums[(sums << power + 1) + unprocessed_size >= budget - slack]
        low = sums[0]
        high = min(sums[-1] + lengths[indices].sum(), (budget + slack) >> power)
        is_reachable = np.zeros(high - low + 1, bool)
        backpointers = np.full(high - low + 1, -1, np.int32)
        is_reachable[sums - low] = True
        for i in indices:
            if power == 0 and low <= budget <= high and is_reachable[budget - low]:
                break
            newly_reachable = (
                np.flatnonzero(is_reachable[: -lengths[i]] > is_reachable[lengths[i] :])
                + lengths[i]
            )
            is_reachable[newly_reachable], backpointers[newly_reachable] = True, i
        sums = low + np.flatnonzero(is_reachable)
        unprocessed_size = unprocessed_size - (int(lengths[indices].sum()) << power)
        dp_tables.append((low, backpointers))

    selected = np.zeros_like(counts)
    remaining = sums[np.argmin(np.abs(sums - budget))]
    for power, (low, backpointers) in enumerate(reversed(dp_tables)):
        while (i := backpointers[remaining - low]) >= 0:
            selected[i] += 1 << power
            remaining -= lengths[i]
        remaining //= 2
    return selected


def _iter_binary_bundles(counts: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the length index of each bundle, for bundle sizes 1, 2, 4, ... in turn.

    A length has at most two bundles of each size, and its bundles can be combined into any number up to its count.
    """
    while counts.any():
        n_bundles = np.minimum(counts, 2 - counts % 2)
        yield np.random.default_rng(0).permutation(
            np.repeat(np.arange(len(counts)), n_bundles)
        )
        counts = (counts - n_bundles) // 2


def _build_mix_plan(
    documents: DataFrame,
    weights: DataFrame,
    size: Column | None,
    budget_share: float,
    max_repeats: int,
    seed: int,
) -> DataFrame:
    size = (
        word_count(col("text")) if size is None else greatest(size.cast("long"), lit(0))
    )
    rows = packed(
        documents, source=col("source"), size=size, draw=random_sort_key("doc_id", seed)
    )
    doc_sizes = materialized(rows.select(*_HISTOGRAM_KEYS, "draw"))
    histogram = doc_sizes.groupBy(*_HISTOGRAM_KEYS).agg(count("*").alias("documents"))

    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted_sources = null_safe_join(
        sources,
        weights.groupBy("source").agg(F.max("weight").alias("weight")),
        ["source"],
    )
    weighted_sources = materialized(
        weighted_sources.withColumn(
            "weight", greatest(col("weight").cast("double"), lit(0.0))
        )
    )
    cells = null_safe_join(
        histogram,
        with_source_targets(weighted_sources, budget_share, max_repeats).drop("weight"),
        ["source"],
    )
    schema = cells.withColumns(
        {"epochs": col("documents"), "extra": col("documents")}
    ).schema.toNullable()
    quotas = Lookup.prepare(
        doc_sizes,
        cells.groupBy("source").applyInArrow(_compute_quotas, schema),
        _HISTOGRAM_KEYS,
    )

    ranked = with_position(
        quotas.attach(doc_sizes, ["draw"]).where(col("extra") > 0),
        ["draw"],
        _HISTOGRAM_KEYS,
    )
    cutoffs = ranked.where(col("position") == col("extra") - 1).select(
        *_HISTOGRAM_KEYS, col("draw").alias("last_draw")
    )
    plan_lookup = Lookup.prepare(
        doc_sizes,
        null_safe_join(quotas.table, cutoffs, _HISTOGRAM_KEYS),
        _HISTOGRAM_KEYS,
    )
    is_extra = coalesce(col("draw") <= col("last_draw"), lit(False))
    return plan_lookup.attach(rows, ["draw"]).withColumn(
        "repeats", (col("epochs") + is_extra.cast("long")).cast("int")
    )


def _compute_quotas(cells: pa.Table) -> pa.Table:
    """Add ``epochs`` (full passes) and ``extra`` (documents per length to sample once more) to one source's histogram."""
    cells = cells.sort_by("size")
    lengths = cells["size"].to_numpy()
    counts = cells["documents"].to_numpy()
    epochs, remainder = divmod(
        round(cells["target"][0].as_py()), max(cells["source_size"][0].as_py(), 1)
    )
    cells = cells.append_column("epochs", pa.array(epochs * (lengths > 0), pa.int64()))
    return cells.append_column(
        "extra",
        pa.array(select_counts_for_budget(lengths, counts, remainder), pa.int64()),
    )
