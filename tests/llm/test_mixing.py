import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from clickmill.llm import jobs
from clickmill.llm.mixing import select_counts_for_budget, mix_sources, plan_mix
from clickmill.session import create_small_df
from tests.helpers import frame, table
from tests.llm.helpers import documents, with_clashing_columns


def reference_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    uncapped_weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    targets = {}
    while True:
        remaining_budget = sum(sizes.values()) - sum(targets.values())
        shares = {
            name: remaining_budget * weight / sum(uncapped_weights.values())
            for name, weight in uncapped_weights.items()
        }
        capped = [name for name, share in shares.items() if share > 3 * sizes[name]]
        if not capped:
            return targets | shares
        for name in capped:
            targets[name] = 3 * sizes[name]
            del uncapped_weights[name]


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(st.integers(0, 60), st.integers(1, 5), min_size=1, max_size=4),
    st.floats(0, 1),
)
def test_knapsack_finds_sum_closest_to_budget(histogram, budget_share):
    lengths, counts = (
        np.array(column) for column in zip(*sorted(histogram.items()), strict=True)
    )
    budget = int(budget_share * (lengths @ counts))
    reachable_sums = {
        lengths @ choice for choice in product(*(range(count + 1) for count in counts))
    }
    selected = select_counts_for_budget(lengths, counts, budget)
    assert ((selected >= 0) & (selected <= counts)).all()
    assert lengths @ selected == min(
        reachable_sums, key=lambda total: (abs(total - budget), total)
    )


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(st.integers(1, 20_000), st.integers(1, 60), min_size=1, max_size=3),
    st.floats(0, 1),
)
@example({17_610: 24, 19_403: 21}, 453_121.5 / 830_103)
def test_knapsack_finds_closest_sum_for_many_long_documents(histogram, budget_share):
    lengths, counts = (
        np.array(column) for column in zip(*sorted(histogram.items()), strict=True)
    )
    budget = int(budget_share * (lengths @ counts))
    reachable_sums = np.unique(np.indices(counts + 1).T @ lengths)
    selected = select_counts_for_budget(lengths, counts, budget)
    assert (
        (selected >= 0) & (selected <= counts)
    ).all() and lengths @ selected == reachable_sums[
        np.argmin(np.abs(reachable_sums - budget))
    ]


def test_meets_budget_exactly_with_billions_of_copies_of_two_documents():
    lengths = np.array([170_611, 194_003])
    budget = 123_456_789_012_345
    assert (
        lengths @ select_counts_for_budget(lengths, np.array([10**9, 10**9]), budget)
        == budget
    )


def test_meets_large_budget_exactly_and_preserves_length_distribution():
    lengths = np.arange(3, 50_000)
    counts = 10**11 // lengths**2 + 1
    budget = int(lengths @ counts) // 3
    selected = select_counts_for_budget(lengths, counts, budget)
    assert lengths @ selected == budget
    assert selected[-1000:].sum() / counts[-1000:].sum() == pytest.approx(
        1 / 3, rel=0.01
    )
    assert selected.sum() / counts.sum() == pytest.approx(1 / 3, rel=0.01)


def test_job_meets_every_source_target(spark, small_dir):
    mix = frame(jobs.source_mix(spark, small_dir)).set_index("doc_id").sort_index()
    texts = table(small_dir, "documents").set_index("doc_id").sort_index().text
    assert list(mix["size"]) == [len(text.encode().split()) for text in texts]
    targets = reference_targets(mix.groupby("source")["size"].sum().to_dict())
    for source, group in mix.groupby("source"):
        assert list(group.target) == pytest.approx([targets[source]] * len(group))
        assert set(group.source_size) == {group["size"].sum()}
        reachable_sums, remainder = {0}, round(targets[source]) % group["size"].sum()
        for size in group["size"]:
            reachable_sums |= {total + size for total in reachable_sums}
        assert abs(group.taken.sum() - round(targets[source])) == min(
            abs(total - remainder) for total in reachable_sums
        )
        assert group.repeats.max() <= min(3, group.repeats.min() + 1)


def test_handles_repeat_caps_edge_case_rows_and_skewed_lengths(
    spark, always_slice, never_broadcast
):
    rng = random.Random(0)
    rows = [("x y z", "b")] * 600
    rows += [
        ("w " * rng.randrange(1, 40), rng.choice(["é", "Z", None])) for _ in range(300)
    ]
    rows += [
        ("one two\x0bthree", "A"),
        (None, "b"),
        ("", "empty"),
        ("w " * 200_000, "long"),
    ]
    docs_df = with_clashing_columns(
        documents(
            spark, [text for text, _ in rows], sources=[source for _, source in rows]
        )
    )
    weights_df = jobs.assign_cyclic_weights(docs_df)
    plan = plan_mix(docs_df, weights_df).drop("text").collect()
    sizes = Counter()
    for text, source in rows:
        sizes[source] += len((text or "").encode().split())
    assert {row.source: row.target for row in plan} == pytest.approx(
        reference_targets(sizes)
    )
    assert len(plan) == len(rows) and {row.draw for row in plan} == {"mine"}

    docs_df = docs_df.where("source IS DISTINCT FROM 'long'")
    plan = plan_mix(docs_df, weights_df).collect()
    skewed_rows = [row for row in plan if row.source == "b"]
    assert len({row.repeats for row in skewed_rows if row["size"]}) == 2
    assert (
        abs(
            sum(row["size"] * row.repeats for row in skewed_rows)
            - skewed_rows[0].target
        )
        <= 2
    )
    mixed_df = mix_sources(docs_df.repartition(5), weights_df)
    assert mixed_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == +Counter(
        {row.doc_id: row.repeats for row in plan}
    )


def test_handles_seeds_duplicate_rows_unweighted_sources_and_empty_input(spark):
    docs_df = documents(
        spark,
        ["a"] * 44,
        ids=[*range(40), 50, 50, None, 60],
        sources=["web"] * 43 + ["other"],
    )
    weights_df = create_small_df(spark, [("web", 1.0)], "source string, weight double")
    mixes = [
        Counter(
            frame(
                mix_sources(docs_df, weights_df, budget_share=0.5, seed=seed)
            ).doc_id.fillna(-1)
        )
        for seed in (0, 1)
    ]
    assert mixes[0] != mixes[1]
    assert all(
        mix.total() in (22, 23) and mix[50] in (0, 2) and not mix[60] for mix in mixes
    )
    assert mix_sources(docs_df.limit(0), weights_df).collect() == []
