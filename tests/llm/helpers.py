"""Synthetic test documents and brute-force reference implementations shared by the operator tests."""

import random
from itertools import combinations

from clickmill.session import create_small_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names the operators use internally, for testing name collisions.
CLASHING_COLUMNS = (
    "_row _slice block bit draw group set_id stays position size score rejected".split()
)


def documents(spark, texts, ids=None, langs=None, sources=None):
    count = len(texts)
    columns = (
        ids or range(count),
        texts,
        langs or ["en"] * count,
        sources or ["web"] * count,
    )
    rows = [
        (*row, None if row[1] is None else len(row[1]))
        for row in zip(*columns, strict=True)
    ]
    return create_small_df(spark, rows, DOCUMENTS_SCHEMA)


def with_clashing_columns(df):
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CLASHING_COLUMNS))


def collect_by_id(df, key="doc_id"):
    rows = df.toArrow().to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def generate_text(seed, n_words):
    """Generate random text in which about 30% of the words are stop words."""
    rng = random.Random(seed)
    return " ".join(
        (
            rng.choice(["the", "of", "and", "is"])
            if rng.random() < 0.3
            else f"w{rng.randrange(5000)}"
        )
        for _ in range(n_words)
    )


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def jaccard(left, right):
    return len(left & right) / len(left | right) if left or right else 1.0


def brute_force_classes(sets, threshold):
    """Map each id in a dict of sets to (smallest id in its connected component, degree) in the similarity graph."""
    neighbours = {key: set() for key in sets}
    for left, right in combinations(sets, 2):
        min_size, max_size = sorted((len(sets[left]), len(sets[right])))
        if (
            min_size + 1 >= threshold * max_size
            and jaccard(sets[left], sets[right]) >= threshold
        ):
            neighbours[left].add(right)
            neighbours[right].add(left)
    class_ids = {}
    for start in sorted(sets):
        frontier = [start]
        while frontier:
            key = frontier.pop()
            if key not in class_ids:
                class_ids[key] = start
                frontier.extend(neighbours[key])
    return {key: (class_ids[key], len(neighbours[key])) for key in sets}


def assert_native_plan(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan
        for node in ("Python", "InPandas", "InArrow", "Cartesian", "NestedLoop")
    )
