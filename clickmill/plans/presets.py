"""Tuned hyperparameters for the gradient-boosted models.

A preset's ``rounds`` is the maximum number of boosting rounds. Early stopping on the validation set may end it sooner.
A job's ``rounds`` parameter can set a lower limit for a trial run.
"""

from __future__ import annotations

from dataclasses import replace

from clickmill.learning.boosting import TreeSettings, max_depth_for_leaves

# For models that are fitted many times: stop early unless AUC improves by 0.002 within 10 rounds.
_BASE = TreeSettings(patience=10, tolerance=0.002, lookahead=24)

# Models that treat the code columns as categorical features.
_CATEGORICAL = TreeSettings(
    rounds=1000,
    patience=50,
    bins=100,
    min_leaf_rows=100,
    row_share=0.7,
    column_share=0.7,
)

HOURLY = replace(_CATEGORICAL, rate=0.1, depth=4, positive_weight=99.7)
DIVERSITY = replace(
    _CATEGORICAL, rate=0.2, depth=3, column_share=0.9, positive_weight=200, patience=30
)
BASIC = replace(_CATEGORICAL, rate=0.1, depth=8, positive_weight=99)
WORKBENCH = replace(_CATEGORICAL, rate=0.3, depth=4, positive_weight=201)

# Models that treat the code columns as numeric features.
_NUMERIC = TreeSettings(rate=0.3, bins=16, row_share=0.9, column_share=0.7, seed=99)
# MLlib has no L1 regularization to suppress tiny leaves, so deep trees use a minimum leaf weight instead.
_DEEP = replace(_NUMERIC, depth=max_depth_for_leaves(1400), min_leaf_weight=400)

IP_CALENDAR = replace(_DEEP, positive_weight=9, rounds=200, patience=25)
WORKBENCH_DEEP = replace(_DEEP, positive_weight=99, rounds=1000, patience=50)
GINI = replace(_NUMERIC, depth=5, positive_weight=9, rounds=20_000, patience=100)
# The search includes stumps, whose AUC can improve slowly for many rounds, so require the base tolerance per 100 rounds.
RANGE_SEARCH = replace(GINI, tolerance=_BASE.tolerance)

# Models trained on other models' scores (stacking) and on word counts.
STACKER = replace(
    _BASE,
    rate=0.1,
    depth=max_depth_for_leaves(31),
    rounds=100,
    min_leaf_rows=20,
    positive_weight=403,
)
WORDS = replace(
    _BASE,
    rate=0.1,
    depth=max_depth_for_leaves(31),
    rounds=500,
    bins=63,
    row_share=0.8,
    column_share=0.8,
)

# Initial settings and per-stage parameter grids for the staged hyperparameter searches.
_MIN_GAIN_VALUES = tuple(step / 10 for step in range(10))
_COLUMN_SHARES = tuple(percent / 100 for percent in range(20, 100, 5))

TUNING_START = replace(
    _BASE,
    rate=0.1,
    depth=5,
    rounds=1000,
    bins=16,
    min_leaf_weight=1,
    row_share=0.8,
    column_share=0.8,
)
TREE_SIZE_GRID = {"depth": (2, 3, 10), "min_leaf_weight": (1, 3, 5)}
TUNING_STAGES = (
    TREE_SIZE_GRID,
    {"min_gain": _MIN_GAIN_VALUES},
    {"column_share": _COLUMN_SHARES, "row_share": (0.6, 0.7, 0.8, 0.9)},
)

STACKER_TUNING_START = replace(
    _BASE, rate=0.1, depth=3, rounds=125, bins=24, min_leaf_weight=24, column_share=0.45
)
STACKER_TUNING_STAGES = (
    {"depth": (3, 4, 5)},
    {"rate": (0.04, 0.05, 0.06, 0.07, 0.08, 0.09, 0.1, 0.12)},
    {"column_share": _COLUMN_SHARES},
)
