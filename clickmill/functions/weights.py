"""Sample weights for class imbalance, and conversions between scores, log-odds and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import exp, greatest, lit, log, when

# Hours of the day whose clicks get full weight in online learning.
FULL_WEIGHT_HOURS = (4, 5, 10, 13, 14)


def class_weight(
    label: Column, positive_weight: float, negative_weight: float = 1.0
) -> Column:
    return when(label == 1, float(positive_weight)).otherwise(float(negative_weight))


def sample_weight(label: Column, hour: Column) -> Column:
    """Weight positives 1.0 and negatives 0.2, halving the weight outside ``FULL_WEIGHT_HOURS``."""
    return class_weight(label, 1.0, 0.2) * when(
        hour.isin(*FULL_WEIGHT_HOURS), 1.0
    ).otherwise(0.5)


def hard_label(score: Column, threshold: float = 0.5) -> Column:
    """Return 1 if the score is at least ``threshold``, and 0 if it is lower or null."""
    return when(score >= threshold, 1).otherwise(0)


def sigmoid(log_odds: Column) -> Column:
    return 1.0 / (1.0 + exp(-log_odds))


def log_loss(label: Column, score: Column) -> Column:
    return -log(greatest(when(label == 1, score).otherwise(1.0 - score), lit(1e-15)))
