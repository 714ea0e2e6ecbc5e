"""Labels and scores for the two-class picture classifier."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def label_encode(gender: Column, positive: str = "male") -> Column:
    """1 when the lower-cased text equals ``positive``, 0 for any other text, null for null."""
    return F.when(gender.isNotNull(), (F.lower(gender) == F.lit(positive)).cast("int"))


def score_label(score: Column, positive: str = "male", negative: str = "female", threshold: float = 0.5) -> Column:
    """``positive`` at or above the threshold, ``negative`` below, null for null or NaN scores."""
    valid = score.isNotNull() & ~F.isnan(score)
    return F.when(valid & (score >= threshold), F.lit(positive)).when(valid, F.lit(negative))


def binary_cross_entropy(label: Column, probability: Column, eps: float = 1e-7) -> Column:
    q = F.least(F.greatest(probability, F.lit(eps)), F.lit(1 - eps))
    return -(label * F.log(q) + (F.lit(1) - label) * F.log(F.lit(1) - q))
