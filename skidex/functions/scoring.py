"""Relevance scoring of a matched (query, feature) pair.

score = 10 * type_score + name_score + tier bonus + rank.  The score is a sum, so a large
ski area found only by substring can outrank a run found by word prefix.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skidex.functions import text as T

# Weight of each feature type; other types (spots) weigh 0.
TYPE_WEIGHTS = {"skiArea": 3, "lift": 2, "run": 1}
TYPE_FACTOR = 10
# Tier bonus: word-prefix hits beat substring-only hits.
PREFIX_BONUS = 20
FALLBACK_BONUS = 0
# The most that a fitting name adds.
BEST_NAME_SCORE = 3
# Feature types hidden from search (lookups still return them).
HIDDEN_TYPES = ("spot",)
DEFAULT_K = 10
SCORE_DECIMALS = 6


def type_score(type_col: Column, weights: dict | None = None) -> Column:
    weights = weights or TYPE_WEIGHTS
    expr = F.lit(0)
    for name, weight in reversed(list(weights.items())):
        expr = F.when(type_col == F.lit(name), F.lit(weight)).otherwise(expr)
    return expr.cast("int")


def name_score(lower_name: Column, q: Column) -> Column:
    """3 when the lower-cased name equals the query, 2 when it starts with it, 1 when it
    contains it (% and _ are wildcards), else 0; a null name scores 0."""
    return (F.when(lower_name.isNull(), F.lit(0))
            .when(lower_name == q, F.lit(3))
            .when(T.matches_prefix(lower_name, q), F.lit(2))
            .when(T.matches_contains(lower_name, q), F.lit(1))
            .otherwise(F.lit(0))).cast("int")


def relevance(type_score_col: Column, name_score_col: Column, bonus: Column, rank: Column) -> Column:
    return (type_score_col * F.lit(TYPE_FACTOR) + name_score_col + bonus).cast("double") + rank


def rounded(score: Column) -> Column:
    return F.round(score, SCORE_DECIMALS)
