"""Statistics of requests and tokens: HyperLogLog++ for distinct texts (``approx_count_distinct``),
``percentile_approx`` for quantiles, and counts of what is frequent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skidex.functions import text as T
from skidex.functions.time import utc_day
from skidex.operators import search as Q

QUANTILE_LEVELS = (0.25, 0.5, 0.75, 0.99)


def approx_distinct_queries_daily(requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct non-blank normalized texts per UTC day of asked_at."""
    reqs = requests.dropDuplicates(["request_id"])
    q = T.normalize_query(F.col("query_text"))
    asked = reqs.select(q.alias("q"), utc_day(F.col("asked_at")).alias("day")).where(
        F.col("q").isNotNull() & (F.col("q") != ""))
    return asked.groupBy("day").agg(F.approx_count_distinct("q", rsd).alias("n_distinct"))


def approx_heavy_queries(requests: DataFrame, share: float = 0.005) -> DataFrame:
    """Texts asked in more than ``share`` of all non-blank requests, with their counts."""
    normalized, _ = Q.prepare_requests(requests)
    counts = normalized.groupBy("q").agg(F.count(F.lit(1)).alias("est_count"))
    return counts.where(F.col("est_count") > share * normalized.count())


def approx_rank_quantiles(catalog: DataFrame, accuracy: int = 10000) -> DataFrame:
    levels = F.array(*[F.lit(x) for x in QUANTILE_LEVELS])
    per_type = catalog.groupBy("type").agg(F.percentile_approx("rank", levels, accuracy).alias("values"))
    return per_type.select("type", F.posexplode("values").alias("i", "value")).select(
        "type", F.element_at(levels, F.col("i") + 1).alias("level"), "value")


def approx_token_frequency(postings: DataFrame, n_features: int, share: float = 0.01) -> DataFrame:
    """Tokens carried by more than ``share`` of the ``n_features`` features behind the postings, with their counts."""
    counts = postings.groupBy("token").agg(F.count(F.lit(1)).alias("est_features"))
    return counts.where(F.col("est_features") > share * n_features)
