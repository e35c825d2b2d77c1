"""What changed between two published generations of the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skidex.functions import reference_sql as RS
from skidex.operators.catalog import LINK_COLUMNS
from skidex.sources import catalog as store


def link_changes(old: tuple[DataFrame, DataFrame], new: tuple[DataFrame, DataFrame]) -> DataFrame:
    """Links that only one of two (features, links) states holds, and whether their feature stayed."""
    old_links, new_links = [links.select(*LINK_COLUMNS).distinct().withColumn(side, F.lit(True))
                            for (_, links), side in ((old, "in_old"), (new, "in_new"))]
    old_ids, new_ids = [features.select(F.col("id").alias("feature_id"), F.lit(True).alias(side))
                        for (features, _), side in ((old, "was_there"), (new, "is_there"))]
    changed = (old_links.join(new_links, LINK_COLUMNS, "full_outer")
               .where(F.col("in_old").isNull() | F.col("in_new").isNull()))
    return (changed.join(old_ids, "feature_id", "left").join(new_ids, "feature_id", "left")
            .select(*LINK_COLUMNS,
                    F.when(F.col("in_old").isNull(), "added").otherwise("removed").alias("change"),
                    F.when(F.col("was_there").isNull(), "inserted").when(F.col("is_there").isNull(), "purged")
                    .otherwise("kept").alias("feature_change")))


def compare(spark: SparkSession, old_generation: str, new_generation: str) -> DataFrame:
    """``link_changes`` of two generations in a store."""
    return link_changes(store.read_generation(spark, old_generation), store.read_generation(spark, new_generation))


def redirects(old: tuple[DataFrame, DataFrame], new: tuple[DataFrame, DataFrame]) -> DataFrame:
    """For each feature that went: the one that now holds most of its external ids (ties: lowest id)."""
    purged = old[0].select(F.col("id").alias("old_id")).join(new[0].select(F.col("id").alias("old_id")), "old_id", "left_anti")
    key = ["source_type", "source_id"]
    lost = old[1].select(F.col("feature_id").alias("old_id"), *key).distinct().join(purged, "old_id", "left_semi")
    held = new[1].select(F.col("feature_id").alias("new_id"), *key).distinct()
    shared = lost.join(held, key).groupBy("old_id", "new_id").agg(F.count(F.lit(1)).alias("n"))
    best = shared.groupBy("old_id").agg(F.min(F.struct((-F.col("n")).alias("rank"), "new_id")).alias("best"))
    return (purged.join(best, "old_id", "left")
            .select("old_id", F.col("best.new_id").alias("new_id"), F.coalesce(-F.col("best.rank"), F.lit(0)).alias("n_shared")))


# ----------------------------------------------------------------- reference SQL (DuckDB)


_WINNERS = f"(WITH {RS.CHECKED_LINES}, {RS.IMPORT_WINNERS} SELECT id, props FROM winners)"


def _links(features: str) -> str:
    return (f"(SELECT DISTINCT id AS feature_id, s.source_type, s.source_id "
            f"FROM (SELECT id, unnest({RS.source_pairs('props')}) AS s FROM {features}))")


_GENERATIONS = f"""
f1 AS {_WINNERS},
f2 AS {_WINNERS.replace("feature_lines", "next_feature_lines").replace("feature_files", "next_feature_files")},
l1 AS {_links("f1")}, l2 AS {_links("f2")}"""

IMPORT_GENERATION_DIFF_SQL = f"""WITH {_GENERATIONS}
SELECT *, 'removed' AS change, CASE WHEN feature_id IN (SELECT id FROM f2) THEN 'kept' ELSE 'purged' END AS feature_change
FROM (SELECT * FROM l1 EXCEPT SELECT * FROM l2)
UNION ALL
SELECT *, 'added' AS change, CASE WHEN feature_id IN (SELECT id FROM f1) THEN 'kept' ELSE 'inserted' END AS feature_change
FROM (SELECT * FROM l2 EXCEPT SELECT * FROM l1)
"""

PURGED_ID_REDIRECTS_SQL = f"""WITH {_GENERATIONS},
shared AS (
  SELECT l1.feature_id AS old_id, l2.feature_id AS new_id, count(*) AS n,
         row_number() OVER (PARTITION BY l1.feature_id ORDER BY count(*) DESC, l2.feature_id) AS place
  FROM l1 JOIN l2 USING (source_type, source_id) GROUP BY l1.feature_id, l2.feature_id)
SELECT f1.id AS old_id, s.new_id, coalesce(s.n, 0) AS n_shared
FROM f1 LEFT JOIN shared s ON s.old_id = f1.id AND s.place = 1
WHERE f1.id NOT IN (SELECT id FROM f2)
"""
