"""Bring a stored catalog to the current schema at start-up.

Missing columns get their defaults, tokens are computed only where missing, and links found
in stored sources but absent from the link table are added (never removed).  Running it on
its own output changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skidex.operators import catalog as C
from skidex.operators import sync as Y
from skidex.sources import catalog as store


def migrate(catalog: DataFrame, links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The migrated catalog and link table."""
    features = Y.backfill_tokens(catalog).drop("backfilled")
    added = Y.backfill_source_refs(catalog, links)
    new_links = links.select(*C.LINK_COLUMNS).unionByName(added).dropDuplicates(C.LINK_COLUMNS)
    return features, new_links


def migrate_store(catalog: DataFrame, links: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Write the migrated catalog and links as a generation of the store at ``root`` and read it back."""
    features, new_links = migrate(catalog, links)
    spark = catalog.sparkSession
    generation = store.write_and_publish(spark, root, C.current(features).select(*C.CATALOG_COLUMNS), new_links, "migration")
    return store.read_generation(spark, generation)


def summary(features: DataFrame, new_links: DataFrame) -> DataFrame:
    """Per feature of a migrated catalog: its tokens and its number of links."""
    counts = new_links.groupBy("feature_id").agg(F.count(F.lit(1)).alias("n_links"))
    return (features.select("id", "tokens")
            .join(counts.withColumnRenamed("feature_id", "id"), "id", "left")
            .select("id", "tokens", F.coalesce(F.col("n_links"), F.lit(0)).cast("long").alias("n_links")))
