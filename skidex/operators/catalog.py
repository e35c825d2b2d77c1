"""Views of a stored catalog table in the current schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skidex.functions import json as J
from skidex.functions import text as T
from skidex.functions.scoring import HIDDEN_TYPES

CATALOG_COLUMNS = ["id", "type", "name", "searchable_text", "tokens", "geometry_json", "properties_json",
                   "rank", "import_id", "created_at", "updated_at"]
CATALOG_SCHEMA = ("id string, type string, name string, searchable_text string, tokens array<string>, geometry_json string, "
                  "properties_json string, rank double, import_id string, created_at timestamp, updated_at timestamp")
LINK_COLUMNS = ["feature_id", "source_type", "source_id"]


def upgrade_schema(catalog: DataFrame) -> DataFrame:
    """Present a catalog written by an older schema in the current one.

    A missing ``tokens`` column reads as null and a missing ``rank`` as 0; nothing is
    recomputed here (see ``backfill_tokens``).
    """
    cols = set(catalog.columns)
    if "tokens" not in cols:
        catalog = catalog.withColumn("tokens", F.lit(None).cast("array<string>"))
    if "rank" not in cols:
        catalog = catalog.withColumn("rank", F.lit(0.0))
    return catalog.withColumn("rank", F.coalesce(F.col("rank").cast("double"), F.lit(0.0)))


def with_name(catalog: DataFrame) -> DataFrame:
    """Promote ``name`` (a string in the stored properties, else null) when not stored."""
    if "name" in catalog.columns:
        return catalog
    return catalog.withColumn("name", J.string_at(J.parse(F.col("properties_json")), "$.name"))


def current(catalog: DataFrame) -> DataFrame:
    return with_name(upgrade_schema(catalog))


def effective_tokens(catalog: DataFrame) -> DataFrame:
    """Stored tokens, or tokens computed from the search text where they are missing."""
    return catalog.withColumn("tokens", F.coalesce(F.col("tokens"), T.tokenize(F.col("searchable_text"))))


def searchable(catalog: DataFrame, hidden_types: tuple[str, ...] = HIDDEN_TYPES) -> DataFrame:
    """Features search may return (spots hidden), with the columns scoring needs."""
    cat = effective_tokens(current(catalog))
    return (cat.where(~F.col("type").isin(*hidden_types))
            .select("id", "type", "name", F.lower(F.col("name")).alias("name_l"),
                    F.lower(F.col("searchable_text")).alias("text_l"),
                    F.array_distinct(F.col("tokens")).alias("tokens"), "rank"))
