"""Resolve feature lookups in bulk: by own id, or by an external source's id.

A request names a namespace (``entity_type``) and an id.  The namespace maps to the stored
source type of the link table; the own-id namespace maps to the catalog itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Request namespace -> stored source type ("catalog" means the feature's own id).
NAMESPACES = {"catalog": "catalog", "trailatlas_org": "trailatlas.org", "openstreetmap": "openstreetmap"}
OWN_ID = "catalog"
FEATURES_ROUTE = "features"
INDEX_ROUTE = "index"


def source_type_of(namespace: Column, namespaces: dict | None = None) -> Column:
    """Stored source type of a namespace; null for an unknown, mis-cased, empty or null one."""
    namespaces = namespaces or NAMESPACES
    mapping = F.create_map(*[F.lit(x) for kv in namespaces.items() for x in kv])
    return F.when(namespace.isNotNull(), F.try_element_at(mapping, namespace))


def entity_type_map(requests: DataFrame, namespaces: dict | None = None) -> DataFrame:
    st = source_type_of(F.col("entity_type"), namespaces)
    return requests.select("request_id", st.alias("source_type"), st.isNotNull().alias("known"))


def link_targets(links: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per external id: the lowest linked feature present in the catalog, its type and the
    number of distinct such features."""
    present = links.join(catalog.select(F.col("id").alias("feature_id"), "type"), "feature_id")
    return (present.groupBy("source_type", "source_id")
            .agg(F.min(F.struct("feature_id", "type")).alias("t"),
                 F.countDistinct("feature_id").alias("n_matches"))
            .select("source_type", "source_id", F.col("t.feature_id").alias("target_id"),
                    F.col("t.type").alias("target_type"), "n_matches"))


def feature_exists(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    reqs = requests.where(F.col("entity_id").isNotNull()).select("request_id", "entity_id")
    ids = catalog.select(F.col("id").alias("entity_id"), F.lit(True).alias("hit"))
    return (reqs.join(ids, "entity_id", "left")
            .select("request_id", F.coalesce(F.col("hit"), F.lit(False)).alias("exists")))


def feature_get(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    reqs = requests.where((F.col("route") == FEATURES_ROUTE)
                          & (F.col("entity_type").isNull() | (F.col("entity_type") == OWN_ID)))
    stored = catalog.select(F.col("id").alias("entity_id"), "type", "properties_json", "geometry_json")
    joined = reqs.select("request_id", "entity_id").join(stored, "entity_id", "left")
    found = F.col("type").isNotNull()
    return joined.select("request_id",
                         F.when(found, F.lit("found")).otherwise(F.lit("not_found")).alias("status"),
                         "type", "properties_json", "geometry_json")


def feature_by_source(requests: DataFrame, links: DataFrame, catalog: DataFrame,
                      namespaces: dict | None = None) -> DataFrame:
    st = source_type_of(F.col("entity_type"), namespaces)
    reqs = (requests.where(F.col("route") == FEATURES_ROUTE)
            .select("request_id", "entity_id", st.alias("source_type"))
            .where(F.col("source_type").isNotNull() & (F.col("source_type") != OWN_ID)))
    targets = link_targets(links, catalog).withColumnRenamed("source_id", "entity_id")
    joined = reqs.join(targets, ["source_type", "entity_id"], "left")
    return joined.select("request_id", F.col("target_id").alias("feature_id"),
                         F.coalesce(F.col("n_matches"), F.lit(0)).cast("long").alias("n_matches"))


def _resolve(reqs: DataFrame, links: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left-join requests (request_id, entity_id, source_type) to own ids and external ids."""
    own = catalog.select(F.col("id").alias("own_id"), F.col("type").alias("own_type"))
    targets = link_targets(links, catalog).withColumnRenamed("source_type", "t_source_type")
    is_own = F.col("source_type") == OWN_ID
    joined = (reqs.join(own, is_own & (F.col("entity_id") == F.col("own_id")), "left")
              .join(targets, (~is_own) & (F.col("source_type") == F.col("t_source_type"))
                    & (F.col("entity_id") == F.col("source_id")), "left"))
    return joined.select(reqs["*"],
                         F.coalesce(F.col("own_id"), F.col("target_id")).alias("feature_id"),
                         F.coalesce(F.col("own_type"), F.col("target_type")).alias("type"))


def entity_resolve(requests: DataFrame, catalog: DataFrame, links: DataFrame,
                   namespaces: dict | None = None) -> DataFrame:
    """One outcome per features request: found (with feature id and type), not_found or
    unknown_type.  A null namespace means the own id."""
    namespace = F.coalesce(F.col("entity_type"), F.lit(OWN_ID))
    reqs = (requests.where(F.col("route") == FEATURES_ROUTE)
            .select("request_id", "entity_type", "entity_id",
                    source_type_of(namespace, namespaces).alias("source_type")))
    resolved = _resolve(reqs, links, catalog)
    status = (F.when(F.col("source_type").isNull(), F.lit("unknown_type"))
              .when(F.col("feature_id").isNotNull(), F.lit("found"))
              .otherwise(F.lit("not_found")))
    return resolved.select("request_id", "entity_type", status.alias("status"),
                           F.when(status == "found", F.col("feature_id")).alias("feature_id"),
                           F.when(status == "found", F.col("type")).alias("type"))


def link_check(requests: DataFrame, catalog: DataFrame, links: DataFrame,
               namespaces: dict | None = None) -> DataFrame:
    """Page existence check: a known external namespace checks the link table, anything
    else (absent, own or unknown) checks own ids."""
    namespace = F.coalesce(F.col("entity_type"), F.lit(OWN_ID))
    st = source_type_of(namespace, namespaces)
    reqs = (requests.where((F.col("route") == INDEX_ROUTE) & F.col("entity_id").isNotNull())
            .select("request_id", "entity_id",
                    F.when(st.isNull(), F.lit(OWN_ID)).otherwise(st).alias("source_type")))
    resolved = _resolve(reqs, links, catalog)
    return resolved.select("request_id", F.col("feature_id").isNotNull().alias("exists"))


def lookup_outcome_summary(resolved: DataFrame) -> DataFrame:
    return resolved.groupBy("entity_type", "status").agg(F.count(F.lit(1)).alias("n_requests"))


# ----------------------------------------------------------------- reference SQL (DuckDB)
# Brute-force statements of the same results over the input tables, used by the tests.

_NS_SQL = ("CASE {x} WHEN 'catalog' THEN 'catalog' WHEN 'trailatlas_org' THEN 'trailatlas.org' "
           "WHEN 'openstreetmap' THEN 'openstreetmap' END")

ENTITY_TYPE_MAP_SQL = f"""
SELECT request_id, {_NS_SQL.format(x='entity_type')} AS source_type,
       {_NS_SQL.format(x='entity_type')} IS NOT NULL AS known
FROM lookup_requests
"""

FEATURE_EXISTS_SQL = """
SELECT r.request_id, EXISTS (SELECT 1 FROM catalog_features c WHERE c.id = r.entity_id) AS "exists"
FROM lookup_requests r WHERE r.entity_id IS NOT NULL
"""

FEATURE_GET_SQL = """
SELECT r.request_id, CASE WHEN c.id IS NULL THEN 'not_found' ELSE 'found' END AS status,
       c.type, c.properties_json, c.geometry_json
FROM lookup_requests r LEFT JOIN catalog_features c ON c.id = r.entity_id
WHERE r.route = 'features' AND (r.entity_type IS NULL OR r.entity_type = 'catalog')
"""

FEATURE_BY_SOURCE_SQL = f"""
WITH r AS (
  SELECT request_id, entity_id, {_NS_SQL.format(x='entity_type')} AS st FROM lookup_requests
  WHERE route = 'features' AND entity_type IN ('trailatlas_org', 'openstreetmap'))
SELECT r.request_id, min(l.feature_id) AS feature_id, count(DISTINCT l.feature_id) AS n_matches
FROM r LEFT JOIN (SELECT l.* FROM catalog_links l JOIN catalog_features c ON c.id = l.feature_id) l
  ON l.source_type = r.st AND l.source_id = r.entity_id
GROUP BY r.request_id
"""

ENTITY_RESOLVE_SQL = f"""
WITH r AS (
  SELECT request_id, entity_type, entity_id,
         {_NS_SQL.format(x="coalesce(entity_type, 'catalog')")} AS st
  FROM lookup_requests WHERE route = 'features'),
hit AS (
  SELECT r.request_id,
         CASE WHEN r.st = 'catalog' THEN (SELECT c.id FROM catalog_features c WHERE c.id = r.entity_id)
              ELSE (SELECT min(l.feature_id) FROM catalog_links l JOIN catalog_features c ON c.id = l.feature_id
                    WHERE l.source_type = r.st AND l.source_id = r.entity_id) END AS fid,
         r.st
  FROM r)
SELECT h.request_id,
       CASE WHEN h.st IS NULL THEN 'unknown_type' WHEN h.fid IS NOT NULL THEN 'found' ELSE 'not_found' END AS status,
       CASE WHEN h.st IS NOT NULL THEN h.fid END AS feature_id,
       CASE WHEN h.st IS NOT NULL THEN c.type END AS type
FROM hit h LEFT JOIN catalog_features c ON c.id = h.fid
"""

LINK_CHECK_SQL = """
SELECT r.request_id,
  CASE WHEN coalesce(r.entity_type, 'catalog') IN ('trailatlas_org', 'openstreetmap') THEN
         EXISTS (SELECT 1 FROM catalog_links l JOIN catalog_features c ON c.id = l.feature_id
                 WHERE l.source_type = CASE r.entity_type WHEN 'trailatlas_org' THEN 'trailatlas.org'
                                                          ELSE 'openstreetmap' END
                   AND l.source_id = r.entity_id)
       ELSE EXISTS (SELECT 1 FROM catalog_features c WHERE c.id = r.entity_id) END AS "exists"
FROM lookup_requests r WHERE r.route = 'index' AND r.entity_id IS NOT NULL
"""

LOOKUP_OUTCOME_SUMMARY_SQL = f"""
WITH o AS ({ENTITY_RESOLVE_SQL}),
t AS (SELECT o.status, r.entity_type FROM o JOIN lookup_requests r USING (request_id))
SELECT entity_type, status, count(*) AS n_requests FROM t GROUP BY entity_type, status
"""
