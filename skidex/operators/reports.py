"""Data-quality and usage reports over imports, the catalog and the request logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skidex.functions import json as J
from skidex.functions import rank as K
from skidex.functions import reference_sql as RS
from skidex.functions import text as T
from skidex.operators import catalog as C
from skidex.operators import features as FT
from skidex.operators import imports as I
from skidex.operators import search as Q
from skidex.operators.search import _QUERIES_SQL, _REQUESTS_SQL, SEARCH_BATCH_SQL


def catalog_change_report(catalog: DataFrame, lines: DataFrame, files: DataFrame, import_id: str) -> DataFrame:
    """inserted / updated / unchanged / removed for every id of the catalog or the import."""
    winners = I.import_winners(lines, files, import_id, payload=["doc"])
    new = winners.select(
        "id",
        J.value_text(FT.props_of(F.col("doc"))).alias("n_props"),
        J.value_text(J.at(F.col("doc"), "$.geometry")).alias("n_geom"),
        J.string_at(F.col("doc"), "$.properties.name").alias("new_name"))
    old = catalog.select(
        "id",
        J.value_text(F.try_parse_json("properties_json")).alias("o_props"),
        J.value_text(F.try_parse_json("geometry_json")).alias("o_geom"),
        J.string_at(F.try_parse_json("properties_json"), "$.name").alias("old_name"),
        F.lit(True).alias("in_old"))
    new = new.withColumn("in_new", F.lit(True))
    joined = old.join(new, "id", "full_outer")
    change = (F.when(F.col("in_new").isNull(), F.lit("removed"))
              .when(F.col("in_old").isNull(), F.lit("inserted"))
              .when(~F.col("o_props").eqNullSafe(F.col("n_props")) | ~F.col("o_geom").eqNullSafe(F.col("n_geom")),
                    F.lit("updated"))
              .otherwise(F.lit("unchanged")))
    return joined.select("id", change.alias("change"), "old_name", "new_name")


def late_file_overwrites(lines: DataFrame, files: DataFrame, import_id: str) -> DataFrame:
    """Ids whose winner by arrival order differs from the winner by argument order."""
    stream = I.arrival_winners(lines, files).select("id", F.col("line_id").alias("stream_line_id"))
    batch = I.import_winners(lines, files, import_id).select("id", F.col("line_id").alias("batch_line_id"))
    return (stream.join(batch, "id")
            .where(F.col("stream_line_id") != F.col("batch_line_id")))


def duplicate_feature_versions(lines: DataFrame) -> DataFrame:
    """Ids on two or more valid elements, with files and distinct versions (parsed JSON)."""
    valid = FT.valid_features(lines).select(
        "id", "file_name", F.sha2(J.value_text(F.col("doc")), 256).alias("version"))
    return (valid.groupBy("id")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.countDistinct("file_name").alias("n_files"),
                 F.countDistinct("version").alias("n_versions"))
            .where(F.col("n_lines") >= 2))


def import_file_report(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per manifest file: elements read, invalid, winning within their import, superseded."""
    checked = FT.with_validation(lines.join(files.select("file_name", "import_id", "file_order"), "file_name"))
    checked = checked.withColumn("valid", F.size("reasons") == 0)
    valid = (checked.where("valid")
             .withColumn("id", FT.feature_id(F.col("doc"))))
    winners = (valid.groupBy("import_id", "id")
               .agg(F.max_by("line_id", F.struct("file_order", "file_pos")).alias("line_id"))
               .select("line_id", F.lit(1).alias("wins")))
    per_line = checked.select("line_id", "file_name", "valid").join(winners, "line_id", "left")
    per_file = per_line.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.when(~F.col("valid"), 1).otherwise(0)).alias("n_invalid"),
        F.sum(F.coalesce(F.col("wins"), F.lit(0))).alias("n_winning"))
    report = files.select("file_name").join(per_file, "file_name", "left").fillna(0, ["n_lines", "n_invalid", "n_winning"])
    return report.select(
        "file_name", F.col("n_lines").cast("long"), F.col("n_invalid").cast("long"),
        F.col("n_winning").cast("long"),
        (F.col("n_lines") - F.col("n_invalid") - F.col("n_winning")).cast("long").alias("n_superseded"))


def shared_source_ids(links: DataFrame) -> DataFrame:
    """External ids linked to two or more features, with the one lookups return."""
    return (links.groupBy("source_type", "source_id")
            .agg(F.countDistinct("feature_id").alias("n_features"), F.min("feature_id").alias("chosen_feature_id"))
            .where(F.col("n_features") >= 2))


def parent_refs(catalog: DataFrame) -> DataFrame:
    """Distinct (id, type, parent_id) for every parent summary named in stored properties."""
    props = F.try_parse_json(F.col("properties_json"))
    parents = F.transform(J.array_at(props, "$.skiAreas"), lambda a: J.text_at(a, "$.properties.id"))
    return (catalog.select("id", "type", F.explode(parents).alias("parent_id"))
            .where(F.col("parent_id").isNotNull())
            .dropDuplicates(["id", "parent_id"]))


def parent_area_children(catalog: DataFrame) -> DataFrame:
    refs = parent_refs(catalog)
    counts = refs.groupBy("parent_id").agg(
        *[F.sum(F.when(F.col("type") == t, 1).otherwise(0)).cast("long").alias(name)
          for t, name in (("lift", "n_lifts"), ("run", "n_runs"), ("spot", "n_spots"))])
    present = catalog.select(F.col("id").alias("parent_id"), F.lit(True).alias("hit"))
    return (counts.join(present, "parent_id", "left")
            .select("parent_id", "n_lifts", "n_runs", "n_spots",
                    F.coalesce(F.col("hit"), F.lit(False)).alias("parent_in_catalog")))


def unresolved_parents(catalog: DataFrame) -> DataFrame:
    refs = parent_refs(catalog).select("id", "parent_id")
    return refs.join(catalog.select(F.col("id").alias("parent_id")), "parent_id", "left_anti").select("id", "parent_id")


def region_statistics(catalog: DataFrame) -> DataFrame:
    """Features by type and kilometres of runs per region, per country and over all.

    A feature counts once in each row, however many of its places lie there; one without places
    counts where the codes are null.
    """
    parsed = J.materialize(catalog.select("type", "properties_json"), "props", F.try_parse_json("properties_json"))
    place = F.struct(F.lit(None).cast("string").alias("country"), F.lit(None).cast("string").alias("region"))
    places = F.transform(J.array_at(F.col("props"), "$.places"),
                         lambda p: F.struct(J.text_at(p, "$.iso3166_1Alpha2").alias("country"),
                                            J.text_at(p, "$.iso3166_2").alias("region")))
    located = parsed.select("type", F.when(F.size(places) == 0, F.array(place)).otherwise(places).alias("places"),
                            F.when(F.col("type") == "skiArea", K.total_run_length(F.col("props"))).alias("km"))

    def group(level, country, region):
        return F.struct(F.lit(level).alias("level"), country.alias("country"), region.alias("region"))

    none = F.lit(None).cast("string")
    groups = F.array_distinct(F.concat(
        F.transform("places", lambda p: group("region", p["country"], p["region"])),
        F.transform("places", lambda p: group("country", p["country"], none)),
        F.array(group("all", none, none))))
    return (located.select("type", "km", F.inline(groups)).groupBy("level", "country", "region")
            .agg(*[F.count_if(F.col("type") == t).alias(name) for t, name in (
                ("skiArea", "n_ski_areas"), ("lift", "n_lifts"), ("run", "n_runs"), ("spot", "n_spots"))],
                F.coalesce(F.sum("km"), F.lit(0.0)).alias("run_km")))


def rank_by_type(catalog: DataFrame) -> DataFrame:
    band = F.least(F.floor(F.col("rank")), F.lit(4)).cast("int")
    return (C.upgrade_schema(catalog).groupBy("type", band.alias("band"))
            .agg(F.count(F.lit(1)).alias("n_features"), F.avg("rank").alias("mean_rank")))


def name_collisions(catalog: DataFrame) -> DataFrame:
    """Names shared (ignoring case and padding) by two or more searchable features."""
    key = F.regexp_replace(F.lower(F.col("name")), T.TRIM_PATTERN, "")
    named = C.searchable(catalog).select("id", "type", key.alias("name_key")).where(
        F.col("name_key").isNotNull() & (F.col("name_key") != ""))
    return (named.groupBy("name_key")
            .agg(F.count(F.lit(1)).alias("n_features"), F.countDistinct("type").alias("n_types"))
            .where(F.col("n_features") >= 2))


def token_document_frequency(postings: DataFrame) -> DataFrame:
    return postings.groupBy("token").agg(F.countDistinct("feature_id").alias("n_features"))


def search_zero_results(requests: DataFrame, catalog: DataFrame, index=None) -> DataFrame:
    """Normalized texts with no match at all, with how many requests asked them."""
    normalized, queries = Q.prepare_requests(requests)
    answered = Q.answers_from(queries, catalog, index, k=1).select("q")
    counts = normalized.groupBy("q").agg(F.count(F.lit(1)).alias("n_requests"))
    return counts.join(answered, "q", "left_anti")


def search_result_exposure(answers: DataFrame) -> DataFrame:
    return answers.groupBy("feature_id").agg(
        F.count(F.lit(1)).alias("n_shown"),
        F.sum(F.when(F.col("position") == 1, 1).otherwise(0)).cast("long").alias("n_first"),
        F.avg("position").alias("avg_position"))


def query_counts(requests: DataFrame) -> DataFrame:
    """Requests per non-blank normalized text (each request_id once)."""
    normalized, _ = Q.prepare_requests(requests)  # the log is read and de-duplicated once
    return normalized.groupBy("q").agg(F.count(F.lit(1)).alias("n_requests"))


def query_popularity(requests: DataFrame, k: int = 100) -> DataFrame:
    counts = query_counts(requests)
    total = counts.agg(F.sum("n_requests").alias("t")).first()["t"] or 0
    top = counts.orderBy(F.col("n_requests").desc(), F.col("q").asc()).limit(k)
    return top.select("q", "n_requests", (F.col("n_requests") / F.lit(float(total) if total else None)).alias("share"))


# ----------------------------------------------------------------- reference SQL (DuckDB)


REGION_STATISTICS_SQL = f"""
WITH placed AS (
  SELECT id, type, properties_json AS p, unnest(CASE WHEN coalesce(json_array_length(properties_json, '$.places'), 0) = 0
    THEN ['{{}}'::JSON] ELSE json_extract(properties_json, '$.places[*]') END) AS place FROM catalog_features),
coded AS (
  SELECT id, type, p, place ->> '$.iso3166_1Alpha2' AS country, place ->> '$.iso3166_2' AS region FROM placed),
grouped AS (
  SELECT DISTINCT 'region' AS level, country, region, id, type, p FROM coded
  UNION ALL SELECT DISTINCT 'country', country, NULL, id, type, p FROM coded
  UNION ALL SELECT DISTINCT 'all', NULL, NULL, id, type, p FROM coded)
SELECT level, country, region, count(*) FILTER (type = 'skiArea') AS n_ski_areas, count(*) FILTER (type = 'lift') AS n_lifts,
       count(*) FILTER (type = 'run') AS n_runs, count(*) FILTER (type = 'spot') AS n_spots,
       coalesce(sum({RS.run_length('p')}) FILTER (type = 'skiArea'), 0.0) AS run_km
FROM grouped GROUP BY level, country, region
"""

IMPORT_FILE_REPORT_SQL = f"""WITH {RS.CHECKED_LINES},
lines AS (SELECT r.line_id, r.file_name, f.import_id, f.file_order, r.file_pos, len(r.reasons) = 0 AS ok,
                 json_extract_string(r.fj, '$.properties.id') AS id
          FROM reasons r JOIN feature_files f USING (file_name)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY import_id, id ORDER BY file_order DESC, file_pos DESC) AS rn
           FROM lines WHERE ok),
per_file AS (
  SELECT l.file_name, count(*) AS n_lines, count(*) FILTER (WHERE NOT l.ok) AS n_invalid,
         count(r.line_id) AS n_winning
  FROM lines l LEFT JOIN (SELECT line_id FROM ranked WHERE rn = 1) r USING (line_id)
  GROUP BY l.file_name)
SELECT f.file_name, coalesce(n_lines, 0) AS n_lines, coalesce(n_invalid, 0) AS n_invalid,
       coalesce(n_winning, 0) AS n_winning,
       coalesce(n_lines, 0) - coalesce(n_invalid, 0) - coalesce(n_winning, 0) AS n_superseded
FROM feature_files f LEFT JOIN per_file p USING (file_name)
"""

LATE_FILE_OVERWRITES_SQL = f"""WITH {RS.CHECKED_LINES}, {RS.IMPORT_WINNERS},
arrivals AS (
  SELECT * FROM (SELECT v.id, v.line_id, row_number() OVER (PARTITION BY v.id
                   ORDER BY f.arrived_at DESC, f.file_name DESC, v.file_pos DESC) AS rn
                 FROM valid v JOIN feature_files f USING (file_name)) WHERE rn = 1)
SELECT a.id, a.line_id AS stream_line_id, w.line_id AS batch_line_id
FROM arrivals a JOIN winners w USING (id) WHERE a.line_id <> w.line_id
"""

SHARED_SOURCE_IDS_SQL = """
SELECT source_type, source_id, count(DISTINCT feature_id) AS n_features, min(feature_id) AS chosen_feature_id
FROM catalog_links GROUP BY source_type, source_id HAVING count(DISTINCT feature_id) >= 2
"""

_PARENTS = """
parents AS (
  SELECT DISTINCT id, type, parent_id FROM (
    SELECT id, type, json_extract_string(unnest(json_extract(properties_json, '$.skiAreas[*].properties.id')), '$')
           AS parent_id
    FROM catalog_features) WHERE parent_id IS NOT NULL)
"""

PARENT_AREA_CHILDREN_SQL = f"""WITH {_PARENTS}
SELECT parent_id,
       count(*) FILTER (WHERE type = 'lift') AS n_lifts,
       count(*) FILTER (WHERE type = 'run') AS n_runs,
       count(*) FILTER (WHERE type = 'spot') AS n_spots,
       parent_id IN (SELECT id FROM catalog_features) AS parent_in_catalog
FROM parents GROUP BY parent_id
"""

UNRESOLVED_PARENTS_SQL = f"""WITH {_PARENTS}
SELECT id, parent_id FROM parents WHERE parent_id NOT IN (SELECT id FROM catalog_features)
"""

RANK_BY_TYPE_SQL = """
SELECT type, CAST(least(floor(rank), 4) AS INTEGER) AS band, count(*) AS n_features, avg(rank) AS mean_rank
FROM catalog_features GROUP BY ALL
"""

NAME_COLLISIONS_SQL = f"""
SELECT name_key, count(*) AS n_features, count(DISTINCT type) AS n_types FROM (
  SELECT type, {RS.norm(RS.json_str('properties_json', '$.name'))} AS name_key
  FROM catalog_features WHERE type <> 'spot')
WHERE name_key IS NOT NULL AND name_key <> '' GROUP BY name_key HAVING count(*) >= 2
"""

QUERY_POPULARITY_SQL = f"""WITH {_REQUESTS_SQL},
counts AS (SELECT q, count(*) AS n_requests FROM queries GROUP BY q)
SELECT q, n_requests, n_requests / (SELECT sum(n_requests) FROM counts) AS share
FROM counts ORDER BY n_requests DESC, q ASC LIMIT 100
"""

SEARCH_ZERO_RESULTS_SQL = f"""WITH {_QUERIES_SQL}
SELECT q, count(*) AS n_requests FROM queries WHERE q NOT IN (SELECT q FROM scored) GROUP BY q
"""

SEARCH_RESULT_EXPOSURE_SQL = f"""WITH b AS ({SEARCH_BATCH_SQL})
SELECT feature_id, count(*) AS n_shown, count(*) FILTER (WHERE position = 1) AS n_first,
       avg(position) AS avg_position
FROM b GROUP BY feature_id
"""
