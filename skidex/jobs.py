"""Runnable jobs over a folder of input tables: each takes (spark, data_dir) and returns a DataFrame.

The folder holds ``feature_lines``, ``feature_files``, ``catalog_features``,
``catalog_links``, ``search_requests`` and ``lookup_requests`` as Parquet.  Jobs that write
(snapshots, postings, caches, streams) write under the session's checkpoint folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from skidex import session as S
from skidex.operators import catalog as C
from skidex.operators import features as FT
from skidex.operators import imports as I
from skidex.operators import lookup as L
from skidex.operators import responses as RP
from skidex.operators import search as Q
from skidex.operators import sync as Y
from skidex.plans import generations as GN
from skidex.plans import migration as M
from skidex.plans import snapshot as P
from skidex.sources import geojson as G
from skidex.sources import tables as TB

OUT_COLUMNS = Y.OUTPUT_COLUMNS


def _import(spark: SparkSession, data_dir: str):
    lines = TB.feature_lines(spark, data_dir)
    files = TB.feature_files(spark, data_dir)
    return lines, files, I.resolve_import_id(files)


# ------------------------------------------------------------------------ ingest

def feature_scan(spark: SparkSession, data_dir: str, unparseable: Observation | None = None) -> DataFrame:
    """Envelopes of all elements that parse; ``unparseable`` counts the others while the scan runs."""
    return FT.feature_scan(TB.feature_lines(spark, data_dir), unparseable).drop("props", "geometry")


def feature_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected elements with their text and reasons to a quarantine table; return the reasons."""
    path = S.work_dir(spark, "quarantine")
    FT.quarantine(TB.feature_lines(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path).select("line_id", "reasons")


def feature_project(spark: SparkSession, data_dir: str) -> DataFrame:
    lines, files, import_id = _import(spark, data_dir)
    return FT.feature_project(lines, import_id)


def place_localities(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.place_localities(TB.feature_lines(spark, data_dir))


def searchable_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.searchable_text(TB.feature_lines(spark, data_dir))


def nested_parent_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.nested_parent_text(TB.feature_lines(spark, data_dir))


def total_run_length(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.total_run_length(TB.feature_lines(spark, data_dir))


def rank_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.rank_normalize(FT.total_run_length(TB.feature_lines(spark, data_dir)))


def feature_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.feature_rank(TB.feature_lines(spark, data_dir))


def source_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.source_refs(TB.feature_lines(spark, data_dir))


def source_refs_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.source_refs_distinct(TB.feature_lines(spark, data_dir))


def geojson_multi_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    S.checkpoint_root(spark)
    lines, files, import_id = _import(spark, data_dir)
    return I.geojson_multi_scan(lines, files, import_id)


def last_write_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    lines, files, import_id = _import(spark, data_dir)
    return I.import_winners(lines, files, import_id).select("id", "line_id", "n_versions")


# ------------------------------------------------------------------------ sync

def _run_time(files: DataFrame, import_id: str):
    return P.import_run_time(files, import_id)


def snapshot_import(spark: SparkSession, data_dir: str) -> DataFrame:
    lines, files, import_id = _import(spark, data_dir)
    catalog = TB.catalog_features(spark, data_dir)
    root = S.work_dir(spark, "catalog")
    result = P.run(lines, files, catalog, import_id, _run_time(files, import_id), root)
    return C.current(result.features).select(*OUT_COLUMNS)


def _winner_links(lines: DataFrame, files: DataFrame, import_id: str) -> tuple[DataFrame, DataFrame]:
    """Ids of an import's winning elements, and their distinct links.

    The links are taken out of each element before the versions of an id meet, so neither properties
    nor geometry are shuffled.  The winners are written, as both results read them.
    """
    valid = I.valid_import_features(lines, files, import_id).withColumn("sources", FT.source_entries(F.col("props")))
    path = S.work_dir(lines.sparkSession, "winner-links")
    I.last_write_wins(valid, ["file_order", "file_pos"], ["sources"]).select("id", "sources").write.parquet(path)
    stored = lines.sparkSession.read.parquet(path)
    return stored.select("id"), stored.select(F.col("id").alias("feature_id"), F.inline("sources")).distinct()


def snapshot_import_links(spark: SparkSession, data_dir: str) -> DataFrame:
    lines, files, import_id = _import(spark, data_dir)
    return _winner_links(lines, files, import_id)[1].select(*C.LINK_COLUMNS)


def feature_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    lines, files, import_id = _import(spark, data_dir)
    catalog = TB.catalog_features(spark, data_dir)
    derived = P.winning_versions(lines, files, import_id)
    return Y.upsert(catalog, derived, import_id, _run_time(files, import_id)).select(*OUT_COLUMNS)


def source_refs_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    lines, files, import_id = _import(spark, data_dir)
    ids, links = _winner_links(lines, files, import_id)
    return Y.replace_links(TB.catalog_links(spark, data_dir), ids, links)


def purge_stale(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog = TB.catalog_features(spark, data_dir)
    return Y.purge_stale(catalog, Y.majority_import_id(catalog)).select("id")


def cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog = TB.catalog_features(spark, data_dir)
    kept = Y.purge_stale(catalog, Y.majority_import_id(catalog))
    return Y.cascade_delete(TB.catalog_links(spark, data_dir), kept).select(*C.LINK_COLUMNS)


def backfill_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return Y.backfill_tokens(TB.catalog_features(spark, data_dir)).select("id", "tokens", "backfilled")


def backfill_source_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    return Y.backfill_source_refs(TB.catalog_features(spark, data_dir), TB.catalog_links(spark, data_dir))


def catalog_startup_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.summary(*M.migrate_store(TB.catalog_features(spark, data_dir), TB.catalog_links(spark, data_dir),
                                      S.work_dir(spark, "migrated")))


def _generation(spark: SparkSession, data_dir: str, which: str = ""):
    """Features and links that a refresh from an import publishes (``which`` may be ``next_``)."""
    lines, files = TB.load(spark, data_dir, f"{which}feature_lines"), TB.load(spark, data_dir, f"{which}feature_files")
    return _winner_links(lines, files, I.resolve_import_id(files))


def import_generation_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    return GN.link_changes(_generation(spark, data_dir), _generation(spark, data_dir, "next_"))


def purged_id_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    return GN.redirects(_generation(spark, data_dir), _generation(spark, data_dir, "next_"))


def text_tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    from skidex.functions import text as T
    cat = TB.catalog_features(spark, data_dir)
    return cat.select("id", T.tokenize(F.col("searchable_text")).alias("tokens"))


def geojson_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalog as one GeoJSON feature per line and read the files back."""
    path = S.work_dir(spark, "export")
    G.write_features(G.export_features(TB.catalog_features(spark, data_dir)), path)
    written = G.read_feature_lines(spark, path)
    return written.select(F.try_variant_get(F.try_parse_json("feature_json"), "$.properties.id", "string").alias("id"),
                          "feature_json")


def catalog_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored catalog and links as a snapshot generation, publish it and read the
    current generation back."""
    from skidex.sources import catalog as store
    root = S.work_dir(spark, "catalog-store")
    features = C.current(TB.catalog_features(spark, data_dir)).select(*C.CATALOG_COLUMNS)
    store.write_and_publish(spark, root, features, TB.catalog_links(spark, data_dir).select(*C.LINK_COLUMNS))
    written, _ = store.read_generation(spark, store.current_generation(spark, root))
    return written.select("id", "type", "name", "searchable_text", "tokens", "rank", "import_id")


def stale_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return Y.stale_links(TB.catalog_features(spark, data_dir), TB.catalog_links(spark, data_dir))


# ------------------------------------------------------------------------ lookup

def entity_type_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.entity_type_map(TB.lookup_requests(spark, data_dir))


def feature_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.feature_exists(TB.lookup_requests(spark, data_dir), TB.catalog_features(spark, data_dir))


def feature_get(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.feature_get(TB.lookup_requests(spark, data_dir), TB.catalog_features(spark, data_dir))


def feature_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.feature_by_source(TB.lookup_requests(spark, data_dir), TB.catalog_links(spark, data_dir),
                               TB.catalog_features(spark, data_dir))


def entity_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.entity_resolve(TB.lookup_requests(spark, data_dir), TB.catalog_features(spark, data_dir),
                            TB.catalog_links(spark, data_dir)).drop("entity_type")


def link_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.link_check(TB.lookup_requests(spark, data_dir), TB.catalog_features(spark, data_dir),
                        TB.catalog_links(spark, data_dir))


def lookup_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.lookup_responses(TB.lookup_requests(spark, data_dir), TB.catalog_features(spark, data_dir),
                               TB.catalog_links(spark, data_dir))


def lookup_outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    resolved = L.entity_resolve(TB.lookup_requests(spark, data_dir), TB.catalog_features(spark, data_dir),
                                TB.catalog_links(spark, data_dir))
    return L.lookup_outcome_summary(resolved)


# ------------------------------------------------------------------------ search

def searchable_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.searchable(TB.catalog_features(spark, data_dir)).select("id", "type")


def type_score(spark: SparkSession, data_dir: str) -> DataFrame:
    from skidex.functions import scoring
    return TB.catalog_features(spark, data_dir).select("id", scoring.type_score(F.col("type")).alias("type_score"))


def query_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.query_normalize(TB.search_requests(spark, data_dir))


def _req_cat(spark, data_dir):
    return TB.search_requests(spark, data_dir), TB.catalog_features(spark, data_dir)


_INDEXES: dict = {}


def search_index(spark: SparkSession, data_dir: str):
    """The written search index of a folder's catalog, built once for each state of its files."""
    from skidex.operators import index as X
    key = (spark.sparkContext.applicationId, data_dir, TB.version(spark, data_dir, "catalog_features"))
    if key not in _INDEXES:
        _INDEXES[key] = X.build_and_write(TB.catalog_features(spark, data_dir), S.work_dir(spark, "search-index"))
    return _INDEXES[key]


def _searched(spark, data_dir):
    return TB.search_requests(spark, data_dir), TB.catalog_features(spark, data_dir), search_index(spark, data_dir)


def prefix_match(spark: SparkSession, data_dir: str) -> DataFrame:
    requests, catalog, index = _searched(spark, data_dir)
    return Q.prefix_match(requests, catalog, index=index)


def substring_match(spark: SparkSession, data_dir: str) -> DataFrame:
    requests, catalog, index = _searched(spark, data_dir)
    return Q.substring_match(requests, catalog, index=index)


def fallback_only(spark: SparkSession, data_dir: str) -> DataFrame:
    requests, catalog, index = _searched(spark, data_dir)
    return Q.fallback_only(requests, catalog, index=index)


def tier_union(spark: SparkSession, data_dir: str) -> DataFrame:
    requests, catalog, index = _searched(spark, data_dir)
    return Q.tier_union(requests, catalog, index=index)


def name_score(spark: SparkSession, data_dir: str) -> DataFrame:
    requests, catalog, index = _searched(spark, data_dir)
    return Q.name_scores(requests, catalog, index=index)


def relevance_score(spark: SparkSession, data_dir: str) -> DataFrame:
    requests, catalog, index = _searched(spark, data_dir)
    return Q.relevance_score(requests, catalog, index=index)


def search_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    requests, catalog, index = _searched(spark, data_dir)
    return Q.search_top_k(requests, catalog, index=index)


def search_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    requests, catalog, index = _searched(spark, data_dir)
    return Q.search_batch(requests, catalog, index=index)


def search_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    requests, catalog, index = _searched(spark, data_dir)
    return RP.search_responses(requests, catalog, index)


def search_answer_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the answers change once the import's refresh of the catalog is published."""
    from skidex.operators import index as X
    requests, catalog, index = _searched(spark, data_dir)
    lines, files, import_id = _import(spark, data_dir)
    refreshed = P.refresh(lines, files, catalog, import_id, _run_time(files, import_id)).features
    new_index = X.build_and_write(refreshed, S.work_dir(spark, "search-index"))
    return RP.search_answer_diff(requests, catalog, refreshed, index, new_index)


def search_short(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.search_short(TB.catalog_features(spark, data_dir), "ve")


def search_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.search_with_fallback(TB.catalog_features(spark, data_dir), "velmora")


# ------------------------------------------------------------------------ postings and caches

def token_postings_build(spark: SparkSession, data_dir: str) -> DataFrame:
    from skidex.operators import postings as PO
    built = PO.token_postings_build(TB.catalog_features(spark, data_dir))
    return PO.write_postings(built, S.work_dir(spark, "token-postings"), "token")


def trigram_postings_build(spark: SparkSession, data_dir: str) -> DataFrame:
    from skidex.operators import postings as PO
    built = PO.trigram_postings_build(TB.catalog_features(spark, data_dir))
    return PO.write_postings(built, S.work_dir(spark, "trigram-postings"), "trigram")


def token_postings_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prefix tier answered from the written token postings of the catalog's search index."""
    from skidex.operators import postings as PO
    requests, catalog, index = _searched(spark, data_dir)
    return PO.token_postings_search(requests, catalog, index.tokens, index)


def trigram_postings_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Substring tier answered from the written trigram postings of the catalog's search index."""
    from skidex.operators import postings as PO
    requests, catalog, index = _searched(spark, data_dir)
    return PO.trigram_postings_search(requests, catalog, index.trigrams, index)


def token_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    from skidex.operators import postings as PO
    from skidex.operators import reports as R
    return R.token_document_frequency(PO.token_postings_build(TB.catalog_features(spark, data_dir)))


def short_prefix_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    from skidex.plans import caches as CA
    cache = CA.short_prefix_cache(TB.catalog_features(spark, data_dir), index=search_index(spark, data_dir))
    return CA.write_cache(cache, S.work_dir(spark, "short-prefix-cache"), "prefix")


def search_suggest_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    from skidex.plans import caches as CA
    requests, catalog, index = _searched(spark, data_dir)
    return CA.search_suggest_prefixes(requests, CA.short_prefix_cache(catalog, index=index))


def search_popular_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    from skidex.plans import caches as CA
    requests, catalog, index = _searched(spark, data_dir)
    cache = CA.search_popular_cache(requests, catalog, index=index)
    return CA.write_cache(cache, S.work_dir(spark, "popular-cache"), "q")


# ------------------------------------------------------------------------ reports

def catalog_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    from skidex.operators import reports as R
    lines, files, import_id = _import(spark, data_dir)
    return R.catalog_change_report(TB.catalog_features(spark, data_dir), lines, files, import_id)


def late_file_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    from skidex.operators import reports as R
    lines, files, import_id = _import(spark, data_dir)
    return R.late_file_overwrites(lines, files, import_id)


def duplicate_feature_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    from skidex.operators import reports as R
    return R.duplicate_feature_versions(TB.feature_lines(spark, data_dir))


def import_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    from skidex.operators import reports as R
    return R.import_file_report(TB.feature_lines(spark, data_dir), TB.feature_files(spark, data_dir))


def shared_source_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    from skidex.operators import reports as R
    return R.shared_source_ids(TB.catalog_links(spark, data_dir))


def orphan_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return Y.orphan_links(TB.catalog_links(spark, data_dir), TB.catalog_features(spark, data_dir)).select(*C.LINK_COLUMNS)


def parent_area_children(spark: SparkSession, data_dir: str) -> DataFrame:
    from skidex.operators import reports as R
    return R.parent_area_children(TB.catalog_features(spark, data_dir))


def unresolved_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    from skidex.operators import reports as R
    return R.unresolved_parents(TB.catalog_features(spark, data_dir))


def region_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    from skidex.operators import reports as R
    return R.region_statistics(TB.catalog_features(spark, data_dir))


def rank_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    from skidex.operators import reports as R
    return R.rank_by_type(TB.catalog_features(spark, data_dir))


def name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    from skidex.operators import reports as R
    return R.name_collisions(TB.catalog_features(spark, data_dir))


def search_zero_results(spark: SparkSession, data_dir: str) -> DataFrame:
    from skidex.operators import reports as R
    requests, catalog, index = _searched(spark, data_dir)
    return R.search_zero_results(requests, catalog, index)


def search_spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    from skidex.operators import spelling
    path = S.work_dir(spark, "vocabulary")
    token_document_frequency(spark, data_dir).write.parquet(path)
    return spelling.spelling_suggestions(search_zero_results(spark, data_dir), spark.read.parquet(path))


def nearest_ski_area(spark: SparkSession, data_dir: str) -> DataFrame:
    from skidex.operators import nearest
    return nearest.nearest_ski_area(TB.catalog_features(spark, data_dir))


def search_result_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    from skidex.operators import reports as R
    requests, catalog, index = _searched(spark, data_dir)
    return R.search_result_exposure(Q.search_batch(requests, catalog, index=index))


def query_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    from skidex.operators import reports as R
    return R.query_popularity(TB.search_requests(spark, data_dir))


# ------------------------------------------------------------------------ approximate

def approx_distinct_queries_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    from skidex.operators import sketches as K
    return K.approx_distinct_queries_daily(TB.search_requests(spark, data_dir))


def approx_heavy_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    from skidex.operators import sketches as K
    return K.approx_heavy_queries(TB.search_requests(spark, data_dir))


def approx_rank_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    from skidex.operators import sketches as K
    return K.approx_rank_quantiles(TB.catalog_features(spark, data_dir))


def approx_token_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    from skidex.operators import postings as PO
    from skidex.operators import sketches as K
    postings = PO.token_postings_build(TB.catalog_features(spark, data_dir))
    return K.approx_token_frequency(postings, postings.select("feature_id").distinct().count())


def source_id_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    from skidex.operators import graph as GR
    return GR.source_id_clusters(TB.catalog_links(spark, data_dir))
