"""Parse, validate and derive catalog rows from raw collection elements.

Input is a DataFrame of raw elements (``line_id, file_name, file_pos, feature_json``), one row
per element of a collection's ``features`` array.  Each element is parsed once into a VARIANT
column ``doc``; every later field access is a path lookup on that binary value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from skidex.functions import json as J
from skidex.functions import rank as R
from skidex.functions import reference_sql as RS
from skidex.functions import text as T

# The legal feature types and key length limits of the stored catalog.
FEATURE_TYPES = ("skiArea", "lift", "run", "spot")
MAX_ID_LENGTH = 255
MAX_SOURCE_TYPE_LENGTH = 50
# Levels of parent summaries measured per probing pass (and the default unrolled depth).
PARENT_TEXT_DEPTH = 4

# Rejection reasons, one per catalog constraint.
UNPARSEABLE = "unparseable"
NO_PROPERTIES = "no_properties"
NO_ID = "no_id"
ID_TOO_LONG = "id_too_long"
BAD_TYPE = "bad_type"
NO_GEOMETRY = "no_geometry"
SOURCE_TYPE_TOO_LONG = "source_type_too_long"


def with_doc(lines: DataFrame, text_col: str = "feature_json") -> DataFrame:
    """Add ``doc``: the element parsed to VARIANT, NULL unless it is a JSON object.

    The parse runs inside a one-row generator.  Catalyst inlines a projected column into
    every filter pushed below it, which would re-parse the text once per field a filter
    reads; a generator's output is computed exactly once per row.
    """
    return J.materialize(lines, "doc", J.parse(F.col(text_col)),
                         lambda v: F.when(J.is_object(v), v))


def props_of(doc: Column) -> Column:
    return J.at(doc, "$.properties")


def feature_id(doc: Column) -> Column:
    """properties.id when it is a JSON string."""
    return J.string_at(doc, "$.properties.id")


def violations(doc: Column) -> Column:
    """Sorted reasons a parsed element breaks the catalog's constraints (empty when valid)."""
    fid = feature_id(doc)
    ftype = J.string_at(doc, "$.properties.type")
    sources = J.array_at(doc, "$.properties.sources")
    checks = [
        (~J.is_object(doc, "$.properties"), NO_PROPERTIES),
        (fid.isNull() | (fid == ""), NO_ID),
        (F.length(fid) > MAX_ID_LENGTH, ID_TOO_LONG),
        (~F.coalesce(ftype.isin(*FEATURE_TYPES), F.lit(False)), BAD_TYPE),
        (~J.has_key(doc, "$.geometry"), NO_GEOMETRY),
        (F.exists(sources, lambda s: F.length(J.text_at(s, "$.type")) > MAX_SOURCE_TYPE_LENGTH),
         SOURCE_TYPE_TOO_LONG),
    ]
    found = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(reason)) for cond, reason in checks])
    return F.when(doc.isNull(), F.array(F.lit(UNPARSEABLE))).otherwise(
        F.array_sort(F.filter(found, lambda r: r.isNotNull())))


def with_validation(lines: DataFrame) -> DataFrame:
    """Parsed elements with their ``reasons`` array (empty for valid elements)."""
    return with_doc(lines).withColumn("reasons", violations(F.col("doc")))


def feature_validate(lines: DataFrame) -> DataFrame:
    """One row per rejected element with all its reasons: the quarantine table."""
    return (with_validation(lines)
            .where(F.size("reasons") > 0)
            .select("line_id", "reasons"))


def quarantine(lines: DataFrame) -> DataFrame:
    """Rejected elements with their text and reasons, for writing aside."""
    return quarantine_of(with_validation(lines))


def quarantine_of(checked: DataFrame) -> DataFrame:
    """Rejected rows of already validated elements (``with_validation`` output)."""
    return (checked.where(F.size("reasons") > 0)
            .select("line_id", "file_name", "file_pos", "feature_json", "reasons"))


def valid_features(lines: DataFrame) -> DataFrame:
    """Valid elements with ``doc``, ``props``, ``id`` and ``type``."""
    return valid_of(with_validation(lines))


def valid_of(checked: DataFrame) -> DataFrame:
    """Valid rows of already validated elements, with ``props``, ``id`` and ``type``."""
    checked = checked.where(F.size("reasons") == 0).drop("reasons")
    return (checked
            .withColumn("props", props_of(F.col("doc")))
            .withColumn("id", feature_id(F.col("doc")))
            .withColumn("type", J.string_at(F.col("doc"), "$.properties.type")))


def feature_scan(lines: DataFrame, unparseable: Observation | None = None) -> DataFrame:
    """Typed envelope of every element that parses as a JSON object.

    id is properties.id as text (a string, or a number rendered in digits); type and name
    only when they are strings; has_geometry is true when the geometry key exists.  The
    payloads stay available as the VARIANT columns ``props`` and ``geometry``.  Elements that are
    null, empty, truncated or no object are left out; ``unparseable`` counts them as ``n`` while the
    scan runs.
    """
    parsed = with_doc(lines)
    if unparseable:
        parsed = parsed.observe(unparseable, F.count_if(F.col("doc").isNull()).alias("n"))
    parsed = parsed.where(F.col("doc").isNotNull())
    doc = F.col("doc")
    id_node = J.at(doc, "$.properties.id")
    id_kind = J.kind(id_node)
    id_text = F.when((id_kind == "STRING") | id_kind.isin(*J.NUMERIC_KINDS) | id_kind.startswith("DECIMAL"),
                     F.try_variant_get(doc, "$.properties.id", "string"))
    return parsed.select(
        "line_id", "file_name", "file_pos",
        id_text.alias("id"),
        J.string_at(doc, "$.properties.type").alias("type"),
        J.string_at(doc, "$.properties.name").alias("name"),
        J.has_key(doc, "$.geometry").alias("has_geometry"),
        props_of(doc).alias("props"),
        J.at(doc, "$.geometry").alias("geometry"),
    )


def feature_project(lines: DataFrame, import_id: str) -> DataFrame:
    """Valid elements with id and type promoted and the import id stamped; payloads as JSON text."""
    valid = valid_features(lines)
    return valid.select(
        "line_id", "id", "type", F.lit(import_id).alias("import_id"),
        J.to_json_text(F.col("props")).alias("properties_json"),
        J.to_json_text(J.at(F.col("doc"), "$.geometry")).alias("geometry_json"),
    )


def parseable_properties(lines: DataFrame) -> DataFrame:
    """Elements that parse and whose properties is an object, with ``props``."""
    parsed = with_doc(lines)
    return (parsed.where(J.is_object(F.col("doc"), "$.properties"))
            .withColumn("props", props_of(F.col("doc"))))


def place_localities(lines: DataFrame) -> DataFrame:
    return parseable_properties(lines).select("line_id", T.localities(F.col("props")).alias("localities"))


def searchable_text(lines: DataFrame, depth: int | None = None) -> DataFrame:
    """Search text of every parseable element; parents are followed as deep as they nest."""
    parsed = parseable_properties(lines).select("line_id", "props")
    depth = probe_depth(parsed) if depth is None else depth
    return parsed.select("line_id", T.text_of_properties(F.col("props"), depth).alias("searchable_text"))


def total_run_length(lines: DataFrame) -> DataFrame:
    return valid_features(lines).select("line_id", R.total_run_length(F.col("props")).alias("total_km"))


def rank_normalize(lengths: DataFrame, km_col: str = "total_km") -> DataFrame:
    """Rank of each distinct length."""
    return (lengths.select(F.col(km_col).alias("total_km")).distinct()
            .select("total_km", R.rank_from_length(F.col("total_km")).alias("rank")))


def feature_rank(lines: DataFrame) -> DataFrame:
    return valid_features(lines).select("line_id", R.feature_rank(F.col("props")).alias("rank"))


def source_entries(props: Column) -> Column:
    """(source_type, source_id) of each source with a non-null type and id; ids become text."""
    pairs = F.transform(J.array_at(props, "$.sources"),
                        lambda s: F.struct(J.text_at(s, "$.type").alias("source_type"),
                                           J.text_at(s, "$.id").alias("source_id")))
    return F.filter(pairs, lambda p: p["source_type"].isNotNull() & p["source_id"].isNotNull())


def links_of(df: DataFrame, id_col: str = "id", props_col: str = "props",
             keep: tuple[str, ...] = ()) -> DataFrame:
    """One link row per source entry, repeats kept."""
    return (df.select(*keep, F.col(id_col).alias("feature_id"),
                      F.explode(source_entries(F.col(props_col))).alias("s"))
            .select(*keep, "feature_id", "s.source_type", "s.source_id"))


def source_refs(lines: DataFrame) -> DataFrame:
    return links_of(valid_features(lines), keep=("line_id",))


def source_refs_distinct(lines: DataFrame) -> DataFrame:
    return source_refs(lines).dropDuplicates(["line_id", "feature_id", "source_type", "source_id"])


def derived_columns(props: Column, depth: int = PARENT_TEXT_DEPTH) -> list[Column]:
    """Derived columns of a feature stored in the catalog: name, search text and rank
    (tokens follow from the search text)."""
    return [
        J.string_at(props, "$.name").alias("name"),
        T.text_of_properties(props, depth).alias("searchable_text"),
        R.feature_rank(props).alias("rank"),
    ]


def nesting_depth(props: Column, max_depth: int) -> Column:
    """Deepest level of parent summaries below ``props``, counted up to ``max_depth``."""
    levels = [F.when(T.nesting_depth_at_least(props, k), F.lit(1)).otherwise(F.lit(0))
              for k in range(1, max_depth + 1)]
    total = F.lit(0)
    for level in levels:
        total = total + level
    return total.cast("int")


def probe_depth(df: DataFrame, props_col: str = "props", probe_step: int = PARENT_TEXT_DEPTH) -> int:
    """Deepest nesting of parent summaries in ``df``, found by probing.

    Each pass measures nesting up to a limit (one aggregation) and raises the limit until
    some level comes back empty, so text built to this depth is exact at any depth.
    """
    limit = probe_step
    while True:
        deepest = df.select(F.max(nesting_depth(F.col(props_col), limit)).alias("d")).first()["d"]
        if deepest is None or deepest < limit:
            return deepest or 0
        limit += probe_step


def nested_parent_text(lines: DataFrame, probe_step: int = 4) -> DataFrame:
    """Search text through parent summaries nested to any depth, with the depth reached."""
    parsed = parseable_properties(lines).select("line_id", "props")
    depth = probe_depth(parsed, "props", probe_step)
    return parsed.select(
        "line_id",
        T.text_of_properties(F.col("props"), depth).alias("searchable_text"),
        nesting_depth(F.col("props"), depth).alias("depth"),
    )


# ----------------------------------------------------------------- reference SQL (DuckDB)
# Independent statements of the same results over the raw tables, used by the tests.


FEATURE_VALIDATE_SQL = f"""WITH {RS.CHECKED_LINES}
SELECT line_id, reasons FROM reasons WHERE len(reasons) > 0
"""

FEATURE_SCAN_SQL = f"""WITH {RS.CHECKED_LINES}
SELECT line_id, file_name, file_pos,
       CASE WHEN json_type(fj, '$.properties.id') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
            THEN json_extract_string(fj, '$.properties.id') END AS id,
       {RS.json_str('fj', '$.properties.type')} AS type,
       {RS.json_str('fj', '$.properties.name')} AS name,
       json_type(fj, '$.geometry') IS NOT NULL AS has_geometry
FROM checked WHERE parses
"""

_PROPS_SQL = f"""{RS.CHECKED_LINES},
props AS (
  SELECT line_id, json_extract(fj, '$.properties') AS props FROM checked
  WHERE parses AND json_type(fj, '$.properties') = 'OBJECT')
"""

PLACE_LOCALITIES_SQL = f"""WITH {_PROPS_SQL}
SELECT line_id, {RS.localities('props')} AS localities FROM props
"""

SEARCHABLE_TEXT_SQL = f"""WITH {_PROPS_SQL}
SELECT line_id, {RS.search_text('props')} AS searchable_text FROM props
"""

TOTAL_RUN_LENGTH_SQL = f"""WITH {RS.CHECKED_LINES}
SELECT line_id, {RS.run_length('props')} AS total_km FROM valid
"""

FEATURE_RANK_SQL = f"""WITH {RS.CHECKED_LINES}
SELECT line_id, {RS.rank(RS.run_length('props'))} AS rank FROM valid
"""

RANK_NORMALIZE_SQL = f"""WITH {RS.CHECKED_LINES},
lengths AS (SELECT DISTINCT {RS.run_length('props')} AS total_km FROM valid)
SELECT total_km, {RS.rank('total_km')} AS rank FROM lengths
"""

SOURCE_REFS_SQL = f"""WITH {RS.CHECKED_LINES}
SELECT line_id, id AS feature_id, s.source_type, s.source_id
FROM (SELECT line_id, id, unnest({RS.source_pairs('props')}) AS s FROM valid)
"""

SOURCE_REFS_DISTINCT_SQL = f"""SELECT DISTINCT * FROM ({SOURCE_REFS_SQL})"""
