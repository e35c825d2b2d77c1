"""Typed access to semi-structured GeoJSON payloads held as VARIANT values.

Payloads are parsed once with ``try_parse_json`` and then read with path lookups on the
binary VARIANT encoding, which is much cheaper than re-parsing JSON text per field.  A key
that is absent gives SQL NULL; a key holding JSON ``null`` gives a VARIANT null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A string, a number or what stands between them.
JSON_TOKEN = r'"(?:[^"\\]++|\\.)*+"|-?[0-9][0-9.E+-]*|[^"0-9-]++'
DOUBLE_TEXT = r"^-?[0-9.]+(\.0|E-?[0-9]+)$"
NUMERIC_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def parse(text: Column) -> Column:
    """JSON text to VARIANT; NULL for null, empty or malformed text."""
    return F.try_parse_json(text)


def materialize(df, name: str, value: Column, finish=None):
    """Add column ``name`` = ``finish(value)`` computed once per row.

    ``explode`` of a one-element array acts as an optimization barrier: filters on the new
    column stay above the generator instead of being inlined (and recomputed per reference)
    into predicates pushed towards the scan.
    """
    wrapped = F.array(value)
    if finish is not None:
        wrapped = F.transform(wrapped, finish)
    return df.select("*", F.explode(wrapped).alias(name))


def at(v: Column, path: str) -> Column:
    """The VARIANT at ``path`` (SQL NULL when absent)."""
    return F.try_variant_get(v, path, "variant")


def kind(v: Column) -> Column:
    """Type name of a scalar VARIANT: STRING, BIGINT, DOUBLE, DECIMAL(p,s), BOOLEAN, VOID (JSON null).

    Only call it on scalars: for objects it renders the whole nested schema.
    """
    return F.schema_of_variant(v)


def string_at(v: Column, path: str) -> Column:
    """The value at ``path`` when it is a JSON string, else NULL."""
    return F.when(kind(at(v, path)) == "STRING", F.try_variant_get(v, path, "string"))


def text_at(v: Column, path: str) -> Column:
    """Any JSON scalar at ``path`` rendered as text (a string unchanged, a number in plain digits);
    NULL when absent or JSON null."""
    node = at(v, path)
    return F.when(node.isNotNull() & ~F.is_variant_null(node), F.try_variant_get(v, path, "string"))


def number_at(v: Column, path: str) -> Column:
    """The value at ``path`` as a double when it is a JSON number, else NULL."""
    k = kind(at(v, path))
    is_number = k.isin(*NUMERIC_KINDS) | k.startswith("DECIMAL")
    return F.when(is_number, F.try_variant_get(v, path, "double"))


def is_object(v: Column, path: str = "$") -> Column:
    """True when the value at ``path`` is a JSON object (a cheap struct cast that reads no field)."""
    return F.coalesce(F.try_variant_get(v, path, "struct<_probe:variant>").isNotNull(), F.lit(False))


def has_key(v: Column, path: str) -> Column:
    """True when ``path`` exists, even when it holds JSON null."""
    return at(v, path).isNotNull()


def array_at(v: Column, path: str) -> Column:
    """Elements of the JSON array at ``path``; an empty array when absent, null or not an array."""
    return F.coalesce(F.try_variant_get(v, path, "array<variant>"), F.array().cast("array<variant>"))


def object_values(v: Column, path: str) -> Column:
    """Values of the JSON object at ``path``; empty when absent or not an object."""
    as_map = F.try_variant_get(v, path, "map<string,variant>")
    return F.coalesce(F.map_values(as_map), F.array().cast("array<variant>"))


def to_json_text(v: Column) -> Column:
    return F.to_json(v)


def value_text(v: Column) -> Column:
    """JSON text for comparing values: keys are sorted, and ``1e2`` and ``100.0`` read ``100``.

    Numbers written with an exponent are rendered in plain digits from 1e-20 to 1e27 and kept beyond.
    """
    text = F.to_json(v)

    def plain(token: Column) -> Column:
        size = F.abs(token.try_cast("double"))
        digits = (F.when(size == 0, "0.0").when(size.between(1e-20, 0.9), token.try_cast("decimal(38,37)").cast("string"))
                  .otherwise(token.try_cast("decimal(38,10)").cast("string")))
        return F.coalesce(F.rtrim(F.rtrim(digits, F.lit("0")), F.lit(".")), token)

    tokens = F.regexp_extract_all(text, F.lit(JSON_TOKEN), F.lit(0))
    rendered = F.array_join(F.transform(tokens, lambda t: F.when(t.rlike(DOUBLE_TEXT), plain(t)).otherwise(t)), "")
    return F.when(text.rlike(r"[0-9](\.0|E-?[0-9]+)\b"), rendered).otherwise(text)
