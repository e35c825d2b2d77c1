"""Search text, tokens and query normalization.

Tokens follow a simple text-search configuration: lower-case, no stemming, no stop words and
no accent folding.  A word is a maximal run of Unicode letters, marks and digits; words joined
by single hyphens form a compound, and a feature carries both the compound and its parts so
that ``Garmisch-Partenkirchen`` and ``Garmisch Partenkirchen`` find the same features.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skidex.functions import json as J

# A word, or words joined by single hyphens (Java regular expression).
TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+(?:-[\p{L}\p{M}\p{N}]+)*"

# White space removed around a query: the characters Python's str.strip() removes
# (ASCII controls \t \n \v \f \r and \x1c-\x1f, space, NEL, no-break space and the Unicode
# space separators, line and paragraph separators).
WHITESPACE_CLASS = (r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
                    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")
TRIM_PATTERN = rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"

# Queries shorter than this many code points use the prefix tier only.
FALLBACK_MIN_CHARS = 3


def localities(props: Column) -> Column:
    """English locality of each place, in order, skipping places without one."""
    names = F.transform(J.array_at(props, "$.places"),
                        lambda place: J.string_at(place, "$.localized.en.locality"))
    return F.filter(names, lambda name: name.isNotNull())


def _parts(props: Column, depth: int) -> Column:
    name = J.string_at(props, "$.name")
    parts = F.concat(F.array(name), localities(props))
    if depth > 0:
        parents = F.transform(J.array_at(props, "$.skiAreas"),
                              lambda area: text_of_properties(J.at(area, "$.properties"), depth - 1))
        parts = F.concat(parts, parents)
    return parts


def text_of_properties(props: Column, depth: int = 1) -> Column:
    """Search text of a properties object: name, localities, then each parent area's own text.

    Parent summaries are followed ``depth`` levels deep.  Null and empty parts are dropped,
    exact repeats (case-sensitive, whole parts) are dropped keeping the first, and parts are
    joined by one space.  Never null.
    """
    parts = F.filter(_parts(props, depth), lambda p: p.isNotNull() & (p != F.lit("")))
    return F.array_join(F.array_distinct(parts), " ")


def nesting_depth_at_least(props: Column, level: int) -> Column:
    """True when parent summaries are nested at least ``level`` levels below ``props``."""
    if level <= 0:
        return F.lit(True)

    def step(p: Column, remaining: int) -> Column:
        areas = J.array_at(p, "$.skiAreas")
        if remaining == 1:
            return F.size(areas) > 0
        return F.exists(areas, lambda a: step(J.at(a, "$.properties"), remaining - 1))

    return step(props, level)


def words(text: Column) -> Column:
    """Words and hyphen compounds of already lower-cased text, in order, repeats kept."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def tokenize(text: Column) -> Column:
    """Distinct lower-case tokens of a text, sorted by code point: each word and compound,
    plus the parts of every compound.  Empty or null text gives an empty array."""
    found = words(F.lower(F.coalesce(text, F.lit(""))))
    compound_parts = F.flatten(F.transform(F.filter(found, lambda w: w.contains("-")),
                                           lambda w: F.split(w, "-")))
    return F.array_sort(F.array_distinct(F.concat(found, compound_parts)))


def normalize_query(text: Column) -> Column:
    """Query text without surrounding white space, lower-cased; inner white space kept."""
    return F.lower(F.regexp_replace(text, TRIM_PATTERN, ""))


def query_path(q: Column) -> Column:
    """'blank' for null or empty text, 'short' under the fallback threshold, else 'long'."""
    return (F.when(q.isNull() | (q == ""), F.lit("blank"))
            .when(F.length(q) < FALLBACK_MIN_CHARS, F.lit("short"))
            .otherwise(F.lit("long")))


def like_literal(q: Column) -> Column:
    """A query as a LIKE pattern body: % and _ stay wildcards, a backslash is literal."""
    return F.replace(q, F.lit("\\"), F.lit("\\\\"))


def contains_pattern(q: Column) -> Column:
    return F.concat(F.lit("%"), like_literal(q), F.lit("%"))


def starts_pattern(q: Column) -> Column:
    return F.concat(like_literal(q), F.lit("%"))


def has_wildcard(q: Column) -> Column:
    return (F.instr(q, "%") > 0) | (F.instr(q, "_") > 0)


def matches_contains(text: Column, q: Column) -> Column:
    """``text`` contains ``q`` where % and _ in q are wildcards.

    Texts without wildcards use a plain substring test; only wildcard queries pay for LIKE,
    whose pattern is compiled per row when it is not a constant.
    """
    return F.when(has_wildcard(q), F.like(text, contains_pattern(q))).otherwise(text.contains(q))


def matches_prefix(text: Column, q: Column) -> Column:
    """``text`` starts with ``q`` where % and _ in q are wildcards."""
    return F.when(has_wildcard(q), F.like(text, starts_pattern(q))).otherwise(text.startswith(q))


def literal_runs(q: Column) -> Column:
    """The literal pieces of a query between its % and _ wildcards (empty pieces dropped)."""
    return F.filter(F.split(q, "[%_]"), lambda run: F.length(run) > 0)


def ngrams(text: Column, n: int) -> Column:
    """Every run of ``n`` consecutive code points of ``text`` (none when it is shorter)."""
    count = F.length(text) - (n - 1)
    return F.when(count >= 1,
                  F.transform(F.sequence(F.lit(1), F.greatest(count, F.lit(1))),
                              lambda i: F.substring(text, i, n))
                  ).otherwise(F.array().cast("array<string>"))
