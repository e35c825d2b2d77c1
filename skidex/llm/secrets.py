"""Secrets in texts: fixed patterns, and random strings told apart by character Markov models.

Two first-order models over characters are trained from labelled strings: secrets that the fixed
patterns found (random), and long ordinary words and identifiers.  A candidate string whose
log-likelihood ratio per transition favours the random model becomes a span of its own.  All steps
are DataFrame expressions; the models meet the driver only as a table of one number for each pair
of characters.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skidex.llm.tables import load, stored

# kind, pattern, group that holds the secret, least length of that group
BASE_KINDS = [
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]
RANDOM = "random"
CANDIDATE = r"[A-Za-z0-9+/_=-]{16,}"
IDENTIFIER = r"^[A-Za-z]+([_-][A-Za-z]+)*$"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
SPANS = "array<struct<start: int, end: int, place: int, kind: string, value: string>>"


def _matches(text: Column, pattern: str, group: int, least: int, place: int, kind: str) -> Column:
    """Spans (code points, end exclusive) of a pattern's matches whose group is long enough.

    Matches and the gaps between them alternate, so their running lengths give the positions.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    secret = whole if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    gaps = F.split(text, pattern, -1)
    pieces = F.arrays_zip(gaps.alias("gap"), whole.alias("whole"), secret.alias("secret"))

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + F.char_length(piece["gap"])
        end = start + F.coalesce(F.char_length(piece["whole"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(place).alias("place"),
                        F.lit(kind).alias("kind"), piece["secret"].alias("value"))
        kept = F.char_length(piece["secret"]) >= least
        return F.struct(end.alias("at"), F.when(kept, F.concat(state["found"], F.array(span)))
                        .otherwise(state["found"]).alias("found"))

    empty = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("found"))
    found = F.aggregate(pieces, empty, add, lambda state: state["found"])
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(SPANS))


def find_base(docs: DataFrame) -> DataFrame:
    """Add ``base`` (spans of the fixed patterns) and ``candidates`` (other long strings)."""
    text = F.coalesce(F.col("text"), F.lit(""))
    found = [_matches(text, pattern, group, least, place, kind)
             for place, (kind, pattern, group, least) in enumerate(BASE_KINDS)]
    docs = docs.withColumn("base", F.array_sort(F.concat(*found)))
    others = _matches(text, CANDIDATE, 0, 16, len(BASE_KINDS), RANDOM)
    apart = F.filter(others, lambda c: ~F.exists("base", lambda b: (c["start"] < b["end"]) & (b["start"] < c["end"])))
    return docs.withColumn("candidates", apart)


def labelled_strings(found: DataFrame) -> DataFrame:
    """(value, random): base secrets are random, long plain words and identifiers are not."""
    secrets = found.select(F.explode("base").alias("s")).select("s.value", F.lit(True).alias("random"))
    words = (found.select(F.explode("candidates").alias("s")).select("s.value", F.lit(False).alias("random"))
             .where(F.col("value").rlike(IDENTIFIER)).distinct())
    return secrets.unionByName(words)


def train(labelled: DataFrame, trust: float = 0.5) -> list[float]:
    """Log-likelihood ratios (random over ordinary) of all character pairs, row by first character.

    Each model mixes its own transition frequencies with even ones; the random model does so at
    ``1 - trust``, as few secrets show all the characters that others use.  Each ordinary count is one
    lower, so a string doesn't count as ordinary by its own example.  Without labelled
    strings both models are even and every ratio is 0.
    """
    place = F.explode(F.sequence(F.lit(1), F.char_length("value") - 1))
    pairs = (labelled.where(F.char_length("value") > 1).select("value", "random", place.alias("i"))
             .select("random", F.expr("substring(value, i, 2)").alias("pair")).groupBy("random", "pair").count())
    size = len(ALPHABET)
    counts = {True: [0.0] * size * size, False: [0.0] * size * size}
    known = F.col("pair").rlike("^[A-Za-z0-9+/_=-]{2}$")
    for row in pairs.where(known).collect():  # at most two rows for each pair of the alphabet
        counts[row["random"]][ALPHABET.index(row["pair"][0]) * size + ALPHABET.index(row["pair"][1])] = row["count"] - (not row["random"])

    def chance(own: list[float], at: int, weight: float) -> float:
        row = own[at // size * size:at // size * size + size]
        return weight * own[at] / sum(row) + (1 - weight) / size if sum(row) else 1 / size

    return [math.log(chance(counts[True], i, trust) / chance(counts[False], i, 0.95)) for i in range(size * size)]


def random_score(value: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio over the transitions of ``value``."""
    table = F.split(F.lit(",".join(f"{r:.5f}" for r in ratios)), ",").cast("array<double>")
    codes = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)
    steps = F.zip_with(F.slice(codes, F.lit(1), F.size(codes) - 1), F.slice(codes, F.lit(2), F.size(codes) - 1),
                       lambda a, b: F.get(table, a * len(ALPHABET) + b))
    return F.try_divide(F.aggregate(steps, F.lit(0.0), lambda total, step: total + step), F.size(steps))


def longest_piece(value: Column) -> Column:
    """The longest part of ``value`` between the separators of names, paths, dates and numbered ids."""
    pieces = F.split(value, "[_/-]+")
    return F.array_max(F.transform(pieces, lambda p: F.struct(F.char_length(p).alias("length"), p.alias("piece"))))["piece"]


def letters_score(value: Column, ratios: list[float]) -> Column:
    """``random_score`` of the letters alone, in lower case: capitals and separators of identifiers
    and paths are too rare in plain text to tell them from random ones."""
    return random_score(F.regexp_replace(F.lower(value), "[^a-z]", ""), ratios)


def find_secrets(docs: DataFrame, least_score: float = 0.25, drop: tuple[str, ...] = ()) -> DataFrame:
    """Add ``base`` and ``spans`` (base ones and random strings) to every document.

    Spans are ordered by start, then by kind, and carry the secret's text.  A null or empty text has
    none.  A random string needs a letter, so card and phone numbers stay out.  One with digits is judged
    by its longest piece between separators, of 16 characters or more: numbered names, dates and UUIDs are
    made of shorter ones.  Without a digit, its letters alone must look random, at twice the score.  Such
    strings are then no examples of ordinary words.
    Documents are read once and stored without the ``drop`` columns; repeated rows get equal results.
    """
    found = stored(find_base(docs).drop(*drop), "secret-candidates")
    labelled = labelled_strings(found)
    first = train(labelled)
    ratios = train(labelled.where(F.col("random") | (F.coalesce(letters_score(F.col("value"), first), F.lit(0.0)) < least_score)))
    lettered = F.filter("candidates", lambda c: c["value"].rlike("[A-Za-z]"))

    def piece_score(value: Column) -> Column:
        piece = longest_piece(value)
        return F.when(F.char_length(piece) >= 16, random_score(piece, ratios)).otherwise(-1.0)

    added = F.filter(lettered, lambda c: F.when(c["value"].rlike("[0-9]"), piece_score(c["value"]))
                     .otherwise(letters_score(c["value"], ratios) / 2) >= least_score)
    return found.withColumn("spans", F.array_sort(F.concat("base", added))).drop("candidates")


def redact(docs: DataFrame, spans: str = "spans") -> DataFrame:
    """Replace the spans in ``text`` by ``[kind]``; where spans overlap, the first one names the place."""
    def step(state: Column, span: Column) -> Column:
        start = F.greatest(span["start"], state["at"])
        kept = F.substring("text", state["at"] + 1, start - state["at"])
        mark = F.when(span["start"] >= state["at"], F.concat(F.lit("["), span["kind"], F.lit("]"))).otherwise("")
        return F.struct(F.greatest(span["end"], state["at"]).alias("at"), F.concat(state["out"], kept, mark).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    clean = F.aggregate(spans, start, step,
                        lambda s: F.concat(s["out"], F.substring("text", s["at"] + 1, F.char_length("text"))))
    return docs.withColumn("text", F.when(F.size(spans) > 0, clean).otherwise(F.col("text")))


def without_secrets(docs: DataFrame) -> DataFrame:
    """All documents, with their secrets redacted and ``n_chars`` set anew where it exists."""
    rest = [c for c in docs.columns if c != "text"]
    clean = redact(find_secrets(docs.select("text", F.struct(*rest).alias("_row")))).select("text", "_row.*")
    if "n_chars" in rest:
        clean = clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(docs.columns)


def _joined(spans: str | Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the fixed patterns' spans, all spans."""
    found = find_secrets(load(spark, folder, "documents").select("doc_id", "text"), drop=("text",))
    counts = [_count(kind).alias(f"n_{kind}") for kind, *_ in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(_joined("base"), 256).alias("base_sha256"), _joined("spans").alias("spans"))
