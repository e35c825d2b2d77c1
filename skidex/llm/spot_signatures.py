"""Document fingerprints from spot signatures.

Common words of a few languages, full stops and line ends serve as anchors.  Each anchor starts a chain of the next content
words (words that are no anchors), and the hash of the chain is one signature.  Anchors are frequent
in prose and rare in menus and captions, so the set of signatures describes the running text.  Sets
are partitioned by size: where two sizes already rule out the least likeness, they aren't compared.
All steps are DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skidex.llm.tables import load, small, with_positions

# Common words of English, German, French and Spanish.
ANCHORS = """a an and are as at be by for from in is it of on or that the this to was were with
das dem den der die ein eine im ist mit nicht und von zu au des du en est et le les par pas pour que qui
un une con de el la las los no para por se una y""".split()
CHAIN = 3


def signatures(text: Column, chain: int = CHAIN) -> Column:
    """Sorted distinct 32-bit hashes of the chains.

    The start of the text counts as an anchor, so every text with a word has a signature.  Null and
    empty texts, and texts without letters or digits, have none.
    """
    breaks = F.translate(F.lower(text), ".|\n~", "~~~ ")
    words = F.regexp_replace(F.concat(F.lit("~"), breaks), r"[^\p{L}\p{M}\p{N}~]+", " ")
    # anchors become marks, and a row of them one mark before the content word that follows
    marks = F.regexp_replace(words, r" (?:" + "|".join(ANCHORS) + r")(?= |~|$)", "~")
    marked = F.regexp_replace(marks, r" *~[ ~]*", " ~")
    chains = F.regexp_extract_all(marked, F.lit(r"~(?=([^ ~]+(?: ~?[^ ~]+){0,%d}))" % (chain - 1)), F.lit(1))
    return F.array_sort(F.array_distinct(F.transform(chains, lambda c: F.hash(F.translate(c, "~", "")))))


def as_text(found: Column | str) -> Column:
    """A signature set as fixed-width hex."""
    return F.array_join(F.transform(found, lambda h: F.lower(F.right(F.hex(h.cast("long") + (1 << 32)), F.lit(8)))), "")


def size_class(size: Column, least: float) -> Column:
    """Partition of a set size: sets two or more classes apart cannot reach the likeness ``least``."""
    return F.floor(F.log(F.greatest(size, F.lit(1)).cast("double")) / F.lit(-math.log(least)))


def likeness(a: Column, b: Column, least: float = 0.1) -> Column:
    """Jaccard likeness of two signature sets; 0 if their sizes keep it under ``least``.

    Two empty sets are alike (1), an empty and a filled one are not (0).
    """
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    apart = F.abs(size_class(F.size(a), least) - size_class(F.size(b), least)) > 1
    common = F.size(F.array_intersect(a, b))
    return (F.when(large == 0, 1.0).when((small == 0) | apart | (small < least * large), 0.0)
            .otherwise(common / (F.size(a) + F.size(b) - common)))


def with_next_start(docs: DataFrame, share: int = 4) -> DataFrame:
    """Add each document's successor and the first ``n_chars // share`` code points of it.

    Documents are ordered by id, equal ids by text; the last one is followed by the first.  Equal
    rows are one document here and get equal results.  Only ids and lengths are sorted; of the
    texts, the successor's signatures and its first part travel to the document before it.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("_text", F.xxhash64("text"))
    slim = docs.select("doc_id", "_text", F.char_length("text").cast("long").alias("n_chars")).distinct()
    placed = with_positions(slim, ["doc_id", "_text"], "place")
    last = placed.agg(F.max("place")).first()[0] or 0
    after = placed.select(F.when(F.col("place") == last, 0).otherwise(F.col("place") + 1).alias("place"),
                          F.col("place").alias("_to"), F.floor(F.col("n_chars") / share).alias("_wanted"))
    keys = placed.join(after, "place").withColumnsRenamed({"doc_id": "_id", "_text": "_hash"})
    full = docs.join(small(keys), docs["doc_id"].eqNullSafe(keys["_id"]) & (docs["_text"] == keys["_hash"])).drop("_id", "_hash", "_text")
    full = full.withColumn("fingerprint", signatures(F.col("text")))
    heads = (full.select(F.col("_to").alias("place"), F.expr("left(text, int(_wanted))").alias("next_start"),
                         F.col("fingerprint").alias("next_fingerprint")).dropDuplicates(["place"]))
    return full.drop("_to", "_wanted").join(heads, "place").drop("place")


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, of an edited copy of it, and how alike they are.

    The edited copy has its last quarter replaced by the start of the next document.
    """
    docs = with_next_start(load(spark, folder, "documents"))
    kept = F.expr("left(text, int(n_chars - n_chars div 4))")
    docs = docs.withColumn("edited", F.concat(kept, "next_start"))
    docs = docs.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint",
                       signatures(F.col("edited")).alias("edited_fingerprint"), "next_fingerprint")
    return docs.select("doc_id", "n_chars", "edited_sha256", as_text("fingerprint").alias("fingerprint"),
                       as_text("edited_fingerprint").alias("edited_fingerprint"),
                       likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                       likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))
