"""Suggestions for misspelled search words.

Two words within two edits have equal rests when up to two characters are deleted from the beginning
of each.  So words meet the vocabulary on these rests, and only words that meet are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skidex.functions import text as T
from skidex.operators.search import PREFIX_KEY_CHARS
from skidex.session import stored

# Deletions stay within so many characters; words within n edits also have beginnings within n deletions each.
BEGINNING = 8
MOST_EDITS = 2


def rests(word: Column, deletions: int) -> Column:
    """Every text left of the word's beginning after up to ``deletions`` characters are taken out."""
    def shorter(text: Column) -> Column:
        return F.transform(F.filter(F.sequence(F.lit(1), F.lit(BEGINNING)), lambda i: i <= F.char_length(text)),
                           lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.lit(BEGINNING))))

    level = F.array(F.substring(word, 1, BEGINNING))
    found = level
    for _ in range(deletions):
        level = F.array_distinct(F.flatten(F.transform(level, shorter)))
        found = F.concat(found, level)
    return F.array_distinct(found)


def unknown_words(texts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(word, n_requests): terms of ``texts`` (q, n_requests) that begin no token of the vocabulary."""
    words = (texts.select("n_requests", F.explode(F.array_distinct(T.words(F.col("q")))).alias("word"))
             .groupBy("word").agg(F.sum("n_requests").alias("n_requests")))
    # a token has a key for each length that a word's key can have
    starts = F.transform(F.sequence(F.lit(1), F.least(F.char_length("token"), F.lit(PREFIX_KEY_CHARS))), lambda i: F.substring("token", F.lit(1), i))
    keyed = vocabulary.where("token != ''").select("token", F.explode(starts).alias("key"))
    return words.join(keyed.hint("merge"), (F.substring("word", 1, PREFIX_KEY_CHARS) == F.col("key")) & F.col("token").startswith(F.col("word")), "left_anti")


def closest_tokens(words: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(word, suggestion, distance, n_features) of the words that have a close token.

    Words of 3 to 5 characters may differ by one edit, longer ones by two.  Among equally close tokens
    the one with more features wins, then the lowest.
    """
    length = F.char_length("word")
    edits = F.when(length > 5, MOST_EDITS).otherwise(1)
    asked = words.where(length >= 3).select("word", edits.alias("edits"), F.explode(F.when(length > 5, rests(F.col("word"), MOST_EDITS))
                                                                                  .otherwise(rests(F.col("word"), 1))).alias("rest"))
    known = vocabulary.select("token", "n_features", F.explode(rests(F.col("token"), MOST_EDITS)).alias("rest"))
    near = F.abs(F.char_length("word") - F.char_length("token")) <= F.col("edits")
    # a token has many rests, so they are many times larger than the vocabulary that Spark would judge them by
    met = asked.join(known.hint("merge"), "rest").where(near).select("word", "token", "n_features", "edits").distinct()
    measured = met.withColumn("distance", F.levenshtein("word", "token")).where("distance <= edits")
    best = F.min(F.struct("distance", (-F.col("n_features")).alias("rare"), "token"))
    return (measured.groupBy("word").agg(best.alias("best"))
            .select("word", F.col("best.token").alias("suggestion"), F.col("best.distance").cast("int").alias("distance"),
                    (-F.col("best.rare")).alias("n_features")))


def spelling_suggestions(texts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """A suggestion for every word of fruitless searches that the vocabulary doesn't know, null if none is close.

    ``texts`` has (q, n_requests) of searches without results, ``vocabulary`` (token, n_features).
    """
    words = stored(unknown_words(texts, vocabulary), "unknown-words")
    return (words.join(closest_tokens(words.select("word"), vocabulary), "word", "left")
            .select("word", "suggestion", "distance", "n_features", "n_requests"))
