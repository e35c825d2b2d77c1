"""Suggestions against an edit distance computed cell by cell; the words are made up for the test."""

import random

from skidex import jobs
from skidex.operators import spelling
from tests.conftest import data_dir


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain(words, vocabulary):
    found = {}
    for word in words:
        if any(token.startswith(word) for token in vocabulary):
            continue
        most = 0 if len(word) < 3 else 1 if len(word) <= 5 else 2
        near = [(edits(word, t), -n, t) for t, n in vocabulary.items() if most and abs(len(t) - len(word)) <= most]
        near = [r for r in near if r[0] <= most]
        found[word] = (min(near)[2], min(near)[0], -min(near)[1]) if near else (None, None, None)
    return found


def test_suggestions_equal_comparing_all(spark):
    numbers = random.Random(4)

    def word(least, most):
        return "".join(numbers.choice("abé") for _ in range(numbers.randint(least, most)))

    vocabulary = {word(1, 12): numbers.randint(1, 3) for _ in range(300)} | {"z" * 40 + "end": 1, "abcdefghij": 2, "abcdefghik": 2}
    words = {word(1, 14) for _ in range(300)} | {"z" * 41 + "nd", "abcdefghix", "xabcdefghij", "quite-unknown"}
    texts = spark.createDataFrame([(w, 2) for w in words] + [(f"{w} {w}", 3) for w in words], "q string, n_requests long")
    found = spelling.spelling_suggestions(texts, spark.createDataFrame(list(vocabulary.items()), "token string, n_features long")).collect()
    got = {r["word"]: (r["suggestion"], r["distance"], r["n_features"]) for r in found if r["word"] in words}
    assert got == plain(words, vocabulary)
    assert {r["n_requests"] for r in found if r["word"] in words and "-" not in r["word"]} == {5}


def test_job_equals_comparing_all(spark):
    folder = data_dir("sf0.01")
    vocabulary = {r["token"]: r["n_features"] for r in jobs.token_document_frequency(spark, folder).collect()}
    found = jobs.search_spelling_suggestions(spark, folder).collect()
    assert found and {r["word"]: (r["suggestion"], r["distance"], r["n_features"]) for r in found} == plain([r["word"] for r in found], vocabulary)


def test_the_vocabulary_is_never_broadcast(spark):
    words = spark.createDataFrame([("velmira",), ("gaer",)], "word string")
    vocabulary = spark.createDataFrame([("velmora", 3), ("gear", 2)], "token string, n_features long")
    found = spelling.closest_tokens(words, vocabulary)
    assert {tuple(r) for r in found.collect()} == {("velmira", "velmora", 1, 3)}
    unknown = spelling.unknown_words(words.select(words.word.alias("q")).selectExpr("q", "1L as n_requests"), vocabulary)
    assert unknown.count() == 2
    for frame in (found, unknown):
        assert "BroadcastHashJoin" not in frame._jdf.queryExecution().executedPlan().toString()
