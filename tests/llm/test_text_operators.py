"""Operators on small rows made up for the tests, against plain Python."""

import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skidex.llm import (mixing, packing, secrets, shingles, similarity_join, spot_signatures, token_counts, token_store, toxicity,
                        word_tokens)
from skidex.session import work_dir
from tests.conftest import data_dir

# Invented texts: empty, null, white space only, other scripts, special strings, long runs.
TEXTS = ["", None, "  a  b \n\n c\n", "it's <|endoftext|>x <|startoftext|> y", "ÀÉ ß ſt İstanbul ΣΑΣ", "aaaaaaaaaaaa " * 30,
         "x\x1cy z", "½²٣ 123", "日本語 テスト🙂", "-" * 3000, "the same text", "the same text", "word " * 3000]
EXTRA = "doc_id long, text string, source string, size string, key string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i != 5 else None, text, ["a", "b", None][i % 3], "own", "own") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[-1]], EXTRA)


def ids_of(text):
    tokenizer = Tokenizer.from_file(word_tokens.tokenizer_file("word_bpe_49k.json"))
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")


def test_token_counts_equal_the_library(docs):
    tokenizer = Tokenizer.from_file(word_tokens.tokenizer_file("byte_bpe_50k.json"))
    found = token_counts.with_token_counts(docs, word_tokens.tokenizer_file("byte_bpe_50k.json")).collect()
    want = [len(tokenizer.encode(text or "", add_special_tokens=False).ids) for text in [*TEXTS, TEXTS[-1]]]
    assert sorted(r["n_tokens"] for r in found) == sorted(want)


def test_packing_is_gapless_and_loses_nothing(docs):
    pieces = packing.pack(docs, word_tokens.tokenizer_file("word_bpe_49k.json"), capacity=64).toPandas()
    texts = dict(enumerate(TEXTS))
    assert pieces["length"].sum() == sum(len(ids_of(text)) for text in [*TEXTS, TEXTS[-1]])
    for row in pieces[pieces["doc_id"].notna()].itertuples():
        assert zlib.crc32(ids_of(texts[int(row.doc_id)])[row.start:row.start + row.length].tobytes()) == row.ids_crc32
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum().tolist()[:-1]] and own["length"].sum() <= 64


def test_stored_tokens_come_back(spark, docs):
    path = work_dir(spark, "test-tokens")
    token_store.write_tokens(docs, path, word_tokens.tokenizer_file("word_bpe_49k.json"))
    found = token_store.read_tokens(spark, path).toPandas().sort_values("start")
    assert [bytes(ids) for ids in found["ids"][1:]] == [ids_of(t).tobytes() for i, t in enumerate([*TEXTS, TEXTS[-1]]) if i != 5]
    assert found["start"].tolist() == [0, *(found["ids"].map(len) // 4).cumsum().tolist()[:-1]]


@pytest.mark.parametrize("ids", [[], [7], [0, 2**32 - 1] * 300, list(range(1000))])
def test_blocks_round_trip(ids):
    ids = np.array(ids, dtype=np.uint32)
    assert token_store.decode_blocks(token_store.encode_blocks(ids), len(ids)).tolist() == ids.tolist()


def test_mix_meets_targets_and_caps(spark, docs):
    rows = [(i, "w " * (i % 7 + 1), "big" if i % 3 else "small", "", "") for i in range(600)]
    found = mixing.mix(spark.createDataFrame(rows, EXTRA), (5.0, 1.0), 1.2, 2.0).toPandas()
    assert found["copies"].max() <= 2
    for _, own in found.groupby("source"):
        assert abs((own["copies"] * own["size"]).sum() - own["target"].iloc[0]) <= 7
    assert found["target"].groupby(found["source"]).first().sum() == pytest.approx(1.2 * found["size"].sum())
    assert mixing.mixed(docs.limit(0)).count() == 0 and mixing.mix(docs).count() == len(TEXTS) + 1


def test_secrets_equal_plain_patterns(spark):
    # invented credentials
    texts = ["password = hunter2secret token: abc", "secret: token: abcdefgh", "x AKIA" + "Z9" * 10 + " " + "0a" * 15, "é🙂 token='qwe/rty+1' ", "", None,
             "key Xk29dQz7LmP4vRt8WbYc1 plain"]
    found = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    patterns = [(kind, re.compile(pattern, re.A), group, least) for kind, pattern, group, least in secrets.BASE_KINDS]
    for row, text in zip(found, texts):
        want = sorted((m.start(), m.end(), place, kind) for place, (kind, pattern, group, least) in enumerate(patterns)
                      for m in pattern.finditer(text or "") if len(m[group]) >= least)
        assert [(s["start"], s["end"], s["place"], s["kind"]) for s in row["base"]] == want
    clashing = spark.createDataFrame([(1, texts[0], "own")], "doc_id long, text string, spans string")
    assert secrets.without_secrets(clashing).first() == (1, "[assign] token: abc", "own")


def test_random_strings_score_above_identifiers(spark):
    words = ["configuration", "international", "understanding", "documentation", "representative"] * 20
    rows = [(w, False) for w in words] + [("9f3ab27c01de", True), ("Zk3QpX81LmVt", True)]
    ratios = secrets.train(spark.createDataFrame(rows, "value string, random boolean"))
    values = spark.createDataFrame([("Qz7LmP4vRt8WbYc1Xk29",), ("documentationunderstanding",)], "value string")
    high, low = [r[0] for r in values.select(secrets.random_score(values["value"], ratios)).collect()]
    assert high > 0.25 > low


def test_random_strings_of_letters_alone(spark):
    # made-up credentials
    hidden = ["QzLmPvRtWbYcXkKdJhGfNs", "XKQJVZWPLMTRBHDFGQXZ", "wQx/ZkVb+TqJfGhXmRpLc="]
    plain = ["AbstractSingletonProxyFactoryBean", "MAX_CONNECTION_RETRIES_ALLOWED", "src/components/Button", "=" * 20, "a" + "=" * 20]
    documents = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").select(F.lit("").alias("own"), "text")
    rows = spark.createDataFrame([(value, f"see {value} here") for value in hidden + plain], "own string, text string")
    found = secrets.redact(secrets.find_secrets(documents.union(rows))).where("own != ''").collect()
    assert {r["own"]: r["text"] for r in found} == {v: "see [random] here" if v in hidden else f"see {v} here" for v in hidden + plain}


def test_similar_groups_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    base = [f"w{i}" for i in rng.integers(0, 500, 120)]
    texts = [None, "", "one two", "ONE two", "w1 w2 w3 w4 w5"]
    for _ in range(80):
        copy = base.copy()
        for i in rng.integers(0, 120, rng.integers(0, 6)):
            copy[i] = f"x{rng.integers(1000)}"
        texts.append(" ".join(copy))
    found = similarity_join.similar_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 4, 85).toPandas()
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
    lowest = {g: group.index(g) for g in group}
    found = found.sort_values("doc_id")
    assert found["n_shingles"].tolist() == [len(s) for s in sets]
    assert found["component_id"].tolist() == [lowest[g] for g in group]
    assert [len(s) for s in shingles.shingle_sets(texts, 4)] == [len(s) for s in sets]


def test_fingerprints(spark):
    rows = [(1, "the cat of the house sat. on a mat"), (2, "the cat of the house sat. on a mat"), (3, None), (4, "for " * 20000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = docs.select("doc_id", spot_signatures.signatures(docs["text"]).alias("s")).orderBy("doc_id").collect()
    assert found[0]["s"] == found[1]["s"] and len(found[0]["s"]) > 2 and not found[2]["s"]
    linked = spot_signatures.with_next_start(docs).orderBy("doc_id").collect()
    assert [r["next_start"] for r in linked] == [rows[0][1][:8], "", "", rows[0][1]]


def test_lexicon_matches_misspellings_only_of_long_terms():
    # mild invented insults
    lexicon = toxicity.Lexicon(["nitwit", "oaf", "grumb*"])
    assert [lexicon.match(w) for w in ("nitwit", "nitwyt", "nitwt", "oaf", "oak", "grumbler")] == [
        ("nitwit", 0), ("nitwit", 1), ("nitwit", 1), ("oaf", 0), None, ("grumb*", 0)]
    scorer = toxicity.Scorer(["nitwit"])
    assert scorer.features("you are a nitwit")[0] > 0 and scorer.features('he said "nitwit" once')[0] == 0


def test_names_with_numbers_are_no_secrets(spark):
    names = ["user_profile_table_v2", "2024-05-17T10-22-33Z", "123e4567-e89b-12d3-a456-426614174000", "IMG_20230517_102233", "ABC-2021-000123-XYZ"]
    made_up_key = "q7ZxP0vK3mW9tRb2LfY8sHd4"
    plain = [(i, f"see international_transportation_{w}_department") for i, w in enumerate(["road", "rail", "water", "mountain"])]
    rows = [*plain, (10, " ".join(names)), (11, f"use {made_up_key} here"), (12, "secret=q8Xv2LmZ9tRk4WbY7 token: f0Ge5HsJ1pQd3NcU6")]
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string"))
    spans = {r["doc_id"]: [s["value"] for s in r["spans"] if s["kind"] == "random"] for r in found.collect()}
    assert spans[10] == [] and spans[11] == [made_up_key]


def test_terms_count_next_to_any_separator():
    scorer = toxicity.Scorer(["grobblet"])  # a made-up insult
    for text in ("you\tgrobblet", "a,grobblet,b", "one/grobblet", "grobblet-like", "the grobblet's hat", "what a grobblet!"):
        hits, *_, quoted = scorer.features(text)
        assert hits > 0 and quoted == 0, text
    for text in ('they wrote "you grobblet!" to me', "the word grobblet", "„so ein grobblet“ stand da"):
        hits, *_, quoted = scorer.features(text)
        assert hits == 0 and quoted > 0, text


def test_extra_columns_keep_their_values(spark):
    kind = ", ".join(["doc_id long", "text string", "source string", *[f"`{c}` string" for c in ("_id", "_hash", "_text", "row", "score", "whole", "buckets")]])
    docs = spark.createDataFrame([(i, t, "s", *"abcdefg") for i, t in enumerate(["one two three four five six", "one two three four five six", "", None])], kind)
    labels = spark.createDataFrame([(0, 0)], "doc_id long, toxic int")
    assert sorted(toxicity.without_toxic(docs, labels).collect()) == sorted(docs.collect())
    assert sorted(r["doc_id"] for r in similarity_join.one_of_each(docs).collect()) == [0, 2, 3]
    mix = mixing.mix(docs.withColumn("target", docs["text"]))
    assert {r["whole"] for r in mix.collect()} == {"f"}
    # words are taken 1.5 times in all, and no document more than twice, empty ones included
    assert max(r["copies"] for r in mix.collect()) == 2


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for kept in (toxicity.without_toxic(docs, labels), similarity_join.one_of_each(docs), secrets.without_secrets(docs), mixing.mixed(docs)):
        assert kept.columns == docs.columns and kept.count() == 0
