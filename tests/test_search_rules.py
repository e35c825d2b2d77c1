"""Search tiers on made-up features checked against a brute-force Python statement."""

import json
import re

import pytest

from skidex.operators import catalog as C
from skidex.operators import search as Q
from skidex.operators.reports import search_zero_results
from tests.conftest import data_dir

TEXTS = ["Ab", "ab", "x", "", "Velmora-Dorf Alp", "50% Hang", "a_b gate", "A-b", "back\\slash run",
         "Cold Gear", "old gear", "ölberg Å", "aXb", "ΟΔΟΣ Test"]
QUERIES = ["%", "%%%", "___", "_", "a_b", "50%", "ab", "a", "old", "old gear", "gear old", "\\s", "b\\sl",
           "ve", "dorf alp", "x", "ölb", "z", "-", "a-b", "οδος"]


def like_contains(text, q):
    pattern = "".join(".*" if c == "%" else "." if c == "_" else re.escape(c) for c in q)
    return re.search(pattern, text, re.DOTALL) is not None


def test_tiers_match_brute_force(spark):
    rows = [(f"id{i:02d}", "lift", t, None, "{}", '{"name": "n"}', 0.0, "imp", None, None) for i, t in enumerate(TEXTS)]
    catalog = spark.createDataFrame(rows, "id string, type string, searchable_text string, tokens array<string>, "
                                          "geometry_json string, properties_json string, rank double, "
                                          "import_id string, created_at timestamp, updated_at timestamp")
    requests = spark.createDataFrame([(i, q, None, None) for i, q in enumerate(QUERIES)],
                                     "request_id long, query_text string, asked_at timestamp, logged_at timestamp")
    features = {r.id: (r.text_l, r.tokens) for r in C.searchable(catalog).collect()}
    normalized = {r.request_id: (r.q, r.terms, r.path) for r in Q.normalize_requests(requests).collect()}
    expected_prefix, expected_sub = set(), set()
    for rid, (q, terms, path) in normalized.items():
        if path == "blank":
            continue
        for fid, (text, tokens) in features.items():
            if terms and all(any(tok.startswith(t) for tok in tokens) for t in terms):
                expected_prefix.add((rid, fid))
            if path == "long" and like_contains(text, q):
                expected_sub.add((rid, fid))
    got_prefix = {(r.request_id, r.feature_id) for r in Q.prefix_match(requests, catalog).collect()}
    got_sub = {(r.request_id, r.feature_id) for r in Q.substring_match(requests, catalog).collect()}
    assert got_prefix == expected_prefix
    assert got_sub == expected_sub
    assert any(rid == 1 for rid, _ in got_sub)  # "%%%" reaches every text, the empty one included


def test_single_searches_refuse_texts_of_the_other_length(spark):
    catalog = spark.read.parquet(data_dir("sf0.001") + "/catalog_features.parquet")
    for search, text in ((Q.search_short, "velmora"), (Q.search_with_fallback, " ve ")):
        with pytest.raises(ValueError, match="query"):
            search(catalog, text)
        assert search(catalog, " \t").count() == 0


SCHEMA = ("id string, type string, searchable_text string, tokens array<string>, geometry_json string, properties_json string, "
          "rank double, import_id string, created_at timestamp, updated_at timestamp")


def test_best_answers_are_the_best_of_all_matches(spark):
    texts = [*TEXTS, "red untal", "red unt", "Bored  Untal", "unt red", "red xunt", "velmora", "Ve", "Alpha Velmora", "dorf"]
    kinds = ["run", "lift", "skiArea"]
    rows = [(f"id{i:03d}", kinds[(i // 7) % 3], t, None, "{}", json.dumps({"name": t if i % 2 else t[:4]}), i % 5 / 3, "imp", None, None)
            for i, t in enumerate(texts * 4)]
    catalog = spark.createDataFrame(rows, SCHEMA)
    asked = [*QUERIES, "red unt", "red  unt", "ed unt", "ored", "d%unt", "elm", "velmora", "e", "r_d", "dorf", "nt r", "%a b"]
    queries = Q.queries_from_texts(spark.createDataFrame([(q,) for q in asked], "q string")).persist()
    every = Q.scored(Q.matched_pairs(queries, C.searchable(catalog)))
    for k in (1, 3):
        expected = {(r.q, r.position, r.feature_id, r.score) for r in Q.top_k(every, "q", k).collect()}
        assert {(r.q, r.position, r.feature_id, r.score) for r in Q.answers_from(queries, catalog, k=k).collect()} == expected
    assert {"red  unt", "d%unt", "elm", "%%%"} & {q for q, *_ in expected}


def test_hopeless_matches_are_never_paired(spark):
    kinds = ["skiArea"] * 12 + ["run"] * 300
    rows = [(f"id{i:03d}", kind, "Alpine Alps", None, "{}", "{}", 0.0, "imp", None, None) for i, kind in enumerate(kinds)]
    features = C.searchable(spark.createDataFrame(rows, SCHEMA))
    queries = Q.queries_from_texts(spark.createDataFrame([("alp",), ("pin",)], "q string"))
    pairs = Q.promising_pairs(queries, features, 10).groupBy("q").count().collect()
    assert {tuple(row) for row in pairs} == {("alp", 12), ("pin", 12)}


def test_fitting_names_rule_out_the_others(spark):
    rows = [(f"id{i:03d}", "lift", "Alpine Alps", None, "{}", '{"name": "Alpine"}' if i < 12 else "{}", 0.0, "imp", None, None) for i in range(300)]
    features = C.searchable(spark.createDataFrame(rows, SCHEMA))
    queries = Q.queries_from_texts(spark.createDataFrame([("alp",), ("pin",)], "q string"))
    pairs = Q.promising_pairs(queries, features, 10).groupBy("q").count().collect()
    assert {tuple(row) for row in pairs} == {("alp", 12), ("pin", 12)}


@pytest.mark.parametrize("search", [
    Q.fallback_only,
    Q.prefix_match,
    Q.relevance_score,
    Q.substring_match,
    Q.tier_union,
    Q.name_scores,
])
def test_matches_are_not_shuffled(spark, search):
    catalog = spark.createDataFrame([(f"id{i}", "run", "Old Gear", None, "{}", "{}", 0.0, "imp", None, None) for i in range(50)], SCHEMA)
    requests = spark.createDataFrame([(i, "gear" if i % 2 else "ear") for i in range(200)], "request_id long, query_text string")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = search(requests, catalog)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert found.count() in (5000, 10000)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    # what stands above the join of queries and features works on matches
    assert "Exchange" not in plan.split("SortMergeJoin")[0]
    assert "SortMergeJoin [key" in plan and plan.index("SortMergeJoin [key") == plan.index("SortMergeJoin")


def test_texts_that_share_a_piece_share_its_words(spark):
    features = spark.createDataFrame([(f"gear{i}", f"id{i}", "run", 1.0 * i) for i in range(30)], "word string, feature_id string, type string, rank double")
    pieces = spark.createDataFrame([(f"gea x{i}", ["gea"], False, "gea") for i in range(40)] + [("no", ["no"], True, "no")],
                                   "q string, check array<string>, certain boolean, piece string")
    rarest, links = Q.rarest_pieces(pieces, features, False)
    assert {(r.q, r.piece) for r in rarest.collect()} == {(f"gea x{i}", "gea") for i in range(40)}
    assert sorted(tuple(r) for r in links.collect()) == sorted(("gea", f"gear{i}", 1, 10.0 + i) for i in range(30))


def test_fruitless_texts_are_found_without_pairing_all_matches(spark, monkeypatch):
    def refuse(*_args, **_kwargs):
        raise AssertionError("all matches were paired")

    monkeypatch.setattr(Q, "matched_pairs", refuse)
    catalog = spark.createDataFrame([("a", "run", "Old Gear", None, "{}", "{}", 0.0, "imp", None, None)], SCHEMA)
    requests = spark.createDataFrame([(1, "Old"), (2, "ear"), (3, "zzz"), (4, " ZZZ"), (4, " ZZZ"), (5, " "), (6, "ea")],
                                     "request_id long, query_text string")
    assert {tuple(row) for row in search_zero_results(requests, catalog).collect()} == {("zzz", 2), ("ea", 1)}
