"""Ranked search over the catalog.

Two tiers find candidates for a normalized query ``q``:

* prefix tier: every query term is a prefix of some token of the feature (bonus 20);
* fallback tier, for queries of 3 or more characters: the lower-cased search text contains
  ``q``, where ``%`` and ``_`` are wildcards (bonus 0; only pairs the prefix tier missed).

Each pair scores ``10 * type_score + name_score + bonus + rank`` and the best k per query are
kept, ties by feature id.  A batch of requests is answered per *distinct* normalized text,
so popular texts cost one search no matter how often they were asked; candidate pairs come
from equi-joins with postings tables, never from a queries-by-features product.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from skidex.functions import reference_sql as RS
from skidex.functions import scoring as S
from skidex.functions import text as T
from skidex.operators import catalog as C
from skidex.session import stored

# Length of the token prefix used as join key between query terms and the vocabulary.
PREFIX_KEY_CHARS = 3
# Length of the substring grams indexed for the fallback tier.
GRAM_CHARS = 3
# Length of the join key of longer pieces of a query.
LONG_KEY_CHARS = 5
# Stands around the tokens of a joined text; no token has it.
TOKEN_END = "\n"
# So many words of a feature may begin like a query before its other answers have no bound from below.
REPEATS = 4
# The features that share a key are dealt into slices of so many, up to so many slices.
SLICE_FEATURES = 20_000
MOST_SLICES = 64
# The requests of a popular text are kept in up to so many rows.
TEXT_ROWS = 64


# ---------------------------------------------------------------------------- queries

def normalize_requests(requests: DataFrame) -> DataFrame:
    """One row per distinct request_id with q, terms, n_chars and path."""
    reqs = requests.dropDuplicates(["request_id"])
    q = T.normalize_query(F.col("query_text"))
    return (reqs.select("request_id", q.alias("q"))
            .select("request_id", "q",
                    T.words(F.col("q")).alias("terms"),
                    F.length("q").cast("int").alias("n_chars"),
                    T.query_path(F.col("q")).alias("path")))


def query_normalize(requests: DataFrame) -> DataFrame:
    return normalize_requests(requests)


def answerable(normalized: DataFrame) -> DataFrame:
    return normalized.where(F.col("path") != "blank")


def distinct_queries(normalized: DataFrame) -> DataFrame:
    """Distinct non-blank texts with their terms and path (the unit of search work)."""
    return (answerable(normalized).select("q", "terms", "path")
            .dropDuplicates(["q"]))


def prepare_requests(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Answerable requests as (request_id, q) and their distinct texts, each computed once.

    The request log is the largest input: it is scanned and de-duplicated once, the slim
    (request_id, q) map of non-blank requests is checkpointed for the final answer join, and
    the distinct texts with their terms and path (read by both tiers and the re-check) are
    checkpointed too.
    """
    from skidex.session import checkpoint_root
    spark = requests.sparkSession
    checkpoint_root(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    q = T.normalize_query(F.col("query_text"))
    slim = (requests.dropDuplicates(["request_id"]).select("request_id", q.alias("q"))
            .where(F.col("q").isNotNull() & (F.col("q") != ""))
            .checkpoint(eager=True))
    queries = (slim.select("q").distinct().repartition(n, "q")
               .select("q", T.words(F.col("q")).alias("terms"), T.query_path(F.col("q")).alias("path"))
               .checkpoint(eager=True))
    return slim, queries


def queries_from_texts(texts: DataFrame, col: str = "q") -> DataFrame:
    """Distinct search units from a column of raw query texts."""
    q = T.normalize_query(F.col(col))
    frame = texts.select(q.alias("q")).where(F.col("q").isNotNull() & (F.col("q") != "")).dropDuplicates(["q"])
    return frame.select("q", T.words(F.col("q")).alias("terms"), T.query_path(F.col("q")).alias("path"))


# ---------------------------------------------------------------------------- postings

def token_postings(features: DataFrame) -> DataFrame:
    """(token, feature_id) for every token of every searchable feature."""
    return features.select(F.explode("tokens").alias("token"), F.col("id").alias("feature_id"))


def gram_postings(features: DataFrame, n: int = GRAM_CHARS) -> DataFrame:
    """(gram, feature_id) for every distinct run of ``n`` characters of the lower-cased text."""
    return features.select(F.explode(F.array_distinct(T.ngrams(F.col("text_l"), n))).alias("gram"),
                           F.col("id").alias("feature_id"))


def _gram_choice(queries: DataFrame) -> DataFrame:
    """Per long query: gram length n (3, or the longest literal run when shorter, 0 when the
    query is all wildcards), its candidate grams and the pattern's minimum text length."""
    long_q = queries.where(F.col("path") == "long").select("q")
    runs = T.literal_runs(F.col("q"))
    longest = F.aggregate(runs, F.lit(0), lambda acc, r: F.greatest(acc, F.length(r)))
    n = F.least(longest, F.lit(GRAM_CHARS))
    with_n = long_q.select("q", runs.alias("runs"), n.alias("n"))
    grams = F.array_distinct(F.flatten(F.transform(
        F.filter(F.col("runs"), lambda r: F.length(r) >= F.col("n")),
        lambda r: _ngrams_dynamic(r, F.col("n")))))
    min_len = F.length(F.regexp_replace(F.col("q"), "%", ""))
    return with_n.select("q", "n", grams.alias("grams"), min_len.alias("min_len"))


def _ngrams_dynamic(text: Column, n: Column) -> Column:
    count = F.length(text) - n + F.lit(1)
    return F.when((n >= 1) & (count >= 1),
                  F.transform(F.sequence(F.lit(1), F.greatest(count, F.lit(1))),
                              lambda i: F.substring(text, i, n))).otherwise(F.array().cast("array<string>"))


def wildcard_candidates(choice: DataFrame, features: DataFrame) -> list[DataFrame]:
    """(q, feature_id) for queries of wildcards only, which match every text that is long enough; no frame without any."""
    wild = choice.where(F.col("n") == 0)
    lengths = sorted(r["min_len"] for r in wild.select("min_len").distinct().collect())
    if lengths:
        keyed_len = features.select(
            F.col("id").alias("feature_id"),
            F.explode(F.filter(F.array(*[F.lit(x) for x in lengths]),
                               lambda x: x <= F.length(F.col("text_l")))).alias("min_len"))
        return [wild.select("q", "min_len").join(keyed_len, "min_len").select("q", "feature_id")]
    return []


def linked_words(pieces: DataFrame, words: DataFrame, inside: bool) -> DataFrame:
    """(piece, word, df, top) where the word begins with the piece or, if ``inside``, contains it.

    They meet on the piece's first characters, so hardly any other pairs are compared.
    """
    sizes = (1, 2, GRAM_CHARS, LONG_KEY_CHARS)
    size = F.when(F.length("piece") >= LONG_KEY_CHARS, LONG_KEY_CHARS).otherwise(F.least(F.length("piece"), F.lit(GRAM_CHARS)))
    if inside:
        keys, fits = F.flatten(F.array(*[T.ngrams(F.col("word"), n) for n in sizes])), F.col("word").contains(F.col("piece"))
    else:
        keys, fits = F.array(*[F.substring("word", 1, n) for n in sizes]), F.col("word").startswith(F.col("piece"))
    # both sides are small but cost much to compare, so they are spread whatever their size
    n = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = words.repartition(n, "word").select("word", "df", "top", F.explode(F.array_distinct(keys)).alias("key"))
    return (pieces.repartition(n, "piece").select("piece", F.substring(F.col("piece"), F.lit(1), size).alias("key"))
            .join(keyed, "key").where(fits).select("piece", "word", "df", "top"))


def rarest_pieces(pieces: DataFrame, postings: DataFrame, inside: bool) -> tuple[DataFrame, DataFrame]:
    """Each query's rarest piece (q, check, certain, piece) and the words that pieces lead to (piece, word, df, top).

    ``pieces`` has (q, check, certain, piece).  ``top`` is the best known score of a word's features.  Many queries
    share a piece, so its words are kept once, not for each query.  A query with a piece that no word has can't match
    and is left out.
    """
    words = postings.groupBy("word").agg(F.count(F.lit(1)).alias("df"), F.max(known_score()).alias("top"))
    links = stored(linked_words(pieces.select("piece").distinct(), words, inside), "search-words")
    weights = links.groupBy("piece").agg(F.sum("df").alias("weight"))
    rarest = (pieces.join(weights, "piece", "left").groupBy("q")
              .agg(F.min(F.struct(F.coalesce("weight", F.lit(0)).alias("weight"), "piece", "check", "certain")).alias("r")).where("r.weight > 0"))
    return stored(rarest.select("q", "r.check", "r.certain", "r.piece"), "search-pieces"), links


def known_score() -> Column:
    """What a feature scores whatever the query."""
    return S.type_score(F.col("type")) * S.TYPE_FACTOR + F.col("rank")


def least_scores(rarest: DataFrame, links: DataFrame, postings: DataFrame, bonus: int, k: int) -> DataFrame:
    """(q, least, last): a score that the k-th best answer of a query has at least, and the id that ties with it.

    Hits of a single word are certain.  A name that has the word has whatever the word has, so part of the name's
    fit is known as well.  The best features of the best words are enough to tell.
    """
    def score(fit: Column) -> Column:
        return S.rounded(S.relevance(S.type_score(F.col("type")), fit, F.lit(bonus), F.col("rank")))

    per_word = Window.partitionBy("word").orderBy(F.col("sure").desc(), "feature_id")
    best = (postings.select("word", "feature_id", score(F.col("fit")).alias("sure"), score(F.lit(0)).alias("known"))
            .withColumn("n", F.row_number().over(per_word)).where(F.col("n") <= k))
    # several words may lead to a feature, so some more are taken before they are told apart
    by_top = Window.partitionBy("piece", "q").orderBy(F.col("top").desc(), "word")
    words = (rarest.where("certain").select("q", "piece").join(links.select("piece", "word", "top"), "piece")
             .withColumn("place", F.row_number().over(by_top)).where(F.col("place") <= 2 * k).drop("top"))
    per_query = Window.partitionBy("q").orderBy(F.col("sure").desc(), "feature_id")
    sure = F.when(F.col("q") == F.col("piece"), F.col("sure")).otherwise(F.col("known"))
    hits = (words.join(best, "word").where(F.col("place") + F.col("n") <= 2 * k + 1).select("q", "feature_id", sure.alias("sure"))
            .withColumn("n", F.row_number().over(per_query)).where(F.col("n") <= REPEATS * k))
    return (hits.groupBy("q", "feature_id").agg(F.max("sure").alias("sure"))
            .withColumn("n", F.row_number().over(per_query)).where(F.col("n") == k)
            .select("q", F.col("sure").alias("least"), F.col("feature_id").alias("last")))


def promising_pairs(queries: DataFrame, features: DataFrame, k: int, fallback: bool = True) -> DataFrame:
    """Scored matches (q, feature_id, type, name, bonus, score) that can be among the best ``k`` of their query.

    A pair is scored where words and features are joined, and dropped there if ``k`` answers are known to be better
    (``least`` and ``last`` are the worst of these).  So what is shuffled grows with the answers, not with all
    matches.  A pair that matches in both tiers may come with either bonus; its best score counts.
    """
    terms = F.array_distinct("terms")
    slim = ["type", "name", "rank"]

    def fit(word: Column, starts: bool) -> Column:
        begins = F.lower("name").startswith(word) if starts else F.lit(False)
        return F.when(begins, 2).when(F.lower("name").contains(word), 1).otherwise(0).alias("fit")

    end = F.lit(TOKEN_END)
    tokens = features.select(F.explode("tokens").alias("word"), F.col("id").alias("feature_id"), *slim, F.concat(end, F.array_join("tokens", TOKEN_END), end).alias("body"))
    tokens = tokens.select("*", fit(F.col("word"), True))
    asked = queries.select("q", terms.alias("check"), (F.size(terms) == 1).alias("certain"), F.explode(terms).alias("piece"))
    first = F.instr("body", F.concat(end, "piece")) == F.instr("body", F.concat(end, "word", end))
    matches = F.forall("check", lambda term: F.col("body").contains(F.concat(end, term)))
    tiers = [(*rarest_pieces(asked, tokens, False), tokens, S.PREFIX_BONUS, matches, first)]
    extra = []
    if fallback:
        words = F.transform(F.array_distinct(F.split("text_l", " ")), lambda word: F.concat(F.lit(" "), word, F.lit(" ")))
        texts = features.select(F.explode(words).alias("word"), F.col("id").alias("feature_id"), *slim, F.col("text_l").alias("body"))
        texts = texts.select("*", fit(F.trim("word"), False))
        long_q = queries.where(F.col("path") == "long")
        # a matching text has each literal piece between blanks and wildcards inside one of its words; the blanks
        # around pieces and words tell where a word must begin or end
        pieces = F.array_distinct(F.regexp_extract_all(F.replace("q", F.lit(" "), F.lit("  ")), F.lit(" ?[^ %_]+ ?"), F.lit(0)))
        asked = long_q.select("q", F.col("q").alias("check"), F.get(pieces, F.lit(0)).eqNullSafe(F.col("q")).alias("certain"), F.explode(pieces).alias("piece"))
        padded = F.concat(F.lit(" "), F.replace("body", F.lit(" "), F.lit("  ")), F.lit(" "))
        offset = F.instr(padded, F.col("piece")) - F.instr(padded, F.col("word"))
        first = offset.between(0, F.length("word") - F.length("piece"))
        tiers.append((*rarest_pieces(asked, texts, True), texts, S.FALLBACK_BONUS, T.matches_contains(F.col("body"), F.col("check")), first))
        whole = features.withColumnRenamed("id", "feature_id")
        extra = [pairs.join(whole, "feature_id") for pairs in wildcard_candidates(_gram_choice(long_q), features)]
    bounds = [least_scores(rarest, links, postings, bonus, k) for rarest, links, postings, bonus, _, _ in tiers]
    bound = reduce(DataFrame.unionByName, bounds).groupBy("q").agg(F.min(F.struct((-F.col("least")).alias("least"), "last")).alias("b"))
    bound = bound.select("q", (-F.col("b.least")).alias("least"), "b.last")

    def score(pairs: DataFrame, bonus: int) -> DataFrame:
        pairs = pairs.withColumns({"name_l": F.lower("name"), "is_prefix": F.lit(bonus == S.PREFIX_BONUS)})
        return scored(pairs).select("q", "feature_id", "type", "name", "bonus", "score", "least", "last")

    found = [score(pairs.withColumns({"least": F.lit(None).cast("double"), "last": F.lit(None).cast("string")}), S.FALLBACK_BONUS) for pairs in extra]
    slack = S.BEST_NAME_SCORE + 10.0 ** -S.SCORE_DECIMALS
    for rarest, links, postings, bonus, matches, first in tiers:
        def hopeful(known: Column) -> Column:
            return F.col("least").isNull() | (known + (bonus + slack) >= F.col("least"))

        # only words that have a good enough feature are fetched
        fetched = rarest.join(bound, "q", "left").join(links.drop("df"), "piece").where(hopeful(F.col("top"))).drop("top")
        # a feature that several words lead to is taken at the first of them
        pairs = fetched.join(postings, "word").where(hopeful(known_score()) & (F.col("certain") | matches) & first)
        found.append(score(pairs, bonus).where(F.col("least").isNull() | (F.col("score") >= F.col("least"))))
    return reduce(DataFrame.unionByName, found)


def rarest_keys(wanted: DataFrame, keyed: DataFrame) -> DataFrame:
    """(q, key, slices): of the keys that a matching feature must have, (q, key), the one that fewest features have.

    A query with a key that no feature has can't match, so it is left out.  The features of a frequent key are
    dealt into several slices.
    """
    weights = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    rarest = (wanted.join(weights, "key", "left").groupBy("q")
              .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "key")).alias("r")).where("r.n > 0"))
    slices = F.least(F.ceil(F.col("r.n") / SLICE_FEATURES), F.lit(MOST_SLICES)).cast("int")
    return rarest.select("q", "r.key", slices.alias("slices")).checkpoint(eager=True)


def meetings(queries: DataFrame, wanted: DataFrame, keyed: DataFrame, features: DataFrame | None = None) -> DataFrame:
    """Queries next to the features that have their rarest key; nothing is shuffled once they have met.

    ``keyed`` has (key, feature_id) and the features' columns, or these are in ``features``.
    """
    rarest = rarest_keys(wanted, keyed)
    # keys have a few characters, so there are few different ones
    found = keyed.join(F.broadcast(rarest.select("key", "slices").distinct()), "key")
    if features is not None:
        found = found.distinct().join(features, "feature_id")
    found = found.withColumn("slice", F.pmod(F.hash("feature_id"), F.col("slices"))).drop("slices")
    asked = queries.join(rarest, "q").withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))).drop("slices")
    return asked.join(found, ["key", "slice"])


def token_keys(token: Column) -> Column:
    """The beginnings of a token on which terms meet it."""
    return F.transform(F.array(*[F.lit(n) for n in (1, 2, PREFIX_KEY_CHARS, LONG_KEY_CHARS)]), lambda n: F.substring(token, F.lit(1), n))


def text_keys(text: Column) -> Column:
    """Every run of up to three characters, and the empty one, on which queries meet a text."""
    return F.array_distinct(F.flatten(F.array(F.array(F.lit("")), *[T.ngrams(text, n) for n in range(1, GRAM_CHARS + 1)])))


def matched_pairs(queries: DataFrame, features: DataFrame, prefix: bool = True, fallback: bool = True,
                  tokens: DataFrame | None = None, trigrams: DataFrame | None = None) -> DataFrame:
    """All matches of the tiers asked for: the query's columns, the feature's and the flags ``is_prefix`` and ``is_substring``.

    Matches can be many more than queries and features together.  So they are made, checked and told apart row by
    row where a query meets a feature, and never shuffled.  With postings (``tokens`` or ``trigrams``), these lead
    to the features.
    """
    from skidex.session import checkpoint_root
    checkpoint_root(queries.sparkSession)
    whole = features.withColumnRenamed("id", "feature_id").withColumn("body", F.concat(F.lit(TOKEN_END), F.array_join("tokens", TOKEN_END)))
    begins = F.col("body").contains(F.concat(F.lit(TOKEN_END), F.get("terms", F.lit(0))))
    is_prefix = F.coalesce(begins & ((F.size("terms") == 1) | F.forall("terms", lambda t: F.col("body").contains(F.concat(F.lit(TOKEN_END), t)))), F.lit(False))
    is_substring = F.coalesce((F.col("path") == "long") & T.matches_contains(F.col("text_l"), F.col("q")), F.lit(False))
    texts = queries.select("q", "terms", "path").distinct()
    tiers = []
    if prefix:
        size = F.when(F.length("term") >= LONG_KEY_CHARS, LONG_KEY_CHARS).otherwise(F.least(F.length("term"), F.lit(PREFIX_KEY_CHARS)))
        wanted = texts.select("q", F.explode("terms").alias("term")).select("q", F.substring(F.col("term"), F.lit(1), size).alias("key")).distinct()
        if tokens is None:
            keyed = whole.withColumn("key", F.explode(F.array_distinct(F.flatten(F.transform("tokens", token_keys)))))
            met = meetings(queries, wanted, keyed)
        else:
            met = meetings(queries, wanted, tokens.select("feature_id", F.explode(F.array_distinct(token_keys(F.col("token")))).alias("key")), whole)
        tiers.append(met.where(is_prefix).withColumns({"is_prefix": F.lit(True), "is_substring": is_substring}))
    if fallback:
        # a query of wildcards only meets every text on the empty run
        grams = F.when(F.col("n") == 0, F.array(F.lit(""))).otherwise(F.col("grams"))
        wanted = _gram_choice(texts).select("q", F.explode(grams).alias("key"))
        if trigrams is None:
            met = meetings(queries, wanted, whole.withColumn("key", F.explode(text_keys(F.col("text_l")))))
        else:
            # texts of fewer than three characters have no trigram
            short = whole.select("feature_id", F.explode(F.when(F.length("text_l") < GRAM_CHARS, text_keys(F.col("text_l"))).otherwise(F.array(F.lit("")))).alias("key"))
            keyed = trigrams.select("feature_id", F.explode(F.array_remove(text_keys(F.col("gram")), "")).alias("key"))
            met = meetings(queries, wanted, keyed.unionByName(short), whole)
        hits = met.where(is_substring).withColumns({"is_prefix": is_prefix, "is_substring": F.lit(True)})
        tiers.append(hits.where(~F.col("is_prefix")) if prefix else hits)
    return reduce(DataFrame.unionByName, tiers).drop("key", "slice", "terms", "path", "tokens", "body")


def scored(pairs: DataFrame) -> DataFrame:
    """Add name_score, type_score, bonus and score to matched pairs."""
    bonus = F.when(F.col("is_prefix"), F.lit(S.PREFIX_BONUS)).otherwise(F.lit(S.FALLBACK_BONUS))
    return (pairs.withColumn("name_score", S.name_score(F.col("name_l"), F.col("q")))
            .withColumn("type_score", S.type_score(F.col("type")))
            .withColumn("bonus", bonus.cast("int"))
            .withColumn("score", S.rounded(S.relevance(F.col("type_score"), F.col("name_score"),
                                                       F.col("bonus"), F.col("rank")))))


def top_k(scored_pairs: DataFrame, key: str | list[str] = "q", k: int = S.DEFAULT_K, id_col: str = "feature_id") -> DataFrame:
    """Best k rows per key by score, ties by id; ``position`` counts from 1.

    The rank filter lets Spark cut each group to k rows before the shuffle (group limit).
    """
    w = Window.partitionBy(key).orderBy(F.col("score").desc(), F.col(id_col).asc())
    return (scored_pairs.withColumn("position", F.row_number().over(w))
            .where(F.col("position") <= k))


def answer_queries(queries: DataFrame, features: DataFrame, k: int = S.DEFAULT_K, fallback: bool = True) -> DataFrame:
    """Top k answers per distinct query: q, position, feature_id, type, name, score, bonus.

    ``features`` are searchable ones, from a catalog or a written search index.
    """
    pairs = promising_pairs(queries, features, k, fallback)
    pairs = pairs.where(F.col("least").isNull() | (F.col("score") > F.col("least")) | (F.col("feature_id") <= F.col("last")))
    best = top_k(pairs, ["q", "bonus"], k).groupBy("q", "feature_id").agg(F.max(F.struct("score", "bonus", "type", "name")).alias("f"))
    return top_k(best.select("q", "feature_id", "f.*"), "q", k).select("q", F.col("position").cast("int"), "feature_id", "type", "name",
                                       "score", "bonus")


def for_requests(normalized: DataFrame, per_query: DataFrame) -> DataFrame:
    """Attach per-query rows to every request carrying that query text."""
    if "path" in normalized.columns:
        normalized = answerable(normalized)
    return normalized.select("request_id", "q").join(per_query, "q")


def answers_from(queries: DataFrame, catalog: DataFrame, index=None, k: int = S.DEFAULT_K, fallback: bool = True) -> DataFrame:
    """Top k answers per distinct query, from a written index or from the catalog itself."""
    return answer_queries(queries, index.features if index is not None else C.searchable(catalog), k, fallback)


def search_batch(requests: DataFrame, catalog: DataFrame, k: int = S.DEFAULT_K, index=None) -> DataFrame:
    """Top k features for every logged request (a request logged twice answered once)."""
    normalized, queries = prepare_requests(requests)
    answers = answers_from(queries, catalog, index, k)
    return for_requests(normalized, answers).select("request_id", "position", "feature_id", "type", "name", "score")


# ------------------------------------------------------------------ tiers, one request each

def asked_texts(requests: DataFrame) -> DataFrame:
    """Distinct non-blank texts (q, terms, path) with the ``requests`` that ask them; popular texts have several rows."""
    from skidex.session import checkpoint_root
    checkpoint_root(requests.sparkSession)
    part = F.pmod(F.hash("request_id"), F.lit(TEXT_ROWS))
    return (requests.dropDuplicates(["request_id"]).select("request_id", T.normalize_query(F.col("query_text")).alias("q"))
            .where(F.col("q") != "").groupBy("q", part).agg(F.collect_list(F.struct("request_id")).alias("requests"))
            .select("q", T.words(F.col("q")).alias("terms"), T.query_path(F.col("q")).alias("path"), "requests")
            .checkpoint(eager=True))


def request_pairs(requests: DataFrame, catalog: DataFrame, index=None, **tiers) -> DataFrame:
    """All matches of the tiers asked for, with the ``requests`` of each text still together."""
    return matched_pairs(asked_texts(requests), index.features if index is not None else C.searchable(catalog), **tiers)


def for_each_request(pairs: DataFrame, *columns: str) -> DataFrame:
    """The matches of a text as rows of every request that asks it."""
    return pairs.select("requests", "feature_id", *columns).select(F.inline("requests"), "feature_id", *columns)


def prefix_match(requests: DataFrame, catalog: DataFrame, index=None) -> DataFrame:
    return for_each_request(request_pairs(requests, catalog, index, fallback=False))


def substring_match(requests: DataFrame, catalog: DataFrame, index=None) -> DataFrame:
    return for_each_request(request_pairs(requests, catalog, index, prefix=False))


def fallback_only(requests: DataFrame, catalog: DataFrame, index=None) -> DataFrame:
    return for_each_request(request_pairs(requests, catalog, index, prefix=False).where(~F.col("is_prefix")))


def tier_union(requests: DataFrame, catalog: DataFrame, index=None) -> DataFrame:
    return for_each_request(scored(request_pairs(requests, catalog, index)), "bonus")


def name_scores(requests: DataFrame, catalog: DataFrame, index=None) -> DataFrame:
    return for_each_request(scored(request_pairs(requests, catalog, index)), "name_score")


def relevance_score(requests: DataFrame, catalog: DataFrame, index=None) -> DataFrame:
    return for_each_request(scored(request_pairs(requests, catalog, index)), "score")


def search_top_k(requests: DataFrame, catalog: DataFrame, k: int = S.DEFAULT_K, index=None) -> DataFrame:
    normalized, queries = prepare_requests(requests)
    answers = answers_from(queries, catalog, index, k)
    return for_requests(normalized, answers).select("request_id", "position", "feature_id", "score")


# ------------------------------------------------------------------ one query, scan form

def search_one(catalog: DataFrame, text: str, k: int = S.DEFAULT_K, allow_fallback: bool = True,
               expected: str | None = None) -> DataFrame:
    """Search a single query text with one scan of the catalog: filter, score, top k.

    Queries under 3 characters use the prefix tier only.  Returns position, id, type, name,
    score and bonus; no rows for a blank text.  A text that isn't ``expected`` ('short' or 'long')
    is an error.
    """
    spark = catalog.sparkSession
    qdf = spark.createDataFrame([(text,)], "t string").select(T.normalize_query(F.col("t")).alias("q"))
    row = qdf.select("q", T.words(F.col("q")).alias("terms"), T.query_path(F.col("q")).alias("path")).first()
    features = C.searchable(catalog)
    if row["path"] == "blank":
        return features.limit(0).select(F.lit(0).alias("position"), "id", "type", "name",
                                        F.lit(0.0).alias("score"), F.lit(0).alias("bonus"))
    q, terms, path = row["q"], list(row["terms"]), row["path"]
    if expected and path != expected:
        raise ValueError(f"{text!r} is a {path} query, not a {expected} one")
    qlit = F.lit(q)
    if terms:
        prefix = F.forall(F.array(*[F.lit(t) for t in terms]),
                          lambda t: F.exists(F.col("tokens"), lambda tok: tok.startswith(t)))
    else:
        prefix = F.lit(False)
    substring = T.matches_contains(F.col("text_l"), qlit) if (allow_fallback and path == "long") else F.lit(False)
    pairs = (features.where(prefix | substring)
             .withColumn("q", qlit)
             .withColumn("is_prefix", prefix)
             .withColumn("is_substring", substring))
    ranked = scored(pairs)
    return (ranked.orderBy(F.col("score").desc(), F.col("id").asc()).limit(k)
            .withColumn("position", F.row_number().over(Window.orderBy(F.col("score").desc(), F.col("id").asc())))
            .select(F.col("position").cast("int"), "id", "type", "name", "score", "bonus"))


def search_short(catalog: DataFrame, text: str = "ve", k: int = S.DEFAULT_K) -> DataFrame:
    return search_one(catalog, text, k, allow_fallback=False, expected="short").drop("bonus")


def search_with_fallback(catalog: DataFrame, text: str = "velmora", k: int = S.DEFAULT_K) -> DataFrame:
    return search_one(catalog, text, k, expected="long")


# ----------------------------------------------------------------- reference SQL (DuckDB)
# Brute-force statements over the input tables (every distinct query against every feature),
# used by the tests to check the postings-based plans.


_REQUESTS_SQL = f"""
queries AS (
  SELECT request_id, q, {RS.words('q')} AS terms, length(q) AS n_chars
  FROM (SELECT request_id, {RS.norm('any_value(query_text)')} AS q FROM search_requests GROUP BY request_id)
  WHERE q IS NOT NULL AND q <> '')"""

_FEATURES_SQL = f"""
features AS (
  SELECT id, type, {RS.json_str('properties_json', '$.name')} AS name,
         {RS.lower_(RS.json_str('properties_json', '$.name'))} AS name_l,
         {RS.lower_('searchable_text')} AS text_l,
         coalesce(tokens, {RS.tokenize('searchable_text')}) AS toks, rank
  FROM catalog_features WHERE type <> 'spot')"""

_QUERIES_SQL = f"""{_REQUESTS_SQL},
distinct_q AS (SELECT DISTINCT q, terms, n_chars FROM queries),{_FEATURES_SQL},
pairs AS (
  SELECT d.q, f.*,
         len(d.terms) > 0 AND len(list_filter(d.terms, lambda t: len(list_filter(f.toks,
             lambda k: starts_with(k, t))) = 0)) = 0 AS is_prefix,
         d.n_chars >= 3 AND f.text_l LIKE '%' || d.q || '%' AS is_substring
  FROM distinct_q d, features f),
hits AS (
  SELECT *, CASE WHEN is_prefix THEN 20 ELSE 0 END AS bonus,
         {RS.name_score('name_l', 'q')} AS name_score
  FROM pairs WHERE is_prefix OR is_substring),
scored AS (
  SELECT *, round(10 * {RS.type_score('type')} + name_score + bonus + rank, 6) AS score FROM hits)
"""

PREFIX_MATCH_SQL = f"""WITH {_QUERIES_SQL}
SELECT r.request_id, s.id AS feature_id FROM queries r JOIN scored s USING (q) WHERE s.is_prefix
"""

SUBSTRING_MATCH_SQL = f"""WITH {_QUERIES_SQL}
SELECT r.request_id, s.id AS feature_id FROM queries r JOIN scored s USING (q) WHERE s.is_substring
"""

FALLBACK_ONLY_SQL = f"""WITH {_QUERIES_SQL}
SELECT r.request_id, s.id AS feature_id FROM queries r JOIN scored s USING (q)
WHERE s.is_substring AND NOT s.is_prefix
"""

TIER_UNION_SQL = f"""WITH {_QUERIES_SQL}
SELECT r.request_id, s.id AS feature_id, s.bonus FROM queries r JOIN scored s USING (q)
"""

NAME_SCORE_SQL = f"""WITH {_QUERIES_SQL}
SELECT r.request_id, s.id AS feature_id, s.name_score FROM queries r JOIN scored s USING (q)
"""

RELEVANCE_SCORE_SQL = f"""WITH {_QUERIES_SQL}
SELECT r.request_id, s.id AS feature_id, s.score FROM queries r JOIN scored s USING (q)
"""

SEARCH_BATCH_SQL = f"""WITH {_QUERIES_SQL},
top AS (
  SELECT q, id, type, name, score,
         row_number() OVER (PARTITION BY q ORDER BY score DESC, id ASC) AS position
  FROM scored)
SELECT r.request_id, CAST(t.position AS INTEGER) AS position, t.id AS feature_id, t.type, t.name, t.score
FROM queries r JOIN top t USING (q) WHERE t.position <= 10
"""

SEARCH_TOP_K_SQL = f"""WITH b AS ({SEARCH_BATCH_SQL})
SELECT request_id, position, feature_id, score FROM b
"""

QUERY_NORMALIZE_SQL = f"""
SELECT request_id, q, CASE WHEN q IS NULL THEN NULL ELSE {RS.words('q')} END AS terms,
       CAST(length(q) AS INTEGER) AS n_chars,
       CASE WHEN q IS NULL OR q = '' THEN 'blank' WHEN length(q) < 3 THEN 'short' ELSE 'long' END AS path
FROM (SELECT request_id, {RS.norm('any_value(query_text)')} AS q FROM search_requests GROUP BY request_id)
"""


def _single_query_sql(text: str, fallback: bool) -> str:
    q = RS.norm("'" + text.replace("'", "''") + "'")
    substring = "length(d.q) >= 3 AND f.text_l LIKE '%' || d.q || '%'" if fallback else "false"
    bonus = ", bonus" if fallback else ""
    return f"""WITH d0 AS (SELECT {q} AS q), d AS (SELECT q, {RS.words('q')} AS terms FROM d0),{_FEATURES_SQL},
hits AS (
  SELECT f.*, d.q,
         len(d.terms) > 0 AND len(list_filter(d.terms, lambda t: len(list_filter(f.toks,
             lambda k: starts_with(k, t))) = 0)) = 0 AS is_prefix,
         {substring} AS is_substring
  FROM d, features f WHERE d.q <> ''),
scored AS (
  SELECT id, type, name, CASE WHEN is_prefix THEN 20 ELSE 0 END AS bonus,
         round(10 * {RS.type_score('type')} + {RS.name_score('name_l', 'q')}
               + CASE WHEN is_prefix THEN 20 ELSE 0 END + rank, 6) AS score
  FROM hits WHERE is_prefix OR is_substring)
SELECT CAST(row_number() OVER (ORDER BY score DESC, id ASC) AS INTEGER) AS position, id, type, name, score{bonus}
FROM scored ORDER BY score DESC, id ASC LIMIT 10
"""


SEARCH_SHORT_SQL = _single_query_sql("ve", fallback=False)
SEARCH_WITH_FALLBACK_SQL = _single_query_sql("velmora", fallback=True)
