"""Toxicity scores from a learned lexicon, matched with misspellings and weighed by context.

The lexicon is learned from labelled documents: words, or stems where many endings occur, that are
frequent in toxic texts and rare in others.  It is held as a trie.  A Levenshtein automaton runs over
the trie, so one walk over a word finds the lexicon terms within one edit.  The words around each hit
tell quotation and report ("he said: ...") from abuse addressed at someone; a small logistic model,
trained on the same labelled documents, weighs hits, misspelled hits and quoted hits.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skidex.llm.tables import load, stored

WORD = re.compile(r"[^\W\d_]+")
QUOTES = "\"'“”„«»‘’"
OPENING = re.compile(rf"(?<!\w)[{QUOTES}]\w")
CLOSING = re.compile(rf"[\w.,;:!?][{QUOTES}](?!\w)")
REPORTING = frozenset("said says called wrote quoted quote word term sagte nannte wort dit appelé mot dijo llamó palabra".split())
WINDOW = 4
FEATURES = ["hits", "distinct", "rate", "fuzzy", "quoted"]
FUZZY_LENGTH = 5
MAX_WORDS = 100_000  # remembered by a worker, in some 20 MB
MAX_STEPS = 20_000


class Lexicon:
    """Trie of terms; ``stem*`` also accepts words that go on after the stem."""

    def __init__(self, terms: list[str]):
        self.next: list[dict[str, int]] = [{}]
        self.ends: list[str | None] = [None]
        for term in terms:
            node = 0
            for letter in term.removesuffix("*"):
                if letter not in self.next[node]:
                    self.next[node][letter] = len(self.next)
                    self.next.append({})
                    self.ends.append(None)
                node = self.next[node][letter]
            self.ends[node] = term
        self.steps: dict[tuple[frozenset, str], frozenset] = {}
        self.start = self._closed({(0, 0)})

    def _closed(self, states: set[tuple[int, int]]) -> frozenset:
        """Add the states reached by leaving out a letter of the term."""
        skipped = {(child, 1) for node, edits in states if edits == 0 for child in self.next[node].values()}
        return frozenset(states | skipped)

    def _step(self, states: frozenset, letter: str) -> frozenset:
        """States are (trie node, edits so far); the transitions are those of the edit automaton."""
        key = (states, letter)
        if key not in self.steps:
            reached: set[tuple[int, int]] = set()
            for node, edits in states:
                if self.ends[node] and self.ends[node][-1] == "*" and edits == 0:
                    reached.add((node, edits))
                if letter in self.next[node]:
                    reached.add((self.next[node][letter], edits))
                if edits == 0:
                    reached.add((node, 1))
                    reached.update((child, 1) for child in self.next[node].values())
            self.steps[key] = self._closed(reached)
        return self.steps[key]

    def match(self, word: str) -> tuple[str, int] | None:
        """The nearest term within one edit and its distance.

        Short terms and stems must match exactly, and so must the first letter of every term: with
        an edit they would hit ordinary words.
        """
        if len(self.steps) > MAX_STEPS:
            self.steps = {}
        states = self.start
        for letter in word:
            states = self._step(states, letter)
            if not states:
                return None
        found = sorted((edits, self.ends[node]) for node, edits in states if self.ends[node])
        for edits, term in found:
            if edits == 0 or (len(term) >= FUZZY_LENGTH and term[-1] != "*" and word[0] == term[0]):
                return term, edits
        return None


class Scorer:
    """Features of texts under a lexicon; remembers a bounded number of words."""

    def __init__(self, terms: list[str]):
        self.lexicon = Lexicon(terms)
        self.clean: set[str] = set()
        self.hits: dict[str, tuple[str, int]] = {}

    def _learn(self, words: set[str]) -> None:
        if len(self.clean) + len(self.hits) > MAX_WORDS:
            self.clean, self.hits = set(), {}
        for word in words - self.clean - self.hits.keys():
            hit = self.lexicon.match(word.lower())
            if hit:
                self.hits[word] = hit
            else:
                self.clean.add(word)

    def features(self, text: str | None) -> list[float]:
        """Words are runs of letters, so a term counts next to any other character."""
        distinct = set(WORD.findall(text or ""))
        self._learn(distinct)
        if self.hits.keys().isdisjoint(distinct):
            return [0.0] * len(FEATURES)
        words = list(WORD.finditer(text))
        plain, fuzzy, quoted, terms = 0, 0, 0, set()
        for i, word in enumerate(words):
            if word[0] not in self.hits:
                continue
            term, edits = self.hits[word[0]]
            if self._is_quoted(text, words, i):
                quoted += 1
            else:
                terms.add(term)
                plain, fuzzy = plain + (edits == 0), fuzzy + (edits > 0)
        return [np.log1p(plain), np.log1p(len(terms)), np.log1p(1000 * (plain + fuzzy) / len(words)), np.log1p(fuzzy), np.log1p(quoted)]

    @staticmethod
    def _is_quoted(text: str, words: list[re.Match], i: int) -> bool:
        """A quotation opens in the words before and closes in those after, or the word is reported."""
        opened = OPENING.search(text, max(0, words[max(0, i - WINDOW)].start() - 1), words[i].end())
        closed = CLOSING.search(text, words[i].end() - 1, words[min(len(words) - 1, i + WINDOW)].end() + 2)
        return bool(opened and closed) or any(w[0].lower() in REPORTING for w in words[max(0, i - 2):i])


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """(text, toxic) of at most ``rows`` labelled documents, chosen by a hash of the id."""
    known = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).dropDuplicates(["doc_id"])
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).select("doc_id", "toxic"))
    return stored(docs.select("doc_id", "text").join(known, "doc_id").select("text", "toxic"), "toxicity-sample")


def learn_lexicon(sample: DataFrame, least_docs: int = 4, most_terms: int = 400) -> list[str]:
    """Terms that occur in toxic texts and (nearly) never in others.

    Whole words and stems of four or more letters compete.  The shortest stem that stays clean
    stands for all its words, unless one word makes up most of it.
    """
    word = F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))))
    words = sample.select("toxic", word.alias("word")).groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    words = stored(words.where(F.char_length("word").between(3, 40)), "toxicity-words")
    stems = (words.withColumn("length", F.explode(F.sequence(F.lit(4), F.greatest(F.lit(4), F.char_length("word")))))
             .withColumn("stem", F.expr("left(word, length)")).groupBy("stem")
             .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), F.max_by("word", "toxic").alias("word"),
                  F.max("toxic").alias("of_word")))
    rare = (F.col("toxic") >= least_docs) & (F.col("clean") * 50 <= F.col("toxic"))
    # toxic texts are few, so a term's chance to show up only in them by accident falls with its count
    found = stems.where(rare).orderBy(F.desc("toxic"), F.char_length("stem"), "stem").limit(50 * most_terms).collect()
    terms: dict[str, int] = {}
    covered: set[str] = set()
    for row in sorted(found, key=lambda r: (len(r["stem"]), r["stem"])):
        if any(row["stem"].startswith(row["stem"][:i]) and row["stem"][:i] in covered for i in range(4, len(row["stem"]))):
            continue
        covered.add(row["stem"])
        terms[row["word"] if row["of_word"] >= 0.8 * row["toxic"] else row["stem"] + "*"] = row["toxic"]
    return sorted(terms, key=lambda t: (-terms[t], t))[:most_terms]


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 50) -> np.ndarray:
    """Weights (bias last) of a logistic model, by Newton's method."""
    x = np.c_[x, np.ones(len(x))]
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - y) + penalty * len(x) * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + (penalty * len(x) + 1e-9) * np.eye(len(weights))
        weights -= np.linalg.solve(curve, slope)
    return weights


def with_features(docs: DataFrame, terms: list[str], keep: list[str]) -> DataFrame:
    """(row, features): the ``keep`` columns of each document and the features of its text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(terms)
        for batch in batches:
            for i in range(0, batch.num_rows, 1000):
                part = batch.slice(i, 1000)
                # a text that is kept anyway isn't sent twice
                texts = part.column("row").field("text") if part.num_columns == 1 else part.column("text")
                found = [scorer.features(text) for text in texts.to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(found, pa.list_(pa.float64()))], names=["row", "features"])

    rows = docs.select(F.struct(*keep).alias("row"), *[c for c in ["text"] if c not in keep])
    return rows.mapInArrow(run, T.StructType([rows.schema["row"], T.StructField("features", T.ArrayType(T.DoubleType()))]))


def train(docs: DataFrame, labels: DataFrame, rows: int = 12_000) -> tuple[list[str], list[float]]:
    """Lexicon and model weights from a sample of at most ``rows`` labelled documents.

    The sample's size is fixed, whatever the size of the corpus.  Without toxic labels the lexicon
    is empty and all scores are low.
    """
    sample = labelled_sample(docs, labels, rows)
    terms = learn_lexicon(sample)
    scored = with_features(sample, terms, ["toxic"]).select("row.toxic", "features").collect()  # at most ``rows`` short rows
    if not any(row["toxic"] for row in scored):
        return terms, [0.0] * len(FEATURES) + [-5.0]
    x, y = np.array([row["features"] for row in scored]), np.array([float(row["toxic"]) for row in scored])
    return terms, fit_logistic(x, y).tolist()


def score(docs: DataFrame, terms: list[str], weights: list[float], keep: list[str]) -> DataFrame:
    """(row, score): the ``keep`` columns of each document and the chance that it is toxic.

    Null and empty texts get the score of texts without hits.
    """
    total = F.aggregate(F.zip_with("features", F.array(*[F.lit(w) for w in weights[:-1]]), lambda a, b: a * b),
                        F.lit(weights[-1]), lambda a, b: a + b)
    return with_features(docs, terms, keep).select("row", (1 / (1 + F.exp(-total))).alias("score"))


def held_out() -> Column:
    """Documents that no model may learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The documents that score under ``threshold``, with all their columns."""
    terms, weights = train(docs, labels.where(~held_out()))
    return score(docs, terms, weights, docs.columns).where(F.col("score") < threshold).select("row.*")


def toxicity_scores(spark: SparkSession, folder: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones that aren't held out."""
    docs, labels = load(spark, folder, "documents"), load(spark, folder, "labels")
    terms, weights = train(docs, labels.where(~held_out()))
    return score(docs, terms, weights, ["doc_id"]).select("row.doc_id", "score").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
