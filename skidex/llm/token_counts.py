"""Token counts of whole texts under a byte-level BPE vocabulary.

Every distinct pre-token is counted once per worker.  Unseen pre-tokens are held together as one
ragged array of symbols.  In each step every pre-token applies its own lowest-ranked pair at all
its places at once; the symbols that survive when no pair is left are its tokens.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skidex.llm.tables import load
from skidex.llm.word_tokens import tokenizer_file

PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
SPACED = regex.compile(r" ?\S+|\s+(?!\S)|\s+")
NO_RANK = np.iinfo(np.int64).max


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class MergeRanks:
    """Merge rules as sorted pair keys with their rank and the symbol that they make."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary = spec["model"]["vocab"]
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in spec["model"]["merges"]]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs], dtype=np.int64)
        made = np.array([vocabulary[a + b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.made = keys[order], order.astype(np.int64), made[order]
        letters = byte_letters()
        self.symbols = np.array([vocabulary[letters[b]] for b in range(256)], dtype=np.int64)
        self.special = [token["content"] for token in spec["added_tokens"]]

    def count(self, words: list[bytes]) -> np.ndarray:
        """Tokens of each non-empty byte string."""
        lengths = np.array([len(word) for word in words])
        symbols = self.symbols[np.frombuffer(b"".join(words), dtype=np.uint8)]
        owner = np.repeat(np.arange(len(words)), lengths)
        counts = lengths.copy()
        while len(symbols) > 1:
            pair = symbols[:-1] << 32 | symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
            rank = np.where((self.keys[at] == pair) & (owner[:-1] == owner[1:]), self.ranks[at], NO_RANK)
            first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            lowest = np.minimum.reduceat(np.r_[rank, NO_RANK], first)
            length = np.diff(np.r_[first, len(owner)])
            lowest_here = np.repeat(lowest, length)
            hits = np.flatnonzero((rank == lowest_here[:-1]) & (rank != NO_RANK))
            # in a run of equal symbols only every other pair merges
            starts_run = np.r_[True, np.diff(hits) != 1] if len(hits) else np.zeros(0, dtype=bool)
            run_start = np.maximum.accumulate(np.where(starts_run, hits, 0)) if len(hits) else hits
            hits = hits[(hits - run_start) % 2 == 0]
            symbols[hits] = self.made[at[hits]]
            keep = np.repeat(lowest != NO_RANK, length)
            counts -= np.bincount(owner[hits], minlength=len(counts))
            keep[hits + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        return counts


class TokenCounter:
    """Counts tokens of texts; remembers a bounded number of words."""

    def __init__(self, path: str, max_words: int = 1_000_000):
        self.ranks = MergeRanks(path)
        self.max_words = max_words
        self.pre_tokens: dict[str, int] = {}
        self.words: dict[str, int] = {}
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.ranks.special)) + ")")

    def _pre_tokens(self, text: str) -> tuple[list[str], int]:
        """Pre-tokens, and how many special tokens stand between them."""
        if not any(token in text for token in self.ranks.special):
            return PRE_TOKEN.findall(text), 0
        parts = self.split_special.split(text)
        return [p for part in parts[::2] for p in PRE_TOKEN.findall(part)], len(parts) // 2

    def _learn(self, words: set[str]) -> None:
        split = {word: self._pre_tokens(word) for word in words}
        if len(self.pre_tokens) > self.max_words:
            self.pre_tokens = {}
        unseen = list({p for pre_tokens, _ in split.values() for p in pre_tokens} - self.pre_tokens.keys())
        for i in range(0, len(unseen), 50_000):
            part = unseen[i:i + 50_000]
            self.pre_tokens.update(zip(part, self.ranks.count([p.encode() for p in part]).tolist()))
        for word, (pre_tokens, special) in split.items():
            self.words[word] = special + sum([self.pre_tokens[p] for p in pre_tokens])

    def count(self, texts: list[str | None]) -> list[int]:
        split = []
        for text in texts:
            text = text or ""
            if "  " in text:
                # white space runs reach over several spaces
                split.append(SPACED.findall(text) if not any(s in text for s in self.ranks.special) else [text])
            else:
                first, *rest = text.split(" ")
                split.append([first, *[" " + word for word in rest]])
        wanted = set().union(*split)
        if len(self.words) > self.max_words:
            self.words = {}
        unseen = wanted - self.words.keys()
        if unseen:
            self._learn(unseen)
        words = self.words
        return [sum([words[word] for word in parts]) for parts in split]


@lru_cache(maxsize=1)
def counter(path: str) -> TokenCounter:
    """This worker's counter, kept between tasks."""
    return TokenCounter(path)


def with_token_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every row; a null text counts as empty.

    Repeated rows are counted each; texts of any length are processed whole.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = pa.array(counter(tokenizer).count(batch.column("text").to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), tokens],
                                             names=["doc_id", "n_bytes", "n_tokens"])

    texts = docs.select("doc_id", "text",
                        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(count, f"doc_id {id_type}, n_bytes long, n_tokens long")


def token_counts(spark: SparkSession, folder: str, limit: int = 1024) -> DataFrame:
    """Token count of every document, and whether it exceeds ``limit`` tokens."""
    counted = with_token_counts(load(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
