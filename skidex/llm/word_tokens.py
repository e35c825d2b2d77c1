"""Token ids of whole texts, encoding every distinct word only once per worker.

The vocabulary this serves drops white space, lower-cases and never merges across words, so a
text's ids are the ids of its space-separated words put together.  Words are split into the
tokenizer's pieces, unseen pieces are encoded together in long strings, and the end-of-word marks
of the vocabulary tell where each piece's ids end.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import regex
from tokenizers import Tokenizer

# The tokenizer's own split pattern, applied to lower-cased words between line ends.
PIECE = regex.compile(r"\n|'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
# Characters on which lower-casing and normalization act one by one.
PLAIN = regex.compile(r"[!-~À-ÖØ-öø-ÿ\t]*")
# Stands between words; no id has such bytes.
BREAK = b"\xff\xff\xff\xff"
END_ID = 1


class WordEncoder:
    """Ids as little-endian unsigned 32-bit bytes, with bounded caches of words and pieces."""

    def __init__(self, path: str, max_words: int = 1_000_000):
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.has_special = regex.compile("|".join(map(regex.escape, special)) or r"(?!)").search
        self.words: dict[str, bytes] = {"": b""}
        self.pieces: dict[str, bytes] = {"\n": BREAK}
        self.max_words = max_words

    def _alone(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, dtype="<u4").tobytes()

    def _learn_pieces(self, pieces: list[str]) -> None:
        joined = [" ".join(pieces[i:i + 500]) for i in range(0, len(pieces), 500)]
        for k, encoded in enumerate(self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)):
            ids = np.array(encoded.ids, dtype="<u4")
            own = pieces[500 * k:500 * k + 500]
            ends = (np.flatnonzero(self.ends_word[ids]) + 1) * 4
            if len(ends) != len(own):
                self.pieces.update((piece, self._alone(piece)) for piece in own)
                continue
            data, start = ids.tobytes(), 0
            for piece, end in zip(own, ends.tolist()):
                self.pieces[piece] = data[start:end]
                start = end

    def _learn(self, words: set[str]) -> None:
        plain = [word for word in words if word.isascii() or PLAIN.fullmatch(word)]
        joined = "\n".join(plain)
        if self.has_special(joined):
            plain = [word for word in plain if not self.has_special(word)]
            joined = "\n".join(plain)
        for word in words.difference(plain):
            self.words[word] = self._alone(word)
        if not plain:
            return
        pieces = PIECE.findall(joined.lower())
        unseen = set(pieces) - self.pieces.keys()
        if unseen:
            self._learn_pieces(list(unseen))
        ids = b"".join([self.pieces[piece] for piece in pieces])
        self.words.update(zip(plain, ids.split(BREAK)))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text (null: empty) followed by the end id."""
        if len(self.words) > self.max_words:
            self.words, self.pieces = {"": b""}, {"\n": BREAK}
        split = [(text or "").replace("\n", " ").split(" ") for text in texts]
        known = self.words
        unseen = {word for parts in split for word in parts if word not in known}
        if unseen:
            self._learn(unseen)
        end, words = np.array([END_ID], dtype="<u4").tobytes(), self.words
        return [b"".join([words[word] for word in parts]) + end for parts in split]


@lru_cache(maxsize=1)
def encoder(path: str, max_words: int = 1_000_000) -> WordEncoder:
    """This worker's encoder, kept between tasks.  It takes some 200 MB for a million words."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(path, max_words)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the TOKENIZER_DIR variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
