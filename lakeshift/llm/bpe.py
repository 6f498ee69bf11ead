"""Byte-pair encoding and decoding in batched numpy merge rounds.

The symbols of many words stand in one flat array. Each round looks every
neighbouring pair up by binary search in the sorted pair keys of the vocabulary,
picks each word's pair of lowest rank and merges all its places at once. Words
repeat, so each Python worker keeps the ones it has encoded in a bounded cache and
only new words enter the rounds.

Reads vocabulary files of the tokenizers library that hold a BPE model with word
ends, lower-cased text and no white space tokens. Null texts count as empty and give
no tokens. Special tokens written in a text become their own ids. Repeated rows get equal
results. Other columns stay, but for those named like a result, which it replaces.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import regex
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

#: White space to str.split() but not to the tokenizer.
_SEPARATORS = regex.compile("[\x1c-\x1f]")
#: Words, and characters in them, that a worker remembers.
_CACHED_WORDS, _CACHED_CHARS = 300_000, 10_000_000


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself where it is
    printable, else the next one from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


def _by_length(texts: list[str]) -> Iterator[list[str]]:
    """``texts`` in groups of about a million characters, so that little more than
    that is split into words at once."""
    group, length = [], 0
    for text in texts:
        group.append(text)
        length += len(text)
        if length >= 1_000_000:
            yield group
            group, length = [], 0
    yield group


class WordBpe:
    """Encodes and decodes texts with the vocabulary in ``vocabulary``, the text
    of a tokenizer file."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        model, vocab = spec["model"], spec["model"]["vocab"]
        self.suffix = model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = np.empty(max([*vocab.values(), *self.special.values()]) + 1, dtype=object)
        for token, number in [*vocab.items(), *self.special.items()]:
            self.tokens[number] = token
        self.numbers = np.array([str(i) for i in range(len(self.tokens))], dtype=object)
        self.token_of = dict(zip(self.numbers.tolist(), self.tokens.tolist()))
        symbols = _byte_symbols()
        self.inner = np.array([vocab[s] for s in symbols])
        self.final = np.array([vocab[s + self.suffix] for s in symbols])
        pairs = [(vocab[a], vocab[b], vocab[a + b]) for a, b in model["merges"]]
        left, right, made = np.array(pairs, dtype=np.int64).T
        keys = left << 32 | right
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.made = keys[order], order, made[order]
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(pattern + r"|\n")
        self.parts = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self._forget()

    def _forget(self) -> None:
        """Empty the cache but for the special tokens."""
        self.ids_of = {token: str(number) for token, number in self.special.items()}
        self.cached = 0

    def _ranked(self, ids: np.ndarray, owner: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place in ``keys`` and the rank of the pairs that start at ``at``;
        pairs that no merge joins or that cross words have the rank ``none``."""
        pair = ids[at] << 32 | ids[at + 1]
        place = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
        joins = (self.keys[place] == pair) & (owner[at] == owner[at + 1])
        return place, np.where(joins, self.ranks[place], len(self.keys))

    def _merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in one array, and the word that each belongs to."""
        none = len(self.keys)
        sizes = np.array([len(w) for w in words])
        owner = np.repeat(np.arange(len(words)), sizes)
        raw = np.frombuffer(b"".join(words), dtype=np.uint8)
        ids = self.inner[raw]
        last = np.cumsum(sizes) - 1
        ids[last] = self.final[raw[last]]
        place, rank = np.zeros(len(ids), dtype=np.int64), np.full(len(ids), none)
        place[:-1], rank[:-1] = self._ranked(ids, owner, np.arange(len(ids) - 1))
        done = []
        while len(ids):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            lengths = np.diff(starts, append=len(ids))
            best = np.repeat(np.minimum.reduceat(rank, starts), lengths)
            hit = np.flatnonzero((rank == best) & (rank < none))
            # Of overlapping places, as in "aaa", every second one merges, from the left.
            fresh = np.diff(hit, prepend=-2) != 1
            if not fresh.all():
                first = np.flatnonzero(fresh)
                hit = hit[(np.arange(len(hit)) - first[np.cumsum(fresh) - 1]) % 2 == 0]
            ids[hit] = self.made[place[hit]]
            merged = np.zeros(len(ids), dtype=bool)
            merged[hit] = True
            stays = best < none
            done.append((owner[~stays], ids[~stays]))
            stays[hit + 1] = False
            ids, owner, place, rank, merged = ids[stays], owner[stays], place[stays], rank[stays], merged[stays]
            # Only pairs with a new symbol have a new rank.
            changed = np.flatnonzero(merged | np.append(merged[1:], False))
            if len(changed) and changed[-1] == len(ids) - 1:
                rank[-1], changed = none, changed[:-1]
            place[changed], rank[changed] = self._ranked(ids, owner, changed)
        owner, ids = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(owner, kind="stable")
        return ids[order], owner[order]

    def _learn(self, chunks: set[str]) -> None:
        """Encode the runs without white space that are not known yet."""
        if len(self.ids_of) + len(chunks) > _CACHED_WORDS or self.cached > _CACHED_CHARS:
            self._forget()
        chunks = [*chunks.difference(self.ids_of)]
        if not chunks:
            return
        self.cached += sum(map(len, chunks))
        plain = unicodedata.normalize("NFC", "\n".join(chunks)).replace("\u03a3", "\u03c3").lower()
        pieces = self.pieces.findall(plain)
        words = [p.encode() for p in pieces if p != "\n"]
        ends_line = np.array([p == "\n" for p in pieces])
        chunk_of = np.cumsum(ends_line)[~ends_line]
        ids, word_of = self._merge(words) if words else (np.array([], dtype=int),) * 2
        ends = np.searchsorted(chunk_of[word_of], np.arange(len(chunks)), side="right").tolist()
        numbers = self.numbers[ids].tolist()
        start = 0
        for chunk, end in zip(chunks, ends):
            self.ids_of[chunk] = " ".join(numbers[start:end])
            start = end

    def encode(self, texts: list[str]) -> Iterator[tuple[int, str]]:
        """Per text: the number of tokens and the ids, joined by single spaces."""
        for group in _by_length(texts):
            split = [self._chunks(text) for text in group]
            self._learn(set().union(*split))
            for chunks in split:
                ids = " ".join([self.ids_of[c] for c in chunks])
                yield ids.count(" ") + bool(ids), ids

    def _chunks(self, text: str) -> list[str]:
        if "<|" not in text:
            return self._split(text)
        out = []
        for part in self.parts.split(text):
            if part in self.special:
                out.append(part)
            else:
                out += self._split(part)
        return out

    @staticmethod
    def _split(text: str) -> list[str]:
        return [*filter(None, regex.split(r"\s+", text))] if _SEPARATORS.search(text) else text.split()

    def decode(self, ids: str) -> str:
        """The text of space-separated ids."""
        return " ".join(map(self.token_of.__getitem__, ids.split()))


@cache
def _loaded(vocabulary: str) -> WordBpe:
    return WordBpe(vocabulary)


def _broadcast(frame: DataFrame, vocabulary_path: str) -> Broadcast[str]:
    """The vocabulary, a few megabytes at any scale."""
    with open(vocabulary_path, encoding="utf-8") as file:
        return frame.sparkSession.sparkContext.broadcast(file.read())


def encode(docs: DataFrame, vocabulary_path: str, text: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens`` and ``ids``, joined by single spaces, and ``decoded``,
    the text that the ids stand for."""
    vocabulary = _broadcast(docs, vocabulary_path)

    @pandas_udf("n_tokens long, ids string, decoded string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe = _loaded(vocabulary.value)
        for texts in batches:
            encoded = bpe.encode(["" if t is None else t for t in texts])
            yield pd.DataFrame([(n, ids, bpe.decode(ids)) for n, ids in encoded], columns=["n_tokens", "ids", "decoded"])

    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("n_tokens", "ids", "decoded")]
    return docs.withColumn("_bpe", run(F.col(text))).select(*kept, "_bpe.*")


def decode(encoded: DataFrame, vocabulary_path: str, ids: str = "ids") -> DataFrame:
    """``encoded`` with ``decoded``, the text of its space-separated ``ids``."""
    vocabulary = _broadcast(encoded, vocabulary_path)

    @pandas_udf("string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = _loaded(vocabulary.value)
        for texts in batches:
            yield pd.Series([bpe.decode(t or "") for t in texts])

    return encoded.withColumn("decoded", run(F.col(ids)))
