"""Exact copies, word search and whitening against plain versions.

All texts are made up for these tests.
"""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from lakeshift.llm import exact_dedup, lexical_search, whitening

_RNG = random.Random(11)
_WORDS = [f"{a}{b}" for a in ("ka", "mo", "ré", "Tu", "9") for b in ("", "lin", "sso", "x")]
_TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _text(n):
    return "".join(w + _RNG.choice([" ", "\n", "-", ", "]) for w in _RNG.choices(_WORDS, weights=range(1, 21), k=n))


_DOCS = [(i * 7 % 1009, _text(_RNG.choice([1, 3, 20, 200]))) for i in range(900)]
_DOCS += [(2000 + i, "kalin mosso  x") for i in range(400)] + [(3000 + i, "kalin mosso\n" + " " * (i % 3) + "x") for i in range(60)]
_DOCS += [(4000, None), (4001, ""), (4002, " \t\r\n"), (4003, " "), (4004, "KALIN MOSSO X"), (4005, "." * 9), (4006, _text(20000))]


def _frame(spark, rows):
    return spark.createDataFrame([(*r, "own", 5) for r in rows], "doc_id long, text string, n string, fingerprint int").repartition(5)


def _plain_groups(rows):
    bare = lambda t: re.sub(r"[\x20\x09-\x0D]", "", t or "")
    groups = {}
    for doc, text in rows:
        groups.setdefault(bare(text), []).append((-len(text or ""), doc))
    return {doc: (min(groups[bare(text)])[1], len(groups[bare(text)])) for doc, text in rows}


def test_copies_are_grouped(spark):
    got = exact_dedup.copy_groups(_frame(spark, _DOCS)).collect()
    assert {r.doc_id: (r.keep_id, r.group_size) for r in got} == _plain_groups(_DOCS) and len(got) == len(_DOCS)
    assert all(r.kept == (r.doc_id == r.keep_id) for r in got)


def test_copies_are_dropped_with_repeated_and_missing_ids(spark):
    rows = [(None, "a b"), (None, "alone"), (3, "ab"), (3, "a  b"), (3, "other"), (5, "a  b")]
    docs = _frame(spark, rows)
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, "alone"), (3, "a  b"), (3, "other")]
    assert exact_dedup.copy_groups(docs.limit(0)).count() == exact_dedup.drop_copies(docs.limit(0)).count() == 0


def test_texts_that_share_a_fingerprint_stay_apart(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_BITS", 6)
    got = exact_dedup.copy_groups(_frame(spark, _DOCS)).collect()
    assert {r.doc_id: (r.keep_id, r.group_size) for r in got} == _plain_groups(_DOCS)


@pytest.mark.parametrize("numbers", [[0], [5, 6, 7], [100, 2**40, 2**47], list(range(0, 90000, 7))])
def test_golomb_codes_give_the_numbers_back(numbers):
    shift, quotients, remainders = exact_dedup.golomb(np.array(numbers), 0)
    assert exact_dedup.from_golomb(len(numbers), 0, shift, quotients, remainders).tolist() == numbers
    assert len(quotients) <= len(numbers) // 2 + 2


def _plain_search(docs, queries, k):
    terms = {doc: Counter(_TERM.findall((text or "").translate(_UPPER))) for doc, text in docs}
    terms = {doc: own for doc, own in terms.items() if own}
    total, holders = sum(map(Counter.total, terms.values())), Counter(t for own in terms.values() for t in own)
    weight = lambda t: math.floor(1000 * math.log((2 * len(terms) + 2) / (2 * holders[t] + 1)))
    out = set()
    for query, text in queries:
        asked, scores = set(_TERM.findall((text or "").translate(_UPPER))), []
        for doc, own in terms.items():
            damping = 50 + 50 * own.total() * len(terms) // total
            score = sum(weight(t) * (10**9 * own[t] // (1000 * own[t] + 20 * damping)) for t in asked if own[t])
            scores += [(-score, doc)] if score else []
        out |= {(query, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)}
    return out


@pytest.mark.parametrize("block", [40, 65_536])
def test_word_search(spark, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "_BLOCK_DOCS", block)
    monkeypatch.setattr(lexical_search, "_FIRST_READ", 4)
    monkeypatch.setattr(lexical_search, "_QUERIES", 5)
    queries = [(i, _text(6)) for i in range(12)] + [(20, None), (21, "?!"), (22, "unknown"), (23, "x X x"), (24, _text(3000))]
    asked = spark.createDataFrame([*queries, queries[0]], "item_id long, text string")
    got = [tuple(r) for r in lexical_search.search(_frame(spark, _DOCS), asked, k=15).collect()]
    assert set(got) == _plain_search(_DOCS, queries, 15) and len(set(got)) == len(got)


def test_word_search_without_documents_or_queries(spark):
    docs, asked = _frame(spark, _DOCS[:9]), spark.createDataFrame([(1, "ka")], "item_id long, text string")
    assert lexical_search.search(docs.limit(0), asked).count() == lexical_search.search(docs, asked.limit(0)).count() == 0


def _check_whitened(rows, kept, components):
    """``rows`` of the operator against the covariance of the usable vectors ``kept``."""
    x = np.floor(64 * np.array([kept[r.id] for r in rows], dtype=float)) + 1_000_000
    cov = np.cov(x.T, bias=True)
    values, vectors = np.linalg.eigh(cov)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    own = np.array([r.whitened for r in rows])
    assert own.shape == (len(kept), components) and rows[0].n == len(kept)
    assert np.allclose(np.cov(own.T, bias=True), np.eye(components), atol=1e-8) and rows[0].identity_error < 1e-8
    assert np.allclose(rows[0].explained, values / np.trace(cov), rtol=1e-9)
    whole = [[int(c) for c in v] for v in x]
    sums = [sum(c) for c in zip(*whole)]
    assert [r.distance for r in rows] == [sum((len(whole) * c - s)**2 for c, s in zip(v, sums)) for v in whole]
    return own, (x - x.mean(axis=0)) @ vectors / np.sqrt(values)


def test_whitening(spark):
    rng = np.random.default_rng(3)
    vectors = {i: (rng.standard_normal(12) * np.linspace(1, 30, 12)).tolist() for i in range(500)} | {i: [3.5] * 12 for i in range(500, 700)}
    odd = [(900, None), (901, [None] + [1.0] * 11), (902, [float("nan")] * 12), (903, [float("inf")] * 12), (904, [1.0] * 5), (905, [1e300] * 12)]
    frame = spark.createDataFrame([(*r, "own") for r in [*vectors.items(), *odd]], "vec_id long, v array<double>, x string").repartition(3)
    rows = whitening.whiten(whitening.whole_numbers(frame, "vec_id", "v"), components=8).collect()
    own, plain = _check_whitened(rows, vectors, 8)
    assert np.allclose(np.abs(own), np.abs(plain), atol=1e-6)


def test_whitening_with_equal_and_missing_deviations(spark):
    corners = {i: [float(i >> b & 1) for b in range(5)] + [2.0, float(i & 1)] for i in range(32)}
    frame = spark.createDataFrame(list(corners.items()), "id long, v array<double>")
    _check_whitened(whitening.whiten(whitening.whole_numbers(frame, "id", "v")).collect(), corners, 5)
    for rows in (frame.limit(0), frame.limit(1)):
        assert whitening.whiten(whitening.whole_numbers(rows, "id", "v")).count() == 0
