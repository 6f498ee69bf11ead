"""Ranked search for words, reading impact-sorted lists no further than needed.

The corpus is cut into blocks of documents. In each block, every word of the queries
has a list of documents, those it contributes most to first. A query reads its lists
side by side. What a document has gathered so far is the lower end of its score; the
upper end adds what the lists it was not seen in may still bring. Reading goes on until no
other document can reach the best ``k`` and their scores, ties included, are final
(Fagin's method without random access). Spark then ranks the best of all blocks.

A word's weight falls with the number of documents that hold it, and a document's length
dampens its counts. Word statistics cover the whole corpus. Null and empty texts hold no
words and are never found, and queries without words find nothing. Rows without an id are
left out. A document that is repeated is found as often as it is there; equal query rows
count once. Other columns play no part.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshift.session import saved

#: Queries that share one pass over the corpus; their words are sent to every task.
_QUERIES = 5000
#: A block of documents ends at the first of these.
_BLOCK_DOCS, _BLOCK_ENTRIES = 65_536, 1_000_000
#: Entries of each list read first. Every further read takes twice as many.
_FIRST_READ = 256
#: Parts that the finds of one query are ranked in before all of them are.
_PARTS = 64

# Letters and digits of ASCII and all bytes beyond it belong to words; A-Z become small.
_WORD_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()

_BLOCK = pa.schema([("ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("terms", pa.list_(pa.int32())),
                    ("holders", pa.list_(pa.int32())), ("docs", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))])
_BLOCK_SQL = "ids array<long>, lengths array<long>, terms array<int>, holders array<int>, docs array<int>, counts array<int>"


def words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text, A-Z lower-cased."""
    return (text or b"").translate(_WORD_BYTES).split()


def _blocks(vocabulary: dict[bytes, int]):
    """Documents (id, text) to blocks: for each word of ``vocabulary`` that occurs, how
    many documents hold it, and those documents with their counts, word after word."""
    def block(ids: list, lengths: list, found: list[np.ndarray]) -> pa.RecordBatch:
        doc = np.repeat(np.arange(len(ids)), [len(f) for f in found])
        term = np.concatenate(found)
        entries, counts = np.unique(term.astype(np.int64) * len(ids) + doc, return_counts=True)
        terms, holders = np.unique(entries // len(ids), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array([column], kind) for column, kind in zip(
            [ids, lengths, terms.astype(np.int32), holders.astype(np.int32), (entries % len(ids)).astype(np.int32), counts.astype(np.int32)],
            _BLOCK.types)], schema=_BLOCK)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, lengths, found, entries = [], [], [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1)):
                own = words(text.as_py())
                if not own:
                    continue
                numbers = np.fromiter((vocabulary.get(word, -1) for word in own), dtype=np.int32, count=len(own))
                ids.append(doc.as_py())
                lengths.append(len(own))
                found.append(numbers[numbers >= 0])
                entries += len(found[-1])
                if len(ids) >= _BLOCK_DOCS or entries >= _BLOCK_ENTRIES:
                    yield block(ids, lengths, found)
                    ids, lengths, found, entries = [], [], [], 0
        if ids:
            yield block(ids, lengths, found)
    return run


def best_documents(lists: list[tuple[np.ndarray, np.ndarray]], size: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest sums over ``lists``, as (documents, sums), ties to smaller
    documents. A list holds distinct documents below ``size`` and falling positive impacts."""
    lower = np.zeros(size, dtype=np.int64)
    seen = np.zeros((len(lists), size), dtype=bool)
    read, step = 0, _FIRST_READ
    ahead = np.array([impacts[0] for _, impacts in lists], dtype=np.int64)
    while ahead.any():
        for own, (docs, impacts) in zip(seen, lists):
            part = docs[read:read + step]
            lower[part] += impacts[read:read + step]
            own[part] = True
        read, step = read + step, 2 * step
        ahead = np.array([impacts[read] if read < len(impacts) else 0 for _, impacts in lists], dtype=np.int64)
        bar = np.partition(lower, -k)[-k] if size > k else 0
        if ahead.sum() < bar:
            rivals = np.flatnonzero(lower + ahead.sum() >= bar)
            more = ahead @ ~seen[:, rivals]
            if not more[lower[rivals] + more >= bar].any():
                break
    found = np.flatnonzero(lower >= max(bar, 1)) if lists else np.array([], dtype=np.int64)
    found = found[np.lexsort((found, -lower[found]))][:k]
    return found, lower[found]


def _search_blocks(queries: list[tuple[int, list[int]]], weights: np.ndarray, documents: int, total: int, k: int):
    """The best ``k`` of each block for each query (id, words)."""
    def search(row: dict[str, np.ndarray]) -> pd.DataFrame:
        order = np.argsort(row["ids"], kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        damping = 50 + 50 * row["lengths"] * documents // total
        counts = row["counts"].astype(np.int64)
        term = np.repeat(row["terms"], row["holders"])
        impacts = weights[term] * (10**9 * counts // (1000 * counts + 20 * damping[row["docs"]]))
        sort = np.lexsort((-impacts, term))
        docs, impacts = place[row["docs"][sort]], impacts[sort]
        ends = np.cumsum(row["holders"])
        lists = {t: (docs[a:b], impacts[a:b]) for t, a, b in zip(row["terms"].tolist(), [0, *ends], ends) if impacts[a] > 0}
        found = []
        for query, terms in queries:
            if own := [lists[t] for t in terms if t in lists]:
                best, scores = best_documents(own, len(order), k)
                found.append(pd.DataFrame({"query": query, "id": row["ids"][order[best]], "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query": [], "id": [], "score": []}, dtype="int64")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].values.to_numpy(zero_copy_only=False) for name in _BLOCK.names}
                yield pa.RecordBatch.from_pandas(search(row), preserve_index=False)
    return run


def _ranked(found: DataFrame, k: int) -> DataFrame:
    """The best ``k`` finds of each query; a query's finds are first ranked in parts."""
    order = [F.desc("score"), F.asc("id")]
    part = Window.partitionBy("query", F.pmod(F.xxhash64("id"), F.lit(_PARTS))).orderBy(*order)
    good = found.withColumn("rank", F.row_number().over(part)).filter(F.col("rank") <= k)
    return (good.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order)))
            .filter(F.col("rank") <= k).select("query", "rank", "id", "score"))


def _search(docs: DataFrame, queries: list[tuple[int, bytes]], k: int) -> DataFrame:
    asked = [(query, sorted(set(words(text)))) for query, text in queries]
    vocabulary = {word: i for i, word in enumerate(sorted({word for _, own in asked for word in own}))}
    blocks = saved(docs.mapInArrow(_blocks(vocabulary), _BLOCK_SQL), "word_blocks")
    documents, total = blocks.agg(F.sum(F.size("ids")), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n))).first()
    holders = np.zeros(len(vocabulary), dtype=np.int64)
    for term, n in (blocks.select(F.explode(F.arrays_zip("terms", "holders")).alias("t"))
                    .groupBy("t.terms").agg(F.sum("t.holders")).collect()):
        holders[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * (documents or 0) + 2) / (2 * n + 1))) for n in holders.tolist()], dtype=np.int64)
    numbered = [(query, [vocabulary[word] for word in own]) for query, own in asked]
    return blocks.mapInArrow(_search_blocks(numbered, weights, documents or 0, total or 1, k), "query long, id long, score long")


def search(docs: DataFrame, queries: DataFrame, k: int = 50, id_column: str = "doc_id", text: str = "text",
           query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """(query, rank, id, score): the ``k`` documents that score highest for each row of
    ``queries``, equal scores by rising id. Ids are whole numbers.

    A query takes the sum over its different words. Queries run in groups of up to
    about ``_QUERIES``, each of which reads the corpus once."""
    texts = docs.filter(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long"), F.col(text).cast("binary"))
    asked = saved(queries.filter(F.col(query_id).isNotNull())
                  .select(F.col(query_id).cast("long").alias("query"), F.col(query_text).cast("binary").alias("text")).distinct(), "queries")
    groups = max(1, -(-asked.count() // _QUERIES))
    finds = [_search(texts, [tuple(r) for r in asked.filter(F.pmod(F.xxhash64("query"), F.lit(groups)) == group).collect()], k)
             for group in range(groups)]
    return _ranked(reduce(DataFrame.unionByName, finds), k)
