"""Texts that are equal but for white space, found by exchanging compressed fingerprints.

Most texts of a corpus are unique, and only a few bits are needed to see that. Every
task sends the sorted fingerprints of its texts, Golomb-coded, to the owners of the
fingerprint ranges. An owner answers each sender with a bitmap of those that occur more
than once. Only texts with such a fingerprint are shuffled, and they are compared byte
by byte. A task sends each fingerprint once and copies are counted where they are read,
so a text that fills a third of the corpus costs no more than others.

Null texts count as empty; texts of white space alone equal them. A row without an id is
a copy like any other, but an id goes before it. Rows that repeat an id and a text are one
document and share a verdict. Other columns play no part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshift.llm.text import SPACES, text_of
from lakeshift.session import saved

#: Bits of a fingerprint. Different texts that share one are told apart afterwards.
_BITS = 48
#: Fingerprints that one message may come from, and that one owner should get.
_SENDER_ROWS = 1_000_000
_OWNER_ROWS = 4_000_000
_MIN_OWNERS = 64
#: Repeated fingerprints up to which their list is broadcast.
_FEW_REPEATS = 1_000_000

_MESSAGE = pa.schema([("sender", pa.int64()), ("owner", pa.int64()), ("n", pa.int32()), ("shift", pa.int32()),
                      ("quotients", pa.binary()), ("remainders", pa.binary()), ("repeated", pa.binary())])
_MESSAGE_SQL = "sender long, owner long, n int, shift int, quotients binary, remainders binary, repeated binary"


def golomb(numbers: np.ndarray, start: int) -> tuple[int, bytes, bytes]:
    """Sorted distinct ``numbers`` from ``start`` on, as (shift, quotients, remainders).

    The gap to the number before is divided by a power of two near its mean. Quotients
    are written in unary, remainders in ``shift`` bits."""
    gaps = np.diff(numbers, prepend=start)
    shift = max(int(gaps.mean() * 0.7), 1).bit_length() - 1
    ends = np.cumsum((gaps >> shift) + 1) - 1
    unary = np.zeros(ends[-1] + 1, dtype=bool)
    unary[ends] = True
    low = (gaps[:, None] >> np.arange(shift)) & 1
    return shift, np.packbits(unary).tobytes(), np.packbits(low.astype(bool)).tobytes()


def from_golomb(n: int, start: int, shift: int, quotients: bytes, remainders: bytes) -> np.ndarray:
    """The ``n`` numbers that :func:`golomb` wrote."""
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(quotients, dtype=np.uint8)))
    low = np.unpackbits(np.frombuffer(remainders, dtype=np.uint8), count=n * shift).reshape(n, shift)
    gaps = ((np.diff(ends, prepend=-1) - 1) << shift) + low @ (1 << np.arange(shift, dtype=np.int64))
    return start + np.cumsum(gaps)


def _send(width: int):
    """Fingerprints to messages, for owners of ranges of ``width``."""
    def message(parts: list[np.ndarray]) -> pa.RecordBatch:
        numbers, copies = np.unique(np.concatenate(parts), return_counts=True)
        owners, begins = np.unique(numbers // width, return_index=True)
        sender = int(np.random.default_rng().integers(2**63))
        rows = []
        for owner, begin, end in zip(owners.tolist(), begins, [*begins[1:], len(numbers)]):
            rows.append((sender, owner, end - begin, *golomb(numbers[begin:end], owner * width),
                         np.packbits(copies[begin:end] > 1).tobytes()))
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), _MESSAGE.types)], schema=_MESSAGE)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            held.append(batch.column(0).to_numpy(zero_copy_only=False))
            if sum(map(len, held)) >= _SENDER_ROWS:
                yield message(held)
                held = []
        if sum(map(len, held)):
            yield message(held)
    return run


def _numbers(row, width: int) -> np.ndarray:
    return from_golomb(row.n, row.owner * width, row.shift, row.quotients, row.remainders)


def _flags(packed: bytes, n: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(packed, dtype=np.uint8), count=n).astype(bool)


def _answer(width: int):
    """The bitmap for each message of one owner: which fingerprints occur again."""
    def run(messages: pd.DataFrame) -> pd.DataFrame:
        rows = list(messages.itertuples(index=False))
        _, place, senders = np.unique(np.concatenate([_numbers(r, width) for r in rows]), return_inverse=True, return_counts=True)
        shared = np.split(senders[place] > 1, np.cumsum([r.n for r in rows])[:-1])
        return pd.DataFrame([(r.sender, r.owner, np.packbits(own | _flags(r.repeated, r.n)).tobytes()) for r, own in zip(rows, shared)],
                            columns=["sender", "owner", "bitmap"])
    return run


def _read_answers(width: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                yield pd.DataFrame({"fingerprint": _numbers(row, width)[_flags(row.bitmap, row.n)]})
    return run


def repeated_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """The distinct values that occur in more than one row of the column ``fingerprint``,
    numbers of up to 48 bits."""
    owners = max(_MIN_OWNERS, fingerprints.count() // _OWNER_ROWS)
    width = 2**_BITS // owners + 1
    messages = saved(fingerprints.select("fingerprint").mapInArrow(_send(width), _MESSAGE_SQL), "messages")
    answers = messages.groupBy("owner").applyInPandas(_answer(width), "sender long, owner long, bitmap binary")
    return (messages.drop("repeated").join(saved(answers, "answers"), ["sender", "owner"])
            .mapInPandas(_read_answers(width), "fingerprint long").distinct())


def _bare(text: str) -> Column:
    return F.translate(text_of(text), SPACES, "")


def _fingerprint(bare: Column) -> Column:
    return F.xxhash64(bare).bitwiseAND(2**_BITS - 1)


def copy_groups(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``n_chars``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``, the hash of its text without white space.

    Of equal texts, the longest original stays, then the smallest id."""
    rows = docs.select(F.col(id_column).alias("id"), F.length(text_of(text)).cast("long").alias("n_chars"), _bare(text).alias("bare"))
    known = saved(rows.select("id", "n_chars", _fingerprint(F.col("bare")).alias("fingerprint"),
                              F.unhex(F.sha2(F.encode("bare", "UTF-8"), 256)).alias("digest")), "fingerprints")
    repeats = saved(repeated_fingerprints(known), "repeats")
    few = repeats.count() <= _FEW_REPEATS
    suspects = rows.withColumn("fingerprint", _fingerprint(F.col("bare"))).join(
        F.broadcast(repeats) if few else repeats, "fingerprint", "left_semi")
    # Grouping by the text itself compares bytes. The group then goes by its hash.
    versions = suspects.groupBy("bare", "n_chars").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
    best = F.min(F.struct((-F.col("n_chars")).alias("order"), F.col("id").isNull().alias("nameless"), "id"))
    groups = saved(versions.groupBy(F.unhex(F.sha2(F.encode("bare", "UTF-8"), 256)).alias("digest"))
                   .agg(best.alias("best"), F.sum("copies").alias("group_size")).filter("group_size > 1"), "groups")
    alone = F.col("best").isNull()
    return known.join(groups, "digest", "left").select(
        F.col("id").alias(id_column), "n_chars",
        F.when(alone, F.col("id")).otherwise(F.col("best.id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (alone | (F.col("id").eqNullSafe(F.col("best.id")) & (F.col("n_chars") == -F.col("best.order")))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the rows that repeat the text of another one."""
    gone = (copy_groups(docs, id_column, text).filter(~F.col("kept"))
            .select(F.col(id_column).alias("_id"), F.col("n_chars").alias("_n_chars"), F.col("text_sha256").alias("_sha256")).distinct())
    same = (F.col(id_column).eqNullSafe(F.col("_id")) & (F.length(text_of(text)) == F.col("_n_chars"))
            & (F.sha2(F.encode(_bare(text), "UTF-8"), 256) == F.col("_sha256")))
    return docs.join(gone, same, "left_anti")
