"""Near-duplicate documents by MinHash and a multi-index Hamming join.

A document is the set of its distinct runs of five words. Its signature holds
``_HASHES`` minimum hashes, cut to a few bits each; two signatures are as far apart
as the number of hashes that differ, on average the share in which the sets
differ. The signature is split into chunks. By the pigeonhole principle, two
signatures with at most 19 differences have a chunk of five with at most one, so each
chunk is indexed five times, each time without one of its hashes, and such pairs meet
under an equal key. Most pairs further apart meet as well: of the pairs with a
similarity of exactly 0.75, one in 20,000 does not.

Documents with equal sets are one class with one member in the index. Each key names its
member with the smallest id, mostly an original, and each other member is compared with the
few that most of its keys name, which links most copies without listing their pairs. Only keys
whose members are then in different groups go on. Each gets a centre, and its members are told by
their edits: the shingles that only they or only the centre have. A member that is not linked
with the centre can only be linked with one that shares many of its edits, so such members meet
others under their rarest edits instead of being compared with the whole family. This step
loses no link. A link always rests on the full sets.

Null, empty and blank texts have no shingles and link with nothing. Texts with fewer
than five words are one shingle. Rows that repeat an id are judged by their own text; those
that repeat both are one document and share its fate. Rows without an id join no group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from lakeshift.operators.components import connected_components
from lakeshift.session import saved

_WORDS = 5
_CHUNKS, _CHUNK = 10, 5
_HASHES = _CHUNKS * _CHUNK
#: Differing hashes up to which a pair's sets are compared: five standard
#: deviations above the mean at a similarity of 0.75.
_FAR = 28
#: Seven hashes of seven bits stand in a long, a zero bit above each.
_PER_LONG = 7
_LOW = sum(0x7F << 8 * i for i in range(_PER_LONG))
_HIGH = sum(0x80 << 8 * i for i in range(_PER_LONG))
_SIGNATURE = [f"q{i}" for i in range(-(-_HASHES // _PER_LONG))]
#: Members that each member is compared with first.
_NAMED = 3

#: Ids up to which a list of them is broadcast.
_FEW_IDS = 1_000_000

_random = np.random.default_rng(20)
_PLACE = _random.integers(0, 2**63, _WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# Minimum hashes work on the upper half of a shingle's hash: numpy multiplies and
# compares twice as many numbers of 32 bits at once, or more.
_FACTOR = _random.integers(0, 2**31, _HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SALT = _random.integers(0, 2**32, _HASHES, dtype=np.uint32)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(32))


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    width = min(_WORDS, len(words))
    if not width:
        return hashes
    size = len(words) - width + 1
    total = np.full(size, width, dtype=np.uint64)
    for i in range(width):
        total += hashes[i:i + size] * _PLACE[i]
    total = np.sort(_mix(total))
    return total[np.append(True, total[1:] != total[:-1])]


def _minima(sets: list[np.ndarray]) -> np.ndarray:
    """The minimum hashes, one row per non-empty set."""
    flat = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    out = np.empty((len(sets), _HASHES), dtype=np.uint64)
    mixed = np.empty_like(flat)
    for k in range(_HASHES):
        np.bitwise_xor(flat, _SALT[k], out=mixed)
        np.multiply(mixed, _FACTOR[k], out=mixed)
        out[:, k] = np.minimum.reduceat(mixed, starts)
    return out


def _keys(signatures: np.ndarray) -> np.ndarray:
    """For each chunk and each hash left out of it, a key of the others."""
    keys = []
    for chunk in range(_CHUNKS):
        for kept in combinations(range(_CHUNK), _CHUNK - 1):
            key = np.full(len(signatures), len(keys), dtype=np.uint64)
            for i in kept:
                key = _mix(key * np.uint64(31) + signatures[:, chunk * _CHUNK + i])
            keys.append(key)
    return np.stack(keys, axis=1).view(np.int64)


def _packed(signatures: np.ndarray) -> np.ndarray:
    bits = np.zeros((len(signatures), len(_SIGNATURE) * _PER_LONG), dtype=np.int64)
    bits[:, :_HASHES] = _mix(signatures) >> np.uint64(57)
    shifts = np.arange(_PER_LONG, dtype=np.int64) * 8
    return (bits.reshape(len(signatures), -1, _PER_LONG) << shifts).sum(axis=2)


_INDEX = "n long, set1 long, set2 long, keys array<long>, signature array<long>"


def _index(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        sets = [shingles(t) for t in texts]
        out = pd.DataFrame({"n": [len(s) for s in sets], "set1": 0, "set2": 0, "keys": None, "signature": None})
        full = [i for i, s in enumerate(sets) if len(s)]
        for part in (full[i:i + 200] for i in range(0, len(full), 200)):
            own = [sets[i] for i in part]
            signatures = _minima(own)
            out.loc[part, "set1"] = [int(s.sum(dtype=np.uint64).view(np.int64)) for s in own]
            out.loc[part, "set2"] = [int(_mix(s).sum(dtype=np.uint64).view(np.int64)) for s in own]
            for i, keys, packed in zip(part, _keys(signatures), _packed(signatures)):
                out.at[i, "keys"], out.at[i, "signature"] = keys, packed
        yield out


def _shingle_bytes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield pd.Series([shingles(t).tobytes() for t in texts])


def _edits(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    """The shingles that only one of two sets has."""
    for left, right in batches:
        yield pd.Series([np.setxor1d(np.frombuffer(a, dtype=np.int64), np.frombuffer(b, dtype=np.int64), assume_unique=True)
                         for a, b in zip(left, right)])


def _alike(percent: int):
    @pandas_udf("boolean")
    def run(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for left, right in batches:
            verdicts = []
            for a, b in zip(left, right):
                a, b = np.frombuffer(a, dtype=np.uint64), np.frombuffer(b, dtype=np.uint64)
                shared = len(np.intersect1d(a, b, assume_unique=True))
                verdicts.append(100 * shared >= percent * (len(a) + len(b) - shared))
            yield pd.Series(verdicts, dtype=bool)
    return run


def _close(percent: int) -> Column:
    """Whether rows l and r can be alike by the sizes and signatures of their sets."""
    differing = reduce(lambda x, y: x + y, [
        F.bit_count((F.col(f"l.{q}").bitwiseXOR(F.col(f"r.{q}")) + F.lit(_LOW)).bitwiseAND(F.lit(_HIGH))) for q in _SIGNATURE])
    small, large = F.least("l.n", "r.n"), F.greatest("l.n", "r.n")
    return (100 * small >= percent * large) & (differing <= _FAR)


def _texts_of(texts: DataFrame, members: DataFrame) -> DataFrame:
    """(v, text) of the listed ``members`` (v, id, print); a short list goes to the
    texts, and only for a long one do the texts move."""
    members = saved(members, "ids")
    few = members.count() <= _FEW_IDS
    return texts.join(F.broadcast(members) if few else members, ["id", "print"]).dropDuplicates(["v"]).select("v", "text")


def _sets(texts: DataFrame, members: DataFrame, listed: DataFrame) -> DataFrame:
    """(v, set) of the ``members`` whose v is ``listed``."""
    wanted = members.join(listed.distinct(), "v").select("v", "id", "print")
    return saved(_texts_of(texts, wanted).select("v", pandas_udf(_shingle_bytes, "binary")("text").alias("set")), "sets")


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are alike."""
    both = (pairs.join(sets.select(F.col("v").alias("a"), F.col("set").alias("set_a")), "a")
            .join(sets.select(F.col("v").alias("b"), F.col("set").alias("set_b")), "b"))
    return saved(both.filter(_alike(percent)("set_a", "set_b")).select("a", "b"), "links")


def _merged(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` (v, label) with the groups joined that ``links`` connect."""
    of = lambda end: labels.select(F.col("v").alias(end), F.col("label").alias(f"group_{end}"))
    edges = saved(links.join(of("a"), "a").join(of("b"), "b").select(F.col("group_a").alias("a"), F.col("group_b").alias("b"))
                  .filter("a <> b").distinct(), "edges")
    groups = connected_components(edges.select(F.explode(F.array("a", "b")).alias("v")).distinct(), edges)
    return saved(labels.join(groups.select(F.col("v").alias("label"), F.col("label").alias("lower")), "label", "left")
                 .select("v", F.coalesce("lower", "label").alias("label")), "labels")


def _named(held: DataFrame) -> DataFrame:
    """Each member ``a`` with ``named``, the few that most of its keys name, in that order. A key
    names its member with the smallest id."""
    first = held.groupBy("key").agg(F.min(F.struct("id", "v")).alias("first")).select("key", F.col("first.v").alias("b"))
    ranked = F.sort_array(F.collect_list(F.struct("keys", (-F.col("b")).alias("b"))), asc=False)
    return (held.join(first, "key").filter("v <> b").groupBy(F.col("v").alias("a"), "b").agg(F.count(F.lit(1)).alias("keys"))
            .groupBy("a").agg(F.transform(F.slice(ranked, 1, _NAMED), lambda x: -x["b"]).alias("named")))


def _families(held: DataFrame, labels: DataFrame, named: DataFrame) -> DataFrame:
    """(centre, v) for the members of keys whose members are in several groups. The centre of
    a key is the member that most of its members' keys name."""
    mixed = held.join(labels, "v").groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).filter("low <> high")
    open_keys = saved(held.join(mixed.select("key"), "key").join(named.select(F.col("a").alias("v"), F.col("named")[0].alias("hub")), "v", "left")
                      .select("key", "v", F.coalesce("hub", "v").alias("hub")), "unsettled")
    centres = (open_keys.groupBy("key", "hub").agg(F.count(F.lit(1)).alias("size"))
               .groupBy("key").agg(F.max_by("hub", F.struct("size", -F.col("hub"))).alias("centre")))
    return saved(open_keys.join(centres, "key").filter("v <> centre").select("centre", "v").distinct(), "families")


def _edited(families: DataFrame, sets: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """``families`` with the ``edits`` that lead from the centre to each member, whether it is
    ``linked`` with the centre, its ``label`` (the centre's if linked), whether it is ``outside``
    the centre's group, and its ``need``.

    Two sets are alike if their edits have enough in common: the needs of both together are at
    most 2 * (100 + percent) for each common edit. If one of them is not linked with the centre,
    the sum is positive, so they have at least one.
    """
    known = sets.join(labels, "v").withColumn("n", (F.length("set") / 8).cast("long"))
    both = (families.join(known, "v").join(known.select(F.col("v").alias("centre"), F.col("set").alias("set_c"), F.col("n").alias("n_c"),
                                                        F.col("label").alias("home")), "centre")
            .withColumn("edits", pandas_udf(_edits, "array<long>")("set", "set_c")))
    linked = (100 + percent) * F.size("edits") <= (100 - percent) * (F.col("n") + F.col("n_c"))
    return saved(both.select("centre", "v", "edits", "home", linked.alias("linked"), F.when(linked, F.col("home")).otherwise(F.col("label")).alias("label"),
                             ((100 + percent) * F.size("edits") - (100 - percent) * F.col("n")).alias("need"))
                 .withColumn("outside", F.col("label") != F.col("home")), "edited")


def _sharing_edits(edited: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of a family in different groups that may have enough edits in common.

    Edits are sorted by how many members have them. Two members that need t common edits have
    one among all but the last t - 1 edits of each, so only those are looked up, and those
    left from there on must be enough.
    """
    each = 2 * (100 + percent)
    least = edited.groupBy("centre").agg(F.min(F.when(F.col("outside"), F.col("need"))).alias("least_outside"),
                                         F.min(F.when(~F.col("outside"), F.col("need"))).alias("least_inside")).filter("least_outside IS NOT NULL")
    edits = edited.join(least, "centre").select("centre", "v", "label", "outside", "need", "least_outside", "least_inside", F.explode("edits").alias("edit"))
    common = (edits.groupBy("centre", "edit").agg(F.count(F.lit(1)).alias("holders"), F.max("outside").alias("useful"))
              .filter("useful AND holders > 1").drop("useful"))
    member = ["centre", "v", "label", "outside", "need", "least_outside", "least_inside"]
    sorted_edits = edits.join(common, ["centre", "edit"]).groupBy(*member).agg(F.sort_array(F.collect_list(F.struct("holders", "edit"))).alias("edits"))
    # Members outside the centre's group look for others outside and for those inside, which need fewer.
    facing = F.explode(F.when(F.col("outside"), F.array(
        F.struct(F.lit(True).alias("apart"), F.col("least_outside").alias("least")), F.struct(F.lit(False).alias("apart"), F.col("least_inside").alias("least"))))
        .otherwise(F.array(F.struct(F.lit(False).alias("apart"), F.col("least_outside").alias("least")))))
    looked_up = saved(sorted_edits.withColumn("facing", facing).select("*", "facing.*").filter("least IS NOT NULL")
                      .withColumn("many", F.size("edits")).select("centre", "v", "label", "outside", "need", "apart", "least", "many", F.posexplode("edits").alias("at", "edit"))
                      .withColumn("left", F.col("many") - F.col("at")).filter(each * F.col("left") >= F.col("need") + F.col("least"))
                      .select("centre", "v", "label", "outside", "need", "apart", "left", F.col("edit.edit").alias("edit")), "edits")
    l, r = looked_up.filter("outside").alias("l"), looked_up.filter("apart OR NOT outside").alias("r")
    same = reduce(lambda x, y: x & y, [F.col(f"l.{c}") == F.col(f"r.{c}") for c in ("centre", "edit", "apart")])
    enough = each * F.least("l.left", "r.left") >= F.col("l.need") + F.col("r.need")
    once = ~F.col("r.outside") | (F.col("l.v") < F.col("r.v"))
    return (l.join(r, same & (F.col("l.label") != F.col("r.label")) & once & enough)
            .select(F.least("l.v", "r.v").alias("a"), F.greatest("l.v", "r.v").alias("b")).distinct())


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text: str = "text", percent: int = 75) -> DataFrame:
    """Per row of ``docs``: its id, ``n_shingles``, ``component_id``, the smallest id that
    links of at least ``percent`` (75 or more) lead to, its own included, and
    ``text_hash``, which tells apart rows that repeat an id."""
    texts = docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("print"), F.col(text).alias("text"))
    rows = saved(texts.select("id", "print", pandas_udf(_index, _INDEX)("text").alias("x")).select("id", "print", "x.*"), "signatures")
    own = ["set1", "set2"]
    classes = saved(rows.filter("n > 0 AND id IS NOT NULL").groupBy(*own).agg(F.min(F.struct("id", "print")).alias("rep"))
                    .select(F.monotonically_increasing_id().alias("v"), *own, "rep.*"), "classes")
    members = saved(rows.join(classes, [*own, "id", "print"]).dropDuplicates(["v"])
                    .select("v", "id", "print", "n", "keys", *[F.col("signature")[i].alias(q) for i, q in enumerate(_SIGNATURE)]), "members")
    known = members.select("v", "id", "print")

    keyed = members.select("v", "id", F.explode("keys").alias("key"))
    shared = saved(keyed.groupBy("key").agg(F.count(F.lit(1)).alias("many")).filter("many > 1").drop("many"), "keys")
    held = saved(keyed.join(shared, "key"), "held")
    signature = members.drop("keys", "id", "print")
    labels = saved(members.select("v", F.col("v").alias("label")), "labels")
    named = saved(_named(held), "named")
    close = saved(named.select("a", F.explode("named").alias("b"))
                  .join(signature.alias("l"), F.col("a") == F.col("l.v")).join(signature.alias("r"), F.col("b") == F.col("r.v"))
                  .filter(_close(percent)).select("a", "b"), "pairs")
    ends = close.select(F.explode(F.array("a", "b")).alias("v"))
    labels = _merged(labels, _links(close, _sets(texts, known, ends), percent))

    families = _families(held.drop("id"), labels, named)
    sets = _sets(texts, known, families.select(F.explode(F.array("centre", "v")).alias("v")))
    edited = _edited(families, sets, labels, percent)
    more = _links(saved(_sharing_edits(edited, percent), "pairs"), sets, percent).unionByName(
        edited.filter("linked").select(F.col("v").alias("a"), F.col("centre").alias("b")))
    labels = _merged(labels, more)

    groups = saved(classes.join(labels, "v").select(*own, "id", "label"), "groups")
    smallest = groups.groupBy("label").agg(F.min("id").alias("component_id"))
    found = rows.select("id", "print", "n", *own).join(groups.join(smallest, "label").select(*own, "component_id"), own, "left")
    group = F.when((F.col("n") > 0) & F.col("id").isNotNull(), F.col("component_id")).otherwise(F.col("id"))
    return found.select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), group.alias("component_id"), F.col("print").alias("text_hash"))


def keep_first(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents of ``docs`` that have the smallest id of their group; of rows
    that repeat an id, those whose own text is not linked with a smaller one."""
    groups = near_duplicate_groups(docs, id_column, text)
    dropped = (groups.filter(F.col(id_column) != F.col("component_id"))
               .select(F.col(id_column).alias("_id"), F.col("text_hash").alias("_hash")).distinct())
    return docs.join(dropped, (F.col(id_column) == F.col("_id")) & (F.xxhash64(text) == F.col("_hash")), "left_anti")
