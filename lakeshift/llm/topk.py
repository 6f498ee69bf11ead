"""Exact top-k search by inner product with a paged M-tree.

The upper nodes of the tree are cells: each vector belongs to the nearest of up to 256
centres, which are vectors themselves, and a cell has a covering radius. A cell is stored
in pages, and each page is an M-tree: routing vectors with a covering radius and the
distance to their parent, above leaves whose entries store their distance to the leaf's
centre. The score of a query changes by at most its own length times the distance moved.
So a centre's score and radius bound the scores of a whole subtree, and the stored
distances bound a child before anything is computed for it. A search takes the subtree with
the highest bound first and ends when no bound reaches the k-th best score found.

Queries go to the pages in blocks of neighbours, first to one page of their own cell. The
k-th best score found there closes all cells whose bound is lower; the other cells' pages are
searched, and only the best k of each come back. How many cells close depends on how far
the vectors form clusters, the result does not.
Vectors that are null or hold null or non-finite components take no part; vectors of
different lengths do not compare. Rows that repeat an id are one entry.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from lakeshift.session import saved

PAGE_ROWS = 4096
#: Most cells, and so the most centres that the driver and each task hold.
_CELLS = 256
_QUERY_ROWS = 256
_LEAF = 512
_FANOUT = 8
_LONG = 2**63 - 1


def quantised(vectors: DataFrame, id_column: str, vector: str, scale: int = 256) -> DataFrame:
    """(id, vector) with every component x as floor(scale * x), usable rows only."""
    x = F.col(vector).cast("array<double>")
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return (vectors.filter(F.col(id_column).isNotNull() & x.isNotNull() & sound)
            .select(F.col(id_column).cast("long").alias("id"), F.transform(x, lambda v: F.floor(v * scale).cast("double")).alias("vector")))


@dataclass
class _Node:
    centre: np.ndarray
    radius: float
    to_parent: float
    children: list["_Node"]
    ids: np.ndarray | None = None
    vectors: np.ndarray | None = None
    distances: np.ndarray | None = None


class MTree:
    """An M-tree over the rows of ``vectors``, which have the ids ``ids``."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.largest = np.abs(vectors).max(initial=0) * max(vectors.shape[1], 1)
        self.root = self._build(np.arange(len(ids)), None)

    def _build(self, rows: np.ndarray, parent: np.ndarray | None) -> _Node:
        points = self.vectors[rows]
        centre = points[len(points) // 2] if parent is None else parent
        distances = np.linalg.norm(points - centre, axis=1)
        node = _Node(centre, float(distances.max()), 0.0, [])
        if len(rows) <= _LEAF or node.radius == 0:
            order = np.argsort(distances, kind="stable")
            node.ids, node.vectors, node.distances = self.ids[rows[order]], points[order], distances[order]
            return node
        # The furthest point makes sure that the rows part; the others share them evenly.
        picks = [int(distances.argmax()), *np.linspace(0, len(rows) - 1, _FANOUT - 2, dtype=int)]
        centres = [centre, *points[picks]]
        away = np.stack([distances, *(np.linalg.norm(points - c, axis=1) for c in centres[1:])])
        owner = away.argmin(axis=0)
        for i, own in enumerate(centres):
            inside = rows[owner == i]
            if len(inside):
                child = self._build(inside, own)
                child.to_parent = float(np.linalg.norm(own - centre))
                node.children.append(child)
        return node

    @staticmethod
    def _long_scores(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Products too large for floating point, kept within a long."""
        whole = [int(x) for x in query]
        return np.array([max(-_LONG, min(_LONG, sum(int(a) * b for a, b in zip(v, whole)))) for v in vectors], dtype=np.int64)

    def best(self, own: int, query: np.ndarray, k: int, floor: float = -np.inf) -> list[tuple[int, int]]:
        """The k highest (score, id) but for the entry ``own``, ties to smaller ids;
        entries below ``floor`` may be left out."""
        length = float(np.linalg.norm(query)) * (1 + 1e-9)
        slack = 1e-6 * (1 + length)
        exact = self.largest * np.abs(query).max(initial=0) < 2**53
        top: list[tuple[int, int]] = []  # (score, -id), the worst first
        least = lambda: max(floor, top[0][0] if len(top) == k else -np.inf) - slack
        at_root = float(self.root.centre @ query)
        queue = [(-(at_root + length * self.root.radius), 0, at_root, self.root)]
        count = 1
        while queue and -queue[0][0] >= least():
            _, _, at_centre, node = heapq.heappop(queue)
            for child in node.children:
                if at_centre + length * (child.to_parent + child.radius) < least():
                    continue
                score = float(child.centre @ query)
                if (bound := score + length * child.radius) >= least():
                    heapq.heappush(queue, (-bound, count, score, child))
                    count += 1
            if node.ids is None:
                continue
            start = np.searchsorted(node.distances, (least() - at_centre) / length) if length and np.isfinite(least()) else 0
            near = node.vectors[start:]
            scores = near @ query if exact else self._long_scores(near, query)
            # The best k + 1 of the leaf and their ties can enter; one may be the query's own entry.
            bar = np.partition(scores, -k - 1)[-k - 1] if len(scores) > k else -np.inf
            good = np.flatnonzero(scores >= max(bar, top[0][0] if len(top) == k else -np.inf))
            for score, entry in zip(map(int, scores[good]), node.ids[start:][good].tolist()):
                if entry != own:
                    (heapq.heappush if len(top) < k else heapq.heappushpop)(top, (score, -entry))
        return [(score, -entry) for score, entry in sorted(top, reverse=True)]


def _centres(entries: DataFrame, page_rows: int) -> dict[int, np.ndarray]:
    """Centres of cells by number of components: one entry for each page that the
    entries fill, at most ``_CELLS``, picked by a hash of the id."""
    count = min(_CELLS, -(-entries.count() // page_rows))
    picked = [np.array(r.vector) for r in entries.orderBy(F.xxhash64("id"), "id").limit(count).select("vector").collect()]
    return {dim: np.unique([v for v in picked if len(v) == dim], axis=0) for dim in {len(v) for v in picked} if dim}


def _centres_of(centres: dict[int, np.ndarray], dim: int) -> np.ndarray:
    return centres.get(dim, np.zeros((1, dim)))


def _nearest(centres: dict[int, np.ndarray]):
    """The cell of a vector and its distance to the cell's centre."""
    @pandas_udf("cell int, distance double")
    def run(vectors: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"cell": 0, "distance": 0.0}, index=vectors.index)
        for dim, own in vectors.groupby(vectors.map(len)):
            points = np.stack(list(own))
            away = np.stack([np.linalg.norm(points - c, axis=1) for c in _centres_of(centres, dim)])
            out.loc[own.index, "cell"], out.loc[own.index, "distance"] = away.argmin(axis=0), away.min(axis=0)
        return out
    return run


def _reaches(centres: dict[int, np.ndarray]):
    """Whether a cell can hold an entry that scores at least a query's floor."""
    @pandas_udf("boolean")
    def run(vectors: pd.Series, floors: pd.Series, cell: pd.Series, radius: pd.Series) -> pd.Series:
        verdicts = []
        for own, least, c, r in zip(vectors, floors, cell, radius):
            own = np.stack(list(own))
            centre, length = _centres_of(centres, own.shape[1])[c], np.linalg.norm(own, axis=1)
            rounding = 1e-9 * (1 + length * (np.linalg.norm(centre) + r))
            verdicts.append(bool((own @ centre + length * r + rounding >= least).any()))
        return pd.Series(verdicts, dtype=bool)
    return run


def _search_pages(k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        built, tree = None, None
        for batch in batches:
            for row in batch.itertuples(index=False):
                if built != (row.dim, row.cell, row.page):
                    shape = (-1, row.dim)
                    tree = MTree(np.array(row.ids), np.concatenate(row.vectors).reshape(shape) if row.dim else np.empty((len(row.ids), 0)))
                    built = row.dim, row.cell, row.page
                found = [(q, entry, score) for q, vector, floor in zip(row.queries, row.query_vectors, row.floors)
                         for score, entry in tree.best(q, np.asarray(vector), k, floor - 1e-9 * abs(floor))]
                yield pd.DataFrame(found, columns=["query", "id", "score"])
    return run


class PagedTree:
    """The cells and pages of ``vectors`` (id, vector), written to the shared folder."""

    def __init__(self, vectors: DataFrame, page_rows: int = PAGE_ROWS):
        entries = saved(vectors.groupBy("id").agg(F.min("vector").alias("vector")), "vectors")
        self.centres = _centres(entries, page_rows)
        self.entries = saved(entries.select("id", "vector", F.size("vector").alias("dim"), _nearest(self.centres)("vector").alias("at"))
                             .select("id", "vector", "dim", "at.*"), "entries")
        self.cells = saved(self.entries.groupBy("dim", "cell").agg(
            F.max("distance").alias("radius"), F.ceil(F.count(F.lit(1)) / page_rows).alias("pages")), "cells")
        self.pages = saved(
            self.entries.join(F.broadcast(self.cells), ["dim", "cell"]).withColumn("page", F.pmod(F.xxhash64("id"), "pages"))
            .groupBy("dim", "cell", "page").agg(F.sort_array(F.collect_list(F.struct("id", "vector"))).alias("all"))
            .select("dim", "cell", "page", F.col("all.id").alias("ids"), F.col("all.vector").alias("vectors")), "pages")

    def blocks(self, asked: DataFrame) -> DataFrame:
        """Queries (id, vector, dim, cell, floor) in blocks of one cell each; ``home`` is
        the page of their cell that a block searches first."""
        sizes = asked.groupBy("dim", "cell").agg(F.ceil(F.count(F.lit(1)) / _QUERY_ROWS).alias("blocks"))
        return saved(
            asked.join(F.broadcast(sizes), ["dim", "cell"]).withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
            .groupBy("dim", "cell", "block").agg(F.sort_array(F.collect_list(F.struct("id", "vector", "floor"))).alias("all"))
            .join(F.broadcast(self.cells), ["dim", "cell"])
            .select("dim", F.col("cell").alias("home_cell"), F.pmod("block", "pages").alias("home"), F.col("all.id").alias("queries"),
                    F.col("all.vector").alias("query_vectors"), F.col("all.floor").alias("floors")), "queries")

    def open_pages(self, blocks: DataFrame) -> DataFrame:
        """Each block with every page but its home that can hold a result for it."""
        near = blocks.join(F.broadcast(self.cells), "dim").filter(_reaches(self.centres)("query_vectors", "floors", "cell", "radius"))
        return (near.withColumn("page", F.explode(F.sequence(F.lit(0).cast("long"), F.col("pages") - 1)))
                .filter("cell <> home_cell OR page <> home").drop("radius", "pages"))

    def found(self, jobs: DataFrame, k: int) -> DataFrame:
        """(query, id, score): the best ``k`` of each listed page for each query."""
        return jobs.join(self.pages, ["dim", "cell", "page"]).mapInPandas(_search_pages(k), "query long, id long, score long")


def search(vectors: DataFrame, k: int, queries: Column, page_rows: int = PAGE_ROWS) -> DataFrame:
    """(query, rank, id, score): the ``k`` best entries for each row that meets
    ``queries``, among all other rows of ``vectors`` (id, vector)."""
    tree = PagedTree(vectors, page_rows)
    asked = tree.entries.filter(queries).drop("distance")
    first = tree.blocks(asked.withColumn("floor", F.lit(float("-inf"))))
    near = saved(tree.found(first.withColumnsRenamed({"home_cell": "cell", "home": "page"}), k), "near")
    floors = near.groupBy(F.col("query").alias("id")).agg(F.min("score").cast("double").alias("floor"), F.count(F.lit(1)).alias("n")).filter(F.col("n") == k)
    known = asked.join(floors.drop("n"), "id", "left").withColumn("floor", F.coalesce("floor", F.lit(float("-inf"))))
    found = near.unionByName(tree.found(tree.open_pages(tree.blocks(known)), k))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query", "rank", "id", "score")
