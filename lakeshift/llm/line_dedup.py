"""Line deduplication against a growing store of seen lines.

The store is a set of sorted runs of line hashes, in levels. A batch of documents
is merge-anti-joined with the runs, which leaves the lines that are new, and those
become a run of the lowest level. A level that has filled up is compacted into one
run of the next, so that few runs exist however many batches came before, and each
hash is rewritten only once per level.

A line is known by two 64-bit hashes of its key: the line without white space at
its ends, with A-Z lower-cased. Keys shorter than ``min_chars`` never count.
Documents are taken in the order of their ids, null last, so the first holder of a
line is the document with the smallest id; rows that share an id are one document.
Null and empty texts are one empty line. Extra columns pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshift.functions.columns import ascii_lower
from lakeshift.llm.text import SPACES, let, text_of
from lakeshift.session import saved

KEY = ["h1", "h2"]
#: Lines in a batch, and the fewest and most batches of one call.
_BATCH_LINES, _FEWEST, _MOST = 20_000_000, 3, 64
_LAST_ID = 2**63 - 1


def line_key(line: Column) -> Column:
    return ascii_lower(F.btrim(line, F.lit(SPACES)))


class SeenLines:
    """The runs: which document held each line first."""

    def __init__(self, fanout: int = 4):
        self.fanout = fanout
        self.levels: list[list[DataFrame]] = []

    def add(self, lines: DataFrame) -> None:
        """Record the lines (h1, h2, doc) of documents that come after all earlier ones."""
        new = lines.groupBy(*KEY).agg(F.min("doc").alias("first_doc"))
        for run in (run for level in self.levels for run in level):
            new = new.join(run, KEY, "left_anti")
        self._put(new, 0)

    def _put(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(saved(run.sortWithinPartitions(*KEY), "line_runs"))
        if len(self.levels[level]) == self.fanout:
            merged, self.levels[level] = self._union(self.levels[level]), []
            self._put(merged.repartition(*KEY), level + 1)

    @staticmethod
    def _union(runs: list[DataFrame]) -> DataFrame:
        out = runs[0]
        for run in runs[1:]:
            out = out.unionByName(run)
        return out

    def first_holders(self) -> DataFrame:
        """Every line seen so far with its first document (h1, h2, first_doc)."""
        return self._union([run for level in self.levels for run in level])


def _lines(docs: DataFrame) -> DataFrame:
    """One row per line that counts: its document, row, position and hashes."""
    return (docs.select("_doc", "_row", F.posexplode(F.split("_text", "\n", -1)).alias("pos", "line"))
            .select(F.col("_doc").alias("doc"), F.col("_row").alias("row"), "pos", line_key(F.col("line")).alias("key")))


def _without(lines: Column, dropped: Column) -> Column:
    """``lines`` less those at the positions ``dropped``."""
    return let(lines, lambda all_: F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(all_) - 1), dropped), lambda at: F.get(all_, at)))


def dedup_lines(docs: DataFrame, id_column: str = "doc_id", text: str = "text", min_chars: int = 10,
                seen: SeenLines | None = None) -> DataFrame:
    """``docs`` with ``kept_text``, ``n_lines`` (before) and ``n_dropped``.

    Lines that an earlier document holds are dropped. Documents are taken in batches by
    id, more of them the more lines there are; pass ``seen`` to go on from the lines of
    earlier calls.
    """
    keyed = docs.withColumns({
        "_doc": F.coalesce(F.col(id_column).cast("long"), F.lit(_LAST_ID)),
        "_row": F.xxhash64(text_of(text)), "_text": text_of(text)})
    lines = saved(_lines(keyed).filter(F.length("key") >= min_chars)
                  .select("doc", "row", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")),
                  "lines")
    seen = seen or SeenLines()
    batches = min(max(_FEWEST, lines.count() // _BATCH_LINES), _MOST)
    cuts = lines.agg(F.percentile_approx("doc", [i / batches for i in range(1, batches)])).first()[0] or []
    bounds = [None, *sorted(set(cuts)), None]
    for low, high in zip(bounds, bounds[1:]):
        inside = F.lit(True) if low is None else F.col("doc") > low
        seen.add(lines.filter(inside if high is None else inside & (F.col("doc") <= high)))
    dropped = (lines.join(seen.first_holders(), KEY).filter("doc != first_doc")
               .groupBy(F.col("doc").alias("_doc"), F.col("row").alias("_row"))
               .agg(F.collect_set("pos").alias("_dropped")))
    split = F.split("_text", "\n", -1)
    return (keyed.join(dropped, ["_doc", "_row"], "left")
            .withColumns({
                "n_lines": F.size(split).cast("long"),
                "n_dropped": F.coalesce(F.size("_dropped"), F.lit(0)).cast("long"),
                "kept_text": F.when(F.col("_dropped").isNull(), F.col("_text"))
                .otherwise(F.array_join(_without(split, F.col("_dropped")), "\n"))})
            .drop("_doc", "_row", "_text", "_dropped"))
