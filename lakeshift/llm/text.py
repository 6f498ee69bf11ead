"""Column expressions and readers that the text operators share.

White space means the six ASCII characters tab to carriage return and space, and
a word is a run of anything else. A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.sources.tables import table_path

SPACES = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def read_corpus(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of a corpus folder, with whatever columns it has."""
    return spark.read.parquet(table_path(root, name))


def text_of(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` refers to
    it inside a lambda that runs for every element of an array."""
    return F.element_at(F.transform(F.array(value), use), 1)


def match_spans(text: Column, pattern: Column) -> Column:
    """All matches of ``pattern``, leftmost first and without overlap, as an
    array of (start, end, value) in code points, end exclusive.

    Splitting at the pattern gives the text between the matches, so adding up
    lengths gives every position. The pattern must not match an empty string.
    """
    steps = F.filter(
        F.zip_with(F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, pattern, -1),
                   lambda value, gap: F.struct(value.alias("value"), F.length(gap).alias("gap"))),
        lambda x: x["value"].isNotNull())
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,value:string>>").alias("spans"))

    def add(acc: Column, x: Column) -> Column:
        begin = acc["at"] + x["gap"]
        end = begin + F.length(x["value"])
        return F.struct(end.alias("at"), F.concat(acc["spans"], F.array(
            F.struct(begin.alias("start"), end.alias("end"), x["value"].alias("value")))).alias("spans"))

    return F.aggregate(steps, start, add, lambda acc: acc["spans"])
