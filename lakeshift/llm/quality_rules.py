"""Quality rules: a table of thresholds compiled into one Spark projection.

Every rule names a measure of the text and the range it must lie in. The measures
are built-in expressions over the words and lines of the whole text, so the
filter stays in the JVM, needs no shuffle and scales with the scan.

A text without any known function word passes that rule if it is written with many letters
beyond ASCII: it may be in another language. Null and empty texts have no words and fail. Repeated rows get equal verdicts,
extra columns pass through unless they carry the name of a measure, which the
measure then replaces.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshift.llm.text import WORD, let, text_of, words_of

#: Frequent function words of English, German, French, Spanish, Italian, Portuguese and Dutch.
STOP_WORDS = ["the", "of", "and", "to", "in", "is", "that", "for", "it", "with",
              "der", "die", "und", "das", "den", "von", "zu", "ist", "nicht", "mit",
              "le", "la", "les", "de", "des", "et", "un", "une", "que", "est",
              "el", "los", "las", "en", "y", "por", "con", "para", "se", "no",
              "il", "di", "che", "per", "una", "sono", "o", "os", "da", "do", "um", "uma", "não", "em",
              "het", "een", "van", "ik", "niet", "op", "dat"]

#: Share of characters beyond ASCII from which a text counts as written in a language
#: whose function words aren't listed, so that their absence says nothing.
OTHER_LANGUAGE = 0.03

#: Words in a window whose repetition counts.
WINDOW = 8


@dataclass(frozen=True)
class Rule:
    """``measure`` must be at least ``low`` and at most ``high`` (None: no bound)."""
    measure: str
    low: float | None = None
    high: float | None = None


#: Texts that every user of the filter wants gone: too short, or mostly repetition.
BASE_RULES = [
    Rule("n_words", low=20),
    Rule("repeat_word_percent", high=30),
]

#: Shape of running prose. Ratios are per word or per line.
RULES = [
    Rule("mean_word_chars", low=2, high=20),
    Rule("symbol_ratio", high=0.15),
    Rule("stop_word_ratio", low=0.02),
    Rule("shout_ratio", high=0.5),
    Rule("dup_line_ratio", high=0.5),
]


def _joined(step: int, hashes: Column) -> Column:
    """Hashes of twice as many words, each from two that start ``step`` apart."""
    return F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + step)))


def _repeated_words(words: Column) -> Column:
    """Words inside windows of ``WINDOW`` words that occur twice or more.

    Hashes of 1, 2, 4 and 8 words build on each other, each from two of the last.
    Texts without a repeated window, nearly all, end after one hash set. For the
    rest, sorting the hashes brings equal windows together, and each repeated
    window adds the words up to the start of the next one, at most its own.
    """
    def covered(at: Column) -> Column:
        return F.aggregate(
            F.transform(at, lambda p, j: F.least(F.lit(WINDOW), F.coalesce(F.get(at, j + 1) - p, F.lit(WINDOW)))),
            F.lit(0), lambda total, x: total + x)

    def repeated(ranked: Column) -> Column:
        same = lambda x, j: x["h"].eqNullSafe(F.get(ranked, j)["h"])
        return F.sort_array(F.transform(
            F.filter(ranked, lambda x, j: same(x, j + 1) | ((j > 0) & same(x, F.greatest(j - 1, F.lit(0))))),
            lambda x: x["i"]))

    def count(hashes: Column) -> Column:
        ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return (F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0))
                .otherwise(let(let(ranked, repeated), covered)))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    for step in (1, 2, 4):
        hashes = let(hashes, partial(_joined, step))
    windows = F.slice(hashes, 1, F.size(words) - (WINDOW - 1))
    return F.when(F.size(words) > WINDOW, let(windows, count)).otherwise(F.lit(0)).cast("long")


def _word_measures(words: Column) -> Column:
    return F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))).alias("n_stop_words"),
        _repeated_words(words).alias("n_repeat_words"))


def _line_measures(lines: Column) -> Column:
    return F.struct(
        F.size(lines).alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"))


def measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with one column per measure of the whole text."""
    lines = F.filter(F.split(text_of(text), "\n", -1), lambda line: line.rlike(WORD))
    counts = {"_w": let(words_of(text_of(text)), _word_measures), "_l": let(lines, _line_measures),
              "n_symbols": F.regexp_count(text_of(text), F.lit(r"[#*$%&|<>]")).cast("long"),
              "n_shouts": F.regexp_count(text_of(text), F.lit("!!")),
              "_other": F.octet_length(text_of(text)) - F.length(text_of(text)) >= OTHER_LANGUAGE * F.length(text_of(text))}
    fields = {"_w": ["n_words", "word_chars", "n_stop_words", "n_repeat_words"], "_l": ["n_lines", "n_dup_lines"]}
    n = F.greatest(F.col("n_words"), F.lit(1))
    return (
        docs.withColumns(counts)
        .withColumns({field: F.col(group)[field] for group, names in fields.items() for field in names})
        .withColumns({
            "mean_word_chars": F.col("word_chars") / n,
            "repeat_word_percent": 100 * F.col("n_repeat_words") / n,
            "symbol_ratio": F.col("n_symbols") / n,
            "stop_word_ratio": F.when((F.col("n_stop_words") == 0) & F.col("_other"), 1.0).otherwise(F.col("n_stop_words") / n),
            "shout_ratio": F.col("n_shouts") / n,
            "dup_line_ratio": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1))})
        .drop("_w", "_l", "_other"))


def passes(rules: list[Rule]) -> Column:
    """True where every rule of the table holds."""
    kept = F.lit(True)
    for rule in rules:
        if rule.low is not None:
            kept = kept & (F.col(rule.measure) >= rule.low)
        if rule.high is not None:
            kept = kept & (F.col(rule.measure) <= rule.high)
    return kept


def judge(docs: DataFrame, rules: list[Rule] | None = None, text: str = "text") -> DataFrame:
    """``docs`` with all measures, ``base_failed`` and ``kept``."""
    return (measures(docs, text)
            .withColumn("base_failed", ~passes(BASE_RULES))
            .withColumn("kept", ~F.col("base_failed") & passes(RULES if rules is None else rules)))


def keep_good(docs: DataFrame, rules: list[Rule] | None = None, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass, with their own columns only."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row")
    judged = judge(docs.select(row, F.col(text).alias("_text")), rules, "_text")
    return judged.filter("kept").select("_row.*")
