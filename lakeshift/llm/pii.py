"""Sanitising personal data by how much a text gives away.

Addresses and numbers that identify someone are found by their form: e-mail and IP
addresses, payment cards and phone numbers. Removing them is not enough where the
words around them point to the same person. So the corpus is asked: for every
identifying value and every word near it, the pointwise mutual information says how
much the word reveals, as a share of all there is to know about the value. It rests on
how many different texts of the whole corpus hold the value, the word, and the two near
each other. Words above one threshold are generalised, words above a higher one
removed, in every text and wherever they stand.

Repeats of one passage say nothing new and count as one context. A word must stand
near a value in ``min_contexts`` different contexts before it counts. Everything is
built from Spark expressions over whole texts. Null and empty texts have no spans;
rows that share an id and a text get equal results; extra columns pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshift.llm.text import match_spans, text_of
from lakeshift.session import saved

KINDS = ["email", "ip", "card", "phone"]
_SPAN = "struct<start:int,rank:int,kind:string,end:int,value:string>"

# A match begins where the last one ended or where a run of its first characters
# begins: other places cannot match if those do not, and trying them is slow on long
# runs. Possessive repetition never gives characters back, which these forms never need.
_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}+",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Most texts hold none of a kind. One cheap look for this, which every valid value
#: contains, spares them the search for positions.
_HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){13}", "phone": r"\+[0-9]"}

#: Characters on each side of a value that are its context.
_REACH = 80
_TERM = r"\p{L}{3,}+"
#: Revealing words up to which their list is broadcast.
_FEW_TERMS = 1_000_000
#: Texts with such words up to which their words go to the texts; beyond, texts move.
_FEW_TEXTS = 200_000


def _luhn(digits: Column) -> Column:
    """True if the check digit of a card number is right."""
    def worth(total: Column, place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int")
        doubled = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return total + F.when(place % 2 == 0, doubled).otherwise(digit)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), worth) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return ~F.exists(F.split(value, r"\."), lambda part: ~part.rlike(r"^0*+(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(False)


def base_spans(text: Column) -> Column:
    """Identifying values as an array of (start, rank, kind, end, value) in order."""
    each = []
    for rank, kind in enumerate(KINDS):
        found = F.transform(F.filter(match_spans(text, F.lit(_PATTERNS[kind])), _checker(kind)), _labeller(kind, rank))
        each.append(F.when(text.rlike(_HINTS[kind]), found).otherwise(F.array().cast(f"array<{_SPAN}>")))
    return F.array_sort(F.concat(*each))


def _checker(kind: str):
    return lambda span: _valid(kind, span["value"])


def _labeller(kind: str, rank: int):
    return lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
                              s["end"].alias("end"), s["value"].alias("value"))


def _contexts(found: DataFrame) -> DataFrame:
    """One row per word near a value: ``value``, ``context`` and ``term``."""
    begin = F.greatest(F.col("s.start") - _REACH, F.lit(0))
    near = (found.select("_key", "_text", "_base", F.explode("_base").alias("s"))
            .select("_key", "_base", F.lower("s.value").alias("value"), begin.alias("begin"),
                    F.substring(F.col("_text"), begin + 1, F.col("s.end") - begin + _REACH).alias("around"),
                    F.length("_text").alias("length")))
    term = F.col("t")
    start, end = F.col("begin") + term["start"], F.col("begin") + term["end"]
    cut = ((term["start"] == 0) & (F.col("begin") > 0)) | ((term["end"] == F.length("around")) & (end < F.col("length")))
    return (near.select("*", F.explode(match_spans(F.col("around"), F.lit(_TERM))).alias("t"))
            .filter(~cut & ~_overlaps(F.col("_base"), start, end))
            .select("_key", "value", F.xxhash64("around").alias("context"), F.lower(term["value"]).alias("term")))


def _overlaps(base: Column, start: Column, end: Column) -> Column:
    return F.exists(base, lambda b: (b["start"] < end) & (b["end"] > start))


def _words(texts: DataFrame) -> DataFrame:
    """The different words of each text: ``_key``, ``word`` as it is written, and ``term``."""
    each = F.explode(F.array_distinct(F.regexp_extract_all("_text", F.lit(_TERM), F.lit(0))))
    return texts.select("_key", each.alias("word")).withColumn("term", F.lower("word"))


def _holding_texts(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """How many different ``texts`` hold each ``term`` of a list. Words that aren't on
    it go no further than the task that reads them, unless the list is very long."""
    terms = saved(terms.select("term").distinct(), "terms")
    few = terms.count() <= _FEW_TERMS
    return (_words(texts).join(F.broadcast(terms) if few else terms, "term").select("_key", "term").distinct()
            .groupBy("term").agg(F.count(F.lit(1)).alias("n_term")))


def disclosures(texts: DataFrame, min_contexts: int = 3, least: float = 0.0) -> DataFrame:
    """``disclosure`` of each ``value`` by each ``term`` near it, if at least ``least``: the
    mutual information of the two over the information in the value, at most 1.

    The more texts hold a term, the less it reveals. So a first count over texts with
    values alone rules out the common terms, and only the others are counted everywhere."""
    holders = saved(texts.filter(F.size("_base") > 0).select("_key", "_text", "_base"), "holders")
    contexts = saved(_contexts(holders).distinct(), "contexts")
    total = texts.select("_key").distinct().count() or 1
    values = (holders.select("_key", F.explode("_base").alias("s")).select("_key", F.lower("s.value").alias("value")).distinct()
              .groupBy("value").agg(F.count(F.lit(1)).alias("n_value")))
    pairs = saved(contexts.groupBy("value", "term").agg(F.count_distinct("context").alias("contexts"))
                  .filter(F.col("contexts") >= min_contexts)
                  .join(contexts.select("value", "term", "_key").distinct().groupBy("value", "term").agg(F.count(F.lit(1)).alias("both")),
                        ["value", "term"]).join(values, "value"), "pairs")

    def disclosed(found: DataFrame) -> DataFrame:
        shared = F.log(F.col("both") * total / (F.col("n_value") * F.col("n_term")))
        share = shared / F.greatest(F.log(total / F.col("n_value")), F.lit(1e-9))
        return found.withColumn("disclosure", share).filter(F.col("disclosure") >= least)

    possible = saved(disclosed(pairs.join(_holding_texts(holders, pairs), "term")).drop("n_term"), "possible")
    return disclosed(possible.join(_holding_texts(texts, possible), "term")).select("value", "term", "disclosure")


def _revealing_spans(text: Column, base: Column, words: Column) -> Column:
    """Where the ``words`` (word, removed) stand in a text, outside its values."""
    written = lambda chosen: F.transform(chosen, lambda w: w["word"])
    pattern = F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join(written(words), "|"), F.lit(r")(?!\p{L})"))
    free = F.filter(match_spans(text, pattern), lambda s: ~_overlaps(base, s["start"], s["end"]))
    removed = written(F.filter(words, lambda w: w["removed"]))

    def label(s: Column) -> Column:
        gone = F.array_contains(removed, s["value"])
        return F.struct(s["start"].alias("start"), F.when(gone, len(KINDS) + 1).otherwise(len(KINDS)).alias("rank"),
                        F.when(gone, "remove").otherwise("generalise").alias("kind"), s["end"].alias("end"),
                        F.lower(s["value"]).alias("value"))
    return F.transform(free, label)


def find_spans(docs: DataFrame, text: str = "text", generalise_at: float = 0.5, remove_at: float = 0.9,
               min_contexts: int = 3) -> DataFrame:
    """``docs`` with ``base``, the identifying values, and ``spans``, those and the
    words that reveal them (kinds ``generalise`` and ``remove``), in order."""
    found = docs.withColumns({"_text": text_of(text), "_key": F.xxhash64(text)}).withColumn("_base", base_spans(F.col("_text")))
    revealing = saved(disclosures(found, min_contexts, generalise_at).groupBy("term").agg(F.max("disclosure").alias("most")).select("term", (F.col("most") >= remove_at).alias("removed")), "revealing")
    few = revealing.count() <= _FEW_TERMS
    words = (_words(found).join(F.broadcast(revealing) if few else revealing, "term")
             .groupBy("_key").agg(F.collect_set(F.struct("word", "removed")).alias("_words")))
    words = saved(words, "revealing_words")
    more = _revealing_spans(F.col("_text"), F.col("_base"), F.col("_words"))
    return (found.join(F.broadcast(words) if words.count() <= _FEW_TEXTS else words, "_key", "left")
            .withColumn("base", F.col("_base"))
            .withColumn("spans", F.when(F.col("_words").isNull(), F.col("_base"))
                        .otherwise(F.array_sort(F.concat("_base", more))))
            .drop("_text", "_key", "_base", "_words"))


def sanitise(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """``docs`` with the ``clean`` text: values and generalised words give way to a
    label, removed words to nothing. Of overlapping spans the first one counts."""
    whole = text_of(text)
    state = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def put(acc: Column, s: Column) -> Column:
        label = (F.when(s["kind"] == "remove", "").when(s["kind"] == "generalise", "[WORD]")
                 .otherwise(F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))))
        between = F.substring(whole, acc["at"] + 1, s["start"] - acc["at"])
        return (F.when(s["start"] < acc["at"], acc)
                .otherwise(F.struct(s["end"].alias("at"), F.concat(acc["done"], between, label).alias("done"))))

    end = lambda acc: F.concat(acc["done"], F.substring(whole, acc["at"] + 1, F.length(whole)))
    return find_spans(docs, text, **options).withColumn("clean", F.aggregate("spans", state, put, end))
