"""The operators applied to the tables of a corpus folder.

Each function returns one row per document, page or answer. Long outputs appear as
hashes, so that results of two runs or two implementations compare cheaply.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.llm import (bpe, exact_dedup, html_text, lexical_search, line_dedup, mixing, near_dedup, pii, quality_rules, sharding, topk,
                           toxicity, whitening)
from lakeshift.llm.text import read_corpus


def sha256(text: Column) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def tokens(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of every document and the text they decode to."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = bpe.encode(read_corpus(spark, root, "documents").select("doc_id", "text"), path)
    return encoded.select("doc_id", "n_tokens", sha256(F.col("ids")).alias("ids_sha256"), sha256(F.col("decoded")).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return topk.search(topk.quantised(read_corpus(spark, root, "embeddings"), "vec_id", "embedding"), k=5,
                       queries=F.col("id") % 50 == 0).select(
        F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")


def kept_lines(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without lines that earlier ones hold."""
    docs = read_corpus(spark, root, "documents").select("doc_id", "text")
    return line_dedup.dedup_lines(docs).select("doc_id", "n_lines", "n_dropped", sha256(F.col("kept_text")).alias("kept_sha256"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Identifying values in each document, and the words that reveal them."""
    found = pii.find_spans(read_corpus(spark, root, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, pii.KINDS), sha256(_listed(F.col("base"))).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))


def shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and place of each document, shards being near equal in bytes."""
    return sharding.assign_shards(read_corpus(spark, root, "documents"), shards=24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the training mix takes, and when."""
    return mixing.plan_mix(read_corpus(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "due")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of each web page."""
    return (html_text.extract(read_corpus(spark, root, "pages"))
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of each document, learned from four fifths of the labelled ids."""
    docs = read_corpus(spark, root, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 5 == 0, F.lit(False))
    model = toxicity.fit_on_sample(docs, read_corpus(spark, root, "labels").filter(~held_out))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share three quarters of their shingles."""
    return near_dedup.near_duplicate_groups(read_corpus(spark, root, "documents").select("doc_id", "text")).select(
        "doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measures of each document and whether the quality rules keep it."""
    return quality_rules.judge(read_corpus(spark, root, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every vector along the 32 main components, one row for each component."""
    rows = whitening.whole_numbers(read_corpus(spark, root, "embeddings"), "vec_id", "embedding")
    placed = whitening.whiten(rows, components=32).withColumn("c", F.explode(F.arrays_zip("whitened", "explained", F.sequence(
        F.lit(1), F.size("whitened")).alias("number"))))
    return placed.select(F.col("id").alias("vec_id"), F.col("c.number").alias("component"), "n", F.col("distance").alias("deviation"),
                         F.col("c.whitened").alias("whitened"), F.col("c.explained").alias("explained"), "identity_error")


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that match each benchmark item best by their words."""
    return lexical_search.search(read_corpus(spark, root, "documents"), read_corpus(spark, root, "benchmark"), k=50).select(
        F.col("query").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that are equal but for white space, and the one that stays."""
    return exact_dedup.copy_groups(read_corpus(spark, root, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")
