"""Quarantine of malformed documents, size quantiles and failure risk."""

import datetime as dt

from pyspark.sql import functions as F

from lakeshift.operators import approx, models, quality
from lakeshift.plans import ledger_jobs, model_jobs
from lakeshift.sources.tables import SCHEMAS, read_table


def test_invalid_documents_are_set_aside_unchanged(spark, scratch):
    # Deliberately malformed documents, made up for this test.
    bodies = [("a", "{}"), ("a", " [1] "), ("a", '{"x":'), ("a", '{"x":'), ("b", ""), (None, "NaN"), (None, "1"), ("c", None)]
    found = quality.quarantine_invalid(spark, {"api_documents": spark.createDataFrame(bodies, "kind string, body string")}, scratch)
    assert {tuple(r) for r in found.collect()} == {
        ("api_documents", "a", 4, 2), ("api_documents", "b", 1, 1), ("api_documents", None, 2, 1), ("api_documents", "c", 1, 1)}
    kept = spark.read.parquet(f"{scratch}/api_documents").select("kind", "body").collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [bodies[i] for i in (2, 3, 4, 5, 7)]))


def test_size_quantiles_stay_within_their_rank_error(spark):
    now = dt.datetime(2026, 3, 1)
    sizes = {"even": [i * i for i in range(3000)], "tied": [5] * 900 + [1 << 40] * 100, "one": [7]}
    columns = spark.createDataFrame([], SCHEMAS["blob_listing"]).schema
    row = lambda c, i, size: {"account": "a", "container": c, "path": f"p{i}", "side": "source", "size_bytes": size, "mtime": now, "listed_at": now}
    listed = [[row(c, i, size).get(n) for n in columns.names] for c, own in sizes.items() for i, size in enumerate(own)]
    found = approx.approx_size_quantiles_by_container(spark.createDataFrame(listed + listed[:50], columns)).collect()
    assert {r.container: r.n_files for r in found} == {c: len(own) for c, own in sizes.items()}
    for r in found:
        own = sizes[r.container]
        for share, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert value in own
            assert sum(s <= value for s in own) >= (share - 0.01) * len(own) and sum(s < value for s in own) <= (share + 0.01) * len(own)


def test_failure_risk_covers_the_backlog_and_ranks_held_out_files(spark, sf):
    key = ["source_account", "container", "path"]
    risk = model_jobs.copy_failure_risk(spark, sf)
    assert risk.filter(F.col("p_fail").isNull() | ~F.col("p_fail").between(0, 1)).isEmpty()
    left = ledger_jobs.resume_storage_sync(spark, sf).select(*key)
    assert left.exceptAll(risk.select(*key)).isEmpty() and risk.select(*key).exceptAll(left).isEmpty()
    _, auc = models.train_failure_model(models.failure_training_rows(read_table(spark, sf, "copy_ledger"), read_table(spark, sf, "blob_listing")))
    assert auc >= 0.6


def test_training_rows_are_computed_once(spark):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def label(n):
        seen.add(1)
        return float(n % 3 == 0)

    files = spark.range(300).select(
        F.lit("a").alias("account"), F.lit("c").alias("container"), F.format_string("d/%d.csv", "id").alias("path"), label("id").alias("label"),
        F.col("id").alias("size_bytes"), F.lit("Hot").alias("access_tier"), F.timestamp_seconds("id").alias("mtime"))
    _, auc = models.train_failure_model(files)
    assert seen.value == 300 and 0 <= auc <= 1
