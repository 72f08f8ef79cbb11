"""Stages of the corpus pipeline on documents made up for the tests."""

from pyspark.sql import functions as F

import corpus_pipeline
from playpulse.llm import near_dedup


def test_copies_of_paragraphs_parted_by_blank_lines_leave_no_document(spark):
    text = "\n\n".join(" ".join(f"p{i}w{j}" for j in range(60)) for i in range(3))
    docs = spark.createDataFrame([(1, text, len(text)), (2, text, len(text))], "doc_id long, text string, n_chars long")
    assert [tuple(r) for r in corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()] == [(1, text, len(text))]


def test_one_row_of_each_group_is_kept_whatever_the_ids(spark):
    say = lambda name, last="end": " ".join([*(f"{name}{i}" for i in range(80)), last])
    rows = [(1, say("a")), (5, say("a", "stop")), (5, say("b")), (7, say("c")), (7, say("c")), (None, say("c")), (None, say("d")), (None, say("d"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([rows[0], rows[2], rows[3], rows[6]], key=str)
    found = near_dedup.near_duplicate_groups(docs.where("doc_id < 7")).collect()
    assert sorted((r["doc_id"], r["component_id"], r["kept"]) for r in found) == [(1, 1, True), (5, 1, False), (5, 5, True)]


def test_languages_and_leaks_drop_only_what_they_should(spark, odd_docs, tables):
    kept = corpus_pipeline.keep_identified_languages(spark, odd_docs, tables)
    assert kept.columns == odd_docs.columns
    assert kept.where("language <> 'clash' OR lang IS NULL OR text IS NULL").count() == 0
    assert {r["doc_id"] for r in odd_docs.where("text RLIKE '[a-z]'").collect()} == {r["doc_id"] for r in kept.collect()}
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
    item = spark.read.parquet(f"{tables}/benchmark.parquet").first()["text"]
    leaking = odd_docs.limit(1).withColumn("text", F.lit(f"before {item} after"))
    clean = corpus_pipeline.drop_benchmark_leaks(spark, odd_docs.unionByName(leaking), tables)
    assert clean.columns == odd_docs.columns and clean.count() == odd_docs.count()


def test_documents_go_through_all_stages(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    packed = corpus_pipeline.run(spark, tables)
    sizes = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end")).collect()
    assert sizes and all(r["n"] == r["end"] <= 2048 for r in sizes)
    ids = {r[0] for r in packed.select("doc_id").distinct().collect()}
    assert ids < {r[0] for r in docs.select("doc_id").collect()} and len(ids) > docs.count() / 2
