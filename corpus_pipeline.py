"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents its predecessor kept and returns those it keeps,
with the columns of the documents table; the last returns packed pieces. Results
are stored between stages in the session's shared checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playpulse.llm import decontamination, language_id, line_dedup, near_dedup, packing
from playpulse.llm.scratch import read_table, stored
from playpulse.operators.joins import broadcast_if_small

TOKENIZER = "byte_bpe_50k.json"


def keep_identified_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is in a known language, which then stands in `lang`.

    Texts that are null or have no letter go. Without a row whose language is given, nothing is known and all go.
    """
    predict = language_id.predictor(spark, language_id.train(docs))
    found = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), predict(F.col("text")).alias("found"))
    known = found.where(F.col("found.lang_pred") != language_id.UNKNOWN)
    return known.select(*[F.col("found.lang_pred").alias(c) if c == "lang" else F.col(f"doc.`{c}`") for c in docs.columns])


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without later copies of repeated runs of lines; one that has nothing else goes. `n_chars` follows the cut text."""
    cut = line_dedup.drop_repeated_runs(docs)
    left = (F.col("removed_lines") == 0) | F.col("text").rlike(r"\S")
    return cut.where(left).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near duplicates, that of the smallest id; rows that repeat an id or lack one are judged by their text."""
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    rows = stored(numbered, "numbered-documents")
    groups = near_dedup.near_duplicate_groups(rows.select("row", "doc.text"), id_col="row").select("row", "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("first")
    kept = rows.select("row", "doc.doc_id").join(groups, "row").groupBy("component_id").agg(first).select("first.row")
    return rows.join(kept, "row", "left_semi").select("doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item of five words or more; a shorter phrase is no leak. Null texts stay."""
    leaks = decontamination.find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    long = F.exists("leaks", lambda leak: leak["last_word"] - leak["first_word"] >= decontamination.SEED_WORDS - 1)
    found = broadcast_if_small(leaks.where(long).select(F.col("text_key").alias("__text_key")))
    return docs.join(found, F.md5("text") == F.col("__text_key"), "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents and their places in sequences of 2048 tokens; a null text is an empty one."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES = [
    ("language identification", keep_identified_languages),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents table taken through all stages."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
