"""Token counts of documents, each distinct text encoded once ever.

A cache table holds one count per text digest and tokenizer digest. A run joins
the documents' digests to it, encodes only distinct texts the cache lacks,
appends their counts, and reads every document's count from the cache.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playpulse.llm.scratch import new_folder, read_table

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens long"
BATCH_TEXTS = 256


def tokenizer_digest(model_path: str) -> str:
    """Identifies a tokenizer's version by the content of its model file."""
    with open(model_path, "rb") as model:
        return hashlib.sha256(model.read()).hexdigest()


_models: dict = {}


def _count(texts: list[str], model_path: str) -> list[int]:
    if model_path not in _models:
        from sentencepiece import SentencePieceProcessor

        _models[model_path] = SentencePieceProcessor(model_file=model_path)
    return [len(ids) for ids in _models[model_path].encode(texts, num_threads=1)]


def read_cache(spark: SparkSession, cache_path: str, tokenizer: str) -> DataFrame:
    """Counts stored for one tokenizer, one row per digest; empty when there is no cache yet."""
    try:
        cache = spark.read.schema(CACHE_SCHEMA).parquet(cache_path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        cache = spark.createDataFrame([], CACHE_SCHEMA)
    # Two runs at once may each append the same text.
    return cache.where(F.col("tokenizer") == tokenizer).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, model_path: str, cache_path: str, token_limit: int = 4096,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_tokens, over_limit) of every row, by a sentencepiece model.

    Content is normalised only in that a null text counts as the empty one, so a
    count is the tokenizer's own. Repeated rows each get their row; null ids stay.
    An empty table gives an empty result. Only the two named columns are read.
    """
    spark = docs.sparkSession
    tokenizer = tokenizer_digest(model_path)
    text = F.coalesce(F.col(text_col), F.lit(""))
    digests = docs.select(F.col(id_col), F.octet_length(text).cast("long").alias("n_bytes"),
                          F.unhex(F.sha2(text, 256)).alias("digest"))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = []
            for at in range(0, len(batch), BATCH_TEXTS):
                counts += _count(batch["text"].iloc[at: at + BATCH_TEXTS].tolist(), model_path)
            yield pd.DataFrame({"tokenizer": tokenizer, "digest": batch["digest"], "n_tokens": counts})

    misses = (docs.select(F.unhex(F.sha2(text, 256)).alias("digest"), text.alias("text"))
              .join(read_cache(spark, cache_path, tokenizer), "digest", "left_anti")
              .dropDuplicates(["digest"]))
    misses.mapInPandas(encode, CACHE_SCHEMA).write.mode("append").parquet(cache_path)
    return (digests.join(read_cache(spark, cache_path, tokenizer), "digest")
            .select(id_col, "n_bytes", "n_tokens", (F.col("n_tokens") > token_limit).alias("over_limit")))


def count_document_tokens_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents, with a cache that starts empty."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_table(spark, tables_dir, "documents"), model, new_folder(spark, "token-count-cache"))
