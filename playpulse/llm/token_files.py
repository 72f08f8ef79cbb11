"""Token-id files with constant-time access by document.

A shard file holds the raw ids of consecutive documents and a minimal perfect
hash of their keys. The hash gives each key a slot of its own without storing keys; the slot
holds a fingerprint, which tells unknown keys apart, and the document's place in the payload.

File layout, all little-endian: ids (u16, or u32 if any needs it), document starts (u64, one more than
documents), slots (fingerprint u32, first document u32, documents u32), the hash's bit
arrays (u64 words), their sizes in bits (u64), and a footer of seven u64: bytes of an
id, ids, documents, slots, bit words, bit arrays, and a format mark.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playpulse.llm.encode import encoder
from playpulse.llm.scratch import new_folder, read_table
from playpulse.llm.words import mix

FORMAT = 0x3158444E454B4F54
SHARD_IDS = 8_000_000  # a shard is closed once it has so many ids
READ_TASKS = 10_000  # tasks among which the shards to read are dealt, at most
BATCH_TEXTS = 128
NO_KEY = -(2**63)  # stands for a null key
SLOT = np.dtype([("fingerprint", "<u4"), ("first", "<u4"), ("count", "<u4")])
SHARD_DDL = "path string, first_key long, last_key long, n_documents long, n_ids long"


def _spot(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15 * (level + 1) % 2**64)) % np.uint64(size)).astype(np.int64)


def _fingerprint(keys: np.ndarray) -> np.ndarray:
    return (mix(~keys.view(np.uint64)) >> np.uint64(32)).astype(np.uint32)


@dataclass
class PerfectHash:
    """Levels of bit arrays: a key belongs to the first level where its bit is set, which no other key shares."""

    bits: np.ndarray
    sizes: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels, sizes = [], []
        while len(keys):
            size = 64 * (len(keys) // 32 + 1)
            spots = _spot(keys, len(sizes), size)
            alone = np.bincount(spots, minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            sizes.append(size)
            keys = keys[~alone[spots]]
        return cls(np.concatenate(levels) if levels else np.zeros(0, "<u8"), np.array(sizes, dtype="<u8"))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, from 0 without gaps; -1 where no level knows the key."""
        before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.bits))]).astype(np.int64)
        out, start = np.full(len(keys), -1, dtype=np.int64), 0
        for level, size in enumerate(self.sizes.astype(np.int64)):
            open_keys = np.flatnonzero(out < 0)
            spots = _spot(keys[open_keys], level, size) + start
            word, bit = self.bits[spots >> 6], (spots & 63).astype(np.uint64)
            found = (word >> bit) & np.uint64(1) == 1
            lower = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            out[open_keys[found]] = (before[spots >> 6] + lower)[found]
            start += size
        return out


def shard_bytes(keys: np.ndarray, documents: list[bytes]) -> list[bytes]:
    """The parts of a shard file. Documents are given as u32 ids. Those with equal keys must be neighbours; they share a slot."""
    starts = np.concatenate([[0], np.cumsum([len(d) // 4 for d in documents])]).astype("<u8")
    distinct, first, counts = np.unique(keys, return_index=True, return_counts=True)
    index = PerfectHash.build(distinct)
    slots = np.zeros(len(distinct), dtype=SLOT)
    at = index.slots(distinct)
    slots["fingerprint"][at], slots["first"][at], slots["count"][at] = _fingerprint(distinct), first, counts
    width = 2 if all(np.frombuffer(d, "<u4").max(initial=0) < 2**16 for d in documents) else 4
    if width == 2:
        documents = [np.frombuffer(d, "<u4").astype("<u2").tobytes() for d in documents]
    footer = np.array([width, starts[-1], len(documents), len(slots), len(index.bits), len(index.sizes), FORMAT], dtype="<u8")
    return [*documents, *(x.tobytes() for x in (starts, slots, index.bits, index.sizes, footer))]


class Shard:
    """An open shard file: looks keys up and reads their ids."""

    def __init__(self, path: str):
        system, local = open_path(path)
        self.file = system.open_input_file(local)
        end = self.file.size()
        footer = np.frombuffer(self.file.read_at(56, end - 56), "<u8")
        self.width, n_ids, n_docs, n_slots, n_words, n_levels, mark = map(int, footer)
        if mark != FORMAT:
            raise ValueError(f"{path} is not a token shard")
        at = self.width * n_ids
        self.starts = np.frombuffer(self.file.read_at(8 * (n_docs + 1), at), "<u8")
        at += 8 * (n_docs + 1)
        self.slots = np.frombuffer(self.file.read_at(SLOT.itemsize * n_slots, at), SLOT)
        at += SLOT.itemsize * n_slots
        bits = np.frombuffer(self.file.read_at(8 * n_words, at), "<u8")
        self.index = PerfectHash(bits, np.frombuffer(self.file.read_at(8 * n_levels, at + 8 * n_words), "<u8"))

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(first document, number of documents) of each key; 0 documents for an unknown key."""
        at = self.index.slots(keys)
        slots = self.slots[np.maximum(at, 0)] if len(self.slots) else np.zeros(len(keys), SLOT)
        known = (at >= 0) & (slots["fingerprint"] == _fingerprint(keys))
        return slots["first"].astype(np.int64), np.where(known, slots["count"], 0).astype(np.int64)

    def ids(self, document: int) -> bytes:
        """A document's ids as u32."""
        start, end = int(self.starts[document]), int(self.starts[document + 1])
        stored = self.file.read_at(self.width * (end - start), self.width * start)
        return np.frombuffer(stored, f"<u{self.width}").astype("<u4").tobytes()

    def close(self) -> None:
        self.file.close()


def open_path(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a shared-storage URI, as tasks on any machine can open it."""
    return fs.FileSystem.from_uri("file://" + path[5:] if path.startswith("file:/") and not path.startswith("file://") else path)


def write_token_files(docs: DataFrame, tokenizer_path: str, out_path: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text") -> pd.DataFrame:
    """Writes all documents' ids to shard files under `out_path`, in ascending order of their ids.

    Returns the list of shards (path, first_key, last_key, n_documents, n_ids, start), one line
    for each; `start` counts the ids in earlier shards. The list is also stored as
    `out_path`/shards. A task that runs again writes files of its own, and only listed files
    count. Ids are integers; null ids come first; null texts have the end id only.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys: list[int] = []
        documents: list[bytes] = []
        size = 0

        def close() -> pa.RecordBatch:
            path = f"{out_path}/{uuid.uuid4().hex}.ids"
            system, local = open_path(path)
            system.create_dir(os.path.dirname(local), recursive=True)
            with system.open_output_stream(local) as out:
                for part in shard_bytes(np.array(keys, dtype=np.int64), documents):
                    out.write(part)
            return pa.record_batch({"path": [path], "first_key": [keys[0]], "last_key": [keys[-1]],
                                    "n_documents": [len(keys)], "n_ids": [size]})

        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_TEXTS):
                part = batch.slice(at, BATCH_TEXTS)
                for key, ids in zip(part["key"].to_pylist(), encoder(tokenizer_path).encode(part["text"].to_pylist())):
                    # Documents of one key stay in one shard.
                    if size >= SHARD_IDS and key != keys[-1]:
                        yield close()
                        keys, documents, size = [], [], 0
                    keys.append(key)
                    documents.append(ids + end)
                    size += len(ids) // 4 + 1
        if keys:
            yield close()

    spark = docs.sparkSession
    ordered = (docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_KEY)).alias("key"), F.col(text_col).alias("text"))
               .repartitionByRange("key").sortWithinPartitions("key", "text"))
    shards = ordered.mapInArrow(write, SHARD_DDL).toPandas().sort_values(["first_key", "last_key"], ignore_index=True)
    shards["start"] = shards["n_ids"].cumsum() - shards["n_ids"]
    spark.createDataFrame(shards, SHARD_DDL + ", start long").coalesce(1).write.parquet(f"{out_path}/shards")
    return shards


def read_token_files(keys: DataFrame, shards: pd.DataFrame, id_col: str = "doc_id", with_ids: bool = False) -> DataFrame:
    """(id, start, n_tokens, ids_crc32[, ids]) of each stored document that `keys` names, read through the index.

    `start` counts all ids stored before the document's. Keys that no shard holds give
    no row; a key asked for twice is answered once; documents stored under one key each give a row.
    """
    first = shards["first_key"].to_numpy(dtype=np.int64)
    paths, starts = shards["path"].tolist(), shards["start"].tolist()

    def route(column: pa.Array) -> pa.Array:
        return pa.array(np.maximum(np.searchsorted(first, np.asarray(column), "right") - 1, 0), pa.int64())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, number = None, -1
        for batch in batches:
            asked, wanted = np.asarray(batch["key"]), np.asarray(batch["shard"])
            for own in np.unique(wanted):
                if own != number:
                    if shard:
                        shard.close()
                    shard, number = Shard(paths[own]), own
                keys_here = asked[wanted == own]
                rows: dict[str, list] = {"key": [], "start": [], "n_tokens": [], "ids_crc32": [], "ids": []}
                for key, at, count in zip(keys_here.tolist(), *(x.tolist() for x in shard.find(keys_here))):
                    for document in range(at, at + count):
                        ids = shard.ids(document)
                        for name, value in (("key", key), ("start", starts[own] + int(shard.starts[document])),
                                            ("n_tokens", len(ids) // 4), ("ids_crc32", zlib.crc32(ids)),
                                            ("ids", ids if with_ids else None)):
                            rows[name].append(value)
                yield pa.record_batch([pa.array(rows[n], t) for n, t in (
                    ("key", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64()),
                    ("ids", pa.binary()))], names=list(rows))
        if shard:
            shard.close()

    key = F.coalesce(F.col(id_col).cast("long"), F.lit(NO_KEY)).alias("key")
    asked = keys.select(key).distinct()
    if not paths:
        asked = asked.limit(0)
    found = (asked.withColumn("shard", F.arrow_udf(route, "long")("key")).repartition(min(max(len(paths), 1), READ_TASKS), "shard")
             .sortWithinPartitions("shard", "key")
             .mapInArrow(read, "key long, start long, n_tokens long, ids_crc32 long, ids binary"))
    columns = [F.when(F.col("key") != NO_KEY, F.col("key")).alias(id_col), "start", "n_tokens", "ids_crc32"]
    return found.select(*columns, *(["ids"] if with_ids else []))


def index_document_tokens_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents' token ids to indexed files and reads every document back."""
    docs = read_table(spark, tables_dir, "documents")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    shards = write_token_files(docs, tokenizer, new_folder(spark, "token-files"), end_id=1)
    return read_token_files(docs, shards)
