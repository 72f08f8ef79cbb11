"""Packs token sequences of many lengths into as few training sequences as it can.

The lengths' histogram is fitted by patterns of two or three pieces that fill a
sequence exactly: non-negative least squares finds how often to repeat each.
Repeats are rounded, and what is left is packed best-fit, largest first. The plan
depends on the histogram alone, so its size is bounded by the sequence length; Spark
then deals the pieces of each length out to the places the plan has for it.
"""

from __future__ import annotations

import bisect
import os
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playpulse.llm.encode import encoder
from playpulse.llm.scratch import read_table, stored

SECOND_LENGTHS = 24  # lengths tried beside each first length in patterns of three
ROUNDS = 400
CHUNK_ROWS = 1_000_000  # rows of one length that one task numbers
BATCH_TEXTS = 128

PIECE_TYPE = pa.list_(pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]))
PIECE_DDL = "array<struct<piece:int,start:long,length:long,ids_crc32:long>>"


def full_patterns(counts: np.ndarray) -> np.ndarray:
    """Patterns of up to three present lengths that add up to the sequence length; absent places hold 0."""
    size = len(counts) - 1
    present = np.flatnonzero(counts[:size])
    if not len(present):
        return np.zeros((0, 3), dtype=np.int64)
    seconds = np.unique(present[np.linspace(0, len(present) - 1, SECOND_LENGTHS).astype(int)])
    first, second = (x.ravel() for x in np.meshgrid(present, np.concatenate([[0], seconds]), indexing="ij"))
    third = size - first - second
    possible = third > 0
    patterns = np.stack([first, second, third], axis=1)[possible]
    patterns = patterns[counts[patterns[:, 2]] > 0]
    return np.unique(np.sort(patterns, axis=1)[:, ::-1], axis=0)


def fit_repeats(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Non-negative repeat counts whose use of each length comes closest to the histogram (accelerated projected gradient)."""
    goal = counts.astype(np.float64).copy()
    goal[0] = 0
    used = (patterns > 0).astype(np.float64)
    uses = np.bincount(patterns.ravel(), weights=used.ravel(), minlength=len(counts))
    # Each pattern's own step: it moves no length by more than its share of the patterns that use it.
    rate = 1 / np.maximum((uses[patterns] * used).max(axis=1) * 3, 1)
    x = ahead = np.zeros(len(patterns))
    t = 1.0
    for _ in range(ROUNDS):
        use = np.bincount(patterns.ravel(), weights=(ahead[:, None] * used).ravel(), minlength=len(counts))
        slope = ((use - goal)[patterns] * used).sum(axis=1)
        new = np.maximum(ahead - rate * slope, 0)
        t_new = (1 + np.sqrt(1 + 4 * t * t)) / 2
        ahead, x, t = new + (t - 1) / t_new * (new - x), new, t_new
    return x


def best_fit(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit decreasing on a histogram: equal sequences are filled together."""
    size = len(counts) - 1
    open_by_room: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    rooms: list[int] = []

    def put(lengths: tuple[int, ...], number: int, room: int) -> None:
        if room not in open_by_room:
            open_by_room[room] = []
            bisect.insort(rooms, room)
        open_by_room[room].append((lengths, number))

    for length in range(size, 0, -1):
        left = int(counts[length])
        while left:
            at = bisect.bisect_left(rooms, length)
            if at == len(rooms):
                fit = size // length
                if left >= fit:
                    put((length,) * fit, left // fit, size - fit * length)
                if left % fit:
                    put((length,) * (left % fit), 1, size - (left % fit) * length)
                break
            room = rooms[at]
            lengths, number = open_by_room[room].pop()
            if not open_by_room[room]:
                del open_by_room[room]
                rooms.pop(at)
            taken = min(left, number)
            put((*lengths, length), taken, room - length)
            if number > taken:
                put(lengths, number - taken, room)
            left -= taken
    return [group for groups in open_by_room.values() for group in groups]


def plan(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """(lengths, repeats) that use up a histogram: counts[n] pieces of n tokens, n up to the sequence length."""
    left = counts.astype(np.int64).copy()
    left[0] = 0
    out = []
    patterns = full_patterns(left)
    if len(patterns):
        repeats = fit_repeats(patterns, left)
        for k in np.argsort(-repeats, kind="stable"):
            if repeats[k] < 0.5:
                break
            lengths = [int(n) for n in patterns[k] if n]
            number = min(int(round(repeats[k])), *(int(left[n]) // lengths.count(n) for n in lengths))
            if number:
                out.append((tuple(lengths), number))
                for n in lengths:
                    left[n] -= number
    return out + best_fit(left)


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, size: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(id, piece, start, length, ids_crc32): each text's ids and the end id; only longer texts are cut, the first piece being the short one."""
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(texts: pa.Array) -> pa.Array:
        out = []
        for at in range(0, len(texts), BATCH_TEXTS):
            for ids in encoder(tokenizer_path).encode(texts.slice(at, BATCH_TEXTS).to_pylist()):
                ids += end
                n = len(ids) // 4
                starts = [0, *range(n % size or size, n, size)]
                out.append([{"piece": i, "start": a, "length": b - a, "ids_crc32": zlib.crc32(ids[4 * a: 4 * b])}
                            for i, (a, b) in enumerate(zip(starts, [*starts[1:], n]))])
        return pa.array(out, PIECE_TYPE)

    return docs.select(id_col, F.inline(F.arrow_udf(cut, PIECE_DDL)(F.col(text_col))))


def pack(pieces: DataFrame, size: int, id_col: str = "doc_id") -> DataFrame:
    """`pieces` with sequence_id and offset: no sequence exceeds `size`, and each is filled without gaps from 0.

    `pieces` needs the columns piece, start, length (1 to `size`) and ids_crc32.
    Repeated rows are separate pieces; null ids stay; an empty table stays empty.
    """
    spark = pieces.sparkSession
    counts = np.zeros(size + 1, dtype=np.int64)
    for row in pieces.groupBy("length").count().collect():  # at most `size` rows
        counts[row["length"]] = row["count"]
    places, used, next_id = [], np.zeros(size + 1, dtype=np.int64), 0
    for lengths, repeats in plan(counts):
        offset = 0
        for n in lengths:
            places.append((n, used[n], used[n] + repeats, next_id - used[n], offset))
            used[n] += repeats
            offset += n
        next_id += repeats
    table = spark.createDataFrame(pd.DataFrame(np.array(places, dtype=np.int64).reshape(-1, 5),
                                               columns=["length", "low", "high", "shift", "offset"]),
                                  "length long, low long, high long, shift long, offset long")

    # Number the pieces of each length: within a chunk by a window, across chunks by the chunks' sizes.
    chunks = 16 + int(counts.sum()) // CHUNK_ROWS
    row = pieces.withColumn("chunk", F.pmod(F.xxhash64(id_col, "piece", "ids_crc32"), F.lit(chunks)))
    before = Window.partitionBy("length").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (row.groupBy("length", "chunk").count()
             .select("length", "chunk", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier")))
    in_chunk = Window.partitionBy("length", "chunk").orderBy(id_col, "piece", "ids_crc32")
    numbered = (row.withColumn("own", F.row_number().over(in_chunk)).join(sizes, ["length", "chunk"])
                .withColumn("number", F.col("earlier") + F.col("own") - 1))
    return (numbered.join(F.broadcast(table), "length").where("number >= low AND number < high")
            .select(id_col, "piece", "start", "length", "ids_crc32", (F.col("shift") + F.col("number")).alias("sequence_id"), "offset"))


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 0, size: int = 2048, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Every document's token pieces and their places in packed sequences. A null text has the end id only."""
    return pack(stored(token_pieces(docs, tokenizer_path, end_id, size, id_col, text_col), "token-pieces"), size, id_col)


def pack_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
