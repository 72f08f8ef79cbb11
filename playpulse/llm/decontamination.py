"""Finds benchmark items inside training documents, edited copies included.

Runs of five words that a document shares with an item are seeds. They are
counted over all documents, and of an item's neighbouring runs only the rare ones
are joined, so that a common phrase brings no pair together that nothing rarer
does. Each joined text is then aligned with the item around the shared runs
(Smith-Waterman over words), and the alignment's score tells how much of the item
the text gives away.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playpulse.llm.scratch import read_table, stored
from playpulse.llm.words import LETTERS_DIGITS, chunks, find_words, shingles
from playpulse.operators.joins import broadcast_if_small

SEED_WORDS = 5
STRETCH = 5  # neighbouring runs on each side that a run is compared with
COMMON = 10  # a run so many times as frequent as its rarest neighbour is no seed
FILTER_BITS = 1 << 26  # of the filter that lets only likely seeds out of the documents; its size is fixed
ITEMS_PER_ROW = 1 << 12  # items aligned with one text at a time
MATCH, MISMATCH, GAP = 2, -1, -1

_LEAKS = pa.list_(pa.struct([("item", pa.int64()), ("score", pa.float64()), ("first_word", pa.int64()), ("last_word", pa.int64())]))
LEAKS_DDL = "array<struct<item:long,score:double,first_word:long,last_word:long>>"


def align(item: np.ndarray, window: np.ndarray) -> tuple[int, int]:
    """Best local alignment score of two word sequences, and the window place where it ends."""
    row = np.zeros(len(item) + 1, dtype=np.int64)
    slope = GAP * np.arange(len(item) + 1)
    best, end = 0, 0
    for j, word in enumerate(window):
        new = np.zeros_like(row)
        new[1:] = np.maximum(row[:-1] + np.where(item == word, MATCH, MISMATCH), row[1:] + GAP)
        row = np.maximum(np.maximum.accumulate(np.maximum(new, 0) - slope) + slope, 0)
        if (top := int(row.max())) > best:
            best, end = top, j
    return best, end


def _spread(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """All numbers of the ranges low:high, one range after another."""
    sizes = high - low
    return np.repeat(low - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _windows(lines: np.ndarray, size: int, n_words: int) -> list[list[int]]:
    """Stretches of a text around the places where an item would start; close ones become one."""
    slack, out = size // 3 + 2, []
    for line in lines.tolist():
        start, end = max(0, line - slack), min(n_words, line + size + slack)
        if out and start <= out[-1][1] and end - out[-1][0] <= 3 * size + slack:
            out[-1][1] = max(end, out[-1][1])
        elif not out or [start, end] != out[-1]:
            out.append([start, end])
    return out


def best_alignment(words: np.ndarray, target: np.ndarray, least: float) -> tuple[float, int, int] | None:
    """(score, first word, last word) of the place in a text that is most like an item, if it reaches the least score."""
    if np.isin(target, words).sum() < least * len(target):
        return None
    size = min(SEED_WORDS, len(target))
    runs, _ = shingles(words, np.array([0, len(words)]), size)
    own, _ = shingles(target, np.array([0, len(target)]), size)
    shared = np.flatnonzero(np.isin(runs, own))
    order = np.argsort(own, kind="stable")
    low, high = (np.searchsorted(own[order], runs[shared], side) for side in ("left", "right"))
    lines = np.unique(np.repeat(shared, high - low) - order[_spread(low, high)])
    found = []
    for start, end in _windows(lines, len(target), len(words)):
        if np.isin(target, words[start:end]).sum() < least * len(target):
            continue
        score, last = align(target, words[start:end])
        if score >= least * MATCH * len(target):
            _, back = align(target[::-1], words[start: start + last + 1][::-1])
            found.append((score / (MATCH * len(target)), start + last - back, start + last))
    return max(found, key=lambda x: (x[0], -x[1]), default=None)


def read_items(benchmark: DataFrame, item_col: str, text_col: str) -> DataFrame:
    """(item, item_id, n_words, words) of each row with a word: a number of its own, its id and the hashes of its words."""
    numbered = stored(benchmark.select(F.monotonically_increasing_id().alias("item"), F.col(item_col).alias("item_id"),
                                       F.col(text_col).alias("text")), "benchmark-items")

    def hash_words(texts: pa.Array) -> pa.Array:
        out = []
        for _, data, offsets in chunks(texts):
            words = find_words(data, offsets, LETTERS_DIGITS)
            hashes = words.hashes()
            out += [hashes[a:b].tobytes() for a, b in zip(words.bounds[:-1], words.bounds[1:])]
        return pa.array(out, pa.binary())

    words = F.arrow_udf(hash_words, "binary").asNondeterministic()(F.col("text"))
    found = numbered.select("item", "item_id", words.alias("words")).withColumn("n_words", F.octet_length("words") / 8)
    return stored(found.where("n_words > 0"), "benchmark-words")


def item_runs(items: DataFrame) -> DataFrame:
    """(item, place, run): hashes of all runs of five words of each item; a shorter item is one run."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, raw in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = np.frombuffer(raw, np.uint64)
                runs, _ = shingles(words, np.array([0, len(words)]), min(SEED_WORDS, len(words)))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(runs), item)), pa.array(np.arange(len(runs))), pa.array(runs.view(np.int64))],
                                                 ["item", "place", "run"])

    return stored(items.select("item", "words").mapInArrow(cut, "item long, place long, run long"), "benchmark-runs")


def run_filter(runs: DataFrame) -> np.ndarray:
    """A bitmap of FILTER_BITS bits with one set for each run; what it lets through still has to be joined."""
    place = F.pmod("run", F.lit(FILTER_BITS)) + 1
    parts = runs.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    size = 4096
    out = np.zeros(FILTER_BITS // 8, np.uint8)
    for part, bits in parts.collect():
        out[(part - 1) * size: part * size] = np.frombuffer(bits, np.uint8)
    return out


def shared_runs(texts: DataFrame, runs: DataFrame, sizes: list[int]) -> DataFrame:
    """(text_key, run) of all runs in `texts` (text_key, text) that may be an item's, each once a text."""
    shared = texts.sparkSession.sparkContext.broadcast(run_filter(runs))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for batch in batches:
            for rows, data, offsets in chunks(batch.column(1)):
                words = find_words(data, offsets, LETTERS_DIGITS)
                hashes = words.hashes()
                for size in sizes:
                    own, bounds = shingles(hashes, words.bounds, size)
                    low = own & np.uint64(FILTER_BITS - 1)
                    hits = np.flatnonzero((bits[low >> np.uint64(3)] >> (low & np.uint64(7)).astype(np.uint8)) & 1)
                    keys = batch.column(0).slice(rows.start).take(pa.array(np.searchsorted(bounds, hits, "right") - 1))
                    yield pa.RecordBatch.from_arrays([keys, pa.array(own[hits].view(np.int64))], ["text_key", "run"])

    return texts.mapInArrow(find, "text_key string, run long").distinct()


def rare_seeds(runs: DataFrame, hits: DataFrame) -> DataFrame:
    """(item, run): an item's runs that occur in a text and are not far more frequent there than a run next to them."""
    counted = runs.join(hits.groupBy("run").agg(F.count(F.lit(1)).alias("texts")), "run")
    near = Window.partitionBy("item").orderBy("place").rangeBetween(-STRETCH, STRETCH)
    return (counted.withColumn("least", F.min("texts").over(near)).where(F.col("texts") <= COMMON * F.col("least"))
            .select("item", "run").distinct())


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.6, text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text") -> DataFrame:
    """(text_key, leaks) of all distinct texts that hold an item; `text_key` is the text's MD5 digest.

    `leaks` lists (item_id, score, first_word, last_word), see `with_leaks`. Copies of a
    text share one row, so thousands of them cost no more than their reading.
    """
    items = read_items(benchmark, item_col, item_text_col)
    runs = item_runs(items)
    texts = docs.where(F.col(text_col).isNotNull()).select(F.md5(text_col).alias("text_key"), F.col(text_col).alias("text"))
    sizes = [r[0] for r in items.select(F.least(F.lit(SEED_WORDS), F.col("n_words").cast("int"))).distinct().collect()]
    hits = stored(shared_runs(texts, runs, sizes), "shared-runs")
    pairs = hits.join(rare_seeds(runs, hits), "run").select("text_key", "item").distinct()
    candidates = stored(pairs.join(broadcast_if_small(items.select("item", "words")), "item")
                        .groupBy("text_key", F.floor(F.col("item") / ITEMS_PER_ROW).alias("part"))
                        .agg(F.collect_list("item").alias("items"), F.collect_list("words").alias("words")), "leak-candidates")

    def score(column: pa.Array, numbers: pa.Array, targets: pa.Array) -> pa.Array:
        out, numbers, targets = [], numbers.to_pylist(), targets.to_pylist()
        for rows, data, offsets in chunks(column):
            words = find_words(data, offsets, LETTERS_DIGITS)
            hashes = words.hashes()
            for d, row in enumerate(range(rows.start, rows.stop)):
                own = hashes[words.bounds[d]: words.bounds[d + 1]]
                found = [(item, best_alignment(own, np.frombuffer(target, np.uint64), least)) for item, target in zip(numbers[row], targets[row])]
                out.append([dict(item=item, score=best[0], first_word=best[1], last_word=best[2]) for item, best in found if best])
        return pa.array(out, _LEAKS)

    aligned = F.arrow_udf(score, LEAKS_DDL).asNondeterministic()("text", "items", "words")
    found = (texts.join(broadcast_if_small(candidates), "text_key").select("text_key", F.explode(aligned).alias("leak")).distinct()
             .select("text_key", "leak.*").join(broadcast_if_small(items.select("item", "item_id")), "item"))
    return stored(found.groupBy("text_key").agg(F.array_sort(F.collect_list(F.struct("item_id", "score", "first_word", "last_word"))).alias("leaks")), "leaks")


def with_leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.6, text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text") -> DataFrame:
    """All rows and columns of `docs`, and `leaks`: list of (item_id, score, first_word, last_word).

    The score is the alignment's share of what a verbatim copy would reach: 1 for
    a copy, less 1.5 times the share of replaced words for an edited one. An edited copy is
    found if it keeps five words of the item in a row; an item of fewer words must
    stand in the text as it is. Items and texts that are null or hold no word match
    nothing. Repeated items are all listed. Documents are read twice. A column
    already called `leaks` is replaced. Without items or rows the lists or the result are empty.
    """
    leaks = find_leaks(docs, benchmark, least, text_col, item_col, item_text_col)
    none = F.array().cast(leaks.schema["leaks"].dataType)
    found = broadcast_if_small(leaks.select(F.col("text_key").alias("__text_key"), F.col("leaks").alias("__leaks")))
    joined = docs.join(found, F.md5(F.col(text_col)) == F.col("__text_key"), "left")
    return joined.withColumn("leaks", F.coalesce("__leaks", none)).drop("__text_key", "__leaks")


def find_benchmark_leaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, item_id, score, first_word, last_word) of every benchmark item found in a document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return with_leaks(docs, read_table(spark, tables_dir, "benchmark")).select("doc_id", F.inline("leaks"))
