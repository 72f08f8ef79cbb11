"""Ranked lexical search, reversed: documents stream past an index of the searched items.

The items are few and the documents many, so the index is built over the items'
terms and shared with all tasks, in blocks of bounded size. Each task counts the
terms of its documents, adds up the scores of all items that hold them, and keeps
the best documents of each item in a heap of fixed size. The tasks' heaps are
then merged. No posting list of the documents is ever built or shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from heapq import heappush, heappushpop

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playpulse.llm.scratch import read_table, stored
from playpulse.llm.words import LETTERS_DIGITS, chunks, find_words

BLOCK_BYTES = 16 << 20  # item texts indexed and shared at once
CELLS = 1 << 21  # scores held at once while documents are compared with the items of a block
MERGE_GROUPS = 64  # heaps are merged in two steps, the first by so many groups of documents


@dataclass
class ItemIndex:
    """Inverted index of one block of items: term t stands in items[bounds[t]:bounds[t + 1]], `times` often in each."""

    terms: np.ndarray
    bounds: np.ndarray
    items: np.ndarray
    times: np.ndarray
    n_items: int

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of those words that are terms of an item, and the terms' numbers."""
        if not len(self.terms):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        number = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        places = np.flatnonzero(self.terms[number] == hashes)
        return places, number[places]


def index_items(texts: list[str | None]) -> ItemIndex:
    """The index of all words of the given texts; a null text has none."""
    words, owners, first = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    for rows, data, offsets in chunks(pa.array(texts, pa.string())):
        found = find_words(data, offsets, LETTERS_DIGITS)
        words.append(found.hashes())
        owners.append(np.repeat(np.arange(rows.start, rows.stop), np.diff(found.bounds)))
    terms, term = np.unique(np.concatenate(words), return_inverse=True)
    pairs, times = np.unique(term * max(len(texts), 1) + np.concatenate(owners), return_counts=True)
    owner_term, items = np.divmod(pairs, max(len(texts), 1))
    return ItemIndex(terms, np.searchsorted(owner_term, np.arange(len(terms) + 1)), items, times.astype(np.int64), len(texts))


def _term_counts(index: ItemIndex, column: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Of runs of documents: (rows, words in each, and which document holds which term how often)."""
    for rows, data, offsets in chunks(column):
        words = find_words(data, offsets, LETTERS_DIGITS)
        places, term = index.find(words.hashes())
        doc = np.searchsorted(words.bounds, places, "right") - 1
        pairs, times = np.unique(doc * max(len(index.terms), 1) + term, return_counts=True)
        held_by, held = np.divmod(pairs, max(len(index.terms), 1))
        yield rows, np.diff(words.bounds), held_by, held, times.astype(np.int64)


def corpus_statistics(docs: DataFrame, index: ItemIndex, text_col: str) -> tuple[int, int, np.ndarray]:
    """(documents with a word, words in all of them, documents that hold each term of the index)."""
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        held_in, n_docs, n_words = np.zeros(len(own.terms), np.int64), 0, 0
        for batch in batches:
            for _, sizes, _, held, _ in _term_counts(own, batch.column(0)):
                n_docs, n_words = n_docs + int(np.count_nonzero(sizes)), n_words + int(sizes.sum())
                held_in += np.bincount(held, minlength=len(held_in))
        some = np.flatnonzero(held_in)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([[-1], some])), pa.array(np.concatenate([[n_docs], held_in[some]])),
                                          pa.array(np.concatenate([[n_words], np.zeros(len(some), np.int64)]))], ["term", "docs", "words"])

    found = (docs.select(text_col).mapInArrow(count, "term long, docs long, words long")
             .groupBy("term").agg(F.sum("docs").alias("docs"), F.sum("words").alias("words")).collect())
    held_in, n_docs, n_words = np.zeros(len(index.terms), np.int64), 0, 0
    for row in found:
        if row["term"] < 0:
            n_docs, n_words = row["docs"], row["words"]
        else:
            held_in[row["term"]] = row["docs"]
    return n_docs, n_words, held_in


class TopDocuments:
    """The highest-scoring documents of each item, in heaps of at most `size`; of equal scores the smaller id is better."""

    def __init__(self, n_items: int, size: int):
        self.heaps: list[list] = [[] for _ in range(n_items)]
        self.least = np.ones(n_items, np.int64)  # the score below which a document can't enter
        self.size = size

    def add(self, ids: list, scores: np.ndarray) -> None:
        """Offer documents, one a row of `scores`, to all items."""
        rows, items = np.nonzero(scores >= self.least)
        for row, item, score in zip(rows.tolist(), items.tolist(), scores[rows, items].tolist()):
            heap, entry = self.heaps[item], (score, -math.inf if ids[row] is None else -ids[row])
            if len(heap) < self.size:
                heappush(heap, entry)
            else:
                heappushpop(heap, entry)
            if len(heap) == self.size:
                self.least[item] = heap[0][0]

    def rows(self) -> pa.RecordBatch:
        found = [(item, None if entry[1] == -math.inf else -entry[1], entry[0]) for item, heap in enumerate(self.heaps) for entry in heap]
        return pa.RecordBatch.from_arrays([pa.array([row[i] for row in found], pa.int64()) for i in range(3)], ["item", "doc_id", "score"])


def best_documents(docs: DataFrame, texts: list[str | None], k: int, text_col: str, id_col: str) -> DataFrame:
    """(item, doc_id, score): each task's best documents for each text, named by its place in the list."""
    index = index_items(texts)
    n_docs, n_words, held_in = corpus_statistics(docs, index, text_col)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in held_in], np.int64)
    shared = docs.sparkSession.sparkContext.broadcast((index, weights))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, weight = shared.value
        best, at_once = TopDocuments(own.n_items, k), max(1, CELLS // max(own.n_items, 1))
        for batch in batches:
            ids = batch.column(1).to_pylist()
            for rows, sizes, doc, term, times in _term_counts(own, batch.column(0)):
                length = np.array([25 + 75 * n * n_docs // max(n_words, 1) for n in sizes.tolist()], np.int64)
                gain = weight[term] * ((1_000_000_000 * times) // (1000 * times + 8 * length[doc]))
                for first in range(0, len(sizes), at_once):
                    last = min(first + at_once, len(sizes))
                    low, high = np.searchsorted(doc, [first, last])
                    posts = own.bounds[term[low:high] + 1] - own.bounds[term[low:high]]
                    source = np.repeat(np.arange(low, high), posts)
                    post = np.arange(len(source)) + np.repeat(own.bounds[term[low:high]] - np.cumsum(posts) + posts, posts)
                    scores = np.zeros((last - first) * own.n_items, np.int64)
                    np.add.at(scores, (doc[source] - first) * own.n_items + own.items[post], gain[source] * own.times[post])
                    best.add(ids[rows.start + first: rows.start + last], scores.reshape(last - first, own.n_items))
        yield best.rows()

    return docs.select(text_col, F.col(id_col).cast("long")).mapInArrow(score, "item long, doc_id long, score long")


def item_blocks(items: DataFrame, item_col: str, text_col: str) -> Iterator[tuple[list, list[str | None]]]:
    """The items in blocks of about BLOCK_BYTES of text: (ids, texts). A longer text is a block of its own."""
    ids, texts, size = [], [], 0
    for row in items.select(item_col, text_col).toLocalIterator():
        own = 4 * len(row[1] or "") + 64
        if ids and size + own > BLOCK_BYTES:
            yield ids, texts
            ids, texts, size = [], [], 0
        ids.append(row[0])
        texts.append(row[1])
        size += own
    if ids:
        yield ids, texts


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, text_col: str = "text", id_col: str = "doc_id",
                   item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(item_id, rank, doc_id, score): the k documents of `docs` that answer each item best.

    Words are runs of letters and digits, A-Z read as a-z. A word's weight falls with the
    number of documents that hold it, and its repeats count less and less, the sooner the
    shorter the document is against the mean. Scores are whole numbers, so the ranking
    doesn't depend on how the rows are dealt; of equal scores the smaller id comes first.

    The id column holds whole numbers; documents without an id come last among equals.
    Null and empty texts match nothing, an item without a match has no row. Repeated
    documents are ranked each, and so are repeated items, under their common id. The
    documents are read twice for each block of items. Other columns are ignored.
    """
    spark = docs.sparkSession
    kind = items.schema[item_col].dataType.simpleString()
    ranked = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    best_first = [F.desc("score"), F.asc_nulls_last("doc_id")]
    for ids, texts in item_blocks(items, item_col, item_text_col):
        # Each task gives up to k rows an item, so a large table's heaps are first merged within groups of documents.
        best = best_documents(docs, texts, k, text_col, id_col).withColumn("group", F.pmod(F.xxhash64("doc_id"), F.lit(MERGE_GROUPS)))
        for keys in (["item", "group"], ["item"]):
            best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*best_first))).where(F.col("rank") <= k)
        names = spark.createDataFrame(list(enumerate(ids)), f"item long, item_id {kind}")
        ranked = ranked.unionByName(stored(best.join(names, "item").select("item_id", "rank", "doc_id", "score"), "ranked-documents"))
    return ranked


def rank_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
