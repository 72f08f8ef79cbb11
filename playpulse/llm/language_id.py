"""Language identification by a string kernel.

The kernel of two texts is the share of letter n-grams of one to four bytes that
both contain (presence, not counts). Landmark texts turn it into a feature map
(Nyström), on which kernel ridge regression is fitted for each language against
the rest. Batches of texts are scored by matrix products.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playpulse.llm.scratch import read_table

N_GRAMS = (1, 2, 3, 4)
BUCKETS = 1 << 14  # n-grams are told apart by a hash of so many values
UNKNOWN = "und"

_NOT_WORDS = re.compile(r"[\W\d_]+")
_FACTORS = np.array([1, 0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], dtype=np.uint32)


def has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


def presence(text: str | None) -> np.ndarray:
    """Which n-gram buckets the whole text fills. Case, digits and punctuation don't count."""
    out = np.zeros(BUCKETS, dtype=np.float32)
    letters = np.frombuffer(f" {_NOT_WORDS.sub(' ', text or '').lower().strip()} ".encode(), dtype=np.uint8).astype(np.uint32)
    for n in N_GRAMS:
        if len(letters) < n:
            break
        code = np.full(len(letters) - n + 1, n, dtype=np.uint32)
        for j in range(n):
            code += (letters[j: j + len(code)] + np.uint32(1)) * _FACTORS[j]
            code ^= code >> np.uint32(15)
            code *= np.uint32(0x2C1B3C6D)
        out[code >> np.uint32(18)] = 1
    return out


@dataclass
class LanguageModel:
    languages: list[str]
    landmarks: np.ndarray  # BUCKETS x landmarks, each column of length 1
    weights: np.ndarray  # landmarks + 1 x languages; the last row is the constant

    def features(self, present: np.ndarray) -> np.ndarray:
        norms = np.sqrt(np.maximum(present.sum(axis=1, keepdims=True), 1))
        kernel = (present @ self.landmarks) / norms
        return np.hstack([kernel, np.ones((len(kernel), 1), dtype=np.float32)])

    def scores(self, present: np.ndarray) -> np.ndarray:
        """Probability-like scores of each language: regression values sharpened to sum to 1."""
        raw = 8 * (self.features(present) @ self.weights)
        raw = np.exp(raw - raw.max(axis=1, keepdims=True))
        return raw / raw.sum(axis=1, keepdims=True)


def fit(languages: list[str], present: np.ndarray, landmarks_per_language: int = 32, ridge: float = 1e-3) -> LanguageModel:
    """Kernel ridge regression over the Nyström features of the given texts."""
    labels = np.array(languages)
    names = sorted(set(languages))
    chosen = np.concatenate([np.flatnonzero(labels == name)[:landmarks_per_language] for name in names])
    landmarks = (present[chosen] / np.sqrt(np.maximum(present[chosen].sum(axis=1, keepdims=True), 1))).T
    among = landmarks.T @ landmarks
    values, vectors = np.linalg.eigh(among.astype(np.float64))
    whiten = vectors[:, values > 1e-6] / np.sqrt(values[values > 1e-6])
    model = LanguageModel(names, landmarks.astype(np.float32), np.zeros((0, 0)))
    kernel = model.features(present)
    mapped = np.hstack([kernel[:, :-1] @ whiten, kernel[:, -1:]])
    target = np.where(labels[:, None] == np.array(names)[None, :], 1.0, 0.0)
    # Rare languages count as much as common ones.
    share = np.array([1 / np.sum(labels == x) for x in languages])[:, None]
    solved = np.linalg.solve(mapped.T @ (mapped * share) + ridge * np.eye(mapped.shape[1]) / 10, mapped.T @ (target * share))
    model.weights = np.vstack([whiten @ solved[:-1], solved[-1:]]).astype(np.float32)
    return model


def train(labelled: DataFrame, texts_per_language: int = 400, text_col: str = "text", lang_col: str = "lang",
          id_col: str = "doc_id") -> LanguageModel:
    """A model from about `texts_per_language` rows of each language, chosen by a hash of id and text.

    That number bounds what training gathers, whatever the size of the table: the
    driver gets one bit per n-gram bucket of each chosen text. Rows without a
    language or a letter teach nothing. Without any usable row, every text is `und`.
    """
    usable = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    sizes = {r[0]: r[1] for r in usable.groupBy(lang_col).count().collect()}
    spread = F.pmod(F.xxhash64(F.col(id_col), F.col(text_col)), F.lit(1 << 30)) / (1 << 30)
    chosen = F.lit(False)
    for name, size in sizes.items():
        chosen = chosen | ((F.col(lang_col) == name) & (spread < min(1.0, texts_per_language / size)))

    def bits(texts: pa.Array) -> pa.Array:
        return pa.array([np.packbits(presence(t).astype(bool)).tobytes() if has_letter(t) else None
                         for t in texts.to_pylist()], pa.binary())

    rows = (usable.where(chosen).select(F.col(lang_col).alias("lang"), F.col(id_col).alias("id"),
                                        F.arrow_udf(bits, "binary").asNondeterministic()(F.col(text_col)).alias("bits"))
            .where("bits IS NOT NULL").collect())
    rows.sort(key=lambda r: (r["lang"], str(r["id"]), bytes(r["bits"])))
    if not rows:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros((1, 0), np.float32))
    present = np.stack([np.unpackbits(np.frombuffer(r["bits"], np.uint8)) for r in rows]).astype(np.float32)
    return fit([r["lang"] for r in rows], present)


def predictor(spark: SparkSession, model: LanguageModel) -> Callable[[Column], Column]:
    """A column function text -> struct(lang_pred, score); the model is broadcast once, its size fixed by its parameters."""
    shared = spark.sparkContext.broadcast(model)
    kind = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])

    def predict(texts: pa.Array) -> pa.Array:
        own, out = shared.value, []
        for at in range(0, len(texts), 128):
            batch = texts.slice(at, 128).to_pylist()
            readable = [i for i, t in enumerate(batch) if own.languages and has_letter(t)]
            found = [{"lang_pred": UNKNOWN, "score": 0.0} for _ in batch]
            if readable:
                scores = own.scores(np.stack([presence(batch[i]) for i in readable]))
                for i, best, row in zip(readable, scores.argmax(axis=1), scores):
                    found[i] = {"lang_pred": own.languages[best], "score": float(row[best])}
            out += found
        return pa.array(out, kind)

    # Called non-deterministic so that a filter on its result doesn't run it a second time.
    return F.arrow_udf(predict, "struct<lang_pred:string,score:double>").asNondeterministic()


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """All rows and columns of `docs` and one more, `language`: struct(lang_pred, score).

    Null texts and texts without a letter are `und` with score 0. Rows are neither
    moved nor dropped. A column already called `language` is replaced.
    """
    return docs.withColumn("language", predictor(docs.sparkSession, model)(F.col(text_col)))


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept apart from training, by the checksum of its id: about a third."""
    return F.crc32(F.col(id_col).cast("string")) % 3 == 1


def identify_document_languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages of all documents, learned from those that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = train(docs.where(~held_out()))
    return (identify_languages(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out().alias("held_out"), "language.lang_pred", "language.score"))
