"""Quality rules whose limits follow each language and source.

Text measures are summarised in mergeable quantile sketches per language and
source; a document is dropped when a measure lies far outside its group's own
range. Fixed rules for very short and very repetitive texts come first.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playpulse.llm.scratch import read_table, stored
from playpulse.llm.words import NOT_SPACE, chunks, find_words, shingles

WINDOW = 8  # words of a window whose repetition counts
SYMBOLS = "#*$%&|<>"
SCALE = 10_000  # measures are sketched in steps of one ten-thousandth
#: Measures with an upper limit, each of which grows as a text gets worse, and how far
#: above its group's upper quartile the limit lies at least.
MEASURES = {
    "symbol_share": 0.05,
    "dup_line_share": 0.3,
    "repeat_word_share": 0.2,
    "mean_word_chars": 5,
}
HALF_OWN = 200  # documents of a group whose limits lie halfway between its own and its language's

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[[ord(c) for c in SYMBOLS]] = True
_CONTINUES = np.zeros(256, dtype=bool)  # bytes that continue a UTF-8 character
_CONTINUES[0x80:0xC0] = True

_FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")


def _sum_by_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])


def _repeated_words(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Words of each text that lie in an 8-word window found more than once in it."""
    runs, run_bounds = shingles(hashes, bounds, WINDOW)
    out = np.zeros(len(bounds) - 1, dtype=np.int64)
    for d in np.flatnonzero(np.diff(bounds) > WINDOW):
        own = runs[run_bounds[d]: run_bounds[d + 1]]
        order = np.argsort(own, kind="stable")
        same = own[order][1:] == own[order][:-1]
        if same.any():
            covered = np.zeros(len(own) + WINDOW, dtype=np.int64)
            repeated = np.zeros(len(own), dtype=bool)
            repeated[order[1:][same]] = repeated[order[:-1][same]] = True
            covered[:-WINDOW] += repeated
            covered[WINDOW:] -= repeated
            out[d] = np.count_nonzero(np.cumsum(covered))
    return out


def _repeated_lines(text: bytes) -> tuple[int, int]:
    lines = [x for x in text.split(b"\n") if x.strip(b" \t\n\v\f\r")]
    return len(lines) - len(set(lines)), len(lines)


def _measure(texts: pa.Array) -> pa.Array:
    columns: dict[str, list] = {name: [] for name in _FIELDS}
    for _, data, offsets in chunks(texts):
        words = find_words(data, offsets, NOT_SPACE)
        columns["n_words"].append(np.diff(words.bounds))
        columns["word_chars"].append(_sum_by_text(NOT_SPACE[data] & ~_CONTINUES[data], offsets))
        columns["n_symbols"].append(_sum_by_text(_SYMBOL[data], offsets))
        columns["n_repeat_words"].append(_repeated_words(words.hashes(cased=True), words.bounds))
        raw = data.tobytes()
        lines = np.array([_repeated_lines(raw[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]).reshape(-1, 2)
        columns["n_dup_lines"].append(lines[:, 0])
        columns["n_lines"].append(lines[:, 1])
    arrays = [pa.array(np.concatenate(v).astype(np.int64) if v else [], pa.int64()) for v in columns.values()]
    return pa.StructArray.from_arrays(arrays, names=list(columns))


def measure_texts(text: Column) -> Column:
    """Struct of the counts the rules need, over the whole text; a null text counts as empty."""
    def measure(texts: pa.Array) -> pa.Array:
        return _measure(texts)

    return F.arrow_udf(measure, "struct<" + ",".join(f"{f}:long" for f in _FIELDS) + ">")(text)


def _shares(df: DataFrame) -> DataFrame:
    words = F.greatest(F.col("n_words"), F.lit(1))
    share = lambda part, whole: F.round(SCALE * part / whole).cast("long")
    return (df.withColumn("symbol_share", share(F.col("n_symbols"), F.greatest("word_chars", F.lit(1))))
            .withColumn("dup_line_share", share(F.col("n_dup_lines"), F.greatest("n_lines", F.lit(1))))
            .withColumn("repeat_word_share", share(F.col("n_repeat_words"), words))
            .withColumn("mean_word_chars", share(F.col("word_chars"), words)))


def adaptive_limits(measured: DataFrame, spread: float = 6.0) -> DataFrame:
    """(limit_lang, limit_source, <measure>_limit...) from quantile sketches.

    A limit is the group's upper quartile plus `spread` times the distance between
    median and upper quartile, and at least the measure's margin above the quartile, so that
    groups with hardly any variation keep their ordinary documents. The smaller a group, the
    more its language's limits count, which come from the merged sketches of all its sources.
    """
    groups = measured.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_bigint(m).alias(m) for m in MEASURES])
    groups = stored(groups, "quality-sketches")
    languages = groups.groupBy("lang").agg(*[F.kll_merge_agg_bigint(m).alias(f"all_{m}") for m in MEASURES])

    def limit(name: str) -> Column:
        both = []
        for sketch in (name, f"all_{name}"):
            middle, upper = (F.kll_sketch_get_quantile_bigint(sketch, F.lit(q)) for q in (0.5, 0.75))
            both.append(upper + F.greatest(spread * (upper - middle), F.lit(MEASURES[name] * SCALE)))
        return (F.col("n") * both[0] + HALF_OWN * both[1]) / (F.col("n") + HALF_OWN)

    languages = languages.withColumnRenamed("lang", "all_lang")
    return groups.join(languages, F.col("lang").eqNullSafe(F.col("all_lang"))).select(
        F.col("lang").alias("limit_lang"), F.col("source").alias("limit_source"),
        *[limit(m).alias(f"{m}_limit") for m in MEASURES])


def apply_quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                        source_col: str = "source", min_words: int = 20, max_repeated: int = 30) -> DataFrame:
    """Measures and verdict of every row: (id, counts, base_failed, failed_measures, kept).

    `base_failed`: under `min_words` words, or over `max_repeated` percent of words in
    repeated windows. `failed_measures` names measures beyond the group's limits.
    Null languages and sources form groups of their own; null texts count as
    empty and fail. Repeated rows each get a verdict; an empty table gives an empty result.
    """
    measured = stored(_shares(docs.select(F.col(id_col), F.col(lang_col).alias("lang"), F.col(source_col).alias("source"),
                                          measure_texts(F.col(text_col)).alias("m"))
                              .select(id_col, "lang", "source", "m.*")), "quality-measures")
    limits = adaptive_limits(measured)
    base_failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    beyond = F.filter(F.array(*[F.when(F.col(m) > F.col(f"{m}_limit"), F.lit(m)) for m in MEASURES]), lambda m: m.isNotNull())
    same = F.col("lang").eqNullSafe(F.col("limit_lang")) & F.col("source").eqNullSafe(F.col("limit_source"))
    return (measured.join(limits, same).select(
        id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), beyond.alias("failed_measures"))
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_measures") == 0)))


def judge_document_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdicts of all documents."""
    return apply_quality_rules(read_table(spark, tables_dir, "documents"))
