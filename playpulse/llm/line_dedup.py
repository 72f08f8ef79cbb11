"""Removes repeated runs of lines from a corpus, keeping the first copy.

The corpus is read as sequences of line ids. Distributed prefix doubling ranks
the suffixes of these sequences by their first 1, 2, 4, ... lines: the ranks of
one step, taken at a line and a step further, are sorted to give the next. Runs
of equal rank are the intervals of the suffix array whose suffixes share that
many lines. Two overlapping ranks name a run of any length, so every run of
enough words that occurs again is found, and together such runs cover the maximal
repeated ones. Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playpulse.llm.scratch import read_table, stored

DOC = ["doc", "text_hash"]


def _ranked(keys: DataFrame, columns: list[str]) -> DataFrame:
    """Keys in sorted order with increasing ranks; stored, so that a rank never changes."""
    return stored(keys.orderBy(*columns).withColumn("rank", F.monotonically_increasing_id()), "suffix-ranks")


def _repeated(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")


def _text_hash(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def line_sequences(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per line that holds a word: its place among these, its line number, words and 128-bit id."""
    lines = F.transform(F.split(F.col(text_col), "\n"), lambda x, i: F.struct(i.alias("line"), F.trim(x).alias("t")))
    row = (docs.select(F.col(id_col).alias("doc"), _text_hash(F.col(text_col)).alias("text_hash"),
                       F.posexplode(F.filter(lines, lambda x: x["t"] != "")).alias("place", "x")))
    return row.select(*DOC, "place", "x.line", F.regexp_count("x.t", F.lit(r"\S+")).alias("words"),
                      F.xxhash64("x.t").alias("id_a"), F.xxhash64(F.lit(1), "x.t").alias("id_b")).where("words > 0")


def _shortest_runs(lines: DataFrame, min_words: int) -> DataFrame:
    """For each line, the shortest runs of at least `min_words` words that start or end with it.

    Only repeated lines take part, and runs don't cross the gaps between them. Any
    run of enough words is covered by such runs inside it.
    """
    stretch = Window.partitionBy(*DOC, "stretch")
    rows = (lines.withColumn("stretch", F.col("place") - F.row_number().over(Window.partitionBy(*DOC).orderBy("place")))
            .withColumn("after", F.sum("words").over(stretch.orderBy("place")))
            .withColumn("before", F.col("after") - F.col("words")))
    from_end = stretch.orderBy(-F.col("before")).rangeBetween(Window.unboundedPreceding, -min_words)
    from_start = stretch.orderBy("after").rangeBetween(Window.unboundedPreceding, -min_words)
    rows = (rows.withColumn("total", F.max("after").over(stretch))
            .withColumn("first_place", F.min("place").over(stretch)).withColumn("last_place", F.max("place").over(stretch))
            .withColumn("run_end", F.coalesce(F.min("place").over(from_end) - 1, F.when(
                F.col("total") - F.col("before") >= min_words, F.col("last_place"))))
            .withColumn("run_start", F.coalesce(F.max("place").over(from_start) + 1, F.when(
                F.col("after") >= min_words, F.col("first_place")))))
    runs = F.array(F.struct(F.col("place").alias("start"), F.col("run_end").alias("end")),
                   F.struct(F.col("run_start").alias("start"), F.col("place").alias("end")))
    return (rows.select(*DOC, F.explode(runs).alias("run")).select(*DOC, "run.start", "run.end")
            .where("start IS NOT NULL AND end IS NOT NULL").distinct())


def repeated_runs(docs: DataFrame, min_words: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc, text_hash, first_line, last_line) of every stretch of lines to remove.

    Copies are ordered by document id, then by place; all but the first go.
    """
    all_lines = stored(line_sequences(docs, id_col, text_col), "lines")
    ids = _ranked(_repeated(all_lines, ["id_a", "id_b"]), ["id_a", "id_b"])
    lines = stored(all_lines.join(ids, ["id_a", "id_b"]).select(*DOC, "place", "line", "words", F.col("rank").alias("rank_0"))
                   .distinct(), "repeated-lines")
    runs = stored(_shortest_runs(lines, min_words), "line-runs")
    longest = runs.agg(F.max(F.col("end") - F.col("start") + 1)).first()[0]
    if longest is None:
        return runs.select(*DOC, F.col("start").alias("first_line"), F.col("end").alias("last_line"))

    step, size = 0, 1
    while 2 * size <= longest:
        ahead = F.min(f"rank_{step}").over(Window.partitionBy(*DOC).orderBy("place").rangeBetween(size, size))
        pairs = lines.withColumn("ahead", ahead)
        names = _ranked(_repeated(pairs.where("ahead IS NOT NULL"), [f"rank_{step}", "ahead"]), [f"rank_{step}", "ahead"])
        step, size = step + 1, 2 * size
        lines = stored(pairs.join(names.withColumnRenamed("rank", f"rank_{step}"), [f"rank_{step - 1}", "ahead"], "left")
                       .drop("ahead"), "line-ranks")

    # A run of n lines is named by the ranks of its first and its last 2^k lines, 2^k <= n < 2^(k+1).
    length = F.col("end") - F.col("start") + 1
    level = F.floor(F.log2(length.cast("double") + 0.5)).cast("int")
    runs = runs.withColumn("length", length).withColumn("level", level).withColumn(
        "tail", (F.col("end") + 1 - F.pow(F.lit(2), F.col("level"))).cast("int"))
    ranks = lines.select(*DOC, "place", "line", F.array(*[F.col(f"rank_{k}") for k in range(step + 1)]).alias("ranks"))
    for side in ("start", "tail", "end"):
        own = ranks.select(*[F.col(c).alias(f"{side}_{c}") for c in ranks.columns])
        runs = runs.join(own, F.col("doc").eqNullSafe(F.col(f"{side}_doc")) & (F.col("text_hash") == F.col(f"{side}_text_hash"))
                         & (F.col(side) == F.col(f"{side}_place")))
    named = runs.select(*DOC, "start", "length", F.get("start_ranks", F.col("level")).alias("head_rank"),
                        F.get("tail_ranks", F.col("level")).alias("tail_rank"),
                        F.col("start_line").alias("first_line"), F.col("end_line").alias("last_line")).where(
        "head_rank IS NOT NULL AND tail_rank IS NOT NULL")
    named = stored(named, "named-runs")
    name = ["length", "head_rank", "tail_rank"]
    place = F.struct(*DOC, "start")
    first = named.groupBy(*name).agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    later = named.join(first, name).where(~place.eqNullSafe(F.col("first")))

    # Overlapping stretches become one.
    by_doc = Window.partitionBy(*DOC).orderBy("first_line", "last_line")
    reached = F.max("last_line").over(by_doc.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("first_line") <= reached + 1, 0).otherwise(1)
    return (later.withColumn("begins", begins).withColumn("part", F.sum("begins").over(by_doc))
            .groupBy(*DOC, "part").agg(F.min("first_line").alias("first_line"), F.max("last_line").alias("last_line"))
            .drop("part"))


def drop_repeated_runs(docs: DataFrame, min_words: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All rows of `docs`, later copies of repeated runs cut from their texts, and `removed_lines`, their number.

    A run is one or more whole lines with at least `min_words` words together; runs
    repeat within a document or across documents. Lines are compared without outer
    spaces; lines without a word never part a run. Null and empty texts stay as they are. Rows
    that repeat both id and text are one document: all get the same result. A column
    already called `removed_lines` is replaced. An empty table gives an empty result.
    """
    runs = (repeated_runs(docs, min_words, id_col, text_col).groupBy(*DOC)
            .agg(F.array_sort(F.collect_list(F.struct("first_line", "last_line"))).alias("runs")))
    lines = F.split(F.col(text_col), "\n")
    kept = F.filter(lines, lambda _, i: ~F.exists("r.runs", lambda r: (i >= r["first_line"]) & (i <= r["last_line"])))
    removed = F.aggregate("r.runs", F.lit(0), lambda n, r: n + r["last_line"] - r["first_line"] + 1)
    rest = [c for c in docs.columns if c != "removed_lines"]
    return (docs.select(*rest).alias("d").join(
        runs.alias("r"), F.col(f"d.{id_col}").eqNullSafe(F.col("r.doc"))
        & (_text_hash(F.col(f"d.{text_col}")) == F.col("r.text_hash")), "left")
        .select(*[F.when(F.col("r.runs").isNotNull(), F.array_join(kept, "\n")).otherwise(F.col(f"d.{c}")).alias(c)
                  if c == text_col else F.col(f"d.{c}") for c in rest],
                F.coalesce(removed, F.lit(0)).alias("removed_lines")))


def drop_repeated_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without later copies of repeated runs of lines."""
    return drop_repeated_runs(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
