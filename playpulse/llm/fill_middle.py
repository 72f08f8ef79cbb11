"""Fill-in-the-middle training texts: a document cut in three, its middle moved to the end.

Cuts fall between words. The places where a document may be cut are kept as a
compressed set of offsets: containers of 65,536 offsets each, stored as a list,
a bitmap or runs, whichever is smallest, with cumulative counts. The cut after
n words is the set's n-th member: a search among the counts finds the
container, a look inside it the offset.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playpulse.llm.scratch import read_table
from playpulse.llm.words import NOT_SPACE, chunks, find_words

SPAN = 1 << 16  # offsets that one container covers
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"


@dataclass
class ListContainer:
    """The offsets themselves: two bytes each."""

    offsets: np.ndarray

    def select(self, n: int) -> int:
        return int(self.offsets[n])


@dataclass
class BitmapContainer:
    """One bit for each possible offset, and the number of members before each byte."""

    bits: np.ndarray
    before: np.ndarray

    def select(self, n: int) -> int:
        byte = int(np.searchsorted(self.before, n, "right")) - 1
        inside = np.flatnonzero(np.unpackbits(self.bits[byte: byte + 1], bitorder="little"))
        return 8 * byte + int(inside[n - self.before[byte]])


@dataclass
class RunContainer:
    """First offsets of runs of consecutive offsets, and the number of members before each run."""

    starts: np.ndarray
    before: np.ndarray

    def select(self, n: int) -> int:
        run = int(np.searchsorted(self.before, n, "right")) - 1
        return int(self.starts[run]) + n - int(self.before[run])


def container(offsets: np.ndarray) -> ListContainer | BitmapContainer | RunContainer:
    """The smallest container for ascending offsets below SPAN."""
    first_of_run = np.flatnonzero(np.diff(offsets, prepend=-2) != 1)
    if 2 * len(first_of_run) < min(len(offsets), SPAN // 16):
        return RunContainer(offsets[first_of_run].astype(np.uint16), first_of_run)
    if len(offsets) <= SPAN // 16:
        return ListContainer(offsets.astype(np.uint16))
    present = np.zeros(SPAN, dtype=bool)
    present[offsets] = True
    counts = np.add.reduceat(present, np.arange(0, SPAN, 8), dtype=np.int64)
    return BitmapContainer(np.packbits(present, bitorder="little"), np.cumsum(counts) - counts)


class BoundarySet:
    """A set of offsets from which the n-th smallest can be had quickly."""

    def __init__(self, offsets: np.ndarray):
        """`offsets` ascend and don't repeat."""
        high = offsets // SPAN
        starts = np.flatnonzero(np.diff(high, prepend=-1))
        self.high = high[starts]
        self.before = starts
        self.containers = [container(part % SPAN) for part in np.split(offsets, starts[1:])] if len(offsets) else []
        self.size = len(offsets)

    def select(self, n: int) -> int:
        """The n-th smallest offset, counted from 0."""
        at = int(np.searchsorted(self.before, n, "right")) - 1
        return SPAN * int(self.high[at]) + self.containers[at].select(n - int(self.before[at]))


def _boundaries(column: pa.Array, characters: bool):
    """(bytes, offsets after which it may be cut) of each text; the last offset is the text's end."""
    for _, data, offsets in chunks(column):
        starts_character = (data & 0xC0) != 0x80
        if characters:
            ends = np.flatnonzero(np.append(starts_character[1:], True)) + 1 if len(data) else np.zeros(0, np.int64)
            bounds = np.searchsorted(ends, offsets, "right")
        else:
            words = find_words(data, offsets, NOT_SPACE)
            ends, bounds = words.ends, words.bounds
        for d in range(len(offsets) - 1):
            own, size = ends[bounds[d]: bounds[d + 1]] - offsets[d], offsets[d + 1] - offsets[d]
            if size and (not len(own) or own[-1] != size):
                own = np.append(own, size)  # white space after the last word is a unit of its own
            yield starts_character[offsets[d]: offsets[d + 1]], own


def cut_places(text: Column, first: Column, second: Column, characters: bool = False) -> Column:
    """struct(n, prefix_chars, middle_chars): the units of a text, and how many characters the two cuts leave.

    A unit is a word with the white space before it (white space at the end is one more),
    or with `characters` a single character. The cuts fall after `first` and `second`
    units, both taken modulo n + 1, the smaller one first.
    """
    kind = pa.struct([("n", pa.int64()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64())])

    def find(texts: pa.Array, firsts: pa.Array, seconds: pa.Array) -> pa.Array:
        out = []
        for (starts_character, ends), *drawn in zip(_boundaries(texts, characters), firsts.to_pylist(), seconds.to_pylist()):
            places = BoundarySet(ends)
            low, high = (places.select(units - 1) if units else 0 for units in sorted(x % (places.size + 1) for x in drawn))
            out.append((places.size, int(np.count_nonzero(starts_character[:low])), int(np.count_nonzero(starts_character[low:high]))))
        return pa.array([dict(zip(("n", "prefix_chars", "middle_chars"), row)) for row in out], kind)

    cut = F.arrow_udf(find, "struct<n:long,prefix_chars:long,middle_chars:long>").asNondeterministic()  # so that it runs once a text
    return cut(text, first, second)


def draws(id_col: str, seed: int) -> list[Column]:
    """Four numbers below 2**32 that depend on nothing but the seed and the document's id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(docs: DataFrame, rate: int = 50, suffix_first: int = 80, seed: int = 42, text_col: str = "text",
                   id_col: str = "doc_id", characters: bool = False) -> DataFrame:
    """All rows and columns of `docs`, and `fim`: struct(n, form, prefix_chars, middle_chars, output).

    About `rate` percent of the texts are cut at two random places, and of those
    `suffix_first` percent are written `<S>`suffix`<P>`prefix`<M>`middle (form spm), the
    others `<P>`prefix`<S>`suffix`<M>`middle (psm). The rest stay as they are (plain, with
    null in both lengths), and so do empty texts and texts that hold a marker. A null text is
    an empty one. What happens to a document follows from its id alone: documents that repeat an
    id are drawn alike, as are all without one. A column already called `fim` is replaced.
    """
    first, second, form_draw, order_draw = draws(id_col, seed)
    text = F.coalesce(F.col(text_col), F.lit(""))
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    form = (F.when((text == "") | marked | (form_draw % 100 >= rate), PLAIN)
            .when(order_draw % 100 < suffix_first, SUFFIX_FIRST).otherwise(PREFIX_FIRST))
    cut = docs.withColumn("fim", F.struct(cut_places(text, first, second, characters).alias("cut"), form.alias("form")))
    first_cut, length = F.col("fim.cut.prefix_chars").cast("int"), F.col("fim.cut.middle_chars").cast("int")
    prefix, middle = F.substring(text, F.lit(1), first_cut), F.substring(text, first_cut + 1, length)
    suffix = F.substring(text, first_cut + length + 1, F.length(text))
    output = (F.when(F.col("fim.form") == PLAIN, text)
              .when(F.col("fim.form") == PREFIX_FIRST, F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
              .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)))
    is_cut = F.col("fim.form") != PLAIN
    return cut.withColumn("fim", F.struct(
        F.col("fim.cut.n").alias("n"), F.col("fim.form").alias("form"), F.when(is_cut, F.col("fim.cut.prefix_chars")).alias("prefix_chars"),
        F.when(is_cut, F.col("fim.cut.middle_chars")).alias("middle_chars"), output.alias("output")))


def restore(output: Column, form: Column) -> Column:
    """The text from which `fill_in_middle` made an output of the given form."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (F.when(form == PLAIN, output).when(form == PREFIX_FIRST, F.concat(parts[1], parts[3], parts[2]))
            .otherwise(F.concat(parts[2], parts[3], parts[1])))


def fill_in_middle_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each document was cut, with digests of what was written and of the text restored from it."""
    fim = fill_in_middle(read_table(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", "fim.*")
    return fim.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
