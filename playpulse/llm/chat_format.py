"""Chat transcripts in one template, from tables of many layouts.

Layouts are recognised by fingerprint: the hash of the nested field paths that a
row fills. Each declared layout maps those fields to canonical turns. Turns are
then written in a template whose control strings are escaped inside texts, with
the spans a model is trained on. Everything is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

TURN_END = "</turn>"


@dataclass(frozen=True)
class Layout:
    """How rows that fill exactly these field paths, and any of the optional ones, become turns.

    `list_field`, `role_field` and `text_field` describe a list of messages;
    `turns` gives (role, fields joined by an empty line) for flat columns. With a
    `turn_field` each row is one turn of that number.
    """

    paths: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    turns: tuple[tuple[str, tuple[str, ...]], ...] = ()
    list_field: str = ""
    role_field: str = ""
    text_field: str = ""
    turn_field: str = ""

    def fields(self) -> set[str]:
        return {*self.paths, *self.optional}

    def fingerprints(self) -> list[Column]:
        """One for each choice of optional fields that a row may fill."""
        choices = (more for n in range(len(self.optional) + 1) for more in combinations(self.optional, n))
        return [fingerprint(F.array(*[F.lit(p) for p in sorted({*self.paths, *more})]).cast("array<string>")) for more in choices]


LAYOUTS = (
    Layout(optional=("role", "text", "turn"), role_field="role", text_field="text", turn_field="turn"),
    Layout(("messages.content", "messages.role"), list_field="messages", role_field="role", text_field="content"),
    Layout(("conversations.from", "conversations.value"), list_field="conversations", role_field="from", text_field="value"),
    Layout(("completion", "prompt"), turns=(("user", ("prompt",)), ("assistant", ("completion",)))),
    Layout(("prompt", "response"), turns=(("user", ("prompt",)), ("assistant", ("response",)))),
    Layout(("instruction", "output"), turns=(("user", ("instruction",)), ("assistant", ("output",)))),
    Layout(("input", "instruction", "output"), turns=(("user", ("instruction", "input")), ("assistant", ("output",)))),
    Layout(("prompt", "response", "system"),
           turns=(("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",)))),
)

#: Role names of other layouts and what they are called here.
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def field_paths(kind: DataType, prefix: str = "") -> list[str]:
    """Dotted paths of all leaf fields; a list's elements share the path of the list."""
    if isinstance(kind, ArrayType):
        return field_paths(kind.elementType, prefix)
    if isinstance(kind, StructType):
        return [path for f in kind.fields for path in field_paths(f.dataType, f"{prefix}.{f.name}" if prefix else f.name)]
    return [prefix]


def fingerprint(paths: Column) -> Column:
    """Hash of a sorted list of field paths."""
    return F.sha2(F.array_join(paths, "\n"), 256)


def _message_turn(layout: Layout) -> Callable[[Column], Column]:
    names = F.create_map(*[F.lit(x) for pair in ROLE_NAMES.items() for x in pair])

    def turn(message: Column) -> Column:
        role = message[layout.role_field].cast("string")
        return F.struct(F.coalesce(names[role], role).alias("role"), message[layout.text_field].cast("string").alias("text"))

    return turn


def _turns(layout: Layout) -> Column:
    """The turns of a row of this layout."""
    if layout.turn_field:
        return F.array(F.struct(F.col(layout.role_field).cast("string").alias("role"), F.col(layout.text_field).cast("string").alias("text")))
    if layout.list_field:
        return F.transform(F.col(layout.list_field), _message_turn(layout))
    return F.array(*[F.struct(F.lit(role).alias("role"),
                              F.array_join(F.filter(F.array(*[F.col(f).cast("string") for f in fields]), lambda t: t != ""), "\n\n").alias("text"))
                     for role, fields in layout.turns])


def to_turns(rows: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """(conv_id, turn, role, text) from rows that fill the fields of any declared layout.

    Only fields of layouts that the table has room for count; other columns are ignored, and a
    row's empty fields (null) don't belong to its fingerprint. Turns are numbered from 0 unless
    the layout numbers them. A row of no known layout, and one whose list of messages is empty,
    gives one row with null turn, role and text, so it can be found. Repeated rows stay, and
    rows without an id keep a null one. An empty table gives an empty result.
    """
    there = {p for p in field_paths(rows.schema) if p.partition(".")[0] != id_col}
    layouts = [layout for layout in LAYOUTS if layout.fields() <= there]
    counted = sorted({path for layout in layouts for path in layout.fields()})
    filled = F.filter(F.array(*[F.when(F.col(f"`{p.partition('.')[0]}`").isNotNull(), F.lit(p)) for p in counted])
                      if counted else F.array().cast("array<string>"), lambda p: p.isNotNull())
    turn_list, number = F.lit(None).cast("array<struct<role:string,text:string>>"), F.lit(None).cast("long")
    own = fingerprint(filled)
    for layout in layouts:
        fits = own.isin(*layout.fingerprints())
        turn_list = F.when(fits, _turns(layout)).otherwise(turn_list)
        if layout.turn_field:
            number = F.when(fits, F.col(layout.turn_field).cast("long")).otherwise(number)
    numbered = F.lit(False) if not any(layout.turn_field for layout in layouts) else own.isin(
        *[f for layout in layouts if layout.turn_field for f in layout.fingerprints()])
    return (rows.select(F.col(id_col).alias("conv_id"), numbered.alias("numbered"), number.alias("number"),
                        F.posexplode_outer(turn_list).alias("place", "message"))
            .select("conv_id", F.when(F.col("numbered"), F.col("number")).otherwise(F.col("place")).cast("long").alias("turn"),
                    F.col("message.role").alias("role"), F.col("message.text").alias("text")))


def escape(text: Column) -> Column:
    """Text in which no control string of the template can be read as one."""
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    marked = F.replace(doubled, F.lit("</"), F.lit("<\\/"))
    return F.replace(marked, F.lit("###"), F.lit("\\###"))


def unescape(text: Column) -> Column:
    """The text that `escape` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_turns(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """(conv_id, formatted, loss_spans) of each conversation, its turns in order.

    A turn is written `### role: text</turn>` and a line end. `loss_spans` lists
    start and length, in characters, of the trained role's texts in `formatted`.
    Null roles and texts count as empty. Rows of equal turn number are ordered by
    role and text, and repeated rows stay. An empty table gives an empty result.
    """
    role = F.coalesce(F.col("role"), F.lit(""))
    head = F.concat(F.lit("### "), F.replace(escape(role), F.lit(":"), F.lit("\\:")), F.lit(": "))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    written = turns.select("conv_id", "turn", role.alias("role"), F.coalesce(F.col("text"), F.lit("")).alias("text"),
                           head.alias("head")).withColumn("body", escape(F.col("text")))
    written = written.select(
        "conv_id", F.row_number().over(in_order).alias("place"),
        F.concat("head", "body", F.lit(TURN_END + "\n")).alias("segment"),
        F.when(role == trained_role, F.struct(
            (F.coalesce(F.sum(F.length("head") + F.length("body") + len(TURN_END) + 1).over(before), F.lit(0))
             + F.length("head")).alias("start"),
            F.length("body").cast("long").alias("length"))).alias("span"))
    return (written.groupBy("conv_id")
            .agg(F.array_sort(F.collect_list(F.struct("place", "segment", "span"))).alias("parts"))
            .select("conv_id", F.array_join(F.col("parts.segment"), "").alias("formatted"),
                    F.filter(F.col("parts.span"), lambda s: s.isNotNull()).alias("loss_spans")))


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns that a formatted conversation holds."""
    segments = F.split(formatted, TURN_END + "\n")
    # The template ends every turn, so what follows the last end is empty.
    return F.transform(F.slice(segments, 1, F.size(segments) - 1), lambda s: F.struct(
        unescape(F.regexp_extract(s, r"(?s)\A### ((?:[^\\:]|\\.)*+): ", 1)).alias("role"),
        unescape(F.regexp_replace(s, r"(?s)\A### (?:[^\\:]|\\.)*+: ", "")).alias("text")))


def trained_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss spans, as it was before escaping."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(
        F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def summarize_formatted(conversations: DataFrame) -> DataFrame:
    """Digests of what can be read back from formatted conversations, to verify stored transcripts."""
    turns = read_turns(F.col("formatted"))
    lines = F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    trained = trained_text(F.col("formatted"), F.col("loss_spans"))
    return conversations.select(
        "conv_id", F.size(turns).cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"), F.sha2(trained, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
