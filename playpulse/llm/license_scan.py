"""License mentions in documents: exact phrases and notices with small edits.

Exact phrases are found by comparing word hashes. Notices are short license
texts that people retype and reflow. One with at most k edits still holds one of
its k + 1 parts unchanged, so an exact search for the parts locates candidates,
and the regex library's bounded-error matching verifies each and gives its span.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playpulse.llm.scratch import read_table
from playpulse.llm.words import LETTERS_DIGITS, chunks, find_words, word_hash

#: Words that must stand one after another, and the label they give.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

#: Short notices, in lower case, and the label they give.
NOTICES = {
    "permission is hereby granted, free of charge, to any person obtaining a copy": "mit-notice",
    "released under the mit license": "mit-notice",
    "licensed under the apache license, version 2.0": "apache-2.0-notice",
    "licensed under the gnu general public license": "gpl-notice",
    "redistribution and use in source and binary forms": "bsd-notice",
    "this source code form is subject to the terms of the mozilla public license": "mpl-notice",
    "licensed under cc by-nc 4.0": "cc-by-nc-notice",
    "licensed under a creative commons attribution": "cc-notice",
    "all rights reserved. no part of this": "proprietary-notice",
    "this program is free software: you can redistribute it and/or modify it under the terms of the gnu": "gpl-notice",
    "licensed under the gnu lesser general public license": "lgpl-notice",
    "permission to use, copy, modify, and/or distribute this software for any purpose with or without fee": "isc-notice",
    "distributed under the boost software license, version 1.0": "bsl-notice",
    "made available under the terms of the eclipse public license": "epl-notice",
    "this is free and unencumbered software released into the public domain": "unlicense-notice",
    "has waived all copyright and related or neighboring rights to this work": "cc0-notice",
}

EDIT_SHARE = 12  # one edit allowed for each so many characters of a notice


MAX_NOTICES = 10_000  # of a table of notices; every worker keeps them all


@dataclass(frozen=True)
class Notice:
    text: str
    label: str
    edits: int
    parts: tuple[str, ...]
    pattern: regex.Pattern


_UPPER_TO_LOWER = {i: i + 32 for i in range(0x41, 0x5B)}


def ascii_lower(text: str) -> str:
    return text.lower() if text.isascii() else text.translate(_UPPER_TO_LOWER)


_REFLOWED = regex.compile(r"\s{2,}|[^\S ]")


def read_notices(table: DataFrame, text_col: str = "notice", label_col: str = "label", limit: int = MAX_NOTICES) -> dict[str, str]:
    """Notices and their labels from a table, for `scan_licenses`.

    Case and the kind and length of white space don't matter. Rows without a text or a label are
    passed over; of several labels for one text the first in order stays. A table with more
    than `limit` notices is refused, as all of them go to every worker.
    """
    rows = (table.where(F.col(text_col).rlike(r"\S") & F.col(label_col).isNotNull())
            .groupBy(F.col(text_col).alias("notice")).agg(F.min(label_col).alias("label")).limit(limit + 1).collect())
    if len(rows) > limit:
        raise ValueError(f"more than {limit} notices")
    found: dict[str, str] = {}
    for text, label in sorted((_REFLOWED.sub(" ", ascii_lower(r["notice"])).strip(), r["label"]) for r in rows):
        found.setdefault(text, label)
    return found


@functools.cache
def compile_notices(notices: tuple[tuple[str, str], ...]) -> tuple[list[Notice], ahocorasick.Automaton]:
    """The notices with their parts, and one automaton that finds the parts of all of them in a single pass."""
    out, owners = [], {}
    for text, label in notices:
        edits = len(text) // EDIT_SHARE
        cuts = [len(text) * i // (edits + 1) for i in range(edits + 2)]
        parts = tuple(text[a:b] for a, b in zip(cuts, cuts[1:]))
        for part in parts:
            owners.setdefault(part, set()).add(len(out))
        out.append(Notice(text, label, edits, parts, regex.compile(f"(?e)(?:{regex.escape(text)}){{e<={edits}}}")))
    automaton = ahocorasick.Automaton()
    for part, of in owners.items():
        automaton.add_word(part, (len(part), tuple(of)))
    automaton.make_automaton()
    return out, automaton


def fuzzy_notices(text: str, notices: tuple[tuple[str, str], ...] = tuple(NOTICES.items())) -> list[tuple[str, int, int, int]]:
    """(label, start, end, edits) of every notice in a lower-cased text, in characters.

    White space of any kind and length counts as one space, so reflowing a notice is no edit.
    """
    found = _notices_in(_REFLOWED.sub(" ", text), notices)
    if not found:
        return []
    runs = np.array([m.span() for m in _REFLOWED.finditer(text)], dtype=np.int64).reshape(-1, 2)
    dropped = np.concatenate([[0], np.cumsum(runs[:, 1] - runs[:, 0] - 1)])
    spaces = runs[:, 0] - dropped[:-1]

    def place(at: int) -> int:
        return at + int(dropped[np.searchsorted(spaces, at)])

    return [(label, place(start), place(end), edits) for label, start, end, edits in found]


def _notices_in(text: str, notices: tuple[tuple[str, str], ...]) -> list[tuple[str, int, int, int]]:
    if not notices:
        return []
    compiled, automaton = compile_notices(notices)
    seeds: dict[int, list[int]] = {}
    for last, (length, owners) in automaton.iter(text):
        for owner in owners:
            seeds.setdefault(owner, []).append(last - length + 1)
    found = set()
    for owner, places in seeds.items():
        notice = compiled[owner]
        reach = len(notice.text) + notice.edits
        windows: list[list[int]] = []
        for at in sorted(places):
            start, end = max(0, at - reach), min(len(text), at + reach)
            if windows and start <= windows[-1][1]:
                windows[-1][1] = end
            else:
                windows.append([start, end])
        for start, end in windows:
            for match in notice.pattern.finditer(text, start, end):
                found.add((notice.label, match.start(), match.end(), sum(match.fuzzy_counts)))
    return sorted(found, key=lambda x: (x[1], x[2], x[0]))


SCAN_TYPE = pa.struct([
    ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
    ("base_labels", pa.list_(pa.string())),
    ("notices", pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("edits", pa.int64())]))),
])
SCAN_DDL = ("struct<n_words:long,n_base:long,first_word:long,last_word:long,base_labels:array<string>,"
            "notices:array<struct<label:string,start:long,end:long,edits:long>>>")


@functools.cache
def _phrase_hashes() -> list[tuple[str, tuple[np.uint64, ...]]]:
    return [(label, tuple(word_hash(w) for w in phrase.split())) for phrase, label in PHRASES.items()]


def _scan(texts: pa.Array, notices: tuple[tuple[str, str], ...]) -> pa.Array:
    rows = []
    for part, data, offsets in chunks(texts):
        words = find_words(data, offsets, LETTERS_DIGITS)
        hashes, size = words.hashes(), len(offsets) - 1
        base: list[list[tuple[int, str]]] = [[] for _ in range(size)]
        for label, phrase in _phrase_hashes():
            at = np.flatnonzero(hashes == phrase[-1]) - (len(phrase) - 1)
            at = at[at >= 0]
            for j, value in enumerate(phrase[:-1]):
                at = at[hashes[at + j] == value]
            owner = np.searchsorted(words.bounds, at, "right") - 1
            whole = at + len(phrase) <= words.bounds[owner + 1]
            for d, place in zip(owner[whole], at[whole] - words.bounds[owner[whole]]):
                base[d].append((int(place), label))
        for d, text in enumerate(texts[part].to_pylist()):
            places = [p for p, _ in base[d]]
            rows.append({
                "n_words": int(words.bounds[d + 1] - words.bounds[d]), "n_base": len(places),
                "first_word": min(places, default=None), "last_word": max(places, default=None),
                "base_labels": sorted({label for _, label in base[d]}),
                "notices": [dict(zip(("label", "start", "end", "edits"), x)) for x in fuzzy_notices(ascii_lower(text or ""), notices)],
            })
    return pa.array(rows, SCAN_TYPE)


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", notices: dict[str, str] = NOTICES) -> DataFrame:
    """(id, n_words, n_base, first_word, last_word, base_labels, notices) of every row.

    `n_base` counts all places of the exact phrases; `notices` lists each verified
    notice with its span in characters and its number of edits. `notices` gives other
    notices to look for, by default NOTICES (see `read_notices` for those of a table). Null and empty texts
    have no words and no places. Repeated rows and null ids stay; other columns are not read.
    """
    chosen = tuple(notices.items())

    def scan(texts: pa.Array) -> pa.Array:
        return _scan(texts, chosen)

    found = F.arrow_udf(scan, SCAN_DDL)(F.col(text_col))
    return docs.select(id_col, found.alias("found")).select(id_col, "found.*")


def summarize_scan(scanned: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One line per document: labels as text, and a score.

    The score is 1 for an exact phrase; else the share of the best notice's
    characters that needed no edit; 0 without any find.
    """
    labels = F.array_sort(F.array_distinct(F.concat("base_labels", F.col("notices.label"))))
    kept = F.transform("notices", lambda n: 1 - n["edits"] / F.greatest(n["end"] - n["start"], n["edits"], F.lit(1)))
    return scanned.select(
        id_col, "n_words", "n_base", "first_word", "last_word", F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce(F.array_max(kept), F.lit(0.0))).alias("score"), "notices")


def scan_document_licenses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices of all documents."""
    return summarize_scan(scan_licenses(read_table(spark, tables_dir, "documents")))
