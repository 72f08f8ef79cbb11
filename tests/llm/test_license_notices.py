"""License notices: against a plain edit distance, and from a table. The texts are made up for the tests."""

import random

import pytest

from playpulse.llm import license_scan


def fewest_edits(notice: str, text: str) -> int:
    """Edits between the notice and the part of the text most like it."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(notice, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[j - 1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_notices_are_found_exactly_when_few_edits_part_them():
    chance, outcomes = random.Random(7), set()
    for notice, label in license_scan.NOTICES.items():
        allowed = len(notice) // license_scan.EDIT_SHARE
        for edits in (0, allowed, allowed + 1, allowed + 4):
            letters = list(notice)
            for _ in range(edits):
                at = chance.randrange(len(letters))
                letters[at: at + 1] = chance.choice(["", "q", letters[at] + "z"])
            text = "see below: " + "".join(letters) + " -- end"
            found = any(x[0] == label for x in license_scan.fuzzy_notices(text, ((notice, label),)))
            assert found == (fewest_edits(notice, text) <= allowed), (notice, text)
            outcomes.add(found)
    assert outcomes == {True, False}


def test_notices_come_from_a_table(spark):
    table = spark.createDataFrame([("May be used  by\nMEMBERS of the club only", "club"), (None, "x"), (" ", "y"), ("no label", None)], "notice string, label string")
    notices = license_scan.read_notices(table)
    assert notices == {"may be used by members of the club only": "club"}
    docs = spark.createDataFrame([(1, "May be used by membrs of the club only."), (2, "released under the mit license"), (3, None)], "doc_id long, text string")
    found = {r.doc_id: [n.label for n in r.notices] for r in license_scan.scan_licenses(docs, notices=notices).collect()}
    assert found == {1: ["club"], 2: [], 3: []}
    assert [r.n_base for r in license_scan.scan_licenses(docs, notices={}).orderBy("doc_id").collect()] == [0, 1, 0]
    with pytest.raises(ValueError):
        license_scan.read_notices(table, limit=0)
