import random

import pytest

#: Columns named like those that the operators use inside or add.
CLASHING = ["leaks", "language", "runs", "row", "text_key", "item", "words", "found", "doc", "n", "id"]
CLASH = ["clash"] * len(CLASHING)


@pytest.fixture(scope="session")
def tables(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: nulls, empty and very long texts, ties, repeated rows and clashing column names."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)] + ["Ärger", "naïve", "日本語", "x<|endoftext|>y"]
    say = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage, long = say(70), say(30_000)
    texts = [None, "", "   \n\t", "one", "!!! ???", "a\u00a0b  c\n\n d ", long, long + " end", passage, passage,
             f"{say(30)}\n{passage}\n{say(20)}", f"{passage}\n{say(9)}", "same line\n" * 40, say(25) + ".\r\n" + say(3), "\0a \0b", "x\x1fy"]
    for _ in range(12):
        base = say(200).split(" ")
        for k in range(3):
            base[rng.randrange(200)] = f"edit{k}"
            texts.append(" ".join(base))
    rows = [(i, t, "en" if i % 3 else None, "s", 1, *CLASH) for i, t in enumerate(texts)]
    rows += [rows[9], rows[9], (None, passage, "en", None, 1, *CLASH), (*[None] * 5, *CLASH)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words long, " + ", ".join(f"{c} string" for c in CLASHING))


@pytest.fixture(scope="session")
def odd_texts(odd_docs):
    return {r["doc_id"]: r["text"] or "" for r in odd_docs.collect() if r["doc_id"] is not None}


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
