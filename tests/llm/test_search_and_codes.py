"""Ranked search, fill-in-the-middle texts and byte-level BPE against plain versions."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from playpulse.llm import byte_bpe, fill_middle, ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(0x41, 0x5B)}
UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def ranked_plainly(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    counts = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in docs]
    counts = [(i, c) for i, c in counts if c]
    n_docs, n_words = len(counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(term for _, c in counts for term in c)
    out = []
    for item, text in items:
        scored = []
        for i, c in counts:
            m = 25 + 75 * sum(c.values()) * n_docs // n_words
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m))
                        for t in TERM.findall((text or "").translate(LOWER)) if c[t])
            if score:
                scored.append((-score, i is None, i or 0, i))
        out += [(item, rank + 1, row[3], -row[0]) for rank, row in enumerate(sorted(scored)[:k])]
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame([(1, "W1 w2 w2 naïve, w299"), (2, None), (3, "nothing-here xyzzy"), (None, "w5 w6"), (4, "日本語 one ärger Ärger"),
                                  (4, "w7"), (4, "w7")], "item_id int, text string")


def test_ranking_equals_a_plain_version(spark, odd_docs, items, monkeypatch):
    docs = [(r["doc_id"], r["text"]) for r in odd_docs.collect()]
    expected = ranked_plainly(docs, [tuple(r) for r in items.collect()], 10)
    assert sorted(map(tuple, ranked_search.rank_documents(odd_docs, items).collect()), key=repr) == expected
    # The same in many small blocks of items, and of scores.
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", 100)
    monkeypatch.setattr(ranked_search, "CELLS", 3)
    assert sorted(map(tuple, ranked_search.rank_documents(odd_docs.repartition(5), items).collect()), key=repr) == expected


def test_equal_scores_are_ranked_by_id(spark, items):
    docs = spark.createDataFrame([(i, "w7 w8") for i in range(300, 0, -1)] + [(900, "other words")] * 400, "doc_id long, text string").repartition(7)
    found = ranked_search.rank_documents(docs, items.where("text = 'w7'").limit(1), k=5).orderBy("rank").collect()
    assert [r["doc_id"] for r in found] == [1, 2, 3, 4, 5]


def test_search_of_empty_tables(odd_docs, no_docs, items):
    assert ranked_search.rank_documents(no_docs, items).count() == 0
    assert ranked_search.rank_documents(odd_docs, items.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]


@pytest.mark.parametrize("kind,offsets", [
    (fill_middle.ListContainer, list(range(3, 9000, 7))), (fill_middle.BitmapContainer, [i for i in range(65536) if i % 5 in (0, 2)]),
    (fill_middle.RunContainer, [*range(10, 5000), *range(5002, 65536)])])
def test_each_container_selects_its_members(kind, offsets):
    found = fill_middle.container(np.array(offsets))
    assert isinstance(found, kind)
    assert [found.select(n) for n in range(0, len(offsets), 17)] == offsets[::17]
    assert found.select(len(offsets) - 1) == offsets[-1]


def test_boundary_set_over_several_containers():
    rng = random.Random(3)
    offsets = sorted({*rng.sample(range(400_000), 20_000), *range(200_000, 270_000), 5_000_000})
    places = fill_middle.BoundarySet(np.array(offsets))
    assert places.size == len(offsets)
    assert [places.select(n) for n in range(0, len(offsets), 11)] == offsets[::11]
    assert fill_middle.BoundarySet(np.zeros(0, np.int64)).size == 0


def cut_plainly(doc_id, text: str) -> tuple:
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i: 8 * i + 8], 16) for i in range(4)]
    units = UNIT.findall(text)
    if not text or re.search("<P>|<S>|<M>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    low, high = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_cuts_equal_a_plain_version_and_can_be_undone(spark, odd_docs):
    more = spark.createDataFrame([(i, t) for i in range(100, 190) for t in [f"a <P> b {i}" if i % 9 == 0 else f" é日本 x{i}\t\nend of  <S text<" + " " * (i % 3)]],
                                 "doc_id long, text string")
    docs = odd_docs.select("doc_id", "text", F.lit("mine").alias("fim")).unionByName(more, allowMissingColumns=True)
    found = fill_middle.fill_in_middle(docs)
    rows = found.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "fim",
                        fill_middle.restore(F.col("fim.output"), F.col("fim.form")).alias("restored")).collect()
    assert len(rows) == docs.count()
    assert {r["fim"]["form"] for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        assert tuple(r["fim"]) == cut_plainly(r["doc_id"], r["text"])
        assert r["restored"] == r["text"]


def test_cuts_between_characters(spark):
    docs = spark.createDataFrame([(i, "日本語 naïve " * i) for i in range(20)], "doc_id long, text string")
    for r in fill_middle.fill_in_middle(docs, rate=100, characters=True).collect():
        assert r["fim"]["n"] == len(r["text"])
        assert r["fim"]["form"] == "plain" or r["fim"]["prefix_chars"] + r["fim"]["middle_chars"] <= len(r["text"])
    assert fill_middle.fill_in_middle(docs.limit(0)).count() == 0


#: The split pattern as it is published with the vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def both_encoders(request):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], request.param))
    known = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    return byte_bpe.Encoder(ranks, byte_bpe.SPLIT_PATTERN), known


@pytest.mark.parametrize("letters", ["a", "ab", "aA b", "the in er an", " \n\t", "0123", "=-*", "éàñ日本語 🙂", "\x00\x01\xff\x1c\x85 ", "'st re", "'rvelmd 1."])
def test_transducer_merges_like_the_library(both_encoders, letters):
    own, known = both_encoders
    rng = random.Random(letters)
    for size in [*range(60), 1023, 1024, 1025, 3000]:
        text = "".join(rng.choice(letters) for _ in range(size))
        assert np.frombuffer(own.encode(text), np.int32).tolist() == known.encode_ordinary(text)


def test_decoder_waits_for_whole_characters(monkeypatch):
    monkeypatch.setattr(byte_bpe, "IDS_PER_STEP", 1)
    tokens = [bytes([b]) for b in range(256)]
    text = "é日🙂 end"
    assert list(byte_bpe.decode(np.frombuffer("é".encode(), np.uint8), tokens)) == ["", "é", ""]
    assert "".join(byte_bpe.decode(np.frombuffer(text.encode(), np.uint8), tokens)) == text
    assert "".join(byte_bpe.decode(np.array([0x61, 0xC3]), tokens)) == "a�"


def test_documents_are_encoded_and_decoded_whole(odd_docs, no_docs):
    known = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=byte_bpe.read_ranks(RANKS), special_tokens={})
    docs = odd_docs.withColumns({"token_ids": F.lit("mine"), "decoded": F.lit("mine")})
    apart, at_once = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, RANKS), RANKS), byte_bpe.encode_and_decode(docs, RANKS)
    assert apart.columns == at_once.columns == docs.columns
    for r in [*apart.collect(), *at_once.collect()]:
        assert r["token_ids"] == known.encode_ordinary(r["text"] or "")
        assert r["decoded"] == (r["text"] or "")
    assert byte_bpe.decode_ids(byte_bpe.encode_texts(no_docs, RANKS), RANKS).count() == 0
    assert byte_bpe.encode_and_decode(no_docs, RANKS).count() == 0
