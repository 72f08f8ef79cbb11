"""Token operators against the tokenizers' own output for whole texts."""

import os
import zlib

import numpy as np
import pytest

from playpulse.llm import chat_format, packing, token_counts, token_files
from playpulse.llm.encode import WordEncoder
from playpulse.llm.scratch import new_folder, read_table


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_cache_gives_the_tokenizers_ids(spark, tables, odd_texts, name):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer_path(name))
    texts = [*odd_texts.values(), *(r["text"] for r in read_table(spark, tables, "documents").collect()),
             "It's. we'll, 5. 6,7 a..  b,. <|ENDOFTEXT|> <|endoftext|>.", " lead", "trail ", "\n\nx\n", "A\tB", "É. É, e\u0301. \u0301x"]
    expected = [np.array(plain.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert WordEncoder(tokenizer_path(name)).encode(texts) == expected


def test_token_counts_come_from_the_cache(spark, odd_docs, odd_texts, no_docs, monkeypatch):
    from sentencepiece import SentencePieceProcessor

    path = tokenizer_path("piece_bpe_32k.model")
    plain, cache = SentencePieceProcessor(model_file=path), new_folder(spark, "cache")
    first = token_counts.count_tokens(odd_docs, path, cache)
    assert first.count() == odd_docs.count()
    found = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in first.collect() if r["doc_id"] is not None}
    assert found == {i: (len(t.encode()), len(plain.encode(t))) for i, t in odd_texts.items()}
    stored = spark.read.parquet(cache).count()
    assert token_counts.count_tokens(odd_docs, path, cache).count() == odd_docs.count()
    assert spark.read.parquet(cache).count() == stored == len({*odd_texts.values()})
    assert token_counts.count_tokens(no_docs, path, new_folder(spark, "cache")).count() == 0


def test_token_files_round_trip(spark, odd_docs, odd_texts, no_docs, monkeypatch):
    path = tokenizer_path("word_bpe_49k.json")
    shards = token_files.write_token_files(odd_docs, path, new_folder(spark, "ids"), end_id=1)
    assert shards["n_documents"].sum() == odd_docs.count()
    asked = odd_docs.select("doc_id").union(spark.createDataFrame([(10**9,), (-5,)], "doc_id long"))
    rows = token_files.read_token_files(asked, shards, with_ids=True).orderBy("start").collect()
    texts = {**odd_texts}
    expected = dict(zip(texts, WordEncoder(path).encode(list(texts.values()))))
    end, at = np.array([1], "<u4").tobytes(), 0
    assert len(rows) == odd_docs.count()
    for row in rows:
        assert row["start"] == at and row["ids_crc32"] == zlib.crc32(row["ids"]) and row["n_tokens"] == len(row["ids"]) // 4
        if row["doc_id"] is not None:
            assert bytes(row["ids"]) == expected[row["doc_id"]] + end
        at += row["n_tokens"]
    empty = token_files.write_token_files(no_docs, path, new_folder(spark, "ids"), end_id=1)
    assert token_files.read_token_files(odd_docs, empty).count() == 0


def test_perfect_hash_is_minimal():
    keys = np.random.default_rng(1).integers(-2**62, 2**62, 50_000)
    index = token_files.PerfectHash.build(np.unique(keys))
    assert sorted(index.slots(np.unique(keys))) == list(range(len(np.unique(keys))))


def test_packing_places_every_token_once(spark, odd_docs, odd_texts, no_docs):
    path = tokenizer_path("byte_bpe_50k.json")
    rows = packing.pack_documents(odd_docs, path).collect()
    lengths = {i: len(x) // 4 + 1 for i, x in zip(odd_texts, WordEncoder(path).encode(list(odd_texts.values())))}
    copies = {r["doc_id"]: r["count"] for r in odd_docs.groupBy("doc_id").count().collect()}
    for i, n in lengths.items():
        own = [r for r in rows if r["doc_id"] == i]
        assert sum(r["length"] for r in own) == n * copies[i] and (n > 2048 or len(own) == copies[i])
    sequences = {}
    for r in sorted(rows, key=lambda r: r["offset"]):
        assert r["offset"] == sequences.get(r["sequence_id"], 0)
        sequences[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(sequences.values()) <= 2048
    assert packing.pack_documents(no_docs, path).count() == 0


@pytest.mark.parametrize("seed", range(3))
def test_plan_uses_the_histogram_up_and_wastes_little(seed):
    counts = np.bincount(np.random.default_rng(seed).integers(1, 513, 20_000), minlength=513)
    counts[0] = 0
    used, plan = np.zeros_like(counts), packing.plan(counts)
    for lengths, repeats in plan:
        assert sum(lengths) <= 512
        np.add.at(used, list(lengths), repeats)
    assert (used == counts).all()
    assert sum(r for _, r in plan) <= 1.01 * (counts * np.arange(513)).sum() / 512 + 1


def test_layouts_become_the_same_turns(spark):
    # Made-up chat rows, one for each of several layouts, and one of no known layout.
    rows = spark.createDataFrame([
        (1, [("user", "hi"), ("assistant", "yo")], None, None, None, None), (2, None, "hi", "yo", None, None),
        (3, None, None, None, "hi", "yo"), (4, None, "hi", None, None, None)],
        "conv_id long, messages array<struct<role:string,content:string>>, prompt string, completion string, instruction string, output string")
    turns = {}
    for r in chat_format.to_turns(rows).orderBy("conv_id", "turn").collect():
        turns.setdefault(r["conv_id"], []).append((r["turn"], r["role"], r["text"]))
    assert turns[1] == turns[2] == turns[3] == [(0, "user", "hi"), (1, "assistant", "yo")]
    assert turns[4] == [(None, None, None)]


def test_formatted_turns_read_back(spark):
    # Made-up turns that imitate the template's own control strings.
    turns = [(1, 0, "user", "### user: \\</turn>\n"), (1, 1, "assistant", "\\### a: </turn>\n### b: é\\"), (1, 2, "assistant", None),
             (2, None, None, None), (3, 0, "a:b\\", "x"), (1, 1, "assistant", "\\### a: </turn>\n### b: é\\")]
    found = chat_format.format_turns(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    rows = {r["conv_id"]: r for r in found.select("conv_id", chat_format.read_turns(found["formatted"]).alias("turns"), chat_format.trained_text(
        found["formatted"], found["loss_spans"]).alias("trained")).collect()}
    assert [(t["role"], t["text"]) for t in rows[1]["turns"]] == [
        ("user", turns[0][3]), ("assistant", turns[1][3]), ("assistant", turns[1][3]), ("assistant", "")]
    assert rows[1]["trained"] == turns[1][3] * 2 and rows[2]["turns"][0]["text"] == "" and rows[3]["turns"][0]["role"] == "a:b\\"
    assert chat_format.format_turns(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
