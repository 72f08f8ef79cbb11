"""Document operators against plain versions, on odd rows, stored documents and an empty table."""

import random
import re

from pyspark.sql import functions as F

from playpulse.llm import decontamination, language_id, license_scan, line_dedup, near_dedup, quality_rules
from playpulse.llm.scratch import read_table
from tests.llm import brute


def by_id(df):
    return {r["doc_id"]: r for r in df.collect() if r["doc_id"] is not None}


def test_near_duplicates_match_all_pairs(odd_docs, odd_texts, no_docs):
    found = near_dedup.near_duplicate_groups(odd_docs)
    assert found.count() == odd_docs.count()
    expected = brute.near_duplicates(odd_texts, 5, 80)
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in by_id(found).items()} == expected
    assert all(r["kept"] == (r["component_id"] == i) for i, r in by_id(found).items())
    assert near_dedup.near_duplicate_groups(no_docs).count() == 0


def test_large_groups_are_compared_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "NODE_SIZE", 8)
    base = [f"w{i}" for i in range(120)]
    texts = {i: " ".join([*base[:i], "edit", *base[i + 1:]]) for i in range(40)}
    texts |= {100 + i: " ".join(base[: 60 + i]) for i in range(50)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = by_id(near_dedup.near_duplicate_groups(docs))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == brute.near_duplicates(texts, 5, 80)


def test_repeated_runs_match_all_runs(odd_docs, odd_texts, no_docs):
    short = {i: t for i, t in odd_texts.items() if t.count("\n") < 60}
    found = line_dedup.drop_repeated_runs(odd_docs.where("doc_id IS NOT NULL"))
    assert found.count() == odd_docs.where("doc_id IS NOT NULL").count()
    expected = brute.without_repeated_runs(short, 50)
    assert {i: r["text"] or "" for i, r in by_id(found).items()} == expected
    assert line_dedup.drop_repeated_runs(odd_docs).count() == odd_docs.count()
    assert line_dedup.drop_repeated_runs(no_docs).count() == 0


def test_long_runs_of_short_lines(spark):
    song = "\n".join(f"line {i}" for i in range(45))
    texts = {1: f"start here\n{song}\nthe end", 2: f"{song}\nline 3", 3: "line 1\nline 2", 4: song + "\n\n" + song}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = by_id(line_dedup.drop_repeated_runs(docs))
    assert {i: r["text"] for i, r in found.items()} == brute.without_repeated_runs(texts, 50)


def test_quality_counts_and_limits(spark, odd_docs, odd_texts, no_docs, tables):
    found = by_id(quality_rules.apply_quality_rules(odd_docs))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert {i: tuple(r[n] for n in names) for i, r in found.items()} == {i: brute.quality_counts(t) for i, t in odd_texts.items()}
    assert quality_rules.apply_quality_rules(no_docs).count() == 0
    judged = quality_rules.judge_document_quality_job(spark, tables).join(read_table(spark, tables, "labels"), "doc_id").collect()
    good, bad = ([r["kept"] for r in judged if r["quality"] == q] for q in (1, 0))
    assert sum(good) / len(good) > 0.9 and sum(bad) / len(bad) < 0.3


def test_license_phrases_and_edited_notices(spark, odd_docs, no_docs):
    texts = {1: "Under the MIT License, not the mit-license. GNU GENERAL public license", 2: "Released undr the MIT  Licence today",
             3: "mit\nlicense", 4: "permit license", 5: "Redistribution and use in sourc and binary forms, with"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = by_id(license_scan.summarize_scan(license_scan.scan_licenses(docs)))
    assert [(found[i]["n_base"], found[i]["first_word"], found[i]["last_word"], found[i]["base_labels"]) for i in texts] == [
        (3, 2, 9, "gpl,mit"), (0, None, None, ""), (1, 0, 0, "mit"), (0, None, None, ""), (0, None, None, "")]
    assert found[2]["labels"] == "mit-notice" and found[5]["labels"] == "bsd-notice"
    notice = found[2]["notices"][0]
    assert texts[2][notice["start"]: notice["end"]].startswith("Released") and notice["edits"] > 0
    assert 0 < found[2]["score"] < 1 and found[1]["score"] == 1
    assert license_scan.scan_licenses(odd_docs).count() == odd_docs.count()
    assert license_scan.scan_licenses(no_docs).count() == 0


def test_languages_of_held_out_documents(spark, odd_docs, no_docs, tables):
    truth = {r["doc_id"]: r["lang"] for r in read_table(spark, tables, "documents").collect()}
    found = [r for r in language_id.identify_document_languages_job(spark, tables).collect() if r["held_out"] and truth[r["doc_id"]]]
    assert sum(r["lang_pred"] == truth[r["doc_id"]] for r in found) / len(found) > 0.95
    model = language_id.train(read_table(spark, tables, "documents"))
    odd = {r["doc_id"]: r["language"] for r in language_id.identify_languages(odd_docs, model).collect()}
    assert {odd[i]["lang_pred"] for i in (0, 1, 2, 4)} == {"und"} and odd[3]["lang_pred"] != "und"
    assert language_id.identify_languages(odd_docs, language_id.train(no_docs)).where("language.lang_pred <> 'und'").count() == 0


def test_benchmark_items_are_found_verbatim_and_edited(spark, odd_docs, no_docs, tables):
    items = read_table(spark, tables, "benchmark")
    first = items.first()["text"].split(" ")
    edited = [w if i % 9 != 4 else "changed" for i, w in enumerate(first)]
    docs = spark.createDataFrame([(1, "before it " + " ".join(first) + " after"), (2, " ".join(edited)), (3, " ".join(first[:5])), (4, None)],
                                 "doc_id long, text string")
    leaks = {r["doc_id"]: r["leaks"] for r in decontamination.with_leaks(docs, items).collect()}
    assert (leaks[1][0]["score"], leaks[1][0]["first_word"]) == (1.0, 2) and 0.6 <= leaks[2][0]["score"] < 1
    assert leaks[3] == leaks[4] == []
    plain = lambda t: " " + " ".join(re.findall(r"[^\W_]+", (t or "").lower())) + " "
    stored = {r["doc_id"]: plain(r["text"]) for r in read_table(spark, tables, "documents").collect()}
    whole = {(i, b["item_id"]) for b in items.collect() for i, t in stored.items() if plain(b["text"]) in t}
    assert whole <= {(r["doc_id"], r["item_id"]) for r in decontamination.find_benchmark_leaks_job(spark, tables).collect()}
    assert decontamination.with_leaks(odd_docs, items).count() == odd_docs.count()
    assert decontamination.with_leaks(odd_docs, items.limit(0)).where("size(leaks) > 0").count() == 0
    assert decontamination.with_leaks(no_docs, items).count() == 0


def test_reflowed_notices_keep_their_place_in_the_text():
    notice = "licensed  under the\n   apache license,\tversion 2.0"
    text = f"a\n\nb  c {notice}\n\nend"
    assert license_scan.fuzzy_notices(text) == [("apache-2.0-notice", text.index(notice), text.index(notice) + len(notice), 0)]
    assert license_scan.fuzzy_notices("released under the gpl license") == []


def test_text_shared_by_several_benchmark_items_is_found(spark):
    # Made-up items: one passage with a question of its own for each.
    passage = " ".join(f"p{i}" for i in range(100))
    items = spark.createDataFrame([(i, f"{passage} " + " ".join(f"q{i}x{j}" for j in range(8))) for i in range(3)], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"before {passage} after"), (2, " ".join(passage.split(" ")[:50]))], "doc_id long, text string")
    leaks = {r["doc_id"]: r["leaks"] for r in decontamination.with_leaks(docs, items).collect()}
    assert [(x["item_id"], round(x["score"], 2), x["first_word"], x["last_word"]) for x in leaks[1]] == [(i, 0.93, 1, 100) for i in range(3)]
    assert leaks[2] == []


def test_edited_notices_before_an_exact_one_are_all_found():
    texts = ["released undr the mit license", "released under the mit licence", "released under the mit license"]
    found = license_scan.fuzzy_notices(". ".join(texts))
    assert [(label, edits) for label, _, _, edits in found] == [("mit-notice", 1), ("mit-notice", 1), ("mit-notice", 0)]


def aligned_plainly(item: list[str], text: list[str]) -> int:
    """Best local alignment score by the whole table of both word lists."""
    row, best = [0] * (len(item) + 1), 0
    for word in text:
        new = [0]
        for j, other in enumerate(item):
            new.append(max(0, row[j] + (2 if word == other else -1), row[j + 1] - 1, new[j] - 1))
        row, best = new, max(best, *new)
    return best


def test_leaks_equal_whole_alignments(spark):
    rng = random.Random(11)
    say = lambda n: [f"w{rng.randrange(400)}" for _ in range(n)]
    phrase = say(6)
    items = {i: say(rng.choice([3, 7, 20, 45])) for i in range(24)} | {30: [*phrase, *say(12)], 31: phrase, 32: ["one"]}
    docs = {i: say(rng.randrange(200)) for i in range(60)}
    for i in range(0, 60, 2):  # an edited copy of some item in every other text, a common phrase in many
        copy = list(items[rng.choice([*range(24), 30])])
        for _ in range(rng.randrange(4)):
            copy[rng.randrange(len(copy))] = "edit"
        docs[i][len(docs[i]) // 2: len(docs[i]) // 2] = copy
        docs[i + 1] += phrase if i % 3 else []
    table = lambda rows, name: spark.createDataFrame([(i, " ".join(t)) for i, t in rows.items()], f"{name} long, text string")
    found = decontamination.with_leaks(table(docs, "doc_id"), table(items, "item_id")).selectExpr("doc_id", "inline(leaks)").collect()
    runs = lambda words, n: {tuple(words[i:i + n]) for i in range(len(words) - n + 1)}
    expected = {}
    for i, text in docs.items():
        for j, item in items.items():
            score = aligned_plainly(item, text) / (2 * len(item))
            if score >= 0.6 and runs(item, min(5, len(item))) & runs(text, min(5, len(item))):
                expected[i, j] = score
    assert {(r["doc_id"], r["item_id"]): r["score"] for r in found} == expected and len(expected) > 40


def test_limits_don_t_jump_with_the_size_of_a_group(spark):
    rows = [("en", "big", i % 40) for i in range(3000)] + [("en", "small", 500 + i % 90) for i in range(201)]
    limits = []
    for n in (3199, 3200, 3201):
        measured = spark.createDataFrame(rows[:n], "lang string, source string, m long")
        measured = measured.select("lang", "source", *[F.col("m").alias(m) for m in quality_rules.MEASURES])
        limits.append(quality_rules.adaptive_limits(measured).where("limit_source = 'small'").first()["symbol_share_limit"])
    assert max(limits) - min(limits) < 0.02 * limits[0]
