"""Operators checked against brute force, an exact round trip, or texts made up for the test."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from crease.llm import components, decontamination, language, packing, sharding, simhash, toxicity
from crease.llm.common import keep_rows

DOCS = "doc_id long, text string, hash string, id int"  # extra columns whose names the operators use themselves


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], DOCS)


ODD_TEXTS = [None, "", "  \n\t ", "one", "Two words", "a b c " * 9000, "ÀÉ straße ñandú   x́ İstanbul ΑΣ", "a b <|endoftext|> <|ENDOFTEXT|>", "same text here", "same text here"]


def test_components_match_union_find(spark):
    rng = np.random.default_rng(3)
    edges = [(int(a), int(b)) for a, b in rng.integers(0, 300, (220, 2))] + [(i, i + 1) for i in range(1000, 1040)]
    root = {n: n for e in edges for n in e}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in edges:
        x, y = find(a), find(b)
        root[max(x, y)] = min(x, y)
    found = {r["node"]: r["component"] for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {n: find(n) for e in edges if e[0] != e[1] for n in e}


def test_near_duplicates_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    base = [" ".join(rng.choice(list("abcdefghijklmnop"), 40)) for _ in range(25)]
    texts = ODD_TEXTS + base + base[:5] + [b.upper() for b in base[:3]] + [b + " zz" for b in base] + [f"{x} {y}" for x in "abcdefgh" for y in "abcdefgh"]

    def expected_fingerprint(text):
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [expected_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:  # spread the smallest id over links until nothing changes
        new = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 2) for i in range(len(texts))]
        if new == group:
            break
        group = new
    found = {r["doc_id"]: (r["fingerprint"] % 2**64, r["component_id"]) for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    assert found == {i: (prints[i], group[i]) for i in range(len(texts))}
    kept = simhash.keep_one(documents(spark, texts))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group))
    assert kept.columns == ["doc_id", "text", "hash", "id"]
    assert simhash.near_duplicates(documents(spark, [])).count() == 0


def test_keep_one_keeps_rows_without_id_and_one_of_repeated_rows(spark):
    rows = spark.createDataFrame([(None, "a b c d"), (None, "e f g h"), (3, "i j k l"), (3, "i j k l")], "doc_id long, text string")
    assert sorted(str(r["doc_id"]) for r in simhash.keep_one(rows).collect()) == ["3", "None", "None"]


def test_wide_ball_links_fingerprints_four_bits_apart(spark):
    distinct = spark.createDataFrame([(0,), (0b1111,), (0b11111 << 20,)], "fingerprint long")
    assert [tuple(r) for r in simhash.links(distinct, 4).collect()] == [(0, 15)]


def test_packing_is_an_exact_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = np.random.default_rng(2)
    texts = ODD_TEXTS + [" ".join(rng.choice(["river", "Stone", "it's", "1999!", "über"], n)) for n in rng.integers(1, 900, 150)]
    packed = packing.pack(packing.pieces(documents(spark, texts), path, length=512, keep_ids=True), length=512).toPandas()
    tokenizer = Tokenizer.from_file(path)
    for doc, rows in packed.sort_values("piece").groupby("doc_id"):
        ids = np.frombuffer(b"".join(rows["ids"]), dtype="<u4").tolist()
        assert ids == tokenizer.encode(texts[doc] or "", add_special_tokens=False).ids + [0]
        assert rows["start"].tolist() == [512 * k for k in range(len(rows))]
        assert rows["ids_crc32"].tolist() == [zlib.crc32(i) for i in rows["ids"]]
    for _, rows in packed.sort_values("offset").groupby("sequence_id"):
        assert rows["offset"].tolist() == [0, *rows["length"].cumsum()[:-1]]
        assert rows["length"].sum() <= 512
    assert packed["sequence_id"].nunique() <= 1.02 * packed["length"].sum() / 512 + 1
    assert packing.pack(packing.pieces(documents(spark, []), path)).count() == 0


def test_full_pieces_are_not_gathered_in_groups(spark, monkeypatch):
    best_fit = packing.best_fit

    def short_only(lengths, *limits):
        assert (lengths < 512).all()
        return best_fit(lengths, *limits)

    monkeypatch.setattr(packing, "best_fit", short_only)
    cut = spark.range(3000).selectExpr("id % 3 as doc_id", "cast(id as int) as piece", "id * 512 as start", "if(id < 2990, 512L, 100L) as length", "0L as ids_crc32", "id % 3 as salt")
    packed = packing.pack(cut, length=512).toPandas()
    assert len(packed) == 3000 and packed["sequence_id"].nunique() == 2990 + 2
    assert packed.groupby("sequence_id")["length"].sum().max() <= 512


def test_best_fit_respects_every_capacity():
    lengths = np.random.default_rng(5).integers(1, 100, 400)
    bins, offsets = packing.best_fit(lengths, tokens=128, documents=3, attention=9000)
    for b in range(bins.max() + 1):
        inside = lengths[bins == b]
        assert inside.sum() <= 128 and len(inside) <= 3 and (inside**2).sum() <= max(9000, inside.max() ** 2)


def test_shards_differ_by_one_row_and_growth_moves_few(spark):
    docs = documents(spark, ODD_TEXTS + [f"text {i}" for i in range(3000)] + ["copy"] * 1500)
    rows = sharding.assign(docs, 24).toPandas()
    sizes = rows.groupby("shard").size()
    assert len(rows) == docs.count() and sizes.max() - sizes.min() <= 1 and len(sizes) == 24
    assert all(sorted(g["slot"]) == list(range(len(g))) for _, g in rows.groupby("shard"))
    texts = {r["doc_id"]: (r["text"] or "").encode() for r in docs.collect()}
    assert all((r.size, r.text_crc32) == (len(texts[r.doc_id]) + 8, zlib.crc32(texts[r.doc_id])) for r in rows[["doc_id", "size", "text_crc32"]].itertuples(index=False) for r in [r])
    grown = sharding.assign(docs, 25).toPandas().set_index("doc_id")["shard"]
    moved = (rows.set_index("doc_id")["shard"] != grown).mean()
    assert moved < 0.4  # hashing modulo the shard count would move 96%
    assert sharding.assign(documents(spark, []), 24).count() == 0


QUESTION = "Anna walks 12 km to the old harbour. After a rest Tom walks 12 km further along the coast and counts 30 boats near the pier."


@pytest.mark.parametrize(
    "text, leaked",
    [
        (QUESTION, True),
        ("Some words before. " + QUESTION.replace("12", "47").replace("30", "8").replace("Tom", "Omar") + " And after.", True),
        (QUESTION.replace("12 km further", "99 km further").replace("30", "x"), False),  # one value became two
        ("Anna walks 12 km to the old harbour. Then nothing else of the question follows in this text.", False),
        ("The coast was quiet, and nobody counted the boats near the pier that day.", False),
        (None, False),
        ("", False),
    ],
)
def test_reparameterised_questions_are_found(spark, text, leaked):
    items = spark.createDataFrame([(7, QUESTION), (8, "short"), (9, None), (10, "")], "item_id long, text string")
    found = decontamination.find_leaks(documents(spark, [text, "unrelated words only"]), items, least_consistency=0.9).collect()
    assert [(r["doc_id"], r["item_id"]) for r in found] == ([(0, 7)] if leaked else [])


def test_names_that_open_sentences_may_change(spark):
    question = "Tom has 5 red apples. Tom eats 2 of them. Tom buys 3 more. How many apples does Tom have?"
    prose = "They asked how many of them had more apples."
    items = spark.createDataFrame([(7, question)], "item_id long, text string")
    docs = documents(spark, [question.replace("Tom", "Anna"), question, question.replace("How many", "Which red"), prose])
    found = {r["doc_id"]: r["coverage"] for r in decontamination.find_leaks(docs, items).collect()}
    assert found[0] == found[1] == 1 and found[2] < 1 and 3 not in found


def test_case_number_words_and_joined_units_may_change(spark):
    speed = "A red train travels at 120km for 3 hours. A slower train travels at 80km for 5 hours. How far apart are they?"
    apples = "Tom has three red apples. Tom eats two of them. How many apples does Tom have?"
    items = spark.createDataFrame([(1, speed), (2, apples)], "item_id long, text string")
    prose = "they asked how many of them had more red apples. a slower train travels far apart."
    copies = [t for q in (speed, apples) for t in (q, q.lower(), q.upper())]
    changed = [speed.replace("120km", "90km").replace("80km", "60km"), apples.replace("three", "nine").replace("two", "seven")]
    found = decontamination.find_leaks(documents(spark, [prose, *copies, *changed]), items).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(1, 1), (2, 1), (3, 1), (4, 2), (5, 2), (6, 2), (7, 1), (8, 2)]


def test_rows_are_judged_by_their_text(spark):
    items = spark.createDataFrame([(7, QUESTION)], "item_id long, text string")
    rows = [(None, QUESTION), (None, "a clean text"), (3, QUESTION), (3, "another clean text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r["text"] for r in decontamination.remove_leaks(docs, items).collect()} == {"a clean text", "another clean text"}
    copies = [(None, "a b c d"), (None, "a b c d"), (5, "e f g h"), (None, "e f g h"), (5, "i j k l"), (6, "i j k l")]
    kept = simhash.keep_one(spark.createDataFrame(copies, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == [(5, "e f g h"), (5, "i j k l"), (None, "a b c d")]


def test_kept_rows_keep_columns_that_share_a_name_with_a_result(spark):
    docs = spark.createDataFrame([(1, "the dog", "mine", None), (2, None, "other", 3)], "doc_id long, text string, language string, row int")
    model = language.Centroids(["en"], np.ones((1, language.DIMENSIONS)), np.ones(language.DIMENSIONS))
    kept = keep_rows(docs, lambda rows: language.identify(rows, model), "not is_rejected")
    assert [tuple(r) for r in kept.collect()] == [(1, "the dog", "mine", None)] and kept.columns == docs.columns


def test_leaks_leave_clean_rows_and_columns(spark):
    items = spark.createDataFrame([(7, QUESTION)], "item_id long, text string")
    docs = documents(spark, [QUESTION, "clean text", None, QUESTION])
    kept = decontamination.remove_leaks(docs, items)
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2] and kept.columns == docs.columns
    assert decontamination.find_leaks(documents(spark, []), items).count() == 0
    assert decontamination.remove_leaks(docs, items.limit(0)).count() == 4


def kinds(text):
    lexicon = toxicity.Lexicon({})
    import pyarrow as pa

    found = toxicity.clauses(toxicity.split(pa.array([text]), lower=False), lexicon)
    return Counter(toxicity.KINDS[k] for _, k, _ in found)


def test_grammar_tells_clauses_apart():
    # Insults and threats made up for the test.
    assert kinds("What an idiot.") == {"plain": 1}
    assert kinds("You are an idiot.") == {"aimed": 1}
    assert kinds("That was not stupid.") == {"negated": 1}
    assert kinds("The critic called the film pathetic.") == {"reported": 1}
    assert kinds("I will kill you.") == {"threat": 1}
    assert kinds("They kill time. You wait.") == {}
    assert kinds("Nobody minds.") == {}


def test_learned_stems_score_held_out_texts(spark):
    # The insult stem "grobl" and all texts are made up for the test.
    rng = np.random.default_rng(4)
    words = ["river", "stone", "cloud", "table", "green", "walks", "seven", "under"]
    rows = [(i, " ".join(rng.choice(words, 30)) + (f" groblin{'gstx'[i % 4]} here" if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(600)]
    grammar = toxicity.fit(spark.createDataFrame([*rows, (900, None, 0), (901, "x", None)], "doc_id long, text string, toxic int"))
    fresh = documents(spark, ["a river of groblinq stones", "a river of green stones", None, ""])
    assert [r["is_toxic"] for r in toxicity.score_documents(fresh, grammar).orderBy("doc_id").collect()] == [True, False, False, False]
    empty = toxicity.fit(spark.createDataFrame([], "doc_id long, text string, toxic int"))
    assert toxicity.score_documents(fresh.limit(0), empty).count() == 0


def test_languages_are_told_apart_and_odd_texts_rejected(spark):
    english, german = "the quick brown fox jumps over the lazy dog while rain falls", "der schnelle braune fuchs springt über den faulen hund im regen"
    rng = np.random.default_rng(6)
    rows = [(i, " ".join(rng.permutation((german if i % 2 else english).split())), "de" if i % 2 else "en") for i in range(60)]
    model = language.fit(spark.createDataFrame([*rows, (98, None, "en"), (99, "text", None)], "doc_id long, text string, lang string"))
    texts = ["the dog jumps over the fox", "der hund springt über den fuchs", None, "", "12345 !!", "½ ² ①", "日本語の文章です"]
    found = language.identify(documents(spark, texts), model).orderBy("doc_id").collect()
    assert [r["language"] for r in found[:6]] == ["en", "de", "und", "und", "und", "und"]
    assert [r["is_rejected"] for r in found] == [False, False, True, True, True, True, True]
    none = language.fit(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert {r["language"] for r in language.identify(documents(spark, texts), none).collect()} == {"und"}


def test_pipeline_keeps_clean_documents(spark, data_root):
    import corpus_pipeline

    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    for _, step in corpus_pipeline.STAGES[:-1]:
        kept = step(spark, docs, f"{data_root}/odd")
        assert kept.columns == docs.columns
        assert 0.7 * docs.count() < kept.count() <= docs.count()
    assert corpus_pipeline.run(spark, f"{data_root}/odd").where(F.col("length") > 2048).count() == 0
