"""Filter orders and spelling variants checked against brute force on small texts."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from crease.llm import filter_audit, queries, spelling


def test_list_operations_match_sets():
    rng = np.random.default_rng(5)
    for sizes in ((0, 5), (5, 0), (3, 4000), (4000, 3), (900, 1100), (1, 1)):
        a, b = (np.unique(rng.integers(0, 5000, n)).astype(np.int32) for n in sizes)
        assert filter_audit.difference(a, b).tolist() == sorted({*a.tolist()} - {*b.tolist()})
        assert filter_audit.union([a, b, a[::2]]).tolist() == sorted({*a.tolist(), *b.tolist()})
        assert filter_audit.places(a, b).tolist() == np.searchsorted(a, b).tolist()


def written(spark, folder, **tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).repartition(3).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_filter_orders_match_a_run_of_every_order(spark, tmp_path):
    rng = np.random.default_rng(2)
    words = [f"w{i}" for i in range(400)] + ["BIG", "a&b", "é"]
    texts = [" ".join(rng.choice(words[: rng.choice([3, 150, 403])], rng.choice([5, 199, 200, 260]))) for _ in range(90)]
    texts = texts + texts[:25] + [None, "", " \t\n", "SHOUT", "x" * 50_000 + " |"]
    docs = [(int(i), t, [None, "en", "de"][i % 3], i % 7) for i, t in enumerate(texts)] + [(None, texts[0], "en", 1), (3, texts[3], "en", 1)]
    labels = [(i, int(i % 2), int(i % 5 == 0)) for i in range(0, 100, 3)] + [(None, 1, 1), (6, None, 1)]
    folder = written(
        spark, tmp_path, documents=(docs, "doc_id long, text string, lang string, part int"), labels=(labels, "doc_id long, quality int, toxic int")
    )

    def failed(doc_id, text):
        text = text or ""
        found = re.findall("[^\x20\x09-\x0d]+", text)
        smaller = [d for d, t, *_ in docs if d is not None and doc_id is not None and d < doc_id and (t or "") == text]
        rules = [len(found) < 200, 100 * len(set(found)) < 50 * len(found), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), re.search(r"[#$%&*|]", text), smaller]
        return {name for name, rule in zip("ABCDE", rules) if rule}

    good, toxic = {d for d, q, _ in labels if q}, {d for d, _, t in labels if t}
    rows = [((lang or ""), d, failed(d, t)) for d, t, lang, _ in docs]
    expected, shapley = {}, Counter()
    for part in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == part]
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, name in enumerate(order, 1):
                gone = [r for r in left if name in r[2]]
                left = [r for r in left if name not in r[2]]
                shapley[part, name] += len(gone)
                failing = sum(name in r[2] for r in own)
                lost = [sum(r[1] is not None and r[1] in ids for r in gone) for ids in (good, toxic)]
                expected[part, order, step] = [len(left), len(gone), failing - len(gone), sum(r[2] == {name} for r in own), *lost]
    found = queries.filter_interactions(spark, folder).collect()
    assert len(found) == len(expected) == 3 * 600
    for r in found:
        assert [*r][3:9] == expected[r["part"], r["filter_order"], r["step"]], r
        assert r["shapley"] == shapley[r["part"], r["filter_order"][r["step"] - 1]]


def test_filter_audit_of_no_documents_is_empty(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    verdicts = filter_audit.text_verdicts(none)
    assert filter_audit.audit(verdicts, F.col("lang"), {"A": F.col("is_short")}, {}).isEmpty()


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


@pytest.mark.parametrize("range_words", [20_000, 12])
def test_variants_match_all_pairs(spark, monkeypatch, range_words):
    monkeypatch.setattr(spelling, "RANGE_WORDS", range_words)
    rng = np.random.default_rng(4)
    words = {"".join(rng.choice(list("abé"), rng.integers(1, 6))) for _ in range(150)} | {"aaaaaa", "aaaaaaa"}
    counts = {w: int(10 ** rng.integers(0, 5)) * int(rng.integers(1, 4)) for w in words}
    found = {r["word"]: r for r in spelling.group_variants(spark.createDataFrame([*counts.items()], "word string, n long")).collect()}
    assert found.keys() == counts.keys()
    forms = {}
    for w in words:
        near = [v for v in words if one_apart(v, w)]
        best = min(near, key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best and counts[best] >= 10 * counts[w] else None
        assert (found[w]["n_near"], found[w]["form"], found[w]["form_n"]) == (len(near), forms[w], counts[best] if forms[w] else None)
    for w in words:
        root = w
        while forms[root]:
            root = forms[root]
        assert found[w]["root"] == root


def test_vocabulary_counts_whole_runs_of_letters(spark):
    texts = [None, "", "Straßen STRASSEN naïveté-naïveté x1abcdefg2 short", "ÀÀÀÀÀÀÀ ààààààà strassen abcdefg", "łabcdefgł " * 5000]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    found = {r["word"]: r["n"] for r in spelling.vocabulary(docs).collect()}
    assert found == {"strassen": 2, "naïveté": 2, "abcdefg": 5002}
    assert spelling.group_variants(spelling.vocabulary(docs.where("text = ''"))).isEmpty()
