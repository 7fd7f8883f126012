"""Repeated passages checked against a search for every string of the wanted length."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from crease.llm import repeats, suffixes


def expected(texts, length):
    bodies = [(t or "").encode() for t in texts]
    counts = Counter(b[i : i + length] for b in bodies for i in range(len(b) - length + 1))
    found = []
    for b in bodies:
        gone = np.zeros(len(b) + 1, dtype=bool)
        for i in range(len(b) - length + 1):
            if counts[b[i : i + length]] > 1:
                gone[i : i + length] = True
        kept = bytes(x for x, g in zip(b, gone) if not g)
        found.append((len(b), int(gone.sum()), int((np.diff(np.append(False, gone).astype(int)) == 1).sum()), kept))
    return found


@pytest.mark.parametrize("held", [1 << 21, 70, 5])
def test_sorted_pieces_match_all_pairs(monkeypatch, held):
    """Also with queues that go to disk."""
    monkeypatch.setattr(suffixes, "HELD", held)
    rng = np.random.default_rng(8)
    left, right = rng.integers(0, 12, 60), rng.integers(4, 14, 60)
    pieces = ["".join([*rng.choice(["a", "b"], a), "xyzx", *rng.choice(["a", "b"], b - 4)]).encode() for a, b in zip(left, right)]
    ends = np.cumsum(left + right)
    begins = ends - left - right
    piece, place = suffixes.repeated_windows(np.frombuffer(b"".join(pieces), np.uint8), begins, begins + left, ends, 10)
    strings = [(i, j, left[i] - j, p[j : j + 10]) for i, p in enumerate(pieces) for j in range(left[i] + 1) if j + 10 <= len(p)]
    counts = Counter(s[2:] for s in strings)
    assert {*zip(piece.tolist(), place.tolist())} == {(i, j) for i, j, *s in strings if counts[tuple(s)] > 1}


@pytest.mark.parametrize("compared", [500, 2])
def test_repeats_match_a_search_for_every_string(spark, monkeypatch, compared):
    """Also with anchors that must be cut again."""
    monkeypatch.setattr(repeats, "COMPARED", compared)
    rng = np.random.default_rng(7)

    def text(n):
        return "".join(rng.choice(list("ab cdeéß"), n))

    common, short = text(70), text(38)
    texts = [text(rng.integers(0, 90)) + common[rng.integers(0, 9) : 70 - rng.integers(0, 9)] + text(rng.integers(0, 90)) for _ in range(12)]
    texts += [text(30) + short + text(30) for _ in range(6)] + [None, "", "x", text(39), "a" * 300, "ab " * 60, text(50) + "ab " * 30, "\0" * 90 + "b"]
    texts += texts[:2] + [texts[3] + "!", texts[4] * 2, common, common[:40]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, texts[5], "y")], "doc_id long, text string, body string")
    monkeypatch.setattr(repeats.repeated_spans, "__defaults__", (40, (8, 32)))
    rows = repeats.remove_repeats(docs, 40).collect()
    wanted = expected([*texts, texts[5]], 40)
    assert len(rows) == len(wanted)
    for r in rows:
        assert (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) == wanted[-1 if r["doc_id"] is None else r["doc_id"]], r["doc_id"]
        assert r["body"] == ("y" if r["doc_id"] is None else "x")


def test_no_documents_give_no_rows(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
