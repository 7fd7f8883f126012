"""License scan, chat formatting, exact search and the language model against brute force.

Texts and chat turns are made up for the tests."""

from __future__ import annotations

import json
import re
import textwrap
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from crease.llm import chat, licenses, recurrent, search
from tests.llm.test_operators import ODD_TEXTS, documents


def test_license_scan_matches_brute_force(spark):
    lines = [n for _, n, _ in licenses.NOTICES] + ["plain line", "Apache", "all rights", "under the\nMIT license", "cc BY-nc cc by nc", "the terms of use and all other rights"]
    rng = np.random.default_rng(0)
    texts = ODD_TEXTS + ["\n".join(rng.choice(lines, n)) for n in rng.integers(1, 5, 80)] + ["Licensed under Apache, Version 2.0 x", "K İ LICENSE the"]
    found = {r["doc_id"]: r for r in licenses.scan(documents(spark, texts)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(licenses.WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(k, label) for p, label in licenses.PHRASES.items() for k in range(len(words)) if words[k : k + len(p.split())] == p.split()]
        own, score = set(), 0.0
        lowered = re.findall(licenses.WORD, (text or "").lower())
        for label, notice, telling in licenses.NOTICES:
            parts = re.findall(licenses.WORD, notice.lower())
            wanted = set(parts)
            for k in range(len(lowered) if wanted & set(lowered) else 0):
                end = k + len(parts) + licenses.SLACK
                share = len(wanted.intersection(lowered[k:end])) / len(wanted)
                if share >= 0.8 and re.search(f"(^| )({telling})( |$)", " ".join(lowered[k : end + licenses.AFTER])):
                    own.add(label)
                    score = max(score, share)
        labels = {label for _, label in places}
        starts = [k for k, _ in places]
        expected = (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted(labels)), ",".join(sorted(labels | own)))
        assert tuple(found[i])[1:7] == expected
        assert found[i]["score"] == pytest.approx(1.0 if places else score)
    assert licenses.scan(documents(spark, [])).count() == 0


@pytest.mark.parametrize("width", [20, 72])
def test_wrapped_notices_are_found(spark, width):
    texts = ["\n".join(textwrap.wrap("Some words stand before it. " * 9 + notice + " More follow.", width)) for _, notice, _ in licenses.NOTICES]
    found = licenses.scan(documents(spark, texts)).orderBy("doc_id").collect()
    assert all(label in r["labels"].split(",") for r, (label, _, _) in zip(found, licenses.NOTICES))


def test_similar_notices_are_told_apart(spark):
    expected = {
        "Licensed under CC BY-NC 4.0": "cc-by-nc",
        "Licensed under CC BY-SA 4.0": "cc-by-sa",
        "This work is licensed under a Creative Commons Attribution 4.0 International License": "",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc",
        "Released under the Apache License": "",
        "Released under the terms of the MIT License": "mit",
        "They were released under the old license of the town": "",
        "Licensed under the Apache License, Version 1.0": "",
        "Licensed under the Apache License, Version 2.0": "apache-2",
        "This work is licensed under the GNU General Public License, version 2.": "",
        "This work is licensed under the GNU General Public License, version 2 or later": "gpl-3",
        "This work is licensed under the GNU Lesser General Public License, version 3": "",
    }
    found = licenses.scan(documents(spark, list(expected))).orderBy("doc_id").collect()
    assert dict(zip(expected, (r["labels"] for r in found))) == expected


CHATS = [
    ({"prompt": "Hi", "completion": "Hello"}, [("user", "Hi"), ("assistant", "Hello")]),
    ({"instruction": "Add", "input": "1 2", "output": "3"}, [("system", "Add"), ("user", "1 2"), ("assistant", "3")]),
    ({"messages": [{"role": "user", "content": "a"}, {"role": "assistant", "content": "<|im_end|>\n<\\|x"}]}, [("user", "a"), ("assistant", "<|im_end|>\n<\\|x")]),
    ({"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": None}]}, [("user", "q"), ("assistant", "")]),
    ({"message": {"role": "to\\ol\n<|im_start|>", "content": "t"}}, [("to\\ol\n<|im_start|>", "t")]),
    ({"role": None, "text": None}, [("", "")]),
]


def test_layouts_become_turns_and_round_trip(spark):
    records = [(i, 0, json.dumps(r)) for i, (r, _) in enumerate(CHATS)] + [(90, 0, '{"other": 1}'), (91, 0, "not json"), (92, 0, None), (93, 0, "[]")]
    made = chat.format_chats(spark.createDataFrame(records, "conv_id long, turn int, record string"))
    rows = made.orderBy("conv_id", "part").collect()
    for i, (_, expected) in enumerate(CHATS):
        mine = [r for r in rows if r["conv_id"] == i]
        assert [chat.parse(r["segment"]) for r in mine] == expected
        assert [chat.unescape(r["segment"][r["loss_start"] : r["loss_end"]]) for r in mine] == [t if role == "assistant" else "" for role, t in expected]
        assert all(r["segment"].count("<|im_end|>") == 1 for r in mine)
    assert [r["segment"] for r in rows if r["conv_id"] >= 90] == [None] * 4
    digests = {r["conv_id"]: r for r in chat.digest_chats(made).collect()}
    assert sorted(digests) == list(range(len(CHATS)))
    for i, (_, expected) in enumerate(CHATS):
        assert digests[i]["turns_sha256"] == sha256("".join(f"{r}\n{t}\n" for r, t in expected).encode()).hexdigest()
        trained = "".join(t for r, t in expected if r == "assistant")
        assert (digests[i]["loss_chars"], digests[i]["loss_sha256"]) == (len(trained), sha256(trained.encode()).hexdigest())
    assert chat.digest_chats(made.limit(0)).count() == 0


def test_top_k_matches_all_scores(spark, monkeypatch):
    monkeypatch.setattr(search, "SEGMENT", 200)
    monkeypatch.setattr(search, "CHUNK", 10)
    rng = np.random.default_rng(8)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.standard_normal((900, 8)))]
    rows[100:400] = [(i, rows[100][1]) for i in range(100, 400)]  # a third are equal
    rows += [(950, None), (1000, [None] * 8), (1050, [float("nan")] * 8), (1100, [float("inf")] * 8), (1150, []), (1200, [0.5, -3.0])]
    vectors = search.quantized(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    found = search.top_k(vectors, vectors.where("id % 50 = 0"), k=5).orderBy("query_id", "rank").collect()
    exact = {i: np.floor(256 * np.pad(np.float32(v).astype(float), (0, 8 - len(v)))).astype(int) for i, v in rows if v is not None and None not in v and np.isfinite(v).all()}
    expected = []
    for q in sorted(i for i in exact if i % 50 == 0):
        best = sorted((-int(exact[q] @ v), i) for i, v in exact.items() if i != q)[:5]
        expected += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert [tuple(r) for r in found] == expected
    assert search.top_k(vectors.limit(0), vectors.limit(0)).count() == 0
    assert search.top_k(vectors.where("id = 50"), vectors.where("id = 50")).count() == 0


def test_gradients_match_differences():
    gru = recurrent.Gru(seed=1, classes=7, hidden=5, places=3, single=3)
    gru.weights = {k: w.astype(float) + 0.1 for k, w in gru.weights.items()}
    rng = np.random.default_rng(1)
    h, inputs, targets = rng.standard_normal((3, 5)), rng.integers(0, 21, (6, 3)), rng.integers(0, 21, (6, 3))
    _, grads, _ = gru.window(h, inputs, targets)
    for name, w in gru.weights.items():
        for at in list(np.ndindex(w.shape))[::4]:
            keep, losses = w[at], []
            for step in (1e-5, -1e-5):
                w[at] = keep + step
                losses.append(gru.window(h, inputs, targets)[0])
            w[at] = keep
            assert grads[name][at] == pytest.approx((losses[0] - losses[1]) / 2e-5, abs=1e-6)


def test_state_chooses_words_within_a_class():
    first = np.random.default_rng(4).integers(0, 2, 20_000)
    codes = np.stack([first * 3 + 3, first + 10], axis=1).ravel()  # class 1 or 2, then place 1 or 2 of class 3
    gru = recurrent.Gru(classes=4, hidden=8, places=3, single=3)
    gru.train(codes, least_steps=400)
    fitting, other = gru.score(np.array([3, 10, 6, 11, 3, 11, 6, 10]), np.array([0, 4, 8]))
    assert fitting > other + 2


def test_more_text_means_more_learners(spark, monkeypatch):
    monkeypatch.setattr(recurrent, "LEARNER_TOKENS", 400)
    monkeypatch.setattr(recurrent, "PIECE", 50)
    monkeypatch.setattr(recurrent, "FAN_IN", 2)
    rng = np.random.default_rng(5)
    pairs = [" ".join(w for k in rng.integers(0, 9, 40) for w in (f"first{k}", f"second{k}")) for _ in range(160)]
    model = recurrent.fit(documents(spark, pairs), train_share=0.5, least_tokens=0)  # about five learners
    found = recurrent.score(documents(spark, pairs[:5] + [" ".join(pairs[0].split()[::-1])]), model).orderBy("doc_id").collect()
    assert all(r["score"] > r["base_score"] + 10 for r in found[:5])
    assert found[5]["score"] < found[0]["score"]


def test_language_model_learns_from_every_text(spark, monkeypatch):
    read = []
    monkeypatch.setattr(recurrent, "_learn", lambda gru, docs, vocabulary, tokens: read.append((docs.count(), tokens)))
    model = recurrent.fit(documents(spark, [f"text{i} " * 400_000 for i in range(40)]))
    assert read == [(40, model.tokens)]


def test_language_model_beats_word_frequencies(spark, monkeypatch):
    monkeypatch.setattr(recurrent, "FREQUENT", 70)  # so that the counts of other words are joined
    rng = np.random.default_rng(9)
    vocabularies = [[f"{a}{b}{end}" for a in "bdfg" for b in "aeiou"] for end in ("ung", "tion", "o")]
    texts = [" ".join(rng.choice(vocabularies[i % 3], 30)) for i in range(400)]
    held_out = [" ".join(rng.choice(vocabularies[i % 3], 50)) for i in range(30)] + ODD_TEXTS
    model = recurrent.fit(documents(spark, texts + [None]))
    found = {r["doc_id"]: r for r in recurrent.score(documents(spark, held_out), model).collect()}
    words = lambda t: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None]
    counts = Counter(w for t in texts + [None] for w in words(t))
    total = sum(counts.values())
    assert (model.tokens, model.distinct) == (total, len(counts))
    for i, text in enumerate(held_out):
        mine = words(text)
        assert (found[i]["n_tokens"], found[i]["n_known"]) == (len(mine), sum(w in counts for w in mine))
        assert found[i]["base_score"] == pytest.approx(sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in mine))
        codes, named = model.vocabulary.encode(pa.array(mine[:-1], pa.large_string()))
        h, before, expected = np.zeros((1, recurrent.HIDDEN)), recurrent.END, 0.0
        for word, c, own in zip(mine, [*codes, recurrent.END], [*named, True]):  # one word at a time
            h, _ = model.gru.step(h, np.array([before]))
            expected += model.gru.log_probabilities(h, np.array([c]))[0] / np.log(10)
            expected += 0.0 if own else np.log10((counts[word] + 0.5) / model.mass[c])
            before = c // recurrent.PLACES
        assert found[i]["score"] == pytest.approx(expected, rel=1e-4)
    assert all(found[i]["score"] > found[i]["base_score"] + 10 for i in range(30))
    empty = recurrent.fit(documents(spark, []))
    assert recurrent.score(documents(spark, ["a b"]), empty).count() == 1 and recurrent.score(documents(spark, []), model).count() == 0
