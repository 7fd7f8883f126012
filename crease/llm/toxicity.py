"""Toxicity scoring with a weighted finite-state pattern grammar.

A text passes through a chain of small finite-state transducers:

1. The lexical transducer maps each word to a class: insult, threat verb,
   target (you, he, ...), negation, reported speech, or other.  The insult
   lexicon holds common insults and word stems learned from labelled texts,
   each with its log-odds of marking a toxic text.
2. Four memory machines run over the classes.  Each remembers for a few words
   that its trigger was read, and forgets at the end of a clause.
   :func:`compose` multiplies them into one transition table.
3. Reading an insult emits a clause whose kind follows from the composed
   state: reported, negated, aimed at someone, or plain.  A target soon after a
   threat verb emits a threat clause.

The score is a logistic function of the clause weights.  Its coefficients start
from a prior in which negated and reported clauses count little, and move away
from it only as far as labelled texts support.

Null and empty texts have no clause and get the score of a clean text.  Rows
are scored one by one, so copies get equal scores and an empty table stays empty.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.llm.common import bounded_sample, stage
from crease.llm.words import Words, chunks, split

OTHER, TARGET, NEGATION, REPORT, THREAT, INSULT = range(6)
CLAUSE_END = 8  # added to a word's class when a clause ends after it

# Word classes for English, German, French and Spanish.
WORDS = {
    TARGET: "you your you're he she they him her them du dich dir ihr euch tu toi vous usted ustedes él ella".split(),
    NEGATION: "not never no isn't aren't wasn't don't nicht kein keine nie pas jamais non nunca jamás".split(),
    REPORT: "said says called calls quoted wrote claimed sagte nannte schrieb dit appelle écrit dijo llamó escribió".split(),
    THREAT: "kill hurt murder stab shoot strangle töten umbringen erschießen tuer poignarder matar matarte apuñalar".split(),
}
INSULTS = (
    "idiot stupid moron loser trash scum pathetic worthless disgusting clown imbecile dumbass bastard "
    "dummkopf arschloch abschaum crétin connard ordure estúpido imbécil basura"
).split()
INSULT_WEIGHT = 4.0  # log-odds of a listed insult that no labelled text has shown

KINDS = ("plain", "aimed", "negated", "reported", "threat")
# Prior of the score: intercept, one coefficient per clause kind, and one for the log of the number of words.
PRIOR = np.array([-3.0, 1.0, 1.3, 0.2, 0.3, 1.5, 0.0])
STEM = range(4, 9)  # stem lengths in characters
_PUNCTUATION = "\"'.,;:!?()[]{}<>«»¿¡“”‘’…*_-"


@dataclass(frozen=True)
class Memory:
    """Machine that stays active for ``reach`` words after reading ``trigger``."""

    trigger: int
    reach: int

    def step(self, state: int, tag: int) -> int:
        return self.reach if tag == self.trigger else max(0, state - 1)


MACHINES = (Memory(TARGET, 4), Memory(NEGATION, 3), Memory(REPORT, 6), Memory(THREAT, 4))


def compose(machines: tuple[Memory, ...]) -> tuple[list[list[int]], list[tuple[bool, ...]]]:
    """Product of the machines: next state by (state, tag), and which machines are active in a state."""
    sizes = [m.reach + 1 for m in machines]
    states = list(np.ndindex(*sizes))
    number = {s: i for i, s in enumerate(states)}
    step = [[number[tuple(m.step(x, tag) for m, x in zip(machines, s))] for tag in range(6)] for s in states]
    return step, [tuple(x > 0 for x in s) for s in states]


STEP, ACTIVE = compose(MACHINES)
_REACH = max(m.reach for m in MACHINES)


class Lexicon:
    """Lexical transducer: word as written → its class, plus CLAUSE_END, and its weight as an insult."""

    def __init__(self, stems: dict[str, float]):
        self.weights = {w: INSULT_WEIGHT for w in INSULTS} | stems
        self.classes = {w: tag for tag, words in WORDS.items() for w in words}
        self.lengths = sorted({len(w) for w in self.weights})

    def weight(self, word: str) -> float:
        """Largest weight of a stem that ``word`` begins with; 0 if none."""
        core = word.strip(_PUNCTUATION).lower()
        return max((self.weights.get(core[:n], 0.0) for n in self.lengths), default=0.0)

    def tag(self, word: str) -> int:
        core = word.strip(_PUNCTUATION).lower()
        tag = self.classes.get(core, OTHER)
        if not tag:
            for n in self.lengths:
                if core[:n] in self.weights:
                    tag = INSULT
                    break
        return tag + CLAUSE_END if word[-1] in ".;!?" else tag


def clauses(texts: Words, lexicon: Lexicon) -> Iterator[tuple[int, int, float]]:
    """(text, index into KINDS, weight) of each clause that the grammar matches."""
    vocabulary = texts.vocabulary.to_pylist()
    tags = np.array([lexicon.tag(w) for w in vocabulary], dtype=np.uint8)[texts.codes]
    events = np.flatnonzero((tags & 7) >= THREAT)
    owners = np.searchsorted(texts.bounds, events, "right") - 1
    for at, text in zip(events.tolist(), owners.tolist()):
        first, last = int(texts.bounds[text]), int(texts.bounds[text + 1])
        state = _run(0, tags[max(first, at - _REACH) : at].tolist())
        aimed, negated, reported, _ = ACTIVE[state]
        held = 3 if reported else 2 if negated else None
        if tags[at] & 7 == INSULT:
            yield text, held or int(aimed), lexicon.weight(vocabulary[texts.codes[at]])
            continue
        for tag in tags[at : min(last, at + _REACH)].tolist():  # a threat needs someone it is aimed at
            if tag & 7 == TARGET and ACTIVE[state][3]:
                yield text, held or 4, INSULT_WEIGHT
                break
            state = _run(state, [tag])
            if tag & CLAUSE_END:
                break


def _run(state: int, tags: list[int]) -> int:
    for tag in tags:
        state = 0 if tag & CLAUSE_END else STEP[state][tag]
    return state


def features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """A row for each text: summed clause weights by kind, then the log of the number of words."""
    parts = [np.zeros((0, len(KINDS) + 1))]
    for chunk in chunks(texts):
        split_texts = split(chunk, lower=False)
        out = np.zeros((len(chunk), len(KINDS) + 1))
        for text, kind, weight in clauses(split_texts, lexicon):
            out[text, kind] += weight
        out[:, -1] = np.log1p(np.diff(split_texts.bounds))
        parts.append(out)
    return np.vstack(parts)


@dataclass
class Grammar:
    """A fitted grammar: stem weights and the coefficients of the score."""

    stems: dict[str, float] = field(default_factory=dict)
    coefficients: np.ndarray = field(default_factory=lambda: PRIOR)

    def scorer(self) -> Column:
        """Function of a text column giving its score between 0 and 1."""
        stems, coefficients = self.stems, self.coefficients

        @F.arrow_udf("double")
        def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            lexicon = Lexicon(stems)
            for texts in batches:
                yield pa.array(_logistic(features(texts, lexicon), coefficients))

        return score


def _logistic(x: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(coefficients[0] + x @ coefficients[1:], -30, 30)))


def stem_counts(texts: pd.Series, toxic: pd.Series) -> pd.DataFrame:
    """Number of toxic and of clean texts that hold each word stem."""
    counts = (Counter(), Counter())
    for text, label in zip(texts, toxic):
        words = {w.strip(_PUNCTUATION) for w in (text or "").lower().split()}
        counts[label == 1].update({w[:n] for w in words for n in STEM if n <= len(w)})
    stems = list(counts[0].keys() | counts[1].keys())
    return pd.DataFrame({"stem": stems, "clean": [counts[0][s] for s in stems], "toxic": [counts[1][s] for s in stems]})


def choose_stems(counts: pd.DataFrame, n_toxic: int, n_clean: int, least: float = 2.5) -> dict[str, float]:
    """Stems whose log-odds of a toxic text are at least ``least``.

    A stem goes if one longer stem accounts for nearly all of its toxic texts
    (``tra`` for ``trash``), and a longer stem goes if a shorter one stays."""
    toxic, clean = counts["toxic"] + 0.5, counts["clean"] + 0.5
    odds = np.log(toxic / (n_toxic + 1)) - np.log(clean / (n_clean + 1))
    lower = odds - np.sqrt(1 / toxic + 1 / clean)
    good = (lower >= least - 1) & (odds >= least) & (counts["toxic"] >= 5)
    toxic_texts = dict(zip(counts["stem"], counts["toxic"]))
    longer = Counter()
    for stem, n in toxic_texts.items():
        for k in STEM:
            if k < len(stem):
                longer[stem[:k]] = max(longer[stem[:k]], n)
    chosen: dict[str, float] = {}
    for stem, weight in sorted(zip(counts["stem"][good], np.minimum(odds[good], 6.0)), key=lambda x: (len(x[0]), x[0])):
        if longer[stem] < 0.9 * toxic_texts[stem] and not any(stem[:k] in chosen for k in STEM):
            chosen[stem] = float(weight)
    return chosen


def fit_score(x: np.ndarray, y: np.ndarray, prior_rows: float = 5.0) -> np.ndarray:
    """Logistic regression by Newton steps, drawn to PRIOR with the strength of ``prior_rows`` rows."""
    x = np.hstack([np.ones((len(x), 1)), x])
    w = PRIOR.copy()
    for _ in range(30):
        p = _logistic(x[:, 1:], w)
        gradient = x.T @ (p - y) + prior_rows * (w - PRIOR)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + prior_rows * np.eye(len(w))
        step = np.linalg.solve(hessian, gradient)
        w = w - step / max(1.0, np.abs(step).max())
    return w


def fit(labelled: DataFrame, max_rows: int = 20_000, max_stems: int = 5_000) -> Grammar:
    """Fit a grammar to ``labelled`` (doc_id, text, toxic 0/1).

    At most ``max_rows`` labelled rows are used, chosen by the hash of their
    id.  One half of them gives the stem weights, the other the coefficients,
    so that a stem's chance matches do not count twice.  Rows without a label
    are left out; with no labelled rows the built-in lexicon and prior remain."""
    rows = labelled.where(F.col("toxic").isNotNull()).select("doc_id", "text", F.col("toxic").cast("int").alias("toxic"))
    chosen = bounded_sample(rows.select("doc_id", "toxic"), "doc_id", max_rows)
    # Both sides of this join are read by id; the broadcast side holds max_rows ids at most.
    sample = stage(rows.join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi"), "toxicity-sample")
    half = F.xxhash64("doc_id", F.lit("half")) % 2 == 0

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield stem_counts(b["text"], b["toxic"])

    sizes = {r["toxic"]: r["count"] for r in sample.where(half).groupBy("toxic").count().collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    counts = (
        sample.where(half)
        .mapInPandas(count, "stem string, clean long, toxic long")
        .groupBy("stem")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where(F.expr(f"toxic >= 5 and toxic * {n_clean + 1} > 4 * clean * {n_toxic + 1}"))
        .orderBy(F.desc("toxic"), "stem")
        .limit(max_stems)
        .toPandas()
    )
    stems = choose_stems(counts, n_toxic, n_clean)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lexicon = Lexicon(stems)
        for b in batches:
            x = features(pa.array(b["text"], pa.string()), lexicon)
            yield pd.DataFrame({"x": list(x), "y": b["toxic"]})

    measured = sample.where(~half).mapInPandas(measure, "x array<double>, y int").toPandas()
    if measured.empty:
        return Grammar(stems)
    return Grammar(stems, fit_score(np.array(measured["x"].tolist()), measured["y"].to_numpy(float)))


def score_documents(docs: DataFrame, grammar: Grammar, threshold: float = 0.3, text_col: str = "text") -> DataFrame:
    """``docs`` with toxicity_score (0 to 1) and is_toxic (score of ``threshold`` or more)."""
    scored = docs.withColumn("toxicity_score", grammar.scorer()(F.col(text_col)))
    return scored.withColumn("is_toxic", F.col("toxicity_score") >= threshold)
