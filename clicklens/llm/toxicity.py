"""Toxicity of documents from misspelled terms and their surroundings.

A lexicon of word beginnings is learnt from labelled documents. Its trie is
intersected with the Levenshtein automaton of every term, and the result made
deterministic, so one table lookup per character finds exact and misspelled
terms among all words at once. A term's surroundings tell abuse from quotation:
terms between quotation marks count apart, and terms that crowd within a window
of words count again. A logistic model turns these counts into a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Labelled documents that terms and weights are learnt from, at most.
SAMPLE_ROWS = 10_000
MAX_TERMS = 500
SHORTEST, LONGEST = 3, 12
# Terms of this length or more may have one letter wrong, missing or added.
FUZZY_LENGTH = 6
WINDOW = 10
QUOTES = '"“”„«»'
FEATURES = 5


@cache
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """For the first 65,536 characters: lower case, and whether a word has them."""
    text = [chr(i) for i in range(1 << 16)]
    lower = np.array([ord(c.lower()) if len(c.lower()) == 1 else i for i, c in enumerate(text)], np.int64)
    return lower, np.array([c.isalnum() for c in text])


class TermAutomaton:
    """Recognises words that begin with a term, give or take one edit.

    The first letter is always taken as right. State 0 is dead, state 1 the start.
    """

    def __init__(self, terms: list[str]):
        children: list[dict[str, int]] = [{}]
        fuzzy, ends = [False], [-1]
        for i, term in enumerate(terms):
            node = 0
            for c in term:
                if c not in children[node]:
                    children[node][c] = len(children)
                    children.append({})
                    fuzzy.append(False)
                    ends.append(-1)
                node = children[node][c]
                fuzzy[node] |= len(term) >= FUZZY_LENGTH
            ends[node] = i
        letters = sorted({c for term in terms for c in term})
        self.letter = np.zeros(1 << 16, np.int64)
        for i, c in enumerate(letters):
            self.letter[min(ord(c), (1 << 16) - 1)] = i + 1

        def wrong(node: int) -> set[tuple[int, int]]:
            """States one letter of a term further on, with an edit spent."""
            return {(n, 1) for n in children[node].values() if node and fuzzy[n]}

        def after(state: frozenset[tuple[int, int]], c: str | None) -> frozenset[tuple[int, int]]:
            found = set()
            for node, edits in state:
                if c in children[node]:
                    found.add((children[node][c], edits))
                if not edits:
                    found |= wrong(node)  # another letter stands in its place
                    if node and fuzzy[node]:
                        found.add((node, 1))  # a letter was added
            for node, edits in list(found):
                if not edits:
                    found |= wrong(node)  # a letter is missing
            return frozenset(s for s in found if not (s[1] and (s[0], 0) in found))

        states = {frozenset(): 0, frozenset({(0, 0)}): 1}
        table, waiting = {}, [frozenset({(0, 0)})]
        while waiting:
            state = waiting.pop()
            row = []
            for c in (None, *letters):
                new = after(state, c)
                if new not in states:
                    states[new] = len(states)
                    waiting.append(new)
                row.append(states[new])
            table[states[state]] = row
        self.step = np.zeros((len(states), len(letters) + 1), np.int32)
        for state, row in table.items():
            self.step[state] = row
        #: Edits of the closest term that ends in a state; 2 if none does.
        self.edits = np.full(len(states), 2, np.int8)
        for state, i in states.items():
            self.edits[i] = min((e for n, e in state if ends[n] >= 0), default=2)

    def closest(self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """For each word, the edits (0 or 1) to the closest term, or 2."""
        found = np.full(len(starts), 2, np.int8)
        active, at = np.arange(len(starts)), starts
        state = np.ones(len(starts), np.int32)
        while len(active):
            state = self.step[state, self.letter[codes[at]]]
            found[active] = np.minimum(found[active], self.edits[state])
            at = at + 1
            going = (state > 0) & (at < ends[active])
            active, at, state = active[going], at[going], state[going]
        return found


@dataclass
class ToxicityModel:
    """A lexicon and the weights of the features that count its terms."""

    terms: list[str]
    weights: np.ndarray

    def features(self, texts: list[str | None]) -> np.ndarray:
        """Counts per text: terms, misspelled terms, quoted terms, crowding, share."""
        if not hasattr(self, "_automaton"):
            self._automaton = TermAutomaton(self.terms)
        lower, is_word = _characters()
        raw = [t or "" for t in texts]
        codes = np.frombuffer("".join(t + "\n" for t in raw).encode("utf-32-le", "replace"), "<u4")
        codes = lower[np.where(codes < 1 << 16, codes, 0)]
        sizes = np.array([len(t) + 1 for t in raw], np.int64)
        begin = np.cumsum(sizes) - sizes
        inside = np.concatenate([[False], is_word[codes]])
        edge = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edge[::2], edge[1::2]
        edits = self._automaton.closest(codes, starts, ends)
        hit = np.flatnonzero(edits < 2)
        doc = np.searchsorted(begin, starts[hit], "right") - 1
        marks = np.concatenate([[0], np.cumsum(np.isin(codes, [ord(c) for c in QUOTES]))])
        before = marks[starts[hit]] - marks[begin[doc]]
        after = marks[begin[doc] + sizes[doc]] - marks[ends[hit]]
        quoted = (before % 2 == 1) & (after > 0)
        words = np.diff(np.searchsorted(starts, np.append(begin, len(codes))))
        open_hits, open_doc = hit[~quoted], doc[~quoted]
        # Terms of the same text within the window that ends at each term.
        crowd = np.arange(len(open_hits)) - np.maximum(
            np.searchsorted(open_hits, open_hits - WINDOW), np.searchsorted(open_doc, open_doc)
        )
        most = np.zeros(len(raw))
        np.maximum.at(most, open_doc, crowd)
        exact = edits[hit] == 0
        counts = [np.bincount(doc[which], minlength=len(raw)) for which in (exact & ~quoted, ~exact & ~quoted, quoted)]
        share = 100 * counts[0] / np.maximum(words, 1)
        return np.log1p(np.stack([*counts, most, share], axis=1))

    def scores(self, texts: list[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.features(texts) @ self.weights[1:] + self.weights[0])))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1, rounds: int = 50) -> np.ndarray:
    """Weights, the constant first, by Newton's method with a small penalty."""
    x = np.column_stack([np.ones(len(x)), x])
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (y - p) - ridge * weights
        bend = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(weights))
        step = np.linalg.solve(bend, slope)
        weights += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return weights


def learn_terms(labelled: DataFrame) -> list[str]:
    """Word beginnings that mark toxic texts, from rows ``text, toxic``.

    A word counts once for each pair of neighbours it has, so that copied texts
    and passages do not count again. A beginning becomes a term if most of its
    uses are toxic, by more than chance would give among as many beginnings.
    """
    words = F.split(F.lower("text"), r"[^\p{L}\p{N}]+")
    used = labelled.select("toxic", words.alias("w")).select(
        "toxic",
        F.explode(
            F.transform("w", lambda w, i: F.struct(w.alias("w"), F.xxhash64(F.get("w", i - 1), F.get("w", i + 1)).alias("by")))
        ).alias("use"),
    )
    counts = (
        used.select("toxic", "use.w", "use.by").where(F.length("w") >= SHORTEST).distinct()
        .groupBy("w").agg(F.count_if(F.col("toxic") == 1).alias("bad"), F.count("*").alias("n"))
    )
    begins = F.explode(
        F.transform(F.sequence(F.lit(SHORTEST), F.least(F.length("w"), F.lit(LONGEST))), lambda n: F.substring("w", F.lit(1), n))
    )
    stems = counts.select(begins.alias("stem"), "bad", "n").groupBy("stem").agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"))
    total = counts.agg(F.sum("bad"), F.sum("n"), F.count("*")).first()
    if not total[0] or total[0] == total[1]:
        return []
    base = total[0] / total[1]
    rate = (F.col("bad") + 0.5) / (F.col("n") + 1)
    gain = F.col("bad") * F.log(rate / base) + (F.col("n") - F.col("bad")) * F.log((1 - rate) / (1 - base))
    found = (
        stems.where("2 * bad > n").withColumn("gain", gain).where(F.col("gain") > float(np.log(total[2]) + 5))
        .orderBy(F.desc("gain"), F.desc(F.length("stem")), "stem").limit(MAX_TERMS * LONGEST).collect()
    )
    terms: list[str] = []
    for row in found:
        if len(terms) < MAX_TERMS and not any(row.stem.startswith(t) or t.startswith(row.stem) for t in terms):
            terms.append(row.stem)
    return terms


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn from documents that ``labels`` (``doc_id, toxic``) covers.

    Of more than ``sample_rows`` labels, those with the smallest hash of the id
    are used. Without labels of both kinds the model has no terms and scores all
    texts alike, low.
    """
    some = labels.where("toxic is not null").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id")).limit(sample_rows)
    labelled = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(some), "doc_id").select("text", "toxic")
    terms = learn_terms(labelled)
    if not terms:
        return ToxicityModel([], np.array([-3.0] + [0.0] * FEATURES))
    model = ToxicityModel(terms, np.zeros(FEATURES + 1))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = model.features(batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array(found.tolist(), pa.list_(pa.float64())), batch["toxic"].cast(pa.int32())], ["x", "y"])

    rows = labelled.mapInArrow(count, "x array<double>, y int").collect()
    model.weights = fit_logistic(np.array([r.x for r in rows]), np.array([r.y for r in rows]))
    return model


def with_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str], name: str = "toxicity") -> DataFrame:
    """Score every row's ``text``; returns the columns in ``keep`` and the score."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.scores(batch["text"].slice(i, 500).to_pylist()) for i in range(0, batch.num_rows, 500)]
            if found:
                yield pa.RecordBatch.from_arrays([*(batch[c] for c in keep), pa.array(np.concatenate(found))], [*keep, name])

    read = docs.select(*dict.fromkeys([*keep, "text"]))
    schema = ", ".join(f"`{c}` {kind}" for c, kind in docs.select(*keep).dtypes)
    return read.mapInArrow(score, f"{schema}, `{name}` double")
