"""Corpus jobs on small made-up texts, against brute force."""

from __future__ import annotations

import collections
import hashlib
import random
import re
import time
import uuid

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clicklens.llm import jaccard_join, passage_dedup, quality_votes, repeats, units

SCHEMA = "doc_id long, text string, lang string, shard int, kept_text string"
WORDS = re.compile(rb"[^\x20\x09-\x0D]+")


def made_up_texts() -> dict[int, str | None]:
    """Random words with copies, near copies, shared passages and odd texts."""
    pick = random.Random(5)
    words = ["ab", "the", "Ça", "œuvre", "日本", "x", "word,", "longerword", "z\u00a0z"]

    def text(n: int) -> str:
        return "".join(pick.choice(words) + pick.choice([" ", " ", "\n", "\t  "]) for _ in range(n))

    passage, long = text(60), text(400)
    found = {1: None, 2: "", 3: " \n ", 4: "one", 5: "One", 6: "a b c d e", 7: "a b c d e", 8: "a" * 3000, 9: "a" * 3001}
    found |= {10: long, 11: long, 12: long.replace("longerword", "other", 3), 13: long + "end", 14: text(50) + long[:900]}
    found |= {20 + i: text(30) + passage + text(20) for i in range(6)}
    found |= {30: "line of words again\n" * 40, 31: text(3000), 32: passage + passage}
    return found


TEXTS = made_up_texts()


@pytest.fixture(scope="module")
def docs(spark):
    # Extra columns are named like those that the jobs use themselves.
    return spark.createDataFrame([(i, t, "en", 1, "mine") for i, t in TEXTS.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def raw(text: str | None) -> bytes:
    return (text or "").encode()


def removed_runs(size: int, starts: list[int], length: int) -> list[bool]:
    gone = [False] * size
    for start in starts:
        gone[start:start + length] = [True] * length
    return gone


@pytest.fixture(scope="module")
def crowd() -> dict[int, str]:
    """Texts that share a passage, each with words of its own around it."""
    passage = " ".join(f"p{j * j}" for j in range(60))
    return {i: " ".join([*(f"{i}a{j}" for j in range(20)), passage, *(f"{j}b{i}" for j in range(20))]) for i in range(4000)}


def check_passages(docs, texts):
    length = 35
    words = {i: WORDS.findall(raw(t)) for i, t in texts.items()}
    times = collections.Counter(tuple(w[p:p + length]) for w in words.values() for p in range(len(w) - length + 1))
    rows = passage_dedup.remove_passages(docs, length).collect()
    assert len(rows) == len(texts)
    for row in rows:
        own = words[row.doc_id]
        gone = removed_runs(len(own), [p for p in range(len(own) - length + 1) if times[tuple(own[p:p + length])] > 1], length)
        kept = b" ".join(w for w, g in zip(own, gone, strict=True) if not g)
        assert (row.n_words, row.n_removed) == (len(own), sum(gone)), row.doc_id
        assert row.kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_repeated_passages_go_everywhere(docs, empty):
    check_passages(docs, TEXTS)
    assert passage_dedup.remove_passages(empty).count() == 0


def test_runs_at_a_crowded_anchor_are_not_sent_window_by_window():
    """Made-up texts with short common phrases, of which equal windows must still meet."""
    pick = random.Random(3)
    phrases = ["".join(pick.choices("abcdefgh", k=40)) for _ in range(5)]
    raws = ["".join(pick.choice(phrases) + "".join(pick.choices("uvwxyz", k=pick.choice([0, 2, 30]))) for _ in range(20)) for _ in range(50)]
    texts = units.Texts.of(pa.array(range(50), pa.int64()), pa.array(raws))
    seen, length, times = units.Bytes(texts), 50, 9
    anchors = np.unique(repeats.anchor_runs(seen, length, 16)[3] & ~np.uint64(63)) | np.uint64(times)
    whole, *divided = (repeats.Runs(texts, seen, length, 16, [anchors.tobytes()], crowd) for crowd in (times + 1, times, times - 2, 1))
    assert not whole.crowded.any()
    for runs in divided:
        assert runs.crowded.all()
        windows = units.spread(runs.start, runs.count)
        assert sorted(windows) == sorted(units.spread(whole.start, whole.count))
        meets = collections.defaultdict(set)
        for at, core in zip(windows.tolist(), np.repeat(runs.core, runs.count).tolist(), strict=True):
            meets[texts.data[at:at + length].tobytes()].add(core)
        assert {len(cores) for cores in meets.values()} == {1}
    assert divided[0].size.sum() < 2 * whole.size.sum()


def test_large_families_of_near_copies_are_linked_quickly():
    # Made-up sets: copies of one with 1 to 60 of its 350 shingles replaced.
    pick = np.random.default_rng(1)
    sets = []
    for _ in range(2000):
        of = np.arange(350, dtype=np.uint64)
        changed = pick.choice(350, pick.integers(1, 60), replace=False)
        of[changed] = pick.integers(1000, 1 << 60, len(changed))
        sets.append(np.sort(of))
    started = time.perf_counter()
    group = jaccard_join.linked_groups(sets)
    assert time.perf_counter() - started < 8
    member = np.array([np.isin(np.arange(350), s) for s in sets], np.float32)
    overlap = member @ member.T
    np.fill_diagonal(overlap, 350)
    similar = 100 * overlap >= 80 * (700 - overlap)
    smallest, before = np.arange(2000), None
    while not np.array_equal(smallest, before):
        before, smallest = smallest, np.where(similar, smallest, 2000).min(1)
    assert len(np.unique(group)) == len(np.unique(smallest)) == len(np.unique(np.stack([group, smallest]), axis=1).T)


def test_similar_documents_share_a_group(docs, empty):
    lower = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for i, text in TEXTS.items():
        words = WORDS.findall(raw(text).translate(lower))
        sets[i] = {tuple(words[p:p + 5]) for p in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    rows = jaccard_join.similar_documents(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(sets[i]), group[i]) for i in sets}
    assert jaccard_join.similar_documents(empty).count() == 0


def test_quality_counts_match_plain_python(docs, empty):
    for row in quality_votes.score_quality(docs).collect():
        text = TEXTS[row.doc_id] or ""
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        grams = [tuple(words[p:p + 5]) for p in range(len(words) - 4)]
        times = collections.Counter(grams)
        repeated = removed_runs(len(words), [p for p, g in enumerate(grams) if times[g] > 1], 5)
        want = (len(words), sum(map(len, words)), len(lines) - len(set(lines)), sum(repeated))
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == want, row.doc_id
        assert 0 <= row.quality <= 1
    assert quality_votes.score_quality(empty).count() == 0


def test_rules_tell_junk_from_prose(spark):
    pick = random.Random(1)

    def prose() -> str:
        return " ".join("".join(pick.choices("aeinorst", k=pick.randint(2, 8))) for _ in range(80)) + "."

    good = [(i, prose()) for i in range(300)]
    junk = [(1000 + i, prose().upper().replace(" ", "### ")) for i in range(30)]
    junk += [(2000 + i, "buy this now " * 50) for i in range(30)]
    scored = quality_votes.score_quality(spark.createDataFrame(good + junk, "doc_id long, text string"))
    right = scored.where((F.col("quality") >= 0.5) == (F.col("doc_id") < 1000)).count()
    assert right >= 350
