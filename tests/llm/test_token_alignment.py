"""Aligned tokens against plain Python and the tokenizers' own libraries."""

from __future__ import annotations

import collections
import functools
import hashlib
import os
import random

import numpy as np
import pytest

from clicklens.llm.token_alignment import align_tokens
from clicklens.llm.token_groups import Aligned, Fragment, parts_of, tokenizers
from clicklens.llm.tokens import encoder

FILES = tuple(os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))
ODD_TEXTS = [
    None, "", " ", "\n", "one", "one", "  two  spaces ", "Ünïcode 日本語 🙂\t\tx", "a ▁ b", "x" * 3000, "<|endoftext|> <s> a\0b",
    "the cat sat\n\non the mat ", "123 4567.89 don't", "  　 mixed　blanks \n",
]


@pytest.fixture(scope="module")
def libraries():
    """The ids and bytes of both libraries for a text."""
    import sentencepiece
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    own = tokenizers(*FILES)

    def both(text: str) -> list[list[tuple[int, bytes]]]:
        ids = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
        return [[(i, own.text[side][i]) for i in ids[side]] for side in (0, 1)]

    return both


def plain_groups(sides) -> list[tuple[list[int], list[int]]]:
    ends = []
    for side in sides:
        at, own = 0, {}
        for n, (_, token) in enumerate(side, start=1):
            at += len(token)
            own[at] = n
        ends.append(own)
    groups, a, b = [], 0, 0
    for end in sorted(ends[0].keys() & ends[1].keys()):
        groups.append(([i for i, _ in sides[0][a:ends[0][end]]], [i for i, _ in sides[1][b:ends[1][end]]]))
        a, b = ends[0][end], ends[1][end]
    return groups


def check(rows, texts, libraries):
    groups = []
    for text in texts:
        sides = libraries(text) if text else [[], []]
        spelt = all(b"".join(t for _, t in side) == b" " + (text or "").encode() for side in sides)
        groups.append(plain_groups(sides) if spelt else [])
    links = [[(a, b) for x, y in found for a in x for b in y] for found in groups]
    held = collections.Counter(pair for found in links for pair in set(found))
    most = collections.Counter()
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    assert len(rows) == len(texts)
    for row in rows:
        found, own = groups[row.doc_id], links[row.doc_id]
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in found)
        assert row.groups == written, row.doc_id
        counts = (sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), len(own))
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == counts
        assert row.n_best == sum(held[p] == most[p[0]] for p in own) and row.count_sum == sum(held[p] for p in own)


def made_up_texts() -> list[str | None]:
    pick = random.Random(3)
    words = ["the", "tokenizer", "Straße", "naïve", "日本", "x9", "...", "end.", "\n", "\t", "▁", "don't"]
    texts = [" ".join(pick.choices(words[:-2] if i % 9 else words, k=pick.randint(1, 60))) for i in range(80)]
    return [*ODD_TEXTS, *texts, " ".join(pick.choices(words[:-2], k=3000))]


@pytest.mark.parametrize("part", [1 << 16, 40])
def test_alignment_equals_plain_python(spark, libraries, part):
    """Also with texts that are divided into hundreds of parts."""
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, pairs string")
    check(align_tokens(docs.repartition(3), *FILES, with_groups=True, part=part).collect(), texts, libraries)


def test_digests_empty_tables_and_odd_ids(spark):
    docs = spark.createDataFrame([(None, "a b"), (4, "a b"), (4, "a b"), (5, None)], "doc_id long, text string")
    plain = {r.doc_id: r.groups for r in align_tokens(docs, *FILES, with_groups=True).collect()}
    rows = align_tokens(docs, *FILES).collect()
    assert sorted((r.doc_id or -1, r.count_sum) for r in rows) == [(-1, 6), (4, 6), (4, 6), (5, 0)]
    assert {r.doc_id: r.groups for r in rows} == {i: hashlib.sha256(g.encode()).hexdigest() if g else "" for i, g in plain.items()}
    assert align_tokens(docs.limit(0), *FILES).count() == 0


def test_fragments_add_up_in_any_order():
    pick = np.random.default_rng(1)
    for _ in range(200):
        size = int(pick.integers(1, 60))
        sides = []
        for _ in range(2):
            ends = np.append(np.flatnonzero(pick.random(size - 1) < 0.3) + 1, size)
            sides.append((pick.integers(0, 9, len(ends)), ends))
        # Each side is cut at places of its own, not far from the other's.
        cuts = np.sort(pick.integers(0, size + 1, 5))
        edges = [np.array([0, *np.minimum(np.sort(cuts + pick.integers(0, 3, 5)), size), size]) for _ in sides]
        parts = [
            Fragment.of([tuple(x[(ends > e[i]) & (ends <= e[i + 1])] for x in (ids, ends)) for (ids, ends), e in zip(sides, edges, strict=True)])
            for i in range(6)
        ]
        whole = [[x.tolist() for x in side] for side in Fragment.of(sides).groups()]
        left = functools.reduce(lambda x, y: x + y, parts)
        tree = (parts[0] + (parts[1] + parts[2])) + ((parts[3] + parts[4]) + parts[5])
        for found in (left, tree, Fragment.load(tree.dump())):
            assert [[x.tolist() for x in side] for side in found.groups()] == whole


def test_long_stretches_of_one_kind(libraries):
    own = tokenizers(*FILES)
    text = "x" * 5000 + "　" * 5000 + " y"
    aligned = Aligned.texts(own, [text])
    groups = plain_groups(libraries(text))
    assert int((aligned.a_sizes * aligned.b_sizes).sum()) == sum(len(a) * len(b) for a, b in groups)
    _, pairs, times = aligned.links()
    plain = collections.Counter(a * len(own.text[1]) + b for x, y in groups for a in x for b in y)
    assert dict(zip(pairs.tolist(), times.tolist(), strict=True)) == plain
    assert "".join(t for _, side, _, t in parts_of(" " + text, 100) if side) == " " + text


@pytest.mark.parametrize("text", [" " * 2_000_000, "a" + " " * 5000 + "b\n", "\t" * 3000 + "<|endoftext|>" + "  " * 2000, "x" + "\n " * 1500])
def test_long_white_space_is_encoded(text):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert encoder(FILES[0]).encode(text).tolist() == library.encode(text, add_special_tokens=False).ids
