"""Texts with their middle moved, against a plain regular expression."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from clicklens.llm.fill_middle import Units, fill_in_middle, restored

UNITS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def made_up_texts() -> list[str | None]:
    pick = random.Random(8)
    characters = "ab é日🙂\n\t \x0b\x08\x0e\x1f! \u0089　"
    texts = ["".join(pick.choices(characters, k=pick.randint(0, 40))) for _ in range(600)]
    return [None, "", " ", "\n \n", "x", "a<M>b c", "a <P", "<", "<S >", "word " * 50_000, "x" * 100_000, *texts]


def test_units_end_where_the_pattern_says():
    texts = [t or "" for t in made_up_texts()]
    raw = [t.encode() for t in texts]
    units = Units(np.frombuffer(b"".join(raw), np.uint8), np.cumsum([len(t) for t in raw]))
    assert units.count.tolist() == [len(UNITS.findall(t)) for t in texts]
    for share in (0, 0.3, 0.7, 1):
        after = (units.count * share).astype(np.int64)
        cut = units.cut(after) - units.starts
        assert cut.tolist() == [len("".join(UNITS.findall(t)[:n]).encode()) for t, n in zip(texts, after, strict=True)]


def test_middles_move_and_come_back(spark):
    texts = made_up_texts()
    # Columns that are named like those of the result.
    rows = [(i, t, "mine", 5) for i, t in enumerate(texts)] + [(None, "no id here", "mine", 5), (3, "an id again", "mine", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, n_units int").repartition(3)
    found = fill_in_middle(docs).select("*", restored().alias("back")).collect()
    assert sorted((r.doc_id or -1, r.back) for r in found) == sorted((i or -1, t or "") for i, t, *_ in rows)
    forms = set()
    for row in found:
        text, digest = row.back, hashlib.sha256(f"42:{'' if row.doc_id is None else row.doc_id}".encode()).hexdigest()
        h = [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
        units = UNITS.findall(text)
        a, b = sorted(x % (len(units) + 1) for x in h[:2])
        prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
        forms.add(row.form)
        if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
            want = ("plain", text, None, None)
        elif h[3] % 100 < 80:
            want = ("spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(prefix), len(middle))
        else:
            want = ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(prefix), len(middle))
        assert (row.form, row.text, row.prefix_chars, row.middle_chars) == want
        assert row.n_units == len(units)
    assert forms == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0)).count() == 0
