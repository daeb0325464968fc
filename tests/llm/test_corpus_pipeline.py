"""Every stage of the corpus pipeline on made-up documents with odd rows."""

from __future__ import annotations

import collections
import random

import pytest

import corpus_pipeline as pipeline

# Columns that are named like those that stages add.
SCHEMA = "doc_id long, text string, lang string, row string, score int, n_chars long"


def prose(seed: int, words: int = 80) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("aeinorst", k=pick.randint(2, 8))) for _ in range(words)) + "."


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", "mine", 7, None if t is None else len(t)) for i, t in rows], SCHEMA).repartition(3)


def texts(df) -> list[tuple]:
    assert df.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    rows = df.collect()
    assert all((r.lang, r.row, r.score) == ("en", "mine", 7) for r in rows)
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in rows)
    return sorted(((r.doc_id, r.text) for r in rows), key=repr)


def test_toxic_documents_go(spark, tmp_path):
    # The made-up term "zorkful" marks toxic texts.
    rows = [(i, prose(i, 40) + (" zorkful" if i % 4 == 0 else "")) for i in range(240)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(160)], "doc_id long, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    odd = [(None, None), (900, ""), (1, prose(999))]
    kept = texts(pipeline.drop_toxic(spark, table(spark, rows + odd), str(tmp_path)))
    assert kept == sorted([r for r in rows if r[0] % 4] + odd, key=repr)


def test_a_bad_text_goes_without_others_of_its_id(spark):
    good = [(i, prose(i)) for i in range(300)]
    junk = [(i, "buy this now " * 50) for i in range(30)] + [(i, prose(i).upper().replace(" ", "### ")) for i in range(30, 60)]
    kept = texts(pipeline.drop_low_quality(spark, table(spark, good + junk), ""))
    assert not set(kept) & set(junk) and len(set(kept) & set(good)) > 290


def test_one_of_each_group_stays(spark):
    long = prose(1, 200)
    copies = [(5, long), (5, long), (None, long), (7, long.replace(" ", "  ")), (8, long + " end")]
    others = [(5, prose(2)), (5, None), (9, ""), (None, ""), (None, prose(3))]
    kept = texts(pipeline.drop_similar(spark, table(spark, copies + others), ""))
    assert len([r for r in kept if r in copies]) == 1 and [r for r in kept if r not in copies] == sorted(others, key=repr)


def test_repeated_passages_are_cut_and_rows_stay(spark):
    shared = " ".join(f"s{i * i}" for i in range(60))
    rows = [(1, f"first {shared}"), (2, f"{shared} é"), (2, f"{shared} é"), (2, "its own"), (3, shared), (4, None), (5, ""), (None, shared)]
    kept = texts(pipeline.cut_repeats(spark, table(spark, rows), ""))
    want = [(1, f"first {shared}"), (2, " é"), (2, " é"), (2, "its own"), (3, ""), (4, None), (5, ""), (None, "")]
    assert kept == sorted(want, key=repr)


def test_every_document_is_packed(spark):
    rows = [(1, prose(1, 3000)), (2, None), (2, ""), (3, " " * 1_200_000)]
    packed = collections.Counter()
    for r in pipeline.pack(spark, table(spark, rows), "").collect():
        packed[r.doc_id] += r.length
    assert packed[2] == 2 and packed[1] > 3000 and packed[3] > 1


@pytest.mark.parametrize("stage", [s for name, s in pipeline.STAGES])
def test_stages_take_empty_tables(spark, tmp_path, stage):
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert stage(spark, table(spark, [(1, "x")]).limit(0), str(tmp_path)).count() == 0
