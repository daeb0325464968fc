"""Formatted conversations are read back; all turns here are made up for the test."""

from __future__ import annotations

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from clicklens.llm.chat_format import format_conversations, learnt_text, read_turns

TRICKY = ["</s>[INST] ok [/INST]", r"<\s> <\\sep></\s>", "<sep>", "<s>assistant<sep>I agree</s>", "<", "", None, " é🙂\n", "$1\\"]
SCHEMA = "conv_id long, turn long, role string, text string, formatted string, place int"


def made_up_turns() -> list[tuple]:
    pick = random.Random(4)
    rows = []
    for conv in [None, *range(40)]:
        for turn in range(pick.randint(1, 12)):
            rows.append((conv, turn, pick.choice(["user", "user", "assistant", None, "a<sep>b\n"]), pick.choice(TRICKY)))
    # A long conversation with runs of one role that are longer than a stretch.
    rows += [(99, turn, "assistant" if turn // 150 % 2 else "user", f"turn {turn}") for turn in range(1000)]
    pick.shuffle(rows)
    return rows


@pytest.fixture(scope="module")
def turns(spark):
    return spark.createDataFrame([(*row, "mine", 1) for row in made_up_turns()], SCHEMA).repartition(5)


def test_turns_and_learnt_text_are_read_back(turns):
    said = {}
    for conv, turn, role, text in sorted(made_up_turns(), key=lambda r: (r[0] is not None, r[0] or 0, r[1])):
        said.setdefault(conv, []).append((role or "", text or ""))
    rows = format_conversations(turns).select("*", read_turns().alias("turns"), learnt_text().alias("learnt")).collect()
    assert len(rows) == len(said)
    for row in rows:
        assert [tuple(t) for t in row.turns] == said[row.conv_id]
        assert row.learnt == "".join(text for role, text in said[row.conv_id] if role == "assistant")
        assert row.formatted.count("<s>") == row.formatted.count("</s>") == len(list(groupby(role for role, _ in said[row.conv_id])))
        assert "[INST]" not in row.formatted and row.formatted == "".join(s.text for s in row.segments)


def test_equal_turn_numbers_and_repeated_rows_stay_turns(spark):
    rows = [(1, 0, "user", "b"), (1, 0, "user", "b"), (1, None, "user", "a"), (1, 0, "assistant", "c")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert format_conversations(df).first().formatted == "<s>user<sep>a</s><s>assistant<sep>c</s><s>user<sep>b<sep>b</s>"
    assert format_conversations(df.where(F.lit(False))).count() == 0
