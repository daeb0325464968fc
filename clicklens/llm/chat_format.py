"""Conversations as one text each, with a mask of what a model learns to say.

Everything is a Spark expression. Turns are put in order across the cluster and
gathered in short stretches, where neighbours of one role are merged; the stretches of
a conversation then become its text. So a conversation of any length is sorted and
merged by many tasks, and only its finished text is one row.

A text reads ``<s>role<sep>text</s>`` per run of one role, with a further ``<sep>text``
for every merged turn. Where a role or text has such a control string, or ``[INST]``
and ``[/INST]``, which many models know as well, a backslash inside it keeps it from
being taken for one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BEGIN, SEPARATOR, END = "<s>", "<sep>", "</s>"
# Up to 2**STRETCH_BITS turns are gathered in one row before a conversation is put together.
STRETCH_BITS = 6


def escaped(text: Column) -> Column:
    """The text with a backslash more in each of its control strings."""
    return F.regexp_replace(text, r"(</?|\[/?)(\\*)(s>|sep>|INST\])", r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    """The text that :func:`escaped` was given."""
    return F.regexp_replace(text, r"(</?|\[/?)\\(\\*)(s>|sep>|INST\])", "$1$2$3")


def _merged(turns: Column) -> Column:
    """Sorted turns as runs of one role with their texts."""

    def run(turn: Column) -> Column:
        return F.struct(turn["role"].alias("role"), F.array(turn["text"]).alias("texts"))

    def add(runs: Column, turn: Column) -> Column:
        last = F.element_at(runs, -1)
        longer = F.struct(last["role"].alias("role"), F.array_append(last["texts"], turn["text"]).alias("texts"))
        before = F.slice(runs, 1, F.size(runs) - 1)
        return F.when(last["role"] == turn["role"], F.array_append(before, longer)).otherwise(F.array_append(runs, run(turn)))

    return F.aggregate(F.slice(turns, 2, F.size(turns)), F.array(run(turns[0])), add)


def _segments(runs: Column, learnt_role: str) -> Column:
    """Runs as pieces of text, each with whether a model learns to write it.

    Where a run goes on in the next stretch, neither a beginning nor an end is written.
    """
    roles = F.transform(runs, lambda r: r["role"])
    none = F.array(F.lit(None).cast("string"))
    around = F.arrays_zip(
        runs.alias("run"),
        F.concat(none, F.slice(roles, 1, F.size(roles) - 1)).alias("before"),
        F.concat(F.slice(roles, 2, F.size(roles)), none).alias("after"),
    )

    def piece(text: Column, learnt: Column) -> Column:
        return F.struct(text.alias("text"), learnt.alias("learnt"))

    def written(at: Column) -> Column:
        run, fixed = at["run"], F.lit(False)
        begin = F.when(run["role"].eqNullSafe(at["before"]), F.lit("")).otherwise(F.concat(F.lit(BEGIN), escaped(run["role"])))
        end = F.when(run["role"].eqNullSafe(at["after"]), F.lit("")).otherwise(F.lit(END))
        texts = F.transform(
            run["texts"],
            lambda t: F.array(piece(F.lit(SEPARATOR), fixed), piece(escaped(t), run["role"] == learnt_role)),
        )
        return F.concat(F.array(piece(begin, fixed)), F.flatten(texts), F.array(piece(end, fixed)))

    return F.flatten(F.transform(around, written))


def format_conversations(turns: DataFrame, learnt_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, its text ``formatted``, and ``segments``.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored. The segments
    are the text in pieces, ``text`` and ``learnt``: the latter is true for what
    ``learnt_role`` says. Turns are ordered by ``turn``, NULL first, those with equal
    numbers by role and then in a fixed order; repeated rows are turns of their own. A
    NULL role or text counts as an empty one, and turns with a NULL ``conv_id`` are one
    conversation.
    """
    said = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    order = ["conv_id", "turn", "role", F.xxhash64("text")]
    placed = said.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    stretches = placed.groupBy("conv_id", F.shiftright("place", STRETCH_BITS).alias("stretch")).agg(
        F.sort_array(F.collect_list(F.struct("place", "role", "text"))).alias("turns")
    )
    merged = stretches.select("conv_id", F.struct("stretch", _merged(F.col("turns")).alias("runs")).alias("part"))
    whole = merged.groupBy("conv_id").agg(F.sort_array(F.collect_list("part")).alias("parts"))
    runs = F.flatten(F.transform("parts", lambda p: p["runs"]))
    segments = whole.select("conv_id", _segments(runs, learnt_role).alias("segments"))
    return segments.select("conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments")


def read_turns(formatted: str | Column = "formatted") -> Column:
    """The turns of a formatted conversation, as structs of ``role`` and ``text``."""
    formatted = F.col(formatted) if isinstance(formatted, str) else formatted

    def turns(run: Column) -> Column:
        parts = F.transform(F.split(F.substring_index(run, BEGIN, -1), SEPARATOR), unescaped)
        return F.transform(
            F.slice(parts, 2, F.size(parts)), lambda text: F.struct(parts[0].alias("role"), text.alias("text"))
        )

    runs = F.split(formatted, END)
    return F.flatten(F.transform(F.slice(runs, 1, F.size(runs) - 1), turns))


def learnt_text(segments: str | Column = "segments") -> Column:
    """All text under the mask, as it was said, with nothing in between."""
    segments = F.col(segments) if isinstance(segments, str) else segments
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learnt"]), lambda s: unescaped(s["text"])), "")
