"""Weakly supervised document quality, in DataFrame expressions alone.

Seven rules look at simple counts of a text and vote "good", "bad" or abstain.
No rule is trusted on its own: expectation-maximisation estimates how often
each rule casts each vote for good and for bad documents, from all documents
and without labels, and the posterior probability of "good" decides.

Rules vote in one of 3 ways, so all documents fall into at most 3^7 vote
patterns. Each round of the estimation sums over that table of patterns, however
many documents there are.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.llm.storage import written

# White space between words: the space and the control characters 9 to 13.
WHITE_SPACE = " \t\n\x0b\f\r"
BETWEEN_WORDS = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
# Characters that end a sentence or a heading.
CLOSING = [".", "!", "?", ":", ";", '"', "'", ")"]
WINDOW = 5

GOOD, BAD, ABSTAIN = 1, -1, 0


def _share(part: Column, whole: Column) -> Column:
    return part / F.greatest(whole, F.lit(1))


def _vote(value: Column, good: Column, bad: Column) -> Column:
    """"Bad" wins where both hold; NULL values abstain."""
    return F.when(value.isNull(), ABSTAIN).when(bad, BAD).when(good, GOOD).otherwise(ABSTAIN)


def _repeated_words(ordered: Column) -> Column:
    """Words covered by windows that occur twice or more.

    ``ordered`` holds a text's windows as (hash, position), sorted; it is NULL
    where all windows differ.
    """
    twice = F.filter(
        ordered,
        lambda x, i: F.coalesce(F.get(ordered, i - 1)["h"] == x["h"], F.lit(False))
        | F.coalesce(F.get(ordered, i + 1)["h"] == x["h"], F.lit(False)),
    )
    starts = F.sort_array(F.transform(twice, lambda x: x["p"]))
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    return F.aggregate(
        starts,
        start,
        lambda s, p: F.struct(
            (s["n"] + p + WINDOW - F.greatest(p, s["end"])).alias("n"), (p + WINDOW).alias("end")
        ),
        lambda s: s["n"],
    )


def text_counts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Counts of every text, one row per row of ``docs``.

    Words are runs of characters other than the space and control characters
    9 to 13. A NULL text counts as empty. Returned are the id, ``n_words``,
    ``word_chars`` (characters in words), ``n_symbols`` (characters of
    ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier
    line), ``n_repeat_words`` (words inside a run of five words that occurs
    twice or more in the text) and the counts that only the rules use. A text
    is handled within its row, so nothing is shuffled.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    read = docs.select(F.col(id_column).alias("doc_id"), text.alias("t")).select(
        "doc_id",
        F.regexp_count("t", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.regexp_count("t", F.lit("[A-Z]")).cast("long").alias("n_capitals"),
        F.array_remove(F.split("t", BETWEEN_WORDS), "").alias("w"),
        F.filter(F.split("t", "\n"), lambda x: F.trim(x, F.lit(WHITE_SPACE)) != "").alias("l"),
    )
    hashed = read.select(
        "doc_id",
        F.size("w").cast("long").alias("n_words"),
        F.length(F.array_join("w", "")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size("l") - F.size(F.array_distinct("l"))).cast("long").alias("n_dup_lines"),
        F.size("l").cast("long").alias("n_lines"),
        F.size(F.filter("l", lambda x: F.right(F.rtrim(x), F.lit(1)).isin(*CLOSING))).cast("long").alias("n_closed_lines"),
        "n_capitals",
        F.transform("w", lambda x: F.xxhash64(x)).alias("h"),
    )
    grams = F.when(
        F.col("n_words") >= WINDOW,
        F.transform(
            F.sequence(F.lit(0), F.size("h") - WINDOW),
            lambda i: F.xxhash64(*[F.get("h", i + k) for k in range(WINDOW)]),
        ),
    )
    counted = hashed.withColumns(
        {"n_distinct_words": F.size(F.array_distinct("h")).cast("long"), "g": grams}
    ).drop("h")
    paired = F.when(
        F.size(F.array_distinct("g")) < F.size("g"),
        F.sort_array(F.transform("g", lambda x, i: F.struct(x.alias("h"), i.alias("p")))),
    )
    rest = [c for c in counted.columns if c != "g"]
    return counted.select(*rest, paired.alias("o")).select(
        *rest, F.coalesce(_repeated_words(F.col("o")), F.lit(0)).cast("long").alias("n_repeat_words")
    )


def rule_votes() -> dict[str, Column]:
    """Each rule's vote, from the columns of :func:`text_counts`."""
    c = F.col
    symbols = _share(c("n_symbols"), c("word_chars"))
    capitals = _share(c("n_capitals"), c("word_chars"))
    repeats = _share(c("n_repeat_words"), c("n_words"))
    lines = _share(c("n_dup_lines"), c("n_lines"))
    closed = _share(c("n_closed_lines"), c("n_lines"))
    length = _share(c("word_chars"), c("n_words"))
    variety = F.when(c("n_words") >= 30, _share(c("n_distinct_words"), F.least(c("n_words"), F.lit(1000))))
    return {
        "v_symbols": _vote(symbols, symbols < 0.01, symbols > 0.05),
        "v_capitals": _vote(capitals, capitals < 0.1, capitals > 0.3),
        "v_repeats": _vote(repeats, repeats < 0.05, repeats > 0.2),
        "v_lines": _vote(lines, lines == 0, lines > 0.3),
        "v_closed": _vote(closed, closed > 0.9, closed < 0.6),
        "v_length": _vote(length, length.between(3.5, 7.5), ~length.between(2.5, 12)),
        "v_variety": _vote(variety, variety > 0.5, variety < 0.3),
    }


def _posterior(rules: list[str], prior: float, odds: dict[tuple[str, int], float]) -> Column:
    """Probability of "good", given each vote's log odds."""
    total = F.lit(math.log(prior / (1 - prior)))
    for rule in rules:
        vote = F.lit(odds[rule, ABSTAIN])
        for v in (GOOD, BAD):
            vote = F.when(F.col(rule) == v, F.lit(odds[rule, v])).otherwise(vote)
        total = total + vote
    return 1 / (1 + F.exp(-total))


def fit_rules(patterns: DataFrame, rules: list[str], rounds: int = 30, tolerance: float = 1e-4) -> Column:
    """Estimate how the rules vote on good and on bad documents.

    ``patterns`` has one row per combination of votes and its ``n`` documents.
    In the first guess one objection outweighs all approvals, since
    most kinds of junk break one or two rules only. Every round weighs the patterns by
    their posterior and counts the votes anew, each count starting from one, so
    no vote is ever taken as proof. Returned is the posterior as an expression over the
    vote columns. An empty table leaves the first guess.
    """
    ends = {GOOD: 0.5, BAD: -5.0, ABSTAIN: 0.0}
    prior, odds = 0.5, {(r, v): ends[v] for r in rules for v in ends}
    for _ in range(rounds):
        weighed = patterns.withColumn("good", F.col("n") * _posterior(rules, prior, odds))
        sums = [F.sum("n").alias("n"), F.sum("good").alias("good")]
        for r in rules:
            for v in ends:
                sums.append(F.sum(F.when(F.col(r) == v, F.col("good"))).alias(f"{r}:{v}:good"))
                sums.append(F.sum(F.when(F.col(r) == v, F.col("n"))).alias(f"{r}:{v}:n"))
        row = weighed.agg(*sums).first()
        if not row["n"]:
            break
        good, bad = row["good"], row["n"] - row["good"]
        new = {}
        for r, v in odds:
            of_good = row[f"{r}:{v}:good"] or 0.0
            of_bad = (row[f"{r}:{v}:n"] or 0.0) - of_good
            new[r, v] = math.log((of_good + 1) / (good + 3)) - math.log((max(of_bad, 0.0) + 1) / (bad + 3))
        moved = max(abs(new[k] - odds[k]) for k in odds)
        prior, odds = (good + 1) / (row["n"] + 2), new
        if moved < tolerance:
            break
    return _posterior(rules, prior, odds)


def score_quality(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Counts, votes and the posterior ``quality`` (0 to 1) of every document.

    One row per row of ``docs``, repeated ids included; other columns of
    ``docs`` are ignored. Empty and NULL texts get a row with zero counts.
    """
    votes = rule_votes()
    counted = written(text_counts(docs, id_column, text_column).withColumns(votes), "quality_counts")
    rules = list(votes)
    patterns = written(counted.groupBy(*rules).agg(F.count("*").alias("n")), "quality_patterns")
    return counted.withColumn("quality", fit_rules(patterns, rules))
