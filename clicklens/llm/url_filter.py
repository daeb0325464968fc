"""Judging urls by site rules and, where no rule fits, by the words in them.

Host names run words together ("cheappills"). A unigram Viterbi search splits
each part of a host into its likeliest words, with word frequencies taken from
the pages' own titles and from the parts of urls that are already separated.
A multinomial naive Bayes model then weighs the words of host and path. It
learns from all urls: those with a word of a given seed list count as unwanted,
so words that keep such company are learnt with them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.llm.storage import written

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Words that mark a site as unwanted.
SEED_WORDS = ("spam", "casino", "pills", "adult", "bets", "ads", "porn", "viagra", "poker", "gambling")
# Longer strings count as unknown words.
LONGEST_WORD = 24
# Urls that are divided together, as a power of two.
GROUP_BITS = 13


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, CAPITALS, SMALL)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule, such as ``example.net/en/``, that fits; NULL if none does.

    A rule fits its host and all subdomains where the path starts with the rule's.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        site, slash, start = rule.partition("/")
        fits = ((host == site) | host.endswith("." + site)) & path.startswith(slash + start)
        found = F.when(fits, rule).otherwise(found)
    return found


def split_words(name: str, costs: dict[str, float], total: float) -> list[str]:
    """The likeliest division of ``name`` into words.

    ``costs`` has each known word's negative log probability. An unknown string
    costs more with each character, so known words win wherever they fit.
    """
    best, back = [0.0], [0]
    for end in range(1, len(name) + 1):
        options = []
        for start in range(max(0, end - LONGEST_WORD), end):
            cost = costs.get(name[start:end])
            if cost is None:
                cost = total + 2.5 * (end - start)
            options.append((best[start] + cost, start))
        cost, start = min(options)
        best.append(cost)
        back.append(start)
    words, end = [], len(name)
    while end:
        words.append(name[back[end]:end])
        end = back[end]
    return words[::-1]


def word_counts(pages: DataFrame, url_column: str, html_column: str) -> DataFrame:
    """How often words occur in titles and between the separators of urls."""
    title = F.regexp_extract(F.coalesce(F.col(html_column), F.lit("")), r"(?is)<title[^>]*>(.*?)</title>", 1)
    host, path = url_host(F.col(url_column)), url_path(F.col(url_column))
    parted = F.array_join(F.filter(F.split(host, r"\."), lambda x: x.contains("-")), " ")
    text = F.lower(F.concat_ws(" ", title, parted, path))
    words = pages.select(F.explode(F.split(text, r"[^\p{L}]+")).alias("word"))
    return words.where(F.length("word").between(1, LONGEST_WORD)).groupBy("word").count()


def segment_urls(urls: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``words``, the words of host and path, to rows with ``host`` and ``path``.

    Urls are taken in groups of some thousands. Each group asks for the counts of all
    strings inside its names, so every word of the table counts, however rare, and no
    task holds more of the dictionary than its own urls need.
    """
    columns, counts = urls.columns, written(counts, "word_counts")
    total = math.log((counts.agg(F.sum("count")).first()[0] or 0) + 1)
    parts = F.concat(F.split("host", "[.-]"), F.split(F.lower("path"), r"[^\p{L}]+"))
    group = F.shiftright(F.monotonically_increasing_id(), GROUP_BITS)
    grouped = written(urls.withColumn("parts", parts).withColumn("group", group), "url_parts")

    def inside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names: dict[int, set[str]] = {}
            for group, parts in zip(batch["group"].to_pylist(), batch["parts"].to_pylist(), strict=True):
                names.setdefault(group, set()).update(parts)
            for group, parts in names.items():
                found: set[str] = set()
                for name in parts:
                    for start in range(len(name)):
                        found.update(name[start:end] for end in range(start + 1, min(start + LONGEST_WORD, len(name)) + 1))
                        if len(found) > 100_000:
                            yield _asked(group, found)
                            found = set()
                yield _asked(group, found)

    def split(left: pa.Table, right: pa.Table) -> pa.Table:
        known = {w: total - math.log(n) for w, n in zip(right["word"].to_pylist(), right["count"].to_pylist(), strict=True)}
        divide = cache(lambda name: split_words(name, known, total))
        found = [[w for part in parts for w in divide(part)] for parts in left["parts"].to_pylist()]
        return left.select(columns).append_column("words", pa.array(found, pa.list_(pa.string())))

    asked = grouped.select("group", "parts").mapInArrow(inside, "group long, word string")
    known = asked.join(counts, "word").select("group", "word", "count")
    return grouped.groupBy("group").cogroup(known.groupBy("group")).applyInArrow(split, f"{_ddl(urls)}, words array<string>")


def _asked(group: int, words: set[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([group] * len(words), pa.int64()), pa.array(list(words), pa.string())], ["group", "word"])


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in df.dtypes)


def judge_urls(
    pages: DataFrame,
    rules: dict[str, str],
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    seeds: tuple[str, ...] = SEED_WORDS,
) -> DataFrame:
    """One row per page: ``page_id, host, path, rule, verdict, unwanted``.

    ``rules`` maps rules to "allow" or "block". Where none fits, the verdict is
    "block" if the model's probability ``unwanted`` is at least one half. A url
    that is NULL or lacks ``://`` has an empty host and path and is judged by
    the share of unwanted urls alone. Without any seed word all are allowed.
    """
    urls = pages.select(
        F.col(id_column).alias("page_id"),
        url_host(F.col(url_column)).alias("host"),
        url_path(F.col(url_column)).alias("path"),
    )
    parted = written(segment_urls(urls, word_counts(pages, url_column, html_column)), "url_words")
    seeded = F.arrays_overlap("words", F.array(*[F.lit(w) for w in seeds]))
    marked = parted.select("page_id", "words", F.coalesce(seeded, F.lit(False)).alias("bad"))
    sizes = {r["bad"]: r["count"] for r in marked.groupBy("bad").count().collect()}
    decided = parted.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    by_rule = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        by_rule = F.when(F.col("rule") == rule, verdict).otherwise(by_rule)
    if not sizes.get(True):
        return decided.select(
            "page_id", "host", "path", "rule", F.coalesce(by_rule, F.lit("allow")).alias("verdict"), F.lit(0.0).alias("unwanted")
        )
    terms = marked.select("bad", F.explode("words").alias("word")).groupBy("word").agg(
        F.count_if("bad").alias("n_bad"), F.count_if(~F.col("bad")).alias("n_good")
    )
    terms = written(terms, "url_terms")
    all_terms = terms.agg(F.sum("n_bad"), F.sum("n_good"), F.count("*")).first()
    odds = F.log((F.col("n_bad") + 0.1) / (all_terms[0] + 0.1 * all_terms[2])) - F.log(
        (F.col("n_good") + 0.1) / (all_terms[1] + 0.1 * all_terms[2])
    )
    prior = math.log(sizes[True] / max(sizes.get(False, 0), 1))
    # Urls share hosts, so each different list of words is scored once.
    lists = parted.select("words").distinct().withColumn("id", F.xxhash64("words"))
    scores = (
        lists.select("id", F.explode("words").alias("word"))
        .join(terms.select("word", odds.alias("odds")), "word")
        .groupBy("id")
        .agg(F.sum("odds").alias("odds"))
    )
    chance = 1 / (1 + F.exp(-(F.coalesce("odds", F.lit(0.0)) + prior)))
    return (
        decided.withColumn("id", F.xxhash64("words"))
        .join(scores, "id", "left")
        .withColumn("unwanted", chance)
        .select(
            "page_id", "host", "path", "rule",
            F.coalesce(by_rule, F.when(F.col("unwanted") >= 0.5, "block").otherwise("allow")).alias("verdict"),
            "unwanted",
        )
    )
