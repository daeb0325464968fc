"""Which products a search should have shown: names ranked by BM25."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions import is_search

# How soon further occurrences of a word stop counting, and how much long names lose.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def words_of(text: str) -> list[str]:
    """The words of a text in lower case: runs of letters, marks and digits after NFKC."""
    import regex

    return [word.lower() for word in regex.findall(r"[\p{L}\p{M}\p{Nd}]+", unicodedata.normalize("NFKC", text))]


def with_words(texts: DataFrame, column: str) -> DataFrame:
    """Each different, non-NULL text of a column with its ``words``."""

    def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [words_of(text) for text in batch[column].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch[column], pa.array(words, pa.list_(pa.string()))], [column, "words"])

    different = texts.select(column).where(F.col(column).isNotNull()).distinct()
    return different.mapInArrow(divide, f"{column} string, words array<string>")


def keyword_products(actions: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` product names that fit each searched keyword best.

    Output: ``keyword``, ``position`` from 1, ``product_name`` and its BM25 ``score``.
    Keywords without a word in any name have no row. Scores that agree to six decimals
    are ties, which go to the smaller name. Keywords of the same words are ranked once.
    """
    names = with_words(products, "product_name").select("product_name", "words", F.size("words").alias("length"))
    totals = names.agg(F.struct(F.count(F.lit(1)).alias("names"), F.avg("length").alias("average"))).scalar()
    postings = names.select("product_name", "length", F.explode("words").alias("word")).groupBy("word", "product_name").agg(
        F.count(F.lit(1)).alias("times"), F.first("length").alias("length")
    )
    found_in = postings.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    rarity = F.log(1 + (totals["names"] - F.col("n") + 0.5) / (F.col("n") + 0.5))
    longer = 1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / totals["average"]
    weight = rarity * (SATURATION + 1) * F.col("times") / (F.col("times") + SATURATION * longer)
    weighed = postings.join(found_in, "word").select("word", "product_name", weight.alias("weight"))

    searched = with_words(actions.where(is_search()), "search_keyword").select(
        F.col("search_keyword").alias("keyword"), F.array_sort(F.array_distinct("words")).alias("words")
    )
    terms = searched.select("words").distinct().select("words", F.explode("words").alias("word"))
    scores = terms.join(weighed, "word").groupBy("words", "product_name").agg(F.sum("weight").alias("score"))
    best = Window.partitionBy("words").orderBy(F.desc(F.round("score", 6)), "product_name")
    ranked = scores.withColumn("position", F.row_number().over(best)).where(F.col("position") <= k)
    return searched.join(ranked, "words").select("keyword", F.col("position").cast("long").alias("position"), "product_name", "score")
