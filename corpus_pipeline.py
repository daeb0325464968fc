"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and works on all documents that the
stage before it kept. Between stages the documents are written to the shared
folder, so a failure costs one stage at most. All stages but the last return the
columns of ``docs``, whatever other columns it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm import jaccard_join, packing, quality_votes, suffix_dedup, toxicity
from clicklens.llm.queries import tokenizer_file
from clicklens.llm.storage import written, written_alone
from clicklens.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.tiktoken"


def _free_name(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``docs`` has it."""
    while name in docs.columns:
        name += "_"
    return name


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score below one half; the model learns from the labels.

    A NULL or empty text has no toxic words and stays.
    """
    score = _free_name(docs, "score")
    model = toxicity.fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    return toxicity.with_toxicity(docs, model, docs.columns, score).where(F.col(score) < 0.5).select(*docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules take for good, weighed by their accuracy.

    Every row is judged by its own text, whatever its id. On a NULL or empty text most
    rules abstain.
    """
    whole = docs.select(F.struct(*docs.columns).alias("row"), "text")
    return quality_votes.score_quality(whole, id_column="row").where("quality >= 0.5").select("doc_id.*")


def drop_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of similar ones.

    Rows are compared by numbers of their own, so repeated and NULL ids do no harm.
    Texts without words are similar to nothing and stay.
    """
    number = _free_name(docs, "row")
    numbered = written(docs.withColumn(number, F.monotonically_increasing_id()), "numbered_documents")

    def find() -> DataFrame:
        found = jaccard_join.similar_documents(numbered, id_column=number)
        return found.where("component_id <> doc_id").select(F.col("doc_id").alias(number))

    copies = written_alone(find, "similar_documents")
    return numbered.join(copies, number, "left_anti").select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the passages that an earlier one has.

    ``n_chars``, where there is one, follows the text. A text that is repeated in
    whole becomes empty; a NULL text stays NULL. Rows that share an id do not cut each
    other.
    """
    cut = suffix_dedup.cut_repeats(docs)
    return cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cut


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every document's pieces in sequences of 2,048 tokens.

    A NULL or empty text is a piece of its end token alone.
    """
    return packing.pack_documents(docs, tokenizer_file(TOKENIZER))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("similar_documents", drop_similar),
    ("repeated_passages", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), f"pipeline_{name}")
    return docs
