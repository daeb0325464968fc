"""The corpus jobs over a data folder; each takes ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm import (
    chat_format,
    fill_middle,
    jaccard_join,
    nearest,
    packing,
    passage_dedup,
    quality_votes,
    sentencepieces,
    token_alignment,
    toxicity,
    url_filter,
    warc,
)
from clicklens.sources.tables import read_table

# Sites that are allowed or blocked whatever their words.
URL_RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SentencePiece ids and the text decoded from them."""
    model = tokenizer_file("piece_bpe_32k.model")
    encoded = sentencepieces.encode_texts(read_table(spark, data_dir, "documents"), model)
    return sentencepieces.decode_texts(encoded, model).select("doc_id", F.size("ids").alias("n_ids"), "ids", "text")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector, by inner product."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("id"), nearest.scaled(F.col("embedding"), 64).alias("v")
    )
    vectors = vectors.where("v is not null")
    return nearest.top_k(vectors, vectors.where("id % 20 = 0"), 20)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity; a fifth of the labels is held out of training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit_toxicity(documents, read_table(spark, data_dir, "labels").where(~held_out))
    return toxicity.with_toxicity(documents, model, ["doc_id"], "score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without any 35 words in a row that also stand elsewhere."""
    return passage_dedup.remove_passages(read_table(spark, data_dir, "documents"))


def web_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, normalise the archives and read the records back."""
    records = warc.archive_pages(read_table(spark, data_dir, "pages"))

    def page(name: str) -> Column:
        return F.regexp_replace(name, f"^{warc.RECORD_ID}", "").cast("long")

    return records.select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to allow or block every page's url, by rule or by its words."""
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """A place in a 2,048-token training sequence for every piece of a document."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word shingles."""
    return jaccard_join.similar_documents(read_table(spark, data_dir, "documents"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents to keep: two fixed limits, then the rules' posterior.

    A document fails at once with fewer than 10 words, or with over a fifth of
    its words in repeated runs of five.
    """
    scored = quality_votes.score_quality(read_table(spark, data_dir, "documents"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return scored.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (F.col("quality") >= 0.5)).alias("kept"),
        "quality",
    )


def fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half of all documents with their middle moved to the end, as digests.

    ``restored_sha256`` is that of the text rebuilt from form and output.
    """
    moved = fill_middle.fill_in_middle(read_table(spark, data_dir, "documents"))
    return moved.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(fill_middle.restored(), 256).alias("restored_sha256"),
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Every conversation formatted and read back, as counts and digests.

    ``turns_sha256`` covers role and text of all turns, a line each; ``loss_chars`` and
    ``loss_sha256`` cover what the assistant said, without anything in between.
    """
    formatted = chat_format.format_conversations(conversations).select(
        "conv_id",
        F.length("formatted").cast("long").alias("formatted_chars"),
        chat_format.read_turns().alias("turns"),
        chat_format.learnt_text().alias("learnt"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return formatted.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document, over the whole corpus."""
    files = tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model")
    return token_alignment.align_tokens(read_table(spark, data_dir, "documents"), *files).withColumnRenamed(
        "groups", "groups_sha256"
    )
