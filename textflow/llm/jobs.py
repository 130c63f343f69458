"""The operators applied to the tables of a folder: each job is ``(spark, tables_dir) -> DataFrame``.

Jobs return one row for each document or page, with ids, figures and digests; the texts,
spans and files themselves come from the operators' own functions.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textflow.llm import (
    exact_dedup, html_text, id_files, manifest, mixing, near_dedup, near_vectors, quality, substring_dedup, toxicity, unigram,
    vector_codes, word_pieces,
)
from textflow.sources.tables import load

#: What ends a document among token ids.
END_ID = 2


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """One document in five, by its id, whose label no model may learn from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0


def toxicity_model(documents: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    return toxicity.fit(documents, labels.where(~held_out()))


def mix_sources_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document go into a mix of the sources weighted 3, 1, 2 in turn."""
    mixed = mixing.mix_sources(load(spark, tables_dir, "documents"), weights=[3.0, 1.0, 2.0], share=1.5, most=2.0)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def page_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every fetched page."""
    pages = load(spark, tables_dir, "pages")
    weights = html_text.count_marked(pages)
    found = pages.select("page_id", "url", html_text.page_text(weights).alias("text"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic."""
    documents = load(spark, tables_dir, "documents")
    model = toxicity_model(documents, load(spark, tables_dir, "labels"))
    scored = documents.select("doc_id", held_out().alias("held_out"), toxicity.toxicity(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are good enough: not too short or repetitive, and judged good by the rules."""
    judged = quality.judge(load(spark, tables_dir, "documents"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & (F.col("quality") >= 0.5)).alias("kept"), "quality")


def exact_copies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents have the same text, and which of them stays."""
    return exact_dedup.find_copies(load(spark, tables_dir, "documents"))


def near_copies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents share at least 85 % of their shingles, directly or through others."""
    return near_dedup.group_near_copies(load(spark, tables_dir, "documents"), similarity=0.85)


def repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document repeat passages of earlier ones, and what is left."""
    cut = substring_dedup.remove_repeats(load(spark, tables_dir, "documents"), phrase_words=13)
    return cut.select("doc_id", "n_words", "n_removed", "kept_sha256")


def word_piece_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length of each document in greedy word pieces."""
    counter = word_pieces.PieceCounter(*word_pieces.piece_vocabulary(tokenizer_file("piece_bpe_32k.model")))
    return word_pieces.count_pieces(load(spark, tables_dir, "documents"), counter)


def token_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token ids, read the files back and say what each one holds."""
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        path = id_files.write_ids(load(spark, tables_dir, "documents"), file.read(), END_ID)
    return id_files.read_ids(spark, path).select("doc_id", "start", "n_tokens", "ids_crc32")


def unigram_pieces_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document as the likeliest pieces, and whether they decode to its text."""
    model = unigram.UnigramModel.load(tokenizer_file("piece_bpe_32k.model"))
    return unigram.encode_documents(load(spark, tables_dir, "documents"), model)


def vector_codes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vector as the numbers of its parts' nearest codebook entries, and what that loses."""
    coded = vector_codes.compress(load(spark, tables_dir, "embeddings"), parts=8, entries=16, rounds=6)
    return vector_codes.with_label_errors(coded.rows).select(
        "vec_id", "code", "error", "label_error",
        F.lit(vector_codes.codebooks_sha256(coded.codebooks)).alias("codebooks_sha256"))


def manifest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proofs that all documents are in the dataset, checked after one in three was changed.

    The change turns the capital letters A to Z of a text into small ones.
    """
    documents = load(spark, tables_dir, "documents")

    def digest(text: Column) -> Column:
        return manifest.row_digest([F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text])

    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return manifest.prove(documents.select(
        F.col("doc_id").alias("id"), F.col("lang").alias("group"), digest(F.col("text")).alias("leaf"),
        F.when(changed, digest(lowered)).alias("claim"))).withColumnRenamed("id", "doc_id")


def near_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which vectors have a cosine of at least 0.9, directly or through others."""
    return near_vectors.group_near_vectors(load(spark, tables_dir, "embeddings"), similarity=0.9)
