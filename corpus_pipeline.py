"""From raw documents to training pieces, in stages that each work on what the last one kept.

Every stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame. ``run`` writes a
stage's result to the session's shared folder and hands the next stage what it reads
back, so a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textflow.llm import exact_dedup, jobs, mixing, near_dedup, toxicity, unigram
from textflow.session import stored
from textflow.sources.tables import load


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic."""
    model = jobs.toxicity_model(docs, load(spark, tables_dir, "labels"))
    return docs.where(toxicity.toxicity(model) < 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_dedup.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources have their weights."""
    mixed = mixing.mix_sources(docs.select(F.struct("*").alias("document"), "doc_id", "text", "source"), [3.0, 1.0, 2.0])
    return mixing.emit_copies(mixed).select("document.*")


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as pieces of the vocabulary that training uses."""
    model = unigram.UnigramModel.load(jobs.tokenizer_file("piece_bpe_32k.model"))
    return unigram.encode_documents(docs, model)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("pieces", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = load(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
