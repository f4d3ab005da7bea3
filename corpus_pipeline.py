"""A training corpus from raw documents, in five stages.

Each stage takes what its predecessor kept and returns documents with the same
columns; the last one adds their tokens and the text decoded from them.  Stages
are written to the shared folder and read back, so a lost executor costs one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rdfloom.llm import bpe, decontamination, repeats, similarity, toxicity
from rdfloom.llm.tables import saved, table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold; the model learns from all ``labels`` of ``docs``."""
    model = toxicity.fit(docs, table(spark, sf_dir, "labels"))
    row = docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("row"), "text")
    kept = toxicity.score(row, model).where(F.col("score") < toxicity.THRESHOLD)
    return kept.select(*[F.col(f"row.`{c}`").alias(c) for c in docs.columns])


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return similarity.keep_one(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that several of them share."""
    found = repeats.remove_repeats(docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("row"), "text"))
    return found.select(*[F.col("text") if c == "text" else F.col(f"row.`{c}`").alias(c) for c in docs.columns])


def cut_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of ``benchmark``."""
    return decontamination.remove_benchmark(docs, table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their ``token_ids`` and ``decoded``, the text that these give back."""
    return bpe.encode(docs, bpe.vocabulary(spark), decoded=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("benchmark passages", cut_benchmark),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the documents of a dataset folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
