"""From raw documents to token ids: drop toxic and poor texts and near copies, mix the sources, encode.

Each stage takes (spark, docs, folder) and returns a DataFrame; ``folder`` holds
the tables that a stage needs beside the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from delayscope.llm.bpe import encode_documents
from delayscope.llm.mixture import cycled_weights, mix_documents
from delayscope.llm.overlap_join import link_near_copies
from delayscope.llm.quality import fit_quality, judge_quality, quality_limits, score_quality
from delayscope.llm.staging import settled
from delayscope.llm.toxicity import fit_toxicity, score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score below one half."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return score_toxicity(docs, fit_toxicity(docs, labels)).where("toxicity < 0.5").select(docs.columns)


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents no less likely than nearly all trusted ones of their language."""
    trusted = spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1").select("doc_id")
    scored = score_quality(docs, fit_quality(docs, trusted))
    return judge_quality(scored, quality_limits(scored, trusted)).where("keep").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that of the smallest id, of each group of near copies; those without an id all stay."""
    first = link_near_copies(docs).where("doc_id = component_id").select("doc_id")
    return (docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
            .unionByName(docs.where("doc_id IS NULL"))).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as a mix of their sources takes them, in its order; those without words are not taken."""
    return mix_documents(docs, cycled_weights(docs, (5, 2, 1)))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids in place of the texts."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near copies", drop_near_copies),
    ("source mix", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents, each written before the next reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = settled(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
