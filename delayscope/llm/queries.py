"""Named queries over a folder of corpus tables: each applies one operator to a whole table."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delayscope.llm.bpe import encode_documents
from delayscope.llm.histogram_shards import shard_by_bytes
from delayscope.llm.mixture import cycled_weights, mix_sources
from delayscope.llm.overlap_join import link_near_copies
from delayscope.llm.polytope_search import nearest_vectors
from delayscope.llm.quality import fit_quality, judge_quality, quality_limits, score_quality
from delayscope.llm.repeated_passages import drop_repeated_passages
from delayscope.llm.token_files import read_documents, write_token_files
from delayscope.llm.toxicity import fit_toxicity, held_out, score_toxicity
from delayscope.llm.whitening import fit_whitening, whiten
from delayscope.session import run_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_copy_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return link_near_copies(_table(spark, folder, "documents"), width=4, percent=85)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources, weighted 5, 2, 1 in turn, takes of each document."""
    docs = _table(spark, folder, "documents")
    return mix_sources(docs, cycled_weights(docs, (5, 2, 1))).drop("slots")


def byte_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Place of each document in eight shards of equal bytes, with a checksum of the text that got there."""
    placed = shard_by_bytes(_table(spark, folder, "documents"), shards=8)
    return placed.select(
        "doc_id", "size", F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def token_file_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as compressed token files and read back, with a checksum of each one's ids."""
    path = run_folder(spark, "token-files")
    write_token_files(_table(spark, folder, "documents"), path,
                      os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(2).to_pylist()
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array([len(i) // 4 for i in ids], pa.int64()),
                 pa.array([zlib.crc32(i) for i in ids], pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return read_documents(spark, path).mapInArrow(digests, "doc_id long, start long, n_tokens long, ids_crc32 long")


def relational_bpe_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """All documents encoded by byte-level BPE and decoded again, with digests of ids and bytes."""
    coded = encode_documents(_table(spark, folder, "documents").select("doc_id", "text"),
                             os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), decode=True)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [sha256(i.values.to_numpy().astype("<i4").tobytes()).hexdigest() for i in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(i) for i in batch.column(1)], pa.int64()), pa.array(ids),
                 pa.array([sha256(d.as_buffer()).hexdigest() for d in batch.column(2)])],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return coded.mapInArrow(digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents by a model that learned from four fifths of the labels."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, _table(spark, folder, "labels").where(~held_out(F.col("doc_id"))))
    return (score_toxicity(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
                    (F.col("toxicity") >= 0.5).cast("int").alias("predicted")))


def quality_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of all documents under a model of those labelled good, and whether their language's limit keeps them."""
    docs = _table(spark, folder, "documents").select("doc_id", "lang", "text")
    trusted = _table(spark, folder, "labels").where("quality = 1").select("doc_id")
    scored = score_quality(docs, fit_quality(docs, trusted), with_text=False)
    return judge_quality(scored, quality_limits(scored, trusted))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest of all vectors for each one whose id is divisible by 100."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", "embedding")
    return nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's coordinates along the four main directions of all distinct vectors, one row for each."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", "embedding")
    kinds = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
             "identity_error double")
    model = fit_whitening(vectors, components=4)
    if model is None:
        return spark.createDataFrame([], kinds)
    explained = F.array(*[F.lit(float(share)) for share in model.explained]).cast("array<double>")
    return (whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.vectors).cast("long").alias("n"),
                    "deviation", "whitened", F.get(explained, F.col("at")).alias("explained"),
                    F.lit(model.identity_error).alias("identity_error")))


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages of 35 words and more that occur elsewhere too."""
    cut = drop_repeated_passages(_table(spark, folder, "documents"), window=35)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
