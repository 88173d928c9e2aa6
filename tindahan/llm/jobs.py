"""Runnable corpus jobs: each reads a tables folder and returns one operator's whole result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tindahan.llm import (
    centroids,
    exact_dedup,
    hard_negatives,
    line_chunks,
    line_quality,
    mixing,
    packing,
    page_text,
    personal_data,
    quality_classifier,
    sharding,
    simhash,
    toxicity,
)

#: Words in a shingle of the near-duplicate fingerprints.
SHINGLE_WORDS = 3
#: Documents whose id hashes to this part of four are never learnt from.
HELD_OUT, PARTS = 2, 4
#: The same for toxicity.
TOXIC_HELD_OUT, TOXIC_PARTS = 1, 3
#: A document of this score or more is predicted to be good, or toxic.
LIKELY = 0.7
#: Every so many ids, a vector is an anchor; every so many, a label is wrong on purpose, as labels in use are.
ANCHOR_EVERY, MISLABEL_EVERY, LABELS = 100, 7, 10


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def _part_of_ids(parts: int) -> Column:
    """Which of ``parts`` a document belongs to by its id; a null id belongs to none."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts, F.lit(-1))


def ranks_path(tokenizer_dir: str | None = None) -> str:
    """File of BPE ranks in the vocabulary folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def exact_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document holds each text, after adding the corpus to a new digest index."""
    return exact_dedup.deduplicate(_documents(spark, tables_dir), exact_dedup.new_index(spark))


def quality_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word and line counts and the verdict of the quality rules for each document."""
    return line_quality.assess(_documents(spark, tables_dir))


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of each document."""
    return simhash.near_duplicates(_documents(spark, tables_dir), SHINGLE_WORDS)


def source_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of each document in a mix that holds every source to its weight."""
    return mixing.mix(_documents(spark, tables_dir))


def byte_shards_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus in eight contiguous shards of near-equal bytes."""
    placed = sharding.shard_by_bytes(_documents(spark, tables_dir), 8)
    return placed.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


def packed_sequences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token pieces packed into sequences of 2,048 tokens."""
    return packing.pack_documents(_documents(spark, tables_dir), ranks_path())


def page_texts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.extract(spark.read.parquet(f"{tables_dir}/pages.parquet"))


def quality_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled documents that are not held out."""
    held_out = _part_of_ids(PARTS) == HELD_OUT
    scored = quality_classifier.learn_and_score(
        _documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet"), held_out
    )
    return scored.withColumn("predicted", (F.col("score") >= LIKELY).cast("int"))


def personal_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.find_personal_data(_documents(spark, tables_dir))


def shared_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one holds."""
    return line_chunks.remove_repeated(_documents(spark, tables_dir))


def toxicity_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labelled documents that are not held out."""
    held_out = _part_of_ids(TOXIC_PARTS) == TOXIC_HELD_OUT
    scored = toxicity.learn_and_score(_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet"), held_out)
    return scored.withColumn("predicted", (F.col("score") >= LIKELY).cast("int"))


def hard_negatives_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector; a seventh of the labels is shifted to the next, as noise."""
    shifted = F.when(F.col("vec_id") % MISLABEL_EVERY == 0, (F.col("label") + 1) % LABELS).otherwise(F.col("label"))
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").withColumn("label", shifted)
    return hard_negatives.mine(vectors, F.col("vec_id") % ANCHOR_EVERY == 0)


def vector_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of every vector after three rounds, with its distance and the clusters' inertia."""
    return centroids.with_inertia(*centroids.cluster(spark.read.parquet(f"{tables_dir}/embeddings.parquet")))
