"""Build shuffled training shards from raw documents in five stages, materializing the output of each.

`sf_dir` is a directory containing the tables described in `tillroll.llm.queries`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import decontamination, mixing, quality, sharding, similarity
from tillroll.llm.queries import (
    DOCUMENT_SITE,
    MIX_BUDGET,
    NUM_SHARDS,
    read_table,
    source_weights,
)
from tillroll.sources.workspace import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.filter_by_quality(
        docs,
        quality.train_quality(docs, read_table(spark, sf_dir, "labels")),
        DOCUMENT_SITE,
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster of exact and near duplicates."""
    return similarity.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its word budget. A document appears once per epoch that includes it."""
    mixed_df = mixing.mix_sources(docs, source_weights(docs), MIX_BUDGET)
    return mixed_df.withColumn("n_chars", F.length("text").cast("long")).select(
        *docs.columns
    )


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a shard and slot to every row of the mixed corpus."""
    return sharding.assign_shards(docs, NUM_SHARDS)


STAGES = [
    ("quality_classifier", filter_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the documents. Each output is written as Parquet to the shared directory for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
