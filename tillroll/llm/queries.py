"""Predefined `(spark, folder)` queries over a corpus folder, with the settings used in production.

The folder holds `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality, toxic), `benchmark`
(item_id, text) and `pages` (page_id, url, html), each as `<name>.parquet`.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm import (
    decontamination,
    language,
    mixing,
    quality,
    repeats,
    sharding,
    similarity,
    toxicity,
)
from tillroll.llm.quality_rules import apply_rules, learn_rules
from tillroll.llm.text import word_count
from tillroll.sources.parquet import scan_parquet
from tillroll.sources.workspace import materialize

NUM_SHARDS = 16
TOXICITY_THRESHOLD = 0.7
MIX_BUDGET = mixing.Budget(volume=1.5, max_epochs=2)
SOURCE_WEIGHTS = (3, 1, 2)

# Documents have no URL, so use `source` as the host level and `lang` as the path level.
DOCUMENT_SITE = ("source", "lang")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return scan_parquet(spark, f"{folder}/{name}.parquet")


def source_weights(docs: DataFrame) -> DataFrame:
    """Assign `SOURCE_WEIGHTS` round-robin to the sources in code point order, nulls last."""
    index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.lit(list(SOURCE_WEIGHTS))[index % len(SOURCE_WEIGHTS)]
    return docs.select("source").distinct().withColumn("weight", weight)


def held_out() -> Column:
    """Return whether a document is in the holdout set, the third whose labels are reserved for testing."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False)
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return similarity.jaccard_join(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Check each document for benchmark contamination and list the leaked items."""
    leaks_df = decontamination.find_leaks(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    n_items = F.size("leaks")
    return leaks_df.select(
        "doc_id", (n_items > 0).alias("contaminated"), n_items.alias("n_items"), "leaks"
    )


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot, with its size and checksum for the manifest."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    manifest = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    return sharding.assign_shards(manifest, NUM_SHARDS).select(
        *manifest.columns,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and toxic passages, from a model trained without the holdout labels."""
    docs = read_table(spark, folder, "documents")
    model = toxicity.train_toxicity(
        docs, read_table(spark, folder, "labels").where(~held_out())
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "passages",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove all repeated 400-byte substrings and return per-document removal counts and a digest of the remainder."""
    n_bytes = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    return repeats.remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the language of each web page, using a text model trained on the documents."""
    model = language.train_languages(read_table(spark, folder, "documents"))
    return language.identify_languages(read_table(spark, folder, "pages"), model)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document for the training mix."""
    docs = read_table(spark, folder, "documents")
    sizes = materialize(
        docs.select("doc_id", "source", word_count().alias("size")), "sizes"
    )
    plan = mixing.plan_mix(sizes, source_weights(sizes), MIX_BUDGET, size=F.col("size"))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the base check and the learned quality rules."""
    docs = read_table(spark, folder, "documents")
    evaluated = apply_rules(
        docs, learn_rules(docs, read_table(spark, folder, "labels"))
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "rule")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being good, given its text and the prior from its source."""
    docs = read_table(spark, folder, "documents")
    return quality.score_quality(
        docs,
        quality.train_quality(docs, read_table(spark, folder, "labels")),
        DOCUMENT_SITE,
    )
