"""Weighted source mixing with an exact word budget per source."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.rows import PrefixSums, content_hash, range_count, unique_column_name
from tillroll.llm.text import WORD_PATTERN, sanitized_text, word_count


@dataclass(frozen=True)
class Budget:
    """The mix is `volume` times the size of the corpus, and repeats no source more than `max_epochs` times."""

    volume: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0

    def __post_init__(self):
        if self.volume < 0 or self.max_epochs < 0:
            raise ValueError(f"{self} must not be negative")


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: Budget = Budget(),
    size: Column | None = None,
) -> DataFrame:
    """Add each row's `size`, its source's `source_size` and `target`, and the amount to sample from it (`taken`).

    `size` defaults to the word count; pass a column of token counts to budget in tokens. The budget is allocated in
    proportion to the `weight` of each `source` in `weights`. Any allocation above `max_epochs` is redistributed to
    the other sources by weight. Each source is repeated for as many full epochs as fit in its target. The remainder
    is sampled from its documents in seeded hash order, so `taken` sums exactly to the rounded target.

    A null source is treated as its own group. Sources without a positive weight and rows of size 0 or null
    contribute nothing. Duplicate rows count as separate documents.
    """
    sized = docs.withColumn(
        "size",
        word_count() if size is None else F.coalesce(size.cast("long"), F.lit(0)),
    )
    sort_hash = F.xxhash64("doc_id", F.lit(budget.seed))
    leading_bits = F.shiftright(sort_hash, 64 - range_count(docs).bit_length())
    prefix_sums = PrefixSums(
        sized, amount=F.col("size"), group=F.col("source"), part=leading_bits
    )
    offset_col = unique_column_name(sized, "size_before")
    join_key = unique_column_name(sized, "mixed_source")
    targets = source_targets(
        prefix_sums.totals().toDF("source", "source_size"), weights, budget
    )
    plan = (
        prefix_sums.before(
            F.struct(sort_hash, "doc_id", content_hash(docs)), offset_col
        )
        .drop("source_size", "target")
        .join(
            targets.withColumnRenamed("source", join_key),
            F.col("source").eqNullSafe(F.col(join_key)),
        )
    )
    target_size = F.round("target").cast("long")
    epoch_size = F.greatest("source_size", F.lit(1))
    partial_size = F.least(
        "size", F.greatest(target_size % epoch_size - F.col(offset_col), F.lit(0))
    )
    sampled_size = (
        F.call_function("div", target_size, epoch_size) * F.col("size") + partial_size
    )
    return plan.withColumn("taken", sampled_size).drop(offset_col, join_key)


def mix_sources(
    docs: DataFrame, weights: DataFrame, budget: Budget = Budget()
) -> DataFrame:
    """Apply `plan_mix` by word count, emitting each row once per zero-based `epoch` in which it is sampled.

    At most one row per source is truncated, after the word that fills the budget. Texts without words are dropped.
    """
    packed = docs.select(
        "doc_id",
        "source",
        "text",
        F.struct(F.lit(0), "*").dropFields("text").alias("rest"),
    )
    size, sampled_size = F.col("size"), F.col("taken")
    exploded = (
        plan_mix(packed, weights, budget)
        .where(sampled_size > 0)
        .withColumn(
            "epoch",
            F.explode(F.sequence(F.lit(0), F.expr("(taken - 1) DIV size").cast("int"))),
        )
    )
    remaining_words = sampled_size - F.col("epoch") * size
    text = F.when(
        remaining_words < size, _truncate_to_words(remaining_words)
    ).otherwise(F.col("text"))
    columns = [
        (text if name == "text" else F.col("rest")[name]).alias(name)
        for name in docs.drop("epoch").columns
    ]
    return exploded.select(*columns, "epoch")


def source_targets(sources: DataFrame, weights: DataFrame, budget: Budget) -> DataFrame:
    """Add a `target` column to a table of `source` and `source_size`. Multiple weights for a source are summed.

    Uses water-filling: sources reach their cap in order of cap-to-weight ratio. Assuming that a prefix of this order
    is capped gives an allocation per unit of weight for the rest. Redistribution converges to the largest of these.
    """
    valid_df = weights.where((F.col("weight") > 0) & ~F.isnan("weight"))
    valid_df = valid_df.groupBy(F.col("source").alias("weighted")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    weight = F.col("weight")
    cap = F.when(
        weight.isNotNull(), F.col("source_size") * float(budget.max_epochs)
    ).otherwise(0.0)
    running_window = Window.orderBy(cap / weight, "source")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    capped_size = F.sum(cap).over(running_window) - cap
    uncapped_weight = F.sum(weight).over(
        Window.orderBy((cap / weight).desc(), F.desc("source"))
    )
    share = F.try_divide(
        F.sum("source_size").over(full_window) * float(budget.volume) - capped_size,
        uncapped_weight,
    )
    return (
        sources.join(valid_df, F.col("source").eqNullSafe(F.col("weighted")), "left")
        .withColumn("share", share)
        .select(
            "source",
            "source_size",
            F.least(cap, weight * F.max("share").over(full_window)).alias("target"),
        )
    )


def _truncate_to_words(num_words: Column) -> Column:
    """Truncate the text to its first `num_words` words."""
    words_with_spaces = F.regexp_extract_all(
        sanitized_text(), F.lit(rf"\G[\x20\x09-\x0D]*+{WORD_PATTERN}"), 0
    )
    return F.array_join(F.slice(words_with_spaces, 1, num_words.cast("int")), "")
