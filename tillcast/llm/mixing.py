"""Resample data sources to target mixture weights, using only built-in Spark functions.

To upsample a source 2.4 times, every document is included twice, and those whose hash is below a
threshold a third time. The threshold is computed from word-count histograms by hash bucket, so
documents are never sorted. A larger budget only raises thresholds, so the mixes are nested.

    doc_stats = measure(docs)
    plan = plan_mix(doc_stats, assign_cyclic_weights(compute_source_sizes(doc_stats), (5, 2, 1)))
    mixed = apply_mix(docs, plan)
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    map_from_arrays,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillcast.llm.frames import text_or_empty, materialise, unique_column_name
from tillcast.operators.keyed import null_safe_join
from tillcast.operators.ordering import number_rows

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SAMPLING_HASH_BITS = 60
_BUCKET_BITS = 10


def measure(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Materialise each row's id, ``source``, word count (``size``) and sampling hash (``ticket``).

    Null text has size 0, and a null source is treated as a regular source. Duplicate rows are each
    counted and share a hash, so they are sampled equally often. Other columns are ignored.
    """
    doc_stats = docs.select(
        id_col,
        col(source_col).cast("string").alias("source"),
        regexp_count(text_or_empty(text_col), lit(WORD_PATTERN))
        .cast("long")
        .alias("size"),
        _sampling_hash(id_col, text_col).alias("ticket"),
    )
    return materialise(doc_stats, "sizes")


def compute_source_sizes(doc_stats: DataFrame) -> DataFrame:
    """Return the total word count of each ``source`` as ``source_size``."""
    return doc_stats.groupBy("source").agg(F.sum("size").alias("source_size"))


def assign_cyclic_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign weights round-robin to the sources, sorted in code-point order with nulls last."""
    ranked = number_rows(sources, [col("source").asc_nulls_last()], "rank")
    weight = lit(list(map(float, weights)))[(col("rank") - 1) % len(weights)]
    return ranked.withColumn("weight", weight).drop("rank")


def plan_mix(
    doc_stats: DataFrame,
    sources: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_repeats: int = 3,
) -> DataFrame:
    """Build a sampling plan per source and budget, where a budget is a fraction of total words.

    ``sources`` is the output of `compute_source_sizes` plus a ``weight`` column; null or negative
    weights count as 0. Each target is capped at ``max_repeats`` times the source size, and the
    excess is redistributed among the other sources.
    Returns ``source``, ``budget``, ``source_size``, ``target``, the number of full ``repeats`` and
    the sampling ``threshold``. A source misses its target by at most half of one document, counted
    together with its duplicates. A source with no words has a target of 0 and contributes nothing.
    Empty input produces an empty plan.
    """
    sources = sources.withColumn("weight", greatest("weight", lit(0.0)))
    cap = col("source_size") * max_repeats
    rate_by_budget = {
        float(budget): _solve_words_per_weight(sources, cap, budget)
        for budget in budgets
    }
    rates = map_from_arrays(
        lit(list(rate_by_budget)), lit(list(rate_by_budget.values()))
    )
    targets = (
        sources.select("*", explode(rates).alias("budget", "rate"))
        .withColumn("target", least(cap, col("rate") * col("weight")))
        .selectExpr(
            *("source", "budget", "source_size", "target"),
            "bigint(round(target)) DIV greatest(source_size, 1) AS repeats",
            "bigint(round(target)) % greatest(source_size, 1) AS wanted",
        )
    )
    targets = materialise(targets.hint("rebalance"), "targets")
    thresholds = _find_sampling_thresholds(doc_stats, targets.filter("wanted > 0"))
    plan = null_safe_join(
        targets.drop("wanted"), thresholds, ["source", "budget"], "left"
    )
    return materialise(plan.fillna({"threshold": 0}), "mix-plan")


def count_copies(doc_stats: DataFrame, plan: DataFrame) -> DataFrame:
    """Join each document to its source's plan and compute its number of ``copies`` per budget."""
    joined = null_safe_join(doc_stats, plan, ["source"])
    return joined.withColumn(
        "copies", _copies(col("ticket"), struct("repeats", "threshold"))
    )


def apply_mix(
    docs: DataFrame,
    plan: DataFrame,
    budget: float = 1.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Apply the plan for one budget, emitting each row unchanged as many times as it is sampled.

    The plan is a materialised table with a row per source. Spark broadcasts it if it is small
    enough, and otherwise splits skewed sources in a shuffle join.
    """
    rule_col = unique_column_name(docs, "rule")
    copy_col = unique_column_name(docs, "copy")
    rules = plan.filter(col("budget") == budget)
    rules = rules.select(struct("source", "repeats", "threshold").alias(rule_col))
    num_copies = _copies(_sampling_hash(id_col, text_col), col(rule_col)).cast("int")
    return (
        docs.join(
            rules, col(source_col).cast("string").eqNullSafe(col(rule_col)["source"])
        )
        .withColumn(copy_col, explode(array_repeat(lit(0), num_copies)))
        .drop(rule_col, copy_col)
    )


def _sampling_hash(id_col: str, text_col: str) -> Column:
    return shiftrightunsigned(
        xxhash64(id_col, text_or_empty(text_col)), 64 - _SAMPLING_HASH_BITS
    )


def _copies(doc_hash: Column, rule: Column) -> Column:
    return rule["repeats"] + (doc_hash < rule["threshold"]).cast("long")


def _solve_words_per_weight(sources: DataFrame, cap: Column, budget: float) -> float:
    """Solve for words per unit of weight by iteratively redistributing capped sources' excess."""
    rate = 0.0
    while True:
        is_capped = cap <= rate * col("weight")
        remaining_words = F.sum("source_size") * budget - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_rate = try_divide(remaining_words, F.sum(when(~is_capped, col("weight"))))
        next_rate = sources.agg(next_rate).first()[0]
        if next_rate is None or next_rate <= rate:
            return rate
        rate = next_rate


def _find_sampling_thresholds(doc_stats: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the hash threshold that samples ``wanted`` words for each source and budget.

    Each pass sums word counts by the next bits of the hash, but only within the bucket where the
    running total crossed ``wanted``, until that bucket contains a single hash value.
    """
    keys = ["source", "budget"]
    doc_hash = col("ticket")
    preceding_words = F.sum("size").over(
        Window.partitionBy(*keys).orderBy("bucket")
    ) - col("size")
    hashed_docs = doc_stats.select("source", "size", doc_hash)
    boundary = targets.select(*keys, "wanted", lit(0).cast("long").alias("bucket"))
    for shift in range(_SAMPLING_HASH_BITS, 0, -_BUCKET_BITS):
        bucketed = hashed_docs.withColumn("bucket", shiftright(doc_hash, shift))
        histogram = (
            null_safe_join(
                bucketed,
                boundary.select(*keys, "wanted", "bucket"),
                ["source", "bucket"],
            )
            .groupBy(
                *keys,
                "wanted",
                shiftright(doc_hash, shift - _BUCKET_BITS).alias("bucket"),
            )
            .agg(
                *map(
                    expr,
                    ["sum(size) AS size", "min(ticket) AS low", "max(ticket) AS high"],
                )
            )
        )
        remainders = histogram.withColumn("wanted", col("wanted") - preceding_words)
        boundary = materialise(
            remainders.filter("wanted >= 0 AND wanted < size"), "boundary"
        )
        if boundary.filter("low < high").count() == 0:
            break
    return boundary.selectExpr(*keys, "low + int(2 * wanted > size) AS threshold")
