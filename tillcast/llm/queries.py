"""Queries that apply each corpus operator to a full table. All take ``(spark, data_dir)``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, lower, lpad, size

from tillcast.llm import recipe
from tillcast.llm.licences import find_licences
from tillcast.llm.mixing import count_copies, measure
from tillcast.llm.near_vectors import find_near_vectors
from tillcast.llm.quality_model import ACCEPTANCE_THRESHOLD, quality_score
from tillcast.llm.quality_rules import TextStats, apply_quality_rules, fit_log_ratios
from tillcast.llm.repeated_spans import remove_repeated_spans
from tillcast.llm.secret_scan import scan_secrets
from tillcast.llm.simhash import group_near_duplicates
from tillcast.sources import warehouse


def embedding_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's links at a cosine of 0.98 in its label, its group, and the audited recall."""
    result = find_near_vectors(warehouse.read(spark, data_dir, "embeddings"))
    return result.members.withColumn("audited_recall", lit(result.recall))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and its token id checksum."""
    return recipe.pack_with_checksums(_documents(spark, data_dir)).drop(
        "doc_number", "ids"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to the mix, with its source's size and target."""
    sized_docs = measure(_documents(spark, data_dir))
    return count_copies(sized_docs, recipe.mix_plan(sized_docs)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted quality and whether its label was held out of training."""
    score = quality_score(recipe.train_default_quality_model(spark, data_dir))
    return (
        _documents(spark, data_dir)
        .select("doc_id", recipe.is_held_out().alias("held_out"), score.alias("score"))
        .withColumn("predicted", (col("score") >= ACCEPTANCE_THRESHOLD).cast("int"))
    )


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document removal counts for repeats of 200+ bytes, and a hash of the remaining text."""
    return remove_repeated_spans(_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence matches and the licence of the longest, or null if none."""
    matches = _documents(spark, data_dir).select(
        "doc_id", find_licences("text").alias("matches")
    )
    longest = expr(
        "array_max(transform(matches, m -> struct(m.length, m.licence, m.dice)))"
    )
    return matches.select(
        "doc_id",
        longest["licence"].alias("licence"),
        longest["dice"].alias("dice"),
        size("matches").cast("long").alias("n_matches"),
        "matches",
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return text statistics and pass/fail flags, using documents labelled good as the trusted set."""
    docs = _documents(spark, data_dir)
    trusted = warehouse.read(spark, data_dir, "labels").filter("quality = 1")
    results = apply_quality_rules(docs, fit_log_ratios(docs, trusted))
    return results.select(
        "doc_id", *TextStats._fields, "base_failed", "kept", "log_ratio"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the locations of credentials in each document and a hash of the masked text."""
    docs = _documents(spark, data_dir)
    return scan_secrets(
        docs, recipe.train_default_secret_forest(spark), path_col="source"
    ).selectExpr(
        "doc_id",
        "n_candidates",
        "bigint(size(secrets)) AS n_secrets",
        "secrets",
        "sha2(masked, 256) AS masked_sha256",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its connected component.

    Documents are linked when their fingerprints have a Hamming distance of at most 3.
    """
    groups = group_near_duplicates(_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.read(spark, data_dir, "documents")
