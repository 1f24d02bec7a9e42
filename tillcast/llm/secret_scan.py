"""Detect and mask credentials in text using only built-in Spark functions.

A high-recall regex finds candidates and a random forest filters out false positives. The forest is
trained with Spark ML and compiled to one SQL expression, so a scan is a projection with no shuffle.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    concat_ws,
    explode_outer,
    expr,
    get,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tillcast.llm.frames import text_or_empty, let, materialise, unique_column_name
from tillcast.llm.secret_features import CANDIDATE, candidate_features

MASK = "[SECRET]"
_FINDING_COLUMNS = ("value", "before", "after", "path")
_TREE_NODE = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


class SecretForest(NamedTuple):
    """SQL expression for the fraction of trees that classify the ``features`` array as a secret."""

    sql: str


def train_secret_forest(
    findings: DataFrame,
    num_trees: int = 21,
    max_depth: int = 8,
    max_findings: int = 100_000,
) -> SecretForest:
    """Train on labelled findings: ``value``, ``before``, ``after``, ``path`` and ``is_secret``.

    Up to ``max_findings`` rows are sampled by hash, so training is deterministic. Rows with a null
    label are skipped. If no rows remain, the model classifies every candidate as a secret.
    """
    sample_df = (
        findings.filter(col("is_secret").isNotNull())
        .select(
            *(text_or_empty(name).alias(name) for name in _FINDING_COLUMNS),
            col("is_secret").cast("int"),
        )
        .orderBy(xxhash64(*_FINDING_COLUMNS, "is_secret"))
        .limit(max_findings)
    )
    features = array_to_vector(candidate_features(*map(col, _FINDING_COLUMNS)))
    train_df = materialise(
        sample_df.select("is_secret", features.alias("features")), "findings"
    )
    if train_df.isEmpty():
        return SecretForest("1D")
    classifier = RandomForestClassifier(
        labelCol="is_secret",
        numTrees=num_trees,
        maxDepth=max_depth,
        featureSubsetStrategy="0.5",
        seed=0,
    )
    nodes = iter(_TREE_NODE.findall(classifier.fit(train_df).toDebugString))
    return SecretForest(
        f"({' + '.join(_tree_to_sql(nodes) for _ in range(num_trees))}) / {num_trees}"
    )


def scan_secrets(
    docs: DataFrame,
    forest: SecretForest,
    min_score: float = 0.5,
    text_col: str = "text",
    path_col: str | None = None,
) -> DataFrame:
    """Add ``n_candidates``, ``secrets`` and ``masked``, replacing any columns with those names.

    ``secrets`` lists the candidates scoring at least ``min_score``, each with its ``start``
    (0-based character offset), ``length`` and ``score``. ``masked`` is the text with each secret
    replaced by `MASK`. Null text has no secrets and stays null; a null path is treated as empty.
    Each row is scored only on its own full text and path, so duplicate rows get identical results.
    Empty input produces empty output.
    """
    candidates_col, gaps_col, features_col, scores_col = (
        unique_column_name(docs, name)
        for name in ("values", "gaps", "features", "scores")
    )
    text = text_or_empty(text_col)
    path = text_or_empty(path_col) if path_col else lit("")
    # Gaps are the text around matches: candidate i is between gaps i and i + 1.
    gaps = when(size(candidates_col) > 0, split(text, CANDIDATE)).otherwise(array(text))
    scored_df = (
        docs.withColumn(candidates_col, regexp_extract_all(text, lit(CANDIDATE), 0))
        .withColumn(gaps_col, gaps)
        .withColumn(
            features_col, _extract_features(col(candidates_col), col(gaps_col), path)
        )
        .withColumn(
            scores_col, expr(f"transform({features_col}, features -> {forest.sql})")
        )
        # This generator blocks predicate pushdown, which would re-evaluate the whole scan.
        .withColumn(scores_col, explode_outer(array(scores_col)))
    )
    spans = _locate_spans(col(candidates_col), col(gaps_col), col(scores_col))
    replacements = zip_with(
        candidates_col,
        scores_col,
        lambda value, score: when(score >= min_score, MASK).otherwise(value),
    )
    masked = array_join(
        zip_with(gaps_col, replacements, lambda a, b: concat_ws("", a, b)), ""
    )
    output_columns = {
        "n_candidates": size(candidates_col).cast("long"),
        "secrets": F.filter(spans, lambda span: span["score"] >= min_score),
        "masked": when(col(text_col).isNotNull(), masked),
    }
    return scored_df.withColumns(output_columns).drop(
        candidates_col, gaps_col, features_col, scores_col
    )


def mask_secrets(
    docs: DataFrame,
    forest: SecretForest,
    min_score: float = 0.5,
    text_col: str = "text",
    path_col: str | None = None,
    length_col: str | None = None,
) -> DataFrame:
    """Replace the secrets found by `scan_secrets` with `MASK`, preserving all rows and columns.

    If given, ``length_col`` is updated to the new character count for rows whose text changes.
    """
    wrapped_df = docs.select(
        struct("*").alias("row"),
        col(text_col).alias("text"),
        (col(path_col) if path_col else lit("")).alias("path"),
    )
    row, masked = col("row"), col("masked")
    if length_col:
        is_changed = masked != col("text")
        length = when(is_changed, F.length(masked)).otherwise(row[length_col])
        row = row.withField(length_col, length)
    scanned_df = scan_secrets(wrapped_df, forest, min_score, path_col="path")
    return scanned_df.select(row.withField(text_col, masked).alias("row")).select(
        "row.*"
    )


def _tree_to_sql(nodes: Iterator[tuple[str, str, str]]) -> str:
    """Consume the next tree from a preorder iterator of forest nodes and compile it to SQL."""
    feature, threshold, prediction = next(nodes)
    if prediction:
        return f"{prediction}D"
    return f"if(features[{feature}] <= {threshold}D, {_tree_to_sql(nodes)}, {_tree_to_sql(nodes)})"


def _extract_features(candidates: Column, gaps: Column, path: Column) -> Column:
    def build_features(value: Column, i: Column) -> Column:
        # Include the previous candidate as context, since a long key name is itself a candidate.
        before = concat_ws("", get(candidates, i - 1), gaps[i])
        return candidate_features(value, before, gaps[i + 1], path)

    return transform(candidates, build_features)


def _locate_spans(candidates: Column, gaps: Column, scores: Column) -> Column:
    def build_spans(end_offsets: Column) -> Column:
        return transform(
            candidates,
            lambda value, i: struct(
                (end_offsets[i] - F.length(value)).alias("start"),
                F.length(value).alias("length"),
                scores[i].alias("score"),
            ),
        )

    segment_lengths = transform(
        candidates, lambda value, i: F.length(gaps[i]) + F.length(value)
    )
    return let(_prefix_sums(segment_lengths, size(candidates)), build_spans)


def _prefix_sums(values: Column, count: Column) -> Column:
    """Compute prefix sums with a Hillis-Steele scan, which scales to texts with many candidates."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(acc, lambda x, i: x + zeroifnull(get(acc, i - stride)))

    return aggregate(sequence(lit(0), log2(count + 1).cast("int")), values, scan_step)
