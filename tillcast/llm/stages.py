"""Corpus pipeline stages, each with the signature ``(spark, docs, data_dir)``.

Stages process ``docs`` and read only training data from ``data_dir``. All but the last preserve
the input columns, regardless of their names. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tillcast.llm import recipe
from tillcast.llm.mixing import apply_mix, measure
from tillcast.llm.quality_model import ACCEPTANCE_THRESHOLD, quality_score
from tillcast.llm.secret_scan import mask_secrets
from tillcast.llm.simhash import drop_near_duplicates


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Filter by quality score. Null text is scored as empty, and duplicates get the same score."""
    return docs.filter(
        quality_score(recipe.train_default_quality_model(spark, data_dir))
        >= ACCEPTANCE_THRESHOLD
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the row with the smallest id per SimHash group. Texts with no words form one group."""
    return drop_near_duplicates(docs)


def mask_credentials(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask secrets without dropping rows. ``n_chars`` is updated only where the text changes."""
    return mask_secrets(
        docs,
        recipe.train_default_secret_forest(spark),
        path_col="source",
        length_col="n_chars",
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample each row 0 to 3 times to match the source weights. Null counts as its own source."""
    return apply_mix(docs, recipe.mix_plan(measure(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return training sequence segments with their ids. ``doc_number`` distinguishes duplicates."""
    return recipe.pack_with_checksums(docs)
