"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.building import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int"
_SYLLABLES = "ka lo mi ne ru sta ve on é dü pra ti the and".split()
# Names that the operators use for their own output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "cell copies copy doc features figures fingerprint gaps id kept masked rank row rule score"
    " scores secrets size start ticket values"
).split()


def prose(seed: int, words: int = 120) -> str:
    rng = random.Random(seed)
    tokens = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in tokens
    ).strip()


def junk(seed: int, words: int = 120) -> str:
    tokens = prose(seed, words).split()
    noisy_variants = [
        "### ".join(tokens),
        "!! ".join(tokens).upper(),
        " | ".join(tokens),
    ]
    return noisy_variants[seed % len(noisy_variants)]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential IDs starting at 0."""
    rows = [
        (i, text, "en", f"src{i % 4}", len(text or "")) for i, text in enumerate(texts)
    ]
    return make_df(spark, DOCUMENTS_SCHEMA, rows)


def make_edge_case_rows() -> list[tuple]:
    """Build edge-case document rows.

    Covers nulls in every column; empty, blank and very long texts; and duplicate rows and IDs.
    """
    duplicate_row = (7, prose(7), "en", "web", 1)
    return [
        (1, None, None, None, None),
        (2, "", "en", "web", 0),
        (3, " \t\n\v\f\r", "en", "", 6),
        (4, "one", None, "books", 3),
        (
            5,
            "Ünï code \U0001f600 \x00 <|endoftext|> twö words\x85 \x1c",
            "xx",
            "É",
            None,
        ),
        (6, prose(6, 30_000), "en", "web", 9),
        duplicate_row,
        duplicate_row,
        (7, prose(8), "en", None, 2),
        (None, prose(9), "en", "books", 5),
        (-(2**63), prose(10), "en", "books", 5),
        (None, None, None, None, None),
    ]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build a DataFrame of `make_edge_case_rows` plus columns with conflicting or dotted names."""
    extra_columns = [
        f"'extra' AS {name}" for name in (*CONFLICTING_COLUMN_NAMES, "`odd.name`")
    ]
    return make_df(spark, DOCUMENTS_SCHEMA, make_edge_case_rows()).selectExpr(
        "*", *extra_columns
    )
