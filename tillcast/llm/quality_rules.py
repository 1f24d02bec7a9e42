"""Quality filters based on text statistics and similarity to trusted text.

Similarity is the log-likelihood ratio of a text's hashed n-grams under two multinomials, one fitted
on the trusted documents and one on the whole corpus (after Xie et al., 2023), divided by the number
of n-grams. Byte n-grams are used because their counts are dense in any language, even with few
trusted documents.
"""

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, zeroifnull

from tillcast.llm.frames import to_utf8_bytes, unique_column_name, sum_counts
from tillcast.operators.bloom import split_by_keys

NGRAM_BYTES = 3
BUCKET_BITS = 18
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_BROADCAST_IDS = 2_000_000
# Additive smoothing of observed and expected counts, so an n-gram missing by chance has little effect.
SMOOTHING = 3
_NGRAMS_AT_ONCE = 1 << 20
_SYMBOLS = b"#*$%&|<>"
# Whitespace and UTF-8 continuation bytes, which are excluded when counting word characters.
_NOT_WORD_CHARACTERS = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))


class TextStats(NamedTuple):
    """Per-text statistics reported by `apply_quality_rules`."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int


def fit_log_ratios(
    docs: DataFrame,
    trusted_ids: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> np.ndarray:
    """Compute the log ratio of trusted to corpus-wide relative n-gram frequency per hash bucket.

    Every n-gram of every document is counted. With no trusted documents, every log ratio is 0. Null
    ids are never trusted, and trusted ids are deduplicated. Up to `MAX_BROADCAST_IDS` ids are
    broadcast. Above that, only the texts that pass a Bloom filter of the ids are shuffled.
    """
    trusted = trusted_ids.select(
        col(id_col).alias("id"), lit(1).alias("trusted")
    ).distinct()
    texts = docs.select(col(id_col).alias("id"), to_utf8_bytes(text_col).alias("text"))
    if trusted.count() <= MAX_BROADCAST_IDS:
        labelled = texts.join(broadcast(trusted), "id", "left")
    else:
        join_keys = trusted.select(
            col("id").try_cast(texts.schema["id"].dataType).alias("id")
        )
        candidates, unmatched = split_by_keys(texts, join_keys.dropna(), "id")
        labelled = candidates.join(trusted, "id", "left").unionByName(
            unmatched, allowMissingColumns=True
        )
    untrusted_counts, trusted_counts = _count_ngrams_by_bucket(labelled)
    return _log_ratios(trusted_counts, untrusted_counts + trusted_counts)


def fit_log_ratios_from_texts(
    docs: DataFrame, trusted: DataFrame, text_col: str = "text"
) -> np.ndarray:
    """Like `fit_log_ratios`, but for trusted texts from outside the corpus. No text is shuffled."""
    text = to_utf8_bytes(text_col).alias("text")
    labelled = docs.select(text, lit(0).alias("trusted")).union(
        trusted.select(text, lit(1))
    )
    corpus_counts, trusted_counts = _count_ngrams_by_bucket(labelled)
    return _log_ratios(trusted_counts, corpus_counts)


def apply_quality_rules(
    docs: DataFrame,
    log_ratios: np.ndarray,
    min_log_ratio: float = -0.5,
    text_col: str = "text",
) -> DataFrame:
    """Add text statistics and pass/fail flags, replacing any columns with the same names.

    Words are split on ASCII whitespace. ``word_chars`` counts their characters, ``n_symbols`` the
    occurrences of ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line,
    and ``n_repeat_words`` the words in repeated word trigrams. ``base_failed`` flags texts with
    fewer than 50 words, or with over half of them repeated. The remaining texts are ``kept`` if
    their ``log_ratio`` per n-gram is at least ``min_log_ratio``.

    Null is treated as empty text, which has all-zero statistics and fails. Each row is evaluated on
    its full text only, so duplicate rows get the same result and no shuffle is needed. Empty input
    produces empty output.
    """
    stats_schema = ", ".join(f"{name} long" for name in TextStats._fields)
    arrow_type = pa.struct(
        dict.fromkeys(TextStats._fields, pa.int64()) | {"log_ratio": "double"}
    )

    @arrow_udf(f"{stats_schema}, log_ratio double")
    def compute_metrics(texts: pa.Array) -> pa.Array:
        texts = (text.as_py() for text in texts)
        return pa.array(
            [(*compute_text_stats(t), _mean_log_ratio(t, log_ratios)) for t in texts],
            arrow_type,
        )

    metrics_col = unique_column_name(docs, "figures")
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    return (
        docs.withColumn(metrics_col, compute_metrics(to_utf8_bytes(text_col)))
        .withColumns({name: col(metrics_col)[name] for name in arrow_type.names})
        .withColumn("base_failed", (col("n_words") < MIN_WORDS) | is_repetitive)
        .withColumn("kept", ~col("base_failed") & (col("log_ratio") >= min_log_ratio))
        .drop(metrics_col)
    )


def compute_text_stats(text: bytes) -> TextStats:
    """Compute word, symbol and repetition counts for one UTF-8 text."""
    # Encode each word as the index of its first occurrence.
    word_ids = np.fromiter(map({}.setdefault, text.split(), count()), np.int64)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return TextStats(
        n_words=len(word_ids),
        word_chars=len(text.translate(None, _NOT_WORD_CHARACTERS)),
        n_symbols=len(text) - len(text.translate(None, _SYMBOLS)),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_repeated_trigram_words(word_ids),
    )


def _count_repeated_trigram_words(word_ids: np.ndarray) -> int:
    _, bigram_ids = np.unique(
        word_ids[:-2] * len(word_ids) + word_ids[1:-1], return_inverse=True
    )
    trigrams = np.unique_all(bigram_ids * len(word_ids) + word_ids[2:])
    starts = np.flatnonzero(trigrams.counts[trigrams.inverse_indices] > 1)
    return int(np.minimum(np.diff(starts, append=len(word_ids)), 3).sum())


def _hash_ngrams(text: bytes) -> Iterator[np.ndarray]:
    """Yield each n-gram's bucket, using multiplicative hashing, in blocks of bounded size."""
    ngrams = np.ndarray(
        max(len(text) - NGRAM_BYTES + 1, 0), ">u8", text + bytes(8), strides=(1,)
    )
    for start in range(0, len(ngrams), _NGRAMS_AT_ONCE):
        values = ngrams[start : start + _NGRAMS_AT_ONCE] >> 64 - 8 * NGRAM_BYTES
        yield (values * 0x9E3779B97F4A7C15 >> 64 - BUCKET_BITS).view(np.int64)


def _count_ngrams_by_bucket(labelled: DataFrame) -> np.ndarray:
    """Return per-bucket n-gram counts for untrusted texts (row 0) and ``trusted`` texts (row 1)."""
    texts = labelled.select("text", zeroifnull("trusted").alias("trusted"))
    return sum_counts(texts, _count_ngrams, (2, 1 << BUCKET_BITS))


def _log_ratios(target: np.ndarray, corpus_counts: np.ndarray) -> np.ndarray:
    expected = corpus_counts * (target.sum() / max(corpus_counts.sum(), 1))
    return np.log((target + SMOOTHING) / (expected + SMOOTHING))


def _count_ngrams(batch: pa.RecordBatch) -> np.ndarray:
    counts = np.zeros((2, 1 << BUCKET_BITS), np.int64)
    for text, trusted in zip(batch["text"], batch["trusted"].to_numpy()):
        for buckets in _hash_ngrams(text.as_py()):
            np.add.at(counts[trusted], buckets, 1)
    return counts


def _mean_log_ratio(text: bytes, log_ratios: np.ndarray) -> float:
    total = sum(log_ratios[buckets].sum() for buckets in _hash_ngrams(text))
    return total / max(len(text) - NGRAM_BYTES + 1, 1)
