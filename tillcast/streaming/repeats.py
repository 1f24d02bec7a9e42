"""Deduplicate a stream while limiting data skew from hot keys."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_deliveries(messages: DataFrame) -> DataFrame:
    """Deduplicate by ``delivery_id``, regardless of how far apart the duplicates arrive."""
    return deduplicate_within_chunks(messages, "delivery_id").dropDuplicates(
        ["delivery_id"]
    )


def deduplicate_within_chunks(df: DataFrame, key: str) -> DataFrame:
    """Keep the first row for each non-null key within each Arrow record batch.

    Unlike aggregations, Spark's other stateful operators shuffle all their input by key. This
    step provides the map-side reduction that they lack.
    """

    def keep_first(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.take(np.unique(batch[key], return_index=True)[1])

    return df.mapInArrow(lambda batches: map(keep_first, batches), df.schema)
