"""Convert a stream of order line versions into a changelog of inserts and retractions.

Spark's built-in stateful operators can emit the latest version of a line, but not the version it
replaces. This module keeps the current version of each line in a state table. Each batch looks up
only its own keys and upserts only the versions that are new or supersede the stored ones.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct
from pyspark.sql.streaming import DataStreamWriter

from tillcast.operators.feed import VERSION_ORDER
from tillcast.operators.keyed import latest_per_key
from tillcast.sources.scratch import short_lived_scratch
from tillcast.streaming.batch_log import BatchLog


def for_each_change(
    messages: DataFrame,
    columns: Sequence[str],
    state_path: str,
    callback: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Pass each batch's changes and id to ``callback``, which must tolerate replayed batches.

    Changes contain the given columns of the cleaned messages, with ``sign`` 1 for an insert and -1
    for a retraction. The current version of a line is the last message for its ``row_id`` by
    `VERSION_ORDER`. Redeliveries and stale messages produce no rows.
    """
    versions = messages.select("row_id", *VERSION_ORDER, *columns)
    state_table = BatchLog(state_path, versions.schema, _latest, key="row_id")
    version = struct(*VERSION_ORDER, *columns)

    @short_lived_scratch()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming, stored = state_table.look_up(_latest(batch_df), "arrivals")
        previous = stored.select("row_id", version.alias("old"))
        joined = incoming.select("row_id", version.alias("new")).join(
            previous, "row_id", "left"
        )
        upserts = joined.filter("old IS NULL OR new > old").persist()
        try:
            changes = upserts.selectExpr("stack(2, 1, new, -1, old) AS (sign, line)")
            callback(
                changes.filter("line IS NOT NULL").select("sign", "line.*"), batch_id
            )
            # Update the state last so that retrying a failed batch produces the same changes.
            state_table.add(upserts.select("row_id", "new.*"), batch_id)
        finally:
            upserts.unpersist()

    return versions.writeStream.foreachBatch(process_batch)


def _latest(versions: DataFrame) -> DataFrame:
    return latest_per_key(versions, ["row_id"], VERSION_ORDER)
