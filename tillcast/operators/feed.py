"""Clean and merge the order feed, where each raw message is a full new or corrected order line."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import coalesce, col, concat, count, isnull, lit, when

from tillcast.functions.parsing import is_missing, parse_amount, parse_date
from tillcast.operators.bloom import split_by_keys
from tillcast.operators.cleaning import parse_orders, repair_orders
from tillcast.operators.keyed import latest_per_key
from tillcast.sources.scratch import materialise

# Sort columns that determine the latest message for an order line.
VERSION_ORDER = ("sent_at", "delivery_id")


def clean_feed(feed: DataFrame) -> DataFrame:
    """Apply the cleaning rules, flagging zero-filled amounts in ``amount_filled``."""
    return repair_orders(
        parse_orders(feed).withColumn("amount_filled", isnull("sales"))
    )


def find_invalid_messages(feed: DataFrame) -> DataFrame:
    """Return the distinct raw messages that cleaning drops or repairs, each with its first error."""
    date = col("order_date")
    amount = col("sales")
    has_invalid_date = col("_undated")
    invalid = feed.withColumn("_undated", parse_date(date).isNull())
    invalid = invalid.filter(
        has_invalid_date | parse_amount(amount).isNull()
    ).distinct()
    raw_value = when(has_invalid_date, date).otherwise(amount)
    reason_prefix = when(is_missing(raw_value), "missing_").otherwise("invalid_")
    return invalid.select(
        *feed.columns,
        concat(reason_prefix, when(has_invalid_date, "date").otherwise("amount")).alias(
            "reason"
        ),
        raw_value.alias("raw_value"),
        when(has_invalid_date, "dropped").otherwise("zero_filled").alias("outcome"),
    )


class FeedMergeResult(NamedTuple):
    """The ``unchanged`` rows and the ``changes``: rows removed (``sign`` -1) or added (1)."""

    unchanged: DataFrame
    changes: DataFrame

    @property
    def rows(self) -> DataFrame:
        """The merged table."""
        upserts = self.changes.filter("sign = 1").drop("sign")
        return self.unchanged.unionByName(upserts, allowMissingColumns=True)


def merge_feed(stored: DataFrame, feed: DataFrame) -> FeedMergeResult:
    """Upsert the latest valid message per ``row_id``, replacing all stored rows with that id.

    Upserted rows keep their `VERSION_ORDER` columns for comparison in later merges, so replaying
    a feed, or merging an older one, changes nothing. ``origin`` records whether a row was ``kept``
    from the loads, or was ``updated`` or ``inserted`` by the feed.

    Only stored rows that may match the feed are joined; the rest pass through without a shuffle.
    """
    messages = repair_orders(parse_orders(feed)).withColumn("loaded_at", col("sent_at"))
    if "store_id" not in stored.columns and "store_no" in stored.columns:
        messages = messages.withColumnRenamed("store_id", "store_no")
    # A table loaded from exports may store its ids as strings.
    target_types = {
        name: dtype for name, dtype in stored.dtypes if name in messages.columns
    }
    messages = messages.withColumns(
        {name: col(name).cast(dtype) for name, dtype in target_types.items()}
    )
    latest, observation = (
        latest_per_key(messages, ["row_id"], VERSION_ORDER),
        Observation(),
    )
    latest = materialise(
        latest.observe(observation, count("*").alias("ids")), "messages"
    )

    was_merged = "origin" in stored.columns
    origin = coalesce("origin", lit("kept")) if was_merged else lit("kept")
    with_origin = stored.withColumn("origin", origin)
    candidates, unaffected = split_by_keys(
        with_origin, latest, "row_id", observation.get["ids"]
    )
    candidates = materialise(candidates, "near-rows")
    matched, unmatched = (
        candidates.join(latest, "row_id", how) for how in ("left_semi", "left_anti")
    )

    current_versions = latest
    if was_merged:
        previous_upserts = matched.filter("origin != 'kept'").select(latest.columns)
        current_versions = latest_per_key(
            latest.union(previous_upserts), ["row_id"], VERSION_ORDER
        )
    loaded_ids = candidates.filter("origin != 'inserted'").select(
        "row_id", lit("updated").alias("origin")
    )
    upserts = current_versions.join(loaded_ids.distinct(), "row_id", "left").fillna(
        {"origin": "inserted"}
    )
    return FeedMergeResult(
        unaffected.unionByName(unmatched),
        matched.withColumn("sign", lit(-1)).unionByName(
            upserts.withColumn("sign", lit(1)), True
        ),
    )
