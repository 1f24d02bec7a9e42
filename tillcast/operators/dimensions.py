"""Left-join store and product dimensions. Unmatched rows are kept with a null attribute.

No broadcast hint is used: Spark broadcasts a dimension only while it is below the size threshold.
The store dimension grows with the chain, so aggregate order lines by store before joining regions.
That keeps the join small and free of skew under any join strategy.
"""

from pyspark.sql import DataFrame


def with_region(df: DataFrame, stores: DataFrame) -> DataFrame:
    """Add the ``sales_region`` of each row's store."""
    return df.join(stores.select("store_id", "sales_region"), "store_id", "left")


def with_category(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add the ``category`` of each row's product."""
    return df.join(products.select("product_id", "category"), "product_id", "left")
