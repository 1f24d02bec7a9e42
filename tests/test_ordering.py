"""Tests for global row numbering and exact quantiles."""

import math
import random
from fractions import Fraction
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.building import make_df
from tillcast.operators.ordering import exact_quantile, number_rows
from tillcast.plans.steps.cleaning import sort_by_date


def test_row_numbering_splits_skewed_key_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = spark.range(9000).selectExpr("if(id % 3 = 0, id, 4000) AS value")
    numbered = (
        number_rows(skewed_df, ["value"])
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    assert list(numbered.seq) == list(range(1, 9001))
    assert numbered.value.is_monotonic_increasing
    assert numbered.task.value_counts().max() < 9000 / 4


def test_sort_by_date_returns_ascending_dates(spark, data_dir):
    assert (
        sort_by_date(spark, data_dir)
        .toArrow()
        .to_pandas()
        .order_date.is_monotonic_increasing
    )


@pytest.mark.parametrize(
    ("share", "max_sorted"),
    [
        (Fraction(19, 20), 10**6),
        (Fraction(19, 20), 20),
        (Fraction(1), 200),
        (Fraction(1, 9999), 200),
    ],
)
def test_exact_quantiles(spark, share, max_sorted):
    rng = random.Random(3)
    groups = {
        "spread": [rng.lognormvariate(0, 5) for _ in range(5000)],
        "tied": [7.0] * 3000 + [rng.uniform(6, 7.1) for _ in range(900)],
        "twenty": [float(value) for value in range(20)],
        None: [-1.0],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = make_df(spark, "name string, value double", [*rows, ("only nulls", None)])
    actual = exact_quantile(df, ["name"], "value", share, max_sorted).collect()
    expected = {
        name: sorted(values)[math.ceil(share * len(values)) - 1]
        for name, values in groups.items()
    }
    assert len(actual) == len(expected) and dict(actual) == expected
