"""Tests for connected components and the DataFrame helpers that mitigate key skew."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from tests.building import make_df
from tests.llm.by_hand import reference_connected_components
from tillcast.llm.frames import (
    materialise_and_clean_up,
    map_cells,
    materialise,
    with_salted_aggregate,
)
from tillcast.llm.graph import connected_components, spanning_stars

GRAPH_TOPOLOGIES = {
    "chain": [(i, i + 1) for i in range(150)],
    "hub with the largest id": [(999, i) for i in range(300)],
    "random": [tuple(random.Random(i).choices(range(400), k=2)) for i in range(260)],
    "loops and repeats": [(1, 1), (2, 3), (3, 2), (2, 3)],
    "empty": [],
}


@pytest.mark.parametrize("shape", GRAPH_TOPOLOGIES)
def test_connected_components_match_reference(spark, shape):
    edges = GRAPH_TOPOLOGIES[shape]
    expected = {
        n: root
        for n, root in reference_connected_components(range(1000), edges).items()
        if n != root
    }
    roots = connected_components(make_df(spark, "node long, other long", edges))
    assert dict(roots.collect()) == expected
    assert (
        dict(zip(*spanning_stars(*np.array(edges, int).reshape(-1, 2).T, 1000)))
        == expected
    )


def test_salted_aggregate_sums_hot_key_across_partitions(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = spark.range(3000).selectExpr("id", "if(id < 2990, 0, id) AS key")
    totals_df = with_salted_aggregate(skewed_df, "key", "id", "size", F.sum, lit(1))
    rows = totals_df.select("size", spark_partition_id()).collect()
    assert sorted(size for size, _ in rows) == [1] * 10 + [2990] * 2990
    assert len({partition_id for size, partition_id in rows if size > 1}) > 3


def test_map_cells_does_not_split_cells_across_batches(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")

    def count_rows_per_cell(batch):
        cells, counts = np.unique(batch["cell"], return_counts=True)
        yield pa.record_batch({"cell": cells, "size": counts})

    df = spark.range(400).selectExpr("id", "bigint(sqrt(id)) AS cell")
    actual = map_cells(
        df, ["id"], count_rows_per_cell, "cell long, size long"
    ).collect()
    assert sorted(actual) == [(cell, 2 * cell + 1) for cell in range(20)]


def test_materialises_to_shared_directory_and_removes_intermediates(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(
        "tillcast.sources.scratch.shared_folder", lambda _: str(tmp_path)
    )
    original_conf = spark.conf.getAll
    df = materialise_and_clean_up(
        spark, lambda: materialise(spark.range(5), "passing"), "lasting"
    )
    assert df.count() == 5 and all(str(tmp_path) in file for file in df.inputFiles())
    assert [directory.name.partition("-")[0] for directory in tmp_path.iterdir()] == [
        "lasting"
    ]
    assert spark.conf.getAll == original_conf
