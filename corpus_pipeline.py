"""Pipeline that transforms raw documents into packed training sequences.

spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillcast.llm import stages
from tillcast.llm.frames import materialise_and_clean_up
from tillcast.sources import warehouse

PIPELINE_STAGES = [
    ("quality_classifier", stages.keep_good_documents),
    ("simhash_near_dedup", stages.keep_one_of_near_copies),
    ("secret_scan", stages.mask_credentials),
    ("source_mixing", stages.mix_sources),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stages in order on the documents in data_dir, materialising each to Parquet."""
    docs = warehouse.read(spark, data_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = materialise_and_clean_up(
            spark, partial(stage, spark, docs, data_dir), name
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the pieces of the sequences")
    arguments = parser.parse_args()
    session = SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate()
    run(session, arguments.data_dir).write.parquet(arguments.output)
