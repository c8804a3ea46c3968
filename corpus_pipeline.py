"""Pipeline that turns a directory of raw documents into packed training sequences.

Usage: ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from quarterbook.llm import packing, stages
from quarterbook.llm.corpus import read_corpus
from quarterbook.session import build_session
from quarterbook.sources.scratch import spill

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("quality_rules", stages.drop_low_quality),
    ("near_duplicates", stages.drop_near_copies),
    ("personal_data", stages.redact_personal_data),
    ("packing", stages.pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage.

    Returns the token ``ids`` of every document chunk with its ``sequence_id`` and ``offset``.
    """
    docs_df = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs_df = spill(stage(spark, docs_df, sf_dir))
    return docs_df


def main() -> None:
    """Run the pipeline from the command line and write one row per training sequence."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, redact and pack a corpus."
    )
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the result")
    args = parser.parse_args()
    chunks_df = run(build_session("corpus-pipeline"), args.data_dir)
    packing.build_sequences(chunks_df).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
