"""Build training sequences from a raw corpus: four filter stages, then sequence packing.

Each stage takes the session, the previous stage's output, and the corpus directory, from which it
reads labels and benchmark items. Filters leave all columns unchanged. Texts that are null or have
no letters pass the first filter and are dropped by the second. The third keeps one copy of
duplicate rows. Every stage returns no rows for empty input.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <corpus> <output>

Each stage writes one table to the output directory. Rerun the command to resume an interrupted job.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from citeloom.llm import queries
from citeloom.llm.decontamination import drop_contaminated
from citeloom.llm.language_id import filter_by_language
from citeloom.llm.near_duplicates import drop_near_duplicates
from citeloom.llm.toxicity import drop_toxic
from citeloom.session import build_session
from citeloom.sources import storage
from citeloom.sources.scratch import new_scratch_location, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a tagger trained on the corpus labels."""
    return drop_toxic(docs, queries.fit_toxicity_tagger(spark, sf_dir))


def remove_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters or no language with a probability above 0.5."""
    return filter_by_language(docs, queries.fit_language_identifier(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, queries.read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into sequences with power-of-two lengths, returning one row per piece."""
    return queries.describe_packing(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", remove_unidentified),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run_pipeline(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Write each stage's result as Parquet to ``<output>/<stage>`` and return the final result.

    Tables are committed atomically and stages with existing output are skipped, so use a new output
    directory when the corpus changes. Scratch tables are released at the end of each stage.
    """
    docs = queries.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        location = f"{output}/{name}"
        if not storage.exists(spark, location):
            with storage.new_folder(spark, location) as staging_dir, scratch_scope():
                stage(spark, docs, sf_dir).write.parquet(staging_dir)
        docs = spark.read.parquet(location)
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, keeping their output in scratch until the application ends."""
    return run_pipeline(spark, sf_dir, new_scratch_location(spark, "stages"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter a corpus and pack what is left."
    )
    parser.add_argument(
        "corpus", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="the folder for the stages' tables")
    arguments = parser.parse_args()
    run_pipeline(build_session(), arguments.corpus, arguments.output)
