"""Corpus pipeline: quality filtering, near-duplicate removal, decontamination, source mixing and tokenization.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory containing the labels and the
benchmark. Every stage except the last returns documents with the same columns as its input.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from blotter.llm import queries
from blotter.llm.decontamination import drop_contaminated_documents
from blotter.llm.mixing import assign_round_robin_weights, resample_documents
from blotter.llm.near_duplicates import drop_near_duplicates
from blotter.llm.quality import fit_quality_model
from blotter.session import build_session, new_scratch_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents in `sf_dir`.

    If there are no labels, all documents are kept. Null text is treated as an empty string.
    """
    training_docs = queries.read_table(spark, sf_dir, "documents")
    model = fit_quality_model(
        training_docs, queries.read_training_labels(spark, sf_dir, "quality")
    )
    return model.keep(docs, queries.QUALITY_THRESHOLD)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster. Documents with no words are always kept."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Documents with no words are always kept."""
    return drop_contaminated_documents(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight. Each appears zero to three times and keeps its original ID."""
    return resample_documents(
        docs, assign_round_robin_weights(docs, queries.SOURCE_WEIGHTS)
    )


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, location: str | None = None
) -> DataFrame:
    """Write token files to `location` (default: a new shared directory) and return a row per document written."""
    return queries.write_and_digest_tokens(docs, location or new_scratch_path(spark))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_class),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_to_weights),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the output of the final stage.

    `output_dir` must be a new directory and defaults to one under the shared checkpoint directory. Each stage's
    output is written there under the stage name and read back for the next stage. Token files go to `token_files`.
    """
    output_dir = output_dir or new_scratch_path(spark)
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_kwargs = (
            {"location": f"{output_dir}/token_files"}
            if stage is write_token_ids
            else {}
        )
        stage(spark, docs, sf_dir, **stage_kwargs).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Prepare a corpus for training, from raw documents to token files."
    )
    parser.add_argument(
        "corpus",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output", help="new folder for each stage's documents and the token files"
    )
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.corpus, arguments.output)
