"""Queries that run the corpus operators with production settings on the tables in a data directory.

The directory contains `documents` (doc_id, text, source), `labels` (doc_id, quality, toxic), `benchmark`
(item_id, text), `pages` (page_id, url) and `embeddings` (vec_id, embedding), each stored as `<name>.parquet`.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    explode,
    lit,
    map_from_arrays,
    sha2,
    size,
    transform,
)

from blotter.llm.decontamination import find_contamination
from blotter.llm.inner_products import quantize, find_top_inner_products
from blotter.llm.line_templates import drop_template_lines
from blotter.llm.mixing import assign_round_robin_weights, plan_source_mix
from blotter.llm.near_duplicates import cluster_near_duplicates
from blotter.llm.pii import detect_pii, fit_tagger
from blotter.llm.pii_examples import create_examples_df
from blotter.llm.pii_patterns import PATTERNS
from blotter.llm.quality import fit_quality_model
from blotter.llm.token_files import read_token_files, write_token_files
from blotter.llm.toxicity import fit_toxicity_model
from blotter.llm.url_filter import ALLOW, BLOCK, classify_urls
from blotter.llm.verification import SimilarityConfig
from blotter.session import new_scratch_path
from blotter.sources.inputs import input_path

QUALITY_THRESHOLD = 0.5
TOXICITY_THRESHOLD = 0.7
SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER_NAME = "byte_bpe_50k.json"

URL_RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `data_dir`."""
    return spark.read.parquet(input_path(data_dir, name))


def held_out() -> Column:
    """Return whether `doc_id` is in the holdout set, the third of documents reserved for evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Read `doc_id` and `label_col` (aliased to `label`) from the labels table, excluding the holdout set."""
    return (
        read_table(spark, data_dir, "labels")
        .filter(~held_out())
        .select("doc_id", col(label_col).alias("label"))
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that match recurring templates from each document's text."""
    return drop_template_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a classifier and predict the probability that each document is toxic."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_toxicity_model(
        documents, read_training_labels(spark, data_dir, "toxic")
    )
    return _scores_to_predictions(model.score(documents), TOXICITY_THRESHOLD)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a classifier and predict the probability that each document is high quality."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_quality_model(
        documents, read_training_labels(spark, data_dir, "quality")
    )
    return _scores_to_predictions(model.score(documents), QUALITY_THRESHOLD)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using `URL_RULES`, falling back to rules mined from their verdicts."""
    rule_map = map_from_arrays(lit(list(URL_RULES)), lit(list(URL_RULES.values())))
    rules_df = spark.range(1, numPartitions=1).select(
        explode(rule_map).alias("rule", "verdict")
    )
    return classify_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), rules_df
    ).drop("url")


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files, then read them back to return each document's offset and token id checksum."""
    return write_and_digest_tokens(
        read_table(spark, data_dir, "documents"), new_scratch_path(spark)
    )


def write_and_digest_tokens(
    documents: DataFrame, output_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files to the new directory `output_dir`, then read them back and checksum the token ids.

    The tokenizer is loaded from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable.
    """
    write_token_files(
        documents,
        output_dir,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME),
    )
    return read_token_files(documents.sparkSession, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words to take from each document for a weighted source mix the same size as the corpus."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "source"
    )
    mix_df = plan_source_mix(
        documents, assign_round_robin_weights(documents, SOURCE_WEIGHTS)
    )
    return mix_df.select("doc_id", "size", "source_size", "target", "taken", "copies")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 other embeddings by inner product for every 100th embedding, quantized at scale 1024."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), 1024).alias("vector")
    )
    return find_top_inner_products(
        vectors.filter(col("vec_id") % 100 == 0), vectors, k=10
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans in each document, plus per-kind counts and a SHA-256 digest of the regex matches."""

    def format_spans(spans_col: str) -> Column:
        return array_join(
            transform(
                spans_col, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            size(F.filter("certain", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    pii_df = detect_pii(
        read_table(spark, data_dir, "documents"),
        fit_tagger(create_examples_df(spark)),
        redact=False,
    )
    return pii_df.withColumn(
        "certain", F.filter("spans", lambda span: span["by_pattern"])
    ).select(
        "doc_id",
        *map(count_matches, PATTERNS),
        sha2(format_spans("certain"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect benchmark contamination by finding the benchmark items contained in each document."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster using four-word shingles."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(shingle_words=4)
    )


def _scores_to_predictions(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )
