"""Token files: a corpus stored as Huffman-coded token ids, sorted by ascending `doc_id`.

A token file directory holds two Parquet tables, so that Spark's writers can commit them on any file system:

- `shards` has one row per document: `doc_id`, `start` (its token offset in the corpus), `n_tokens`,
  the encoded `payload`, and the bit offsets of its blocks as `checkpoints`. Files and rows are sorted.
- `code` has one row and is written last: the canonical code `lengths` by token id, and the `block_size`.
"""

from __future__ import annotations

import math
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    xxhash64,
)

from blotter.llm.arrays import (
    Batches,
    lengths_to_offsets,
    pack_sequences,
    split_batches,
    unpack_sequences,
)
from blotter.llm.huffman import HuffmanCode, compute_code_lengths
from blotter.llm.rows import document_id, limit_arrow_batch_size, sanitized_text
from blotter.llm.tokenizing import TextEncoder
from blotter.session import staging_folder

# Sort key of the corpus. Ties on document id are broken by content hash, then by row number.
SORT_COLUMNS = ("id_order", "content_order", "row_no")

TEXT_BYTES_PER_BATCH = 8_000_000


@dataclass(frozen=True)
class TokenFormat:
    """Settings for the end-of-document token, Huffman coding and shard size."""

    end_id: int = 0
    max_bits: int = 20
    block_size: int = 256
    tokens_per_shard: int = 32_000_000


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    token_format: TokenFormat = TokenFormat(),
) -> None:
    """Tokenize each `text` in full, append the end id, and write the token ids to the new directory `path`.

    `tokenizer_file` is a definition for the `tokenizers` library and only needs to exist on the driver.
    Texts are tokenized once and staged. A single Huffman code is built from corpus-wide token counts, and
    documents are compressed before the shuffle. A null or empty text produces only the end id. Every row is
    written, including duplicates, and a null `doc_id` sorts first. Empty input produces empty files.
    Other columns are not read.
    """
    spark = documents.sparkSession
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    encoder = TextEncoder(tokenizer_json)
    if not 0 <= token_format.end_id < encoder.vocabulary_size:
        raise ValueError(f"The end id {token_format.end_id} is not in the vocabulary")

    with staging_folder(spark) as staging_path:
        tokenized_df = _tokenize_documents(
            documents, tokenizer_json, token_format.end_id
        )
        tokenized_df.write.option("parquet.enable.dictionary", False).parquet(
            staging_path, compression="zstd"
        )
        staged_df = spark.read.schema(tokenized_df.schema).parquet(staging_path)

        token_counts = _count_token_ids(
            staged_df, encoder.id_type, encoder.vocabulary_size
        )
        code = HuffmanCode(
            compute_code_lengths(token_counts, token_format.max_bits),
            token_format.block_size,
        )
        n_shards = max(1, math.ceil(token_counts.sum() / token_format.tokens_per_shard))
        shards_df = _encode_shards(staged_df, encoder.id_type, code, n_shards)
        options = {
            "compression": "none",
            "parquet.enable.dictionary": False,
            "parquet.block.size": 2**24,
        }
        shards_df.write.options(**options).parquet(f"{path}/shards")

    code_lengths = lit(code.lengths.tobytes()).alias("lengths")
    header_df = spark.range(1, numPartitions=1).select(
        code_lengths, lit(code.block_size).alias("block_size")
    )
    header_df.write.parquet(f"{path}/code")


def read_huffman_code(spark: SparkSession, path: str) -> HuffmanCode:
    """Read the Huffman code of a token file directory, which can decode any block independently."""
    header = spark.read.parquet(f"{path}/code").first()
    return HuffmanCode(np.frombuffer(header["lengths"], np.uint8), header["block_size"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's `doc_id`, `start`, `n_tokens` and `token_ids` (packed as little-endian uint32)."""
    code = read_huffman_code(spark, path)

    def decode_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches, "payload"):
            n_tokens = batch["n_tokens"].to_numpy()
            checkpoints = batch["checkpoints"].flatten().to_numpy()
            ids = code.decode(
                *unpack_sequences(batch["payload"], np.uint8), checkpoints, n_tokens
            ).astype("<u4", copy=False)
            metadata = batch.select(["doc_id", "start", "n_tokens"])
            yield metadata.append_column(
                "token_ids", pack_sequences(ids, lengths_to_offsets(n_tokens))
            )

    shards_df = limit_arrow_batch_size(spark.read.parquet(f"{path}/shards"))
    return shards_df.mapInArrow(
        decode_batches, "doc_id long, start long, n_tokens long, token_ids binary"
    )


def _tokenize_documents(
    documents: DataFrame, tokenizer_json: str, end_id: int
) -> DataFrame:
    """Tokenize each row, returning `doc_id`, `n_tokens`, the packed `ids` and the `SORT_COLUMNS`."""
    # Python workers reuse a broadcast value across tasks, so storing the encoder in it preserves its word cache.
    worker_state = documents.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )

    def tokenize_batches(batches: Batches) -> Batches:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        for batch in split_batches(batches, "text", TEXT_BYTES_PER_BATCH):
            if "encoder" not in worker_state.value:
                worker_state.value["encoder"] = TextEncoder(
                    worker_state.value["definition"]
                )
            ids, offsets = worker_state.value["encoder"].encode(batch["text"])
            n_tokens = np.diff(offsets) + 1
            terminated_ids = pack_sequences(
                np.insert(ids, offsets[1:], end_id), lengths_to_offsets(n_tokens)
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_tokens": n_tokens, "ids": terminated_ids}
            )

    texts_df = limit_arrow_batch_size(documents).select(document_id(), sanitized_text())
    tokenized_df = texts_df.mapInArrow(
        tokenize_batches, "doc_id long, n_tokens long, ids binary"
    )
    sort_exprs = (
        coalesce("doc_id", lit(-(2**63))),
        xxhash64("ids"),
        monotonically_increasing_id(),
    )
    return tokenized_df.withColumns(dict(zip(SORT_COLUMNS, sort_exprs)))


def _count_token_ids(
    staged_df: DataFrame, id_type: np.dtype, vocabulary_size: int
) -> np.ndarray:
    """Count the occurrences of each token id across the corpus."""

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(vocabulary_size, np.int64)
        for batch in split_batches(batches, "ids"):
            counts += np.bincount(
                unpack_sequences(batch["ids"], id_type)[0], minlength=vocabulary_size
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts_df = staged_df.select("ids").mapInArrow(
        count_partition, "id long, count long"
    )
    totals = (
        partial_counts_df.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(vocabulary_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["count"].to_numpy()
    return counts


def _encode_shards(
    staged_df: DataFrame, id_type: np.dtype, code: HuffmanCode, n_shards: int
) -> DataFrame:
    """Build the `shards` table, one partition per shard. Shard planning reads only sort keys and token counts."""
    shard_stats = sorted(
        staged_df.select(*SORT_COLUMNS, "n_tokens")
        .repartitionByRange(n_shards, *SORT_COLUMNS)
        .groupBy(spark_partition_id())
        .agg(F.min(struct(*SORT_COLUMNS)), F.sum("n_tokens"))
        .collect()
    )
    lower_bounds = np.array(
        [tuple(key) for _, key, _ in shard_stats],
        [(name, np.int64) for name in SORT_COLUMNS],
    )
    shard_starts = lengths_to_offsets([n_tokens for _, _, n_tokens in shard_stats])

    def encode_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches, "ids"):
            payload, byte_offsets, checkpoints = code.encode(
                *unpack_sequences(batch["ids"], id_type)
            )
            block_offsets = lengths_to_offsets(
                code.blocks(batch["n_tokens"].to_numpy())
            )
            sort_keys = np.rec.fromarrays(
                [batch[name].to_numpy() for name in SORT_COLUMNS], lower_bounds.dtype
            )
            shard_ids = np.searchsorted(lower_bounds, sort_keys, "right") - 1
            yield pa.record_batch(
                {
                    **{
                        name: batch[name]
                        for name in ("doc_id", "n_tokens", *SORT_COLUMNS)
                    },
                    "shard": shard_ids.astype(np.int32),
                    "shard_start": shard_starts[shard_ids],
                    "checkpoints": pa.ListArray.from_arrays(block_offsets, checkpoints),
                    "payload": pack_sequences(payload, byte_offsets),
                }
            )

    base_schema = ", ".join(
        f"{name} long" for name in ("doc_id", "n_tokens", *SORT_COLUMNS)
    )
    encoded_df = staged_df.mapInArrow(
        encode_batches,
        f"{base_schema}, shard int, shard_start long, checkpoints array<long>, payload binary",
    )
    cumulative_tokens = F.sum("n_tokens").over(
        Window.partitionBy("shard").orderBy(*SORT_COLUMNS)
    )
    start = col("shard_start") + cumulative_tokens - col("n_tokens")
    partitioned_df = encoded_df.repartitionById(max(1, len(shard_stats)), "shard")
    return partitioned_df.select(
        "doc_id", start.alias("start"), "n_tokens", "checkpoints", "payload"
    )
