import heapq
import os
import zlib
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from blotter.llm import queries, tokenizing
from blotter.llm.arrays import lengths_to_offsets
from blotter.llm.huffman import HuffmanCode, compute_code_lengths
from blotter.llm.token_files import (
    TokenFormat,
    read_huffman_code,
    read_token_files,
    write_token_files,
)
from blotter.llm.tokenizing import TextEncoder
from blotter.session import create_local_df
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    corpus,
    make_edge_case_rows,
    random_text,
    read_records,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

BYTE_BPE_PATH = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_NAME)
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85\u00a0\u2003\u3000'.,!<|>1aàsZ😀",
    "  ",
    "\n\n",
    "'ll",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=[queries.TOKENIZER_NAME, "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text()
    return TextEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def reference_token_ids(texts):
    encodings = Tokenizer.from_file(BYTE_BPE_PATH).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, 0], "<u4") for encoding in encodings]


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=14).map("".join)
        | st.text(),
        max_size=6,
    )
)
def test_chunked_encoding_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


def test_encoding_is_correct_after_full_cache_resets(monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMORY_BYTES", 500)
    encoder = TextEncoder(Path(BYTE_BPE_PATH).read_text())
    texts = [random_text(i % 3, 15) for i in range(8)]
    for text, expected in zip(texts, reference_token_ids(texts)):
        assert encoder.encode(pa.array([text]))[0].tolist() == expected[:-1].tolist()


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 1000), min_size=2, max_size=6), st.integers(3, 4))
def test_length_limited_prefix_code_is_optimal(counts, max_bits):
    lengths = compute_code_lengths(np.array(counts), max_bits)
    valid_lengths = [
        bits
        for bits in product(range(1, max_bits + 1), repeat=len(counts))
        if sum(0.5**b for b in bits) <= 1
    ]
    assert (
        tuple(lengths) in valid_lengths
        and lengths @ counts == (np.array(valid_lengths) @ counts).min()
    )


def test_loose_length_limit_matches_huffman_cost_and_infeasible_limit_raises():
    counts = np.random.default_rng(0).integers(1, 500, 3000)
    heap, cost = sorted(counts), 0
    while len(heap) > 1:
        merged = heapq.heappop(heap) + heapq.heappop(heap)
        heapq.heappush(heap, merged)
        cost += merged
    assert compute_code_lengths(counts, 24) @ counts == cost
    with pytest.raises(ValueError):
        compute_code_lengths(counts, 11)


def test_codes_are_canonical():
    code = HuffmanCode([3, 1, 0, 3, 2], block_size=2)
    payload, _, checkpoints = code.encode(np.array([1, 4, 0, 3]), np.array([0, 4]))
    assert (payload.tolist(), checkpoints.tolist()) == (
        [0b0_10_110_11, 0b1_0000000],
        [0, 3],
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(0, 39), max_size=30), min_size=1, max_size=5),
    st.integers(1, 9),
)
def test_encode_decode_round_trip(sequences, block_size):
    code = HuffmanCode(compute_code_lengths(2 ** np.arange(40), 14), block_size)
    symbols = np.array(sum(sequences, []), int)
    counts = np.array(list(map(len, sequences)))
    assert (
        code.decode(*code.encode(symbols, lengths_to_offsets(counts)), counts).tolist()
        == symbols.tolist()
    )


def test_edge_case_rows_are_ordered_across_shards_and_blocks_decode_independently(
    spark, tmp_path
):
    rows = (
        make_edge_case_rows()
        + [(i * 37 % 101, random_text(i, 300)) for i in range(100)]
        + [(50, "copy " * 200)] * 300
    )
    documents_df = with_conflicting_columns(
        create_local_df(spark, rows, DOCUMENT_SCHEMA)
    ).repartition(5)
    write_token_files(
        documents_df,
        f"{tmp_path}/tokens",
        BYTE_BPE_PATH,
        TokenFormat(max_bits=13, tokens_per_shard=30_000),
    )

    decoded_rows = sorted(
        read_token_files(spark, f"{tmp_path}/tokens").collect(),
        key=lambda row: row.start,
    )
    assert [row.start for row in decoded_rows] == lengths_to_offsets(
        [row.n_tokens for row in decoded_rows]
    )[:-1].tolist()
    assert [row.doc_id for row in decoded_rows] == [
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    expected = zip(
        (doc_id for doc_id, _ in rows),
        map(bytes, reference_token_ids(text for _, text in rows)),
    )
    assert sorted(
        ((row.doc_id, bytes(row.token_ids)) for row in decoded_rows), key=repr
    ) == sorted(expected, key=repr)

    shards = [
        pq.read_table(path).to_pylist()
        for path in sorted(tmp_path.glob("tokens/shards/*.parquet"))
    ]
    assert [row["start"] for shard in shards for row in shard] == [
        row.start for row in decoded_rows
    ]
    assert sum(any(row["doc_id"] == 50 for row in shard) for shard in shards) > 1
    code = read_huffman_code(spark, f"{tmp_path}/tokens")
    longest_row = max(sum(shards, []), key=lambda row: row["n_tokens"])
    payload = np.frombuffer(longest_row["payload"], np.uint8)
    block = code.decode_blocks(
        payload, np.array(longest_row["checkpoints"][7:8]), np.array([256])
    )
    assert code.lengths.max() <= 13
    assert (
        block.tolist()
        == reference_token_ids([dict(rows)[longest_row["doc_id"]]])[0][
            7 * 256 : 8 * 256
        ].tolist()
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_corpus_and_null_or_empty_texts(spark, tmp_path, texts):
    digests_df = queries.write_and_digest_tokens(
        corpus(spark, texts), f"{tmp_path}/tokens"
    )
    assert_same_rows(
        digests_df, [(i, i, 1, zlib.crc32(bytes(4))) for i in range(len(texts))]
    )


def test_query_digests_match_reference_tokenizer(spark, medium_data):
    documents = sorted(
        read_records(medium_data, "documents"), key=lambda row: row["doc_id"]
    )
    token_ids = reference_token_ids(row["text"] for row in documents)
    starts = lengths_to_offsets(list(map(len, token_ids))).tolist()
    expected = [
        (row["doc_id"], start, len(tokens), zlib.crc32(tokens))
        for row, start, tokens in zip(documents, starts, token_ids)
    ]
    assert_same_rows(queries.token_file_digests(spark, medium_data), expected)
