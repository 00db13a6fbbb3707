import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from blotter.llm.arrays import pack_sequences, split_batches, unpack_sequences
from blotter.llm.words import Words, hash_spans
from tests.llm.support import words_of


@settings(deadline=None, database=None)
@given(st.lists(st.text("aAÉ1.-( \n\t\x1c\u00a0😀\x00", max_size=12), max_size=5))
def test_tokenization_stripping_and_hashing_match_python_reference(texts):
    words, joined = Words(texts), "\n".join(texts)
    expected = [(i, word) for i, text in enumerate(texts) for word in words_of(text)]
    assert [
        (i, joined[start:end])
        for i, start, end in zip(words.owner, words.starts, words.ends)
    ] == expected
    stripped = [word.strip(".-(\x1c\u00a0😀\x00") or word for _, word in expected]
    assert [joined[start:end] for start, end in zip(*words.cores())] == stripped
    hashes = hash_spans(words.lower_case(), words.starts, words.ends)
    lowercased = [word.lower() for _, word in expected]
    assert len(set(hashes)) == len(set(lowercased)) == len(set(zip(hashes, lowercased)))


def test_words_with_same_shape_have_same_shape_hash():
    words = Words(["McKay-1984!! DeVille-7! McKay_1984! mckay-1984!"])
    first, second, *others = words.shapes(words.starts, words.ends)
    assert first == second and len({first, *others}) == 3


def test_split_batches_limits_size_without_splitting_values():
    texts = ["ab", "", "c" * 50, "de", "fgh", "ijk", ""]
    batches = [
        batch["text"].to_pylist()
        for batch in split_batches([pa.record_batch({"text": texts})], "text", size=4)
    ]
    assert sum(batches, []) == texts
    assert all(len("".join(batch[:-1])) < 4 for batch in batches)


def test_unpack_sequences_respects_slice_offsets():
    values, offsets = unpack_sequences(
        pack_sequences(np.arange(6, dtype="<u2"), np.array([0, 1, 1, 4, 6]))[1:3], "<u2"
    )
    assert (values.tolist(), offsets.tolist()) == ([1, 2, 3], [0, 0, 3])
