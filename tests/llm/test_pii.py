"""Tests for PII detection. All names, numbers, addresses and keys here are synthetic."""

import hashlib
import re
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from blotter.llm import queries
from blotter.llm.crf import PackedSequences
from blotter.llm.pii import detect_pii, fit_tagger
from blotter.llm.pii_examples import (
    EXAMPLE_SCHEMA,
    create_examples_df,
    generate_synthetic_examples,
)
from blotter.llm.pii_patterns import find_pattern_spans
from blotter.session import create_local_df
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    corpus,
    make_edge_case_rows,
    read_records,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"a_@.-+( )0",
    "a@b.c",
    "255.",
    "256",
    "1.2.3.4",
    "0001",
    "4111 1111 1111 1111",
    "+44 20 7946",
    "٣",
    "😀",
]


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_tagger(create_examples_df(spark))


def find_spans_by_regex(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_luhn_valid(digits):
        return (
            sum(digits[-1::-2])
            + sum([0, 2, 4, 6, 8, 1, 3, 5, 7, 9][digit] for digit in digits[-2::-2])
        ) % 10 == 0

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 13 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(extract_digits(value)),
        ),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(deadline=None, database=None, max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join))
def test_optimized_patterns_match_reference_regexes(text):
    assert find_pattern_spans(text) == find_spans_by_regex(text)


def test_long_runs_take_linear_time():
    assert (
        find_pattern_spans(
            f"{'a' * 500_000} @ {'7' * 500_000} {'1 ' * 200_000}.{'9' * 5000}.1.1.1"
        )
        == []
    )


def test_viterbi_and_forward_backward_match_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 1, 5, 3, 2])
    emissions = rng.normal(size=(lengths.sum(), 3))
    transitions = rng.normal(size=(3, 3))
    best_tags = []
    marginals = []
    transition_counts = np.zeros((3, 3))
    for scores in np.split(emissions, lengths.cumsum()[:-1]):
        paths = list(product(range(3), repeat=len(scores)))
        path_weights = np.exp(
            [
                sum(scores[range(len(path)), path] + transitions[(0, *path[:-1]), path])
                for path in paths
            ]
        )
        best_tags += paths[path_weights.argmax()]
        marginals.append(
            np.tensordot(
                path_weights / path_weights.sum(), np.eye(3)[np.array(paths)], 1
            )
        )
        for path, probability in zip(paths, path_weights / path_weights.sum()):
            for transition in pairwise((0, *path)):
                transition_counts[transition] += probability
    assert (
        PackedSequences(lengths).viterbi(emissions, transitions).tolist() == best_tags
    )
    actual = PackedSequences(lengths).expectations(emissions, transitions)
    assert actual[0] == pytest.approx(np.concatenate(marginals)) and actual[
        1
    ] == pytest.approx(transition_counts)


def test_held_out_precision_and_recall(tagger):
    texts, true_spans = zip(*generate_synthetic_examples(1000, seed=1))
    expected = {(i, span) for i, spans in enumerate(true_spans) for span in spans}
    predicted = {
        (i, span) for i, spans in enumerate(tagger.spans(texts)) for span in spans
    }
    assert len(expected & predicted) >= 0.95 * max(len(expected), len(predicted))


def test_redacts_tagger_and_pattern_spans_and_preserves_plain_prose(spark, tagger):
    expected = {
        "😀 Ask Dr. Zoë Quill or mail z.q@mail.test today": "😀 Ask Dr. <NAME> or mail <EMAIL> today",
        "call (555) 010-4477 or +1 (555) 010-9921.": "call <PHONE> or <PHONE>.",
        "She lives at 42 Larkspur Avenue.\nSSN 000-12-3456": "She lives at <ADDRESS>.\nSSN <NATIONAL_ID>",
        'use token = "0f3a9c27d41be8865a90c1d2e3f4a5b6" here': 'use token = "<SECRET>" here',
        "write to quill [at] mail [dot] org, from 10.0.0.1": "write to <EMAIL>, from <IP>",
        "In 1984 the Old Town had 250 houses, see page 12.": "In 1984 the Old Town had 250 houses, see page 12.",
    }
    rows = sorted(detect_pii(corpus(spark, expected), tagger).collect())
    assert [row.redacted for row in rows] == list(expected.values())
    assert rows[0].spans == [("email", 28, 41, True), ("name", 10, 19, False)]


def test_preserves_edge_case_row_count_and_detects_pii_at_end_of_long_line(
    spark, tagger
):
    rows = make_edge_case_rows()
    rows.append((1, f"{dict(rows)[9_005]} call 555-010-4477"))
    result_rows = detect_pii(
        with_conflicting_columns(create_local_df(spark, rows, DOCUMENT_SCHEMA)), tagger
    ).collect()
    assert len(result_rows) == len(rows)
    assert [(row.doc_id, row.spans[0].end) for row in result_rows if row.spans] == [
        (1, len(rows[-1][1]))
    ]
    assert detect_pii(corpus(spark, []), tagger).collect() == []


@pytest.mark.parametrize("examples", [[], [(None, None), ("plain words", [None])]])
def test_untrained_tagger_redacts_only_pattern_matches(spark, examples):
    untrained_tagger = fit_tagger(create_local_df(spark, examples, EXAMPLE_SCHEMA))
    (row,) = detect_pii(
        corpus(spark, ["Dr. Ann Quill a@b.c"]), untrained_tagger
    ).collect()
    assert row.redacted == "Dr. Ann Quill <EMAIL>"


def test_query_keeps_all_pattern_spans_and_adds_only_secrets(spark, large_data):
    texts = {
        row["doc_id"]: row["text"] for row in read_records(large_data, "documents")
    }
    rows = queries.personal_data_spans(spark, large_data).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    ids_with_extra_spans = set()
    for row in rows:
        spans = find_spans_by_regex(texts[row.doc_id])
        formatted_spans = ["{}:{}:{}".format(*span) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in formatted_spans
        ] == formatted_spans
        if row.spans != ",".join(formatted_spans):
            ids_with_extra_spans.add(row.doc_id)
    ids_with_secrets = {
        doc_id for doc_id, text in texts.items() if re.search('"[0-9a-fA-F]{40}"', text)
    }
    assert len(ids_with_extra_spans - ids_with_secrets) <= len(texts) / 1000
    assert len(ids_with_extra_spans & ids_with_secrets) >= 0.9 * len(ids_with_secrets)
