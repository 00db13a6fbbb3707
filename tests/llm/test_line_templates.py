import re
from collections import Counter, defaultdict

from blotter.llm import queries
from blotter.llm.line_templates import (
    TemplateConfig,
    drop_template_lines,
    find_recurring_templates,
)
from blotter.session import create_local_df
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    corpus,
    replace_words,
    make_edge_case_rows,
    random_text,
    read_records,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows


def cleaned_by_brute_force(texts):
    def tokenize(line):
        return tuple(
            "<*>" if re.search("[0-9]", word) else word for word in words_of(line)
        )

    distinct_lines = {tokenize(line) for text in texts for line in text.split("\n")}
    support_counts = Counter(
        (len(line), line[:2], *indexed_token)
        for line in distinct_lines
        for indexed_token in enumerate(line)
    )

    def extract_template(line):
        line = tokenize(line)
        tail_supports = [
            support_counts[len(line), line[:2], *indexed_token]
            for indexed_token in enumerate(line)
        ][2:]
        median_support = (
            sorted(tail_supports)[len(tail_supports) // 2] if tail_supports else 0
        )
        return line[:2] + tuple(
            word if 2 * support > median_support else "<*>"
            for word, support in zip(line[2:], tail_supports)
        )

    doc_ids_by_template = defaultdict(set)
    for doc_id, text in enumerate(texts):
        for line in filter(words_of, text.split("\n")):
            doc_ids_by_template[extract_template(line)].add(doc_id)
    return [
        "\n".join(
            line
            for line in text.split("\n")
            if len(doc_ids_by_template[extract_template(line)]) < 5
        )
        for text in texts
    ]


def test_masks_variable_fields_and_keeps_prose_with_same_prefix(spark):
    bodies = [f"Posted by {random_text(i, 6)}" for i in range(8)]
    texts = [
        f"Posted by {random_text(-i, 1)} on {i} May in  News\n\n{bodies[i]}\nPage {i} of 9"
        for i in range(8)
    ]
    documents_df = corpus(spark, texts)
    assert_same_rows(
        find_recurring_templates(documents_df),
        [("Posted by <*> on <*> May in News", 8), ("Page <*> of <*>", 8)],
    )
    assert_same_rows(
        drop_template_lines(documents_df),
        [(doc_id, f"\n{body}", 4, 2) for doc_id, body in enumerate(bodies)],
    )


def test_drops_very_long_template_lines(spark):
    line = random_text("long", 50_000)
    documents_df = corpus(
        spark, [replace_words(line, 40_000, mark=suffix) for suffix in "abcde"]
    )
    assert_same_rows(
        drop_template_lines(documents_df).select("text").distinct(), [("",)]
    )


def test_template_frequency_counts_distinct_documents(spark):
    rows = [
        (1, "la la\n" * 9),
        *[(2, "once more")] * 9,
        (3, "Home"),
        (4, "Home\r"),
        (None, " Home\nown"),
    ]
    cleaned_df = drop_template_lines(
        create_local_df(spark, rows, DOCUMENT_SCHEMA), TemplateConfig(min_documents=3)
    )
    assert_same_rows(
        cleaned_df.select("doc_id", "text"),
        [*rows[:10], (3, ""), (4, ""), (None, "own")],
    )


def test_preserves_edge_case_rows_and_extra_columns(spark, as_on_a_cluster):
    documents_df = with_conflicting_columns(
        create_local_df(spark, make_edge_case_rows(), DOCUMENT_SCHEMA)
    )
    cleaned_df = drop_template_lines(documents_df.selectExpr("*", "'old' AS n_lines"))
    assert cleaned_df.columns == [*documents_df.columns, "n_lines", "n_dropped"]
    expected = [
        (*row, 0 if row.text is None else row.text.count("\n") + 1, 0)
        for row in documents_df.collect()
    ]
    assert_same_rows(cleaned_df, expected)
    assert drop_template_lines(corpus(spark, [])).collect() == []


def test_query_matches_brute_force(spark, medium_data):
    documents = read_records(medium_data, "documents")
    expected = zip(
        (row["doc_id"] for row in documents),
        cleaned_by_brute_force([row["text"] for row in documents]),
    )
    assert_same_rows(
        queries.texts_without_boilerplate(spark, medium_data).select("doc_id", "text"),
        expected,
    )
