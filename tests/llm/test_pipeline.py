from collections import Counter

import corpus_pipeline
from blotter.llm.token_files import read_token_files
from blotter.session import create_local_df
from tests.llm.support import (
    make_edge_case_rows,
    read_records,
    with_conflicting_columns,
)

DOCUMENT_WITH_SOURCE_SCHEMA = "doc_id long, text string, source string"


def test_each_stage_consumes_previous_stage_output(spark, medium_data, tmp_path):
    digests = corpus_pipeline.run(spark, medium_data, f"{tmp_path}/run").collect()
    documents = {row["doc_id"]: row for row in read_records(medium_data, "documents")}
    stage_outputs = [
        spark.read.parquet(f"{tmp_path}/run/{name}").collect()
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        row.asDict() == documents[row.doc_id] for rows in stage_outputs for row in rows
    )
    quality_filtered, deduplicated, decontaminated, resampled = (
        Counter(row.doc_id for row in rows) for rows in stage_outputs
    )
    assert (
        documents.keys()
        > quality_filtered.keys()
        > deduplicated.keys()
        > decontaminated.keys()
        > resampled.keys()
    )

    assert all(
        (row["doc_id"] in quality_filtered) == row["quality"]
        for row in read_records(medium_data, "labels")
    )
    assert (
        len({documents[doc_id]["text"] for doc_id in deduplicated})
        == deduplicated.total()
    )
    items = [item["text"] for item in read_records(medium_data, "benchmark")]
    assert decontaminated.keys() == {
        doc_id
        for doc_id in deduplicated
        if not any(item in documents[doc_id]["text"] for item in items)
    }
    assert 1 < max(resampled.values()) <= 3
    assert Counter(row.doc_id for row in digests) == resampled
    assert (
        read_token_files(spark, f"{tmp_path}/run/token_files").count()
        == resampled.total()
    )


def test_each_stage_handles_edge_case_rows_and_empty_input(spark, small_data):
    edge_case_df = with_conflicting_columns(
        create_local_df(
            spark,
            [(*row, None) for row in make_edge_case_rows()],
            DOCUMENT_WITH_SOURCE_SCHEMA,
        )
    )
    input_rows = edge_case_df.collect()
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, edge_case_df.limit(0), small_data).collect() == []
        result_df = stage(spark, edge_case_df, small_data)
        if stage is corpus_pipeline.write_token_ids:
            assert result_df.count() == len(input_rows)
        else:
            assert result_df.dtypes == edge_case_df.dtypes and all(
                row in input_rows for row in result_df.collect()
            )
