import io
import json
import urllib.error
from dataclasses import replace
from unittest import mock

import pytest

from blotter.schemas import LINE, RESPONSE
from blotter.sources.download import DownloadError, PagedSource, download, read_pages
from blotter.sources.lines import parse_and_quarantine, parse_lines
from blotter.sources.pages import take_first_records, extract_page_records
from tests.support import assert_same_rows, make_df, physical_plan, make_response


def make_page_body(*case_numbers):
    return json.dumps([{"crime_id": number, "city": "M"} for number in case_numbers])


def make_file_source(directory, bodies):
    for page_no, body in enumerate(bodies):
        if body is not None:
            (directory / f"from-{2 * page_no}.json").write_text(body)
    return PagedSource(
        f"{directory.as_uri()}/from-{{offset}}.json",
        page_size=2,
        connections=3,
        retry_wait_seconds=0,
    )


def test_retried_page_returns_selected_fields_from_latest_valid_response(spark):
    response_rows = [
        make_response(1, 0, make_page_body("old")),
        make_response(2, 0, make_page_body("a", "a")),
        make_response(3, 0, make_page_body("cut")[:-1]),
        make_response(4, 0, make_page_body("refused"), 500),
    ]
    records = extract_page_records(
        make_df(spark, response_rows, RESPONSE), ["state", "crime_id"]
    )
    assert records.columns == ["page_no", "record_no", "state", "crime_id"]
    assert_same_rows(records, [(0, 1, None, "a"), (0, 2, None, "a")])


def test_take_first_records_skips_empty_and_missing_pages(spark):
    response_rows = [make_response(i, i, make_page_body()) for i in range(50)] + [
        make_response(i, i, make_page_body("a", "b")) for i in (70, 9000)
    ]
    responses = make_df(spark, response_rows, RESPONSE)
    assert_same_rows(
        take_first_records(responses, 3, ["crime_id"]),
        [(1, 70, 1, "a"), (2, 70, 2, "b"), (3, 9000, 1, "a")],
    )


def test_parses_valid_lines_and_quarantines_corrupt_lines(spark, warehouse):
    # Synthetic input that includes corrupt lines.
    payloads = [' {"crime_id": "a"} ', "{}", " \t", '{"crime_id": "b"', "[]"]
    lines = make_df(
        spark,
        [
            {"line_id": i, "file_name": "f", "payload": text}
            for i, text in enumerate(payloads)
        ],
        LINE,
    )
    parsed = parse_and_quarantine(lines, warehouse.table("corrupt"), ["crime_id"])
    assert_same_rows(
        parsed.filter("NOT is_corrupt").drop("is_corrupt"),
        [(0, "f", "a"), (1, "f", None)],
    )
    assert "from_json" not in physical_plan(parsed)
    assert_same_rows(
        warehouse.table("corrupt").read(), [(3, "f", payloads[3]), (4, "f", "[]")]
    )


def test_bodies_and_lines_are_parsed_once(spark, small_data):
    responses, lines = (
        spark.read.parquet(f"{small_data}/{name}.parquet")
        for name in ("api_pages", "export_lines")
    )
    assert physical_plan(extract_page_records(responses)).count("from_json") == 1
    assert physical_plan(parse_lines(lines)).count("from_json") == 1


def test_request_is_retried_until_response_is_valid():
    def make_http_response(body):
        stream = io.BytesIO(body.encode())
        stream.status = 200
        return stream

    # The URL is a placeholder; urlopen is mocked, so no network requests are made.
    url = "https://records.invalid/?o={offset}&n={limit}&f={fields}"
    source = PagedSource(url, page_size=10, fields=["a", "b"], retry_wait_seconds=0)
    side_effects = [
        urllib.error.HTTPError("", 429, "", None, None),
        TimeoutError(),
        make_http_response("[{"),
        make_http_response("[{}]"),
    ]
    with mock.patch("urllib.request.urlopen", side_effect=side_effects) as urlopen:
        attempts = list(source.responses(7))
    assert urlopen.call_args.args == ("https://records.invalid/?o=70&n=10&f=a,b",)
    assert [attempt[-2:] for attempt in attempts] == [
        (429, None),
        (None, None),
        (200, "[{"),
        (200, "[{}]"),
    ]
    assert [attempt[:3] for attempt in attempts] == [
        (28, 7, 1),
        (29, 7, 2),
        (30, 7, 3),
        (31, 7, 4),
    ]


def test_download_fetches_all_pages_in_parallel_and_records_failures(spark, tmp_path):
    empty_page = make_page_body()
    missing_page = None
    trailing_empty_pages = [make_page_body()] * 4
    bodies = [
        make_page_body("a", "b"),
        make_page_body("c", "d"),
        empty_page,
        missing_page,
        make_page_body("e"),
        *trailing_empty_pages,
    ]
    source = make_file_source(tmp_path, bodies)
    assert read_pages(spark, source, 0, 6).rdd.getNumPartitions() == 3
    responses = download(spark, source)
    (tmp_path / "from-0.json").write_text(make_page_body("changed after the download"))
    assert sorted(
        row.crime_id for row in extract_page_records(responses).collect()
    ) == list("abcde")
    assert_same_rows(
        responses.filter("page_no = 3").select("attempt"), [(1,), (2,), (3,), (4,)]
    )


def test_incomplete_download_raises_unless_record_limit_is_reached(spark, tmp_path):
    source = make_file_source(tmp_path, [make_page_body("a", "b")] * 3)
    assert download(spark, source, record_limit=5).count() == 3
    with pytest.raises(DownloadError):
        download(spark, source)


@pytest.mark.parametrize("connections", [1, 2])
def test_download_continues_past_intermediate_empty_pages(spark, tmp_path, connections):
    source = make_file_source(
        tmp_path,
        [
            make_page_body("a"),
            make_page_body("b"),
            make_page_body(),
            make_page_body(),
            make_page_body("c", "d"),
            *[make_page_body()] * 8,
        ],
    )
    responses = download(spark, replace(source, connections=connections))
    assert sorted(
        row.crime_id for row in extract_page_records(responses).collect()
    ) == list("abcd")


def test_empty_page_between_failed_pages_is_not_treated_as_end_of_data(spark, tmp_path):
    bodies = [
        *[make_page_body("a", "b")] * 3,
        None,
        make_page_body(),
        None,
        *[make_page_body("c", "d")] * 3,
        *[make_page_body()] * 3,
    ]
    with pytest.raises(DownloadError):
        download(spark, make_file_source(tmp_path, bodies))
