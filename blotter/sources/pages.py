"""Extract records from paginated API responses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, posexplode, when

from blotter.functions.json_text import parse_records
from blotter.operators.ordering import top_rows
from blotter.schemas import SOURCE_FIELDS
from blotter.session import checkpoint_df

INITIAL_TRIAL_PAGES = 32
TRIAL_GROWTH_FACTOR = 8


def select_latest_valid_pages(
    responses: DataFrame, fields: Sequence[str] = SOURCE_FIELDS
) -> DataFrame:
    """Return one row per page with the `records` from its latest valid response.

    A response is valid if it has status 200 and its body is a complete JSON array of objects. Pages
    with no valid response have null `records`. Each body is parsed once, before the shuffle, and
    each task shuffles only the requested fields of its latest valid response per page.
    """
    records = when(col("http_status") == 200, parse_records(col("body"), fields))
    valid_response_id = when(col("records").isNotNull(), col("response_id"))
    return (
        responses.select("page_no", "response_id", records.alias("records"))
        .groupBy("page_no")
        .agg(
            count("*").alias("response_count"),
            count(valid_response_id).alias("usable_count"),
            F.max(valid_response_id).alias("chosen_response_id"),
            max_by("records", valid_response_id).alias("records"),
        )
    )


def explode_pages(pages: DataFrame) -> DataFrame:
    """Explode `select_latest_valid_pages` output into records with `page_no` and a 1-based `record_no` per page."""
    exploded = pages.select(
        "page_no", posexplode("records").alias("position", "record")
    )
    return exploded.select(
        "page_no", (col("position") + 1).alias("record_no"), "record.*"
    )


def extract_page_records(
    responses: DataFrame, fields: Sequence[str] = SOURCE_FIELDS
) -> DataFrame:
    """Extract `fields` from every downloaded record as strings, deduplicating retried pages."""
    return explode_pages(select_latest_valid_pages(responses, fields))


def take_first_records(
    responses: DataFrame, limit: int, fields: Sequence[str] = SOURCE_FIELDS
) -> DataFrame:
    """Return the first `limit` records in download order, numbered by `fetch_no`.

    Pages can be short, empty or missing, so the page range grows until it contains enough
    records or covers all pages. Response bodies outside that range are never parsed.
    """
    min_page, max_page = responses.agg(F.min("page_no"), F.max("page_no")).first()
    num_pages = INITIAL_TRIAL_PAGES
    while True:
        covers_all_pages = min_page is None or min_page + num_pages > max_page
        responses_in_range = (
            responses
            if covers_all_pages
            else responses.filter(col("page_no") < min_page + num_pages)
        )
        order_by = [col("page_no"), col("record_no")]
        records = checkpoint_df(
            top_rows(
                extract_page_records(responses_in_range, fields),
                limit,
                order_by,
                "fetch_no",
            )
        )
        if covers_all_pages or records.count() == limit:
            return records
        num_pages *= TRIAL_GROWTH_FACTOR
