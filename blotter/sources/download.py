"""Download pages from a paginated JSON API in parallel on the executors."""

from __future__ import annotations

import http.client
import json
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, max_by, size, when
from pyspark.sql.pandas.types import to_arrow_schema

from blotter.functions.numbers import total
from blotter.schemas import RESPONSE, SOURCE_FIELDS
from blotter.session import checkpoint_df
from blotter.sources.pages import select_latest_valid_pages

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class DownloadError(RuntimeError):
    """Raised when the source stops returning valid responses before its last page."""


@dataclass(frozen=True)
class PagedSource:
    """A paginated API that returns a JSON array of records for each request.

    `url` may use `{page}` (zero-based), `{offset}`, `{limit}` and `{fields}`. It must order the records
    by a unique key, or concurrently fetched pages can duplicate or miss records. `connections` limits
    concurrent requests regardless of cluster size. An empty page can occur before the end of the data,
    so pagination only ends after `empty_pages_at_end` consecutive empty pages.
    """

    url: str
    page_size: int = 1000
    fields: Sequence[str] = SOURCE_FIELDS
    connections: int = 16
    retries: int = 3
    retry_wait_seconds: float = 1.0
    timeout_seconds: float = 60.0
    empty_pages_at_end: int = 3

    def responses(self, page_no: int) -> Iterator[tuple]:
        """Fetch a page, retrying failed or invalid responses with exponential backoff, and yield every attempt."""
        for retry in range(self.retries + 1):
            if retry:
                time.sleep(self.retry_wait_seconds * 2 ** (retry - 1))
            status, body = self._request(page_no)
            fetched_at = datetime.now(UTC).replace(tzinfo=None)
            yield page_no * (
                self.retries + 1
            ) + retry, page_no, retry + 1, fetched_at, status, body
            if status == 200 and _is_record_array(body):
                return

    def _request(self, page_no: int) -> tuple[int | None, str | None]:
        url = self.url.format(
            page=page_no,
            offset=page_no * self.page_size,
            limit=self.page_size,
            fields=",".join(self.fields),
        )
        try:
            with urllib.request.urlopen(url, timeout=self.timeout_seconds) as response:
                return response.status or 200, response.read().decode(errors="replace")
        except urllib.error.HTTPError as error:
            return error.code, None
        except (OSError, http.client.HTTPException):
            return None, None


def _is_record_array(body: str) -> bool:
    try:
        records = json.loads(body)
    except ValueError:
        return False
    return isinstance(records, list) and all(
        isinstance(record, dict) for record in records
    )


def read_pages(
    spark: SparkSession, source: PagedSource, start: int, stop: int
) -> DataFrame:
    """Return the responses for pages in the range `[start, stop)`. Every Spark action refetches them."""
    schema = to_arrow_schema(RESPONSE)

    def fetch_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for page_numbers in batches:
            # Yield one batch per page to limit the response bodies that a task holds in memory.
            for page_no in page_numbers["id"].to_pylist():
                rows = [
                    dict(zip(schema.names, response))
                    for response in source.responses(page_no)
                ]
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.range(start, stop, numPartitions=source.connections).mapInArrow(
        fetch_pages, RESPONSE
    )


def download(
    spark: SparkSession, source: PagedSource, record_limit: int | None = None
) -> DataFrame:
    """Download all pages, or enough for a trial run of `record_limit` records, and return the responses.

    The source does not report a page count, so pages are fetched in batches until the trailing batches
    contain only valid, empty pages. A batch with failed pages and no records cannot confirm the end of the
    data and raises `DownloadError`. Batch size grows with the download, limiting both the batch count and
    requests past the last page. Each batch is checkpointed, so executor loss never refetches changed data.
    """
    responses = None
    start = 0
    num_pages = source.connections
    record_count = 0
    empty_pages = 0
    while True:
        batch = checkpoint_df(read_pages(spark, source, start, start + num_pages))
        responses = batch if responses is None else responses.unionByName(batch)
        size_expr = when(col("usable_count") > 0, size("records"))
        last_size_expr = max_by(size_expr, when(size_expr.isNotNull(), col("page_no")))
        valid_pages, batch_records, last_page_size = (
            select_latest_valid_pages(batch, ())
            .agg(count(size_expr), total(size_expr), last_size_expr)
            .first()
        )
        if not batch_records and valid_pages < num_pages:
            raise DownloadError(
                f"Of {num_pages} pages from page {start} on, {num_pages - valid_pages} failed and none has records"
            )
        record_count += batch_records
        empty_pages = 0 if batch_records else empty_pages + num_pages
        if empty_pages >= source.empty_pages_at_end or (
            record_limit is not None and record_count >= record_limit
        ):
            return responses
        start += num_pages
        num_pages = max(source.connections, start // 4 if last_page_size else 0)
