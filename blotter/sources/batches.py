"""Idempotent appends of numbered batches, with compaction to limit a table's partition count."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from blotter.sources.layouts import PLAIN, Layout
from blotter.sources.tables import Table

BATCH_NO = "batch_no"

# Tiered compaction merges this many batches into one at each level. Both the rewrites per row and the
# number of stored batches therefore grow logarithmically.
BATCHES_PER_FOLD = 8


def is_batch_committed(table: Table, batch_no: int) -> bool:
    """Return whether the batch is already committed. Only the latest batch may be replayed; older ones raise."""
    latest = next_batch_no(table) - 1
    if batch_no < latest:
        raise RuntimeError(
            f"The stream is at batch {batch_no}, but {table.name} at {latest}: its progress was lost"
        )
    return batch_no == latest


def next_batch_no(table: Table) -> int:
    """Return the table's next batch number, or 0 if it has no batches."""
    return table.note().get(BATCH_NO, -1) + 1


def append_batch(
    table: Table, rows: DataFrame, batch_no: int, layout: Layout = PLAIN
) -> None:
    """Append `rows` as this batch's partitions unless already committed. Compact earlier batches when due."""
    if is_batch_committed(table, batch_no):
        return
    span = 1
    while batch_no and batch_no % (span * BATCHES_PER_FOLD) == 0:
        span *= BATCHES_PER_FOLD
    if span > 1 and table.current():
        _merge_batches(
            table,
            [n for n in _get_stored_batch_numbers(table) if abs(n) >= batch_no - span],
        )
    batch_layout = replace(layout, partition_by=(*layout.partition_by, BATCH_NO))
    table.append(
        rows.withColumn(BATCH_NO, lit(batch_no)), batch_layout, {BATCH_NO: batch_no}
    )


def compact_batches(table: Table) -> None:
    """Compact all uncompacted batches except the latest, on demand. Stop the table's stream first."""
    _merge_batches(
        table,
        [
            n
            for n in _get_stored_batch_numbers(table)
            if 0 <= n < next_batch_no(table) - 1
        ],
    )


def _get_stored_batch_numbers(table: Table) -> set[int]:
    return set(map(int, table.current().partition_values(BATCH_NO).values()))


def _merge_batches(table: Table, batch_nos: list[int]) -> None:
    """Merge the given batches into one, stored under the negated number of the latest of them."""
    if len(batch_nos) > 1:
        df = table.read().filter(col(BATCH_NO).isin(batch_nos))
        table.replace_partitions(
            df.withColumn(BATCH_NO, lit(-max(map(abs, batch_nos)))), BATCH_NO, batch_nos
        )
