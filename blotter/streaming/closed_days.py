"""Final daily counts, published once after each day's reporting deadline has passed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, date_sub, lit

from blotter.functions.dates import date_literal, month_start, offense_day
from blotter.functions.numbers import total
from blotter.operators.changes import is_addition
from blotter.operators.counts import filter_dated_cases
from blotter.operators.periods import is_in_months, collect_distinct_months
from blotter.schemas import OFFENSE_TIME
from blotter.session import checkpoint_df
from blotter.sources.batches import append_batch
from blotter.sources.layouts import Layout
from blotter.sources.tables import Table
from blotter.streaming.logs import BY_PUBLISHED_MONTH
from blotter.streaming.runner import run_stream

DEADLINE_DAYS = 31
BY_OFFENSE_DAY = Layout(partition_by=("offense_day",))
GROUP_KEYS = ("category", "offense_day")


def publish_closed_days(
    updates: DataFrame,
    table: Table,
    deadline_days: int = DEADLINE_DAYS,
    every: str | None = None,
) -> None:
    """Append immutable counts of new incidents per category to `table` as each day closes.

    A day's deadline is midnight `deadline_days` after its start. The day closes when any update published
    at or after the deadline arrives. Additions published from the deadline onward are written once to
    `<table>_late`, as are on-time additions that arrive out of order after their day has closed. The rest
    are buffered in `<table>_open` and removed when their day closes. No Spark streaming state is used.
    """
    late_table = table.companion("late")
    open_table = table.companion("open")
    day = col("offense_day")
    cutoff_day = date_sub(col("published_at").cast("date"), deadline_days)

    def write_batch(batch: DataFrame, batch_no: int) -> None:
        prev_closed_through = date.fromisoformat(
            open_table.note().get("closed_through", date.min.isoformat())
        )
        closed_through = max(
            prev_closed_through, batch.agg(F.max(cutoff_day)).first()[0] or date.min
        )
        additions = filter_dated_cases(batch.filter(is_addition())).withColumn(
            "offense_day", offense_day()
        )
        additions = checkpoint_df(
            additions.select(
                "update_id", "published_at", "crime_id", *GROUP_KEYS
            ).distinct()
        )
        is_late = (day <= cutoff_day) | (day <= date_literal(prev_closed_through))
        is_closed = day <= date_literal(closed_through)
        append_batch(
            late_table,
            _filter_new_late_rows(additions.filter(is_late), late_table),
            batch_no,
            BY_PUBLISHED_MONTH,
        )

        on_time = additions.filter(~is_late).select("update_id", *GROUP_KEYS)
        pending = (
            on_time.unionByName(open_table.read().select(*on_time.columns))
            if open_table.current()
            else on_time
        )
        final_counts = (
            pending.filter(is_closed)
            .groupBy(*GROUP_KEYS)
            .agg(count_distinct("update_id").alias("final_count"))
        )
        append_batch(table, final_counts, batch_no)

        # Write the open table last, so that a batch replayed before this commit sees the same open days.
        append_batch(open_table, on_time.filter(~is_closed), batch_no, BY_OFFENSE_DAY)
        if closed_through > prev_closed_through:
            stored_days = open_table.current().partition_values("offense_day").values()
            days_to_drop = [
                value
                for value in stored_days
                if date.fromisoformat(value) <= closed_through
            ]
            progress = {"closed_through": closed_through.isoformat()}
            open_table.replace_partitions(
                open_table.read().limit(0), "offense_day", days_to_drop, progress
            )

    projected = updates.select(
        "update_id", "published_at", "change_kind", "crime_id", "category", OFFENSE_TIME
    )
    run_stream(projected, table, write_batch, every=every)


def read_closed_days(table: Table) -> DataFrame:
    """Return the `final_count` and the number of late records (`late_count`) per closed day and category."""
    late_rows = (
        table.companion("late").read().select(*GROUP_KEYS, lit(1).alias("late_count"))
    )
    combined = table.read().unionByName(late_rows, allowMissingColumns=True)
    return combined.groupBy(*GROUP_KEYS).agg(
        *(total(name).alias(name) for name in ("final_count", "late_count"))
    )


def _filter_new_late_rows(df: DataFrame, late_table: Table) -> DataFrame:
    """Return rows not yet in `late_table`. Duplicates share a publication month, so only those months are read."""
    df = df.withColumn("published_month", month_start(col("published_at")))
    if late_table.current() is None:
        return df
    existing = late_table.read().filter(
        is_in_months(collect_distinct_months(df, "published_month"), "published_month")
    )
    return df.join(existing, "update_id", "left_anti")
