"""Stateful processing that tracks the latest state of each case and emits before/after change records."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, from_json, left, length, to_json
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Case numbers that differ only in this many trailing characters share a state store row. Numbers are
# issued sequentially, so a batch touches far fewer state rows than cases, and each row stays small.
SHARED_SUFFIX_LENGTH = 2


def compute_state_changes(updates: DataFrame, state: Column) -> DataFrame:
    """Emit `before` and `after` values of the `state` struct for each case whose state changes in a batch.

    `before` is null for a new case. State comes from the latest update by publication time and update ID,
    regardless of arrival order. Each batch reads and writes state only for its own cases. Updates are
    deduplicated by case before the shuffle to limit skew from hot keys. Requires update output mode.
    """

    def get_latest_updates(pdf: pd.DataFrame) -> pd.DataFrame:
        return pdf.sort_values(["published_at", "update_id"]).drop_duplicates(
            "crime_id", keep="last"
        )

    def update_state(
        key: tuple, pdfs: Iterator[pd.DataFrame], group_state: GroupState
    ) -> Iterator[pd.DataFrame]:
        latest = json.loads(group_state.get[0]) if group_state.exists else {}
        previous_states = {}
        for pdf in pdfs:
            for _, crime_id, *update in pdf.to_numpy().tolist():
                if crime_id not in latest or update > latest[crime_id]:
                    previous_states.setdefault(
                        crime_id, latest.get(crime_id, [None])[-1]
                    )
                    latest[crime_id] = update
        group_state.update((json.dumps(latest),))
        changes = [
            (old, latest[crime_id][-1])
            for crime_id, old in previous_states.items()
            if old != latest[crime_id][-1]
        ]
        yield pd.DataFrame(changes, columns=["before", "after"])

    keyed_updates = updates.where(col("crime_id").isNotNull()).select(
        left("crime_id", length("crime_id") - SHARED_SUFFIX_LENGTH).alias("series"),
        "crime_id",
        # Casting to string preserves sort order and avoids time zone conversion and pandas timestamp bounds.
        col("published_at").cast("string"),
        "update_id",
        to_json(state).alias("state"),
    )
    by_series = keyed_updates.mapInPandas(
        lambda pdfs: map(get_latest_updates, pdfs), keyed_updates.schema
    ).groupBy("series")
    changes = by_series.applyInPandasWithState(
        update_state,
        "before string, after string",
        "cases string",
        "update",
        GroupStateTimeout.NoTimeout,
    )
    state_type = updates.select(state).schema[0].dataType
    return changes.select(
        *(from_json(name, state_type).alias(name) for name in changes.columns)
    )
