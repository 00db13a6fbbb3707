"""Near-repeat rates and series for offenses of the same type that are close in space and time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    bool_or,
    col,
    collect_list,
    count,
    desc,
    explode,
    when,
)

from blotter.functions.numbers import total
from blotter.functions.text import is_case_number
from blotter.operators.components import connected_components
from blotter.operators.joins import lookup_join, salted_many_to_many_join, salted_join
from blotter.operators.ordering import top_rows_per_group
from blotter.session import checkpoint_df
from blotter.spatial.boxes import (
    BOX_KEYS,
    TILE_KEYS,
    Proximity,
    event_struct,
    summarize_boxes,
)

DEFAULT_PROXIMITY = Proximity()

SITE_KEYS = [*BOX_KEYS, "lat", "lon"]


def compute_repeat_rates(
    incidents: DataFrame, proximity: Proximity = DEFAULT_PROXIMITY
) -> DataFrame:
    """Compute, per crime type, the share of incidents strictly preceded by a different case within `proximity`."""
    events = proximity.events(incidents)
    events = checkpoint_df(
        events.groupBy(*events.columns).agg(count("*").alias("copies"))
    )
    neighbor = col("other")
    crime_id = col("crime_id")
    time = col("time")

    def is_repeat_of(earlier: Column) -> Column:
        return (
            (earlier["time"] < time)
            & (earlier["crime_id"] != crime_id)
            & proximity.are_close(earlier, event_struct())
        )

    has_other_case = neighbor["is_mixed"] | (neighbor["first"]["crime_id"] != crime_id)
    tiled_events = events.withColumn("tile", proximity.tile_of(event_struct())).drop(
        "box"
    )
    flagged_events = checkpoint_df(
        salted_join(
            tiled_events, proximity.offer_to_tiles(summarize_boxes(events)), TILE_KEYS
        )
        .filter(
            (neighbor["first"]["time"] < time)
            & proximity.may_reach_event(neighbor, event_struct())
            & has_other_case
        )
        .select(
            *tiled_events.columns,
            (is_repeat_of(neighbor["first"]) | is_repeat_of(neighbor["last"])).alias(
                "is_repeat"
            ),
            when(neighbor["has_more"], neighbor["box"]).alias("open_box"),
        )
        .groupBy(*tiled_events.columns)
        .agg(
            bool_or("is_repeat").alias("is_repeat"),
            collect_list("open_box").alias("open_boxes"),
        )
    )

    candidates = flagged_events.filter("NOT is_repeat").select(
        *tiled_events.columns, explode("open_boxes").alias("box")
    )
    representatives = _select_representative_events(
        lookup_join(
            events, candidates.select(*BOX_KEYS).distinct(), BOX_KEYS, "left_semi"
        )
    )
    matches = (
        salted_many_to_many_join(
            candidates,
            representatives,
            BOX_KEYS,
            is_repeat_of(col("witness")),
            "left_semi",
        )
        .drop("box")
        .distinct()
    )

    repeats = (
        flagged_events.filter("is_repeat")
        .select(*tiled_events.columns)
        .unionByName(matches)
    )
    return (
        events.unionByName(
            repeats.withColumnRenamed("copies", "repeats"), allowMissingColumns=True
        )
        .groupBy("crime_type")
        .agg(
            total("copies").alias("incident_count"),
            total("repeats").alias("near_repeat_count"),
        )
        .withColumn(
            "near_repeat_share", col("near_repeat_count") / col("incident_count")
        )
    )


def find_repeat_series(
    incidents: DataFrame, proximity: Proximity = DEFAULT_PROXIMITY
) -> DataFrame:
    """Assign each case within `proximity` of another to a series, using connected components.

    The series ID is its smallest case number. Only enough edges to preserve connectivity are built:
    from each case to the first case in its box, and one between any two boxes with a matching event pair.
    """
    events = proximity.events(incidents.filter(is_case_number(col("crime_id"))))
    boxes = checkpoint_df(summarize_boxes(events))
    intra_box_edges = lookup_join(
        events, boxes.filter("summary.is_mixed"), BOX_KEYS
    ).select(event_struct(), "summary.first")
    edges = (
        intra_box_edges.toDF("a", "b")
        .unionByName(_build_box_edges(events, boxes, proximity))
        .select("a.crime_id", "b.crime_id", proximity.area_of(col("a")))
        .toDF("source", "target", "area")
        .filter(col("source") != col("target"))
    )
    members = checkpoint_df(connected_components(edges, locality=["area"]))
    series = members.groupBy("component").agg(
        F.min("node").alias("series_id"), count("*").alias("series_cases")
    )
    return lookup_join(members, series, ["component"]).select(
        col("node").alias("crime_id"), "series_id", "series_cases"
    )


def _select_representative_events(events: DataFrame) -> DataFrame:
    """Select a representative event (`witness`) for the two earliest and two latest cases per box and location.

    A near repeat of any event at that location is also a near repeat of one of these four.
    """
    cases = events.groupBy(*SITE_KEYS, "crime_id").agg(
        F.min("time").alias("first"), F.max("time").alias("last")
    )
    earliest = top_rows_per_group(cases, SITE_KEYS, 2, [asc("first"), asc("crime_id")])
    latest = top_rows_per_group(cases, SITE_KEYS, 2, [desc("last"), asc("crime_id")])
    representatives = earliest.withColumn("time", col("first")).unionByName(
        latest.withColumn("time", col("last"))
    )
    return representatives.select(*BOX_KEYS, event_struct().alias("witness"))


def _build_box_edges(
    events: DataFrame, boxes: DataFrame, proximity: Proximity
) -> DataFrame:
    """Build an edge between the first events, `a` and `b`, of any two boxes with an event pair within `proximity`."""
    summary = col("summary")
    neighbor = col("other")
    is_linked = proximity.are_close(neighbor["last"], summary["first"])
    box_pairs = checkpoint_df(
        boxes.withColumn("tile", proximity.tile_of(summary["first"]))
        .join(proximity.offer_to_tiles(boxes).hint("merge"), TILE_KEYS)
        .filter(
            (neighbor["box"] < summary["box"])
            & proximity.may_reach_box(neighbor, summary)
        )
        .select(
            *BOX_KEYS, summary["first"], neighbor["first"], when(~is_linked, neighbor)
        )
        .toDF(*BOX_KEYS, "a", "b", "other")
    )

    unresolved_pairs = box_pairs.filter(neighbor.isNotNull())
    unresolved_boxes = unresolved_pairs.select(
        explode(array("box", neighbor["box"])).alias("box"), "crime_type"
    ).distinct()
    sites = checkpoint_df(
        lookup_join(events, unresolved_boxes, BOX_KEYS, "left_semi")
        .groupBy(*SITE_KEYS)
        .agg(F.min(event_struct()).alias("first"), F.max(event_struct()).alias("last"))
    )
    candidates = (
        lookup_join(sites, unresolved_pairs, BOX_KEYS)
        .filter(proximity.may_reach_event(neighbor, col("first")))
        .select(neighbor["box"].alias("box"), "crime_type", "first", "a", "b")
    )
    is_close = proximity.are_close(col("last"), col("first"))
    matches = salted_many_to_many_join(
        candidates, sites.select(*BOX_KEYS, "last"), BOX_KEYS, is_close, "left_semi"
    ).select("a", "b")
    return (
        box_pairs.filter(neighbor.isNull())
        .select("a", "b")
        .unionByName(matches.distinct())
    )
