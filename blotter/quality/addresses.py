"""Fuzzy matching of misspelled block addresses to their canonical spelling.

Blocking avoids an all-pairs comparison, even within a block number. Signatures are generated so that
any two addresses within edit distance 2 share at least one, and only those that share one are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    flatten,
    floor,
    left,
    levenshtein,
    lit,
    min_by,
    monotonically_increasing_id,
    overlay,
    sequence,
    struct,
    substr,
    substring_index,
    trim,
    when,
    xxhash64,
)

from blotter.functions.text import normalize_address
from blotter.operators.joins import lookup_join, salted_many_to_many_join
from blotter.operators.ordering import top_rows_per_group
from blotter.session import checkpoint_df, get_shuffle_partitions

MAX_EDIT_DISTANCE = 2

# Deletion signatures are very selective, but their count is quadratic in the number of deletion
# positions. Addresses with more positions than this are matched by segment signatures instead.
MAX_EDIT_POSITIONS = 40

# Segment signatures are cheap at any length, but generate all pairs within a signature bucket.
# Buckets larger than MAX_BUCKET_SIZE are treated as oversized.
NUM_SEGMENTS = 12
MAX_BUCKET_SIZE = 100


def find_canonical_addresses(
    incidents: DataFrame, crowd: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return each normalized address with its canonical form (`usual_address`) and edit distance (`edit_count`).

    The canonical form is the most frequent address, itself included, with the same block number (the first
    word) and within edit distance 2. Ties are broken lexicographically, and matching is not transitive.
    `crowd` is the size above which a segment signature bucket is treated as oversized.
    """
    addresses = _rank_addresses(incidents)
    length = F.length("street")
    short_addresses = addresses.filter(length <= MAX_EDIT_POSITIONS).withColumn(
        "places", sequence(lit(0), length)
    )
    long_addresses = addresses.filter(length > MAX_EDIT_POSITIONS - MAX_EDIT_DISTANCE)
    canonical_lookup = addresses.select(
        col("rank").alias("better_rank"), col("address").alias("usual_address")
    )
    candidates = checkpoint_df(
        _match_by_deletion_neighborhood(short_addresses).unionByName(
            _find_long_address_candidates(long_addresses, crowd)
        )
    )
    matches = (
        lookup_join(candidates, canonical_lookup, ["better_rank"])
        .join(addresses, "rank")
        .withColumn(
            "edit_count", levenshtein("address", "usual_address", MAX_EDIT_DISTANCE)
        )
        .filter(col("edit_count") >= 0)
        .groupBy("rank")
        .agg(min_by(struct("usual_address", "edit_count"), "better_rank").alias("best"))
    )
    return addresses.join(matches, "rank", "left").select(
        "address",
        "row_count",
        coalesce("best.usual_address", "address").alias("usual_address"),
        coalesce("best.edit_count", lit(0)).alias("edit_count"),
    )


def _rank_addresses(incidents: DataFrame) -> DataFrame:
    """Rank addresses by frequency and split them into `block` and `street`. A lower `rank` is preferred."""
    block = substring_index("address", " ", 1)
    ranked = (
        incidents.filter(trim("masked_address") != "")
        .groupBy(normalize_address(col("masked_address")).alias("address"))
        .agg(count("*").alias("row_count"))
        .orderBy(desc("row_count"), "address")
        .withColumn("rank", monotonically_increasing_id())
        .withColumns({"block": block, "street": substr("address", F.length(block) + 1)})
    )
    return _repartition_addresses(ranked)


def _repartition_addresses(addresses: DataFrame) -> DataFrame:
    """Repartition to full parallelism even for small inputs, since each address explodes into hundreds of rows."""
    return checkpoint_df(
        addresses.repartition(get_shuffle_partitions(addresses.sparkSession), "rank")
    )


def _explode_range(first: Column | int, last: Column | int) -> Column:
    return explode(sequence(lit(first), lit(last)))


def _match_by_deletion_neighborhood(addresses: DataFrame) -> DataFrame:
    """Find each `rank`'s lowest `better_rank` within two edits, using deletion neighborhoods (Bocek et al., 2007).

    A signature hashes the address after deleting the characters at two positions from `places`, where
    0 means no deletion. `early` and `late` record the resulting gaps. Two addresses that share a signature
    differ by one edit per gap, counting a gap at the same position in both only once. Addresses with the
    same signature and gaps are therefore interchangeable, so only the best-ranked one is kept as a candidate.
    """
    early, late = col("early"), col("late")

    def delete_char_at(column_name: str, position: Column) -> Column:
        return when(position == 0, col(column_name)).otherwise(
            overlay(column_name, lit(""), position, 1)
        )

    variants = (
        addresses.withColumn("late", explode("places"))
        .withColumn("shorter", delete_char_at("street", late))
        .withColumn("early", explode("places"))
        .filter((early < late) | (early == 0))
        .select(
            xxhash64("block", delete_char_at("shorter", early)).alias("signature"),
            "rank",
            early,
            when(early > 0, late - 1).otherwise(late).alias("late"),
        )
    )
    # Most signatures belong to a single address, so prune those before the self-join.
    signature_stats = variants.groupBy("signature").agg(
        (F.min("rank") < F.max("rank")).alias("are_several")
    )
    shared_variants = checkpoint_df(
        lookup_join(
            variants, signature_stats.filter("are_several"), ["signature"], "left_semi"
        )
    )
    candidates = shared_variants.groupBy("signature", early, late).agg(F.min("rank"))
    candidates = candidates.toDF(
        "signature", "other_early", "other_late", "better_rank"
    )
    other_early = col("other_early")
    other_late = col("other_late")
    is_within_two_edits = (
        when((late == 0) | (other_late == 0), True)
        .when((early == 0) & (other_early == 0), True)
        .when(early == 0, late.isin(other_early, other_late))
        .when(other_early == 0, other_late.isin(early, late))
        .otherwise((early == other_early) & (late == other_late))
    )
    return (
        lookup_join(shared_variants, candidates, ["signature"])
        .filter((col("better_rank") < col("rank")) & is_within_two_edits)
        .groupBy("rank")
        .agg(F.min("better_rank").alias("better_rank"))
    )


def _find_long_address_candidates(addresses: DataFrame, crowd: int) -> DataFrame:
    """Return candidate pairs (`rank`, `better_rank`) that include each long address's best match.

    Two edits change at most two segments, so one of any three is intact, shifted by at most two positions.
    Each address is indexed by its three rarest segments and paired with addresses that contain one of
    them at a nearby offset.

    Templated remarks lack three rare segments, so they form oversized buckets (larger than `crowd`) that
    would need an all-pairs join. They have few mismatch positions, though, so deletion signatures at just
    those positions find their matches. Within these buckets, only pairs involving a complex address, one
    with many mismatch positions, still need the segment join.
    """
    exact_signatures = _build_segment_signatures(addresses, slack=0)
    with_frequency = lookup_join(
        exact_signatures, exact_signatures.groupBy("signature").count(), ["signature"]
    )
    index = checkpoint_df(
        top_rows_per_group(
            with_frequency,
            ["rank"],
            MAX_EDIT_DISTANCE + 1,
            [col("count"), col("signature")],
        )
    )
    probes = _build_segment_signatures(addresses, slack=MAX_EDIT_DISTANCE)
    is_oversized = col("count") > crowd
    if index.filter(is_oversized).isEmpty():
        return _join_on_signature(probes, index)

    bucket_members = lookup_join(
        probes,
        index.filter(is_oversized).select("signature").distinct(),
        ["signature"],
        "left_semi",
    )
    bucket_members = _repartition_addresses(
        _with_mismatch_positions(addresses.join(bucket_members, "rank", "left_semi"))
    )
    is_simple = F.size("places") <= MAX_EDIT_POSITIONS
    simple_addresses = bucket_members.filter(is_simple)
    complex_addresses = bucket_members.filter(~is_simple)
    simple_index = index.filter(is_oversized).join(
        simple_addresses, "rank", "left_semi"
    )
    return (
        _match_by_deletion_neighborhood(simple_addresses)
        .unionByName(
            _join_on_signature(
                probes.join(complex_addresses, "rank", "left_semi"), simple_index
            )
        )
        .unionByName(
            _join_on_signature(
                probes, index.join(simple_index, ["rank", "signature"], "left_anti")
            )
        )
    )


def _build_segment_signatures(addresses: DataFrame, slack: int) -> DataFrame:
    """Build a `signature` for each segment, varying the street length and segment offset by up to `slack`."""
    length = F.length("street")
    size = col("size")
    segment = col("segment")
    start = floor(size * segment / NUM_SEGMENTS)
    stop = floor(size * (segment + 1) / NUM_SEGMENTS)
    segment_text = substr(
        "street", (start + col("shift") + 1).cast("int"), (stop - start).cast("int")
    )
    return (
        addresses.withColumn("size", _explode_range(length - slack, length + slack))
        .withColumn("segment", _explode_range(0, NUM_SEGMENTS - 1))
        .withColumn("shift", _explode_range(-slack, slack))
        .select(
            "rank", xxhash64("block", size, segment, segment_text).alias("signature")
        )
    )


def _join_on_signature(probes: DataFrame, index: DataFrame) -> DataFrame:
    index = index.select("signature", col("rank").alias("better_rank"))
    return (
        salted_many_to_many_join(
            probes, index, ["signature"], col("better_rank") < col("rank")
        )
        .drop("signature")
        .distinct()
    )


def _with_mismatch_positions(addresses: DataFrame) -> DataFrame:
    """Add `places`, the positions where an address first differs from another, scanning from either end.

    Two edits can always be applied at the first and last mismatch or, if those coincide, at that
    position and the next. No other positions are needed.
    """
    position = col("place")
    length = F.length("street")
    prefix_hash = xxhash64(lit("before"), "block", left("street", position - 1))
    suffix_hash = xxhash64(lit("after"), "block", substr("street", position + 1))
    # Use a -1 sentinel just past either end, so that an address mismatches a longer one there.
    char_code = when(
        position.between(1, length), F.ascii(substr("street", position, lit(1)))
    ).otherwise(-1)
    char_contexts = addresses.withColumn("place", _explode_range(0, length + 1)).select(
        "rank",
        position,
        char_code.alias("character"),
        explode(array(prefix_hash, suffix_hash)).alias("context"),
    )
    branch_points = (
        char_contexts.groupBy("context")
        .agg((F.min("character") < F.max("character")).alias("is_fork"))
        .filter("is_fork")
    )
    mismatches = lookup_join(char_contexts, branch_points, ["context"], "left_semi")
    edit_positions = mismatches.groupBy("rank").agg(
        flatten(collect_set(array(position, position + 1))).alias("places")
    )
    positions_with_zero = array_union(lit([0]), coalesce("places", lit([0])))
    return addresses.join(edit_positions, "rank", "left").withColumn(
        "places", positions_with_zero
    )
