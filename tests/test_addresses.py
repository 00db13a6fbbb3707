"""Test fuzzy address matching against a brute-force all-pairs comparison."""

import itertools
import random

import pytest
from pyspark.sql.functions import col

from blotter.quality.addresses import MAX_EDIT_POSITIONS, find_canonical_addresses
from blotter.sources.inputs import read_input
from tests.support import assert_same_rows, make_df, make_incident, parametrize_datasets

ALL_PAIRS_SQL = """
WITH addresses AS (
    SELECT array_join(array_remove(split(upper(masked_address), ' '), ''), ' ') AS address, count(*) AS n
    FROM {incidents} GROUP BY 1 HAVING address <> ''
), best AS (
    SELECT a.address, a.n, min_by(b.address, (-b.n, b.address)) AS usual
    FROM addresses a JOIN addresses b ON split(a.address, ' ')[0] = split(b.address, ' ')[0]
    WHERE abs(length(a.address) - length(b.address)) <= 2 AND levenshtein(a.address, b.address) <= 2
    GROUP BY 1, 2
)
SELECT *, levenshtein(address, usual) FROM best
"""


def assert_matches_all_pairs(incidents_df, **options):
    expected = incidents_df.sparkSession.sql(
        ALL_PAIRS_SQL, incidents=incidents_df
    ).collect()
    assert_same_rows(find_canonical_addresses(incidents_df, **options), expected)


def make_addresses_df(spark, addresses):
    return make_df(
        spark, [make_incident(masked_address=address) for address in addresses]
    )


def misspell(rng, text, alphabet):
    for _ in range(rng.randint(0, 3)):
        position = rng.choice([0, len(text), rng.randint(0, len(text))])
        text = (
            text[:position]
            + rng.choice(["", *alphabet])
            + text[position + rng.randint(0, 1) :]
        )
    return text


@parametrize_datasets("medium", "awkward")
def test_dataset_addresses_match_brute_force(spark, data):
    assert_matches_all_pairs(read_input(spark, data, "incidents"))


@pytest.mark.parametrize("crowd", [1, 100])
def test_misspelled_addresses_of_varying_length(spark, as_on_a_cluster, crowd):
    # Synthetic street names with random typos.
    rng = random.Random(3)
    alphabet = "ABÖ\U0001f600 "
    lengths = [
        0,
        1,
        2,
        5,
        15,
        *range(MAX_EDIT_POSITIONS - 4, MAX_EDIT_POSITIONS + 5),
        70,
        600,
    ]
    streets = [
        "".join(rng.choices(alphabet, k=length)) for length in lengths for _ in range(3)
    ]
    addresses = [
        f"{rng.choice('112')} {misspell(rng, street, alphabet)}"
        for street in streets
        for _ in range(16)
    ]
    assert_matches_all_pairs(make_addresses_df(spark, addresses), crowd=crowd)


def test_large_groups_of_templated_remarks_with_and_without_typos(spark):
    # The remarks are synthetic.
    rng = random.Random(5)
    clean_template = (
        "9 CALLER STATES THAT THE CAR WAS BEHIND THE SHOP, SEE REPORT {} FOR MORE"
    )
    typo_template = (
        "9 NO ONE CAME TO THE DOOR, SO A CARD WAS LEFT IN THE LETTER BOX OF FLAT {}"
    )
    addresses = [
        clean_template.format(rng.randrange(10 ** rng.randint(3, 6)))
        for _ in range(250)
    ]
    addresses += [
        misspell(rng, typo_template.format(rng.randrange(999)), "X") for _ in range(40)
    ]
    addresses += [typo_template.format(rng.randrange(999)) for _ in range(200)]
    assert_matches_all_pairs(make_addresses_df(spark, addresses))


def test_all_repetitive_suffix_pairs_in_oversized_groups(spark):
    suffixes = [
        "".join(word)
        for length in range(5)
        for word in itertools.product("AB", repeat=length)
    ]
    pairs = enumerate(itertools.combinations(suffixes, 2))
    addresses = [
        f"{block} {'-' * MAX_EDIT_POSITIONS}{suffix}"
        for block, pair in pairs
        for suffix in pair
    ]
    assert_matches_all_pairs(make_addresses_df(spark, addresses), crowd=0)


def test_block_with_many_matches_per_address(spark):
    words = [
        "".join(word)
        for length in range(6)
        for word in itertools.product("ABC", repeat=length)
    ]
    assert_matches_all_pairs(
        make_addresses_df(
            spark, [f"7 {word}" for word in random.Random(4).choices(words, k=900)]
        )
    )


def test_matches_are_not_transitive_and_do_not_cross_blocks(spark):
    addresses = ["1 AAAA"] * 3 + ["1 AABB"] * 2 + ["1 BBBB", "2 AAAA"]
    matched_df = find_canonical_addresses(make_addresses_df(spark, addresses)).filter(
        col("edit_count") > 0
    )
    assert_same_rows(
        matched_df, [("1 AABB", 2, "1 AAAA", 2), ("1 BBBB", 1, "1 AABB", 2)]
    )
