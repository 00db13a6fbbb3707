"""Association rule mining over URL tokens, to find token combinations that predict that a URL is blocked."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    xxhash64,
)

from blotter.functions.numbers import total
from blotter.operators.joins import lookup_join
from blotter.session import (
    checkpoint_with_metric,
    checkpoint_df,
    get_shuffle_partitions,
)

# The capture groups are host, path and query.
URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"

# FP-growth enumerates itemsets of every length, 2^n of them for n tokens that always co-occur. To bound this, a long
# URL is expanded into all combinations of a few chunks of this size, which together cover every short itemset.
TOKENS_PER_CHUNK = 3


@dataclass(frozen=True)
class RuleThresholds:
    """Thresholds that an itemset of tokens must meet to become a rule."""

    # Minimum support among the blocked URLs, as a fraction and as an absolute count.
    min_support: float = 0.01
    min_urls: int = 5
    # Minimum fraction of the labelled URLs containing the itemset that are blocked.
    min_confidence: float = 0.95
    max_tokens: int = 3


def url_host(url: Column) -> Column:
    """Extract the host (after the first `://`, up to `/`, `?` or `#`) with ASCII letters lowercased; empty if absent."""
    ascii_uppercase = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return translate(
        _extract_url_part(url, 1), ascii_uppercase, ascii_uppercase.lower()
    )


def url_path(url: Column) -> Column:
    """Extract the path (after the host, up to `?` or `#`); empty if absent."""
    return _extract_url_part(url, 2)


def url_tokens(url: Column) -> Column:
    """Return the sorted distinct tokens of a URL, such as `host:casino`, `path:bonus` and `query:ref`.

    Tokens are lowercased runs of letters and digits, with every number normalized to 0.
    """

    def tokenize_part(prefix: str, group: int) -> Column:
        words = split(
            regexp_replace(lower(_extract_url_part(url, group)), "[0-9]+", "0"),
            r"[^\p{L}\p{N}]+",
        )
        return transform(
            array_remove(words, ""), lambda word: concat(lit(f"{prefix}:"), word)
        )

    return sort_array(
        array_distinct(
            concat(
                tokenize_part("host", 1),
                tokenize_part("path", 2),
                tokenize_part("query", 3),
            )
        )
    )


def mine_rules(
    labels_df: DataFrame, thresholds: RuleThresholds = RuleThresholds()
) -> DataFrame:
    """Mine rules from all rows of `labels_df` (`url`, `blocked`) with FP-growth.

    Each rule has `items` (sorted tokens), `support` (the number of blocked URLs containing them all),
    `confidence`, and its rarest `token`, which is its index key. A rule that is a superset of another is
    dropped, as it cannot match any additional URLs. Null labels are ignored. URLs are deduplicated, and a URL
    counts as blocked if any of its rows is. Without blocked URLs the result is empty.
    """
    urls_df = (
        labels_df.filter(col("blocked").isNotNull())
        .groupBy("url")
        .agg(F.max("blocked").alias("blocked"))
    )
    urls_df = urls_df.select(
        url_tokens(col("url")).alias("tokens"), col("blocked").cast("boolean")
    )
    urls_df, n_blocked = checkpoint_with_metric(urls_df, count_if("blocked"))
    min_urls = max(
        thresholds.min_urls, math.ceil(thresholds.min_support * n_blocked), 1
    )

    patterns_df = urls_df.groupBy("tokens").agg(
        count("*").alias("urls"), count_if("blocked").alias("blocked")
    )
    patterns_df = checkpoint_df(patterns_df)
    grouped_by_token = patterns_df.select(
        explode("tokens").alias("token"), "urls", "blocked"
    ).groupBy("token")
    frequent_tokens_df = grouped_by_token.agg(
        total("urls").alias("frequency"), total("blocked").alias("support")
    )
    frequent_tokens_df = checkpoint_df(
        frequent_tokens_df.filter(col("support") >= min_urls).drop("support")
    )

    itemsets_df = _mine_frequent_itemsets(
        patterns_df, frequent_tokens_df, min_urls, thresholds.max_tokens
    )
    indexed_itemsets_df = (
        lookup_join(
            itemsets_df.withColumn("token", explode("items")),
            frequent_tokens_df,
            ["token"],
        )
        .groupBy("items")
        .agg(F.min(struct("frequency", "token"))["token"].alias("token"))
    )
    rules_df = checkpoint_df(
        match_rules(patterns_df, indexed_itemsets_df)
        .groupBy("items", "token")
        .agg(
            total("blocked").alias("support"),
            (total("blocked") / total("urls")).alias("confidence"),
        )
        .filter(
            (col("support") >= min_urls)
            & (col("confidence") >= thresholds.min_confidence)
        )
    )
    subset_pairs_df = match_rules(
        rules_df.select(col("items").alias("tokens")), rules_df
    )
    redundant_df = subset_pairs_df.filter(size("items") < size("tokens")).select(
        col("tokens").alias("items")
    )
    return rules_df.join(redundant_df, "items", "left_anti")


def match_rules(df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Join each row to the rules whose `items` are a subset of its `tokens`, using an inverted index."""
    candidates_df = lookup_join(
        df.withColumn("token", explode("tokens")), rules_df, ["token"]
    )
    return candidates_df.filter(size(array_except("items", "tokens")) == 0)


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), URL_PARTS_PATTERN, group)


def _mine_frequent_itemsets(
    patterns_df: DataFrame,
    frequent_tokens_df: DataFrame,
    min_urls: int,
    max_tokens: int,
) -> DataFrame:
    """Return candidate `items`, including every set of up to `max_tokens` tokens in at least `min_urls` blocked URLs."""
    blocked_df = patterns_df.filter(col("blocked") > 0).select(
        "*", xxhash64("tokens").alias("pattern")
    )
    baskets_df = (
        lookup_join(
            blocked_df.select("pattern", "blocked", explode("tokens").alias("token")),
            frequent_tokens_df,
            ["token"],
        )
        .groupBy("pattern", "blocked")
        .agg(sort_array(collect_set("token")).alias("tokens"))
        .select(
            "blocked",
            "tokens",
            lit(-1).alias("chunk"),
            F.slice("tokens", 1, 0).alias("items"),
        )
    )
    n_chunks = greatest(ceil(size("tokens") / TOKENS_PER_CHUNK), lit(max_tokens)).cast(
        "int"
    )
    for n_remaining in range(max_tokens, 0, -1):
        baskets_df = baskets_df.withColumn(
            "chunk", explode(sequence(col("chunk") + 1, n_chunks - n_remaining))
        )
        chunk_tokens = F.slice(
            "tokens", col("chunk") * TOKENS_PER_CHUNK + 1, TOKENS_PER_CHUNK
        )
        baskets_df = baskets_df.withColumn("items", concat("items", chunk_tokens))

    # Cap the copies of each basket at `min_urls`, since more could not make any additional itemset frequent.
    copies = explode(sequence(lit(1), least("blocked", lit(min_urls))))
    baskets_df, n_baskets = checkpoint_with_metric(
        baskets_df.select("items", copies).select("items"), count("*")
    )
    if n_baskets < min_urls:
        return baskets_df.limit(0)
    fp_growth = FPGrowth(
        minSupport=(min_urls - 0.5) / n_baskets,
        numPartitions=get_shuffle_partitions(baskets_df.sparkSession),
    )
    itemsets_df = fp_growth.fit(baskets_df).freqItemsets
    return itemsets_df.filter(size("items") <= max_tokens).select(
        sort_array("items").alias("items")
    )
