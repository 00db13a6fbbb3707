"""URL classification by a list of allow and block rules, falling back to rules mined from labels.

Uses only built-in Spark SQL functions and Spark's FP-growth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    regexp_replace,
    size,
    split,
    startswith,
    struct,
    substring_index,
)

from blotter.llm.rows import pack_rows, unpack_rows
from blotter.llm.url_rules import (
    RuleThresholds,
    match_rules,
    mine_rules,
    url_host,
    url_path,
    url_tokens,
)
from blotter.operators.joins import lookup_join
from blotter.session import checkpoint_with_metric, checkpoint_df

ALLOW, BLOCK = "allow", "block"


def classify_urls(
    pages_df: DataFrame,
    listed_rules_df: DataFrame,
    labels_df: DataFrame | None = None,
    thresholds: RuleThresholds = RuleThresholds(),
) -> DataFrame:
    """Assign each page a `verdict` of allow or block, based on its `url`.

    `listed_rules_df` has a `rule` such as `example.com/en/` and its `verdict`. A rule matches its host and all
    subdomains if the URL's path starts with the rule's path. The longest match wins, and ties resolve to block.
    Any other URL is blocked if it matches a rule mined from `labels_df` (`url`, `blocked`). Without
    `labels_df`, the listed rules' verdicts are used as labels, so the mined rules extend the list to similar URLs.

    Every row is returned with all its columns plus `host`, `path`, the listed `rule`, `verdict`, and the
    highest-confidence `mined_rule` with its `confidence`; input columns with these names are replaced. A URL
    that is null or lacks `://` has an empty host and path, and is allowed.
    """
    url = coalesce(col("url").cast("string"), lit("")).alias("url")
    urls_df = checkpoint_df(pages_df.select(url).distinct())
    listed_matches_df = checkpoint_df(_apply_listed_rules(urls_df, listed_rules_df))
    if labels_df is None:
        labels_df = listed_matches_df.select(
            "url", (col("verdict") == BLOCK).alias("blocked")
        )

    unmatched_df = urls_df.join(listed_matches_df, "url", "left_anti").withColumn(
        "tokens", url_tokens(col("url"))
    )
    mined_matches_df = (
        match_rules(unmatched_df, mine_rules(labels_df, thresholds))
        .groupBy("url")
        .agg(
            F.max(
                struct(
                    "confidence",
                    "support",
                    array_join("items", " ").alias("mined_rule"),
                )
            ).alias("best")
        )
        .select(
            "url", lit(BLOCK).alias("verdict"), "best.mined_rule", "best.confidence"
        )
    )
    classified_df = lookup_join(
        pack_rows(pages_df, url),
        listed_matches_df.unionByName(mined_matches_df, allowMissingColumns=True),
        ["url"],
        "left",
    )
    return unpack_rows(
        classified_df,
        host=url_host(col("url")),
        path=url_path(col("url")),
        rule=col("rule"),
        verdict=coalesce("verdict", lit(ALLOW)),
        mined_rule=col("mined_rule"),
        confidence=col("confidence"),
    )


def _apply_listed_rules(urls_df: DataFrame, listed_rules_df: DataFrame) -> DataFrame:
    """Return each `url` that matches a listed rule, with the longest matching `rule` and its `verdict`."""
    rules_df = listed_rules_df.filter(col("verdict").isin(ALLOW, BLOCK)).select(
        "rule",
        "verdict",
        url_host(concat(lit("://"), "rule")).alias("domain"),
        regexp_replace("rule", "^[^/]*", "").alias("prefix"),
    )
    rules_df, max_depth = checkpoint_with_metric(
        rules_df.filter(col("domain") != ""), F.max(size(split("domain", r"\.")))
    )
    host_suffixes = array(
        *(
            substring_index("host", ".", -depth)
            for depth in range(1, (max_depth or 1) + 1)
        )
    )
    parsed_df = urls_df.select(
        "url", url_host(col("url")).alias("host"), url_path(col("url")).alias("path")
    )
    return (
        lookup_join(
            parsed_df.withColumn("domain", explode(array_distinct(host_suffixes))),
            rules_df,
            ["domain"],
        )
        .filter(startswith("path", "prefix"))
        .groupBy("url")
        .agg(F.max(struct(length("rule"), "verdict", "rule")).alias("best"))
        .select("url", "best.rule", "best.verdict")
    )
