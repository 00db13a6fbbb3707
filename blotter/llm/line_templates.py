"""Template-based boilerplate line removal, adapted from the fixed-depth log parser Drain (He et al., 2017).

"Posted by Ann on 3 May" and "Posted by Raj on 17 May" share one template. Lines are routed through a
fixed-depth parse tree, first by token count and then by leading tokens. Within a leaf, a token that is
rare at its position is treated as a variable field. Drain detects these fields sequentially; this module
derives them from token frequencies, so the result does not depend on row order or partitioning.

Only built-in Spark SQL functions are used. Counts are partially aggregated before the shuffle, and the
rows of a leaf, line or template are never collected into a single task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_remove,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    lit,
    posexplode,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from blotter.llm.rows import document_key, pack_rows, unpack_rows
from blotter.operators.joins import lookup_join
from blotter.session import checkpoint_df

WILDCARD = "<*>"
TOKEN_WITH_DIGIT_PATTERN = r"(?<!\S)[^\s0-9]*+[0-9]\S*"


@dataclass(frozen=True)
class TemplateConfig:
    """Settings for parsing lines and classifying templates as boilerplate."""

    leading_tokens: int = 2
    # Minimum fraction of the non-leading tokens that a template keeps as constants.
    similarity: float = 0.5
    min_documents: int = 5


def drop_template_lines(
    documents: DataFrame, config: TemplateConfig = TemplateConfig()
) -> DataFrame:
    """Remove lines whose template occurs in at least `config.min_documents` documents.

    Returns all input rows and columns with the cleaned `text`, the original line count `n_lines`, and
    `n_dropped`; existing columns with these names are overwritten. Text is split on line feeds, and blank
    lines are preserved. Null text stays null and has zero lines; text with every line removed becomes empty.
    Rows with the same `doc_id` and text count as one document. Duplicates with different ids count
    separately, so deduplicate first if one copy should be preserved.
    """
    lines = _parse_lines(documents, config)
    dropped_lines = (
        lookup_join(
            lines, _count_recurring_templates(lines, config), ["template"], "left_semi"
        )
        .groupBy("key")
        .agg(collect_set("line_no").alias("dropped"))
    )
    joined = lookup_join(
        pack_rows(documents, document_key()), dropped_lines, ["key"], "left"
    )
    joined = joined.withColumn("lines", split("row.text", "\n"))
    n_lines = coalesce(array_size("lines"), lit(0))
    retained_lines = transform(
        array_except(sequence(lit(0), n_lines - 1), "dropped"),
        lambda i: col("lines")[i],
    )
    return unpack_rows(
        joined,
        text=when(col("dropped").isNull(), col("row.text")).otherwise(
            array_join(retained_lines, "\n")
        ),
        n_lines=n_lines,
        n_dropped=coalesce(array_size("dropped"), lit(0)),
    )


def find_recurring_templates(
    documents: DataFrame, config: TemplateConfig = TemplateConfig()
) -> DataFrame:
    """Return each `template` that `drop_template_lines` would remove, with its `n_documents`, for review."""
    return _count_recurring_templates(_parse_lines(documents, config), config)


def _count_recurring_templates(lines: DataFrame, config: TemplateConfig) -> DataFrame:
    template_counts = lines.groupBy("template").agg(
        count_distinct("key").alias("n_documents")
    )
    return template_counts.filter(col("n_documents") >= config.min_documents)


def _parse_lines(documents: DataFrame, config: TemplateConfig) -> DataFrame:
    """Return `key`, `line_no` and `template` for lines in leaves large enough to contain a recurring template."""
    lines = _tokenize_and_assign_leaves(documents, config.leading_tokens)
    leaf_counts = lines.groupBy("leaf").agg(count_if(size("tokens") > 0).alias("lines"))
    candidates = lookup_join(
        lines,
        leaf_counts.filter(col("lines") >= config.min_documents),
        ["leaf"],
        "left_semi",
    )
    candidates = checkpoint_df(
        candidates.select(
            "key", "line_no", "leaf", array_join("tokens", " ").alias("line")
        )
    )
    candidates = candidates.withColumn("variant", xxhash64("line"))

    flagged_lines = lookup_join(
        candidates,
        _find_constant_positions(candidates, config),
        ["leaf", "variant"],
        "left",
    )
    template = zip_with(
        split("line", " "),
        "constant",
        lambda token, is_constant: when(is_constant, token).otherwise(WILDCARD),
    )
    return flagged_lines.select(
        "key", "line_no", coalesce(array_join(template, " "), "line").alias("template")
    )


def _tokenize_and_assign_leaves(documents: DataFrame, leading_tokens: int) -> DataFrame:
    """Split each line into `tokens`, mask tokens containing a digit with the wildcard, and assign its `leaf`."""
    line = col("line")
    masked = when(
        line.rlike("[0-9]"), regexp_replace(line, TOKEN_WITH_DIGIT_PATTERN, WILDCARD)
    ).otherwise(line)
    return (
        documents.select(document_key(), "text")
        .select("key", posexplode(split("text", "\n")).alias("line_no", "line"))
        .select(
            "key", "line_no", array_remove(split(masked, r"\s+"), "").alias("tokens")
        )
        .withColumn(
            "leaf", xxhash64(size("tokens"), F.slice("tokens", 1, leading_tokens))
        )
    )


def _find_constant_positions(lines: DataFrame, config: TemplateConfig) -> DataFrame:
    """Return a per-token `constant` mask for each distinct line that is similar to others in its leaf.

    A token's support is the number of distinct lines in the leaf that have it at the same position. The
    highest-support tokens are constant, up to the number `config.similarity` requires, as is any token with
    more than half the minimum support among them. The threshold is relative, so it works at any corpus size.
    """
    variants = checkpoint_df(lines.select("leaf", "variant", "line").distinct())
    token_positions = (
        variants.withColumn("tokens", split("line", " "))
        .select(
            "leaf",
            "variant",
            size("tokens").alias("n_tokens"),
            posexplode("tokens").alias("place", "token"),
        )
        .filter(col("place") >= config.leading_tokens)
        .select(
            "leaf",
            "variant",
            "n_tokens",
            "place",
            xxhash64("leaf", "place", "token").alias("cell"),
        )
    )
    token_support = (
        token_positions.groupBy("cell")
        .agg(count("*").alias("support"))
        .filter(col("support") > 1)
    )
    min_constants = greatest(
        ceil((col("n_tokens") - config.leading_tokens) * config.similarity), lit(1)
    ).cast("int")
    ranked = (
        lookup_join(token_positions, token_support, ["cell"])
        .groupBy("leaf", "variant", "n_tokens")
        .agg(collect_list(struct("place", "support")).alias("cells"))
        .filter(size("cells") >= min_constants)
        # Use a generator, because Spark would inline a plain column into the filter below and sort once per token.
        .withColumn(
            "weakest",
            explode(F.slice(sort_array("cells.support", asc=False), min_constants, 1)),
        )
        .withColumn(
            "strong",
            F.filter("cells", lambda cell: 2 * cell["support"] > col("weakest"))[
                "place"
            ],
        )
    )
    positions = sequence(lit(0), col("n_tokens") - 1)
    constant_flags = concat(
        transform(
            "strong", lambda pos: struct(pos.alias("place"), lit(True).alias("stays"))
        ),
        transform(
            array_except(positions, "strong"),
            lambda pos: struct(
                pos.alias("place"), (pos < config.leading_tokens).alias("stays")
            ),
        ),
    )
    return ranked.select(
        "leaf", "variant", sort_array(constant_flags)["stays"].alias("constant")
    )
