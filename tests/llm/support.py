"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

import duckdb
import pyarrow.parquet as pq

from blotter.session import create_local_df
from blotter.sources.inputs import input_path

DOCUMENT_SCHEMA = "doc_id long, text string"


def random_text(seed, num_words):
    """Generate deterministic random words. Texts from different seeds share no passages."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstu", k=rng.randint(2, 7)))
        for _ in range(num_words)
    )


def replace_words(text, *positions, mark="x"):
    """Return the text with `mark` appended to the words at `positions`."""
    return " ".join(
        word + mark * (position in positions)
        for position, word in enumerate(text.split(" "))
    )


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def corpus(spark, texts):
    """Create a documents DataFrame with sequential ids starting at 0."""
    return create_local_df(spark, enumerate(texts), DOCUMENT_SCHEMA)


def make_edge_case_rows():
    """Return rows covering null, blank, very long and non-ASCII texts, a duplicate row, and null and duplicate ids."""
    texts = [
        None,
        "",
        " \t\r\n",
        "é😀\u00a0\x00 İß",
        "z" * 200_000,
        random_text("long", 60_000),
        "\n" * 5_000,
    ]
    duplicate_rows = [(-7, random_text("twice", 30))] * 2
    return [
        *enumerate(texts, 9_000),
        *duplicate_rows,
        (-7, random_text("same id", 30)),
        (None, random_text("no id", 30)),
    ]


def with_conflicting_columns(df):
    """Add columns whose names collide with the operators' internal columns."""
    names = "row key size weight score label node words tokens lines draw copies count _salt _key host verdict".split()
    return df.selectExpr(
        "*", *(f"'{name}' AS {name}" for name in names), "map(1, 2) AS `a.b`"
    )


def read_records(data_dir, table_name):
    """Read a table from `data_dir` as a list of dicts."""
    return pq.read_table(input_path(data_dir, table_name)).to_pylist()


def select(data_dir, sql):
    """Run a DuckDB query against the corpus tables in `data_dir` and return its rows."""
    connection = duckdb.connect()
    for table_name in ("documents", "embeddings"):
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{input_path(data_dir, table_name)}'"
        )
    return connection.sql(sql).fetchall()
