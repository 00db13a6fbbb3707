"""A small synthetic training set for the PII tagger, for users without labelled data of their own.

All names, numbers and keys are randomly generated when the dataset is built.
"""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from blotter.llm.pii_patterns import Span
from blotter.session import create_local_df

EXAMPLE_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)

# Formats for each PII kind. `#` is a random digit; a placeholder in braces is a random word or key of that type.
PII_TEMPLATES = {
    "address": [
        "## {Word} {Street}",
        "### {Word} {Street}",
        "#### {Word} {Street}",
        "### {Word} {Word} {Street}",
    ],
    "email": [
        "{word} [at] {word} [dot] {tld}",
        "{word}.{word} (at) {word} (dot) {tld}",
        "{word}[at]{word}[dot]{tld}",
    ],
    "name": [
        "{Word} {Word}",
        "{Word} {Word}",
        "{Word} {Letter}. {Word}",
        "{Word} {Word}-{Word}",
    ],
    "national_id": ["###-##-####"],
    "phone": ["(###) ###-####", "###-###-####", "###.###.####", "0## #### ####"],
    "secret": ["{hex}", "{key}", "{word}_{key}"],
}

# Surrounding context for each PII kind, where `*` is replaced by the PII value.
CONTEXT_TEMPLATES = {
    "address": ["*", "lives at *", "ship to *,", "Address: *"],
    "email": ["*", "write to *", "contact: *."],
    "name": [
        "Mr. *",
        "Mrs. *",
        "Ms. *",
        "Dr. *",
        "Prof. *",
        "my name is *",
        "Dear *,",
        "signed by *.",
        "Name: *",
    ],
    "national_id": ["*", "SSN *", "social security number: *."],
    "phone": ["*", "call *", "phone: *.", "Tel. *,", "fax *"],
    "secret": [
        'token = "*"',
        "api_key = '*'",
        "password: *",
        "secret: *",
        "Bearer *",
        "access key *.",
    ],
}

# Hard negatives: text that resembles PII but is not.
HARD_NEGATIVE_TEMPLATES = [
    "version #.",
    "version #.#.##",
    "{WORD} #.#.",
    "{WORD} {WORD}-{WORD} #.#",
    "####-##-##",
    "##/##/####",
    "##:##",
    "$#,###.##",
    "##%",
    "in ####",
    "####-####",
    "page ###",
    "pages ###-###",
    "## {word}",
    "### {Word} {word}",
    "order ################",
    "ISBN ###-#-##-######-#",
    "build ###.###.##.###",
    "commit {hex}",
    "sha256 {hex}",
    "the {Word} {Word} {Word}",
    "the {WORD} {Word} {Word} {Word},",
    "this is {Word} {Word}",
    "by {Word} {word}",
    "{Word} {Street}",
    "at {word}",
    "a dot",
    "the name {word}",
    "{word} = {word}",
    'mode = "{word}"',
    "({word})",
    "[{word}]",
    "{word}-{word}",
    "{word}.{tld}",
    "call {word}",
    "{word}{word}{word}",
    "dear {word}",
    "key {word}",
    "{word} dot {word}",
    "to {word} at {word}",
    "{Letter}. {Word}. {Word}",
    "{Word}. {Word} {Word}",
    "{Common} {Word}. {Word}",
    "to {word} at {word} {common} {word}",
    "{word} at {word} {common} {common}",
]

# Runs of tokens with the same format, as in headlines, lists and all-caps text.
TOKEN_RUN_TEMPLATES = [
    "{common}",
    "{Common}",
    "{Word}",
    "{Word}.",
    "{Letter}",
    "{Letter},",
    "{WORD}{mark}",
    "{common}{mark}",
]
HARD_NEGATIVE_TEMPLATES += [
    " ".join([template] * 6) for template in TOKEN_RUN_TEMPLATES
]

# Templates for the surrounding filler words, with their sampling weights.
FILLER_WEIGHTS = {
    "{word}": 20,
    "{common}": 16,
    "{word},": 3,
    "{word}. {Word}": 3,
    "{Common}": 1,
    "{WORD}": 1,
    "{word}{mark}": 1,
    "{WORD}{mark}": 1,
    "|": 1,
}

COMMON_WORDS = "the of and to a in is it that for was on with as by at this are be from or my".split()
STREET_SUFFIXES = [
    "Street",
    "St",
    "Avenue",
    "Ave",
    "Road",
    "Rd",
    "Lane",
    "Drive",
    "Boulevard",
]


def create_examples_df(
    spark: SparkSession, count: int = 4_000, seed: int = 0
) -> DataFrame:
    """Create a DataFrame of `count` single-line examples with columns `text` and `spans`."""
    rows = [
        (text, [span._asdict() for span in spans])
        for text, spans in generate_synthetic_examples(count, seed)
    ]
    return create_local_df(spark, rows, EXAMPLE_SCHEMA)


def generate_synthetic_examples(count: int, seed: int) -> list[tuple[str, list[Span]]]:
    """Generate lines of filler text containing either a PII value or a hard negative, with equal probability."""
    rng, examples = random.Random(seed), []
    for _ in range(count):
        before = _generate_filler(rng)
        after = _generate_filler(rng)
        if rng.random() < 0.5:
            examples.append(
                (
                    " ".join(
                        [
                            *before,
                            _render_template(rng.choice(HARD_NEGATIVE_TEMPLATES), rng),
                            *after,
                        ]
                    ),
                    [],
                )
            )
            continue
        kind = rng.choice(list(PII_TEMPLATES))
        left_context, right_context = rng.choice(CONTEXT_TEMPLATES[kind]).split("*")
        prefix = " ".join([*before, left_context])
        value = _render_template(rng.choice(PII_TEMPLATES[kind]), rng)
        examples.append(
            (
                " ".join([prefix + value + right_context, *after]),
                [Span(kind, len(prefix), len(prefix + value))],
            )
        )
    return examples


def _generate_filler(rng: random.Random) -> list[str]:
    templates = rng.choices(
        list(FILLER_WEIGHTS), list(FILLER_WEIGHTS.values()), k=rng.randrange(6)
    )
    return [_render_template(template, rng) for template in templates]


def _render_template(template: str, rng: random.Random) -> str:
    def random_string(alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    generators = {
        "#": lambda: random_string(string.digits, 1, 1),
        "{word}": lambda: random_string(string.ascii_lowercase, 1, rng.choice([5, 16])),
        "{Word}": lambda: random_string(
            string.ascii_lowercase, 2, rng.choice([5, 16])
        ).title(),
        "{WORD}": lambda: random_string(string.ascii_uppercase, 1, rng.choice([5, 16])),
        "{Letter}": lambda: random_string(string.ascii_uppercase, 1, 1),
        "{hex}": lambda: random_string("0123456789abcdef", 24, 64),
        "{key}": lambda: random_string(string.ascii_letters + string.digits, 20, 44),
        "{mark}": lambda: random_string(string.punctuation, 1, 1),
        "{common}": lambda: rng.choice(COMMON_WORDS),
        "{Common}": lambda: rng.choice(COMMON_WORDS).title() + rng.choice(["", "."]),
        "{Street}": lambda: rng.choice(STREET_SUFFIXES),
        "{tld}": lambda: rng.choice(["com", "org", "net", "edu"]),
    }
    return re.sub(r"#|\{\w+\}", lambda match: generators[match[0]](), template)
