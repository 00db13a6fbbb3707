"""A small synthetic test dataset of edge cases: unusual values, ties and boundary conditions."""

from __future__ import annotations

import json
import math
import random
from datetime import date, timedelta

from tests.support import to_datetime, make_incident, make_response, update

CASE_NUMBERS = [
    None,
    "",
    "PENDING",
    "HOT",
    "HOT",
    "HOT",
    "hot",
    "É1",
    "\U0001f600",
    "\uffff",
]
TYPES = [
    None,
    "",
    "Shoplifting - Misdemeanor",
    "VANDALISM shoplifting MISDEMEANOR",
    "MİSDEMEANOR",
    "Arson",
    "Arson ",
]
CATEGORIES = [None, "", "Assault", "Assault", "assault", "Theft", "Überfall"]
CITIES = [None, "", "M", "m", "MARROWGATE", "MARROWGATE ", "Marrowgate"]
ADDRESSES = [
    None,
    "",
    "  ",
    "UNKNOWN",
    " unknown ",
    "1 Main St",
    " 1  MAIN ST ",
    "1\tMain St",
    "2 Östra Väg",
    "3 Elm",
]

# Year and month ends, a leap day, hours skipped or repeated by daylight saving time, and a pre-epoch timestamp.
TIMESTAMPS = [
    "1969-12-31T23:45:00.5",
    "2020-02-29T23:45",
    "2021-06-30T23:59:59.999999",
    "2021-12-31T23:59:59.999999",
    "2022-03-06T02:30",
    "2022-03-13T01:45",
    "2022-08-31T23:30",
    "2022-11-06T01:30",
    "2022-12-31T23:30",
]
DELAYS = [timedelta(hours=hours) for hours in (0, 0, 0.25, 0.5, 72, 144, 168, 720)]
MICROSECOND_OFFSETS = [
    timedelta(microseconds=micros) for micros in (0, 0, 1, 400_000, 999_999)
]

POINTS = [
    (None, None),
    (38.1, None),
    (0.0, -0.0),
    (-0.0, 0.0),
    (math.nan, -44.2),
    (38.1, math.inf),
    (1e300, -1e300),
    (-44.2, 38.1),
    (37.9, -44.5),
    (38.4, -43.9),
    (38.1, -44.2),
]
LOCATIONS = [
    None,
    [],
    [("latitude", "38.2")],
    [("latitude", "38.2"), ("longitude", "-44.1")],
    [("longitude", "-44.1"), ("latitude", "38.2")],
    [("latitude", "3.82e1"), ("longitude", "-44.1"), ("human_address", None)],
    [("latitude", "0"), ("longitude", "0")],
]

TIMESTAMP_STRINGS = [
    None,
    "",
    "2022",
    "03/09/2022",
    "2022-02-30T00:00:00",
    "2022-01-01T24:00:00",
    "2022-01-01T23:59:60",
    "2022-01-01 10:00:00",
    "2022-01-01T10:00:00Z",
    "2022-01-01T10:00:00.",
    "2022-01-01T10:00:00\n",
    "2022-01-01T10:00:00.1234567",
    "2021-12-31T23:59:59.999999",
    "2022-01-01T00:00:00",
    "2022-03-13T02:30:00.5",
    "2023-01-01T00:00:00.000",
]
NUMERIC_STRINGS = [
    None,
    "",
    "x",
    "38,1",
    " 38.1",
    "38.1\n",
    "+38.1",
    "38.",
    ".5",
    "1e3",
    "NaN",
    "1.5d",
    "٣٨",
    "-0",
    "38.1",
]
MALFORMED_JSON = [
    "",
    " ",
    "null",
    "7",
    '"text"',
    "{",
    '{"a":1} x',
    '{"a":1}{"a":2}',
    '{"a":1},{"a":2}',
    "{'a':1}",
    "<p>",
]


def make_edge_case_inputs() -> dict[str, list[dict]]:
    rng = random.Random(1)
    incidents = [make_incident(**_random_typed_fields(rng)) for _ in range(700)]
    reordered = [
        {**row, "location": row["location"] and row["location"][::-1]}
        for row in incidents[:60]
    ]
    return {
        "incidents": incidents
        + reordered
        + [{**row, "location": None} for row in incidents[:30]],
        "raw_incidents": [_random_raw_incident(rng) for _ in range(300)] * 2,
        "api_pages": _random_responses(rng),
        "export_lines": _random_lines(rng),
        "incident_updates": _random_updates(rng),
        "census_tracts": _make_tracts(),
        "city_indicators": _random_indicators(rng),
    }


def _random_case_number(rng):
    return rng.choice(CASE_NUMBERS) if rng.random() < 0.4 else f"C{rng.randrange(150)}"


def _random_timestamp(rng):
    return (
        to_datetime(rng.choice(TIMESTAMPS))
        + rng.choice(DELAYS)
        + rng.choice(MICROSECOND_OFFSETS)
    )


def _random_typed_fields(rng):
    jittered_point = (
        38.1 + rng.uniform(-0.007, 0.007),
        -44.2 + rng.uniform(-0.007, 0.007),
    )
    latitude, longitude = rng.choice(POINTS) if rng.random() < 0.3 else jittered_point
    return {
        "crime_id": _random_case_number(rng),
        "time": _random_timestamp(rng) if rng.random() < 0.95 else None,
        "crime_type": rng.choice(TYPES),
        "category": rng.choice(CATEGORIES),
        "city": rng.choice(CITIES),
        "masked_address": rng.choice(ADDRESSES),
        "coord1": latitude,
        "coord2": longitude,
        "location": rng.choice(LOCATIONS),
    }


def _random_text_fields(rng):
    return {
        "crime_id": _random_case_number(rng),
        "offense_date": rng.choice(TIMESTAMP_STRINGS),
        "agency_crimetype_id": rng.choice(TYPES),
        "city": rng.choice(CITIES),
        "coord1": rng.choice(NUMERIC_STRINGS),
        "coord2": rng.choice(NUMERIC_STRINGS),
        "masked_address": rng.choice([*ADDRESSES, 'said "stop"\n\\']),
        "category": rng.choice(CATEGORIES),
    }


def _random_location(rng):
    edge_cases = [
        {"latitude": 38.5, "longitude": {"a": [1, True]}, "Latitude": '{"b": 1}'},
        [1],
        7,
    ]
    return rng.choice([None, *map(dict, LOCATIONS[1:]), *edge_cases])


def _random_raw_incident(rng):
    location = (
        rng.choice([None, *MALFORMED_JSON])
        if rng.random() < 0.3
        else json.dumps(_random_location(rng))
    )
    return {**_random_text_fields(rng), "location": location}


def _random_json_record(rng):
    fields = {
        **_random_text_fields(rng),
        "state": rng.choice(["ZQ", 12, True, {"a": [1, None]}]),
        "location": _random_location(rng),
        "extra": {"category": "not this one"},
        "CITY": "nor this one",
    }
    return dict(rng.sample(list(fields.items()), rng.randint(8, len(fields))))


def _random_responses(rng):
    def make_body():
        text = json.dumps(
            [_random_json_record(rng) for _ in range(rng.choice([0, 1, 25]))], indent=0
        )
        invalid_bodies = [
            None,
            text[:-1],
            f"{text}]",
            f"{text} []",
            '{"error":true}',
            "[null]",
            "[{},1]",
            "[[]]",
            "<p>",
        ]
        return text if rng.random() < 0.6 else rng.choice(invalid_bodies)

    pages = [-3, *range(20), 25, 400, 10**12]
    return [
        make_response(
            i, rng.choice(pages), make_body(), rng.choice([200] * 5 + [500, None])
        )
        for i in range(90)
    ]


def _random_lines(rng):
    valid_lines = [
        json.dumps(_random_json_record(rng), ensure_ascii=rng.random() < 0.5)
        for _ in range(80)
    ]
    payloads = [
        *valid_lines,
        *valid_lines[:5],
        f" \t{valid_lines[0]}\r",
        valid_lines[1][:-1],
        f"[{valid_lines[2]}]",
        "{}",
        "[]",
        *MALFORMED_JSON,
    ]
    return [
        {"line_id": i, "file_name": f"f{i % 3}", "payload": text}
        for i, text in enumerate(payloads)
    ]


def _random_updates(rng):
    change_kinds = ["add", "add", "add", "correct", "correct", "withdraw"]
    updates = [
        update(
            i,
            rng.choice(change_kinds),
            published=_random_timestamp(rng),
            **_random_typed_fields(rng),
        )
        for i in range(400)
    ]
    updates_with_duplicates = updates + rng.choices(updates, k=80)
    rng.shuffle(updates_with_duplicates)
    return updates_with_duplicates


def _make_tracts():
    boundaries = [
        [],
        [(38.0, -44.3), (38.2, -44.1)],
        [(38.0, -44.3), (38.2, -44.3), None],
        [(38.0, -44.3), (38.2, -44.3), (math.nan, -44.1)],
        [(38.0, -44.3), (38.2, -44.3), (38.2, None)],
        [
            (38.095, -44.205),
            (38.105, -44.205),
            (38.1011, -44.2013),
            (38.105, -44.195),
            (38.095, -44.195),
        ],
        [(38.094, -44.2061), (38.106, -44.194), (38.106, -44.2063), (38.094, -44.194)],
        [(38.1001, -44.2001)] * 3,
        [(-1.0, -44.2005), (39.0, -44.2005), (39.0, 1.0), (-1.0, 1.0)],
    ]
    return [
        {
            "tract_id": i,
            "district": [None, "North"][i % 2],
            "population": [0, None, 250][i % 3],
            "boundary": [
                vertex and {"lat": vertex[0], "lon": vertex[1]} for vertex in vertices
            ],
        }
        for i, vertices in enumerate(boundaries)
    ]


def _random_indicators(rng):
    return [
        {
            "reading_id": i,
            "series_name": rng.choice(
                ["sworn_officers", "Sworn_Officers"] + ["unemployment_rate"] * 4
            ),
            "period_start": date(
                rng.randint(2021, 2022), rng.randint(1, 12), rng.choice([1, 1, 1, 15])
            ),
            "published_on": date(2023, 1, rng.randint(1, 2)),
            "reading": rng.choice(
                [None, math.nan, math.inf, -1.0, 0.0, 4.5, 5.0, 6.25, 7.0]
            ),
        }
        for i in range(150)
    ]
