"""Small input tables made up mostly of edge cases. All data is synthetic."""

import random
from datetime import date
from decimal import Decimal

from landfall.functions.dates import date_to_sas_day
from tests.support import INF, NAN, make_arrival

DAYS = [
    date(1, 1, 1),
    date(1582, 10, 10),
    date(1959, 12, 31),
    date(2015, 12, 31),
    date(2016, 1, 1),
    date(2016, 1, 3),
    date(2016, 1, 4),
    date(2016, 1, 31),
    date(2016, 2, 29),
    date(2016, 5, 1),
    date(2016, 5, 3),
    date(2016, 6, 30),
    date(2016, 7, 1),
    date(2016, 11, 1),
    date(2016, 12, 31),
    date(9999, 12, 31),
]
EDGE_CASE_NUMBERS = [None, NAN, INF, -INF, 1e10, -1e10, 2147483648.0]

COUNTRIES = [
    ("101", "ALDORIA"),
    ("102", "ÉBRUNE"),
    ("103", "CORVANT "),
    ("104", "UNVISITED"),
    ("0", "NOUGHT, THE"),
    ("96", "TWICE"),
    ("598", "TWICE"),
    ("599", "TWICE"),
    ("700", "IDLE"),
    ("701", "IDLE"),
    ("007", "PADDED"),
    ("12345", "L" * 300),
]
PORTS = [
    ("AAA", "PORTON", "OR"),
    ("BBB", "Porton", "ME"),
    ("CCC", "PORTON", "OR"),
    ("DDD", "SÃO ÉLAN", "ca"),
    ("EEE", None, None),
    ("47", " LEADING", "OR"),
    ("LONG", "PORTEN", "S" * 60),
    ("IDL", "IDLETON", "OR"),
    ("M1", "Merged into M2", "Merged into M2"),
    ("M2", "Merged into M3", "Merged into M3"),
    ("M3", "Merged into AAA", "Merged into AAA"),
    ("L1", "Merged into L2", None),
    ("L2", "Merged into L1", None),
    ("L3", "Merged into L3", None),
    ("L4", "Merged into L1", None),
    ("X1", "Merged into ???", None),
    ("X2", "Merged into X1", None),
    ("X3", "Merged into ", None),
]

# Feed files, some with deliberately malformed lines.
_AIRPORT_LINE = 'A1,airstrip,"Say ""when"", \\",{},NA,"",, x ,007,,,"1, 2"'
_ELEVATIONS = ["1", '""', " 1", "1.0", 'a"b', "1,2"]
_FEEDS = {
    "airports/good.csv": [
        "any",
        *map(_AIRPORT_LINE.format, ["", "-5", '"+0000000012"', "-5"]),
    ],
    "airports/header_only.csv": ['"unclosed'],
    "airports/bad.csv": ["h", "", *map(_AIRPORT_LINE.format, _ELEVATIONS)],
    "airports/large.csv": [
        "h",
        *map(_AIRPORT_LINE.format, ["2147483647", "2147483648"]),
    ],
    "demographics/good.csv": [
        "h",
        'A;"B;C";"1.005";1;;9223372036854775807;+3;4;-2.675;or;"";0',
    ],
    "demographics/bad.csv": [
        "h",
        "A;B;1.;1;2;3;4;5;6;OR;r;7",
        "A;B;1e2;1;2;3;4;5;6;OR;r;7",
    ],
    "airports/good.json": [
        '{"ident":"\\u00e9","local_code":12,"Name":"x","extra":[{}]}',
        "{}",
    ],
    "airports/bad.json": [
        '{"elevation_ft":"1"}',
        '{"ident":"a"} x',
        "[]",
        '{"ident":',
        "{}",
    ],
    "notes/other.csv": ["h", "not a feed"],
}


def _arrivals(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(700):
        day = rng.choice(DAYS)
        sas_day = date_to_sas_day(day)
        row = make_arrival(
            day,
            rng.choice(
                [
                    101,
                    101,
                    102,
                    102.9,
                    103,
                    -0.5,
                    96,
                    598,
                    599,
                    7,
                    12345,
                    555,
                    None,
                    NAN,
                ]
            ),
            rng.choice(
                ["AAA"] * 5 + ["BBB", "CCC", "DDD", "EEE", "47", "LONG", "M1", "L1"] * 2
            ),
            admnum=rng.choice([None, 1, 1, *range(2, 150)]),
            arrdate=sas_day + rng.choice([0, 0, 0.75]),
            depdate=rng.choice(
                [sas_day + offset for offset in (-3, 0, 0.5, 1, 7, 40, 400)]
                + EDGE_CASE_NUMBERS
            ),
            i94res=rng.choice([101, 555, *EDGE_CASE_NUMBERS]),
            i94mode=rng.choice([1, 1, 2, 3, 9, 1.5, None, NAN]),
            i94visa=rng.choice([1, 2, 3, 0, 2.5, None]),
            i94bir=rng.choice(
                [0, 9.9, 10, 119, 120, -1, -0.5, 32768, *EDGE_CASE_NUMBERS]
            ),
            biryear=rng.choice([1980, -32769, 2147483647.5, None]),
            i94addr=rng.choice(["OR", "ME", "or", "OR ", "", None]),
            gender=rng.choice(["F", "M", "m", "", None, "é" * 10, "é" * 11]),
            visatype=rng.choice(["PV", "pv", "BX", "", None, "V" * 129]),
            dtadfile=rng.choice(
                ["20160102", "20160601", "20161231", "20160230", "00000101", None]
            ),
            dtaddto=rng.choice(
                ["01052016", "05022016", "OPEN", "01010000", "0105201 ", None]
            ),
            airline=rng.choice(["AS", "as", "", None]),
            fltno=rng.choice(["00120", "120", "000", "", None]),
        )
        if rng.random() < 0.15:
            row["i94port"] = rng.choice([None, "", "aaa", " AAA", "047", "ZZZ"])
        rows += [row] * rng.choice([1, 1, 1, 3])
    base_date = date(2016, 5, 1)
    rows += [
        make_arrival(base_date, arrdate=value)
        for value in [*EDGE_CASE_NUMBERS, -715509.5, 2936550]
    ]
    rows += [
        make_arrival(base_date, i94yr=value) for value in (None, NAN, 1e10, 2016.5, -3)
    ]
    rows += [
        make_arrival(base_date, i94mon=value) for value in (None, 0.5, -0.5, 5.5, 6, 13)
    ]
    rows += [
        make_arrival(date(2016, 1, 30), i94mon=2),
        make_arrival(date(2016, 4, 1), i94mon=5),
    ]
    rows += [
        make_arrival(date(2015, 12, 9), i94yr=2016, i94mon=1),
        make_arrival(date(2016, 1, 20), 555),
    ]
    return rows


def _generate_readings(rng: random.Random, locations: list[tuple]) -> list[tuple]:
    dates = [
        date(year, month, 1) for year in (1743, 1900, 2012, 2013) for month in (8, 9)
    ]
    values = [None, NAN, NAN, 1.0005, -2.6745, -0.001, 12.0, 17.0005, 25.5, 1e13, INF]
    return [
        (
            rng.choice(dates),
            rng.choice(values),
            rng.choice(values),
            *rng.choice(locations),
        )
        for _ in range(25 * len(locations))
    ]


def _generate_airports(rng: random.Random, num_rows: int) -> list[dict]:
    codes = ["AAA", "aaa", "CCC", "47", "", None, "é", "\uffff", "\U0001f6eb"]
    return [
        {
            "ident": rng.choice([*codes, *(f"K{n}" for n in range(num_rows // 3))]),
            "type": rng.choice(["helipad", "helipad", "airstrip", "", None]),
            "name": rng.choice(["N" * 300, None]),
            "elevation_ft": rng.choice([-1, 10, None]),
            "gps_code": rng.choice([None, None, "", "", f"K{rng.randrange(90)}"]),
            "iata_code": "BBB",
        }
        for _ in range(num_rows)
    ]


def _generate_demographics(rng: random.Random) -> list[dict]:
    return [
        {
            "city": rng.choice(
                ["Porton", "PORTON", "Porton ", "são élan", "Idleton", None]
            ),
            "state_code": rng.choice(["OR", "or", "ME", "CA", None]),
            "race": rng.choice(["Alder", "alder", "", None]),
            "median_age": rng.choice([Decimal("30.50"), Decimal("41.00"), None]),
            "total_population": rng.choice([0, 5_000, 9_000_000_000, None]),
            "foreign_born": rng.choice([7, 70, None]),
            "demo_count": rng.choice([1, 2, None]),
        }
        for _ in range(90)
    ]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list]:
    """Generate the rows of each input table, in the format that `write_inputs` expects."""
    rng = random.Random(seed)
    cities = ["Porton", "porton", "São Élan", "Leading", "", None]
    stations = [
        (city, "United States", lat, None) for city in cities for lat in ("1N", None)
    ]
    stations += [("Idleton", "Canada", "2N", "3W"), ("Porton", None, "1N", None)]
    countries = [
        "Aldoria",
        "aldoria",
        "Ébrune",
        "Corvant",
        "Twice",
        ' "a",\n\\b ',
        "",
        None,
    ]
    return {
        "raw_arrivals": _arrivals(rng),
        "countries": COUNTRIES,
        "ports": PORTS,
        "address_states": [("OR", "Orrin"), ("ME", "Merrow"), ("CA", "Calder")],
        "city_temperatures": _generate_readings(rng, stations),
        "country_temperatures": _generate_readings(
            rng, [(name,) for name in countries]
        ),
        "airports": _generate_airports(rng, 60),
        "airport_updates": _generate_airports(rng, 90),
        "demographics": _generate_demographics(rng),
        "feed_lines": [
            (file_name, line_no, line)
            for file_name, lines in _FEEDS.items()
            for line_no, line in enumerate(lines, start=1)
        ],
    }
