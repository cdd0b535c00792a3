"""Fuzz the strict line formats against reference parsers, using generated and mutated lines."""

import json
import random
import re

import pytest

from landfall.schemas import INT, TEXT, schema_of
from landfall.sources.feeds import Delimited, JsonLines
from tests.support import assert_rows, create_df

SCHEMA = schema_of(name=TEXT, n=INT, note=TEXT)
NOISE = [
    '"',
    '"',
    ",",
    ",",
    "\\",
    " ",
    "a",
    "é",
    "0",
    "7",
    "-",
    ".",
    "e",
    "{",
    "}",
    "[",
    "]",
    ":",
]
NUMBERS = [None, 0, -7, 2**31 - 1, -(2**31)]


def require_int32(number: int) -> int:
    if not -(2**31) <= number < 2**31:
        raise ValueError("too large")
    return number


def parse_delimited(line: str) -> tuple:
    fields, state = [None], "start"
    for char in line:
        if char == "," and state != "quoted":
            fields.append(None)
            state = "start"
        elif char == '"' and state != "bare":
            fields[-1] = (fields[-1] or "") + ('"' if state == "closed" else "")
            state = "closed" if state == "quoted" else "quoted"
        elif char == '"' or state == "closed":
            raise ValueError("stray quote")
        else:
            fields[-1] = (fields[-1] or "") + char
            state = "quoted" if state == "quoted" else "bare"
    name, number, note = fields
    if state == "quoted" or not (number is None or re.fullmatch("[+-]?[0-9]+", number)):
        raise ValueError("open quote or no integer")
    return name, number and require_int32(int(number)), note


def write_delimited(record: tuple, rng: random.Random) -> str:
    def format_field(value: object) -> str:
        text = str(value)
        should_quote = not text or rng.random() < 0.3 or re.search('[",]', text)
        return (
            ""
            if value is None
            else '"' + text.replace('"', '""') + '"' if should_quote else text
        )

    return ",".join(map(format_field, record))


class JsonIntLiteral(str):
    """The source text of a JSON integer literal."""


def parse_json(line: str) -> tuple:
    record = json.loads(line, parse_int=JsonIntLiteral, parse_float=str)
    if not isinstance(record, dict) or not isinstance(
        record.get("n"), JsonIntLiteral | None
    ):
        raise ValueError("no object or no integer")
    number = record.get("n")
    return record.get("name"), number and require_int32(int(number)), record.get("note")


def write_json(record: tuple, rng: random.Random) -> str:
    name, number, note = record
    entries = [
        ("name", name),
        ("n", number),
        ("note", rng.choice([note, 10.25])),
        ("x", [{}, "]"]),
    ]
    rng.shuffle(entries)
    return json.dumps(dict(entries), ensure_ascii=rng.random() < 0.5)


@pytest.mark.parametrize(
    ("line_format", "write", "parse"),
    [
        (Delimited(header=False), write_delimited, parse_delimited),
        (JsonLines(), write_json, parse_json),
    ],
    ids=["delimited", "json"],
)
def test_line_format_matches_reference_parser(spark, line_format, write, parse):
    rng = random.Random(6)

    def generate_text() -> str | None:
        return rng.choice(
            [None, *["".join(rng.choices(NOISE, k=rng.randrange(5)))] * 4]
        )

    valid_cases, malformed_lines = [], []
    for _ in range(20_000):
        line = write((generate_text(), rng.choice(NUMBERS), generate_text()), rng)
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(line) + 1)
            line = (
                line[:pos] + rng.choice(["", *NOISE]) + line[pos + rng.randrange(2) :]
            )
        try:
            valid_cases.append((line, parse(line)))
        except ValueError:
            malformed_lines.append(line)

    def create_lines_df(lines: list[str]):
        rows = [("feed", line_no, text) for line_no, text in enumerate(lines, start=1)]
        return create_df(
            spark, "file_name string, line_no bigint, line_text string", rows
        )

    valid_lines, expected_records = map(list, zip(*valid_cases))
    assert min(len(valid_cases), len(malformed_lines)) > 5000
    rejected_df = line_format.bad_lines(
        create_lines_df(valid_lines + malformed_lines), SCHEMA
    ).select("line_text")
    assert_rows(rejected_df, [(line,) for line in malformed_lines])
    assert_rows(
        line_format.records(create_lines_df(valid_lines), SCHEMA), expected_records
    )
