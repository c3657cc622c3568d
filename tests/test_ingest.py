"""Tests for parsing and validating staged lines. The malformed lines are synthetic."""

from formbook.ingest import STAGED_LAYOUT, get_valid_rows, get_rejected_rows

VALID_ROW = dict.fromkeys(STAGED_LAYOUT, "1")

VALID_VALUES = {
    "age": {
        "+23": 23,
        "-1": -1,
        "0000000000024": 24,
        '"25"': 25,
        "2147483647": 2147483647,
    },
    "pts": {"-7.5": -7.5, ".434": 0.434, "5.": 5.0, "1e0": 1.0, "\t4.5 ": 4.5},
    "mp": {"1" + "0" * 30: 1e30},
    "name": {"": "", " a\\ ": " a\\ ", 'Bo "B"': "Bo B"},
}
INVALID_VALUES = {
    "age": ["", "abc", "23.0", " 23", "2147483648", "٢٣", "23\u0085", "+"],
    "pts": [
        "",
        ".",
        "NaN",
        "Infinity",
        "1e999",
        "9" * 400,
        "7d",
        "0x10",
        "1.2.3",
        "4 ",
        "1 2",
    ],
}


def line(**overrides: str) -> str:
    return ",".join({**VALID_ROW, **overrides}.values())


def make_lines_df(spark, lines):
    return spark.createDataFrame([(text,) for text in lines], "line string")


def test_valid_formats_are_parsed(spark):
    cases = {
        line(**{field: text}): (field, value)
        for field, examples in VALID_VALUES.items()
        for text, value in examples.items()
    }
    rows = get_valid_rows(make_lines_df(spark, cases), "line").collect()
    assert {
        row.line: (cases[row.line][0], row[cases[row.line][0]]) for row in rows
    } == cases


def test_rejected_rows_report_the_first_invalid_field(spark):
    field_positions = {
        name: position for position, name in enumerate(STAGED_LAYOUT, start=1)
    }
    expected = {
        line(**{field: text}): ("bad_number", field_positions[field])
        for field, examples in INVALID_VALUES.items()
        for text in examples
    }
    expected[line(year="x", pts="x")] = ("bad_number", 1)
    expected[line(name='"East, Bo"', pos="C")] = ("bad_number", 5)
    expected[line(age="x")[:-2]] = expected[""] = ("too_few_fields", None)
    rejected = get_rejected_rows(
        make_lines_df(spark, [*expected, line(), line(rank="x") + ",surplus,"])
    )
    assert {
        row.line: (row.reason, row.field_no) for row in rejected.collect()
    } == expected
