"""CSV round trips preserve all values, including every short combination of special characters."""

from itertools import product

from formbook.sources.flat_csv import read_flat_csv, write_flat_csv

CHARACTERS = '",\\\x00\n\r \t#N\ufeff'
TEXTS = [
    "".join(chars)
    for length in range(4)
    for chars in product(CHARACTERS, repeat=length)
]
NUMBERS = [None, 0.1 + 0.2, -1e-300, 1.7976931348623157e308]


def test_round_trip(spark, tmp_path):
    rows = [(i, text, NUMBERS[i % 4], text) for i, text in enumerate([None, *TEXTS])]
    df = spark.createDataFrame(rows, "id bigint, inside string, x double, last string")
    write_flat_csv(df.limit(1), str(tmp_path))
    write_flat_csv(df, str(tmp_path))
    assert (
        sorted(map(tuple, read_flat_csv(spark, str(tmp_path), df.schema).collect()))
        == rows
    )
