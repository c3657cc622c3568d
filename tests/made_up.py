"""Small input tables for tests. All players, numbers and corrupted lines are synthetic."""

import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from formbook.basketball import BOX_SCORE, CATEGORY_NAMES, MEASURES, PLACEHOLDER_NAME
from formbook.sources.tables import SCHEMAS

HEADER = "Rk,Player,Pos,Age,Tm,G,GS,MP"
BASE_TIMESTAMP = datetime(2016, 1, 1, tzinfo=timezone.utc)

EDGE_CASE_NAMES = [
    *[
        "José Ñu",
        "Jose\u0301 N\u0303u",
        "JOSE NU",
        "Jose\u00a0Nu",
        " Jose  Nu ",
        "Jose Nux",
    ],
    *["Josa Nu", "Иван Дуб", "Иван Дув", "𝒜l 😀", "Al 😁", "ﬁn", "fin", "a", ""],
    *[
        'Bo "B" East',
        "East, Bo",
        "back\\slash\\",
        "two\nlines",
        "cr\r\nlf\r",
        "\\N",
        '""',
        "#1",
    ],
]

_SCHEMAS = {
    **SCHEMAS,
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderdate timestamp_ntz, "
    "o_orderpriority string",
    "lineitem": "l_orderkey bigint, l_quantity double, l_extendedprice double, l_discount double, "
    "l_tax double, l_returnflag string, l_linestatus string",
}

_EDGE_CASE_NUMBERS = [
    "",
    "abc",
    "23.0",
    " 23",
    "+23",
    "-1",
    "1e0",
    "5.",
    ".",
    "NaN",
    "1e999",
    "7d",
    "٢٣",
]
_EDGE_CASE_NUMBERS += [
    "2147483648",
    "0x10",
    "\t4.5 ",
    "0000000000024",
    '"24"',
    "9" * 400,
    "4\u2028",
]


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write each table as three Parquet files, so that Spark reads it in multiple partitions."""
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(_SCHEMAS[name]))
        (folder / f"{name}.parquet").mkdir(parents=True)
        for part in range(3):
            table = pa.Table.from_pylist(rows[part::3], schema)
            pq.write_table(table, folder / f"{name}.parquet" / f"{part}.parquet")
    return str(folder)


def write_files(folder: Path, files: dict[str, list[str]]) -> str:
    """Write each list of lines to a text file."""
    for name, lines in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(folder)


def make_record(record_id: int, name: str, season: int, **overrides) -> dict:
    """Build a player-season record with random stats seeded by ``record_id``."""
    rng = random.Random(record_id)
    measures = {
        measure: (
            round(rng.random(), 3) if "pct" in measure else round(rng.uniform(0, 26), 1)
        )
        for measure in MEASURES
    }
    defaults = {
        "age": 25,
        "pos": "C",
        "team": "T0",
        "gp": rng.randint(0, 82),
        "gs": 5,
        **measures,
    }
    return {
        "record_id": record_id,
        "name": name,
        "season": season,
        **defaults,
        **overrides,
    }


def make_update_message(
    update_id: int, content: dict, hour: int, delay: int = 0, delete: bool = False
) -> dict:
    """Build an upsert or delete message issued ``hour`` hours after ``BASE_TIMESTAMP``."""
    issued_at = BASE_TIMESTAMP + timedelta(hours=hour)
    key_fields = {key: content[key] for key in ("record_id", "name", "season")}
    upsert_fields = {
        **content,
        "raw_stats": {measure: content[measure] for measure in BOX_SCORE},
    }
    return {
        **(key_fields if delete else upsert_fields),
        "update_id": update_id,
        "is_delete": delete,
        "issued_at": issued_at,
        "received_at": issued_at + timedelta(hours=delay, microseconds=update_id % 2),
    }


def export_line(content: dict, rank: int = 1) -> str:
    """Format a record as a raw CSV export line."""
    fields = [
        content[key] for key in ("name", "pos", "age", "team", "gp", "gs", *MEASURES)
    ]
    return ",".join("" if field is None else str(field) for field in [rank, *fields])


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate all input tables with hot keys, duplicates, ties, nulls, cycles and malformed text."""
    rng = random.Random(seed)
    records = _generate_records(rng)
    exports = _generate_exports(rng, records)
    staged = {
        f"year={name[7:11]}/{name}": [f'"{name[7:11]},{line}"' for line in lines]
        for name, lines in exports.items()
    }
    return {
        "player_seasons": records,
        "stat_updates": _generate_messages(rng, records),
        "season_lines": _make_line_rows("file_name", exports),
        "staged_lines": _make_line_rows("file_path", staged),
        "teams": _generate_teams(rng),
        "score_profiles": _generate_profiles(),
        **_generate_order_tables(rng),
    }


def _generate_records(rng: random.Random) -> list[dict]:
    rows = []

    def add_record(name: str, season: int, **overrides) -> None:
        row = make_record(rng.getrandbits(40), name, season, **overrides)
        row["pos"] = rng.choice(["C", "pg", "SG-PG", "SF", "PF", " C", "G", None])
        for key in ["age", "team", "gp", *MEASURES]:
            if rng.random() < 0.03:
                row[key] = None
        rows.append(row)

    def choose_team() -> str:
        return rng.choice(["T0", "T0", "T1", "TOT", "t1", f"T{rng.randrange(25)}"])

    for name in EDGE_CASE_NAMES + [f"Player {i}" for i in range(40)]:
        birth_year = rng.choice([1975, 1976])
        for season in rng.sample(range(1997, 2005), rng.randint(1, 8)):
            for _ in range(rng.choice([1, 1, 1, 3])):
                age = season - birth_year + rng.choice([0] * 9 + [1, 5])
                add_record(name, season, age=age, team=choose_team())
    for _ in range(250):
        add_record(
            "Hot Name",
            rng.randint(1997, 2004),
            age=rng.randint(19, 22),
            team=choose_team(),
        )
    for _ in range(30):
        add_record(PLACEHOLDER_NAME, rng.randint(1997, 2004), team=choose_team())
    for i in range(150):
        add_record(f"Rookie {i}", 2004, age=20)
    for link in range(6):
        points = 30.0 if link == 0 else 0.0
        add_record(
            f"Chain {link}", 1990, team=f"C{link}", pts=points, gp=30, fg3=None, stl=0.1
        )
        add_record(
            f"Chain {link + 1}", 1990, team=f"C{link}", pts=1.0, fg3=0.0, stl=0.1
        )
    add_record("Alone", 1979, team="ZZZ", pts=1.0)
    rows += [{**rows[100], "record_id": i} for i in range(150)]
    rows += [
        {**rows[100], "record_id": 200 + copy_index, "name": f"Twin {copy_index}"}
        for copy_index in range(15)
    ]
    rng.shuffle(rows)
    return rows


def _generate_messages(rng: random.Random, records: list[dict]) -> list[dict]:
    isolated_record = next(row for row in records if row["name"] == "Alone")
    targets = (
        [records[0]] * 40
        + records[1:60]
        + [make_record(900 + n, "New", 2005) for n in range(15)]
    )
    messages = [make_update_message(0, isolated_record, hour=800, delete=True)]
    for update_id in range(1, 400):
        change = rng.choice(
            [{}, {}, {"pts": rng.choice([1.0, 30.0, None])}, {"season": 1960}]
        )
        hour = 372 * rng.randrange(6) - rng.randrange(2)
        delay = rng.choice([0, 0, 1, -2, 900])
        content = {**rng.choice(targets), **change}
        messages.append(
            make_update_message(
                update_id, content, hour, delay, delete=rng.random() < 0.2
            )
        )
        if rng.random() < 0.05:
            messages[-1]["raw_stats"] = None
    messages += rng.sample(messages, 40) + [messages[7]] * 60
    rng.shuffle(messages)
    return messages


def _generate_exports(rng: random.Random, records: list[dict]) -> dict[str, list[str]]:
    single_line_records = [row for row in records if "\n" not in row["name"]][:70]
    invalid_lines = [
        "",
        " \t",
        HEADER,
        f" {HEADER}",
        "rk,player",
        ",,,",
        "*",
        "prose",
        ",*,",
        "\u00a0",
    ]

    def generate_lines() -> list[str]:
        data_lines = [
            export_line(row, rank)
            for rank, row in enumerate(rng.sample(single_line_records, 40))
        ]
        for key in ["age", "gs", "mp", "pts"] * 3:
            data_lines.append(
                export_line(
                    {
                        **rng.choice(single_line_records),
                        key: rng.choice(_EDGE_CASE_NUMBERS),
                    }
                )
            )
        data_lines += [
            data_lines[0],
            data_lines[1] + ",surplus ",
            data_lines[2][:40],
            data_lines[3].replace(",", "*,", 2),
        ]
        return data_lines + rng.sample(invalid_lines, 6)

    file_names = [f"season_1999_a_v{version}.csv" for version in ("1", "2", "02", "10")]
    file_names += [
        "season_1999_007_v1.csv",
        "season_1999_a_v1.csv.bak",
        "season_1979_a_v1.csv",
    ]
    file_names += [
        "season_2016_b_v1.csv",
        "season_20001 a+b%20.txt",
        "playoffs_1999_a_v1.csv",
    ]
    return {
        **{name: generate_lines() for name in file_names},
        "season_2016_b_v2.csv": [HEADER],
        "season_1980_a_v1.csv": [export_line(make_record(1, "Alone", 1980))],
    }


def _make_line_rows(file_column: str, files: dict[str, list[str]]) -> list[dict]:
    return [
        {file_column: name, "line_no": line_no, "line": line}
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def _generate_teams(rng: random.Random) -> list[dict]:
    chain = {i: f"T{i + 1}" for i in range(9)}
    cycles_and_orphans = {
        10: "T11",
        11: "T12",
        12: "T10",
        13: "T13",
        14: "gone",
        15: "gone",
    }
    star = dict.fromkeys(range(26, 60), "T16")
    return [
        {
            "team": f"T{i}",
            "league": rng.choice(["East", "West", None]),
            "first_season": rng.choice([1990, 1999, None]),
            "last_season": rng.choice([2002, None]),
            "former_team": {**chain, **cycles_and_orphans, **star}.get(i),
        }
        for i in [*range(22), *star]
    ]


def _generate_profiles() -> list[dict]:
    weights = [("even", name, 1.0) for name in CATEGORY_NAMES]
    weights += [("odd", "pts", -2.0), ("odd", "ft", None), ("odd", "fg3", 0.5)]
    weights += [("none", "PTS", 1.0)]
    return [
        dict(zip(("profile", "category", "weight"), row, strict=True))
        for row in weights
    ]


def _generate_order_tables(rng: random.Random) -> dict[str, list[dict]]:
    orders = [
        {
            "o_orderkey": key,
            "o_custkey": rng.choice([1, 1, rng.randrange(30), rng.randrange(30), None]),
            "o_orderdate": rng.choice(
                [datetime(1995, 12, 31, 23), datetime(1997, 1, 1), None]
            ),
            "o_orderpriority": rng.choice(["1-URGENT", "5-LOW", None]),
        }
        for key in range(200)
    ]
    line_items = [
        {
            "l_orderkey": rng.choice([3, rng.randrange(220), rng.randrange(220)]),
            "l_quantity": rng.choice([1.0, 40.0, None]),
            "l_extendedprice": rng.choice([rng.uniform(1, 9000), None]),
            "l_discount": rng.choice([0.0, 0.05, 0.09, None]),
            "l_tax": rng.choice([0.0, 0.08, None]),
            "l_returnflag": rng.choice(["R", "r", "N", None]),
            "l_linestatus": rng.choice(["F", "O", None]),
        }
        for _ in range(700)
    ]
    return {"orders": orders, "lineitem": line_items}
