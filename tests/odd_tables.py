"""Synthetic test tables containing edge cases, invalid values and malformed files."""

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import HEADER, DEFAULT_EXAM, csv_line, make_exam

TIMESTAMP_TYPE = pa.timestamp("us", tz="UTC")
# The last two names sort differently by code point and by UTF-16 code unit.
FILE_NAMES = [
    "Z.csv",
    "a (2).csv",
    "a.csv",
    "a.csv ",
    "é.csv",
    "\uff5e.csv",
    "\U0001f600.csv",
]
EDGE_VALUES = {
    "age": [18, 39, 40, 49, 50, 59, 60, 69, 70, 100],
    "sex": [0, 1],
    "cp": [0, 3],
    "trestbps": [50, 119, 129, 130, 139, 140, 179, 180, 250],
    "chol": [50, 199, 239, 240, 700],
    "fbs": [0, 1],
    "thalach": [40, 99, 100, 250],
    "exang": [0, 1],
    "oldpeak": [0.0, -0.0, 0.1, 0.30000000000000004, 0.3, 10.0],
    "target": [0, 1],
}
INVALID_VALUES = [
    *((name, None) for name in DEFAULT_EXAM),
    *((name, -1) for name in DEFAULT_EXAM),
    *[
        ("age", 17),
        ("age", 101),
        ("age", 121),
        ("age", 0),
        ("trestbps", 301),
        ("chol", 1001),
    ],
    *[
        ("oldpeak", math.nan),
        ("oldpeak", math.inf),
        ("oldpeak", 10.1),
        ("target", 2),
        ("ca", 5),
    ],
]
UNPARSEABLE_VALUES = [
    None,
    "",
    " ",
    "?",
    "NaN",
    "1,5",
    "1d",
    "0x1p3",
    "\u0661",
    "1\u00a0",
    "5\n",
    "1e",
    ".",
]


def write_edge_case_tables(output_dir: Path) -> None:
    rng = random.Random(7)
    valid = [_random_valid_exam(rng) for _ in range(60)]
    valid += [row | {"target": 1 - row["target"]} for row in valid[:6]]
    valid += [valid[6] | {"oldpeak": 0.0}, valid[6] | {"oldpeak": -0.0}]
    invalid = [rng.choice(valid) | dict([override]) for override in INVALID_VALUES]
    invalid += [
        rng.choice(valid) | dict(rng.sample(INVALID_VALUES, 3)) for _ in range(10)
    ]
    invalid += [dict.fromkeys(DEFAULT_EXAM), valid[0] | {"target": None}]
    invalid += [valid[1] | {"oldpeak": None}, valid[1] | {"oldpeak": math.nan}]
    # Skew the data: a single record makes up a third of each batch.
    records = 2 * (valid + invalid) + [DEFAULT_EXAM] * len(valid + invalid)

    bronze = _with_lineage([_as_text(row, rng) for row in records], rng)
    bronze += [row | {"_source_file": "only copies.csv"} for row in bronze[:1]]
    silver = _with_lineage(
        valid[30:] + valid[30:35] + [make_exam(age=101), make_exam(ca=9)], rng
    )
    processed_at = {
        "_silver_processed_timestamp_utc": datetime(2024, 12, 31, tzinfo=UTC)
    }
    ids = [None, None, 1, 1, 1, 63, 64, -1, -1, -64, 2**62, *range(100, 400)]
    tables = {
        "bronze_records": _make_exam_table(bronze, pa.string(), note=True),
        "bronze_resends": _make_resend_table(bronze, records, rng),
        "typed_records": _make_exam_table(_with_lineage(records, rng), pa.int32()),
        "silver_records": _make_exam_table(silver, pa.int64(), note=True).append_column(
            *processed_at,
            pa.array([*processed_at.values()] * len(silver), TIMESTAMP_TYPE),
        ),
        "gold_candidates": _make_exam_table(valid + invalid, pa.int64())
        .select(list(DEFAULT_EXAM))
        .add_column(0, "patient_record_id", pa.array(ids[: len(valid + invalid)])),
        "landing_lines": _landing_lines(),
        "export_lines": _export_lines(),
        "quality_rules": _quality_rules(),
        "band_edges": _band_edges(),
        "orders": _orders(),
        "lineitem": _line_items(),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")


def _random_valid_exam(rng: random.Random) -> dict:
    return make_exam(
        **{name: rng.choice(values) for name, values in EDGE_VALUES.items()}
    )


def _as_text(row: dict, rng: random.Random) -> dict:
    def format_value(value):
        if value is None:
            return rng.choice(UNPARSEABLE_VALUES)
        if isinstance(value, float) or rng.random() < 0.8:
            return str(value)
        return rng.choice(["{:+d}", "{:04d}", "{}.0", "{}.", " {}\t", "{:.3E}"]).format(
            value
        )

    return {name: format_value(value) for name, value in row.items()}


def _with_lineage(rows: list[dict], rng: random.Random) -> list[dict]:
    boundary_timestamps = [
        datetime(2025, 1, 28, tzinfo=UTC) + timedelta(days=day, microseconds=offset)
        for day in (0, 1, 6, 7, 8, 20)
        for offset in (-1, 0)
    ]
    return [
        row
        | {
            "visit_note": rng.choice([None, "", 'said "fine",\nthen left']),
            "_source_file": rng.choice(FILE_NAMES),
            "_ingestion_timestamp_utc": rng.choice(boundary_timestamps),
            "_source_row_number": row_number + rng.choice([0, 0, 2**16 - 200, 2**33]),
        }
        for row_number, row in enumerate(rng.sample(rows, len(rows)), start=1)
    ]


def _make_exam_table(
    rows: list[dict], value_type: pa.DataType, note: bool = False
) -> pa.Table:
    types = dict.fromkeys(DEFAULT_EXAM, value_type)
    types["oldpeak"] = value_type if value_type == pa.string() else pa.float64()
    types |= {"visit_note": pa.string()} if note else {}
    types |= {
        "_source_file": pa.string(),
        "_ingestion_timestamp_utc": TIMESTAMP_TYPE,
        "_source_row_number": pa.int64(),
    }
    return pa.Table.from_pylist(rows, pa.schema(types))


def _make_resend_table(
    bronze: list[dict], records: list[dict], rng: random.Random
) -> pa.Table:
    new_records = [make_exam(chol=301 + index) for index in range(5)] + [
        make_exam(trestbps=120.5)
    ]
    messages = []
    for original in [*rng.choices(bronze, k=200), *[bronze[0]] * 20]:
        delay = timedelta(hours=rng.choice([-1, 0, 0, 1]))
        messages.append(
            original
            | _as_text(rng.choice(rng.choice([records, new_records])), rng)
            | {
                "_ingestion_timestamp_utc": original["_ingestion_timestamp_utc"]
                + delay,
                "_source_row_number": original["_source_row_number"]
                + rng.choice([0] * 9 + [999]),
            }
        )
    table = _make_exam_table(messages, pa.string(), note=True)
    table = table.add_column(0, "resend_id", pa.array(range(len(messages))))
    return pa.concat_tables([table, table.slice(0, 30)])


def _landing_lines() -> pa.Table:
    default_line = csv_line()
    other_line = csv_line(age=61, oldpeak=" 2.5e0 ")
    files = {
        "plain.csv": [
            HEADER,
            default_line,
            "",
            " \t",
            default_line,
            HEADER,
            "50,1",
            csv_line(age="63.0"),
            "#",
        ],
        "Z+%20 [1]=é.CSV": [
            f"\ufeff{HEADER}\r",
            f"{other_line}\r",
            "\r",
            csv_line(age=" 62") + "\r",
        ],
        "_hidden/name:.csv": [
            "\ufeff",
            "  ",
            HEADER,
            csv_line(age=64, oldpeak="NaN"),
            "," * 13,
        ],
        "semicolons.csv": [
            " Visit Note ;" + HEADER.upper().replace(",", " ;") + ";Ward  Code",
            '"a; ""b"", c";' + csv_line(age=65).replace(",", ";") + ";7",
            '"";' + csv_line(age=66, chol="NA").replace(",", ";"),
            'back\\slash and 5" nail;' + csv_line(age='"67"').replace(",", ";") + ";",
        ],
        "quoted.csv": [
            '"' + line.replace(",", '","') + '"' for line in (HEADER, other_line)
        ],
        "swapped.csv": [
            HEADER.replace("trestbps,chol", "chol,trestbps"),
            csv_line(age=68),
        ],
        "lacking.csv": [
            "Âge;Max Rate, bpm;chol;",
            "1;2,5;99999999999999999999;x",
            "2;inf;3",
        ],
        "marked and quoted.csv": ['\ufeff"rate, bpm",age', "1,2"],
        "late mark.csv": ["", "\ufeffage,sex", "1,0"],
        "tie.csv": ["a;b,c", "1;2,3"],
        "pipes.csv": [HEADER.replace(",", "|"), default_line.replace(",", "|")],
        "colliding.csv": [
            HEADER + ",Chol ",
            csv_line(age=69) + ",1.5",
            csv_line(age=1.5) + ",1",
        ],
        "long.csv": [
            HEADER,
            csv_line(age=70),
            csv_line(age=71.5) + ",",
            csv_line(age=2**31),
        ],
        "header only.csv": [HEADER],
        "blank.csv": ["", "\r"],
    }
    return _line_table(files)


def _export_lines() -> pa.Table:
    default_line = csv_line()
    other_line = csv_line(age="61.0", target=0)
    well_formed = [
        f",{HEADER},Visit Note",
        f'0,{default_line},"a\r',
        "",
        f'{HEADER}"\r',
        f"1,{other_line}",
    ]
    well_formed += [f"2,{default_line},NA", f"3,{csv_line(chol='null')}"]
    files = {
        "good.csv": well_formed,
        "_again.csv": ["\ufeff", *well_formed],
        "invalid.csv": [f"{HEADER},_source_file", f"{csv_line(sex=2)},mine"],
        "fraction.csv": [HEADER, default_line, csv_line(trestbps=120.5)],
        "lacking.csv": ["age;sex;device", "63.5;1;007"],
        "broken off.csv": [
            f"{HEADER},lost",
            f"{default_line},x",
            f'{default_line},"never',
            "closed",
        ],
        "long.csv": [HEADER, f"{csv_line(age='junk')},1"],
        "colliding.csv": [",unnamed:_0", "1,2"],
        "header only.csv": ["unused"],
        "blank.csv": [" "],
    }
    return _line_table(files)


def _line_table(files: dict[str, list[str]]) -> pa.Table:
    rows = [
        {"file_name": name, "line_number": 2**33 * index - 5, "line_text": text}
        for name, lines in files.items()
        for index, text in enumerate(lines)
    ]
    return pa.Table.from_pylist(rows[::-1])


def _table(column_names: str, rows: list[tuple]) -> pa.Table:
    return pa.table(dict(zip(column_names.split(), map(list, zip(*rows)), strict=True)))


def _quality_rules() -> pa.Table:
    return _table(
        "rule_id rule_set column_name rule_kind allowed_values min_value max_value",
        [
            (9, "strict", "age", "range", None, 40.0, 69.5),
            (8, "strict", "age", "range", None, 50.0, math.nan),
            (7, "strict", "oldpeak", "required", None, None, None),
            (6, "strict", "oldpeak", "domain", [0, 1, None, 1], None, None),
            (5, "strict", "oldpeak", "range", None, math.nan, math.inf),
            (4, "Strict", "cp", "domain", None, None, None),
            (3, "it's ${open}", "chol", "range", None, None, None),
            (2, "ignored", "Age", "required", None, None, None),
            (1, "ignored", "age", "pattern", [], None, None),
        ],
    )


def _band_edges() -> pa.Table:
    return _table(
        "band_id scheme column_name band_name lower_edge upper_edge",
        [
            (1, "ages", "age", "young", None, 39.0),
            (2, "ages", "age", "older", 39.0, math.nan),
            (3, "ages", "age", "overlap", math.nan, 60.0),
            (4, "ages", "age", "inverted", 70.0, 40.0),
            (5, "peaks", "oldpeak", "narrow", 0.0, 0.3),
            (6, "mass", "bmi", "any", None, None),
        ],
    )


def _orders() -> pa.Table:
    order_date = datetime(2025, 1, 1)
    prices = [
        0.0,
        100000.0,
        100000.01,
        300000.0,
        450000.0,
        450000.5,
        -0.01,
        math.nan,
        None,
    ]
    rows = [
        (key * 2**15, 1, "F", price, order_date)
        for key, price in enumerate(prices, start=-3)
    ]
    rows += [
        (1, None, "f", 5.0, None),
        (2, 1, "O ", math.inf, order_date),
        (2**62, 1, "O", 5.0, order_date),
    ]
    return _table("o_orderkey o_custkey o_orderstatus o_totalprice o_orderdate", rows)


def _line_items() -> pa.Table:
    rows = [
        (1, 1, 1.0),
        (1, 1, 1.0),
        (1, 1, 2.0),
        (1, 2, 1.0),
        (3, 1, None),
        (3, 1, None),
    ]
    rows += [(2, None, math.nan), (2, None, math.nan)]
    return _table("l_orderkey l_linenumber l_quantity", rows)
