"""Small, schema-valid input tables that exercise edge cases. All data is synthetic.

Low cardinality produces duplicate keys, every column has nulls, one patient and one order line
are skewed to a third of the rows, and the strings cover parsing edge cases.
"""

import csv
import io
import random
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq

from labledger.schema import DUMP_SCHEMA, SOURCE_HEADERS, UPDATE_SCHEMA
from tests.helpers import (
    CREATOR_SCHEMA,
    FILE_SCHEMA,
    PHYSICIAN_SCHEMA,
    SHEET_SCHEMA,
    make_arrow_table,
)

SCHEMAS = {
    "order_dump": DUMP_SCHEMA,
    "creator_lookup": CREATOR_SCHEMA,
    "physician_lookup": PHYSICIAN_SCHEMA,
    "cancelled_patients": "patient_name string",
    "order_updates": UPDATE_SCHEMA,
    "dump_files": FILE_SCHEMA,
    "lookup_files": SHEET_SCHEMA,
}

PATIENTS = [
    "Ana Roy",
    "ana  roy",
    "Ana\xa0Roy ",
    "Anna Roy",
    "Añna Roy",
    "",
    " ",
    "NA",
    "😀",
    "ｚ",
]
PATIENTS += [f"Pat {letter * 3}" for letter in "abcdefghijklmnopqrstuvwxyz"]
PHYSICIANS = [
    "Self Referral",
    "dr a",
    "Dr  B",
    "",
    *(f"Dr {letter}" for letter in "ABCDEFG"),
]
CREATORS = ["bot@example.com", "staff2@example.com", "A@example.com ", ""]
CREATORS += [f"{letter}@example.com" for letter in "abcdefgh"]
REGIONS = [
    "North",
    "north",
    "",
    "a/b=c%",
    "007",
    "__HIVE_DEFAULT_PARTITION__",
    None,
    None,
]
STATUSES = ["Accessioned", "Ordered", "Collected"] * 4 + [
    "\x1cACCESSIONED\xa0",
    " collected\n",
    "on-hold",
    "On Hold",
    "PROBLEM CASE",
    "Reported",
    "doctor's 2nd é-mail",
    " ",
]
EDGE_CASE_TIMES = [
    "01-12-2025",
    "30/11/2025 23:59:59",
    "9-12-2025 23:59:59",
    "10-12-2025 0:00",
    "31-12-2025 23:59:59",
    "21-01-2026 23:59:59",
    "22-01-2026",
    "09-03-2025 02:30:00",
    "05-12-2024 10:00",
    "01-01-0001",
    "10-10-1582 12:00",
    "31-12-9999 23:59:59",
    "01-12-0000",
    "31-02-2025",
    "02-12-2025 24:00",
    "02-12/2025",
    "02-12-2025\n",
    "2025-12-02",
    "",
]
COLUMN_CHOICES = {
    "order_number": [f"{n:03d}" for n in range(120)] + [""],
    "patient_name": PATIENTS + ["Anonymous Patient"] * 18,
    "physician_name": PHYSICIANS,
    "facility_name": ["H1", "H2", 'The "Old", Wing', "", "institute x "] * 3
    + ["Institute X"],
    "country": ["India"] * 25 + ["egypt", "Türkiye", "TÃ¼rkiye", "Nepal "],
    "created_by": CREATORS,
    "payment_status": ["Paid"] * 12 + ["FOC", "foc"],
    "sample_category": ["Service"] * 12 + ["Non-SERVICE", "Trial"],
    "order_type": ["MOU", "Retail"] * 8 + ["Research Use", "research", "FOC", "MOU "],
    "accession_status": STATUSES,
    "test_ordered": ["T1", "T2", "β, extended", ""],
    "amount": [
        *map(Decimal, "100 100 100 100 250.50 0 -40 0.01 700000 3000000".split())
    ],
    "remarks": [None] * 12
    + ["", "a\\", '"', "one\ntwo", "x\r\ny", "x\ry", " pad ", "#2", "\n\n"],
}
AMOUNT_TEXTS = [
    "100",
    " 100.005 ",
    "-0.005",
    "1e2",
    "+.5",
    "5.",
    "1,200",
    "₹5",
    "1e16",
    "#N/A",
]


def write_tables(folder, tables):
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )


def generate_edge_case_tables(seed):
    rng = random.Random(seed)
    orders = [_random_order(rng) for _ in range(500)]
    near_duplicates = [order | {"remarks": "again"} for order in rng.sample(orders, 30)]
    updates = [
        _random_update(rng, update_id) for update_id in rng.sample(range(1000), 240)
    ]
    exports = [_random_export(rng) for _ in range(16)] + [
        "",
        "\N{BYTE ORDER MARK}\r\n\n",
    ]
    kinds = ["creator", "physician"] * 5 + ["other"]
    return {
        "order_dump": orders + near_duplicates + rng.choices(orders, k=60),
        "creator_lookup": _random_lookup(rng, CREATORS[:-2]),
        "physician_lookup": _random_lookup(rng, PHYSICIANS[3:-2]),
        "cancelled_patients": [
            (name,) for name in [None, "ANA ROY", *rng.choices(PATIENTS, k=12)]
        ],
        "order_updates": updates + rng.choices(updates, k=40),
        "dump_files": [
            (7 - n, "x.csv", text) for n, text in enumerate(exports + exports[:3])
        ],
        "lookup_files": [
            (n, kind, "x.csv", _random_sheet(rng, kind)) for n, kind in enumerate(kinds)
        ],
    }


def _random_order(rng):
    row = {name: rng.choice(values) for name, values in COLUMN_CHOICES.items()}
    row |= {
        name: _random_time_text(rng) for name in SOURCE_HEADERS if name.endswith("_raw")
    }
    return {name: None if rng.random() < 0.05 else value for name, value in row.items()}


def _random_time_text(rng):
    if rng.random() < 0.25:
        return rng.choice(EDGE_CASE_TIMES)
    return f"{rng.randint(1, 11)}-{rng.choice([10, 11, 12, 12, 12])}-2025 {rng.choice([8, 9])}:00"


def _random_update(rng, update_id):
    changed_at = datetime(2026, 3, 1, 2, 30) + timedelta(
        hours=12 * rng.choice(range(0, 40, 2))
    )
    exported_at = changed_at + timedelta(hours=rng.choice([0, 1, 24, 25, 200]))
    key_overrides = (
        {"order_number": f"{rng.randrange(100, 140):03d}"} if rng.random() < 0.8 else {}
    )
    if rng.random() < 1 / 3:
        key_overrides = {"order_number": "001", "test_ordered": "T1"}
    timestamps = {"changed_at": changed_at, "exported_at": exported_at}
    return {"update_id": update_id, **timestamps, **_random_order(rng), **key_overrides}


def _random_lookup(rng, keys):
    return [
        (
            source_row,
            rng.choice([None, *keys]),
            rng.choice(["M1", "M2", None]),
            rng.choice(REGIONS),
        )
        for source_row in rng.sample(range(-5, 60), 18)
    ]


def _random_export(rng):
    extra_headers = ["Ref. No", "region", "amount", "Country", "", "x`y"]
    header = [*SOURCE_HEADERS.values(), *rng.sample(extra_headers, rng.randint(0, 3))]
    header += ["ASM"] * (rng.random() < 0.1)
    rng.shuffle(header)
    header = header[rng.random() < 0.2 :]
    records = []
    for _ in range(rng.randint(0, 25)):
        raw_row = {
            SOURCE_HEADERS[name]: value for name, value in _random_order(rng).items()
        }
        raw_row["Total Payable Amount"] = rng.choice(AMOUNT_TEXTS)
        for _ in range(rng.choice([1, 1, 2])):
            records.append(
                [raw_row.get(name, rng.choice(["1", "2", "NA"])) for name in header]
            )
    return _random_csv_text(rng, header, records)


def _random_sheet(rng, kind):
    key_choices = {"Email - Id": CREATORS, "Order Created By": CREATORS}
    if kind == "physician":
        key_choices = {"Doctor Name": PHYSICIANS, "Physician Full Name": PHYSICIANS}
    column_choices = key_choices | {
        "ASM NAME": ["M1", "NA"],
        "ASM": ["M2", " M3"],
        "Region": REGIONS,
    }
    header = rng.sample(list(column_choices), rng.randint(3, 5))
    records = [
        [rng.choice([None, *column_choices[name]]) for name in header] for _ in range(8)
    ]
    return _random_csv_text(
        rng, [rng.choice(["", " ", "\t", "\xa0"]) + name for name in header], records
    )


def _random_csv_text(rng, header, records):
    """Return CSV text in a random dialect, with some truncated, overlong or empty records."""
    line_terminator = rng.choice(["\n", "\r\n"])
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    fuzzed_records = (
        rng.choice([fields] * 12 + [fields[:-2], [*fields, ""], []])
        for fields in records
    )
    lines = []
    for fields in [header, *fuzzed_records]:
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerow(fields)
        lines.append(buffer.getvalue().removesuffix("\r\n"))
    return (
        rng.choice(["", "\N{BYTE ORDER MARK}"])
        + line_terminator.join(lines)
        + rng.choice(["", line_terminator])
    )
