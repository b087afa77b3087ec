"""Edge-case landing tables for tests. All names, numbers and malformed text are synthetic."""

import csv
import io
import json
import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

DROP_DATES = [date(2025, 3, 8), date(2025, 3, 10), date(2025, 3, 11)]

# The first value of each field is valid; the rest are edge cases for the cleaning rules.
CONTACT_VALUES = {
    "age": [
        "41",
        "041",
        " 41 ",
        "+7",
        "-3",
        "41.0",
        "4 1",
        "41\n",
        "\t41",
        "٤١",
        "2147483648",
        "",
    ],
    "job": [
        "clerk",
        "Clerk",
        "clerk ",
        "unknown",
        "unknown_group",
        "",
        "😀" * 50,
        "\uffff",
        "j" * 51,
    ],
    "marital": ["single", "married", "unknown", "", "NA", "m" * 15, "m" * 16],
    "education": ["primary", "tertiary", "unknown", "UNKNOWN", "e" * 21],
    "credit_default": ["no", " YES ", "T", "0", "on", "ye", "no\t", "unknown", ""],
    "balance": [
        "100",
        "0.005",
        "-0.005",
        ".5",
        "5.",
        "-1.2E+05",
        "1e-7",
        "9999999999999999.994",
        "1e16",
        "1,000",
        "$5",
        "1d",
        "nan",
        "0x10",
        "-",
        "",
    ],
    "housing": ["yes", "no", "unknown"],
    "loan": ["no", "yes", " Y"],
    "contact": ["mobile", "unknown", 'a "b", c', "two\r\nlines", "back\\", "c" * 21],
    "contact_day": ["5", "05", "28", "29", "30", "31", "0", "005", " 5", "+5", "1st"],
    "contact_month": ["may", "FEB", "Apr", "jan", "dec", "sept", " may", "05"],
    "duration": ["120", "0", "70000", "-70000", "2147483647", "-2147483648", "3m"],
    "campaign": ["1", "2", "+3", "0", "-1", "40000", "2147483647", "2x"],
    "pdays": ["-1", "0", "89", "90", "179", "180", "364", "365", "never"],
    "previous": ["0", "2", "32768", "?"],
    "poutcome": ["unknown", "success", "failure", "p" * 1500],
    "y": ["no", "yes", "yes", "YES", "yes ", "1", ""],
}
BANK_HEADERS = [
    name.removeprefix("credit_").removeprefix("contact_") for name in CONTACT_VALUES
]

SCHOOL_VALUES = {
    "ope_id": [
        "001",
        "002",
        "003",
        "004",
        "005",
        "1",
        "001 ",
        "",
        "NA",
        'a,"b"\nc',
        "9" * 11,
    ],
    "school_name": ["Alder", " ALDER ", "Birch", "Émile", "émile", " ", "n" * 256],
    "state_code": ["MA", "TX", "ma", "s" * 11],
    "zip_code": ["02101", "2101", "73301", " ", "z" * 11],
    "school_type": ["Public", "Private"],
}
MEASURE_PREFIXES = [
    "recipients",
    "loans_originated",
    "loan_amount_usd",
    "disbursements",
    "disbursement_amount_usd",
]
MEASURE_COLUMNS = [
    f"{prefix}_q{quarter}" for quarter in (1, 2, 3, 4) for prefix in MEASURE_PREFIXES
]
MEASURE_VALUES = [
    "10",
    "0",
    "1,200",
    "$10,000.50",
    " $ 700 ",
    "-$1,250.00",
    "$-3",
    "1.2E+05",
    "0.125",
    "0.5",
    "-0.5",
    "0.004",
    "-",
    "$-",
    "<10",
    "($4)",
    "1 000",
    "1d",
    "",
    "7\n",
]
EXTREME_MEASURE_VALUES = [
    "9" * 20,
    "9,000,000,000,000,000",
    "9223372036854775807",
    "1e50",
]

YEARS = [
    *map(str, range(1995, 2012)),
    "2001.9",
    " 2e3 ",
    "-0.5",
    "1880",
    "2111",
    "2147483647",
]
INVALID_YEARS = [None, "", "FY2003", "2147483648", "1e999"]
INDICATOR_VALUES = ["0", "-0.0", "2e3", "2000", " -1.5 ", ".5", "1e9", "7", "7"]
INVALID_INDICATOR_VALUES = [None, "", "..", "1,000", "1d", "nan", "Infinity", "1e999"]
COUNTRIES = [("AAA", "Aland"), ("BBB", "Bland"), ("CC", "Cland"), ("DDD", "Dland")]
EDGE_CASE_COUNTRIES = [
    ("AAA", "Åland"),
    ("CC ", "Cland"),
    ("EEEE", "Eland"),
    ("", None),
    (None, "None"),
]
INDICATOR_CODES = [
    "ECO.OUTPUT",
    "POP.RESIDENTS",
    "PRC.BASKET",
    "LAB.JOBLESS",
    "X.1",
    "x.1",
    "i" * 51,
    None,
]
EMPTY_OR_MALFORMED_JSON = ["", "[]", " [ ]\n", "{}", "null", "[],[]", "[]]"]

_INGESTION_FIELDS = [
    ("row_id", pa.int64()),
    ("drop_date", pa.date32()),
    ("written_at", pa.timestamp("us")),
]
_FILE_FIELDS = [
    ("file_id", pa.int64()),
    ("file_name", pa.string()),
    ("file_text", pa.string()),
]


def _text(*names):
    return [(name, pa.string()) for name in names]


_ENTRY_TYPE = pa.struct(_text("year_text", "value_text"))
_SERIES_TYPE = pa.struct(
    [
        *_text("indicator_code", "indicator_name"),
        ("year_entries", pa.list_(_ENTRY_TYPE)),
    ]
)
SCHEMAS = {
    "bank_contacts": pa.schema([*_INGESTION_FIELDS, *_text(*CONTACT_VALUES)]),
    "loan_sheets": pa.schema(
        [*_INGESTION_FIELDS, *_text(*SCHOOL_VALUES, *MEASURE_COLUMNS, "notes")]
    ),
    "country_records": pa.schema(
        [
            *_INGESTION_FIELDS,
            *_text("country_code", "country_name"),
            ("indicators", pa.list_(_SERIES_TYPE)),
        ]
    ),
    "bank_files": pa.schema(_FILE_FIELDS),
    "loan_files": pa.schema([*_FILE_FIELDS, *_text("academic_year")]),
    "indicator_files": pa.schema(_FILE_FIELDS),
}


def write(data_dir, tables):
    """Write all six landing tables, empty unless provided, and return the directory path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def write_rows(path, table_name, rows):
    """Write `rows`, given as dictionaries, to Parquet using the named landing table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, SCHEMAS[table_name]), path)


def make_contact(row_id, drop_date=DROP_DATES[0], **overrides):
    """Build a contact row from valid defaults and `overrides`."""
    defaults = {name: values[0] for name, values in CONTACT_VALUES.items()}
    return {"row_id": row_id, "drop_date": drop_date, **defaults, **overrides}


def make_loan_row(row_id, drop_date=DROP_DATES[0], **overrides):
    """Build a loan sheet row from valid defaults (Q1 measures only) and `overrides`."""
    defaults = {name: values[0] for name, values in SCHOOL_VALUES.items()}
    measures = {f"{prefix}_q1": "10" for prefix in MEASURE_PREFIXES}
    return {
        "row_id": row_id,
        "drop_date": drop_date,
        **defaults,
        **measures,
        **overrides,
    }


def make_country_record(
    row_id, values_by_year, drop_date=DROP_DATES[0], indicator="X.1", **overrides
):
    """Build a country record with one indicator series from `values_by_year`."""
    entries = [
        {"year_text": str(year), "value_text": str(value)}
        for year, value in values_by_year.items()
    ]
    series = {
        "indicator_code": indicator,
        "indicator_name": "Example",
        "year_entries": entries,
    }
    country = {"country_code": "AAA", "country_name": "Aland", "indicators": [series]}
    return {"row_id": row_id, "drop_date": drop_date, **country, **overrides}


def generate_tables(seed=7):
    """Generate all six tables with far more nulls, ties, duplicates and extremes than real data."""
    rng = random.Random(seed)
    return {
        "bank_contacts": _random_landing_rows(
            rng, 900, lambda: _random_fields(rng, CONTACT_VALUES)
        ),
        "loan_sheets": _random_landing_rows(rng, 400, lambda: _random_loan_row(rng)),
        "country_records": _random_landing_rows(
            rng, 150, lambda: _random_country_record(rng)
        ),
        "bank_files": _make_file_rows(
            [*(_random_bank_file(rng) for _ in range(40)), "", "\ufeff\r\n\n"]
        ),
        "loan_files": [
            {
                **file,
                "academic_year": rng.choice(["2006-2007", "2007/08 = x", "2008", ""]),
            }
            for file in _make_file_rows(
                [*(_random_loan_file(rng) for _ in range(60)), ""]
            )
        ],
        "indicator_files": _make_file_rows(
            [*(_random_json_file(rng) for _ in range(50)), *EMPTY_OR_MALFORMED_JSON]
        ),
    }


def _random_value(rng, values, default_probability=0.8):
    return (
        values[0] if rng.random() < default_probability else rng.choice([*values, None])
    )


def _random_fields(rng, values_by_field):
    default_probability = rng.choice([0.95, 0.7, 0.3])
    return {
        name: _random_value(rng, values, default_probability)
        for name, values in values_by_field.items()
    }


def _random_landing_rows(rng, count, make_row):
    """Generate rows with shuffled IDs, some duplicate payloads and timestamps around a DST gap."""
    rows = []
    for row_id in rng.sample(range(-count, 10 * count), count):
        offset = timedelta(
            hours=rng.choice([-30, -2, 0, 0, 0, 1, 22]),
            seconds=rng.choice([0, 0, rng.randrange(200)]),
            microseconds=rng.choice([0, 0, 1]),
        )
        written_at = None if rng.random() < 0.1 else datetime(2025, 3, 9, 2) + offset
        is_duplicate = rows and rng.random() < 0.15
        payload = (
            rng.choice(rows)
            if is_duplicate
            else {"written_at": written_at, **make_row()}
        )
        rows.append({**payload, "row_id": row_id, "drop_date": rng.choice(DROP_DATES)})
    return rows


def _random_measure(rng):
    return (
        rng.choice(EXTREME_MEASURE_VALUES)
        if rng.random() < 0.005
        else _random_value(rng, MEASURE_VALUES, 0.5)
    )


def _random_loan_row(rng):
    quarters = rng.choice(["1234", "1234", "13", "4", ""])
    row = _random_fields(rng, SCHOOL_VALUES)
    row |= {
        name: _random_measure(rng) for name in MEASURE_COLUMNS if name[-1] in quarters
    }
    if rng.random() < 0.5:
        school_index = rng.randrange(60)
        row |= {
            "ope_id": f"1{school_index:02d}",
            "school_name": f"S{school_index + rng.choice([0, 0, 0, 1])}",
        }
    return row | {"notes": rng.choice([None, "12", 'see "above",\nand below'])}


def _random_list(rng, length_bound, make_item):
    if rng.random() < 0.05:
        return None
    return [
        None if rng.random() < 0.05 else make_item()
        for _ in range(rng.randrange(length_bound))
    ]


def _random_country_record(rng):
    def make_entry():
        value = rng.choice(
            [
                rng.choice(INDICATOR_VALUES),
                f"{rng.gauss(50, 5):.3f}",
                f"{rng.gauss(50, 5):.1f}",
            ]
        )
        return {
            "year_text": rng.choice(YEARS if rng.random() < 0.9 else INVALID_YEARS),
            "value_text": (
                value if rng.random() < 0.85 else rng.choice(INVALID_INDICATOR_VALUES)
            ),
        }

    def make_series():
        code = rng.choice(INDICATOR_CODES)
        name = (
            rng.choice([None, 'the "other"\nname'])
            if code == "x.1"
            else f"Name of {code}"
        )
        entries = _random_list(rng, 9, make_entry)
        return {"indicator_code": code, "indicator_name": name, "year_entries": entries}

    code, name = rng.choice(COUNTRIES if rng.random() < 0.8 else EDGE_CASE_COUNTRIES)
    return {
        "country_code": code,
        "country_name": name,
        "indicators": _random_list(rng, 6, make_series),
    }


def _make_file_rows(texts):
    return [
        {"file_id": (index * 37) % 101, "file_name": f"file-{index}", "file_text": text}
        for index, text in enumerate(texts)
    ]


def _random_csv_text(rng, header, make_cell):
    line_ending = rng.choice(["\n", "\r\n"])
    buffer = io.StringIO(newline="")
    buffer.write(rng.choice(["", "", "\ufeff", line_ending]))
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(buffer, lineterminator=line_ending, quoting=quoting)
    writer.writerow(header)
    for _ in range(rng.randrange(10)):
        length = len(header) if rng.random() < 0.9 else rng.randrange(len(header))
        writer.writerow([make_cell(name) for name in header[:length]])
    return buffer.getvalue().removesuffix(rng.choice(["", line_ending]))


def _random_bank_file(rng):
    values = dict(zip(BANK_HEADERS, CONTACT_VALUES.values()))
    header = [name for name in BANK_HEADERS if rng.random() < 0.93]
    extra_headers = ["Emp.Var.Rate", 'Agent."Note"', " age", "a,b", "", "NA"]
    header += rng.sample(extra_headers, rng.randrange(3))
    header = [
        rng.choice([name, name, name.upper()])
        for name in rng.sample(header, len(header))
    ]
    tokens = ["#N/A", "null", "NA ", '"', '""', "#N/A N/A"]
    return _random_csv_text(
        rng,
        header,
        lambda name: _random_value(rng, values.get(name.lower(), []) + tokens, 0.6),
    )


def _random_loan_file(rng):
    school_headers = ["OPE ID", "School", "State", "Zip Code", "School Type"]
    school_values = dict(zip(school_headers, SCHOOL_VALUES.values()))
    measures = [
        "Recipients",
        "Loans Originated",
        "Loan Amount (USD)",
        "Disbursement Amount (USD)",
    ]
    header = [name for name in school_values if rng.random() < 0.96]
    header += [
        f"{measure} {quarter}"
        for measure in measures
        for quarter in ("Q1", "Q02", "Q12 ")
    ]
    extra_headers = [
        "Disbursements Q1",
        "disbursements Q1",
        "Fees Q1",
        "Recipients Q1 ",
        "Q3 Recipients",
        "Recipients Q4 Q5",
        "Total",
        "Notes",
    ]
    header += rng.sample(extra_headers, 2)

    def make_cell(name):
        if name == "Notes":
            return rng.choice(["late,\nagain", None])
        return (
            _random_value(rng, school_values[name])
            if name in school_values
            else _random_measure(rng)
        )

    return _random_csv_text(rng, rng.sample(header, len(header)), make_cell)


def _random_json_file(rng):
    source_keys = {
        "country_code": "Country Code",
        "country_name": "Country Name",
        "indicators": "Indicators",
        "indicator_code": "Indicator Code",
        "indicator_name": "Indicator Name",
        "year_entries": "Years",
        "year_text": "Year",
        "value_text": "Indicator Value for Year",
    }

    def to_source_format(name, value):
        if isinstance(value, list):
            return [to_source_format(name, item) for item in value]
        if isinstance(value, dict):
            fields = {
                source_keys[key]: to_source_format(key, value[key])
                for key in value
                if rng.random() < 0.97
            }
            return fields | ({"Extra": {"Years": [1]}} if rng.random() < 0.1 else {})
        if name.endswith("_text") and rng.random() < 0.4:
            return rng.choice([2001, 2002, 2003.7, 1e22, -4, True, [1], {"a": 1}])
        return value

    records = to_source_format(
        "", [_random_country_record(rng) for _ in range(rng.randrange(1, 4))]
    )
    text = json.dumps(
        records, indent=rng.choice([None, 2]), ensure_ascii=rng.random() < 0.5
    )
    return rng.choice(
        [text] * 12 + [text[:-1], text[: len(text) // 2], text + text, text + " x"]
    )
