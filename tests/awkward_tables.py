"""Small versions of all tables, filled with edge-case values.

All rows, including the deliberately corrupted text, are synthetic test data.
"""

import math
import random
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tabrisk.schemas import BRANCH_RECORD_SCHEMA, LOAN_FIELDS, TABLE_SCHEMAS
from tabrisk.sources.tables import table_path

NAN, INF = math.nan, math.inf

IDS = [
    None,
    "",
    " ",
    "A",
    "a",
    " A",
    "#7",
    "null",
    "é",
    "\U0001f642",
    "～",
    *map(str, range(25)),
]
PURPOSES = [
    *[None, "", "  ", "null", "NULL", " null ", "NaN"],
    *[
        "educational",
        " Educational ",
        "EDUCATIONAL",
        "educational\t",
        "small_business",
        "Small_Business ",
    ],
    *[
        "medical\xa0",
        "ÉTUDES",
        "études",
        "学费",
        "tools, used",
        "misc.",
        "other",
        "it's `odd`",
        'a "b" \\',
    ],
]
MEASURES = [
    [None, NAN, INF, 0.0, -0.0, 0.1 + 0.2, 1e-7, 250.0, 310.4],
    [None, NAN, -INF, 0.0, 10.5, 11.25],
    [None, NAN, INF, 0.0999, 0.1, 0.12, 0.15, 0.2],
    [None, NAN, -1.0, 15.0, 20.0, 20.01, 999.0],
    [None, -(2**31), 660, 699, 700, 741, 2**31 - 1],
    [None, NAN, 0.0, 70.0, 80.0, 80.5, 119.0],
]
LABELS = [None, -1, 0, 0, 0, 1, 1, 2]
BROKERS = [None, -5, 9, 10, 2**62, 7, 7, 7]
DATES = [
    None,
    date(1969, 12, 31),
    date(2024, 2, 29),
    date(2025, 9, 30),
    date(2025, 10, 1),
    date(2025, 12, 31),
]
TIMESTAMPS = [
    None,
    datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC),
    datetime(2025, 9, 30, 23, 59, 59, 999_999, UTC),
    datetime(2025, 10, 1, tzinfo=UTC),
    datetime(2025, 10, 1, 0, 0, 0, 1, UTC),
]
TEXTS = [
    *[
        None,
        None,
        "",
        " ",
        " padded ",
        "null",
        "#hash",
        '"',
        '""',
        'say "hi"',
        '"quoted"',
        "a,b",
        "a;b",
    ],
    *[
        "back\\",
        '\\"',
        "\\n",
        "one\ntwo",
        "one\r\ntwo",
        "end\r",
        "\n",
        "\U0001f642 確認",
        "long " * 9_000,
    ],
]
NUMERIC_STRINGS = [
    *[
        "",
        "0",
        "1",
        "1",
        "700",
        "699",
        "+5",
        "-3",
        "007",
        "20.5",
        ".1",
        "5.",
        "1.5e-1",
        "1E2",
        "712.5",
    ],
    *[
        "2147483647",
        "2147483648",
        "99999999999999999999",
        "11.5%",
        "10%",
        "15 %",
        "%",
        "n/a",
        "null",
    ],
    *["12,5", "$310.40", "1d", "1f", "0x1p3", "1_000", "١٢", "--", ".", "1e"],
]
MANUAL_ENTRY_STRINGS = [
    *NUMERIC_STRINGS,
    None,
    " ",
    " 12 ",
    " 11.5 % ",
    "%5",
    "5%%",
    "12\t",
    "12\n",
    "NaN",
    "Infinity",
]


def _generate_random_rows(
    rng: random.Random, count: int, *columns: Sequence
) -> list[tuple]:
    return [tuple(map(rng.choice, columns)) for _ in range(count)]


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Add duplicates, a heavily repeated row (a third of the table) and two all-null rows, then shuffle."""
    combined = [
        *rows,
        *rows[::3],
        *[rows[1]] * (len(rows) * 2 // 3),
        *[(None,) * len(rows[0])] * 2,
    ]
    return rng.sample(combined, len(combined))


def _add_spelling_variants(rows: list[tuple]) -> list[tuple]:
    """Add near-duplicates of some rows that differ only in the case and whitespace of their purpose."""
    return [
        *rows,
        *[(row[0], f" {row[1].upper()}", *row[2:]) for row in rows[::4] if row[1]],
    ]


def _make_csv_record(
    rng: random.Random, fields: Sequence[str | None], separator: str
) -> str:
    """Build a CSV record that occasionally has too few or too many fields."""
    num_fields = rng.choice(
        [len(fields)] * 8 + [2, len(fields) - 1, len(fields) + 1, len(fields) + 2]
    )

    def format_field(text: str) -> str:
        should_quote = rng.random() < 0.2 or any(
            char in text for char in f'"\r\n{separator}'
        )
        return '"' + text.replace('"', '""') + '"' if should_quote else text

    return separator.join(
        format_field(text or "") for text in [*fields, "", "extra, field"][:num_fields]
    )


def _generate_edge_case_rows() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    mostly_valid = [*NUMERIC_STRINGS, *["0", "1"] * 40]

    lines = [("header only.csv", 1, ",".join(LOAN_FIELDS))]
    csv_rows = _add_spelling_variants(
        _generate_random_rows(rng, 150, IDS, PURPOSES, *[mostly_valid] * 7)
    )
    records = [_make_csv_record(rng, fields, ",") for fields in csv_rows]
    files = {
        "a.csv": records,
        "b/é.csv": [*records[::5], "", "   ", ",,,,,,,,"],
        "c": [""],
    }
    for name, body in files.items():
        lines += [
            (name, line_number, text)
            for line_number, text in enumerate([",".join(LOAN_FIELDS), *body], 1)
        ]

    exports = [("empty", ""), ("header only", ";".join(BRANCH_RECORD_SCHEMA.names))]
    for i, (newline, trailing_newline) in enumerate(
        [("\n", "\n"), ("\r\n", "\r\n"), ("\n", ""), ("\r\n", "")]
    ):
        export_rows = _generate_random_rows(
            rng, 40, IDS, PURPOSES, *[mostly_valid] * 7, TEXTS
        )
        body = [_make_csv_record(rng, fields, ";") for fields in export_rows]
        text = newline.join(
            [";".join(BRANCH_RECORD_SCHEMA.names), "", "  ", ";" * 9, body[0], *body]
        )
        exports.append((f"branch {i}", text + trailing_newline))

    loans = _generate_random_rows(
        rng, 300, IDS, PURPOSES, *MEASURES, LABELS, BROKERS, DATES, TIMESTAMPS, TEXTS
    )
    intake = _generate_random_rows(rng, 300, IDS, PURPOSES, *[MANUAL_ENTRY_STRINGS] * 7)
    mostly_finite = [[*values, *values[-3:] * 4] for values in MEASURES]
    staged = _add_duplicates(
        rng, _generate_random_rows(rng, 200, PURPOSES, *mostly_finite, LABELS, BROKERS)
    )
    requests = _generate_random_rows(
        rng, 60, TIMESTAMPS, [*PURPOSES, "unseen"], *MEASURES, [*BROKERS, 404]
    )
    applications = [(i, *request) for i, request in enumerate(requests)]
    probabilities = [None, NAN, INF, -0.0, 0.0, 0.25, 0.5, 0.5 + 1e-15, 1.0, 3.0]
    scores = _generate_random_rows(
        rng, 300, [1, 2], ["a", "A", " a", ""], LABELS, [None, -1, 0, 1], probabilities
    )
    degenerate_scores = [
        (1, "no defaults", 0, 0, 0.1),
        (1, "only defaults", 1, 0, 0.1),
        (1, "unusable", None, 1, 0.1),
    ]
    entry_ids = [None, -(2**63), 1, 2, 2**63 - 1]
    amounts = [None, -(2**31), 100, 101, 2**31 - 1]
    ledger = _generate_random_rows(rng, 120, entry_ids, TEXTS, amounts)
    sizes = [None, NAN, INF, *[10.0 + 3.7 * n for n in range(60)]]
    counts = [None, *range(1, 40)]
    appraisals = _add_duplicates(
        rng,
        _generate_random_rows(
            rng, 90, sizes, sizes, counts, counts, sizes, sizes, sizes
        ),
    )
    return {
        "loans": _add_duplicates(rng, _add_spelling_variants(loans)),
        "loan_csv_lines": rng.sample(lines, len(lines)),
        "branch_exports": exports,
        "loan_intake": _add_duplicates(rng, _add_spelling_variants(intake)),
        "staged_loans": [(2 * i - 50, *row) for i, row in enumerate(staged)],
        "applications": [*applications, *applications[::2], *[applications[3]] * 40],
        "backtest_scores": [*scores, *degenerate_scores],
        "amounts": _add_duplicates(rng, ledger),
        "appraisals": [(1_000 - i, *row) for i, row in enumerate(appraisals)],
    }


EDGE_CASE_ROWS = _generate_edge_case_rows()


def write_tables(data_dir: Path, rows_by_table: Mapping[str, Sequence[tuple]]) -> str:
    """Write all tables to ``data_dir`` as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        records = [
            dict(zip(schema.names, row, strict=True))
            for row in rows_by_table.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            table_path(str(data_dir), name),
        )
    return str(data_dir)
