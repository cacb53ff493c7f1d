"""Generators for small test tables with edge-case values and heavy skew.

All data is synthetic, including the deliberately malformed CSV text.
"""

import random
from collections.abc import Callable
from datetime import UTC, datetime, timedelta

from wagelens import schemas

BLANK_VALUES = [None, "", " ", "\t", "\x01 "]
TITLES = [
    *[
        "Fitter",
        "fitter",
        " Fitter\t",
        "Fitter\xa0",
        "Other",
        "Unknown",
        "#1 Cook",
        "Ärztin",
    ],
    *[
        'Fitter "A", nights',
        'Pipe 24"',
        "back\\slash\\",
        "two\nlines",
        "\U0001f9ed Guide",
        "～",
    ],
    *[
        "A title that is longer than the cut, days",
        "A title that is longer than the cut, nights",
    ],
]
LOCATIONS = [
    *[
        "Aston, AAA",
        "Aston,AAA",
        "Bexley, bbb ",
        "Bexley, Beeland, Union",
        "Beeland, Union",
    ],
    *["Greater Aston Area", "Big Area,", ",", ", CCC", "Union"],
]
STATES = [
    "AAA",
    " AAA",
    "aaa",
    "bbb",
    "Union",
    "Imputed",
    'Say "so", or not',
    "#9",
    "up\ndown",
]
LEVELS = ["Entry level", "Entry level ", "Director", "Unknown", "0.0", " 1.0", "2.0"]
WORK_TYPES = ["Full-time", "full-time", "Contract", " Contract"]
SALARIES = [
    None,
    0.0,
    -5.0,
    9999.99,
    1e4,
    59999.99,
    6e4,
    85200.4,
    1e5,
    1e6,
    1000000.01,
    3e8,
]
FEBRUARY = 1_738_368_000_000.0
YEAR_10000 = 253_402_300_800_000.0
EPOCH_MILLIS = [
    None,
    -0.5,
    0.0,
    1.7e9,
    FEBRUARY - 0.1,
    FEBRUARY,
    YEAR_10000 - 1,
    YEAR_10000,
    1e300,
]
SKILLS = [
    "",
    " , ,",
    "SQL, sql ,\tSql",
    "Crème Care,\ncrème care.",
    "a; b",
    "Care\xa0,É",
]
NUMERIC_STRINGS = [
    *[
        "5.",
        ".5",
        "-5",
        "+7",
        "8.4E4",
        "007",
        " 61000.5\t",
        "2147483648",
        "99999999999999999999",
    ],
    *[
        "",
        " ",
        "n/a",
        "71,500",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x1p3",
        "1e",
        ".",
        "٣",
        "1_0",
    ],
]


def _skewed_choice(rng: random.Random, values: list, blanks: list = BLANK_VALUES):
    """Return the first value half the time to create a hot key, else a random value or blank."""
    return values[0] if rng.random() < 0.5 else rng.choice([*values, *blanks])


def _random_salary(rng: random.Random) -> float | None:
    if rng.random() < 0.3:
        return rng.choice([None, *SALARIES])
    return round(rng.lognormvariate(11.2, 0.4), 2)


def _random_title(rng: random.Random) -> str | None:
    return (
        f"Rare {rng.randrange(90)}"
        if rng.random() < 0.2
        else _skewed_choice(rng, TITLES)
    )


def posting(rng: random.Random, job_id: int | None) -> dict:
    """Generate a random raw posting record."""
    amounts = [None, None, 20.0, 30.5, 5e4]
    typical_listed_time = 1735689600000.0 + rng.choice([0, 1, 2, 4]) * 31 * 86400000
    return {
        "job_id": job_id,
        "company_id": _skewed_choice(
            rng, [1.0, 2.0, 3.0, 4.5, float(rng.randrange(60))], [None]
        ),
        "company_name": rng.choice(["Acme", "acme", "Zeta", "", None]),
        "title": _random_title(rng),
        "description": rng.choice(['Say "hi",\r\nthen\\', "x" * 300, *BLANK_VALUES]),
        "location": _skewed_choice(rng, LOCATIONS),
        "formatted_work_type": _skewed_choice(rng, WORK_TYPES),
        "formatted_experience_level": _skewed_choice(rng, LEVELS),
        "remote_allowed": rng.choice([None, None, 1.0, 0.0, 2.0]),
        "normalized_salary": _random_salary(rng),
        "min_salary": rng.choice(amounts),
        "max_salary": rng.choice(amounts),
        "med_salary": rng.choice(amounts),
        "pay_period": rng.choice([None, "YEARLY", "HOURLY", "BIWEEKLY", "hourly"]),
        "views": rng.choice([None, 1.0, 2.0, 900.0]),
        "listed_time": _skewed_choice(rng, [typical_listed_time], EPOCH_MILLIS),
        "expiry": rng.choice(EPOCH_MILLIS),
        "closed_time": rng.choice([None, None, 1.74e12]),
        "skills_desc": rng.choice([None, *SKILLS]),
        "posting_domain": f"site{rng.randrange(25)}.example",
        "sponsored": rng.choice([None, 0, 1, 2, 10, -1, 7]),
        "zip_code": rng.choice([None, float("nan"), 1001.0]),
    }


def prepared_job(rng: random.Random, row_id: int) -> dict:
    """Generate a random prepared job record."""
    return {
        "row_id": row_id,
        "title": _random_title(rng),
        "formatted_work_type": _skewed_choice(rng, WORK_TYPES),
        "remote_allowed": rng.choice([0.0, 0.0, 0.0, 1.0, 1.0, 2.0, None]),
        "formatted_experience_level": _skewed_choice(
            rng, LEVELS, [None] * 8 + BLANK_VALUES
        ),
        "normalized_salary": _random_salary(rng),
        "salary_source": _skewed_choice(
            rng, ["Original", "Imputed", "original", " Original"], [None]
        ),
        "state": _skewed_choice(rng, STATES),
        "title_idx_num": _skewed_choice(rng, [0.0, 1.0, 4.0, 9.0], [None]),
        "state_idx_num": _skewed_choice(
            rng, [0.0, 1.0, 2.0, float(rng.randrange(40))], [None]
        ),
        "formatted_work_type_idx_num": 0.0,
        "formatted_experience_level_idx_num": rng.choice([0.0, 1.0, 2.0, 3.0]),
        "salary_source_idx_num": rng.choice([None, 0.0, 1.0]),
    }


def _make_csv_line(rng: random.Random, values: list, quote_all: bool) -> str:
    def format_field(value: object) -> str:
        text = "" if value is None else str(value)
        needs_quotes = quote_all or any(char in text for char in ',"\r\n')
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    line = ",".join(map(format_field, values))
    truncated = line[: rng.randrange(len(line))]
    malformed_lines = [truncated, line + ",x", line.replace('""', '"'), " " + line, ""]
    return rng.choice(malformed_lines) if rng.random() < 0.2 else line


def _make_csv_files(
    rng: random.Random, layouts: list[list[str]], make_row: Callable, row_count: int
) -> list[tuple]:
    """Return ``(id, file name, text)`` rows for one CSV per layout; the last is header-only."""
    headers = [
        ",".join(f'"{name}"' if file_idx % 2 else name for name in columns)
        for file_idx, columns in enumerate(layouts)
    ]
    lines = list(enumerate(headers))
    for row_id in range(row_count):
        file_idx = _skewed_choice(rng, list(range(len(layouts) - 1)), [])
        row = make_row(rng, row_id)
        if rng.random() < 0.3:
            corrupt_column = rng.choice(
                ["normalized_salary", "remote_allowed", "job_id", "sponsored"]
            )
            row[corrupt_column] = rng.choice(NUMERIC_STRINGS)
        line = _make_csv_line(
            rng,
            [row.get(name) for name in layouts[file_idx]],
            quote_all=file_idx % 2 == 1,
        )
        lines.append((file_idx, rng.choice(headers) if rng.random() < 0.03 else line))
    return [
        (line_id, f"part-{file_idx}.csv", line)
        for line_id, (file_idx, line) in enumerate(lines)
    ]


def _make_job_lines(rng: random.Random) -> list[dict]:
    columns = schemas.PREPARED_COLUMNS.names
    layouts = [
        columns,
        columns[::-1],
        ["row_id", *columns[:5]],
        [" state", "title"],
        columns,
    ]
    lines = _make_csv_files(rng, layouts, prepared_job, 900)
    integer_lines = ["small,large,mixed,none", "1,2147483648,1,", "-2147483648,+3, 2,"]
    lines += [(10_000 + i, "whole.csv", line) for i, line in enumerate(integer_lines)]
    return [dict(zip(schemas.JOB_LINES.names, line, strict=True)) for line in lines]


def generate_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate all five tables, with rows in random order."""
    rng = random.Random(seed)
    postings = [posting(rng, job_id) for job_id in range(700)]
    postings += rng.choices(postings, k=30) + [postings[3]] * 300

    start = datetime(2025, 1, 31, 22, tzinfo=UTC)
    feed = [
        {
            "capture_id": capture_id,
            "captured_at": start + timedelta(hours=rng.randrange(12)),
            "received_at": start + timedelta(days=rng.randrange(60)),
            **posting(rng, rng.choice([None, 3, 3, *rng.sample(range(600, 800), 5)])),
        }
        for capture_id in range(300)
    ]
    feed += rng.choices(feed, k=40)

    prepared = [prepared_job(rng, 2**32 + i) for i in range(800)]
    # States that contain only the same imputed salary must tie, regardless of row count.
    for size in (1, 3, 7, 11):
        overrides = {"state": f"Filled {size}", "normalized_salary": 85200.4}
        prepared += [
            prepared_job(rng, 1000 * size + n) | overrides for n in range(size)
        ]

    records = _make_csv_files(rng, [schemas.POSTINGS.names] * 3, posting, 500)
    tables = {
        "postings": postings,
        "posting_feed": feed,
        "prepared_jobs": prepared,
        "job_lines": _make_job_lines(rng),
        "posting_records": [
            dict(zip(schemas.POSTING_RECORDS.names, record, strict=True))
            for record in records
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables
