"""Small input tables covering edge cases. All data, including the corrupt text, is synthetic.

Each table is skewed, with one hot key holding about a third of the rows.
"""

import random
from datetime import datetime, timedelta

from creditloom.schemas import EXPORT_COLUMNS, REQUIRED_COLUMNS

EDGE_CASE_NUMBERS = [
    *(
        None,
        "",
        " ",
        ".",
        "-",
        "+",
        "e5",
        "1e",
        "1,000",
        "1_000",
        "1d",
        "1f",
        "0x1A",
        "4 500",
    ),
    *("nan", "NaN", "inf", "-Infinity", "1e999", "१२००", "12 ", "\x0112", "12 "),
    *(".5", "5.", "5E+3", "-0", "+7", " 12 ", "\t12\n", "\x0b12\x0c", "1e-999", "007"),
]
PURPOSES = [
    *("debt_consolidation",) * 6,
    *(
        "small_business",
        "small_business",
        "car",
        "credit_card",
        None,
        "",
        "Small_Business",
    ),
    *("small_business ", "it's a `boat`, ${x}\\", "équipement", "～", "🙂"),
]
STATUSES = [
    *(
        "Current",
        "Current",
        "Fully Paid",
        "Charged Off",
        "Default",
        "Late (31-120 days)",
    ),
    *("Does not meet the credit policy. Status:Charged Off", "Late (16-30 days)"),
    *(" default ", "DEFAULT", "Default\t", None),
]
DESCRIPTIONS = [None, None, 'a\n\n"b",\nc\n', "x\r\ny", "\\", "🙂é", "long " * 50]
AMOUNTS = [0.0, -500.0, 2e7, *[1e4] * 6, *range(1000, 9000, 1000)]
LOAN_IDS = [
    "4",
    "004",
    " 4",
    "",
    "é",
    "～",
    "🙂",
    *(str(number) for number in range(10, 303)),
]


def make_raw_record(rng: random.Random, loan_id: str | None) -> dict[str, str | None]:
    """Build a raw record of strings in which roughly one in six numeric fields is an edge case."""

    def format_or_corrupt(value: object) -> str | None:
        return rng.choice(EDGE_CASE_NUMBERS) if rng.random() < 0.15 else str(value)

    return {
        "id": loan_id,
        "member_id": rng.choice([None, "", str(rng.randrange(100))]),
        "loan_amnt": format_or_corrupt(rng.randrange(1, 40) * 1000),
        "term": rng.choice(
            [" 36 months"] * 6 + ["60", "36.9", "-60", "months", "३६", "0", None]
        ),
        "int_rate": format_or_corrupt(
            f"{rng.uniform(5, 25):.2f}" + rng.choice(["%", "", "%%", " %"])
        ),
        "installment": format_or_corrupt(round(rng.uniform(100, 1500), 2)),
        "grade": rng.choice([*"ABCDEFGABC", "a", " B", "H", "AB", "", "Ｂ", None]),
        "emp_title": rng.choice(
            ['lead "B" shift', "self\\", "a,b", '"', "NA", " ", "#1", None]
        ),
        "emp_length": rng.choice(["10+ years", "n/a", None]),
        "home_ownership": rng.choice(
            ["MORTGAGE", "OWN", "RENT", "rent", " RENT", "OTHER", None]
        ),
        "annual_inc": format_or_corrupt(rng.randrange(20, 200) * 1000),
        "verification_status": rng.choice(
            ["Verified", "Source Verified", "verified", "No", None]
        ),
        "issue_d": rng.choice(
            [
                f"{month}-{year}"
                for month in ("Jan", "Sep")
                for year in (2020, 2021, 2023)
            ]
            * 3
            + [
                "Dec-1900",
                "Jan-2100",
                "mar-2023",
                "MAR-2023",
                " May-2020",
                "May-2020\n",
                None,
            ]
        ),
        "loan_status": rng.choice(STATUSES),
        "loan_desc": rng.choice(DESCRIPTIONS),
        "purpose": rng.choice(PURPOSES),
        "addr_state": None,
        "dti": format_or_corrupt(rng.choice([-1, 999, 12.5, 20])),
        "delinq_2yrs": format_or_corrupt(rng.randrange(3)),
        "pub_rec": format_or_corrupt(0),
        "revol_util": format_or_corrupt(f"{rng.randrange(100)}%"),
    }


def format_csv_record(fields: list[str | None], quote_all: bool = False) -> str:
    """Format the fields as a single CSV record."""

    def quote_field(text: str) -> str:
        needs_quotes = quote_all or any(char in text for char in '",\r\n')
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    return ",".join(quote_field(field or "") for field in fields)


def make_edge_case_tables() -> dict[str, list]:
    """Return the rows of all eight input tables, keyed by table name."""
    rng = random.Random(7)

    def sample_loan_id() -> str | None:
        candidate_ids = [*LOAN_IDS, *[None] * 9, "new", "newer"]
        return "4" if rng.random() < 1 / 3 else rng.choice(candidate_ids)

    booked_loans = [_make_booked_loan(rng, loan_id) for loan_id in LOAN_IDS]
    scores = [0.07] * 5 + [0.0, 1.0, 0.29, 0.57, 0.58, None]
    return {
        "loan_csv_records": _make_csv_records(rng, sample_loan_id),
        "raw_loan_data": [
            {"row_no": row_no, **make_raw_record(rng, sample_loan_id())}
            for row_no in rng.sample(range(-50, 5000), 600)
        ],
        "booked_loans": booked_loans,
        "loan_scores": [
            (loan_id, rng.choice([*scores, *(rng.random() / 4 for _ in range(5))]))
            for loan_id in [*LOAN_IDS[:-9], "not booked"]
        ],
        "past_decisions": _make_decisions(rng),
        "loan_updates": _make_updates(rng, sample_loan_id),
        "saved_models": [
            (-1, "no_such_feature", 0.0, 0.0, 1.0, 9.0),
            (2, "intercept", 5.0, 5.0, 5.0, -1.0),
            (2, "annual_inc", 0.0, 60000.0, 0.0, 1.0),
            (9, "intercept", 0.0, 0.0, 1.0, -2.0),
            (9, "DTI", 0.0, 0.0, 1.0, 9.0),
            (9, "dti", 17.0, 18.0, -200.0, 0.2137),
            (9, "grade_num", 3.0, 3.0, 1.0, 0.4871),
            (9, "delinq_2yrs", 0.0, 0.0, 0.0, 0.1913),
            # These two features contribute equally to every booked loan, so their reason codes tie.
            (9, "revol_util", 0.1, 0.0, 1.0, 3.0),
            (9, "pub_rec", 0.1, 0.0, 1.0, 3.0),
            (9, "purpose_", 1.0, 0.0, 1.0, 0.3),
            (9, "purpose_boat", 1.0, 0.5, 0.5, -0.1),
            (9, "purpose_it's a `boat`, ${x}\\", 0.0, 0.1, 0.3, 0.4),
            (9, "purpose_small_business", 0.0, 0.0, 0.0, 0.5),
        ],
        "policy_scenarios": [
            (1, "baseline", 5e7, 0.1, 0.015, 0.2),
            (2, "frozen", 0.0, 0.1, 0.015, 0.2),
            (3, "tiny budget", 9000.0, 0.1, 0.015, 0.2),
            (4, "no risk at all", 5e7, 0.0, 0.0, 0.0),
            (5, "small business only", 2e5, 1.0, 1.0, 1.0),
        ],
    }


def _make_booked_loan(rng: random.Random, loan_id: str) -> dict:
    def maybe_null(value: float) -> float | None:
        return None if rng.random() < 0.1 else value

    grade = rng.randint(1, 7)
    return {
        "loan_id": loan_id,
        "int_rate": maybe_null(
            rng.choice([0.0, -1.0, round(5 + 3 * grade + rng.random(), 2)])
        ),
        "installment": maybe_null(round(rng.uniform(100, 900), 2)),
        "annual_inc": maybe_null(
            rng.choice([0.0, -0.0, 1e7, *range(30_000, 90_000, 5_000)])
        ),
        "dti": maybe_null(rng.choice([-1.0, 999.0, *range(10, 30)])),
        "delinq_2yrs": maybe_null(rng.randrange(3)),
        "pub_rec": maybe_null(0.1),
        "revol_util": None,
        "term_months": maybe_null(rng.choice([36.0, 36.0, 60.0, 0.0])),
        "loan_amnt": maybe_null(rng.choice(AMOUNTS)),
        "is_default": int(rng.random() < grade / 12),
        "expected_interest": maybe_null(
            rng.choice([-300.0, 0.0, 2000.0, rng.uniform(0, 5000)])
        ),
        "grade_num": maybe_null(grade),
        "home_ownership_num": rng.randrange(4),
        "verification_num": rng.randrange(3),
        "purpose": rng.choice(PURPOSES),
    }


def _make_csv_records(rng: random.Random, sample_loan_id) -> list[tuple]:
    records = []
    for file_name, num_rows in {
        "001": 70,
        "a b+c%20=é.csv": 60,
        "a": 40,
        "a.1": 40,
        "bare": 0,
    }.items():
        lines = [format_csv_record(list(EXPORT_COLUMNS), quote_all=file_name == "a")]
        for _ in range(num_rows):
            fields = list(make_raw_record(rng, sample_loan_id()).values())
            malformed = [fields[:16], [], [*fields, None], [*fields, "a,b"]]
            fields = rng.choice([fields] * 9 + malformed)
            lines += [
                format_csv_record(fields, quote_all=file_name == "a")
            ] * rng.choice([1, 1, 1, 2])
        if num_rows:
            lines += [
                lines[0],
                " ",
                '""',
                "," * 20,
                "#5,NULL",
                "9," + "z" * 40_000,
                "Subtotal: 12",
            ]
        records += [
            (file_name, 2 * line_no, line) for line_no, line in enumerate(lines)
        ]
    return rng.sample(records, len(records))


def _make_decisions(rng: random.Random) -> list[tuple]:
    boundary_rows = [
        (1, "10", 49_250_000.0, "car", 1234.5, 0.1, 1),
        (1, "11", 750_000.0, "small_business", 99_999.999, 0.5, 1),
    ]
    no_capital_deployed_rows = [
        (2, "10", 5000.0, "car", 900.0, 0.05, 0),
        (3, "10", -1_234_567.9, None, -0.001, 1.0, 1),
        (4, "10", 0.0, "small_business", 0.125, 0.0, 1),
        (4, "not booked", 0.0, "car", None, 0.00125, 1),
    ]
    random_rows = [
        (
            run_id,
            loan_id,
            rng.choice([0.0, -250.0, *range(1000, 20_000, 1000)]),
            rng.choice(PURPOSES),
            rng.choice([None, -1000.0, 2000.0, round(rng.uniform(0, 9000), 2)]),
            rng.choice([0.07, 0.1, 0.29, rng.random() / 5]),
            rng.randrange(2),
        )
        for run_id, num_rows in {
            5: 120,
            6: 60,
            8: 30,
            9: 22,
            12: 18,
            13: 12,
            15: 5,
        }.items()
        for loan_id in rng.sample(LOAN_IDS, num_rows)
    ]
    hot_key_rows = [
        (run_id, "4", 100.0, "car", 10.0, 0.05, rng.randrange(2))
        for run_id in range(20, 140)
    ]
    return boundary_rows + no_capital_deployed_rows + random_rows + hot_key_rows


def _make_updates(rng: random.Random, sample_loan_id) -> list[dict]:
    updates = []
    for update_id in range(400):
        changed_at = datetime(2026, 3, 7) + timedelta(hours=rng.randrange(0, 96, 2))
        delay = timedelta(
            days=rng.choice([-1, 0, 1, 1, 40]), microseconds=rng.randrange(2)
        )
        record = make_raw_record(rng, sample_loan_id())
        update = {
            "update_id": update_id,
            "changed_at": None if rng.random() < 0.1 else changed_at,
            "received_at": changed_at + delay,
            **{name: record[name] for name in REQUIRED_COLUMNS},
        }
        updates += [update] * (200 if update_id == 5 else rng.choice([1, 1, 1, 2]))
    return rng.sample(updates, len(updates))
