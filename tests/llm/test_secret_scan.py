"""All credentials here are synthetic test data."""

import hashlib
import random
import re

import pytest

from creditloom.llm import queries
from creditloom.llm.secret_scan import (
    BASE_RULES,
    MASK,
    RULES,
    BlobLedger,
    SecretRule,
    redact_secrets,
)
from tests.llm.corpus import (
    to_sorted_tuples,
    make_documents_df,
    make_edge_case_rows,
    read_rows,
    with_clashing_columns,
)
from tests.support import get_physical_plan

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]
KEY = "AKIA" + "X" * 16
HEX = "0123456789abcdef" * 2


def reference_baseline_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in SECRET_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_spans_by_id(scanned_df) -> list[tuple]:
    return to_sorted_tuples(
        (r.doc_id, [(s.kind, s.start, s.end) for s in r.spans])
        for r in scanned_df.collect()
    )


@pytest.fixture
def ledger(spark, tmp_path) -> BlobLedger:
    return BlobLedger(spark, str(tmp_path / "ledger"))


def test_spans_match_reference_regex_search(spark, ledger):
    rng = random.Random(0)
    parts = [
        "Token",
        "secret",
        "API_KEY",
        "ſecret",
        *':= "😀',
        "AKIA",
        "X" * 6,
        HEX[:16],
    ]
    rows = [(doc_id, "".join(rng.choices(parts, k=40))) for doc_id in range(400)]
    rows += [
        *make_edge_case_rows(),
        (-1, "token: secret: longenough"),
        (-2, f"é {KEY} " * 20_000),
    ]
    scanned_df = ledger.scan(
        with_clashing_columns(make_documents_df(spark, rows)), rules=BASE_RULES
    )
    assert collect_spans_by_id(scanned_df) == to_sorted_tuples(
        (doc_id, reference_baseline_spans(text)) for doc_id, text in rows
    )
    assert "Python" not in get_physical_plan(scanned_df)


def test_scans_only_new_blob_rule_pairs(spark, ledger):
    def count_scanned_pairs() -> int:
        return sum(len(row.scanned) for row in ledger.entries().collect())

    history = [(1, f"{KEY} pin 1234"), (1, "removed"), (2, f"{KEY} pin 1234")]
    initial_spans = collect_spans_by_id(ledger.scan(make_documents_df(spark, history)))
    assert initial_spans == to_sorted_tuples(
        [(1, [("access", 0, 20)]), (1, []), (2, [("access", 0, 20)])]
    )
    assert (
        collect_spans_by_id(ledger.scan(make_documents_df(spark, history)))
        == initial_spans
    )
    assert count_scanned_pairs() == 2 * len(RULES)

    extended_df = make_documents_df(spark, [*history, (3, HEX)])
    ledger.scan(extended_df)
    assert count_scanned_pairs() == 3 * len(RULES)
    updated_rules = [
        SecretRule("access", r"pin \d+") if rule.kind == "access" else rule
        for rule in RULES
    ]
    assert (2, [("access", 21, 29)]) in collect_spans_by_id(
        ledger.scan(extended_df, rules=updated_rules)
    )
    assert count_scanned_pairs() == 3 * len(RULES) + 3


def test_redaction_masks_each_secret_and_preserves_other_text(spark, ledger):
    header = "-----BEGIN RSA PRIVATE KEY-----"
    cases = {
        f'😀 token = "{HEX}" and {KEY}': f'😀 token = "{MASK}" and {MASK}',
        f"password=x{HEX}y{KEY}. rest": f"password={MASK} rest",
        f"{HEX}{KEY}": MASK * 2,
        f"ghp_{'Z' * 36} xoxb-{'1' * 12}": f"{MASK} {MASK}",
        f"a eyJ{'x' * 9}.eyJ{'y' * 9}.{'z' * 9} b": f"a {MASK} b",
        "db://user:hunter2@host/db": f"db://user:{MASK}@host/db",
        f"{header}\n{'QUJD' * 10}\n-----END": f"{header}{MASK}-----END",
        "token=short http://host:8080/a@b": "token=short http://host:8080/a@b",
    }
    rows = [
        *make_edge_case_rows(),
        *((doc_id, text) for text in cases for doc_id in (1, 1, None)),
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    redacted_df = redact_secrets(docs_df, ledger)
    assert redacted_df.columns == docs_df.columns
    assert to_sorted_tuples(redacted_df.select("doc_id", "text")) == to_sorted_tuples(
        (doc_id, cases.get(text, text)) for doc_id, text in rows
    )


def test_empty_table(spark, ledger):
    assert redact_secrets(make_documents_df(spark, []), ledger).isEmpty()


def test_report_matches_reference_on_sample(spark, sample_dir):
    expected = []
    for doc_id, text in read_rows(sample_dir, "documents", "doc_id", "text"):
        spans = reference_baseline_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (
            sum(span[0] == kind for span in spans) for kind, *_ in SECRET_PATTERNS
        )
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert to_sorted_tuples(
        queries.document_secrets(spark, sample_dir)
    ) == to_sorted_tuples(expected)
