"""Test strong matches against reference regexes, and the linking of weak matches. All credentials are fake."""

import random
import re
from hashlib import sha256

import pytest

from ridelake.llm import credentials, queries
from tests.llm.support import EDGE_CASE_ROWS, corpus, sort_rows
from tests.support import get_physical_plan

ACCESS_KEY_ID = "AKIA" + "X" * 16
FAKE_SECRET = "Zz9" * 14
CONFIG_TEXT = "retries=3\n" * 100

LINKING_CASES = {
    "user=ann": [],
    "pwd=abc": [],
    "user=ann host=db.example.org": [],
    f"see https://example.org/{FAKE_SECRET}": [],
    "bypass=1 user=ann": [],
    "user=ann pwd=abc": ["user=ann", "pwd=abc"],
    "é🙂 DB_USER: 'ann'\nDB_PASS: 'x!'\n10.0.0.1:5432": [
        "USER: 'ann",
        "PASS: 'x!",
        "10.0.0.1:5432",
    ],
    "postgres://ann:abc@db.example.org:5432/shop": [
        "ann",
        "abc",
        "db.example.org:5432/shop",
    ],
    f"{ACCESS_KEY_ID},{FAKE_SECRET}": [ACCESS_KEY_ID, FAKE_SECRET],
    "login=ann password=abcdefg": ["login=ann", "password=abcdefg"],
    "user=ann\n\npwd=abc": [],
    "user=ann\r\n[other]\r\npwd=abc": [],
    "user=ann\n---\npwd=abc\nlogin=bob": ["pwd=abc", "login=bob"],
    f"user=ann{' ' * 200}pwd=abc": ["user=ann", "pwd=abc"],
    f"user=ann {' ' * 200}pwd=abc": ["user=ann", "pwd=abc"],
    f"user=ann\n{CONFIG_TEXT}pwd=abc": ["user=ann", "pwd=abc"],
    f"pwd=abc\n{CONFIG_TEXT}host=db.example.org": ["pwd=abc", "host=db.example.org"],
    f"user=ann\n{CONFIG_TEXT}[other]\n{CONFIG_TEXT}pwd=abc": [],
}


def find_reference_matches(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    return {
        "assign": [
            match
            for match in re.finditer(assignment_pattern, text, re.ASCII | re.IGNORECASE)
            if len(match[2]) >= 6
        ],
        "access": [
            match for match in re.finditer("AKIA[A-Z0-9]+", text) if len(match[0]) >= 20
        ],
        "hex": [
            match for match in re.finditer("[0-9a-f]+", text) if len(match[0]) >= 24
        ],
    }


@pytest.fixture(scope="module")
def linked(spark):
    rows = (
        corpus(spark, enumerate(LINKING_CASES), partitions=1)
        .select("text", credentials.secret_spans("text"))
        .collect()
    )
    return {
        text: [text[span.start : span.end] for span in spans] for text, spans in rows
    }


@pytest.mark.parametrize("text", LINKING_CASES)
def test_weak_matches_require_complementary_match_in_same_scope(linked, text):
    assert linked[text] == LINKING_CASES[text]


def test_secret_findings_query_reports_all_strong_matches(spark, tmp_path):
    fragments = [
        "token",
        "PassWord",
        "ſecret",
        "api_Key",
        "=",
        " : ",
        '"',
        "abc",
        "AKIA",
        "0123456789",
        "é🙂",
        "\n",
    ]
    fragments.append(" user=a ")
    rng = random.Random(0)
    rows = EDGE_CASE_ROWS + [
        (n, "".join(rng.choices(fragments, k=150))) for n in range(100, 400)
    ]
    corpus(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result = queries.secret_findings(spark, str(tmp_path))
    assert (
        "Exchange" not in get_physical_plan(result)
        and get_physical_plan(result).count("EvalPython") == 1
    )

    actual, expected = result.collect(), []
    spans_by_doc_id = {row.doc_id: row.spans.split(",") for row in actual}
    for doc_id, text in rows:
        reference = find_reference_matches(text or "")
        matches = [
            (kind, *match.span())
            for kind, kind_matches in reference.items()
            for match in kind_matches
        ]
        spans = [
            ":".join(map(str, span))
            for span in sorted(matches, key=lambda span: span[1])
        ]
        assert set(spans) <= set(spans_by_doc_id[doc_id])
        expected.append(
            (
                doc_id,
                *map(len, reference.values()),
                sha256(",".join(spans).encode()).hexdigest(),
            )
        )
    assert sort_rows(row[:5] for row in actual) == sort_rows(expected)
    assert all(sum(row[column] for row in expected) for column in (1, 2, 3))


def test_redaction_masks_overlapping_spans_once(spark):
    docs = corpus(
        spark,
        [(1, f"🙂 token={'a' * 30} and {ACCESS_KEY_ID}."), (2, "clean"), (3, None)],
    )
    spans_df = docs.select(
        "doc_id", "text", credentials.secret_spans("text").alias("spans")
    )
    redacted = dict(
        spans_df.select("doc_id", credentials.redact("text", "spans")).collect()
    )
    assert redacted == {1: "🙂 [SECRET] and [SECRET].", 2: "clean", 3: ""}


def test_redaction_handles_long_text_with_many_secrets(spark):
    docs = corpus(
        spark,
        [(1, "clean"), (2, f"é {ACCESS_KEY_ID} " * 100_000), (3, f"{ACCESS_KEY_ID}!")],
        partitions=1,
    )
    redacted = dict(
        docs.select(
            "doc_id", credentials.redact("text", credentials.secret_spans("text"))
        ).collect()
    )
    assert redacted == {1: "clean", 2: "é [SECRET] " * 100_000, 3: "[SECRET]!"}


def test_secret_spans_handles_many_matches_in_one_scope_and_empty_input(spark):
    (spans,) = (
        corpus(spark, [(1, "user=a pwd=b " * 20_000)])
        .select(credentials.secret_spans("text"))
        .first()
    )
    assert len(spans) == 40_000
    assert corpus(spark, []).select(credentials.secret_spans("text")).collect() == []
