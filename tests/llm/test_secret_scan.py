"""Tests for secret scanning and redaction. All credentials are fake."""

import re

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from starcast.llm.automaton import Automaton
from starcast.llm.secret_scan import (
    BASE_RULES,
    RULES,
    SecretRule,
    SecretScanner,
    find_secrets,
    redact_secrets,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import create_texts_df, add_colliding_columns

TEXT_FRAGMENTS = [
    "token",
    "Api_Key",
    "apikey",
    "PASSWD",
    "secret",
    "=",
    ":",
    " ",
    '"',
    "'",
    "abc",
    "x.Y",
    "AKIA",
    "QRST1234",
]
TEXT_FRAGMENTS += ["0123456789ab", "é", "😀", "\n", "\u212a", " " * 130, "f" * 130]


@pytest.fixture(scope="module")
def scanner():
    return SecretScanner(RULES)


def collect_findings(scanner, *texts):
    (findings,) = scanner.findings(pa.array(texts, pa.string()))
    return [
        [tuple(finding.values()) for finding in row] for row in findings.to_pylist()
    ]


def by_backtracking(text):
    assignment = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    findings = [
        ("assign", *match.span())
        for match in re.finditer(assignment, text)
        if len(match[2]) >= 6
    ]
    findings += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    findings += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(findings, key=lambda finding: finding[1])


@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
        min_size=1,
        max_size=20,
    )
)
def test_base_findings_match_backtracking_regex_engine(scanner, texts):
    kinds = {rule.kind for rule in BASE_RULES}
    actual = [
        [finding for finding in row if finding[0] in kinds]
        for row in collect_findings(scanner, *texts)
    ]
    assert actual == list(map(by_backtracking, texts))


def test_match_failing_validation_still_consumes_input(scanner):
    assert collect_findings(
        scanner, "password=token: abcdefgh", "é token: abcdefgh"
    ) == [[], [("assign", 2, 17)]]


@pytest.mark.parametrize(
    ("kind", "secret"),
    [
        ("github", "ghp_" + "Z" * 36),
        ("slack", "xoxb-" + "Z" * 20),
        ("google", "AIza" + "Z" * 35),
        ("stripe", "sk_test_" + "Z" * 24),
        ("jwt", ".".join(["eyJ" + "Z" * 10] * 3)),
        ("bearer", "Bearer " + "Z9" * 12),
        ("url_login", "postgres://nobody:nothing@"),
        (
            "private_key",
            "-----BEGIN FAKE PRIVATE KEY-----\n"
            + "ZZZZ\n" * 300
            + "-----END FAKE PRIVATE KEY-----",
        ),
    ],
)
def test_detects_known_secret_formats(scanner, kind, secret):
    assert collect_findings(scanner, f"see ({secret}) here") == [
        [(kind, 5, 5 + len(secret))]
    ]


@pytest.mark.parametrize(
    "pattern",
    ["(ab|a)*c", "a{2,4}b?", "(a?b+){2,}c", "[^a]c.", r"(?i:A)\w[^bc]+", "(a*|b)+c"],
)
@given(text=st.text("abc", max_size=12))
def test_automaton_finds_exact_match_start_positions(pattern, text):
    positions, _ = Automaton.finding_starts([pattern]).scan(f"{text}\n".encode()[::-1])
    starts = [
        start
        for start in range(len(text))
        if re.compile(pattern).match(f"{text}\n", start)
    ]
    assert sorted(len(text) - positions) == starts


def test_equivalent_patterns_minimise_to_same_state_count():
    state_counts = {
        len(Automaton.matching([pattern]).accepts)
        for pattern in ("(a|b)*abb", "(a*b*)*ab{2}", "[ab]*a(bb|bb)")
    }
    assert state_counts == {5}


@pytest.mark.parametrize("pattern", [r"\bkey", "(a)\\1", "a*?b", "(?=a)b", "a*"])
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        SecretScanner([SecretRule("odd", pattern)])


def test_handles_edge_case_rows(spark):
    half_secret = "0123456789ab"
    rows = [
        (1, None),
        (2, ""),
        (3, half_secret),
        (3, half_secret),
        (None, "😀" * 700_000 + half_secret * 2),
    ]
    docs_df = add_colliding_columns(create_texts_df(spark, rows), "secrets")
    findings_df = find_secrets(docs_df, BASE_RULES)
    assert findings_df.columns == docs_df.columns
    expected = [
        (1, []),
        (2, []),
        (3, []),
        (3, []),
        (None, [{"kind": "hex", "start": 700_000, "end": 700_024}]),
    ]
    assert_same_rows(findings_df.select("doc_id", "secrets"), expected)
    assert find_secrets(create_texts_df(spark, []), BASE_RULES).collect() == []


def test_redaction_merges_overlaps_and_preserves_other_text(spark):
    rows = [
        (1, f"é token={'a' * 30}, then {'b' * 24}."),
        (2, None),
        (3, "a secret garden"),
        (4, ""),
    ]
    expected = [(1, "é [REDACTED], then [REDACTED]."), *rows[1:]]
    assert_same_rows(redact_secrets(create_texts_df(spark, rows), BASE_RULES), expected)
