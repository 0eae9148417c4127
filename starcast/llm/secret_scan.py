"""Secret detection and redaction using a single deterministic finite automaton (DFA) for all rules.

One reverse scan over the bytes finds the match start offsets for every rule. A forward DFA then runs
from only those few offsets to find the match ends. No backtracking or shuffle is needed.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starcast.llm.arrays import to_list_array
from starcast.llm.automaton import SEPARATOR, Automaton
from starcast.llm.frames import with_arrow_columns
from starcast.llm.words import terminated_bytes

REDACTION = "[REDACTED]"

_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class SecretRule:
    """A rule that reports the non-overlapping, leftmost-longest matches of ``pattern`` that pass ``condition``.

    The pattern matches UTF-8 bytes and cannot use anchors, lookarounds, backreferences or lazy quantifiers.
    The condition can be any regex and must match at the start of the matched bytes. Put length checks in
    the condition, since counted repetitions across several patterns multiply the number of DFA states.
    """

    kind: str
    pattern: str
    condition: str = ""


# Credential assignments, cloud access key ids, and long hexadecimal keys.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""",
        r"""[^:=]*[:=][\x20"']*[^\x20"']{6}""",
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", r".{20}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Documented formats of widely used tokens and keys.
FORMAT_RULES = (
    SecretRule("github", r"(gh[oprsu]|github_pat)_[A-Za-z0-9_]+", r".{40}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]+", r".{20}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]+", r".{39}"),
    SecretRule("stripe", r"[rs]k_(live|test)_[A-Za-z0-9]+", r".{24}"),
    SecretRule(
        "jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", r".{30}"
    ),
    SecretRule("bearer", r"Bearer [A-Za-z0-9+/_.=-]+", r"(?=.*[0-9]).{27}"),
    SecretRule("url_login", r"[a-z]+://[^\s/:@]+:[^\s/@]+@"),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]+-----END [A-Z ]*KEY-----)?",
    ),
)
RULES = BASE_RULES + FORMAT_RULES


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of every finding in the full ``text``.

    Offsets are zero-based code point indices, end exclusive. Findings are sorted by start, then by rule,
    and findings from different rules may overlap. Null or empty text has no findings. Rows are scanned
    independently, so duplicates are preserved and empty input produces empty output.
    """
    schema = "secrets ARRAY<STRUCT<kind: STRING, start: LONG, end: LONG>>"
    return with_arrow_columns(
        docs, SecretScanner(rules).findings, schema, "text", slice_bytes=_SLICE_BYTES
    )


def redact_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Replace each finding in ``text`` with ``REDACTION``, merging overlapping findings. Nulls are preserved."""
    return with_arrow_columns(
        docs,
        SecretScanner(rules).redacted,
        "text STRING",
        "text",
        slice_bytes=_SLICE_BYTES,
    )


class SecretScanner:
    """Compiles secret rules and applies them to batches of texts."""

    def __init__(self, rules: Sequence[SecretRule]):
        patterns = [rule.pattern for rule in rules]
        self._kinds = pa.array([rule.kind for rule in rules], pa.string())
        self._conditions = [
            re.compile(rule.condition.encode(), re.DOTALL) for rule in rules
        ]
        self._starts = Automaton.finding_starts(patterns)
        self._ends = [
            _LongestMatcher(Automaton.matching([pattern])) for pattern in patterns
        ]

    def findings(self, texts: pa.Array) -> tuple[pa.ListArray]:
        data, offsets = terminated_bytes(texts, SEPARATOR)
        starts, rule_ids, ends = (
            np.array(sorted(self._matches(data.tobytes())), np.int64).reshape(-1, 3).T
        )
        text_starts = offsets[np.searchsorted(offsets, starts, "right") - 1]
        continuations = np.flatnonzero((data & 0xC0) == 0x80)
        text_start, start, end = (
            pos - np.searchsorted(continuations, pos)
            for pos in (text_starts, starts, ends)
        )
        columns = [self._kinds.take(rule_ids), start - text_start, end - text_start]
        spans = pa.StructArray.from_arrays(columns, ["kind", "start", "end"])
        return (to_list_array(spans, np.searchsorted(starts, offsets)),)

    def redacted(self, texts: pa.Array) -> tuple[pa.Array]:
        (findings,) = self.findings(texts)
        matched_rows = np.flatnonzero(findings.value_lengths())
        redacted_texts = [
            _redact(texts[row].as_py(), findings[row].as_py()) for row in matched_rows
        ]
        indices = np.arange(len(texts))
        indices[matched_rows] = len(texts) + np.arange(len(matched_rows))
        return (
            pa.concat_arrays([texts, pa.array(redacted_texts, texts.type)]).take(
                indices
            ),
        )

    def _matches(self, data: bytes) -> Iterator[tuple[int, int, int]]:
        """Yield ``(start, rule_id, end)`` for each finding, using byte offsets."""
        positions, rule_masks = self._starts.scan(data[::-1])
        positions = len(data) - 1 - positions[::-1]
        rule_masks = rule_masks[::-1]
        for rule_id, (matcher, condition) in enumerate(
            zip(self._ends, self._conditions)
        ):
            end = 0
            for start in positions[rule_masks >> rule_id & 1 == 1].tolist():
                if start >= end:
                    end = matcher.end(data, start)
                    if condition.match(data[start:end]):
                        yield start, rule_id, end


class _LongestMatcher:
    def __init__(self, automaton: Automaton):
        self._classes = automaton.classes
        self._start = automaton.start
        self._transitions = automaton.transitions.tolist()
        self._accepts = automaton.accepts.tolist()
        self._can_accept = automaton.prospects().tolist()

    def end(self, data: bytes, position: int) -> int:
        """Return the end offset of the longest match at ``position``. ``data`` must end with the separator."""
        state, end = self._start, position
        while self._can_accept[state]:
            state = self._transitions[state][self._classes[data[position]]]
            position += 1
            if self._accepts[state]:
                end = position
        return end


def _redact(text: str, findings: list[dict]) -> str:
    parts, cursor = [], 0
    for finding in findings:
        if finding["start"] >= cursor:
            parts += [text[cursor : finding["start"]], REDACTION]
        cursor = max(cursor, finding["end"])
    return "".join(parts) + text[cursor:]
