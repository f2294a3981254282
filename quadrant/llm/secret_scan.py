"""Detection and redaction of credentials in text."""

import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from quadrant.llm.automaton import SEPARATOR, compile_patterns
from quadrant.llm.batches import map_texts, sizes_to_offsets

PLACEHOLDER = "[REDACTED]"
SCAN_SCHEMA = (
    "secrets array<struct<kind: string, start: bigint, end: bigint>>, redacted string"
)


class SecretRule(NamedTuple):
    """A regex over UTF-8 bytes whose capture ``group`` must match at least ``min_length`` bytes."""

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0
    ignore_case: bool = False


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
        group=2,
        ignore_case=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Publicly documented formats for tokens, keys, and credentials in URLs and headers.
FORMAT_RULES = (
    SecretRule("github", r"(gh[pousr]|github_pat)_[A-Za-z0-9_]+", min_length=40),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]+", min_length=24),
    SecretRule("google", r"AIza[A-Za-z0-9_-]+", min_length=39),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]+", min_length=32),
    SecretRule(
        "jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", min_length=36
    ),
    SecretRule("bearer", r"Bearer +([A-Za-z0-9._~+/=-]+)", min_length=32, group=1),
    SecretRule(
        "url_login", r"://[A-Za-z0-9._~%-]+:([^\s:/@]+)@", min_length=4, group=1
    ),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([\r\n]+[A-Za-z0-9+/=]+)*"
        r"([\r\n]+-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
)
DEFAULT_RULES = (*BASE_RULES, *FORMAT_RULES)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Add a ``secrets`` column with the ``(kind, start, end)`` of every match in the full text.

    Each rule's matches are leftmost and non-overlapping. A match that is too short is discarded but
    still consumes its span. Spans are end-exclusive code point offsets, sorted by start, then rule.

    Null and empty texts have no matches. Duplicate rows are preserved, empty input produces empty
    output, and an existing ``secrets`` column is replaced.
    """
    return docs.withColumn("secrets", _Scanner(rules).scan(text_column)["secrets"])


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    placeholder: str = PLACEHOLDER,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Replace each ``find_secrets`` match with ``placeholder``, merging overlapping spans.

    All rows and columns are preserved. Null texts and texts without secrets are unchanged.
    """
    redacted = _Scanner(rules, placeholder).scan(text_column)["redacted"]
    return docs.withColumn(text_column, F.coalesce(redacted, text_column))


class _Finding(NamedTuple):
    start: int
    rule: int
    end: int


class _Scanner:
    """Finds match starts in one automaton pass, then applies each rule's regex to find the ends."""

    def __init__(self, rules: Sequence[SecretRule], placeholder: str | None = None):
        self._rules = list(rules)
        self._placeholder = placeholder
        self._patterns = [
            re.compile(rule.pattern.encode(), re.IGNORECASE if rule.ignore_case else 0)
            for rule in rules
        ]
        self._automaton = compile_patterns(self._patterns)
        self._result_type = to_arrow_type(StructType.fromDDL(SCAN_SCHEMA))

    def scan(self, text_column: str) -> Column:
        return map_texts(text_column, lambda: self._scan_texts, SCAN_SCHEMA)

    def _scan_texts(self, texts: list[bytes]) -> pa.Array:
        findings_by_text: list[list[_Finding]] = [[] for _ in texts]
        for text_index, finding in self._find(texts):
            findings_by_text[text_index].append(finding)
        results = [
            self._describe(text, sorted(findings)) if findings else ([], None)
            for text, findings in zip(texts, findings_by_text)
        ]
        return pa.array(results, self._result_type)

    def _find(self, texts: list[bytes]) -> Iterator[tuple[int, _Finding]]:
        data = SEPARATOR.join(texts)
        offsets = sizes_to_offsets([len(text) + 1 for text in texts]).tolist()
        positions, rule_masks = self._automaton.match_starts(data)
        for rule_index, (rule, pattern) in enumerate(zip(self._rules, self._patterns)):
            starts = positions[rule_masks >> rule_index & 1 == 1]
            while len(starts):
                text_index = bisect_right(offsets, starts[0]) - 1
                match = pattern.match(data, starts[0], offsets[text_index + 1] - 1)
                if len(match[rule.group] or b"") >= rule.min_length:
                    start, end = (
                        position - offsets[text_index] for position in match.span()
                    )
                    yield text_index, _Finding(start, rule_index, end)
                starts = starts[np.searchsorted(starts, match.end()) :]

    def _describe(
        self, text: bytes, findings: list[_Finding]
    ) -> tuple[list[tuple], str | None]:
        char_offsets = sizes_to_offsets(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)
        spans = [
            (
                self._rules[rule_index].kind,
                int(char_offsets[start]),
                int(char_offsets[end]),
            )
            for start, rule_index, end in findings
        ]
        if self._placeholder is None:
            return spans, None
        decoded, segments, cursor = text.decode(), [], 0
        for _, start, end in spans:
            if start >= cursor:
                segments.append(decoded[cursor:start])
            cursor = max(cursor, end)
        return spans, self._placeholder.join([*segments, decoded[cursor:]])
