import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quadrant.llm import queries
from quadrant.llm.automaton import compile_patterns
from quadrant.llm.secret_scan import BASE_RULES, find_secrets, redact_secrets
from tests.compare import assert_rows_equal, to_rows, run_sql
from tests.llm.texts import EDGE_CASE_DOCUMENTS, documents

ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
REFERENCE_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
PATTERN_SOURCES = [
    rb"ab*c",
    rb"(a|bc)+d?",
    rb"[^a]{2,3}d",
    rb"(?:a?b){2}",
    rb"c.{3,}?a",
    rb"d(|a)\x62",
]
PATTERNS = [re.compile(source) for source in PATTERN_SOURCES]
AUTOMATON = compile_patterns(PATTERNS)
RUNS = st.tuples(st.sampled_from("abcd\né"), st.sampled_from([1, 1, 2, 300]))


def reference_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def spans_by_row(df) -> list[list[tuple]]:
    return [
        [tuple(span.values()) for span in row[0]]
        for row in to_rows(df.select("secrets"))
    ]


@settings(deadline=None)
@given(st.lists(RUNS, max_size=12))
def test_automaton_match_starts_agree_with_regex(runs):
    data = "".join(character * n for character, n in runs).encode()
    match_masks = (
        (
            pos,
            sum(
                bool(pattern.match(data, pos)) << n
                for n, pattern in enumerate(PATTERNS)
            ),
        )
        for pos in range(len(data))
    )
    assert list(zip(*AUTOMATON.match_starts(data))) == [
        pair for pair in match_masks if pair[1]
    ]


def test_equivalent_patterns_compile_to_same_size_automata():
    sizes = {
        len(compile_patterns([re.compile(p)]).transitions)
        for p in (b"ab+", b"ab|abb|abbb*")
    }
    assert len(sizes) == 1


@pytest.mark.parametrize(
    "pattern", [rb"^a", rb"a\b", rb"a(?=b)", rb"(a)\1", rb"a*", rb"a++b"]
)
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError, match="cannot be part"):
        compile_patterns([re.compile(pattern)])


def test_base_rules_match_reference_regexes(spark):
    # Fake credential fragments, concatenated at random.
    parts = [
        "token",
        "PassWd",
        "api_Key",
        "toKen",
        "=",
        ":",
        " ",
        '"',
        "é😀",
        "AKIA",
        "X9" * 4,
    ]
    parts += ["0a1b2c", "1234" * 3, "ſecret", "\n"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(1500)]
    texts += ["token:token: abcdefg", "secret = " + "f" * 300_000, "token", "=abcdefg"]
    rows = [*EDGE_CASE_DOCUMENTS, *enumerate(texts)]
    result_df = find_secrets(documents(spark, rows, "secrets"), BASE_RULES)
    assert spans_by_row(result_df) == [reference_spans(text) for _, text in rows]
    assert find_secrets(documents(spark, [])).isEmpty()


def test_detects_known_formats_and_ignores_prose(spark):
    # Fake credentials for testing only.
    examples = {
        "github": "ghp_" + "Z" * 36,
        "slack": "xoxb-" + "Z-" * 12,
        "google": "AIza" + "Z" * 35,
        "stripe": "sk_live_" + "Z" * 24,
        "jwt": ".".join(["eyJ" + "Z" * 12] * 3),
        "bearer": "Bearer " + "Z" * 32,
        "url_login": "://nobody:madeup@",
        "private_key": "-----BEGIN PRIVATE KEY-----\nZZZZ\n-----END PRIVATE KEY-----",
    }
    texts = [f"é {text} end" for text in examples.values()] + [
        "The Bearer of a secret: no token."
    ]
    expected = [[(kind, 2, 2 + len(text))] for kind, text in examples.items()]
    assert spans_by_row(find_secrets(documents(spark, list(enumerate(texts))))) == [
        *expected,
        [],
    ]


def test_redaction_replaces_overlapping_spans_once(spark):
    # Fake credentials for testing only.
    rows = [
        (1, f"é token = {'ab' * 12} ü {'0' * 24}."),
        (2, "clean"),
        (3, None),
        (4, ""),
    ]
    redacted_df = redact_secrets(documents(spark, rows, "redacted"), placeholder="#")
    assert_rows_equal(
        redacted_df, [(1, "é # ü #.", "extra"), *((*row, "extra") for row in rows[1:])]
    )


def test_document_secrets_query_summarizes_spans(spark, larger_tables):
    expected = []
    for doc_id, text in to_rows(
        run_sql("SELECT doc_id, text FROM documents", larger_tables)
    ):
        spans = reference_spans(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert_rows_equal(queries.document_secrets(spark, larger_tables), expected)
