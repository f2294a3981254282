"""Allow or block pages by URL using site rules, falling back to weighted keyword matching."""

import string
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrant.llm.batches import TextKernel, map_texts

ALLOW, BLOCK = "allow", "block"
MAX_RULES = 1_000_000


class SiteRule(NamedTuple):
    """An allow or block rule for ``host`` and its subdomains, matching ``path`` as a prefix."""

    verdict: str
    host: str
    path: str = ""


class UrlVocabulary(NamedTuple):
    """Blocklist terms. One strict term or ``soft_limit`` distinct soft terms block a URL."""

    strict: tuple[str, ...]
    soft: tuple[str, ...]
    soft_limit: int = 2


# Terms found in URLs of adult, gambling, spam and piracy sites. Soft terms also have benign uses.
STRICT_TERMS = (
    "camgirl camgirls cialis hentai keygen porn porno sexcam viagra warez xxx"
)
SOFT_TERMS = """
    adult bet betting bonus casino cheap crack erotic escort fetish free hot jackpot loans lottery
    naked nude payday pills poker replica roulette sex sexy slots torrent webcam win
"""
DEFAULT_VOCABULARY = UrlVocabulary(
    tuple(STRICT_TERMS.split()), tuple(SOFT_TERMS.split())
)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[SiteRule] = (),
    vocabulary: UrlVocabulary = DEFAULT_VOCABULARY,
    *,
    url_column: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``n_strict`` and ``n_soft`` to every page.

    The host extends from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased.
    The path continues to the next ``?`` or ``#``. The longest matching rule applies, with ties
    broken by longer host, then block over allow. If no rule matches, ``rule`` is null and the
    verdict comes from the vocabulary. Terms are matched case-insensitively against the full
    percent-decoded URL and must not be adjacent to a letter. ``n_strict`` and ``n_soft`` count the
    distinct matched terms.

    A URL that is null or lacks ``://`` has an empty host and path, and null URLs are allowed.
    Duplicate rows are preserved, empty input gives empty output, and existing columns with the
    same names are overwritten. There is no shuffle, so a hot host causes no skew.
    """
    if len(rules) > MAX_RULES:
        raise ValueError(f"at most {MAX_RULES} rules can be sent to every executor")
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict is {ALLOW!r} or {BLOCK!r}")
    url = F.coalesce(url_column, F.lit(""))
    host, path = (
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    matched_rule = _match_longest_rule(pages, rules, host, path)
    term_counts = map_texts(
        url, lambda: _make_term_counter(vocabulary), "n_strict int, n_soft int"
    )
    score = term_counts["n_strict"] * vocabulary.soft_limit + term_counts["n_soft"]
    term_verdict = F.when(score >= vocabulary.soft_limit, BLOCK).otherwise(ALLOW)
    return pages.withColumns(
        {
            "host": host,
            "path": path,
            "rule": matched_rule["rule"],
            "verdict": F.coalesce(matched_rule["verdict"], term_verdict),
            "n_strict": term_counts["n_strict"],
            "n_soft": term_counts["n_soft"],
        }
    )


def _match_longest_rule(
    pages: DataFrame, rules: Sequence[SiteRule], host: Column, path: Column
) -> Column:
    rules_by_host: dict[str, list[tuple[str, str]]] = {}
    for rule in rules:
        rules_by_host.setdefault(rule.host.lower(), []).append(
            (rule.path, rule.verdict)
        )
    max_labels = max((name.count(".") + 1 for name in rules_by_host), default=0)
    rules_bc = pages.sparkSession.sparkContext.broadcast(rules_by_host)

    def find_longest_match(host: str, path: str) -> tuple[str, str] | None:
        labels = host.rsplit(".", max_labels)
        candidates = [
            (len(domain) + len(prefix), len(domain), domain + prefix, verdict)
            for domain in (".".join(labels[start:]) for start in range(len(labels)))
            for prefix, verdict in rules_bc.value.get(domain, ())
            if path.startswith(prefix)
        ]
        return max(candidates)[2:] if candidates else None

    def match_rules(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        matches = list(map(find_longest_match, hosts.to_pylist(), paths.to_pylist()))
        return pa.array(
            matches, pa.struct({"rule": pa.string(), "verdict": pa.string()})
        )

    return F.arrow_udf(match_rules, "rule string, verdict string")(host, path)


def _make_term_counter(vocabulary: UrlVocabulary) -> TextKernel:
    strict_terms = {term.lower() for term in vocabulary.strict}
    automaton = ahocorasick.Automaton()
    for term in strict_terms.union(map(str.lower, vocabulary.soft)):
        automaton.add_word(term, term)
    automaton.make_automaton()

    def count_terms(url: bytes) -> tuple[int, int]:
        text = f" {unquote(url.decode()).lower()} "
        matched_terms = {
            term
            for end, term in (automaton.iter(text) if len(automaton) else ())
            if not text[end - len(term)].isalpha() and not text[end + 1].isalpha()
        }
        return len(matched_terms & strict_terms), len(matched_terms - strict_terms)

    result_type = pa.struct({"n_strict": pa.int32(), "n_soft": pa.int32()})
    return lambda urls: pa.array([count_terms(url) for url in urls], result_type)
