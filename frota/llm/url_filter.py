"""Classify URLs using allow/block rules and weighted keywords, without reading page content."""

from collections.abc import Mapping, Sequence
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frota.llm.batches import broadcast_lazy_model, sanitize_utf8, with_batch_columns
from frota.llm.columns import lower_ascii

ALLOW, BLOCK = "allow", "block"

# Terms from adult, gambling, drug and piracy sites that almost never appear in benign URLs.
STRICT_TERMS = tuple(
    "camgirl cialis hentai keygen onlinecasino porn porno sportsbook viagra warez xxx".split()
)

# Terms common on those sites, link farms and ad trackers, but harmless on their own.
SOFT_TERMS = tuple(
    """ads adult bet bets betting bonus casino cheap crack dating escort farm free hot jackpot loans
    nude payday pharmacy pills poker replica roulette sex slots spam torrent track webcam win
    """.split()
)


class _TermMatcher:
    """An Aho-Corasick automaton that finds all terms in a single pass over a URL."""

    def __init__(self, terms: frozenset[str]):
        self._automaton = ahocorasick.Automaton()
        for term in terms:
            self._automaton.add_word(term, term)
        self._automaton.make_automaton()

    def terms_in(self, url: str) -> set[str]:
        if not len(self._automaton):
            return set()
        text = f" {unquote(url).lower()} "
        return {
            term
            for end_index, term in self._automaton.iter(text)
            if not text[end_index - len(term)].isalpha()
            and not text[end_index + 1].isalpha()
        }


def _match_longest_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    def matches_rule(rule: str) -> Column:
        domain, slash, path_prefix = rule.partition("/")
        in_domain = (host == domain.lower()) | host.endswith(f".{domain.lower()}")
        return in_domain & path.startswith(slash + path_prefix)

    longest_first = sorted(
        rules, key=lambda rule: (-len(rule), -len(rule.partition("/")[0]))
    )
    match_exprs = [F.when(matches_rule(rule), rule) for rule in longest_first]
    return F.coalesce(*match_exprs, F.lit(None).cast("string"))


def classify_urls(
    pages: DataFrame,
    rules: Mapping[str, str] | None = None,
    *,
    strict_terms: Sequence[str] = STRICT_TERMS,
    soft_terms: Sequence[str] = SOFT_TERMS,
    soft_limit: int = 2,
    url_column: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``strict_hits``, ``soft_hits``, ``weight``, ``rule`` and ``verdict``.

    ``rules`` maps a host and path prefix, such as ``example.net/en/``, to ``allow`` or ``block``.
    A rule matches URLs with that path prefix on the host or its subdomains. The longest matching
    rule takes precedence, with ties broken by the longer host.

    If no rule matches, keyword weights determine the verdict. A term counts once if it appears in
    the lowercased, percent-decoded URL with no adjacent letters, so ``sex`` does not match
    ``essex``. Strict terms have weight 1 and soft terms ``1 / soft_limit``. A total weight of at
    least 1 blocks the URL.

    The host follows the first ``://`` and ends at ``/``, ``?`` or ``#``; the path then ends at
    ``?`` or ``#``. Without ``://`` both are empty. Null or empty URLs also match no terms and are
    allowed. Each row, including duplicates, is classified independently on its full URL without a
    shuffle. Empty input returns an empty DataFrame. Existing columns are preserved unless they
    share a name with an output column.
    """
    rules = rules or {}
    if invalid_verdicts := set(rules.values()) - {ALLOW, BLOCK}:
        raise ValueError(
            f"a rule must say {ALLOW} or {BLOCK}, not {sorted(invalid_verdicts)}"
        )
    if soft_limit < 1:
        raise ValueError("soft_limit must be at least 1")
    strict = frozenset(term.strip().lower() for term in strict_terms)
    soft = frozenset(term.strip().lower() for term in soft_terms) - strict
    get_matcher = broadcast_lazy_model(pages.sparkSession, _TermMatcher, strict | soft)

    def match_terms(urls: pa.Array) -> list:
        matches = [get_matcher().terms_in(url) for url in urls.to_pylist()]
        return [
            [sorted(terms & term_set) for terms in matches]
            for term_set in (strict, soft)
        ]

    url, pattern = sanitize_utf8(url_column), r"://([^/?#]*)([^?#]*)"
    host = lower_ascii(F.regexp_extract(url, pattern, 1))
    path = F.regexp_extract(url, pattern, 2)
    with_hits = with_batch_columns(
        pages, url, match_terms, "strict_hits array<string>, soft_hits array<string>"
    )
    parsed = with_hits.withColumns({"host": host, "path": path})
    weight = F.size("strict_hits") + F.size("soft_hits") / soft_limit
    rule = _match_longest_rule(F.col("host"), F.col("path"), rules)
    block_rules = [name for name, verdict in rules.items() if verdict == BLOCK]
    is_blocked = F.nvl2("rule", F.col("rule").isin(block_rules), F.col("weight") >= 1)
    scored = parsed.withColumns({"weight": weight, "rule": rule})
    return scored.withColumn("verdict", F.when(is_blocked, BLOCK).otherwise(ALLOW))
