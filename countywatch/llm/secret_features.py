"""Feature expressions that distinguish real credentials from false positives.

A finding is a ``candidate``, the text ``before`` and ``after`` it, and its document's ``path``.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    greatest,
    left,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    right,
    substring_index,
    translate,
)

# Common English words and subwords, plus terms often found in code and placeholders.
DICTIONARY = """
    able access account add admin all and api app ation auth base ble build cache call change check
    class client code com con config content control count create data default dummy element ent
    env error event example factory field file for form from get group hand here home http image
    index info ing input inter item java key lib line list load local log main manage map ment
    message model name ness net new node not number object option order org out page pass path per
    place port pre private pro public read redacted request resource response result sample script
    secret select server service session set sha size src start state store string system table
    ter test text that the this time tion token type update url user util value ver view with word
    write xxx your
""".split()
CREDENTIAL_WORDS = (
    "apikey",
    "auth",
    "authorization",
    "bearer",
    "credential",
    "key",
    "passphrase",
    "passwd",
    "password",
    "pwd",
    "secret",
    "token",
)
BENIGN_WORDS = (
    "checksum",
    "commit",
    "digest",
    "dummy",
    "etag",
    "example",
    "fake",
    "hash",
    "id",
    "md",
    "placeholder",
    "public",
    "revision",
    "sha",
    "uuid",
)
SENSITIVE_PATH_WORDS = (
    "config",
    "credentials",
    "deploy",
    "env",
    "prod",
    "secrets",
    "settings",
)
BENIGN_PATH_WORDS = (
    "docs",
    "example",
    "examples",
    "fixtures",
    "lock",
    "mock",
    "test",
    "tests",
)
URL_USER_PATTERN = r"://[\w.-]+:"
TRAILING_FILLER_PATTERN = r"(\W+is)?\W*\z"

# Token prefixes of widely used services.
ISSUER_PREFIXES = (
    "AIza",
    "AKIA",
    "ASIA",
    "eyJ",
    "gho_",
    "ghp_",
    "github_pat_",
    "glpat-",
    "hf_",
    "npm_",
    "sk-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)


def build_finding_features() -> dict[str, Column]:
    """Return the feature columns keyed by name. Null inputs are treated as empty strings."""
    candidate, before, after, path = (
        coalesce(name, lit("")) for name in ("candidate", "before", "after", "path")
    )
    length = greatest(F.length(candidate), lit(1))

    def match_ratio(pattern: str) -> Column:
        return regexp_count(candidate, lit(pattern)) / length

    def char_ratio(characters: str) -> Column:
        return 1 - F.length(translate(candidate, characters, "")) / length

    unmatched_chars = F.length(
        regexp_replace(lower(candidate), _regex_alternation(DICTIONARY), "")
    )
    # Match benign words on the candidate's line only; other lines belong to other settings.
    line_before = substring_index(before, "\n", -1)
    line_after = substring_index(after, "\n", 1)
    features = {
        "length": F.length(candidate),
        "class_transitions": match_ratio("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"),
        "same_transitions": match_ratio(r"(.)(?=\1)"),
        "digit_share": char_ratio(string.digits),
        "upper_share": char_ratio(string.ascii_uppercase),
        "hex_share": char_ratio(string.hexdigits),
        "dictionary_coverage": 1 - unmatched_chars / length,
        "issuer_prefix": candidate.rlike(f"^({_regex_alternation(ISSUER_PREFIXES)})"),
        "sensitive_path": _contains_any_word(path, SENSITIVE_PATH_WORDS),
        "harmless_path": _contains_any_word(path, BENIGN_PATH_WORDS),
        "credential_before": before.rlike(
            rf"(?i)({_regex_alternation(CREDENTIAL_WORDS)}|{URL_USER_PATTERN}){TRAILING_FILLER_PATTERN}"
        ),
        "harmless_before": _contains_any_word(
            right(line_before, lit(20)), BENIGN_WORDS
        ),
        "harmless_after": _contains_any_word(left(line_after, lit(20)), BENIGN_WORDS),
    }
    return {name: feature.cast("double") for name, feature in features.items()}


def _contains_any_word(text: Column, words: Sequence[str]) -> Column:
    return text.rlike(f"(?i)(?<![a-z])({_regex_alternation(words)})(?![a-z])")


def _regex_alternation(words: Sequence[str]) -> str:
    """Build a longest-match regex for ``words``, grouped by first letter to limit backtracking."""
    suffixes_by_initial: dict[str, list[str]] = {}
    for word in sorted(words, key=len, reverse=True):
        suffixes_by_initial.setdefault(word[0], []).append(word[1:])
    return "|".join(
        f"{initial}(?:{'|'.join(suffixes)})"
        for initial, suffixes in suffixes_by_initial.items()
    )
