"""Labelled findings to bootstrap the secret classifier until a team has triaged its own.

All examples are synthetic: the credentials are random strings that grant no access.
"""

from __future__ import annotations

import json
import random
import string
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from countywatch.llm.secret_features import DICTIONARY, ISSUER_PREFIXES

FINDING_SCHEMA = (
    "candidate string, before string, after string, path string, is_secret boolean"
)
HEX_DIGITS = string.hexdigits[:16]
ALPHANUMERIC = string.ascii_letters + string.digits
CREDENTIAL_NAMES = (
    "token",
    "api_key",
    "secret",
    "password",
    "AUTH_TOKEN",
    "client_secret",
    "accessKey",
    "DB_PASSWORD",
    "Authorization: Bearer",
    "my password is",
    "postgres://admin:",
)
BENIGN_NAMES = (
    "commit",
    "sha256",
    "checksum",
    "request_id",
    "etag",
    "md5",
    "uuid",
    "digest",
)
ASSIGNMENT_FORMATS = ((' = "', '"'), ("=", ""), (": ", ""), ('": "', '",'), (" ", ""))
PLACEHOLDER_COMMENTS = (" # example", " (dummy)", " // fake", " # placeholder")
SENSITIVE_PATHS = (".env", "config/settings.py", "deploy/prod.yaml", "home/credentials")
BENIGN_PATHS = (
    "tests/fixtures/login.py",
    "docs/setup.md",
    "examples/client.js",
    "yarn.lock",
)
NEUTRAL_PATHS = ("", "src/main.py", "web/page.html", "notes.txt", "forum", "crawl")


def generate_synthetic_findings(
    spark: SparkSession, count: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` labelled findings with ``FINDING_SCHEMA``; about 40% are secrets."""
    rng = random.Random(seed)
    rows = [
        (_make_positive_example if rng.random() < 0.4 else _make_negative_example)(rng)
        for _ in range(count)
    ]
    findings_array = from_json(
        lit(json.dumps(rows)), f"array<struct<{FINDING_SCHEMA}>>"
    )
    return spark.range(1, numPartitions=1).select(inline(findings_array))


def _make_positive_example(chance: random.Random) -> dict:
    paths = SENSITIVE_PATHS + NEUTRAL_PATHS
    if chance.random() < 0.35:
        prefix = chance.choice(ISSUER_PREFIXES)
        if prefix.isupper():
            value = prefix + _random_token(
                chance, string.ascii_uppercase + string.digits, 16, 16
            )
        else:
            value = prefix + _random_token(chance, ALPHANUMERIC, 20, 60)
        names = CREDENTIAL_NAMES + (None,) * 10
        return _make_finding(chance, value, names, paths + BENIGN_PATHS, True)
    password = _random_token(chance, ALPHANUMERIC + "!#%*", 8, 20)
    value = chance.choice(
        (
            password,
            _random_opaque_value(chance),
            _random_opaque_value(chance),
            _random_opaque_value(chance),
        )
    )
    return _make_finding(chance, value, CREDENTIAL_NAMES, paths, True)


def _make_negative_example(chance: random.Random) -> dict:
    all_paths = SENSITIVE_PATHS + BENIGN_PATHS + NEUTRAL_PATHS
    words = chance.choices(DICTIONARY, k=chance.randint(2, 6))
    identifiers = (
        "_".join(words),
        "_".join(words).upper(),
        "".join(map(str.title, words)),
    )
    placeholders = (
        chance.choice(identifiers),
        "-".join(words),
        chance.choice(("", *ISSUER_PREFIXES))
        + chance.choice("xX0*") * chance.randint(8, 40),
    )
    word = _random_word(chance, chance.randint(4, 14))
    prose_tokens = (
        word,
        word.title(),
        word.upper(),
        _random_token(chance, string.digits, 12, 24),
    )
    symbol = chance.choice((*identifiers, "/".join(words))) + _random_token(
        chance, "123", 0, 3
    )
    value, names, paths = chance.choice(
        (
            (_random_opaque_value(chance), BENIGN_NAMES + (None,) * 3, all_paths),
            (_random_opaque_value(chance), CREDENTIAL_NAMES, BENIGN_PATHS),
            (chance.choice(placeholders), CREDENTIAL_NAMES, all_paths),
            (symbol, (None,), all_paths),
            (chance.choice(prose_tokens), (None,) * 9 + ("key",), all_paths),
        )
    )
    comment = chance.choice(PLACEHOLDER_COMMENTS) if chance.random() < 0.1 else ""
    return _make_finding(chance, value, names, paths, False, comment)


def _make_finding(
    chance: random.Random,
    value: str,
    names: tuple,
    paths: tuple,
    is_secret: bool,
    comment: str = "",
) -> dict:
    name = chance.choice(names)
    prefix, suffix = chance.choice(ASSIGNMENT_FORMATS) if name else ("", "")
    before, after = (
        " ".join(_random_word(chance, 2) for _ in range(3)) for _ in range(2)
    )
    return {
        "candidate": value,
        "before": f"{before} {name or ''}{prefix}",
        "after": f"{suffix}{comment} {after}",
        "path": chance.choice(paths),
        "is_secret": is_secret,
    }


def _random_opaque_value(chance: random.Random) -> str:
    """Return a random value that could be a secret or a digest, depending on its context."""
    length = chance.choice((32, 40, 64))
    return chance.choice(
        (
            _random_token(chance, HEX_DIGITS, length, length),
            _random_token(chance, HEX_DIGITS.upper(), length, length),
            _random_token(chance, ALPHANUMERIC, 20, 64),
            _random_token(chance, ALPHANUMERIC + "+/", 43, 43) + "=",
            str(uuid.UUID(int=chance.getrandbits(128))),
        )
    )


def _random_word(chance: random.Random, n_syllables: int) -> str:
    return "".join(
        chance.choice("bdghlmnrst") + chance.choice("aeiou") for _ in range(n_syllables)
    )


def _random_token(
    chance: random.Random, alphabet: str, min_length: int, max_length: int
) -> str:
    return "".join(chance.choices(alphabet, k=chance.randint(min_length, max_length)))
