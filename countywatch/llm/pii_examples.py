"""Generate training examples for an unlabelled corpus by inserting synthetic PII into its text.

The templates cover more formats than ``pii_patterns`` detects, and hard negatives teach the tagger
to ignore similar-looking values that are not PII. All values are random, not real personal data.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence

from countywatch.llm.pii_patterns import Span
from countywatch.llm.pii_tagger import Example

EXAMPLE_CHARS = 80

# Template placeholders: # is a digit, {n} a number up to 255, {w} a word, {t} a top-level domain,
# {h} up to four hexadecimal digits and {x} a long random token.
PII_TEMPLATES = {
    "email": (
        "{w}@{w}.{t}",
        "{w}.##@{w}#.{w}.{t}",
        "{w}.{w}@{w}.{t}",
        "{w} [at] {w} [dot] {t}",
        "{w}.{w} [at] {w}.{t}",
        "{w}(at){w}.{t}",
        "{w} (at) {w} (dot) {t}",
        "{w}##[at]{w}[dot]{t}",
        "{w} @ {w}.{t}",
    ),
    "ip": (
        "{n}.{n}.{n}.{n}",
        "{n}.{n}.{n}.{n}",
        "{n}[.]{n}[.]{n}[.]{n}",
        "{h}:{h}:{h}:{h}:{h}:{h}:{h}:{h}",
        "2001:{h}:{h}::{h}:{h}",
    ),
    "card": (
        "################",
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
        "####.####.####.####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ## #### ####",
        "+###########",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "#-###-###-####",
        "0# ## ## ## ##",
        "0###/#######",
    ),
}
HARD_NEGATIVE_TEMPLATES = (
    "#",
    "##",
    "###",
    "####",
    "#####",
    "######",
    "########",
    "#.#",
    "#.#.",
    "#.",
    "v#.##.#",
    "#.#.#",
    "{n}.{n}",
    "####-##-##",
    "##.##.####",
    "##/##/####",
    "##:##",
    "##:##:##",
    "####-####",
    "##-##",
    "(####)",
    "(###)",
    "[##]",
    "$#,###.##",
    "#,###,###",
    "# ### ###",
    "#.######",
    "+##",
    "+#.#%",
    "##%",
    "{x}",
    '"{x}"',
    '{w} = "{x}"',
    "{w}: {x}",
    "{w}#",
    "{w}-##",
    "@{w}",
    "{w}.{t}",
    "www.{w}.{t}",
    "https://{w}.{t}/{w}",
    "[{w}]",
    "({w})",
    "at {w}",
    "dot",
    "{w}-{w} #.#",
    "{w} | {w} | {w}",
    "{w}.{w}",
    "{w}!!",
    "{w}%%% {w}***",
)
TOP_LEVEL_DOMAINS = ("com", "org", "net", "edu", "de", "fr", "es", "io")
ENCLOSING_PUNCTUATION = (
    *[("", "")] * 10,
    ("", "."),
    ("", ","),
    ("", "!!"),
    ("(", ")"),
    ("<", ">"),
    ('"', '"'),
)
FALLBACK_PASSAGE = (
    "Please write to the office or call us, and we will send a reply within a few days."
)


def synthesize_examples(
    passages: Sequence[str], n_examples: int, seed: int = 0
) -> list[Example]:
    """Generate passage excerpts, most with one or two PII values or hard negatives inserted.

    Source words containing digits or ``@`` are dropped so that no unlabelled PII remains.
    """
    rng = random.Random(seed)
    words = re.findall(
        r"(?<!\S)[^\s\d@]+\s", " ".join([*passages, FALLBACK_PASSAGE, ""])
    )
    names = re.findall("[a-z]{2,10}", "".join(words))
    generators = {
        "#": lambda: rng.choice(string.digits),
        "{n}": lambda: str(rng.randrange(rng.choice((10, 256, 256, 256)))),
        "{w}": lambda: rng.choice(
            (rng.choice(names), _random_token(rng, string.ascii_lowercase, 2, 9))
        ),
        "{t}": lambda: rng.choice(TOP_LEVEL_DOMAINS),
        "{h}": lambda: _random_token(
            rng, string.hexdigits[:16], rng.choice((1, 4, 4)), 4
        ),
        "{x}": lambda: _random_token(
            rng, string.printable[: rng.choice((16, 16, 62))], 20, 44
        ),
    }

    def sample_text(min_length: int) -> str:
        text, word_idx = "", rng.randrange(len(words))
        while len(text) < min_length:
            text += words[word_idx % len(words)]
            word_idx += 1
        return text

    examples = []
    for _ in range(n_examples):
        text, spans = sample_text(rng.randrange(30))[-30:], []
        for _ in range(rng.choice((0, 1, 1, 1, 2, 2, 2, 3))):
            kind = rng.choice((*PII_TEMPLATES, None, None, None))
            template = rng.choice(
                PII_TEMPLATES[kind] if kind else HARD_NEGATIVE_TEMPLATES
            )
            value = re.sub(r"#|\{.\}", lambda match: generators[match[0]](), template)
            prefix, suffix = rng.choice(ENCLOSING_PUNCTUATION)
            if (end := len(text + prefix + value)) <= EXAMPLE_CHARS:
                spans += [Span(end - len(value), end, kind)] if kind else []
                text += prefix + value + suffix + rng.choice("     \n")
                text += sample_text(rng.randrange(8))
        # Leave one example in eight short to simulate the end of a document.
        text += sample_text(rng.choice((0, *[EXAMPLE_CHARS] * 7)))
        examples.append((text[:EXAMPLE_CHARS], spans))
    return examples


def _random_token(
    rng: random.Random, alphabet: str, min_length: int, max_length: int
) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))
