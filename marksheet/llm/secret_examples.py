"""Synthetic training examples for the secret tagger.

Corpora have no labelled secrets, and real ones must not end up in a model. Instead, random credentials in common
formats, and non-secret strings that resemble them, are injected into ordinary text and configuration files.
"""

import random
import string
from collections.abc import Iterator, Sequence

Example = tuple[str, list[tuple[int, int]]]

_ALPHANUMERIC = string.ascii_letters + string.digits
_HEX = "0123456789abcdef"

# API key prefixes used by well-known services.
_KEY_PREFIXES = (
    "AIza",
    "ghp_",
    "github_pat_",
    "glpat-",
    "hf_",
    "npm_",
    "sk-",
    "sk_live_",
    "xoxb-",
)

# Setting names and templates for secret and non-secret values. {} is the placeholder for the value.
_SECRET_NAMES = (
    "access_key api_key apikey auth client_secret credential db_pass key passphrase passwd password private_key pwd "
    "secret token"
).split()
_OTHER_NAMES = "author contact created host id level mode name path port region timeout url user version".split()
_ASSIGNMENTS = (
    "NAME={}",
    "NAME = {}",
    "NAME: {}",
    'NAME = "{}"',
    "NAME='{}'",
    '"NAME": "{}",',
    "--NAME {}",
)
_PASSWORD_PHRASES = (
    "the password is {}",
    "log in with password {}",
    "postgres://admin:{}@db.example.com/main",
)
_KEY_PHRASES = (
    "{}",
    "{}",
    "{},",
    "({})",
    '"{}"',
    "Authorization: Bearer {}",
    "https://api.example.com/v1?key={}",
)
_HARMLESS_PHRASES = (
    "the password is required",
    "a token of thanks",
    "the secret is out",
    "token = None",
    "key: name",
)
_PLAIN_WORDS = "account build client data default file local main page report server service system table".split()


def generate_synthetic_examples(
    base_texts: Sequence[str], count: int, seed: int
) -> Iterator[Example]:
    """Yield texts with the spans of their injected secrets. Three in four are prose, mostly from ``base_texts``."""
    rng = random.Random(seed)
    for index in range(count):
        if index % 4 == 0:
            parts = [_random_setting(rng) for _ in range(rng.randint(1, 9))]
            separator = "\n"
        else:
            words = (
                rng.choice(base_texts).split(" ")
                if base_texts and index % 16 != 1
                else _random_sentence(rng)
            )
            parts = [(word, "", "") for word in words]
            separator = " "
            for _ in range(rng.randint(0, 3)):
                parts.insert(rng.randint(0, len(parts)), _random_mention(rng))
        text, spans = "", []
        for prefix, secret, suffix in parts:
            text += prefix
            spans += [(len(text), len(text) + len(secret))] if secret else []
            text += secret + suffix + separator
        yield text, spans


def _random_sentence(rng: random.Random) -> list[str]:
    return [
        rng.choice(_PLAIN_WORDS).title(),
        *rng.choices(_PLAIN_WORDS + _SECRET_NAMES, k=rng.randint(3, 40)),
        "too.",
    ]


def _random_mention(rng: random.Random) -> tuple[str, str, str]:
    """Generate a ``(prefix, secret, suffix)`` fragment to insert into prose. The secret may be empty."""
    random_value = rng.random()
    if random_value < 0.3:
        return _random_setting(rng)
    if random_value < 0.65:
        return (
            (
                rng.choice(_HARMLESS_PHRASES)
                if random_value < 0.36
                else _random_non_secret(rng)
            ),
            "",
            "",
        )
    phrases, secret = (
        (_PASSWORD_PHRASES, _random_password(rng))
        if random_value < 0.75
        else (_KEY_PHRASES, _random_key(rng))
    )
    prefix, suffix = rng.choice(phrases).split("{}")
    return prefix, secret, suffix


def _random_setting(rng: random.Random) -> tuple[str, str, str]:
    is_secret = rng.random() < 0.4
    name = rng.choice(_SECRET_NAMES if is_secret else _OTHER_NAMES)
    prefix, suffix = (
        rng.choice(_ASSIGNMENTS)
        .replace("NAME", rng.choice([name, name.upper()]))
        .split("{}")
    )
    if is_secret:
        return prefix, rng.choice([_random_key, _random_password])(rng), suffix
    return (
        prefix
        + rng.choice([_random_non_secret(rng), rng.choice(_PLAIN_WORDS)])
        + suffix,
        "",
        "",
    )


def _random_string(
    rng: random.Random, alphabet: str, min_length: int, max_length: int
) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))


def _random_key(rng: random.Random) -> str:
    generators = (
        lambda: rng.choice(_KEY_PREFIXES) + _random_string(rng, _ALPHANUMERIC, 20, 48),
        lambda: rng.choice(["AKIA", "ASIA"])
        + _random_string(rng, string.ascii_uppercase + string.digits, 16, 16),
        lambda: _random_string(rng, _ALPHANUMERIC, 20, 48),
        lambda: _random_string(rng, rng.choice([_HEX, _HEX.upper()]), 24, 64),
        lambda: _random_string(rng, _ALPHANUMERIC + "+/", 30, 64)
        + "=" * rng.randint(0, 2),
        lambda: ".".join(
            prefix + _random_string(rng, _ALPHANUMERIC + "-_", 20, 44)
            for prefix in ("eyJ", "eyJ", "")
        ),
    )
    return rng.choice(generators)()


def _random_password(rng: random.Random) -> str:
    if rng.random() < 0.5:
        return _random_string(rng, _ALPHANUMERIC, 8, 18)
    word = _random_string(rng, string.ascii_lowercase, 4, 9)
    return (
        rng.choice([word, word.title()])
        + _random_string(rng, "!#$%&*_", 0, 1)
        + _random_string(rng, string.digits, 1, 4)
    )


def _random_non_secret(rng: random.Random) -> str:
    word1, word2, word3 = rng.choices(_PLAIN_WORDS, k=3)

    def random_digits(
        separator: str, *lengths: int, alphabet: str = string.digits
    ) -> str:
        return separator.join(
            _random_string(rng, alphabet, length, length) for length in lengths
        )

    generators = (
        lambda: random_digits("", rng.randint(1, 16)),
        lambda: f"{random_digits('-', 4, 2, 2)}T{random_digits(':', 2, 2, 2)}Z",
        lambda: f"v{random_digits('.', 1, 2, 1)}",
        lambda: random_digits(".", 3, 3, 1, 2),
        lambda: f"+1 ({random_digits('', 3)}) {random_digits('-', 3, 4)}",
        lambda: random_digits("-", 8, 4, 4, 4, 12, alphabet=_HEX),
        lambda: rng.choice(["#", "0x", ""])
        + random_digits("", rng.randint(6, 8), alphabet=_HEX),
        lambda: f"{word1}.{random_digits('', 2)}@{word2}{random_digits('', 1)}.example.com",
        lambda: f"https://{word1}.example.org/{word2}/{random_digits('', 4)}?page={random_digits('', 1)}",
        lambda: f"/usr/{word1}/{word2}_{random_digits('', 4)}.{word3[:3]}",
        lambda: f"{word1}{word2.title()}{word3.title()}{random_digits('', rng.randint(0, 2))}",
        lambda: rng.choice([str.upper, str.lower])(
            f"{word1}_{word2}{rng.choice(['_', ''])}{word3}"
        ),
        lambda: f"{word1[:3].upper()}-{random_digits('.', 1, 1)}",
    )
    return rng.choice(generators)()
