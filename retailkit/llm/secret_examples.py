"""Labelled findings that the secret scan learns from.

Reviewed findings of real scans can't be shared, so these are made by rule: every
value is random and opens nothing.  Each credential stands in the places where
credentials are found, and each false alarm where scans raise one.
"""

from __future__ import annotations

import random
import string
import uuid

_HEX, _UPPER, _ALNUM = "0123456789abcdef", string.ascii_uppercase + string.digits, string.ascii_letters + string.digits
_BASE64, _URL_SAFE = _ALNUM + "+/", _ALNUM + "-_"

# Keys that show who issued them: what they begin with, their other characters and how many follow.
ISSUED = [
    ("AKIA", _UPPER, 16), ("ASIA", _UPPER, 16), ("ghp_", _ALNUM, 36), ("gho_", _ALNUM, 36), ("github_pat_", _ALNUM, 60),
    ("glpat-", _URL_SAFE, 20), ("sk_live_", _ALNUM, 24), ("rk_live_", _ALNUM, 24), ("xoxb-", string.digits + "-", 40),
    ("xoxp-", string.digits + "-", 50), ("AIza", _URL_SAFE, 35), ("npm_", _ALNUM, 36), ("hf_", _ALNUM, 34),
    ("sk-proj-", _URL_SAFE, 48), ("dop_v1_", _HEX, 64), ("pypi-", _URL_SAFE, 80), ("eyJ", _URL_SAFE, 90),
]
_NAMES = [
    "password", "passwd", "pwd", "db_password", "secret", "client_secret", "api_key", "apikey", "access_token",
    "auth_token", "token", "private_key", "secret_access_key", "encryption_key", "credentials", "passphrase",
]
_ASSIGNED = [
    "{name} = \"{value}\"", "{name}: {value}", "{NAME}={value}", "export {NAME}='{value}'", "\"{name}\": \"{value}\",",
    "<{name}>{value}</{name}>", "https://{word}.example/v1?{name}={value}&page=2", "Authorization: Bearer {value}",
    "X-{name}: {value}", "--{name}={value}", "{name} is \"{value}\"", "config[\"{name}\"] = \"{value}\"",
]
_LOGINS = ["postgres://{word}:{value}@db.{word}.example/main", "https://{word}:{value}@{word}.example/{word}.git"]
_PLAIN = ["use {value} for uploads", "{value}", "old key {value}, revoke it", "the {word} key: {value}"]
_CHECKSUMS = [
    "commit {value}", "sha256:{value}", "checksum={value}", "md5 {value}", "COMMIT_SHA={value}", "etag: \"{value}\"",
    "digest {value}", "revision = \"{value}\"", "{word}.js?build={value}", "index {value}..", "integrity=\"sha512-{value}\"",
]
_ELSEWHERE = [
    "{value}", "see {value}.", "id={value}", "import {value}", "class=\"{value}\"", "https://{word}.example/{value}",
    "call {value}()", "title = \"{value}\"", "\"name\": \"{value}\"", "order {value} of {word}", "build id {value}",
    "data:image/png;base64,{value}", "uuid {value}",
]
_PLACEHOLDERS = [
    "changeme", "your_api_key_here", "your-token", "********", "xxxxxxxxxxxxxxxx", "None", "null", "true", "undefined",
    "${DB_PASSWORD}", "os.environ", "process.env.TOKEN", "getpass()", "settings.SECRET_KEY", "string", "required",
    "<your-password>", "config.password", "{{secret}}", "example", "placeholder", "insert-key-here",
]
_PATHS = ["web", "code", "forum", "wiki", "app/config.yml", ".env", "src/main.py", "news", ""]


def _run(draw: random.Random, alphabet: str, length: int) -> str:
    return "".join(draw.choices(alphabet, k=length))


def _word(draw: random.Random) -> str:
    """A word that can be spoken, in no particular language."""
    return "".join(draw.choice("bcdfghklmnprstvw") + draw.choice("aeiou") for _ in range(draw.randint(1, 4))) + draw.choice(
        ["", "n", "s", "r", "st"]
    )


def _credential(draw: random.Random) -> str:
    length = draw.choice([16, 20, 24, 32, 40, 43, 64])
    return draw.choice([
        lambda: _run(draw, _HEX, length), lambda: _run(draw, _ALNUM, length), lambda: _run(draw, _BASE64, length),
        lambda: _run(draw, _URL_SAFE, length), lambda: _run(draw, _UPPER, length),
        lambda: _run(draw, _BASE64, draw.randint(200, 2000)),
    ])()


def _password(draw: random.Random) -> str:
    """What people choose: 6 to 20 characters, often a word with digits and marks."""
    return draw.choice([
        lambda: _word(draw).capitalize() + _run(draw, string.digits, draw.randint(2, 4)) + draw.choice("!?#*$%"),
        lambda: _run(draw, _ALNUM + "!?#*$%", draw.randint(6, 20)),
        lambda: _word(draw) + draw.choice("-_.!") + _word(draw) + _run(draw, string.digits, 2),
    ])()


def _harmless(draw: random.Random) -> str:
    """A long string as scans report it that is no credential: a name, a path, a number."""
    words = [_word(draw) for _ in range(draw.randint(3, 6))]
    return draw.choice([
        lambda: "_".join(words), lambda: "-".join(words), lambda: "/".join(words),
        lambda: "".join(w.capitalize() for w in words), lambda: "".join(words),
        lambda: _run(draw, string.digits, draw.randint(12, 24)), lambda: str(uuid.UUID(int=draw.getrandbits(128))),
        lambda: "=" * 3 + "-" * draw.randint(16, 60), lambda: "_".join(words).upper(),
        lambda: f"{draw.randint(1990, 2030)}-{draw.randint(10, 12)}-{draw.randint(10, 28)}-{'-'.join(words)}",
    ])()


def examples(rounds: int = 12, seed: int = 0) -> list[tuple[str, str, str, int]]:
    """(text, value in it, where it was found, 1 for a credential or 0), about 125 per round."""
    draw, rows = random.Random(seed), []

    def add(form: str, value: str, secret: int, path: str | None = None) -> None:
        name = draw.choice(_NAMES)
        text = form.format(value=value, name=name, NAME=name.upper(), word=_word(draw))
        around = [" ".join(_word(draw) for _ in range(draw.randint(0, 4))) for _ in range(2)]
        rows.append((f"{around[0]} {text} {around[1]}".strip(), value, draw.choice(_PATHS) if path is None else path, secret))

    for _ in range(rounds):
        for form in _ASSIGNED:
            add(form, _credential(draw), 1)
            add(form, _password(draw), 1)
            add(form, draw.choice(_PLACEHOLDERS), 0)
            add(form, _word(draw), 0)
        for form in _LOGINS * 2:
            add(form, _credential(draw), 1)
            add(form, _password(draw), 1)
        for start, alphabet, length in ISSUED:
            add(draw.choice(_PLAIN + _ASSIGNED), start + _run(draw, alphabet, length), 1)
        for form in _CHECKSUMS:
            add(form, _run(draw, _HEX, draw.choice([32, 40, 64])), 0)
        for form in _ELSEWHERE * 2:
            add(form, _harmless(draw), 0)
        add("data:image/png;base64,{value}", _run(draw, _BASE64, draw.randint(200, 2000)), 0)
        # Samples in documentation and tests look real.
        for path in ("docs/example.md", "tests/test_login.py"):
            add(draw.choice(_ASSIGNED[:6]), draw.choice(["example", "dummy", "test"]) + _run(draw, _ALNUM, 12), 0, path)
    return rows
