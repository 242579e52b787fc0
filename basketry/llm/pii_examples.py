"""Generate synthetic labelled sentences for PII detection from templates. All values are random.

Template placeholders: ``9`` is a digit, ``N`` a non-zero digit, ``O`` an octet (0-255), ``w`` a
word, ``W`` a capitalised word, ``h`` a hex digit and ``x`` an alphanumeric character. ``L`` is a
valid Luhn check digit and ``K`` an invalid one.
"""

from __future__ import annotations

import string
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from basketry.llm.pii_rules import LUHN_DOUBLED

# Entries are (PII kind, value templates, context prefixes). A kind of ``None`` marks hard negatives.
_FORMATS = (
    (
        "email",
        ("w@w.w", "w.w@w.w", "w.99@w9.w.w", "w_w99@w-w.w", "W.W@w.w.w", "w @ w.w"),
        ("", "", "email", "mail:", "contact", "write to"),
    ),
    (
        "email",
        (
            "w [at] w [dot] w",
            "w(at)w(dot)w",
            "w.w [at] w.w",
            "w[at]w.w",
            "w (at) w (dot) w",
        ),
        ("", "", "email", "contact"),
    ),
    (
        "ip",
        (
            "O.O.O.O",
            "O.O.O.O",
            ":".join(["hhhh"] * 8),
            "2001:db8::hhhh:hhh9",
            "fe80::hhh9",
        ),
        ("", "", "", "from", "host", "IP", "address"),
    ),
    (
        "card",
        (
            "N99999999999999L",
            "N999 9999 9999 999L",
            "N999-9999-9999-999L",
            "N999.9999.9999.999L",
        ),
        ("", "", "", "card", "Visa", "paid with"),
    ),
    (
        "phone",
        ("+N (N99) N99-9999", "+N9 N9 9999 9999", "+N9 N99 9999999", "+N-N99-N99-9999"),
        ("", "", "", "call", "phone:"),
    ),
    (
        "phone",
        (
            "(N99) N99-9999",
            "N99-N99-9999",
            "N99.N99.9999",
            "0N9 9999 9999",
            "+N9999999999",
        ),
        ("", "", "call", "phone:", "Tel.", "fax", "mobile"),
    ),
    ("ssn", ("N99-99-9999",), ("", "SSN", "ssn:", "social security number")),
    (
        "secret",
        ("h" * 39 + "9", "h" * 31 + "9", "x" * 12 + "9" + "x" * 11, "xxxx9xxxxxxx"),
        (
            'token = "',
            "token:",
            'api_key = "',
            "secret=",
            'password = "',
            "password:",
            "Bearer",
        ),
    ),
    (
        "name",
        ("Mr. W", "Mrs. W W", "Ms W", "Dr. W W", "Prof. W", "Mr W W", "Dr. W"),
        ("", "Dear"),
    ),
    (
        None,
        (
            "N",
            "N9",
            "N99",
            "19N9",
            "20N9",
            "N.9",
            "N.9.9",
            "N9.99",
            "N,999",
            "N,999,999",
            "N9%",
        ),
        ("", "", "", "version", "Version", "in", "page", "about", "$", "CC BY"),
    ),
    (
        None,
        (
            "20N9-0N-1N",
            "1N/0N/20N9",
            "1N.0N.20N9",
            "1N:N9:N9",
            "19N9-20N9",
            "N9 N9 N9 N9 N9",
        ),
        ("", "", "on", "at", "from"),
    ),
    (
        None,
        (
            "N99999999999999K",
            "N999 9999 9999 999K",
            "N9999999",
            "97N-9-99-999999-9",
            "N999999999",
        ),
        ("", "", "order", "ISBN", "invoice"),
    ),
    (
        None,
        (
            "O.N999.O.O",
            "N.9.N9999.N",
            "O.O.O.O.O",
            "w9",
            "W-N9",
            "@w",
            "w_9",
            "w = N9",
            "Nx9",
        ),
        ("", "", "build", "see"),
    ),
    (
        None,
        ("h" * 39 + "9", "h" * 31 + "9", "hhh9hhh"),
        ("", "commit", "sha1:", 'checksum = "'),
    ),
)
_COMMON_WORDS = "the of and to a in is was for on with by at from this".split()
_PUNCTUATION = ("",) * 14 + (
    ",",
    ",",
    ".",
    ".",
    ".\n",
    ";",
    "!!",
    "***",
    "%%%",
    " |",
    ")",
)


def _random_word(rng: Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))


def _fill_template(template: str, rng: Random) -> str:
    alphabets = {
        "9": string.digits,
        "N": string.digits[1:],
        "h": string.hexdigits[:16],
        "x": string.ascii_letters + string.digits,
    }
    value = ""
    for symbol in template:
        if symbol in alphabets:
            value += rng.choice(alphabets[symbol])
        elif symbol in ("w", "W"):
            value += _random_word(rng) if symbol == "w" else _random_word(rng).title()
        elif symbol == "O":
            value += str(rng.randrange(rng.choice([10, 256, 256])))
        elif symbol in ("L", "K"):
            digits = [int(digit) for digit in value if digit.isdigit()]
            checksum = sum(LUHN_DOUBLED[digit] for digit in digits[::-2]) + sum(
                digits[-2::-2]
            )
            value += str(((symbol == "K") * rng.randint(1, 9) - checksum) % 10)
        else:
            value += symbol
    return value


def _random_filler(rng: Random, after_name: bool) -> str:
    words = []
    for _ in range(rng.choice([0, 1, 2, 3, 4, 5])):
        word = rng.choice(_COMMON_WORDS) if rng.random() < 0.4 else _random_word(rng)
        if words or not after_name:
            word = rng.choice([word] * 6 + [word.title(), word.upper()])
        words.append(word + rng.choice(_PUNCTUATION) + " ")
    return "".join(words)


def _random_sentence(rng: Random) -> dict:
    text, spans = _random_filler(rng, False), []
    for _ in range(rng.randint(1, 3)):
        kind, templates, prefixes = rng.choice(_FORMATS)
        prefix = rng.choice(prefixes)
        value = _fill_template(rng.choice(templates), rng)
        text += prefix if prefix[-1:] in ("", '"', "=", "$") else f"{prefix} "
        if kind:
            spans.append(
                {"kind": kind, "start": len(text), "end": len(text) + len(value)}
            )
        closing_quote = '"' if prefix.endswith('"') else ""
        text += f"{value}{closing_quote}{rng.choice(_PUNCTUATION)} {_random_filler(rng, kind == 'name')}"
    return {"text": text, "spans": spans}


def generate_example_sentences(
    spark: SparkSession, n_sentences: int = 1_500, seed: int = 0
) -> DataFrame:
    """Generate ``(text, spans)`` rows with every PII kind, plus hard negatives that resemble PII."""
    rng = Random(seed)
    span_type = pa.struct(
        [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
    )
    schema = pa.schema([("text", pa.string()), ("spans", pa.list_(span_type))])
    rows = [_random_sentence(rng) for _ in range(n_sentences)]
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))
