"""Secrets in source code, configuration and prose, found by reading assignments.

The text is lexed for assignments in the notations of programming languages, shells and
configuration files: ``name = "value"``, ``"name": "value"``, ``config["name"] = value``,
``export NAME=value``. Each gives a name and the literals of its value. Constants are
propagated: a name whose value is another name, in whatever order they are assigned, takes
that one's literals. A literal is then scored by the names that it reaches and by how
much it looks like a key rather than like words or a placeholder.

Three well-known forms are lexed as well and always reported: a value right behind a
telling word, access key ids, and long hexadecimal numbers.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from .arrow import texts

KINDS = ["assign", "access", "hex", "literal"]
LEAST_SCORE = 0.5

# Known forms, with the length that their last group must have.
KNOWN = {
    "assign": (re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I), 6),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"([0-9a-f]{24,})"), 24),
}

# A name, perhaps quoted or a subscript, followed by an assignment sign.
TARGET = re.compile(r"""(?<![\w$.-])([^\W\d][\w$.-]*+)["'`]?+\]?+[ \t]*+(?::=|=>|=(?!=)|:(?!:))[ \t]*+""")
# One operand of a value: a quoted literal, a reference to a name, or a bare word.
OPERAND = re.compile(r"""(?P<prefix>[rbfuRBFU]{0,2})(?P<quote>["'`])(?P<quoted>(?:(?!(?P=quote))[^\\\n]|\\.)*+)(?P=quote)
                       |\$\{?(?P<reference>[^\W\d][\w.]*+)\}?
                       |(?P<bare>[^\s"'`,;(){}\[\]<>]++)""", re.X)
JOINED = re.compile(r"[ \t]*+[+.][ \t]*+(?=[\"'`$\w])|[ \t]++(?=[\"'`])")
NAME = re.compile(r"[^\W\d][\w.]*")

# Words of a name, in camel case, snake case or with dots.
WORDS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
# How surely a value is secret if its name holds the word, or the two words in a row.
TELLING = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "apikey": 1.0, "token": 0.9,
    "credential": 0.9, "credentials": 0.9, "api key": 1.0, "access key": 1.0, "private key": 1.0, "secret key": 1.0,
    "signing key": 1.0, "encryption key": 1.0, "auth key": 1.0, "account key": 0.9, "auth": 0.7, "bearer": 0.9,
}
# Last words of names that describe a secret and don't hold one.
DESCRIBING = {"name", "file", "path", "url", "uri", "id", "type", "length", "size", "count", "field", "label", "hint",
              "policy", "expiry", "expires", "timeout", "ttl", "prompt", "header", "endpoint", "env"}
# Values that stand for a secret to be filled in.
PLACEHOLDER = re.compile(r"(?i)change.?me|example|placeholder|your[_ -]|dummy|redacted|^x+$|^\*+$|^(?:none|null|nil|true|false|undefined)$")


class Finding(NamedTuple):
    """A span of code points with its kind, the name it was assigned to and a score from 0 to 1."""

    start: int
    end: int
    kind: str
    name: str | None
    score: float


def sensitivity(name: str) -> float:
    """How surely a name holds a secret."""
    words = [w.lower() for w in WORDS.findall(name)]
    if not words or words[-1] in DESCRIBING:
        return 0.0
    return max(TELLING.get(w, 0.0) for w in [*words, *map(" ".join, zip(words, words[1:]))])


def randomness(value: str) -> float:
    """How much a value looks like a secret: long, of many different characters, not words."""
    if len(value) < 6 or PLACEHOLDER.search(value):
        return 0.0
    bits = -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())
    kinds = sum(any(test(c) for c in value) for test in (str.islower, str.isupper, str.isdigit, lambda c: not c.isalnum()))
    spaced = 0.5 if " " in value.strip() else 1.0
    return spaced * min(1.0, bits / 4 + 0.15 * (kinds - 1))


class Literal(NamedTuple):
    start: int
    end: int


def operands(text: str, at: int) -> Iterator[Literal | str]:
    """The literals and the names that a value starting at ``at`` is made of."""
    while found := OPERAND.match(text, at):
        at = found.end()
        if found["quote"]:
            yield Literal(*found.span("quoted"))
        elif found["reference"]:
            yield found["reference"]
        elif NAME.fullmatch(found["bare"]):
            yield found["bare"]  # a name that is assigned nowhere is taken as a bare word
            yield Literal(*found.span("bare"))
        else:
            yield Literal(*found.span("bare"))
        if not (joint := JOINED.match(text, at)):
            return
        at = joint.end()


def assignments(text: str) -> Iterator[tuple[str, list[Literal | str]]]:
    """Names with the parts of their values, in order."""
    if "=" in text or ":" in text:
        for target in TARGET.finditer(text):
            if parts := list(operands(text, target.end())):
                yield target[1], parts


def literals_of(name: str, constants: dict[str, list[Literal | str]]) -> list[Literal]:
    """All literals that a name stands for, through any chain of other names."""
    found, seen, waiting = [], {name}, [name]
    while waiting:
        parts = constants[waiting.pop()]
        for place, part in enumerate(parts):
            if isinstance(part, str):
                if part in constants and part not in seen:
                    seen.add(part)
                    waiting.append(part)
            elif place == 0 or not (isinstance(parts[place - 1], str) and parts[place - 1] in constants):
                found.append(part)
    return found


def assigned_secrets(text: str) -> Iterator[Finding]:
    """Literals that reach a telling name and look like a secret."""
    constants, telling = {}, {}
    for number, (name, parts) in enumerate(assignments(text)):
        constants[name] = parts
        if (score := sensitivity(name)) >= LEAST_SCORE:
            constants[number] = parts  # every value of a telling name counts, not only its last one
            telling[number] = name, score
    for number, (name, score) in telling.items():
        literals = literals_of(number, constants)
        score *= randomness("".join(text[a:b] for a, b in sorted(literals)))
        if score >= LEAST_SCORE:
            yield from (Finding(a, b, "literal", name, score) for a, b in literals if b > a)


def find_secrets(text: str) -> list[Finding]:
    """All findings of a text by start and kind; a literal within a known form is not repeated."""
    known = [Finding(*found.span(), kind, None, 1.0) for kind, (form, least) in KNOWN.items()
             for found in form.finditer(text) if len(found[1]) >= least]
    known.sort(key=lambda f: (f.start, KINDS.index(f.kind)))
    best = {}
    for found in assigned_secrets(text):
        if found.score > best.get(found[:2], found._replace(score=0.0)).score:
            best[found[:2]] = found
    covered, at, reach = [], 0, 0
    for found in sorted(best.values()):
        while at < len(known) and known[at].start <= found.start:
            reach = max(reach, known[at].end)
            at += 1
        if reach < found.end:
            covered.append(found)
    return sorted([*known, *covered], key=lambda f: (f.start, KINDS.index(f.kind)))


FINDINGS = "array<struct<start:int,end:int,kind:string,name:string,score:double>>"


def secret_spans(text: Column) -> Column:
    """Findings of a text column as an array of spans with kind, name and score.

    Positions are code points of the whole text, the end exclusive. A null or empty text
    has none. Rows are judged one by one, so repeated rows have equal findings.
    """

    @F.arrow_udf(FINDINGS)
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("name", pa.string()), ("score", pa.float64())]))
        for batch in batches:
            yield pa.array([[f._asdict() for f in find_secrets(t)] for t in texts(batch)], kind)

    return found(text)
