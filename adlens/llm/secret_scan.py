"""Find secrets in texts: keyword prefilter, anchored patterns near hits, embedded checksums.

One Aho-Corasick automaton looks for all keywords at once. A pattern is tried only where one of
its keywords starts, which gives the same matches as searching the whole text with it. Long hex
strings have no keyword and are searched for directly. Access tokens that carry their own
checksum count only if it is right.

Kinds:

- ``assign``: a value assigned to a name such as ``password`` or ``api_key``
- ``access``: cloud access key ids
- ``hex``: long lower-case hex strings
- ``code_host``, ``package_host``: tokens whose last six characters are a CRC-32 in base 62

Defined cases: a NULL or empty text has no spans. Spans are counted in code points, end
exclusive. Only ``text`` is read.
"""

from __future__ import annotations

import re
import zlib
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "code_host", "package_host")
SPANS = "array<struct<start:long,rank:int,end:long,kind:string>>"

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
CODE_HOST = re.compile(r"gh[pousr]_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")
PACKAGE_HOST = re.compile(r"npm_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")
MIN_ASSIGNED, MIN_ACCESS = 6, 20
# Lower-cased keywords and the kind that each can start.
KEYWORDS = {
    "password": "assign", "passwd": "assign", "secret": "assign", "token": "assign", "apikey": "assign", "api_key": "assign",
    "akia": "access",
    "ghp_": "code_host", "gho_": "code_host", "ghu_": "code_host", "ghs_": "code_host", "ghr_": "code_host",
    "npm_": "package_host",
}
_LOWER = {c: c + 32 for c in range(65, 91)}
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def checksum_of(body: str) -> str:
    """The CRC-32 of a token's body as six base-62 digits."""
    n, out = zlib.crc32(body.encode()), ""
    for _ in range(6):
        n, digit = divmod(n, 62)
        out = _DIGITS[digit] + out
    return out


def _valid(kind: str, match: re.Match) -> bool:
    if kind == "assign":
        return len(match[2]) >= MIN_ASSIGNED
    if kind == "access":
        return len(match[0]) >= MIN_ACCESS
    return checksum_of(match[1]) == match[2]


_PATTERNS = {"assign": ASSIGN, "access": ACCESS, "code_host": CODE_HOST, "package_host": PACKAGE_HOST}


@lru_cache(maxsize=1)
def keyword_automaton() -> ahocorasick.Automaton:
    """The automaton of all keywords, which a worker keeps for all its texts."""
    automaton = ahocorasick.Automaton()
    for word, kind in KEYWORDS.items():
        automaton.add_word(word, (len(word), kind))
    automaton.make_automaton()
    return automaton


def scan(text: str | None, automaton: ahocorasick.Automaton) -> list[tuple[int, int, int, str]]:
    """``start, rank of the kind, end, kind`` of every secret, in that order.

    Matches of a kind never overlap: one that fails its check still uses up its characters.
    """
    if not text:
        return []
    found = [(m.start(), KINDS.index("hex"), m.end(), "hex") for m in HEX.finditer(text)]
    free = dict.fromkeys(_PATTERNS, 0)
    for last, (length, kind) in automaton.iter(text.translate(_LOWER)):
        start = last - length + 1
        if start < free[kind] or not (match := _PATTERNS[kind].match(text, start)):
            continue
        free[kind] = match.end()
        if _valid(kind, match):
            found.append((start, KINDS.index(kind), match.end(), kind))
    return sorted(found)


def secret_spans(text: Column) -> Column:
    """Array of ``start, rank, end, kind`` in order of start, then kind."""

    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        automaton = keyword_automaton()
        return texts.map(lambda t: [dict(zip(("start", "rank", "end", "kind"), s)) for s in scan(t, automaton)], na_action=None)

    return spans(text)


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The same documents with every secret in ``text`` replaced by ``mark``.

    Overlapping spans become one mark. Texts without secrets stay as they are, NULL included.
    """

    @F.udf("string", useArrow=False)  # takes 100 texts at a time, which an Arrow batch would hold by the thousand
    def redacted(text: str | None) -> str | None:
        spans = scan(text, keyword_automaton())
        if not spans:
            return text
        out, at = [], 0
        for start, _, end, _ in spans:
            if start >= at:
                out += [text[at:start], mark]
            at = max(at, end)
        return "".join(out) + text[at:]

    return docs.withColumn("text", redacted("text"))
