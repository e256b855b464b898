"""Find secrets in texts: known shapes, and strings that are new to a compressor.

Known shapes are values assigned to a sensitive name, access key ids and long
hex strings.  Other secrets show in that they don't compress: near a sensitive
word, each candidate is compressed after its surroundings, with a dictionary
of code and identifiers, and reported if it adds nearly as many bytes as it
has characters.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from functools import cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.tables import read_texts

KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
#: What ASSIGN needs in a lower-case text; searched first, as it is much faster.
NAMES = ("passw", "secret", "token", "api_key", "apikey")

#: Words near which a string may be a secret.
SENSITIVE = ("passw", "secret", "token", "api_key", "apikey", "api key", "credential", "private key", "access key", "bearer", "authorization", "pwd")
_SENSITIVE = re.compile("|".join(SENSITIVE))
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
#: How far a candidate may begin after the sensitive word or end before it, and how much text around it the compressor sees.
REACH, AROUND = 60, 200
#: Bytes that a secret adds to the compressed text, for each of its characters.
NOVELTY = 0.7
#: Words of programs and configuration files, as the compressor's dictionary.
CODE_WORDS = (
    "import from class public private static final void return function const value string integer boolean default "
    "config configuration settings environment production development database username password secret token "
    "access key client server service account session connection request response header authorization bearer "
    "http https www com org net api version application json xml html path file name type index number length "
    "example test user admin root local host port true false null none self this new delete update select insert "
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ abcdefghijklmnopqrstuvwxyz 0123456789"
)


class Span(NamedTuple):
    start: int
    kind: str
    end: int
    #: Where the secret itself begins; before it may stand the name it is assigned to.
    value: int


@cache
def _compressor():
    import zstandard

    words = zstandard.ZstdCompressionDict(CODE_WORDS.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=19, dict_data=words, write_content_size=False, write_checksum=False)


def novelty(candidate: str, around: str) -> float:
    """Bytes that the candidate adds to its compressed surroundings, for each of its characters."""
    size = lambda text: len(_compressor().compress(text.encode()))
    return (size(f"{around} {candidate}") - size(around)) / len(candidate)


def find_secrets(text: str) -> list[Span]:
    """All spans in code points, end exclusive, by start and then kind as listed in KINDS."""
    lower = text.lower()
    spans = []
    if any(name in lower for name in NAMES):
        spans += [Span(m.start(), "assign", m.end(), m.start(1)) for m in ASSIGN.finditer(text) if len(m[1]) >= 12]
    if "AKIA" in text:
        spans += [Span(m.start(), "access", m.end(), m.start()) for m in ACCESS.finditer(text)]
    spans += [Span(m.start(), "hex", m.end(), m.start()) for m in HEX.finditer(text)]
    if any(word in lower for word in SENSITIVE):
        taken = [(s.start, s.end) for s in spans]
        # lower() can change the length of a text, so the words are searched in one that keeps it
        plain = lower if len(lower) == len(text) else "".join(c.lower() if c.isascii() else c for c in text)
        found = set()
        strings = [m.span() for m in CANDIDATE.finditer(text)]
        ends = [end for _, end in strings]
        for m in _SENSITIVE.finditer(plain):
            found.update(strings[bisect_right(ends, m.start() - REACH) : bisect_right(ends, m.start())])
            at = m.end()
            while c := CANDIDATE.search(text, at, m.end() + REACH):
                at = CANDIDATE.match(text, c.start()).end()
                found.add((c.start(), at))
        reached = 0
        for start, end in sorted(found):
            # a string with several sensitive words in it is measured once, from the first
            if start >= reached and not any(a < end and start < b for a, b in taken):
                reached = end
                around = text[max(0, start - AROUND) : start] + text[end : end + AROUND]
                if novelty(text[start:end], around) >= NOVELTY:
                    spans.append(Span(start, "novel", end, start))
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind)))


def redacted(text: str, mark: str = "[SECRET]") -> str:
    """The text with every secret value replaced."""
    parts, at = [], 0
    for start, end in sorted((s.value, s.end) for s in find_secrets(text)):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact_secrets(text: F.Column) -> F.Column:
    """A text column without its secrets; null stays null, and other texts stay as they are."""

    @F.pandas_udf("string")
    def redact(texts: pd.Series) -> pd.Series:
        return texts.map(redacted, na_action="ignore")

    return redact(text)


def scan_secrets(text: F.Column) -> F.Column:
    """A struct for a text column: counts of the known shapes, a digest of
    their spans, and all spans as ``kind:start:end``, comma-joined.  A null
    text counts as empty, and an empty text has no spans."""
    kind = "n_assign long, n_access long, n_hex long, n_novel long, base_sha256 string, spans string"

    @F.pandas_udf(kind)
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            spans = find_secrets(text or "")
            join = lambda kinds: ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans if s.kind in kinds)
            rows.append((*(sum(s.kind == k for s in spans) for k in KINDS), hashlib.sha256(join(KINDS[:3]).encode()).hexdigest(), join(KINDS)))
        return pd.DataFrame(rows, columns=[part.split()[0] for part in kind.split(", ")])

    return scan(text)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of every document."""
    return read_texts(spark, data_dir).select("doc_id", scan_secrets(F.col("text")).alias("s")).select("doc_id", "s.*")
