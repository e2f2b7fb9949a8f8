"""Finding secrets in texts: by form, and by how new they are to a compressor.

Three forms are always reported: assignments to secret-like names, access keys
and long hexadecimal strings. Beyond these, a string near a sensitive word is
reported if a zstandard compressor, primed with common identifiers and the text
around the string, needs almost as many bytes for it as it has characters. The
lines of a long key count as near the word before its first.
Names, paths and repeated values compress; random strings do not.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pandas as pd
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

from zonerate.llm.tables import text_udf

KINDS = ("assign", "access", "hex", "novel")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
_SENSITIVE = re.compile(r"passw|secret|token|api.?key|private|credential|bearer|auth|signature", re.I | re.A)
# Words and names common in code and configuration, for the compressor to know.
IDENTIFIERS = (
    "import return function class public static void string const value index length count result response request "
    "header content type application json http https www com org index.html config settings environment variable "
    "username password passwd secret token api_key apiKey access_key private_key client_id client_secret authorization "
    "Bearer Basic signature certificate BEGIN END localhost 127.0.0.1 database connection timeout default example "
    "configuration environment authentication permission connection exception collection information application "
    "description operation transaction expression controller manager service provider factory handler listener builder "
    "initialize execute process register validate generate update delete create remove resource document database message "
    "session network address interface argument parameter attribute property element context template version directory "
    "0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 2020-01-01T00:00:00Z true false null none")
# Characters around a string that prime the compressor, and those before it
# that must hold a sensitive word.
SURROUNDING = 400
REACH = 60
# Compressed bytes per character from which a string is new; random hexadecimal
# digits hold half a byte each, and short input is coded less tightly.
NOVELTY = 0.55
# Strings without digits or without letters are mostly names and numbers, which
# a short text's compressor doesn't all know, so they must be newer.
PLAIN_NOVELTY = 0.72


@lru_cache(maxsize=1)
def _compressor() -> zstandard.ZstdCompressor:
    known = zstandard.ZstdCompressionDict(IDENTIFIERS.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=12, dict_data=known, write_content_size=False, write_checksum=False)


def novelty(candidate: str, around: str) -> float:
    """Bytes per character that a string adds to its compressed surroundings."""
    alone, added = (len(_compressor().compress(t.encode("utf-8", "surrogatepass"))) for t in (around, around + candidate))
    return (added - alone) / len(candidate)


def find_secrets(text: str | None, threshold: float = NOVELTY) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each secret, in code points, by start and kind."""
    text = text or ""
    spans = []
    if ":" in text or "=" in text:
        spans += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in _HEX.finditer(text)]
    taken = sorted((start, end) for _, start, end in spans)
    at, last = 0, -1
    for m in _CANDIDATE.finditer(text):
        start, end = m.span()
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        if at < len(taken) and taken[at][0] < end:
            continue
        word = m[0]
        goes_on = last >= 0 and text[last:start] in ("\n", "\r\n")
        if not goes_on and not _SENSITIVE.search(text, max(0, start - REACH), start):
            continue
        plain = word.isdigit() or not any(map(str.isdigit, word))
        around = text[max(0, start - SURROUNDING):start] + text[end:end + SURROUNDING]
        if novelty(word, around) >= (max(threshold, PLAIN_NOVELTY) if plain else threshold):
            spans.append(("novel", start, end))
            last = end
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def scan(text: Column, threshold: float = NOVELTY) -> Column:
    """Column with an array of structs ``kind``, ``start`` and ``end`` (code
    points, end exclusive); empty for a null text or one without secrets.

    Kinds are matched separately and may overlap; a ``novel`` string overlaps
    none of the others.
    """
    @text_udf("array<struct<kind:string,start:int,end:int>>")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t, threshold)] for t in texts], dtype=object)
    return found(text)
