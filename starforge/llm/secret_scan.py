"""Find credentials in text, alone and as sets of parts.

Some secrets show by their own form: an assigned password, an access key id, a
long hexadecimal string.  Others are too weak alone: a name, a random-looking
string, a service address.  Those are reported only where complementary parts
stand together: an interval join within each document links secrets with the
identifiers and endpoints at most ``SCOPE`` characters away.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from starforge.llm.common import in_slices

# Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "identifier", "secret", "endpoint")
# Greatest distance, in characters, between parts of one credential.
SCOPE = 200

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                     r"([A-Za-z0-9+/_.=-]+)", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
_IDENTIFIER = re.compile(
    r"""(?<![A-Za-z0-9])(?:user(?:_?name|[_\x20]?id)?|login|account(?:_?name)?|client_?id|"""
    r"""(?<!secret_)access_?key(?:_?id)?)["']?\x20?[:=]\x20?["']?([A-Za-z0-9_.@-]{3,})""",
    re.ASCII | re.IGNORECASE)
_ENDPOINT = re.compile(r"""(?:https?|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqps?)://"""
                       r"""[^\s"'<>]+""")
_RANDOM = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}=*")


def strong_spans(text: str) -> list[tuple[int, int, str]]:
    """Secrets that show by their own form, as (start, end, kind)."""
    found = [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text)
                  if m.end() - m.start() >= 20]
    return found + [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]


def _looks_random(word: str) -> bool:
    return (any(map(str.isdigit, word)) and any(map(str.isupper, word))
            and any(map(str.islower, word)))


def linked_spans(text: str, strong: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """Weak parts that have their complement within ``SCOPE`` characters."""
    names = [(m.start(), m.end(), "identifier") for m in _IDENTIFIER.finditer(text)]
    places = [(m.start(), m.end(), "endpoint") for m in _ENDPOINT.finditer(text)]
    access = [s for s in strong if s[2] == "access"]
    if not names and not places and not access:
        return []
    secrets = [(m.start(), m.end(), "secret") for m in _RANDOM.finditer(text)
               if _looks_random(m[0])]
    known = set(_with_partner(secrets, strong + places, 0))
    secrets = [s for s in secrets if s not in known]
    keys = secrets + [s for s in strong if s[2] != "access"]
    return (_with_partner(secrets, names + places + access, SCOPE)
            + _with_partner(names + places, keys, SCOPE))


def _with_partner(spans: list[tuple], others: list[tuple], distance: int) -> list[tuple]:
    """The spans that have one of ``others`` less than ``distance`` characters away."""
    others = sorted(others)
    starts = [o[0] for o in others]
    reach = list(accumulate((o[1] for o in others), max))
    return [s for s in spans if (i := bisect_left(starts, s[1] + distance))
            and reach[i - 1] > s[0] - distance]


def scan(text: str | None) -> list[tuple[int, int, str]]:
    """All spans of ``text`` by start, then by kind as in ``KINDS``."""
    strong = strong_spans(text or "")
    return sorted(strong + linked_spans(text or "", strong),
                  key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def secret_spans(text: str | Column) -> Column:
    """Spans of a text column: array of kind, start, end (code points, end exclusive).

    NULL and empty texts have none.
    """
    return span_column(text, scan)


def span_column(text: str | Column, find) -> Column:
    """Apply ``find`` (text to a list of start, end, kind) to a text column."""
    def spans(texts: pa.Array) -> pa.Array:
        return pa.array([[{"kind": k, "start": s, "end": e} for s, e, k in find(t.as_py())]
                         for t in texts],
                        pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()),
                                            ("end", pa.int32())])))

    @F.arrow_udf("array<struct<kind:string,start:int,end:int>>")
    def of(texts: pa.Array) -> pa.Array:
        return in_slices(spans)(texts)

    return of(F.col(text) if isinstance(text, str) else text)
