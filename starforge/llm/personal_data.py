"""Find personal data in text: by form, and by a trained character tagger.

E-mail addresses, IP addresses, payment cards and phone numbers in their usual
form are found by pattern.  The spans so labelled in a bounded sample of texts
train a tagger, together with the same texts in which each span is written in
another way: phone numbers without ``+``, other separators, spaces around an ``@``.
The tagger then also finds such data where its form departs from the pattern.

The tagger reads whole texts in windows of 64 characters that overlap by half.
Every character is scored by two windows, and the one in whose middle it lies
counts more.  The joint scores are then decoded over whole stretches of text at
once, so windows cannot disagree and spans have any length.  Every span it may
report holds a digit or an ``@``, so windows without one are passed over.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.common import first_texts, in_slices
from starforge.llm.tagger import WINDOW, Tagger

# Kinds in the order in which spans with one start are listed; tag n is kind n - 1.
KINDS = ("email", "ip", "card", "phone")
_HALF, _EDGE = WINDOW // 2, WINDOW // 4

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_ANCHOR = re.compile(r"[0-9@]")
_DIGITS = re.compile(r"[0-9]")
_SEPARATORS = re.compile(r"[\x20().-]+")
# Half windows decoded in one go at most; longer stretches are cut there.
_LONGEST_STRETCH = 64


def passes_luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _is_ip(piece: str) -> bool:
    parts = re.findall("[0-9]+", piece)
    return len(parts) == 4 and all(len(p := x.lstrip("0")) <= 3 and int(p or 0) <= 255
                                   for x in parts)


def _is_card(piece: str) -> bool:
    digits = "".join(_DIGITS.findall(piece))
    return 12 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(piece: str) -> bool:
    return 9 <= len(_DIGITS.findall(piece)) <= 15


def _is_email(piece: str) -> bool:
    return "." in piece.partition("@")[2]


_HOLDS = {"email": _is_email, "ip": _is_ip, "card": _is_card, "phone": _is_phone}


def _emails(text: str) -> list[tuple[int, int, str]]:
    """Addresses by their ``@``: the part before it can only begin where its run does."""
    found, end = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and _LOCAL.match(text, start - 1):
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at)):
            end = domain.end()
            found.append((start, end, "email"))
        at = text.find("@", at + 1)
    return found


def formed_spans(text: str) -> list[tuple[int, int, str]]:
    """Personal data of the usual form, as (start, end, kind)."""
    if not _ANCHOR.search(text):
        return []
    found = _emails(text)
    for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)):
        found += [(m.start(), m.end(), kind) for m in pattern.finditer(text)
                  if _HOLDS[kind](m[0])]
    return found


def windows_of(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and bytes of the windows that hold a digit or an ``@``.

    Window k judges the characters from 32k to 32k + 31.
    """
    codes = np.frombuffer(text.encode("latin-1", "replace"), np.uint8)
    at = np.flatnonzero(((codes >= 48) & (codes <= 57)) | (codes == 64))
    last = (at + _EDGE) // _HALF
    blocks = np.unique(np.concatenate([last, last - 1]))
    blocks = blocks[(blocks >= 0) & (blocks * _HALF < len(codes))]
    padded = np.concatenate([np.zeros(_EDGE, np.uint8), codes, np.zeros(WINDOW, np.uint8)])
    return blocks, padded[blocks[:, None] * _HALF + np.arange(WINDOW)]


def rewritten(text: str, spans: list[tuple[int, int, str]], draw: np.random.Generator
              ) -> tuple[str, list[tuple[int, int, str]]]:
    """``text`` with each span in a form that its pattern misses, and the new spans."""
    pieces, found, end, length = [], [], 0, 0
    for start, stop, kind in sorted(spans):
        if start < end:
            continue
        value = text[start:stop]
        if kind == "phone":
            value = str(draw.choice(["", "0", "00"])) + value[1:]
        if kind == "email":
            value = value.replace("@", str(draw.choice([" @ ", "@ ", " @"])))
        elif kind != "ip":
            value = _SEPARATORS.sub(str(draw.choice([" ", "-", ".", "/"])), value)
        pieces += [text[end:start], value]
        length += start - end
        found.append((length, length + len(value), kind))
        length, end = length + len(value), stop
    return "".join([*pieces, text[end:]]), found


def train_tagger(docs: DataFrame, sample: int = 1000, text: str = "text") -> Tagger | None:
    """Train on the formed spans of at most ``sample`` distinct texts with a digit or an ``@``.

    The texts are those first by hash; each is read as it stands and with its spans
    :func:`rewritten`.  Without any such span there is nothing to learn and no tagger.
    """
    texts = first_texts(docs.select(F.col(text).alias("text"))
                        .where(F.col("text").rlike("[0-9@]")), sample).toPandas()["text"]
    windows, tags, draw = [], [], np.random.default_rng(1)
    labelled = [(value, formed_spans(value)) for value in texts]
    for value, spans in labelled + [rewritten(*one, draw) for one in labelled if one[1]]:
        own = np.zeros(len(value) + _EDGE + WINDOW, np.uint8)
        for start, end, kind in spans:
            own[start + _EDGE:end + _EDGE] = KINDS.index(kind) + 1
        blocks, codes = windows_of(value)
        windows.append(codes)
        tags.append(own[blocks[:, None] * _HALF + np.arange(WINDOW)])
    if not tags or not np.concatenate(tags).any():
        return None
    return Tagger(len(KINDS) + 1).fit(np.concatenate(windows), np.concatenate(tags))


def _stretch_tags(at: np.ndarray, scores: np.ndarray, tagger: Tagger
                  ) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and tags of all half windows that windows ``at`` cover.

    Window k covers the halves k and k + 1; halves in a row are decoded as one.
    """
    halves = np.unique(np.concatenate([at, at + 1]))
    weight = np.minimum(np.arange(WINDOW), np.arange(WINDOW)[::-1])[:, None, None] + np.float32(1)
    joint = np.zeros((_HALF, len(halves), scores.shape[2]), np.float32)
    shares = np.zeros((_HALF, len(halves), 1), np.float32)
    for half, part in ((at, slice(_HALF)), (at + 1, slice(_HALF, WINDOW))):
        place = np.searchsorted(halves, half)
        joint[:, place] += scores[part] * weight[part]
        shares[:, place] += weight[part]
    joint /= shares

    first = np.flatnonzero(np.diff(halves, prepend=-2) != 1)
    lengths = np.diff(first, append=len(halves))
    cut = [(f + i, min(_LONGEST_STRETCH, n - i)) for f, n in zip(first, lengths)
           for i in range(0, n, _LONGEST_STRETCH)]
    tags = np.empty((len(halves), _HALF), np.uint8)
    first, lengths = np.array(cut).T
    room = 1 << np.ceil(np.log2(lengths)).astype(int)  # stretches of like length go together
    for size in np.unique(room):
        begin, length = first[room == size], lengths[room == size]
        place = begin[:, None] + np.arange(size)
        held = np.arange(size) < length[:, None]
        some = joint[:, np.minimum(place, len(halves) - 1)] * held[None, :, :, None]
        best = tagger.best_tags(some.transpose(2, 0, 1, 3).reshape(size * _HALF, len(begin), -1))
        tags[place[held]] = best.reshape(len(begin), size, _HALF)[held]
    return halves, tags


def _tagged_spans(texts: list[str], tagger: Tagger) -> list[list[tuple[int, int, str]]]:
    """What the tagger finds in each text, where the kind's own rule holds."""
    cut = [windows_of(t) for t in texts]
    # Windows of all texts in one row of numbers, with a gap after each text.
    offset = np.cumsum([0, *(len(t) // _HALF + 4 for t in texts)])
    at = np.concatenate([blocks + o for (blocks, _), o in zip(cut, offset)])
    if not len(at):
        return [[] for _ in texts]
    every = np.concatenate([w for _, w in cut])
    scores = np.concatenate([tagger.scores(every[i:i + 4096]) for i in range(0, len(every), 4096)], 1)
    halves, tags = _stretch_tags(at, scores, tagger)
    found = []
    for text, start, end in zip(texts, offset, offset[1:]):
        own = slice(*np.searchsorted(halves, [start, end]))
        whole = np.zeros((end - start, _HALF), np.uint8)
        whole[halves[own] - start] = tags[own]
        whole = np.concatenate([[0], whole.ravel()[_EDGE:_EDGE + len(text)], [0]])
        edges = np.flatnonzero(np.diff(whole))
        found.append([(int(s), int(e), KINDS[whole[s + 1] - 1]) for s, e in zip(edges, edges[1:])
                      if whole[s + 1] and _HOLDS[KINDS[whole[s + 1] - 1]](text[s:e])])
    return found


def find_all(texts: list[str | None], tagger: Tagger | None
             ) -> list[list[tuple[int, int, str, bool]]]:
    """Spans of each text as (start, end, kind, whether of the usual form).

    They are sorted by start, then by kind as in ``KINDS``.  The tagger's spans
    are added where they touch none of the usual form.
    """
    found = []
    at = [i for i, t in enumerate(texts) if t and _ANCHOR.search(t)] if tagger else []
    tagged = dict(zip(at, _tagged_spans([texts[i] for i in at], tagger) if at else []))
    for i, text in enumerate(texts):
        own, more = sorted(formed_spans(text or "")), tagged.get(i, [])
        starts, reach = [s for s, _, _ in own], [*accumulate((e for _, e, _ in own), max)]
        apart = [m for m in more if not (n := bisect_left(starts, m[1])) or reach[n - 1] <= m[0]]
        found.append(sorted([(*s, True) for s in own] + [(*s, False) for s in apart],
                            key=lambda s: (s[0], KINDS.index(s[2]), s[1])))
    return found


def personal_spans(docs: DataFrame, text: str | Column = "text",
                   tagger: Tagger | None = None) -> Column:
    """Spans of a text column: array of kind, start, end (code points, end exclusive), formed.

    ``formed`` tells spans of the usual form from those that only the tagger
    found.  NULL and empty texts have no spans.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                      ("formed", pa.bool_())])

    def find(texts: pa.Array) -> pa.Array:
        return pa.array([[{"kind": k, "start": s, "end": e, "formed": f} for s, e, k, f in spans]
                         for spans in find_all(texts.to_pylist(), shared.value)], pa.list_(span))

    @F.arrow_udf("array<struct<kind:string,start:int,end:int,formed:boolean>>")
    def of(texts: pa.Array) -> pa.Array:
        return in_slices(find)(texts)

    return of(F.col(text) if isinstance(text, str) else text)
