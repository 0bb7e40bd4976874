"""Encode text with a word-level BPE vocabulary, and decode the ids.

Works from a tokenizer file whose words end in a suffix such as ``</w>``.  The
file is read on the driver and broadcast; it has a fixed size.  Word results
are kept in a bounded cache, since a corpus repeats most of its words.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from starforge.llm.common import in_slices

_BITS = 20  # a merge is its rank, then the id it makes, in one integer
_MASK = (1 << _BITS) - 1
_NONE = 1 << 62
# Words above this many bytes are merged with a heap instead of repeated scans.
SHORT_WORD = 100
# Words kept per Python process; the cache starts anew beyond that.
CACHED_WORDS = 200_000


def _byte_letters() -> list[str]:
    """The letter that stands for each byte: itself if printable, else one from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


# Letters and numbers that Unicode 16 added, as first and last of each range.
UNICODE_16 = [
    (0x1C89, 0x1C8A), (0xA7CB, 0xA7CD), (0xA7DA, 0xA7DC), (0x105C0, 0x105F3), (0x10D40, 0x10D65),
    (0x10D6F, 0x10D85), (0x10EC2, 0x10EC4), (0x11380, 0x113B7), (0x113D1, 0x113D3), (0x116D0, 0x116E3),
    (0x11BC0, 0x11BE0), (0x11BF0, 0x11BF9), (0x13460, 0x143FA), (0x16100, 0x1611D), (0x16130, 0x16139),
    (0x16D40, 0x16D6C), (0x16D70, 0x16D79), (0x18CFF, 0x18CFF), (0x1CCF0, 0x1CCF9), (0x1E5D0, 0x1E5FA)]
# Capitals that Unicode 16 and 17 added, with their small letters.
NEW_CAPITALS = {0x1C89: 0x1C8A, 0xA7CB: 0x264, 0xA7CC: 0xA7CD, 0xA7CE: 0xA7CF, 0xA7D2: 0xA7D3,
                0xA7D4: 0xA7D5, 0xA7DA: 0xA7DB, 0xA7DC: 0x19B,
                **{c: c + 32 for c in range(0x10D50, 0x10D66)},
                **{c: c + 27 for c in range(0x16EA0, 0x16EB9)}}


def _newer(kind: str) -> list[str]:
    """Letters or numbers (``L``, ``N``) to ``regex`` that this Python does not know yet."""
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    return [c for c in regex.findall(rf"\p{{{kind}}}", every) if unicodedata.category(c) == "Cn"]


def _ranges(chars: list[str]) -> str:
    """A regular expression's character class, by its ranges."""
    codes = set(map(ord, chars))
    first = sorted(c for c in codes if c - 1 not in codes)
    last = sorted(c for c in codes if c + 1 not in codes)
    return "[" + "".join(f"{chr(a)}-{chr(b)}" for a, b in zip(first, last)) + "]"


class WordBpe:
    """A vocabulary with its merges; ``encode`` and ``token`` are its two directions."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, added = spec["model"], spec["added_tokens"]
        if model["type"] != "BPE" or not model["end_of_word_suffix"]:
            raise ValueError(f"{path} holds no BPE vocabulary with an end-of-word suffix")
        ids = model["vocab"]
        self.merges = {ids[a] << _BITS | ids[b]: rank << _BITS | ids[a + b]
                       for rank, (a, b) in enumerate(model["merges"])}
        letters = _byte_letters()
        self.inner = [ids[c] for c in letters]
        self.last = [ids[c + model["end_of_word_suffix"]] for c in letters]
        self.special = {t["content"]: array("i", [t["id"]]).tobytes() for t in added}
        self.words = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        # Texts with characters newer than this Python take a path of their own, on which
        # those that came after Unicode 16 are no letters, as in the vocabulary's words.
        newer = {kind: _newer(kind) for kind in "LN"}
        self.newer = _ranges(newer["L"] + newer["N"]) if any(newer.values()) else r"(?!)"
        self.older_words = self.words
        for kind, chars in newer.items():
            if newest := [c for c in chars if not any(a <= ord(c) <= b for a, b in UNICODE_16)]:
                self.older_words = self.older_words.replace(
                    rf"\p{{{kind}}}", rf"[\p{{{kind}}}--{_ranges(newest)}]")
        by_id = {i: t for t, i in ids.items()} | {t["id"]: t["content"] for t in added}
        self.tokens = [by_id.get(i, "") for i in range(max(by_id) + 1)]
        self._ready()

    def _ready(self) -> None:
        self.find = regex.compile(self.words).findall
        self.has_newer = regex.compile(self.newer).search
        self.find_older = regex.compile(self.older_words, regex.V1).findall
        self.split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split
        self.cache = _Cache(self)
        self.written = pa.array(self.tokens, pa.string())

    def __getstate__(self) -> dict:
        return {k: v for k, v in vars(self).items() if k not in (
            "find", "has_newer", "find_older", "split", "cache", "written")}

    def __setstate__(self, state: dict) -> None:
        vars(self).update(state)
        self._ready()

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as packed 32-bit integers."""
        if len(self.cache) > CACHED_WORDS:
            self.cache.clear()
        parts = self.split(text) if self.special else [text]
        return b"".join(self.special[part] if i % 2 else self._plain(part)
                        for i, part in enumerate(parts))

    def _plain(self, text: str) -> bytes:
        # Letters are lower-cased one by one: a sigma at a word's end is like any other.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        if text.isascii() or not self.has_newer(text):
            return b"".join(map(self.cache.__getitem__, self.find(text)))
        return b"".join(map(self.cache.__getitem__, self.find_older(text.translate(NEW_CAPITALS))))

    def merge(self, word: str) -> list[int]:
        """The ids of one word."""
        data = word.encode()
        parts = [self.inner[b] for b in data]
        parts[-1] = self.last[data[-1]]
        return self._scan(parts) if len(parts) <= SHORT_WORD else self._heap(parts)

    def _scan(self, parts: list[int]) -> list[int]:
        """Join the adjacent pair of lowest rank, again and again; leftmost first."""
        rank = self.merges.get
        ranks = [rank(a << _BITS | b, _NONE) for a, b in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) != _NONE:
            i = ranks.index(best)
            parts[i] = best & _MASK
            del parts[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank(parts[i - 1] << _BITS | parts[i], _NONE)
            if i < len(ranks):
                ranks[i] = rank(parts[i] << _BITS | parts[i + 1], _NONE)
        return parts

    def _heap(self, parts: list[int]) -> list[int]:
        """As :meth:`_scan`, in time that grows with n log n."""
        rank, n = self.merges.get, len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        waiting = [(r, i) for i in range(n - 1)
                   if (r := rank(parts[i] << _BITS | parts[i + 1], _NONE)) != _NONE]
        heapq.heapify(waiting)
        while waiting:
            best, i = heapq.heappop(waiting)
            j = after[i]
            if parts[i] < 0 or j >= n or rank(parts[i] << _BITS | parts[j], _NONE) != best:
                continue  # one of the two was joined meanwhile
            parts[i], parts[j], after[i] = best & _MASK, -1, after[j]
            if after[i] < n:
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < n:
                    found = rank(parts[left] << _BITS | parts[right], _NONE)
                    if found != _NONE:
                        heapq.heappush(waiting, (found, left))
        return [p for p in parts if p >= 0]


class _Cache(dict):
    """Packed ids by word, filled as words are asked for."""

    def __init__(self, bpe: WordBpe):
        super().__init__()
        self.bpe = bpe

    def __missing__(self, word: str) -> bytes:
        packed = array("i", self.bpe.merge(word)).tobytes()
        if len(word) <= SHORT_WORD:
            self[word] = packed
        return packed


def _ids(bpe: WordBpe, texts: pa.Array) -> pa.ListArray:
    packed = [bpe.encode(t.as_py() or "") for t in texts]
    ends = np.cumsum([0, *map(len, packed)], dtype=np.int64) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                    pa.array(np.frombuffer(b"".join(packed), np.int32)))


def _texts(bpe: WordBpe, ids: pa.ListArray) -> pa.Array:
    tokens = bpe.written.take(ids.flatten())
    ends = pc.subtract(ids.offsets, ids.offsets[0])  # a slice counts from where it begins
    joined = pc.binary_join(pa.ListArray.from_arrays(ends, tokens), " ")
    return joined if ids.null_count == 0 else pc.if_else(ids.is_valid(), joined, None)


class Tokenizer:
    """Column functions of one tokenizer file."""

    def __init__(self, spark: SparkSession, path: str):
        self._shared = spark.sparkContext.broadcast(WordBpe(path))

    def encode(self, text: str | Column) -> Column:
        """Token ids of a text column, without added special tokens.

        NULL and texts without words give an empty array.  A special token
        written out in the text becomes its id.
        """
        shared = self._shared

        @F.arrow_udf("array<int>")
        def of(texts: pa.Array) -> pa.Array:
            return in_slices(lambda some: _ids(shared.value, some))(texts)

        return of(F.col(text) if isinstance(text, str) else text)

    def decode(self, ids: str | Column) -> Column:
        """The tokens of an array of ids, special ones too, joined by single spaces."""
        shared = self._shared

        @F.arrow_udf("string")
        def of(rows: pa.Array) -> pa.Array:
            return in_slices(lambda some: _texts(shared.value, some))(rows)

        return of(F.col(ids) if isinstance(ids, str) else ids)

    def round_trip(self, text: str | Column) -> Column:
        """A struct of ``ids``, as by :meth:`encode`, and ``decoded``, as by :meth:`decode`.

        Spark merges ``decode(encode(text))`` with a use of the ids into one
        step that encodes each text twice; this encodes it once.
        """
        shared = self._shared

        def both(texts: pa.Array) -> pa.Array:
            ids = _ids(shared.value, texts)
            return pa.StructArray.from_arrays([ids, _texts(shared.value, ids)], ["ids", "decoded"])

        @F.arrow_udf("struct<ids:array<int>,decoded:string>")
        def of(texts: pa.Array) -> pa.Array:
            return in_slices(both)(texts)

        return of(F.col(text) if isinstance(text, str) else text)
