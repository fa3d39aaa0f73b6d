"""Byte-pair encoding with a published vocabulary, and decoding.

A word is a doubly linked list of symbols.  A priority queue holds the merge
rank and position of each adjacent pair; the lowest rank merges first, the
leftmost on ties.  Entries whose pair has since changed are skipped.
"""

from __future__ import annotations

import heapq
import json
import re
import sys
import unicodedata
from array import array
from collections.abc import Callable, Sequence
from functools import lru_cache
from hashlib import sha256

from pyspark.sql import DataFrame

from riverbend.llm.texts import map_texts

# Distinct strings whose ids a Python worker remembers, in each of two tables.
REMEMBERED = 500_000
# ``word_pattern`` for lower-case ASCII texts.
PLAIN_WORDS = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[a-z]+|[0-9]|[^\t-\r a-z0-9]+").findall
# Separators that ``str.split`` knows besides white space.
CONTROL_SEPARATORS = "\x1c\x1d\x1e\x1f"


@lru_cache(1)
def character_classes() -> tuple[str, str]:
    """The Unicode letters and the Unicode numbers, each as ranges for a regular-expression set."""
    found: dict[str, list[list[int]]] = {"L": [], "N": []}
    for code in range(sys.maxunicode + 1):
        ranges = found.get(unicodedata.category(chr(code))[0])
        if ranges is not None:
            if ranges and ranges[-1][1] == code - 1:
                ranges[-1][1] = code
            else:
                ranges.append([code, code])
    letters, numbers = ("".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in found[kind]) for kind in "LN")
    return letters, numbers


@lru_cache(1)
def word_pattern() -> re.Pattern:
    """English contractions, runs of letters, single numbers, and runs of other visible characters."""
    letters, numbers = character_classes()
    space = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
    return re.compile(rf"'(?:s|t|re|ve|m|ll|d)|[{letters}]+|[{numbers}]|[^{space}{letters}{numbers}]+")


@lru_cache(1)
def byte_symbols() -> list[str]:
    """The visible character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class Vocabulary:
    """The entries, merge ranks and special strings of a ``tokenizers`` JSON file with word ends."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model = content["model"]
        ids = model["vocab"]
        self.end = model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.strings = [""] * (1 + max([*ids.values(), *self.special.values()]))
        for string, number in [*ids.items(), *self.special.items()]:
            self.strings[number] = string
        # (left id, right id) -> rank, and the id of the merged string by rank
        self.ranks: dict[tuple[int, int], int] = {}
        self.merged: list[int] = []
        for rank, (left, right) in enumerate(model["merges"]):
            self.ranks[ids[left], ids[right]] = rank
            self.merged.append(ids[left + right])
        symbols = byte_symbols()
        self.inner = [ids[s] for s in symbols]
        self.last = [ids[s + self.end] for s in symbols]


def merge_symbols(symbols: list[int], ranks: dict[tuple[int, int], int], merged: Sequence[int]) -> list[int]:
    """Apply the merges to a list of symbol ids, lowest rank first and leftmost on ties."""
    n = len(symbols)
    if n < 2:
        return symbols
    get = ranks.get
    queue = []
    for i in range(n - 1):
        rank = get((symbols[i], symbols[i + 1]))
        if rank is not None:
            queue.append((rank, i))
    if not queue:
        return symbols
    heapq.heapify(queue)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    while queue:
        rank, i = heapq.heappop(queue)
        j = after[i]
        if j >= n or symbols[i] < 0 or get((symbols[i], symbols[j])) != rank:
            continue  # one of the two symbols has been merged since
        symbols[i] = new = merged[rank]
        symbols[j] = -1
        after[i] = k = after[j]
        if k < n:
            before[k] = i
            rank = get((new, symbols[k]))
            if rank is not None:
                heapq.heappush(queue, (rank, i))
        h = before[i]
        if h >= 0:
            rank = get((symbols[h], new))
            if rank is not None:
                heapq.heappush(queue, (rank, h))
    return [s for s in symbols if s >= 0]


class Remembered(dict):
    """Ids of strings as little-endian unsigned 32-bit integers, computed at the first use of a string.

    When half full, the table becomes the old half; strings that are used again
    move from there to the new one, and the others are forgotten at the next turn.
    """

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode
        self.old: dict[str, bytes] = {}

    def __missing__(self, string: str) -> bytes:
        ids = self.old.get(string)
        if ids is None:
            ids = self.encode(string)
        if len(string) < 64:
            self[string] = ids
        return ids

    def turn(self) -> None:
        if len(self) > REMEMBERED // 2:
            self.old = dict(self)
            self.clear()


class Encoder:
    """Encode whole texts; special strings in a text get their own ids.

    White space always ends a word, so a text is cut there first.  The parts
    between, with their punctuation and capitals, recur often and are looked up.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.parts = Remembered(self.encode_part)
        self.words = Remembered(self.encode_word)
        self.find = word_pattern().findall
        special = sorted(vocabulary.special, key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special))) if special else None

    def encode_word(self, word: str) -> bytes:
        data = word.encode()
        inner = self.vocabulary.inner
        symbols = [inner[b] for b in data]
        symbols[-1] = self.vocabulary.last[data[-1]]
        ids = array("I", merge_symbols(symbols, self.vocabulary.ranks, self.vocabulary.merged))
        if sys.byteorder == "big":
            ids.byteswap()
        return ids.tobytes()

    def encode_part(self, text: str) -> bytes:
        """The ids of a text without special strings."""
        find = PLAIN_WORDS
        if not text.isascii():
            # Lower case character by character: a final capital sigma gets no form of its own.
            text, find = unicodedata.normalize("NFC", text).replace("Σ", "σ"), self.find
        text = text.lower()
        return self.words[text] if text.isalpha() else b"".join(map(self.words.__getitem__, find(text)))

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers; none for NULL or blank texts."""
        if not text:
            return b""
        self.parts.turn()
        self.words.turn()
        if self.special is None or not self.special.search(text):
            return self._plain(text)
        found, last = [], 0
        for match in self.special.finditer(text):
            found += [self._plain(text[last : match.start()]), self.vocabulary.special[match[0]].to_bytes(4, "little")]
            last = match.end()
        return b"".join(found) + self._plain(text[last:])

    def _plain(self, text: str) -> bytes:
        if any(c in text for c in CONTROL_SEPARATORS):
            return self.encode_part(text)
        return b"".join(map(self.parts.__getitem__, text.split()))

    def decode(self, ids: bytes) -> str:
        """The vocabulary strings of the ids, joined by spaces as the file names no decoder."""
        return " ".join(map(self.vocabulary.strings.__getitem__, memoryview(ids).cast("I")))


class LibraryEncoder(Encoder):
    """The same ids, with words encoded by the ``tokenizers`` library: for jobs that only need the ids."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__(Vocabulary(path))
        self.tokenize = Tokenizer.from_file(path).model.tokenize
        self.symbols = byte_symbols()

    def encode_word(self, word: str) -> bytes:
        if not (word.isascii() and word.isprintable()):
            word = "".join([self.symbols[b] for b in word.encode()])
        return b"".join([token.id.to_bytes(4, "little") for token in self.tokenize(word)])


@lru_cache(2)
def encoder(path: str) -> Encoder:
    """The encoder of a vocabulary file, kept with its memory for later tasks of the worker."""
    return Encoder(Vocabulary(path))


@lru_cache(2)
def library_encoder(path: str) -> Encoder:
    """As ``encoder``, for a ``LibraryEncoder``."""
    return LibraryEncoder(path)


def encode_texts(df: DataFrame, vocabulary: str, text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``keep`` columns plus ``ids`` (binary, little-endian unsigned 32-bit), ``n_tokens`` and ``decoded``.

    NULL, empty and blank texts have no ids and decode to an empty string.
    Repeated rows each give their own row.
    """

    def make():
        coder = encoder(vocabulary)

        def run(texts: list) -> tuple:
            ids = [coder.encode(t) for t in texts]
            return ids, [len(i) // 4 for i in ids], [coder.decode(i) for i in ids]

        return run

    return map_texts(df, text, keep, "ids binary, n_tokens long, decoded string", make)


def round_trip_digests(df: DataFrame, vocabulary: str, text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``keep`` columns, ``n_tokens`` and the SHA-256 of each text's ids and of what they decode to.

    The same as hashing the columns of ``encode_texts``, without moving ids and
    decoded texts out of the Python worker.
    """

    def make():
        coder = encoder(vocabulary)

        def run(texts: list) -> tuple:
            ids = [coder.encode(t) for t in texts]
            decoded = [sha256(coder.decode(i).encode()).hexdigest() for i in ids]
            return [len(i) // 4 for i in ids], [sha256(i).hexdigest() for i in ids], decoded

        return run

    return map_texts(df, text, keep, "n_tokens long, ids_sha256 string, decoded_sha256 string", make)
