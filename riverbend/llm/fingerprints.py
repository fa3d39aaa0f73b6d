"""Fingerprints of texts from prefix polynomial hashes.

A text's prefix array holds the hash of each of its beginnings.  The hash of
any span follows from two of its entries, so any two spans compare in constant
time and the longest common extension of two positions is a binary search.

A fingerprint keeps the hashes of some beginnings and some endings of a text,
and of the pieces between cut points that depend on the content alone.  Two
fingerprints tell how much of the texts agrees from the start and from the end,
or piece by piece, so a text stays close to copies with some changed parts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbend.llm.ordering import RANGE_ROWS, range_starts
from riverbend.llm.texts import slices

# Two primes below 2^31, so that products fit into 64 bits, and a base for each.
PRIMES = (2_147_483_647, 2_147_483_629)
BASES = (1_000_003, 1_618_033_989)
# A fingerprint has between half as many and this many beginnings, and as many endings.
MOST_MARKS = 32
# Characters whose hash decides on a cut point.
WINDOW = 12


class Powers:
    """Powers of a base and of its inverse, up to the longest text seen."""

    def __init__(self, prime: int, base: int):
        self.prime = prime
        self.steps = (base, pow(base, -1, prime))
        self.tables = [np.ones(1, "uint64"), np.ones(1, "uint64")]

    def up_to(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        while len(self.tables[0]) < size:
            n = len(self.tables[0])
            self.tables = [
                np.concatenate([t, t * np.uint64(pow(step, n, self.prime)) % np.uint64(self.prime)])
                for t, step in zip(self.tables, self.steps)
            ]
        return self.tables[0], self.tables[1]


@lru_cache(1)
def powers() -> tuple[Powers, ...]:
    return tuple(Powers(p, b) for p, b in zip(PRIMES, BASES))


class PrefixHashes:
    """Hashes of all beginnings of a text; answers questions on any of its spans."""

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype("uint64") + np.uint64(1)
        self.size = len(codes)
        self.prefixes = []
        for p in powers():
            forward, _ = p.up_to(self.size + 1)
            sums = np.zeros(self.size + 1, "uint64")
            np.cumsum(codes * forward[: self.size] % np.uint64(p.prime), out=sums[1:])
            self.prefixes.append(sums)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """62-bit hashes of the spans ``[start, end)``; equal spans have equal hashes wherever they stand."""
        halves = []
        for p, sums in zip(powers(), self.prefixes):
            _, back = p.up_to(self.size + 1)
            prime = np.uint64(p.prime)
            halves.append((sums[ends] - sums[starts]) % prime * back[starts] % prime)
        return halves[0] << np.uint64(31) | halves[1]

    def span(self, start: int, end: int) -> int:
        return int(self.spans(np.array([start]), np.array([end]))[0])


def common_extension(a: PrefixHashes, i: int, b: PrefixHashes, j: int) -> int:
    """Length of the longest common span that starts at ``i`` in one text and at ``j`` in the other."""
    low, high = 0, min(a.size - i, b.size - j)
    while low < high:
        middle = (low + high + 1) // 2
        if a.span(i, i + middle) == b.span(j, j + middle):
            low = middle
        else:
            high = middle - 1
    return low


def cut_points(values: np.ndarray, reach: int) -> np.ndarray:
    """Positions whose value is smaller than the ``reach`` values before and no greater than those behind.

    ``reach`` is a power of two.  Cut points of a greater reach are among those of a smaller one.
    """
    least, width = values, 1  # the minimum of ``width`` values from each position on
    while width < reach:
        least, width = np.minimum(least[: len(least) - width], least[width:]), 2 * width
    middle = values[reach : len(values) - reach]
    before, behind = least[: len(middle)], least[reach + 1 : reach + 1 + len(middle)]
    return np.flatnonzero((middle < before) & (middle <= behind)) + reach


def pieces(hashes: PrefixHashes, reach: int) -> str:
    """``<hash><length>`` of each piece between cut points, joined by dots."""
    edges = np.array([0, hashes.size])
    if hashes.size >= WINDOW + 2 * reach:
        starts = np.arange(hashes.size - WINDOW + 1)
        edges = np.concatenate([[0], cut_points(hashes.spans(starts, starts + WINDOW), reach), [hashes.size]])
    found = hashes.spans(edges[:-1], edges[1:]) & np.uint64(0xFFFFFFFF)
    return ".".join(f"{h:08x}{n:x}" for h, n in zip(found.tolist(), np.diff(edges).tolist()))


def agreeing_pieces(a: str, b: str) -> int:
    """Characters in pieces that two texts share, each piece as often as both hold it."""
    shared = Counter(a.split(".")) & Counter(b.split("."))
    return sum(int(piece[8:], 16) * times for piece, times in shared.items())


def fingerprint(text: str) -> str:
    """``<length>:<whole text>:<beginnings>:<endings>:<pieces>:<larger pieces>`` in hexadecimal.

    Beginnings and endings have lengths that are multiples of the smallest
    power of two that gives at most ``MOST_MARKS`` of them.  Their hashes are cut
    to 32 bits.  Larger pieces are those that a text of twice the length has.
    """
    hashes = PrefixHashes(text)
    n = hashes.size
    lengths = np.arange(1, n // mark_step(n) + 1) * mark_step(n)
    zeros = np.zeros_like(lengths)
    starts = np.concatenate([[0], zeros, n - lengths])
    ends = np.concatenate([[n], lengths, zeros + n])
    found = hashes.spans(starts, ends)
    marks = (found[1:] & np.uint64(0xFFFFFFFF)).astype(">u4").tobytes().hex()
    reach = max(1, mark_step(n) // 4)
    inner = f"{pieces(hashes, reach)}:{pieces(hashes, 2 * reach)}" if n else ":"
    return f"{n:x}:{int(found[0]):016x}:{marks[: len(marks) // 2]}:{marks[len(marks) // 2 :]}:{inner}"


def mark_step(size: int) -> int:
    """Characters between two marks of a text of ``size`` characters."""
    return 1 << max(0, -(-size // MOST_MARKS) - 1).bit_length()


def likeness(a: str, b: str) -> float:
    """Share of the longer text that two fingerprints show to agree, from both ends or piece by piece.

    1 for equal texts, two empty ones included; 0 if only one is empty.
    """
    if a == b:
        return 1.0
    (size_a, _, *marks_a, small_a, large_a), (size_b, _, *marks_b, small_b, large_b) = a.split(":"), b.split(":")
    n, m = int(size_a, 16), int(size_b, 16)
    if not n or not m:
        return 0.0
    step = max(mark_step(n), mark_step(m))
    agreed = 0
    for x, y in zip(marks_a, marks_b):
        stride_x, stride_y = step // mark_step(n), step // mark_step(m)
        low, high = 0, min(n, m) // step
        while low < high:  # beginnings agree up to some length and differ from there on
            middle = (low + high + 1) // 2
            i, j = middle * stride_x * 8, middle * stride_y * 8
            if x[i - 8 : i] == y[j - 8 : j]:
                low = middle
            else:
                high = middle - 1
        agreed += low * step
    reach_a, reach_b = (max(1, mark_step(size) // 4) for size in (n, m))
    if reach_a == reach_b:
        agreed = max(agreed, agreeing_pieces(small_a, small_b))
    elif 2 * reach_a == reach_b:
        agreed = max(agreed, agreeing_pieces(large_a, small_b))
    elif reach_a == 2 * reach_b:
        agreed = max(agreed, agreeing_pieces(small_a, large_b))
    return min(agreed, n, m) / max(n, m)


def compare_with_edits(df: DataFrame, key: str = "doc_id", text: str = "text", rows: int = RANGE_ROWS) -> DataFrame:
    """Fingerprint each text and an edited form of it, and compare it with both that and the next text.

    The edit replaces the last quarter of a text (rounded down) by as many
    characters from the start of the next text in ascending order of the
    ``key``, or by all of it if it is shorter; the first text follows the last.
    Rows of equal keys follow in a fixed order.  Rows without a key
    are left out.  NULL counts as an empty text.  A table of one row follows
    itself.

    Texts move once, compressed, to the task of their range of keys.  The first
    text of each range goes to the range before it as well.
    """
    spark = df.sparkSession
    starts = range_starts(df, key, rows)
    columns = (
        "key long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )
    if not starts:
        return spark.createDataFrame([], columns).withColumnRenamed("key", key)
    source = df.select(F.col(f"`{key}`").cast("long").alias("key"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        first = np.array(starts)
        pack = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            for part in slices(batch, "text"):
                keys = part.column(0).to_numpy(zero_copy_only=False)
                data = [pack(t.encode()) for t in part.column(1).to_pylist()]
                at = np.searchsorted(first, keys, "right") - 1
                also = np.flatnonzero(first[at] == keys)
                order = np.concatenate([np.arange(len(keys)), also])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate([at, (at[also] - 1) % len(first)]).astype("int32")),
                        pa.array(np.arange(len(order)) >= len(keys)),
                        pa.array(keys[order]),
                        pa.array([data[i] for i in order], pa.binary()),
                    ],
                    ["range", "follows", "key", "data"],
                )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        unpack = zstandard.ZstdDecompressor().decompress
        names = ["key", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
        last = None  # the row before: range, key, text and fingerprint
        for batch in batches:
            out: list[tuple] = []
            for at, follows, number, data in zip(*(c.to_pylist() for c in batch.columns)):
                if follows and last is None:
                    continue
                content = unpack(data).decode()
                mark = fingerprint(content)
                if last is not None and last[0] == at:
                    _, own, before, own_mark = last
                    cut = len(before) // 4
                    edited = before[: len(before) - cut] + content[:cut]
                    edited_mark = fingerprint(edited)
                    out.append(
                        (own, len(before), sha256(edited.encode()).hexdigest(), own_mark, edited_mark)
                        + (likeness(own_mark, edited_mark), likeness(own_mark, mark))
                    )
                last = None if follows else (at, number, content, mark)
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names)

    dealt = source.where("key is not null").mapInArrow(deal, "range int, follows boolean, key long, data binary")
    ordered = dealt.repartitionById(len(starts), F.col("range")).sortWithinPartitions("range", "follows", "key", "data")
    return ordered.mapInArrow(compare, columns).withColumnRenamed("key", key)
