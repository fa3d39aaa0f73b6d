"""Ranked search by words: the best documents for each query, exactly, with ball trees.

A document is a sparse vector: for each word of the queries, its weight times
how often the document holds it, dampened and adjusted to the document's
length.  A query is the vector of its word counts, so a score is an inner
product.

Each task packs its documents into ball trees.  No document of a ball with
centre ``c`` and radius ``r`` scores more than ``q·c + |q| r``.  Balls are
visited best first, until none can beat the documents found so far.  Bounds are
rounded up, and scores are sums of whole numbers, so no result is lost and none
depends on how documents fall into tasks.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbend.llm.texts import map_texts, slices
from riverbend.operators.ranking import top_n_per_group
from riverbend.session import materialize

# Distinct words of the queries that are searched at once; further queries take another pass.
BLOCK_WORDS = 20_000
TREE_DOCUMENTS = 4096
LEAF_DOCUMENTS = 64
# Relative error that sums of doubles stay far below.
ROUNDING = 1e-10

# How much the length of a document counts, in percent, and how soon repeats of a word stop counting, in thousandths.
LENGTH_SHARE = 75
SATURATION = 8
SCALE = 1_000_000_000

# Bytes of UTF-8 text: A-Z in lower case, and a space for each ASCII character that is no letter or digit.
FOLDED = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))

Found = tuple[int, bool, int]  # minus the score, whether the key is NULL, key


def words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and all other characters beyond ASCII; only A-Z are put in lower case."""
    return (text or "").encode().translate(FOLDED).split()


def query_blocks(queries: DataFrame, key: str, text: str) -> Iterator[list[tuple[object, Counter]]]:
    """Queries as word counts, in blocks with about ``BLOCK_WORDS`` distinct words; the driver holds one block."""
    block, seen = [], set()
    for row in queries.select(F.col(f"`{key}`"), F.col(f"`{text}`")).toLocalIterator():
        counts = Counter(words(row[1]))
        if block and len(seen | counts.keys()) > BLOCK_WORDS:
            yield block
            block, seen = [], set()
        block.append((row[0], counts))
        seen |= counts.keys()
    if block:
        yield block


def word_counts(df: DataFrame, numbers: dict[bytes, int], text: str, key: str) -> DataFrame:
    """``key``, ``n_words``, and the numbers and counts of the known words of each text (binary, 32-bit)."""

    def make():
        def run(texts: list) -> tuple:
            sizes, found, counts = [], [], []
            for text in texts:
                own = words(text)
                known = np.fromiter(map(numbers.get, own, repeat(-1)), "int32", len(own))
                known, times = np.unique(known[known >= 0], return_counts=True)
                sizes.append(len(own))
                found.append(known.tobytes())
                counts.append(times.astype("int32").tobytes())
            return sizes, found, counts

        return run

    source = df.select(F.col(f"`{key}`").cast("long").alias("key"), F.col(f"`{text}`").alias("text"))
    return materialize(map_texts(source, "text", ["key"], "n_words long, words binary, counts binary", make), "word-counts")


def documents_per_word(counted: DataFrame, size: int) -> np.ndarray:
    """The number of texts that hold each known word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, "int64")
        for batch in batches:
            for part in slices(batch, "words"):
                total += np.bincount(np.frombuffer(b"".join(part.column(0).to_pylist()), "int32"), minlength=size)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["word", "texts"])

    total = np.zeros(size, "int64")
    for row in counted.select("words").mapInArrow(run, "word long, texts long").groupBy("word").agg(F.sum("texts")).collect():
        total[row[0]] = row[1]
    return total


@dataclass
class Vectors:
    """Sparse vectors of whole numbers, none of them empty."""

    keys: np.ndarray  # of objects, None for NULL
    starts: np.ndarray
    words: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def take(self, rows: np.ndarray) -> Vectors:
        sizes = np.diff(self.starts, append=len(self.words))[rows]
        starts = np.cumsum(sizes) - sizes
        at = np.repeat(self.starts[rows] - starts, sizes) + np.arange(sizes.sum())
        return Vectors(self.keys[rows], starts, self.words[at], self.values[at])

    def dot(self, other: np.ndarray) -> np.ndarray:
        return np.add.reduceat(self.values * other[self.words], self.starts)

    def dense(self, row: int, size: int) -> np.ndarray:
        one = self.take(np.array([row]))
        return np.bincount(one.words, one.values, size)


class Ball:
    """Vectors within a radius of their centre, halved further down to leaves."""

    def __init__(self, vectors: Vectors, size: int):
        self.centre = np.bincount(vectors.words, vectors.values, size) / len(vectors)
        squares = np.add.reduceat(vectors.values.astype(float) ** 2, vectors.starts)
        own = self.centre @ self.centre
        apart = squares - 2 * vectors.dot(self.centre) + own
        self.radius = (max(apart.max(), 0) + ROUNDING * (squares.max() + own)) ** 0.5
        self.vectors, self.halves = vectors, ()
        if len(vectors) > LEAF_DOCUMENTS:
            one = vectors.dense(int(apart.argmax()), size)
            other = vectors.dense(int((squares - 2 * vectors.dot(one)).argmax()), size)
            order = np.argsort(vectors.dot(one - other), kind="stable")
            half = len(order) // 2
            self.vectors, self.halves = None, tuple(Ball(vectors.take(part), size) for part in (order[:half], order[half:]))

    def bound(self, words: np.ndarray, counts: np.ndarray, length: float) -> float:
        """No vector in the ball has a greater inner product with the query."""
        return float(self.centre[words] @ counts + length * self.radius) * (1 + ROUNDING)


def search(ball: Ball, words: np.ndarray, counts: np.ndarray, size: int, best: list[Found], k: int) -> list[Found]:
    """The ``k`` best of ``best`` and the documents of a tree, those with a score above 0."""
    query = np.zeros(size, "int64")
    query[words] = counts
    length = float(counts @ counts) ** 0.5
    least = -best[-1][0] if len(best) == k else 1
    heap = [(-ball.bound(words, counts, length), 0, ball)]
    pushed = 0
    while heap and -heap[0][0] >= least:
        ball = heapq.heappop(heap)[2]
        for half in ball.halves:
            bound = half.bound(words, counts, length)
            if bound >= least:
                pushed += 1
                heapq.heappush(heap, (-bound, pushed, half))
        if ball.vectors:
            scores = ball.vectors.dot(query)
            rows = np.flatnonzero(scores >= least)
            if len(rows):
                keys = ball.vectors.keys[rows]
                found = [(-int(score), key is None, key or 0) for score, key in zip(scores[rows], keys)]
                best = sorted(best + found)[:k]
                least = -best[-1][0] if len(best) == k else 1
    return best


def best_of_block(df: DataFrame, block: list[tuple[object, Counter]], k: int, text: str, key: str) -> DataFrame:
    """``query`` (its number in the block), ``key`` and ``score`` of the best documents that each task has found."""
    numbers = {word: i for i, word in enumerate(dict.fromkeys(word for _, counts in block for word in counts))}
    size = len(numbers)
    counted = word_counts(df, numbers, text, key)
    texts, total = counted.where("n_words > 0").agg(F.count("*"), F.coalesce(F.sum("n_words"), F.lit(1))).first()
    held = documents_per_word(counted, size)
    weights = np.array([floor(1000 * log((2 * texts + 2) / (2 * n + 1))) for n in held.tolist()], "int64")
    queries = [(np.array([numbers[w] for w in counts], "int64"), np.array(list(counts.values()), "int64")) for _, counts in block]

    def vectors(part: pa.RecordBatch) -> Vectors:
        lengths = [100 - LENGTH_SHARE + LENGTH_SHARE * n * texts // total for n in part.column(1).to_pylist()]
        packed = part.column(2).to_pylist()
        rows = np.repeat(np.arange(len(packed)), [len(p) // 4 for p in packed])
        own = np.frombuffer(b"".join(packed), "int32")
        times = np.frombuffer(b"".join(part.column(3).to_pylist()), "int32").astype("int64")
        values = weights[own] * (SCALE * times // (1000 * times + SATURATION * np.array(lengths, "int64")[rows]))
        rows, own, values = rows[values > 0], own[values > 0], values[values > 0]
        filled, starts = np.unique(rows, return_index=True)
        return Vectors(np.array(part.column(0).to_pylist(), object)[filled], starts, own, values)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[Found]] = [[] for _ in queries]
        for batch in batches:
            for start in range(0, batch.num_rows, TREE_DOCUMENTS):
                own = vectors(batch.slice(start, TREE_DOCUMENTS))
                if len(own):
                    tree = Ball(own, size)
                    for i, (terms, counts) in enumerate(queries):
                        if len(terms):
                            best[i] = search(tree, terms, counts, size, best[i], k)
        rows = [(i, None if missing else own, -score) for i, found in enumerate(best) for score, missing, own in found]
        columns = zip(*rows) if rows else ((), (), ())
        types = (pa.int32(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["query", "key", "score"])

    return counted.mapInArrow(run, "query int, key long, score long")


def ranked_search(
    df: DataFrame,
    queries: DataFrame,
    k: int = 10,
    text: str = "text",
    key: str = "doc_id",
    query_text: str = "text",
    query_key: str = "item_id",
) -> DataFrame:
    """``query_key``, ``rank`` (from 1), ``key`` and ``score`` of the ``k`` best documents for each query.

    Equal scores are ranked by ascending key, NULL last; rows that share a key
    are documents of their own.  Only scores above 0 count, so queries and texts
    without words, NULL ones included, have no results, and rare words count
    most.  Every row of ``queries`` is a query, repeated ones too.
    """
    spark = df.sparkSession
    columns = [F.col("item").alias(query_key), "rank", F.col("key").alias(key), "score"]
    order = [F.desc("score"), F.asc_nulls_last("key")]
    item = queries.schema[query_key].dataType.simpleString()
    found = spark.createDataFrame([], f"item {item}, rank int, key long, score long")
    for block in query_blocks(queries, query_key, query_text):
        # Many tasks report their best; they are thinned out in parallel before one task ranks those of a query.
        some = top_n_per_group(best_of_block(df, block, k, text, key), ["query", F.pmod(F.xxhash64("key"), F.lit(64))], order, k, "place")
        best = top_n_per_group(some.drop("place"), ["query"], order, k, "rank")
        items = spark.createDataFrame([(i, own) for i, (own, _) in enumerate(block)], f"query int, item {item}")
        found = found.unionByName(best.join(F.broadcast(items), "query").select("item", "rank", "key", "score"))
    return found.select(*columns)
