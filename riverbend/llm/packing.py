"""Pack token sequences into batches of nearly equal lengths.

A batch pads its sequences to a common length, the boundary of their bucket.
Dynamic programming over the histogram of all lengths chooses the boundaries
with the least padding in total.  Inside a bucket, each batch takes as many
sequences as its token budget holds.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riverbend.llm.bpe import library_encoder
from riverbend.llm.texts import map_texts
from riverbend.session import materialize

# Rows of a bucket that one task numbers, about.
SHARD_ROWS = 100_000


def token_lengths(df: DataFrame, vocabulary: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key`` and ``n_tokens`` of each text; 0 for NULL, empty and blank texts."""

    def make():
        encode = library_encoder(vocabulary).encode
        return lambda texts: ([len(encode(t)) // 4 for t in texts],)

    return map_texts(df, text, [key], "n_tokens long", make)


def best_boundaries(counts: Mapping[int, int], buckets: int) -> list[int]:
    """At most ``buckets`` lengths, ascending, that minimise the padding of all sequences.

    ``counts`` holds the number of sequences of each length.  Each sequence is
    padded to the smallest boundary that is not below its length.
    """
    lengths = np.array(sorted(counts), "int64")
    if not len(lengths):
        return []
    rows = np.concatenate([[0], np.cumsum([counts[n] for n in lengths.tolist()])])
    # Padded size of the first j lengths with k buckets; the real tokens are the same in every split.
    best = np.concatenate([[0], lengths * rows[1:]])
    choices = []
    for _ in range(1, min(buckets, len(lengths))):
        choice = np.zeros(len(best), "int64")
        shorter = best.copy()
        for j in range(1, len(best)):
            sizes = best[:j] + lengths[j - 1] * (rows[j] - rows[:j])
            choice[j] = i = int(np.argmin(sizes))
            shorter[j] = sizes[i]
        choices.append(choice)
        best = shorter
    found, j = [], len(lengths)
    for choice in reversed(choices):
        found.append(int(lengths[j - 1]))
        j = int(choice[j])
        if not j:
            return found[::-1]
    return [int(lengths[j - 1]), *found[::-1]]


def pack(
    lengths: DataFrame,
    key: str = "doc_id",
    longest: int = 4096,
    buckets: int = 16,
    budget: int = 65_536,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Give every sequence of ``lengths`` (``key``, ``n_tokens``) its place in a batch.

    Sequences of more than ``longest`` tokens are cut into pieces of that
    length and a rest.  Result, one row per piece: ``key``, ``piece`` (from 0),
    ``first_token`` and ``piece_tokens`` of the piece, ``padded_tokens`` (the
    bucket's boundary), ``batch`` (from 0 in each bucket) and ``slot`` in the
    batch.  Sequences without tokens keep one row, with NULL for the last
    three.  Only the last batch of a bucket is not full.  Repeated rows are
    packed as often as they occur.

    ``lengths`` is read twice, so it should be a stored table.  Rows are
    numbered in shards by hash, so that no task holds a whole bucket.
    """
    if longest > budget:
        raise ValueError("a batch must hold the longest sequence")
    id_column = F.col(f"`{key}`")
    pieces = lengths.select(
        id_column.alias("key"),
        F.posexplode(F.sequence(F.lit(0), F.greatest(F.col("n_tokens") - 1, F.lit(0)), F.lit(longest).cast("long"))),
        "n_tokens",
    ).select(
        "key",
        F.col("pos").alias("piece"),
        F.col("col").alias("first_token"),
        F.least(F.col("n_tokens") - F.col("col"), F.lit(longest)).alias("piece_tokens"),
    )
    # At most one row per length up to `longest`.
    counts = {r.piece_tokens: r["count"] for r in pieces.groupBy("piece_tokens").count().collect() if r.piece_tokens}
    boundaries = best_boundaries(counts, buckets)
    size = F.col("piece_tokens")
    bucket = F.lit(None).cast("long")
    for boundary in reversed(boundaries):
        bucket = F.when(size <= boundary, F.lit(boundary).cast("long")).otherwise(bucket)
    rows = {b: sum(n for length, n in counts.items() if a < length <= b) for a, b in zip([0, *boundaries], boundaries)}
    shards = F.lit(1)
    for boundary, count in rows.items():
        shards = F.when(F.col("padded_tokens") == boundary, F.lit(-(-count // shard_rows))).otherwise(shards)
    order = F.xxhash64("key", "piece")
    placed = (
        pieces.where(size > 0)
        .withColumn("padded_tokens", bucket)
        .withColumn("shard", F.pmod(order, shards.cast("long")))
    )
    before = Window.partitionBy("padded_tokens").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("padded_tokens", "shard").count().select(
        "padded_tokens", "shard", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset")
    )
    within = Window.partitionBy("padded_tokens", "shard").orderBy(order, "key", "piece")
    number = F.col("offset") + F.row_number().over(within) - 1
    per_batch = F.floor(F.lit(budget) / F.col("padded_tokens"))
    columns = ["key", "piece", "first_token", "piece_tokens", "padded_tokens"]
    packed = placed.join(offsets, ["padded_tokens", "shard"]).select(
        *columns, F.floor(number / per_batch).alias("batch"), (number % per_batch).alias("slot")
    )
    without = pieces.where(size == 0).select(
        *columns[:4], *(F.lit(None).cast("long").alias(c) for c in ("padded_tokens", "batch", "slot"))
    )
    return packed.unionByName(without).withColumnRenamed("key", key)


def pack_texts(df: DataFrame, vocabulary: str, text: str = "text", key: str = "doc_id", **options) -> DataFrame:
    """Count the tokens of each text once, store the counts, and ``pack`` them."""
    return pack(materialize(token_lengths(df, vocabulary, text, key), "token-lengths"), key, **options)
