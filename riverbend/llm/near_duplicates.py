"""Near-duplicate documents by MinHash.

1. Each text becomes the set of its word shingles, and a signature: the minima
   of many universal hashes over the set.  Texts with equal sets are one text
   from here on, so exact copies cost nothing further.
2. Signatures are cut into bands.  Texts that agree on a band share a bucket.
   Each text of a bucket is compared with the bucket's leader: first the
   signatures, then the full sets.
3. Connected components follow from the confirmed links.
4. A bucket that still holds several components belongs to the family of its
   largest one.  In each family, all texts outside that component are compared
   with the others by their full sets, in blocks.  Links inside a component
   would not change it, so nothing is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbend.llm.components import connected_components
from riverbend.llm.shingles import WordHasher, shingle_sets
from riverbend.llm.texts import map_texts
from riverbend.operators.broadcast import broadcast_checked
from riverbend.session import materialize

# 32 bands of 4 minima miss a pair of similarity 0.8 once in twenty million times.
BANDS, BAND_MINIMA = 32, 4
MINIMA = BANDS * BAND_MINIMA
# Signatures of similar pairs agree less than the similarity minus this about once in ten million pairs.
SIGNATURE_SLACK = 0.19
# Texts on either side of one block of comparisons.
BLOCK_TEXTS = 1000
# Ids of 8 bytes each that may be sent to all tasks.
BROADCAST_IDS = 1_000_000


def hash_parameters() -> tuple[np.ndarray, np.ndarray]:
    """Odd factors and summands of the universal hashes, modulo 2^32."""
    random = np.random.default_rng(1)
    return random.integers(1, 2**32, MINIMA, "uint32") | np.uint32(1), random.integers(0, 2**32, MINIMA, "uint32")


def signature(shingles: np.ndarray, factors: np.ndarray, summands: np.ndarray) -> np.ndarray:
    """The minimum of each hash over a set."""
    least = np.full(MINIMA, 2**32 - 1, "uint32")
    values = (shingles >> np.uint64(32)).astype("uint32")
    for start in range(0, len(values), 1024):
        np.minimum(least, (values[start : start + 1024, None] * factors + summands).min(0), out=least)
    return least


def signatures(df: DataFrame, words: int, text: str, key: str) -> DataFrame:
    """``key``, ``n_shingles``, two sums that identify the set, and ``signature`` (binary)."""

    def make():
        hasher, (factors, summands) = WordHasher(), hash_parameters()

        def run(texts: list) -> tuple:
            sizes, sums, mixes, found = [], [], [], []
            for shingles in shingle_sets(texts, words, hasher):
                sizes.append(len(shingles))
                sums.append(int(shingles.sum().view("int64")))
                mixes.append(int((shingles * (shingles >> np.uint64(32) | np.uint64(1))).sum().view("int64")))
                found.append(signature(shingles, factors, summands).tobytes())
            return sizes, sums, mixes, found

        return run

    return map_texts(df, text, [key], "n_shingles long, sum long, mix long, signature binary", make)


def bucket_members(texts: DataFrame) -> DataFrame:
    """``bucket``, ``id``, and the bucket's ``leader`` and ``size``, for buckets of two texts or more."""
    bands = F.array(
        *(F.xxhash64(F.lit(b), F.substring("signature", 1 + 4 * BAND_MINIMA * b, 4 * BAND_MINIMA)) for b in range(BANDS))
    )
    rows = texts.select("id", F.explode(bands).alias("bucket"))
    # The same order in all buckets, so that buckets with the same texts have the same leader.
    buckets = rows.groupBy("bucket").agg(F.min(F.struct(F.xxhash64("id"), "id")).alias("first"), F.count("*").alias("size"))
    shared = buckets.where("size > 1").select("bucket", F.col("first.id").alias("leader"), "size")
    return rows.join(shared, "bucket")


def agreeing(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The pairs ``a``, ``b`` whose signatures agree in a share of ``least`` or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (signature_matrix(batch.column(i)) for i in (2, 3))
            same = (left == right).mean(1) >= least
            yield pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"]).filter(pa.array(same))

    one, other = (texts.select(F.col("id").alias(c), F.col("signature").alias(f"signature_{c}")) for c in "ab")
    return pairs.join(one, "a").join(other, "b").select("a", "b", "signature_a", "signature_b").mapInArrow(run, "a long, b long")


def signature_matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "uint32").reshape(-1, MINIMA)


def stored_sets(ids: DataFrame, df: DataFrame, words: int, text: str, key: str) -> DataFrame:
    """``id`` and ``shingles`` (binary) of the texts with these ids."""

    def make():
        hasher = WordHasher()
        return lambda texts: ([s.tobytes() for s in shingle_sets(texts, words, hasher)],)

    chosen = df.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text")).join(
        broadcast_checked(ids, BROADCAST_IDS), "id", "left_semi"
    )
    return materialize(map_texts(chosen, "text", ["id"], "shingles binary", make), "shingle-sets")


def confirmed(pairs: DataFrame, df: DataFrame, words: int, percent: int, text: str, key: str) -> DataFrame:
    """The pairs whose full sets have at least ``percent`` percent of their union in common."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same = []
            for left, right in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                a, b = np.frombuffer(left, "uint64"), np.frombuffer(right, "uint64")
                common = len(np.intersect1d(a, b, assume_unique=True))
                same.append(100 * common >= percent * (len(a) + len(b) - common))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"]).filter(pa.array(same, pa.bool_()))

    pairs = materialize(pairs, "similar-signatures")
    sets = stored_sets(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct(), df, words, text, key)
    one, other = (sets.select(F.col("id").alias(c), F.col("shingles").alias(f"shingles_{c}")) for c in "ab")
    both = pairs.join(one, "a").join(other, "b").select("a", "b", "shingles_a", "shingles_b")
    return both.mapInArrow(run, "a long, b long")


def families(members: DataFrame, components: DataFrame) -> DataFrame:
    """``family``, ``id`` and ``component`` of the texts in buckets with several components.

    The family of a bucket is its largest component.  Buckets of two texts are
    left out: their only pair has been compared.
    """
    placed = (
        members.where("size > 2")
        .join(components.withColumnRenamed("node", "id"), "id", "left")
        .select("bucket", "id", "size", F.coalesce("component", "id").alias("component"))
    )
    placed = materialize(placed, "bucket-components")
    largest = F.max(F.struct("texts", "component"))
    buckets = placed.groupBy("bucket", "component", "size").agg(F.count("*").alias("texts")).where("texts < size")
    buckets = buckets.groupBy("bucket").agg(largest.alias("largest")).select("bucket", F.col("largest.component").alias("family"))
    return placed.join(buckets, "bucket").select("family", "id", "component").distinct()


def links_in_families(rows: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between different components of a family, at most one for two components in a block.

    Texts outside the family's own component meet all texts of the family, in
    blocks of about ``BLOCK_TEXTS`` from either side.
    """
    guest = F.col("component") != F.col("family")
    sizes = rows.groupBy("family").agg(F.count("*").alias("texts"), F.count_if(guest).alias("guests"))
    placed = rows.join(sizes, "family").join(sets, "id").select("*", guest.alias("guest"))
    across, down = F.ceil(F.col("texts") / BLOCK_TEXTS), F.ceil(F.col("guests") / BLOCK_TEXTS)
    column, line = F.pmod(F.xxhash64("id"), across), F.pmod(F.xxhash64("id"), down)
    zero = F.lit(0).cast("long")
    common = ["family", "id", "component", "shingles"]
    hosts = placed.select(*common, F.lit(False).alias("guest"), column.alias("column"), F.explode(F.sequence(zero, down - 1)).alias("line"))
    guests = placed.where("guest").select(
        *common, F.lit(True).alias("guest"), F.explode(F.sequence(zero, across - 1)).alias("column"), line.alias("line")
    )

    def compare(block: pa.Table) -> pa.Table:
        asks = np.array(block.column("guest").to_pylist(), bool)
        ids, parts = (block.column(c).to_numpy() for c in ("id", "component"))
        own = [np.frombuffer(s, "uint64") for s in block.column("shingles").to_pylist()]
        hosts = np.flatnonzero(~asks)
        found: dict[tuple[int, int], tuple[int, int]] = {}
        if len(hosts):
            joined, sizes = np.concatenate([own[i] for i in hosts]), np.array([len(own[i]) for i in hosts])
            starts = np.cumsum(sizes) - sizes
            for i in np.flatnonzero(asks):
                at = np.minimum(np.searchsorted(own[i], joined), len(own[i]) - 1)
                common = np.add.reduceat(own[i][at] == joined, starts, dtype="int64")
                near = 100 * common >= percent * (sizes + len(own[i]) - common)
                for j in hosts[near & (parts[hosts] != parts[i])]:
                    found.setdefault(tuple(sorted((int(parts[i]), int(parts[j])))), (int(ids[i]), int(ids[j])))
        links = list(found.values())
        return pa.table({c: pa.array([link[k] for link in links], pa.int64()) for k, c in enumerate("ab")})

    return hosts.unionByName(guests).groupBy("family", "column", "line").applyInArrow(compare, "a long, b long")


def near_duplicates(
    df: DataFrame, words: int = 5, percent: int = 80, text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """Group texts whose sets of ``words``-word shingles are similar, directly or through others.

    Two texts are linked if their sets have ``percent`` percent or more of their
    union in common (80 at least; lower values would slip through the bands).
    Result per row: ``key``, ``n_shingles``, ``component_id`` (the smallest key
    reachable, its own included) and ``kept`` (whether that is its own key).

    Texts without words, NULL ones included, are linked with nothing.  Rows that
    share a key are one node with the links of all their texts.  Rows with a
    NULL key have no component and are kept.
    """
    if percent < 80:
        raise ValueError("the bands are made for similarities of 80 percent or more")
    least = percent / 100 - SIGNATURE_SLACK
    found = materialize(signatures(df, words, text, key), "signatures").withColumnRenamed(key, "id")
    filled = found.where("n_shingles > 0 and id is not null")
    copies = filled.groupBy("n_shingles", "sum", "mix").agg(F.min("id").alias("id"), F.min_by("signature", "id").alias("signature"))
    texts = materialize(copies, "distinct-sets")
    members = materialize(bucket_members(texts), "bucket-members")

    to_leader = members.where("id <> leader").select(F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b"))
    links = confirmed(agreeing(to_leader.distinct(), texts, least), df, words, percent, text, key)
    components = connected_components(links)
    rest = materialize(families(members, components), "families")
    more = links_in_families(rest, stored_sets(rest.select("id").distinct(), df, words, text, key), percent)
    same = filled.join(copies.select("n_shingles", "sum", "mix", F.col("id").alias("first")), ["n_shingles", "sum", "mix"])
    same = same.where("id <> first").select("id", "first")
    components = connected_components(components.union(more).union(same)).toDF("id", "component")
    component = F.coalesce("component", "id")
    return found.join(components, "id", "left").select(
        F.col("id").alias(key),
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )


def without_near_duplicates(df: DataFrame, words: int = 5, percent: int = 80, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``df`` with one document of each group, the one with the smallest key.

    Rows that share a key stay or go together, but of those with equal texts one
    is left.
    """
    own = F.col(f"`{key}`").cast("long")
    member = "key of a group member"
    found = near_duplicates(df, words, percent, text, key).select(F.col(key).alias(member), "kept")
    states = found.where(F.col(member).isNotNull()).groupBy(member).agg(F.every("kept").alias("kept"), F.count("*").alias("rows"))
    special = materialize(states.where("not kept or rows > 1"), "dropped-or-repeated")
    single = df.join(broadcast_checked(special.select(member), BROADCAST_IDS), own == F.col(member), "left_anti")
    repeated = df.join(broadcast_checked(special.where("kept").select(member), BROADCAST_IDS), own == F.col(member), "left_semi")
    return single.unionByName(repeated.dropDuplicates([key, text]))
