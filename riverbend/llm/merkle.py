"""Merkle trees over the rows of a table: every row gets the proof that leads from its digest to one root.

The rows of a group, in the order of their keys, are the leaves of the group's
tree; the roots of all groups are the leaves of the tree above.  While several
nodes remain, every ``fanout`` consecutive ones become the digest of their
concatenated hexadecimal digests.

Leaves are cut into blocks, each the whole subtree of one node.  The upper
levels come from a butterfly exchange: round by round, ``fanout`` blocks whose
numbers differ in one digit swap the roots of what they have covered so far,
and each of them computes the root of all.  So every block learns its own proof
on the way up, and none has to be sent down.  Places without a block take part
with an empty node, which keeps all swaps equally large.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from riverbend.operators.positions import with_positions
from riverbend.operators.skew import join_lookup
from riverbend.session import materialize

FANOUT = 3
# Leaves of one block at most.
BLOCK_LEAVES = 1024

STEPS = "array<struct<left string, right string>>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 over all columns as text, each behind its length in bytes, ``-`` for NULL."""
    parts = []
    for column in columns:
        text = column.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and a proof lead to."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def siblings_digest(proof: Column) -> Column:
    """SHA-256 over all siblings of a proof, level by level, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def parents(nodes: list[str], fanout: int) -> list[str]:
    return [sha256("".join(nodes[i : i + fanout]).encode()).hexdigest() for i in range(0, len(nodes), fanout)]


def subtree(leaves: list[str], fanout: int, height: int, first: bool) -> list[list[str]]:
    """The nodes of each level of a block, its leaves first, up to its root.

    The first block of a group ends where one node remains: if it is not full, it is the only one.
    """
    levels = [leaves]
    while len(levels[-1]) > 1 if first else len(levels) <= height:
        levels.append(parents(levels[-1], fanout))
    return levels


def siblings(levels: list[list[str]], fanout: int) -> list[list[tuple[str, str]]]:
    """For each level but the root's, what stands left and right of each node among those that share its parent."""
    return [
        [("".join(nodes[i - i % fanout : i]), "".join(nodes[i + 1 : i - i % fanout + fanout])) for i in range(len(nodes))]
        for nodes in levels[:-1]
    ]


def levels_above(nodes: Column, fanout: int) -> Column:
    """Levels needed to join this many nodes to one."""
    return sum(((nodes > fanout**i).cast("int") for i in range(1, 40) if fanout**i < 2**40), (nodes > 1).cast("int"))


def butterfly(blocks: DataFrame, fanout: int) -> DataFrame:
    """Add ``steps`` (siblings of each block, level by level) and ``root`` to ``group``, ``block`` and ``node``.

    Blocks of a group are numbered from 0 without gaps.
    """
    sizes = blocks.groupBy("group").agg(F.count("*").alias("blocks")).withColumn("rounds", levels_above(F.col("blocks"), fanout))
    rounds = sizes.agg(F.max("rounds")).first()[0] or 0
    places = F.explode(F.sequence(F.col("blocks"), F.pow(F.lit(fanout), "rounds").cast("long") - 1))
    empty = sizes.where(F.col("blocks") < F.pow(F.lit(fanout), "rounds")).select("group", places.alias("block"), F.lit(None).alias("node"))
    found = join_lookup(blocks.unionByName(empty), materialize(sizes.select("group", "rounds"), "tree-heights"), "group", ["block"])
    found = found.withColumn("steps", F.expr(f"cast(array() as {STEPS})"))
    for done in range(rounds):
        stride = fanout**done
        member = F.struct((F.floor(F.col("block") / stride) % fanout).alias("digit"), "block", "node", "steps")
        met = found.groupBy("group", "rounds", F.col("block") % stride, F.floor(F.col("block") / (stride * fanout))).agg(
            F.collect_list(member).alias("members")
        )
        met = met.withColumn("nodes", F.expr("transform(array_sort(members), m -> coalesce(m.node, ''))"))
        parent = F.array_join("nodes", "")
        found = met.select("group", "rounds", "nodes", F.when(parent != "", F.sha2(parent, 256)).alias("parent"), F.inline("members"))
        digit = F.col("digit").cast("int")
        step = F.struct(
            F.array_join(F.slice("nodes", F.lit(1), digit), "").alias("left"),
            F.array_join(F.slice("nodes", digit + 2, F.lit(fanout)), "").alias("right"),
        )
        rising = F.col("rounds") > done
        found = found.select(
            "group",
            "rounds",
            "block",
            F.when(rising, F.col("parent")).otherwise(F.col("node")).alias("node"),
            F.when(rising, F.concat("steps", F.array(step))).otherwise(F.col("steps")).alias("steps"),
        )
    return found.drop("rounds")


def leaf_blocks(leaves: DataFrame, fanout: int, height: int) -> DataFrame:
    """Pack leaves (``group``, ``position`` from 0, ``leaf`` and others) into one stored row per block."""
    others = [c for c in leaves.columns if c not in ("group", "position")]
    block = F.floor(F.col("position") / fanout**height).alias("block")
    packed = leaves.groupBy("group", block).agg(F.sort_array(F.collect_list(F.struct("position", *others))).alias("leaves"))
    return materialize(packed, "tree-blocks")


def block_roots(blocks: DataFrame, fanout: int, height: int) -> DataFrame:
    """``group``, ``block`` and ``node``, the root of the block's leaves."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roots = []
            for number, leaves in zip(batch.column(1).to_pylist(), batch.column(2)):
                roots.append(subtree(leaves.values.field("leaf").to_pylist(), fanout, height, number == 0)[-1][0])
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(roots, pa.string())], ["group", "block", "node"])

    return blocks.select("group", "block", "leaves").mapInArrow(run, "group string, block long, node string")


def unfold(blocks: DataFrame, upper: DataFrame, fanout: int, height: int) -> DataFrame:
    """One row per leaf: its columns, the columns of ``upper`` but for ``group``, ``block`` and ``steps``, and its whole ``proof``."""
    joined = blocks.join(upper, ["group", "block"])
    leaf_fields = [f for f in blocks.schema["leaves"].dataType.elementType.fields if f.name != "position"]
    shared = [f for f in upper.schema.fields if f.name not in ("group", "block", "steps")]
    schema = StructType([*leaf_fields, *shared, StructField("proof", upper.schema["steps"].dataType)])
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                number, leaves, steps = (batch.column(i)[row] for i in range(3))
                leaves, above = leaves.values, [(s["left"], s["right"]) for s in steps.as_py()]
                sides = siblings(subtree(leaves.field("leaf").to_pylist(), fanout, height, number.as_py() == 0), fanout)
                proof = [side[leaf // fanout**level] for leaf in range(len(leaves)) for level, side in enumerate(sides)]
                if above:
                    width = len(sides)
                    proof = [s for leaf in range(len(leaves)) for s in proof[leaf * width : (leaf + 1) * width] + above]
                left, right = zip(*proof) if proof else ((), ())
                pairs = pa.StructArray.from_arrays([pa.array(left, pa.string()), pa.array(right, pa.string())], ["left", "right"])
                ends = np.arange(len(leaves) + 1, dtype="int32") * (len(proof) // len(leaves))
                columns = [leaves.field(f.name) for f in leaf_fields]
                columns += [pa.array([batch.column(3 + i)[row].as_py()] * len(leaves), pa.string()) for i in range(len(shared))]
                yield pa.RecordBatch.from_arrays([*columns, pa.ListArray.from_arrays(pa.array(ends), pairs)], names)

    return joined.select("block", "leaves", "steps", *(f.name for f in shared)).mapInArrow(run, schema)


def merkle_proofs(
    df: DataFrame,
    leaf: Column,
    key: str = "doc_id",
    group: str = "source",
    others: dict[str, Column] | None = None,
    fanout: int = FANOUT,
) -> DataFrame:
    """``key``, ``leaf``, ``subroot`` (of the group), ``root``, ``proof`` and the ``others`` of every row.

    ``leaf`` is the digest of a row, such as :func:`row_digest`.  A proof holds,
    level by level, what to put left and right of the node before hashing; see
    :func:`fold`.  Groups are in the order of their bytes, NULL first; so are
    keys.  Rows that share a key are ordered by their digests.  ``others`` must
    be text.  An empty table has no proofs.
    """
    others = others or {}
    height = 1
    while fanout ** (height + 1) <= BLOCK_LEAVES:
        height += 1
    rows = df.select(
        F.coalesce(F.concat(F.lit("+"), F.col(f"`{group}`").cast("string")), F.lit("")).alias("group"),
        leaf.alias("leaf"),
        F.col(f"`{key}`").alias("key"),
        *(column.alias(f"other {i}") for i, column in enumerate(others.values())),
    )
    blocks = leaf_blocks(with_positions(rows, ["key", "leaf"], ["group"]), fanout, height)
    upper = materialize(butterfly(block_roots(blocks, fanout, height), fanout), "upper-proofs")

    subroots = upper.where("block = 0").select(F.lit("").alias("group"), F.col("node").alias("leaf"), F.col("group").alias("name"))
    top = leaf_blocks(with_positions(subroots, ["name"], ["group"]), fanout, height)
    top_upper = materialize(butterfly(block_roots(top, fanout, height), fanout), "upper-proofs")
    groups = unfold(top, top_upper.withColumnRenamed("node", "root"), fanout, height)
    groups = materialize(groups.select(F.col("name").alias("group"), "root", "proof"), "group-proofs")

    upper = join_lookup(upper, groups, "group", ["block"]).select(
        "group", "block", F.col("node").alias("subroot"), "root", F.concat("steps", "proof").alias("steps")
    )
    found = unfold(blocks, upper, fanout, height)
    return found.select(
        F.col("key").alias(key), "leaf", "subroot", "root", "proof", *(F.col(f"other {i}").alias(name) for i, name in enumerate(others))
    )
