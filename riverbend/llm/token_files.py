"""Store token ids in a compact binary form, in the order of a key.

Ids are replaced by their rank in frequency, so that frequent ids are small
numbers.  A rank takes one to four bytes.  The byte counts of four ranks share
one control byte; control bytes and data bytes are stored apart.  To decode, a
table gives for each control byte which of the sixteen bytes of four numbers
are present.

A folder of token files holds two Parquet tables: ``ranks`` (``rank``, ``id``)
and ``blocks``.  A block holds whole consecutive sequences: their keys, their
token counts, control bytes and data bytes.  Blocks know how many tokens stand
before them in their range of the key, and ranges ascend with it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbend.llm.bpe import library_encoder
from riverbend.llm.ordering import RANGE_ROWS, range_starts
from riverbend.llm.texts import slices
from riverbend.session import materialize

# Tokens of one block, about; a longer sequence makes a longer block.
BLOCK_TOKENS = 500_000
BLOCKS = "range int, before long, n_tokens long, keys array<long>, counts array<int>, control binary, data binary"

# In place of a range, marks the row in which a task reports how often it has met each id.
COUNTS = -1

# For each control byte, which of the 16 bytes of four little-endian numbers are stored.
PRESENT = (np.arange(4) <= (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3)[:, :, None]).reshape(256, 16)


def pack_numbers(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit numbers."""
    padded = np.zeros(-(-len(numbers) // 4) * 4, "<u4")
    padded[: len(numbers)] = numbers
    extra = (padded > 0xFF).astype("uint8") + (padded > 0xFFFF) + (padded > 0xFFFFFF)
    quads = extra.reshape(-1, 4)
    control = quads[:, 0] | quads[:, 1] << 2 | quads[:, 2] << 4 | quads[:, 3] << 6
    return control.tobytes(), padded.view("uint8").reshape(-1, 16)[PRESENT[control]].tobytes()


def unpack_numbers(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The first ``count`` numbers that ``pack_numbers`` stored."""
    present = PRESENT[np.frombuffer(control, "uint8")]
    numbers = np.zeros(present.shape, "uint8")
    numbers[present] = np.frombuffer(data, "uint8")
    return numbers.reshape(-1).view("<u4")[:count]


def tokenize_in_ranges(
    df: DataFrame, vocabulary: str, end_id: int, starts: Sequence[int], text: str, key: str
) -> DataFrame:
    """``range``, ``key`` and compressed ids of each text, with ``end_id`` behind them.

    Each task adds a row with the range ``COUNTS`` and how often it has met each id.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        encode, pack, end = library_encoder(vocabulary).encode, zstandard.ZstdCompressor(level=1).compress, end_id.to_bytes(4, "little")
        first, total = np.array(starts, "int64"), np.zeros(0, "int64")
        names = ["range", "key", "ids"]
        for batch in batches:
            for part in slices(batch, "text"):
                keys = part.column(0)
                at = np.searchsorted(first, keys.fill_null(-(2**63)).to_numpy(), "right") - 1
                ids = [encode(t) + end for t in part.column(1).to_pylist()]
                found = np.bincount(np.frombuffer(b"".join(ids), "<u4"), minlength=len(total))
                found[: len(total)] += total
                total = found
                columns = [pa.array(np.maximum(at, 0).astype("int32")), keys, pa.array(list(map(pack, ids)), pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names)
        counts = [pa.array([COUNTS], pa.int32()), pa.array([None], pa.int64()), pa.array([pack(total.astype("<i8").tobytes())])]
        yield pa.RecordBatch.from_arrays(counts, names)

    source = df.select(F.col(f"`{key}`").cast("long").alias("key"), F.col(f"`{text}`").alias("text"))
    return source.mapInArrow(run, "range int, key long, ids binary")


def ids_by_frequency(tokenized: DataFrame) -> list[int]:
    """All ids that occur, the most frequent first, then by number.  At most as many as the vocabulary has."""

    def unfold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        for batch in batches:
            for packed in batch.column(0).to_pylist():
                counts = np.frombuffer(zstandard.decompress(packed), "<i8")
                ids = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(counts[ids])], ["id", "n"])

    rows = tokenized.where(F.col("range") == COUNTS).select("ids")
    counts = rows.mapInArrow(unfold, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    return [r.id for r in counts.orderBy(F.desc("n"), "id").select("id").collect()]


def write_token_files(
    df: DataFrame,
    path: str,
    vocabulary: str,
    end_id: int,
    text: str = "text",
    key: str = "doc_id",
    rows: int = RANGE_ROWS,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Tokenise every text, append ``end_id`` to each, and write token files to the new folder ``path``.

    Sequences stand in ascending order of the key, NULL keys first, equal keys
    in a fixed order.  NULL, empty and blank texts have the end id alone.  A
    table without rows gives files without rows.
    """
    spark = df.sparkSession
    starts = range_starts(df, key, rows) or [0]
    tokenized = materialize(tokenize_in_ranges(df, vocabulary, end_id, starts, text, key), "token-ids")
    ids = ids_by_frequency(tokenized)
    spark.createDataFrame(pa.table({"rank": pa.array(range(len(ids)), pa.int64()), "id": pa.array(ids, pa.int64())})).coalesce(
        1
    ).write.parquet(f"{path}/ranks")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        unpack = zstandard.ZstdDecompressor().decompress
        ranks = np.zeros(max(ids, default=0) + 1, "uint32")
        ranks[ids] = np.arange(len(ids))
        names = ["range", "before", "n_tokens", "keys", "counts", "control", "data"]
        types = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary(), pa.binary()]
        held: list[tuple[int | None, bytes]] = []
        at, before, size = None, 0, 0

        def block() -> pa.RecordBatch:
            control, data = pack_numbers(ranks[np.frombuffer(b"".join(i for _, i in held), "<u4")])
            row = (at, before, size, [k for k, _ in held], [len(i) // 4 for _, i in held], control, data)
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names)

        for batch in batches:
            for part in slices(batch, "ids"):
                for own, own_key, packed in zip(*(c.to_pylist() for c in part.columns)):
                    sequence = unpack(packed)
                    if held and (own != at or size + len(sequence) // 4 > block_tokens):
                        yield block()
                        before = before + size if own == at else 0
                        held, size = [], 0
                    at = own
                    held.append((own_key, sequence))
                    size += len(sequence) // 4
        if held:
            yield block()

    texts = tokenized.where(F.col("range") != COUNTS)
    ordered = texts.repartitionById(len(starts), F.col("range")).sortWithinPartitions("range", "key", "ids")
    ordered.mapInArrow(blocks, BLOCKS).write.parquet(f"{path}/blocks")


def read_sequences(spark: SparkSession, path: str, results: str, make, key: str = "doc_id") -> DataFrame:
    """``key``, ``start`` (tokens of all sequences before), ``n_tokens`` and what ``make()`` computes.

    ``make`` is called once per task; it returns a function from the list of id
    arrays of a block to one list per column of ``results`` (a DDL string).
    """
    ids = [r.id for r in spark.read.parquet(f"{path}/ranks").orderBy("rank").select("id").collect()]
    stored = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    # One row per range; their number is bounded.
    sizes = stored.groupBy("range").agg(F.max(F.col("before") + F.col("n_tokens")).alias("n_tokens")).orderBy("range").collect()
    starts = dict(zip((r.range for r in sizes), np.cumsum([0, *(r.n_tokens for r in sizes)]).tolist()))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_rank, compute = np.array(ids, "<u4"), make()
        for batch in batches:
            for i in range(batch.num_rows):
                at, before, size, keys, counts, control, data = (c[i].as_py() for c in batch.columns)
                numbers = by_rank[unpack_numbers(control, data, size)]
                edges = np.cumsum([0, *counts])
                found = compute([numbers[a:b] for a, b in zip(edges, edges[1:])])
                begins = edges[:-1] + starts[at] + before
                columns = [pa.array(keys, pa.int64()), pa.array(begins, pa.int64()), pa.array(counts, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns + [pa.array(c) for c in found], names)

    schema = f"key long, start long, n_tokens long, {results}"
    names = spark.createDataFrame([], schema).columns
    return stored.mapInArrow(decode, schema).withColumnRenamed("key", key)


def read_checksums(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """``key``, ``start``, ``n_tokens`` and the CRC-32 of the ids of each stored sequence."""
    return read_sequences(spark, path, "ids_crc32 long", lambda: lambda found: ([crc32(i.tobytes()) for i in found],), key)


def read_ids(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """``key``, ``start``, ``n_tokens`` and ``ids`` of each stored sequence."""
    return read_sequences(spark, path, "ids array<long>", lambda: lambda found: ([i.astype("int64") for i in found],), key)
