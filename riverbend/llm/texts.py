"""Run a Python function over the text column of a table, in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Text characters that one call of a column function gets at most, unless a single text is longer.
SLICE_CHARS = 2_000_000

# A function from a list of texts (NULL as None) to one list or Arrow array per result column.
TextFunction = Callable[[list], Sequence]


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_CHARS) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose ``column`` holds about ``most`` bytes each."""
    import numpy as np
    import pyarrow.compute as pc

    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype="int64") // most
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for start, end in zip(edges, edges[1:]):
        yield batch.slice(start, end - start)


def map_texts(df: DataFrame, text: str, keep: Sequence[str], results: str, make: Callable[[], TextFunction]) -> DataFrame:
    """The ``keep`` columns of ``df`` and the ``results`` columns (a DDL string) computed from its texts.

    ``make`` is called once per task and returns the function applied to each
    slice of rows.  Every row of ``df`` gives one row.  A kept column with the
    name of a result column is left out.
    """
    added = StructType.fromDDL(results)
    kept = [c for c in keep if c not in added.names]
    source = df.select(*(F.col(f"`{c}`") for c in kept), F.col(f"`{text}`").cast("string").alias("text of the row"))
    schema = StructType([f for f in source.schema.fields[:-1]] + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        function = make()
        types = [to_arrow_type(f.dataType) for f in added.fields]
        for batch in batches:
            for part in slices(batch, "text of the row"):
                found = function(part.column(len(kept)).to_pylist())
                columns = [c if isinstance(c, pa.Array) else pa.array(c, t) for c, t in zip(found, types)]
                yield pa.RecordBatch.from_arrays(part.columns[: len(kept)] + columns, [*kept, *added.names])

    return source.mapInArrow(run, schema)
