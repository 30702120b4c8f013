"""Arrow batches of texts cut into slices of bounded size."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Text bytes that a task works on at once; a longer text makes a slice of its own.
SLICE_BYTES = 1 << 20
#: Bytes per Arrow batch. Spark's default of 64 MB is held several times over, by the JVM and by Python.
BATCH_BYTES = 8 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_batches(df: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: T.StructType | str) -> DataFrame:
    """``df.mapInArrow``, whose workers give memory back when their task ends.

    Spark keeps idle workers for later stages. What they have freed but still hold would
    otherwise add up over the stages of a long job. For the same reason this lowers the
    session's bytes per Arrow batch, unless it was set to other than Spark's default.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_SETTING) == f"{64 << 20}b":
        conf.set(_BATCH_SETTING, f"{BATCH_BYTES}b")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from work(batches)
        finally:
            gc.collect()
            pa.default_memory_pool().release_unused()
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # the GNU C library has it
            if trim:
                trim(0)
    return df.mapInArrow(run, schema)


def slices(batch: pa.RecordBatch, text_col: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of ``batch`` with about ``size`` bytes of text each."""
    lengths = pc.fill_null(pc.binary_length(batch.column(text_col)), 0).to_numpy(zero_copy_only=False)
    start, held = 0, 0
    for i, n in enumerate(lengths):
        if held and held + n > size:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += int(n)
    if start < len(lengths):
        yield batch.slice(start)


def texts(batch: pa.RecordBatch, text_col: str) -> list[str]:
    """The texts, null as empty."""
    return [t or "" for t in batch.column(text_col).to_pylist()]


def with_columns(batch: pa.RecordBatch, **columns: pa.Array) -> pa.RecordBatch:
    """``batch`` with the columns put in place of those of the same name, or added at the end."""
    held = {name: batch.column(i) for i, name in enumerate(batch.schema.names)}
    held.update(columns)
    return pa.RecordBatch.from_arrays(list(held.values()), names=list(held))


def schema_with(schema: T.StructType, **kinds: T.DataType) -> T.StructType:
    """The schema that ``with_columns`` gives."""
    held = {f.name: f for f in schema.fields}
    held.update({name: T.StructField(name, kind) for name, kind in kinds.items()})
    return T.StructType(list(held.values()))
