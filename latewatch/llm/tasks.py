"""Run NumPy kernels over text columns inside Spark tasks, one small block of texts at a time."""

import mmap
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from latewatch.sources.filesystem import Location
from latewatch.sources.scratch import create_scratch_dir

# Takes one list of texts per input column, and returns one sequence of values per result column.
Kernel = Callable[..., Sequence[Any]]

_BLOCK_BYTES = 250_000
_BLOCK_ROWS = 256


def iter_text_blocks(*columns: pa.Array) -> Iterator[list[list[str]]]:
    """Yield blocks of texts sized to fit the CPU cache. Texts are never split; a long text ends its block.

    Nulls become empty strings, and invalid UTF-8 bytes become replacement characters.
    """
    sizes = sum(
        pc.binary_length(column).fill_null(0).to_numpy() for column in columns
    ).tolist()
    start = block_bytes = 0
    for end, size in enumerate(sizes, 1):
        block_bytes += size
        if (
            block_bytes >= _BLOCK_BYTES
            or end - start == _BLOCK_ROWS
            or end == len(sizes)
        ):
            encoded = (
                column[start:end].cast(pa.large_binary()).to_pylist()
                for column in columns
            )
            yield [
                [(text or b"").decode(errors="replace") for text in texts]
                for texts in encoded
            ]
            start, block_bytes = end, 0


def apply_kernel(
    df: DataFrame, kernel: Kernel, schema: str, *input_cols: Column | str
) -> DataFrame:
    """Add the columns in `schema` by applying `kernel` to the text columns `input_cols`, without a shuffle.

    The kernel is broadcast along with any model it references, so the caller must bound the model's size.
    """
    result_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(result_schema))
    broadcast_kernel = df.sparkSession.sparkContext.broadcast(cloudpickle.dumps(kernel))

    @F.arrow_udf(result_schema)
    def run_kernel(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        func = cloudpickle.loads(broadcast_kernel.value)
        for batch in batches:
            for block in iter_text_blocks(
                *(batch if isinstance(batch, tuple) else [batch])
            ):
                results = [
                    pa.array(values, field.type)
                    for values, field in zip(func(*block), fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(results, fields=fields)

    # Use a generator so the UDF runs once. Spark would duplicate a plain call into each downstream filter on it.
    replaced_cols = [
        df[name] for name in df.columns if name.lower() in result_schema.names
    ]
    return df.select("*", F.inline(F.array(run_kernel(*input_cols)))).drop(
        *replaced_cols
    )


def _load_mmap_model(name: str, spans: Sequence[tuple[int, int]]) -> Any:
    with open(SparkFiles.get(name), "rb") as file:
        content = memoryview(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ))
    pickled, *buffers = (content[start:end] for start, end in spans)
    return cloudpickle.loads(pickled, buffers=buffers)


@dataclass(frozen=True)
class _MemoryMappedModel:
    name: str
    spans: Sequence[tuple[int, int]]

    def __reduce__(self) -> tuple:
        return _load_mmap_model, (self.name, self.spans)


def distribute_mmap_model(spark: SparkSession, model: Any) -> Any:
    """Return a proxy that unpickles to `model` inside a kernel, with its arrays memory-mapped and read-only.

    Each executor fetches the file once from the shared directory. Its tasks share one copy in the page cache,
    so the combined size of a kernel's models may exceed the available memory.
    """
    buffers = []
    spans = []
    content = bytearray()
    name = f"model-{uuid.uuid4().hex}"
    pickled = cloudpickle.dumps(model, buffer_callback=buffers.append)
    for segment in (pickled, *(buffer.raw() for buffer in buffers)):
        content += bytes(-len(content) % mmap.PAGESIZE)
        spans.append((len(content), len(content) + len(segment)))
        content += segment
    scratch_dir = Location(spark, create_scratch_dir(spark, "mapped"))
    scratch_dir.add_file(name, bytes(content))
    spark.sparkContext.addFile((scratch_dir / name).path)
    return _MemoryMappedModel(name, spans)
