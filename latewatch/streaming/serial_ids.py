"""Streaming deduplication for sequential IDs, using at most about one bit of state per ID.

The state holds one compressed bitmap per block of consecutive IDs. It is exact, so duplicates are dropped however
late they arrive. Its size grows with the gaps between IDs: a block without gaps takes about 20 bytes.

Each block's rows are shuffled to the stateful operator as serialized Arrow IPC payloads. This preserves every value
exactly, which pandas conversion would not, and reduces the shuffle to a few large rows. Random IDs would each need
their own block, so use `deduplicate_by_key` for those.
"""

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from latewatch.streaming.runtime import deduplicate_by_key

IDS_PER_BLOCK = 2**13

_NULL_BLOCK = 2**62


def _serialize_blocks(
    key: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one Arrow IPC payload per batch and block, deduplicating within each batch to reduce the shuffle."""
    for batch in batches:
        blocks, offsets = np.divmod(
            batch[key].cast(pa.int64()).fill_null(0).to_numpy(), IDS_PER_BLOCK
        )
        blocks[batch[key].is_null().to_numpy(zero_copy_only=False)] = _NULL_BLOCK
        unique_ids = pd.DataFrame(
            {"block": blocks, "offset": offsets.astype(np.uint16)}
        ).drop_duplicates()
        for block, group in unique_ids.groupby("block"):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema) as writer:
                writer.write_batch(batch.take(group.index.to_numpy()))
            serialized = {
                "offsets": group["offset"].to_numpy().tobytes(),
                "rows": sink.getvalue().to_pybytes(),
            }
            yield pa.RecordBatch.from_pylist([{"block": block, **serialized}])


def _mark_new_rows(
    block: tuple, frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Attach a mask of previously unseen rows to each payload and update the block's bitmap."""
    bitmap = (
        zlib.decompress(state.get[0]) if state.exists else bytes(IDS_PER_BLOCK // 8)
    )
    is_seen = np.unpackbits(np.frombuffer(bitmap, np.uint8)).view(bool)
    for pdf in frames:
        masks = []
        for offsets in (
            np.frombuffer(offset_bytes, np.uint16) for offset_bytes in pdf["offsets"]
        ):
            masks.append((~is_seen[offsets]).tobytes())
            is_seen[offsets] = True
        yield pdf[["rows"]].assign(is_new=masks)
    state.update((zlib.compress(np.packbits(is_seen).tobytes()),))


def _deserialize_new_rows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for payload, mask in zip(batch["rows"], batch["is_new"]):
            if (is_new := np.frombuffer(mask.as_py(), bool)).any():
                yield pa.ipc.open_stream(payload.as_py()).read_next_batch().filter(
                    is_new
                )


def deduplicate_by_serial_id(df: DataFrame, key: str) -> DataFrame:
    """Return the first row of the stream for each integer `key`, unchanged. Null is treated as its own ID."""
    serialized_df = df.mapInArrow(
        partial(_serialize_blocks, key), "block bigint, offsets binary, rows binary"
    )
    marked_df = serialized_df.groupBy("block").applyInPandasWithState(
        _mark_new_rows,
        "rows binary, is_new binary",
        "bitmap binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return marked_df.mapInArrow(_deserialize_new_rows, df.schema)


def deduplicate_stream(df: DataFrame, key: str, serial_ids: bool) -> DataFrame:
    """Deduplicate a stream by `key`, using bitmap state if `serial_ids` is set and per-key state otherwise.

    Both modes are exact for any IDs, but a checkpoint can only be resumed in the mode that created it.
    """
    return (
        deduplicate_by_serial_id(df, key) if serial_ids else deduplicate_by_key(df, key)
    )
