"""Join the n-grams of every text to their corpus-wide totals.

This is equivalent to ``explode``, ``GROUP BY key`` and a join back, but packs rows to shuffle only a few bytes per key:

1. Documents are stored in compressed blocks of a few megabytes.
2. Each block explodes its keys and pre-aggregates them, so even a hot key is shuffled only once per block.
3. Keys are hash-partitioned into buckets, about one per block. Each bucket is one partition of the totals table.
   It combines the partial aggregates and joins the result to each block's keys.
4. The totals are shuffled back to their source block, in key order, and cogrouped with its documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from foldcraft.llm.arrays import (
    to_binary_array,
    from_binary_array,
    from_low_bytes,
    decode_varints,
    to_low_bytes,
    run_offsets,
    encode_varints,
)
from foldcraft.llm.scratch import Store
from foldcraft.llm.words import iter_text_slices
from foldcraft.runtime import get_parallelism

BLOCK_BYTES = 3 << 20

ExplodeFn = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]
TotalsLookup = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class _Partitioning:
    """Hash partitioning: a key's top ``bucket_bits`` select its bucket, and the next ``key_bytes`` identify it there."""

    bucket_bits: int
    key_bytes: int

    @property
    def dropped_bits(self) -> int:
        return max(0, 64 - self.bucket_bits - 8 * self.key_bytes)

    def shortened(self, keys: np.ndarray) -> np.ndarray:
        return keys >> self.dropped_bits

    def buckets(self, truncated_keys: np.ndarray) -> np.ndarray:
        return (truncated_keys >> (64 - self.bucket_bits - self.dropped_bits)).astype(
            np.int64
        )


class _KeyGroups:
    """Group an array by its sorted distinct keys, to aggregate values per key and scatter the results back."""

    def __init__(self, keys: np.ndarray) -> None:
        self._order = np.argsort(keys)
        sorted_keys = keys[self._order]
        self._offsets = run_offsets(sorted_keys)
        self.keys = sorted_keys[self._offsets[:-1]]

    def merged(self, values: np.ndarray, merge: np.ufunc) -> np.ndarray:
        return merge.reduceat(values[self._order], self._offsets[:-1], dtype=np.uint64)

    def spread(self, group_values: np.ndarray) -> np.ndarray:
        values = np.empty(len(self._order), group_values.dtype)
        values[self._order] = np.repeat(group_values, np.diff(self._offsets))
        return values


def _serialize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return pa.record_batch({"rows": [sink.getvalue().to_pybytes()]})


def _deserialize_batch(payload: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        payload.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()


def _to_varint_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    data, byte_offsets = encode_varints(values)
    return to_binary_array(data, byte_offsets[offsets])


def map_with_totals(
    rows: DataFrame,
    explode_fn: ExplodeFn,
    map_fn: Callable[[pa.RecordBatch, TotalsLookup], dict],
    schema: str,
    store: Store,
    key_bytes: int = 8,
    merge: np.ufunc = np.add,
) -> DataFrame:
    """Map over blocks of rows that have a ``text`` column, with access to each key's total across all rows.

    ``explode_fn`` returns a block's 64-bit hashed keys and an unsigned value for each, which ``merge`` aggregates.
    ``map_fn`` receives the block and a lookup function, and returns the output columns. The lookup takes that same
    set of keys, in any order and with any duplicates, and returns their totals. The result is lazy and reads two
    tables written by ``store``.

    With ``key_bytes`` below eight, a key's collision probability is about 1e6 / 256 ** key_bytes. This is independent
    of corpus size, since buckets grow in number rather than in size.
    """
    block_bytes = BLOCK_BYTES
    serialized_df = rows.mapInArrow(
        lambda batches: map(_serialize_batch, iter_text_slices(batches, block_bytes)),
        "rows binary",
    )
    blocks_df = store(serialized_df.withColumn("block", monotonically_increasing_id()))
    partitioning = _Partitioning(
        max(blocks_df.count(), get_parallelism(rows.sparkSession)).bit_length(),
        key_bytes,
    )

    def pre_aggregate_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for payload, block_id in zip(batch["rows"], batch["block"]):
                keys, values = explode_fn(_deserialize_batch(payload))
                groups = _KeyGroups(partitioning.shortened(keys))
                buckets = partitioning.buckets(groups.keys)
                offsets = run_offsets(buckets)
                yield pa.record_batch(
                    {
                        "bucket": buckets[offsets[:-1]],
                        "sender": pa.repeat(block_id, len(offsets) - 1),
                        "keys": to_binary_array(
                            to_low_bytes(groups.keys, key_bytes), offsets * key_bytes
                        ),
                        "values": _to_varint_column(
                            groups.merged(values, merge), offsets
                        ),
                    }
                )

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        keys, byte_offsets = from_binary_array(bucket["keys"])
        groups = _KeyGroups(from_low_bytes(keys, key_bytes))
        totals = groups.spread(
            groups.merged(decode_varints(from_binary_array(bucket["values"])[0]), merge)
        )
        encoded_totals = _to_varint_column(totals, byte_offsets // key_bytes)
        return bucket.select(["bucket", "sender"]).append_column(
            "totals", encoded_totals
        )

    def map_block(block: pa.Table, block_totals: pa.Table) -> pa.Table:
        totals = decode_varints(
            from_binary_array(block_totals.sort_by("bucket")["totals"])[0]
        )
        columns = map_fn(
            _deserialize_batch(block["rows"][0]),
            lambda keys: _KeyGroups(partitioning.shortened(keys)).spread(totals),
        )
        return pa.table(columns)

    partial_totals_df = blocks_df.mapInArrow(
        pre_aggregate_blocks, "bucket long, sender long, keys binary, values binary"
    )
    totals_df = store(
        partial_totals_df.groupBy("bucket").applyInArrow(
            aggregate_bucket, "bucket long, sender long, totals binary"
        )
    )
    return (
        blocks_df.groupBy("block")
        .cogroup(totals_df.groupBy("sender"))
        .applyInArrow(map_block, schema)
    )
