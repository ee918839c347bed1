"""Counting quotient filters (Pandey et al., 2017), built per partition and merged per shard."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from foldcraft.llm.arrays import (
    from_low_bytes,
    decode_varints,
    sum_per_list,
    to_low_bytes,
    run_offsets,
    encode_varints,
)
from foldcraft.runtime import get_parallelism

FINGERPRINTS_PER_SHARD = 1 << 21
BATCHES_PER_FILTER = 200
FILTER_SCHEMA = "remainder_bits long, occupieds binary, run_ends binary, remainders binary, counts binary"


class CountingQuotientFilter(NamedTuple):
    """A multiset of fingerprints. Each is split into a quotient and a remainder, and only the remainder is stored.

    The remainders of a quotient form a sorted run. The n-th set bit of ``occupieds`` is the quotient of the run
    that ends at the n-th set bit of ``run_ends``. The filter is bulk-loaded, so it needs no free slots.
    """

    remainder_bits: int
    occupieds: bytes
    run_ends: bytes
    remainders: bytes
    counts: bytes

    @classmethod
    def of_sorted(
        cls, fingerprints: np.ndarray, counts: np.ndarray, bits: int
    ) -> CountingQuotientFilter:
        """Build a filter from distinct ``bits``-bit fingerprints in ascending order.

        The remainder width is chosen so that there are about as many quotients as fingerprints.
        """
        remainder_bits = max(bits - len(fingerprints).bit_length(), 1)
        quotients = fingerprints >> remainder_bits
        occupieds = np.zeros(1 << max(bits - remainder_bits, 0), bool)
        run_ends = np.zeros(len(quotients), bool)
        occupieds[quotients] = True
        run_ends[run_offsets(quotients)[1:] - 1] = True
        remainders = to_low_bytes(
            fingerprints & (1 << remainder_bits) - 1, -(-remainder_bits // 8)
        )
        buffers = (
            np.packbits(occupieds),
            np.packbits(run_ends),
            remainders,
            encode_varints(counts.astype(np.uint64))[0],
        )
        return cls(remainder_bits, *(buffer.tobytes() for buffer in buffers))

    @classmethod
    def merged(
        cls, filters: Iterable[CountingQuotientFilter], bits: int
    ) -> CountingQuotientFilter:
        """Merge one or more filters by summing counts. Each yields its full, sorted fingerprints, so this is lossless."""
        fingerprints, counts = map(
            np.concatenate, zip(*(cqf.items() for cqf in filters))
        )
        order = np.argsort(fingerprints, kind="mergesort")
        offsets = run_offsets(fingerprints[order])
        return cls.of_sorted(
            fingerprints[order[offsets[:-1]]],
            sum_per_list(counts[order], offsets),
            bits,
        )

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the fingerprints in ascending order and their counts."""
        occupieds, run_ends, remainders, counts = (
            np.frombuffer(buffer, np.uint8) for buffer in self[1:]
        )
        run_lengths = np.diff(np.flatnonzero(np.unpackbits(run_ends)), prepend=-1)
        quotients = np.repeat(
            np.flatnonzero(np.unpackbits(occupieds)).astype(np.uint64), run_lengths
        )
        remainder_bytes = -(-self.remainder_bits // 8)
        return quotients << self.remainder_bits | from_low_bytes(
            remainders, remainder_bytes
        ), decode_varints(counts)


def find_duplicate_fingerprints(df: DataFrame, bits: int) -> DataFrame:
    """Return each ``bits``-bit ``fingerprint`` that occurs more than once in a materialized table, with its ``count``.

    Each partition builds one filter per fingerprint shard, so a frequent fingerprint is pre-aggregated before the
    shuffle. The number of shards scales with the table, which keeps each merged filter small.
    """
    num_shards = max(
        df.count() // FINGERPRINTS_PER_SHARD, get_parallelism(df.sparkSession)
    )
    filter_bits = max(bits - num_shards.bit_length(), 0)

    def build_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_group in batched(batches, BATCHES_PER_FILTER):
            column = pa.Table.from_batches(batch_group)["fingerprint"]
            fingerprints, counts = np.unique(
                column.to_numpy().view(np.uint64), return_counts=True
            )
            shard_ids, low_bits = np.divmod(fingerprints, np.uint64(1 << filter_bits))
            filters = [
                {"shard": int(shard_ids[start])}
                | CountingQuotientFilter.of_sorted(
                    low_bits[start:end], counts[start:end], filter_bits
                )._asdict()
                for start, end in pairwise(run_offsets(shard_ids))
            ]
            yield pa.RecordBatch.from_pylist(filters)

    def find_shard_duplicates(shard: pa.Table) -> pa.Table:
        filters = (
            CountingQuotientFilter(**row)
            for row in shard.drop_columns("shard").to_pylist()
        )
        low_bits, counts = CountingQuotientFilter.merged(filters, filter_bits).items()
        duplicates = low_bits[counts > 1] | shard["shard"][0].as_py() << filter_bits
        return pa.table(
            {
                "fingerprint": duplicates.view(np.int64),
                "count": counts[counts > 1].view(np.int64),
            }
        )

    filters_df = df.select("fingerprint").mapInArrow(
        build_filters, f"shard long, {FILTER_SCHEMA}"
    )
    return filters_df.groupBy("shard").applyInArrow(
        find_shard_duplicates, "fingerprint long, count long"
    )
