"""Compact storage for labelled rows, so that any subset of folds can be sampled and binned without re-encoding.

A pack holds the rows of one Arrow batch, with its fold, label and feature columns dictionary-encoded. The encoding
is lossless, an indicator takes one byte per row, and only distinct values are compared with cut points.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from foldcraft.functions.sqltext import literal
from foldcraft.models.histograms import Bins
from foldcraft.operators.batches import as_lists, as_matrix
from foldcraft.operators.folds import FOLD_COL
from foldcraft.operators.frames import FEATURES_COL

Folds = Sequence[int] | None


def _dictionary_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    encoded = pa.array(values).dictionary_encode()
    dictionary = encoded.dictionary.to_numpy()
    return dictionary, encoded.indices.to_numpy().astype(
        np.min_scalar_type(len(dictionary))
    )


def _pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialise each batch of a partition into a pack.

    All input is read before any output is sent, since heavy traffic in both directions can stall a worker's socket.
    """
    packs = []
    for batch in batches:
        columns = (
            batch[FOLD_COL].to_numpy(),
            batch["label"].to_numpy(),
            *as_matrix(batch[FEATURES_COL]).T,
        )
        packs.append(
            pickle.dumps((batch["key"].to_numpy(), *map(_dictionary_encode, columns)))
        )
    return (pa.record_batch({"pack": [payload]}) for payload in packs)


def pack(df: DataFrame, seed: int) -> DataFrame:
    """Return one ``pack`` per Arrow batch. The input needs an ``id``, ``features``, a numeric ``label`` and a fold.

    All random sampling derives from a hash of the first three columns, so it does not depend on the cluster or the
    storage layout. Rows that match on all three are sampled together.
    """
    key_expr = f"xxhash64({literal(seed)}, id, label, {FEATURES_COL})"
    fold_expr = f"coalesce(double({FOLD_COL}), double('nan'))"
    return df.selectExpr(
        FEATURES_COL, "label", f"{key_expr} AS key", f"{fold_expr} AS {FOLD_COL}"
    ).mapInArrow(_pack_partition, "pack binary")


def read_packs(batches: Iterator[pa.RecordBatch]) -> list[pa.Buffer]:
    """Read all of a task's packs eagerly, before it sends any output."""
    return [cell.as_buffer() for batch in batches for cell in batch["pack"]]


def _unpack_rows(
    packs: Iterable[bytes], folds: Folds, max_key: int = 2**63 - 1
) -> Iterator[tuple]:
    """Yield the hash keys, labels and dictionary-encoded features of rows in ``folds`` with a key up to ``max_key``."""
    for keys, (fold_values, fold_indices), (labels, label_indices), *features in map(
        pickle.loads, packs
    ):
        mask = keys <= max_key
        if folds is not None:
            mask &= np.isin(fold_values, folds).take(fold_indices)
        if mask.any():
            rows = slice(None) if mask.all() else np.flatnonzero(mask)
            yield keys[rows], labels[label_indices[rows]], [
                (values, indices[rows]) for values, indices in features
            ]


def _unpack_to_dataframe(packs_df: DataFrame, folds: Folds, max_key: int) -> DataFrame:
    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, labels, features in _unpack_rows(read_packs(batches), folds, max_key):
            matrix = np.column_stack([values[indices] for values, indices in features])
            yield pa.record_batch(
                {"key": keys, "label": labels, FEATURES_COL: as_lists(matrix)}
            )

    return packs_df.mapInArrow(
        decode_partition, f"key bigint, label double, {FEATURES_COL} array<double>"
    )


def sample(
    packs_df: DataFrame, folds: Folds, n_rows: int, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features and labels of the ``size`` rows with the lowest hashes among the ``n_rows`` in ``folds``.

    Hashes are uniformly distributed, so only the low end of the range is unpacked. The range is widened if it
    contains too few rows.
    """
    fraction = 1.25 * size / n_rows
    while True:
        sampled = (
            _unpack_to_dataframe(
                packs_df, folds, int(min(fraction, 1) * 2**64) - 2**63 - 1
            )
            .orderBy("key")
            .limit(size)
            .toArrow()
        )
        if len(sampled) == size or fraction >= 1:
            return as_matrix(sampled[FEATURES_COL]), sampled["label"].to_numpy()
        fraction *= 4


def bin_packs(
    packs: Iterable[bytes], folds: Folds, bins: Bins, require_finite: bool
) -> Iterator[tuple]:
    """Yield the bin codes, 32-bit hashes and labels of each pack's rows in ``folds``."""
    for keys, labels, features in _unpack_rows(packs, folds):
        columns_to_check = [
            values[indices]
            for values, indices in features
            if not np.isfinite(values).all()
        ]
        if require_finite and not all(
            np.isfinite(values).all() for values in (labels, *columns_to_check)
        ):
            raise ValueError("Trees need finite features and labels.")
        codes = [
            bins.codes_of(feature, values).take(indices)
            for feature, (values, indices) in enumerate(features)
        ]
        yield np.stack(codes), keys.astype(np.uint32), labels
