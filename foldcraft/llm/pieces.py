"""SentencePiece encoding and decoding, with each piece mapped to its byte span in the original text."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from io import BytesIO
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, arrow_udf, col
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from foldcraft.llm.arrays import (
    to_binary_array,
    from_binary_array,
    list_rows,
    lengths_to_offsets,
    concat_ranges,
)
from foldcraft.llm.normaliser import (
    SPACE_SYMBOL,
    AlignedTexts,
    CharacterMap,
    Normaliser,
)
from foldcraft.llm.words import iter_text_slices

# Field numbers and enum values from the SentencePiece model protobuf.
PIECES, TRAINER_SPEC, NORMALIZER_SPEC = 1, 2, 3
PIECE_TEXT = 1
PIECE_TYPE = 3
USER_DEFINED = 4
BYTE = 6
MODEL_TYPE, WHITESPACE_AS_SUFFIX, BPE = 3, 24, 2
CHARACTER_MAP, WHITESPACE_SETTINGS = 2, (3, 4, 5)
# Appending this to a serialised model clears its character map and disables the three whitespace settings.
NO_NORMALISATION = b"\x1a\x08\x12\x00\x18\x00\x20\x00\x28\x00"


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    stream = BytesIO(message)

    def read_varint() -> int:
        (byte,) = stream.read(1)
        return byte if byte < 128 else byte & 127 | read_varint() << 7

    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        yield field_number, (
            read_varint()
            if wire_type == 0
            else stream.read(
                read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            )
        )


class PieceModel:
    """A SentencePiece model that is loaded once and shipped to the executors."""

    def __init__(self, serialised: bytes) -> None:
        model_fields = list(_fields(serialised))
        pieces = [
            dict(_fields(value))
            for field_number, value in model_fields
            if field_number == PIECES
        ]
        trainer_spec, normaliser_spec = (
            dict(
                _fields(
                    b"".join(
                        value
                        for field_number, value in model_fields
                        if field_number == spec_field
                    )
                )
            )
            for spec_field in (TRAINER_SPEC, NORMALIZER_SPEC)
        )
        has_user_symbols = any(
            piece.get(PIECE_TYPE) == USER_DEFINED for piece in pieces
        )
        if (
            trainer_spec.get(WHITESPACE_AS_SUFFIX)
            or has_user_symbols
            and normaliser_spec.get(CHARACTER_MAP)
        ):
            raise ValueError(
                "White space as a suffix, and user symbols beside a character map, are not supported."
            )
        self.serialised = serialised
        whitespace_flags = (
            bool(normaliser_spec.get(field_number, True))
            for field_number in WHITESPACE_SETTINGS
        )
        self.normaliser = Normaliser(
            CharacterMap(normaliser_spec.get(CHARACTER_MAP, b"")), *whitespace_flags
        )
        self.piece_bytes = np.array(
            [
                1 if piece.get(PIECE_TYPE) == BYTE else len(piece[PIECE_TEXT])
                for piece in pieces
            ]
        )
        has_multiword_pieces = any(
            "▁" in piece[PIECE_TEXT].decode().lstrip("▁") for piece in pieces
        )
        has_space_piece = any(piece[PIECE_TEXT] == SPACE_SYMBOL for piece in pieces)
        self.splits_at_words = (
            trainer_spec.get(MODEL_TYPE) == BPE
            and has_space_piece
            and not has_multiword_pieces
        )

    @classmethod
    def load(cls, path: str) -> PieceModel:
        return cls(Path(path).read_bytes())


class Encoder:
    """Normalises text with offset tracking, tokenizes it with SentencePiece and maps pieces back to source offsets."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._segmenter = SentencePieceProcessor(
            model_proto=model.serialised + NO_NORMALISATION
        )

    def _segment_offsets(self, texts: AlignedTexts) -> np.ndarray:
        """Return boundaries that no piece can cross. Word boundaries, if safe, let each distinct word be encoded once."""
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        is_boundary[texts.offsets] = True
        if self._model.splits_at_words:
            spaces = np.flatnonzero(texts.data == SPACE_SYMBOL[0])
            spaces = spaces[
                (texts.data[spaces + 1] == SPACE_SYMBOL[1])
                & (texts.data[spaces + 2] == SPACE_SYMBOL[2])
            ]
            is_boundary[spaces[np.diff(spaces, prepend=-4) > len(SPACE_SYMBOL)]] = True
        return np.flatnonzero(is_boundary)

    def _pieces(self, texts: AlignedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids of all pieces and their byte offsets in the normalised data."""
        segments = to_binary_array(
            texts.data, self._segment_offsets(texts)
        ).dictionary_encode()
        unique_segments = segments.dictionary.to_pylist()
        segment_indices = segments.indices.to_numpy()
        encoded = self._segmenter.encode(unique_segments, num_threads=1)
        offsets = lengths_to_offsets(list(map(len, encoded)))
        ids = np.fromiter(chain.from_iterable(encoded), np.int32, offsets[-1])
        byte_lengths = self._model.piece_bytes[ids]
        is_unknown = ids == self._segmenter.unk_id()
        for segment_idx in np.unique(
            offsets.searchsorted(np.flatnonzero(is_unknown), "right") - 1
        ):
            surfaces = self._segmenter.encode(
                unique_segments[segment_idx].decode(), out_type=str
            )
            byte_lengths[offsets[segment_idx] : offsets[segment_idx + 1]] = [
                len(surface.encode()) for surface in surfaces
            ]
        piece_indices = concat_ranges(
            offsets[segment_indices], np.diff(offsets)[segment_indices]
        )
        return ids[piece_indices], lengths_to_offsets(byte_lengths[piece_indices])

    def encode(
        self, column: pa.Array, marks: bool = True
    ) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Return the token offset of each text, and flat ``ids``, ``starts`` and ``ends`` arrays for all tokens."""
        data, source_offsets = from_binary_array(column)
        texts = self._model.normaliser.apply(data, source_offsets)
        ids, piece_offsets = self._pieces(texts)
        offsets = piece_offsets.searchsorted(texts.offsets)
        token_counts = np.diff(offsets)
        starts = texts.origins[piece_offsets[:-1]] - np.repeat(
            source_offsets[:-1].astype(np.int32), token_counts
        )
        ends = np.roll(starts, -1)
        ends[offsets[1:][token_counts > 0] - 1] = (texts.ends - source_offsets[:-1])[
            token_counts > 0
        ]
        tokens = {"ids": ids, "starts": starts, "ends": ends}
        if not marks:
            return offsets, tokens
        insert_positions = np.column_stack([offsets[:-1], offsets[1:]]).ravel()
        text_bounds = np.outer(np.diff(source_offsets), [0, 1]).ravel()
        special_tokens = (
            np.tile(
                [self._segmenter.bos_id(), self._segmenter.eos_id()], len(token_counts)
            ),
            text_bounds,
            text_bounds,
        )
        return lengths_to_offsets(token_counts + 2), {
            name: np.insert(tokens[name], insert_positions, values)
            for name, values in zip(tokens, special_tokens)
        }


def _decode_ids(
    decoder: SentencePieceProcessor, id_lists: list[np.ndarray]
) -> pa.Array:
    return pa.array(
        (
            decoder.decode([ids.tolist() for ids in id_lists], num_threads=1)
            if id_lists
            else []
        ),
        pa.string(),
    )


def encode_pieces(
    docs: DataFrame,
    model: PieceModel,
    carry: Sequence[str] = ("doc_id",),
    marks: bool = True,
    decode: bool = False,
    packed: bool = False,
) -> DataFrame:
    """Encode each full ``text`` to the same ids as the sentencepiece library, without a shuffle.

    Returns the ``carry`` columns, ``ids``, and each piece's UTF-8 byte span in the original text as ``starts`` and
    exclusive ``ends``. If one character produces several pieces, the last gets the span and the others get empty
    spans. ``marks`` adds BOS and EOS ids with empty spans. ``decode`` adds ``decoded``, the text decoded from the
    ids. ``packed`` returns the three arrays as binary little-endian 32-bit integers, the token shard format.

    Null text is treated as empty. Each input row produces one output row, including duplicates and null ids. Columns
    not in ``carry`` are ignored. Empty input produces empty output.
    """
    column_type = "binary" if packed else "array<int>"
    token_schema = StructType.fromDDL(
        f"ids {column_type}, starts {column_type}, ends {column_type}"
        + ", decoded string" * decode
    )
    if {name.lower() for name in carry} & {"text", *token_schema.names}:
        raise ValueError(
            f"The columns text, {', '.join(token_schema.names)} cannot be carried; rename them first."
        )

    def build_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
        return (
            to_binary_array(values.astype("<u4"), 4 * offsets)
            if packed
            else pa.ListArray.from_arrays(offsets, values)
        )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(model)
        decoder = SentencePieceProcessor(model_proto=model.serialised)
        for batch in iter_text_slices(batches):
            offsets, tokens = encoder.encode(batch["text"], marks)
            columns = [
                *(batch[name] for name in carry),
                *(build_column(values, offsets) for values in tokens.values()),
            ]
            if decode:
                columns.append(
                    _decode_ids(
                        decoder,
                        [tokens["ids"][start:end] for start, end in pairwise(offsets)],
                    )
                )
            yield pa.record_batch(columns, [*carry, *token_schema.names])

    texts_df = docs.select(*carry, col("text").cast("string"))
    return texts_df.mapInArrow(
        encode_batches, StructType([*texts_df.drop("text").schema, *token_schema])
    )


def decode_pieces(encoded_df: DataFrame, model: PieceModel) -> DataFrame:
    """Add a ``decoded`` column with the text decoded from ``ids``. A null array is treated as empty."""

    def decode(id_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = SentencePieceProcessor(model_proto=model.serialised)
        return (_decode_ids(decoder, list_rows(ids)) for ids in id_batches)

    return encoded_df.withColumn(
        "decoded", arrow_udf(decode, "string")(array_compact("ids"))
    )
