from __future__ import annotations

from importlib import resources
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from foldcraft.llm import pieces
from foldcraft.llm.arrays import encode_varints
from foldcraft.llm.pieces import Encoder, PieceModel, decode_pieces, encode_pieces
from foldcraft.llm.queries import load_piece_model
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    DETERMINISTIC_SETTINGS,
    make_documents,
    make_edge_case_documents,
)

INVISIBLE_CHARS = "\x00\x08\xa0　​̣́̈"
FRAGMENTS = [
    *"aeA 1\n\t▁¨ﬁ①㍿ｶﾞ한𝔘😀�한",
    *INVISIBLE_CHARS,
    "  ",
    "the",
    "<s>",
    "<0x41>",
]
# Synthetic byte sequences that are intentionally invalid UTF-8.
INVALID_UTF8 = [b"\xff", b"\x80", b"\xe2\x96", b"\xed\xa0\x80"]
TEXTS = st.lists(
    st.sampled_from([*map(str.encode, FRAGMENTS), *INVALID_UTF8])
    | st.text(max_size=2).map(str.encode)
)


def field(field_number: int, payload: bytes) -> bytes:
    return (
        bytes([field_number * 8 + 2])
        + encode_varints(np.array([len(payload)], np.uint64))[0].tobytes()
        + payload
    )


def load_model_variant(name: str) -> bytes:
    """Return the serialised model unchanged, with a different normaliser, or without byte fallback pieces."""
    model = load_piece_model().serialised
    if name == "no byte pieces":
        fields = [
            (number, payload)
            for number, payload in pieces._fields(model)
            if not payload.startswith(b"\n\x06<0x")
        ]
        return b"".join(field(*entry) for entry in fields) + field(
            pieces.TRAINER_SPEC, b"\x98\x02\x00"
        )
    if name == "as it is":
        return model
    charsmap = (
        resources.files("sentencepiece") / "package_data" / f"{name}.bin"
    ).read_bytes()
    trim_whitespace = b"\x20\x01"
    no_dummy_prefix = b"\x18\x00"
    spec = field(pieces.CHARACTER_MAP, charsmap) + (
        trim_whitespace if name == "nmt_nfkc" else no_dummy_prefix
    )
    return model + field(pieces.NORMALIZER_SPEC, spec)


@pytest.fixture(
    scope="module", params=["as it is", "nmt_nfkc", "nfkc_cf", "no byte pieces"]
)
def encoders(request):
    serialised = load_model_variant(request.param)
    return Encoder(PieceModel(serialised)), SentencePieceProcessor(
        model_proto=serialised
    )


@DETERMINISTIC_SETTINGS
@given(st.lists(TEXTS.map(b"".join), min_size=1, max_size=5))
def test_token_ids_and_byte_spans_match_sentencepiece(encoders, texts):
    encoder, reference = encoders
    offsets, tokens = encoder.encode(pa.array(texts), marks=False)
    for text, (start, end) in zip(texts, pairwise(offsets)):
        expected = reference.encode_as_offset_mapping(text)
        ids, starts, ends = (values[start:end].tolist() for values in tokens.values())
        assert (ids, list(zip(starts, ends))) == (expected["ids"], expected["offsets"])


def test_edge_case_rows_round_trip_with_contiguous_spans(spark):
    model = load_piece_model()
    docs = make_edge_case_documents(spark)
    reference = SentencePieceProcessor(model_proto=model.serialised)
    encoded = encode_pieces(
        docs.withColumn("original", docs.text), model, carry=["doc_id", "original"]
    )
    rows = decode_pieces(encoded, model).toArrow().to_pylist()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        text = row["original"] or ""
        assert row["ids"] == reference.encode(text, add_bos=True, add_eos=True)
        assert row["decoded"] == reference.decode(row["ids"]) == text.replace("▁", " ")
        assert [*row["starts"], len(text.encode())] == [0, *row["ends"]]


def test_handles_empty_input_and_rejects_conflicting_passthrough_column(spark):
    assert (
        encode_pieces(
            make_documents(spark, []), load_piece_model(), decode=True, packed=True
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="cannot be carried"):
        encode_pieces(
            make_edge_case_documents(spark), load_piece_model(), carry=["ids"]
        )
