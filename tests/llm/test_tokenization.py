import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from barsmith.llm import queries, tokenization
from barsmith.llm.piece_model import PieceType, PieceModel
from barsmith.llm.tokenization import PieceCodec
from barsmith.session import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    make_document_rows,
    generate_text,
)

EDGE_CASE_FRAGMENTS = [
    "<s>",
    "</s>",
    "<unk>",
    "<0x41>",
    "<sep>",
    "   ",
    "the",
    "ab",
    *"▁ \n\tﬁabcé😀1",
]
edge_case_texts = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map(
    "".join
)


def encode_protobuf_field(field_number: int, payload: bytes) -> bytes:
    """Encode the payload as a length-delimited protobuf field."""
    size, varint_prefix = len(payload), b""
    while size >= 0x80:
        size, varint_prefix = size >> 7, varint_prefix + bytes([size & 0x7F | 0x80])
    return bytes([field_number << 3 | 2]) + varint_prefix + bytes([size]) + payload


def build_unigram_model(extra_pieces: list[str], normalizer_spec: bytes) -> bytes:
    """Serialize a small unigram model with byte fallback and synthetic pieces and scores."""
    pieces = [
        ("<unk>", PieceType.UNKNOWN),
        ("<s>", PieceType.CONTROL),
        ("</s>", PieceType.CONTROL),
    ]
    pieces += [("<sep>", PieceType.USER_DEFINED)]
    pieces += [
        (text, PieceType.NORMAL)
        for text in [*extra_pieces, "▁the", "▁a", "ab", *"▁abthefi"]
    ]
    pieces += [(f"<0x{byte:02X}>", PieceType.BYTE) for byte in range(256)]
    serialized_pieces = b"".join(
        encode_protobuf_field(
            1,
            encode_protobuf_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, -(i**0.5), 0x18, piece_type),
        )
        for i, (text, piece_type) in enumerate(pieces)
    )
    return (
        serialized_pieces
        + encode_protobuf_field(2, b"\x18\x01\x98\x02\x01")
        + encode_protobuf_field(3, normalizer_spec)
    )


@pytest.fixture(
    scope="module", params=["stored BPE", "unigram", "unigram across words", "NFKC"]
)
def pair(request) -> tuple[PieceCodec, SentencePieceProcessor]:
    nfkc = SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_normalizer_spec()
    serialized = {
        "stored BPE": Path(queries.default_tokenizer()).read_bytes(),
        "unigram": build_unigram_model([], b""),
        "unigram across words": build_unigram_model(["a▁b"], b"\x18\x00\x20\x00"),
        "NFKC": build_unigram_model([], nfkc + b"\x18\x01\x20\x01\x28\x01"),
    }[request.param]
    return PieceCodec(serialized, verify=True), SentencePieceProcessor(
        model_proto=serialized
    )


@settings(deadline=None, derandomize=True)
@given(st.lists(edge_case_texts, min_size=1, max_size=5))
def test_encode_and_decode_match_sentencepiece(pair, texts):
    codec, processor = pair
    ids, counts, parity, round_trip = codec.encode(pa.array(texts))
    expected = processor.encode(texts)
    assert ids.to_pylist() == expected and counts.tolist() == list(map(len, expected))
    assert all(parity.to_pylist())
    decoded = [processor.decode(row) for row in expected]
    assert codec.decode(ids).to_pylist() == decoded
    assert round_trip.to_pylist() == [
        decoded_text == text for decoded_text, text in zip(decoded, texts)
    ]


def test_parity_fails_only_for_mismatched_encodings():
    codec = PieceCodec(build_unigram_model(["fi"], b""), verify=True)
    codec._tokenizer = PieceModel.parse(build_unigram_model(["if"], b"")).tokenizer()
    _, _, parity, _ = codec.encode(pa.array(["the ab", "the fi ab", ""]))
    assert parity.to_pylist() == [True, False, True]


def test_full_word_cache_does_not_change_encoding(pair, monkeypatch):
    codec, processor = pair
    monkeypatch.setattr(tokenization, "REMEMBERED_WORD_BYTES", 200)
    for text in (generate_text(1, 100), generate_text(2, 100), generate_text(1, 100)):
        assert codec.encode(pa.array([text]))[0].to_pylist() == [processor.encode(text)]
    assert sum(map(len, codec._remembered["word"].to_pylist())) <= 200


def test_round_trip_preserves_edge_cases_long_texts_and_repeated_spaces(spark):
    model_path = queries.default_tokenizer()
    rows = make_document_rows(
        [
            *EDGE_CASE_TEXTS,
            generate_text("long", 50_000),
            "x".join(" " * n for n in range(70)),
        ]
    )
    result = tokenization.decode(
        tokenization.encode(documents(spark, rows), model_path), model_path
    )
    processor = SentencePieceProcessor(model_file=model_path)
    expected = {i: (processor.encode(text or ""), True, text or "") for i, text in rows}
    assert collect_by_doc_id(result, "token_ids", "parity", "decoded") == expected


def test_decode_handles_control_ids_invalid_utf8_and_invalid_ids(spark):
    processor = SentencePieceProcessor(model_file=queries.default_tokenizer())
    word_id, invalid_byte_id = processor.piece_to_id(["▁the", "<0xFF>"])
    rows = [
        (1, [1, word_id, 2]),
        (2, [word_id, invalid_byte_id, word_id]),
        (3, [word_id, None, -1, 10**6]),
        (4, None),
    ]
    encoded = create_literal_df(spark, rows, "doc_id bigint, token_ids array<int>")
    decoded = collect_by_doc_id(
        tokenization.decode(encoded, queries.default_tokenizer()), "decoded"
    )
    assert decoded == {1: "the", 2: "the� the", 3: "the" + " ⁇ " * 3, 4: ""}


def test_parse_rejects_invalid_model():
    with pytest.raises(ValueError, match="Not a SentencePiece model"):
        PieceModel.parse(b'{"version": "1.0"}')


def test_report_matches_sentencepiece(spark, medium_dir, stored_rows):
    processor = SentencePieceProcessor(model_file=queries.default_tokenizer())
    report = queries.tokenized_documents(spark, medium_dir)
    expected = {
        doc_id: (processor.encode(text), True, True) for doc_id, text in stored_rows
    }
    assert collect_by_doc_id(report, "token_ids", "parity", "round_trip") == expected
