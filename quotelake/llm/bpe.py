"""Byte-level BPE encoding and decoding using SentencePiece.

A rank file lists each token's bytes with its rank, which is both its id and its merge priority. It is
converted to a SentencePiece BPE model: every byte maps to one printable character, each piece's score
is its negated rank, and normalization is disabled. Each match of the split pattern is encoded
independently, which gives the same ids as tiktoken's ``encode_ordinary``. No shuffle is required.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from quotelake.llm.arrays import slice_batches, offsets
from quotelake.llm.text import select_id_and_text
from quotelake.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Pre-tokenizer pattern used by the public 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The vocabulary is broadcast, so anything above this size is rejected.
MAX_VOCABULARY_BYTES = 64 << 20

# Byte b maps to code point U+0100 + b. None of these is whitespace or special to SentencePiece.
_BYTE_TO_UNICODE = {byte: 0x100 + byte for byte in range(256)}
_UNICODE_TO_BYTE = {code_point: byte for byte, code_point in _BYTE_TO_UNICODE.items()}

_ENCODED_SCHEMA = "doc_id long, token_ids array<int>"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, decoded binary"
_SLICE_SIZE = 2 << 20


class BytePairCodec:
    """Encodes document DataFrames to token ids and back. ``model`` is the serialized SentencePiece model."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if sorted(ranks.values()) != list(range(len(ranks))):
            raise ValueError("the ranks must run from 0 without gaps")
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("the vocabulary must hold every single byte")
        self.model = serialize_model(sorted(ranks, key=ranks.get))
        self.pattern = pattern
        if len(self.model) > MAX_VOCABULARY_BYTES:
            raise ValueError(
                f"the vocabulary takes more than {MAX_VOCABULARY_BYTES} bytes"
            )

    @classmethod
    def from_rank_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> BytePairCodec:
        """Load a file with one Base64 token and its rank per line. Only the driver needs access to it."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, docs_df: DataFrame) -> DataFrame:
        """Return (doc_id, token_ids) for each row. Empty text yields no ids; invalid UTF-8 becomes U+FFFD."""
        model = docs_df.sparkSession.sparkContext.broadcast(self.model)
        pattern = self.pattern
        return _sanitize_utf8(docs_df).mapInArrow(
            lambda batches: _encode(model.value, pattern, batches), _ENCODED_SCHEMA
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Return (doc_id, token_ids, decoded) for each row.

        ``decoded`` is binary because the ids may end partway through a multi-byte character. It is null
        if ``token_ids`` is null or contains a null or out-of-vocabulary id.
        """
        model = encoded_df.sparkSession.sparkContext.broadcast(self.model)
        token_ids_df = encoded_df.select(
            col("doc_id").cast("long"), col("token_ids").cast("array<int>")
        )
        return token_ids_df.mapInArrow(
            lambda batches: _decode(model.value, batches), _DECODED_SCHEMA
        )

    def round_trip(self, docs_df: DataFrame) -> DataFrame:
        """Compute ``decode(encode(docs_df))`` using one Python worker per task instead of two."""
        model = docs_df.sparkSession.sparkContext.broadcast(self.model)
        pattern = self.pattern

        def encode_and_decode(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _decode(model.value, _encode(model.value, pattern, batches))

        return _sanitize_utf8(docs_df).mapInArrow(encode_and_decode, _DECODED_SCHEMA)


def serialize_model(tokens: list[bytes]) -> bytes:
    """Serialize a SentencePiece ``ModelProto`` in which each token's id is its index in ``tokens``.

    Field numbers and enum values come from ``sentencepiece_model.proto``.
    """

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return _encode_protobuf_field(
            1,
            _encode_protobuf_field(1, text.encode())
            + _encode_protobuf_field(2, score)
            + _encode_protobuf_field(3, piece_type),
        )

    normal, unknown, control, bpe = 1, 2, 3, 2
    # Pieces cannot be empty, so an empty token keeps its id as a control piece, which encoding never emits.
    pieces = [
        (
            encode_piece(_bytes_to_unicode(token), -float(rank), normal)
            if token
            else encode_piece("<empty>", 0.0, control)
        )
        for rank, token in enumerate(tokens)
    ]
    trainer_spec = _encode_protobuf_field(3, bpe)
    # Fields: name, add_dummy_prefix, remove_extra_whitespaces and escape_whitespaces.
    normalizer_spec = (
        _encode_protobuf_field(1, b"identity")
        + _encode_protobuf_field(3, 0)
        + _encode_protobuf_field(4, 0)
        + _encode_protobuf_field(5, 0)
    )
    return b"".join(
        [
            *pieces,
            encode_piece("<unk>", 0.0, unknown),
            _encode_protobuf_field(2, trainer_spec),
            _encode_protobuf_field(3, normalizer_spec),
        ]
    )


def _sanitize_utf8(docs_df: DataFrame) -> DataFrame:
    return select_id_and_text(docs_df).withColumn("text", make_valid_utf8("text"))


def _encode(
    model: bytes, pattern: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pre-tokenize the texts, encode each distinct pre-token once per slice, and reassemble the ids in order."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    splitter = regex.compile(pattern)
    for batch in slice_batches(batches, "text", _SLICE_SIZE):
        split_texts = [splitter.findall(text) for text in batch["text"].to_pylist()]
        pre_tokens = pa.array(
            list(chain.from_iterable(split_texts)), pa.binary()
        ).dictionary_encode()
        distinct = [
            _bytes_to_unicode(pre_token)
            for pre_token in pre_tokens.dictionary.to_pylist()
        ]
        ids = pa.array(
            processor.encode(distinct, num_threads=1), pa.list_(pa.int32())
        ).take(pre_tokens.indices)
        bounds = ids.offsets.take(offsets([len(matches) for matches in split_texts]))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "token_ids": pa.ListArray.from_arrays(bounds, ids.values),
            }
        )


def _decode(
    model: bytes, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = processor.id_to_piece(list(range(processor.unk_id())))
    tokens = pa.array(
        [_unicode_to_bytes(piece.removeprefix("<empty>")) for piece in pieces],
        pa.binary(),
    )
    for batch in slice_batches(batches, "token_ids", _SLICE_SIZE):
        id_lists = batch["token_ids"]
        ids = id_lists.flatten()
        in_vocab = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens)))
        bounds = pa.array(
            offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy()), pa.int32()
        )
        token_lists = pa.ListArray.from_arrays(
            bounds,
            tokens.take(pc.if_else(in_vocab, ids, None)),
            mask=id_lists.is_null(),
        )
        yield batch.append_column("decoded", pc.binary_join(token_lists, b""))


def _bytes_to_unicode(data: bytes) -> str:
    return data.decode("latin-1").translate(_BYTE_TO_UNICODE)


def _unicode_to_bytes(text: str) -> bytes:
    return text.translate(_UNICODE_TO_BYTE).encode("latin-1")


def _encode_protobuf_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode one field in the Protocol Buffers wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
