"""Read SentencePiece metadata that the library's processor does not expose: model type and user-defined symbols."""

from collections.abc import Iterator

# Field numbers and enum values from the SentencePiece model's protobuf schema.
_MODEL_PIECES, _MODEL_TRAINER = 1, 2
_PIECE_TEXT, _PIECE_TYPE = 1, 3
_TRAINER_MODEL_TYPE = 3
_USER_DEFINED = 4
_UNIGRAM, _BPE = 1, 2

# Protobuf wire types, and the sizes in bytes of the fixed-width types.
_VARINT, _SIZED = 0, 2
_FIXED_WIDTHS = {1: 8, 5: 4}


def is_bpe_model(model: bytes) -> bool:
    """Return whether a serialized model is BPE rather than unigram. Raises ValueError for word or character models."""
    trainer_spec = b"".join(
        value
        for field_number, value in _iter_protobuf_fields(model)
        if field_number == _MODEL_TRAINER
    )
    model_type = dict(_iter_protobuf_fields(trainer_spec)).get(
        _TRAINER_MODEL_TYPE, _UNIGRAM
    )
    if model_type not in (_UNIGRAM, _BPE):
        raise ValueError("only unigram and BPE models have pieces to search")
    return model_type == _BPE


def read_user_defined_symbols(model: bytes) -> list[str]:
    """Return the model's user-defined symbols, such as `<mask>`, which are never split during tokenization."""
    pieces = (
        dict(_iter_protobuf_fields(value))
        for field_number, value in _iter_protobuf_fields(model)
        if field_number == _MODEL_PIECES
    )
    return [
        piece[_PIECE_TEXT].decode()
        for piece in pieces
        if piece.get(_PIECE_TYPE) == _USER_DEFINED
    ]


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == _VARINT:
            value, offset = _read_varint(message, offset)
        else:
            length, offset = (
                _read_varint(message, offset)
                if wire_type == _SIZED
                else (_FIXED_WIDTHS[wire_type], offset)
            )
            value = message[offset : offset + length]
            offset = offset + length
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    """Decode the base-128 varint at `offset` and return its value and the offset of the next byte."""
    if message[offset] < 0x80:
        return message[offset], offset + 1
    high_bits, next_offset = _read_varint(message, offset + 1)
    return high_bits << 7 | message[offset] & 0x7F, next_offset
