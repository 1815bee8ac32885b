"""Pure-Python Avro binary codec for flat records, used as a reference for testing the column expressions."""

from __future__ import annotations

import struct
from collections.abc import Mapping, Sequence
from io import BytesIO

_FIXED_WIDTH_FORMATS = {"boolean": "?", "float": "<f", "double": "<d"}


def encode_record(schema: Mapping, values: Sequence) -> bytes:
    return b"".join(
        _encode(field["type"], value)
        for field, value in zip(schema["fields"], values, strict=True)
    )


def decode_record(schema: Mapping, data: bytes) -> tuple | None:
    """Decode a record, or return None if the data is not exactly one valid record."""
    stream = BytesIO(data)
    try:
        values = tuple(_decode(field["type"], stream) for field in schema["fields"])
    except (IndexError, OverflowError, ValueError, struct.error):
        return None
    return values if encode_record(schema, values) == data else None


def _encode(avro_type: str, value) -> bytes:
    if avro_type in _FIXED_WIDTH_FORMATS:
        return struct.pack(_FIXED_WIDTH_FORMATS[avro_type], value)
    if avro_type in ("string", "bytes"):
        content = value.encode() if avro_type == "string" else value
        return _encode("long", len(content)) + content
    remaining = 2 * value if value >= 0 else -2 * value - 1
    varint_bytes = []
    while remaining >= 128:
        remaining, low_bits = divmod(remaining, 128)
        varint_bytes.append(low_bits + 128)
    return bytes([*varint_bytes, remaining])


def _decode(avro_type: str, stream: BytesIO):
    if avro_type in _FIXED_WIDTH_FORMATS:
        return struct.unpack(
            _FIXED_WIDTH_FORMATS[avro_type],
            stream.read(struct.calcsize(_FIXED_WIDTH_FORMATS[avro_type])),
        )[0]
    if avro_type in ("string", "bytes"):
        content = stream.read(_decode("long", stream))
        return content.decode() if avro_type == "string" else content
    varint_bytes = [stream.read(1)[0]]
    while varint_bytes[-1] >= 128:
        varint_bytes.append(stream.read(1)[0])
    value, sign_bit = divmod(
        sum(byte % 128 * 128**i for i, byte in enumerate(varint_bytes)), 2
    )
    return -value - 1 if sign_bit else value
