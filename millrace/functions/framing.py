"""Message framing with a schema header: a zero magic byte followed by a 4-byte big-endian schema ID."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    conv,
    length,
    lit,
    startswith,
    substr,
    substring,
    when,
)

from millrace.functions import ColumnOrName, column

MAGIC_BYTE = b"\x00"
ID_BYTES = 4
HEADER_BYTES = len(MAGIC_BYTE) + ID_BYTES


def framed(body: ColumnOrName, schema_id: int) -> Column:
    """Prepend the schema header to the message body."""
    return concat(
        lit(MAGIC_BYTE + schema_id.to_bytes(ID_BYTES, "big")),
        column(body).cast("binary"),
    )


def frame_schema_id(payload: ColumnOrName) -> Column:
    """Return the schema ID from the header, or null if there is no header."""
    schema_id_hex = F.hex(substring(payload, len(MAGIC_BYTE) + 1, ID_BYTES))
    return when(_is_framed(payload), conv(schema_id_hex, 16, 10).cast("bigint"))


def frame_body(payload: ColumnOrName) -> Column:
    """Return the payload with its header stripped, or null if there is no header."""
    return when(_is_framed(payload), substr(payload, lit(HEADER_BYTES + 1)))


def _is_framed(payload: ColumnOrName) -> Column:
    return (length(payload) >= HEADER_BYTES) & startswith(payload, lit(MAGIC_BYTE))
