"""Binary encoding and decoding of zigzag varints and little-endian IEEE 754 floats.

Spark has no byte-level functions, so these operate on Latin-1 strings, where each character maps to one byte.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    call_function,
    char,
    conv,
    decode,
    encode,
    floor,
    getbit,
    greatest,
    isnan,
    length,
    lit,
    log2,
    lpad,
    regexp_substr,
    reverse,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    split,
    substring,
    transform,
    unhex,
    when,
)

_LATIN_1 = "ISO-8859-1"
_MAX_VARINT_BYTES = 10
# Every byte but the last has its continuation (high) bit set. The tenth byte holds at most one bit of the value.
_VARINT = r"\A(?:[\x80-\xff]{0,8}[\x00-\x7f]|[\x80-\xff]{9}[\x00\x01])"


def to_varint(number: Column) -> Column:
    """Encode a 64-bit integer as a zigzag varint: 7-bit groups, least significant first."""
    number = number.cast("bigint")
    zigzag = shiftleft(number, 1).bitwiseXOR(shiftright(number, 63))

    def encode_byte(shift: Column) -> Column:
        remaining = call_function("shiftrightunsigned", zigzag, shift)
        return char(
            when(remaining.between(0, 127), remaining).otherwise(
                remaining.bitwiseAND(127) + 128
            )
        )

    shifts = sequence(lit(0), length(F.bin(zigzag)) - 1, lit(7))
    encoded = array_join(transform(shifts, encode_byte), "")
    # Fast path: most values are lengths of short strings, which fit in one byte and need no loop.
    return encode(
        when(number.between(0, 63), char(zigzag)).otherwise(encoded), _LATIN_1
    )


def extract_leading_varint(data: Column) -> Column:
    """Return the varint at the start of ``data`` as a Latin-1 string, or null if there is none."""
    return regexp_substr(
        decode(substring(data, 1, _MAX_VARINT_BYTES), _LATIN_1), lit(_VARINT)
    )


def decode_varint(varint: Column) -> Column:
    """Decode the output of :func:`extract_leading_varint` to a signed integer."""
    multibyte_value = aggregate(
        split(reverse(varint), ""),
        lit(0).cast("bigint"),
        lambda acc, byte: shiftleft(acc, 7) + F.ascii(byte) % 128,
    )
    zigzag = when(length(varint) == 1, F.ascii(varint)).otherwise(multibyte_value)
    return shiftrightunsigned(zigzag, 1).bitwiseXOR(-zigzag.bitwiseAND(1))


@dataclass(frozen=True)
class FloatLayout:
    """An IEEE 754 binary format. Encoding and decoding are lossless because scaling by powers of two is exact."""

    spark_type: str
    size: int
    fraction_bits: int

    @property
    def _sign_bit(self) -> int:
        return 8 * self.size - 1

    @property
    def _top_exponent(self) -> int:
        """The all-ones exponent field, reserved for infinity and NaN."""
        return 2 ** (self._sign_bit - self.fraction_bits) - 1

    @property
    def _bias(self) -> int:
        return self._top_exponent // 2

    def to_bytes(self, number: Column) -> Column:
        number = number.cast(self.spark_type).cast("double")
        abs_value = F.abs(number)
        approx_exponent = floor(log2(abs_value) + 0.5)
        exponent = greatest(
            approx_exponent - (F.pow(2.0, approx_exponent) > abs_value).cast("int"),
            lit(1 - self._bias),
        )
        # The significand's leading 1 carries into the exponent field. Subnormals have no leading 1, so the field stays 0.
        significand = (
            abs_value / F.pow(2.0, exponent) * 2.0**self.fraction_bits
        ).cast("bigint")
        infinity_bits = self._top_exponent << self.fraction_bits
        magnitude_bits = (
            when(isnan(number), infinity_bits + (1 << self.fraction_bits - 1))
            .when(abs_value == float("inf"), infinity_bits)
            .otherwise(
                shiftleft(exponent + (self._bias - 1), self.fraction_bits) + significand
            )
        )
        # -0.0 compares equal to 0.0, so detect it by the sign of its reciprocal.
        is_negative = (number < 0) | (F.pow(number, -1.0) < 0)
        bits = magnitude_bits.bitwiseOR(
            shiftleft(is_negative.cast("bigint"), self._sign_bit)
        )
        return _reverse_bytes(unhex(lpad(F.hex(bits), 2 * self.size, "0")))

    def from_bytes(self, data: Column) -> Column:
        """Decode a little-endian float from the leading bytes of ``data``."""
        bits = conv(F.hex(_reverse_bytes(substring(data, 1, self.size))), 16, -10).cast(
            "bigint"
        )
        exponent = shiftrightunsigned(bits, self.fraction_bits).bitwiseAND(
            self._top_exponent
        )
        fraction = bits.bitwiseAND(2**self.fraction_bits - 1) / 2.0**self.fraction_bits
        abs_value = (
            when(exponent == 0, fraction * 2.0 ** (1 - self._bias))
            .when(
                exponent < self._top_exponent,
                (fraction + 1) * F.pow(2.0, exponent - self._bias),
            )
            .when(fraction == 0, float("inf"))
            .otherwise(float("nan"))
        )
        return (abs_value * (1 - 2 * getbit(bits, lit(self._sign_bit)))).cast(
            self.spark_type
        )


FLOAT_32 = FloatLayout("float", size=4, fraction_bits=23)
FLOAT_64 = FloatLayout("double", size=8, fraction_bits=52)


def _reverse_bytes(data: Column) -> Column:
    return encode(reverse(decode(data, _LATIN_1)), _LATIN_1)
