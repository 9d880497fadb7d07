"""Binary record encodings and window labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_bytes(text: str | Column) -> Column:
    """UTF-8 bytes of a string (empty string gives empty bytes)."""
    return F.encode(_col(text), "UTF-8")


def long_be_bytes(x: str | Column) -> Column:
    """A bigint as 8 bytes, big-endian two's complement."""
    return F.unhex(F.lpad(F.hex(_col(x).cast("bigint")), 16, "0"))


def int_be_bytes(x: str | Column) -> Column:
    """An int as 4 bytes, big-endian two's complement.

    ``hex`` of a negative bigint gives 16 digits of two's complement; the
    low 8 digits are the 32-bit form.
    """
    h = F.lpad(F.hex(_col(x).cast("int").cast("bigint")), 16, "0")
    return F.unhex(F.substring(h, 9, 8))


def window_label(key: str | Column, start_ms: str | Column, end_ms: str | Column) -> Column:
    """``[key@start/end]`` with both bounds as plain epoch milliseconds."""
    return F.concat(F.lit("["), _col(key), F.lit("@"),
                    _col(start_ms).cast("string"), F.lit("/"),
                    _col(end_ms).cast("string"), F.lit("]"))


def long_from_be_bytes(b: str | Column) -> Column:
    """8 big-endian bytes (two's complement) back to a bigint."""
    return F.conv(F.hex(_col(b)), 16, -10).cast("bigint")


def int_from_be_bytes(b: str | Column) -> Column:
    """4 big-endian bytes (two's complement) back to an int."""
    unsigned = F.conv(F.hex(_col(b)), 16, 10).cast("bigint")
    return F.when(unsigned >= 2 ** 31, unsigned - 2 ** 32).otherwise(unsigned).cast("int")


def utf8_text(b: str | Column) -> Column:
    """UTF-8 bytes back to a string."""
    return F.decode(_col(b), "UTF-8")
