"""Scalar column functions.

All are compositions of built-in Spark expressions, so they run inside
whole-stage generated code with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The constant suffix that ``append_suffix`` adds to ids (six characters).
ID_SUFFIX = "大力出奇迹！"

_TWO_32 = 1 << 32
_TWO_31 = 1 << 31


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def record_number(x: Column | str) -> Column:
    """A double in the JVM record form: ``35.0``, ``-3.25``, ``1.0E7``, ``1.0E-4``, ``NaN``.

    Spark's cast of a double to string produces exactly the JVM
    ``Double.toString`` form: shortest round-trip digits, at least one digit
    after the point, and exponent form below 1e-3 or from 1e7 on.
    """
    return _col(x).cast("double").cast("string")


def reading_record_text(sensor_id: Column | str, event_s: Column | str, temperature: Column | str) -> Column:
    """``SensorReading(<id>,<event seconds>,<temperature>)``, a record's text form."""
    return F.concat(
        F.lit("SensorReading("),
        _col(sensor_id),
        F.lit(","),
        _col(event_s).cast("string"),
        F.lit(","),
        record_number(temperature),
        F.lit(")"),
    )


def utf16_units(s: Column | str) -> Column:
    """The UTF-16 code units of a string as an array of longs.

    A character outside the Basic Multilingual Plane gives two units, as in
    the JVM.  Uses the hex form of the UTF-16BE encoding, four digits per unit.
    """
    h = F.hex(F.encode(_col(s), "UTF-16BE"))
    n = F.length(h) / F.lit(4)
    idx = F.sequence(F.lit(0), (n - F.lit(1)).cast("int"))
    units = F.transform(idx, lambda i: F.conv(F.substring(h, i * 4 + 1, 4), 16, 10).cast("long"))
    return F.when(F.length(h) == 0, F.array().cast("array<bigint>")).otherwise(units)


def string_hash(s: Column | str, factor: int | Column = 666) -> Column:
    """Scaled JVM string hash as a signed 32-bit integer.

    ``h`` folds ``(31 * h + unit) mod 2^32`` from 0 over the UTF-16 code units;
    the result is ``(h * factor - 1000) mod 2^32`` read as a signed 32-bit
    integer.  Null in, null out.
    """
    factor_col = factor if isinstance(factor, Column) else F.lit(int(factor))
    h = F.aggregate(
        utf16_units(s),
        F.lit(0).cast("long"),
        lambda acc, u: F.pmod(acc * F.lit(31) + u, F.lit(_TWO_32)),
    )
    scaled = F.pmod(
        F.pmod(h * factor_col.cast("long"), F.lit(_TWO_32)) - F.lit(1000) + F.lit(_TWO_31),
        F.lit(_TWO_32),
    ) - F.lit(_TWO_31)
    return F.when(_col(s).isNotNull(), scaled.cast("int"))


def append_suffix(s: Column | str, suffix: str = ID_SUFFIX) -> Column:
    """The string followed by a constant suffix; null stays null."""
    return F.concat(_col(s), F.lit(suffix))


def jvm_split(s: Column | str, separator: str) -> Column:
    """Split like the JVM: trailing empty pieces are removed, an input made
    only of separators gives no pieces, and the empty string gives one empty
    piece.  ``separator`` is a literal string, not a pattern.
    """
    col = _col(s)
    quoted = "\\Q" + separator + "\\E"
    stripped = F.regexp_replace(col, "(" + quoted + r")+\z", "")
    return (
        F.when(col == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, quoted, -1))
    )


def csv_field(s: Column | str, delimiter: str = ",") -> Column:
    """A CSV field: bare, or in double quotes with inner quotes doubled when it
    holds the delimiter, a double quote or a line break."""
    col = _col(s)
    needs = (
        col.contains(delimiter) | col.contains('"') | col.contains("\n") | col.contains("\r")
    )
    quoted = F.concat(F.lit('"'), F.replace(col, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(needs, quoted).otherwise(col)


def utc_day(seconds: Column) -> Column:
    """UTC date (yyyy-MM-dd) of epoch seconds, whatever the session's time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(seconds / 86400).cast("int")).cast("string")


def json_string(s: Column | str) -> Column:
    """A JSON string literal with standard escapes (quote, backslash, controls)."""
    return F.regexp_extract(F.to_json(F.struct(_col(s).alias("v"))), r'(?s)^\{"v":(.*)\}$', 1)


def pairwise_extremes(a: Column | str, b: Column | str) -> tuple[Column, Column]:
    """(larger, smaller) of two values; nulls are skipped."""
    return F.greatest(_col(a), _col(b)), F.least(_col(a), _col(b))


def abs_change(a: Column | str, b: Column | str) -> Column:
    """Absolute difference of two values, in double precision."""
    return F.abs(_col(a).cast("double") - _col(b).cast("double"))
