"""Scalar column expressions: strings, numbers, times and arrays.

Every helper returns a ``Column`` built from Spark SQL built-ins, so it runs inside
whole-stage code generation on the executors; none of them needs a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Unsigned decimal text: digits, optionally a dot and more digits. ``\z`` (not ``$``)
#: so that a trailing newline does not pass.
UNSIGNED_DECIMAL_RE = r"^[0-9]+(\.[0-9]+)?\z"
#: Signed decimal text accepted for metric values.
SIGNED_DECIMAL_RE = r"^-?[0-9]+(\.[0-9]+)?\z"
#: A decimal number with optional sign, fraction and exponent, and an optionally signed integer.
NUMBER_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
INTEGER_RE = r"^[+-]?[0-9]+\z"

BYTES_PER_GB = 1073741824.0
_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def concat_strict(*cols: Column | str) -> Column:
    """The ``||`` operator: any NULL part makes the result NULL."""
    return F.concat(*[_col(c) for c in cols])


def concat_skip_nulls(*cols: Column | str) -> Column:
    """``CONCAT()`` as in SQL databases: NULL parts are skipped, numbers written as text."""
    return F.concat_ws("", *[_col(c).cast("string") for c in cols])


def char_length(c: Column | str) -> Column:
    """Length in Unicode code points, NULL for NULL."""
    return F.char_length(_col(c))


def gb_to_bytes(c: Column | str) -> Column:
    """Gigabyte text to bytes as a double; NULL unless the text is an unsigned decimal.

    The text is read as a double, never as an integer, so fractions are kept.
    """
    c = _col(c)
    return F.when(c.rlike(UNSIGNED_DECIMAL_RE), c.try_cast("double") * F.lit(BYTES_PER_GB))


#: Leading or trailing Unicode white space (spaces, tabs, line breaks, no-break spaces, ...).
EDGE_SPACE_RE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"


def strip_space(c: Column | str) -> Column:
    """The text without leading and trailing Unicode white space (``trim`` removes only spaces)."""
    return F.regexp_replace(_col(c), EDGE_SPACE_RE, "")


def to_double_or_null(c: Column | str) -> Column:
    """Stripped numeric text (sign, fraction, exponent allowed) as a double, else NULL."""
    t = strip_space(c)
    return F.when(t.rlike(NUMBER_RE), t.try_cast("double"))


def to_long_or_null(c: Column | str) -> Column:
    """Stripped integer text as a bigint, else NULL (also NULL when out of range)."""
    t = strip_space(c)
    return F.when(t.rlike(INTEGER_RE), t.try_cast("bigint"))


def epoch_ms(c: Column | str) -> Column:
    """Milliseconds from 1970-01-01 00:00:00 to a zone-less timestamp, rounded down."""
    ts = _col(c)
    epoch = F.expr(_EPOCH_NTZ)
    # timestamp_diff truncates toward zero; step back one for times before the epoch
    # that are not on a millisecond boundary.
    truncated = F.timestamp_diff("MILLISECOND", epoch, ts)
    overshoot = F.timestamp_add("MILLISECOND", truncated, epoch) > ts
    return F.when(overshoot, truncated - F.lit(1)).otherwise(truncated)


def from_epoch_ms(c: Column | str) -> Column:
    """Epoch milliseconds back to a zone-less timestamp; no session time zone is involved."""
    return F.timestamp_add("MILLISECOND", _col(c), F.expr(_EPOCH_NTZ))


def run_time(as_of: dt.datetime | None = None) -> dt.datetime:
    """The one time used for a whole batch: ``as_of`` if given, else read once now (UTC wall time)."""
    if as_of is not None:
        return as_of
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def ntz_literal(wall: dt.datetime) -> Column:
    """A zone-less timestamp literal for a wall time, built from text so no zone applies."""
    return F.lit(wall.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def utc_literal(wall: dt.datetime) -> Column:
    """A timestamp literal for a UTC wall time (or an aware time)."""
    aware = wall if wall.tzinfo is not None else wall.replace(tzinfo=dt.timezone.utc)
    return F.lit(aware)


def audit_timestamps(df: DataFrame, cols: list[str], as_of: dt.datetime | None = None) -> DataFrame:
    """Set ``cols`` to one zone-less run time, the same for every row and partition."""
    stamp = ntz_literal(run_time(as_of))
    return df.select(*[stamp.alias(c) if c in cols else F.col(c) for c in df.columns])


def array_length(c: Column | str) -> Column:
    """Number of elements, NULL elements and repeats counted; 0 for empty; NULL for NULL."""
    return F.array_size(_col(c))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every float and double column; infinities stay."""
    float_cols = {f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}
    return df.select(
        *[
            F.when(~F.isnan(F.col(c)), F.col(c)).alias(c) if c in float_cols else F.col(c)
            for c in df.columns
        ]
    )
