"""Column expressions for the replication job.

Everything here is a built-in Spark expression except ``normalized_text``, which needs Unicode
normalisation and is an Arrow-batched pandas UDF meant to run on distinct values only.
"""

from __future__ import annotations

import datetime as dt
import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakesync.spec import MONEY

# Text form of a watermark: 24-hour clock, six fraction digits, no zone.
TIMESTAMP_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"



def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_partition(created_at: str | Column) -> Column:
    """Calendar day of a zone-free timestamp as ``yyyy-MM-dd``.

    Casting keeps the wall-clock date; ``date_format`` would pass through the session zone and
    can shift values that fall in a daylight-saving gap.
    """
    return _col(created_at).cast("date").cast("string")


def is_soft_deleted(flag: str | Column) -> Column:
    """True exactly when the soft-delete flag is 1; 0, 2, null or false mean live."""
    return F.coalesce(_col(flag).cast("int") == F.lit(1), F.lit(False))


def money(amount: str | Column, strict: bool = True) -> Column:
    """Cast to ``decimal(12,2)``. A value that does not fit fails the job unless ``strict`` is off,
    in which case it becomes null."""
    c = _col(amount)
    cast = c.try_cast(MONEY)
    if not strict:
        return cast
    return F.when(
        c.isNotNull() & cast.isNull(),
        F.raise_error(F.concat(F.lit("amount does not fit decimal(12,2): "), c.cast("string"))),
    ).otherwise(cast).cast(MONEY)


def timestamp_text(ts: str | Column) -> Column:
    """Zone-free text of a ``timestamp_ntz`` with exactly six fraction digits.

    Built from the cast to string, which never consults the session zone: the seconds part is
    kept and the fraction is padded to six digits.
    """
    s = _col(ts).cast("string")
    frac = F.coalesce(F.try_element_at(F.split(s, r"\."), F.lit(2)), F.lit(""))
    return F.when(
        s.isNotNull(), F.concat(F.substring(s, 1, 19), F.lit("."), F.rpad(frac, 6, "0"))
    )


def text_to_timestamp(text: str | Column) -> Column:
    """Inverse of ``timestamp_text``: parse six-fraction-digit text as ``timestamp_ntz``."""
    return F.to_timestamp_ntz(_col(text), F.lit(TIMESTAMP_TEXT_FORMAT))


def ntz_literal(value: dt.datetime | None) -> Column:
    """A ``timestamp_ntz`` literal of a naive datetime, built from text so that no time zone (of
    the Python process or of the session) can shift it."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def ntz_millis_between(start: str | Column, end: str | Column) -> Column:
    """Whole milliseconds from ``start`` to ``end``, both zone-free, rounded towards zero."""
    micros = ntz_epoch_micros(end) - ntz_epoch_micros(start)
    return (F.signum(micros) * F.floor(F.abs(micros) / 1000)).cast("long")


def ntz_epoch_micros(ts: str | Column) -> Column:
    """Microseconds since the epoch of a zone-free timestamp read as UTC wall-clock time.

    Built from the date and the time-of-day fields, which no session time zone can shift.
    """
    c = _col(ts)
    seconds = F.unix_date(c.cast("date")).cast("long") * 86400 + F.hour(c) * 3600 + F.minute(c) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), c) * 1_000_000).cast("long")


def ntz_hour(ts: str | Column) -> Column:
    """Start of the hour of a zone-free timestamp, in every session time zone."""
    c = _col(ts)
    return c.cast("date").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.hour(c))


def normalize_name(value: str | None) -> str | None:
    """NFC form, trimmed, inner white space runs made one blank, lower case."""
    if value is None:
        return None
    return re.sub(r"\s+", " ", unicodedata.normalize("NFC", value)).strip().lower()


def _normalizer():
    # Built inside a function so that the UDF is shipped to Python workers by value and does not
    # need this package to be installed there.
    def normalize(values: pd.Series) -> pd.Series:
        import re as _re
        import unicodedata as _ud

        def one(v):
            return _re.sub(r"\s+", " ", _ud.normalize("NFC", v)).strip().lower()

        return values.map(one, na_action="ignore")

    return F.pandas_udf(normalize, T.StringType())


normalized_text = _normalizer()
normalized_text.__doc__ = """Vectorised ``normalize_name``. Apply it after grouping by the raw value so
that it runs once per distinct value, not once per row."""
