"""Date-time parsing and the isodate/timestamp pair of lifecycle members."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from relcat import config as C

DATE_RE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
DATETIME_RE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z"
DATETIME_Z_RE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}Z\z"


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def parse_request_time(s) -> Column:
    """'Y-M-D' (midnight) or 'Y-M-DTHH:MM:SS', read as UTC; null when absent or invalid."""
    s = _c(s)
    return (F.when(s.rlike(DATE_RE), F.try_to_timestamp(s, F.lit("yyyy-M-d")))
            .when(s.rlike(DATETIME_RE), F.try_to_timestamp(s, F.lit("yyyy-M-d'T'H:m:s"))))


def parse_isodate(s) -> Column:
    """Timestamp of a stored isodate: 'Y-M-D' at midnight UTC or 'Y-M-DTHH:MM:SSZ'."""
    s = _c(s)
    return (F.when(s.rlike(DATE_RE), F.try_to_timestamp(s, F.lit("yyyy-M-d")))
            .when(s.rlike(DATETIME_Z_RE), F.try_to_timestamp(s, F.lit("yyyy-M-d'T'H:m:s'Z'"))))


def iso_day(ts_seconds) -> Column:
    """UTC calendar date 'YYYY-MM-DD' of Unix seconds."""
    return F.date_format(F.timestamp_seconds(_c(ts_seconds)), "yyyy-MM-dd")


def moment(ts: Column) -> Column:
    """The stored pair {isodate, timestamp} of a timestamp value (null stays null)."""
    secs = F.unix_seconds(ts)
    return F.when(ts.isNotNull(), F.struct(F.date_format(ts, "yyyy-MM-dd").alias("isodate"),
                                           secs.alias("timestamp")))


def is_blank_text(s) -> Column:
    s = _c(s)
    return s.isNull() | (s == "")


def is_blank_ts(t) -> Column:
    t = _c(t)
    return t.isNull() | (t == 0)


def day_number(day) -> Column:
    """Days since the day-number base date."""
    return F.datediff(_c(day), F.lit(C.DAY_ZERO_ISO).cast("date"))


def day_of_number(n) -> Column:
    """The date whose day number is ``n``."""
    return F.date_add(F.lit(C.DAY_ZERO_ISO).cast("date"), _c(n).cast("int"))


def build_cutoff(day) -> Column:
    """06:00:00 UTC on ``day`` (a date)."""
    return F.to_timestamp(F.concat(F.date_format(_c(day), "yyyy-MM-dd"), F.lit(" " + C.BUILD_CUTOFF)))


def build_day(ts) -> Column:
    """First day whose 06:00 UTC build cut-off is at or after ``ts``."""
    shifted = _c(ts) - F.expr(f"INTERVAL {C.BUILD_CUTOFF_SECONDS} SECONDS") - F.expr("INTERVAL 0.000001 SECONDS")
    return F.date_add(F.to_date(shifted), 1)
