"""Date and time helpers, all native Spark expressions (they stay inside codegen)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text timestamp layouts accepted from landed files: day.month.year hour:minute with
# optional seconds, and ISO date-time with seconds.
DOTTED_DATETIME = r"^(\d{1,2})\.(\d{1,2})\.(\d{4}) (\d{1,2}):(\d{2})(?::(\d{2}))?$"
ISO_DATETIME = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"
# The same dotted layout with the optional seconds captured with their colon.
_DOTTED_PARTS = r"^(\d{1,2})\.(\d{1,2})\.(\d{4}) (\d{1,2}):(\d{2})(:\d{2})?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_start(ts) -> Column:
    """The Monday on or before the date of ``ts`` (a date, timestamp or NTZ timestamp)."""
    return F.trunc(F.to_date(_col(ts)), "week")


def month_start(ts) -> Column:
    """The first day of the month of ``ts``."""
    return F.trunc(F.to_date(_col(ts)), "month")


def parse_text_timestamp(text) -> Column:
    """Parse ``d.M.yyyy H:mm[:ss]`` or ``yyyy-MM-dd HH:mm:ss`` text to ``timestamp_ntz``.

    Surrounding spaces are ignored. Anything else, including impossible dates such as
    30 February, gives NULL rather than an error, so callers can tell bad text apart.
    Dotted text is rewritten to ISO order by one ``regexp_replace``; the ISO text is then
    cast to ``timestamp_ntz``, which does not depend on the session time zone.
    """
    s = F.trim(_col(text))
    iso_text = F.regexp_replace(s, _DOTTED_PARTS, "$3-$2-$1 $4:$5$6")
    return (F.when(s.rlike(DOTTED_DATETIME), iso_text.try_cast("timestamp_ntz"))
            .when(s.rlike(ISO_DATETIME), s.try_cast("timestamp_ntz")))


def epoch_minute(ts) -> Column:
    """Whole minutes since 1970-01-01 00:00 of a timestamp, seconds ignored."""
    t = _col(ts)
    return (F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("long") * 1440
            + F.hour(t) * 60 + F.minute(t))


def minutes_crossed(start, end) -> Column:
    """Minute boundaries crossed from ``start`` to ``end`` (seconds ignored)."""
    return epoch_minute(end) - epoch_minute(start)
