"""Creation-time text of documents as UTC timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted ISO-8601 spellings: date, 'T' or one space, time, an optional
# fraction of up to six digits, then 'Z', '+HH:MM', '-HH:MM' or nothing (UTC).
ISO_DATE_TIME = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})"
    r"(?:\.([0-9]{1,6}))?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)


def parse_iso_utc(text: Column) -> Column:
    """The UTC instant of `text`, or null when it is not one of the accepted spellings.

    The text is rewritten into one canonical form with an explicit offset, so
    the session time zone never applies; impossible dates give null.
    """
    date = F.regexp_extract(text, ISO_DATE_TIME, 1)
    time = F.regexp_extract(text, ISO_DATE_TIME, 2)
    fraction = F.rpad(F.regexp_extract(text, ISO_DATE_TIME, 3), 6, "0")
    zone = F.regexp_extract(text, ISO_DATE_TIME, 4)
    offset = F.when((zone == "") | (zone == "Z"), F.lit("+00:00")).otherwise(zone)
    canonical = F.concat(date, F.lit("T"), time, F.lit("."), fraction, offset)
    parsed = F.try_to_timestamp(canonical, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"))
    return F.when(text.rlike(ISO_DATE_TIME), parsed)


def utc_date(moment: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86400).cast("int"))
