"""Time arithmetic and parsing of local report times."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Standard-time offsets (hours from UTC) of the zone names that storm reports
# use without explicit hours.
ZONE_OFFSETS = {"EST": -5, "CST": -6, "MST": -7, "PST": -8, "AKST": -9, "HST": -10}


def plus_seconds(ts: Column, seconds: Column) -> Column:
    """``ts`` shifted by ``seconds`` (a double), kept to the microsecond."""
    return ts + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds.cast("decimal(18,6)"))


def plus_minutes(ts: Column, minutes: Column) -> Column:
    """``ts`` shifted by a whole number of minutes (NULL stays NULL)."""
    return ts + F.make_dt_interval(F.lit(0), F.lit(0), minutes.cast("int"), F.lit(0))


def zone_offset_hours(zone: Column, known: dict[str, int] | None = None) -> Column:
    """Hours from UTC of a report zone: the signed hours after the letters
    (``CST-6`` is -6), else the standard offset of a known name, else NULL."""
    text = F.upper(F.trim(zone))
    explicit = F.regexp_extract(text, r"^[A-Z]+([+-][0-9]+)$", 1)
    names = F.create_map(*[x for k, v in (known or ZONE_OFFSETS).items() for x in (F.lit(k), F.lit(v))])
    return F.when(explicit != "", explicit.cast("int")).otherwise(F.try_element_at(names, text))


# Month abbreviations of report times, in calendar order.
MONTHS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]
# Report time text: day, month abbreviation, two-digit year (20yy), 24-hour time.
REPORT_TIME_PATTERN = r"^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{2}) ([0-9]{1,2}):([0-9]{2}):([0-9]{2})$"


def report_time_utc(local_text: Column, zone: Column, known: dict[str, int] | None = None) -> Column:
    """UTC instant of a local report time such as '30-APR-19 14:52:00' in ``zone``.

    UTC is local time minus the zone offset. The instant is assembled from
    the text's parts in UTC, so the result does not depend on the session
    time zone. ``known`` replaces the zone names that need no hours. Unparsable text, an impossible date or an unknown zone gives NULL.
    """
    text = F.trim(local_text)
    part = lambda i: F.regexp_extract(text, REPORT_TIME_PATTERN, i)
    months = F.create_map(*[x for i, m in enumerate(MONTHS) for x in (F.lit(m), F.lit(i + 1))])
    month = F.try_element_at(months, F.upper(part(2)))
    local = F.try_make_timestamp(
        F.lit(2000) + part(3).cast("int"), month, part(1).cast("int"), part(4).cast("int"),
        part(5).cast("int"), part(6).cast("decimal(8,6)"), F.lit("UTC"))
    valid = text.rlike(REPORT_TIME_PATTERN)
    hours = zone_offset_hours(zone, known)
    return F.when(valid, local - F.make_dt_interval(F.lit(0), hours, F.lit(0), F.lit(0)))
