"""Time parsing as column expressions.

All feeds carry wall-clock text. Every parser here returns a zone-less
``TIMESTAMP_NTZ`` built from the written fields, so a written offset is
dropped without converting (``14:30:59-05:00`` stays ``14:30:59``) and the
session time zone never shifts a value. Unparseable text gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month names as written by the feeds, with their numbers.
MONTHS = {
    "jan": "01", "feb": "02", "mar": "03", "apr": "04", "may": "05", "jun": "06",
    "jul": "07", "aug": "08", "sep": "09", "oct": "10", "nov": "11", "dec": "12",
}

# yyyy-MM-dd HH:mm:ss or yyyy-MM-ddTHH:mm:ss, optionally followed by a zone.
ISO_RE = r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d+)?\s*(Z|[+-]\d{2}:?\d{2})?$"
# The stream's form: EEE MMM dd HH:mm:ss +0000 yyyy.
STREAM_RE = r"^[A-Za-z]{3} ([A-Za-z]{3}) (\d{1,2}) (\d{2}:\d{2}:\d{2}) ([+-])(\d{2})(\d{2}) (\d{4})$"
# The news desk's long form: MMMM d, yyyy hh:mm AM|PM.
LONG_RE = r"^([A-Za-z]+) (\d{1,2}), (\d{4}) (\d{1,2}):(\d{2}) ([AaPp][Mm])$"


def _month_number(name: Column) -> Column:
    mapping = F.create_map(*[F.lit(x) for kv in MONTHS.items() for x in kv])
    return F.element_at(mapping, F.lower(F.substring(name, 1, 3)))


def _ntz(text: Column) -> Column:
    return text.try_cast("timestamp_ntz")


def bar_time(date: Column, minute: Column) -> Column:
    """``yyyyMMdd`` date text plus ``HH:mm`` minute text as a zone-less minute."""
    iso = F.concat(F.substring(date, 1, 4), F.lit("-"), F.substring(date, 5, 2), F.lit("-"),
                   F.substring(date, 7, 2), F.lit(" "), F.lpad(minute, 5, "0"), F.lit(":00"))
    return F.when(date.rlike(r"^\d{8}$") & minute.rlike(r"^\d{1,2}:\d{2}$"), _ntz(iso))


def _iso_part(s: Column) -> Column:
    return F.concat(F.regexp_extract(s, ISO_RE, 1), F.lit(" "), F.regexp_extract(s, ISO_RE, 2))


def _stream_part(s: Column) -> Column:
    day = F.lpad(F.regexp_extract(s, STREAM_RE, 2), 2, "0")
    return F.concat(F.regexp_extract(s, STREAM_RE, 7), F.lit("-"),
                    _month_number(F.regexp_extract(s, STREAM_RE, 1)), F.lit("-"), day,
                    F.lit(" "), F.regexp_extract(s, STREAM_RE, 3))


def _long_part(s: Column) -> Column:
    hour12 = F.regexp_extract(s, LONG_RE, 4).cast("int")
    pm = F.upper(F.regexp_extract(s, LONG_RE, 6)) == F.lit("PM")
    hour = (hour12 % 12) + F.when(pm, 12).otherwise(0)
    return F.concat(F.regexp_extract(s, LONG_RE, 3), F.lit("-"),
                    _month_number(F.regexp_extract(s, LONG_RE, 1)), F.lit("-"),
                    F.lpad(F.regexp_extract(s, LONG_RE, 2), 2, "0"), F.lit(" "),
                    F.lpad(hour.cast("string"), 2, "0"), F.lit(":"),
                    F.regexp_extract(s, LONG_RE, 5), F.lit(":00"))


def wall_clock_time(text: Column, long_form: bool = False) -> Column:
    """Parse ISO-like or stream-form time text to its written wall-clock time.

    With ``long_form`` the news desk's ``MMMM d, yyyy hh:mm AM`` form is also
    accepted. The zone, if any, is ignored.
    """
    s = F.trim(text)
    out = (F.when(s.rlike(ISO_RE), _ntz(_iso_part(s)))
           .when(s.rlike(STREAM_RE), _ntz(_stream_part(s))))
    if long_form:
        out = out.when(s.rlike(LONG_RE), _ntz(_long_part(s)))
    return out


def minute_of(ts: Column) -> Column:
    """Cut a ``TIMESTAMP_NTZ`` to its minute, keeping the type."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), F.lit(0))


def normalized_created_at(text: Column) -> Column:
    """Rewrite the stream form ``Wed Dec 12 14:30:59 +0000 2018`` as ``2018-12-12 14:30:59+00:00``.

    The instant and offset are unchanged; only the layout differs. Values in
    the ISO layout are rewritten to the same canonical layout; anything else
    is returned as it is.
    """
    s = F.trim(text)
    stream = F.concat(_stream_part(s), F.regexp_extract(s, STREAM_RE, 4),
                      F.regexp_extract(s, STREAM_RE, 5), F.lit(":"), F.regexp_extract(s, STREAM_RE, 6))
    zone = F.regexp_extract(s, ISO_RE, 4)
    iso_zone = (F.when(zone == "Z", F.lit("+00:00"))
                .when(zone.rlike(r"^[+-]\d{4}$"), F.concat(F.substring(zone, 1, 3), F.lit(":"), F.substring(zone, 4, 2)))
                .otherwise(zone))
    iso = F.concat(_iso_part(s), iso_zone)
    valid_stream = s.rlike(STREAM_RE) & _ntz(_stream_part(s)).isNotNull()
    return (F.when(valid_stream, stream)
            .when(s.rlike(ISO_RE) & (zone != ""), iso)
            .otherwise(text))
