"""Portuguese month label parsing, and UTC conversions independent of the session time zone."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Portuguese month names in calendar order.
MONTH_NAMES = (
    "janeiro",
    "fevereiro",
    "março",
    "abril",
    "maio",
    "junho",
    "julho",
    "agosto",
    "setembro",
    "outubro",
    "novembro",
    "dezembro",
)

_WORD, _ASCII_WORD = r"\p{L}+", r"\w+"
_MICROS_PER_DAY = 86_400_000_000
TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d+)?\z"


def month_number(month_name: Column) -> Column:
    """Map a full month name (case-insensitive) to 1-12, or null if unrecognized."""
    month_map = F.map_from_arrays(
        F.lit(list(MONTH_NAMES)), F.sequence(F.lit(1), F.lit(12))
    )
    return F.try_element_at(month_map, F.lower(month_name))


def parse_month_label(label: Column, as_written: bool = False) -> Column:
    """Parse a label such as ``Março de 2025`` to the first day of its month, or null.

    The first word is the month, and the first four digits are the year, which must not be 0.
    ``as_written`` uses the legacy rule, which matches only ASCII words and so fails on ``março``.
    """
    year = F.nullif(F.regexp_extract(label, r"0000|(\d{4})", 1), F.lit("")).cast("int")
    month_name = F.regexp_extract(label, _ASCII_WORD if as_written else _WORD, 0)
    return F.make_date(year, month_number(month_name), F.lit(1))


def month_label_parts(label: Column) -> Column:
    """Parse a month label into a struct of ``word``, ``year``, ``month`` and ``start`` date."""
    parts = {
        "word": F.regexp_substr(label, F.lit(_WORD)),
        "year": F.regexp_substr(label, F.lit(r"\d{4}")).cast("int"),
        "month": month_number(F.regexp_extract(label, _WORD, 0)),
        "start": parse_month_label(label),
    }
    return F.struct(*(part.alias(name) for name, part in parts.items()))


def month_index(day: Column) -> Column:
    """Return the number of months since year 0, for calendar month arithmetic."""
    return F.year(day) * 12 + F.month(day) - 1


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC."""
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a timestamp literal. Naive datetimes are assumed to be in UTC."""
    return F.lit(as_utc(timestamp).isoformat()).cast("timestamp")


def calendar_day(day: date | None) -> Column:
    """Build a date literal. ``lit`` fails on years before 1000, possible in mistyped labels."""
    return F.lit(day and day.isoformat()).cast("date")


def parse_utc_timestamp(text: Column) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS[.fraction]`` as UTC, returning null for anything else."""
    return F.when(
        text.rlike(TIMESTAMP_PATTERN), F.concat(text, F.lit("Z")).try_cast("timestamp")
    )


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    micros = F.unix_micros(timestamp)
    days = (micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / _MICROS_PER_DAY
    return F.date_from_unix_date(days.cast("int"))


def utc_month(timestamp: Column) -> Column:
    """Truncate a timestamp to the first day of its month in UTC."""
    return F.trunc(utc_date(timestamp), "month")


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` holding its UTC wall-clock time."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return epoch + F.expr("INTERVAL '0.000001' SECOND") * F.unix_micros(timestamp)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6
