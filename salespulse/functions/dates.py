"""Date and time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Unicode White_Space code points plus the information separators U+001C..U+001F,
# as (first, last) ranges in code-point order: the set a Python str.isspace() accepts.
_WHITE_SPACE_RANGES = [(0x09, 0x0D), (0x1C, 0x1F), (0x20, 0x20), (0x85, 0x85), (0xA0, 0xA0),
                       (0x1680, 0x1680), (0x2000, 0x200A), (0x2028, 0x2029), (0x202F, 0x202F),
                       (0x205F, 0x205F), (0x3000, 0x3000)]
WHITE_SPACE = "".join(chr(c) for lo, hi in _WHITE_SPACE_RANGES for c in range(lo, hi + 1))


def strip_space(c) -> Column:
    """Remove white space at both ends (a character-set trim, no pattern matching)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def is_blank(c) -> Column:
    """True for an empty or all-white-space string."""
    return strip_space(c) == F.lit("")


DAY_MONTH_YEAR = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"


def parse_day_month_year(c) -> Column:
    """Parse ``d/M/yyyy`` text (one or two digit day and month) to a DATE.

    Surrounding white space is allowed. Text in another form or naming an
    impossible date such as 31/02/2019 gives NULL.
    """
    return trimmed_date(strip_space(c))


def trimmed_date(c) -> Column:
    """``parse_day_month_year`` of text without surrounding white space."""
    text = _col(c)
    # A cast reads year-month-day text much faster than a date pattern reads any.
    return F.when(text.rlike(DAY_MONTH_YEAR), F.regexp_replace(text, DAY_MONTH_YEAR, "$3-$2-$1").try_cast("date"))


def utc_day(ts) -> Column:
    """Calendar date of an instant in UTC."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour_start(ts) -> Column:
    """Start of the UTC hour holding an instant."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def year_of(d) -> Column:
    """Calendar year as BIGINT (NULL for a NULL date)."""
    return F.year(_col(d)).cast("bigint")


def month_of(d) -> Column:
    """Calendar month 1-12 as BIGINT (NULL for a NULL date)."""
    return F.month(_col(d)).cast("bigint")
