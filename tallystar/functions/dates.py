"""Report-date parsing and period buckets.

Feeds spell dates many ways. A row's calendar date is read only from a leading
``yyyy-M-d`` (four-digit year, one- or two-digit month and day); later text such
as ``T00:00:00`` is ignored. Anything else, or an impossible day such as
``2021-02-30``, gives NULL instead of raising, so one bad row cannot fail a
refresh and bad dates collect in a NULL bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading yyyy-M-d of a report date; the rest of the text is ignored.
LEADING_DATE_PATTERN = r"^(\d{4}-\d{1,2}-\d{1,2})"

# Spellings that can be asked for: a pattern, and its groups put as year, month and day.
DATE_FORMATS = {
    "yyyy-M-d": (r"^(\d{4})-(\d{1,2})-(\d{1,2})(?!\d)", "$1-$2-$3"),
    "yyyy/M/d": (r"^(\d{4})/(\d{1,2})/(\d{1,2})(?!\d)", "$1-$2-$3"),
    "yyyyMMdd": (r"^(\d{4})(\d{2})(\d{2})(?!\d)", "$1-$2-$3"),
    "d-M-yyyy": (r"^(\d{1,2})-(\d{1,2})-(\d{4})(?!\d)", "$3-$2-$1"),
}

GRAINS = ("date", "month", "year")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def report_date(c: Column | str, formats: Sequence[str] = ()) -> Column:
    """Calendar date read from the start of the text, NULL when absent or impossible.

    ``formats`` names other spellings to read, keys of ``DATE_FORMATS``; with
    them, a date that runs into a further digit is none.
    """
    if not formats:
        return F.regexp_extract(_col(c), LEADING_DATE_PATTERN, 1).try_cast("date")

    def read(pattern: str, order: str) -> Column:
        return F.regexp_replace(F.regexp_extract(_col(c), pattern, 0), pattern, order).try_cast("date")

    return F.coalesce(F.lit(None).cast("date"), *[read(*DATE_FORMATS[name]) for name in formats])


def month_bucket(c: Column | str, formats: Sequence[str] = ()) -> Column:
    """``yyyy-MM`` text of the parsed report date, or NULL."""
    return F.date_format(report_date(c, formats), "yyyy-MM")


def year_bucket(c: Column | str, formats: Sequence[str] = ()) -> Column:
    """Four-digit year text of the parsed report date, or NULL."""
    return F.date_format(report_date(c, formats), "yyyy")


def period(c: Column | str, grain: str, formats: Sequence[str] = ()) -> Column:
    """Bucket a report-date column by grain.

    ``date`` keeps the raw text unparsed (two spellings of one day are two
    groups) unless ``formats`` are given; ``month`` and ``year`` bucket the
    parsed date.
    """
    if grain == "date":
        return F.date_format(report_date(c, formats), "yyyy-MM-dd") if formats else _col(c)
    if grain == "month":
        return month_bucket(c, formats)
    if grain == "year":
        return year_bucket(c, formats)
    raise ValueError(f"unknown grain {grain!r}; expected one of {GRAINS}")
