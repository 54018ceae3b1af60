"""Column expressions used across the jobs."""

from tallystar.functions.dates import month_bucket, period, report_date, year_bucket

__all__ = ["month_bucket", "period", "report_date", "year_bucket"]
