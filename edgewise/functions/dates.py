"""Date and time expressions in UTC, independent of the session time zone."""


def _utc_date(timestamp: str) -> str:
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


def utc_month(timestamp: str) -> str:
    """Truncate a timestamp to the first day of its UTC month."""
    return f"trunc({_utc_date(timestamp)}, 'MONTH')"


def utc_week(timestamp: str) -> str:
    """Truncate a timestamp to the Monday of its UTC week."""
    return f"trunc({_utc_date(timestamp)}, 'WEEK')"


def utc_hour(timestamp: str) -> str:
    """Extract the UTC hour of the day, from 0 to 23."""
    return f"int(pmod(unix_seconds({timestamp}), 86400) DIV 3600)"


def hours_between(start: str, end: str) -> str:
    """Return the elapsed time in fractional hours, negative if ``end`` precedes ``start``."""
    return f"((unix_micros({end}) - unix_micros({start})) / 3600e6)"
