"""SQL expressions for dates and intervals, all independent of the session time zone."""


def whole_days(interval: str) -> str:
    """Return the number of 24-hour days in an interval, rounded down (-90 minutes gives -1).

    ``interval`` is evaluated three times, so pass a precomputed column rather than a subtraction.
    """
    truncated_days = f"extract(DAY FROM {interval})"
    return f"bigint({truncated_days} - int({interval} < make_dt_interval({truncated_days})))"


def month_start(timestamp: str) -> str:
    """Truncate a timestamp to the first day of its month."""
    return f"trunc(date({timestamp}), 'month')"


def week_start(timestamp: str) -> str:
    """Truncate a timestamp to the Monday of its week."""
    return f"trunc(date({timestamp}), 'week')"
