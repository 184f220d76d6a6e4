"""Column expressions shared by the jobs."""

from windlytics.functions.scalars import (
    DECIMAL_TEXT,
    INTEGER_TEXT,
    clean_int,
    clean_wind,
    decimal_or_null,
    epoch_window_start,
    instant_from_text,
    seconds_between,
    stamp_date_time,
    stoke_score,
    strip_trailing_cr,
    trim_white,
)
