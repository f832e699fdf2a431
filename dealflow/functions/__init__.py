"""Column expressions shared by the operators, all made of Spark built-ins.

Time helpers work on epoch microseconds, so their results do not depend on the
session time zone; rounding helpers use exact integer or decimal arithmetic.
"""

from dealflow.functions.numeric import half_up_ratio, half_up_mean_days, rounded_percent
from dealflow.functions.stages import bucket_of, stage_rank, win_probability
from dealflow.functions.time import (
    utc_date,
    utc_hour_start,
    utc_text,
    week_start,
    whole_hours,
)

__all__ = [
    "bucket_of",
    "half_up_mean_days",
    "half_up_ratio",
    "rounded_percent",
    "stage_rank",
    "utc_date",
    "utc_hour_start",
    "utc_text",
    "week_start",
    "whole_hours",
    "win_probability",
]
