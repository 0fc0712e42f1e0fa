"""Column expressions shared by the operators.

Everything here returns a :class:`pyspark.sql.Column` built from Spark's own
functions, so it runs inside whole-stage code generation and never calls Python
per row.
"""

from shopflow.functions.core import (
    DECIMAL_TEXT,
    MS_PER_DAY,
    alert_day,
    alert_id,
    clean_decimal_text,
    day_start_ts,
    epoch_ms,
    hour_spine,
    local_date,
    local_hour,
    mask_phone,
    money_sum,
    strict_date,
    strict_datetime_ok,
    text_date,
    text_hour,
    utc_date,
    utc_hour,
    utc_text_ms,
    user_age,
)

__all__ = [
    "DECIMAL_TEXT",
    "MS_PER_DAY",
    "alert_day",
    "alert_id",
    "clean_decimal_text",
    "day_start_ts",
    "epoch_ms",
    "hour_spine",
    "local_date",
    "local_hour",
    "money_sum",
    "strict_date",
    "strict_datetime_ok",
    "text_date",
    "text_hour",
    "utc_date",
    "utc_hour",
    "utc_text_ms",
    "user_age",
]
