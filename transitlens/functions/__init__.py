"""Column expressions shared by the operators (all JVM-side built-ins)."""

from transitlens.functions.columns import (
    cell,
    descending,
    epoch_to_timestamp,
    exact_mean_2dp,
    file_stamp_time,
    folder_of,
    haversine_m,
    hour_of_day,
    integer_text,
    cents,
    speed_kmh,
    utc_date,
    utc_hour_start,
)

__all__ = [
    "cell", "cents", "descending", "epoch_to_timestamp", "exact_mean_2dp", "file_stamp_time", "folder_of",
    "haversine_m", "hour_of_day", "integer_text", "speed_kmh", "utc_date", "utc_hour_start",
]
