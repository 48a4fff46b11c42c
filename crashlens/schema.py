"""Column names of the raw crash extract and of the typed crash table.

The raw extract arrives with header-named text columns.  Typing renames a
few of them; the mapping below is the single place where that happens.
"""

from __future__ import annotations

KEY = "collision_id"
PUBLISHED = "published_at"

# Raw count columns and the typed name each one becomes (cyclist and
# motorist are made plural).
COUNT_COLUMNS: list[tuple[str, str]] = [
    ("number_of_persons_injured", "persons_injured"),
    ("number_of_persons_killed", "persons_killed"),
    ("number_of_pedestrians_injured", "pedestrians_injured"),
    ("number_of_pedestrians_killed", "pedestrians_killed"),
    ("number_of_cyclist_injured", "cyclists_injured"),
    ("number_of_cyclist_killed", "cyclists_killed"),
    ("number_of_motorist_injured", "motorists_injured"),
    ("number_of_motorist_killed", "motorists_killed"),
]

INJURED_COUNTS = [typed for _, typed in COUNT_COLUMNS if typed.endswith("_injured")]
KILLED_COUNTS = [typed for _, typed in COUNT_COLUMNS if typed.endswith("_killed")]

FACTOR_COLUMNS: list[tuple[str, str]] = [
    (f"contributing_factor_vehicle_{i}", f"factor_{i}") for i in range(1, 6)
]
VEHICLE_COLUMNS: list[tuple[str, str]] = [
    (f"vehicle_type_code_{i}", f"vehicle_type_{i}") for i in range(1, 6)
]

PLACE_COLUMNS = ["location", "on_street_name", "cross_street_name", "off_street_name"]

# Raw columns whose text is parsed into a typed value, in table order.
CHECKED_RAW_COLUMNS = [
    "crash_date",
    "crash_time",
    "time_of_day",
    "zip_code",
    "latitude",
    "longitude",
] + [raw for raw, _ in COUNT_COLUMNS]

# Every raw column the typed table is built from.
RAW_COLUMNS = (
    [KEY, PUBLISHED, "crash_date", "crash_time", "time_of_day", "borough", "zip_code", "latitude", "longitude"]
    + PLACE_COLUMNS
    + [raw for raw, _ in COUNT_COLUMNS]
    + [raw for raw, _ in FACTOR_COLUMNS]
    + [raw for raw, _ in VEHICLE_COLUMNS]
)

# Columns a raw extract must carry for the scan to be accepted.
REQUIRED_RAW_COLUMNS = [
    KEY,
    PUBLISHED,
    "crash_date",
    "crash_time",
    "time_of_day",
    "borough",
    "zip_code",
    "latitude",
    "longitude",
    "number_of_persons_injured",
    "number_of_persons_killed",
    "contributing_factor_vehicle_1",
    "contributing_factor_vehicle_2",
    "vehicle_type_code_1",
]

# The typed crash table, in table order.  Later-version tie-breaks compare
# rows column by column in exactly this order.
TYPED_COLUMNS = (
    [KEY, PUBLISHED, "crash_date", "crash_minute", "hour_of_day", "borough", "zip_code", "latitude", "longitude"]
    + PLACE_COLUMNS
    + [typed for _, typed in COUNT_COLUMNS]
    + [typed for _, typed in FACTOR_COLUMNS]
    + [typed for _, typed in VEHICLE_COLUMNS]
)

TYPED_DDL = (
    "collision_id bigint, published_at timestamp_ntz, crash_date date, crash_minute int, "
    "hour_of_day int, borough string, zip_code int, latitude double, longitude double, "
    "location string, on_street_name string, cross_street_name string, off_street_name string, "
    + ", ".join(f"{typed} int" for _, typed in COUNT_COLUMNS)
    + ", "
    + ", ".join(f"{typed} string" for _, typed in FACTOR_COLUMNS)
    + ", "
    + ", ".join(f"{typed} string" for _, typed in VEHICLE_COLUMNS)
)

RAW_DDL = (
    "collision_id bigint, published_at timestamp_ntz, "
    + ", ".join(f"{c} string" for c in RAW_COLUMNS[2:])
)
