"""Column names, types and label domains of the telemetry data model."""

from __future__ import annotations

from pyspark.sql import types as T

# The 12 telemetry columns, in storage order.
TELEMETRY_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("vehicle_id", T.StringType()),
        T.StructField("archetype", T.StringType()),
        T.StructField("road_surface", T.StringType()),
        T.StructField("driving_style", T.StringType()),
        T.StructField("speed_kmh", T.DoubleType()),
        T.StructField("acceleration", T.DoubleType()),
        T.StructField("braking_force", T.DoubleType()),
        T.StructField("vibration_g", T.DoubleType()),
        T.StructField("engine_rpm", T.IntegerType()),
        T.StructField("throttle_pct", T.DoubleType()),
        T.StructField("fuel_rate_lph", T.DoubleType()),
    ]
)
TELEMETRY_COLUMNS = [f.name for f in TELEMETRY_SCHEMA.fields]
KEY_COLUMNS = ["vehicle_id", "timestamp"]
LABEL_COLUMNS = ["archetype", "road_surface", "driving_style"]
SIGNAL_COLUMNS = TELEMETRY_COLUMNS[5:]
# Sample values that a feed message or correction may replace for a key.
VALUE_COLUMNS = [c for c in TELEMETRY_COLUMNS if c not in KEY_COLUMNS]

# Transport columns that the live feed adds in front of the sample columns.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("feed_seq", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("arrival_ts", T.TimestampNTZType()),
        *TELEMETRY_SCHEMA.fields,
    ]
)
FEED_COLUMNS = [f.name for f in FEED_SCHEMA.fields]

# Feature-table grain: one row per vehicle and label triple.
GROUP_KEYS = ["vehicle_id", "archetype", "road_surface", "driving_style"]

# The sixteen trip measures, in output order.
TRIP_MEASURES = [
    "mean_speed",
    "std_speed",
    "max_speed",
    "mean_accel",
    "std_accel",
    "mean_brake",
    "max_brake",
    "mean_vibration",
    "max_vibration",
    "mean_rpm",
    "mean_throttle",
    "mean_fuel_rate",
    "secs_over_100",
    "secs_idle",
    "mean_jerk",
    "std_jerk",
]
EVENT_COUNT_COLUMNS = ["hard_brake_events", "harsh_accel_events", "high_vibration_events"]
EVENT_RATE_COLUMNS = ["hard_brake_rate", "harsh_accel_rate", "high_vib_rate"]
EVENT_FEATURE_COLUMNS = [*EVENT_COUNT_COLUMNS, "total_seconds", *EVENT_RATE_COLUMNS]
VEHICLE_FEATURE_COLUMNS = [*GROUP_KEYS, *TRIP_MEASURES, *EVENT_FEATURE_COLUMNS]

# Model inputs, in the order each model expects them.
ARCHETYPE_INPUTS = [*TRIP_MEASURES, *EVENT_RATE_COLUMNS]
SURFACE_INPUTS = ["speed_kmh", "acceleration", "braking_force", "vibration_g", "engine_rpm", "throttle_pct"]
STYLE_INPUTS = ["speed_kmh", "acceleration", "braking_force", "engine_rpm", "throttle_pct", "fuel_rate_lph"]

# Label domains of clean data, in sorted (class id) order.
ARCHETYPES = ["city_commuter", "highway_cruiser", "mixed_use", "offroad_explorer"]
ROAD_SURFACES = ["highway", "offroad", "rural", "urban"]
DRIVING_STYLES = ["aggressive", "eco", "moderate"]

# Declared column widths (VARCHAR limits) of the telemetry table.
TEXT_LIMITS = {"vehicle_id": 10, "archetype": 30, "road_surface": 20, "driving_style": 20}

WEAR_COLUMNS = ["suspension_wear_idx", "brake_wear_idx", "engine_stress_idx"]


def ddl(schema: T.StructType) -> str:
    """Spark DDL text (``name type, ...``) for a schema."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
