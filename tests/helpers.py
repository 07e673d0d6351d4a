"""Small builders shared by the tests."""

from __future__ import annotations

import csv
import io
from datetime import datetime

from roadlens.schema import TELEMETRY_SCHEMA

# Edge-case telemetry, made up for the tests: VH0001 sits on and just past each
# threshold, VH0002 has one row and overflows every index, VH0003 changes surface
# mid-trip, VH0004 has no readings.
EDGE_CSV = """timestamp,vehicle_id,archetype,road_surface,driving_style,speed_kmh,acceleration,braking_force,vibration_g,engine_rpm,throttle_pct,fuel_rate_lph
2026-03-01 08:00:00,VH0001,highway_cruiser,highway,moderate,100.0,2.5,0.0,2.0,5000,50.0,2.5
2026-03-01 08:00:01,VH0001,highway_cruiser,highway,moderate,110.0,3.0,0.0,2.5,5500,55.0,2.75
2026-03-01 08:00:02,VH0001,highway_cruiser,highway,moderate,5.0,-3.0,3.0,0.5,500,0.0,-0.1
2026-03-01 08:00:03,VH0001,highway_cruiser,highway,moderate,4.0,-4.0,5.0,1.0,600,5.0,0.25
2026-03-01 08:00:00,VH0002,offroad_explorer,offroad,aggressive,20.0,-5.0,8.0,3.0,7000,100.0,5.0
2026-03-01 08:00:00,VH0003,mixed_use,urban,eco,30.0,1.0,0.0,0.5,1500,15.0,0.75
2026-03-01 08:00:01,VH0003,mixed_use,highway,eco,120.0,2.0,0.0,0.25,6000,60.0,3.0
2026-03-01 08:00:00,VH0004,city_commuter,urban,eco,,,,,,,
"""


def _value(field, text):
    if text == "":
        return None
    name = field.dataType.typeName()
    if name == "timestamp_ntz":
        return datetime.fromisoformat(text)
    if name == "integer":
        return int(text)
    if name == "double":
        return float(text)
    return text


def rows_from_csv(text: str) -> list[tuple]:
    reader = csv.reader(io.StringIO(text))
    next(reader)
    return [tuple(_value(f, v) for f, v in zip(TELEMETRY_SCHEMA.fields, row)) for row in reader]


def telemetry_frame(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, TELEMETRY_SCHEMA)


def edge_frame(spark):
    return telemetry_frame(spark, rows_from_csv(EDGE_CSV))
