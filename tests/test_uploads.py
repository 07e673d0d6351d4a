import csv
import math
import os
import re
from datetime import datetime
from roadlens.operators import features as fe
from roadlens.sources.telemetry import read_csv_inferred, read_csv_typed, read_telemetry, write_csv

TS = re.compile(r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$")
DEC = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)$")
INT = re.compile(r"^[+-]?\d+$")


def py_clean(line: str) -> str:
    if line.startswith("﻿"):
        line = line[1:]
    if line.endswith("\r"):
        line = line[:-1]
    return line


def py_time(cell):
    t = cell.strip(" ")
    if not TS.match(t):
        return None
    t = t.replace("T", " ")
    fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in t else "%Y-%m-%d %H:%M:%S"
    try:
        return datetime.strptime(t, fmt)
    except ValueError:
        return None


def py_cell(field, cell):
    if cell is None:
        return None
    kind = field.dataType.typeName()
    if kind == "timestamp_ntz":
        return py_time(cell)
    if kind == "string":
        return cell if cell != "" else None
    t = cell.strip(" ")
    if kind == "integer":
        return int(t) if INT.match(t) and -(2**31) <= int(t) < 2**31 else None
    return float(t) if DEC.match(t) else None


def py_reason(line: str):
    cells = next(csv.reader([line]))
    if len(cells) != 12:
        return "field_count", cells
    if py_time(cells[0]) is None:
        return "bad_timestamp", cells
    if cells[1].strip(" ") == "":
        return "missing_vehicle_id", cells
    return None, cells


# Made up for the test: dirty upload lines of one file.
MADE_UP_LINES = [
    "﻿timestamp,vehicle_id,archetype,road_surface,driving_style,speed_kmh,acceleration,braking_force,vibration_g,engine_rpm,throttle_pct,fuel_rate_lph",
    "2026-03-01 08:00:00,VH0000001,mixed_use,urban,eco,12.5,0.1,0.0,0.3,900,6.0,0.3\r",
    "",
    "2026-03-01T08:00:01.123456,VH0000001,mixed_use,urban,eco,\"12,5\",n/a,NULL,-, 901 ,  6.5 ,0.31",
    "2026-02-30 08:00:02,VH0000001,mixed_use,urban,eco,1,1,1,1,1,1,1",
    "2026-03-01 08:00:03.1234567,VH0000001,mixed_use,urban,eco,1,1,1,1,1,1,1",
    "2026-03-01 08:00:04,   ,mixed_use,urban,eco,1,1,1,1,1,1,1",
    "2026-03-01 08:00:05,VH0000001,mixed_use,urban",
    "2026-03-01 08:00:06,VH0000001,mixed_use,urban,eco,1,1,1,1,1,1,1,1",
    "timestamp,vehicle_id,archetype,road_surface,driving_style,speed_kmh,acceleration,braking_force,vibration_g,engine_rpm,throttle_pct,fuel_rate_lph",
    "2026-03-01 08:00:07,VH0000001,,Urban ,eco,1e5,+2.,.5,1.0,7.0,100,-0.25",
    "x" * 4000,
]


def _write_files(lines, root):
    files = {}
    for name, no, line in lines:
        files.setdefault(name, {})[no] = line
    for name, content in files.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            for no in sorted(content):
                fh.write(content[no] + "\n")
    return files


def test_inferring_types_takes_no_task_for_each_file(spark, scratch_dir):
    root = os.path.join(scratch_dir, "many_small")
    os.makedirs(root)
    for i in range(60):
        with open(os.path.join(root, f"{i}.csv"), "w") as fh:
            fh.write(f"id,at,speed,name\n{i},2026-01-01 00:00:00,{i}.5,\n")
    context = spark.sparkContext
    context.setJobGroup("inferring", "types of many small files")
    try:
        got = read_csv_inferred(spark, root)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert [t for _, t in got.dtypes] == ["int", "timestamp", "double", "string"]
    assert sorted(r["speed"] for r in got.collect()) == [i + 0.5 for i in range(60)]
    status = context.statusTracker()
    stages = [status.getStageInfo(s) for job in status.getJobIdsForGroup("inferring") for s in status.getJobInfo(job).stageIds]
    assert stages and max(s.numTasks for s in stages if s) < 60


def test_csv_export_round_trip_is_exact(spark, odd_dir, scratch_dir):
    feats = fe.vehicle_features(read_telemetry(spark, odd_dir)).cache()
    path = os.path.join(scratch_dir, "features_csv")
    write_csv(feats, path)
    write_csv(feats, path)  # writing twice leaves the same content
    back = read_csv_typed(spark, path, feats.schema)
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in feats.schema]

    def exact(rows):
        return sorted((tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in rows), key=repr)

    assert exact(back.collect()) == exact(feats.collect())
