"""Tables kept per calendar day, so that reports and checks don't reread all telemetry.

* Fleet activity: sums and a mergeable sketch of the vehicles seen, per day and labels.
* Rule ledger: violations of the declared telemetry rules per day.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.operators.merge import TELEMETRY_UPSERT_SQL
from roadlens.schema import KEY_COLUMNS, TEXT_LIMITS

#: Sketches hold 2^12 counters: distinct counts are off by about 1.6%.
SKETCH_BITS = 12
_DAY_SUMS = ["rows", "speed", "speeds", "vibration", "vibrations"]


def daily_activity(df: DataFrame) -> DataFrame:
    """Per date, road surface and driving style: sums, and a sketch of the vehicles seen."""
    days = df.where("timestamp is not null").groupBy(F.to_date("timestamp").alias("date"), "road_surface", "driving_style")
    return days.agg(
        F.count("*").alias("rows"),
        F.sum("speed_kmh").alias("speed"),
        F.count("speed_kmh").alias("speeds"),
        F.sum("vibration_g").alias("vibration"),
        F.count("vibration_g").alias("vibrations"),
        F.hll_sketch_agg("vehicle_id", SKETCH_BITS).alias("vehicles"),
    )


def _report(days: DataFrame, *keys: str) -> DataFrame:
    merged = days.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in _DAY_SUMS], F.hll_union_agg("vehicles").alias("vehicles"))
    return merged.select(
        *keys,
        "rows",
        F.hll_sketch_estimate("vehicles").alias("vehicles_approx"),
        F.try_divide("speed", "speeds").alias("avg_speed"),
        F.try_divide("vibration", "vibrations").alias("avg_vibration"),
    )


def activity_between(days: DataFrame, first: date, last: date) -> DataFrame:
    """The fleet's activity over any range of dates, from ``daily_activity`` alone."""
    return _report(days.where(F.col("date").between(first, last)), "road_surface", "driving_style")


def rolling_activity(days: DataFrame, length: int = 30) -> DataFrame:
    """For every date with telemetry, the fleet's activity over the ``length`` days up to it."""
    reported = F.explode(F.sequence("date", F.date_add("date", length - 1)))
    spread = days.withColumn("date", reported)
    return _report(spread.join(days.select("date").distinct(), "date", "left_semi"), "date", "road_surface", "driving_style")


def daily_violations(df: DataFrame) -> DataFrame:
    """Per date and declared telemetry rule, the number of violations, zeros included.

    Rows are first reduced to their keys; a key holds its time, so its date is known.
    """
    rules = {f"not_null_{c}": F.col(c).isNull() for c in ("timestamp", "vehicle_id")}
    rules |= {f"length_{c}": F.char_length(c) > n for c, n in TEXT_LIMITS.items()}
    keys = df.groupBy(*KEY_COLUMNS).agg(F.count("*").alias("_rows"), *[F.count_if(broken).alias(name) for name, broken in rules.items()])
    repeated = F.col("vehicle_id").isNotNull() & F.col("timestamp").isNotNull() & (F.col("_rows") > 1)
    days = keys.groupBy(F.to_date("timestamp").alias("date"))
    counts = days.agg(F.count_if(repeated).alias("primary_key"), *[F.sum(name).alias(name) for name in rules])
    return counts.unpivot("date", ["primary_key", *rules], "rule", "violations")


def refreshed_violations(ledger: DataFrame, telemetry: DataFrame, days: list[date]) -> DataFrame:
    """The ledger after rows of some ``days`` were added or changed; only these are recounted.

    ``telemetry`` holds its rows' ``date``, by which a partitioned table reads those days alone.
    """
    recounted = daily_violations(telemetry.where(F.col("date").isin(days)))
    return ledger.where(F.col("date").isNull() | ~F.col("date").isin(days)).unionByName(recounted)


DAILY_VIOLATIONS_SQL = """
WITH counted AS (
    SELECT CAST(timestamp AS DATE) AS date, count(*) FILTER (timestamp IS NULL) AS not_null_timestamp,
           count(*) FILTER (vehicle_id IS NULL) AS not_null_vehicle_id,
           count(*) FILTER (length(vehicle_id) > 10) AS length_vehicle_id, count(*) FILTER (length(archetype) > 30) AS length_archetype,
           count(*) FILTER (length(road_surface) > 20) AS length_road_surface, count(*) FILTER (length(driving_style) > 20) AS length_driving_style
    FROM telemetry GROUP BY 1
), keys AS (
    SELECT CAST(timestamp AS DATE) AS date, timestamp FROM telemetry
    WHERE vehicle_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY vehicle_id, timestamp HAVING count(*) > 1
), whole AS (
    SELECT counted.*, (SELECT count(*) FROM keys WHERE keys.date = counted.date) AS primary_key FROM counted
)
SELECT date, rule, violations FROM (UNPIVOT whole ON COLUMNS(* EXCLUDE date) INTO NAME rule VALUE violations)
"""

#: The same once the feed is merged into telemetry.
MERGED_DAILY_VIOLATIONS_SQL = DAILY_VIOLATIONS_SQL.replace("FROM telemetry", "FROM merged").replace(
    "WITH counted", f"WITH merged AS ({TELEMETRY_UPSERT_SQL}), counted"
)

ROLLING_ACTIVITY_SQL = """
WITH t AS (SELECT *, CAST(timestamp AS DATE) AS date FROM telemetry WHERE timestamp IS NOT NULL)
SELECT d.date, road_surface, driving_style, count(*) AS rows, count(DISTINCT vehicle_id) AS vehicles,
       avg(speed_kmh) AS avg_speed, avg(vibration_g) AS avg_vibration
FROM (SELECT DISTINCT date FROM t) d JOIN t ON t.date BETWEEN d.date - 29 AND d.date
GROUP BY d.date, road_surface, driving_style
"""
