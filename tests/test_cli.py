import os

import pytest

from roadlens import cli
from roadlens.operators import features as fe

from . import oracle


def test_arguments():
    args = cli.parse_args(["batch", "--telemetry", "t", "--lake", "l", "--stages", "features", "training"])
    assert args.stages == ["features", "training"]
    with pytest.raises(SystemExit):
        cli.parse_args(["batch", "--telemetry", "t", "--lake", "l", "--stages", "deploy"])
    assert cli.parse_args(["stream", "--job", "alerts", "--feed", "f", "--lake", "l"]).trigger == "1 minute"


def test_batch_feature_stage(spark, tiny_dir, scratch_dir):
    lake = os.path.join(scratch_dir, "lake")
    telemetry = os.path.join(tiny_dir, "telemetry.parquet")
    assert cli.main(["batch", "--telemetry", telemetry, "--lake", lake, "--stages", "features"]) == 0
    got = spark.read.parquet(os.path.join(lake, "tables", "vehicle_features"))
    oracle.check(got.select(*fe.VEHICLE_FEATURE_COLUMNS), tiny_dir, fe.VEHICLE_FEATURES_SQL)
