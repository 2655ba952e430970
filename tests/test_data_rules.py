"""Rules on rows made up for the tests: casts of staged columns, flags with unknown goals, manifests and snapshots."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from touchline.operators import staging
from touchline.sources import files


def _game(spark, small_dir, **values):
    row = spark.read.parquet(f"{small_dir}/games.parquet").limit(1)
    return row.withColumns({k: F.lit(v) for k, v in values.items()})


def test_soft_casts_give_null_and_hard_casts_fail(spark, small_dir):
    assert staging.stg_games(_game(spark, small_dir, attendance="")).first()["attendance"] is None
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        staging.stg_games(_game(spark, small_dir, game_id="")).collect()


def test_manifest_over_several_lines_is_read_and_garbage_is_an_error(spark, tmp_path):
    good, bad = tmp_path / "good.json", tmp_path / "bad.json"
    good.write_text(json.dumps({"dataset_version": "7", "files": [{"name": "a.csv", "size_bytes": 1, "sha256": "ab"}]}, indent=2))
    bad.write_text("no manifest")
    assert [r["name"] for r in files.read_manifest(spark, str(good)).collect()] == ["a.csv"]
    assert files.source_version(spark, str(good)) == "7"
    with pytest.raises(Exception, match="MALFORMED|Malformed"):
        files.read_manifest(spark, str(bad)).collect()
