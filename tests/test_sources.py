"""Where intermediate results are kept when a session names no checkpoint folder."""

import os
import subprocess
import sys
import textwrap
from datetime import datetime

import pytest
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from ridelens.sources.jdbc import conform, jdbc_options

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

_SCRIPT = textwrap.dedent(
    """
    from pyspark.sql import SparkSession
    from ridelens.sources.sinks import materialize
    from ridelens.sources.tables import run_dir, shared_dir

    spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
    assert not spark.conf.get("spark.checkpoint.dir", None)
    first = shared_dir(spark)
    assert shared_dir(spark) == first
    assert run_dir(spark, "job").startswith(first)
    assert materialize(spark.range(5)).count() == 5
    print("ok")
    """
)


def test_local_session_without_checkpoint_folder_gets_one(tmp_path):
    # An empty configuration folder keeps any default checkpoint folder out of the session.
    conf_dir = tmp_path / "conf"
    conf_dir.mkdir()
    env = dict(os.environ, SPARK_CONF_DIR=str(conf_dir), PYTHONPATH=ROOT, TMPDIR=str(tmp_path))
    done = subprocess.run([sys.executable, "-c", _SCRIPT], env=env, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
    assert done.stdout.strip().endswith("ok")


def test_database_times_stay_wall_clocks(spark):
    assert jdbc_options("jdbc:x", "rides")["preferTimestampNTZ"] == "true"
    schema = StructType([StructField("created_at", TimestampNTZType())])
    noon = spark.sql("select timestamp_ntz'2024-03-01 12:00:00' as created_at")
    assert conform(noon, schema).first().created_at == datetime(2024, 3, 1, 12)
    with pytest.raises(ValueError, match="created_at"):
        conform(spark.sql("select timestamp'2024-03-01 12:00:00' as created_at"), schema)
