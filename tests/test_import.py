"""Copying source tables into columnar files with the declared schemas."""

import pytest

from oracle import assert_same
from ridelens.plans import logs, logs_sql
from ridelens.sources import jdbc
from ridelens.sources.jdbc import conform, jdbc_options
from ridelens.sources.schemas import RIDES, TABLE_SCHEMAS
from ridelens.sources.tables import Tables


def test_import_copies_every_table(spark, sf001, tmp_path):
    out = logs.import_source_tables_job(spark, sf001, str(tmp_path / "copy"))
    assert_same(out, logs_sql.IMPORT_SOURCE_TABLES_SQL, sf001)
    copied = Tables(spark, str(tmp_path / "copy"))
    assert copied.rides.schema == TABLE_SCHEMAS["rides"]
    assert copied.ride_offers.count() == Tables(spark, sf001).ride_offers.count()


def test_conform_fills_missing_columns_and_casts(spark):
    df = spark.createDataFrame([(1, "3126", "completed")], "id int, provider_id string, ride_status_code string")
    out = conform(df, RIDES)
    assert out.schema == RIDES
    row = out.first()
    assert row.id == 1 and row.provider_id == 3126 and row.pickup_time is None


def test_partitioned_read_options():
    options = jdbc_options("jdbc:db://host/x", "rides", "id", 0, 1000, 4, properties={"user": "reader"})
    assert options["partitionColumn"] == "id" and options["numPartitions"] == "4" and options["user"] == "reader"
    with pytest.raises(ValueError):
        jdbc_options("jdbc:db://host/x", "rides", "id")


def test_reads_are_split_by_each_tables_own_key(spark, monkeypatch):
    asked = []

    def answer(spark, options):
        asked.append(options)
        return spark.createDataFrame([(1, 5)], "lo long, hi long")

    monkeypatch.setattr(jdbc, "read_jdbc", answer)
    for table in jdbc.IMPORTED_TABLES:
        jdbc.read_jdbc_table(spark, "jdbc:db://host/x", table)
        key = asked[-1]["partitionColumn"]
        assert key in TABLE_SCHEMAS[table].fieldNames() and f"MIN({key})" in asked[-2]["dbtable"]
