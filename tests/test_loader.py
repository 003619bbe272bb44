"""Schema checks of the source loader."""

import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costgrid.sources.loader import SchemaMismatchError, Sources, load_source
from tests.compare import data_dir


def test_reads_declared_columns_and_drops_extras(spark):
    df = load_source(spark, "floors", f"{data_dir('sf0.001')}/floors.parquet")
    assert df.columns == ["floor_id", "project_uuid", "floor_name", "floor_usf", "floor_desks"]
    assert df.schema["floor_usf"].dataType == T.DecimalType(18, 2)


def test_lossless_widening_is_accepted(spark):
    raw = spark.createDataFrame([(1, "u", "n", "active", "extra")],
                                "id INT, uuid STRING, name STRING, status STRING, other STRING")
    df = load_source(spark, "projects", raw)
    assert df.schema["id"].dataType == T.LongType()
    assert df.columns == ["id", "uuid", "name", "status"]


def test_missing_column_fails(spark):
    raw = spark.createDataFrame([(1, "u")], "id BIGINT, uuid STRING")
    with pytest.raises(SchemaMismatchError, match="missing column name"):
        load_source(spark, "projects", raw)


def test_lossy_type_fails(spark):
    raw = spark.createDataFrame([(1.5, "x", "y", "z")], "id DOUBLE, uuid STRING, name STRING, status STRING")
    with pytest.raises(SchemaMismatchError, match="column id"):
        load_source(spark, "projects", raw)
    money = spark.createDataFrame(
        [(1, "p", "f", 1.0, 2)], "floor_id BIGINT, project_uuid STRING, floor_name STRING, floor_usf DOUBLE, "
                                 "floor_desks INT")
    with pytest.raises(SchemaMismatchError, match="floor_usf"):
        load_source(spark, "floors", money)


def test_catalog_table(spark):
    raw = spark.createDataFrame([(datetime.date(2020, 1, 1), "EUR", "USD", 1.1)],
                                "date DATE, from_currency STRING, to_currency STRING, rate DOUBLE")
    raw.createOrReplaceTempView("fx_rates_catalog_test")
    df = load_source(spark, "fx_rates", "fx_rates_catalog_test")
    assert df.count() == 1


def test_validate_raises_before_any_job(spark):
    bad = spark.createDataFrame([(1,)], "id BIGINT")
    src = Sources(spark, {"projects": bad})
    with pytest.raises(SchemaMismatchError):
        src.validate(["projects"])


def test_zoned_timestamps_become_their_utc_wall_clock(spark):
    wall = datetime.datetime(2019, 4, 1, 15, 30, 0, 123456)
    micros = int((wall - datetime.datetime(1970, 1, 1)) / datetime.timedelta(microseconds=1))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        raw = spark.range(1).select(
            F.lit("b1").alias("uuid"), F.lit("p1").alias("project_uuid"), F.lit("Budget").alias("name"),
            F.timestamp_micros(F.lit(micros)).alias("created_date"))
        df = load_source(spark, "budgets", raw)
        assert df.schema["created_date"].dataType == T.TimestampNTZType()
        assert df.first().created_date == wall
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
