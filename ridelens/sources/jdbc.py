"""Importing the dispatch and ride tables from the operational relational database.

Each table is read with Spark's JDBC source in parallel slices of its numeric
id, conformed to the declared schema and written as Parquet under one root in
the layout :class:`ridelens.sources.tables.Tables` reads.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType

from ridelens.sources.schemas import TABLE_SCHEMAS
from ridelens.sources.sinks import write_table

# The tables the reports read.
IMPORTED_TABLES = (
    "rides",
    "ride_offers",
    "ride_offer_strategies",
    "dispatch_events",
    "ride_events",
    "providers",
    "time_zones",
    "drivers",
    "drivers_fleets",
    "dispatch_event_types",
)

# Numeric keys that reads are split by, where they are not named ``id``.
KEY_COLUMNS = {"drivers": "user_id"}


def jdbc_options(
    url: str,
    table: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
    properties: dict[str, str] | None = None,
) -> dict[str, str]:
    """Options of a JDBC read; with a partition column the read is split into ``num_partitions`` id ranges.

    Date-times are read as the wall clock that the database stores, whatever the session's zone.
    """
    options = {"url": url, "dbtable": table, "fetchsize": str(fetch_size), "preferTimestampNTZ": "true", **(properties or {})}
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        options.update(
            {
                "partitionColumn": partition_column,
                "lowerBound": str(lower_bound),
                "upperBound": str(upper_bound),
                "numPartitions": str(num_partitions),
            }
        )
    return options


def read_jdbc(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    return spark.read.format("jdbc").options(**options).load()


def id_bounds(spark: SparkSession, url: str, table: str, column: str = "id", properties: dict[str, str] | None = None) -> tuple[int, int]:
    """Smallest and largest ``column`` of a database table, from one small query."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = read_jdbc(spark, jdbc_options(url, query, properties=properties)).first()
    return int(row["lo"] or 0), int(row["hi"] or 0)


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    rows_per_partition: int = 1_000_000,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """A whole database table, read in parallel slices of its key."""
    key = KEY_COLUMNS.get(table, "id")
    lo, hi = id_bounds(spark, url, table, key, properties=properties)
    parts = max(1, (hi - lo) // rows_per_partition + 1)
    return read_jdbc(spark, jdbc_options(url, table, key, lo, hi + 1, parts, properties=properties))


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """The declared columns in declared order and types; a column the source lacks becomes NULL.

    A zoned timestamp where a wall clock is declared is an error: casting it would shift it by the session's zone.
    """
    present = dict(df.dtypes)
    zoned = [f.name for f in schema.fields if f.dataType == TimestampNTZType() and present.get(f.name) == "timestamp"]
    if zoned:
        raise ValueError(f"zoned timestamps where wall clocks are declared: {', '.join(zoned)}")
    return df.select(
        *[
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def import_tables(
    read: Callable[[str], DataFrame],
    output: str,
    tables: Iterable[str] = IMPORTED_TABLES,
) -> dict[str, str]:
    """Copies each table that ``read`` returns into ``<output>/<name>.parquet`` with its declared schema."""
    paths = {}
    for name in tables:
        path = os.path.join(output, f"{name}.parquet")
        write_table(conform(read(name), TABLE_SCHEMAS[name]), path)
        paths[name] = path
    return paths


def import_from_database(
    spark: SparkSession, url: str, output: str, properties: dict[str, str] | None = None, tables: Iterable[str] = IMPORTED_TABLES
) -> dict[str, str]:
    """Copies the tables from the database at ``url`` into columnar files under ``output``."""
    return import_tables(lambda name: read_jdbc_table(spark, url, name, properties=properties), output, tables)
