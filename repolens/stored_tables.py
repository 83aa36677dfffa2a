"""Durable tables kept as versions, so that a rewrite never harms readers.

Every write adds a version next to the earlier ones and returns its rows read
back; readers take the newest complete version. Writing the same rows again
leaves the table's contents as they were. Nothing is ever deleted here.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .session import state_path

VERSION = "table_version"  # no table has a column of this name


def default_location(spark: SparkSession, folder: str, name: str) -> str:
    """Where table ``name`` of an export folder is kept unless the caller says otherwise."""
    return state_path(spark, "tables", hashlib.sha256(folder.encode()).hexdigest()[:16], name)


def written_once(df: DataFrame, name: str) -> DataFrame:
    """Write rows that later steps use several times to the shared folder; return them read back."""
    place = state_path(df.sparkSession, "steps", f"{name}-{uuid.uuid4().hex}")
    df.write.option("compression", "zstd").parquet(place)
    return df.sparkSession.read.schema(df.schema).parquet(place)


def _versions(spark: SparkSession, schema: T.StructType, location: str) -> DataFrame:
    return spark.read.schema(T.StructType([*schema.fields, T.StructField(
        VERSION, T.StringType())])).parquet(location)


def write_version(df: DataFrame, location: str) -> DataFrame:
    """Add ``df`` as the newest version of the table; return its rows read back."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S.%f")
    version = f"v{now}-{uuid.uuid4().hex[:8]}"
    (df.withColumn(VERSION, F.lit(version)).write.mode("append").partitionBy(VERSION)
     .parquet(location))
    return (_versions(df.sparkSession, df.schema, location)
            .where(F.col(VERSION) == version).drop(VERSION))


def newest_version(spark: SparkSession, schema: T.StructType, location: str) -> DataFrame:
    """The rows of the newest version that has any."""
    rows = _versions(spark, schema, location)
    newest = rows.agg(F.max(VERSION)).first()[0]
    return rows.where(F.col(VERSION) == newest).drop(VERSION)
