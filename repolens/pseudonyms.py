"""Pseudonyms: names replaced by keyed digests, so that counts per person stay.

An id is the HMAC-SHA-256 of a name under a secret, computed in Spark's own
functions. Without the secret nobody can confirm a guessed name; with it, a name
has the same id in every run. The secret stands, masked, in the query's plan, so
logs and event histories of the job are as confidential as the secret.
"""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .session import state_path

BLOCK = 64  # bytes that SHA-256 takes at a time


def pseudonym(name: Column | str, secret: str) -> Column:
    """The id of a name; null for null."""
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > BLOCK else key).ljust(BLOCK, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    name = F.col(name) if isinstance(name, str) else name
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(name, "UTF-8")), 256))),
                  256)


def kept_secret(spark: SparkSession) -> str:
    """A random secret, made once and kept in the cluster's shared folder."""
    place = state_path(spark, "pseudonym-secret")
    spark.createDataFrame([(secrets.token_hex(32),)], "secret string").coalesce(1).write.mode(
        "ignore").parquet(place)
    return spark.read.schema("secret string").parquet(place).first()["secret"]


def pseudonymised_commits(commits: DataFrame, secret: str) -> DataFrame:
    """Commits without message, their authors as ids."""
    return commits.select("hash", pseudonym("author", secret).alias("author_id"), "time",
                          "project", "story", "files")


def pseudonymised_issues(issues: DataFrame, secret: str) -> DataFrame:
    """Issues without title, their developers as ids in the same order."""
    return issues.select("project", "story", "type", "status",
                         F.transform("devs", lambda d: pseudonym(d, secret)).alias("devs"))
