"""The anonymised copy of the state table, for test submissions.

The copy is written aside, compared with the originals by code that shares
nothing with what made it, and only then published.  Records in which a real
value survived go to quarantine instead.  The live state is only read, and a run
that stops leaves the last release in place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from carefeed.functions import docudf as U
from carefeed.functions.pseudonyms import anonymised_text, token
from carefeed.functions.window import as_datetime, ts_lit
from carefeed.sources.schemas import STATE_SCHEMA
from carefeed.sources.state import VersionedTable

_COLUMNS = ("id", "person_id", "legacy_id", "json_payload", "current_hash", "submission_status", "api_response", "row_state",
            "last_updated")
RELEASE_SCHEMA = StructType([STATE_SCHEMA[c] for c in _COLUMNS])
QUARANTINE_SCHEMA = StructType([StructField("id", LongType()), StructField("paths", ArrayType(StringType()))])


def anonymised_copy(state: DataFrame, secret: str, max_shift_days: int = 180, now: dt.datetime | None = None) -> DataFrame:
    """The copy of every row whose document is a JSON object, with ``survivors``: paths at which a real value is left.

    Equal ids have equal tokens in all rows and columns.
    """
    readable = state.where(U.is_json_object("json_payload"))
    nothing = F.lit(None).cast("string")
    people = readable.select(
        "id", token(F.col("person_id"), secret).alias("person_id"), token(F.col("legacy_id"), secret).alias("legacy_id"),
        F.col("json_payload").alias("original"))
    copy = people.withColumn("json_payload", anonymised_text(F.col("original"), F.col("person_id"), secret, max_shift_days))
    return copy.select(
        "id", "person_id", "legacy_id", "json_payload", F.sha2("json_payload", 256).alias("current_hash"),
        F.lit("pending").alias("submission_status"), nothing.alias("api_response"), F.lit("new").alias("row_state"),
        ts_lit(as_datetime(now)).alias("last_updated"),
        F.transform(U.surviving_values("original", "json_payload"), lambda leaf: leaf["path"]).alias("survivors"))


def release_tables(spark: SparkSession, folder: str) -> tuple[VersionedTable, VersionedTable]:
    """The releases and what each held back."""
    return (VersionedTable(spark, f"{folder}/release", RELEASE_SCHEMA), VersionedTable(spark, f"{folder}/quarantine", QUARANTINE_SCHEMA))


def publish_release(spark: SparkSession, state: DataFrame, folder: str, secret: str, max_shift_days: int = 180,
                    now: dt.datetime | None = None) -> DataFrame:
    """Make, check and publish the anonymised copy of ``state`` under ``folder``; returns the release.

    The quarantine names rows and paths only, so it holds nothing real either.
    """
    release, quarantine = release_tables(spark, folder)
    copy = anonymised_copy(state, secret, max_shift_days, now).checkpoint()
    quarantine.write(copy.where(F.size("survivors") > 0).select("id", F.col("survivors").alias("paths")))
    return release.read(release.write(copy.where(F.size("survivors") == 0)))
