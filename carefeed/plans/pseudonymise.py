"""Pseudonymised and scrambled copies of stored documents, and the check that
nothing sensitive survived.  Each is a per-document projection of the state
table: no shuffle; the secret never leaves the job's closure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carefeed.functions import docudf as U
from carefeed.functions.pseudonyms import rekeyed_text, scrambled_text
from carefeed.sources.tables import read_table

SECRET_CONF = "spark.carefeed.pseudonymisation.secret"


def _secret(spark: SparkSession, secret: str | None) -> str:
    """The caller's secret, else the session setting; there is no built-in default."""
    value = secret if secret is not None else spark.conf.get(SECRET_CONF, None)
    if not value:
        raise ValueError(f"a secret is required: pass secret= or set {SECRET_CONF}")
    return value


def rekey_documents(spark: SparkSession, base_dir: str, secret: str | None = None) -> DataFrame:
    """Every identifier and pupil number replaced by a same-length keyed token."""
    secret = _secret(spark, secret)
    s = read_table(spark, base_dir, "api_data_staging").where(U.is_json_object("json_payload"))
    return s.select("id", rekeyed_text(F.col("json_payload"), secret).alias("json_payload"))


def scramble_documents(spark: SparkSession, base_dir: str, secret: str | None = None,
                       max_shift_days: int = 180) -> DataFrame:
    """Test documents: placeholder names, codes redrawn from their lists, dates shifted per person."""
    secret = _secret(spark, secret)
    s = read_table(spark, base_dir, "api_data_staging").where(U.is_json_object("json_payload"))
    return s.select("id", scrambled_text(F.col("json_payload"), F.col("person_id"), secret, max_shift_days).alias("json_payload"))


def unchanged_values_frame(pairs: DataFrame, original: str, counterpart: str) -> DataFrame:
    leaves = pairs.filter(F.col(original).isNotNull() & F.col(counterpart).isNotNull()) \
        .select("id", F.explode(U.surviving_values(original, counterpart)).alias("l"))
    return leaves.select("id", "l.path", "l.value")


def unchanged_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sensitive values of each stored document that reappear at the same path of its counterpart."""
    s = read_table(spark, base_dir, "api_data_staging")
    return unchanged_values_frame(s, "json_payload", "previous_json_payload")
