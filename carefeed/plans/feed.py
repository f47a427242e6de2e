"""The nightly build and the submission runs, end to end.

``nightly_build`` validates the sources (advisory), selects the cohort, builds
and fingerprints each document, pins the prior state as its backup and merges the result
into a new state version.  ``submit`` selects ready rows, batches, posts and
writes back outcomes.  Both take a state root on shared storage and never
overwrite a version that may be read.  They may overlap: each puts its own
changes into the newest state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carefeed.functions.window import DEFAULT_RUN_DATE, as_datetime, reporting_window
from carefeed.operators.statemachine import greatest_id, merge_snapshot, people_to_merge
from carefeed.plans.blocks import DOCUMENT_TABLES
from carefeed.plans.documents import cohort_documents
from carefeed.plans.incremental import changed_documents, document_store
from carefeed.sources.state import BucketedTable
from carefeed.sources.tables import load_sources, read_table


def build_frame(tables: dict[str, DataFrame], run_date, hash: str = "document") -> DataFrame:
    """The cohort's documents with their fingerprints.

    ``hash="document"`` fingerprints the document text; ``hash="semantic"``
    uses the id-free projection, so renumbered source ids alone do not re-send.
    """
    w = reporting_window(run_date)
    docs = cohort_documents(tables, w)
    if hash == "semantic":
        from carefeed.plans.documents import fingerprint, semantic_projection
        sem = semantic_projection(tables, docs.select("person_id"), w) \
            .select("person_id", fingerprint("semantic_payload").alias("_sem"))
        docs = docs.join(sem, "person_id", "left").withColumn("current_hash", F.col("_sem")).drop("_sem")
    return docs


def stage_frame(tables: dict[str, DataFrame], state: DataFrame, run_date, now, hash: str = "document",
                **merge_options) -> DataFrame:
    """The merged state for one build: cohort documents merged into ``state``."""
    return merge_snapshot(state, build_frame(tables, run_date, hash), as_datetime(now), **merge_options)


def nightly_stage_build(spark: SparkSession, base_dir: str, run_date=DEFAULT_RUN_DATE, now=None) -> DataFrame:
    """The new state after a nightly build over the staged state in ``base_dir``."""
    tables = load_sources(spark, base_dir, DOCUMENT_TABLES)
    state = read_table(spark, base_dir, "api_data_staging")
    return stage_frame(tables, state, run_date, now)


def merge_changed(live: BucketedTable, documents: DataFrame, now: dt.datetime) -> int | None:
    """Merge written documents into a bucketed state and return its newest version.

    Ids and hashes alone tell whose row changes.  Stored documents are read and
    written in those people's buckets only.  A deleted row is stamped once, when
    its person goes missing; otherwise the result equals that of a full merge.
    """
    return live.update_some(
        lambda state: people_to_merge(state, documents),
        lambda rows, within: merge_snapshot(rows, within(documents), now, stored=True, stamp_once=True,
                                            last_id=greatest_id(live.read())))


def nightly_build(spark: SparkSession, source_dir: str, state_root: str, run_date=DEFAULT_RUN_DATE,
                  now: dt.datetime | None = None, validate: bool = True, buckets: int | None = None) -> dict:
    """Run one nightly build and write the new state version.

    Returns a small report: the validation rows (advisory), the number of the
    state version that is kept as the backup (None on the first night) and that
    of the new one.  A submission may end while documents are built: they are
    then merged into the state that it left.

    With ``buckets`` the state is kept in that many buckets of people, and the
    run validates, builds and writes only what changed since the last one.  Submissions
    from that state need the same number.
    """
    from carefeed.plans.checks import changed_files_report, preflight_validation_report, summary_store
    from carefeed.sources.state import state_table
    report = []
    if validate:
        by_file = buckets and not source_dir.startswith("catalog:")
        report = (changed_files_report(spark, source_dir, summary_store(spark, state_root)) if by_file
                  else preflight_validation_report(spark, source_dir)).collect()
    now = as_datetime(now)
    live = state_table(spark, state_root, buckets)
    backup_version = live.pin(f"before-build-{now:%Y%m%dT%H%M%S}")
    tables = load_sources(spark, source_dir, DOCUMENT_TABLES)
    if buckets:
        documents = changed_documents(tables, reporting_window(run_date), document_store(spark, state_root, buckets))
        version = merge_changed(live, documents, now)
    else:
        documents = build_frame(tables, run_date).checkpoint()
        version = live.update(lambda state: merge_snapshot(state, documents, now, stored=True))
    return {"validation": report, "backup_version": backup_version, "state_version": version}


def submit(spark: SparkSession, state_root: str, run_dir: str, transport, mode: str = "full",
           now: dt.datetime | None = None, buckets: int | None = None, **kw) -> dict:
    """Deliver ready records from the latest state and write their outcomes into the state.

    To resume a run that stopped, call this again with its ``run_dir``: batches
    that were acknowledged are not sent again.  Sending may take hours; outcomes
    go into whatever state is the newest by then.  ``buckets`` is the number that
    the state was built with; outcomes are then written to the buckets of the
    people who were sent.
    """
    from carefeed.plans.delivery import prepare_for_mode, record_run, run_tables, send_ready
    from carefeed.sources.state import state_table
    live = state_table(spark, state_root, buckets)
    log = send_ready(spark, prepare_for_mode(live.read(), mode), transport, run_dir, mode, **kw)
    if buckets:
        sent = run_tables(spark, run_dir)[0].read().select(F.explode("person_ids").alias("person_id"))
        version = live.update_some(lambda state: sent,
                                   lambda rows, _: record_run(spark, prepare_for_mode(rows, mode), run_dir, now))
    else:
        version = live.update(lambda state: record_run(spark, prepare_for_mode(state, mode), run_dir, now))
    return {"state_version": version, "attempts": log.count()}
