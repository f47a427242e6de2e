"""Optional tables that some extracts fold into others.

An extract may keep conference dates in a list on each enquiry, a worker's own
details on each involvement, and immigration statuses and adoption milestones
together as legal statuses.  These readings give each its own table again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Folded:
    """Where a table's rows are kept: the holding table, its columns, and how to read them.

    With ``repeats``, the holder may repeat a row many times.
    """

    holder: str
    columns: str
    unfold: Callable[[DataFrame], DataFrame]
    repeats: bool = False


def _conferences(enquiries: DataFrame) -> DataFrame:
    return enquiries.select(F.col("s47e_s47_enquiry_id").alias("icpc_s47_enquiry_id"),
                            F.explode("s47e_icpc_dates").alias("icpc_icpc_date"))


def _professionals(involvements: DataFrame) -> DataFrame:
    # Every involvement repeats its professional's details.  Where these are gone, both are NULL.
    details = ("prof_social_worker_registration_no", "prof_staff_id")
    return involvements.where(F.coalesce(*details).isNotNull()) \
        .select(F.col("invo_professional_id").alias("prof_professional_id"), *details)


def _immigration(statuses: DataFrame) -> DataFrame:
    return statuses.where(F.col("immi_immigration_status").isNotNull()) \
        .select(F.col("lega_person_id").alias("immi_person_id"), "immi_immigration_status",
                "immi_immigration_status_start_date", "immi_immigration_status_end_date")


_MILESTONES = ("perm_adm_decision_date", "perm_matched_date", "perm_placed_for_adoption_date")


def _permanence(statuses: DataFrame) -> DataFrame:
    return statuses.where(F.coalesce(*_MILESTONES).isNotNull()) \
        .select(F.col("lega_person_id").alias("perm_person_id"), F.col("lega_cla_id").alias("perm_cla_id"), *_MILESTONES)


_LEGAL = ("lega_person_id string, lega_cla_id string, immi_immigration_status string, "
          "immi_immigration_status_start_date timestamp_ntz, immi_immigration_status_end_date timestamp_ntz, "
          + ", ".join(f"{c} timestamp_ntz" for c in _MILESTONES))

FOLDED = {
    "initial_cp_conference": Folded("s47_enquiry", "s47e_s47_enquiry_id string, s47e_icpc_dates array<timestamp_ntz>",
                                    _conferences),
    "professionals": Folded("involvements", "invo_professional_id string, prof_social_worker_registration_no string, "
                                            "prof_staff_id string", _professionals, repeats=True),
    "immigration_status": Folded("legal_status", _LEGAL, _immigration),
    "permanence": Folded("legal_status", _LEGAL, _permanence),
}
