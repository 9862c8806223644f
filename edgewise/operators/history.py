"""Track cohort membership over time, so that the cohort of any past data freeze can be reproduced.

Every inclusion rule depends on the earliest file that meets some condition. A single aggregation therefore reduces
any number of files to a few timestamps per subject, without processing the files in order.
"""

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.functions.sql import aliased_columns
from edgewise.operators.cohort import DEFAULT_LIMITS, MotionLimits
from edgewise.sources.runs import CONNECTOME_KEYS

MEMBER_STATUS = "member"

_STATUS_AS_OF_SQL = f"""CASE
    WHEN NOT coalesce(first_sidecar <= moment, false) THEN 'no_metadata'
    WHEN first_unreadable <= moment THEN 'unreadable_metadata'
    WHEN first_over_max <= moment THEN 'fd_max'
    WHEN first_over_mean <= moment THEN 'fd_mean'
    WHEN first_matrix <= moment THEN '{MEMBER_STATUS}'
    ELSE 'no_matrix' END"""


def build_status_history(
    phenotype: DataFrame,
    motion: DataFrame,
    matrices: DataFrame,
    limits: MotionLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Build an SCD Type 2 history with one row per ``status`` period, from ``valid_from`` up to ``valid_to``.

    ``valid_to`` is null for the current period. The history covers subjects with consistent phenotype rows, starting
    at their first file. Files take effect at ``received_at``, or at ``modified_at`` for directory sources, which do
    not record arrival times.
    """
    files = motion.unionByName(matrices, allowMissingColumns=True)
    arrival_col = "received_at" if "received_at" in files.columns else "modified_at"
    event_conditions = {
        "first_file": "true",
        "first_sidecar": "readable IS NOT NULL",
        "first_unreadable": "NOT readable",
        "first_over_max": limits.over_max(),
        "first_over_mean": limits.over_mean(),
        "first_matrix": "status = 'ok'",
    }
    first_event_aggs = {
        name: f"min({arrival_col}) FILTER (WHERE {condition})"
        for name, condition in event_conditions.items()
    }
    valid_subjects = phenotype.filter("status = 'ok'").select("subject")
    first_events = (
        files.groupBy(*CONNECTOME_KEYS)
        .agg(*aliased_columns(**first_event_aggs))
        .join(valid_subjects, "subject", "semi")
    )
    timeline_cols = aliased_columns(
        moments=f"array_sort(array_compact(array({', '.join(event_conditions)})))",
        states=f"transform(moments, moment -> struct(moment AS since, {_STATUS_AS_OF_SQL} AS status))",
        changes="filter(states, (state, k) -> NOT state.status <=> get(states, k - 1).status)",
    )
    periods = first_events.select(*CONNECTOME_KEYS, *timeline_cols).selectExpr(
        "*", "posexplode(changes) AS (k, change)"
    )
    return periods.selectExpr(
        *CONNECTOME_KEYS,
        "change.since AS valid_from",
        "get(changes, k + 1).since AS valid_to",
        "change.status",
    )


def get_statuses_as_of(periods: DataFrame, as_of: datetime) -> DataFrame:
    """Return the status periods in effect at ``as_of``. A naive datetime is treated as UTC."""
    as_of_ts = F.lit(as_of if as_of.tzinfo else as_of.replace(tzinfo=timezone.utc))
    return periods.filter(
        (F.col("valid_from") <= as_of_ts)
        & F.coalesce(as_of_ts < F.col("valid_to"), F.lit(True))
    )
