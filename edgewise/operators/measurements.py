"""Operators for tabular measurements: one row per subject, run and edge, with a ``correlation``.

Measurements are averaged into strips, where the ``filled`` bitmask marks the edges with at least one input row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from edgewise.functions.numeric import finite_or_null
from edgewise.functions.sql import aliased_columns
from edgewise.functions.strips import FIRST_J_EXPR, SLOT_EXPR, STRIP_KEY, map_slots
from edgewise.functions.triangle import EDGE_KEY
from edgewise.runtime import materialize

RAW_CORRELATION = finite_or_null("correlation")
FISHER_Z = "IF(abs(correlation) < 1, atanh(double(correlation)), NULL)"


def aggregate_strips(
    measurements: DataFrame, by: Sequence[str], **agg_functions: str
) -> DataFrame:
    """Aggregate each edge's finite correlations by group and strip, with one array column per named function."""
    slot_values = measurements.select(
        *by,
        "roi_i",
        *aliased_columns(
            first_j=FIRST_J_EXPR, slot=SLOT_EXPR, value=f"double({RAW_CORRELATION})"
        ),
    )
    agg_suffix = "(value) FILTER (WHERE slot = {slot})"
    array_exprs = {
        name: map_slots(function + agg_suffix)
        for name, function in agg_functions.items()
    }
    return slot_values.groupBy(*by, *STRIP_KEY).agg(
        *aliased_columns(**array_exprs, filled="bit_or(shiftleft(1, slot))")
    )


def compute_mean_strips(
    measurements: DataFrame, by: Sequence[str] = ("subject_id",)
) -> DataFrame:
    """Average each group's finite correlations into ``means``. Rows are not deduplicated."""
    return aggregate_strips(measurements, by, means="avg")


def explode_means(strips: DataFrame) -> DataFrame:
    """Explode strips into one row per filled edge, with its mean as ``value``. Other columns are preserved."""
    return (
        strips.selectExpr("*", "posexplode(means) AS (_slot, _mean)")
        .filter("getbit(filled, _slot) = 1")
        .selectExpr(
            "* EXCEPT (first_j, means, filled, _slot, _mean)",
            "first_j + _slot AS roi_j",
            "_mean AS value",
        )
    )


def compute_subject_means(measurements: DataFrame, persist: bool = False) -> DataFrame:
    """Compute each subject's mean ``value`` per edge. Set ``persist`` if the result is read more than once."""
    strips = compute_mean_strips(measurements)
    return explode_means(materialize(strips) if persist else strips)


def compute_run_means(measurements: DataFrame) -> DataFrame:
    """Compute each run's mean ``value`` per edge, so duplicate exports of a run count once."""
    return explode_means(compute_mean_strips(measurements, ["subject_id", "run_id"]))


def get_measured_edges(measurements: DataFrame) -> DataFrame:
    """Return the distinct edges present in the measurements."""
    return measurements.select(*EDGE_KEY).distinct()


def get_edges_from_strips(strips: DataFrame) -> DataFrame:
    """Return the distinct edges present in the measurement strips."""
    merged = strips.groupBy(*STRIP_KEY).agg(
        *aliased_columns(filled="bit_or(filled)", means=map_slots("0d"))
    )
    return explode_means(merged).select(*EDGE_KEY)


def filter_measured_subjects(subjects: DataFrame, measurements: DataFrame) -> DataFrame:
    """Return the subjects with at least one measurement row."""
    return subjects.join(
        measurements.select("subject_id").distinct(), "subject_id", "semi"
    )
