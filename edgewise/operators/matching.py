"""Case-control matching: sample equal numbers of cases and controls among subjects with similar covariates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from edgewise.functions.sql import aliased_columns
from edgewise.operators.design import Covariate, all_present_predicate
from edgewise.operators.ranking import with_positions
from edgewise.runtime import materialize


def coarsened_exact_match(
    subjects: DataFrame, on: Sequence[Covariate], seed: int = 0
) -> DataFrame:
    """Apply one-to-one coarsened exact matching (Iacus, King and Porro, 2012).

    A ``stratum`` contains the subjects who match on every covariate in ``on``. Each keeps its entire smaller group and
    an equal-sized sample of the larger one, selected by a hash of the subject ID. No pairwise comparisons are needed.
    """
    stratum = f"to_json(array({', '.join(f'string({covariate.expression})' for covariate in on)}))"
    candidates = materialize(
        subjects.filter(all_present_predicate(on)).select(
            "*", *aliased_columns(stratum=stratum)
        )
    )
    quotas = candidates.groupBy("stratum").agg(
        *aliased_columns(quota="least(count_if(is_case), count_if(NOT is_case))")
    )
    ranked = with_positions(
        candidates,
        ["stratum", "is_case"],
        [f"xxhash64(subject_id, {int(seed)})", "subject_id"],
    )
    return (
        ranked.join(quotas, "stratum")
        .filter("position < quota")
        .drop("position", "group_size", "quota")
    )
