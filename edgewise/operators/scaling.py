"""Scale edge values by the control group's standard deviation."""

from pyspark.sql import DataFrame

from edgewise.functions.numeric import is_constant
from edgewise.functions.sql import aliased_columns
from edgewise.operators.regression import Regression
from edgewise.runtime import with_join_hint, materialize


def compute_control_scales(regression: Regression) -> DataFrame:
    """Compute the count, mean and population standard deviation of non-null control values per edge.

    The scale falls back to 1 when the values are constant, to avoid division by zero.
    """
    control_value = "IF(is_case, NULL, value)"
    scale = f"IF({is_constant(f'min({control_value})', f'max({control_value})')}, 1d, stddev_pop({control_value}))"
    return (
        regression.observations()
        .groupBy(*regression.edge)
        .agg(
            *aliased_columns(
                n_controls=f"count({control_value})",
                control_mean=f"avg({control_value})",
                control_scale=scale,
            )
        )
    )


def standardize(regression: Regression) -> DataFrame:
    """Divide each sample value by its edge's ``control_scale``, without centring. Requires two passes."""
    scales = materialize(compute_control_scales(regression))
    return (
        regression.observations()
        .filter("value IS NOT NULL")
        .join(with_join_hint(scales, 32 * scales.count()), list(regression.edge))
        .selectExpr(
            "subject_id",
            *regression.edge,
            "control_scale",
            "try_divide(value, control_scale) AS standardized",
        )
    )
