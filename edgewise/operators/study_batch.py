"""Run any number of studies in one pass, from archive files to FDR-corrected results.

Each study has its own cohort, design and family of tests, so its covariates do not affect other studies. The expensive
step is shared: every matrix is parsed once, however many studies use it. Studies are processed as DataFrame rows throughout.
"""

from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, Row

from edgewise.functions.cells import parse_number, text
from edgewise.functions.sql import literal_array, aliased_columns, over
from edgewise.functions.strips import MEANS_EXPR, STRIP_WIDTH
from edgewise.functions.triangle import count_edges
from edgewise.operators import ranking
from edgewise.operators.absorption import AbsorbedDesign
from edgewise.operators.averaging import sum_member_strips, explode_strips
from edgewise.operators.cohort import exclusion_reason, aggregate_qc_metrics
from edgewise.operators.design import Design, Encoding
from edgewise.operators.fdr import add_qvalues
from edgewise.operators.least_squares import (
    IS_ESTIMABLE_SQL,
    EFFECT_COLUMNS,
    fit_edges,
    solve_designs,
)
from edgewise.operators.moments import Moments, compute_moments, compute_gram_matrix
from edgewise.operators.study import StudyOutcome, Study, StudyTable
from edgewise.runtime import (
    with_join_hint,
    join_group_summary,
    collect_bounded,
    run_concurrently,
    repartition_small_groups,
    materialize,
)
from edgewise.sources.archive import Archive
from edgewise.sources.runs import CONNECTOME_KEYS

# Designs with up to this many terms use dense arrays, with one aggregate per term. Wider designs absorb their factors.
MAX_DENSE_TERMS = 48

_FAMILY_KEYS = ("study", "strategy", "atlas")
_SCOPE_KEYS = ["strategy", "atlas"]
_MEMBER_COLUMNS = ("study", *CONNECTOME_KEYS, "is_case")


class StudyBatch:
    """Runs a batch of studies, computing shared steps lazily and only once.

    A study that cannot run produces no results and does not fail the batch. Set ``check_only`` if only the
    outcomes are needed: the matrices are then validated, but their cells are neither parsed nor stored.
    If ``open_rejected`` is false, validation is skipped for the matrices of subjects who are unlisted or fail motion QC.
    """

    def __init__(
        self,
        archive: Archive,
        studies: StudyTable | Sequence[Study],
        check_only: bool = False,
        open_rejected: bool = True,
    ):
        self.archive = archive
        self._check_only = check_only
        self._open_rejected = open_rejected
        spark = archive.table("participants").sparkSession
        self.studies = (
            studies
            if isinstance(studies, StudyTable)
            else StudyTable.of(spark, studies)
        )

    @cached_property
    def _checked(self) -> DataFrame:
        """The studies, with any argument validation error in ``refusal``."""
        participant_columns_sql = literal_array(
            self.archive.table("participants").columns
        )
        validation_error_sql = f"""CASE WHEN {self.archive.atlases.n_rois()} IS NULL THEN 'unknown_atlas'
            WHEN size(array_except(concat(categorical, numerical), {participant_columns_sql})) > 0 THEN 'unknown_column'
            WHEN patient = control THEN 'same_groups' END"""
        covariate_names = aliased_columns(
            factor_names=f"concat(array('gender'), categorical, {self.studies.derived_names(categorical=True)})",
            number_names=f"concat(array('age', 'mean_fd'), numerical, {self.studies.derived_names(categorical=False)})",
        )
        return self.studies.rows.select(
            "*", *aliased_columns(refusal=validation_error_sql), *covariate_names
        )

    @cached_property
    def matrices(self) -> DataFrame:
        """The validated matrix files for the batch's strategies and atlases. Cells are needed only for eligible subjects."""
        if self._check_only:
            return self.archive.matrix_checks(self.studies.scope)
        eligible_subjects = self._screened.filter("reason IS NULL")
        subjects_to_validate = (
            None if self._open_rejected else self._screened.filter("excluded IS NULL")
        )
        return self.archive.stored_matrices(
            self.studies.scope,
            cells_for=eligible_subjects,
            only_for=subjects_to_validate,
        )

    @cached_property
    def _screened(self) -> DataFrame:
        """A preliminary ``_roster`` based on the participant sheet and sidecars, before any matrix is read."""
        qc_metrics = aggregate_qc_metrics(self.archive.motion(self.studies.scope))
        subjects = qc_metrics.join(
            self.archive.phenotype.hint("shuffle_hash"), "subject"
        )
        categorical_sql = f"transform(categorical, name -> {text('sheet[name]')})"
        numerical_sql = f"transform(numerical, name -> {parse_number('sheet[name]')})"
        null_flags_sql = "concat(transform(amounts, amount -> amount IS NULL), transform(levels, level -> level IS NULL))"
        columns = aliased_columns(
            levels=f"concat(array(gender), {categorical_sql}, {self.studies.derived_values(categorical=True)})",
            amounts=f"concat(array(age, mean_fd), {numerical_sql}, {self.studies.derived_values(categorical=False)})",
            is_case="diagnosis = patient",
            excluded=exclusion_reason("fd_max_limit", "fd_mean_limit"),
            reason=f"""coalesce(excluded, IF(diagnosis IN (patient, control), NULL, 'other_group'),
                'missing_' || get(concat(number_names, factor_names), int(array_position({null_flags_sql}, true)) - 1))""",
        )
        screened = subjects.join(
            self.studies.lookup(self._checked.filter("refusal IS NULL")), _SCOPE_KEYS
        )
        return materialize(
            screened.select("study", *CONNECTOME_KEYS, "participant_id", *columns)
        )

    @cached_property
    def _roster(self) -> DataFrame:
        """One row per study and listed subject with matching sidecars, with covariates in ``levels`` and ``amounts``.

        ``reason`` holds the exclusion reason, if any: a cohort rule, ``other_group`` or ``missing_<covariate>``.
        """
        valid_matrix_counts = (
            self.matrices.filter("status = 'ok'")
            .groupBy(*CONNECTOME_KEYS)
            .agg(*aliased_columns(n_matrices="count(*)"))
        )
        rows = self._screened.join(
            valid_matrix_counts.hint("shuffle_hash"), list(CONNECTOME_KEYS), "left"
        )
        excluded_sql = "coalesce(excluded, IF(n_matrices IS NULL, 'no_matrix', NULL))"
        exclusion_columns = (
            f"{excluded_sql} AS excluded",
            f"coalesce({excluded_sql}, reason) AS reason",
        )
        return materialize(
            rows.selectExpr(
                "* EXCEPT (n_matrices, excluded, reason)", *exclusion_columns
            )
        )

    def exclusions(self) -> DataFrame:
        """Return excluded subjects with reasons. Those without sidecars are listed per strategy and atlas, not per study."""
        scopes = self._checked.filter("refusal IS NULL").selectExpr(
            "collect_set(struct(strategy, atlas)) AS scopes"
        )
        expected = join_group_summary(self.archive.phenotype, scopes).selectExpr(
            "inline(scopes)",
            "subject",
            "participant_id",
            "IF(status = 'conflict', status, 'no_metadata') AS reason",
        )
        study_exclusions = self._roster.filter("reason IS NOT NULL").select(
            "study", *expected.columns
        )
        return study_exclusions.unionByName(
            expected.join(self._roster, list(CONNECTOME_KEYS), "anti"),
            allowMissingColumns=True,
        )

    @cached_property
    def _profiles(self) -> DataFrame:
        """Each study's sample sizes, design layout and preliminary ``status`` based on counts.

        ``centres`` holds one subject's numerical covariates. Centring on them leaves the slopes unchanged and prevents
        a covariate such as calendar year from being nearly collinear with the intercept.
        """
        subject_levels = self._roster.filter("excluded IS NULL").selectExpr(
            "study",
            "is_case",
            "amounts",
            "posexplode_outer(IF(reason IS NULL, levels, NULL)) AS (factor, level)",
        )
        level_stats = subject_levels.groupBy("study", "factor", "level").agg(
            *aliased_columns(
                n="count(*)",
                n_cases="count_if(is_case)",
                centres="min(amounts) FILTER (WHERE factor = 0)",
            )
        )
        level_window = over(["study"], ["factor", "level"])
        ranked_levels = level_stats.select(
            "*",
            *aliased_columns(
                position=f"row_number() {level_window}",
                has_term=f"lag(factor) {level_window} = factor",
            ),
        )
        indicator_predicate = f"has_term AND position <= {MAX_DENSE_TERMS} + factor + 2"
        factor_stats = ranked_levels.groupBy("study", "factor").agg(
            *aliased_columns(
                n="sum(n)",
                n_cases="sum(n_cases)",
                centres="min(centres)",
                n_levels="count(level)",
            ),
            *aliased_columns(
                indicators=f"collect_list(struct(factor, level)) FILTER (WHERE {indicator_predicate})"
            ),
        )
        study_stats = factor_stats.groupBy("study").agg(
            *aliased_columns(
                n_cohort="sum(n) FILTER (WHERE coalesce(factor, 0) = 0)",
                n_cases="sum(n_cases) FILTER (WHERE factor = 0)",
                n_controls="sum(n - n_cases) FILTER (WHERE factor = 0)",
                centres="min(centres)",
                n_indicators="sum(greatest(n_levels - 1, 0))",
                most_levels="max(n_levels)",
                indicators="sort_array(flatten(collect_list(indicators)))",
            )
        )
        status_sql = """CASE WHEN refusal IS NOT NULL THEN refusal
            WHEN n_cohort = 0 THEN 'empty_cohort'
            WHEN n_cases = 0 OR n_controls = 0 THEN 'missing_group'
            WHEN most_levels + 1 >= n_cases + n_controls THEN 'not_estimable'
            ELSE 'ok' END"""
        profiles = self._checked.join(study_stats, "study", "left").fillna(
            0, ["n_cohort", "n_cases", "n_controls"]
        )
        size_columns = aliased_columns(
            n_terms="2 + size(number_names) + n_indicators",
            is_dense=f"n_terms <= {MAX_DENSE_TERMS}",
            n_edges=count_edges(self.archive.atlases.n_rois()),
        )
        return materialize(
            profiles.select("*", *aliased_columns(status=status_sql), *size_columns)
        )

    @cached_property
    def _sizes(self) -> Row:
        """Size statistics across all valid studies, used for query planning."""
        return (
            self._profiles.filter("status = 'ok'")
            .selectExpr(
                "coalesce(max(n_terms) FILTER (WHERE is_dense), 2) AS width",
                "max(2 + size(number_names)) FILTER (WHERE NOT is_dense) AS absorbed_width",
                "coalesce(max(size(number_names) + size(factor_names)), 0) AS most_covariates",
                "coalesce(sum(n_cases + n_controls), 0) AS n_rows",
                "coalesce(max(n_cases + n_controls), 0) AS most_subjects",
                "coalesce(max(n_edges), 0) AS most_edges",
                "coalesce(sum(2 * octet_length(to_json(struct(study, centres, indicators)))), 0) AS layout_bytes",
            )
            .first()
        )

    def _sample(self, dense: bool) -> DataFrame:
        """Return the included subjects of valid studies with either dense or wide designs, joined to the design layout."""
        layouts = self._profiles.filter(f"status = 'ok' AND is_dense = {dense}")
        layouts = with_join_hint(
            layouts.select("study", "centres", "indicators"), self._sizes.layout_bytes
        )
        centred_sql = (
            "zip_with(amounts, centres, (amount, centre) -> amount - centre) AS centred"
        )
        return (
            self._roster.filter("reason IS NULL")
            .join(layouts, "study")
            .selectExpr("*", centred_sql)
        )

    @cached_property
    def _dense(self) -> Design:
        """The dense designs. Terms are indexed per study and zero-padded to the maximum width before the case indicator."""
        width = self._sizes.width
        design_row_sql = f"""concat(array(1d), centred, transform(indicators, term -> double(levels[term.factor] = term.level)),
            array_repeat(0d, {width - 2} - size(centres) - size(indicators)), array(double(is_case)))"""
        rows = self._sample(dense=True).select(
            *_MEMBER_COLUMNS, *aliased_columns(x=design_row_sql)
        )
        return Design(rows, Encoding.unnamed(width), self._sizes.n_rows)

    @cached_property
    def _dense_models(self) -> DataFrame:
        return solve_designs(
            compute_gram_matrix(self._dense, _FAMILY_KEYS),
            self._dense.width,
            _FAMILY_KEYS,
        ).filter(IS_ESTIMABLE_SQL)

    @cached_property
    def _absorbed(self) -> AbsorbedDesign:
        """The wide designs. Only numerical covariates become terms; factor levels, such as family IDs, are hashed."""
        width = self._sizes.absorbed_width
        design_row_sql = f"concat(array(1d), centred, array_repeat(0d, {width - 2} - size(centres)), array(double(is_case)))"
        hashed_levels_sql = (
            "transform(levels, (level, factor) -> xxhash64(study, factor, level))"
        )
        rows = self._sample(dense=False).select(
            *_MEMBER_COLUMNS,
            *aliased_columns(x=design_row_sql, levels=hashed_levels_sql),
        )
        return AbsorbedDesign(
            Design(rows, Encoding.unnamed(width), self._sizes.n_rows), _FAMILY_KEYS
        )

    def outcome_table(self) -> DataFrame:
        """Return each ``study`` with its ``StudyOutcome`` fields, without averaging or fitting any edges."""
        term_mask_sql = "transform(whitener, (line, k) -> line[k] > 0) AS kept"
        models = self._dense_models.selectExpr(
            "study", "n_subjects - rank AS df", term_mask_sql
        )
        if self._sizes.absorbed_width:
            absorbed_models = (
                self._absorbed.solve()
                .filter(IS_ESTIMABLE_SQL)
                .selectExpr("study", "n_subjects - rank AS df")
            )
            models = models.unionByName(absorbed_models, allowMissingColumns=True)
        indicator_names_sql = "transform(indicators, term -> factor_names[term.factor] || '=' || term.level)"
        terms_sql = f"""IF(kept IS NULL, concat(array('intercept'), number_names, transform(factor_names, f -> f || '=*')),
            filter(concat(array('intercept'), number_names, {indicator_names_sql}), (term, k) -> kept[k]))"""
        return self._profiles.join(
            self.studies.lookup(models), "study", "left"
        ).selectExpr(
            "study",
            "IF(status = 'ok' AND df IS NULL, 'not_estimable', status) AS status",
            *(
                f"IF(refusal IS NULL, {count}, NULL) AS {count}"
                for count in ("n_cohort", "n_cases", "n_controls")
            ),
            "IF(df IS NULL, NULL, n_edges) AS n_edges",
            "df",
            f"IF(df IS NULL, NULL, array_append({terms_sql}, 'case')) AS terms",
        )

    def outcomes(self) -> dict[Study, StudyOutcome]:
        """Collect the outcomes to the driver. The studies must have been given as a list."""
        rows = collect_bounded(
            self.outcome_table(), len(self.studies.listed), "studies"
        )
        return {
            self.studies.listed[row.study]: StudyOutcome(*row[1:])
            for row in sorted(rows, key=lambda row: row.study)
        }

    def run(self) -> tuple[dict[Study, StudyOutcome], DataFrame]:
        """Run the batch and return the ``outcomes`` and the materialized results."""
        results = self.results()
        outcomes, materialized_results = run_concurrently(
            results.sparkSession, self.outcomes, partial(materialize, results)
        )
        return outcomes, materialized_results

    def edge_moments(self) -> Moments:
        """Compute the dense designs' moments per study and edge in a single pass over their subjects' matrix cells."""
        sizes, design = self._sizes, self._dense
        strips = sum_member_strips(
            self.matrices, design.rows, sizes.n_rows, 32 + 8 * design.width
        )
        observations = explode_strips(
            repartition_small_groups(
                strips, ["study", "first_edge"], sizes.most_subjects
            )
        )
        return compute_moments(design, observations, ["edge_index"], _FAMILY_KEYS)

    def _absorbed_fits(self) -> DataFrame:
        estimable_studies = self.studies.lookup(
            self._absorbed.solve().filter(IS_ESTIMABLE_SQL).select("study")
        )
        sizes, design = self._sizes, self._absorbed.design
        members = design.rows.join(estimable_studies, "study", "semi")
        strips = materialize(
            sum_member_strips(
                self.matrices, members, sizes.n_rows, 96 + 16 * sizes.most_covariates
            )
        )
        moments = compute_moments(
            design, explode_strips(strips), ["edge_index"], _FAMILY_KEYS
        ).materialized()
        values = strips.selectExpr(
            "study", "levels", "bigint(first_edge) AS strip", f"{MEANS_EXPR} AS values"
        )
        offset_sql = f"int(edge_index % {STRIP_WIDTH})"
        return self._absorbed.absorb(
            moments, values, f"edge_index - {offset_sql}", offset_sql
        ).fit()

    def results(self) -> DataFrame:
        """Return FDR-corrected results, with one row per estimable study and atlas edge."""
        sizes = self._sizes
        spark = self._dense.rows.sparkSession
        columns = [
            *_FAMILY_KEYS,
            "edge_index",
            "n_subjects",
            "n_cases",
            "n_controls",
            "df",
            *EFFECT_COLUMNS,
        ]
        moments, models = run_concurrently(
            spark,
            lambda: self.edge_moments().materialized(),
            lambda: self._dense_models,
        )
        tests = fit_edges(moments, models).filter(IS_ESTIMABLE_SQL).select(columns)
        if sizes.absorbed_width:
            tests = tests.union(self._absorbed_fits().select(columns))
        if sizes.most_edges > ranking.MAX_GROUP_ROWS:
            tests = materialize(tests)
        corrected = add_qvalues(
            tests, ["edge_index"], ["study"], largest_family=sizes.most_edges
        )
        return self.archive.atlases.locate(corrected)
