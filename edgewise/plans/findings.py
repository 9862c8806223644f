"""Jobs that FDR-correct, label, rank and export per-edge statistics submitted by external studies."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from edgewise.functions.sql import aliased_columns
from edgewise.functions.triangle import EDGE_KEY
from edgewise.operators.fdr import (
    add_qvalues,
    add_qvalues_in_slices,
    find_cutoffs,
    is_significant,
)
from edgewise.operators.findings import (
    FAMILY_KEY,
    Submissions,
    clean_tests,
    meta_analyze_studies,
    count_by_network_pair,
    measure_inflation,
    roll_up_to_regions,
    select_top_edges,
)
from edgewise.operators.graphs import describe_components
from edgewise.operators.squares import to_matrix_rows
from edgewise.runtime import (
    with_join_hint,
    run_concurrently,
    materialize,
    resolve_output_folder,
)
from edgewise.sinks.result_files import (
    STATISTICS,
    read_edge_tables,
    read_matrix_files,
    write_edge_tables,
    write_result_files,
)
from edgewise.sinks.tables import write_table, write_tables
from edgewise.sinks.text_files import Destination
from edgewise.sources.atlas import Atlases
from edgewise.sources.tables import read_table

_FILE_NAME_EXPR = "concat('study-', study_id, '_atlas-', url_encode(atlas))"
_FAMILY_KEY_EXPRS = {
    "study_id": "bigint(regexp_extract(name, '^study-(-?[0-9]+)_'))",
    "atlas": "url_decode(regexp_extract(name, '_atlas-(.*)'))",
}


def _load_submissions(spark: SparkSession, data_dir: str) -> Submissions:
    atlases = Atlases.from_files(read_table(spark, data_dir, "atlas_files"))
    return Submissions(read_table(spark, data_dir, "edge_tests"), atlases)


def summarize_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write labelled, FDR-corrected results to ``edges``, and excluded families with reasons to ``set_aside``."""
    submissions = _load_submissions(spark, data_dir)
    labelled = submissions.atlases.label_edges(submissions.corrected())
    edges, _ = write_tables(
        spark,
        resolve_output_folder(spark, output_dir, "results"),
        edges=labelled.select(
            *FAMILY_KEY, "edge_index", *EDGE_KEY, "label_i", "label_j", *STATISTICS
        ),
        set_aside=submissions.left_out(),
    )
    return edges


def _export_complete_families(
    spark: SparkSession,
    submissions: Submissions,
    folder: str,
    write_fn: Callable[..., None],
) -> DataFrame:
    """Export families that cover every edge of their atlas, report the rest, and return the exported file names."""
    results = materialize(
        submissions.corrected(["complete"]).select(
            "*", *aliased_columns(name=_FILE_NAME_EXPR)
        )
    )
    write_report = partial(
        write_table,
        submissions.left_out(["complete"]),
        f"{folder}/reports",
        "not_exported",
    )
    names = results.filter("edge_index = 0").select("name")
    _, n_names = run_concurrently(
        spark, partial(write_fn, results, reports=[write_report]), names.count
    )
    return with_join_hint(names, 96 * n_names)


def write_result_matrices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each complete family as an edge table and four labelled matrices, and read the matrices back."""
    submissions = _load_submissions(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "export")
    write_fn = partial(
        write_result_files,
        atlases=submissions.atlases,
        destination=Destination(folder, "matrices"),
    )
    file_names = _export_complete_families(spark, submissions, folder, write_fn)
    cells = read_matrix_files(spark, folder, file_names)
    return cells.select(
        *aliased_columns(**_FAMILY_KEY_EXPRS),
        "row_roi",
        "col_roi",
        "row_label",
        "col_label",
        *STATISTICS,
    )


def write_edge_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export only the edge table for each complete family, and read the tables back."""
    folder = resolve_output_folder(spark, output_dir, "export")
    write_fn = partial(
        write_edge_tables, destination=Destination(folder, "edge_tables")
    )
    file_names = _export_complete_families(
        spark, _load_submissions(spark, data_dir), folder, write_fn
    )
    return read_edge_tables(spark, folder, file_names).select(
        *aliased_columns(**_FAMILY_KEY_EXPRS), "edge_index", *STATISTICS
    )


def result_matrices(
    spark: SparkSession, data_dir: str, diagonal: float | None = 0.0
) -> DataFrame:
    """Return each complete family's four symmetric matrices as array columns, with one labelled row per region."""
    submissions = _load_submissions(spark, data_dir)
    matrix_rows = to_matrix_rows(
        submissions.corrected(["complete"]), FAMILY_KEY, STATISTICS, diagonal
    )
    return submissions.atlases.label_regions(matrix_rows).select(
        *FAMILY_KEY, "roi", "label", *STATISTICS
    )


def fdr_across_studies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each test's q-value both within its family and pooled across all studies."""
    tests = clean_tests(read_table(spark, data_dir, "edge_tests")).select(
        *FAMILY_KEY, "edge_index", "pvals"
    )
    family_qvalues = add_qvalues(tests, ["edge_index"], FAMILY_KEY)
    return add_qvalues_in_slices(
        family_qvalues, [*FAMILY_KEY, "edge_index"], name="qval_pooled"
    ).select(*FAMILY_KEY, "edge_index", "pvals", "qval", "qval_pooled")


def approx_fdr_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a conservative FDR cutoff for families of any size, without computing every q-value."""
    return find_cutoffs(
        clean_tests(read_table(spark, data_dir, "edge_tests")), FAMILY_KEY
    )


def top_edges(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` most significant edges in each family, with region labels."""
    submissions = _load_submissions(spark, data_dir)
    ranked = submissions.atlases.label_edges(
        select_top_edges(submissions.corrected(), top_n)
    )
    return ranked.select(
        *FAMILY_KEY,
        "place",
        "edge_index",
        "label_i",
        "label_j",
        "stand_betas",
        "pvals",
        "qval",
    )


def region_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each family's results by region to show where group differences are concentrated."""
    submissions = _load_submissions(spark, data_dir)
    regions = submissions.atlases.label_regions(
        roll_up_to_regions(submissions.corrected())
    )
    return regions.select(
        *FAMILY_KEY,
        "roi",
        "label",
        "n_tested",
        "n_higher",
        "n_lower",
        "mean_abs_effect",
    )


def significant_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each family's significant edges into connected components."""
    submissions = _load_submissions(spark, data_dir)
    significant = materialize(
        submissions.corrected().filter(is_significant()).select(*FAMILY_KEY, *EDGE_KEY)
    )
    return describe_components(significant, FAMILY_KEY, submissions.largest_family)


def network_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the enrichment of significant edges per family and network pair, relative to the pair's size."""
    submissions = _load_submissions(spark, data_dir)
    return count_by_network_pair(submissions.corrected(), submissions.atlases)


def pvalue_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each family's p-value inflation relative to the null, which can indicate motion or site bias."""
    return measure_inflation(clean_tests(read_table(spark, data_dir, "edge_tests")))


def cross_study_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meta-analyze each edge across all studies that use its atlas, with FDR correction per atlas."""
    submissions = _load_submissions(spark, data_dir)
    combined = add_qvalues(
        materialize(meta_analyze_studies(submissions.corrected())),
        ["edge_index"],
        ["atlas"],
    )
    return submissions.atlases.label_edges(combined).select(
        *("atlas", "edge_index", "label_i", "label_j"),
        *("n_tested", "n_higher", "n_lower", "mean_effect", "pvals", "qval"),
    )
