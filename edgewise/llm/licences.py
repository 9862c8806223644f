"""Detect licences by hashing canonicalized text.

Two texts are the same licence if they differ only in case, punctuation, layout, list numbering, copyright lines and
equivalent spellings. Normalizing these yields a canonical string, whose SHA-256 digest is the join key against known
licences. To find notices and headers embedded in other text, each document is split into units: the whole text, each
paragraph, each line, and each span of lines with the prefix and size of a known licence. A unit must match exactly,
so changing a single word makes it a different licence.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewise.llm import licence_catalogue
from edgewise.runtime import materialize, prefilter_by_keys

# Ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted", "proprietary")

# Maps spelling variants to their canonical form. Applied after spaces and punctuation are removed.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "utilis": "utiliz",
    "whilst": "while",
    "&": "and",
}

# Broadcast threshold in digests (about 20 MB). Larger catalogues use a shuffle join.
BROADCAST_DIGESTS = 200_000

ALL_RIGHTS_RESERVED = "allrightsreserved"
# Canonicalized phrases that indicate a grant of rights, even if the licence itself is not recognised.
_GRANT_PATTERN = "permissionisherebygranted|permissiontouse|redistributionanduse|licensedunder|spdxlicenseidentifier"

# (before, standard wording, after) for each place where a BSD licence may name its copyright holder.
COPYRIGHT_HOLDER_CONTEXTS = (
    ("neither the name of", "the copyright holder", "nor the names of"),
    (
        "software is provided by",
        "the copyright holders and contributors",
        "as is and any",
    ),
    (
        "in no event shall",
        "the copyright holder or contributors",
        "be liable for any direct",
    ),
)

# Licences of at least RUN_SIZE bytes can match multi-line spans, which are located by their first PREFIX_CHARS characters.
RUN_SIZE = 120
PREFIX_CHARS = 12
PREFIX_BUCKETS = 2**16

_LINE_START = r"(?md)^[^\p{L}\p{N}\n©]*+"
_YEAR = r"[\[<{]?(?:\d{4}|year|yyyy)"
# Matches a copyright statement up to the end of the line or a phrase that reserves or grants rights.
_COPYRIGHT = (
    rf"(?:copyright:? *(?:\(c\)|©|{_YEAR})|©|(?<=\()c\) *{_YEAR})"
    r".*?(?=all rights reserved|(?:licen[cs]ed|released|distributed) under|$)"
)
_LIST_NUMBER = r"(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)](?= )"
_SPDX_EXPRESSION = r"SPDX-License-Identifier:(.*)"
_SPDX_OPERATOR = r"(?i)\s(?:or|and|with\s+\S+)(?=\s|$)"


def canonicalize_lines(text: Column | str) -> Column:
    """Normalize text to lowercase letters, digits and line breaks, removing copyright lines and list numbers."""
    normalized = F.regexp_replace(
        F.lower(text), f"{_LINE_START}(?:{_COPYRIGHT}|{_LIST_NUMBER})", ""
    )
    normalized = F.regexp_replace(
        F.replace(normalized, F.lit(" ")), r"[^\p{L}\p{N}\n&]+", ""
    )
    for spelling, preferred in EQUIVALENT_SPELLINGS.items():
        normalized = F.replace(normalized, F.lit(spelling), F.lit(preferred))
    for before, holder, after in COPYRIGHT_HOLDER_CONTEXTS:
        holder_pattern = "(?s)" + f"{before}.{{1,150}}?{after}".replace(" ", r"\n*+")
        normalized = F.regexp_replace(
            normalized, holder_pattern, f"{before}{holder}{after}".replace(" ", "")
        )
    return F.replace(normalized, F.lit("copyright\nowner"), F.lit("copyright\nholder"))


def _join_canonical_lines(lines: Column) -> Column:
    """Canonical lines as one unit. "All rights reserved" is part of a copyright statement unless it is all there is."""
    joined = F.replace(lines, F.lit("\n"))
    return F.when(joined == ALL_RIGHTS_RESERVED, ALL_RIGHTS_RESERVED).otherwise(
        F.replace(joined, F.lit(ALL_RIGHTS_RESERVED))
    )


def _digest(canonical: Column | str) -> Column:
    return F.unhex(F.sha2(canonical, 256))


def digest_licences(catalogue: DataFrame) -> DataFrame:
    """Canonicalize and hash (licence, category, text) rows, returning (licence, category, size, digest, opening)."""
    lines_df = catalogue.dropna(subset="licence").withColumn(
        "lines", canonicalize_lines("text")
    )
    canonical_df = lines_df.select(
        "licence", "category", _join_canonical_lines(F.col("lines")).alias("form")
    )
    size = F.octet_length("form").alias("size")
    prefix = F.substring("form", 1, PREFIX_CHARS).alias("opening")
    return canonical_df.select(
        "licence", "category", size, _digest("form").alias("digest"), prefix
    )


def load_builtin_digests(spark: SparkSession) -> DataFrame:
    """Return digests of the built-in long licences, short licences and notices, in the ``digest_licences`` schema."""
    schema = "licence string, category string, text string"
    names_df = spark.createDataFrame(licence_catalogue.list_licence_names(), schema)
    notices_df = names_df.select(
        "*", F.explode(F.lit(licence_catalogue.list_notice_prefixes())).alias("opening")
    )
    notices_df = notices_df.select(
        "licence", "category", F.concat_ws(" ", "opening", "text").alias("text")
    )
    short_df = digest_licences(
        notices_df.union(
            spark.createDataFrame(licence_catalogue.list_full_texts(), schema)
        )
    )
    long_rows = [
        (*entry, licence_catalogue.get_licence_title(entry[0]))
        for entry in licence_catalogue.LONG_LICENCE_DIGESTS
    ]
    long_df = spark.createDataFrame(
        long_rows, "licence string, category string, size int, hex string, title string"
    )
    prefix = F.substring(canonicalize_lines("title"), 1, PREFIX_CHARS)
    return short_df.union(long_df.withColumns({"hex": F.unhex("hex"), "title": prefix}))


def _extract_spdx_notices(text: str) -> Column:
    """Split SPDX expressions such as ``MIT OR Apache-2.0`` into one notice per licence, dropping ``WITH`` exceptions."""
    expressions = F.regexp_extract_all(text, F.lit(_SPDX_EXPRESSION))
    names = F.flatten(
        F.transform(expressions, lambda expression: F.split(expression, _SPDX_OPERATOR))
    )
    return F.transform(
        names,
        lambda name: canonicalize_lines(
            F.concat(F.lit("SPDX-License-Identifier:"), name)
        ),
    )


def _prefix_bucket(text: Column) -> Column:
    return F.pmod(F.xxhash64(F.substring(text, 1, PREFIX_CHARS)), F.lit(PREFIX_BUCKETS))


def _units(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Explode documents into one (id, lines, position, form) row per unit.

    Position 0 is the whole text, followed by its ``lines``, then its paragraphs and SPDX notices.
    """
    # Use explode rather than a plain projection so that Spark does not re-evaluate the expression for each reference.
    canonical = F.explode(F.array(canonicalize_lines(text_column))).alias("text")
    texts_df = docs.select(
        F.col(id_column).alias("id"),
        _extract_spdx_notices(text_column).alias("notices"),
        canonical,
    )
    texts_df = texts_df.withColumns(
        {
            "lines": F.array_remove(F.split("text", "\n"), ""),
            "whole": _join_canonical_lines(F.col("text")),
        }
    )
    paragraphs = F.when(
        F.contains("text", F.lit("\n\n")),
        F.transform(F.split("text", "\n\n+"), _join_canonical_lines),
    )
    texts_df = texts_df.withColumn(
        "forms",
        F.concat(
            F.array("whole"), "lines", F.coalesce(paragraphs, F.array()), "notices"
        ),
    )
    units_df = texts_df.select(
        "id", "lines", "whole", F.posexplode_outer("forms").alias("position", "form")
    )
    return units_df.filter(
        (F.col("form") != ALL_RIGHTS_RESERVED) | ~F.col("whole").rlike(_GRANT_PATTERN)
    ).drop("whole")


def _add_candidate_spans(units_df: DataFrame, digests_df: DataFrame) -> DataFrame:
    """Add spans of lines that start with a known licence's prefix and end at the line that reaches its size."""
    multiline_df = digests_df.filter(F.col("size") >= RUN_SIZE)
    sizes_df = materialize(
        multiline_df.groupBy("opening").agg(F.collect_set("size").alias("sizes"))
    )
    aggregates = (
        F.count("*"),
        F.max(F.array_max("sizes")),
        F.collect_set(_prefix_bucket(F.col("opening"))),
    )
    n_prefixes, max_size, prefix_buckets = sizes_df.agg(*aggregates).first()
    # Keep the join input small: attach the following lines only to the few lines that could start a licence.
    is_candidate = F.col("position").between(1, F.size("lines")) & _prefix_bucket(
        F.col("form")
    ).isin(prefix_buckets)
    prefix = F.when(is_candidate, F.substring("form", 1, PREFIX_CHARS)).alias("opening")
    following_lines = F.when(
        is_candidate, F.slice("lines", F.col("position"), max_size or 0)
    ).alias("following")
    candidates_df = units_df.select("id", "position", "form", prefix, following_lines)
    if n_prefixes <= BROADCAST_DIGESTS:
        candidates_df = candidates_df.join(
            sizes_df.hint("broadcast"), "opening", "left"
        )
    else:
        candidates_df = candidates_df.unionByName(
            candidates_df.join(sizes_df.hint("shuffle_hash"), "opening"),
            allowMissingColumns=True,
        )
    append_line_expr = f"IF(octet_length(run) < size, run || replace(line, '{ALL_RIGHTS_RESERVED}'), run)"
    spans_expr = f"transform(coalesce(sizes, array()), size -> aggregate(following, '', (run, line) -> {append_line_expr}))"
    return candidates_df.selectExpr(
        "id", "position", f"explode(array_append({spans_expr}, form)) AS form"
    )


def _match_digests(units_df: DataFrame, digests_df: DataFrame) -> DataFrame:
    """Join units to known licences on the digest of ``form``, adding ``licence`` and ``severity``."""
    severity = F.coalesce(
        F.array_position(F.lit(list(CATEGORIES)), F.col("category")), F.lit(0)
    ).cast("int")
    lookup_df = materialize(
        digests_df.select(
            "licence", severity.alias("severity"), "size", "digest"
        ).distinct()
    )
    n_digests, max_size = lookup_df.selectExpr(
        "count(*)", "coalesce(max(size), 0)"
    ).first()
    # Filter by size before hashing, since a unit can only match a licence of the same size.
    sized_df = units_df.withColumn("size", F.octet_length("form")).filter(
        F.col("size").between(1, max_size)
    )
    hashed_df = prefilter_by_keys(
        sized_df, lookup_df.select("size").distinct(), 8 * n_digests
    ).withColumn("digest", _digest("form"))
    return hashed_df.join(
        lookup_df.drop("size").hint(
            "broadcast" if n_digests <= BROADCAST_DIGESTS else "shuffle_hash"
        ),
        "digest",
    )


def scan_licences(
    docs: DataFrame,
    catalogue: DataFrame | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Detect licences and return one row per id with ``licence``, ``category``, ``licences`` and ``whole_text``.

    ``catalogue`` has columns (licence, category, text) and defaults to the built-in catalogue. ``licences`` is the
    sorted list of catalogue licences that match the whole text, a paragraph, a line or a span of lines, or that appear
    in an SPDX expression. ``licence`` is the most restrictive match, with ties broken by name. ``whole_text`` is true
    if the entire text is a licence, in which case any sample notices inside it are ignored. "All rights reserved" only
    matches if the text grants no licence, recognised or not.

    Null or empty text yields null, null, an empty list and false. Texts are never truncated. Rows that share an id,
    including a null id, are treated as one document. Other columns are ignored, and empty input returns an empty
    DataFrame.
    """
    digests_df = materialize(
        load_builtin_digests(docs.sparkSession)
        if catalogue is None
        else digest_licences(catalogue)
    )
    units_df = _add_candidate_spans(_units(docs, id_column, text_column), digests_df)
    match = F.struct((-F.col("severity")).alias("leniency"), "licence")
    grant_matches = F.collect_set(F.when(F.col("form") != ALL_RIGHTS_RESERVED, match))
    full_matches = F.collect_set(
        F.when((F.col("position") == 0) & (F.col("form") != ALL_RIGHTS_RESERVED), match)
    )
    matches = (
        F.when(F.size(full_matches) > 0, full_matches)
        .when(F.size(grant_matches) > 0, grant_matches)
        .otherwise(F.collect_set(match))
    )
    is_whole_text = F.min("position") == 0
    matches_df = (
        _match_digests(units_df, digests_df)
        .groupBy("id")
        .agg(matches.alias("found"), is_whole_text.alias("whole_text"))
    )
    ids_df = docs.select(F.col(id_column).alias("each_id")).distinct()
    most_restrictive = F.array_min("found")
    return ids_df.join(
        matches_df, F.col("each_id").eqNullSafe(F.col("id")), "left"
    ).select(
        F.col("each_id").alias(id_column),
        most_restrictive["licence"].alias("licence"),
        F.get(F.lit(list(CATEGORIES)), -most_restrictive["leniency"] - 1).alias(
            "category"
        ),
        F.coalesce(F.sort_array(F.array_distinct("found.licence")), F.array()).alias(
            "licences"
        ),
        F.coalesce("whole_text", F.lit(False)).alias("whole_text"),
    )
