"""Parse atlas label files, which map matrix rows and columns to regions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from edgewise.functions.cells import split_tsv_line, lines, parse_number, text
from edgewise.functions.sql import literal, literal_array, aliased_columns
from edgewise.functions.triangle import edge_index_to_rois
from edgewise.runtime import with_join_hint, collect_bounded

MAX_ATLASES = 10_000


def parse_regions(atlas_files: DataFrame) -> DataFrame:
    """Return one row per atlas and region. ``roi`` is the line index; the region code in the file is ignored."""
    numbered_lines = atlas_files.selectExpr(
        "atlas", f"{lines('content')} AS lines"
    ).selectExpr(
        "atlas",
        "size(lines) AS n_rois",
        f"posexplode(transform(lines, l -> {split_tsv_line('l')})) AS (roi, cells)",
    )
    return numbered_lines.select(
        "atlas",
        "roi",
        *aliased_columns(
            label="nullif(get(cells, 1), '')",
            network=text("get(cells, 2)"),
            x=parse_number("get(cells, 3)"),
            y=parse_number("get(cells, 4)"),
            z=parse_number("get(cells, 5)"),
        ),
        "n_rois",
    )


@dataclass(frozen=True)
class Atlases:
    """Atlas metadata: regions as a DataFrame, and region counts for use in SQL expressions."""

    files: DataFrame
    sizes: dict[str, int]
    n_bytes: int

    @classmethod
    def from_files(cls, atlas_files: DataFrame) -> "Atlases":
        """Build from an ``atlas, content`` table, computing region counts and an estimated size in bytes."""
        atlas_sizes = atlas_files.selectExpr(
            "atlas",
            f"size({lines('content')}) AS n_rois",
            "octet_length(content) AS n_bytes",
        )
        rows = collect_bounded(atlas_sizes, MAX_ATLASES, "atlases")
        n_bytes = sum(row.n_bytes + (64 + len(row.atlas)) * row.n_rois for row in rows)
        return cls(atlas_files, {row.atlas: row.n_rois for row in rows}, n_bytes)

    def regions(self) -> DataFrame:
        """Return the regions of all atlases."""
        return parse_regions(self.files)

    def n_rois(self, atlas_expr: str = "atlas") -> str:
        """Return a SQL expression for an atlas's region count, which is null for an unknown atlas.

        Most files share one atlas, so an inline map lookup avoids a heavily skewed join.
        """
        size_map_expr = f"map_from_arrays({literal_array(self.sizes)}, {literal_array(self.sizes.values(), 'int')})"
        return f"try_element_at({size_map_expr}, {atlas_expr})"

    def n_edges(self, atlas: str) -> int:
        """Return the number of edges in the given atlas, or 0 if it is unknown."""
        n_rois = self.sizes.get(atlas, 0)
        return n_rois * (n_rois - 1) // 2

    def edges(self, atlas: str) -> DataFrame:
        """Return ``atlas, edge_index, roi_i, roi_j`` for every edge of the given atlas."""
        edge_indices = self.files.sparkSession.range(self.n_edges(atlas))
        return self.locate(
            edge_indices.selectExpr(f"{literal(atlas)} AS atlas", "id AS edge_index")
        )

    def locate(self, edges: DataFrame) -> DataFrame:
        """Add ``roi_i`` and ``roi_j`` to rows with an ``atlas`` and an ``edge_index``."""
        return edges.select(
            "*", *aliased_columns(**edge_index_to_rois("edge_index", self.n_rois()))
        )

    def describe(self, edges: DataFrame, **properties: str) -> DataFrame:
        """Join the region properties of both endpoints onto each edge, as ``<name>_i`` and ``<name>_j``."""
        regions = self.regions().select("atlas", "roi", *aliased_columns(**properties))
        for endpoint in ("i", "j"):
            endpoint_regions = regions.toDF(
                "atlas", *(f"{name}_{endpoint}" for name in ("roi", *properties))
            )
            edges = edges.join(
                with_join_hint(endpoint_regions, self.n_bytes),
                ["atlas", f"roi_{endpoint}"],
                "left",
            )
        return edges

    def label_edges(self, edges: DataFrame) -> DataFrame:
        """Add ``label_i`` and ``label_j``."""
        return self.describe(edges, label="label")

    def label_regions(self, df: DataFrame) -> DataFrame:
        """Add ``label`` to rows with an ``atlas`` and a ``roi``."""
        labels = with_join_hint(
            self.regions().select("atlas", "roi", "label"), self.n_bytes
        )
        return df.join(labels, ["atlas", "roi"], "left")
