"""Edge indexing: edges are the entries of a matrix's strict upper triangle, indexed from 0 in row-major order."""

EDGE_KEY = ("roi_i", "roi_j")


def count_edges(n_rois: str) -> str:
    """Return the number of edges among ``n_rois`` regions."""
    return f"(bigint({n_rois}) * ({n_rois} - 1) DIV 2)"


def edge_index(roi_i: str, roi_j: str, n_rois: str) -> str:
    """Return the index of the edge between two regions. Requires ``roi_i < roi_j``."""
    return f"(bigint({roi_i}) * (2L * {n_rois} - {roi_i} - 1) DIV 2 + {roi_j} - {roi_i} - 1)"


def edge_index_to_rois(index: str, n_rois: str) -> dict[str, str]:
    """Invert ``edge_index`` in closed form. Select both expressions together, as ``roi_j`` references ``roi_i``."""
    linear_coef = f"(2d * {n_rois} - 1)"
    return {
        "roi_i": f"int(({linear_coef} - sqrt({linear_coef} * {linear_coef} - 8d * {index})) / 2)",
        "roi_j": f"int({index} - {edge_index('roi_i', '0', n_rois)})",
    }
