"""Parsing helpers for TSV content and atlas files."""

import math
import re
from itertools import combinations

import pyarrow.parquet as pq
from pandas._libs.parsers import STR_NA_VALUES

DECIMAL_PATTERN = re.compile(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", re.ASCII)


def read_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def text(cell):
    return None if cell is None or cell in STR_NA_VALUES else cell


def parse_number(cell):
    return (
        float(cell)
        if cell is not None
        and DECIMAL_PATTERN.fullmatch(cell)
        and math.isfinite(float(cell))
        else None
    )


def table(content):
    return [line.split("\t") for line in re.split("\r?\n", content) if line]


def read_atlases(data_dir):
    """Return a mapping from atlas name to its regions, in file order."""

    def parse_region(fields):
        _, label, network, x, y, z = (fields + [None] * 6)[:6]
        return {
            "label": label or None,
            "network": text(network),
            "x": parse_number(x),
            "y": parse_number(y),
            "z": parse_number(z),
        }

    return {
        row["atlas"]: [*map(parse_region, table(row["content"]))]
        for row in read_rows(data_dir, "atlas_files")
    }


def list_edges(regions):
    return list(combinations(range(len(regions)), 2))
