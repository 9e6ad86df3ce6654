"""Brute-force reference implementations for results that have no reference SQL."""

import csv
import math
import re
from collections.abc import Iterable

from pyspark.sql import Row

from quakehouse.config import NULL_TOKENS
from quakehouse.schemas import EXPORT_FIELDS


def km(point_a: Row, point_b: Row) -> float:
    lat_a, lon_a, lat_b, lon_b = map(
        math.radians,
        (point_a.latitud, point_a.longitud, point_b.latitud, point_b.longitud),
    )
    sin_half_dlat = math.sin((lat_b - lat_a) / 2)
    sin_half_dlon = math.sin((lon_b - lon_a) / 2)
    return (
        2
        * 6371
        * math.asin(
            min(
                1,
                math.sqrt(
                    sin_half_dlat**2
                    + math.cos(lat_a) * math.cos(lat_b) * sin_half_dlon**2
                ),
            )
        )
    )


def connected_components(nodes: Iterable, edges: Iterable[tuple]) -> list[frozenset]:
    """Return the connected components of a graph."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            smaller, larger = sorted(
                (component_by_node[src], component_by_node[dst]), key=len
            )
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return [
        frozenset(component)
        for component in {
            id(component): component for component in component_by_node.values()
        }.values()
    ]


def split_lines(content: bytes) -> list[str]:
    lines = re.split("\r\n|\r|\n", content.decode("latin-1"))
    return lines if lines[-1] else lines[:-1]


def parse_export_rows(content: bytes) -> list[tuple]:
    """Parse each record of an export into its line number, ten fields and, if it has extra fields, the raw line."""
    lines = split_lines(content)
    parsed_lines = [next(csv.reader([line])) for line in lines]
    if (
        len(lines) < 5
        or tuple(name.strip().replace(" ", "_") for name in parsed_lines[4])
        != EXPORT_FIELDS
    ):
        return []
    rows = []
    for line_number, (line, fields) in enumerate(zip(lines, parsed_lines), start=1):
        if line_number > 5 and line.strip(" \t"):
            values = [
                None if value in NULL_TOKENS else value
                for value in (fields + [""] * 10)[:10]
            ]
            rows.append((line_number, *values, line if len(fields) > 10 else None))
    return rows
