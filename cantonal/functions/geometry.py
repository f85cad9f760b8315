"""Geometry expressions over GeoJSON coordinate arrays kept as JSON text.

A Polygon's coordinates are ``[[[lon, lat], ...], ...]`` (rings of positions); a MultiPolygon's
add one more level. Both parse into nested arrays of doubles and flatten to positions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POLYGON = "array<array<array<double>>>"
MULTIPOLYGON = "array<array<array<array<double>>>>"


def positions(geometry_type: Column, coordinates: Column) -> Column:
    """All positions of a Polygon or MultiPolygon as array<array<double>>; null for other types."""
    polygon = F.flatten(F.from_json(coordinates, POLYGON))
    multi = F.flatten(F.flatten(F.from_json(coordinates, MULTIPOLYGON)))
    return (
        F.when(geometry_type == "Polygon", polygon)
        .when(geometry_type == "MultiPolygon", multi)
    )


def bounding_box(geometry_type: Column, coordinates: Column) -> dict[str, Column]:
    """``min_lon, min_lat, max_lon, max_lat`` over all positions; null when there are none."""
    pts = positions(geometry_type, coordinates)
    lons = F.filter(F.transform(pts, lambda p: F.element_at(p, 1)), lambda x: x.isNotNull())
    lats = F.filter(F.transform(pts, lambda p: F.element_at(p, 2)), lambda x: x.isNotNull())
    return {
        "min_lon": F.array_min(lons),
        "min_lat": F.array_min(lats),
        "max_lon": F.array_max(lons),
        "max_lat": F.array_max(lats),
    }


def overlaps(box: dict[str, Column], west: float, south: float, east: float, north: float) -> Column:
    """Bounding box overlaps the viewport, touching edges included."""
    return (
        (box["min_lon"] <= F.lit(east))
        & (box["max_lon"] >= F.lit(west))
        & (box["min_lat"] <= F.lit(north))
        & (box["max_lat"] >= F.lit(south))
    )
