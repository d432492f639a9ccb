"""Geospatial expressions for coordinates in degrees."""

from __future__ import annotations

from typing import NamedTuple

from loanloom.functions.numeric import clip, finite
from loanloom.functions.sql import literal

EARTH_RADIUS_KM = 6371.0


class BoundingBox(NamedTuple):
    """A geographic bounding box with inclusive bounds."""

    west: float
    east: float
    south: float
    north: float

    def contains(self, longitude: str, latitude: str) -> str:
        """Return a point-in-box predicate. Null and non-finite coordinates never match."""
        west, east, south, north = (literal(float(bound)) for bound in self)
        return f"{longitude} BETWEEN {west} AND {east} AND {latitude} BETWEEN {south} AND {north}"


def haversine_distance(
    start: tuple[str, str], end: tuple[str, str], radius: float = EARTH_RADIUS_KM
) -> str:
    """Return the haversine distance between (latitude, longitude) points, in the radius's unit."""
    lat_a, long_a, lat_b, long_b = (
        f"radians({finite(angle)})" for angle in (*start, *end)
    )
    haversine = f"({_haversine_term(lat_a, lat_b)} + cos({lat_a}) * cos({lat_b}) * {_haversine_term(long_a, long_b)})"
    return f"({literal(2.0 * radius)} * asin(sqrt({clip(haversine, '0D', '1D')})))"


def _haversine_term(start_angle: str, end_angle: str) -> str:
    return f"pow(sin(({end_angle} - {start_angle}) / 2), 2)"
