"""Planar shapes. Coordinates are in metres, and boundaries are inclusive."""

from __future__ import annotations

import math
from dataclasses import astuple, dataclass


def check_radius(radius: float) -> float:
    """Return `radius` as a float, or raise ValueError if it is negative or not finite."""
    if not math.isfinite(radius) or radius < 0:
        raise ValueError(f"radius must be a finite number of at least 0, got {radius}")
    return float(radius)


@dataclass(frozen=True)
class Rectangle:
    min_lon: float
    min_lat: float
    max_lon: float
    max_lat: float

    def __post_init__(self) -> None:
        if not all(map(math.isfinite, astuple(self))):
            raise ValueError(f"bounds must be finite: {self}")
        if self.min_lon > self.max_lon or self.min_lat > self.max_lat:
            raise ValueError(f"the low corner lies beyond the high corner: {self}")

    @property
    def mid_lon(self) -> float:
        return (self.min_lon + self.max_lon) / 2

    @property
    def mid_lat(self) -> float:
        return (self.min_lat + self.max_lat) / 2

    def quadrants(self) -> dict[str, Rectangle]:
        """Return the four quadrants (top/bottom, left/right). Adjacent quadrants share a boundary."""
        return {
            "TL": Rectangle(self.min_lon, self.mid_lat, self.mid_lon, self.max_lat),
            "TR": Rectangle(self.mid_lon, self.mid_lat, self.max_lon, self.max_lat),
            "BL": Rectangle(self.min_lon, self.min_lat, self.mid_lon, self.mid_lat),
            "BR": Rectangle(self.mid_lon, self.min_lat, self.max_lon, self.mid_lat),
        }


@dataclass(frozen=True)
class Circle:
    lon: float
    lat: float
    radius: float

    def __post_init__(self) -> None:
        check_radius(self.radius)
        if not (math.isfinite(self.lon) and math.isfinite(self.lat)):
            raise ValueError(f"the centre must be finite: {self}")

    def bounds(self) -> Rectangle:
        """Return a bounding box containing every point that passes the distance test."""
        padded_radius = with_rounding_margin(self.radius)
        return Rectangle(
            self.lon - padded_radius,
            self.lat - padded_radius,
            self.lon + padded_radius,
            self.lat + padded_radius,
        )


def with_rounding_margin(radius: float) -> float:
    """Pad `radius` against floating-point error, for coarse filters that precede the exact distance test."""
    return radius * (1 + 1e-9) + 1e-9
