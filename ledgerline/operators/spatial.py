"""Spatial tables: attribute columns plus one WKB geometry column.

A DataFrame is spatial when one of its binary fields carries the
metadata ``{"spatial": "wkb"}``. The tag survives joins, projections and
Parquet round trips, so it travels with the geometry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from ledgerline.operators.columns import col

SPATIAL_KEY = "spatial"
SPATIAL_VALUE = "wkb"


class NotSpatialError(TypeError):
    """Raised when an operation that needs a geometry column gets a plain table."""


def tag_geometry(df: DataFrame, name: str = "geometry") -> DataFrame:
    """Mark ``name`` as the geometry column of ``df``."""
    if name not in df.columns:
        raise NotSpatialError(f"no column {name!r} to tag as geometry; columns are {df.columns}")
    return df.withMetadata(name, {**df.schema[name].metadata, SPATIAL_KEY: SPATIAL_VALUE})


def geometry_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if f.metadata.get(SPATIAL_KEY) == SPATIAL_VALUE]


def geometry_column(df: DataFrame) -> str:
    found = geometry_columns(df)
    if not found:
        raise NotSpatialError(
            "expected a spatial table (a binary column tagged as geometry); "
            f"got a plain table with columns {df.columns}"
        )
    return found[0]


def is_spatial(df: DataFrame) -> bool:
    return bool(geometry_columns(df))


def strip_geometry(df: DataFrame, *columns: str) -> DataFrame:
    """Keep the named attribute columns (all when none given) and drop the geometry.

    Refuses a table without a tagged geometry column, so a crosswalk is
    always built from a real boundary layer.
    """
    geom = geometry_column(df)
    keep = list(columns) if columns else [c for c in df.columns if c != geom]
    return df.select(*[col(c) for c in keep if c != geom])


def keep_geometry(df: DataFrame, name: str = "geometry") -> DataFrame:
    """Re-tag ``name`` after a projection that may have dropped its metadata."""
    return tag_geometry(df, name) if name in df.columns else df

