"""Incremental models: build everything on an empty target, later rebuild only the periods that new rows can touch.

``refresh_from_boundary`` reprocesses the latest stored period and everything after
it, so rows that arrived later on the boundary day are not lost.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F


def _is_empty(target: DataFrame | None) -> bool:
    return target is None or target.isEmpty()


def refresh_from_boundary(target: DataFrame | None, source: DataFrame,
                          build: Callable[[DataFrame], DataFrame], period: Column,
                          target_period: str) -> DataFrame:
    """Rebuild the latest stored period and all later ones; keep earlier periods."""
    if _is_empty(target):
        return build(source)
    boundary = target.agg(F.max(target_period)).first()[0]
    rebuilt = build(source.where(period >= F.lit(boundary)))
    return target.where(F.col(target_period) < F.lit(boundary)).unionByName(rebuilt)
