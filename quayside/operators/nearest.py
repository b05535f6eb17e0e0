"""Exact geospatial nearest-neighbor search that avoids all-pairs comparisons in dense areas."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, isnull, least, lit, min_by, struct

from quayside.functions.expressions import record
from quayside.functions.geo import AXES, great_circle_km, to_cartesian
from quayside.functions.numbers import clamp, round_half_even
from quayside.operators.joins import salted_lookup_join, union_all
from quayside.operators.rows import dedup_first
from quayside.operators.skew import HotKeys
from quayside.storage import materialize

_SPLITS_PER_AXIS = 4
_COLOCATION_TOLERANCE_KM = 1e-9
_SENTINEL_SITE_ID = 2**63 - 1


def find_nearest_sites(
    origins_df: DataFrame,
    sites_df: DataFrame,
    max_km: float,
    max_sites_per_cell: int = 256,
) -> DataFrame:
    """Find the nearest site within ``max_km`` of each origin, omitting origins with no match.

    Both inputs have ``id``, ``latitude`` and ``longitude``; the result has ``id``, ``site_id`` and
    ``distance_km``. Distances are rounded to the nearest meter, and ties go to the smaller site id.

    Sites are indexed on a 3D grid, and each origin probes the eight surrounding cells. Cells with
    at most ``max_sites_per_cell`` sites are searched exhaustively. Denser cells are subdivided, and
    child cells that cannot improve on the origin's current best match are pruned. This bounds the
    number of candidate pairs per probe while keeping the result exact.
    """
    position = to_cartesian(col("latitude"), col("longitude"))
    cell_size = 2 * (max_km + 0.001)
    sites_df = _deduplicate_colocated_sites(
        sites_df.select(col("id").alias("site_id"), position.alias("site"))
    )
    sentinel_match = record(distance_km=float(max_km), site_id=_SENTINEL_SITE_ID)
    probes_df = origins_df.select(
        "id", position.alias("origin"), sentinel_match.alias("best")
    )
    probes_df = probes_df.withColumn(
        "cell", explode(_neighbor_cells("origin", cell_size))
    )
    match_dfs = []
    while True:
        sites_df = materialize(
            sites_df.withColumn("cell", _grid_cell("site", cell_size))
        )
        dense_cells_df = (
            sites_df.groupBy("cell")
            .count()
            .filter(col("count") > max_sites_per_cell)
            .select("cell")
        )
        hot_cells = HotKeys.of(probes_df, ["cell"])
        if dense_cells_df.isEmpty():
            match_dfs.append(_find_closer_sites(probes_df, sites_df, hot_cells))
            break
        flagged_cells_df = dense_cells_df.withColumn("is_crowded", lit(True))
        sites_df = salted_lookup_join(sites_df, flagged_cells_df, ["cell"], "site_id")
        match_dfs.append(
            _find_closer_sites(
                probes_df, sites_df.filter(isnull("is_crowded")), hot_cells
            )
        )

        cell_size /= _SPLITS_PER_AXIS
        sites_df = sites_df.filter("is_crowded").drop("is_crowded")
        state_df = materialize(
            _probe_child_cells(
                probes_df, _subdivide_cells(sites_df, cell_size), hot_cells
            )
        )
        match_dfs.append(
            state_df.filter("is_best").select("id", col("best").alias("match"))
        )
        probes_df = state_df.filter("is_open").drop("is_best", "is_open")
        if probes_df.isEmpty():
            break
    candidates_df = union_all(match_dfs).select(
        "id", "match.site_id", "match.distance_km"
    )
    return dedup_first(candidates_df, ["id"], "distance_km", "site_id")


def _grid_cell(point_col: str, cell_size: float) -> Column:
    return expr(_cell_sql(point_col, cell_size, (0, 0, 0)))


def _neighbor_cells(point_col: str, cell_size: float) -> Column:
    """Return the eight grid cells that cover everything within half a cell width of the point."""
    cells = (
        _cell_sql(point_col, cell_size, offsets)
        for offsets in product((-0.5, 0.5), repeat=len(AXES))
    )
    return expr(f"array({', '.join(cells)})")


def _cell_sql(point_col: str, cell_size: float, offsets: tuple[float, ...]) -> str:
    indexes = (
        f"floor({point_col}.{axis} / {cell_size!r}D + {offset}) AS {axis}"
        for axis, offset in zip(AXES, offsets)
    )
    return f"struct({', '.join(indexes)})"


def _min_id_site_aggs() -> list[Column]:
    """Return aggregates for the smallest site id in a group and that site's position."""
    position = struct(*(min_by(f"site.{axis}", "site_id").alias(axis) for axis in AXES))
    return [F.min("site_id").alias("site_id"), position.alias("site")]


def _deduplicate_colocated_sites(sites_df: DataFrame) -> DataFrame:
    """Keep the site with the smallest id at each location, since it always wins the tie-break."""
    by_location = sites_df.groupBy(
        _grid_cell("site", _COLOCATION_TOLERANCE_KM).alias("spot")
    )
    return by_location.agg(*_min_id_site_aggs()).drop("spot")


def _subdivide_cells(sites_df: DataFrame, cell_size: float) -> DataFrame:
    """Return one row per ``child`` cell, with its lowest-id site and its sites' bounding box."""
    return sites_df.groupBy("cell", _grid_cell("site", cell_size).alias("child")).agg(
        *_min_id_site_aggs(),
        struct(*(F.min(f"site.{axis}").alias(axis) for axis in AXES)).alias("low"),
        struct(*(F.max(f"site.{axis}").alias(axis) for axis in AXES)).alias("high"),
    )


def _build_match_struct(point_col: str) -> Column:
    """Build a (distance, site id) struct that sorts better matches first."""
    distance = round_half_even(great_circle_km(col("origin"), col(point_col)), 3)
    return struct(distance.alias("distance_km"), "site_id")


def _find_closer_sites(
    probes_df: DataFrame, sites_df: DataFrame, hot_cells: HotKeys
) -> DataFrame:
    """Return the sites in the probed cells that improve on the origin's current best match."""
    pairs_df = salted_lookup_join(
        probes_df, sites_df, ["cell"], "id", "inner", hot=hot_cells
    )
    return (
        pairs_df.withColumn("match", _build_match_struct("site"))
        .filter("match < best")
        .select("id", "match")
    )


def _probe_child_cells(
    probes_df: DataFrame, child_cells_df: DataFrame, hot_cells: HotKeys
) -> DataFrame:
    """Expand probes into child cells, flagging new best matches and cells left to search.

    A cell's lowest-id site is an actual candidate match. The closest point of the cell's bounding
    box, paired with that id, is a lower bound on any match in the cell.
    """
    origin = col("origin")
    bbox_min = col("low")
    bbox_max = col("high")
    closest_point = struct(
        *(
            clamp(origin[axis], bbox_min[axis], bbox_max[axis]).alias(axis)
            for axis in AXES
        )
    )
    return (
        salted_lookup_join(
            probes_df, child_cells_df, ["cell"], "id", "inner", hot=hot_cells
        )
        .withColumn("closest", closest_point)
        .withColumns(
            {
                "match": _build_match_struct("site"),
                "bound": _build_match_struct("closest"),
            }
        )
        .filter("bound < best")
        .withColumn(
            "best", least("best", F.min("match").over(Window.partitionBy("id")))
        )
        .withColumns({"is_best": expr("match = best"), "is_open": expr("bound < best")})
        .filter("is_best OR is_open")
        .select(
            "id", "origin", "best", col("child").alias("cell"), "is_best", "is_open"
        )
    )
