"""Distance joins on the sphere without a Cartesian product.

``radius_pairs`` is an equi-join on grid cells followed by an exact distance
filter.  The grid has rows of equal latitude height (one search radius) and,
in each row, as many equal-width longitude cells as fit around the circle at
that row's polar edge.  Query points are exploded to every cell their
spherical cap can touch (the longitude half-width ``asin(sin d / cos lat)``
bounds all points within angular distance ``d``); target points sit in exactly
one cell.  The join is exact at any latitude, wraps at the antimeridian, and
needs no pass over the data to size the grid.

Dense cells (one downtown cell may hold a large share of all points) are
split: cells of the target side holding more than ``rows_per_cell`` points
are found with one map-side-combined count, and their rows are spread over
several salts while the matching query rows are replicated to each salt.
The hot-cell list is bounded by ``total / rows_per_cell`` rows and is
broadcast only after that bound is checked.

``radius_sums`` adds up weights around places without listing the pairs: each
task counts a tile's points by narrow bands of latitude and only measures the
distance of points near the rim of a circle.

``nearest_k`` is a ring search whose radius grows until each query has ``k``
matches inside it (or the radius covers the whole sphere).  A task looks up
the nearest points of a tile's places in a raster, so only matches leave it.
A query is finished only when ``k`` matches lie within the part that was
searched, so the answer equals an exhaustive search.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitelens.functions.geo import EARTH_RADIUS_KM, haversine_km
from sitelens.session import write_stage

# Largest number of hot cells whose salt counts may be broadcast.
MAX_HOT_CELLS = 100_000
# Target-side points per cell above which a cell is split into salts.
DEFAULT_ROWS_PER_CELL = 200_000
# Points and places of a tile above which ``radius_sums`` spreads it over several tasks.
POINTS_PER_TILE = 1_000_000
PLACES_PER_TILE = 50_000
# Smallest width of such a tile.
MIN_TILE_KM = 2.0
# Pairs whose distance is measured at once inside a task.
PAIRS_AT_ONCE = 2_000_000
# Points that the first circle of ``nearest_k`` should hold on average, at most.
FIRST_POINTS = 5_000
# Distances that differ by less (in km) may tie, and rows so near to each other are all compared.
TIE_KM = 2e-6
# How often the first radius may be halved for that.
MAX_HALVINGS = 11


def _cell_height_deg(radius_km: float, earth_radius_km: float) -> float:
    h = math.degrees(radius_km / earth_radius_km)
    return min(max(h, 1e-7), 180.0)


def _n_rows(h: float) -> int:
    return int(math.ceil(180.0 / h))


def _row_of(lat: Column, h: float) -> Column:
    nrows = _n_rows(h)
    return F.least(F.lit(nrows - 1), F.greatest(F.lit(0), F.floor((lat + F.lit(90.0)) / F.lit(h)))).cast("long")


def _cols_in_row(row: Column, h: float) -> Column:
    lo = F.abs(F.lit(-90.0) + row * F.lit(h))
    hi = F.abs(F.lit(-90.0) + (row + F.lit(1)) * F.lit(h))
    edge = F.least(F.lit(90.0), F.greatest(lo, hi))
    return F.greatest(F.lit(1), F.floor(F.lit(360.0) * F.cos(F.radians(edge)) / F.lit(h))).cast("long")


def _col_of(lon: Column, n: Column) -> Column:
    return F.pmod(F.floor((lon + F.lit(180.0)) * n / F.lit(360.0)), n).cast("long")


def point_cell(lat: Column, lon: Column, radius_km: float, earth_radius_km: float = EARTH_RADIUS_KM) -> Column:
    """The single grid cell of a point, as struct(row, col)."""
    h = _cell_height_deg(radius_km, earth_radius_km)
    row = _row_of(lat, h)
    return F.struct(row.alias("row"), _col_of(lon, _cols_in_row(row, h)).alias("col"))


def cover_cells(lat: Column, lon: Column, radius_km: float, earth_radius_km: float = EARTH_RADIUS_KM,
                cell_km: float | None = None) -> Column:
    """Every grid cell that may hold a point within ``radius_km`` of (lat, lon); cells are ``cell_km`` wide, else one radius."""
    h = _cell_height_deg(cell_km or radius_km, earth_radius_km)
    r_deg = math.degrees(radius_km / earth_radius_km)
    ang = radius_km / earth_radius_km
    if ang >= math.pi / 2:
        half_width = F.lit(180.0)
    else:
        half_width = F.when(F.abs(lat) + F.lit(r_deg) >= F.lit(90.0), F.lit(180.0)).otherwise(
            F.degrees(F.asin(F.least(F.lit(1.0), F.lit(math.sin(ang)) / F.cos(F.radians(lat))))) + F.lit(1e-9)
        )
    row_lo = _row_of(lat - F.lit(r_deg), h)
    row_hi = _row_of(lat + F.lit(r_deg), h)

    def cells_in_row(row):
        n = _cols_in_row(row, h)
        c_lo = F.floor((lon - half_width + F.lit(180.0)) * n / F.lit(360.0)).cast("long")
        c_hi = F.floor((lon + half_width + F.lit(180.0)) * n / F.lit(360.0)).cast("long")
        cols = F.when(
            (c_hi - c_lo + F.lit(1)) >= n, F.sequence(F.lit(0).cast("long"), n - F.lit(1))
        ).otherwise(F.transform(F.sequence(c_lo, c_hi), lambda c: F.pmod(c, n)))
        return F.transform(F.array_distinct(cols), lambda c: F.struct(row.alias("row"), c.alias("col")))

    return F.flatten(F.transform(F.sequence(row_lo, row_hi), cells_in_row))


def _hot_cells(right_cells: DataFrame, rows_per_cell: int):
    """Cells holding more than ``rows_per_cell`` target rows, with their salt count."""
    counts = right_cells.groupBy("_row", "_col").count().where(F.col("count") > rows_per_cell)
    hot = counts.limit(MAX_HOT_CELLS + 1).collect()
    if len(hot) > MAX_HOT_CELLS:
        raise ValueError(
            f"more than {MAX_HOT_CELLS} grid cells exceed {rows_per_cell} rows; raise rows_per_cell"
        )
    return [(r["_row"], r["_col"], int(math.ceil(r["count"] / rows_per_cell))) for r in hot]


def radius_pairs(
    left: DataFrame,
    right: DataFrame,
    radius_km: float,
    *,
    left_lat: str = "lat",
    left_lon: str = "lon",
    right_lat: str = "lat",
    right_lon: str = "lon",
    earth_radius_km: float = EARTH_RADIUS_KM,
    dist_col: str = "dist_km",
    rows_per_cell: int | None = DEFAULT_ROWS_PER_CELL,
) -> DataFrame:
    """All (left, right) row pairs within ``radius_km`` (inclusive), with their distance.

    Column names of the two sides must not collide.  Rows with a null
    coordinate on either side have no pairs.  ``left`` is the side that is
    exploded to neighbouring cells, so pass the smaller side there.
    """
    clash = (set(left.columns) & set(right.columns)) - set()
    if clash:
        raise ValueError(f"radius_pairs: both sides carry columns {sorted(clash)}; rename one side")
    llat, llon, rlat, rlon = F.col(left_lat), F.col(left_lon), F.col(right_lat), F.col(right_lon)
    lq = (
        left.where(llat.isNotNull() & llon.isNotNull())
        .withColumn("_cell", F.explode(cover_cells(llat, llon, radius_km, earth_radius_km)))
        .withColumn("_row", F.col("_cell.row"))
        .withColumn("_col", F.col("_cell.col"))
        .drop("_cell")
    )
    rp = (
        right.where(rlat.isNotNull() & rlon.isNotNull())
        .withColumn("_cell", point_cell(rlat, rlon, radius_km, earth_radius_km))
        .withColumn("_row", F.col("_cell.row"))
        .withColumn("_col", F.col("_cell.col"))
        .drop("_cell")
    )
    keys = ["_row", "_col"]
    hot = _hot_cells(rp, rows_per_cell) if rows_per_cell else []
    if hot:
        spark = left.sparkSession
        salts = F.broadcast(spark.createDataFrame(hot, "_row long, _col long, _salts int"))
        rp = (
            rp.join(salts, keys, "left")
            .withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in right.columns]), F.coalesce(F.col("_salts"), F.lit(1))).cast("int"))
            .drop("_salts")
        )
        lq = (
            lq.join(salts, keys, "left")
            .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - F.lit(1))))
            .drop("_salts")
        )
        keys = keys + ["_salt"]
    pairs = lq.join(rp, keys, "inner").drop(*keys)
    dist = haversine_km(llat, llon, rlat, rlon, earth_radius_km)
    return pairs.withColumn(dist_col, dist).where(F.col(dist_col) <= F.lit(radius_km))


def _spread(df: DataFrame, hot: list, name: str, copies: bool) -> DataFrame:
    """Number the rows of crowded cells by share: each row gets one share, or with ``copies`` a copy for every share."""
    if not hot:
        return df.withColumn(name, F.lit(0))
    shares = F.broadcast(df.sparkSession.createDataFrame(hot, "_row long, _col long, _salts int"))
    count = F.coalesce(F.col("_salts"), F.lit(1))
    share = F.explode(F.sequence(F.lit(0), count - 1)) if copies else F.pmod(F.xxhash64("_lat", "_lon"), count).cast("int")
    return df.join(shares, ["_row", "_col"], "left").withColumn(name, share).drop("_salts")


def sums_within(lat: np.ndarray, lon: np.ndarray, point_lat: np.ndarray, point_lon: np.ndarray, weights: np.ndarray,
                radius_km: float, earth_radius_km: float = EARTH_RADIUS_KM) -> np.ndarray:
    """Per place, the sums of ``weights`` (one row per point) over the points within ``radius_km``.

    Points are sorted into a fine raster.  In each band of latitude, running
    sums give the weight of the cells that lie wholly inside a place's circle;
    only points in cells on its rim are measured.
    """
    reach = min(radius_km / earth_radius_km, math.pi)
    reach_deg, limit = math.degrees(reach), math.sin(reach / 2) ** 2
    shift = lambda x: (x - point_lon[0] + 180.0) % 360.0 - 180.0
    x, place_x = shift(point_lon), shift(lon)
    south, west = point_lat.min(), x.min()
    height, width = point_lat.max() - south, x.max() - west
    narrow = math.cos(math.radians(min(89.0, np.abs(point_lat).max())))
    plain = width + 2 * reach_deg / narrow > 170 or np.abs(point_lat).max() + reach_deg > 89 or len(lat) * len(x) <= 10_000
    area = max(height, reach_deg) * max(width * narrow, reach_deg)
    bands = int(np.clip(math.sqrt(len(x) * reach_deg**2 / area), 1, 500))
    step = max(reach_deg / bands, height / 1000)
    step_x = max(step / narrow, width / 1000)
    rows, cols = int(height / step) + 1, int(width / step_x) + 1
    cell = ((point_lat - south) / step).astype(np.int64) * cols + ((x - west) / step_x).astype(np.int64)
    order = np.argsort(cell, kind="stable")
    start = np.concatenate([[0], np.cumsum(np.bincount(cell, minlength=rows * cols))])
    point_lat, point_lon = point_lat[order], point_lon[order]
    columns = [np.ascontiguousarray(weight[order]) for weight in weights.T]
    running = [np.concatenate([[0], np.cumsum(weight)])[start] for weight in columns]
    phi, lam = np.radians(point_lat), np.radians(point_lon)
    place_phi, place_lam = np.radians(lat), np.radians(lon)
    edges = np.cos(np.radians(south + step * np.arange(rows + 1)))
    widest = np.where((south + step * np.arange(rows) < 0) & (south + step * np.arange(1, rows + 1) > 0), 1.0, np.maximum(edges[:-1], edges[1:]))
    narrowest = np.minimum(edges[:-1], edges[1:])
    sphere = lambda p, l: (np.cos(p) * np.cos(l), np.cos(p) * np.sin(l), np.sin(p))
    points, places = sphere(phi, lam), sphere(place_phi, place_lam)
    out = np.zeros((len(columns), len(lat)), np.int64)

    def measure(who, first, last):
        """Add the points ``first`` to ``last`` that lie within reach of the places ``who`` (each named once)."""
        some = last > first
        who, first, last = who[some], first[some], last[some]
        ends = np.cumsum(last - first)
        done = 0
        while done < len(who):
            before = ends[done - 1] if done else 0
            stop = max(done + 1, int(np.searchsorted(ends, before + PAIRS_AT_ONCE, "right")))
            w, n = who[done:stop], (last - first)[done:stop]
            begin = np.cumsum(n) - n
            p = np.arange(n.sum()) + np.repeat(first[done:stop] - begin, n)
            chord = sum((a[p] - np.repeat(b[w], n)) ** 2 for a, b in zip(points, places)) / 4
            inside = chord <= limit
            close = np.flatnonzero(np.abs(chord - limit) <= 1e-8 * limit + 1e-18)
            if len(close):
                a, b = p[close], np.repeat(w, n)[close]
                hav = np.sin((phi[a] - place_phi[b]) / 2) ** 2 + np.cos(place_phi[b]) * np.cos(phi[a]) * np.sin((lam[a] - place_lam[b]) / 2) ** 2
                inside[close] = 2 * earth_radius_km * np.arcsin(np.sqrt(np.minimum(1.0, hav))) <= radius_km
            for k, weight in enumerate(columns):
                out[k][w] += np.add.reduceat(weight[p] * inside, begin)
            done = stop

    if plain:
        everyone = np.arange(len(lat))
        measure(everyone, np.zeros_like(everyone), np.full_like(everyone, len(x)))
        return out.T
    own_row = np.floor((lat - south) / step).astype(np.int64)
    for offset in range(-int(reach_deg / step) - 2, int(reach_deg / step) + 3):
        who = np.flatnonzero((own_row + offset >= 0) & (own_row + offset < rows))
        row = own_row[who] + offset
        low = south + row * step - lat[who]
        near = np.maximum(0.0, np.maximum(low, -low - step) - 1e-10)
        gap = limit - np.sin(np.radians(near) / 2) ** 2
        touched = gap >= 0
        who, row, low, gap = who[touched], row[touched], low[touched], gap[touched]
        far = np.maximum(np.abs(low), np.abs(low + step)) + 1e-10
        cos = np.cos(place_phi[who])
        half = lambda rest, c: np.degrees(2 * np.arcsin(np.sqrt(np.clip(rest / (cos * c), 0.0, 1.0))))
        outer = half(gap, narrowest[row]) + 1e-9
        inner = half(limit - np.sin(np.radians(far) / 2) ** 2, widest[row]) - 1e-9
        at = place_x[who] - west
        column = lambda v: np.minimum(np.maximum(v, 0), cols).astype(np.int64)
        out_first, out_last = column(np.floor((at - outer) / step_x)), column(np.floor((at + outer) / step_x) + 1)
        in_first, in_last = column(np.ceil((at - inner) / step_x)), column(np.floor((at + inner) / step_x))
        empty = in_first >= in_last
        in_first, in_last = np.where(empty, out_last, in_first), np.where(empty, out_last, in_last)
        a, b, c, d = (row * cols + v for v in (out_first, in_first, in_last, out_last))
        for k, total in enumerate(running):
            out[k][who] += total[c] - total[b]
        measure(who, start[a], start[b])
        measure(who, start[c], start[d])
    return out.T


def radius_sums(places: DataFrame, points: DataFrame, measures: dict[str, float], *,
                earth_radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """Sums of weights around places: (lat, lon, one column for each measure).

    ``places`` holds distinct ``lat`` and ``lon``; ``points`` holds ``lat``,
    ``lon`` and a whole-number column for each measure, which is summed over
    the points within that measure's radius (inclusive).  Places without any
    point nearby may be missing.  A tile of points meets the places around it
    in one task; crowded tiles are spread over several.
    """
    names, reach = list(measures), max(measures.values())
    tile_km = max(4 * reach, MIN_TILE_KM)
    lat, lon = F.col("lat"), F.col("lon")
    known = lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)
    to_cells = lambda df, cell, *more: df.where(known).select(lat.alias("_lat"), lon.alias("_lon"), *more, cell.alias("_cell")).select(
        "_lat", "_lon", *more, F.col("_cell.row").alias("_row"), F.col("_cell.col").alias("_col"))
    around = to_cells(places, F.explode(cover_cells(lat, lon, reach, earth_radius_km, tile_km)))
    held = to_cells(points, point_cell(lat, lon, tile_km, earth_radius_km), *names)
    hot_points, hot_places = _hot_cells(held, POINTS_PER_TILE), _hot_cells(around, PLACES_PER_TILE)
    around = _spread(_spread(around, hot_points, "_part", True), hot_places, "_share", False)
    held = _spread(_spread(held, hot_points, "_part", False), hot_places, "_share", True)
    radii = {r: [n for n in names if measures[n] == r] for r in measures.values()}

    def add_up(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out = left[["_lat", "_lon"]].rename(columns={"_lat": "lat", "_lon": "lon"})
        if left.empty or right.empty:
            return out.iloc[:0].reindex(columns=["lat", "lon", *names])
        for radius, some in radii.items():
            sums = sums_within(left["_lat"].to_numpy(), left["_lon"].to_numpy(), right["_lat"].to_numpy(), right["_lon"].to_numpy(),
                               right[some].to_numpy(np.int64), radius, earth_radius_km)
            out[some] = sums
        return out[["lat", "lon", *names]]

    keys = ["_row", "_col", "_part", "_share"]
    parts = around.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInPandas(
        add_up, "lat double, lon double, " + ", ".join(f"`{n}` long" for n in names))
    return parts.groupBy("lat", "lon").agg(*[F.sum(n).alias(n) for n in names])


def _first_radius(right: DataFrame, lat: str, lon: str, radius_km: float, matches: int, earth_radius_km: float) -> float:
    """The widest of ``radius_km``, a half, a quarter ... of it at which a right row has at most ``matches`` others around it.

    This is the mean over rows, not over the area, so that crowded quarters count for what they hold.
    """
    size = F.lit(_cell_height_deg(radius_km, earth_radius_km)) / F.pow(F.lit(2.0), F.col("halved"))
    bands = right.select(F.col(lat).alias("lat"), F.col(lon).alias("lon"), F.explode(F.sequence(F.lit(0), F.lit(MAX_HALVINGS))).alias("halved")).select(
        "halved", "lon", size.alias("size"), F.floor(F.col("lat") / size).alias("row"))
    crowds = bands.groupBy("halved", "row", F.floor(F.col("lon") * F.cos(F.radians(F.col("row") * F.col("size"))) / F.col("size")).alias("col")).count()
    means = crowds.groupBy("halved").agg((F.sum(F.col("count") * F.col("count")) / F.sum("count")).alias("mean")).collect()
    halved = min((r["halved"] for r in means if r["mean"] * math.pi <= matches), default=MAX_HALVINGS)
    return radius_km / 2**halved


def nearest_within(lat: np.ndarray, lon: np.ndarray, point_lat: np.ndarray, point_lon: np.ndarray, count: int, radius_km: float,
                   earth_radius_km: float = EARTH_RADIUS_KM) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``count`` nearest points of each place within ``radius_km``, and those that nearly tie with the last.

    Returns pairs as place and point numbers, and how far (in km) each place's
    points are complete.  Points are looked up in a raster whose cells double
    in size for the places that still lack points.
    """
    reach = min(radius_km / earth_radius_km, math.pi)
    origin = point_lon[0]
    shift = lambda v: (v - origin + 180.0) % 360.0 - 180.0
    x, place_x = shift(point_lon), shift(lon)
    south, west = min(point_lat.min(), lat.min()), min(x.min(), place_x.min())
    width = max(x.max(), place_x.max()) - west
    highest = max(np.abs(point_lat).max(), np.abs(lat).max())
    sphere = lambda p, l: np.stack([np.cos(p) * np.cos(l), np.cos(p) * np.sin(l), np.sin(p)], 1)
    places, points = sphere(np.radians(lat), np.radians(lon)), sphere(np.radians(point_lat), np.radians(point_lon))

    def raster(step):
        """Width of a cell, columns in a row, and each point's cell; None where longitudes are no measure of distance."""
        if highest + step > 89:
            return None
        step_x = math.degrees(math.asin(min(1.0, math.sin(math.radians(step)) / math.cos(math.radians(highest))))) * (1 + 1e-9)
        if width + 2 * step_x > 170:
            return None
        columns = int(width / step_x) + 4
        return step_x, columns, (((point_lat - south) / step).astype(np.int64) + 1) * columns + ((x - west) / step_x).astype(np.int64) + 1

    step = math.degrees(reach)
    while step > 2e-6 and len(x) > count:
        cells = raster(step)
        if cells is not None and (np.unique(cells[2], return_counts=True)[1].astype(float) ** 2).sum() <= (count + 1) * len(x):
            break
        step /= 2
    todo, complete, found = np.arange(len(lat)), np.zeros(len(lat)), []
    while len(todo):
        cells = raster(step)
        last = cells is None or math.radians(step) >= reach
        angle = reach if last else math.radians(step)
        if cells is None:
            order = np.arange(len(x))
            first, stop = np.zeros((len(todo), 1), np.int64), np.full((len(todo), 1), len(x))
        else:
            step_x, columns, cell = cells
            order = np.argsort(cell, kind="stable")
            own = (((lat[todo] - south) / step).astype(np.int64) + 1) * columns + ((place_x[todo] - west) / step_x).astype(np.int64) + 1
            rows = own[:, None] + columns * np.array([-1, 0, 1])
            first, stop = np.searchsorted(cell[order], rows - 1), np.searchsorted(cell[order], rows + 1, "right")
        sizes = stop - first
        ends = np.cumsum(sizes.sum(1))
        waiting, at = [], 0
        while at < len(todo):
            end = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + PAIRS_AT_ONCE, "right")))
            n, who = sizes[at:end].ravel(), todo[at:end]
            point = order[np.arange(n.sum()) + np.repeat(first[at:end].ravel() - (np.cumsum(n) - n), n)]
            place = np.repeat(np.repeat(np.arange(end - at), sizes.shape[1]), n)
            chord = ((points[point] - places[who[place]]) ** 2).sum(1) / 4
            inside = np.flatnonzero(chord <= math.sin(angle / 2) ** 2 * (1 + 1e-9) + 1e-18)
            inside = inside[np.lexsort((chord[inside], place[inside]))]
            place, point = place[inside], point[inside]
            away = 2 * earth_radius_km * np.arcsin(np.sqrt(np.minimum(1.0, chord[inside])))
            begin = np.searchsorted(place, np.arange(end - at))
            enough = np.bincount(place, minlength=end - at) >= count
            farthest = np.full(end - at, np.inf)
            farthest[enough] = away[begin[enough] + count - 1]
            done = last | (farthest + TIE_KM < angle * earth_radius_km)
            keep = done[place] & (away <= farthest[place] + TIE_KM)
            found.append((who[place[keep]], point[keep]))
            complete[who] = np.minimum(farthest + TIE_KM / 2, radius_km)
            waiting.append(who[~done])
            at = end
        todo = np.concatenate(waiting)
        step *= 2
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found]), complete


def _nearest_points(places: DataFrame, points: DataFrame, count: int, radius_km: float, earth_radius_km: float) -> DataFrame:
    """Candidates for the nearest points of places: (_lat, _lon, _near_lat, _near_lon, _complete).

    Both sides hold distinct ``_lat`` and ``_lon``.  A place sits in one tile, to which all points within reach are copied.
    """
    tile_km, lat, lon = 4 * radius_km, F.col("_lat"), F.col("_lon")
    to_cells = lambda df, cell: df.select("_lat", "_lon", cell.alias("_cell")).select("_lat", "_lon", F.col("_cell.row").alias("_row"), F.col("_cell.col").alias("_col"))
    held = to_cells(places, point_cell(lat, lon, tile_km, earth_radius_km))
    around = to_cells(points, F.explode(cover_cells(lat, lon, radius_km, earth_radius_km, tile_km)))
    hot_places, hot_points = _hot_cells(held, PLACES_PER_TILE), _hot_cells(around, POINTS_PER_TILE)
    held = _spread(_spread(held, hot_places, "_share", False), hot_points, "_part", True)
    around = _spread(_spread(around, hot_places, "_share", True), hot_points, "_part", False)
    names = ["_lat", "_lon", "_near_lat", "_near_lon", "_complete"]

    def look_up(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame(columns=names, dtype=float)
        at, near = left[["_lat", "_lon"]].to_numpy(), right[["_lat", "_lon"]].to_numpy()
        place, point, complete = nearest_within(at[:, 0], at[:, 1], near[:, 0], near[:, 1], count, radius_km, earth_radius_km)
        return pd.DataFrame(np.column_stack([at[place], near[point], complete[place]]), columns=names)

    keys = ["_row", "_col", "_share", "_part"]
    return held.groupBy(*keys).cogroup(around.groupBy(*keys)).applyInPandas(look_up, ", ".join(f"{n} double" for n in names))


def nearest_k(
    left: DataFrame,
    right: DataFrame,
    k: int,
    *,
    left_key: list[str],
    right_order: list[str],
    left_lat: str = "lat",
    left_lon: str = "lon",
    right_lat: str = "lat",
    right_lon: str = "lon",
    earth_radius_km: float = EARTH_RADIUS_KM,
    start_km: float = 1.0,
    growth: float = 4.0,
    exclude=None,
    dist_col: str = "dist_km",
    rank_col: str = "rank",
    dist_order: Column | None = None,
) -> DataFrame:
    """The ``k`` nearest right rows of every left row, ranked 1..k.

    Ties in distance are broken by ``right_order`` (ascending).  ``exclude``
    is an optional predicate on a joined pair that removes it (for example
    the row itself).  ``dist_order`` optionally replaces the distance used
    for ranking (for example distances rounded to millimetres).  Left rows
    with a null coordinate get no rows; left rows with fewer than ``k``
    candidates in the whole table get all they have.

    The first radius is at most the one whose disc would hold about 4k right
    points if they were spread evenly over their bounding box, or ``start_km``
    if that is more; where rows crowd, it shrinks until a task can hold what
    lies around a tile.  Only coordinates are searched, each once; their rows
    are joined to the few that were found.  Each round's finished rows are
    written and read back, and only unfinished rows go on to the next, wider
    round.  ``dist_order`` may merge distances that differ by up to a millimetre.
    """
    if clash := set(left.columns) & set(right.columns):
        raise ValueError(f"nearest_k: both sides carry columns {sorted(clash)}; rename one side")
    spark = left.sparkSession
    located = lambda df, lat, lon: df.where(F.col(lat).isNotNull() & F.col(lon).isNotNull() & ~F.isnan(lat) & ~F.isnan(lon))
    right = located(right, right_lat, right_lon)
    spots = right.select(F.col(right_lat).cast("double").alias("_lat"), F.col(right_lon).cast("double").alias("_lon")).distinct()
    st = spots.agg(F.count(F.lit(1)).alias("n"), F.min("_lat").alias("a"), F.max("_lat").alias("b"),
                   F.min("_lon").alias("c"), F.max("_lon").alias("d")).collect()[0]
    if st["n"] == 0:
        return left.limit(0).select(*left.columns, *[F.lit(None).cast(f.dataType).alias(f.name) for f in right.schema.fields],
                                    F.lit(None).cast("double").alias(dist_col), F.lit(None).cast("int").alias(rank_col))
    lat_km = max((st["b"] - st["a"]) * 111.195, 1e-3)
    lon_km = max((st["d"] - st["c"]) * 111.195 * math.cos(math.radians((st["a"] + st["b"]) / 2)), 1e-3)
    estimate = 2.0 * math.sqrt(lat_km * lon_km * k / (math.pi * st["n"]))
    radius = max(start_km, min(estimate, lat_km + lon_km))
    if st["n"] > FIRST_POINTS:
        radius = _first_radius(spots, "_lat", "_lon", radius, max(FIRST_POINTS, 4 * k), earth_radius_km)
    pending = located(left, left_lat, left_lon)
    rows = right
    if exclude is None:  # of rows at one spot, only the first k can be among the nearest
        at_spot = Window.partitionBy(right_lat, right_lon).orderBy(*[F.col(c) for c in right_order])
        rows = right.withColumn("_nth", F.row_number().over(at_spot)).where(F.col("_nth") <= k).drop("_nth")
    max_km = math.pi * earth_radius_km
    wanted = k if exclude is None else k + 1
    by_key = Window.partitionBy(*left_key)
    order_dist = dist_order if dist_order is not None else F.col(dist_col)
    parts = []
    while True:
        r = min(radius, max_km)
        final = r >= max_km and (exclude is None or wanted >= st["n"])
        places = pending.select(F.col(left_lat).cast("double").alias("_lat"), F.col(left_lon).cast("double").alias("_lon")).distinct()
        near = _nearest_points(places, spots, wanted, r, earth_radius_km).withColumnsRenamed({"_lat": "_place_lat", "_lon": "_place_lon"})
        pairs = pending.join(near, (F.col(left_lat) == F.col("_place_lat")) & (F.col(left_lon) == F.col("_place_lon"))).join(
            rows, (F.col("_near_lat") == F.col(right_lat)) & (F.col("_near_lon") == F.col(right_lon)))
        pairs = pairs.select(*left.columns, *right.columns, haversine_km(left_lat, left_lon, right_lat, right_lon, earth_radius_km).alias(dist_col), "_complete")
        pairs = pairs.withColumn("_complete", F.min("_complete").over(by_key))
        if exclude is not None:
            pairs = pairs.where(~exclude)
        top = pairs.withColumn(rank_col, F.row_number().over(by_key.orderBy(order_dist, *[F.col(c) for c in right_order]))).where(F.col(rank_col) <= k)
        if not final:
            top = top.withColumn("_got", F.count_if(F.col(dist_col) <= F.col("_complete")).over(by_key)).where(F.col("_got") >= k).drop("_got")
        # later rounds and the result read what this round found instead of searching again
        top = write_stage(top.drop("_complete"), spark, "nearest")
        parts.append(top)
        if final:
            break
        done = top.select(*[F.col(c).alias(f"_done_{c}") for c in left_key]).distinct()
        pending = write_stage(pending.join(done, [F.col(c).eqNullSafe(F.col(f"_done_{c}")) for c in left_key], "left_anti"), spark, "nearest-pending")
        if pending.isEmpty():
            break
        radius = r * growth
        wanted = wanted if exclude is None else min(16 * wanted, st["n"])
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
