"""Geocoding: centroids from raw readings, entity location and nearest seller.

Raw readings are by far the largest input, so every lookup here is an
aggregate of them keyed by ZIP prefix, state or (state, city); the entity
tables then join those small aggregates.  Nearest-seller search runs over
distinct points only (entities share ZIP and state centroids), using an exact
grid join on 3-D unit vectors instead of a cross join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import city_key, clean_double, haversine_km
from ..functions.stats import exact_median
from ..session import materialize
from ..functions.rows import with_row

ZIP = "geolocation_zip_code_prefix"
LAT = "geolocation_lat"
LNG = "geolocation_lng"
CITY = "geolocation_city"
STATE = "geolocation_state"


def _readings(geo: DataFrame) -> DataFrame:
    return geo.select(ZIP, clean_double(LAT).alias(LAT), clean_double(LNG).alias(LNG), CITY, STATE)


def zip_centroids(geo: DataFrame, normalize_city: bool = False) -> DataFrame:
    """One row per ZIP prefix: mean point, modal city and modal state.

    Means run over every reading, repeats and outliers included.  Modes ignore
    nulls and take the smallest text on ties; city and state are independent.
    With ``normalize_city`` the city mode is taken over stripped, lower-cased
    names (the key the scoring lookups use).
    """
    r = _readings(geo).where(F.col(ZIP).isNotNull())
    city = city_key(CITY) if normalize_city else F.col(CITY)
    # One pass over the readings reduces them to stored (zip, city, state) groups;
    # the means and both modes are then cheap aggregates of those.
    grouped = materialize(r.groupBy(ZIP, city.alias("city"), F.col(STATE).alias("state"))
                .agg(F.sum(LAT).alias("s_lat"), F.count(LAT).alias("n_lat"),
                     F.sum(LNG).alias("s_lng"), F.count(LNG).alias("n_lng"),
                     F.count(F.lit(1)).alias("n")), "zip_groups")
    points = grouped.groupBy(ZIP).agg(
        (F.sum("s_lat") / F.sum("n_lat")).alias(LAT),
        (F.sum("s_lng") / F.sum("n_lng")).alias(LNG))
    city_mode = _weighted_mode(grouped, "city", CITY)
    state_mode = _weighted_mode(grouped, "state", STATE)
    return (points.join(city_mode, ZIP, "left").join(state_mode, ZIP, "left")
            .select(F.col(ZIP).alias("zip_code_prefix"), LAT, LNG, CITY, STATE))


def _weighted_mode(grouped: DataFrame, value: str, alias: str) -> DataFrame:
    counts = (grouped.where(F.col(value).isNotNull())
              .groupBy(ZIP, value).agg(F.sum("n").alias("cnt")))
    best = F.min(F.struct((-F.col("cnt")).alias("neg"), F.col(value).alias("v")))
    return counts.groupBy(ZIP).agg(best.alias("b")).select(ZIP, F.col("b.v").alias(alias))


def state_centroids(geo: DataFrame) -> DataFrame:
    """One row per state text as stored: exact median lat and lng of its readings."""
    r = _readings(geo).where(F.col(STATE).isNotNull())
    med = exact_median(r, [STATE], [LAT, LNG])
    return med.select(F.col(STATE).alias("state"),
                      F.col(f"{LAT}_median").alias("state_lat"),
                      F.col(f"{LNG}_median").alias("state_lng"))


def city_centroids(geo: DataFrame) -> DataFrame:
    """Mean point per (state, normalised city) over readings with both present."""
    r = _readings(geo).where(F.col(STATE).isNotNull() & F.col(CITY).isNotNull())
    return (r.groupBy(F.col(STATE).alias("state"), city_key(CITY).alias("city"))
             .agg(F.avg(LAT).alias("city_lat"), F.avg(LNG).alias("city_lng")))


def locate(entities: DataFrame, zip_col: str, state_col: str, zips: DataFrame,
           states: DataFrame, lat_out: str, lng_out: str) -> DataFrame:
    """Attach coordinates: ZIP centroid first, else the declared state's median.

    Each coordinate falls back on its own and may stay null.  Both lookups are
    aggregates of the readings (one row per ZIP or state); AQE broadcasts them
    when their measured size allows, otherwise they shuffle-join.
    """
    z = zips.select(F.col("zip_code_prefix").alias("__zip"),
                    F.col(LAT).alias("__zlat"), F.col(LNG).alias("__zlng"))
    s = states.select(F.col("state").alias("__state"),
                      F.col("state_lat").alias("__slat"), F.col("state_lng").alias("__slng"))
    out = (entities
           .join(z, entities[zip_col] == z["__zip"], "left")
           .join(s, entities[state_col] == s["__state"], "left"))
    # Each coordinate falls back on its own.
    return out.select(
        *[entities[c] for c in entities.columns],
        F.coalesce(F.col("__zlat"), F.col("__slat")).alias(lat_out),
        F.coalesce(F.col("__zlng"), F.col("__slng")).alias(lng_out))


def locate_customers(buyers: DataFrame, zips: DataFrame, states: DataFrame) -> DataFrame:
    cols = ["customer_id", "customer_unique_id", "customer_zip_code_prefix",
            "customer_city", "customer_state"]
    return locate(buyers.select(*cols), "customer_zip_code_prefix", "customer_state",
                  zips, states, "customer_lat", "customer_lng")


def locate_sellers(merchants: DataFrame, zips: DataFrame, states: DataFrame) -> DataFrame:
    cols = ["seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"]
    return locate(merchants.select(*cols), "seller_zip_code_prefix", "seller_state",
                  zips, states, "seller_lat", "seller_lng")


# ---------------------------------------------------------------------------
# Exact nearest neighbour on the sphere
# ---------------------------------------------------------------------------

# Candidate points up to which the halving search broadcasts the candidates;
# beyond it the growing-cell search shuffles them instead.
PRUNE_MAX_CANDIDATES = 200_000
# Points searched at once inside a task, and the numbers of points and of
# candidates below which a part is not halved further.
POINTS_AT_ONCE = 200_000
FEW_POINTS = 64
FEW_CANDIDATES = 8
# Growing-cell search: smallest first cell side (about 25 km); each later
# round quadruples it, and a side of at least 2 covers the sphere.
FIRST_CELL = 1.0 / 256.0
GROWTH = 4.0
# Candidate neighbourhood entries (27 per candidate point) up to which the
# per-cell candidate table is broadcast instead of shuffled.
BROADCAST_NEIGHBOURHOOD_ENTRIES = 2_000_000
# Relative safety margin between the accepted chord and the cell side.
_MARGIN = 1e-9
# Slack on squared chords against floating-point rounding.
_EPS = 1e-12
# The same for a chord taken as the root of a difference.
_ROUNDING = 1e-6


def _unit_vector(lat: str, lng: str):
    phi, lam = F.radians(F.col(lat)), F.radians(F.col(lng))
    return (F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi))


def nearest_point(points: DataFrame, candidates: DataFrame, *, lat: str, lng: str,
                  cand_lat: str, cand_lng: str, cand_id: str,
                  payload: list[str] | None = None) -> DataFrame:
    """Exact nearest candidate for every distinct (lat, lng) of ``points``.

    Returns one row per distinct point with both coordinates: ``lat``, ``lng``,
    ``distance_km`` (haversine), ``cand_id`` and the ``payload`` columns of the
    nearest candidate; the lowest ``cand_id`` wins equal distances.  Points
    get no row when there is no candidate.

    Points and candidates become 3-D unit vectors, where straight-line
    (chord) distance orders pairs exactly as great-circle distance does.
    Candidates sharing a point collapse to the lowest id first, so the cost
    depends on distinct points, not on rows.
    """
    payload = payload or []
    spark = points.sparkSession
    pts = (points.select(clean_double(lat).alias("__lat"), clean_double(lng).alias("__lng"))
                 .where(F.col("__lat").isNotNull() & F.col("__lng").isNotNull())
                 .distinct())
    # Candidates sharing a point collapse to the lowest id (which wins ties).
    cand = (candidates
            .select(clean_double(cand_lat).alias("c_lat"), clean_double(cand_lng).alias("c_lng"),
                    F.col(cand_id).alias("c_id"), *[F.col(p).alias(f"c_{p}") for p in payload])
            .where(F.col("c_lat").isNotNull() & F.col("c_lng").isNotNull() & F.col("c_id").isNotNull())
            .groupBy("c_lat", "c_lng")
            .agg(F.min(F.struct("c_id", *[f"c_{p}" for p in payload])).alias("c")))
    cx, cy, cz = _unit_vector("c_lat", "c_lng")
    cand = cand.select("c_lat", "c_lng", "c.*", cx.alias("cx"), cy.alias("cy"), cz.alias("cz"))
    cand = materialize(cand, "candidates")
    n_cand = cand.count()
    out_schema = (f"`{lat}` double, `{lng}` double, distance_km double, `{cand_id}` string"
                  + "".join(f", `{p}` string" for p in payload))
    if n_cand == 0:
        return spark.createDataFrame([], out_schema)
    px, py, pz = _unit_vector("__lat", "__lng")
    pts = pts.select("__lat", "__lng", px.alias("px"), py.alias("py"), pz.alias("pz"))
    fields = ["c_lat", "c_lng", "cx", "cy", "cz", "c_id"] + [f"c_{p}" for p in payload]
    if n_cand <= PRUNE_MAX_CANDIDATES:
        best = _nearest_by_halving(pts, cand, fields, payload)
        return best.select(
            F.col("__lat").alias(lat), F.col("__lng").alias(lng),
            F.col("best.km").alias("distance_km"), F.col("best.id").alias(cand_id),
            *[F.col(f"best.{p}").alias(p) for p in payload])
    return _nearest_by_growing_cells(pts, cand, n_cand, fields, payload, lat=lat, lng=lng,
                                     cand_id=cand_id)


def _best_in(cands, payload):
    """Nearest of an array of candidates by haversine km, then lowest id."""
    scored = F.transform(cands, lambda c: F.struct(
        haversine_km(F.col("__lat"), F.col("__lng"), c["c_lat"], c["c_lng"]).alias("km"),
        c["c_id"].alias("id"),
        F.sqrt(F.pow(c["cx"] - F.col("px"), 2) + F.pow(c["cy"] - F.col("py"), 2)
               + F.pow(c["cz"] - F.col("pz"), 2)).alias("chord"),
        *[c[f"c_{p}"].alias(p) for p in payload]))
    return F.array_min(scored)


def nearest_pairs(points: np.ndarray, candidates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of each point and of every candidate that may be its nearest, sorted by point.

    Both arrays hold unit vectors.  The points are halved into smaller and smaller parts.  If all
    points of a part lie within r of its centre and the centre's nearest candidate is at a distance d,
    no candidate beyond d + 2r of the centre can be nearest to any of them, so it is dropped for the
    part and all its parts.  Candidates that differ by rounding only are all kept.
    """
    found, parts = [], [(np.arange(len(points)), np.arange(len(candidates)))]
    while parts:
        own, near = parts.pop()
        inside, outside = points.take(own, axis=0), candidates.take(near, axis=0)
        low, high = inside.min(axis=0), inside.max(axis=0)
        centre = (low + high) / 2
        radius = np.sqrt(np.square(inside - centre).sum(axis=1).max())
        # Chord from the centre to each candidate, a unit vector.
        gaps = np.sqrt(np.maximum(1 + centre @ centre - 2 * (outside @ centre), 0))
        kept = np.flatnonzero(gaps <= gaps.min() + 2 * radius + _ROUNDING)
        near, outside = near.take(kept), outside.take(kept, axis=0)
        if len(own) > FEW_POINTS and len(near) > FEW_CANDIDATES and (high > low).any():
            half = own.take(np.argpartition(inside[:, (high - low).argmax()], len(own) // 2))
            parts += [(half[:len(own) // 2], near), (half[len(own) // 2:], near)]
            continue
        # Between unit vectors the squared chord is 2 - 2 * cosine.
        cosines = inside @ outside.T
        nearest = 2 - 2 * cosines.max(axis=1, keepdims=True)
        i, k = np.divmod(np.flatnonzero(cosines >= 1 - (nearest * (1 + _MARGIN) + _EPS) / 2), len(near))
        found.append((own[i], near[k]))
    rows, chosen = (np.concatenate(part) for part in zip(*found))
    order = np.argsort(rows, kind="stable")
    return rows[order], chosen[order]


def _nearest_by_halving(pts: DataFrame, cand: DataFrame, fields: list[str], payload: list[str]) -> DataFrame:
    """Exact search in one pass over the points, against broadcast candidates.

    Each task narrows the candidates down to one or a few per point (see ``nearest_pairs``), so the
    work grows with the points and hardly with the candidates.
    """
    cand_rows = cand.select(*fields)
    # Bounded by PRUNE_MAX_CANDIDATES rows, checked by the caller.
    shared = cand.sparkSession.sparkContext.broadcast(cand_rows.toArrow().combine_chunks())

    def vectors(table: pa.Table, names: tuple[str, ...]) -> np.ndarray:
        return np.stack([table.column(c).to_numpy() for c in names], axis=1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        candidates = vectors(shared.value, ("cx", "cy", "cz"))
        rows = pa.StructArray.from_arrays([shared.value.column(c).combine_chunks() for c in fields], fields)

        def searched(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(held)
            own, near = nearest_pairs(vectors(table, ("px", "py", "pz")), candidates)
            ends = np.searchsorted(own, np.arange(table.num_rows + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), rows.take(pa.array(near)))
            yield from table.append_column("cands", lists).to_batches(max_chunksize=10_000)

        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size >= POINTS_AT_ONCE:
                yield from searched(held)
                held, size = [], 0
        if size:
            yield from searched(held)

    schema = T.StructType([*pts.schema.fields, T.StructField("cands", T.ArrayType(cand_rows.schema))])
    near = pts.mapInArrow(run, schema)
    return near.select("__lat", "__lng", _best_in(F.col("cands"), payload).alias("best"))


def _nearest_by_growing_cells(pts: DataFrame, cand: DataFrame, n_cand: int, fields: list[str],
                              payload: list[str], *, lat: str, lng: str, cand_id: str) -> DataFrame:
    """Search for very many candidates: neighbourhood arrays in rounds of growing cells.

    Each candidate is copied into the 27 cells around its own and grouped per
    cell into one candidate array, so each point equi-joins exactly one row.
    A point is final when its best chord is within the cell side h, because
    every candidate outside the 27 cells lies farther than h; the rest retry
    with h * 4, and once h >= 2 the cells cover the sphere.  Each round is
    written to the shared folder, which keeps lineage short.
    """
    pending = pts
    offsets = F.array(*[F.lit(o) for o in (-1, 0, 1)])
    broadcast_cells = n_cand * 27 <= BROADCAST_NEIGHBOURHOOD_ENTRIES

    resolved = []
    # Start where a cell neighbourhood holds a few dozen candidates on average.
    h = min(max(FIRST_CELL, math.sqrt(90.0 / n_cand)), 2.0)
    while True:
        final = h >= 2.0
        cells = (cand
                 .select(*fields,
                         F.floor(F.col("cx") / h).alias("ix"), F.floor(F.col("cy") / h).alias("iy"),
                         F.floor(F.col("cz") / h).alias("iz"))
                 .select(*fields,
                         F.explode(offsets).alias("dx"), "ix", "iy", "iz")
                 .select(*fields, (F.col("ix") + F.col("dx")).alias("ix"), "iy", "iz",
                         F.explode(offsets).alias("dy"))
                 .select(*fields, "ix", (F.col("iy") + F.col("dy")).alias("iy"), "iz",
                         F.explode(offsets).alias("dz"))
                 .select(F.col("ix").alias("nx"), F.col("iy").alias("ny"),
                         (F.col("iz") + F.col("dz")).alias("nz"), F.struct(*fields).alias("cand"))
                 .groupBy("nx", "ny", "nz").agg(F.collect_list("cand").alias("cands")))
        if broadcast_cells:
            cells = F.broadcast(cells)
        q = pending.select("__lat", "__lng", "px", "py", "pz",
                           F.floor(F.col("px") / h).alias("nx"), F.floor(F.col("py") / h).alias("ny"),
                           F.floor(F.col("pz") / h).alias("nz"))
        j = q.join(cells, ["nx", "ny", "nz"], "left")
        best = _best_in(F.coalesce(F.col("cands"), F.array().cast(cells.schema["cands"].dataType)),
                        payload)
        j = j.select("__lat", "__lng", "px", "py", "pz", best.alias("best"))
        accept = F.col("best").isNotNull() & (F.col("best.chord") <= F.lit(h * (1 - _MARGIN)))
        if final:
            accept = F.col("best").isNotNull()
        j = materialize(j.withColumn("__ok", accept), "nearest_round")
        resolved.append(j.where("__ok").select(
            F.col("__lat").alias(lat), F.col("__lng").alias(lng),
            F.col("best.km").alias("distance_km"), F.col("best.id").alias(cand_id),
            *[F.col(f"best.{p}").alias(p) for p in payload]))
        if final:
            break
        pending = j.where(~F.col("__ok")).select("__lat", "__lng", "px", "py", "pz")
        if pending.isEmpty():
            break
        h *= GROWTH
    out = resolved[0]
    for r in resolved[1:]:
        out = out.unionByName(r)
    return out


def nearest_seller(located_buyers: DataFrame, located_sellers: DataFrame) -> DataFrame:
    """Nearest located seller per distinct buyer point.

    Columns: customer_lat, customer_lng, distance_km, proxy_seller_id,
    proxy_seller_state.  The state is the seller's declared one.
    """
    near = nearest_point(
        located_buyers.select("customer_lat", "customer_lng"),
        located_sellers, lat="customer_lat", lng="customer_lng",
        cand_lat="seller_lat", cand_lng="seller_lng", cand_id="seller_id",
        payload=["seller_state"])
    return near.select("customer_lat", "customer_lng", "distance_km",
                       F.col("seller_id").alias("proxy_seller_id"),
                       F.col("seller_state").alias("proxy_seller_state"))


def attach_nearest_seller(rows: DataFrame, nearest: DataFrame) -> DataFrame:
    """Left-join per-point nearest sellers onto rows carrying customer_lat/lng."""
    n = nearest.select(F.col("customer_lat").alias("__nlat"), F.col("customer_lng").alias("__nlng"),
                       "distance_km", "proxy_seller_id", "proxy_seller_state")
    cond = (rows["customer_lat"] == n["__nlat"]) & (rows["customer_lng"] == n["__nlng"])
    return rows.join(n, cond, "left").drop("__nlat", "__nlng")


def fill_missing_distance(rows: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Complete distance for rows whose buyer has no point.

    ``rows`` carries customer_lat/lng and the nearest-seller columns (null
    where unlocated).  Unlocated rows take the exact median distance over the
    located rows (order rows, repeats counted), state 'UNK' and no seller id.
    With no located seller every distance stays null and every state is 'UNK'.
    ``history`` names other rows to take the median over.
    """
    located = F.col("customer_lat").isNotNull() & F.col("customer_lng").isNotNull()
    med = exact_median((rows if history is None else history).where(located & F.col("distance_km").isNotNull()), [], ["distance_km"])
    med = med.select(F.col("distance_km_median").alias("__fill"))
    out = with_row(rows, med)
    is_loc = located & F.col("distance_km").isNotNull()
    return out.select(
        *[c for c in rows.columns if c not in ("distance_km", "proxy_seller_id", "proxy_seller_state")],
        F.when(is_loc, F.col("distance_km")).otherwise(F.col("__fill")).alias("distance_km"),
        F.when(is_loc, F.col("proxy_seller_id")).alias("proxy_seller_id"),
        F.when(is_loc, F.col("proxy_seller_state")).otherwise(F.lit("UNK")).alias("proxy_seller_state"))


def zip_coverage(buyers: DataFrame, merchants: DataFrame, geo: DataFrame) -> DataFrame:
    """Share of buyer rows and merchant rows whose ZIP occurs in the readings."""
    zips = geo.where(F.col(ZIP).isNotNull()).select(F.col(ZIP).alias("__zip")).distinct()

    def cover(df: DataFrame, zip_col: str, entity: str) -> DataFrame:
        j = df.select(zip_col).join(zips, F.col(zip_col) == F.col("__zip"), "left")
        return j.agg(F.count(F.lit(1)).alias("rows"),
                     F.count("__zip").alias("matched")).select(
            F.lit(entity).alias("entity"), "rows", "matched",
            F.when(F.col("rows") > 0, F.col("matched") * 100.0 / F.col("rows")).alias("coverage_pct"))

    return cover(buyers, "customer_zip_code_prefix", "customers").unionByName(
        cover(merchants, "seller_zip_code_prefix", "sellers"))


def reading_offsets(geo: DataFrame, zips: DataFrame) -> DataFrame:
    """Distance of each reading from its ZIP's centroid in ``zips``, exposing misplaced readings."""
    r = _readings(geo)
    cent = zips.select(F.col("zip_code_prefix").alias(ZIP),
                                     F.col(LAT).alias("__clat"), F.col(LNG).alias("__clng"))
    j = r.join(cent, ZIP, "left")
    return j.select(F.col(ZIP).alias("zip_code_prefix"), LAT, LNG,
                    haversine_km("__clat", "__clng", LAT, LNG).alias("offset_km"))


def chord_for_km(km: float) -> float:
    """Unit-sphere chord of a great-circle distance, for choosing cell sizes."""
    return 2.0 * math.sin(km / (2.0 * 6371.0088))
