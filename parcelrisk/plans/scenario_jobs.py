"""What-if scenario jobs: ZIP parsing, location resolution, features and labels.

History for every fallback is the whole stored feature table, never a slice.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..operators import lookups, scenarios, splits
from ..operators.modeling import FEATURE_SETS
from ..session import materialize, shared_path
from ..sources.tables import read_table
from . import tables
from .geocoding import strip_sql
from .tables import with_feature_table

WITH_DISTANCE_FEATURES = FEATURE_SETS["With Distance"]


def parse_zip_prefix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scenarios.parse_zips(read_table(spark, data_dir, "what_if_shipments"))


_DIGITS_SQL = "nullif(regexp_replace(coalesce({c}, ''), '[^0-9]', '', 'g'), '')"
PARSE_ZIP_PREFIX_SQL = f"""
SELECT scenario_id, TRY_CAST({_DIGITS_SQL.format(c='customer_zip_prefix')} AS BIGINT) AS customer_zip,
       TRY_CAST({_DIGITS_SQL.format(c='seller_zip_prefix')} AS BIGINT) AS seller_zip
FROM what_if_shipments
"""


def history_fallbacks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.history_fallbacks(tables.feature_table(spark, data_dir))


_FALLBACKS_CTE = """
fallbacks AS (
  SELECT 'state' AS scope, customer_state, median(customer_lat) AS median_lat,
         median(customer_lng) AS median_lng, CAST(NULL AS VARCHAR) AS modal_seller_state
  FROM feature_table WHERE customer_state IS NOT NULL GROUP BY customer_state
  UNION ALL
  SELECT 'all', NULL, (SELECT median(customer_lat) FROM feature_table),
         (SELECT median(customer_lng) FROM feature_table),
         coalesce((SELECT proxy_seller_state FROM feature_table WHERE proxy_seller_state IS NOT NULL
                   GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1), 'UNK'))"""

HISTORY_FALLBACKS_SQL = with_feature_table("SELECT * FROM fallbacks", extra_ctes=_FALLBACKS_CTE)


def location_options_job(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Build the form's option lists and store them for the scoring form."""
    opts = lookups.location_options(read_table(spark, data_dir, "buyers"),
                                    read_table(spark, data_dir, "merchants"))
    path = path or shared_path(spark, "location_options", unique=True)
    opts.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


LOCATION_OPTIONS_SQL = f"""
SELECT 'customer_zips_by_state' AS list_name, customer_state AS state, CAST(NULL AS VARCHAR) AS city,
       list_sort(list_distinct(list(CAST(customer_zip_code_prefix AS VARCHAR)))) AS options
FROM buyers WHERE customer_state IS NOT NULL GROUP BY customer_state
UNION ALL
SELECT 'seller_cities_by_state', seller_state, NULL,
       list_sort(list_distinct(list({strip_sql('seller_city')})))
FROM merchants WHERE seller_state IS NOT NULL GROUP BY seller_state
UNION ALL
SELECT 'seller_zips_by_state', seller_state, NULL,
       list_sort(list_distinct(list(CAST(seller_zip_code_prefix AS VARCHAR))))
FROM merchants WHERE seller_state IS NOT NULL GROUP BY seller_state
UNION ALL
SELECT 'seller_zips_by_state_city', seller_state, {strip_sql('seller_city')},
       list_sort(list_distinct(list(CAST(seller_zip_code_prefix AS VARCHAR))))
FROM merchants WHERE seller_state IS NOT NULL AND seller_city IS NOT NULL
GROUP BY seller_state, {strip_sql('seller_city')}
"""


class ScenarioContext:
    """Lookups shared by the scenario jobs, each built on first use.

    With ``stored`` (a folder written by the training run's lookup step) the
    lookups are read from there; otherwise the reading aggregates come from
    the stored lookups of the raw readings and the fallbacks from the history.
    """

    def __init__(self, spark: SparkSession, data_dir: str, history: DataFrame | None = None,
                 stored: str | None = None):
        self.spark, self.data_dir, self.stored = spark, data_dir, stored
        self.scenarios = read_table(spark, data_dir, "what_if_shipments")
        self._history = history

    def _lookup(self, name: str) -> DataFrame:
        if self.stored is not None:
            return self.spark.read.parquet(os.path.join(self.stored, name))
        return tables.stored_reading_lookup(self.spark, self.data_dir, name)

    @cached_property
    def history(self) -> DataFrame:
        if self._history is not None:
            return self._history
        return tables.feature_table(self.spark, self.data_dir)

    @cached_property
    def zips(self) -> DataFrame:
        return self._lookup("zip_centroids")

    @cached_property
    def key_zips(self) -> DataFrame:
        return self._lookup("zip_city_keys")

    @cached_property
    def states(self) -> DataFrame:
        return self._lookup("state_centroids")

    @cached_property
    def cities(self) -> DataFrame:
        return self._lookup("city_centroids")

    @cached_property
    def fallbacks(self) -> DataFrame:
        if self.stored is not None:
            return self.spark.read.parquet(os.path.join(self.stored, "history_fallbacks"))
        return materialize(lookups.history_fallbacks(self.history), "history_fallbacks")

    def customers(self) -> DataFrame:
        return scenarios.resolve_customer_location(self.scenarios, self.zips, self.fallbacks,
                                                   self.states)

    def sellers(self) -> DataFrame:
        return scenarios.resolve_seller_location(self.scenarios, self.key_zips, self.cities,
                                                 self.states, self.fallbacks)

    def features(self) -> DataFrame:
        return scenarios.scenario_features(self.scenarios, self.customers(), self.sellers())


def resolve_customer_location_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ScenarioContext(spark, data_dir).customers()


_TYPED = "nullif({c}, '')"
_SCENARIO_LOOKUP_CTES = _FALLBACKS_CTE + """,
gfb AS (SELECT median_lat AS glat, median_lng AS glng, modal_seller_state AS gstate
        FROM fallbacks WHERE scope = 'all'),
key_geo AS (SELECT geolocation_zip_code_prefix AS zip, geolocation_lat, geolocation_lng,
                   lower(""" + strip_sql("geolocation_city") + """) AS city, geolocation_state AS state
            FROM geo_readings WHERE geolocation_zip_code_prefix IS NOT NULL),
kz_point AS (SELECT zip, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng FROM key_geo GROUP BY 1),
kz_city AS (SELECT zip, city FROM (SELECT zip, city, row_number() OVER (PARTITION BY zip
              ORDER BY count(*) DESC, city) AS rn FROM key_geo WHERE city IS NOT NULL GROUP BY 1, 2)
            WHERE rn = 1),
kz_state AS (SELECT zip, state FROM (SELECT zip, state, row_number() OVER (PARTITION BY zip
              ORDER BY count(*) DESC, state) AS rn FROM key_geo WHERE state IS NOT NULL GROUP BY 1, 2)
             WHERE rn = 1),
key_zips AS (SELECT p.zip, p.lat, p.lng, c.city, s.state FROM kz_point p
             LEFT JOIN kz_city c ON c.zip = p.zip LEFT JOIN kz_state s ON s.zip = p.zip),
city_centroids AS (SELECT geolocation_state AS state, lower(""" + strip_sql("geolocation_city") + """) AS city,
                          avg(geolocation_lat) AS city_lat, avg(geolocation_lng) AS city_lng
                   FROM geo_readings WHERE geolocation_state IS NOT NULL AND geolocation_city IS NOT NULL
                   GROUP BY 1, 2),
cust AS (
  SELECT w.scenario_id,
    CASE WHEN z.zip_code_prefix IS NOT NULL THEN z.geolocation_lat
         WHEN h.customer_state IS NOT NULL THEN h.median_lat
         WHEN s.state IS NOT NULL THEN s.state_lat ELSE g.glat END AS customer_lat,
    CASE WHEN z.zip_code_prefix IS NOT NULL THEN z.geolocation_lng
         WHEN h.customer_state IS NOT NULL THEN h.median_lng
         WHEN s.state IS NOT NULL THEN s.state_lng ELSE g.glng END AS customer_lng,
    CASE WHEN z.zip_code_prefix IS NOT NULL THEN 'customer ZIP prefix match'
         WHEN h.customer_state IS NOT NULL THEN 'customer state historical median'
         WHEN s.state IS NOT NULL THEN 'customer state centroid fallback'
         ELSE 'global customer coordinate fallback' END AS customer_location_tier
  FROM what_if_shipments w
  LEFT JOIN zip_centroids z ON TRY_CAST(""" + _DIGITS_SQL.format(c="w.customer_zip_prefix") + """ AS BIGINT)
                               = z.zip_code_prefix
  LEFT JOIN (SELECT * FROM fallbacks WHERE scope = 'state') h
         ON nullif(w.customer_state, '') = h.customer_state
  LEFT JOIN state_centroids s ON nullif(w.customer_state, '') = s.state
  CROSS JOIN gfb g),
sell AS (
  SELECT w.scenario_id,
    CASE WHEN z.zip IS NOT NULL THEN z.state WHEN c.state IS NOT NULL THEN nullif(w.seller_state, '')
         WHEN s.state IS NOT NULL THEN nullif(w.seller_state, '') ELSE g.gstate END AS seller_state,
    CASE WHEN z.zip IS NOT NULL THEN z.city
         WHEN c.state IS NOT NULL THEN """ + strip_sql("w.seller_city") + """
         ELSE coalesce(nullif(""" + strip_sql("w.seller_city") + """, ''), 'Unknown city') END AS seller_city,
    CASE WHEN z.zip IS NOT NULL THEN z.lat WHEN c.state IS NOT NULL THEN c.city_lat
         WHEN s.state IS NOT NULL THEN s.state_lat ELSE g.glat END AS seller_lat,
    CASE WHEN z.zip IS NOT NULL THEN z.lng WHEN c.state IS NOT NULL THEN c.city_lng
         WHEN s.state IS NOT NULL THEN s.state_lng ELSE g.glng END AS seller_lng,
    CASE WHEN z.zip IS NOT NULL THEN 'seller ZIP prefix match'
         WHEN c.state IS NOT NULL THEN 'seller city/state centroid match'
         WHEN s.state IS NOT NULL THEN 'seller state centroid fallback'
         ELSE 'global seller coordinate fallback' END AS seller_location_tier
  FROM what_if_shipments w
  LEFT JOIN key_zips z ON TRY_CAST(""" + _DIGITS_SQL.format(c="w.seller_zip_prefix") + """ AS BIGINT) = z.zip
  LEFT JOIN city_centroids c ON nullif(w.seller_state, '') = c.state
       AND nullif(lower(""" + strip_sql("w.seller_city") + """), '') = c.city
  LEFT JOIN state_centroids s ON nullif(w.seller_state, '') = s.state
  CROSS JOIN gfb g)"""

RESOLVE_CUSTOMER_LOCATION_SQL = with_feature_table("SELECT * FROM cust", extra_ctes=_SCENARIO_LOOKUP_CTES)


def resolve_seller_location_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ScenarioContext(spark, data_dir).sellers()


RESOLVE_SELLER_LOCATION_SQL = with_feature_table("SELECT * FROM sell", extra_ctes=_SCENARIO_LOOKUP_CTES)


def scenario_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ScenarioContext(spark, data_dir).features()


SCENARIO_FEATURES_SQL = with_feature_table("""
SELECT w.scenario_id, w.promised_lead_days, w.purchase_hour, w.is_holiday,
       CAST(w.day_of_week IN ('Saturday', 'Sunday') AS INTEGER) AS is_weekend,
       w.day_of_week, w.month, w.customer_state, c.customer_lat, c.customer_lng,
       s.seller_state AS proxy_seller_state, s.seller_city, d.km AS distance_km,
       """ + tables.BAND_SQL.format(d="d.km") + """ AS distance_band,
       w.customer_state || '->' || coalesce(s.seller_state, 'UNK') AS route_pair,
       CAST(coalesce(w.customer_state = coalesce(s.seller_state, 'UNK'), false) AS INTEGER)
         AS seller_state_match,
       c.customer_location_tier, s.seller_location_tier
FROM what_if_shipments w JOIN cust c USING (scenario_id) JOIN sell s USING (scenario_id)
CROSS JOIN LATERAL (SELECT """ + tables.haversine_sql("s.seller_lat", "s.seller_lng", "c.customer_lat",
                                                      "c.customer_lng") + """ AS km) d""",
    extra_ctes=_SCENARIO_LOOKUP_CTES)


def fill_default_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    history = tables.feature_table(spark, data_dir)
    filled = scenarios.fill_default_features(read_table(spark, data_dir, "what_if_shipments"),
                                             history, WITH_DISTANCE_FEATURES)
    return filled.select("scenario_id", *scenarios.FORM_ABSENT_FEATURES)


def _default_sql(f: str, numeric: bool) -> str:
    if numeric:
        return f"(SELECT median(CAST({f} AS DOUBLE)) FROM feature_table) AS {f}"
    return (f"coalesce((SELECT CAST({f} AS VARCHAR) FROM feature_table WHERE {f} IS NOT NULL "
            f"GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1), 'UNK') AS {f}")


FILL_DEFAULT_FEATURES_SQL = with_feature_table(
    "SELECT w.scenario_id, d.* FROM what_if_shipments w CROSS JOIN (SELECT "
    + ", ".join(_default_sql(f, f not in ("proxy_seller_state", "distance_band", "route_pair"))
                for f in scenarios.FORM_ABSENT_FEATURES) + ") d")


def stratified_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.stratified_split(tables.feature_table(spark, data_dir)).select(
        "order_id", "is_delayed", "split")


def chronological_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.chronological_split(tables.feature_table(spark, data_dir)).select(
        "order_id", "order_purchase_timestamp", "split")


CHRONOLOGICAL_SPLIT_SQL = with_feature_table("""
SELECT order_id, order_purchase_timestamp,
       CASE WHEN row_number() OVER (ORDER BY order_purchase_timestamp, order_id)
                 <= floor(count(*) OVER () * 0.8) THEN 'train' ELSE 'test' END AS split
FROM feature_table""")
