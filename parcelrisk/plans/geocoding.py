"""Geocoding jobs: centroids, located entities, nearest seller and coverage.

Each job reads the raw tables from ``data_dir`` and returns a DataFrame; the
``*_SQL`` constants state the same results in DuckDB SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import city_key, strip_ws
from ..operators import geo
from ..sources.tables import read_table
from . import tables
from .tables import GEO_LOOKUPS_CTES, haversine_sql


def zip_centroids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.zip_centroids(read_table(spark, data_dir, "geo_readings"))


ZIP_CENTROIDS_SQL = "WITH " + GEO_LOOKUPS_CTES + "SELECT * FROM zip_centroids"


def state_centroids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.state_centroids(read_table(spark, data_dir, "geo_readings"))


STATE_CENTROIDS_SQL = "WITH " + GEO_LOOKUPS_CTES + "SELECT * FROM state_centroids"


def city_centroids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.city_centroids(read_table(spark, data_dir, "geo_readings"))


# Strip the same Unicode white space as the Spark side.
WS_SQL = ("'^[\\t\\n\\x0B\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}"
          "\\x{202F}\\x{205F}\\x{3000}]+|[\\t\\n\\x0B\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
          "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+$'")


def strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, {WS_SQL}, '', 'g')"


CITY_CENTROIDS_SQL = f"""
SELECT geolocation_state AS state, lower({strip_sql('geolocation_city')}) AS city,
       avg(geolocation_lat) AS city_lat, avg(geolocation_lng) AS city_lng
FROM geo_readings
WHERE geolocation_state IS NOT NULL AND geolocation_city IS NOT NULL
GROUP BY 1, 2
"""


def _lookups(spark: SparkSession, data_dir: str) -> tables.GeoLookups:
    return tables.stored_geo_lookups(spark, data_dir)


def locate_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lk = _lookups(spark, data_dir)
    return geo.locate_customers(read_table(spark, data_dir, "buyers"), lk.zips, lk.states)


LOCATE_CUSTOMERS_SQL = "WITH " + tables.BASE_TABLE_CTES + "SELECT * FROM located_customers"


def locate_sellers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lk = _lookups(spark, data_dir)
    return geo.locate_sellers(read_table(spark, data_dir, "merchants"), lk.zips, lk.states)


LOCATE_SELLERS_SQL = "WITH " + tables.BASE_TABLE_CTES + "SELECT * FROM located_sellers"


def nearest_seller_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest located seller for every located buyer row (repeats kept)."""
    lk = _lookups(spark, data_dir)
    cust = geo.locate_customers(read_table(spark, data_dir, "buyers"), lk.zips, lk.states)
    sellers = geo.locate_sellers(read_table(spark, data_dir, "merchants"), lk.zips, lk.states)
    located = cust.where(F.col("customer_lat").isNotNull() & F.col("customer_lng").isNotNull())
    near = geo.nearest_seller(located, sellers)
    return (geo.attach_nearest_seller(located.select("customer_id", "customer_lat", "customer_lng"),
                                      near)
            .where(F.col("distance_km").isNotNull()))


NEAREST_SELLER_SQL = "WITH " + tables.BASE_TABLE_CTES + """
SELECT c.customer_id, c.customer_lat, c.customer_lng, n.distance_km, n.proxy_seller_id,
       n.proxy_seller_state
FROM located_customers c
JOIN point_nearest n ON c.customer_lat = n.customer_lat AND c.customer_lng = n.customer_lng
"""


def fill_missing_distance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    base = tables.base_table(spark, data_dir)
    return base.select("order_id", "customer_id", "distance_km", "proxy_seller_id",
                       "proxy_seller_state")


FILL_MISSING_DISTANCE_SQL = "WITH " + tables.BASE_TABLE_CTES + """
SELECT order_id, customer_id, distance_km, proxy_seller_id, proxy_seller_state FROM base_table
"""


def zip_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.zip_coverage(read_table(spark, data_dir, "buyers"),
                            read_table(spark, data_dir, "merchants"),
                            read_table(spark, data_dir, "geo_readings"))


ZIP_COVERAGE_SQL = """
WITH z AS (SELECT DISTINCT geolocation_zip_code_prefix AS zip FROM geo_readings
           WHERE geolocation_zip_code_prefix IS NOT NULL),
c AS (SELECT 'customers' AS entity, count(*) AS rows, count(z.zip) AS matched
      FROM buyers b LEFT JOIN z ON b.customer_zip_code_prefix = z.zip),
s AS (SELECT 'sellers' AS entity, count(*) AS rows, count(z.zip) AS matched
      FROM merchants m LEFT JOIN z ON m.seller_zip_code_prefix = z.zip),
u AS (SELECT * FROM c UNION ALL SELECT * FROM s)
SELECT entity, CAST(rows AS BIGINT) AS rows, CAST(matched AS BIGINT) AS matched,
       CASE WHEN rows > 0 THEN matched * 100.0 / rows END AS coverage_pct FROM u
"""


def reading_offsets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Great-circle offset of every reading from its ZIP centroid."""
    return geo.reading_offsets(read_table(spark, data_dir, "geo_readings"),
                               tables.stored_reading_lookup(spark, data_dir, "zip_centroids"))


READING_OFFSETS_SQL = "WITH " + GEO_LOOKUPS_CTES + """
SELECT g.geolocation_zip_code_prefix AS zip_code_prefix, g.geolocation_lat, g.geolocation_lng,
       """ + haversine_sql("z.geolocation_lat", "z.geolocation_lng", "g.geolocation_lat",
                           "g.geolocation_lng") + """ AS offset_km
FROM geo_readings g LEFT JOIN zip_centroids z ON g.geolocation_zip_code_prefix = z.zip_code_prefix
"""


def normalize_places_job(spark: SparkSession, data_dir: str) -> DataFrame:
    m = read_table(spark, data_dir, "merchants")
    return m.select("seller_id", "seller_state", strip_ws("seller_city").alias("seller_city_clean"),
                    city_key("seller_city").alias("city_key"),
                    F.col("seller_zip_code_prefix").cast("string").alias("zip_text"))


NORMALIZE_PLACES_SQL = f"""
SELECT seller_id, seller_state, {strip_sql('seller_city')} AS seller_city_clean,
       lower({strip_sql('seller_city')}) AS city_key,
       CAST(seller_zip_code_prefix AS VARCHAR) AS zip_text
FROM merchants
"""


def nearest_seller_per_reading_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest located seller to every distinct reading point: the all-points join."""
    readings = read_table(spark, data_dir, "geo_readings")
    lk = tables.stored_geo_lookups(spark, data_dir)
    sellers = geo.locate_sellers(read_table(spark, data_dir, "merchants"), lk.zips, lk.states)
    near = geo.nearest_point(readings, sellers, lat="geolocation_lat", lng="geolocation_lng",
                             cand_lat="seller_lat", cand_lng="seller_lng", cand_id="seller_id")
    return near.select("geolocation_lat", "geolocation_lng", "seller_id", "distance_km")


NEAREST_SELLER_PER_READING_SQL = "WITH " + tables.BASE_TABLE_CTES + """,
reading_points AS (SELECT DISTINCT geolocation_lat, geolocation_lng FROM geo_readings
                   WHERE geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL),
ranked AS (
  SELECT p.geolocation_lat, p.geolocation_lng, s.seller_id,
         """ + haversine_sql("p.geolocation_lat", "p.geolocation_lng", "s.seller_lat",
                             "s.seller_lng") + """ AS distance_km
  FROM reading_points p CROSS JOIN located_sellers s
  WHERE s.seller_lat IS NOT NULL AND s.seller_lng IS NOT NULL AND s.seller_id IS NOT NULL)
SELECT geolocation_lat, geolocation_lng, arg_min(seller_id, (distance_km, seller_id)) AS seller_id,
       min(distance_km) AS distance_km
FROM ranked GROUP BY 1, 2
"""


def base_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.base_table(spark, data_dir)


def feature_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the feature table (all columns); return the modelled columns."""
    return tables.build_feature_table(spark, data_dir).select(*tables.FEATURE_COLUMNS)
