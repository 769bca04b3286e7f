"""The two tables everything else reads: the base table and the feature table.

``base_table`` is delivered orders with buyer columns, buyer point and the
nearest seller; ``feature_table`` adds label and features and filters to valid
rows.  Both are materialised once (checkpoint or a written table in the shared
folder), so the reports, splits and models that follow never recompute the
geocoding and nearest-seller search.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import features as feat
from ..operators import geo
from ..session import materialize, shared_path
from ..sources.tables import read_table

# What every base-table row says about its distance.
NEAREST_SELLER_NOTE = "distance_km: great-circle distance from the buyer to the nearest seller, whoever shipped the order"

# Raised when a change of the code changes what is stored, so that older tables are built anew.
LOOKUP_FORMAT = 1
FEATURE_FORMAT = 1

BASE_COLUMNS = [
    "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
    "order_delivered_carrier_date", "order_delivered_customer_date",
    "order_estimated_delivery_date", "customer_unique_id", "customer_zip_code_prefix",
    "customer_city", "customer_state", "customer_lat", "customer_lng", "distance_km",
    "proxy_seller_id", "proxy_seller_state", "distance_proxy_note",
]

FEATURE_COLUMNS = [
    "order_id", "customer_id", "order_status", "order_purchase_timestamp",
    "order_delivered_customer_date", "order_estimated_delivery_date", "customer_state",
    "customer_lat", "customer_lng", "distance_km", "proxy_seller_id", "proxy_seller_state",
    "delay_days", "late_days_vs_estimate", "is_delayed", "day_of_week", "month", "month_num",
    "purchase_hour", "is_weekend", "promised_lead_days", "is_holiday", "route_pair",
    "seller_state_match", "distance_band",
]


@dataclass
class GeoLookups:
    zips: DataFrame
    states: DataFrame


def geo_lookups(readings: DataFrame) -> GeoLookups:
    """ZIP and state centroids, checkpointed: every later join reuses them."""
    return GeoLookups(zips=materialize(geo.zip_centroids(readings), "zip_centroids"),
                      states=materialize(geo.state_centroids(readings), "state_centroids"))


# Aggregates of the raw readings that locating jobs look points up in.
READING_LOOKUPS = {
    "zip_centroids": geo.zip_centroids,
    "state_centroids": geo.state_centroids,
    "zip_city_keys": lambda readings: geo.zip_centroids(readings, normalize_city=True),
    "city_centroids": geo.city_centroids,
}


def stored_reading_lookup(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of READING_LOOKUPS over the readings in ``data_dir``, stored for reuse.

    The readings are the largest input and many jobs need the same small
    aggregates of them, so each is published once per version of the readings
    (and of the stored format); later jobs read the stored table instead of scanning
    the readings again.
    """
    from ..sources import store
    from ..sources.tables import table_path

    key = store.fingerprint(spark, [table_path(data_dir, "geo_readings")])
    path = shared_path(spark, "geo_lookups", f"v{LOOKUP_FORMAT}-{key}", name)
    if store.exists(spark, path):
        return spark.read.parquet(path)
    return publish(READING_LOOKUPS[name](read_table(spark, data_dir, "geo_readings")), path)


def stored_geo_lookups(spark: SparkSession, data_dir: str) -> GeoLookups:
    """ZIP and state centroids of the readings in ``data_dir``, stored for reuse."""
    return GeoLookups(zips=stored_reading_lookup(spark, data_dir, "zip_centroids"),
                      states=stored_reading_lookup(spark, data_dir, "state_centroids"))


def publish(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a staging folder and rename it to ``path``.

    Readers see a complete table or none; when a concurrent build of the same
    inputs published first, its identical table is kept.
    """
    import uuid

    from ..sources import store

    spark = df.sparkSession
    stage = f"{path}.staging-{uuid.uuid4().hex[:8]}"
    df.write.mode("overwrite").parquet(stage)
    if not store.rename(spark, stage, path):
        if not store.exists(spark, path):
            raise RuntimeError(f"could not publish table to {path}")
        store.remove_staged(spark, stage)
    return spark.read.parquet(path)


def located_rows(spark: SparkSession, data_dir: str, lookups: GeoLookups | None = None):
    """Delivered orders joined to located buyers, plus the located sellers."""
    orders = read_table(spark, data_dir, "shop_orders")
    buyers = read_table(spark, data_dir, "buyers")
    merchants = read_table(spark, data_dir, "merchants")
    if lookups is None:
        lookups = stored_geo_lookups(spark, data_dir)
    cust = geo.locate_customers(buyers, lookups.zips, lookups.states)
    sellers = geo.locate_sellers(merchants, lookups.zips, lookups.states)
    rows = feat.with_buyers(feat.delivered_orders(orders), cust)
    return rows, cust, sellers


def locate_buyers(spark: SparkSession, data_dir: str, lookups: GeoLookups | None = None) -> DataFrame:
    """Buyers with their point and nearest seller, null where they have none."""
    _, cust, sellers = located_rows(spark, data_dir, lookups)
    nearest = geo.nearest_seller(
        cust.where(F.col("customer_lat").isNotNull() & F.col("customer_lng").isNotNull()),
        sellers)
    return geo.attach_nearest_seller(cust, nearest)


def stored_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """``locate_buyers``, stored once per version of the buyers, merchants and readings."""
    from ..sources import store
    from ..sources.tables import table_path

    key = store.fingerprint(spark, [table_path(data_dir, t) for t in ("buyers", "merchants", "geo_readings")])
    path = shared_path(spark, "located_buyers", f"v{LOOKUP_FORMAT}-{key}")
    if store.exists(spark, path):
        return spark.read.parquet(path)
    return publish(locate_buyers(spark, data_dir), path)


def base_table(spark: SparkSession, data_dir: str, lookups: GeoLookups | None = None) -> DataFrame:
    """Delivered orders with buyer columns and point, nearest seller and distance.

    The pre-fill rows are materialised: the fill median reads them twice and
    the output once, and nothing upstream is recomputed.
    """
    # Buyers get their seller first, so the orders are shuffled once, by customer.
    orders = feat.delivered_orders(read_table(spark, data_dir, "shop_orders"))
    joined = materialize(feat.with_buyers(orders, locate_buyers(spark, data_dir, lookups)), "located_orders")
    filled = geo.fill_missing_distance(joined)
    return filled.withColumn("distance_proxy_note", F.lit(NEAREST_SELLER_NOTE)).select(*BASE_COLUMNS)


def feature_rows(spark: SparkSession, data_dir: str, lookups: GeoLookups | None = None) -> DataFrame:
    """All base columns plus the features, for valid delivered orders (lazy)."""
    base = base_table(spark, data_dir, lookups)
    calendar = read_table(spark, data_dir, "holiday_calendar")
    return feat.build_features(base, calendar)


def write_feature_table(df: DataFrame, path: str) -> DataFrame:
    """Write the feature table as Parquet and return it read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


FEATURE_INPUTS = ["shop_orders", "buyers", "merchants", "geo_readings", "holiday_calendar"]


def stored_feature_path(spark: SparkSession, data_dir: str) -> str:
    """Where the feature table of these inputs (and this format) is stored."""
    from ..sources import store
    from ..sources.tables import table_path

    key = store.fingerprint(spark, [table_path(data_dir, t) for t in FEATURE_INPUTS])
    return shared_path(spark, "feature_tables", f"v{FEATURE_FORMAT}-{key}")


def state_folder(spark: SparkSession, data_dir: str, name: str) -> str:
    """The folder where a job keeps what it has done with these inputs, the same for every call."""
    from ..sources import store
    from ..sources.tables import table_path

    key = store.fingerprint(spark, [table_path(data_dir, t) for t in FEATURE_INPUTS])
    return shared_path(spark, name, f"v{FEATURE_FORMAT}-{key}")


def build_feature_table(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Build the feature table (all base and feature columns) and publish it.

    The table is written to a staging folder and renamed into place, so
    readers see a complete table or none.  Returns the stored table.
    """
    path = path or stored_feature_path(spark, data_dir)
    return publish(feature_rows(spark, data_dir), path)


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored feature table of these inputs, built first if there is none.

    Reports, splits and models all read this one Parquet table instead of
    re-running geocoding and the neighbour search; reading it back also
    cuts the lineage.
    """
    from ..sources import store

    path = stored_feature_path(spark, data_dir)
    if store.exists(spark, path):
        return spark.read.parquet(path)
    return build_feature_table(spark, data_dir, path)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the same tables, used by the tests as an oracle.
# ---------------------------------------------------------------------------

HAVERSINE_SQL = (
    "(2 * 6371.0088 * asin(sqrt(CASE WHEN ({h}) > 1 THEN 1.0 ELSE ({h}) END)))"
)


def haversine_sql(lat1: str, lng1: str, lat2: str, lng2: str) -> str:
    """DuckDB expression for the great-circle distance in km."""
    h = (f"pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * "
         f"cos(radians({lat2})) * pow(sin((radians({lng2}) - radians({lng1})) / 2), 2)")
    return HAVERSINE_SQL.format(h=h)


GEO_LOOKUPS_CTES = """
zc_point AS (
  SELECT geolocation_zip_code_prefix AS zip_code_prefix,
         avg(geolocation_lat) AS geolocation_lat, avg(geolocation_lng) AS geolocation_lng
  FROM geo_readings WHERE geolocation_zip_code_prefix IS NOT NULL GROUP BY 1),
zc_city AS (
  SELECT zip, city FROM (
    SELECT geolocation_zip_code_prefix AS zip, geolocation_city AS city,
           row_number() OVER (PARTITION BY geolocation_zip_code_prefix
                              ORDER BY count(*) DESC, geolocation_city) AS rn
    FROM geo_readings
    WHERE geolocation_zip_code_prefix IS NOT NULL AND geolocation_city IS NOT NULL
    GROUP BY 1, 2) WHERE rn = 1),
zc_state AS (
  SELECT zip, state FROM (
    SELECT geolocation_zip_code_prefix AS zip, geolocation_state AS state,
           row_number() OVER (PARTITION BY geolocation_zip_code_prefix
                              ORDER BY count(*) DESC, geolocation_state) AS rn
    FROM geo_readings
    WHERE geolocation_zip_code_prefix IS NOT NULL AND geolocation_state IS NOT NULL
    GROUP BY 1, 2) WHERE rn = 1),
zip_centroids AS (
  SELECT p.zip_code_prefix, p.geolocation_lat, p.geolocation_lng,
         c.city AS geolocation_city, s.state AS geolocation_state
  FROM zc_point p LEFT JOIN zc_city c ON c.zip = p.zip_code_prefix
  LEFT JOIN zc_state s ON s.zip = p.zip_code_prefix),
state_centroids AS (
  SELECT geolocation_state AS state, median(geolocation_lat) AS state_lat,
         median(geolocation_lng) AS state_lng
  FROM geo_readings WHERE geolocation_state IS NOT NULL GROUP BY 1)
"""

BASE_TABLE_CTES = GEO_LOOKUPS_CTES + """,
located_customers AS (
  SELECT b.customer_id, b.customer_unique_id, b.customer_zip_code_prefix, b.customer_city,
         b.customer_state,
         coalesce(z.geolocation_lat, s.state_lat) AS customer_lat,
         coalesce(z.geolocation_lng, s.state_lng) AS customer_lng
  FROM buyers b
  LEFT JOIN zip_centroids z ON b.customer_zip_code_prefix = z.zip_code_prefix
  LEFT JOIN state_centroids s ON b.customer_state = s.state),
located_sellers AS (
  SELECT m.seller_id, m.seller_zip_code_prefix, m.seller_city, m.seller_state,
         coalesce(z.geolocation_lat, s.state_lat) AS seller_lat,
         coalesce(z.geolocation_lng, s.state_lng) AS seller_lng
  FROM merchants m
  LEFT JOIN zip_centroids z ON m.seller_zip_code_prefix = z.zip_code_prefix
  LEFT JOIN state_centroids s ON m.seller_state = s.state),
customer_points AS (
  SELECT DISTINCT customer_lat, customer_lng FROM located_customers
  WHERE customer_lat IS NOT NULL AND customer_lng IS NOT NULL),
point_nearest AS (
  SELECT customer_lat, customer_lng, distance_km, proxy_seller_id, proxy_seller_state FROM (
    SELECT p.customer_lat, p.customer_lng, """ + haversine_sql(
        "p.customer_lat", "p.customer_lng", "s.seller_lat", "s.seller_lng") + """ AS distance_km,
           s.seller_id AS proxy_seller_id, s.seller_state AS proxy_seller_state,
           row_number() OVER (PARTITION BY p.customer_lat, p.customer_lng
             ORDER BY """ + haversine_sql(
        "p.customer_lat", "p.customer_lng", "s.seller_lat", "s.seller_lng") + """, s.seller_id) AS rn
    FROM customer_points p CROSS JOIN located_sellers s
    WHERE s.seller_lat IS NOT NULL AND s.seller_lng IS NOT NULL AND s.seller_id IS NOT NULL)
  WHERE rn = 1),
order_rows AS (
  SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp,
         o.order_approved_at, o.order_delivered_carrier_date, o.order_delivered_customer_date,
         o.order_estimated_delivery_date, c.customer_unique_id, c.customer_zip_code_prefix,
         c.customer_city, c.customer_state, c.customer_lat, c.customer_lng,
         n.distance_km, n.proxy_seller_id, n.proxy_seller_state
  FROM shop_orders o
  LEFT JOIN located_customers c ON o.customer_id = c.customer_id
  LEFT JOIN point_nearest n ON c.customer_lat = n.customer_lat AND c.customer_lng = n.customer_lng
  WHERE o.order_status = 'delivered'),
fill_value AS (
  SELECT median(distance_km) AS fill_km FROM order_rows
  WHERE customer_lat IS NOT NULL AND customer_lng IS NOT NULL AND distance_km IS NOT NULL),
base_table AS (
  SELECT r.order_id, r.customer_id, r.order_status, r.order_purchase_timestamp,
         r.order_approved_at, r.order_delivered_carrier_date, r.order_delivered_customer_date,
         r.order_estimated_delivery_date, r.customer_unique_id, r.customer_zip_code_prefix,
         r.customer_city, r.customer_state, r.customer_lat, r.customer_lng,
         CASE WHEN r.customer_lat IS NOT NULL AND r.customer_lng IS NOT NULL
                   AND r.distance_km IS NOT NULL THEN r.distance_km ELSE f.fill_km END AS distance_km,
         CASE WHEN r.customer_lat IS NOT NULL AND r.customer_lng IS NOT NULL
                   AND r.distance_km IS NOT NULL THEN r.proxy_seller_id END AS proxy_seller_id,
         CASE WHEN r.customer_lat IS NOT NULL AND r.customer_lng IS NOT NULL
                   AND r.distance_km IS NOT NULL THEN r.proxy_seller_state ELSE 'UNK' END
           AS proxy_seller_state,
         '""" + NEAREST_SELLER_NOTE + """' AS distance_proxy_note
  FROM order_rows r CROSS JOIN fill_value f)
"""

DAYS_SQL = "(CAST(datediff('microsecond', {a}, {b}) AS DOUBLE) / 86400000000.0)"


def days_sql(a: str, b: str) -> str:
    return DAYS_SQL.format(a=a, b=b)


BAND_SQL = """CASE WHEN {d} IS NULL OR isnan({d}) OR {d} < 0 THEN NULL
  WHEN {d} <= 50 THEN '0-50' WHEN {d} <= 150 THEN '50-150' WHEN {d} <= 300 THEN '150-300'
  WHEN {d} <= 600 THEN '300-600' WHEN {d} <= 1000 THEN '600-1000' ELSE '1000+' END"""

FEATURE_TABLE_CTES = BASE_TABLE_CTES + """,
holiday_dates AS (SELECT DISTINCT holiday_date FROM holiday_calendar WHERE holiday_date IS NOT NULL),
feature_rows AS (
  SELECT b.*,
         """ + days_sql("b.order_purchase_timestamp", "b.order_delivered_customer_date") + """ AS delay_days,
         """ + days_sql("b.order_estimated_delivery_date", "b.order_delivered_customer_date") + """
           AS late_days_vs_estimate,
         """ + days_sql("b.order_purchase_timestamp", "b.order_estimated_delivery_date") + """
           AS promised_lead_days,
         strftime(b.order_purchase_timestamp, '%A') AS day_of_week,
         strftime(b.order_purchase_timestamp, '%b') AS month,
         CAST(month(b.order_purchase_timestamp) AS INTEGER) AS month_num,
         CAST(hour(b.order_purchase_timestamp) AS INTEGER) AS purchase_hour,
         CAST(CASE WHEN isodow(b.order_purchase_timestamp) >= 6 THEN 1 ELSE 0 END AS INTEGER)
           AS is_weekend,
         CAST(CASE WHEN h.holiday_date IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS is_holiday,
         b.customer_state || '->' || coalesce(b.proxy_seller_state, 'UNK') AS route_pair,
         CAST(coalesce(b.customer_state = coalesce(b.proxy_seller_state, 'UNK'), false) AS INTEGER)
           AS seller_state_match,
         """ + BAND_SQL.format(d="b.distance_km") + """ AS distance_band
  FROM base_table b
  LEFT JOIN holiday_dates h ON CAST(b.order_purchase_timestamp AS DATE) = h.holiday_date
  WHERE b.order_purchase_timestamp IS NOT NULL AND b.order_delivered_customer_date IS NOT NULL
    AND b.order_estimated_delivery_date IS NOT NULL AND b.customer_state IS NOT NULL),
feature_table AS (
  SELECT *, CAST(CASE WHEN late_days_vs_estimate > 0 THEN 1 ELSE 0 END AS INTEGER) AS is_delayed
  FROM feature_rows WHERE delay_days >= 0 AND promised_lead_days >= 0)
"""

BASE_TABLE_SQL = "WITH " + BASE_TABLE_CTES + "SELECT " + ", ".join(BASE_COLUMNS) + " FROM base_table"

FEATURE_TABLE_SQL = ("WITH " + FEATURE_TABLE_CTES + "SELECT " + ", ".join(FEATURE_COLUMNS)
                     + " FROM feature_table")


def with_feature_table(select_sql: str, extra_ctes: str = "") -> str:
    """Reference SQL of a query that reads the feature table (as ``feature_table``).

    ``extra_ctes`` ("name AS (...), ...") may define further steps over it.
    """
    more = (", " + extra_ctes) if extra_ctes else ""
    return "WITH " + FEATURE_TABLE_CTES + more + ", q AS (" + select_sql + ") SELECT * FROM q"
