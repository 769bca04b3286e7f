"""Column expressions shared by training, reporting and scoring.

Every function here maps Columns to a Column and stays inside Spark's
built-in expression set, so whole-stage code generation covers it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in kilometres used for every great-circle distance.
EARTH_RADIUS_KM = 6371.0088

# Right-closed distance bands in kilometres: (upper bound, label); the last band is open.
DISTANCE_BANDS = [
    (50.0, "0-50"),
    (150.0, "50-150"),
    (300.0, "150-300"),
    (600.0, "300-600"),
    (1000.0, "600-1000"),
]
OPEN_BAND = "1000+"
BAND_LABELS = [label for _, label in DISTANCE_BANDS] + [OPEN_BAND]

# Calendar names in calendar order.
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# Unicode White_Space characters, as one regex class; used to strip text the way
# Python's str.strip() does for the spellings found in the data.
WHITESPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)
_STRIP_PATTERN = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"

MICROS_PER_DAY = 86_400_000_000.0


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_double(c: Column | str) -> Column:
    """NaN becomes null, so null-aware operators treat both alike."""
    c = col_(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def haversine_km(lat1, lng1, lat2, lng2) -> Column:
    """Great-circle distance in km; null when any coordinate is null."""
    p1, p2 = F.radians(col_(lat1)), F.radians(col_(lat2))
    l1, l2 = F.radians(col_(lng1)), F.radians(col_(lng2))
    dlat = p2 - p1
    dlng = l2 - l1
    h = F.pow(F.sin(dlat / 2.0), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlng / 2.0), 2)
    # Cap rounding overshoot only; a plain least() would turn null into 1.
    h = F.when(h > 1.0, F.lit(1.0)).otherwise(h)
    return F.lit(2.0 * EARTH_RADIUS_KM) * F.asin(F.sqrt(h))


def distance_band(km) -> Column:
    """Right-closed band label; null, NaN or negative distance gives null."""
    km = col_(km)
    expr = F.when(km.isNull() | F.isnan(km) | (km < 0), F.lit(None).cast("string"))
    for upper, label in DISTANCE_BANDS:
        expr = expr.when(km <= upper, F.lit(label))
    return expr.otherwise(F.lit(OPEN_BAND))


def micros_between(start, end) -> Column:
    """Exact difference end - start in whole microseconds."""
    # Subtracting zone-free times gives an interval that no time zone enters.
    seconds = (col_(end) - col_(start)).cast("interval second").cast("decimal(24,6)")
    return (seconds * 1_000_000).cast("bigint")


def days_between(start, end) -> Column:
    """Exact difference end - start in fractional days (microsecond precision)."""
    return micros_between(start, end).cast("double") / F.lit(MICROS_PER_DAY)


def weekday_name(ts) -> Column:
    return F.date_format(col_(ts), "EEEE")


def month_abbrev(ts) -> Column:
    return F.date_format(col_(ts), "MMM")


def is_weekend(ts) -> Column:
    # weekday(): Monday = 0 ... Sunday = 6
    return (F.weekday(col_(ts)) >= 5).cast("int")


def strip_ws(c) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col_(c), _STRIP_PATTERN, "")


def city_key(c) -> Column:
    """Lookup key for a city name: stripped and lower-cased, accents kept."""
    return F.lower(strip_ws(c))


def parse_zip_text(c) -> Column:
    """All decimal digits of a typed ZIP read as one integer; null if there are none."""
    digits = F.regexp_replace(col_(c), "[^0-9]", "")
    return F.when(digits == "", F.lit(None).cast("bigint")).otherwise(digits.try_cast("bigint"))


def route_pair(customer_state, seller_state) -> Column:
    """Customer-first state route, no spaces; a missing seller state reads 'UNK'."""
    return F.concat(col_(customer_state), F.lit("->"), F.coalesce(col_(seller_state), F.lit("UNK")))


def state_match(customer_state, seller_state) -> Column:
    seller = F.coalesce(col_(seller_state), F.lit("UNK"))
    return F.coalesce((col_(customer_state) == seller).cast("int"), F.lit(0))


def shipping_lane(seller_state, customer_state) -> Column:
    """Seller-first lane key with spaces around the arrow."""
    return F.concat(col_(seller_state), F.lit(" -> "), col_(customer_state))


def weekday_index(name) -> Column:
    return F.array_position(F.array(*[F.lit(d) for d in WEEKDAYS]), col_(name)).cast("int") - 1


def month_index(name) -> Column:
    return F.array_position(F.array(*[F.lit(m) for m in MONTHS]), col_(name)).cast("int")


def safe_ratio(num, den) -> Column:
    """num / den, 0.0 when den is 0 (ANSI-safe)."""
    return F.coalesce(F.try_divide(col_(num).cast("double"), col_(den).cast("double")), F.lit(0.0))
