"""Jobs that plan with the past: delivery promises per lane, and what late deliveries cost in returning buyers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.promises import suggest_promises
from ..operators.repurchase import repurchase_curve
from ..operators.splits import chronological_split
from ..sources.tables import read_table
from . import tables
from .modeling_jobs import CHRONO_CTE
from .tables import with_feature_table


def suggest_promised_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promises chosen on the earlier orders and tested on the later ones."""
    return suggest_promises(chronological_split(tables.feature_table(spark, data_dir)))


# Tries every number of days on every order.
SUGGEST_PROMISED_DATES_SQL = with_feature_table("""
SELECT l.lane AS shipping_lane, l.train_orders, CAST(l.lead AS INTEGER) AS lead_days, count(t.p) AS test_orders,
       100 * avg(t.is_delayed) AS old_delayed_pct,
       CASE WHEN l.lead IS NOT NULL THEN 100 * avg(CAST(t.d > t.day + to_days(CAST(l.lead AS INTEGER)) AS INTEGER)) END AS new_delayed_pct,
       avg(t.promised_lead_days) AS old_promised_days,
       avg(epoch_us(t.day + to_days(CAST(l.lead AS INTEGER))) - epoch_us(t.p)) / 86400e6 AS new_promised_days
FROM lanes l LEFT JOIN o t ON t.lane IS NOT DISTINCT FROM l.lane AND NOT t.is_train GROUP BY l.lane, l.train_orders, l.lead""",
    extra_ctes=CHRONO_CTE + """,
o AS (SELECT proxy_seller_state || ' -> ' || customer_state AS lane, is_train, is_delayed, promised_lead_days,
             order_purchase_timestamp AS p, date_trunc('day', order_purchase_timestamp)::TIMESTAMP AS day,
             order_delivered_customer_date AS d FROM chrono),
leads AS (SELECT CAST(range AS INTEGER) AS lead FROM range(0, (SELECT coalesce(max(datediff('day', p, d)), 0) + 2 FROM o))),
usual AS (SELECT sum(is_delayed) AS late, count(*) AS n FROM o WHERE is_train),
tried AS (SELECT lane, lead, count(*) AS n, count(*) FILTER (WHERE d > day + to_days(lead)) AS late
          FROM o CROSS JOIN leads WHERE is_train GROUP BY 1, 2),
overall AS (SELECT min(lead) AS lead FROM (SELECT lead, sum(n) AS n, sum(late) AS late FROM tried GROUP BY 1) t, usual u
            WHERE t.late * u.n <= u.late * t.n),
own AS (SELECT t.lane, min(lead) AS lead FROM tried t, usual u WHERE t.late * u.n <= u.late * t.n GROUP BY 1),
lanes AS (SELECT a.lane, a.train_orders, coalesce(own.lead, (SELECT lead FROM overall)) AS lead
          FROM (SELECT lane, count(*) FILTER (WHERE is_train) AS train_orders FROM o GROUP BY 1) a
          LEFT JOIN own ON own.lane IS NOT DISTINCT FROM a.lane)""")


def repurchase_after_delivery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return repurchase_curve(tables.feature_table(spark, data_dir), read_table(spark, data_dir, "shop_orders"),
                            read_table(spark, data_dir, "buyers"))


# Looks through all purchases of a person for every delivery.
REPURCHASE_AFTER_DELIVERY_SQL = with_feature_table("""
SELECT is_delayed, days, at_risk, returned, 100 * (1 - product(1 - returned / at_risk) OVER (PARTITION BY is_delayed ORDER BY days)) AS returned_pct
FROM (SELECT a.is_delayed, a.days, count(*) AS at_risk, count(*) FILTER (WHERE b.returned AND b.days = a.days) AS returned
      FROM (SELECT DISTINCT is_delayed, days FROM followed WHERE returned) a
      JOIN followed b ON a.is_delayed = b.is_delayed AND b.days >= a.days GROUP BY 1, 2)""", extra_ctes="""
deliveries AS (SELECT DISTINCT order_id, customer_unique_id AS person, order_delivered_customer_date AS d, is_delayed FROM feature_table),
purchases AS (SELECT b.customer_unique_id AS person, o.order_id, o.order_purchase_timestamp AS p
              FROM shop_orders o JOIN buyers b ON o.customer_id = b.customer_id),
ends AS (SELECT d.order_id, d.person, d.d, d.is_delayed, min(p.p) AS back FROM deliveries d
         LEFT JOIN purchases p ON p.person = d.person AND p.order_id <> d.order_id AND p.p > d.d GROUP BY 1, 2, 3, 4),
followed AS (SELECT is_delayed, back IS NOT NULL AS returned, (epoch_us(coalesce(back, latest)) - epoch_us(d)) // 86400000000 AS days
             FROM ends, (SELECT max(order_purchase_timestamp) AS latest FROM shop_orders) WHERE coalesce(back, latest) >= d)""")
