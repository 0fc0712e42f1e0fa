"""Queries about channels and accounts: credited orders, the funnel, rings of coupon abusers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators import marketing
from shopflow.plans import alerts, inputs
from shopflow.plans.changes import PARSE_ORDER_SQL
from shopflow.plans.intake import PARSE_EVENT_SQL, PARSE_STARTUP_SQL
from shopflow.sources.workspace import new_run_dir


def order_channel(spark: SparkSession, root: str) -> DataFrame:
    """Each order credited to the channel of the buyer's last app start before it."""
    return marketing.order_channel(inputs.orders(spark, root), inputs.startups(spark, root))


def channel_funnel(spark: SparkSession, root: str) -> DataFrame:
    """How many accounts of each channel went on to click, fill the cart and order."""
    logs = inputs.startups(spark, root), inputs.events(spark, root)
    return marketing.channel_funnel(*logs, inputs.orders(spark, root))


def abuse_rings(spark: SparkSession, root: str) -> DataFrame:
    """Coupon-abusing accounts with the ring that shared devices tie them into."""
    return marketing.abuse_rings(alerts.coupon_alerts(spark, root), new_run_dir(spark, "abuse-rings"))


ORDER_CHANNEL_SQL = f"""
WITH o AS (SELECT id, user_id, total_amount, epoch_ms(strptime(create_time, '%Y-%m-%d %H:%M:%S')) AS ms FROM ({PARSE_ORDER_SQL})),
s AS (SELECT uid, mid, ch, ts FROM ({PARSE_STARTUP_SQL}) WHERE uid IS NOT NULL)
SELECT id, user_id, total_amount, ch, mid, ts AS startup_ts FROM (SELECT o.*, s.ch, s.mid, s.ts,
    row_number() OVER (PARTITION BY o.id ORDER BY s.ts DESC NULLS LAST, s.mid NULLS FIRST, s.ch NULLS FIRST) AS latest
  FROM o LEFT JOIN s ON s.uid = o.user_id AND s.ts <= o.ms) WHERE latest = 1
"""

CHANNEL_FUNNEL_SQL = f"""
WITH s AS (SELECT uid, ch, ts FROM (SELECT *, row_number() OVER (PARTITION BY uid ORDER BY ts, ch NULLS FIRST) AS n
    FROM ({PARSE_STARTUP_SQL}) WHERE uid IS NOT NULL) WHERE n = 1),
e AS (SELECT uid, evid, ts FROM ({PARSE_EVENT_SQL})),
c AS (SELECT s.uid, min(e.ts) AS ts FROM s JOIN e ON e.uid = s.uid AND evid = 'clickItem' AND e.ts >= s.ts GROUP BY 1),
k AS (SELECT c.uid, min(e.ts) AS ts FROM c JOIN e ON e.uid = c.uid AND evid = 'addCart' AND e.ts >= c.ts GROUP BY 1),
b AS (SELECT DISTINCT k.uid FROM k JOIN ({PARSE_ORDER_SQL}) o ON o.user_id = k.uid
  AND epoch_ms(strptime(o.create_time, '%Y-%m-%d %H:%M:%S')) >= k.ts)
SELECT ch, count(*) AS opened, count(c.uid) AS clicked, count(k.uid) AS carted, count(b.uid) AS ordered
FROM s LEFT JOIN c ON c.uid = s.uid LEFT JOIN k ON k.uid = s.uid LEFT JOIN b ON b.uid = s.uid GROUP BY 1
"""

# Reaches every account from every other over any number of shared devices.
ABUSE_RINGS_SQL = f"""
WITH RECURSIVE a AS MATERIALIZED ({alerts.COUPON_ALERTS_SQL}), l AS MATERIALIZED (SELECT DISTINCT mid, unnest(uids) AS uid FROM a),
r AS (SELECT uid AS start, uid FROM l UNION SELECT r.start, y.uid FROM r JOIN l x ON x.uid = r.uid JOIN l y ON y.mid = x.mid),
g AS (SELECT start AS uid, min(uid) AS ring_id FROM r GROUP BY 1),
d AS (SELECT DISTINCT g.ring_id, l.mid FROM l JOIN g ON g.uid = l.uid),
n AS (SELECT d.ring_id, count(DISTINCT d.mid) AS devices, count(*) AS alerts FROM d JOIN a ON a.mid = d.mid GROUP BY 1)
SELECT g.uid, g.ring_id, count(*) OVER (PARTITION BY g.ring_id) AS accounts, n.devices, n.alerts FROM g JOIN n ON n.ring_id = g.ring_id
"""
