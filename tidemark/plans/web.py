"""Web traffic jobs over ``web_events`` and ``devices``: enrichment, rollups, dashboards,
rolling metrics, funnels and host summaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import last_day
from tidemark.operators import analytics, enrich
from tidemark.session import new_location
from tidemark.sources.catalog import reuse_cached, upsert
from tidemark.sources.files import read_parquet, stored, write_parquet
from tidemark.sources.tables import load


def _events(spark, data_dir):
    return load(spark, data_dir, "web_events")


def _devices(spark, data_dir):
    return load(spark, data_dir, "devices")


def events_enriched_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with its day and device families."""
    return enrich.enrich_events_left(_events(spark, data_dir), _devices(spark, data_dir))


def events_enriched_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events with a user and a known device, joined to the device's attributes."""
    return enrich.enrich_events_inner(_events(spark, data_dir), _devices(spark, data_dir))


def events_enriched_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inner enrichment with a referrer default and upper-cased browsers."""
    return enrich.enrich_events_typed(events_enriched_inner(spark, data_dir))


def user_device_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (user, device): event count and distinct hosts."""
    return enrich.user_device_aggregate(_events(spark, data_dir))


def user_device_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-device aggregate once, feed both rollups from the cached copy, write
    them, then release the cache."""
    user_path = new_location(spark, "user_device_rollup")
    device_path = new_location(spark, "device_user_rollup")
    devices = _devices(spark, data_dir)
    reuse_cached(enrich.user_device_aggregate(_events(spark, data_dir)), [
        lambda agg: write_parquet(enrich.user_device_rollup(agg), user_path),
        lambda agg: write_parquet(enrich.device_user_rollup(agg, devices), device_path),
    ])
    return read_parquet(spark, user_path)


def device_user_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (device, device type): the users seen on it."""
    return enrich.device_user_rollup(enrich.user_device_aggregate(_events(spark, data_dir)),
                                     _devices(spark, data_dir))


def user_device_datelist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active dates per (user, browser); overwrites the output table."""
    target = new_location(spark, "user_device_datelist")
    write_parquet(enrich.device_activity_datelist(_events(spark, data_dir), _devices(spark, data_dir)), target)
    return read_parquet(spark, target)


def device_datelist_ints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each (user, browser) date list as integer day numbers."""
    datelists = enrich.device_activity_datelist(_events(spark, data_dir), _devices(spark, data_dir))
    return enrich.datelist_to_ints(datelists, "device_activity_datelist")


def device_hits_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits by device at four grains; the result is stored as the dashboard table."""
    target = new_location(spark, "device_hits_dashboard")
    write_parquet(analytics.device_hits_dashboard(_events(spark, data_dir), _devices(spark, data_dir)), target)
    return read_parquet(spark, target)


def rolling_traffic_metrics(spark: SparkSession, data_dir: str, min_total: int = 500) -> DataFrame:
    """Daily hits per url and channel with rolling, running and share metrics."""
    return analytics.rolling_traffic_metrics(_events(spark, data_dir), _devices(spark, data_dir), min_total)


def url_funnel_conversion(spark: SparkSession, data_dir: str, goal: str = "/api/v1/user",
                          min_hits: int = 100) -> DataFrame:
    """Per url, the share of hits followed the same day by a visit to the goal url."""
    return analytics.funnel_conversion(_events(spark, data_dir), goal, min_hits)


def signup_attribution(spark: SparkSession, data_dir: str, signup_url: str = "/signup") -> DataFrame:
    """Sign-ups per referrer channel, by the channel a user came through first and last before it."""
    return analytics.signup_attribution(_events(spark, data_dir), signup_url)


def host_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (month, host): hits and visitor set."""
    return analytics.host_monthly_summary(_events(spark, data_dir))


def weekly_retention_cohorts(spark: SparkSession, data_dir: str, start: dt.date | None = None,
                             end: dt.date | None = None) -> DataFrame:
    """Retention of weekly first-activity cohorts, week by week, over all events or a range."""
    events = _events(spark, data_dir)
    return analytics.weekly_retention_cohorts(events, start, end or last_day(events))


def device_dimension_refresh(spark: SparkSession, data_dir: str, dimension: str | None = None,
                             target: str | None = None) -> DataFrame:
    """Devices that events use but the dimension lacks, with first and last hit and hits.

    Each is registered in a new copy of the dimension, written to ``target``, with unknown
    attributes; rows already there stay as they are. ``dimension`` is a stored copy to refresh
    instead of the raw table, so a second run on the first one's target finds nothing.
    """
    devices = load(spark, data_dir, "devices") if dimension is None else read_parquet(spark, dimension)
    used = (_events(spark, data_dir).where("device_id IS NOT NULL").groupBy("device_id")
            .agg(F.min("event_time").alias("first_hit"), F.max("event_time").alias("last_hit"),
                 F.count(F.lit(1)).alias("hits")))
    missing = stored(used.join(devices, "device_id", "left_anti"), "missing_devices")
    write_parquet(upsert(devices, missing.select("device_id"), ["device_id"], []),
                  target or new_location(spark, "devices"))
    return missing


def approx_host_daily_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct visitors and exact hits per host and day."""
    return analytics.approx_daily_visitors(_events(spark, data_dir))


# ------------------------------------------------------------------ reference SQL (DuckDB)

_UNIQUE_DEVICES = "SELECT DISTINCT device_id, browser_type, device_type, os_type FROM devices"
_DAY = "CAST(timezone('UTC', event_time) AS DATE)"

DEVICE_DIMENSION_REFRESH_SQL = """
SELECT device_id, min(event_time) AS first_hit, max(event_time) AS last_hit, count(*) AS hits
FROM web_events WHERE device_id IS NOT NULL AND device_id NOT IN (SELECT device_id FROM devices)
GROUP BY device_id
"""

EVENTS_ENRICHED_LEFT_SQL = f"""
WITH d AS ({_UNIQUE_DEVICES})
SELECT e.url, e.referrer, e.user_id, e.device_id, e.host, e.event_time,
       CAST(timezone('UTC', e.event_time) AS DATE) AS event_date,
       d.browser_type AS browser_family, d.device_type, d.os_type AS os_family
FROM web_events e LEFT JOIN d ON e.device_id = d.device_id
"""

EVENTS_ENRICHED_INNER_SQL = f"""
WITH d AS ({_UNIQUE_DEVICES})
SELECT e.user_id, e.device_id, d.browser_type, d.os_type, d.device_type, e.referrer, e.host, e.url, e.event_time
FROM web_events e JOIN d ON e.device_id = d.device_id
WHERE e.user_id IS NOT NULL
"""

EVENTS_ENRICHED_TYPED_SQL = f"""
WITH d AS ({_UNIQUE_DEVICES})
SELECT e.user_id, e.device_id, upper(d.browser_type) AS browser_type, d.os_type, d.device_type,
       coalesce(e.referrer, 'unknown') AS referrer, e.host, e.url, e.event_time
FROM web_events e JOIN d ON e.device_id = d.device_id
WHERE e.user_id IS NOT NULL
"""

USER_DEVICE_AGGREGATE_SQL = """
SELECT user_id, device_id, count(*) AS event_count, list_sort(list(DISTINCT host)) AS hosts
FROM web_events WHERE user_id IS NOT NULL GROUP BY user_id, device_id
"""

USER_DEVICE_ROLLUP_SQL = """
WITH a AS (SELECT user_id, device_id, count(*) AS event_count FROM web_events
           WHERE user_id IS NOT NULL GROUP BY user_id, device_id)
SELECT user_id, max(event_count) AS max_device_hits,
       coalesce(list_sort(list(DISTINCT device_id) FILTER (WHERE device_id IS NOT NULL)), []) AS devices
FROM a GROUP BY user_id
"""

DEVICE_USER_ROLLUP_SQL = """
WITH d AS (SELECT DISTINCT device_id, device_type FROM devices)
SELECT e.device_id, d.device_type, list_sort(list(DISTINCT e.user_id)) AS users
FROM web_events e JOIN d ON e.device_id = d.device_id
WHERE e.user_id IS NOT NULL GROUP BY e.device_id, d.device_type
"""

USER_DEVICE_DATELIST_SQL = f"""
WITH d AS (SELECT DISTINCT device_id, browser_type FROM devices)
SELECT e.user_id, d.browser_type, list_sort(list(DISTINCT {_DAY})) AS device_activity_datelist
FROM web_events e JOIN d ON e.device_id = d.device_id
WHERE e.user_id IS NOT NULL GROUP BY e.user_id, d.browser_type
"""

DEVICE_DATELIST_INTS_SQL = f"""
WITH d AS (SELECT DISTINCT device_id, browser_type FROM devices)
SELECT e.user_id, d.browser_type,
       list_transform(list_sort(list(DISTINCT {_DAY})), lambda x: CAST(x - DATE '1970-01-01' AS INTEGER)) AS datelist_int
FROM web_events e JOIN d ON e.device_id = d.device_id
WHERE e.user_id IS NOT NULL GROUP BY e.user_id, d.browser_type
"""

DEVICE_HITS_DASHBOARD_SQL = f"""
WITH d AS ({_UNIQUE_DEVICES}),
j AS (SELECT coalesce(d.os_type, 'unknown') AS os_type, coalesce(d.device_type, 'unknown') AS device_type,
             coalesce(d.browser_type, 'unknown') AS browser_type
      FROM web_events e JOIN d ON e.device_id = d.device_id)
SELECT CASE WHEN grouping(os_type) = 0 AND grouping(device_type) = 0 AND grouping(browser_type) = 0
              THEN 'os_type__device_type__browser'
            WHEN grouping(browser_type) = 0 THEN 'browser_type'
            WHEN grouping(device_type) = 0 THEN 'device_type'
            ELSE 'os_type' END AS aggregation_level,
       CASE WHEN grouping(os_type) = 1 THEN '(overall)' ELSE os_type END AS os_type,
       CASE WHEN grouping(device_type) = 1 THEN '(overall)' ELSE device_type END AS device_type,
       CASE WHEN grouping(browser_type) = 1 THEN '(overall)' ELSE browser_type END AS browser_type,
       count(*) AS number_of_hits
FROM j GROUP BY GROUPING SETS ((os_type, device_type, browser_type), (browser_type), (device_type), (os_type))
"""

ROLLING_TRAFFIC_METRICS_SQL = f"""
WITH d AS (SELECT DISTINCT device_id FROM devices),
ch AS (SELECT CASE WHEN referrer LIKE '%linkedin%' THEN 'Linkedin'
                   WHEN referrer LIKE '%t.co%' THEN 'Twitter'
                   WHEN referrer LIKE '%google%' THEN 'Google'
                   WHEN referrer LIKE '%lnkd%' THEN 'Linkedin'
                   WHEN referrer LIKE '%quillfeather%' THEN 'On Site'
                   WHEN referrer LIKE '%tidepoolhq%' THEN 'On Site'
                   ELSE referrer END AS referrer, url, {_DAY} AS event_date
       FROM web_events e JOIN d ON e.device_id = d.device_id),
daily AS (SELECT referrer, url, event_date, count(*) AS count FROM ch WHERE referrer IS NOT NULL
          GROUP BY referrer, url, event_date),
m AS (SELECT *,
        sum(count) OVER (PARTITION BY referrer, url ORDER BY event_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS weekly_rolling_count,
        sum(count) OVER (PARTITION BY referrer, url ORDER BY event_date ROWS BETWEEN 13 PRECEDING AND 6 PRECEDING) AS previous_weekly_rolling_count,
        sum(count) OVER (PARTITION BY referrer, url ORDER BY event_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total,
        count / sum(count) OVER (PARTITION BY referrer, url, date_trunc('month', event_date)) AS pct_of_month,
        count / sum(count) OVER (PARTITION BY referrer, url) AS pct_of_total,
        sum(count) OVER (PARTITION BY referrer, url) AS total
      FROM daily)
SELECT referrer, url, event_date, count, CAST(weekly_rolling_count AS BIGINT) AS weekly_rolling_count,
       CAST(previous_weekly_rolling_count AS BIGINT) AS previous_weekly_rolling_count,
       CAST(running_total AS BIGINT) AS running_total, pct_of_month, pct_of_total
FROM m WHERE total > 500
"""

URL_FUNNEL_CONVERSION_SQL = f"""
WITH dedup AS (SELECT DISTINCT url, host, user_id, event_time FROM web_events WHERE user_id IS NOT NULL),
hits AS (SELECT DISTINCT user_id, event_time, url, {_DAY} AS day FROM dedup),
scored AS (
  SELECT h.url,
         EXISTS (SELECT 1 FROM hits l WHERE l.user_id = h.user_id AND l.day = h.day
                 AND l.event_time > h.event_time) AS counted,
         EXISTS (SELECT 1 FROM hits l WHERE l.user_id = h.user_id AND l.day = h.day
                 AND l.event_time > h.event_time AND l.url = '/api/v1/user') AS converted
  FROM hits h)
SELECT url, count(*) AS hits, count(*) FILTER (WHERE converted) / count(*) AS conversion_rate
FROM scored WHERE counted GROUP BY url
HAVING count(*) FILTER (WHERE converted) > 0 AND count(*) > 100
"""

SIGNUP_ATTRIBUTION_SQL = """
WITH s AS (SELECT user_id, min(event_time) AS signed_at FROM web_events
           WHERE user_id IS NOT NULL AND url = '/signup' GROUP BY user_id),
c AS (SELECT user_id, event_time,
             CASE WHEN referrer LIKE '%linkedin%' THEN 'Linkedin' WHEN referrer LIKE '%t.co%' THEN 'Twitter'
                  WHEN referrer LIKE '%google%' THEN 'Google' WHEN referrer LIKE '%lnkd%' THEN 'Linkedin'
                  WHEN referrer LIKE '%quillfeather%' OR referrer LIKE '%tidepoolhq%' THEN 'On Site'
                  ELSE referrer END AS channel FROM web_events),
t AS (SELECT s.user_id, coalesce(first(channel ORDER BY event_time, channel), 'Direct') AS first_touch,
             coalesce(first(channel ORDER BY event_time DESC, channel), 'Direct') AS last_touch
      FROM s LEFT JOIN c ON c.user_id = s.user_id AND c.event_time <= s.signed_at AND channel NOT IN ('', 'On Site')
      GROUP BY s.user_id)
SELECT channel, CAST(sum(f) AS BIGINT) AS first_touch_signups, CAST(sum(l) AS BIGINT) AS last_touch_signups
FROM (SELECT first_touch AS channel, 1 AS f, 0 AS l FROM t UNION ALL SELECT last_touch, 0, 1 FROM t) GROUP BY channel
"""

HOST_MONTHLY_SUMMARY_SQL = f"""
SELECT CAST(date_trunc('month', {_DAY}) AS DATE) AS month_start, host, count(*) AS hit_count,
       coalesce(list_sort(list(DISTINCT user_id) FILTER (WHERE user_id IS NOT NULL)), []) AS unique_visitors
FROM web_events GROUP BY ALL
"""

WEEKLY_RETENTION_COHORTS_SQL = f"""
WITH w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', {_DAY}) AS DATE) AS wk FROM web_events
           WHERE user_id IS NOT NULL AND {_DAY} BETWEEN DATE '2023-01-01' AND DATE '2023-02-28'),
c AS (SELECT user_id, min(wk) AS cohort_week FROM w GROUP BY user_id),
a AS (SELECT c.cohort_week, CAST((w.wk - c.cohort_week) / 7 AS INTEGER) AS weeks_since_first,
             count(*) AS active_users
      FROM w JOIN c USING (user_id) GROUP BY ALL),
s AS (SELECT cohort_week, count(*) AS cohort_users FROM c GROUP BY cohort_week)
SELECT a.cohort_week, a.weeks_since_first, s.cohort_users, a.active_users,
       a.active_users / s.cohort_users AS retention
FROM a JOIN s USING (cohort_week)
"""
