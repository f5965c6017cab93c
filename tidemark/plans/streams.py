"""Streaming jobs over the ``event_payloads`` topic: decode with quarantine, geo enrichment,
tumbling window counts (two sinks from one source), sessionization, and lateness reports.

Each job is a Structured Streaming query with its own checkpoint and an exactly-once file
sink. Called as a query, a job replays the topic as a bounded run (``availableNow``) and
returns what its sink holds; ``trigger`` switches it to a continuous 10-second trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.graph import pick_row_by
from tidemark.operators.history import as_of_join
from tidemark.session import new_location, shared_root
from tidemark.sources.files import read_table_or_none
from tidemark.sources.tables import load, table_path
from tidemark.streaming import decode as dec
from tidemark.streaming import runner, windows
from tidemark.streaming.geo import geo_lookup_join
from tidemark.streaming.lateness import lateness_audit

BOUNDED = {"availableNow": True}
WATERMARK = "15 seconds"
WINDOW = "5 minutes"
SESSION_GAP_SECONDS = 300
# Topic files that one micro-batch reads at most.
FILES_PER_BATCH = 1000
HOST, HOST_REFERRER, VISITOR = ["host"], ["host", "referrer"], ["ip", "host"]
# Hosts whose sessions are averaged: a domain suffix, and an explicit list.
SESSION_HOST_SUFFIX = "quillfeather.io"
SESSION_HOSTS = ("www.quillfeather.io", "blog.quillfeather.io", "learn.tidepoolhq.com")

DECODED_SCHEMA = ("kafka_offset bigint, url string, referrer string, user_agent string, host string, ip string, "
                  "headers string, event_time string, event_timestamp timestamp")
PROCESSED_SCHEMA = ("kafka_offset bigint, ip string, event_timestamp timestamp, referrer string, host string, "
                    "url string, geodata string")
HOST_HITS_SCHEMA = "window_start timestamp, host string, num_hits bigint"
HOST_REFERRER_HITS_SCHEMA = "window_start timestamp, host string, referrer string, num_hits bigint"
DELIVERED_COLUMNS = ("kafka_offset", "url", "referrer", "user_agent", "host", "ip", "headers", "event_timestamp")
DELIVERED_SCHEMA = ("digest string, kafka_offset bigint, url string, referrer string, user_agent string, host string, "
                    "ip string, headers string, event_timestamp timestamp")
VISITS_SCHEMA = "kafka_offset bigint, ip string, host string, event_timestamp timestamp"
SESSIONS_SCHEMA = "ip string, host string, session_start timestamp, session_end timestamp, num_events bigint"


def _topic(data_dir: str) -> str:
    return table_path(data_dir, "event_payloads")


def _read(spark: SparkSession, data_dir: str) -> DataFrame:
    return runner.read_topic_stream(spark, _topic(data_dir), max_files_per_trigger=FILES_PER_BATCH)


def run_decode(spark: SparkSession, data_dir: str, root: str, trigger: dict | None = BOUNDED) -> str:
    """Decode the topic; good records to ``<root>/out/events``, the rest (offset and raw
    value) to ``<root>/out/quarantine``."""
    decoded = dec.decode_payloads(_read(spark, data_dir))
    sink = runner.batch_replacing_sink(f"{root}/out", lambda b: {"events": dec.good_events(b),
                                                                 "quarantine": dec.quarantined(b)})
    query = runner.start_query(decoded, sink, f"{root}/checkpoint", trigger=trigger)
    query.awaitTermination()
    return root


def decode_event_payloads(spark: SparkSession, data_dir: str, root: str | None = None,
                          trigger: dict | None = BOUNDED) -> DataFrame:
    """Decoded good records; malformed ones are in the quarantine output beside them."""
    root = run_decode(spark, data_dir, root or new_location(spark, "decode_event_payloads"), trigger)
    return runner.read_sink(spark, f"{root}/out/events", DECODED_SCHEMA)


def run_geo_enrichment(spark: SparkSession, data_dir: str, root: str, trigger: dict | None = BOUNDED) -> str:
    """Stateless enrichment: each good record gets its location, appended to the processed
    events sink (a replayed batch replaces its output) and published as JSON records."""
    good = dec.good_events(dec.decode_payloads(_read(spark, data_dir)))
    ranges = load(spark, data_dir, "ip_locations")
    processed = geo_lookup_join(good, "ip", ranges).select(
        "kafka_offset", "ip", "event_timestamp", "referrer", "host", "url", "geodata")
    sink = runner.batch_replacing_sink(f"{root}/out", lambda b: {
        "processed_events": b,
        "published": (b.select(F.to_json(F.struct("*")).alias("value")), "text")})
    query = runner.start_query(processed, sink, f"{root}/checkpoint", trigger=trigger)
    query.awaitTermination()
    return root


def stream_geo_enrichment(spark: SparkSession, data_dir: str, root: str | None = None,
                          trigger: dict | None = BOUNDED) -> DataFrame:
    root = run_geo_enrichment(spark, data_dir, root or new_location(spark, "stream_geo_enrichment"), trigger)
    return runner.read_sink(spark, f"{root}/out/processed_events", PROCESSED_SCHEMA)


def run_event_dedup(spark: SparkSession, data_dir: str, root: str, trigger: dict | None = BOUNDED) -> str:
    """Append each event of the topic once to ``<root>/events``, whenever its copies arrive.

    A copy has the same payload text, known by its SHA-256. Each batch keeps the first delivery
    and leaves out what earlier batches stored, so nothing is held in streaming state and no
    copy can come too late. A repeated batch replaces its own output.
    """
    table = f"{root}/events"
    good = dec.decode_payloads(_read(spark, data_dir)).where("good").select(
        *DELIVERED_COLUMNS, F.sha2("value", 256).alias("digest"))

    def append_new(batch: DataFrame, batch_id: int) -> None:
        events = pick_row_by(batch, "digest", "kafka_offset", DELIVERED_COLUMNS, largest=False)
        stored = read_table_or_none(batch.sparkSession, table, DELIVERED_SCHEMA + ", batch_id bigint")
        if stored is not None:
            events = events.join(stored.where(F.col("batch_id") < batch_id).select("digest"), "digest", "left_anti")
        events.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")

    runner.start_query(good, append_new, f"{root}/checkpoint", trigger=trigger).awaitTermination()
    return root


def topic_event_dedup(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Every well-formed event of the topic exactly once, although some are delivered again."""
    root = run_event_dedup(spark, data_dir, root or new_location(spark, "topic_events"))
    return runner.read_sink(spark, f"{root}/events", DELIVERED_SCHEMA).drop("digest")


def _watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    good = dec.good_events(dec.decode_payloads(_read(spark, data_dir)))
    return windows.watermark_late_events(good, "event_timestamp", WATERMARK)


def _with_open(spark: SparkSession, sink: str, schema: str, checkpoint: str, still_open, keys) -> DataFrame:
    """What a job has appended, and what its state still holds open."""
    closed = runner.read_sink(spark, sink, schema)
    state = runner.open_groups(spark, checkpoint)
    return closed if state is None else closed.unionByName(still_open(state, keys))


def run_tumbling_fan_out(spark: SparkSession, data_dir: str, root: str, trigger: dict | None = BOUNDED,
                         state_partitions: int | None = None) -> str:
    """One decoded, watermarked source feeding two window aggregations, each with its own
    sink and checkpoint; each window is appended once, when the watermark closes it.
    ``state_partitions`` fixes the number of state partitions."""
    events = _watermarked(spark, data_dir)
    jobs = {"host_hits": HOST, "host_referrer_hits": HOST_REFERRER}
    with runner.recorded_progress(spark, f"{root}/progress") as progress:
        with runner.stream_settings(spark, state_partitions):
            queries = [runner.start_query(windows.tumbling_counts(events, keys, WINDOW),
                                          runner.batch_replacing_sink(f"{root}/{name}"),
                                          f"{root}/checkpoints/{name}", trigger=trigger, name=progress.query_name(name))
                       for name, keys in jobs.items()]
        runner.await_all(queries)
    return root


def tumbling_host_hits(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Hits per host in 5-minute event-time windows (15-second watermark). Given the ``root`` of an
    earlier run, it goes on with the records that have arrived since."""
    root = run_tumbling_fan_out(spark, data_dir, root or new_location(spark, "tumbling_hits"))
    return _with_open(spark, f"{root}/host_hits", HOST_HITS_SCHEMA, f"{root}/checkpoints/host_hits",
                      windows.open_tumbling_counts, HOST)


def tumbling_host_referrer_hits(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Hits per host and referrer in 5-minute event-time windows (15-second watermark)."""
    root = run_tumbling_fan_out(spark, data_dir, root or new_location(spark, "tumbling_hits"))
    return _with_open(spark, f"{root}/host_referrer_hits", HOST_REFERRER_HITS_SCHEMA,
                      f"{root}/checkpoints/host_referrer_hits", windows.open_tumbling_counts, HOST_REFERRER)


def run_sessionize(spark: SparkSession, data_dir: str, root: str, trigger: dict | None = BOUNDED,
                   state_partitions: int | None = None) -> str:
    """Sessions per (ip, host) with a 5-minute gap, appended once each when closed.
    ``state_partitions`` fixes the number of state partitions."""
    sessions = windows.sessionize(_watermarked(spark, data_dir), VISITOR, SESSION_GAP_SECONDS)
    with runner.recorded_progress(spark, f"{root}/progress") as progress:
        with runner.stream_settings(spark, state_partitions):
            query = runner.start_query(sessions, runner.batch_replacing_sink(f"{root}/sessions"), f"{root}/checkpoint",
                                       trigger=trigger, name=progress.query_name("sessions"))
        query.awaitTermination()
    return root


def sessionize_ip_host(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Sessions per (ip, host). Given the ``root`` of an earlier run, it goes on with the records
    that have arrived since."""
    root = run_sessionize(spark, data_dir, root or new_location(spark, "sessions"))
    return _with_open(spark, f"{root}/sessions", SESSIONS_SCHEMA, f"{root}/checkpoint", windows.open_sessions, VISITOR)


def referrer_channel_sessions(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Sessions per referrer channel of their first event. The stream decodes new records into a
    stored table and the report reads that, so records count however late they arrive."""
    return windows.channel_sessions(decode_event_payloads(spark, data_dir, root), VISITOR, SESSION_GAP_SECONDS)


def avg_session_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean events per session over hosts ending in the site's domain."""
    return windows.avg_session_events(sessionize_ip_host(spark, data_dir), SESSION_HOST_SUFFIX)


def avg_session_events_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean events per session for each listed host."""
    return windows.avg_session_events_by_host(sessionize_ip_host(spark, data_dir), SESSION_HOSTS)


def follow_ups(first: DataFrame, later: DataFrame, keys: list[str], within_seconds: int, ts: str = "event_timestamp") -> DataFrame:
    """Add to every row of ``first`` the offset and time of the key's earliest row in ``later`` that
    comes after it, by at most ``within_seconds`` (smallest offset on ties), or NULLs."""
    # Seen backwards in time, the next follow-up is the last one that came before.
    back = -F.unix_micros(ts)
    answers = later.groupBy(*keys, back.alias("_since")).agg(
        F.min("kafka_offset").alias("next_offset"), F.min(ts).alias("next_time"))
    found = as_of_join(first.withColumn("_back", back), answers, keys, "_back", "_since", ["next_offset", "next_time"])
    in_time = F.unix_micros("next_time") + F.col("_back") <= within_seconds * 1_000_000
    return found.withColumns({c: F.when(in_time, F.col(c)) for c in ("next_offset", "next_time")}).drop("_back")


def home_page_signups(spark: SparkSession, data_dir: str, root: str | None = None, within_seconds: int = 1800) -> DataFrame:
    """Home-page views, each with the visitor's first sign-up in the half hour after it, if any.

    The stream appends the views and sign-ups of each batch to stored tables, and the report pairs
    what is stored. So rows pair up whichever comes first and however late, and none is lost or
    counted twice when the job stops and goes on. Given the ``root`` of an earlier run, only the
    records that have arrived since are read.
    """
    root = root or new_location(spark, "home_page_signups")
    steps = {"home": "/", "signup": "/signup"}
    visits = dec.good_events(dec.decode_payloads(_read(spark, data_dir))).where(F.col("url").isin(*steps.values())).select(
        "kafka_offset", "ip", "host", "event_timestamp", "url")
    sink = runner.batch_replacing_sink(f"{root}/out", lambda b: {
        name: b.where(F.col("url") == url).drop("url") for name, url in steps.items()})
    runner.start_query(visits, sink, f"{root}/checkpoint", trigger=BOUNDED).awaitTermination()
    home, signup = (runner.read_sink(spark, f"{root}/out/{name}", VISITS_SCHEMA) for name in steps)
    return follow_ups(home, signup, VISITOR, within_seconds).select(
        "kafka_offset", "ip", "host", F.col("event_timestamp").alias("home_time"),
        F.col("next_offset").alias("signup_offset"), F.col("next_time").alias("signup_time"))


def late_payload_audit(spark: SparkSession, data_dir: str, delay_seconds: float = 15.0) -> DataFrame:
    """Per topic partition: good records, records behind the watermark, and the worst lag."""
    shared_root(spark)
    decoded = dec.decode_payloads(load(spark, data_dir, "event_payloads"))
    # The JSON decode runs once: its narrow result is checkpointed to shared storage and the
    # two passes of the running-maximum scan read that instead of re-parsing every payload.
    good = decoded.where(F.col("good")).select("kafka_offset", "kafka_partition", "event_timestamp").checkpoint()
    return lateness_audit(good, delay_seconds)


# ------------------------------------------------------------------ reference SQL (DuckDB)

_GOOD = r"""
parsed AS (SELECT kafka_offset, kafka_partition, value, json_valid(value) AND json_type(value) = 'OBJECT' AS ok
           FROM event_payloads),
good AS (SELECT kafka_offset, kafka_partition,
                json_extract_string(value, '$.url') AS url, json_extract_string(value, '$.referrer') AS referrer,
                json_extract_string(value, '$.user_agent') AS user_agent, json_extract_string(value, '$.host') AS host,
                json_extract_string(value, '$.ip') AS ip, json_extract_string(value, '$.headers') AS headers,
                json_extract_string(value, '$.event_time') AS event_time,
                CAST(strptime(json_extract_string(value, '$.event_time'), '%Y-%m-%dT%H:%M:%S.%gZ') AS TIMESTAMPTZ)
                  AS event_timestamp
         FROM parsed
         WHERE ok AND regexp_full_match(coalesce(json_extract_string(value, '$.event_time'), ''),
                                        '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z'))"""

DECODE_EVENT_PAYLOADS_SQL = f"""
WITH {_GOOD}
SELECT kafka_offset, url, referrer, user_agent, host, ip, headers, event_time, event_timestamp FROM good
"""

STREAM_GEO_ENRICHMENT_SQL = f"""
WITH {_GOOD},
ips AS (SELECT *, CASE WHEN regexp_full_match(coalesce(ip, ''),
                     '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])')
                       THEN CAST(split_part(ip, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(ip, '.', 2) AS BIGINT) * 65536
                            + CAST(split_part(ip, '.', 3) AS BIGINT) * 256 + CAST(split_part(ip, '.', 4) AS BIGINT) END AS v
        FROM good)
SELECT i.kafka_offset, i.ip, i.event_timestamp, i.referrer, i.host, i.url,
       CASE WHEN l.country IS NULL THEN '{{}}'
            ELSE CAST(json_object('country', l.country, 'state', coalesce(l.state, ''), 'city', coalesce(l.city, ''))
                      AS VARCHAR) END AS geodata
FROM ips i LEFT JOIN ip_locations l ON i.v BETWEEN l.ip_start AND l.ip_end
"""

_BUCKET = "to_timestamp(floor(epoch(event_timestamp) / 300) * 300)"

TUMBLING_HOST_HITS_SQL = f"""
WITH {_GOOD}
SELECT {_BUCKET} AS window_start, host, count(host) AS num_hits FROM good GROUP BY ALL
"""

TUMBLING_HOST_REFERRER_HITS_SQL = f"""
WITH {_GOOD}
SELECT {_BUCKET} AS window_start, host, referrer, count(host) AS num_hits FROM good GROUP BY ALL
"""

_SESSIONS = f"""
{_GOOD},
o AS (SELECT ip, host, event_timestamp, kafka_offset,
             CASE WHEN lag(event_timestamp) OVER w IS NULL
                    OR event_timestamp - lag(event_timestamp) OVER w >= INTERVAL 5 MINUTE THEN 1 ELSE 0 END AS new_session
      FROM good WINDOW w AS (PARTITION BY ip, host ORDER BY event_timestamp, kafka_offset)),
n AS (SELECT *, sum(new_session) OVER (PARTITION BY ip, host ORDER BY event_timestamp, kafka_offset
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM o),
sessions AS (SELECT ip, host, min(event_timestamp) AS session_start,
                    max(event_timestamp) + INTERVAL 5 MINUTE AS session_end, count(*) AS num_events
             FROM n GROUP BY ip, host, sid)"""

SESSIONIZE_IP_HOST_SQL = f"WITH {_SESSIONS} SELECT * FROM sessions"

TOPIC_EVENT_DEDUP_SQL = f"""
WITH {_GOOD},
firsts AS (SELECT min(kafka_offset) AS kafka_offset FROM event_payloads GROUP BY value)
SELECT kafka_offset, url, referrer, user_agent, host, ip, headers, event_timestamp
FROM good SEMI JOIN firsts USING (kafka_offset)
"""

REFERRER_CHANNEL_SESSIONS_SQL = f"""
WITH {_GOOD},
o AS (SELECT *, lag(event_timestamp) OVER w AS prior
      FROM good WINDOW w AS (PARTITION BY ip, host ORDER BY event_timestamp, kafka_offset)),
n AS (SELECT *, count(*) FILTER (WHERE prior IS NULL OR event_timestamp - prior >= INTERVAL 5 MINUTE)
                OVER (PARTITION BY ip, host ORDER BY event_timestamp, kafka_offset) AS sid FROM o),
s AS (SELECT first(referrer ORDER BY event_timestamp, kafka_offset) AS referrer, count(*) AS events,
             (epoch_us(max(event_timestamp)) - epoch_us(min(event_timestamp))) / 1e6 AS seconds
      FROM n GROUP BY ip, host, sid)
SELECT CASE WHEN referrer LIKE '%linkedin%' THEN 'Linkedin' WHEN referrer LIKE '%t.co%' THEN 'Twitter'
            WHEN referrer LIKE '%google%' THEN 'Google' WHEN referrer LIKE '%lnkd%' THEN 'Linkedin'
            WHEN referrer LIKE '%quillfeather%' OR referrer LIKE '%tidepoolhq%' THEN 'On Site'
            ELSE referrer END AS referrer_channel,
       count(*) AS sessions, avg(events) AS avg_events, avg(seconds) AS avg_duration_seconds
FROM s GROUP BY 1
"""

HOME_PAGE_SIGNUPS_SQL = f"""
WITH {_GOOD},
v AS MATERIALIZED (SELECT kafka_offset, ip, host, event_timestamp, url FROM good),
p AS (SELECT h.kafka_offset, arg_min(s, (s.event_timestamp, s.kafka_offset)) AS s
      FROM v h JOIN v s ON h.ip = s.ip AND h.host = s.host AND s.event_timestamp > h.event_timestamp
                             AND s.event_timestamp <= h.event_timestamp + INTERVAL 30 MINUTE
      WHERE h.url = '/' AND s.url = '/signup' GROUP BY h.kafka_offset)
SELECT g.kafka_offset, g.ip, g.host, g.event_timestamp AS home_time,
       p.s.kafka_offset AS signup_offset, p.s.event_timestamp AS signup_time
FROM v g LEFT JOIN p USING (kafka_offset) WHERE g.url = '/'
"""

AVG_SESSION_EVENTS_SQL = f"""
WITH {_SESSIONS}
SELECT avg(num_events) AS avg_events_per_session FROM sessions WHERE host LIKE '%quillfeather.io'
"""

AVG_SESSION_EVENTS_BY_HOST_SQL = f"""
WITH {_SESSIONS}
SELECT host, avg(num_events) AS avg_events_per_session FROM sessions
WHERE host IN ('www.quillfeather.io', 'blog.quillfeather.io', 'learn.tidepoolhq.com') GROUP BY host
"""

LATE_PAYLOAD_AUDIT_SQL = f"""
WITH {_GOOD},
s AS (SELECT kafka_partition, event_timestamp,
             max(event_timestamp) OVER (ORDER BY kafka_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
      FROM good),
l AS (SELECT kafka_partition, (epoch_us(prior) - epoch_us(event_timestamp)) / 1e6 AS lag FROM s)
SELECT kafka_partition, count(*) AS good_rows, count(*) FILTER (WHERE lag >= 15) AS late_rows,
       coalesce(max(greatest(coalesce(lag, 0), 0)), 0) AS max_lateness_seconds
FROM l GROUP BY kafka_partition
"""

JSON_COLUMNS = {"stream_geo_enrichment": ("geodata",)}
