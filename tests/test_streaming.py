"""Streaming jobs on small made-up topics: quarantine, exact session gaps, restarts without
double output, geo lookups and the running-maximum scan."""

from __future__ import annotations

import datetime as dt
import json
import random
import time

import pytest

from tidemark.plans import streams
from tidemark.sources.tables import EVENT_PAYLOADS, IP_LOCATIONS
from tidemark.streaming.geo import geo_lookup_join
from tidemark.streaming.lateness import max_before

T0 = dt.datetime(2023, 2, 1, 10, 0, 0, tzinfo=dt.timezone.utc)


def _record(offset, seconds, host="h1", ip="10.0.0.1", referrer=None, event_time=None):
    ts = T0 + dt.timedelta(seconds=seconds)
    text = event_time if event_time is not None else ts.strftime("%Y-%m-%dT%H:%M:%S.") + f"{ts.microsecond // 1000:03d}Z"
    value = json.dumps({"url": "/", "referrer": referrer, "user_agent": "ua", "host": host, "ip": ip,
                        "headers": "{}", "event_time": text})
    return (offset, offset % 2, ts, value)


@pytest.fixture()
def topic_dir(spark, tmp_path):
    """A made-up topic plus a location table, laid out like the raw tables folder."""
    def make(records, ranges=()):
        folder = tmp_path / "data"
        spark.createDataFrame(records, EVENT_PAYLOADS).coalesce(1).write.parquet(str(folder / "stage_payloads"))
        part = next((folder / "stage_payloads").glob("*.parquet"))
        part.rename(folder / "event_payloads.parquet")
        spark.createDataFrame(list(ranges) or [(1, 2, "ZZ", None, None)], IP_LOCATIONS) \
            .coalesce(1).write.parquet(str(folder / "stage_ip"))
        next((folder / "stage_ip").glob("*.parquet")).rename(folder / "ip_locations.parquet")
        return str(folder)
    return make


def test_decode_quarantines_and_keeps_every_record(spark, topic_dir, tmp_path):
    # Made-up malformed records: truncated JSON, a JSON array, a bad time, an empty time.
    records = [_record(1, 0), (2, 0, T0, '{"url": "/x", "host": '), (3, 0, T0, '[{"url": "/"}]'),
               _record(4, 1, event_time="2023/02/01 10:00:01"), _record(5, 2, event_time=""),
               _record(6, 3, host=None)]
    data = topic_dir(records)
    root = str(tmp_path / "decode")
    good = streams.decode_event_payloads(spark, data, root=root)
    bad = spark.read.parquet(f"{root}/out/quarantine").drop("batch_id")
    assert sorted(r.kafka_offset for r in good.collect()) == [1, 6]
    assert sorted(r.kafka_offset for r in bad.collect()) == [2, 3, 4, 5]
    assert good.where("kafka_offset = 6").first().host is None
    # A second run from the same checkpoint adds nothing.
    again = streams.decode_event_payloads(spark, data, root=root)
    assert again.count() == 2


def test_sessions_split_at_exactly_the_gap(spark, topic_dir, tmp_path):
    gap = streams.SESSION_GAP_SECONDS
    records = [_record(1, 0), _record(2, gap - 0.001), _record(3, 2 * gap - 0.002),
               _record(4, 0, host="h2"), _record(5, gap, host="h2"), _record(6, 0, host=None)]
    out = streams.sessionize_ip_host(spark, topic_dir(records), root=str(tmp_path / "s"))
    got = sorted((r.host or "-", r.num_events, round((r.session_end - r.session_start).total_seconds(), 3))
                 for r in out.collect())
    assert got == [("-", 1, gap), ("h1", 3, round(2 * gap - 0.002 + gap, 3)), ("h2", 1, gap), ("h2", 1, gap)]


def _add(spark, data, records):
    """One more file of the made-up topic, as a later delivery."""
    spark.createDataFrame(records, EVENT_PAYLOADS).coalesce(1).write.mode("append").parquet(
        f"{data}/event_payloads.parquet")


@pytest.mark.parametrize("files_per_batch", [1, 1000])
def test_later_records_are_counted_once(spark, tmp_path, monkeypatch, files_per_batch):
    monkeypatch.setattr(streams, "FILES_PER_BATCH", files_per_batch)
    records = [_record(i, 40 * i, host="h1" if i % 3 else None, referrer="r" if i % 2 else None)
               for i in range(1, 61)]
    data, w, s, c = (str(tmp_path / name) for name in ("data", "w", "s", "c"))
    _add(spark, data, records[:10])
    _add(spark, data, records[10:20])
    streams.tumbling_host_hits(spark, data, root=w)
    assert streams.sessionize_ip_host(spark, data, root=s).agg({"num_events": "sum"}).first()[0] == 20
    assert streams.referrer_channel_sessions(spark, data, root=c).count() == 1
    _add(spark, data, records[20:])
    hits = streams.tumbling_host_hits(spark, data, root=w).collect()
    expected = {}
    for _, _, ts, value in records:
        host = json.loads(value)["host"]
        start = ts.replace(second=0, microsecond=0, minute=ts.minute - ts.minute % 5)
        expected[(start, host)] = expected.get((start, host), 0) + (host is not None)
    assert {(r.window_start.replace(tzinfo=dt.timezone.utc), r.host): r.num_hits for r in hits} == expected
    assert len(hits) == len(expected)
    # No gap reaches five minutes, so there is one session for each host, over both runs.
    sessions = streams.sessionize_ip_host(spark, data, root=s).collect()
    assert sorted((r.host or "-", r.num_events) for r in sessions) == [("-", 20), ("h1", 40)]
    channels = streams.referrer_channel_sessions(spark, data, root=c).collect()
    assert sum(r.sessions * r.avg_events for r in channels) == 60
    progress = spark.read.parquet(f"{w}/progress").collect()
    # One row for each batch of either job, over both runs; each job counts every record once.
    assert len({(r.job, r.batch_id) for r in progress}) == len(progress) >= 4
    assert all(sum(r.input_rows for r in progress if r.job == job) == 60 for job in ("host_hits", "host_referrer_hits"))


def test_copies_in_later_runs_are_left_out(spark, tmp_path):
    data, root = str(tmp_path / "data"), str(tmp_path / "events")
    first = [_record(1, 0), _record(2, 5), (3, 0, T0, _record(1, 0)[3])]
    _add(spark, data, first)
    assert sorted(r.kafka_offset for r in streams.topic_event_dedup(spark, data, root=root).collect()) == [1, 2]
    _add(spark, data, [(4, 0, T0, first[1][3]), _record(5, -4000), (6, 1, T0, first[1][3] + " ")])
    for _ in range(2):
        out = streams.topic_event_dedup(spark, data, root=root)
        assert sorted(r.kafka_offset for r in out.collect()) == [1, 2, 5, 6]


def test_geo_lookup_edges(spark):
    ranges = spark.createDataFrame([(167772160, 167772415, "AA", "S", None), (167772416, 167837695, "BB", None, "C")],
                                   IP_LOCATIONS)
    ips = spark.createDataFrame([("10.0.0.0",), ("10.0.0.255",), ("10.0.1.0",), ("10.0.255.255",), ("10.1.0.0",),
                                 ("2001:db8::17",), (None,), ("10.0.0.256",), ("192.168.1.1",)], "ip string")
    got = {r.ip: json.loads(r.geodata) for r in geo_lookup_join(ips, "ip", ranges).collect()}
    assert got["10.0.0.0"] == {"country": "AA", "state": "S", "city": ""}
    assert got["10.0.0.255"]["country"] == "AA"
    assert got["10.0.1.0"] == {"country": "BB", "state": "", "city": "C"}
    assert got["10.0.255.255"]["country"] == "BB"
    for ip in ("10.1.0.0", "2001:db8::17", None, "10.0.0.256", "192.168.1.1"):
        assert got[ip] == {}


def test_running_max_matches_brute_force(spark):
    rng = random.Random(7)
    rows = [(o, T0 + dt.timedelta(seconds=rng.randint(0, 500))) for o in rng.sample(range(10_000), 300)]
    df = spark.createDataFrame(rows, "kafka_offset bigint, event_timestamp timestamp")
    got = {r.kafka_offset: r.prior_max for r in max_before(df, "kafka_offset", "event_timestamp",
                                                           block_size=97).collect()}
    ordered = sorted(rows)
    best = None
    for offset, ts in ordered:
        seen = got[offset].replace(tzinfo=dt.timezone.utc) if got[offset] else None
        assert seen == best
        best = ts if best is None else max(best, ts)


def test_late_audit_counts_rows_behind_the_watermark(spark, topic_dir):
    records = [_record(1, 100), _record(2, 90), _record(3, 84), _record(4, 85.001), _record(5, 200), _record(6, 10)]
    decoded_dir = topic_dir(records)
    out = streams.late_payload_audit(spark, decoded_dir).orderBy("kafka_partition").collect()
    by_part = {r.kafka_partition: (r.good_rows, r.late_rows, round(r.max_lateness_seconds, 3)) for r in out}
    assert by_part == {1: (3, 1, 16.0), 0: (3, 1, 190.0)}
    assert out[0].good_rows + out[1].good_rows == 6


def test_late_row_in_a_later_batch_is_dropped_and_reported(spark, tmp_path):
    from tidemark.streaming import decode as dec
    from tidemark.streaming import runner, windows

    topic = tmp_path / "topic"
    first = [_record(i, 60 * i) for i in range(1, 20)]
    second = [_record(i, 60 * i) for i in range(20, 41)]
    late = [_record(100, 30)]
    # Three files, one per micro-batch: the late row comes two batches after the watermark
    # passed its window, so it is dropped (one batch later it would still be counted).
    for rows, mode in ((first, "overwrite"), (second, "append"), (late, "append")):
        spark.createDataFrame(rows, EVENT_PAYLOADS).coalesce(1).write.mode(mode).parquet(str(topic))
    root = str(tmp_path / "job")
    raw = runner.read_topic_stream(spark, str(topic), max_files_per_trigger=1)
    good = dec.good_events(dec.decode_payloads(raw))
    counts = windows.tumbling_counts(windows.watermark_late_events(good), ["host"], "5 minutes")
    query = runner.start_query(counts, runner.batch_replacing_sink(f"{root}/out"), f"{root}/ck",
                               trigger={"availableNow": True})
    query.awaitTermination()
    assert runner.dropped_by_watermark(query) == 1
    still_open = windows.open_tumbling_counts(runner.open_groups(spark, f"{root}/ck"), ["host"])
    closed = spark.read.parquet(f"{root}/out").select(*still_open.columns)
    out = {r.window_start.replace(tzinfo=dt.timezone.utc): r.num_hits for r in closed.union(still_open).collect()}
    on_time = {}
    for _, _, ts, _ in first + second:
        start = ts.replace(second=0, microsecond=0, minute=ts.minute - ts.minute % 5)
        on_time[start] = on_time.get(start, 0) + 1
    assert out == on_time


def test_late_rows_are_reported_while_the_job_runs(spark, tmp_path):
    from tidemark.streaming import decode as dec
    from tidemark.streaming import runner, windows

    topic, root = str(tmp_path / "topic"), str(tmp_path / "job")
    # Made-up records: two on time, then one far behind the watermark two batches later.
    for rows, mode in (([_record(1, 0), _record(2, 3600)], "overwrite"), ([_record(3, 7200)], "append"),
                       ([_record(4, 30)], "append")):
        spark.createDataFrame(rows, EVENT_PAYLOADS).coalesce(1).write.mode(mode).parquet(topic)
    good = dec.good_events(dec.decode_payloads(runner.read_topic_stream(spark, topic, max_files_per_trigger=1)))
    counts = windows.tumbling_counts(windows.watermark_late_events(good), ["host"], "5 minutes")
    with runner.recorded_progress(spark, f"{root}/progress") as progress:
        query = runner.start_query(counts, runner.batch_replacing_sink(f"{root}/out"), f"{root}/ck",
                                   trigger={"processingTime": "0 seconds"}, name=progress.query_name("hits"))
        try:
            found, until = None, time.monotonic() + 90
            while found != (4, 1) and time.monotonic() < until:
                time.sleep(0.5)
                if list((tmp_path / "job").glob("progress/job=hits/batch_id=*/_SUCCESS")):
                    rows = spark.read.parquet(f"{root}/progress").filter("job = 'hits'").collect()
                    found = (sum(r.input_rows for r in rows), sum(r.rows_dropped_by_watermark for r in rows))
            assert query.isActive and found == (4, 1)
        finally:
            query.stop()


def _visit(offset, seconds, url, ip="10.0.0.1", host="h1"):
    *rest, value = _record(offset, seconds, ip=ip, host=host)
    return (*rest, json.dumps({**json.loads(value), "url": url}))


def test_signups_follow_home_views_across_batches_and_restarts(spark, tmp_path):
    data, root = str(tmp_path / "data"), str(tmp_path / "signups")
    _add(spark, data, [_visit(1, 0, "/"), _visit(2, 100, "/"), _visit(3, 100, "/signup", ip="10.0.0.2"), _visit(4, 0, "/", ip=None),
                       _visit(5, 5, "/signup", ip=None), _visit(6, 0, "/other"), _visit(7, 50, "/", ip="10.0.0.3")])

    def signups():
        return {r.kafka_offset: r.signup_offset for r in streams.home_page_signups(spark, data, root=root).collect()}

    assert signups() == {1: None, 2: None, 4: None, 7: None}
    # Later deliveries: the answer, a tie, one at the same instant, one exactly at the limit and one beyond it,
    # and a view that is older than its sign-up although it arrives after it.
    _add(spark, data, [_visit(12, 130, "/signup"), _visit(11, 130, "/signup"), _visit(13, 100, "/signup"),
                       _visit(14, 50 + 1800, "/signup", ip="10.0.0.3"), _visit(15, 49.999, "/", ip="10.0.0.3"), _visit(16, 99, "/", ip="10.0.0.2")])
    want = {1: 13, 2: 11, 4: None, 7: 14, 15: None, 16: 3}
    assert signups() == want
    assert signups() == want
