"""Column expressions shared by the jobs. All are built-in Spark functions, so they stay
inside whole-stage code generation; none of them is a Python UDF."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Scoring tiers of a player season by points, strict ">" on each threshold.
POINT_TIERS = (("star", 20.0), ("good", 15.0), ("average", 10.0))
# Quality tiers of an actor year by mean rating, strict ">" on each threshold.
RATING_TIERS = (("star", 8.0), ("good", 7.0), ("average", 6.0))

# Referrer channels: first case-sensitive substring match wins, otherwise the raw referrer.
REFERRER_CHANNELS = (
    ("linkedin", "Linkedin"),
    ("t.co", "Twitter"),
    ("google", "Google"),
    ("lnkd", "Linkedin"),
    ("quillfeather", "On Site"),
    ("tidepoolhq", "On Site"),
)


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def classify_tier(value, tiers: Sequence[tuple[str, float]] = POINT_TIERS,
                  default: str = "bad") -> Column:
    """First tier whose threshold the value strictly exceeds; NULL falls to ``default``."""
    value = col_of(value)
    expr = None
    for name, threshold in tiers:
        expr = F.when(value > threshold, name) if expr is None else expr.when(value > threshold, name)
    return expr.otherwise(default)


def normalize_referrer(referrer, rules: Sequence[tuple[str, str]] = REFERRER_CHANNELS) -> Column:
    """Map a referrer to a channel by the first matching substring rule (case-sensitive)."""
    referrer = col_of(referrer)
    expr = None
    for needle, channel in rules:
        cond = referrer.contains(needle)
        expr = F.when(cond, channel) if expr is None else expr.when(cond, channel)
    return expr.otherwise(referrer)


MICROS_PER_DAY = 86_400_000_000


def utc_date(ts) -> Column:
    """The UTC calendar day of an instant, whatever the session time zone: whole days since
    the epoch from the microsecond count, so no zone rules are consulted."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_of(ts)) / MICROS_PER_DAY).cast("int"))


def utc_days(ts, start=None, end=None) -> Column:
    """``start <= UTC day of ts <= end`` written on the raw timestamp (half-open instants from
    midnight UTC), so the file scan can skip row groups and files outside the range."""
    ts = col_of(ts)
    cond = F.lit(True)
    if start is not None:
        lo = dt.datetime.combine(dt.date.fromisoformat(str(start)), dt.time(), dt.timezone.utc)
        cond = cond & (ts >= F.lit(lo))
    if end is not None:
        hi = dt.datetime.combine(dt.date.fromisoformat(str(end)) + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
        cond = cond & (ts < F.lit(hi))
    return cond


def last_day(events: DataFrame, ts: str = "event_time") -> dt.date:
    """The latest UTC day of the events; the first day of 1970 when there are none."""
    return events.select(F.max(utc_date(ts))).first()[0] or dt.date(1970, 1, 1)


def ipv4_to_long(ip) -> Column:
    """a.b.c.d to a*2^24 + b*2^16 + c*2^8 + d; NULL unless the text is a dotted IPv4 address."""
    ip = col_of(ip)
    octet = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
    valid = ip.rlike(f"^{octet}\\.{octet}\\.{octet}\\.{octet}$")
    parts = F.split(ip, "\\.")
    value = (parts.getItem(0).cast("bigint") * 16777216 + parts.getItem(1).cast("bigint") * 65536
             + parts.getItem(2).cast("bigint") * 256 + parts.getItem(3).cast("bigint"))
    return F.when(valid, value)


def null_safe_changed(current: Sequence[Column], previous: Sequence[Column]) -> Column:
    """True when any pair differs, treating two NULLs as equal."""
    cond = None
    for cur, prev in zip(current, previous):
        diff = ~cur.eqNullSafe(prev)
        cond = diff if cond is None else (cond | diff)
    return cond


def bits_text(value, width: int = 32) -> Column:
    """A bitmap as its fixed-width binary text, most significant bit first (for reading a
    32-day activity value: the leftmost digit is yesterday)."""
    return F.lpad(F.bin(col_of(value)), width, "0")


def interleave_bits(values: Sequence[Column], bits: int) -> Column:
    """Place on the Z-order curve: the lowest ``bits`` bits of all values taken in turn, the highest
    first, so that rows near each other on the curve are near in every value."""
    places = [F.shiftleft(F.shiftright(v.cast("long"), bit).bitwiseAND(F.lit(1)), bit * len(values) + len(values) - 1 - i)
              for bit in range(bits) for i, v in enumerate(values)]
    total = places[0]
    for place in places[1:]:
        total = total + place
    return total
