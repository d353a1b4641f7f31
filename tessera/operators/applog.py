"""App-event log jobs: judge each line, locate it, and rank cities by devices.

The input is a DataFrame of log lines with an order key ``seq`` (file
order: "first" means smallest seq) and the raw ``line``. Rows that share a
seq are copies of one line and count once.

``parse_log`` is a per-row projection and works on batch and streaming
DataFrames alike. The aggregations downstream are skew-safe: the first
line per device is a ``min`` with map-side partial aggregation, so a device
holding a large share of all lines never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import applog as fx
from tessera.operators.barrier import fix_columns
from tessera.operators.ranking import position_by_count, previous_value, running_count, running_max_before

# Columns produced by parse_log, in order.
PARSED_COLUMNS = (
    "seq",
    "line",
    "envelope",
    "device_id",
    "events_kind",
    "n_events",
    "n_objects",
    "n_address",
    "address",
    "location_address",
    "province",
    "city",
    "reason",
)


def parse_log(lines: DataFrame, count_objects: bool = False) -> DataFrame:
    """Judge every log line; one output row per input row.

    Output columns (``PARSED_COLUMNS``): the envelope text, the device id
    (null unless a JSON string), the kind of the events value, element
    counts, the number of events with an address key, the first such
    address as text, the first address matching the location pattern, its
    province and city, and ``reason`` (null when the line is accepted).
    Extra input columns (for example ``logged_at``) are carried through.
    """
    carried = [c for c in lines.columns if c not in ("seq", "line")]
    with_events = _with_events(lines, carried)
    with_addresses = with_events.select(
        "*",
        F.size("_events").alias("_n_events"),
        fx.address_strings(fx.address_values(F.col("_events"))).alias("_addresses"),
        (fx.count_objects(F.col("_events")) if count_objects else F.lit(None).cast("int")).alias(
            "n_objects"
        ),
    )
    located = with_addresses.select(
        *[c for c in with_addresses.columns if c not in ("_events", "_n_events", "_addresses")],
        F.when(F.col("_events").isNotNull(), F.col("_n_events")).alias("n_events"),
        F.size("_addresses").alias("n_address"),
        F.get(F.col("_addresses"), 0).alias("address"),
        fx.first_location_address(F.col("_addresses")).alias("location_address"),
        F.col("_events").isNotNull().alias("_events_ok"),
    )
    with_parts = located.select(
        "*",
        fx.province_of(F.col("location_address")).alias("province"),
        fx.city_of(F.col("location_address")).alias("city"),
    )
    province = F.when(F.col("location_address").isNotNull(), F.col("province"))
    city = F.when(F.col("location_address").isNotNull(), F.col("city"))
    judged = with_parts.select(
        "seq",
        "line",
        "envelope",
        "device_id",
        "events_kind",
        "n_events",
        "n_objects",
        F.when(F.col("_events_ok"), F.col("n_address")).alias("n_address"),
        "address",
        "location_address",
        province.alias("province"),
        city.alias("city"),
        fx.reject_reason(
            F.col("envelope"),
            F.col("_env_ok"),
            F.col("events_kind"),
            F.when(F.col("_events_ok"), F.lit(True)),
            F.col("n_address"),
            F.col("location_address"),
            province,
            city,
            F.col("device_id"),
        ).alias("reason"),
        *carried,
    )
    return fix_columns(judged)


def _with_events(lines: DataFrame, carried: list[str]) -> DataFrame:
    """Each line's envelope, device id and decoded events (``_events``, an array of variants)."""
    # Each stage references the previous one's columns more than once, so
    # Catalyst keeps the stages apart and every JSON text is parsed once.
    with_envelope = lines.select(
        "seq", "line", *carried, fx.extract_envelope(F.col("line")).alias("envelope")
    ).select(
        "*",
        F.try_parse_json(F.col("envelope")).alias("_env_v"),
        fx.nothing_after_value(F.col("envelope")).alias("_env_whole"),
    )
    decoded = with_envelope.select(
        *[c for c in with_envelope.columns if c not in ("_env_v", "_env_whole")],
        F.when(F.col("_env_v").isNotNull() & F.col("_env_whole"), F.col("_env_v")).alias("_env"),
    ).select(
        "*",
        fx.envelope_field(F.col("_env"), "device_id").alias("_dev"),
        fx.envelope_field(F.col("_env"), "events").alias("_ev"),
    )
    typed = decoded.select(
        *[c for c in decoded.columns if c not in ("_env", "_dev")],
        F.col("_env").isNotNull().alias("_env_ok"),
        fx.variant_string(F.col("_dev")).alias("device_id"),
        F.try_variant_get(F.col("_ev"), "$", "array<variant>").alias("_ev_arr"),
        F.when(F.schema_of_variant(F.col("_ev")) == "STRING", F.try_variant_get(F.col("_ev"), "$", "string"))
        .alias("_ev_text"),
    ).select(
        "*",
        F.when(
            F.col("_env_ok"),
            F.when(F.col("_ev").isNull() | F.is_variant_null(F.col("_ev")), F.lit("absent"))
            .when(F.col("_ev_arr").isNotNull(), F.lit("array"))
            .when(F.col("_ev_text").isNotNull(), F.lit("string"))
            .otherwise(F.lit("other")),
        ).alias("events_kind"),
        F.try_parse_json(F.col("_ev_text")).alias("_ev_text_v"),
        fx.nothing_after_value(F.col("_ev_text")).alias("_ev_text_whole"),
    )
    return typed.select(
        *[c for c in typed.columns if c not in ("_ev", "_ev_arr", "_ev_text", "_ev_text_v", "_ev_text_whole")],
        F.coalesce(
            F.col("_ev_arr"),
            F.when(
                F.col("_ev_text_whole"), F.try_variant_get(F.col("_ev_text_v"), "$", "array<variant>")
            ),
        ).alias("_events"),
    )


def typed_events(lines: DataFrame) -> DataFrame:
    """seq, day, device_id, events, and line and reason where no events could be decoded.

    ``lines`` must carry ``logged_at``; ``day`` is its UTC date. ``events`` holds a struct for each JSON
    object of the line's events: pos (from 0, other elements counted), event_key, n, total and address,
    each null when absent or of another JSON type. Copies of a line count once.
    """
    decoded = _with_events(lines, ["logged_at"])
    ok = F.col("_events").isNotNull()
    missing = F.lit(None)
    reason = fx.reject_reason(
        F.col("envelope"), F.col("_env_ok"), F.col("events_kind"), F.when(ok, F.lit(True)), F.lit(1), missing, missing, missing, missing
    )
    rows = decoded.select(
        "seq", F.date_from_unix_date(F.floor(F.unix_seconds("logged_at") / 86400).cast("int")).alias("day"), "device_id",
        F.when(~ok, F.col("line")).alias("line"), F.when(~ok, reason).alias("reason"),
        F.filter(F.transform("_events", fx.typed_event), lambda e: e.isNotNull()).alias("events"),
    )
    return distinct_seq(fix_columns(rows))


def event_rows(typed: DataFrame) -> DataFrame:
    """seq, pos, device_id, day, event_key, n, total, address: one row per event of ``typed_events``."""
    return typed.select("seq", "device_id", "day", F.inline("events")).select(
        "seq", "pos", "device_id", "day", "event_key", "n", "total", "address"
    )


def distinct_seq(df: DataFrame) -> DataFrame:
    """One row per seq. Rows sharing a seq are copies, so any one may stay."""
    return df.dropDuplicates(["seq"])


def extracted_envelopes(parsed: DataFrame) -> DataFrame:
    """seq, envelope: the raw JSON span of each line (null when none)."""
    return distinct_seq(parsed.select("seq", "envelope"))


def decoded_envelopes(parsed: DataFrame) -> DataFrame:
    """seq, device_id, events_kind for lines whose envelope is one strict JSON object."""
    return distinct_seq(
        parsed.where(F.col("events_kind").isNotNull()).select("seq", "device_id", "events_kind")
    )


def decoded_events(parsed: DataFrame) -> DataFrame:
    """seq, n_events, n_objects for lines whose events decode to a JSON array."""
    return distinct_seq(
        parsed.where(F.col("n_events").isNotNull()).select(
            "seq", F.col("n_events").cast("int"), F.col("n_objects").cast("int")
        )
    )


def first_addresses(parsed: DataFrame) -> DataFrame:
    """seq, address: the first event address per line (null when not text)."""
    return distinct_seq(parsed.where(F.col("n_address") > 0).select("seq", "address"))


def lines_with_address(parsed: DataFrame) -> DataFrame:
    """seq, line for lines with at least one event carrying an address key."""
    return distinct_seq(parsed.where(F.col("n_address") > 0).select("seq", "line"))


def locations(parsed: DataFrame) -> DataFrame:
    """seq, device_id, province, city from the first address matching the pattern."""
    return distinct_seq(
        parsed.where(F.col("location_address").isNotNull()).select(
            "seq", "device_id", "province", "city"
        )
    )


def lines_with_location(parsed: DataFrame) -> DataFrame:
    """seq, line for lines holding at least one address that matches the pattern."""
    return distinct_seq(
        parsed.where(F.col("location_address").isNotNull()).select("seq", "line")
    )


def complete_locations(parsed: DataFrame) -> DataFrame:
    """Located lines whose first match has a non-empty province and city."""
    return distinct_seq(
        parsed.where(
            F.col("location_address").isNotNull()
            & (F.col("province") != "")
            & (F.col("city") != "")
        ).select("seq", "device_id", "province", "city")
    )


def rejects(parsed: DataFrame) -> DataFrame:
    """seq, line, reason for every line that is not accepted (first reason only)."""
    return distinct_seq(parsed.where(F.col("reason").isNotNull()).select("seq", "line", "reason"))


def rejects_before_location(parsed: DataFrame) -> DataFrame:
    """Rejected lines whose reason comes before the location test (no_envelope..bad_address)."""
    early = list(fx.REJECT_REASONS[: fx.REJECT_REASONS.index("bad_address") + 1])
    return rejects(parsed).where(F.col("reason").isin(early))


def accepted(parsed: DataFrame) -> DataFrame:
    """Accepted lines: a device id and a complete location (copies not removed)."""
    return parsed.where(F.col("reason").isNull())


def reject_summary(parsed: DataFrame) -> DataFrame:
    """outcome, lines: distinct seq per reject reason and 'accepted', zeros included."""
    outcome = F.coalesce(F.col("reason"), F.lit(fx.ACCEPTED))
    counts = (
        parsed.select("seq", outcome.alias("outcome"))
        .dropDuplicates(["seq"])
        .groupBy("outcome")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    spark = parsed.sparkSession
    outcomes = spark.createDataFrame(
        [(o,) for o in (*fx.REJECT_REASONS, fx.ACCEPTED)], "outcome string"
    )
    return outcomes.join(counts, "outcome", "left").select(
        "outcome", F.coalesce(F.col("lines"), F.lit(0)).cast("long").alias("lines")
    )


def first_seen(parsed: DataFrame, with_line: bool = False) -> DataFrame:
    """device_id, seq, province, city (and line): each device's first accepted line.

    ``min`` over a struct led by seq picks the smallest seq; partial
    aggregation runs before the shuffle, so a hot device costs one row per
    map task in the exchange.
    """
    fields = ["seq", "province", "city"] + (["line"] if with_line else [])
    first = (
        accepted(parsed)
        .groupBy("device_id")
        .agg(F.min(F.struct(*fields)).alias("_first"))
    )
    return first.select("device_id", *[F.col(f"_first.{f}").alias(f) for f in fields])


def city_counts(first: DataFrame) -> DataFrame:
    """city, devices: devices whose first accepted line names the city."""
    return first.groupBy("city").agg(F.count(F.lit(1)).alias("devices"))


def leaderboard(counts: DataFrame) -> DataFrame:
    """position, city, devices: most devices first, ties by city code points."""
    return position_by_count(counts, "devices", "city").select("position", "city", "devices")


def city_running(first: DataFrame, bucket_width: int = 1 << 20) -> DataFrame:
    """device_id, seq, city, running: the city's device total just after each first line."""
    return running_count(
        first.select("device_id", "seq", "city"), "city", "seq", "running", bucket_width
    ).select("device_id", "seq", "city", "running")


def merge_first_seen(stored: DataFrame, new_parsed: DataFrame) -> DataFrame:
    """Insert devices not yet in ``stored``; stored rows never change.

    Returns the rows to append: the first accepted line in the new load of
    every device absent from the stored table. Applying the same load twice
    inserts nothing the second time.
    """
    candidates = first_seen(new_parsed)
    return candidates.join(stored.select("device_id"), "device_id", "left_anti")


def distinct_devices_per_city(parsed: DataFrame, rsd: float = 0.02) -> DataFrame:
    """city, devices_est: HyperLogLog++ estimate of distinct devices with a complete location there.

    Every located line counts, not only a device's first one. The sketch
    ignores repeated rows, so no per-seq deduplication shuffle is needed.
    """
    located = parsed.where(
        F.col("location_address").isNotNull()
        & (F.col("province") != "")
        & (F.col("city") != "")
        & F.col("device_id").isNotNull()
    )
    return located.groupBy("city").agg(
        F.approx_count_distinct("device_id", rsd).cast("long").alias("devices_est")
    )


def first_seen_per_hour(parsed: DataFrame) -> DataFrame:
    """city, hour, devices: devices whose first accepted line names the city, by that line's hour.

    ``parsed`` must carry ``logged_at`` (the time printed on the line).
    """
    first = (
        accepted(parsed)
        .groupBy("device_id")
        .agg(F.min(F.struct("seq", "city", "logged_at")).alias("_first"))
    )
    return (
        first.select(
            F.col("_first.city").alias("city"),
            # Epoch-aligned (UTC) hours, whatever the session time zone.
            F.timestamp_seconds(F.floor(F.unix_seconds("_first.logged_at") / 3600) * 3600).alias("hour"),
        )
        .groupBy("city", "hour")
        .agg(F.count(F.lit(1)).alias("devices"))
    )


def late_lines(lines: DataFrame, bucket_width: int = 1 << 20) -> DataFrame:
    """seq, logged_at, latest_before, lag_seconds: lines logged before an earlier line of the log.

    ``latest_before`` is the latest ``logged_at`` among lines with a smaller
    seq; a line is late when its own time is earlier. Copies of a line count once.
    """
    distinct = lines.select("seq", "logged_at").dropDuplicates(["seq"])
    with_before = running_max_before(distinct, "seq", "logged_at", "latest_before", bucket_width)
    lag = (F.unix_micros("latest_before") - F.unix_micros("logged_at")).cast("double") / F.lit(1e6)
    return with_before.where(F.col("logged_at") < F.col("latest_before")).select(
        "seq", "logged_at", "latest_before", lag.alias("lag_seconds")
    )


def device_positions(parsed: DataFrame) -> DataFrame:
    """device_id, logged_at, seq, city: where and when each device reported a complete location.

    Cities lose white space at both ends; lines where nothing remains are left out. ``parsed`` must
    carry ``logged_at``. Copies of a line are kept.
    """
    return accepted(parsed).select("device_id", "logged_at", "seq", fx.strip_space(F.col("city")).alias("city")).where("city <> ''")


def city_moves(positions: DataFrame, range_seconds: int = 3600) -> DataFrame:
    """from_city, to_city, moves, devices: how often devices moved between two cities, and how many did.

    A device moves when a line names another city than the device's line before it, in order of
    ``logged_at`` and seq. A copy of a line follows its twin, so it never makes a move.
    """
    moved = previous_value(
        positions, "device_id", F.floor(F.unix_seconds("logged_at") / range_seconds), ["logged_at", "seq"], "city", "from_city"
    ).where(F.col("from_city") != F.col("city"))
    per_device = moved.groupBy("from_city", F.col("city").alias("to_city"), "device_id").agg(F.count(F.lit(1)).alias("n"))
    return per_device.groupBy("from_city", "to_city").agg(F.sum("n").alias("moves"), F.count(F.lit(1)).alias("devices"))


def device_times(lines: DataFrame) -> DataFrame:
    """device_id, logged_at: every line whose envelope names a device, located or not."""
    envelopes = lines.select("logged_at", fx.extract_envelope(F.col("line")).alias("envelope"))
    decoded = envelopes.where(fx.nothing_after_value(F.col("envelope"))).select("logged_at", F.try_parse_json("envelope").alias("envelope"))
    device = fx.variant_string(fx.envelope_field(F.col("envelope"), "device_id"))
    return fix_columns(decoded.select("logged_at", device.alias("device_id"))).where(F.col("device_id").isNotNull())


def retention(active: DataFrame) -> DataFrame:
    """cohort, day_number, devices, share: of the devices first active on a day, those active again n days later.

    ``active`` holds device_id and logged_at of each line; days are those of UTC. A device's lines
    shrink to its distinct days before the shuffle.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("logged_at") / 86400).cast("int"))
    days = active.groupBy("device_id").agg(F.collect_set(day).alias("days"))
    counts = (
        days.select(F.array_min("days").alias("cohort"), F.explode("days").alias("day"))
        .groupBy("cohort", F.date_diff("day", "cohort").alias("day_number"))
        .agg(F.count(F.lit(1)).alias("devices"))
    )
    # All devices of a cohort are active on day 0.
    size = F.max("devices").over(Window.partitionBy("cohort"))
    return counts.withColumn("share", F.col("devices") / size)
