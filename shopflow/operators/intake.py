"""App-log intake: stamp server time, route by type, quarantine bad logs, bind records.

A posted log is parsed once into a VARIANT (``try_parse_json``), which keeps JSON
numbers, nulls and unknown keys exactly; the typed startup and event records are
read from it with ``try_variant_get``.  Nothing runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions import epoch_ms, local_date, local_hour, utc_date

STARTUP_TOPIC = "startup"
EVENT_TOPIC = "event"
END_MARK = "end of body"

STARTUP_FIELDS = ["mid", "uid", "appid", "area", "os", "ch", "type", "vs"]
EVENT_FIELDS = ["mid", "uid", "appid", "area", "os", "type", "evid", "pgid", "npgid", "itemid"]


def whole_document(body: str) -> Column:
    """``doc``, the parsed text if it is one JSON value and nothing else, in a one-row array.

    The parser stops after the first value.  So the text is parsed as the first element of
    an array whose second and last one is a mark: whatever else follows the value, the mark is
    not where it should be or not the last.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), F.col(body), F.lit(f',"{END_MARK}"]')))

    def only(both: Column) -> Column:
        complete = (F.try_variant_get(both, "$[1]", "string") == END_MARK) & F.try_variant_get(both, "$[2]", "variant").isNull()
        return F.struct(F.when(complete, F.variant_get(both, "$[0]", "variant")).alias("doc"))

    return F.transform(F.array(wrapped), only)


def parse_logs(feed: DataFrame) -> DataFrame:
    """Add the parsed body and its routing facts to log_feed rows.

    Columns added: ``doc`` (variant or null), ``is_object``, ``type_text`` (type when
    it is a JSON string), ``ts`` (server receive time in epoch ms), ``topic`` and
    ``reason`` (exactly one of them is null).

    The body is parsed once per row.  The parsed document comes out of a one-row
    ``inline`` generator, so Catalyst cannot push filters on fields of the document
    below it (which would re-parse the body inside the filter, before any
    repartition); filters on cheap columns such as ``received_at`` still reach the
    Parquet scan.
    """
    parsed = feed.select("*", F.inline(whole_document("body")))
    is_object = F.coalesce(F.col("doc").isNotNull() & F.col("body").rlike(r"^\s*\{"), F.lit(False))
    type_kind = F.expr("schema_of_variant(variant_get(doc, '$.type'))")
    type_text = F.when(F.col("is_object") & (type_kind == "STRING"), F.expr("variant_get(doc, '$.type', 'string')"))
    return (
        parsed.withColumn("is_object", is_object)
        .withColumn("type_text", type_text)
        .withColumn("ts", epoch_ms("received_at"))
        .withColumn(
            "topic",
            F.when(F.col("type_text").isNull(), F.lit(None).cast("string"))
            .when(F.col("type_text") == STARTUP_TOPIC, F.lit(STARTUP_TOPIC))
            .otherwise(F.lit(EVENT_TOPIC)),
        )
        .withColumn(
            "reason",
            F.when(~F.col("is_object"), F.lit("bad_json")).when(F.col("type_text").isNull(), F.lit("no_type")),
        )
    )


def stamped_value(parsed: DataFrame) -> DataFrame:
    """``value``: the body with key ts set to the receive time in epoch ms (a JSON number).

    All other keys are kept as they are, nulls and numbers included; any client ts
    is replaced, and ts is added when absent.  A frame that already carries
    ``value`` is returned as it is, so one stamping can serve several outputs.
    """
    if "value" in parsed.columns:
        return parsed
    as_map = F.expr("variant_get(doc, '$', 'map<string,variant>')")
    stamp = F.create_map(F.lit("ts"), F.expr("cast(ts as variant)"))
    value = F.to_json(F.map_concat(F.map_filter(as_map, lambda k, v: k != "ts"), stamp))
    return parsed.withColumn("value", F.when(F.col("is_object"), value))


def log_stamp(parsed: DataFrame) -> DataFrame:
    """Stamped logs: one row per log whose body is a JSON object."""
    return stamped_value(parsed.where("is_object")).select("log_offset", "value", "ts")


def log_route(parsed: DataFrame) -> DataFrame:
    """Routed logs: 'startup' for type exactly 'startup', 'event' for any other string type."""
    return parsed.where(F.col("topic").isNotNull()).select("log_offset", "topic")


def log_rejects(parsed: DataFrame) -> DataFrame:
    """Logs that cannot be routed, with 'bad_json' or 'no_type'."""
    return parsed.where(F.col("reason").isNotNull()).select("log_offset", "reason", "body", "received_at")


def _field(name: str):
    return F.expr(f"try_variant_get(doc, '$.{name}', 'string')").alias(name)


def parse_startup(parsed: DataFrame, zone: str = "UTC") -> DataFrame:
    """Typed startup records; ts is the server time, date and hour are in ``zone`` (UTC by default)."""
    return parsed.where(F.col("topic") == STARTUP_TOPIC).select(
        "log_offset",
        *[_field(n) for n in STARTUP_FIELDS],
        "ts",
        local_date("ts", zone).alias("log_date"),
        local_hour("ts", zone).alias("log_hour"),
        *[c for c in ["received_at", "arrival_ts"] if c in parsed.columns],
    )


def parse_event(parsed: DataFrame, zone: str = "UTC") -> DataFrame:
    """Typed event records; page and item numbers become their decimal text; date and hour in ``zone``."""
    return parsed.where(F.col("topic") == EVENT_TOPIC).select(
        "log_offset",
        *[_field(n) for n in EVENT_FIELDS],
        "ts",
        local_date("ts", zone).alias("log_date"),
        local_hour("ts", zone).alias("log_hour"),
        *[c for c in ["received_at", "arrival_ts"] if c in parsed.columns],
    )


def routed_messages(parsed: DataFrame) -> DataFrame:
    """What the intake publishes: one stamped message per routed log."""
    return stamped_value(parsed.where(F.col("topic").isNotNull())).select(
        "log_offset", "topic", "value", utc_date("ts").alias("log_date"), *[c for c in ["arrival_ts"] if c in parsed.columns]
    )


def from_topic(messages: DataFrame) -> DataFrame:
    """Published logs in the form of the log feed; the stamped time is when the server received them."""
    stamp = F.get_json_object("value", "$.ts").cast("long")
    return messages.select("log_offset", F.lit(None).cast("int").alias("partition_no"), F.col("value").alias("body"),
                           F.timestamp_millis(stamp).alias("received_at"), "arrival_ts")


def stamped_logs(parsed: DataFrame) -> DataFrame:
    """Parsed logs reduced to what the intake outputs need, stamped once."""
    return stamped_value(parsed).select(
        "log_offset", "body", "received_at", "is_object", "ts", "topic", "reason", "value",
        *[c for c in ["arrival_ts"] if c in parsed.columns],
    )


def archive_lines(parsed: DataFrame) -> DataFrame:
    """Stamped logs with their UTC receive date, ready for the daily JSON-lines archive."""
    return stamped_value(parsed.where("is_object")).select(
        "log_offset", "value", utc_date("ts").alias("log_date")
    )
