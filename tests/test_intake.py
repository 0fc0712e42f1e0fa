import json

from shopflow.operators import intake
from tests.builders import EPOCH_MS, event, feed, startup


def _parsed(spark, rows):
    return intake.parse_logs(feed(spark, rows))


def test_stamp_replaces_client_time_and_keeps_everything_else(spark):
    body = {**startup("m1"), "ts": 5, "net": None, "ext": {"k": [1, 2.5]}}
    rows = intake.log_stamp(_parsed(spark, [(1, body, 10), (2, startup("m2"), 20)])).orderBy("log_offset").collect()
    first = json.loads(rows[0]["value"])
    assert first["ts"] == EPOCH_MS + 10_000 and rows[0]["ts"] == EPOCH_MS + 10_000
    assert first["net"] is None and first["ext"] == {"k": [1, 2.5]} and first["mid"] == "m1"
    assert json.loads(rows[1]["value"])["ts"] == EPOCH_MS + 20_000


def test_route_and_rejects_partition_the_feed(spark):
    rows = [
        (1, startup("m1"), 1),
        (2, {**startup("m2"), "type": "Startup"}, 2),
        (3, {**startup("m3"), "type": "crash"}, 3),
        (4, {k: v for k, v in startup("m4").items() if k != "type"}, 4),
        (5, {**startup("m5"), "type": None}, 5),
        (6, {**startup("m6"), "type": 7}, 6),
        (7, '{"type":"startup","mid":"m7"', 7),
        (8, "[1, 2]", 8),
        (9, '"startup"', 9),
        (10, '{"type":"startup","mid":"m10"},"end of body"', 10),
    ]
    parsed = _parsed(spark, rows)
    routed = {r["log_offset"]: r["topic"] for r in intake.log_route(parsed).collect()}
    rejected = {r["log_offset"]: r["reason"] for r in intake.log_rejects(parsed).collect()}
    assert routed == {1: "startup", 2: "event", 3: "event"}
    assert rejected == {4: "no_type", 5: "no_type", 6: "no_type", 7: "bad_json", 8: "bad_json", 9: "bad_json", 10: "bad_json"}


def test_parse_event_turns_numbers_into_text(spark):
    rows = intake.parse_event(_parsed(spark, [(1, event("m1", None, "coupon", itemid=17), 3600 * 25)])).collect()
    r = rows[0]
    assert (r["itemid"], r["pgid"], r["uid"], r["log_hour"], str(r["log_date"])) == ("17", "1", None, "01", "2024-01-02")


def test_business_zone_moves_date_and_hour(spark):
    from tests.builders import startup

    parsed = _parsed(spark, [(1, startup("m1"), 3600 * 23 + 60)])
    utc = intake.parse_startup(parsed).first()
    east = intake.parse_startup(parsed, zone="Asia/Shanghai").first()
    assert (str(utc["log_date"]), utc["log_hour"]) == ("2024-01-01", "23")
    assert (str(east["log_date"]), east["log_hour"]) == ("2024-01-02", "07")


def test_only_a_single_json_object_is_accepted(spark):
    # Made-up broken bodies: text or a second value after the object, brackets that close too early, a repeated key.
    whole = '{"type":"startup","mid":"m1"}'
    bodies = [f" {whole}\n", f"{whole} trailing", whole + '{"a":1}', f"{whole},{whole}", f"{whole}]", '{"type":"startup","type":"event"}', ""]
    out = _parsed(spark, [(i, b, i) for i, b in enumerate(bodies)]).orderBy("log_offset").collect()
    assert [r.reason for r in out] == [None] + ["bad_json"] * 6
    assert out[0].topic == "startup"
