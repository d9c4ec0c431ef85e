import math

from pyspark.sql import functions as F

from riverkit.operators import alerts, eventtime, messages, parsing, routing, sinks, windows, words
from riverkit.plans import OrderRanges
from tests.helpers import BOUNDARY_SAMPLE, SENSOR_SAMPLE, lines, readings, rows


def test_word_count_and_running_count_on_sample(spark):
    text = lines(spark, ["hello fling", "hello 123", "hello hello", "hello world", "hello spark"])
    counts = dict(words.word_count(words.tokenize(text)).collect())
    assert counts == {"hello": 6, "fling": 1, "123": 1, "world": 1, "spark": 1}
    running = words.running_word_count(words.drop_empty(words.tokenize(text)))
    hello = [r["count"] for r in running.where("word = 'hello'").orderBy("line_id", "pos").collect()]
    assert running.count() == 10 and hello == [1, 2, 3, 4, 5, 6]


def test_tokenize_keeps_empty_tokens_and_positions(spark):
    text = lines(spark, ["a  b  ", " a", "", "  "])
    assert rows(words.tokenize(text)) == [(1, 0, "a"), (1, 1, ""), (1, 2, "b"), (2, 0, ""), (2, 1, "a"), (3, 0, "")]
    assert rows(words.drop_empty(words.tokenize(text))) == [(1, 0, "a"), (1, 2, "b"), (2, 1, "a")]


def test_parse_readings_and_quarantine_cover_the_input(spark):
    # Made-up raw lines with the kinds of damage a feed carries.
    raw = ["sensor_1, 1547718199, 35.8", "sensor_2,1547718200,36.0,extra", "sensor_3 , 1, 2.5",
           "\tsensor_4 ,\t2\t, NaN ", "sensor_5, 3", "sensor_6, 2026-03-02, 1.0", "sensor_7, 4, abc",
           "", "   ", "sensor_8, 5, -Infinity", "sensor_9, 6.5, 1.0", "sensor_10;7;1.0", "x,8,1.0,,"]
    df = lines(spark, raw)
    good = {r.line_id: (r.id, r.timestamp, r.temperature) for r in parsing.parse_readings(df).collect()}
    bad = {r.line_id for r in parsing.quarantine_readings(df).collect()}
    assert set(good) | bad == set(range(1, len(raw) + 1)) and not set(good) & bad
    assert good[1] == ("sensor_1", 1547718199, 35.8)
    assert good[3][0] == "sensor_3 "
    assert good[4][0] == "sensor_4" and math.isnan(good[4][2])
    assert good[10] == ("sensor_8", 5, float("-inf"))
    assert good[13] == ("x", 8, 1.0)
    assert bad == {5, 6, 7, 8, 9, 11, 12}


def test_keyed_events_are_not_trimmed(spark):
    df = lines(spark, ["fling,1588659181000", " dev-1,5", "dev-1 ,6", "dev-1, 7", "dev-1", "DEV-1,-1", "a,1,x"])
    assert rows(parsing.parse_keyed_events(df)) == [
        (1, "fling", 1588659181000), (2, " dev-1", 5), (3, "dev-1 ", 6), (6, "DEV-1", -1), (7, "a", 1)]


def test_students_parse_and_query(spark):
    df = lines(spark, ["1,Ada,25", "2, Bo , 24", "3, Cy ,25,extra", "4,Di", "x,Ed,25", "uid,name,age", "5,,25.0"])
    parsed = parsing.parse_students(df)
    assert rows(parsed) == [(1, 1, "Ada", 25), (2, 2, "Bo", 24), (3, 3, "Cy", 25)]
    from riverkit.operators.relational import select_where
    assert rows(select_where(parsed, "uid,name,age", "age=25")) == [(1, "Ada", 25), (3, "Cy", 25)]


def test_routing_on_samples(spark):
    df = readings(spark, SENSOR_SAMPLE)
    tagged = routing.tag_by_threshold(df)
    assert tagged.where("tag = 'high'").count() == 6
    main, side = routing.freezing_alerts(df)
    assert main.count() == 8
    assert sorted(r.message for r in side.collect()) == ["freezing alert for sensor_6", "freezing alert for sensor_7"]
    kept, diverted = routing.divert_alerts(df)
    assert kept.count() == 6 and diverted.count() == 2
    status = routing.merge_status(routing.select_tags(tagged, ["high"]), routing.select_tags(tagged, ["low"]))
    assert status.where("status = 'healthy'").count() == 2
    edge = readings(spark, BOUNDARY_SAMPLE + [("n", 1, float("nan")), ("n", 2, None), ("n", 3, float("inf"))])
    tags = dict((r.seq, r.tag) for r in routing.tag_by_threshold(edge).collect())
    assert tags[2] == "low" and tags[4] == "high" and tags[8] == "low" and tags[10] == "high" and 9 not in tags
    _, alerts_side = routing.freezing_alerts(edge)
    assert alerts_side.count() == 4


def test_jumps_on_samples(spark):
    assert alerts.temperature_jumps(readings(spark, SENSOR_SAMPLE)).count() == 0
    seeded = alerts.temperature_jumps(readings(spark, SENSOR_SAMPLE), initial=0.0)
    assert sorted(r.id for r in seeded.collect()) == ["sensor_1", "sensor_10", "sensor_6"]
    edge = readings(spark, BOUNDARY_SAMPLE)
    assert rows(alerts.temperature_jumps(edge), "id", "prev_temperature", "temperature") == [("a", 31.5, 42.0)]
    assert rows(alerts.temperature_jumps(edge, initial=0.0), "prev_temperature", "temperature") == [
        (0.0, 20.0), (31.5, 42.0)]


def test_rising_alerts_on_samples(spark):
    sample = alerts.rising_alerts(readings(spark, SENSOR_SAMPLE), hold=1)
    assert rows(sample, "id", "fire_time", "message") == [("sensor_1", 1547718210, "sensor_1温度上升 ")]
    edge = alerts.rising_alerts(readings(spark, BOUNDARY_SAMPLE), hold=2)
    assert [r.fire_time for r in edge.orderBy("fire_time").collect()] == [103, 109, 112]


def test_windows_on_sample(spark):
    df = readings(spark, SENSOR_SAMPLE)
    assert windows.sliding_min_offset(df).count() == 14
    assert windows.tumbling_min(df).count() == 5
    assert windows.sliding_min(df).count() == 10
    got = windows.sliding_max(df).where("id = 'sensor_1'").orderBy("window_start").collect()
    assert [(int(r.window_start.timestamp()), r.timestamp, r.max_temperature) for r in got] == [
        (1547718185, 1547718199, 35.80018327300259), (1547718190, 1547718199, 35.80018327300259),
        (1547718195, 1547718199, 36.1), (1547718200, 1547718206, 36.1), (1547718205, 1547718206, 36.1)]
    mins = windows.sliding_min_offset(df).where("id = 'sensor_1'").orderBy("window_start").collect()
    assert [r.min_temperature for r in mins] == [35.80018327300259, 35.80018327300259, 35.0, 35.0, 35.0]


def test_min_by_window_and_lateness_on_keyed_events(spark):
    ts = [1588659181000 + 1000 * i for i in range(7)]
    ev = spark.createDataFrame([(i + 1, "fling", t) for i, t in enumerate(ts)], "line_id long, key string, ts_ms long")
    got = windows.tumbling_min_by(ev).orderBy("window_start").collect()
    assert [r.ts_ms for r in got] == [1588659181000, 1588659185000]
    late = spark.createDataFrame(
        [(1, "k", 101000), (2, "k", 112000), (3, "k", 102000), (4, "k", 103000), (5, "k", 106000), (6, "k", 200000),
         (7, "k", -1)],
        "line_id long, key string, ts_ms long")
    assert sorted(r.line_id for r in eventtime.drop_late(late).collect()) == [3, 4, 7]
    trace = eventtime.watermark_trace(late).orderBy("line_id").collect()
    assert [r.watermark for r in trace] == [96000, 107000, 107000, 107000, 107000, 195000, 195000]
    negative = windows.tumbling_min_by(late.where("line_id = 7")).first()
    assert int(negative.window_start.timestamp() * 1000) == -5000


def test_messages(spark):
    df = spark.createDataFrame([(n,) for n in range(1, 4)], "seq long")
    enc = messages.encode_messages(df, "test").orderBy("key").collect()
    assert [(r.topic, r.key, r.value) for r in enc] == [("test", "1", "message_1"), ("test", "2", "message_2"),
                                                       ("test", "3", "message_3")]
    raw = spark.createDataFrame([(b"1", b"message_1"), (None, None), (b"\xff", b"a\xffb")], "key binary, value binary")
    stamped = [r.value for r in messages.stamp_messages(raw, 1000).collect()]
    assert stamped == ["1000,message_1", "1000,null", "1000,a�b"]
    receipts = spark.createDataFrame(
        [("1", "t", 0, 0, None), ("2", "t", 0, 1, None), ("3", "t", None, None, "boom"), ("3", "t", None, None, "boom")],
        "msg_key string, topic string, partition int, offset long, error string")
    assert messages.delivery_counts(receipts).first().asDict() == {"success": 2, "error": 2}
    assert sorted(r.receipt for r in messages.delivery_receipts(receipts).collect()) == ["0---0", "0---1"]
    report = messages.delivery_report_per_topic(receipts).first()
    assert (report.success, report.error, report.given_up) == (2, 2, 1)


def test_sinks_shapes(spark):
    df = readings(spark, SENSOR_SAMPLE)
    docs = {r.seq: r.doc for r in sinks.reading_documents(df).collect()}
    assert docs[7] == '{"sid":"sensor_1","temperature":"35.0","timestamp":"1547718208"}'
    table = spark.createDataFrame([("sensor_1", 1.0), ("old", None)], "sensor string, temp double")
    merged = dict(sinks.upsert_last_values(table, df).collect())
    assert merged == {"sensor_1": 36.1, "sensor_6": 15.402984393403084, "sensor_7": 6.720945201171228,
                      "sensor_10": 38.101067604893444, "old": None}
    again = dict(sinks.upsert_last_values(sinks.upsert_last_values(table, df), df).collect())
    assert again == merged
    lines_out = [r.line for r in sinks.print_labelled(df, "input").orderBy("seq").collect()]
    assert lines_out[4] == "input> (sensor_1,1547718206,35.1)"


def test_ordered_scan_crosses_ranges(spark):
    """Tiny ranges force every key across many buckets; results must not change."""
    import random

    rng = random.Random(3)
    data = [(i, rng.choice("abc"), i // 3, rng.choice([10.0, 25.0, 40.0, 40.0, float("nan")])) for i in range(400)]
    df = spark.createDataFrame(data, "seq long, id string, timestamp long, temperature double")
    ranges = OrderRanges("seq", 0, 7, 58)
    got = rows(alerts.temperature_jumps(df, ranges=ranges), "seq")
    want, prev = [], {}
    for seq, sid, _, t in data:
        if sid in prev and not math.isnan(t - prev[sid]) and abs(t - prev[sid]) > 10:
            want.append((seq,))
        prev[sid] = t
    assert got == want
    fired = rows(alerts.rising_alerts(df, hold=1, ranges=ranges), "id", "fire_time")
    assert fired == sorted(rising_model(data, 1))


def rising_model(data, hold):
    """Sequential model: per key, timers fire when the clock passes them, rises start, falls cancel."""
    state, out = {}, []
    for _, sid, ts, t in data:
        st = state.setdefault(sid, {"prev": None, "timer": None, "clock": None})
        st["clock"] = ts if st["clock"] is None else max(st["clock"], ts)
        if st["timer"] is not None and st["timer"] < st["clock"]:
            out.append((sid, st["timer"]))
            st["timer"] = None
        if st["prev"] is not None:
            if t > st["prev"] and st["timer"] is None:
                st["timer"] = st["clock"] + hold
            elif t < st["prev"]:
                st["timer"] = None
        st["prev"] = t
    out.extend((sid, st["timer"]) for sid, st in state.items() if st["timer"] is not None)
    return out
