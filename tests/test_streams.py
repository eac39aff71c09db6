"""Streams over split feeds with restarts: the end state equals one batch run over the whole table."""

from __future__ import annotations

from datetime import datetime, timedelta
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests._compare import assert_same
from wardline.operators.maintenance import INGEST_SLIP_FEED_SQL, merge_latest_into
from wardline.streaming.campaigns import trigger_queue_stream
from wardline.streaming.common import file_stream
from wardline.streaming.metering import count_daily_calls
from wardline.streaming.slips import ingest_slip_stream
from wardline.streaming.store import stock_alert_stream


def test_slip_stream_survives_restarts_and_late_files(spark, data_dir, tmp_path):
    root = f"{data_dir}/odd"
    table = pq.read_table(f"{root}/slip.parquet")
    feed = tmp_path / "feed"
    feed.mkdir()
    home = str(tmp_path / "stream")
    # Newest rows first, so later files carry older versions that must not win.
    table = table.sort_by([("updated_at", "descending")])
    step = (table.num_rows + 3) // 4
    parts = [table.slice(i * step, step) for i in range(4)]
    for i in (0, 1):
        pq.write_table(parts[i], feed / f"slip-{i}.parquet")
    ingest_slip_stream(spark, str(feed), max_files=1, home=home)
    for i in (2, 3):
        pq.write_table(parts[i], feed / f"slip-{i}.parquet")
    ingest_slip_stream(spark, str(feed), max_files=1, home=home)
    pq.write_table(parts[0], feed / "slip-4.parquet")  # a whole file delivered twice
    result = ingest_slip_stream(spark, str(feed), max_files=2, home=home)
    assert_same(result, root, INGEST_SLIP_FEED_SQL)
    assert result.count() == result.select("slip_id").distinct().count()
    bad_files = list((tmp_path / "stream" / "quarantine").rglob("*.parquet"))
    if bad_files:
        assert set(spark.read.parquet(f"{home}/quarantine").columns) >= {"reason", "batch_id"}


def test_merge_follows_a_record_to_its_new_tenant(spark, tmp_path):
    path = str(tmp_path / "bills")
    schema = "bill_id long, tenant_id string, updated_at long, created_at long"

    def merge(*rows):
        return sorted(map(tuple, merge_latest_into(spark, spark.createDataFrame(rows, schema), path, "bill_id").collect()))

    merge((1, "007", 1, 1), (2, "007", 1, 1), (3, "b", 1, 1))
    assert merge((1, "b", 2, 1)) == [(1, "b", 2, 1), (2, "007", 1, 1), (3, "b", 1, 1)]
    assert merge((2, "c", 2, 1)) == [(1, "b", 2, 1), (2, "c", 2, 1), (3, "b", 1, 1)]


def test_calls_count_from_files_and_folders_in_any_order(spark, tmp_path):
    calls = spark.range(900).selectExpr("id AS event_id", "concat('t', id % 3) AS tenant_id",
                                        "CAST(timestamp_seconds(id * 86400 DIV 3) AS timestamp_ntz) AS ts")
    calls.repartition(4).write.parquet(str(tmp_path / "calls-a.parquet"))
    calls.filter("event_id < 50").coalesce(1).write.parquet(str(tmp_path / "calls-b.parquet"))  # delivered twice
    stream = file_stream(spark, str(tmp_path), "calls*.parquet", calls.schema, max_files=1)
    daily = count_daily_calls(spark, stream, str(tmp_path / "home"))
    assert daily.groupBy().sum("calls").first()[0] == 900


def test_a_batch_adds_only_to_the_days_it_touches(spark, tmp_path):
    schema = "event_id long, tenant_id string, ts timestamp_ntz"
    noon = datetime(2024, 5, 10, 12)
    files = [
        [(1, "a", noon), (2, "a", noon), (2, "a", noon), (3, "b", noon), (4, "b", None)],
        [(5, "a", noon + timedelta(days=4)), (1, "a", noon)],  # closes the first day; call 1 is delivered again
        [(6, "a", noon - timedelta(days=700)), (7, "b", noon)],  # one very late call, and one that reopens a day
    ]
    for part, rows in enumerate(files):  # a restart before each file
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(tmp_path / f"calls-{part}.parquet"))
        stream = file_stream(spark, str(tmp_path), "calls*.parquet", spark.createDataFrame([], schema).schema, max_files=1)
        daily = count_daily_calls(spark, stream, str(tmp_path / "home"))
    day = noon.date()
    assert {tuple(row) for row in daily.select("tenant_id", "day", "calls", "closed").collect()} == {
        ("a", day, 2, True), ("b", day, 2, True), ("a", day + timedelta(days=4), 1, False), ("a", day - timedelta(days=700), 1, True)}
    added = spark.read.parquet(str(tmp_path / "home" / "added")).groupBy("batch_id").agg(F.collect_set("day").alias("days"))
    assert sorted(sorted(r.days) for r in added.collect()) == [
        [day - timedelta(days=700), day], [day], [day + timedelta(days=4)]]


def test_each_event_is_queued_once_for_each_campaign_whose_conditions_it_meets(spark, tmp_path):
    """The events, patients and campaigns are made up for the test."""
    campaigns = spark.createDataFrame(
        [(c, t, kind, status, "sms", "Dear {{name}} ({{mrid}})", expires) for c, t, kind, status, expires in [
            (1, "t", "triggered", "scheduled", None), (2, "t", " Triggered", "processing", None), (3, "t", "triggered", "draft", None),
            (4, "t", "bulk", "scheduled", None), (5, "u", "triggered", "scheduled", None),
            (6, "t", "triggered", "scheduled", datetime(2024, 1, 2))]],
        "campaign_id long, tenant_id string, campaign_type string, campaign_status string, campaign_channel string, "
        "message_template string, expires_at timestamp_ntz")
    triggers = spark.createDataFrame([
        ("t", 1, "discharge", None, 1), ("t", 2, "Discharge", '{"ward": "ENT"}', None), ("t", 2, "discharge", '{"kind": "x"}', 1),
        ("t", 2, "birthday", '{"ward": ', 1), ("t", 2, "birthday", "[]", 1), ("t", 1, "birthday", "{}", 0), ("t", 3, "discharge", None, 1),
        ("t", 4, "discharge", None, 1), ("u", 5, "discharge", '{"ward": "ENT", "kind": "x"}', 1), ("t", 6, "discharge", None, 1)],
        "tenant_id string, campaign_id long, trigger_event string, trigger_conditions string, is_active int")
    schema = ("event_id long, tenant_id string, patient_mrid string, patient_name string, patient_mobile string, event_name string, "
              "event_data string, event_time timestamp_ntz")
    facts = [  # tenant, event, data, day, campaigns that it sets off
        ("t", "discharge", None, 5, {1}), ("t", "discharge", '{"ward": "ENT", "kind": "x"}', 5, {1, 2}),
        ("t", "DISCHARGE ", '{"kind": "x"}', 1, {1, 2, 6}), ("t", "discharge", '{"ward": "ent"}', 9, {1}), ("t", "birthday", "{}", 5, set()),
        ("u", "discharge", '{"ward": "ENT", "kind": "x", "more": "y"}', 400, {5}), ("u", "discharge", '{"ward": "ENT"}', 5, set()),
        ("t", "discharge", '{"ward"', 5, {1}), ("v", "discharge", None, 5, set())]
    events = [(i, tenant, f"M{i}", f"Name{i}", None, name, data, datetime(2024, 1, 1) + timedelta(days=day - 1))
              for i, (tenant, name, data, day, _) in enumerate(facts)]
    want = {(i, campaign) for i, (*_, campaigns_of) in enumerate(facts) for campaign in campaigns_of}
    for seed in range(2):
        deliveries = [*events, *events[:4]]
        Random(seed).shuffle(deliveries)
        feed, home = tmp_path / f"feed{seed}", str(tmp_path / f"home{seed}")
        for part in (0, 1, 2, 0):  # the last file repeats the first one
            rows = spark.createDataFrame(deliveries[part::3], schema).coalesce(1)
            rows.write.parquet(str(feed / f"events-{part}-{len(list(feed.glob('*')))}.parquet"))
            stream = file_stream(spark, str(feed), "events*.parquet", rows.schema, max_files=1)
            queue = trigger_queue_stream(spark, stream, triggers, campaigns, home)
        got = queue.collect()
        assert len(got) == len(want)
        assert {(r.event_id, r.campaign_id) for r in got} == want
        assert queue.filter(F.get_json_object("message_data", "$.message") == F.format_string(
            "Dear Name%s (M%s)", "event_id", "event_id")).count() == len(want)


def alerts_by_hand(rows, until):
    """A walk over each item's movements in order, up to the time that is settled."""
    found, state = set(), {}
    for row in sorted(rows, key=lambda r: (r["created_at"], r["transaction_id"])):
        key = row["tenant_id"], row["item_id"]
        balance, last = state.get(key, (0, None))
        balance += row["quantity_change"]
        at, level = row["created_at"], row["reorder_level"]
        if row["alert_enabled"] != 0 and level is not None and balance <= level and (last is None or at - last >= timedelta(days=1)):
            last = at
            if at <= until:
                found.add((*key, at, row["transaction_id"], balance, level))
        state[key] = balance, last
    return found


def test_stock_alerts_do_not_depend_on_the_files(spark, data_dir, tmp_path):
    table = pq.read_table(f"{data_dir}/sf0.01/inventory_transactions.parquet")
    rows = table.to_pylist()
    want = alerts_by_hand(rows, max(r["created_at"] for r in rows) - timedelta(days=3))
    assert len(want) > 50
    draw = Random(4)
    for files in (1, 4):
        # Every movement arrives up to three days late.
        order = sorted(range(len(rows)), key=lambda i: rows[i]["created_at"] + timedelta(days=3 * draw.random()))
        late, feed, home = table.take(order), tmp_path / f"feed{files}", str(tmp_path / f"home{files}")
        feed.mkdir()
        edges = sorted([0, len(rows), *(draw.randrange(len(rows)) for _ in range(files - 1))])
        for part, (a, b) in enumerate(zip(edges, edges[1:], strict=False)):
            pq.write_table(late.slice(a, b - a), feed / f"moves-{part}.parquet")
            if part % 2 or b == len(rows):  # a restart after every second file
                stream = file_stream(spark, str(feed), "moves*.parquet", spark.read.parquet(str(feed)).schema, max_files=1)
                got = stock_alert_stream(spark, stream, home, wait="3 days").drop("batch_id").collect()
        assert len(got) == len(want)
        assert {tuple(r) for r in got} == want


def test_a_movement_too_late_for_its_place_still_counts(spark, tmp_path):
    schema = ("transaction_id long, tenant_id string, item_id long, quantity_change int, reorder_level int, alert_enabled int, "
              "created_at timestamp_ntz")
    moves = [(1, 50, 1), (2, -30, 20), (3, -6, 2), (4, -5, 30), (5, 0, 40)]  # the third comes 18 days late
    for movement, change, day in moves:
        row = spark.createDataFrame([(movement, "t", 1, change, 10, None, datetime(2025, 1, 1) + timedelta(days=day))], schema)
        row.write.parquet(str(tmp_path / "feed" / f"moves-{movement}.parquet"))
        stream = file_stream(spark, str(tmp_path / "feed"), "moves*.parquet", row.schema)
        alerts = stock_alert_stream(spark, stream, str(tmp_path / "home"))
    assert [(r.transaction_id, r.balance) for r in alerts.collect()] == [(4, 9)]
