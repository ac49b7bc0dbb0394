"""The totals service and the joint store of raw events and totals, on made-up messages."""

import datetime as dt
from collections import Counter

import pytest
from carbontally.schemas import ORGANIZATION
from carbontally.streaming.raw_and_totals import UNKNOWN_ORGANIZATION, EventLedger, run_raw_and_totals

TOPIC = "topic_partition int, msg_offset long, published_at timestamp_ntz, value string"


def send(spark, folder, first, values, month=1):
    rows = [(0, first + i, dt.datetime(2024, month, 1), v) for i, v in enumerate(values)]
    spark.createDataFrame(rows, TOPIC).coalesce(1).write.mode("append").parquet(folder)


def event(org, value):
    return '{"organizationId":%d,"value":%s}' % (org, value)


def rows(df):
    return sorted(map(tuple, df.collect()))


@pytest.fixture
def organizations(spark):
    return spark.createDataFrame([(1, "a", dt.datetime(2024, 1, 1)), (2, "b", dt.datetime(2024, 1, 1))], ORGANIZATION)


def test_raw_events_and_totals_agree_after_crashes(spark, tmp_path, organizations, monkeypatch):
    """Crashes before a batch is published, and between its writes and its commit."""
    topic, target = str(tmp_path / "topic"), str(tmp_path / "out")
    send(spark, topic, 0, [event(1, 2), event(1, 2), event(2, 0), event(3, 9), None, "x"])

    def run(after_write=None):
        source = spark.readStream.schema(TOPIC).parquet(topic)
        return run_raw_and_totals(source, organizations, target, str(tmp_path / "checkpoint"), after_write=after_write)

    def crash(*_):
        raise RuntimeError("made-up crash")

    with monkeypatch.context() as m:
        m.setattr("carbontally.streaming.raw_and_totals.monthly_sums", crash)
        m.setattr("carbontally.sinks.files.time.sleep", lambda _: None)
        with pytest.raises(Exception, match="made-up crash"):
            run()
    assert EventLedger(spark, target).events().count() == EventLedger(spark, target).totals().count() == 0
    with pytest.raises(Exception, match="made-up crash"):
        run(crash)
    first = [(1, "2024-01", 2, 4.0), (2, "2024-01", 1, 0.0)]
    assert rows(EventLedger(spark, target).summary()) == first
    assert rows(run().summary()) == first
    send(spark, topic, 6, [event(1, 5)])
    ledger = run()
    ledger.monthly.compact()
    assert rows(ledger.summary()) == [(1, "2024-01", 3, 9.0), first[1]]
    assert Counter(r.reason for r in ledger.rejects().collect()) == {UNKNOWN_ORGANIZATION: 1, "null message": 1, "not a JSON object": 1}
    assert ledger.events().count() + ledger.rejects().count() == 7
