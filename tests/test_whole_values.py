"""Text after an object, exact digits, extreme values, and jobs that run again.

All bodies and messages here are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from carbontally.operators import decode, load
from carbontally.operators.ingest import validate_submissions
from carbontally.operators.totals import monthly_totals
from carbontally.plans import ingest

GOOD = '{"organizationId":1,"value":5}'
NOT_ONE_OBJECT = [GOOD + GOOD, GOOD + " junk}", GOOD + "}", GOOD + "," + GOOD, GOOD + ',"x":{}', GOOD + "],[" + GOOD,
                  "[" + GOOD + "]", "null", ""]


@pytest.mark.parametrize("text", NOT_ONE_OBJECT)
def test_text_around_the_object_rejects_it(spark, text):
    when = dt.datetime(2024, 1, 1)
    body = spark.createDataFrame([(1, when, text)], "request_id long, received_at timestamp_ntz, body string")
    row = validate_submissions(body).first()
    assert (row.organization_id, row.value, row.valid) == (None, None, False)
    assert not decode.decode_messages(spark.createDataFrame([(text,)], "value string"), keep=()).first().accepted


@pytest.mark.parametrize("number, want", [
    ("9.007199254740993e15", 9007199254740993), ("1.9e0", 1), ("-1.9e0", -1), ("1e30", None), ("12345678.9", 12345678)])
def test_numbers_keep_their_digits(spark, number, want):
    body = f'{{"organizationId":1,"value":{number}}}'
    rows = spark.createDataFrame([(1, dt.datetime(2024, 1, 1), body)], "request_id long, received_at timestamp_ntz, body string")
    assert validate_submissions(rows).first().value == want


def test_an_empty_allow_list_admits_nobody(spark):
    decoded = decode.decode_messages(spark.createDataFrame([(GOOD,)], "value string"), keep=())
    assert not decode.partition_admission(decoded, []).first().admitted
    assert decode.partition_admission(decoded, None).first().admitted


def test_events_are_generated_in_many_tasks(spark):
    runs = spark.createDataFrame([(1, dt.datetime(2024, 1, 1), 1_000_000, None)],
                                 "run_id long, requested_at timestamp_ntz, number_of_messages long, organization_ids array<long>")
    events = load.synthetic_events(runs)
    tasks = events.select(F.spark_partition_id().alias("task")).groupBy("task").count().collect()
    assert len(tasks) >= 4 and sum(t["count"] for t in tasks) == 1_000_000


def test_a_second_ingest_adds_new_requests_only(spark, tmp_path, monkeypatch):
    when = dt.datetime(2024, 1, 1)
    real, table = ingest.read_table, {"n": 2}

    def read(session, tables_dir, name):
        if name == "submissions":
            return session.createDataFrame([(i, when, GOOD) for i in range(1, table["n"] + 1)], "request_id long, received_at timestamp_ntz, body string")
        if name == "organization":
            return session.createDataFrame([(1, "one")], "id long, name string")
        return real(session, tables_dir, name).limit(0)

    monkeypatch.setattr(ingest, "read_table", read)
    monkeypatch.setattr(ingest, "read_for_parsing", read)
    target = ingest.IngestTarget(str(tmp_path))
    import os
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for n in (2, 4, 4):
        table["n"] = n
        ingest.run_ingest(spark, tables, target)
        raw = ingest.files.read_batches(spark, target.raw, ingest.EMISSION)
        assert sorted(r.id for r in raw.collect()) == list(range(1, n + 1))
        assert ingest.read_requests(spark, target).count() == n
