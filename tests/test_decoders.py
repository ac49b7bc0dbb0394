"""Both decoders against the plain-Python statement of their rules, on the
stored tables and on hand-made odd rows."""

import pytest

from carbontally.operators import decode, ingest
from carbontally.sources.tables import read_table
from tests import plain_decoders as ref

# Made-up bodies for the test: the odd forms a client may post.
ODD_BODIES = [
    '{"organizationId":1,"value":100}', '{"organizationId":1,"value":"100"}',
    '{"organizationId":1,"value":12.9}', '{"organizationId":1,"value":"12abc"}',
    '{"organizationId":1,"value":-12.9}', '{"organizationId":1,"value":"  42"}',
    '{"organizationId":1,"value":"+7"}', '{"organizationId":1,"value":1e3}',
    '{"organizationId":1,"value":"1e3"}', '{"organizationId":1,"value":12345678.9}',
    '{"organizationId":1,"value":3000000000}', '{"organizationId":1,"value":0}',
    '{"organizationId":1,"value":0.5}', '{"organizationId":1,"value":-0.5}',
    '{"organizationId":1,"value":0.0005}', '{"organizationId":1,"value":"0x10"}',
    '{"organizationId":1}', '{"organizationId":1,"value":null}', '{"organizationId":1,"value":true}',
    '{"organizationId":1,"value":""}', '{"organizationId":1,"value":"abc"}',
    '{"organizationId":1,"value":{"a":1}}', '{"organizationId":1,"value":1e21}',
    '{"organizationId":1,"value":5e-7}', '{"organizationId":1,"value":[7,8]}',
    '{"organizationId":1,"value":1,"value":2}', '{organizationId:1,value:5}',
    '{"organizationId":"\\u0031","value":"\\u00a0 9"}', '[{"organizationId":1,"value":5}]',
    '{"organizationId":99999999999999999999,"value":1}', '{"organizationId":-3,"value":"-0"}',
    '  {"organizationId":2,"value":-5,"x":1}\n', None, "", "null", "not json",
    '{"organizationId":1,"value":0.99999999999999999999}', '{"organizationId":1,"value":NaN}',
]

# Made-up messages for the test: the relaxed and broken forms on the topic.
ODD_MESSAGES = [
    '{"organizationId":1,"value":0}', '{"organizationId":"2","value":"7.5"}',
    '{"organizationId":1.9,"value":1}', "{organizationId:1,'value':2}", '{"value":1}', "not json",
    '{"organizationId":1,"value":1,"value":2}', '{"organizationId":"1.9","value":1}',
    '{"organizationId":3000000000,"value":1}', '{"organizationId":1,"value":"NaN"}',
    '{"organizationId":1,"value":NaN}', '{"organizationId":1,"value":Infinity}',
    '{"organizationId":1,"value":"-Infinity"}', '{"organizationId":4,"value":5}',
    '{"organizationId":true,"value":1}', '{"organizationId":null,"value":1}',
    '{"organizationId":[1],"value":1}', '{"organizationId":1,"value":{"a":1}}',
    '  {\n\t"value": 392,\n\t"organizationId": 2\n}  ', '[1,2]', '"{}"', "{}", "", None, "null",
    '{"organizationId":1e12,"value":478}', '{"organizationId":-2.5,"value":" 1e2 "}',
    '{"organizationId":1,"value":"1.5d"}', '{"organizationId":1,"value":2} trailing',
    '{"organizationId":2147483647.9,"value":1}', '{"organizationId":-2147483649,"value":1}',
    '{"organizationId":1,"value":"0x1p3"}', '{"organizationId":1,"value":1e400}',
]


def _spark_validate(spark, bodies):
    df = spark.createDataFrame([(i, None, b) for i, b in enumerate(bodies)],
                               "request_id bigint, received_at timestamp_ntz, body string")
    out = ingest.reduce_fields(df).select("request_id", "organization_id", "value", "valid").collect()
    return {r.request_id: (r.organization_id, r.value, r.valid) for r in out}


def _spark_decode(spark, messages):
    df = spark.createDataFrame([(0, i, None, m) for i, m in enumerate(messages)],
                               "topic_partition int, msg_offset bigint, published_at timestamp_ntz, value string")
    out = decode.decode_messages(df).collect()
    return {r.msg_offset: ((r.organization_id, r.value) if r.accepted else None, r.reason) for r in out}


def test_validate_odd_bodies(spark):
    got = _spark_validate(spark, ODD_BODIES)
    for i, body in enumerate(ODD_BODIES):
        assert got[i] == ref.validate(body), body


def test_decode_odd_messages(spark):
    got = _spark_decode(spark, ODD_MESSAGES)
    for i, msg in enumerate(ODD_MESSAGES):
        want = ref.decode(msg)
        decoded, reason = got[i]
        assert decoded == want, msg
        assert (reason is None) == (want is not None), msg


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_validate_stored_submissions(spark, data_root, scale):
    subs = read_table(spark, f"{data_root}/{scale}", "submissions")
    got = {r.request_id: (r.organization_id, r.value, r.valid)
           for r in ingest.reduce_fields(subs).collect()}
    for r in subs.select("request_id", "body").collect():
        assert got[r.request_id] == ref.validate(r.body), r.body


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decode_stored_topic(spark, data_root, scale):
    topic = read_table(spark, f"{data_root}/{scale}", "topic_messages")
    got = {(r.topic_partition, r.msg_offset): ((r.organization_id, r.value) if r.accepted else None)
           for r in decode.decode_messages(topic).collect()}
    for r in topic.select("topic_partition", "msg_offset", "value").collect():
        assert got[(r.topic_partition, r.msg_offset)] == ref.decode(r.value), r.value
