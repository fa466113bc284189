"""Decoding payloads into the fixed event record, and rejecting those without an id."""

from clickstar.operators.decode import decode_messages, rejected_events
from helpers import messages, record


def _decode(spark, payloads):
    msgs = messages(spark, [record(p, offset=i) for i, p in enumerate(payloads)])
    return {r["offset"]: r for r in decode_messages(msgs).collect()}


def test_bad_and_mistyped_payloads(spark):
    # Payloads made up for the test, including deliberately broken ones.
    payloads = [
        "{oops",
        '[{"id":"a"}]',
        '{"_id":"a","ID":"b"}',
        '{"id":1,"time_stamp":"5"}',
        '{"id":"a","show_recommendation":"true"}',
        '{"id":"a","option":[{"size":7}]}',
        '{"id":"a","option":{"k":"v"}}',
        '{"id":"a","x":',
        "",
        None,
        '{"id":"a","product_id":470943,"time_stamp":1761998400}',
        '{"id":"a"} trailing',
        ' {\n  "id" : "p",  "ip" : " 10.0.0.1"\n}\n',
    ]
    out = _decode(spark, payloads)
    for i in (0, 1, 7, 8, 9, 11):
        assert out[i]["id"] is None and out[i]["is_object"] is False, i
    assert out[2]["id"] is None and out[2]["is_object"] is True
    assert out[3]["id"] == "1" and out[3]["time_stamp"] is None
    assert out[4]["id"] == "a" and out[4]["show_recommendation"] is None
    assert out[5]["option"] == [{"size": "7"}]
    assert out[6]["id"] == "a" and out[6]["option"] is None
    assert out[10]["product_id"] == "470943" and out[10]["time_stamp"] == 1761998400
    assert out[12]["id"] == "p" and out[12]["ip"] == " 10.0.0.1"


def test_invalid_utf8_is_replaced(spark):
    msgs = messages(spark, [record(b'{"id":"a\xffb"}')])
    row = decode_messages(msgs).collect()[0]
    assert row["id"] == "a�b"


def test_reject_reasons_partition_all_messages(spark):
    # Payloads made up for the test.
    payloads = ["{oops", None, "", '{"ID":"x"}', '{"id":null}', '{"id":"ok"}', "[1]"]
    msgs = messages(spark, [record(p, offset=i) for i, p in enumerate(payloads)])
    rej = {r["offset"]: r["reason"] for r in rejected_events(msgs).collect()}
    assert rej == {0: "malformed_json", 1: "malformed_json", 2: "malformed_json", 3: "missing_id", 4: "missing_id", 6: "malformed_json"}
    accepted = decode_messages(msgs).where("id is not null").count()
    assert accepted + len(rej) == len(payloads)


def test_only_one_json_object_is_accepted(spark):
    # Made-up broken payloads: text or brackets after the object, single quotes, a raw tab in a string.
    broken = ['{"id":"a"} {"id":"b"}', '{"id":"a"}}', "{'id':'a'}", '{"id":"a"}] trailing', '{"id":"a"}]]]', '{"id":"a\tb"}', '{"id":"a"},{"id":"b"}', '{"id":NaN}', "null"]
    rows = rejected_events(messages(spark, [record(p, offset=i) for i, p in enumerate([*broken, '{"id":"a"} \n', "{}"])])).collect()
    assert {r["offset"]: r["reason"] for r in rows} == {**{i: "malformed_json" for i in range(len(broken))}, len(broken) + 1: "missing_id"}
