import json

from pyspark.sql import functions as F

from tests.helpers import records
from tripwire.plans.evaluation import decode_events, decode_rejects
from tripwire.sources.events import decode_events as decode
from tripwire.sources.events import decode_rejects as rejects
from tripwire.sources.events import stored_events, stored_form


def test_decoding_and_rejects(spark):
    good = {"createdTime": "1705487420000", "owner": " oms", "tableName": "ORD_FILL", "operationType": "i",
            "columnNum": " 14 ", "scn": "123", "seqid": "x1", "tranid": "844", "opTs": "2024-01-17 10:30:00",
            "loaderTime": "bad", "rowid": "AAAO",
            "afterColumnList": [{"WTJG": "12.50", "ZQMC": "嘉瑞科技", "ISIN": "", "SBGY": "ab  "}]}
    terminal = '{"createdTime":"1705487420001","name":"u1","IP":"10.0.0.1","MAC":175972904663,"sex":""}'
    payloads = [
        good, terminal,
        dict(good, columnNum="NaN"), dict(good, columnNum="1e3"), dict(good, columnNum="-3"),
        dict(good, columnNum="n/a"),
        "heartbeat", '{"createdTime":"17054', "[1, 2]", None,
        dict(good, createdTime=""), dict(good, createdTime="2024-1705487420000"),
        {k: v for k, v in good.items() if k != "createdTime"},
    ]
    raw = records(spark, payloads)
    ev = {r["msg_id"]: r.asDict() for r in decode(raw).collect()}
    rj = {r["msg_id"]: r["reason"] for r in rejects(raw).collect()}
    assert sorted(ev) == [0, 1, 2, 3, 4, 5]
    assert rj == {6: "bad_json", 7: "bad_json", 8: "bad_json", 9: "bad_json", 10: "bad_time", 11: "bad_time",
                  12: "bad_time"}
    e = ev[0]
    assert e["owner"] == " oms" and e["operationType"] == "i" and e["columnNum"] == 14.0
    assert e["scn"] == 123 and e["seqid"] is None and e["tranid"] == 844
    assert str(e["opTs"]) == "2024-01-17 10:30:00" and e["loaderTime"] is None
    assert str(e["event_ts"]) == "2024-01-17 10:30:20"
    assert json.loads(e["images"]) == [{"ISIN": "", "SBGY": "ab  ", "WTJG": "12.50", "ZQMC": "嘉瑞科技"}]
    assert e["images"].index("ISIN") < e["images"].index("ZQMC") and " " not in e["images"].replace("ab  ", "")
    assert ev[1]["MAC"] == "175972904663" and ev[1]["sex"] == "" and ev[1]["images"] == "[]"
    assert ev[2]["columnNum"] is None and ev[3]["columnNum"] == 1000.0 and ev[4]["columnNum"] == -3.0
    assert ev[5]["columnNum"] is None


def test_every_record_is_an_event_or_a_reject(spark, medium):
    ev = decode_events(spark, medium).select("msg_id")
    rj = decode_rejects(spark, medium).select("msg_id")
    raw = spark.read.parquet(f"{medium}/cdc_messages.parquet")
    assert ev.unionByName(rj).distinct().count() == raw.count() == ev.count() + rj.count()
    assert decode_rejects(spark, medium).where(~F.col("reason").isin("bad_json", "bad_time")).count() == 0


def test_flatten_changes_round_trip(spark, small):
    from tripwire.plans.evaluation import flatten_changes

    flat = flatten_changes(spark, small)
    ev = decode_events(spark, small).where(F.col("topic") == "order-cdc")
    per_image = flat.groupBy("msg_id", "image_no").agg(F.to_json(F.map_from_entries(F.array_sort(F.collect_list(
        F.struct("field", "value"))))).alias("m"))
    rebuilt = per_image.groupBy("msg_id").agg(F.concat(F.lit("["), F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("image_no", "m"))), lambda x: x["m"]), ","), F.lit("]")).alias("j"))
    original = ev.where(F.col("images") != "[]").select("msg_id", F.col("images").alias("j"))
    assert rebuilt.exceptAll(original).count() == 0 and original.exceptAll(rebuilt).count() == 0


def test_stored_events_read_back_as_decoded(spark):
    raw = records(spark, [{"createdTime": "1705487420000", "afterColumnList": [{"b": "1", "a": "2"}]}, {"createdTime": "1705487420001"}, "heartbeat"])
    stored = stored_form(raw)
    assert stored.orderBy("msg_id").first()["images"].index("b") < 5  # as received, fields not sorted yet
    assert sorted(stored_events(stored).collect()) == sorted(decode(raw).collect())
