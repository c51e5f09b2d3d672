"""Payload fields must fit their declared types all the way down."""

from __future__ import annotations

from pyspark.sql import functions as F

from logrange.functions.json import decode_payloads, parse_schema
from logrange.schema import LOG_SCHEMA
from logrange.streaming import jobs


def test_values_inside_arrays_and_objects_must_fit_their_types(spark):
    schema = parse_schema("lines ARRAY<STRUCT<q: INT>>, at STRUCT<x: DOUBLE, y: DOUBLE>")
    payloads = {
        '{"lines": [{"q": 1}, {"q": null}, {}, null]}': None,
        '{"lines": []}': None,
        '{"lines": [1, 2]}': "type_mismatch",
        '{"lines": [{"q": "no"}]}': "type_mismatch",
        '{"at": {"x": 1}}': None,
        '{"at": {"x": 1, "y": "far"}}': "type_mismatch",
    }
    df = spark.createDataFrame([(p, bytearray(p.encode())) for p in payloads], "text string, value binary")
    rows = {r["text"]: r for r in decode_payloads(df, schema).collect()}
    assert {text: r["reason"] for text, r in rows.items()} == payloads
    assert all(r["lines"] is None and r["at"] is None for r in rows.values() if r["reason"])


def test_times_in_payloads_are_utc_unless_they_name_a_zone(spark):
    texts = ["2025-03-03T10:00:00", "2025-03-03T10:00:00Z", "2025-03-03T11:00:00+01:00", "2025-03-03", "soon"]
    df = spark.createDataFrame([(bytearray(f'{{"t": "{t}"}}'.encode()), t) for t in texts], "value binary, text string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        decoded = decode_payloads(df, parse_schema("t TIMESTAMP")).select("text", F.unix_seconds("t").alias("t"))
        seconds = {r["text"]: r["t"] for r in decoded.collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    ten = 1_740_996_000
    assert [seconds[t] for t in texts] == [ten, ten, ten, ten - 36_000, None]


def test_filters_on_decoded_records_do_not_parse_again(spark):
    rows = [(1, b'{"n": 1, "at": "2025-03-03T00:00:00Z"}'), (2, b'{"n": "1"}'), (3, b"{"), (4, None), (5, b'{"at": "2025-03-03"}')]
    records = spark.createDataFrame(rows, "id int, value binary").distinct()
    decoded = decode_payloads(records, parse_schema("n BIGINT, s STRING, at TIMESTAMP"))
    faulty = decoded.where("reason IS NOT NULL")
    assert {r["id"]: r["reason"] for r in faulty.collect()} == {2: "type_mismatch", 3: "not_json"}
    assert {r["id"]: str(r["at"]) for r in decoded.where("at IS NOT NULL").collect()} == dict.fromkeys((1, 5), "2025-03-03 00:00:00")
    plan = faulty._jdf.queryExecution().optimizedPlan().toString().lower()
    filters = [line for line in plan.splitlines() if "filter" in line]
    assert filters and not any("variant" in line for line in filters)


def test_a_stream_decodes_each_record_once(spark, tmp_path, monkeypatch):
    seen = spark.sparkContext.accumulator(0)

    def counted(records, schema):
        decoded = decode_payloads(records, schema)

        def count(batches):
            for batch in batches:
                seen.add(batch.num_rows)
                yield batch

        return decoded.mapInArrow(count, decoded.schema)

    monkeypatch.setattr(jobs, "decode_payloads", counted)
    rows = [("t", 0, i, b'{"n": 1}' if i % 2 else b"{") for i in range(10)]
    log = spark.createDataFrame(rows, "topic string, partition int, offset long, value binary")
    missing = {f.name: F.lit(None).cast(f.dataType) for f in LOG_SCHEMA if f.name not in log.columns}
    log.withColumns(missing).write.parquet(f"{tmp_path}/log")
    stream = jobs.read_log_stream(spark, f"{tmp_path}/log")
    jobs.decode_stream_to_tables(stream, {"t": parse_schema("n BIGINT")}, f"{tmp_path}/out", f"{tmp_path}/checkpoint").awaitTermination()
    assert spark.read.parquet(f"{tmp_path}/out/typed").count() == spark.read.parquet(f"{tmp_path}/out/quarantine").count() == 5
    assert seen.value == 10
