from pyspark.sql import functions as F

from strata.llm import warc
from strata.llm.storage import new_folder

RECORD = "record_id string, type string, uri string, date string, concurrent_to array<string>, refers_to string, payload binary"


def test_records_come_back_as_captures(spark):
    day, page = "2025-01-01T00:00:00Z", "<p>é\r\n\r\n</p>".encode()
    rows = [
        ("urn:a", "response", "http://a.example/", day, [], None, page),
        ("urn:a:q", "request", "http://a.example/", day, ["urn:a"], None, b"GET / HTTP/1.1\r\n\r\n"),
        ("urn:a:m", "metadata", None, day, ["urn:a:q"], None, b"via: x"),
        ("urn:b", "revisit", "http://b.example/", day, ["urn:b:q"], "urn:a", page),
        ("urn:b:q", "request", "http://b.example/", day, None, None, b""),
        ("urn:c", "metadata", None, day, ["urn:gone"], None, None),
        ("urn:d", "response", "http://d.example/", day, None, None, None),
        ("urn:d", "response", "http://d.example/", day, None, None, None),
    ]
    files = warc.write_archives(spark.createDataFrame(rows, RECORD), new_folder(spark, "test-warc"))
    got = {r.capture_id: r for r in warc.assemble(warc.read_archives(files)).collect()}
    assert sorted(got) == ["urn:a", "urn:b", "urn:c", "urn:d"]
    assert bytes(got["urn:a"].capture.payload) == page
    assert [r.record_id for r in got["urn:a"].requests + got["urn:a"].metadata] == ["urn:a:q", "urn:a:m"]
    revisit = got["urn:b"].capture
    assert (revisit.type, revisit.refers_to, revisit.payload_bytes) == ("revisit", "urn:a", len(page))
    assert revisit.payload_digest == got["urn:a"].capture.payload_digest
    assert [r.record_id for r in got["urn:b"].requests] == ["urn:b:q"]
    assert got["urn:c"].capture is None and got["urn:d"].capture.payload_bytes == 0


def test_revisits(spark):
    rows = [(3, b"x"), (1, b"x"), (2, None), (4, b""), (5, b"y")]
    marked = warc.mark_revisits(spark.createDataFrame(rows, "id long, body binary"), "id", "body")
    assert {r.id: r.first_id for r in marked.collect()} == {1: None, 2: None, 3: 1, 4: 2, 5: None}
    marked = warc.mark_revisits(spark.createDataFrame(rows, "id long, body binary"), "id", "body", least_bytes=2)
    assert all(r.first_id is None for r in marked.collect())


def test_each_archive_is_read_by_its_own_task(spark):
    record = ("urn:a", "metadata", None, None, None, None, b"x")
    files = warc.write_archives(spark.createDataFrame([record] * 6, RECORD).repartition(6), new_folder(spark, "test-warc"))
    tasks = warc.read_archives(files).select(F.spark_partition_id().alias("task")).distinct().count()
    assert tasks == files.count() > 1


def test_no_records_and_records_without_a_type(spark):
    odd = [("urn:x", None, None, None, ["urn:y"], None, None), (None, "response", None, None, None, None, b"x")]
    complete = [(*row[:6], None, 0, row[6]) for row in odd]
    [row] = warc.assemble(spark.createDataFrame(complete, warc.RECORD)).collect()
    assert row.capture is None and row.requests == [] and [r.record_id for r in row.others] == ["urn:x"]
    assert warc.assemble(spark.createDataFrame([], warc.RECORD)).collect() == []
