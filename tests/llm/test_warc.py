"""All pages and archives in these tests, including the corrupt ones, are synthetic."""

import gzip
import io
import random
import zlib

import pytest
from pyspark.sql.datasource import EqualTo, In, IsNotNull, Not
from pyspark.sql.types import StructType

from hazecast.llm.crawl import archive_pages, load_pages
from hazecast.llm.warc_records import WarcError, encode_record, read_records
from hazecast.llm.warc_source import (
    RECORD_SCHEMA,
    WarcDataSource,
    read_warc,
    write_warc,
)
from hazecast.session import create_small_df
from tests.llm.corpus import prose, sort_rows, with_clashing_columns

NESTED_WARC_TEXT = (
    "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n\r\n\r\n" + "é" * 60
)
THIRD_PARTY_WARC = (
    b"WARC/1.0\r\nwarc-type: request\r\nWARC-Target-URI: http://a.org/\r\n"
    b"Content-Length: 3\r\n\r\nGET\r\n\r\n"
    b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: http://b.org/\r\n"
    b"Content-Type: application/http;\r\n msgtype=response\r\n"
    b"Content-Length: 21\r\n\r\nHTTP/1.1 200 OK\r\n\r\nhi\r\n\r\n"
)


def make_pages_df(spark, rows):
    df = create_small_df(spark, rows, "page_id long, url string, html string")
    return with_clashing_columns(df.repartition(2))


def make_reader(path, schema=RECORD_SCHEMA, **options):
    return WarcDataSource({"path": str(path), **options}).reader(
        StructType.fromDDL(schema)
    )


def read_all_rows(reader):
    batches = (
        batch for partition in reader.partitions() for batch in reader.read(partition)
    )
    return [row for batch in batches for row in batch.to_pylist()]


def test_edge_case_pages_round_trip(spark, tmp_path):
    long_text = prose(100_000, 1)
    url = "http://a.org/"
    expected = [
        (3, url, "revisit", 1, NESTED_WARC_TEXT),
        (1, url, "response", None, NESTED_WARC_TEXT),
        (1, url, "response", None, NESTED_WARC_TEXT),
        (None, url, "response", None, NESTED_WARC_TEXT),
        (4, url, "response", None, "x" * 99),
        (5, url, "response", None, "x" * 99),
        (6, url, "response", None, "é" * 50),
        (7, url, "revisit", 6, "é" * 50),
        (8, url, "response", None, long_text),
    ]
    rows = [(page_id, url, html) for page_id, url, _, _, html in expected]
    rows += [(9, None, None), (-1, "http://a.org/a b\r\nX: y", "")]
    expected += [(9, "about:blank", "response", None, "")]
    expected += [(-1, "http://a.org/a%20b%0D%0AX:%20y", "response", None, "")]
    archive_pages(make_pages_df(spark, rows), str(tmp_path))
    assert sort_rows(load_pages(spark, str(tmp_path)).collect()) == sort_rows(expected)

    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.iterdir()
    )
    assert decompressed.count("é".encode() * 60) == 3
    assert decompressed.count(b"WARC-Refers-To: <urn:uuid:") == 2


def test_empty_input_produces_empty_archive(spark, tmp_path):
    archive_pages(make_pages_df(spark, []), str(tmp_path / "new"))
    assert load_pages(spark, str(tmp_path / "new")).collect() == []


def test_reads_and_filters_third_party_archives(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(THIRD_PARTY_WARC)
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(THIRD_PARTY_WARC[:50]) + gzip.compress(THIRD_PARTY_WARC[50:])
    )
    (tmp_path / "c.warc.gz.open").write_bytes(b"left by a lost task")
    predicate = (
        "warc_type IN ('response', 'resource') AND warc_target_uri LIKE 'http://b%'"
    )
    responses = read_warc(spark, str(tmp_path), where=predicate)
    actual = responses.select("content_type", "http_headers", "payload").collect()
    expected = ("application/http; msgtype=response", "HTTP/1.1 200 OK", b"hi")
    assert sort_rows(actual) == [expected, expected]
    assert "Filter " not in responses._jdf.queryExecution().executedPlan().toString()

    records = read_warc(spark, str(tmp_path))
    assert (records.filter("content_length < 5").count(), records.count()) == (2, 4)


def test_column_pruning_and_filter_pushdown_skip_payload_decoding(spark, tmp_path):
    random_payload = random.Random(0).randbytes(9000)
    corrupt_record = bytearray(
        encode_record({"WARC-Type": "request"}, random_payload, 1)
    )
    corrupt_record[-100] ^= 1
    valid_record = encode_record({"WARC-Type": "response"}, b"wanted", 1)
    (tmp_path / "a.warc.gz").write_bytes(corrupt_record + valid_record)

    with pytest.raises(zlib.error):
        read_all_rows(make_reader(tmp_path))
    assert len(read_all_rows(make_reader(tmp_path, "warc_type string"))) == 2
    reader = make_reader(tmp_path)
    payload_filter = IsNotNull(("payload",))
    assert reader.pushFilters(
        [Not(EqualTo(("warc_type",), "request")), payload_filter]
    ) == [payload_filter]
    assert [row["payload"] for row in read_all_rows(reader)] == [b"wanted"]
    for null_valued_filter in (
        Not(EqualTo(("warc_date",), "x")),
        Not(In(("warc_type",), ("x", None))),
    ):
        reader.pushFilters([null_valued_filter])
        assert read_all_rows(reader) == []


def test_files_roll_over_and_are_balanced_across_partitions(spark, tmp_path):
    rows = [("resource", random.Random(n).randbytes(1000)) for n in range(12)]
    write_warc(
        create_small_df(spark, rows, "warc_type string, payload binary"),
        str(tmp_path),
        2000,
    )
    reader = make_reader(tmp_path, minPartitions="3")
    assert sum(len(partition.paths) for partition in reader.partitions()) == 6
    assert max(len(partition.paths) for partition in reader.partitions()) == 2
    reader.pushFilters([EqualTo(("warc_type",), "resource")])
    assert sorted(
        (row["warc_type"], row["payload"]) for row in read_all_rows(reader)
    ) == sorted(rows)


@pytest.mark.parametrize(
    "content", [THIRD_PARTY_WARC[:-8], b"<html>\r\n", encode_record({}, b"x", 1)[:-2]]
)
def test_corrupt_archive_raises_warc_error(content):
    with pytest.raises(WarcError):
        list(read_records(io.BytesIO(content)))
