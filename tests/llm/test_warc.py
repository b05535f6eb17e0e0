"""Tests for WARC archives: lossless round trips and the byte format seen by external readers."""

import base64
import hashlib
import random
import struct
from datetime import datetime, timezone

import pytest
import zstandard
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import coalesce, lit

from quayside.llm.warc import read_archives, resolve_revisits, write_archives
from quayside.sources.tables import create_small_df
from tests.llm.corpus import EDGE_CASE_TEXTS, to_sorted_tuples, prose
from tests.support import settings


def pages(spark, rows):
    df = create_small_df(
        spark, rows, "page_id long, url string, html string"
    ).repartition(3)
    return df.withColumns(dict.fromkeys(["text", "content", "original"], lit("extra")))


def make_synthetic_pages(n_pages):
    rng = random.Random(10)
    template = (
        "<html><head><title>Harbour news</title></head><body><p>{}</p></body></html>"
    )
    return [
        (i, f"https://example.org/{i}", template.format(prose(rng, 40)))
        for i in range(n_pages)
    ]


def iter_archive_frames(archive):
    """Yield the compressed zstd frame and decompressed content of each record in an archive."""
    magic, size = struct.unpack_from("<II", archive)
    assert magic == 0x184D2A5D
    dictionary = zstandard.ZstdCompressionDict(archive[8 : 8 + size])
    remaining = archive[8 + size :]
    while remaining:
        if remaining.startswith(zstandard.FRAME_HEADER):
            assert (
                zstandard.get_frame_parameters(remaining).dict_id
                == dictionary.dict_id()
                != 0
            )
            decompressor = zstandard.ZstdDecompressor(dictionary).decompressobj()
            record = decompressor.decompress(remaining)
            yield remaining[: len(remaining) - len(decompressor.unused_data)], record
            remaining = decompressor.unused_data
        else:
            magic, size = struct.unpack_from("<II", remaining)
            assert magic >> 4 == 0x184D2A5
            remaining = remaining[8 + size :]


@pytest.mark.parametrize("min_revisit_bytes", [0, 4])
def test_round_trip_preserves_every_payload(spark, tmp_path, min_revisit_bytes):
    # The last payload is crafted to look like the boundary between two WARC records.
    htmls = [
        *EDGE_CASE_TEXTS,
        "é" * 1_500_000,
        *["hot"] * 30,
        *["longer"] * 3,
        "\r\n\r\nWARC/1.1\r\n",
    ]
    rows = [(i, f"http://example.org/{i}", html) for i, html in enumerate(htmls)]
    rows.append(rows[-2])
    output_dir = str(tmp_path / "[odd] name")
    write_archives(
        pages(spark, [*rows, (None, None, "no id")]), output_dir, min_revisit_bytes
    )

    last_id_by_payload = {(html or "").encode(): i for i, _, html in rows}
    expected = []
    for i, url, html in rows:
        payload = (html or "").encode()
        is_revisit = (
            last_id_by_payload[payload] != i and len(payload) >= min_revisit_bytes
        )
        digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = (
            ("revisit", last_id_by_payload[payload])
            if is_revisit
            else ("response", None)
        )
        expected.append((i, url, digest, *type_and_ref, payload))
    records_df = resolve_revisits(
        read_archives(spark, output_dir), ["page_id", "payload"]
    ).select(
        "page_id",
        "url",
        "payload_digest",
        "record_type",
        "revisited.page_id",
        coalesce("payload", "revisited.payload"),
    )
    assert to_sorted_tuples(records_df.collect()) == to_sorted_tuples(expected)


def test_each_record_is_one_frame_and_dictionary_improves_compression(spark, tmp_path):
    fetched_at = datetime(2024, 5, 6, 7, 8, 9, tzinfo=timezone.utc)
    write_archives(
        pages(spark, make_synthetic_pages(300)),
        str(tmp_path / "out"),
        fetched_at=fetched_at,
    )
    archives = [path.read_bytes() for path in (tmp_path / "out").glob("*.warc.zst")]
    records = [
        record for archive in archives for _, record in iter_archive_frames(archive)
    ]
    assert len(records) == 300
    for record in records:
        header, _, block = record.removesuffix(b"\r\n\r\n").partition(b"\r\n\r\n")
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and b"WARC-Date: 2024-05-06T07:08:09Z" in header
        )
        assert header.endswith(b"Content-Length: %d" % len(block))
    assert sum(map(len, archives)) < 0.75 * sum(
        len(zstandard.compress(r)) for r in records
    )


def test_urls_are_escaped_to_prevent_header_injection(spark, tmp_path):
    # A synthetic URL that attempts to inject a header line.
    rows = [(1, "http://example.org/é a\r\nPage-ID: 5", "a"), (2, None, "b")]
    write_archives(pages(spark, rows), str(tmp_path / "out"))
    urls = (
        read_archives(spark, str(tmp_path / "out")).select("page_id", "url").collect()
    )
    assert dict(urls) == {
        1: "http://example.org/%C3%A9%20a%0D%0APage-ID:%205",
        2: "urn:page:2",
    }


@pytest.mark.parametrize("damage", ["flipped", "cut"])
def test_corrupt_archive_raises(spark, tmp_path, damage):
    write_archives(pages(spark, make_synthetic_pages(20)), str(tmp_path / "out"))
    archive = bytearray(next((tmp_path / "out").glob("*.warc.zst")).read_bytes())
    # Deliberately corrupt the archive by flipping a byte or truncating it.
    if damage == "flipped":
        archive[-40] ^= 0xFF
    else:
        del archive[-40:]
    (tmp_path / "bad").mkdir()
    (tmp_path / "bad" / "a.warc.zst").write_bytes(archive)
    with pytest.raises(PySparkException):
        read_archives(spark, str(tmp_path / "bad")).collect()


def test_empty_input_writes_no_records_and_output_is_never_overwritten(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    write_archives(pages(spark, []), output_dir)
    assert read_archives(spark, output_dir).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_archives(pages(spark, []), output_dir)


def test_task_rolls_over_to_new_archive_and_dictionary_at_size_limit(spark, tmp_path):
    html_expr = "repeat(concat('<p>', id, '</p>'), 2000) AS html"
    pages_df = spark.range(100, 700, 1, 1).selectExpr(
        "id AS page_id", "NULL AS url", html_expr
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        write_archives(pages_df, f"{tmp_path}/out", archive_bytes=4 << 20)
    assert len(list(tmp_path.glob("out/*.warc.zst"))) == 3
    records_df = read_archives(spark, f"{tmp_path}/out")
    actual = records_df.selectExpr("page_id", "md5(payload)").collect()
    assert sorted(actual) == sorted(
        pages_df.selectExpr("page_id", "md5(html)").collect()
    )
