"""Tests for the built-in queries on the sample tables, using reference SQL or invariants."""

import base64
import hashlib
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest

from quayside.llm import queries, statements
from tests.llm.corpus import to_sorted_tuples, words_of
from tests.support import assert_same_rows, read_rows


@pytest.fixture(scope="module")
def texts(sample):
    return {row["doc_id"]: row["text"] or "" for row in read_rows(sample, "documents")}


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_dedup, statements.EXACT_DUPLICATE_GROUPS_SQL),
        (queries.nearest_embeddings, statements.NEAREST_EMBEDDINGS_SQL),
        (queries.substring_dedup, statements.REMAINING_WORDS_SQL),
        (queries.jaccard_join, statements.NEAR_DUPLICATE_GROUPS_SQL),
    ],
    ids=["copies", "embeddings", "passages", "near-copies"],
)
def test_query_matches_reference_sql(spark, sample, query, statement):
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings"):
            conn.read_parquet(f"{sample}/{table}.parquet").create_view(table)
        result = conn.sql(statement)
        expected = [dict(zip(result.columns, row)) for row in result.fetchall()]
    assert_same_rows(query(spark, sample), expected)


def test_token_counts(spark, sample, texts, library_ids):
    counts = {doc_id: len(library_ids(text)) for doc_id, text in texts.items()}
    expected = [(i, len(texts[i].encode()), n, n > 512) for i, n in counts.items()]
    assert to_sorted_tuples(
        queries.token_counts(spark, sample).collect()
    ) == to_sorted_tuples(expected)


def test_quality_classifier_agrees_with_labels(spark, sample, texts):
    predictions = dict(
        queries.quality_classifier(spark, sample).select("doc_id", "kept").collect()
    )
    labels = read_rows(sample, "labels")
    assert set(predictions) == set(texts)
    assert (
        np.mean([predictions[row["doc_id"]] == row["quality"] for row in labels]) > 0.97
    )


def test_warc_round_trip_preserves_pages(spark, sample):
    payloads = {
        row["page_id"]: (row["html"] or "").encode()
        for row in read_rows(sample, "pages")
    }
    max_id_by_payload = {
        payload: page_id for page_id, payload in sorted(payloads.items())
    }
    expected = [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if max_id_by_payload[payload] == page_id
            else ("revisit", max_id_by_payload[payload])
        )
        for page_id, payload in payloads.items()
    ]
    assert to_sorted_tuples(
        queries.warc_round_trip(spark, sample).collect()
    ) == to_sorted_tuples(expected)


def test_source_mix_upsamples_corpus_by_50_percent(spark, sample, texts):
    rows = queries.source_mix(spark, sample).collect()
    assert {row.doc_id: row.size for row in rows} == {
        i: len(words_of(t)) for i, t in texts.items()
    }
    assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
    source_by_id = {
        row["doc_id"]: row["source"] for row in read_rows(sample, "documents")
    }
    targets = {source_by_id[row.doc_id]: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in rows))
    for source, target in targets.items():
        source_rows = [row for row in rows if source_by_id[row.doc_id] == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


def test_sixteen_shards_are_balanced(spark, sample, texts):
    rows = queries.balanced_shards(spark, sample).collect()
    shard_sizes = Counter()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        text = texts[row.doc_id].encode()
        assert (row.size, row.text_crc32, row.law) == (
            len(text) + 1,
            zlib.crc32(text),
            "bytes",
        )
        shard_sizes[row.shard] += row.size
    assert set(shard_sizes) == set(range(16))
    assert max(abs(n - shard_sizes.total() / 16) for n in shard_sizes.values()) <= max(
        r.size for r in rows
    )


def test_packed_piece_checksums_match_token_ids(spark, sample, texts, library_ids):
    token_ids = {
        doc_id: np.array([*library_ids(text), 2], "<u4")
        for doc_id, text in texts.items()
    }
    pieces = queries.best_fit_packing(spark, sample).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, token_ids.values()))
    for piece in pieces:
        piece_token_ids = token_ids[piece.doc_id][
            piece.start : piece.start + piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(piece_token_ids.tobytes())
        assert piece.offset + piece.length <= 1024
