"""Tests for the quality classifier: held-out accuracy and the effect of site priors."""

import random

import pytest
from pyspark.sql.functions import col

from quayside.llm.quality import drop_low_quality, score_quality, extract_host_and_path
from quayside.llm.queries import document_site_columns
from quayside.sources.tables import create_small_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words, prose


def junk(draw, n_words):
    """Generate synthetic spam: uppercase words, words with symbols, or one repeated word."""
    words = generate_words(draw, n_words)
    styles = [
        [f"{w.upper()}!!" for w in words],
        [f"{w}$$$" for w in words],
        words[:1] * n_words,
    ]
    return " ".join(draw.choice(styles))


def make_labels_df(spark, labels):
    return create_small_df(spark, labels, "doc_id long, quality int")


def scores(spark, rows, labels, **options):
    docs_df = documents(spark, rows)
    return score_quality(
        docs_df, make_labels_df(spark, labels), *document_site_columns(), **options
    ).collect()


def test_held_out_accuracy_with_capped_training_sample(spark):
    rng = random.Random(5)
    ground_truth = [rng.random() < 0.8 for _ in range(900)]
    rows = [
        (
            i,
            (prose if is_good else junk)(rng, rng.randint(15, 150)),
            "en",
            f"site{i % 7}",
        )
        for i, is_good in enumerate(ground_truth)
    ]
    labels = [(i, int(is_good)) for i, is_good in enumerate(ground_truth[:450])]
    held_out = [
        r for r in scores(spark, rows, labels, max_training_rows=200) if r.doc_id >= 450
    ]
    assert sum(row.kept == ground_truth[row.doc_id] for row in held_out) >= 0.99 * 450
    # All sites share one label distribution, so every prior stays near the overall positive rate.
    assert all(row.path_prior == pytest.approx(0.8, abs=0.06) for row in held_out)


def test_site_priors_classify_ambiguous_text_and_scale_with_evidence(spark):
    rng = random.Random(6)
    labels_by_site = {
        ("library", "books"): [1] * 60,
        ("mixed", "articles"): [1] * 40,
        ("mixed", "forum"): [0] * 40,
        ("farm", "offers"): [0] * 60,
        ("sparse", "home"): [0],
    }
    examples = [
        (site, label)
        for site, site_labels in labels_by_site.items()
        for label in site_labels
    ]
    rows = [
        (i, (prose if label else junk)(rng, 40), path, host)
        for i, ((host, path), label) in enumerate(examples)
    ]
    labels = [(i, label) for i, (_, label) in enumerate(examples)]
    ambiguous_text = "12 7 409 33 18 250 6 91"
    rows += [(1000 + i, ambiguous_text, "tables", "figures") for i in range(60)]
    labels += [(1000 + i, i % 2) for i in range(60)]
    test_sites = [*labels_by_site, ("farm", "new"), ("unseen", "home")]
    rows += [
        (-1 - i, ambiguous_text, path, host)
        for i, (host, path) in enumerate(test_sites)
    ]

    by_site = {
        test_sites[-1 - row.doc_id]: row
        for row in scores(spark, rows, labels)
        if row.doc_id < 0
    }
    assert by_site["library", "books"].kept and by_site["mixed", "articles"].kept
    assert not by_site["farm", "offers"].kept and not by_site["mixed", "forum"].kept
    assert by_site["unseen", "home"].path_prior == pytest.approx(0.5, abs=0.03)
    assert by_site["mixed", "forum"].host_prior == pytest.approx(0.5, abs=0.05)
    expected_order = [
        ("farm", "offers"),
        ("farm", "new"),
        ("sparse", "home"),
        ("unseen", "home"),
    ]
    assert (
        sorted(expected_order, key=lambda site: by_site[site].path_prior)
        == expected_order
    )


def test_handles_edge_case_rows_and_labels(spark):
    rng = random.Random(7)
    rows = [(i, prose(rng, 30)) for i in range(20)] + [(20, prose(rng, 30_000))]
    edge_cases = [*enumerate(EDGE_CASE_TEXTS, start=100), rows[0], (None, "no id")]
    labels = [
        *((i, 1) for i in range(21)),
        (1, 0),
        (2, None),
        (None, 0),
        (100, 1),
        (777, 0),
    ]
    scored = scores(spark, rows + edge_cases, labels)
    assert sorted(row.doc_id for row in scored) == sorted(
        i for i, _ in rows + edge_cases[:-1]
    )
    assert all(0 <= row.quality <= 1 for row in scored)
    assert all(row.kept for row in scored if row.doc_id <= 20)
    assert {(r.quality, r.kept) for r in scored if r.doc_id in (100, 101, 102)} == {
        (0, False)
    }


def test_empty_labels_keep_texts_and_empty_documents_return_no_rows(spark):
    docs_df = documents(spark, [(1, "Some words."), (2, None)])
    empty_labels_df = make_labels_df(spark, [])
    filtered_df = drop_low_quality(docs_df, empty_labels_df, *document_site_columns())
    assert (filtered_df.columns, [row.doc_id for row in filtered_df.collect()]) == (
        docs_df.columns,
        [1],
    )
    assert scores(spark, [], [(1, 1)]) == []


def test_extracts_host_and_first_path_segment_from_url(spark):
    urls = [
        "https://WWW.Example.org:8080/en/a/1?x=/y/",
        "http://example.org/page",
        "a b",
        None,
    ]
    parsed_df = create_small_df(spark, zip(urls), "url string").select(
        *extract_host_and_path(col("url"))
    )
    assert parsed_df.collect() == [
        ("www.example.org", "en"),
        ("example.org", ""),
        *[(None, None)] * 2,
    ]
