"""End-to-end pipeline tests: each stage takes effect and clean documents are retained."""

import random
from collections import Counter

import corpus_pipeline
from quayside.sources.tables import create_small_df
from quayside.storage import materialize
from tests.llm.corpus import documents, prose


def make_data_dir(spark, folder, rows, labels):
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    create_small_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


def test_each_stage_removes_expected_documents(spark, tmp_path, library_ids):
    rng = random.Random(18)
    clean = [(i, prose(rng, 120), "en", [None, "a", "b"][i % 3]) for i in range(60)]
    clean.append((60, prose(rng, 9000), None, "a"))
    # Synthetic spam, followed by exact and near duplicates of clean documents.
    spam = [(100 + i, " ".join([f"BUY{i}!!!"] * 80), "en", "a") for i in range(20)]
    duplicates = [(200 + i, clean[i][1], "en", "b") for i in range(5)]
    near_duplicates = [
        (300 + i, clean[10 + i][1] + " Ten more.", "en", "b") for i in range(5)
    ]
    edge_cases = [(400, None), (401, ""), (None, clean[30][1]), clean[31]]
    labels = [(i, 1) for i in range(0, 61, 2)] + [(i, 0) for i in range(100, 110)]
    rows = [*clean, *spam, *duplicates, *near_duplicates, *edge_cases]
    data_dir = make_data_dir(spark, tmp_path, rows, labels)

    docs_df, id_counts_per_stage = documents(spark, rows), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs_df = docs_df.columns, materialize(stage(spark, docs_df, data_dir))
        assert docs_df.columns == columns
        id_counts_per_stage.append(
            Counter(row.doc_id for row in docs_df.select("doc_id").collect())
        )
    after_quality, after_exact_dedup, after_near_dedup, after_mix = id_counts_per_stage
    assert after_quality == Counter(
        row[0] for row in [*clean, *duplicates, *near_duplicates]
    )
    assert after_quality - after_exact_dedup == Counter(range(5))
    assert after_exact_dedup - after_near_dedup == Counter(range(300, 305))
    assert set(after_mix) <= set(after_near_dedup) and max(after_mix.values()) == 2

    texts = {row[0]: row[1] for row in rows}
    packed_tokens = Counter()
    for piece in corpus_pipeline.run(spark, data_dir).collect():
        packed_tokens[piece.doc_id] += piece.length
    assert packed_tokens == {
        i: count * (len(library_ids(texts[i])) + 1) for i, count in after_mix.items()
    }


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, make_data_dir(spark, tmp_path, [], [])).collect()
        == []
    )
