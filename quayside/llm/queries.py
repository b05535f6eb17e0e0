"""Queries that run the operators with production settings on the tables in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality),
``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html), each as ``NAME.parquet``.
Results report digests instead of texts and token ids, so that runs are cheap to compare.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    crc32,
    explode,
    inline,
    lit,
    log1p,
    octet_length,
    sequence,
    sha2,
    size,
    sort_array,
    substring,
    substring_index,
    transform,
)

from quayside.llm import warc
from quayside.llm.documents import lower_ascii, text_or_empty
from quayside.llm.exact_dedup import find_exact_duplicates
from quayside.llm.jaccard_join import find_near_duplicate_groups
from quayside.llm.mixing import MixPlan, compute_corpus_sizes, plan_mix
from quayside.llm.packing import pack_sequences
from quayside.llm.pretokens import resolve_tokenizer_path
from quayside.llm.quality import score_quality
from quayside.llm.sharding import assign_shards, categorical_coordinate
from quayside.llm.substring_dedup import remove_repeated_passages
from quayside.llm.token_counts import count_tokens
from quayside.llm.vector_search import quantize, top_k_search
from quayside.llm.word_merges import TOKEN_ID_DTYPE
from quayside.storage import materialize, new_unique_path, read_table

SOURCE_WEIGHTS = (5, 2, 1)
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return read_table(spark, f"{data_dir}/{table_name}.parquet")


def token_counts(spark: SparkSession, data_dir: str, limit: int = 512) -> DataFrame:
    """Count each document's bytes and tokens, and flag those with more than ``limit`` tokens."""
    counts_df = count_tokens(
        load(spark, data_dir, "documents"), resolve_tokenizer_path()
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > limit)


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a group of exact duplicates, ignoring ASCII case."""
    docs = load(spark, data_dir, "documents")
    lowercased_df = docs.select("doc_id", lower_ascii(text_or_empty()).alias("text"))
    hashed_df = lowercased_df.withColumn("text_sha256", sha2("text", 256))
    groups_df = find_exact_duplicates(
        hashed_df, normalize=lambda text: text, carry=["text_sha256"]
    )
    return groups_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def document_site_columns() -> tuple[Column, Column]:
    """Return ``source`` as the host and ``lang`` as the path, since documents have no URL."""
    return col("source"), col("lang")


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it is kept."""
    docs = load(spark, data_dir, "documents")
    labels = load(spark, data_dir, "labels")
    return score_quality(docs, labels, *document_site_columns())


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Find the top ``k`` neighbours by inner product for every twentieth embedding."""
    embeddings = load(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), 64).alias("vector")
    )
    return top_k_search(vectors.filter(col("vec_id") % 20 == 0), vectors, k)


def warc_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return each page's record metadata."""
    archive_dir = out_dir or new_unique_path(spark, "archives")
    warc.write_archives(load(spark, data_dir, "pages"), archive_dir)
    records = warc.read_archives(spark, archive_dir)
    records_with_size = records.withColumn(
        "payload_bytes", octet_length("payload").cast("long")
    )
    index_df = materialize(records_with_size.drop("payload", "url", "date"))
    return warc.resolve_revisits(index_df, ["page_id", "payload_bytes"]).select(
        "page_id",
        coalesce("payload_bytes", "revisited.payload_bytes").alias("payload_bytes"),
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        col("revisited.page_id").alias("refers_to"),
    )


def plan_training_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5x the corpus in at most two epochs, cycling through ``SOURCE_WEIGHTS``."""
    corpus = compute_corpus_sizes(docs)
    weights = dict(zip(corpus.source_sizes, cycle(SOURCE_WEIGHTS)))
    return plan_mix(corpus, weights, scale=1.5, max_epochs=2)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and assigned shards in the training mix."""
    mix = plan_training_mix(load(spark, data_dir, "documents"))
    row_counts = mix.documents.groupBy(
        "doc_id", "size", "source_size", "target"
    ).count()
    shards_by_doc = mix.draws.groupBy("doc_id").agg(
        sort_array(collect_list("shard")).alias("shards")
    )
    shards = coalesce("shards", array().cast("array<int>"))
    # Distribute a document's draws round-robin across its duplicate rows.
    duplicate_index = explode(sequence(lit(0), col("count") - 1))
    row_shards = F.filter(
        shards, lambda _, draw_index: draw_index % col("count") == col("repeat")
    )
    return (
        row_counts.join(shards_by_doc, "doc_id", "left")
        .withColumn("repeat", duplicate_index)
        .withColumns({"taken": col("size") * size(row_shards), "shards": row_shards})
        .select("doc_id", "size", "source_size", "target", "taken", "shards")
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 16
) -> DataFrame:
    """Assign documents to shards of nearly equal byte size, partitioned by language and length."""
    dimensions = [
        categorical_coordinate(col("lang")),
        log1p(octet_length(text_or_empty())),
    ]
    assignments = assign_shards(
        load(spark, data_dir, "documents"), dimensions, n_shards=n_shards
    )
    return assignments.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def substring_dedup(spark: SparkSession, data_dir: str, window: int = 20) -> DataFrame:
    """Remove passages seen earlier; return word counts and a digest of each remaining text."""
    deduped_df = remove_repeated_passages(
        load(spark, data_dir, "documents"), window, separator=" "
    )
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents linked by Jaccard similarity >= 0.85 on four-word shingles."""
    return find_near_duplicate_groups(
        load(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )


def pack_and_list_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents for training, and list each piece with a checksum of its packed ids."""
    sequences = pack_sequences(
        docs, resolve_tokenizer_path(), SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )

    def with_checksum(piece: Column) -> Column:
        start, length = (
            piece[field] * TOKEN_ID_DTYPE.itemsize for field in ("offset", "length")
        )
        return piece.withField(
            "ids_crc32", crc32(substring("token_ids", start + 1, length))
        )

    pieces = sequences.select("sequence_id", inline(transform("pieces", with_checksum)))
    return pieces.select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_and_list_pieces(load(spark, data_dir, "documents"))
