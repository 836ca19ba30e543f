"""Predefined corpus processing jobs over the tables in a data directory. Each job takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    trim,
    when,
)

from fraudsieve.llm import (
    class_model,
    decontamination,
    embedding_dedup,
    order_minhash,
    pieces,
    quality,
    sharding,
    substrings,
    token_alignment,
    top_k,
    warc,
    wrappers,
)
from fraudsieve.llm.frames import (
    use_small_batches,
    materialize,
    materialize_with_cleanup,
)
from fraudsieve.llm.tokenizer_pair import TokenizerPair
from fraudsieve.runtime import create_scratch_dir, repartition_if_small
from fraudsieve.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
TRAINING_SHARDS = 64
QUERY_STRIDE = 20


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string modulo ``num_folds`` is ``fold``. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC, storing duplicate payloads as revisits, and read record metadata back via the index."""
    index = warc.write_archives(
        repartition_if_small(read_table(spark, data_dir, "pages")),
        create_scratch_dir(spark, "warc"),
    )
    records = warc.read_records(index)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def fit_quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Train a quality classifier, holding out the labels of one quarter of the documents."""
    train_labels = read_table(spark, data_dir, "labels").filter(~in_fold(2, 4))
    return quality.QualityTrainer().fit(
        read_table(spark, data_dir, "documents"), train_labels
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document and flag those held out from training."""
    scored = fit_quality_model(spark, data_dir).score(_read_texts(spark, data_dir))
    return scored.select(
        "doc_id", in_fold(2, 4).alias("held_out"), "score", "predicted"
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page, removing its host's template boilerplate."""
    return wrappers.extract_main_text(
        repartition_if_small(read_table(spark, data_dir, "pages"))
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages and return word counts, removed spans and a digest of the remainder per document."""
    deduplicated = substrings.remove_repeats(_read_texts(spark, data_dir))
    normalized_text = trim(regexp_replace("text", r"[ \t-\r]{2,}|[\t-\r]", " "))
    digest = sha2(coalesce(normalized_text, lit("")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256"), "removed_spans"
    )


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document as SentencePiece ids and flag whether they decode back to the original text."""
    return pieces.encode_texts(
        _read_texts(spark, data_dir), pieces.PieceCodec.load(spark)
    )


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a class bigram model trained on 90% of them, and with a unigram baseline."""
    docs = _read_texts(spark, data_dir).withColumn("held_out", in_fold(0, 10))
    model = class_model.fit_class_model(docs.filter(~col("held_out")))
    scored = model.score(docs).withColumn(
        "train_tokens", lit(model.tokens).cast("long")
    )
    count_cols = "n_tokens", "n_known", "train_tokens"
    return scored.select(
        "doc_id", "held_out", *count_cols, "base_score", "score", "perplexity"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing benchmark items, verbatim or with substituted values, and report the matched items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.mark_contaminated(
        _read_texts(spark, data_dir), benchmark
    ).drop("text")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents and flag the one to keep in each cluster."""
    return order_minhash.cluster_near_duplicates(_read_texts(spark, data_dir))


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to 64 shards, then read them back and return each document's shard assignment."""
    docs = read_table(spark, data_dir, "documents")
    shards = sharding.shard_names(TRAINING_SHARDS)
    sharded_docs = sharding.write_shards(
        docs, f"{create_scratch_dir(spark, 'shards')}/documents", shards
    )
    return sharded_docs.select(
        "doc_id", "shard", "slot", octet_length("text").cast("long").alias("text_bytes")
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links to near-duplicates with the same label, its connected component and a keep flag."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings")
    )


def tokenizer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align two tokenizations per document and return counts, link frequency scores and a digest of the groups."""
    detail_cols = "groups", "link_a", "link_b"
    aligned = token_alignment.align_texts(
        _read_texts(spark, data_dir), TokenizerPair.load(spark), details=detail_cols
    )
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")

    def score_alignments() -> DataFrame:
        alignments = materialize(
            aligned.withColumn("groups_sha256", digest).drop("groups"), "alignments"
        )
        scored = token_alignment.score_links(
            alignments, token_alignment.count_links(alignments)
        )
        return scored.select(
            "doc_id",
            *token_alignment.COUNT_COLUMNS,
            "n_best",
            "count_sum",
            "groups_sha256",
        )

    with use_small_batches(spark):
        return materialize_with_cleanup(spark, "agreement", score_alignments)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every 20th vector by inner product, quantizing to 64 steps per unit."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_k.KdIndex.build(vectors).search(
        vectors.filter(col("vec_id") % QUERY_STRIDE == 0)
    )
