"""Corpus preprocessing pipeline: quality filtering, deduplication, benchmark decontamination and tokenization.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels`` and
``benchmark`` tables. All stages except the last preserve the input columns, regardless of their names.
All stages process texts of any length without truncation, allow null ids, and return no rows for empty input.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from fraudsieve.llm import decontamination, order_minhash, pieces, substrings
from fraudsieve.llm.frames import AliasedTable, materialize_with_cleanup
from fraudsieve.llm.queries import fit_quality_model, read_table
from fraudsieve.runtime import repartition_if_small


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. All are kept if there are no training labels.

    The threshold is inclusive. Null text is scored as an empty string, and duplicate rows get the same result.
    """
    return fit_quality_model(spark, sf_dir).keep_accepted(repartition_if_small(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group.

    Null ids sort last, identical rows collapse to one, and null and empty texts form a single group.
    """
    return order_minhash.drop_near_duplicates(repartition_if_small(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages and update ``n_chars``, dropping documents whose words are all removed.

    Identical rows count as duplicates of each other. Documents with nothing to remove, including null, empty
    and short texts, pass through unchanged.
    """
    table = AliasedTable(repartition_if_small(docs))
    deduped_df = substrings.remove_repeats(
        table.rows, id_col=table.alias("doc_id"), text_col=table.alias("text")
    )
    retained_df = deduped_df.filter("n_removed = 0 OR n_removed < n_words")
    if "n_chars" in docs.columns:
        n_chars = when(col("n_removed") > 0, length(table["text"])).otherwise(
            table["n_chars"]
        )
        retained_df = retained_df.withColumn(table.alias("n_chars"), n_chars)
    return table.restore(retained_df)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, either verbatim or with different numbers, units or names.

    Each row is checked independently, so duplicate rows get the same result. Null and empty texts are kept.
    """
    return decontamination.drop_contaminated(
        repartition_if_small(docs), read_table(spark, sf_dir, "benchmark")
    )


def encode_pieces(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    *,
    codec: pieces.PieceCodec | None = None,
) -> DataFrame:
    """Replace each text with its SentencePiece token ids and check that they decode to the original text.

    All rows are kept, including duplicates. Null and empty texts produce no token ids.
    """
    return pieces.encode_texts(
        repartition_if_small(docs), codec or pieces.PieceCodec.load(spark)
    )


STAGES = [
    ("quality", keep_quality),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode_pieces),
]


def run_with_tokenizer(
    spark: SparkSession, sf_dir: str, tokenizer_path: str | None
) -> DataFrame:
    """Run the pipeline with the tokenizer at ``tokenizer_path``, loading it first to fail fast if it is missing.

    Once a stage's output is written, its intermediate tables and the previous stage's output are deleted.
    """
    encode = partial(encode_pieces, codec=pieces.PieceCodec.load(spark, tokenizer_path))

    def run_stages(num_stages: int) -> DataFrame:
        if not num_stages:
            return read_table(spark, sf_dir, "documents")
        name, stage = STAGES[num_stages - 1]
        stage_fn = encode if stage is encode_pieces else stage
        return materialize_with_cleanup(
            spark, name, lambda: stage_fn(spark, run_stages(num_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet in the shared directory."""
    return run_with_tokenizer(spark, sf_dir, tokenizer_path=None)
