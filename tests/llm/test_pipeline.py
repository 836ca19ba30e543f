import hashlib
import zlib
from collections import Counter

import duckdb
import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from fraudsieve.llm import pieces, queries, queries_sql
from fraudsieve.runtime import create_local_df
from tests.comparing import assert_same_tables
from tests.llm import made_up
from tests.llm.test_quality import labelled
from tests.plans import assert_plan_scales

ITEM = made_up.generate_text(5001, 20)
PASSAGE = made_up.generate_text(5002, 60)
STORY = made_up.generate_text(5003, 200)
PLANTED_DOCUMENTS = {
    1000: STORY,
    1001: STORY,
    1002: made_up.apply_random_edits(STORY, 1, 2),
    1003: f"{made_up.generate_text(5004, 80)}\n{PASSAGE}",
    1004: f"{PASSAGE}\n{made_up.generate_text(5005, 80)}",
    1005: PASSAGE,
    1006: f"{made_up.generate_text(5006, 80)} {ITEM}",
}
LABELLED = list(map(labelled, range(210)))


def write_tables(spark, output_dir, **tables) -> str:
    for name, schema in queries.SCHEMAS.items():
        create_local_df(spark, tables.get(name, []), schema).coalesce(2).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    texts = [
        *(row[:2] for row in LABELLED),
        *PLANTED_DOCUMENTS.items(),
        (2000, None),
        (2001, ""),
    ]
    html = f"<article>{STORY}</article>"
    return write_tables(
        spark,
        tmp_path_factory.mktemp("corpus"),
        documents=[
            (doc_id, text, None, "made up", text and len(text) or 0)
            for doc_id, text in texts
        ],
        labels=[(doc_id, label, None) for doc_id, _, label in LABELLED],
        benchmark=[(1, ITEM)],
        pages=[
            (3, "//a/3", html),
            (1, "//a/1", html),
            (2, None, None),
            (4, "//b/", ""),
            (None, "//b/", html),
        ],
    )


def test_tokenized_output_reflects_every_stage(spark, corpus_dir):
    encoded_df = corpus_pipeline.run(spark, corpus_dir)
    actual = (
        pieces.decode_ids(encoded_df, pieces.PieceCodec.load(spark))
        .where("doc_id < 2000")
        .collect()
    )
    clean_texts = {doc_id: text for doc_id, text, label in LABELLED if label}
    deduplicated_texts = {
        1000: STORY,
        1003: made_up.generate_text(5004, 80),
        1004: made_up.generate_text(5005, 80),
    }
    assert {row.doc_id: row.text for row in actual} == clean_texts | deduplicated_texts
    assert all(
        row.n_chars == len(row.text) and row.round_trip and row.source == "made up"
        for row in actual
    )


@pytest.mark.parametrize(
    ("name", "stage"),
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_stage_handles_edge_cases_conflicting_columns_and_empty_input(
    spark, corpus_dir, name, stage
):
    long_text = made_up.generate_text(6000, 50_000)
    rows = [(None, text, None, None, None) for text in made_up.EDGE_CASE_TEXTS * 2]
    rows += [(1, STORY, "en", "s", None), (2, long_text, "en", "s", None)]
    docs_df = create_local_df(spark, rows, queries.SCHEMAS["documents"])
    docs_df = made_up.with_conflicting_columns(
        docs_df, "score", "predicted", "n_removed", "contaminated", "kept", "digest"
    )
    result_df = stage(spark, docs_df, corpus_dir)
    actual = (
        pieces.decode_ids(result_df, pieces.PieceCodec.load(spark))
        if name == "sentencepiece"
        else result_df
    ).collect()
    output_counts = Counter(row.text or "" for row in actual if row.doc_id is None)
    input_counts = Counter(text or "" for text in made_up.EDGE_CASE_TEXTS * 2)
    expected = {
        "quality": {text: input_counts[text] for text in output_counts},
        "near_dedup": dict.fromkeys(input_counts, 1),
    }
    assert output_counts == expected.get(name, input_counts) and [
        row.text for row in actual if row.doc_id == 2
    ] == [long_text]
    (story_row,) = [row for row in actual if row.doc_id == 1]
    assert all(story_row[column] == column for column in docs_df.columns[5:])
    assert name == "sentencepiece" or (result_df.dtypes, story_row.text) == (
        docs_df.dtypes,
        STORY,
    )
    assert stage(spark, docs_df.limit(0), corpus_dir).isEmpty()
    assert_plan_scales(result_df)


def test_missing_tokenizer_fails_before_any_stage_runs(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no tokenizer"):
        corpus_pipeline.run_with_tokenizer(
            spark, f"{tmp_path}/no tables", f"{tmp_path}/absent.model"
        )


def test_empty_tables_produce_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path)).isEmpty()


@pytest.mark.parametrize("tables", ["corpus_dir", "data_dir"])
def test_archive_records_match_sql(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    with duckdb.connect() as connection:
        connection.register(
            "pages", queries.read_table(spark, input_dir, "pages").toArrow()
        )
        expected = connection.sql(queries_sql.ARCHIVE_RECORDS).to_arrow_table()
    assert_same_tables(queries.archive_round_trip(spark, input_dir).toArrow(), expected)


def test_digest_matches_retained_text(spark, corpus_dir):
    digests = {
        row.doc_id: row.kept_sha256
        for row in queries.repeated_passages(spark, corpus_dir).collect()
    }
    retained = {
        1003: made_up.generate_text(5004, 80),
        1005: "",
        2000: "",
        3: LABELLED[3][1],
    }
    assert [digests[doc_id] for doc_id in retained] == [
        hashlib.sha256(text.encode()).hexdigest() for text in retained.values()
    ]


def test_quality_classifier_generalizes_to_held_out_documents(spark, data_dir):
    labels_df = queries.read_table(spark, data_dir, "labels")
    scores_pdf = (
        queries.quality_scores(spark, data_dir).join(labels_df, "doc_id").toPandas()
    )
    assert scores_pdf.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in scores_pdf.doc_id
    ]
    assert (scores_pdf.predicted == scores_pdf.quality)[
        scores_pdf.held_out
    ].mean() >= 0.92


def test_held_out_labels_are_excluded_from_training(spark, corpus_dir):
    assert queries.fit_quality_model(spark, corpus_dir).examples == sum(
        zlib.crc32(str(doc_id).encode()) % 4 != 2 for doc_id, _, _ in LABELLED
    )


def test_class_model_outperforms_unigram_on_held_out_documents(spark, data_dir):
    scores_df = queries.class_model_scores(spark, data_dir).cache()
    held_out_totals, train_totals = (
        scores_df.where(col("held_out") == is_held_out).groupBy().sum().first()
        for is_held_out in (True, False)
    )
    assert (
        held_out_totals["sum(score)"] - held_out_totals["sum(base_score)"]
        > 0.1 * held_out_totals["sum(n_tokens)"]
    )
    assert (
        train_totals["sum(n_tokens)"]
        == train_totals["sum(n_known)"]
        == scores_df.unpersist().first().train_tokens
    )
