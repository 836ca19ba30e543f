"""Test that operators clean up the shared scratch directory, keeping only the table that backs their result."""

from collections.abc import Callable
from pathlib import Path

import pytest

from fraudsieve.llm import embedding_dedup, order_minhash
from fraudsieve.llm.frames import materialize, materialize_with_cleanup
from fraudsieve.runtime import create_scratch_dir
from fraudsieve.sources.files import Files


@pytest.fixture
def left_behind(spark) -> Callable[[], list[str]]:
    """Return a function that lists the names of scratch directories added since the test started."""
    fs = Files(spark)
    scratch_root = str(Path(create_scratch_dir(spark, "probe")).parent)
    existing_names = set(fs.names(scratch_root))
    return lambda: sorted(
        name.rpartition("-")[0] for name in set(fs.names(scratch_root)) - existing_names
    )


def test_result_is_readable_after_intermediate_tables_are_deleted(spark, left_behind):
    doubled_df = materialize_with_cleanup(
        spark,
        "doubled",
        lambda: materialize(spark.range(3), "numbers").selectExpr("2 * id AS id"),
    )
    assert left_behind() == ["doubled"]
    assert sorted(row.id for row in doubled_df.collect()) == [0, 2, 4]


def test_text_deduplication_cleans_up_intermediate_tables(spark, left_behind):
    text = " ".join(f"w{i}" for i in range(80))
    docs_df = spark.createDataFrame(
        [(1, text), (2, f"{text} more"), (3, None)], "doc_id long, text string"
    )
    clusters_df = order_minhash.cluster_near_duplicates(docs_df)
    assert left_behind() == ["classes"]
    assert sorted(clusters_df.collect()) == [
        (1, 1, 2, True),
        (2, 1, 2, False),
        (3, 3, 1, True),
    ]


def test_vector_deduplication_cleans_up_intermediate_tables(spark, left_behind):
    rows = [(1, [1.0, 0.0], 0), (2, [1.0, 0.01], 0), (3, None, 0)]
    vectors_df = spark.createDataFrame(
        rows, "vec_id long, embedding array<float>, label int"
    )
    result_df = embedding_dedup.find_near_duplicate_vectors(vectors_df)
    assert left_behind() == ["placed"]
    assert sorted(result_df.collect()) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
    ]
