from pathlib import Path

import pytest

from fraudsieve.runtime import run_concurrently, create_scratch_dir, scratch_scope
from fraudsieve.sources.files import Files


def test_scratch_scope_removes_only_dirs_created_in_same_scope_and_thread(spark):
    exists = Files(spark).exists
    preexisting_dir = create_scratch_dir(spark, "before")
    with scratch_scope(spark):
        outer_dir = create_scratch_dir(spark, "outer")
        with scratch_scope(spark):
            inner_dir = create_scratch_dir(spark, "inner")
            (other_thread_dir,) = run_concurrently(
                spark, [lambda: create_scratch_dir(spark, "beside")]
            )
        assert exists(outer_dir) and not exists(inner_dir)
    assert not exists(outer_dir) and all(
        map(
            exists,
            [preexisting_dir, other_thread_dir, str(Path(preexisting_dir).parent)],
        )
    )


def test_scratch_scope_cleans_up_on_exception(spark):
    with pytest.raises(KeyError), scratch_scope(spark):
        scratch_dir = create_scratch_dir(spark, "failed")
        Files(spark).write_bytes(f"{scratch_dir}/part", b"half")
        raise KeyError(scratch_dir)
    assert not Files(spark).exists(scratch_dir)
