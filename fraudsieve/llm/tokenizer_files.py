"""Locates and reads public tokenizer files, which are not bundled with this package."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import SparkSession

from fraudsieve.sources.files import Files

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
BYTE_LEVEL_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"


def read_tokenizer(
    spark: SparkSession, path: str | None, default_filename: str
) -> bytes:
    """Read a tokenizer from a Spark-accessible path, defaulting to ``default_filename`` in ``TOKENIZER_DIR``."""
    if path is None:
        if not os.environ.get(TOKENIZER_DIR_ENV_VAR):
            raise ValueError(
                f"Give a tokenizer's path, or set {TOKENIZER_DIR_ENV_VAR} to a folder that holds {default_filename}"
            )
        path = f"file://{Path(os.environ[TOKENIZER_DIR_ENV_VAR], default_filename).absolute()}"
    fs = Files(spark)
    if not fs.is_file(path):
        raise FileNotFoundError(f"There is no tokenizer at {path}")
    return fs.read_bytes(path)
