"""Read train and test sets from plain CSV of any origin: a header, numeric features, a ``label`` and no IDs."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from fraudsieve.layout import Layout
from fraudsieve.operators.identity import with_content_ids
from fraudsieve.operators.preparation import Splits, examples
from fraudsieve.operators.scaling import Scaling
from fraudsieve.operators.weights import ClassBalance, count_classes
from fraudsieve.runtime import run_concurrently, checkpoint_to_scratch
from fraudsieve.sources.csv_files import with_row_numbers
from fraudsieve.sources.files import Files

LABEL = "label"

_KEY, _MALFORMED = "_number", "_malformed"
_HEADER_MISMATCH = re.compile(
    r"(CSV header does not conform|Number of column in CSV header).*?CSV file: (\S+)",
    re.S,
)


class InvalidSplitFileError(ValueError):
    """The files are not a table of finite features and a label."""


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of a CSV file, or of one file in a directory."""
    if not Files(spark).exists(path):
        raise FileNotFoundError(f"There are no CSV files at {path}")
    header_row = (
        spark.read.csv(path, escape='"').first()
        if spark.read.text(path).first()
        else None
    )
    names = [name or "" for name in header_row or []]
    if not names or "" in names or len({name.lower() for name in names}) < len(names):
        raise InvalidSplitFileError(
            f"The header at {path} must give each column a name of its own, but is {names}"
        )
    return names


def read_numeric_csv(
    spark: SparkSession, path: str, header: Sequence[str]
) -> DataFrame:
    """Read all columns as doubles without schema inference, capturing corrupt records in ``_malformed``."""
    schema = StructType(
        [
            *(StructField(name, DoubleType()) for name in header),
            StructField(_MALFORMED, StringType()),
        ]
    )
    options = {
        "header": True,
        "enforceSchema": False,
        "escape": '"',
        "columnNameOfCorruptRecord": _MALFORMED,
    }
    return spark.read.csv(path, schema, **options)


@contextmanager
def _translate_header_errors(header: Sequence[str]) -> Iterator[None]:
    """Convert a failure of Spark's per-task header validation into a one-line error naming the file."""
    try:
        yield
    except (Py4JJavaError, PySparkException) as error:
        if mismatch := _HEADER_MISMATCH.search(str(error)):
            raise InvalidSplitFileError(
                f"The header of {mismatch[2]} differs from {list(header)}"
            ) from None
        raise


def _is_valid_row(layout: Layout) -> Column:
    return layout.usable().eqNullSafe(True) & col(_MALFORMED).isNull()


def _read_examples(
    spark: SparkSession,
    path: str,
    header: Sequence[str],
    layout: Layout,
    by_content: bool,
) -> tuple[DataFrame, ClassBalance]:
    """Parse the files once into scratch storage and return examples and class counts. Raise on any invalid row."""
    raw_df = read_numeric_csv(spark, path, header)
    with _translate_header_errors(header):
        keyed_df = (
            checkpoint_to_scratch(with_content_ids(raw_df, _KEY), "plain-rows")
            if by_content
            else with_row_numbers(raw_df)
        )
    counts = count_classes(
        keyed_df, when(_is_valid_row(layout), layout.label_column())
    ).first()
    if counts.other_cases:
        first_invalid = (
            with_row_numbers(raw_df)
            .filter(~_is_valid_row(layout))
            .orderBy(_KEY)
            .first()
        )
        raise InvalidSplitFileError(
            f"{path} has {counts.other_cases} rows without finite features or a label of 0 or 1; "
            f"the first is row {first_invalid['_number_in_file']} of {first_invalid['_file']}"
        )
    return examples(keyed_df, layout, layout.vector()), ClassBalance(
        counts.normal_cases, counts.fraud_cases
    )


@dataclass(frozen=True)
class PlainCsvSplits:
    """Train and test CSV files or directories. ``label`` may be in any position; all other columns are features."""

    spark: SparkSession
    train_path: str
    test_path: str | None = None

    def splits(self, with_test: bool = True) -> Splits:
        """Load the examples without scaling. If ``with_test`` is False, skip the test files and use an empty holdout.

        Training rows get content-based IDs, so a seeded fit is reproducible regardless of row order or file
        layout. Test rows are numbered from 1 in file name order, so a score can be traced to its source line.
        """
        if with_test and self.test_path is None:
            raise ValueError("Evaluation needs test files as well as train files")
        header = read_header(self.spark, self.train_path)
        if LABEL not in header or len(header) < 2:
            raise InvalidSplitFileError(
                f"{self.train_path} needs a column '{LABEL}' and some features, but has {header}"
            )
        if (
            with_test
            and (test_header := read_header(self.spark, self.test_path)) != header
        ):
            raise InvalidSplitFileError(
                f"The header of {self.test_path} differs from {header}: it is {test_header}"
            )

        layout = Layout(_KEY, LABEL, tuple(name for name in header if name != LABEL))
        readers = [
            partial(
                _read_examples,
                self.spark,
                self.train_path,
                header,
                layout,
                by_content=True,
            )
        ]
        if with_test:
            readers.append(
                partial(
                    _read_examples,
                    self.spark,
                    self.test_path,
                    header,
                    layout,
                    by_content=False,
                )
            )
        (train_df, balance), *holdout = run_concurrently(self.spark, readers)
        identity_scaling = Scaling(
            list(layout.features),
            balance.rows,
            [0.0] * layout.width,
            [1.0] * layout.width,
        )
        return Splits(
            train_df,
            holdout[0][0] if holdout else train_df.limit(0),
            identity_scaling,
            balance,
        )
