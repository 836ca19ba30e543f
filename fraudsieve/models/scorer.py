"""Model interface for scoring and evaluation."""

from __future__ import annotations

from abc import ABC, abstractmethod

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, lit

from fraudsieve.functions.decisions import is_flagged
from fraudsieve.kernels.lists import RowFunction, map_vector_lists, map_vectors


def apply_to_vectors(vector_col: str, width: int, row_fn: RowFunction) -> Column:
    """Apply ``row_fn`` to a vector column, passing each Arrow batch as a matrix."""

    @arrow_udf("double")
    def score(batch: pa.Array) -> pa.Array:
        return map_vectors(batch, width, row_fn)

    return score(vector_col)


class Scorer(ABC):
    """Base class for fitted models that score standardized vectors of ``width`` finite values.

    To use a custom model in the scoring jobs, subclass this and implement ``row_function``. The returned
    function is sent to every task, so it must be small.
    """

    kind: str
    width: int

    @abstractmethod
    def row_function(self) -> RowFunction:
        """Return a function that maps a matrix of feature vectors to fraud probabilities."""

    def probability(self, vector_col: str) -> Column:
        """Return the fraud probability of each vector in ``vector_col``, or null for a null vector."""
        return apply_to_vectors(vector_col, self.width, self.row_function())

    def probabilities(self, vector_list_col: str) -> Column:
        """Return the fraud probabilities for each array of vectors, with null for any vector of the wrong length."""
        width, row_fn = self.width, self.row_function()

        @arrow_udf("array<double>")
        def score_each(batch: pa.Array) -> pa.Array:
            return map_vector_lists(batch, width, row_fn)

        return score_each(vector_list_col)

    def flags(self, probability: Column) -> Column:
        """Return whether the probability is flagged as fraud for this kind of model."""
        return is_flagged(probability, lit(self.kind))
