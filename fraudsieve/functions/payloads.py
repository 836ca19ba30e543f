"""JSON parsing and serialization for scoring requests and responses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    call_function,
    concat,
    flatten,
    from_json,
    get,
    lit,
    transform,
    when,
    xxhash64,
)

from fraudsieve.functions.decisions import prediction_name, round_probability

SINGLE_ENDPOINT = "/predict"
BATCH_ENDPOINT = "/predict/batch"

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def parse_object(payload: Column, *fields: str) -> Column:
    """Parse the given ``name: type`` fields. Return null unless the payload is exactly one matching JSON object.

    ``from_json`` stops after the first value and ignores trailing content. To detect that, the payload is parsed
    as ``[<payload>, <sentinel>]``. The sentinel is the second element only if exactly one value precedes it.
    """
    sentinel = xxhash64(payload).cast("string")
    wrapped_json = concat(
        lit('{"items":['), payload, lit(',{"_seal":"'), sentinel, lit('"}]}')
    )
    schema = (
        f"items array<struct<{', '.join([*fields, '_seal: string'])}>>, fault string"
    )

    def unwrap(parsed: Column) -> Column:
        items = parsed["items"]
        is_valid = (
            parsed["fault"].isNull()
            & (array_size(items) == 2)
            & (get(items, 1)["_seal"] == sentinel)
        )
        return when(is_valid, get(items, 0))

    # Transforming a single-element array binds the parsed value to a lambda variable, so it is evaluated only once.
    return transform(array(from_json(wrapped_json, schema, _STRICT_JSON)), unwrap)[0]


def parse_feature_arrays(
    payload: Column, is_single: Column, element_type: str
) -> Column:
    """Parse each transaction's ``features`` as an array of ``element_type``, or null if missing."""
    features_field = f"features: array<{element_type}>"
    single_features = parse_object(payload, features_field)["features"]
    batch_features = parse_object(
        payload, f"transactions: array<struct<{features_field}>>"
    )["transactions"]["features"]
    return when(is_single, array(single_features)).otherwise(batch_features)


def to_double_arrays(string_arrays: Column) -> Column:
    """Cast string arrays to double arrays. Anything but a plain number yields a null result or null elements."""
    # The cast alone would also accept Java numeric literals such as 1d and 0x1p3.
    has_only_numeric_chars = ~array_join(flatten(string_arrays), "").rlike(
        r"[^0-9eE.+\-\s]"
    )
    return when(has_only_numeric_chars, string_arrays.try_cast("array<array<double>>"))


def json_object(**members: Column) -> Column:
    """Build a compact JSON object from members that are already JSON-encoded."""
    parts = []
    for name, value in members.items():
        parts += [lit(f'{"," if parts else "{"}"{name}":'), value.cast("string")]
    return concat(*parts, lit("}"))


def json_array(items: Column) -> Column:
    """Build a JSON array from the non-null items."""
    return concat(lit("["), array_join(items, ","), lit("]"))


def json_plain_string(text: Column) -> Column:
    """Quote text as a JSON string. The text must not require escaping."""
    return concat(lit('"'), text, lit('"'))


def result_json(position: Column, probability: Column, flagged: Column) -> Column:
    """Serialize one decision as response JSON, or return null if the probability is null."""
    # to_json would write small probabilities in scientific notation, such as 3.0E-4.
    formatted_probability = call_function(
        "format_number", round_probability(probability), lit("0.0###")
    )
    return json_object(
        transaction_id=position,
        prediction=json_plain_string(prediction_name(flagged)),
        fraud_probability=formatted_probability,
        is_fraud=flagged,
    )
