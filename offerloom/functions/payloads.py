"""JSON serialisation, and parsing of potentially malformed JSON."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    inline_outer,
    json_array_length,
    lit,
    struct,
    to_json,
    when,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flawed",
}


def json_object(*fields: Column | str) -> Column:
    """Serialise the fields as a compact JSON object, keeping nulls and leaving non-ASCII text unescaped."""
    return to_json(struct(*fields), {"ignoreNullFields": "false"})


def parse_document(text: Column, data_type: str) -> Column:
    """Parse an entire string as a single JSON value. Selecting the result yields three columns:

    ``document``
        the parsed value, or null if it does not match ``data_type``; mistyped fields are null;
    ``complete``
        true if the input was exactly one well-formed value, otherwise null;
    ``flawed``
        the corrupt record column, null if every field matched its declared type.

    ``from_json`` ignores content after the first value and accepts a single object as an array.
    Wrapping the input in an object with a trailing sentinel field catches both cases. The input
    must also parse as a single array element, or it could inject fields into the wrapper. The result
    is a generator expression to block predicate pushdown, which would parse the JSON again.
    """
    is_single_value = json_array_length(concat(lit("["), text, lit("]"))) == 1
    wrapped = when(
        is_single_value, concat(lit('{"document":'), text, lit(',"complete":true}'))
    )
    parsed = from_json(
        wrapped,
        f"document {data_type}, complete boolean, flawed string",
        _STRICT_JSON_OPTIONS,
    )
    return inline_outer(array(parsed))
