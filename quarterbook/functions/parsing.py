"""Strict parsers for date, number and JSON strings. Malformed input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    expr,
    from_json,
    get,
    lit,
    map_keys,
    transform,
    when,
    xxhash64,
)

from quarterbook.functions.columns import ColumnOrName, as_column

_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def iso_date(column: str) -> Column:
    """Parse a valid calendar date in exact ``yyyy-MM-dd`` format, returning null for anything else.

    Spark's cast also accepts ``2019``, ``2021-7-1``, padding and a trailing time. Checking the length, both
    dashes and the last digit restricts it to the strict format. These byte comparisons cost a quarter as
    much as a regex, which matters because they run three times per fact.
    """
    return expr(f"""CASE WHEN octet_length({column}) = 10
                  AND substring(binary({column}), 5, 1) = binary('-')
                  AND substring(binary({column}), 8, 1) = binary('-')
                  AND substring(binary({column}), 10, 1) >= binary('0')
                  AND substring(binary({column}), 10, 1) <= binary('9')
                  AND NOT startswith({column}, '0000')
                 THEN try_cast({column} AS DATE) END""")


def decimal_number(column: ColumnOrName) -> Column:
    """Parse a decimal string as a double, allowing an optional sign, exponent and surrounding spaces."""
    text = as_column(column)
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def parse_json_object(column: ColumnOrName, schema_ddl: str) -> Column:
    """Parse exactly one well-formed JSON object into a ``schema_ddl`` struct, returning null for anything else.

    On its own, ``from_json`` ignores trailing content and returns partial results for malformed input. To detect
    both cases, the text is parsed as a map entry followed by a sentinel entry. The sentinel key is a hash of the
    text, so the input cannot spoof it.
    """
    text = as_column(column)
    sentinel_key = xxhash64(text).cast("string")
    envelope = concat(
        lit('{"parts":{"text":'), text, lit(',"'), sentinel_key, lit('":null}}')
    )
    parsed = from_json(
        envelope,
        f"parts MAP<STRING, STRUCT<{schema_ddl}>>, corrupt STRING",
        _STRICT_JSON_OPTIONS,
    )

    def extract_if_valid(result: Column) -> Column:
        is_valid = result["corrupt"].isNull() & (
            map_keys(result["parts"]) == array(lit("text"), sentinel_key)
        )
        return when(is_valid, result["parts"]["text"])

    # Bind the parsed value to a lambda variable so the JSON is parsed once despite being referenced three times.
    return get(transform(array(parsed), extract_if_valid), 0)
