"""Strict parsing, type casting and range validation of JSON scoring requests, for batch and streaming."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    from_json,
    get,
    lit,
    transform,
    when,
    xxhash64,
)

from callworthy.campaign import REQUEST_RANGES, REQUEST_TYPES, external_name
from callworthy.functions.barrier import optimization_barrier

MALFORMED_BODY_ERROR = "body:malformed"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
_JSON_NUMBER_PATTERN = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# Possible prefixes of a JSON number, boolean, array or object that is parsed as a string.
_NON_STRING_PREFIX_PATTERN = r'\A([-0-9"{\[]|true|false)'


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse each request's ``body`` into 15 typed columns, and add ``errors`` and ``is_valid``.

    ``errors`` is ``body:malformed`` unless the body is exactly one JSON object. Otherwise it lists
    ``field:reason`` for each field that is ``missing``, has the wrong ``type`` or is out of ``range``.
    Quoted numbers are accepted as numbers, unknown fields are ignored, and duplicate keys use the last value.
    A body is also malformed if any field exceeds the limits of Spark's JSON parser: a number of
    more than 1,000 characters, or more than about 1,000 levels of nesting.
    """
    parsed = requests.withColumn(
        "_fields", optimization_barrier(_parse_single_json_object(col("body")))
    )
    typed = parsed.selectExpr(
        "*",
        *(
            f"{_cast_field_sql(name, dtype)} AS {name}"
            for name, dtype in REQUEST_TYPES.items()
        ),
    )
    errors_sql = f"IF(_fields IS NULL, '{MALFORMED_BODY_ERROR}', concat_ws(',', {', '.join(map(_field_error_sql, REQUEST_TYPES))}))"
    validated = typed.withColumn("errors", optimization_barrier(expr(errors_sql))).drop(
        "_fields"
    )
    return validated.withColumn("is_valid", col("errors") == "")


def _parse_single_json_object(body: Column) -> Column:
    """Parse the body's fields as strings, or return null unless it is one JSON object with no trailing content.

    Spark's parser stops after the first value and ignores the rest. To detect this, the body is wrapped in an array,
    followed by a sentinel derived from its hash. The sentinel comes second only if the body is one complete value.
    """
    sentinel = xxhash64(body).cast("string")
    wrapped = concat(lit('{"parts":['), body, lit(',{"seal":"'), sentinel, lit('"}]}'))
    fields_ddl = ", ".join(f"`{external_name(name)}`: string" for name in REQUEST_TYPES)
    envelope = from_json(
        wrapped,
        f"parts array<struct<{fields_ddl}, seal: string>>, broken string",
        _STRICT_JSON_OPTIONS,
    )

    def extract_body(parsed: Column) -> Column:
        is_well_formed = parsed["broken"].isNull() & (
            get(parsed["parts"], 1)["seal"] == sentinel
        )
        return when(is_well_formed, get(parsed["parts"], 0))

    return transform(array(envelope), extract_body)[0]


def _cast_field_sql(name: str, dtype: str) -> str:
    """Build a SQL expression that casts the field, yielding null if it is missing or has the wrong type."""
    field = f"`{external_name(name)}`"
    text = f"_fields.{field}"
    if dtype == "string":
        # As strings, 12 and "12" are identical. Only these rare ambiguous values are reparsed to check their type.
        variant = f"from_json(body, '{field} variant').{field}"
        is_string = (
            f"schema_of_variant({variant}) = 'STRING' AND string({variant}) = {text}"
        )
        return f"CASE WHEN {text} NOT RLIKE r'{_NON_STRING_PREFIX_PATTERN}' THEN {text} WHEN {is_string} THEN {text} END"
    number = f"try_cast({text} AS double)"
    value = f"try_cast({number} AS {dtype})"
    is_representable = (
        f"abs({number}) < double('inf')" if dtype == "double" else f"{value} = {number}"
    )
    return f"IF({text} RLIKE r'{_JSON_NUMBER_PATTERN}' AND {is_representable}, {value}, NULL)"


def _field_error_sql(name: str) -> str:
    """Build a SQL expression that yields ``field:reason``, or null if the field is valid."""
    field = external_name(name)
    bounds = zip("<>", REQUEST_RANGES.get(name, (None, None)), strict=True)
    out_of_range = " OR ".join(
        f"{name} {op} {bound}" for op, bound in bounds if bound is not None
    )
    return f"""CASE
        WHEN _fields.`{field}` IS NULL THEN '{field}:missing'
        WHEN {name} IS NULL THEN '{field}:type'
        WHEN {out_of_range or "false"} THEN '{field}:range' END"""
