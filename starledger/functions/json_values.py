"""Strictly typed access to JSON values stored as variants. Type mismatches return null."""

from starledger.functions.clock import truncate_to_millis
from starledger.functions.ratings import SIGNED_PATTERN
from starledger.functions.sql import full_match

_ISO_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)"
)

# Spark's parser is lenient by default. A ``_fault`` field in the schema captures corrupt records.
_STRICT_JSON_OPTIONS = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', '_fault')"""


def parse_json(text: str, schema: str) -> str:
    """Parse JSON text with ``schema``. For duplicate keys, a struct keeps the last value."""
    return f"from_json({text}, '{schema}', {_STRICT_JSON_OPTIONS})"


def mark_strings(text: str) -> str:
    """Prefix every JSON string with ``~`` so it is still identifiable as a string once unquoted."""
    return rf"""regexp_replace({text}, r'"((?:[^"\\]++|\\.)*+)"', '"~$1"')"""


def infer_marked_type(value: str) -> str:
    """Infer the JSON type of a value read as a string from the output of ``mark_strings``."""
    return f"""
        CASE left(coalesce({value}, 'n'), 1)
            WHEN '~' THEN 'string' WHEN '{{' THEN 'object' WHEN '[' THEN 'array'
            WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' WHEN 'n' THEN 'null'
            ELSE 'number'
        END
    """


def parse_string(value: str) -> str:
    """Return the unescaped value of a JSON string."""
    return f"IF(schema_of_variant({value}) = 'STRING', CAST({value} AS STRING), NULL)"


def parse_integer(value: str) -> str:
    """Parse a JSON integer that fits in 64 bits."""
    return (
        f"IF(schema_of_variant({value}) = 'BIGINT', try_cast({value} AS BIGINT), NULL)"
    )


def parse_id(value: str) -> str:
    """Parse a 64-bit integer, which may be quoted."""
    quoted_id = f"IF({full_match(parse_string(value), '-?[0-9]+')}, try_cast({value} AS BIGINT), NULL)"
    return f"coalesce({parse_integer(value)}, {quoted_id})"


def parse_decimal_text(value: str) -> str:
    """Format a number as text (4 -> ``4``, 4.0 -> ``4.0``, 4.50 -> ``4.5``), unchanged if quoted."""
    text = f"CAST({value} AS STRING)"
    variant_type = f"schema_of_variant({value})"
    # Variants drop the trailing zero in 4.0. They also store integers beyond 64 bits as decimals.
    needs_decimal_suffix = (
        f"NOT contains({text}, '.') AND try_cast({text} AS BIGINT) IS NOT NULL"
    )
    formatted = f"""
        CASE
            WHEN {variant_type} LIKE 'DECIMAL%' THEN concat({text}, IF({needs_decimal_suffix}, '.0', ''))
            WHEN {variant_type} = 'DOUBLE' THEN format_number(try_cast({value} AS DOUBLE), '0.0{"#" * 30}')
            ELSE {text}
        END
    """
    return rf"regexp_substr({formatted}, r'\A{SIGNED_PATTERN}\z')"


def parse_iso_timestamp(text: str) -> str:
    """Parse an ISO-8601 timestamp with ``Z`` or an offset, truncating it to milliseconds."""
    with_seconds = (
        f"IF(substr({text}, 17, 1) = ':', {text}, overlay({text}, ':00', 17, 0))"
    )
    parsed = f"IF({full_match(text, _ISO_TIMESTAMP_PATTERN)}, try_cast({with_seconds} AS TIMESTAMP), NULL)"
    return truncate_to_millis(parsed)
