"""JSON parsing for input that may be truncated, incorrectly typed or malformed."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_WHITESPACE = " \t\r\n"
_DECIMAL_PATTERN = r"\A\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\s*\z"


def is_json_object(text: Column | str) -> Column:
    """Return whether the entire text is a single well-formed JSON object; false for null.

    Spark's parsers ignore trailing content after the first value. Wrapping the text in an array with a
    trailing sentinel forces them to parse all of it. The sentinel contains a hash of the text, so the
    input cannot close the array early and spoof the sentinel.
    """
    text_hash = F.xxhash64(text).cast("string")
    wrapped = F.concat(
        F.lit("["), text, F.lit(',{"_end_of_text":"'), text_hash, F.lit('"}]')
    )
    parsed = F.from_json(
        wrapped, "array<struct<_end_of_text: string>>", _STRICT_JSON_OPTIONS
    )
    expected = F.array(
        *(
            F.struct(value.alias("_end_of_text"))
            for value in (F.lit(None).cast("string"), text_hash)
        )
    )
    ends_with_brace = F.btrim(text, F.lit(_JSON_WHITESPACE)).endswith("}")
    return F.coalesce(ends_with_brace & (parsed == expected), F.lit(False))


def parse_json_object(text: Column | str, schema: StructType) -> Column:
    """Parse a JSON object. Missing or incorrectly typed fields become null without affecting the others."""
    return F.from_json(text, schema, _STRICT_JSON_OPTIONS)


def parse_finite_number(text: Column) -> Column:
    """Parse a finite decimal number as a double. Values such as ``NaN`` and ``n/a`` become null."""
    number = text.try_cast("double")
    return F.when((F.abs(number) < float("inf")) & text.rlike(_DECIMAL_PATTERN), number)


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive expression for ``select`` so that downstream filters do not recompute it.

    Predicate pushdown inlines a plain expression into every pushed filter, which would parse a
    document once per condition. The optimizer does not push these filters through a generator.
    """
    return F.explode(F.array(expr))
