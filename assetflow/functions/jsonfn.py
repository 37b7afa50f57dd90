"""JSON column functions: path extraction, typed records, arrays and construction.

Documents stay JSON text in the tables; these helpers parse them with Spark's built-in
JSON and variant functions. Keys match case-sensitively and a JSON ``null`` counts as an
absent key. Spark reads numbers as text in its own form (``1.50`` as ``1.5``); where the written
form counts, :func:`numbers_quoted` keeps it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, VariantType

from assetflow.functions.columns import SIGNED_DECIMAL_RE


DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Let variant parsing accept repeated keys (last one wins), as ``from_json`` does."""
    spark.conf.set(DUPLICATE_KEYS_CONF, "true")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _is_one_value(text: Column) -> Column:
    """True for strict JSON text of a single value.

    The lenient functions stop behind the first value; inside an array, anything that
    follows it shows. Repeated keys pass only under :func:`allow_duplicate_keys`.
    """
    one = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.coalesce(one & F.try_parse_json(text).isNotNull(), F.lit(False))


def is_json_object(c: Column | str) -> Column:
    """True for text holding a JSON object (``{}`` included), False otherwise, never NULL."""
    return F.json_object_keys(_col(c)).isNotNull() & _is_one_value(_col(c))


def json_array_length(c: Column | str) -> Column:
    """Top-level element count of a JSON array; NULL for NULL, invalid or non-array text."""
    return F.when(_is_one_value(_col(c)), F.json_array_length(_col(c)))


def json_get_text(c: Column | str, path: str) -> Column:
    """``->>``: the value at a JSON path as text (strings unquoted); NULL if absent or null."""
    return F.get_json_object(_col(c), path)


def json_get(c: Column | str, key: str) -> Column:
    """``->``: the value of a top-level key as JSON text, so strings keep their quotes.

    A JSON ``null`` gives the text ``null``; an absent key gives SQL NULL. Duplicate keys
    resolve to the last one, as with ``from_json``.
    """
    field = F.from_json(_col(c), StructType([StructField(key, VariantType())]))[key]
    return F.when(
        F.array_contains(F.json_object_keys(_col(c)), F.lit(key)),
        F.coalesce(F.to_json(field), F.lit("null")),
    )


#: A key with the bare number behind it, or any other string, so that a match never begins
#: inside a string.
_KEYED_NUMBER = (
    r'(")([^"\\]*+(?:\\.[^"\\]*+)*+"\s*+:\s*+)(-?[0-9][0-9.eE+\-]*+)'
    r'|("[^"\\]*+(?:\\.[^"\\]*+)*+")'
)


def numbers_quoted(c: Column | str) -> Column:
    """JSON text with the numbers of its objects as strings, exactly as they are written."""
    return F.regexp_replace(_col(c), _KEYED_NUMBER, "$1$2$1$3$1$4")


def with_json_fields(df: DataFrame, doc: Column | str, fields: list[str], keep: list[Column | str], written: Column | None = None) -> DataFrame:
    """``keep`` and the ``fields`` of a JSON object as text, in a struct ``fields``; ``numbers``
    tells which of them are JSON numbers in a form that Spark would write differently.

    Strings come unquoted, numbers as they are written, nested values as JSON text, absent
    keys and JSON ``null`` as NULL. Other keys are ignored. Non-object input gives all-NULL
    fields, so pair it with :func:`is_json_object`.

    ``written`` is the document with its numbers quoted, if the caller has it already. The
    document is parsed as it is and with its numbers quoted, each once, in a
    projection of its own: from conditional branches a parse would not be shared.
    """
    schema = StructType([StructField(f, StringType()) for f in fields])
    quoted = numbers_quoted(doc) if written is None else written
    parsed = df.select(*keep, F.from_json(_col(doc), schema).alias("_plain"), F.from_json(quoted, schema).alias("_written"))
    plain, written = F.col("_plain"), F.col("_written")
    nested = lambda f: F.coalesce(plain[f].rlike(r"^[\[{]"), F.lit(False))
    return parsed.select(
        *[k if isinstance(k, str) else F.col(parsed.columns[i]) for i, k in enumerate(keep)],
        F.struct(*[F.when(nested(f), plain[f]).otherwise(written[f]).alias(f) for f in fields]).alias("fields"),
        F.struct(*[F.coalesce(~nested(f) & (plain[f] != written[f]), F.lit(False)).alias(f) for f in fields]).alias("numbers"),
    )


def json_array_elements(c: Column | str) -> Column:
    """The elements of a JSON array as an array of variants (NULL for non-arrays).

    Use with ``posexplode`` to get one element per row in array order.
    """
    text = _col(c)
    return F.when(
        json_array_length(text).isNotNull(),
        F.try_variant_get(F.try_parse_json(text), "$", "array<variant>"),
    )


def json_array_documents(c: Column | str) -> Column:
    """The elements of a JSON array as structs of two variants: ``plain`` as it is, ``written``
    with its numbers as strings in their written form. NULL for non-arrays.

    Explode it from a column of its own: a generator's filters would parse the text again."""
    elements = lambda text: F.try_variant_get(F.try_parse_json(text), "$", "array<variant>")
    # Quoting its numbers keeps an array valid, so only the text itself is checked.
    return F.when(json_array_length(c).isNotNull(), F.zip_with(
        elements(_col(c)), elements(numbers_quoted(c)),
        lambda plain, written: F.struct(plain.alias("plain"), written.alias("written")),
    ))


def variant_is_object(v: Column) -> Column:
    """True when a variant holds a JSON object."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def variant_text(v: Column, key: str) -> Column:
    """Field ``key`` of an object variant as text (strings unquoted), NULL if absent or null."""
    return F.try_variant_get(v, f"$.{key}", "string")


def json_build_object(*pairs: tuple[str, Column]) -> Column:
    """A JSON object from (key, value) pairs, writing NULL values as JSON ``null``."""
    return F.to_json(
        F.struct(*[value.alias(key) for key, value in pairs]),
        {"ignoreNullFields": "false"},
    )


def metric_decimal(text: Column, is_number: Column) -> Column:
    """A JSON number, or signed decimal text, to ``decimal(38,9)``, rounding half up; NULL
    when not typeable."""
    return F.when(is_number | text.rlike(SIGNED_DECIMAL_RE), text.try_cast("decimal(38,9)"))
