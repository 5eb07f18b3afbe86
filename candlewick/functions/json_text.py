"""Strict parsing of JSON text with a declared schema."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SPACE = " \t\r\n"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_in_array(text: Column, schema: T.DataType, last: str = "}") -> Column:
    """The JSON values that make up the whole text, as an array; null for a text that is not complete.

    Spark's parser stops after the first value and ignores what follows. Here
    the text is read as the only element of an array, so trailing text breaks
    the parse. Only a text with a ``]`` could end that array early; it must also
    parse as the only field of an object, which a ``]`` cannot end. ``last`` is the
    character that ends the wanted kind of value. Most texts end with it, and
    only the others are trimmed, as trimming reads the whole text.
    """
    field = T.StructType([T.StructField("v", schema)])
    as_field = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), field, _STRICT)["v"].isNotNull()
    ended = text.endswith(last) | F.rtrim(text, F.lit(_SPACE)).endswith(last)
    complete = ended & F.when(text.contains("]"), as_field).otherwise(True)
    whole = F.when(complete, F.concat(F.lit("["), text, F.lit("]")))
    return F.from_json(whole, T.ArrayType(schema), _STRICT)


def only_value(found: Column) -> Column:
    """The value of an array that holds exactly one; else null."""
    return F.when(F.size(found) == 1, F.get(found, 0))


def parse_one(text: Column, schema: T.DataType, last: str = "}") -> Column:
    """The one JSON value that makes up the whole text; null for anything else."""
    # The lambda names the parsed array, so it is not computed once per use.
    return F.get(F.transform(F.array(parse_in_array(text, schema, last)), only_value), 0)
