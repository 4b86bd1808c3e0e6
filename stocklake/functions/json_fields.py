"""Reading provider JSON property bags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_object_keys_or_null(c) -> Column:
    """Keys of a payload that is one complete JSON object; NULL for anything else.

    Truncated text, arrays, bare strings, trailing text after the object, names or text
    in single quotes and repeated keys (which leave a value in doubt) are not one
    complete object.
    """
    c = _col(c)
    # The parser stops at the end of the first value.  Wrapped in brackets, whatever follows
    # it must parse too; text that closes one kind of bracket itself breaks the other kind.
    whole = (F.try_parse_json(F.concat(F.lit("["), c, F.lit("]"))).isNotNull()
             & F.try_parse_json(F.concat(F.lit('{"value":'), c, F.lit("}"))).isNotNull())
    return F.when(whole, F.json_object_keys(c))


def number_fields(c, keys: list[str]) -> Column:
    """A struct of the given keys read as doubles, each NULL unless a JSON number.

    Keys match exactly, case included.  JSON null, text (also "Infinity" or a quoted
    number), booleans and objects give NULL in that field only.
    """
    schema = ", ".join(f"`{k}` double" for k in keys)
    return F.from_json(_col(c), schema, {"allowNonNumericNumbers": "false", "mode": "PERMISSIVE"})
