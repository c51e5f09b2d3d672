"""Mending JSON payloads whose numbers were sent as text.

Only the texts in question change. Every other value is written as it was read: numbers
keep their digits, objects their order and repeated names.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def numbers_from_text(schema: T.StructType) -> Callable[[Column], Column]:
    """A column function from payload bytes to mended payload bytes.

    Where ``schema`` has a number, also inside objects, lists and maps, a text that is a
    JSON number but for blanks around it becomes that number. A payload that is not one
    JSON object gives null, as does a null one. The function is built here so that it
    ships to executors by value.
    """
    import json
    import re

    is_number = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][-+]?[0-9]+)?").fullmatch

    class Number(str):
        """A number's own digits."""

    class Members(list):
        """An object's names and values, in order."""

    def refuse(name: str):
        raise ValueError(f"not JSON: {name}")

    def mended(x, kind: T.DataType | None):
        if isinstance(x, Members):
            kinds = {f.name: f.dataType for f in kind.fields} if isinstance(kind, T.StructType) else {}
            other = kind.valueType if isinstance(kind, T.MapType) else None
            return Members((name, mended(value, kinds.get(name, other))) for name, value in x)
        if isinstance(x, list):
            return [mended(value, kind.elementType if isinstance(kind, T.ArrayType) else None) for value in x]
        if type(x) is str and isinstance(kind, T.NumericType) and is_number(x.strip()):
            return Number(x.strip())
        return x

    def written(x) -> str:
        if isinstance(x, Members):
            return "{" + ",".join(f"{json.dumps(name)}:{written(value)}" for name, value in x) + "}"
        if isinstance(x, list):
            return "[" + ",".join(map(written, x)) + "]"
        return str(x) if isinstance(x, Number) else json.dumps(x)

    def mend(value: bytes | None) -> bytes | None:
        try:
            read = json.loads(
                bytes(value).decode(), object_pairs_hook=Members, parse_int=Number, parse_float=Number, parse_constant=refuse
            )
            return written(mended(read, schema)).encode() if isinstance(read, Members) else None
        except (TypeError, ValueError, RecursionError):
            return None

    def mend_all(values: pd.Series) -> pd.Series:
        return values.map(mend)

    return F.pandas_udf(mend_all, "binary")
