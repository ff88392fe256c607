"""Field paths of JSON documents, for fixing a declared payload schema.

A path joins object keys with '.' and writes array elements as '[]', e.g.
``plays[].details.xCoord``; the root is not a path.  Kinds follow the JSON
grammar, with numbers split into ``integer`` and ``decimal`` (written with a
fraction or an exponent).  The walk runs in an Arrow-batched pandas UDF, because
no built-in reports the kinds of every path of a document.
"""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

PATH_KIND = T.ArrayType(
    T.StructType(
        [
            T.StructField("path", T.StringType()),
            T.StructField("kind", T.StringType()),
            T.StructField("lead", T.BooleanType()),
        ]
    )
)


class _Decimal(float):
    """Marks numbers written with a fraction or exponent."""


def _reject_constant(name: str):
    raise ValueError(f"not JSON: {name}")


def _kind(value) -> str:
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, _Decimal):
        return "decimal"
    if isinstance(value, int):
        return "integer"
    if isinstance(value, str):
        return "string"
    if isinstance(value, list):
        return "array"
    return "object"


def document_paths(text: str | None) -> list[tuple[str, str, bool]] | None:
    """Distinct (path, kind) pairs of one document; ``lead`` marks one row per path.

    Returns None for a body that is not valid JSON.
    """
    if text is None:
        return None
    try:
        doc = json.loads(text, parse_float=_Decimal, parse_constant=_reject_constant)
    except ValueError:
        return None
    seen: dict[str, set[str]] = {}
    stack = [("", doc)]
    while stack:
        prefix, node = stack.pop()
        if isinstance(node, dict):
            for key, child in node.items():
                path = f"{prefix}.{key}" if prefix else key
                seen.setdefault(path, set()).add(_kind(child))
                stack.append((path, child))
        elif isinstance(node, list):
            path = f"{prefix}[]"
            for child in node:
                seen.setdefault(path, set()).add(_kind(child))
                stack.append((path, child))
    return [(p, k, i == 0) for p, kinds in seen.items() for i, k in enumerate(sorted(kinds))]


@F.pandas_udf(PATH_KIND)
def _paths_udf(texts: pd.Series) -> pd.Series:
    return texts.map(
        lambda t: None
        if (rows := document_paths(t)) is None
        else [{"path": p, "kind": k, "lead": lead} for p, k, lead in rows]
    )


# ship this module's code with the UDF so Python workers need no installed package
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def json_path_kinds(text: Column) -> Column:
    """Array of (path, kind, lead) structs of a JSON text column; NULL if not JSON."""
    return _paths_udf(text)
