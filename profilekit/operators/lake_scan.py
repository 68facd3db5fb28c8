"""Find personal data in tables of any schema, down to members of nested and JSON values.

The texts to search follow from each table's own schema. Every row is reduced to the
paths at which it holds a text and the categories found there, so a table is read once,
counted with a partial step, and no text is shuffled or returned.
"""

from __future__ import annotations

import json
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from profilekit.functions.patterns import CATEGORIES, EMAIL_IN_TEXT, matches
from profilekit.operators.parse import payload_text

TEXTS = T.ArrayType(T.StructType([T.StructField("path", T.StringType()), T.StructField("text", T.StringType())]))
OPENED = pa.list_(pa.struct([("path", pa.string()), ("text", pa.string())]))
# Texts whose JSON values stand as Python objects at a time.
OPENED_AT_ONCE = 100


class _Members(list):
    """Name and value pairs of a JSON object; a repeated name keeps all its values."""


def _not_json(constant: str) -> None:
    raise ValueError(f"{constant} is no JSON value")


def _number(_: str) -> None:
    """Numbers are not searched."""


def json_texts(text: str | None) -> list[tuple[str, str]] | None:
    """Path and value of every string in a JSON object or array; null if ``text`` is neither.

    Nesting beyond what Python's parser takes (about a thousand levels) counts as neither,
    and such a text is searched as a whole.
    """
    if text is None:
        return None
    try:
        value = json.loads(
            text, object_pairs_hook=_Members, parse_int=_number, parse_float=_number, parse_constant=_not_json
        )
    except (ValueError, RecursionError):
        return None
    if not isinstance(value, list):
        return None
    found, todo = [], [("", value)]
    while todo:
        path, value = todo.pop()
        if isinstance(value, _Members):
            todo.extend((f"{path}.{name}", member) for name, member in value)
        elif isinstance(value, list):
            todo.extend((f"{path}[]", item) for item in value)
        elif isinstance(value, str):
            found.append((path, value))
    # Half of a surrogate pair is valid in JSON, but not in UTF-8.
    return [(p.encode("utf-8", "replace").decode(), v.encode("utf-8", "replace").decode()) for p, v in found]


def opened_texts(texts: pa.Array) -> pa.Array:
    """:func:`json_texts` of every text, worked out for a few at a time, so that little stands as Python objects."""
    parts = []
    for start in range(0, len(texts), OPENED_AT_ONCE):
        found = [json_texts(text.as_py()) for text in texts[start : start + OPENED_AT_ONCE]]
        ends = list(accumulate((len(f or ()) for f in found), initial=0))
        starts = [None if f is None else end for f, end in zip(found, ends)]
        inside = [pair for f in found for pair in f or ()]
        pairs = pa.StructArray.from_arrays(
            [pa.array([pair[n] for pair in inside], pa.string()) for n in (0, 1)], ["path", "text"]
        )
        parts.append(pa.ListArray.from_arrays(pa.array([*starts, ends[-1]], pa.int32()), pairs))
    return pa.concat_arrays(parts) if parts else pa.array([], OPENED)


# Takes batches one by one, not an iterator: only then does one Python process serve all columns of a table.
_opened = F.arrow_udf(opened_texts, TEXTS)


def holds_text(kind: T.DataType) -> bool:
    """Whether values of this type can hold a text at any depth."""
    if isinstance(kind, T.StructType):
        return any(holds_text(f.dataType) for f in kind.fields)
    if isinstance(kind, T.ArrayType):
        return holds_text(kind.elementType)
    if isinstance(kind, T.MapType):
        return holds_text(kind.valueType)
    return isinstance(kind, (T.StringType, T.BinaryType))


def _texts(value: Column, kind: T.DataType, path: Column) -> Column:
    """All texts of a value, with their paths."""
    if isinstance(kind, T.StructType):
        parts = [
            _texts(value.getField(f.name), f.dataType, F.concat(path, F.lit(f".{f.name}")))
            for f in kind.fields if holds_text(f.dataType)
        ]
        return F.concat(*parts)
    if isinstance(kind, T.ArrayType):
        inner = F.concat(path, F.lit("[]"))
        each = F.transform(value, lambda item: _texts(item, kind.elementType, inner))
        return F.coalesce(F.flatten(each), F.array().cast(TEXTS))
    if isinstance(kind, T.MapType):
        each = F.transform(F.map_entries(value), lambda e: _texts(
            e.getField("value"), kind.valueType, F.concat(path, F.lit("."), e.getField("key").cast("string"))
        ))
        return F.coalesce(F.flatten(each), F.array().cast(TEXTS))
    text = payload_text(value) if isinstance(kind, T.BinaryType) else value.cast("string")
    one = F.array(F.struct(path.alias("path"), text.alias("text"))).cast(TEXTS)
    return F.when(text.isNotNull(), one).otherwise(F.array().cast(TEXTS))


def _column_texts(field: T.StructField) -> Column:
    """The texts of a column. A text that is one JSON object or array gives the strings in it."""
    column, name = F.col(f"`{field.name.replace('`', '``')}`"), F.lit(field.name)
    whole = _texts(column, field.dataType, name)
    if not isinstance(field.dataType, (T.StringType, T.BinaryType)):
        return whole
    text = payload_text(column) if isinstance(field.dataType, T.BinaryType) else column
    # Only what may be JSON goes to Python.
    inside = _opened(F.when(text.rlike(r"^[ \t\r\n]*[\[{]"), text))
    named = F.transform(inside, lambda t: F.struct(F.concat(name, t["path"]).alias("path"), t["text"].alias("text")))
    return F.coalesce(named, whole)


def personal_data_paths(rows: DataFrame) -> DataFrame:
    """``path, category, rows, matches`` for every path of a table at which a category was found.

    ``rows`` counts the rows with a text at the path, ``matches`` those where at least one
    fits: an email address anywhere in it, or a phone number or birth date as the whole text.
    A date of eight digits also has the form of a phone number, and is listed as both.
    """
    fields = [f for f in rows.schema.fields if holds_text(f.dataType)]
    if not fields:
        return rows.sparkSession.createDataFrame([], "path string, category string, rows bigint, matches bigint")
    texts = rows.select(F.concat(*[_column_texts(f) for f in fields]).alias("texts"))

    def marks(t: Column) -> Column:
        # A digit before the path: 0 for a text, then one for each category that it fits.
        fits = [t["text"].rlike(EMAIL_IN_TEXT) if c == "email" else matches(t["text"], c) for c in CATEGORIES]
        found = [F.when(fit, F.concat(F.lit(str(n)), t["path"])) for n, fit in enumerate(fits, start=1)]
        return F.array_compact(F.array(F.concat(F.lit("0"), t["path"]), *found))

    per_row = texts.select(F.explode(F.array_distinct(F.flatten(F.transform("texts", marks)))).alias("mark"))
    digit = F.substring("mark", 1, 1)
    counts = per_row.groupBy(F.expr("substring(mark, 2)").alias("path")).agg(
        F.count_if(digit == "0").alias("rows"),
        *[F.count_if(digit == str(n)).alias(c) for n, c in enumerate(CATEGORIES, start=1)],
    )
    found = F.array(*[F.struct(F.lit(c).alias("category"), "rows", F.col(c).alias("matches")) for c in CATEGORIES])
    return counts.select("path", F.inline(found)).filter("matches > 0")
