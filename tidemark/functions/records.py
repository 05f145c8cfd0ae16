"""Cleanup of nested post messages with column expressions made from their shape.

Messages are open-ended JSON objects, and a key may hold an object here, a list
there and a text elsewhere. Aggregates find all keys and lists; from these the
functions build an expression that writes each message anew, key by key, by
what each value is, so no message leaves the JVM. Numbers keep their
value and keys their names; the order of keys and the spacing do not matter.

For each entry of an object the first fitting rule decides:

1. ``coordinates`` holding a list becomes the flat list of its numbers;
2. a ``created_at`` with a value is rewritten to the standard time layout;
3. unwanted keys go (:data:`DENIED_KEYS`, :data:`DENIED_PARTS`);
4. null, 0, '', [] and {} go, ``false`` stays, anything else is cleaned in turn.

List items are cleaned first and go when they are, or have become, empty,
zero, false or null.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType, VariantType

from tidemark.functions.timeparse import normalized_created_at

# Keys removed wherever they appear, by exact name.
DENIED_KEYS = {"", "video_info", "scopes", "withheld_in_countries", "is_quote_status"}
# Keys removed wherever they appear, when the name contains one of these.
DENIED_PARTS = ("source_user_id", "quoted_status", "display_text_range", "extended_tweet", "media")
EMPTY = ("null", "0", "0.0", "-0.0", '""', "[]", "{}")  # as JSON text
NUMBER = r"-?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?"


def is_denied(key: str) -> bool:
    return key in DENIED_KEYS or any(part in key for part in DENIED_PARTS)


@dataclass(frozen=True)
class Shape:
    """What occurs at one place of the messages: the keys of its objects and the items of its lists, beside plain values."""

    fields: dict[str, Shape] = field(default_factory=dict)
    items: Shape | None = None


def message_shape(messages: DataFrame, column: str = "message") -> Shape:
    """The keys and lists found anywhere in the VARIANT values of ``column``.

    One pass finds them all, plus one for each place that holds values of several kinds.
    """
    return _shape(messages.select(F.col(column).alias("v")), VariantType())


def _shape(values: DataFrame, kind: DataType) -> Shape:
    """The shape of the values ``v``, whose common type is ``kind``."""
    if isinstance(kind, StructType):
        return Shape({f.name: _shape(values.select(_get(F.col("v"), _inner("$", f.name)).alias("v")), f.dataType) for f in kind.fields})
    if isinstance(kind, ArrayType):
        return Shape(items=_shape(values.select(F.explode(_get(F.col("v"), "$", "array<variant>")).alias("v")), kind.elementType))
    if not isinstance(kind, VariantType):
        return Shape()
    # Values of several kinds have no common type, but their objects have one, and so have their lists.
    sorts = [(F.to_json("v").startswith(mark)) for mark in "{["]
    found = values.agg(*[F.schema_of_variant_agg(F.when(sort, F.col("v"))) for sort in sorts]).first()
    objects, lists = (_shape(values.where(sort), DataType.fromDDL(ddl.replace("OBJECT<", "STRUCT<"))) for sort, ddl in zip(sorts, found))
    return Shape(objects.fields, lists.items)


def _inner(path: str, key: str) -> str:
    return path + "[" + (f'"{key}"' if "'" in key else f"'{key}'") + "]"


def _get(root: Column, path: str, kind: str = "variant") -> Column:
    return F.try_variant_get(root, path, kind)


def _is_list(raw: Column) -> Column:
    return F.coalesce(raw.startswith("["), F.lit(False))


def flat_numbers(raw: Column) -> Column:
    """The numbers of a JSON list at every depth, in order, as an array of their texts."""
    return F.regexp_extract_all(raw, F.lit(NUMBER), F.lit(0))


def once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once."""
    return F.transform(F.array(value), body)[0]


def cleaned(message: Column, shape: Shape, rewrite: bool = True) -> Column:
    """JSON text of a message without empty values; ``rewrite`` also applies rules 1 to 3."""
    return once(message, lambda root: once(F.to_json(root), lambda raw: _cleaned(root, shape, "$", raw, rewrite)))


def _cleaned(root: Column, shape: Shape, path: str, raw: Column, rewrite: bool) -> Column:
    """The value at ``path``, whose JSON text is ``raw``."""
    def entry(key: str, inner: Shape) -> Column:
        place = _inner(path, key)
        return once(F.to_json(_get(root, place)), lambda value: ruled(key, inner, place, value))

    def ruled(key: str, inner: Shape, place: str, value: Column) -> Column:
        name = json.dumps(key, ensure_ascii=False) + ":"
        filled = value.isNotNull() & ~value.isin(*EMPTY)
        out = F.when(filled, F.concat(F.lit(name), _cleaned(root, inner, place, value, rewrite)))
        if rewrite and key == "coordinates":
            out = F.when(_is_list(value), F.concat(F.lit(name + "["), F.array_join(flat_numbers(value), ","), F.lit("]"))).otherwise(out)
        if rewrite and key == "created_at":
            text = _get(root, place, "string")
            moved = normalized_created_at(text)
            out = F.when(filled & value.startswith('"') & (moved != text), F.concat(F.lit(name + '"'), moved, F.lit('"'))).otherwise(out)
        return out

    out = raw
    if shape.items is not None:
        items = F.transform(_get(root, path, "array<variant>"), lambda x: once(
            F.to_json(x), lambda text: _cleaned(x, shape.items, "$", text, rewrite)))
        kept = F.filter(items, lambda x: x.isNotNull() & ~x.isin(*EMPTY, "false"))
        out = F.when(_is_list(raw), F.concat(F.lit("["), F.array_join(kept, ","), F.lit("]"))).otherwise(out)
    if shape.fields:
        entries = [entry(key, inner) for key, inner in shape.fields.items() if not (rewrite and is_denied(key))]
        body = F.concat(F.lit("{"), F.concat_ws(",", *entries) if entries else F.lit(""), F.lit("}"))
        out = F.when(raw.startswith("{"), body).otherwise(out)
    return out


def remaining_paths(root: Column, shape: Shape, path: str = "$", prefix: str = "") -> Column:
    """Dot-joined key paths that stay once unwanted keys are gone; list positions are left out."""
    none = F.array().cast("array<string>")
    found = [none]
    if shape.items is not None:
        inner = F.transform(_get(root, path, "array<variant>"), lambda x: remaining_paths(x, shape.items, "$", prefix))
        found.append(F.coalesce(F.flatten(inner), none))
    for key, kind in shape.fields.items():
        if not is_denied(key):
            place, name = _inner(path, key), f"{prefix}.{key}" if prefix else key
            found.append(F.when(_get(root, place).isNotNull(), F.array(F.lit(name))).otherwise(none))
            if kind != Shape():
                found.append(remaining_paths(root, kind, place, name))
    return F.flatten(F.array(*found))


def has_coordinate_list(root: Column, shape: Shape, path: str = "$") -> Column:
    """Whether a ``coordinates`` key holds a list at any depth."""
    found = [F.lit(False)]
    if shape.items is not None:
        found.append(F.coalesce(F.exists(_get(root, path, "array<variant>"), lambda x: has_coordinate_list(x, shape.items)), F.lit(False)))
    for key, kind in shape.fields.items():
        place = _inner(path, key)
        if key == "coordinates":
            found.append(_is_list(F.to_json(_get(root, place))))
        if kind != Shape():
            found.append(has_coordinate_list(root, kind, place))
    return reduce(lambda a, b: a | b, found)


def coordinate_list(root: Column, path: str) -> Column:
    """The flattened list at ``path`` as numbers; null when there is none."""
    raw = F.to_json(_get(root, path))
    return F.when(_is_list(raw), flat_numbers(raw).cast("array<double>"))
