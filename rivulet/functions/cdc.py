"""Column functions for raw row-change records (a Debezium-style change feed).

A record has ``topic`` ``<server>.<database>.<table>``, an operation code ``op``
(``r`` snapshot read, ``c`` create, ``u`` update, ``d`` delete) and JSON images of the
row ``before`` and ``after`` the change. Topics with fewer than three parts are
heartbeats; a null ``op`` marks a tombstone. Neither is a change.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType, StructField, StructType

#: Operation codes and the names the normalized feed gives them.
OP_NAMES = {"c": "insert", "u": "update", "d": "delete", "r": "read"}

#: Operation codes whose after-image is the row's new state.
UPSERT_OPS = ("r", "c", "u")


def topic_parts(topic: Column | str) -> Column:
    return F.split(_col(topic), "[.]")


def topic_part(topic: Column | str, index: int) -> Column:
    """0-based part of the topic; null when the topic is shorter."""
    return F.get(topic_parts(topic), index)


def is_change(topic: Column | str = "topic", op: Column | str = "op") -> Column:
    """True for real row changes: a three-part topic and a non-null operation."""
    return (F.size(topic_parts(topic)) >= 3) & _col(op).isNotNull()


def op_name(op: Column | str = "op") -> Column:
    """Lower-case operation name; creates are called inserts."""
    code = _col(op)
    expr = None
    for key, name in OP_NAMES.items():
        expr = F.when(code == key, name) if expr is None else expr.when(code == key, name)
    return expr


def image_without_nulls(image: Column | str) -> Column:
    """A JSON object image re-serialized with its null-valued fields left out."""
    return F.to_json(F.map_filter(
        F.try_parse_json(_col(image)).try_cast("map<string, variant>"),
        lambda _k, v: ~F.is_variant_null(v)))


def image_field(image: Column | str, field: str, type_ddl: str) -> Column:
    """One field of a JSON image, typed; null when the image or the field is missing."""
    return image_struct(image, f"`{field}` {type_ddl}")[field]


def image_struct(image: Column | str, schema_ddl: str) -> Column:
    """A JSON image parsed into a struct of the given fields.

    Whole numbers may be written with a decimal point (``8.0``), which Spark's parser refuses
    for an integer field. They are read as decimals and cast.
    """
    fields = StructType.fromDDL(schema_ddl).fields
    whole = {f.name for f in fields if isinstance(f.dataType, IntegralType)}
    image = F.from_json(_col(image), StructType(
        [StructField(f.name, DecimalType(38, 6) if f.name in whole else f.dataType) for f in fields]))
    return F.when(image.isNotNull(), F.struct(
        *[(image[f.name].try_cast(f.dataType) if f.name in whole else image[f.name]).alias(f.name) for f in fields]))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
