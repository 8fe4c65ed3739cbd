"""JSON Schema documents turned into Spark schemas and per-field rules.

A schema document is small metadata (a few kilobytes), so it is read on the
driver with Python's ``json`` module and compiled into a ``StructType`` plus a
flat list of declared fields. Everything that touches event data runs as Spark
expressions built from that list.

Supported keywords: ``type`` (a name, or a list of one name plus ``"null"``),
``properties``, ``items``, local ``$ref`` and the bounds ``minimum``,
``maximum``, ``minLength`` and ``maxLength``. Anything else that would change
the table type raises ``SchemaError`` naming the offending path.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import types as T

# JSON Schema type names and the Spark types they map to.
SPARK_TYPES = {
    "string": T.StringType(),
    "integer": T.LongType(),
    "number": T.DoubleType(),
    "boolean": T.BooleanType(),
}

# Names of the table types, as reported by the schema listing.
SPARK_TYPE_NAMES = {
    "string": "string",
    "integer": "bigint",
    "number": "double",
    "boolean": "boolean",
    "object": "struct",
    "array": "array",
}


class SchemaError(ValueError):
    """The schema document uses a construct that has no table type."""


@dataclass(frozen=True)
class DeclaredField:
    """One property declared under ``properties``, at any depth."""

    path: tuple[str, ...]
    json_type: str
    nullable: bool
    minimum: float | None = None
    maximum: float | None = None
    min_length: int | None = None
    max_length: int | None = None
    item_type: str | None = None
    children: tuple["DeclaredField", ...] = field(default=())

    @property
    def dotted(self) -> str:
        return ".".join(self.path)

    @property
    def name(self) -> str:
        return self.path[-1]

    @property
    def has_bounds(self) -> bool:
        return any(
            b is not None for b in (self.minimum, self.maximum, self.min_length, self.max_length)
        )


@dataclass(frozen=True)
class EventSchema:
    """A compiled schema document."""

    fields: tuple[DeclaredField, ...]

    def struct(self) -> T.StructType:
        return T.StructType([_struct_field(f) for f in self.fields])

    def walk(self):
        """All declared fields, parents before children, in document order."""
        stack = list(reversed(self.fields))
        while stack:
            f = stack.pop()
            yield f
            stack.extend(reversed(f.children))

    def find(self, *path: str) -> DeclaredField | None:
        for f in self.walk():
            if f.path == tuple(path):
                return f
        return None


def _resolve_ref(root: dict, node: dict, path: str) -> dict:
    seen = set()
    while isinstance(node, dict) and "$ref" in node:
        ref = node["$ref"]
        if not isinstance(ref, str) or not ref.startswith("#"):
            raise SchemaError(f"{path or '<root>'}: only local $ref is supported, got {ref!r}")
        if ref in seen:
            raise SchemaError(f"{path or '<root>'}: circular $ref {ref!r}")
        seen.add(ref)
        target = root
        for part in [p for p in ref[1:].split("/") if p]:
            part = part.replace("~1", "/").replace("~0", "~")
            if not isinstance(target, dict) or part not in target:
                raise SchemaError(f"{path or '<root>'}: unresolvable $ref {ref!r}")
            target = target[part]
        node = target
    return node


def _type_of(node: dict, path: str) -> tuple[str, bool]:
    declared = node.get("type")
    if declared is None:
        if "properties" in node:
            return "object", False
        raise SchemaError(f"{path}: property without a type")
    if isinstance(declared, str):
        names = [declared]
    elif isinstance(declared, list) and all(isinstance(t, str) for t in declared):
        names = list(declared)
    else:
        raise SchemaError(f"{path}: type must be a name or a list of names")
    nullable = "null" in names
    rest = [t for t in names if t != "null"]
    if len(rest) != 1:
        raise SchemaError(f"{path}: exactly one non-null type is supported, got {declared!r}")
    name = rest[0]
    if name not in SPARK_TYPE_NAMES:
        raise SchemaError(f"{path}: unsupported type {name!r}")
    return name, nullable


def _number(node: dict, key: str, path: str) -> float | None:
    v = node.get(key)
    if v is None:
        return None
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        raise SchemaError(f"{path}: {key} must be a number")
    return float(v)


def _length(node: dict, key: str, path: str) -> int | None:
    v = node.get(key)
    if v is None:
        return None
    if isinstance(v, bool) or not isinstance(v, int) or v < 0:
        raise SchemaError(f"{path}: {key} must be a non-negative integer")
    return v


def _compile(root: dict, props: dict, prefix: tuple[str, ...]) -> tuple[DeclaredField, ...]:
    if not isinstance(props, dict):
        raise SchemaError(f"{'.'.join(prefix) or '<root>'}: properties must be an object")
    out = []
    for name, raw in props.items():
        path = prefix + (name,)
        dotted = ".".join(path)
        node = _resolve_ref(root, raw, dotted)
        if not isinstance(node, dict):
            raise SchemaError(f"{dotted}: property schema must be an object")
        json_type, nullable = _type_of(node, dotted)
        children: tuple[DeclaredField, ...] = ()
        item_type = None
        if json_type == "object":
            children = _compile(root, node.get("properties", {}), path)
        elif json_type == "array":
            items = node.get("items")
            if items is None:
                item_type = "string"
            else:
                items = _resolve_ref(root, items, dotted + "[]")
                item_type, _ = _type_of(items, dotted + "[]")
                if item_type not in SPARK_TYPES:
                    raise SchemaError(f"{dotted}: only arrays of scalars are supported")
        out.append(
            DeclaredField(
                path=path,
                json_type=json_type,
                nullable=nullable,
                minimum=_number(node, "minimum", dotted),
                maximum=_number(node, "maximum", dotted),
                min_length=_length(node, "minLength", dotted),
                max_length=_length(node, "maxLength", dotted),
                item_type=item_type,
                children=children,
            )
        )
    return tuple(out)


def compile_schema(document: str | dict) -> EventSchema:
    """Compile a JSON Schema document (text or parsed) describing one event object."""
    root = json.loads(document) if isinstance(document, str) else document
    if not isinstance(root, dict):
        raise SchemaError("<root>: the document must be a JSON object")
    root_node = _resolve_ref(root, root, "")
    return EventSchema(_compile(root, root_node.get("properties", {}), ()))


def spark_type(f: DeclaredField) -> T.DataType:
    if f.json_type == "object":
        return T.StructType([_struct_field(c) for c in f.children])
    if f.json_type == "array":
        return T.ArrayType(SPARK_TYPES[f.item_type])
    return SPARK_TYPES[f.json_type]


def _struct_field(f: DeclaredField) -> T.StructField:
    return T.StructField(f.name, spark_type(f), True)


def schema_field_rows(schema_id: int, document: str) -> list[dict]:
    """Rows describing every declared property of one document."""
    rows = []
    for f in compile_schema(document).walk():
        rows.append(
            {
                "schema_id": schema_id,
                "path": f.dotted,
                "json_type": f.json_type,
                "nullable": f.nullable,
                "spark_type": SPARK_TYPE_NAMES[f.json_type],
                "minimum": f.minimum,
                "maximum": f.maximum,
                "min_length": f.min_length,
                "max_length": f.max_length,
            }
        )
    return rows
