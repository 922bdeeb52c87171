"""Typed accessors for parsed JSON with an unknown schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from forgelake.functions.casts import safe_int, safe_timestamp

# Casting to this type checks whether a value is an object without copying its fields.
_EMPTY_STRUCT_TYPE = "struct<>"


@dataclass(frozen=True, eq=False)
class VariantAccessor:
    """Accessor for a JSON path in a variant column. Use `value["a.b"]` or `value[0]` for nested values.

    Every accessor returns null if the path is missing or the value has a different type.
    """

    variant: Column
    path: str = "$"

    def __getitem__(self, key: str | int) -> VariantAccessor:
        return VariantAccessor(
            self.variant,
            self.path + (f"[{key}]" if isinstance(key, int) else f".{key}"),
        )

    def _cast(self, data_type: str) -> Column:
        return F.try_variant_get(self.variant, self.path, data_type)

    def is_valid(self) -> Column:
        """Return whether the root document was parsed successfully."""
        return self.variant.isNotNull()

    def is_object(self) -> Column:
        return self._cast(_EMPTY_STRUCT_TYPE).isNotNull()

    def type_name(self) -> Column:
        """Return the value's schema, e.g. `BIGINT` or `OBJECT<tags: ARRAY<STRING>>`. Expensive for non-scalars."""
        return F.schema_of_variant(self._cast("variant"))

    def kind(self) -> Column:
        """Return the JSON type: `object`, `array`, `string`, `number`, `boolean` or `null`."""
        type_name = self.type_name()
        return (
            F.when(self.is_object(), "object")
            .when(self.length().isNotNull(), "array")
            .when(type_name == "STRING", "string")
            .when(type_name == "VOID", "null")
            .when(type_name == "BOOLEAN", "boolean")
            .when(type_name.isNotNull(), "number")
        )

    def content(self) -> Column:
        """Return strings unquoted and other values as JSON text. JSON null becomes SQL null."""
        return self._cast("string")

    def string(self) -> Column:
        """Return the value only if it is a string. No other JSON type can be cast to binary."""
        return self._cast("binary").cast("string")

    def text(self) -> Column:
        """Return a scalar as a string. Objects and arrays return null, as serializing deep ones overflows the stack."""
        return F.coalesce(
            self.string(), F.when(self._cast("boolean").isNotNull(), self.content())
        )

    def integer(self) -> Column:
        """Parse a quoted or unquoted 64-bit integer. Numbers with a fractional part, even `5.0`, return null."""
        is_integer = self._cast("long").isNotNull() & self.type_name().isin(
            "BIGINT", "STRING"
        )
        return F.when(is_integer, safe_int(self.content()))

    def time(self) -> Column:
        return safe_timestamp(self.string())

    def serialized(self) -> Column:
        """Serialize the value as compact JSON."""
        return F.to_json(self._cast("variant"))

    def length(self) -> Column:
        return F.array_size(self._cast(f"array<{_EMPTY_STRUCT_TYPE}>")).cast("long")

    def items(self) -> Column:
        """Return an array's elements as variants."""
        return self._cast("array<variant>")

    def keys(self) -> Column:
        return F.map_keys(self._cast(f"map<string,{_EMPTY_STRUCT_TYPE}>"))

    def members(self) -> Column:
        """Return an object's fields as `(key, value)` entries with variant values."""
        return F.map_entries(self._cast("map<string,variant>"))
