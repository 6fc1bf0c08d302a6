"""JSON accessors that distinguish missing keys from nulls and never fail on unexpected types."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from forgepulse.functions.times import parse_iso_timestamp
from forgepulse.schema import BOOLEAN, LONG, TEXT, TIMESTAMP


@dataclass(frozen=True, eq=False)
class JsonValue:
    """A JSON path into a variant column, as in ``event["repo"]["name"].text()``.

    Indexing only extends the path, so intermediate objects are never copied. Accessors return
    null if the value is missing or null, or if its parent is not an object.
    """

    root: Column
    path: str = "$"

    def __getitem__(self, key: str | int) -> JsonValue:
        segment = f"[{key}]" if isinstance(key, int) else f".{key}"
        return JsonValue(self.root, self.path + segment)

    def _as(self, sql_type: str) -> Column:
        return F.try_variant_get(self.root, self.path, sql_type)

    def _stored_type(self) -> Column:
        return F.schema_of_variant(self._as("variant"))

    def is_missing(self) -> Column:
        """Return true if the key is absent. A key with a null value counts as present."""
        return self._as("variant").isNull()

    def is_object(self) -> Column:
        return self._as("struct<>").isNotNull()

    def text(self) -> Column:
        """Return a string unescaped, or any other value as JSON text."""
        return self._as("string")

    def string(self) -> Column:
        """Return the value if it is a JSON string, otherwise null."""
        return F.when(self._stored_type() == "STRING", self.text())

    def integer(self) -> Column:
        """Return the value if it is a JSON integer that fits in 64 bits, otherwise null."""
        return F.when(self._stored_type() == "BIGINT", self._as("bigint"))

    def boolean(self) -> Column:
        """Return the value if it is a JSON boolean, otherwise null."""
        return F.when(self._stored_type() == "BOOLEAN", self._as("boolean"))

    def members(self) -> Column:
        """Return an array's elements as variants, or null if the value is not an array."""
        return self._as("array<variant>")

    def entries(self) -> Column:
        """Return an object as a map from key to variant, or null if the value is not an object."""
        return self._as("map<string,variant>")

    def kind(self) -> Column:
        """Return ``object``, ``array``, ``string``, ``number``, ``boolean`` or ``null``."""
        kinds = {
            "ARRAY": "array",
            "STRING": "string",
            "BOOLEAN": "boolean",
            "VOID": "null",
        }
        kind_by_type = F.map_from_arrays(
            F.lit(list(kinds)), F.lit(list(kinds.values()))
        )
        mapped_kind = F.try_element_at(
            kind_by_type, F.substring_index(self._stored_type(), "<", 1)
        )
        fallback_kind = F.when(~self.is_missing(), "number")
        return F.when(self.is_object(), "object").otherwise(
            F.coalesce(mapped_kind, fallback_kind)
        )

    def canonical(self) -> Column:
        """Serialize the value as JSON with sorted keys, no whitespace and normalized escapes."""
        return F.to_json(self._as("variant"))

    def typed(self, data_type: DataType) -> Column:
        """Convert the value to ``data_type``. Only fields that don't match it become null."""
        if isinstance(data_type, StructType):
            fields = [self[f.name].typed(f.dataType).alias(f.name) for f in data_type]
            return F.when(self.is_object(), F.struct(*fields))
        if data_type == TIMESTAMP:
            return parse_iso_timestamp(self.text())
        return {TEXT: self.text, LONG: self.integer, BOOLEAN: self.boolean}[data_type]()
