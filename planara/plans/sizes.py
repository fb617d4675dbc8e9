"""SQL expressions that estimate in-memory row size, so a table can be measured before it is broadcast."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from planara.functions.literals import Sql

# Every value takes one slot. Variable-length values add their contents, plus a slot for padding or a header.
_SLOT_BYTES = 8


def row_bytes(schema: StructType) -> Sql:
    """Return a SQL expression for an upper bound on each row's size in bytes."""
    return str(_struct_bytes("", schema))


def _struct_bytes(prefix: str, schema: StructType) -> Sql | int:
    """Return a struct's size as a SQL expression, or as an int if all fields are fixed-width."""
    field_sizes = [
        _value_bytes(f"{prefix}`{field.name}`", field.dataType) for field in schema
    ]
    fixed_size = 2 * _SLOT_BYTES + sum(
        size for size in field_sizes if isinstance(size, int)
    )
    variable_sizes = [size for size in field_sizes if not isinstance(size, int)]
    return (
        " + ".join([str(fixed_size), *variable_sizes]) if variable_sizes else fixed_size
    )


def _value_bytes(value: Sql, data_type: DataType) -> Sql | int:
    if isinstance(data_type, (StringType, BinaryType)):
        return f"{2 * _SLOT_BYTES}L + coalesce(octet_length({value}), 0)"
    if isinstance(data_type, StructType):
        return _struct_bytes(f"{value}.", data_type)
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return _value_bytes(f"map_entries({value})", ArrayType(entry_type))
    if isinstance(data_type, ArrayType):
        element_size = _value_bytes("_item", data_type.elementType)
        # Add one byte per element for its null flag.
        fixed_total = f"({element_size} + 1L) * array_size({value})"
        variable_total = (
            f"aggregate({value}, 0L, (_bytes, _item) -> _bytes + {element_size} + 1)"
        )
        return f"{3 * _SLOT_BYTES}L + coalesce({fixed_total if isinstance(element_size, int) else variable_total}, 0)"
    return _SLOT_BYTES
