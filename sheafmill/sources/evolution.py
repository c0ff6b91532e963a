"""Schema evolution: add new columns on append and reject lossy type conversions."""

from pyspark.sql.types import (
    ArrayType,
    CharType,
    DataType,
    DecimalType,
    MapType,
    NullType,
    StringType,
    StructField,
    StructType,
    VarcharType,
)

_NUMERIC_TYPES = ("tinyint", "smallint", "int", "bigint", "float", "double")

# Maps each target type to the source types that can be cast to it losslessly.
_SAFE_UPCAST_SOURCES = {
    "smallint": _NUMERIC_TYPES[:1],
    "int": _NUMERIC_TYPES[:2],
    "bigint": _NUMERIC_TYPES[:3],
    "float": _NUMERIC_TYPES[:2],
    "double": (*_NUMERIC_TYPES[:3], "float"),
    "timestamp_ntz": ("date",),
    "string": (*_NUMERIC_TYPES, "boolean", "date"),
}
_INTEGER_PRECISION = {"tinyint": 3, "smallint": 5, "int": 10, "bigint": 19}
_STRING_TYPES = StringType | VarcharType | CharType


class LossyWriteError(ValueError):
    """Raised when an incoming type cannot be cast losslessly to the existing column type."""


def evolve_schema(
    existing: DataType, incoming: DataType, path: tuple[str, ...] = ()
) -> DataType:
    """Return `existing` extended with any new fields from `incoming`, including nested fields.

    Fields are matched by case-insensitive name. Existing fields keep their position and type so
    that older files stay readable. Raises `LossyWriteError` if that would require a lossy cast.
    """
    match existing, incoming:
        case StructType(), StructType():
            unmatched_fields = {field.name.lower(): field for field in incoming}
            target = []
            for field in existing:
                incoming_field = unmatched_fields.pop(field.name.lower(), field)
                data_type = evolve_schema(
                    field.dataType, incoming_field.dataType, (*path, field.name)
                )
                target.append(
                    StructField(field.name, data_type, metadata=field.metadata)
                )
            return StructType([*target, *unmatched_fields.values()]).toNullable()
        case ArrayType(), ArrayType():
            return ArrayType(
                evolve_schema(
                    existing.elementType, incoming.elementType, (*path, "element")
                )
            )
        case MapType(), MapType():
            key_type = evolve_schema(existing.keyType, incoming.keyType, (*path, "key"))
            return MapType(
                key_type,
                evolve_schema(existing.valueType, incoming.valueType, (*path, "value")),
            )
    if not _can_store_losslessly(existing, incoming):
        target = existing.simpleString()
        source = incoming.simpleString()
        raise LossyWriteError(
            f"Column {'.'.join(path)} is {target} and cannot hold every {source}"
        )
    return existing


def _can_store_losslessly(existing: DataType, incoming: DataType) -> bool:
    if existing == incoming or isinstance(incoming, NullType):
        return True
    if isinstance(existing, DecimalType):
        integer_digits = existing.precision - existing.scale
        if isinstance(incoming, DecimalType):
            return (
                existing.scale >= incoming.scale >= incoming.precision - integer_digits
            )
        return integer_digits >= _INTEGER_PRECISION.get(
            incoming.simpleString(), integer_digits + 1
        )
    if isinstance(existing, _STRING_TYPES) and isinstance(incoming, _STRING_TYPES):
        return True
    return incoming.simpleString() in _SAFE_UPCAST_SOURCES.get(
        existing.simpleString(), ()
    )
