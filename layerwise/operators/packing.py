"""Bit-packing of a record's small integers into one long, which halves the shuffle size.

Spark uses eight bytes for every column of a shuffled row. The contract defines the range of each
code and measure, so together they fit into one long. Packing is lossless: a record with an
out-of-range value stores its integers in an overflow struct instead. Equal records have equal
packed values, so the packed columns can be used as keys, and a sort compares that long first.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from layerwise.contract import Field
from layerwise.functions.sql import any_of, isolate_codegen, column_list, quoted

_BITS, _OVERFLOW = "_packed", "_overflow"
# Packed values are never negative, so they cannot collide with the sentinel.
_OUT_OF_RANGE_SENTINEL = "-1L"
_USABLE_BITS = 63

Key = Sequence[Field | str]


def get_key_names(key: Key) -> list[str]:
    """Return the column names in a key."""
    return [part.name if isinstance(part, Field) else part for part in key]


class _BitField(NamedTuple):
    """Bit layout of one column. Null is encoded as 0, and `low` to `high` as 1 and upwards."""

    name: str
    sql_type: str
    low: int
    high: int
    shift: int

    @property
    def width(self) -> int:
        return (self.high - self.low + 1).bit_length()

    @property
    def is_outside(self) -> str:
        return f"{quoted(self.name)} < {self.low} OR {quoted(self.name)} > {self.high}"

    @property
    def encoded(self) -> str:
        return f"coalesce(shiftleft({quoted(self.name)} - {self.low - 1}L, {self.shift}), 0L)"

    @property
    def decoded(self) -> str:
        code = f"(shiftright({_BITS}, {self.shift}) & {2**self.width - 1})"
        value = (
            f"CAST(IF({code} = 0, NULL, {code} + {self.low - 1}) AS {self.sql_type})"
        )
        return f"{value} AS {quoted(self.name)}"


class KeyPacker:
    """Packs the `key` of DataFrames with the schema of `rows`. Only fields with a range are packed."""

    def __init__(self, rows: DataFrame, key: Key):
        self._columns = get_key_names(key)
        self._slots, used_bits = [], 0
        for part in key:
            if isinstance(part, Field) and part.span:
                data_type = rows.schema[part.name].dataType
                slot = _BitField(
                    part.name, data_type.simpleString(), *part.span, shift=used_bits
                )
                if (
                    isinstance(data_type, IntegralType)
                    and used_bits + slot.width <= _USABLE_BITS
                ):
                    self._slots.append(slot)
                    used_bits += slot.width
        self._packed = [slot.name for slot in self._slots]

    @property
    def keys(self) -> list[str]:
        """The key column names after packing."""
        unchanged = [name for name in self._columns if name not in self._packed]
        return [_BITS, *unchanged, _OVERFLOW] if self._slots else unchanged

    def pack(self, rows: DataFrame) -> DataFrame:
        """Replace the original key columns with the packed `keys`."""
        if not self._slots:
            return rows
        out_of_range = any_of(slot.is_outside for slot in self._slots)
        packed_expr = f"IF({out_of_range}, {_OUT_OF_RANGE_SENTINEL}, {' | '.join(slot.encoded for slot in self._slots)})"
        return rows.selectExpr(
            "*", f"{isolate_codegen(packed_expr)} AS {_BITS}"
        ).selectExpr(
            f"* EXCEPT ({column_list(self._packed)})",
            f"IF({_BITS} = {_OUT_OF_RANGE_SENTINEL}, struct({column_list(self._packed)}), NULL) AS {_OVERFLOW}",
        )

    def unpack(self, packed: DataFrame) -> DataFrame:
        """Reverse `pack`, placing the key columns first. This step blocks predicate pushdown."""
        non_key_columns = [name for name in packed.columns if name not in self.keys]
        if self._slots:
            decoded = f"struct({', '.join(slot.decoded for slot in self._slots)})"
            packed = packed.selectExpr(
                "*", f"inline(array(coalesce({_OVERFLOW}, {decoded})))"
            )
        return packed.selectExpr(*map(quoted, [*self._columns, *non_key_columns]))
