"""Binary search over sorted arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_below(sorted_array: str, value: str, field: str) -> Column:
    """Count the structs whose `field` is less than `value` in an array sorted ascending by `field`.

    Uses binary search, so the cost is logarithmic in the array length. Returns null for a null array.
    """
    return F.expr(f"""aggregate(
                sequence(int(log2(array_size({sorted_array}) + 1)), 0),
                0,
                (below, bit) -> below + if(
                    get({sorted_array}, below + shiftleft(1, bit) - 1).{field} < {value}, shiftleft(1, bit), 0
                )
            )""")
