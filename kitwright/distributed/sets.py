"""Sets stored as one row per member, so that no set has to fit in a single task."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def fingerprint(member_column: str) -> Column:
    """Aggregate already distinct members into a count and an order-independent 128-bit digest, ignoring nulls."""

    def digest(seed: int) -> Column:
        return F.zeroifnull(
            F.bit_xor(
                F.when(
                    F.isnotnull(member_column), F.xxhash64(F.lit(seed), member_column)
                )
            )
        )

    return F.struct(
        F.count(member_column).alias("size"),
        digest(1).alias("high"),
        digest(2).alias("low"),
    )
