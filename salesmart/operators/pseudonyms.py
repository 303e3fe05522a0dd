"""Stand-ins for customer numbers that only the holder of a secret can trace back.

Whole numbers below 2**53, those a double can hold, are mapped one to one onto
themselves by a Feistel network: the number's two halves take turns at being
mixed with a keyed hash of the other.  No table of customers is needed, and
numbers that land later do not change earlier stand-ins.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOW_BITS, HIGH_BITS = 27, 26
ROUNDS = 10


def stand_in(number: Column, secret: str) -> Column:
    """The stand-in of a whole number from 0 to 2**53 - 1 under ``secret``."""
    key = sha256(secret.encode()).hexdigest()
    # One expression for each half, as arrays, so that a round's hash is worked out once.
    halves = F.array(F.shiftright(number, LOW_BITS), number.bitwiseAND((1 << LOW_BITS) - 1))

    def mix(state: Column, turn: Column) -> Column:
        """Mix the first half with the second and let them change places."""
        hashed = F.sha2(F.concat_ws(":", F.lit(key), turn.cast("string"), state[1].cast("string")), 256)
        bits = F.conv(F.substring(hashed, 1, 8), 16, 10).cast("long")
        mask = F.when(turn % 2 == 0, (1 << HIGH_BITS) - 1).otherwise((1 << LOW_BITS) - 1)
        return F.array(state[1], state[0].bitwiseXOR(bits.bitwiseAND(mask)))

    turns = F.array(*(F.lit(k) for k in range(ROUNDS)))
    return F.aggregate(turns, halves, mix, lambda s: F.shiftleft(s[0], LOW_BITS).bitwiseOR(s[1]))


def pseudonymised(lines: DataFrame, secret: str, column: str = "customer_id") -> DataFrame:
    """``lines`` with stand-ins in ``column``; NULL and NaN stay.

    Raises ValueError if another value is no whole number from 0 to 2**53 - 1.
    """
    value = F.col(column)
    known = value.isNotNull() & ~F.isnan(value)
    if lines.where(known & ~((value >= 0) & (value < float(1 << 53)) & (value == F.floor(value)))).limit(1).count():
        raise ValueError(f"{column} holds values that are no whole numbers from 0 to 2**53 - 1")
    return lines.withColumn(column, F.when(known, stand_in(F.when(known, value).cast("long"), secret).cast("double")).otherwise(value))
