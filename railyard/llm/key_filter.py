"""Telling which rows can match a table of keys, without a shuffle of the rows.

The keys set bits in a table of fixed size, which every task gets. Rows whose bit is
not set match no key for certain. Only the others have to meet the keys in a join, so
long texts stay where they are. With very many keys most bits are set and most rows
take the join: slower, and just as right.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railyard.llm.storage import stored

#: At most BITS / 64 rows of 16 bytes are broadcast: 16 MB.
BITS = 1 << 26
_FLAG = "key_filter_match"


def flag_matches(rows: DataFrame, row_key: Column, keys: DataFrame, key: Column, flag: str) -> DataFrame:
    """``rows`` with the column ``flag``: false where ``row_key`` equals no ``key`` of ``keys``, else true or,
    rarely, true by chance. Both keys are hashes (bigint)."""
    slot = lambda k: F.pmod(k, F.lit(BITS))
    bits = stored(keys.select(slot(key).alias("slot")).groupBy(F.floor(F.col("slot") / 64).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 as int))")).alias("bits")), "key-bits")
    word, held = f"{flag}_word", f"{flag}_bits"
    bits = F.broadcast(bits.toDF(word, held))
    bit = F.coalesce(F.getbit(F.col(held), (slot(row_key) % 64).cast("int")) == 1, F.lit(False))
    return rows.join(bits, F.floor(slot(row_key) / 64) == F.col(word), "left").withColumn(flag, bit).drop(word, held)


def without_matches(rows: DataFrame, row_keys: dict[str, Column], keys: DataFrame) -> DataFrame:
    """``rows`` except those whose ``row_keys`` equal the columns of those names in a row of ``keys``, nulls included."""
    flagged = flag_matches(rows, F.xxhash64(*row_keys.values()), keys, F.xxhash64(*row_keys), _FLAG)
    possible = flagged.where(_FLAG).drop(_FLAG)
    return flagged.where(f"not {_FLAG}").drop(_FLAG).unionByName(join_keys(possible, row_keys, keys, "left_anti"))


def join_keys(rows: DataFrame, row_keys: dict[str, Column], keys: DataFrame, how: str) -> DataFrame:
    """Semi or anti join of ``rows`` with ``keys``, whatever columns ``rows`` has; null keys match."""
    named = keys.select(*[F.col(name).alias(f"{_FLAG}_{name}") for name in row_keys])
    same = F.lit(True)
    for name, value in row_keys.items():
        same = same & value.eqNullSafe(F.col(f"{_FLAG}_{name}"))
    return rows.join(named, same, how)
