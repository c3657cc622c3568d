"""A Spark SQL Bloom filter over a table's join keys, used to identify rows that can't match."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bitmap_construct_agg, broadcast, explode, expr

from formbook.runtime import broadcast_bytes, checkpointed

# Spark's bitmap aggregate holds 2**15 bits, so one 64-bit hash gives four bit positions in a block.
_BIT_INDEX_WIDTH = 15
_BLOCK_BITS = 2**_BIT_INDEX_WIDTH
_NUM_HASHES = 64 // _BIT_INDEX_WIDTH
# These sizes give false positive rates of about 1 in 400 and 1 in 3, respectively.
_TARGET_BITS_PER_KEY = 16
_MIN_BITS_PER_KEY = 3


class KeyBloomFilter:
    """A Bloom filter over a table's keys that splits rows into possible matches and non-matches.

    ``key_hash`` is a bigint SQL expression valid on both the table and the probed rows. The filter
    never exceeds the broadcast limit, so probing it requires no shuffle.
    """

    def __init__(self, table: DataFrame, key_hash: str, num_keys: int):
        target_blocks = ceil(num_keys * _TARGET_BITS_PER_KEY / _BLOCK_BITS)
        num_blocks = max(min(target_blocks, _max_blocks(table.sparkSession)), 1)
        self._block = f"pmod({key_hash}, {num_blocks})"
        self._places = [
            f"(shiftright(xxhash64({key_hash}), {n * _BIT_INDEX_WIDTH}) & {_BLOCK_BITS - 1})"
            for n in range(_NUM_HASHES)
        ]
        positions = f"array({', '.join(self._places)}) AS places"
        # A key is far smaller than a block, so the keys are shuffled rather than partial blocks.
        keys = (
            table.selectExpr(f"{self._block} AS _block", positions)
            .distinct()
            .repartition("_block")
        )
        bits = keys.select("_block", explode("places").alias("place")).groupBy("_block")
        self._blocks = checkpointed(
            bits.agg(bitmap_construct_agg("place").alias("_bits"))
        )

    @staticmethod
    def capacity(spark: SparkSession) -> int:
        """Return the maximum key count for which a filter within the broadcast limit is useful."""
        return _max_blocks(spark) * _BLOCK_BITS // _MIN_BITS_PER_KEY

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows that might match and rows that definitely don't."""
        all_bits_set = " AND ".join(map(_is_bit_set, self._places))
        joined = df.join(
            broadcast(self._blocks), expr(f"{self._block} = _block"), "left"
        )
        might_match = expr(f"_bits IS NOT NULL AND {all_bits_set}")
        return tuple(
            joined.filter(cond).drop("_block", "_bits")
            for cond in (might_match, ~might_match)
        )


def _max_blocks(spark: SparkSession) -> int:
    return 8 * broadcast_bytes(spark) // _BLOCK_BITS


def _is_bit_set(place: str) -> str:
    byte = f"int(conv(hex(substring(_bits, int({place} DIV 8) + 1, 1)), 16, 10))"
    return f"getbit({byte}, int({place} % 8)) = 1"
