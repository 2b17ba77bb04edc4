"""Lookup joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)
from pyspark.sql.types import NumericType

# Maximum number of 64-bit words in the `prefilter_by_keys` Bloom filter, so it can always be broadcast.
BITMAP_WORDS = 2**20


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
    condition: Column | None = None,
    split_hot_keys: bool = True,
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with few rows per key, on `keys` and an optional `condition`.

    Spark broadcasts the table if it is small enough, and otherwise splits skewed partitions across tasks. This
    skew join optimization applies only when both sides are shuffled for this join alone, so an upstream or
    downstream aggregation on the same keys disables it. Also joining on a hash of the first key prevents that.
    With `split_hot_keys=False`, input that is already partitioned by `keys` is not reshuffled.
    """
    key_aliases = {key: f"_table_{key}" for key in keys}
    first_key = col(key_aliases[keys[0]])
    dtype = df.select(keys[0]).schema[0].dataType
    # Cast numeric keys to the same type, because equal values of different widths hash differently.
    same_hash = F.hash(keys[0]) == F.hash(
        first_key.try_cast(dtype) if isinstance(dtype, NumericType) else first_key
    )
    predicates = [same_hash] if split_hot_keys else []
    for key, alias in key_aliases.items():
        predicates.append(
            col(key).eqNullSafe(col(alias)) if match_nulls else col(key) == col(alias)
        )
    if condition is not None:
        predicates.append(condition)
    return df.join(table.withColumnsRenamed(key_aliases), predicates, how).drop(
        *key_aliases.values()
    )


def prefilter_by_keys(
    df: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter `df` with a Bloom filter of the table's `keys`, without shuffling `df`. Matching is null-safe.

    Use this to shrink a large input before an exact join; matching rows are never dropped. Each key sets two bits
    in a fixed-size bitmap, so the false positive rate grows with the key count: about 3% at six million keys.
    """
    key_types = {field.name: field.dataType for field in df.select(*keys).schema}
    key_hash = xxhash64(*[col(key).try_cast(dtype) for key, dtype in key_types.items()])
    word_index = pmod(key_hash, lit(BITMAP_WORDS))
    one = lit(1).cast("long")
    bit_offsets = [
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (52, 58)
    ]
    first_bit, second_bit = (
        call_function("shiftleft", one, offset) for offset in bit_offsets
    )
    mask = first_bit.bitwiseOR(second_bit)
    bitmap = table.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    might_match = (word_index == col("_word")) & (
        mask.bitwiseAND(bitwise_not("_bits")) == 0
    )
    return df.join(broadcast(bitmap), might_match, "left_semi")


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all `columns` are non-null. Unlike `dropna`, this is pushed down to the Parquet scan."""
    return df.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def as_scalar_subquery(df: DataFrame) -> Column:
    """Wrap a DataFrame of at most one row as a struct scalar subquery, usable in other DataFrames without a join."""
    return df.select(struct(*df.columns)).scalar()
