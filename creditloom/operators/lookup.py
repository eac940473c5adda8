"""Join a large DataFrame with possibly skewed join keys to a lookup table with unique keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from creditloom.session import get_shuffle_partitions
from creditloom.sources.scratch import cached, checkpoint

# A lookup table of a few narrow columns takes under 100 MB at this size.
MAX_BROADCAST_ROWS = 1_000_000

_SAMPLE_FRACTION = 0.01
_SLOTS_PER_TASK = 32
_MAX_SLOTS = 500_000


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    *,
    table_rows: int,
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which is known to hold at most ``table_rows`` rows.

    Uses a broadcast join for a small lookup table and ``salted_join`` otherwise.
    """
    if table_rows <= MAX_BROADCAST_ROWS:
        return df.join(broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, spread_by=spread_by, how=how)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: Column | str,
    how: str = "left",
    strategy: str = "merge",
) -> DataFrame:
    """Perform a ``left`` or ``inner`` shuffle join, salting the hot keys.

    A hot key's rows are hashed into salt buckets by ``spread_by``, a column that varies within a
    key, and its lookup row is replicated for each bucket. The sample that detects hot keys affects
    only partitioning, never the result. ``strategy`` is the hint ``merge`` or ``shuffle_hash``.
    """
    # Identify hot keys by their hash, which is compact and also works for null keys.
    key_hash = xxhash64(*(col(key).cast(df.schema[key].dataType) for key in keys))
    hot_keys = broadcast(_find_hot_keys(df.select(key_hash.alias("_key"))))
    num_salts = coalesce("_ways", lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        joined = side.withColumn("_key", key_hash).join(hot_keys, "_key", "left")
        return joined.withColumn("_salt", salt).drop("_key", "_ways")

    salted_df = add_salt(df, pmod(F.hash(spread_by), num_salts))
    replicated_df = add_salt(lookup_df, explode(sequence(lit(0), num_salts - 1)))
    return salted_df.join(replicated_df.hint(strategy), [*keys, "_salt"], how).drop(
        "_salt"
    )


def _find_hot_keys(hashes: DataFrame) -> DataFrame:
    """Return the keys that need more than one shuffle slot, with their salt count as ``_ways``.

    There are fewer hot keys than slots, so the result can always be broadcast.
    """
    num_slots = min(
        _SLOTS_PER_TASK * get_shuffle_partitions(hashes.sparkSession), _MAX_SLOTS
    )
    with cached(
        hashes.sample(_SAMPLE_FRACTION, seed=0).groupBy("_key").count()
    ) as key_counts:
        (sample_size,) = key_counts.agg(F.sum("count")).first()
        num_salts = ceil(col("count") * num_slots / (sample_size or 1)).alias("_ways")
        return checkpoint(key_counts.select("_key", num_salts).filter("_ways > 1"))
