"""Hash lookup and binary search expressions that avoid a linear scan over many constants."""

import zlib
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, crc32, get, lit, when

from creditloom.functions.literals import typed_literal


def index_of(keys: Sequence[str], value: Column) -> Column:
    """Return the 0-based index of ``value`` in distinct ``keys``, or null, using a hash table."""
    buckets = [{} for _ in range(len(keys) + 1)]
    for index, key in enumerate(keys):
        buckets[zlib.crc32(key.encode()) % len(buckets)][key] = index
    bucket_index = (crc32(value) % len(buckets)).cast("int")
    return get(typed_literal(buckets, "array<map<string, int>>"), bucket_index)[value]


def count_below(sorted_array: Column, value: Column, max_size: int) -> Column:
    """Count elements below ``value`` by binary search of a sorted array of up to ``max_size``."""
    strides = [lit(1 << bit) for bit in reversed(range(max(max_size, 1).bit_length()))]

    def advance(count: Column, stride: Column) -> Column:
        return when(
            get(sorted_array, count + stride - 1) < value, count + stride
        ).otherwise(count)

    return aggregate(array(*strides), lit(0), advance)
