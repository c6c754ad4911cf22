"""Fixed-size sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers: 16 KB per sketch and a standard error of 0.8 percent.
_PRECISION = 14


def distinct_sketch(text: Column) -> Column:
    """Aggregate non-null strings into a mergeable HyperLogLog sketch."""
    # Hash first, because the sketch would otherwise ignore empty strings.
    return F.hll_sketch_agg(F.when(text.isNotNull(), F.xxhash64(text)), _PRECISION)
