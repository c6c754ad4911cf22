"""A many-to-one join that handles skewed join keys by broadcasting or salting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.sizing import fits_broadcast

_SALT = "_salt"


def lookup(
    df: DataFrame, table: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to a lookup `table` with one or a few rows per key; `how` is left or inner.

    The table is broadcast if it fits the session's broadcast threshold. Otherwise each row of `df`
    is salted with a hash of its content, and lookup rows are replicated only for the salts that
    occur with their key. Rare keys cost nothing extra, while a hot key is spread across all tasks.

    Both sides should be read from storage (see `materialize`): the size check relies on file
    sizes, and the salted join reads `df` twice.
    """
    if fits_broadcast(table):
        return df.join(F.broadcast(table), list(join_keys), how)
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn(_SALT, F.pmod(F.xxhash64("*"), F.lit(num_salts)))
    replicated = (
        salted.select(*join_keys, _SALT).distinct().join(table, list(join_keys))
    )
    return salted.join(replicated, [*join_keys, _SALT], how).drop(_SALT)
