"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Sequence
from functools import wraps
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.session import session_settings
from landfall.sizing import is_small, task_count
from landfall.storage import Scratch

# Shuffle files are no longer needed once a result is materialized.
_CHECKPOINT_CONF = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

# Target amount of compressed text per task.
_TASK_BYTES = 512 << 10

_MAX_HOT_KEYS = 100_000
_MIN_ROWS_PER_SALT = 1_000


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and write it to shared storage, so it survives executor loss."""
    with session_settings(df.sparkSession, _CHECKPOINT_CONF):
        return Scratch(df.sparkSession, "corpus").hold(df)


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, int]:
    """Materialize `df` and compute a count or sum in the same job (zero for empty input)."""
    with session_settings(df.sparkSession, _CHECKPOINT_CONF):
        materialized_df, metrics = Scratch(df.sparkSession, "corpus").hold_measuring(
            df, measure=metric
        )
    return materialized_df, metrics["measure"] or 0


def stored(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame operator to materialize its result and clean up intermediate data."""

    @wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        spark = df.sparkSession
        result_scratch = Scratch(spark, "corpus")
        with Scratch(spark, "steps").collecting(), session_settings(
            spark, _CHECKPOINT_CONF
        ):
            return result_scratch.hold(operator(df, *args, **kwargs))

    return wrapper


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Prepare a DataFrame of texts for processing in Python tasks.

    Repartitions only inputs so small that their scan would leave cores idle. Also limits Arrow
    batches to 8 MiB unless the session already sets a limit: batches are copied on both sides of
    every task, so Spark's default uses too much memory on small executors.
    """
    conf = df.sparkSession.conf
    conf.set(_ARROW_BATCH_BYTES, conf.get(_ARROW_BATCH_BYTES, "8m"))
    n_tasks = task_count(df, task_bytes=_TASK_BYTES) if is_small(df) else 1
    return df.repartition(n_tasks) if n_tasks > 1 else df


def one_per_id(df: DataFrame, key: str) -> DataFrame:
    """Drop null ids and deduplicate by `key`, keeping the row whose JSON sorts last.

    The uniqueness check reads only the id column. If ids are unique, the rows are not shuffled.
    """
    non_null_df = df.filter(F.col(key).isNotNull())
    if non_null_df.groupBy(key).count().filter("count > 1").isEmpty():
        return non_null_df
    packed_df = non_null_df.select(key, F.struct("*").alias("row"))
    deduplicated_df = packed_df.groupBy(key).agg(
        F.max_by("row", F.to_json("row")).alias("row")
    )
    # Parquet rejects duplicate column names, which can occur after a join.
    temp_names = (f"column_{i}" for i in range(len(df.columns)))
    return materialize(deduplicated_df.select("row.*").toDF(*temp_names)).toDF(
        *df.columns
    )


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select doc_id and sanitized text, prepared for parallel processing."""
    return ensure_parallelism(docs).select(
        F.col("doc_id").cast("bigint"), sanitize_text().alias("text")
    )


def ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def hash_bucket(n_buckets: int | Column, *keys: Column | str) -> Column:
    """Hash `keys` to a deterministic bucket in [0, n_buckets)."""
    return F.pmod(F.xxhash64(*keys), F.lit(n_buckets))


def deterministic_uniform(*keys: Column | str) -> Column:
    """Hash `keys` to a pseudorandom value in [0, 1) that is stable across retries."""
    return hash_bucket(1 << 53, *keys) / float(1 << 53)


def required_group_count(total_size: int, group_size: int) -> int:
    """Return `total_size / group_size` rounded up, with a minimum of one."""
    return max(1, -(-total_size // group_size))


def partition_groups_round_robin(
    df: DataFrame, column_name: str, group_id: Column, n_groups: int = 1 << 31
) -> DataFrame:
    """Add `group_id` (below `n_groups`) as `column_name` and partition the groups round-robin.

    Hash partitioning would give some tasks twice the average load, and Spark would coalesce
    partitions that are small but expensive to process.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_tasks = min(
        n_groups, max(shuffle_partitions, spark.sparkContext.defaultParallelism)
    )
    return df.withColumn(column_name, group_id.cast("int")).repartitionById(
        n_tasks, column_name
    )


def salted_join(
    df: DataFrame,
    table: DataFrame,
    join_key: str,
    total_uses: int,
    salt_from: Sequence[str],
) -> DataFrame:
    """Inner join `df` to a materialized `table` whose `uses` column counts `df` rows per key.

    Hot keys are salted in proportion to their frequency; other keys add no overhead. `total_uses`
    is the sum of `uses`, which ensures that fewer than `_MAX_HOT_KEYS` keys are broadcast.
    """
    rows_per_salt = max(
        _MIN_ROWS_PER_SALT, required_group_count(total_uses, _MAX_HOT_KEYS)
    )
    n_salts = F.ceil(F.col("uses") / rows_per_salt)
    hot_keys_df = table.filter(F.col("uses") > rows_per_salt).select(
        join_key, n_salts.alias("salts")
    )
    salted_df = df.join(F.broadcast(hot_keys_df), join_key, "left").withColumn(
        "salt", hash_bucket(F.coalesce("salts", F.lit(1)), *salt_from)
    )
    replicated_df = table.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_df, [join_key, "salt"]).drop("salt", "salts")
