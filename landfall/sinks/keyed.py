"""Tables with one row per key, maintained by upserts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landfall.sinks.warehouse import Warehouse
from landfall.storage import materialize

_BUCKET = "key_bucket"
_BUCKET_COUNT = "landfall.bucket_count"


class UpsertTable:
    """Merge-on-read table that keeps the row with the highest `order` values for each key.

    `keys` and `order` are DDL strings. Merging takes the maximum, so duplicate and out-of-order
    changes are safe.

    A merge only appends to `<name>_recent`, where it is immediately visible to readers. Pending
    changes are flushed to the base table once they reach a set fraction of its size, so the
    amortized cost of a merge is proportional to its input. The base table is hash-bucketed on
    `bucket_by` (default: all keys), and the bucket count doubles as it grows. Since `bucket_by`
    may be heavily skewed, buckets with more than `task_rows` rows are written by multiple tasks.
    """

    bucket_bytes = 128 << 20
    task_rows = 250_000
    flush_bytes = 64 << 20
    flush_share = 0.25
    # Open cost added to the size of each pending file, since every reader has to open it.
    file_bytes = 256 << 10

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        keys: str,
        order: str,
        bucket_by: Sequence[str] = (),
    ):
        self._warehouse = warehouse
        self._name = name
        self._recent = f"{name}_recent"
        self._keys, self._order = (
            StructType.fromDDL(ddl).names for ddl in (keys, order)
        )
        self._bucket_by = list(bucket_by or self._keys)
        warehouse.create(
            name, StructType.fromDDL(f"{keys}, {order}, {_BUCKET} int"), [_BUCKET]
        )
        warehouse.create(self._recent, StructType.fromDDL(f"{keys}, {order}"))

    def read(self) -> DataFrame:
        base_df = self._settled().drop(_BUCKET)
        pending_df = self._warehouse.read(self._recent)
        return (
            self._greatest(base_df.unionByName(pending_df))
            if pending_df.inputFiles()
            else base_df
        )

    def rows_for(self, lookup_df: DataFrame, having: Column | None = None) -> DataFrame:
        """Return the rows matching `lookup_df` on `bucket_by`, pruning all other buckets.

        `lookup_df` should be materialized. If `having`, a predicate on the key columns, is given,
        include only the `bucket_by` values for which at least one table row satisfies it.
        """
        keys_df = lookup_df.select(*self._bucket_by).distinct()
        num_buckets = self._bucket_count()
        base_df = (
            self._settled().filter(self._touched_by(keys_df, num_buckets)).drop(_BUCKET)
        )
        combined_df = base_df.unionByName(self._warehouse.read(self._recent))
        if having is not None:
            matching_keys_df = (
                combined_df.filter(having).select(*self._bucket_by).distinct()
            )
            # Materialize so Spark can broadcast a small key set, or else split skewed partitions.
            keys_df = materialize(matching_keys_df.join(keys_df, self._bucket_by))
        return self._greatest(combined_df.join(keys_df, self._bucket_by, "semi"))

    def merge(self, *changes: DataFrame) -> None:
        """Upsert each DataFrame of changes in order."""
        for changes_df in changes:
            self._warehouse.append_by_name(self._recent, self._greatest(changes_df))
            num_files = len(self._warehouse.read(self._recent).inputFiles())
            pending_bytes = (
                self._warehouse.stored_bytes(self._recent) + num_files * self.file_bytes
            )
            if pending_bytes < self.flush_bytes:
                continue
            if pending_bytes >= self.flush_share * self._warehouse.stored_bytes(
                self._name
            ):
                self.flush()

    def flush(self) -> None:
        """Compact pending changes into the base table. Safe to retry if any step fails."""
        warehouse = self._warehouse
        pending_df = self._warehouse.read(self._recent)
        total_bytes = warehouse.stored_bytes(self._name) + warehouse.stored_bytes(
            self._recent
        )
        old_num_buckets = self._bucket_count()
        base_df = self._settled()
        num_buckets = max(
            old_num_buckets, 1 << (total_bytes // self.bucket_bytes).bit_length()
        )
        if num_buckets == old_num_buckets:
            base_df = base_df.filter(self._touched_by(pending_df, num_buckets))
        combined_df = base_df.drop(_BUCKET).unionByName(pending_df)
        bucketed_df = combined_df.withColumn(_BUCKET, self._bucket(num_buckets))
        repartitioned_df = self._in_tasks(bucketed_df, num_buckets)
        warehouse.replace_partitions(
            self._name, self._greatest(repartitioned_df, _BUCKET)
        )
        warehouse.set_properties(self._name, {_BUCKET_COUNT: str(num_buckets)})
        stale_buckets = [
            p for p in warehouse.partitions(self._name) if int(p[_BUCKET]) < num_buckets
        ]
        warehouse.drop_partitions(self._name, stale_buckets)
        warehouse.truncate(self._recent)

    def _in_tasks(self, bucketed_df: DataFrame, num_buckets: int) -> DataFrame:
        """Repartition to one task per bucket, or by key range if any bucket exceeds `task_rows`."""
        counts_df = bucketed_df.groupBy(_BUCKET).count()
        num_splits = F.ceil(F.col("count") / self.task_rows)
        num_nonempty, num_tasks = counts_df.agg(
            F.count("*"), F.zeroifnull(F.sum(num_splits))
        ).first()
        if num_tasks == num_nonempty:
            return bucketed_df.repartitionById(num_buckets, _BUCKET)
        return bucketed_df.repartitionByRange(num_tasks, _BUCKET, *self._keys)

    def _bucket_count(self) -> int:
        return int(self._warehouse.properties(self._name).get(_BUCKET_COUNT, 1))

    def _bucket(self, num_buckets: int) -> Column:
        """Compute the bucket ID, offset by `num_buckets` so a split never overwrites its source."""
        return (
            num_buckets + F.pmod(F.xxhash64(*self._bucket_by), F.lit(num_buckets))
        ).cast("int")

    def _settled(self) -> DataFrame:
        num_buckets = self._bucket_count()
        df = self._warehouse.read(self._name)
        return df.filter(F.col(_BUCKET).between(num_buckets, 2 * num_buckets - 1))

    def _touched_by(self, df: DataFrame, num_buckets: int) -> Column:
        if num_buckets == 1:
            return F.lit(True)
        return F.col(_BUCKET).isin(
            df.agg(F.collect_set(self._bucket(num_buckets))).first()[0]
        )

    def _greatest(self, df: DataFrame, *extra_keys: str) -> DataFrame:
        max_row = F.max(F.struct(*self._order)).alias("row")
        deduplicated_df = df.groupBy(*extra_keys, *self._keys).agg(max_row)
        return deduplicated_df.select(*self._keys, "row.*", *extra_keys)
