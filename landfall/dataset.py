"""The insurance dataset used by the predefined queries: one folder of Parquet tables.

cdc_capture, web_capture       capture rows of the two hubs
feed_files                     active, proposed and draft feed files
target_columns                 column layout of the existing source-image tables
policy_, member_, provider_image   initial rows of three of those tables, predating the captures
web_columns                    lists of web event JSON keys
load_requests                  launch requests for the two jobs
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from landfall.concurrency import run_concurrently
from landfall.operators.changes import apply_changes, from_table_layout
from landfall.operators.logs import as_log
from landfall.plans.feeds import AUDIT_COLUMNS, Feed, Feeds
from landfall.plans.slices import Hub
from landfall.sinks.warehouse import Warehouse, build_string_schema
from landfall.sources.captures import CAPTURE_SCHEMA
from landfall.storage import Scratch

CHANGE_HUB = Hub("landing", "dbchanges")
WEB_HUB = Hub("landing", "webevents")

ACTIVE_FILE = "feeds_v1.json"
PROPOSED_FILE = "feeds_v2.json"

# Feeds for the three targets that have initial rows.
POLICY = Feed(
    "core.policy",
    "policy_image",
    (
        "POLICY_ID",
        "PRODUCT_CODE",
        "POLICY_STATUS",
        "COVER_TYPE",
        "PREMIUM",
        "START_DATE",
        "END_DATE",
        "IN_ARREARS",
        "PREVIOUS_POLICY_ID",
        "BROKER_CODE",
    ),
    business_date="START_DATE",
)
MEMBER = Feed(
    "core.member",
    "member_image",
    (
        "MEMBER_ID",
        "POLICY_ID",
        "MEMBER_HASH",
        "FULL_NAME",
        "BIRTH_DATE",
        "HOME_ADDRESS",
        "CONTACT_PREFS",
    ),
)
PROVIDER = Feed(
    "ref.provider",
    "provider_image",
    ("PROVIDER_ID", "PROVIDER_NAME", "SPECIALTY", "REGION_CODE", "IS_ACTIVE"),
)

CLAIM_TABLE = "claims.claim"
PAYMENT_TABLE = "billing.payment"
PAYMENT_TARGET = "payment_image"

INITIAL_ROW_SCHEMAS = {
    feed.target_table: build_string_schema(
        name.lower() for name in (*feed.columns, *AUDIT_COLUMNS)
    )
    for feed in (POLICY, MEMBER, PROVIDER)
}
_SCHEMAS = {
    "cdc_capture": CAPTURE_SCHEMA,
    "web_capture": CAPTURE_SCHEMA,
    "feed_files": "file_name string, file_text string",
    "target_columns": "target_table string, column_no bigint, target_column string",
    "web_columns": "entry_id bigint, list_name string, json_key string",
    "load_requests": (
        "request_id bigint, job_name string, slice_text string, slice_depth string, "
        "hub_namespace string, hub_entity string"
    ),
    **INITIAL_ROW_SCHEMAS,
}
TABLES = tuple(_SCHEMAS)


class Dataset:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = folder

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(_SCHEMAS[name]).parquet(
            f"{self._folder}/{name}.parquet"
        )

    @cached_property
    def cdc(self) -> DataFrame:
        return self.table("cdc_capture")

    @cached_property
    def web(self) -> DataFrame:
        return self.table("web_capture")

    @property
    def both_hubs(self) -> DataFrame:
        """The union of both capture tables, with a `hub` column identifying the source."""
        return self.cdc.withColumn("hub", F.lit("cdc")).unionByName(
            self.web.withColumn("hub", F.lit("web"))
        )

    def feed_file(self, name: str) -> DataFrame:
        return self.table("feed_files").filter(F.col("file_name") == name)

    def feed_folder(self) -> str:
        """Write every feed file, by name, to a new scratch folder and return the folder's path."""
        folder = Scratch(self.spark, "feeds")
        folder.create()
        for name, text in self.table("feed_files").toLocalIterator():
            folder.write(name, text or "")
        return folder.path

    def feeds(self, name: str = ACTIVE_FILE) -> Feeds:
        return Feeds.parse(self.feed_file(name).first().file_text)

    def key_list(self, name: str) -> DataFrame:
        return self.table("web_columns").filter(F.col("list_name") == name)

    def requests(self, job_name: str) -> Iterator[Row]:
        """Return a job's launch requests in launch order."""
        requests = self.table("load_requests").filter(F.col("job_name") == job_name)
        return requests.orderBy("request_id").toLocalIterator()

    def earlier_images(self, target: str) -> DataFrame:
        """Return the target's initial image rows, which predate the captures."""
        return from_table_layout(self.table(target), target)

    def log(self, feeds: Iterable[Feed]) -> DataFrame:
        """Return the full log of the feeds' targets: initial rows and all captured changes."""
        feeds = Feeds(feeds)
        initial_images = (
            self.earlier_images(name)
            for name in feeds.targets
            if name in INITIAL_ROW_SCHEMAS
        )
        return as_log(
            reduce(
                DataFrame.unionByName, initial_images, apply_changes(self.cdc, feeds)
            )
        )

    def target_layouts(self) -> dict[str, list[str]]:
        """Return the ordered column names of each existing source-image table."""
        layouts: dict[str, list[str]] = {}
        for target, _, column in sorted(self.table("target_columns").collect()):
            layouts.setdefault(target, []).append(column)
        return layouts

    def warehouse(
        self,
        only: Sequence[str] = (),
        earlier_rows: bool = True,
        partition_by: Sequence[str] = (),
    ) -> Warehouse:
        """Create a scratch copy of the source-image tables, so queries never modify the dataset."""
        warehouse = Warehouse.scratch(self.spark)
        layouts = self.target_layouts()

        def create_target(target: str) -> None:
            warehouse.create(
                target,
                build_string_schema([*layouts[target], *partition_by]),
                partition_by,
            )
            if earlier_rows and target in INITIAL_ROW_SCHEMAS:
                warehouse.append_by_position(target, self.table(target))

        run_concurrently(
            self.spark, [partial(create_target, target) for target in only or layouts]
        )
        return warehouse
