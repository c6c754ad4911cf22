"""Quarantine (dead-letter) tables that keep unprocessable messages and their bytes for replay."""

from pyspark.sql.types import StructType

CHANGE_QUARANTINE = "cdc_quarantine"
WEB_QUARANTINE = "web_quarantine"

QUARANTINE_SCHEMA = (
    StructType()
    .add("hub_partition", "long")
    .add("sequence_number", "long")
    .add("byte_offset", "string")
    .add("enqueued_time_utc", "string")
    .add("capture_path", "string")
    .add("body", "binary")
    .add("reason", "string")
)
QUARANTINE_COLUMNS = tuple(QUARANTINE_SCHEMA.names)

# Columns needed to triage a quarantined message; the rest are only used for replay.
TRIAGE_COLUMNS = ("hub_partition", "sequence_number", "capture_path", "body", "reason")
