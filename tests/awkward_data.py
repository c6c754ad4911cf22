"""Generate a small synthetic dataset with a high proportion of edge cases.

Low-cardinality keys and timestamps cause frequent ties, and one policy and one visitor account
for a third of the rows. Some timestamps, paths and message bodies are deliberately malformed.
"""

import json
import random
import shutil
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from landfall.dataset import CHANGE_HUB, MEMBER, POLICY, PROVIDER, TABLES, WEB_HUB
from landfall.functions.cells import NOT_IN_SOURCE
from tests.building import make_change, format_enqueue_time

_MISSING = object()
_HOURS = [
    datetime.fromisoformat(text)
    for text in (
        "2023-12-31 23",
        "2024-01-29 00",
        "2024-01-29 03",
        "2024-01-29 04",
        "2024-01-30 10",
        "2024-01-30 15",
        "2024-01-31 00",
        "2024-01-31 10",
        "2024-01-31 11",
        "2024-02-01 00",
        "2024-02-01 10",
        "2024-02-02 00",
        "2024-02-03 05",
    )
]
_MALFORMED_BODIES = [
    None,
    b"",
    b"null",
    b"[{}]",
    b'{"a": ',
    b'{"a": "\xff"}',
    b"{} {}",
    b"{'a': 1}",
    b"{}",
]
_INVALID_ENVELOPES = [
    '{"message": 7}',
    '{"message": {"data": [], "headers": {"operation": "INSERT"}}}',
    '{"message": {"data": "{\\"schema_table\\": \\"a\\"}", "headers": {"operation": "X"}}}',
    '{"message": {"data": {"schema_table": "core.policy"}, "headers": "none"}}',
    '{"message": {"data": {"schema_table": 5}, "headers": {"operation": true}}}',
]
_EMPTY_LIKE_VALUES = [
    _MISSING,
    None,
    "",
    0,
    0.0,
    False,
    [],
    {},
    "0",
    "false",
    "[]",
    " ",
    "NV",
    [0],
]


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self._random = random.Random(seed)

    def pick(self, *values):
        return self._random.choice(values)

    def mostly(self, default, *edge_cases):
        return default if self._random.random() < 0.85 else self.pick(*edge_cases)

    def time(self) -> datetime:
        return self.pick(*_HOURS) + timedelta(
            seconds=self.pick(0, 0, 1, 600, 1800, 1801, 3599)
        )

    def key(self, cardinality: int = 25):
        value = (
            1 if self._random.random() < 1 / 3 else self._random.randrange(cardinality)
        )
        return self.mostly(value, str(value), str(value), None, _MISSING, NOT_IN_SOURCE)

    def date(self):
        valid_date = self.pick("2024-01-05", "2024-01-05", "2024-02-29", "2023-11-30")
        return self.mostly(
            valid_date,
            None,
            _MISSING,
            "2023-02-29",
            "5/1/2024",
            19750,
            "19750",
            19750.0,
        )

    def amount(self):
        return self.mostly(
            self.pick(10, 17.125, -0.005, 2.0), "1,204.00", "7.5", None, 1e10, " 1"
        )

    def row(self, table: str) -> dict:
        text_value = self.mostly(
            self.pick("A", "B"), None, _MISSING, "", 'say "é"\\', "a"
        )
        columns = {
            "core.policy": {
                "POLICY_ID": self.key(),
                "PRODUCT_CODE": text_value,
                "POLICY_STATUS": self.mostly("ACTIVE", "LAPSED", None),
                "PREMIUM": self.mostly(10, self.amount()),
                "START_DATE": self.date(),
                "IN_ARREARS": self.mostly(False, True, "true"),
                "PREVIOUS_POLICY_ID": self.mostly(self._random.randrange(28), None),
                "DISCOUNT_PCT": self.mostly(_MISSING, 2.5, None),
            },
            "core.member": {
                "MEMBER_ID": self.key(),
                "POLICY_ID": self.key(30),
                "MEMBER_HASH": self.mostly(
                    f"m{self._random.randrange(12)}", None, _MISSING, "NV"
                ),
                "BIRTH_DATE": self.date(),
                "HOME_ADDRESS": self.pick({"z": 'a "b" c', "a": [1.5, None]}, [], None),
            },
            "claims.claim": {
                "CLAIM_ID": self.key(),
                "POLICY_ID": self.key(30),
                "PROVIDER_ID": self.mostly(7, "x", -3, 10**18, 1.0),
                "SERVICE_DATE": self.date(),
                "AMOUNT": self.amount(),
            },
            "billing.payment": {
                "PAYMENT_ID": self.key(),
                "POLICY_ID": self.key(30),
                "AMOUNT": self.amount(),
            },
            "legacy.receipt": {
                "RCPT_NO": self.key(40),
                "POL_NO": self.key(30),
                "RCPT_DAY": self.pick(19750, "19750", 19750.0, 19751, True, None),
                "RCPT_AMT": self.amount(),
            },
            "ref.provider": {"PROVIDER_ID": self.key(8), "PROVIDER_NAME": text_value},
        }.get(
            table,
            {"CONTACT_ID": self.key(), "CONTACT_DATE": self.date(), "": text_value},
        )
        return {name: value for name, value in columns.items() if value is not _MISSING}

    def headers(self) -> dict:
        commit_time = self.time() + timedelta(milliseconds=self.pick(0, 0, 1, -1))
        return {
            "changeSequence": self.mostly(
                f"{self._random.randrange(600):035}", "", None
            ),
            "timestamp": self.mostly(
                commit_time.isoformat(timespec="milliseconds"), "", None, "now"
            ),
            "transactionId": self.mostly(
                f"t{self.pick(1, self.pick(*range(99)))}", "", None
            ),
        }

    def change_body(self) -> bytes | None:
        table = self.pick(
            *["core.policy"] * 6,
            *["core.member", "claims.claim"] * 2,
            *("billing.payment", "legacy.receipt", "ref.provider"),
            self.pick("crm.contact", "stage.rate~old", "core.policy ", ""),
        )
        allow_refresh = (
            table in ("ref.provider", "legacy.receipt") or self._random.random() < 0.01
        )
        operation = self.mostly(
            self.pick(
                "INSERT", "UPDATE", "UPDATE", "REFRESH" if allow_refresh else "INSERT"
            ),
            *("DELETE", "DELETE", "DELETE", "update", "MERGE", None),
        )
        before_image = self.mostly(self.row(table), None, "{}", [])
        table_variant = self.mostly(table, table.upper())
        payload = make_change(
            table_variant, operation, self.row(table), before_image, **self.headers()
        )
        payload = self.mostly(
            payload,
            payload.replace(
                '"data": {', '"data": {"RCPT_DAY": 1, "AMOUNT": 2, "schema_table": 3, '
            ),
            payload.replace("core.", "cor\\" + "u0065."),
            f"\n {payload}\t",
            self.pick(*_INVALID_ENVELOPES),
        )
        return payload.encode()

    def web_body(self) -> bytes | None:
        visitor_id = self.key(40)
        base_fields = {
            "ut.visitor_id": (
                f"v{visitor_id}" if isinstance(visitor_id, int) else visitor_id
            ),
            "ut.session_id": self.pick("s1", "s2"),
            "ut.event": self.pick("view", "view", "link"),
            "page_type": self.pick("home", "product", "quote", "join", "confirm"),
            "page_name": self.pick(*"abcdefghijkl", " A", "É", "é\t"),
            "dom.pathname": self.pick("/", "/a", "/b", "(exit)"),
            "dom.query_string": self.pick(
                "", "cmp=a", "x=1&cmp=b&cmp=c", "cmp=&cmp=d", "xcmp=e"
            ),
            "channel": self.pick("direct", "mail"),
            "logged_in_state": self.pick(True, False, False, False, False, "true"),
            "member_id_hash": self.pick(
                *[_MISSING] * 9, f"m{self._random.randrange(60)}"
            ),
            "cover_type": self.pick("hospital", "extras"),
            "cover_code": self.pick("H1", "H2", 3),
            "ab.test": {"b": [1, "x y"], "a": None},
            "Page_Name": 2.50,
        }
        values = {
            key: self.mostly(value, *_EMPTY_LIKE_VALUES)
            for key, value in base_fields.items()
        }
        event = {key: value for key, value in values.items() if value is not _MISSING}
        typed_fields = {
            "suffix_id": 7,
            "pre_start": True,
            "dom.title": [1],
            "dom.hash": {"a": 1},
        }
        payload = json.dumps(
            {**event, **typed_fields, "dom.viewport_width": self.mostly(800, 8.5)}
        )
        duplicate_key_payloads = (
            '{"channel": 0, ' + payload[1:],
            payload[:-1] + ', "channel": 0}',
        )
        return self.mostly(payload, *duplicate_key_payloads).encode()

    def capture_rows(self, hub, make_body, num_messages: int) -> list[dict]:
        rows, sequence_numbers = [], [60, -70, 4000]
        for _ in range(num_messages):
            partition = self.pick(0, 0, 1, 2)
            enqueued_at = self.time()
            sequence_numbers[partition] += self.mostly(1, 1, 2, 64, 200)
            folder = f"{self.mostly(enqueued_at, self.time()):%Y/%m/%d/%H}/{self.mostly('00', '00', '61')}"
            body = self.mostly(
                make_body(),
                self.pick(*_MALFORMED_BODIES),
                rows and rows[-1]["body"] or None,
            )
            row = {
                "sequence_number": sequence_numbers[partition],
                "hub_partition": partition,
                "byte_offset": str(sequence_numbers[partition] * 8),
                "enqueued_time_utc": self.mostly(
                    *[format_enqueue_time(enqueued_at)] * 3, "2/30/2024 1:00:00 AM"
                ),
                "message_key": self.mostly(
                    f"k{self.pick(1, self._random.randrange(500))}", None
                ),
                "capture_path": f"{hub.namespace}/{hub.entity}/{partition}/{folder}/07",
                "body": body,
            }
            rows += [row] * self.mostly(1, 2, 3)
        self._random.shuffle(rows)
        return rows

    def image_rows(self, feed, column_names: list[str], num_records: int) -> list[dict]:
        rows = []
        for index in range(num_records):
            source_row, headers = self.row(feed.source_table), self.headers()
            values = [source_row.get(name, NOT_IN_SOURCE) for name in feed.columns]
            string_values = [
                v if v is None or isinstance(v, str) else json.dumps(v) for v in values
            ]
            audit_values = [self.mostly("false", "true", "TRUE"), str(index), "0"]
            audit_values += [
                format_enqueue_time(self.time()),
                "UPDATE",
                headers["changeSequence"],
            ]
            audit_values += [headers["timestamp"], None, None]
            rows += [
                dict(zip(column_names, string_values + audit_values))
            ] * self.mostly(1, 2)
        return rows


def write_edge_case_data(
    folder: Path, template_dir: Path, num_messages: int = 1500, seed: int = 7
) -> Path:
    """Write the dataset to `folder`, using the schemas and config tables in `template_dir`."""
    generator = _EdgeCaseGenerator(seed)
    schemas = {
        table: pq.read_schema(template_dir / f"{table}.parquet") for table in TABLES
    }
    rows_by_table = {
        "cdc_capture": generator.capture_rows(
            CHANGE_HUB, generator.change_body, num_messages
        ),
        "web_capture": generator.capture_rows(
            WEB_HUB, generator.web_body, num_messages
        ),
    }
    for feed in (POLICY, MEMBER, PROVIDER):
        column_names = schemas[feed.target_table].names
        rows_by_table[feed.target_table] = generator.image_rows(
            feed, column_names, num_messages // 30
        )
    for table, schema in schemas.items():
        path = folder / f"{table}.parquet"
        if table in rows_by_table:
            pq.write_table(pa.Table.from_pylist(rows_by_table[table], schema), path)
        else:
            shutil.copyfile(template_dir / path.name, path)
    return folder
