"""Generate small synthetic test tables, including corrupted values and payloads.

Values are drawn from small ranges so that ties and edge cases are common: duplicate keys and rows,
frequent nulls, GPS tracks crossing midnight, a pole and the antimeridian, and IDs beyond 53 bits.
"""

import csv
import io
import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from waybill import schemas

MIDNIGHT = datetime(2025, 3, 3, tzinfo=UTC)
COURIERS = [
    "pool",
    "pool",
    "pool",
    "K1",
    "K2",
    "k1",
    " K1",
    "Kä",
    "K\U0001f6b2",
    "KＡ",
    None,
]
ORDER_IDS = [2**62 + number for number in range(60)] + list(range(-10, 50))
LOCATIONS = [
    (48.1, 11.5),
    (48.1, 11.5),
    (-0.0003, 179.9998),
    (89.9998, 20.0),
    (0.0, 0.0),
]
RAW_EVENT_STATUSES = [
    "picked_up",
    " Pickup",
    "SHIPPED",
    "delivered",
    "completed ",
    "canceled",
    "complete",
]
RAW_ORDER_STATUSES = [
    "delivered",
    "Complete ",
    "canceled",
    "pending",
    "In Progress",
    " TEST",
    "\ttest",
]
NOTES = [
    "",
    " x ",
    'say "hi", twice',
    "a\r\nb",
    "back\\",
    "NULL",
    "é茶",
    "#1",
    None,
    None,
]
FILE_TIMESTAMPS = [
    "20250301_120000",
    "20250302_230000",
    "20250303_000000",
    "20250304_010000",
]


def write_edge_case_tables(output_dir: Path, seed: int) -> None:
    """Write all ten input tables to `output_dir` as Parquet files."""
    generator = _TestDataGenerator(seed)
    row_factories = {"orders": generator.order, "inventory": generator.listing}
    row_factories |= {"status": generator.event, "gps": generator.ping}
    row_counts = {"orders": 700, "inventory": 200, "status": 900, "gps": 4000}

    def write_table(
        name: str, rows: list[dict], schema: pa.Schema | None = None
    ) -> None:
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )

    for dataset, make_row in row_factories.items():
        schema = to_arrow_schema(schemas.DATASETS[dataset])
        if dataset == "inventory":
            schema = schema.set(4, pa.field("stock_level", pa.string()))
        rows = [
            make_row() | {"file_name": generator.file_name()}
            for _ in range(row_counts[dataset])
        ]
        schema = schema.append(pa.field("file_name", pa.string()))
        write_table(f"{dataset}_landed", generator.with_repeats(rows), schema)
    for topic in ("status", "gps"):
        messages = [
            generator.message(index, row_factories[topic])
            for index in range(row_counts[topic])
        ]
        write_table(
            f"{topic}_messages",
            generator.with_repeats(messages),
            to_arrow_schema(schemas.MESSAGE),
        )
    orders = generator.with_repeats([generator.order() for _ in range(200)])
    write_table("orders_source", orders, to_arrow_schema(schemas.ORDER))
    write_table(
        "inventory_docs",
        [{"doc_key": str(n), "doc": generator.document()} for n in range(60)],
    )
    uploads = [
        generator.upload(n, name, make_row)
        for n in range(12)
        for name, make_row in row_factories.items()
    ]
    write_table("csv_files", uploads)
    tracker_messages = generator.with_repeats(
        [generator.tracker_message(index) for index in range(300)]
    )
    write_table("tracker_messages", tracker_messages, to_arrow_schema(schemas.MESSAGE))


class _TestDataGenerator(random.Random):
    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 10)
        return self.sample(rows, len(rows))

    def mostly(self, value, *alternatives):
        return value if self.random() < 0.93 else self.choice(alternatives or [None])

    def moment(self) -> datetime:
        """Return a timestamp near one of three midnights, often on a 1- or 5-minute boundary."""
        unit_s = self.choice([1, 60, 60, 300])
        offset_s = unit_s * int(self.gauss(0, 3000) / unit_s)
        return MIDNIGHT + timedelta(days=self.choice([0, 0, 1, 4]), seconds=offset_s)

    def event_time(self, timestamp: datetime) -> str | None:
        naive_iso = f"{timestamp:%Y-%m-%dT%H:%M:%S}"
        variants = [
            naive_iso + suffix
            for suffix in ("+01", "-0030", "+01:00", ".5Z", "", "Z\n")
        ]
        return self.mostly(
            naive_iso + "Z", *variants, "2025-02-30T00:00:00Z", "1740960000", None
        )

    def file_name(self) -> str:
        edge_case_suffixes = [
            "resend",
            "20251340_120000",
            f"{FILE_TIMESTAMPS[-1]}_copy",
            f"{FILE_TIMESTAMPS[1]} (1)",
        ]
        return (
            f"data_{self.mostly(self.choice(FILE_TIMESTAMPS), *edge_case_suffixes)}.csv"
        )

    def order(self) -> dict:
        placed_at = self.choice(
            [self.moment(), MIDNIGHT, MIDNIGHT - timedelta(days=6, hours=-1)]
        )
        edge_case_times = [
            placed_at.isoformat(),
            f"{placed_at:%Y-%m-%d}",
            "2025-02-30",
            "soon",
            None,
        ]
        return {
            "order_id": self.mostly(self.choice(ORDER_IDS)),
            "customer_id": self.mostly(self.randrange(2)),
            "item_id": self.mostly(self.choice([1, 1, 1, 2, 3, 4, 5, 99])),
            "quantity": self.mostly(self.randint(1, 4), None, 0, -1, 2**31 - 1),
            "price": self.mostly(
                self.choice(["19.995", "5", "0.004"]), "1,5", "99999999.995", ""
            ),
            "status": self.mostly(self.choice(RAW_ORDER_STATUSES)),
            "order_ts": self.mostly(f"{placed_at:%Y-%m-%d %H:%M:%S}", *edge_case_times),
            "note": self.choice(NOTES),
        }

    def listing(self) -> dict:
        stock_levels = [
            "0",
            "0",
            "0.0",
            "-2",
            "3",
            "3.0",
            "5.5",
            "many",
            "2147483648",
            None,
        ]
        return {
            "item_id": self.mostly(self.randrange(14)),
            "name": self.choice(
                ["  o'neil-BRAND  2ND ", "über\tgut", "  ", '12" pan, big', None]
            ),
            "category": self.choice(["drinks", " DRINKS", "baby & kids", " ", None]),
            "warehouse": self.mostly(self.choice(["WH-1", "wh-1"])),
            "stock_level": self.mostly(
                self.choice(stock_levels), "2147483647", "-2147483648"
            ),
            "last_update": self.choice(
                [" 01-03-2025 09:07", "02-03-2025 09:07", "1-3-2025", None]
            ),
        }

    def event(self, timestamp: datetime | None = None) -> dict:
        return {
            "order_id": self.mostly(self.choice(ORDER_IDS), None, 777, ORDER_IDS[0]),
            "courier_id": self.choice(COURIERS),
            "status": self.mostly(self.choice(RAW_EVENT_STATUSES)),
            "ts": self.event_time(timestamp or self.moment()),
        }

    def ping(self, timestamp: datetime | None = None) -> dict:
        courier = self.choice(COURIERS)
        lat, lon = self.mostly(LOCATIONS[COURIERS.index(courier) % 4], *LOCATIONS)
        stddev = self.choice([0, 0.0002, 0.0002, 0.004])
        lat = lat + self.gauss(0, stddev)
        lon = (lon + self.gauss(0, stddev) + 180) % 360 - 180
        return {
            "courier_id": courier,
            "lat": self.mostly(float(f"{lat:.6f}"), None, 90.0, -90.0, 90.000001),
            "lon": self.mostly(
                float(f"{lon:.6f}"), 180.0, -180.0, *[math.nan] * (not timestamp)
            ),
            "ts": self.event_time(timestamp or self.moment()),
        }

    def message(self, index: int, make_row) -> dict:
        timestamp = self.moment()
        fields = {
            name: value
            for name, value in make_row(timestamp).items()
            if self.mostly(True)
        }
        valid_json = json.dumps(
            fields | self.mostly({}, {"extra": {"lat": [1]}}), ensure_ascii=False
        )
        mistyped = json.dumps(fields | {"order_id": 1.5, "lat": "1.5"}).encode()
        malformed = [
            b"",
            b"{}",
            b"[1]",
            b"null",
            b"ping",
            b'{"ts": "\xff"}',
            valid_json[:-3].encode(),
        ]
        delay_s = self.choice(
            [0.25, 1, 1, 1, 900, 3600, 3600.001, -3600, -3601, 90_000]
        )
        return {
            "message_id": 2**60 + index,
            "publish_time": timestamp + timedelta(seconds=delay_s),
            "payload": self.mostly(valid_json.encode(), mistyped, *malformed),
        }

    def tracker_message(self, message_id: int) -> dict:
        """Generate a ping message with constant clock skew and delays around the skew tolerance."""
        timestamp = self.moment()
        skew_s = self.choice([0, 7, -7200, -1_740_000_000, 90_000])
        ping = self.ping(timestamp + timedelta(seconds=skew_s)) | {
            "courier_id": f"H{skew_s}"
        }
        delay_s = self.choice([0, 0.6, 0.6, 1, 5.6, 5.600001, 900, 2000])
        publish_time = timestamp + timedelta(seconds=delay_s)
        return {
            "message_id": message_id,
            "publish_time": publish_time,
            "payload": json.dumps(ping),
        }

    def document(self) -> str:
        fields = self.listing() | {
            "_id": "a1",
            "stock_level": self.choice([5, 5.0, "5", 5.5]),
        }
        fields |= self.choice(
            [{}, {"tags": ["a", "b"]}, {"Name": "other"}, {"box.cm": {"x": 1}}]
        )
        sampled_fields = {
            name: value for name, value in fields.items() if self.mostly(True)
        }
        return self.mostly(json.dumps(sampled_fields), "{}", "[1]", "{oops")

    def upload(self, index: int, dataset: str, make_row) -> dict:
        schema_columns = schemas.DATASETS[dataset].names
        header = self.choice(
            [
                schema_columns,
                self.sample([*schema_columns, "synced"], len(schema_columns)),
            ]
        )
        body = io.StringIO()
        writer = csv.writer(body, lineterminator=self.choice(["\n", "\r\n"]))
        writer.writerow(header)
        for _ in range(self.randrange(6)):
            record = make_row(self.moment()) if dataset == "gps" else make_row()
            writer.writerow(
                [record.get(name, "True") for name in header][: self.mostly(99, 0, 2)]
            )
        name = self.mostly(
            self.file_name(),
            "x.csv.tmp",
            "X.CSV",
            f"old_{FILE_TIMESTAMPS[0]}/plain.csv",
        )
        text = self.mostly(body.getvalue(), "")
        return {"file_path": f"depot-{index % 3}/{dataset}/{index}{name}", "body": text}
