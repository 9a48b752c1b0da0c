"""Small edge-case datasets with many ties, boundary values, nulls, duplicates and one hot key.

All rows are synthetic test data, including the corrupted frames and unusual text.
"""

import math
import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tests.avro_bytes import READING_SCHEMAS, write_frame
from tilth.functions.times import to_micros
from tilth.sources.datasets import DATASETS

FILES_PER_DATASET = 2
MIDNIGHT = datetime(2025, 7, 10, tzinfo=UTC)

# The last two sort differently by code point and by UTF-16 code unit.
_EDGE_CASE_NAMES = ["", " a/b%=c ", "ñ", "～", "\U0001f331"]
_SENSORS = ["sensor_007"] * 6 + [
    "sensor_001",
    "sensor_002",
    "sensor_003\n",
    None,
    *_EDGE_CASE_NAMES,
]
_CATEGORIES = ["seeds"] * 5 + ["soil", "soil", "Seeds", *_EDGE_CASE_NAMES]
_PRODUCTS = ["prod_1"] * 5 + ["prod_2", "prod_3", *_EDGE_CASE_NAMES]
_NULL_AND_NON_FINITE = [None, math.nan, math.inf, -math.inf]
_PRICES_CENTS = [
    1000,
    1000,
    1010,
    1010,
    1234,
    5000,
    19999,
    200,
    128,
    -128,
    0,
    9_999_999_999,
]
_JITTER_US = [0, 0, 0, 0, 1, -1, 400, 999, 1000, 100_000, 101_000]


class _RecordGenerator(random.Random):
    def time(
        self, step_minutes: float, max_steps: int, base_time: datetime = MIDNIGHT
    ) -> datetime:
        """Return a random timestamp on a step boundary, sometimes with a small jitter."""
        minutes = step_minutes * self.randrange(-max_steps, max_steps)
        return base_time + timedelta(
            minutes=minutes, microseconds=self.choice(_JITTER_US)
        )

    def sometimes(self, default, *edge_cases):
        return self.choice(edge_cases) if self.random() < 0.08 else default

    def log(self, payloads: list[dict], redelivered: bool = False) -> list[dict]:
        """Assign partitions and non-contiguous offsets to payloads.

        Some payloads are emptied or re-sent at a new offset. If `redelivered` is set,
        some records are also duplicated at the same offset.
        """
        offsets = {0: 0, 1: 2**32 - 50, 7: 123}
        records = []
        for payload in payloads:
            if self.random() < 0.03:
                payload = {"record_ts": payload["record_ts"]}
            for _ in range(self.sometimes(1, 2, 3)):
                partition = self.choice([0, 0, 1, 7])
                offsets[partition] += self.sometimes(1, 2, 40_000)
                position = {
                    "log_partition": partition,
                    "log_offset": offsets[partition],
                }
                records.append(
                    {**position, "record_key": self.choice(_SENSORS), **payload}
                )
        return records + (self.choices(records, k=40) if redelivered else [])

    def reading(self) -> dict:
        record_ts = self.time(30, 70)
        event_time_ms = to_micros(record_ts) // 1000 + self.choice(
            [0, 0, 450_000, 900_000, 60_001]
        )
        is_flatline = record_ts.hour < 9
        metric_values = {
            "temperature": [
                25.0,
                35.0,
                35.1,
                36.0,
                40.2,
                35.7109375,
                45.0,
                15.0,
                3e12,
                -999.0,
            ],
            "humidity": [
                30.0,
                10.0,
                19.5,
                19.999998,
                20.0,
                21.0,
                22.0,
                49.0,
                50.0,
                0.0,
                2e-5,
            ],
            "soil_fertility": [70.0, 40.0, 50.0, 50.1, 73.0, 99.5, 100.0],
        }
        return {
            "record_ts": record_ts,
            "sensor_id": self.choice(_SENSORS),
            "timestamp_ms": self.sometimes(
                event_time_ms, None, 0, -1, -900_000, 1_800_000_000_000
            ),
            **{
                name: self.sometimes(
                    values[0] if is_flatline else self.choice(values),
                    *_NULL_AND_NON_FINITE,
                )
                for name, values in metric_values.items()
            },
        }

    def frame(self) -> dict:
        schema_id = self.choice(list(READING_SCHEMAS))
        values = {
            name: value for name, value in self.reading().items() if value is not None
        }
        defaults = {"sensor_id": "s" * 200, "timestamp_ms": -(2**63), "firmware": "vñ"}
        reading = dict.fromkeys(["temperature", "humidity", "soil_fertility"], -0.0)
        frame = write_frame(
            schema_id, READING_SCHEMAS[schema_id], reading | defaults | values
        )
        pos = self.randrange(len(frame))
        corrupted = [
            frame[:pos],
            frame[:pos] + self.randbytes(1) + frame[pos + 1 :],
            frame + b"\xff",
        ]
        overlong_varint = frame[:5] + b"\x80" * 10 + b"\x00" * 30
        frame = self.sometimes(
            self.choice([frame, *corrupted]), None, b"", overlong_varint
        )
        return {"record_ts": self.time(1, 10), "frame_bytes": frame}

    def alert(self) -> dict:
        alert_type = self.choice(["HIGH_TEMPERATURE", "LOW_HUMIDITY"])
        return {
            "record_ts": self.time(5, 100),
            "sensor_id": self.choice(_SENSORS),
            "alert_type": self.sometimes(alert_type, None, "low_humidity", ""),
            "timestamp_ms": self.sometimes(
                self.randrange(-70, 70), None, 2**63 - 1, -(2**63)
            ),
            "details": self.sometimes('35°C "hot"\r\n\\ \x00', None, "", "é" * 5000),
        }

    def documents(self, alerts: list[dict]) -> list[dict]:
        overrides = [{"details": "edited"}, {"sensor_id": None}, {"log_partition": 99}]
        overrides.append({"log_partition": None, "log_offset": None})
        sampled = [
            alert | self.sometimes({}, *overrides)
            for alert in self.choices(alerts, k=400)
        ]
        documents = [
            {**alert, "doc_id": f"{i:024x}"} for i, alert in enumerate(sampled)
        ]
        existing_ids = {
            f"{alert['log_partition']}:{alert['log_offset']}" for alert in alerts[:20]
        }
        return documents + [{"doc_id": doc_id} for doc_id in sorted(existing_ids)]

    def sale(self) -> dict:
        day = MIDNIGHT - timedelta(days=self.choice([0, 0, 0, 1, 2]))
        ids = ["tx1", "tx1", "tx2", f"tx{self.randrange(99)}", "ñ" * 50]
        return {
            "transaction_id": self.choice(ids),
            "product_id": self.choice(_PRODUCTS),
            "category": self.choice(_CATEGORIES),
            "quantity": self.sometimes(
                self.randint(1, 9), 0, -3, 400, 2**31 - 1, -(2**31)
            ),
            "price": Decimal(self.choice(_PRICES_CENTS)).scaleb(-2),
            "inserted_at": self.time(self.choice([0.5, 7]), 35, day).replace(
                microsecond=0
            ),
        }

    def raw_sale(self, stored_sales: list[dict]) -> dict:
        sale = self.choice([self.choice(stored_sales), self.sale(), self.sale()])
        edge_case_prices = [
            33.335,
            10.125,
            -10.125,
            0.004,
            99_999_992.0,
            1e8,
            -1e8,
            *_NULL_AND_NON_FINITE,
        ]
        invalid_fields = [
            {"transaction_id": "ñ" * 51},
            {"category": " " * 101},
            {"quantity": None},
        ]
        record_ts = sale["inserted_at"] + timedelta(
            microseconds=self.choice([0, 1, 999_999])
        )
        return {
            **sale,
            "record_ts": self.sometimes(
                record_ts, record_ts, datetime(2025, 7, 12, 10, 32, tzinfo=UTC)
            ),
            "price": self.choice(
                [float(sale["price"])] * 3 + [self.choice(edge_case_prices)]
            ),
            **self.sometimes({}, *invalid_fields),
        }

    def published_sale(self, sale: dict) -> dict:
        cents = int(sale["price"] * 100)
        price = cents.to_bytes(
            cents.bit_length() // 8 + self.choice([1, 1, 7, 14]), signed=True
        )
        overflow_prices = [
            (10**10).to_bytes(5),
            b"\x01" + bytes(8),
            b"\x00" + b"\xff" * 8,
        ]
        delay = timedelta(seconds=self.sometimes(0, -30, 60, 120, -900, -4000))
        return {
            **sale,
            "record_ts": self.time(0.5, 4, sale["inserted_at"] + delay),
            "price_bytes": self.sometimes(
                price, None, b"", b"\xff" + bytes(8), *overflow_prices
            ),
            **self.sometimes({}, *({name: None} for name in sale)),
        }

    def polled(self, stored_sales: list[dict]) -> dict:
        sale = self.choice(stored_sales[:40]) | self.sometimes(
            {}, {"quantity": 77}, {"category": None}
        )
        topics = [
            "sales_transactions_x1",
            "sales_transactions\n",
            "Sales_Transactions",
            "2024",
            "",
        ]
        return {
            "topic": self.choice(["sales_transactions"] * 5 + ["a/_b=%" * 60, *topics]),
            "polled_at": self.time(60, 2, datetime(2025, 7, 1, tzinfo=UTC)),
            "payload": self.sometimes(
                sale | {"product_id": self.choice(_PRODUCTS)}, None, {}
            ),
        }

    def summary_version(self, index: int) -> dict:
        start = self.sometimes(1_200_000 * self.randrange(-4, 4), 1, -1, None)
        category = self.sometimes(self.choice(_CATEGORIES), None)
        return {
            "log_offset": index * 10**9,
            "record_ts": self.time(1, 5),
            "record_key": self.sometimes(category, None, "other"),
            "category": category,
            "total_quantity": self.sometimes(self.randrange(3), None),
            "total_revenue": self.choice(
                [1.5, 1.5, 0.1, self.choice(_NULL_AND_NON_FINITE)]
            ),
            "window_start": start,
            "window_end": self.sometimes((start or 0) + 60_000, 0, None),
        }


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    gen = _RecordGenerator(seed)
    sales = (gen.sale() for _ in range(700))
    stored_sales = list(
        {(sale["transaction_id"], sale["inserted_at"]): sale for sale in sales}.values()
    )
    published_sales = sorted(
        gen.choices(stored_sales, k=600), key=lambda sale: sale["inserted_at"]
    )
    alerts = gen.log([gen.alert() for _ in range(500)], redelivered=True)
    polled_records = [gen.polled(stored_sales) for _ in range(300)]
    return {
        "sensor_telemetry": gen.log([gen.reading() for _ in range(2500)]),
        "telemetry_frames": gen.log(
            [gen.frame() for _ in range(1500)], redelivered=True
        ),
        "alert_log": alerts,
        "alert_documents": gen.documents(alerts),
        "raw_transactions": gen.log([gen.raw_sale(stored_sales) for _ in range(500)]),
        "sales_transactions": stored_sales,
        "polled_records": polled_records + polled_records[:20],
        "sales_feed": gen.log([gen.published_sale(sale) for sale in published_sales]),
        "summary_changelog": [gen.summary_version(i) for i in range(500)],
    }


def write_dataset(
    data_dir: Path, name: str, rows: list[dict], num_files: int = 1
) -> None:
    """Write rows to the Parquet dataset `name`, filling missing fields with null."""
    dataset_dir = data_dir / f"{name}.parquet"
    dataset_dir.mkdir(parents=True)
    for i in range(num_files):
        part = pa.Table.from_pylist(rows[i::num_files], to_arrow_schema(DATASETS[name]))
        pq.write_table(part, dataset_dir / f"part-{i}.parquet")


def write_edge_case_datasets(data_dir: Path, seed: int = 1) -> None:
    """Write all edge-case datasets with their rows in random order."""
    for name, rows in generate_edge_case_rows(seed).items():
        write_dataset(
            data_dir,
            name,
            random.Random(seed).sample(rows, len(rows)),
            FILES_PER_DATASET,
        )
