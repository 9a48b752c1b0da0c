from datetime import UTC, date, datetime
from decimal import Decimal

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.types import DecimalType

from tests.helpers import frame, collect_sorted_tuples
from tilth.functions.numeric import to_double, decimal_from_bytes, decimal_to_bytes
from tilth.functions.text import format_float
from tilth.functions.times import HOUR_MS, part_of_day, period_start, utc_date

KNOWN_PRICES = {
    "04D2": "12.34",
    "FB2E": "-12.34",
    "0080": "1.28",
    "80": "-1.28",
    "FF": "-0.01",
    "00": "0.00",
    "02540BE3FF": "99999999.99",
    "FDABF41C01": "-99999999.99",
}


def test_known_prices_round_trip(spark):
    rows = [
        (bytes.fromhex(hex_str), Decimal(price))
        for hex_str, price in KNOWN_PRICES.items()
    ]
    prices_df = frame(spark, "bytes BINARY, price DECIMAL(10,2)", rows)
    converted_df = prices_df.select(
        decimal_to_bytes("price"), decimal_from_bytes("bytes")
    )
    assert collect_sorted_tuples(converted_df) == sorted(rows)


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(b"\x00\xff"), st.integers(0, 20), st.binary(max_size=9)
        )
    )
)
@example(
    [(0, 0, b""), (0, 0, (10**10).to_bytes(5)), (0, 1, b"\xff" * 8), (255, 1, bytes(8))]
)
def test_decimal_from_bytes_handles_arbitrary_length_input(spark, padded):
    def decode_expected(payload):
        cents = int.from_bytes(payload, signed=True)
        return Decimal(cents).scaleb(-2) if payload and abs(cents) < 10**10 else None

    payloads = sorted(bytes([pad]) * count + suffix for pad, count, suffix in padded)
    prices_df = frame(spark, "bytes BINARY", [(payload,) for payload in payloads])
    decoded_df = prices_df.select("bytes", decimal_from_bytes("bytes"))
    assert collect_sorted_tuples(decoded_df) == [
        (payload, decode_expected(payload)) for payload in payloads
    ]


def test_decimal_from_bytes_uses_target_type_scale(spark):
    prices_df = frame(spark, "bytes BINARY", [(b"\x04\xd2",)])
    scaled_df = prices_df.select(
        *(decimal_from_bytes("bytes", DecimalType(18, s)) for s in (0, 5))
    )
    assert collect_sorted_tuples(scaled_df) == [(Decimal(1234), Decimal("0.01234"))]


def test_to_double_converts_numbers_and_rejects_other_types(spark):
    schema = "a FLOAT, b DECIMAL(10,2), c BINARY, d INT, label STRING"
    df = frame(spark, schema, [(10.1, Decimal("10.10"), b"\x03\xf2", 7, "10.1")])
    doubles_df = df.select(*(to_double(df.schema[name]) for name in "abcd"))
    assert collect_sorted_tuples(doubles_df) == [(10.100000381469727, 10.1, 10.1, 7.0)]
    with pytest.raises(TypeError, match="'label' is string"):
        to_double(df.schema["label"])


def test_format_float_uses_plain_or_scientific_notation(spark):
    texts = [
        "36.0",
        "35.1",
        "35.000004",
        "-0.0",
        "0.001",
        "9.999E-4",
        "9999999.0",
        "1.0E7",
    ]
    texts += ["3.0E12", "-1.0E-10", "3.4028235E38", "Infinity", "-Infinity", "NaN"]
    floats_df = frame(
        spark, "text STRING, value FLOAT", [(text, float(text)) for text in texts]
    )
    assert collect_sorted_tuples(
        floats_df.select("text", format_float("value"))
    ) == sorted(zip(texts, texts))


def test_format_float_uses_shortest_round_trip_representation(spark):
    normal_bits = np.random.default_rng(0).integers(
        1 << 23, 0x7F800000, 20_000, np.uint32
    )
    values = np.append(
        normal_bits.view(np.float32), np.float32(2.0 ** np.arange(-60, 60))
    )
    floats_df = frame(spark, "value FLOAT", [(float(value),) for value in values])
    formatted = collect_sorted_tuples(floats_df.select("value", format_float("value")))
    assert [
        row for row in formatted if Decimal(row[1]) != Decimal(str(np.float32(row[0])))
    ] == []


def test_pre_epoch_periods_are_floored_in_utc(spark):
    timestamps_df = frame(
        spark, "at TIMESTAMP", [(datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC),)]
    )
    hour_start = period_start("at", HOUR_MS)
    parts_df = timestamps_df.select(hour_start, part_of_day(hour_start), utc_date("at"))
    assert collect_sorted_tuples(parts_df) == [(-HOUR_MS, 23, date(1969, 12, 31))]
