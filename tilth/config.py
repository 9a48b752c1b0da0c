"""Build a deployment from a TOML config file; `examples/farm.toml` shows every setting.

Logs and topics are configured by URI: either a path on shared storage or
`kafka://host:port/topic`. Kafka URIs accept `?schema_id=N` to use framed Avro
values instead of JSON and `&start=latest` to skip the backlog. `&schemas=FOLDER`
points to a local directory of writer schemas, each named `<schema id>.avsc`.
"""

import os
import tomllib
from collections.abc import Callable, Mapping
from dataclasses import replace
from datetime import timedelta
from pathlib import Path
from typing import Any, TypeVar
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql.types import StructType

from tilth import schemas
from tilth.deployment import Deployment
from tilth.flows import QUARANTINED_READING, REJECTED_SALE, SalesFlow, SensorFlow
from tilth.operators.rules import Rule, Threshold, above, below
from tilth.operators.transforms import transforms_from_config
from tilth.sources.avro import parse_writer_schema
from tilth.sources.documents import DocumentStore
from tilth.sources.files import FileSource
from tilth.sources.kafka import FramedAvroSerde, JsonSerde, KafkaTopic
from tilth.sources.tables import JdbcTable, ParquetTable, Table
from tilth.sources.topics import FileTopic, Topic
from tilth.streaming.alerter import PUBLISHED_ALERT
from tilth.streaming.poller import POLLED_SALE
from tilth.streaming.summary import PUBLISHED_SUMMARY

Settings = Mapping[str, Any]
_Flow = TypeVar("_Flow", SensorFlow, SalesFlow)

_KAFKA_PREFIX = "kafka://"
_KNOWN_WRITER_SCHEMAS = (schemas.READING_WRITER_SCHEMAS, schemas.SALE_WRITER_SCHEMAS)


def _parse_kafka_topic(uri: str, value_schema: StructType | None) -> KafkaTopic:
    parsed_uri = urlsplit(uri)
    options = dict(parse_qsl(parsed_uri.query))
    serde: FramedAvroSerde | JsonSerde = JsonSerde(value_schema)
    if "schema_id" in options:
        if value_schema is None:
            raise ValueError(f"the records for {uri} have no fixed layout to frame")
        writer_schemas = next(
            (
                known
                for known in _KNOWN_WRITER_SCHEMAS
                if value_schema in known.values()
            ),
            {},
        )
        if "schemas" in options:
            schema_paths = Path(options.pop("schemas")).glob("*.avsc")
            writer_schemas = writer_schemas | {
                int(path.stem): parse_writer_schema(path.read_text())
                for path in schema_paths
            }
        schema_id = int(options.pop("schema_id"))
        serde = FramedAvroSerde(
            writer_schemas.get(schema_id, value_schema), schema_id, writer_schemas
        )
    starting_offsets = options.pop("start", "earliest")
    return KafkaTopic(
        parsed_uri.netloc, parsed_uri.path.lstrip("/"), serde, starting_offsets, options
    )


def open_log(
    uri: str, value_schema: StructType, declared: bool = True
) -> FileSource | Topic:
    """Open an input log of `value_schema` records. Files use their own schema unless `declared`."""
    if uri.startswith(_KAFKA_PREFIX):
        return _parse_kafka_topic(uri, value_schema)
    return FileSource(
        uri, schemas.record(schemas.LOG, value_schema) if declared else None
    )


def open_topic(
    uri: str,
    value_schema: StructType | None = None,
    file_schema: StructType | None = None,
) -> Topic:
    """Open a Kafka topic with `value_schema` or a file-backed topic with `file_schema`."""
    if uri.startswith(_KAFKA_PREFIX):
        return _parse_kafka_topic(uri, value_schema)
    return FileTopic(uri, file_schema)


def _build_threshold(measure: str, **limit: float) -> Threshold:
    if set(limit) not in ({"above"}, {"below"}):
        raise ValueError(
            f"a condition on {measure} needs either 'above' or 'below', not {limit}"
        )
    return (
        above(measure, limit["above"])
        if "above" in limit
        else below(measure, limit["below"])
    )


def _build_rule(alert_type: str, when: list[Settings], message: str = "") -> Rule:
    first_threshold, *other_thresholds = (
        _build_threshold(**condition) for condition in when
    )
    return Rule(alert_type, first_threshold, message, tuple(other_thresholds))


def _expand_env_vars(settings: Settings) -> dict[str, Any]:
    """Expand `$NAME` environment variables in connector options to keep secrets out of config."""
    options = settings.get("options", {})
    return {
        **settings,
        "options": {name: os.path.expandvars(options[name]) for name in options},
    }


def _table(settings: Settings) -> Table:
    if "url" in settings:
        return JdbcTable(**_expand_env_vars(settings))
    return ParquetTable(**settings)


def _quarantine(schema: StructType) -> Callable[[str | bool], Topic | None]:
    return lambda uri: open_topic(uri, schema, schema) if uri else None


# For each flow, map a config key to the builder for the flow attribute of the same name.
_SENSOR_SETTING_BUILDERS = {
    "alerts": lambda uri: open_topic(uri, schemas.ALERT, PUBLISHED_ALERT),
    "documents": lambda settings: DocumentStore(**_expand_env_vars(settings)),
    "quarantine": _quarantine(QUARANTINED_READING),
    "rules": lambda entries: [_build_rule(**entry) for entry in entries],
}
_SALES_SETTING_BUILDERS = {
    "table": _table,
    "feed": lambda uri: open_topic(uri, schemas.STORED_SALE, POLLED_SALE),
    "summary": lambda uri: open_topic(uri, schemas.SUMMARY, PUBLISHED_SUMMARY),
    "quarantine": _quarantine(REJECTED_SALE),
    "hold_back": lambda duration: timedelta(**duration),
    "idle_after": lambda duration: timedelta(**duration),
    "stamp_on_arrival": bool,
    "transforms": transforms_from_config,
}


def _validate_setting_keys(
    settings: Settings, required: set[str], optional: set[str]
) -> None:
    if missing := required - set(settings):
        raise ValueError(f"missing settings {sorted(missing)}")
    if unknown := set(settings) - required - optional:
        raise ValueError(
            f"unknown settings {sorted(unknown)}; try {sorted(required | optional)}"
        )


def _apply_settings(
    flow: _Flow, settings: Settings, builders: Mapping[str, Callable]
) -> _Flow:
    _validate_setting_keys(settings, {"source"}, set(builders))
    overrides = {
        name: build(settings[name])
        for name, build in builders.items()
        if name in settings
    }
    return replace(flow, **overrides)


def build_deployment(settings: Settings) -> Deployment:
    """Build a deployment from `settings`; unspecified locations default to paths under `root`."""
    _validate_setting_keys(settings, {"root", "sensors", "sales"}, {"interval"})
    root = settings["root"]
    interval = settings.get("interval")
    sensor_settings = settings["sensors"]
    sales_settings = settings["sales"]
    return Deployment(
        sensors=_apply_settings(
            SensorFlow.under(root, interval), sensor_settings, _SENSOR_SETTING_BUILDERS
        ),
        sales=_apply_settings(
            SalesFlow.under(root, interval), sales_settings, _SALES_SETTING_BUILDERS
        ),
        telemetry=open_log(sensor_settings["source"], schemas.READING),
        raw_sales=open_log(sales_settings["source"], schemas.RAW_SALE),
    )


def read_settings(path: str | Path) -> dict[str, Any]:
    return tomllib.loads(Path(path).read_text(encoding="utf-8"))
