"""Web archives as seekable Zstandard bundles of WARC records, with a Parquet index.

    <archive>/bundles/*.warc.zst   records, grouped into independent frames, and a seek table
    <archive>/index                record_id -> bundle, frame, offset in the frame, length

Every task attempt writes uniquely named bundles, and Spark commits the index rows
of only one attempt. Readers go through the index, so they never see orphaned files
from a lost executor. The archive can be on any filesystem that pyarrow supports.
"""

import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tilth.llm.batches import lengths_to_offsets
from tilth.llm.seekable import FrameReader, FrameWriter
from tilth.llm.staging import stored
from tilth.llm.warc_records import RECORD_SCHEMA, format_record, parse_record
from tilth.operators.joins import join_lookup
from tilth.storage import SharedPath

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 30
MIN_REVISIT_BYTES = 1000

_INDEX_SCHEMA = "record_id string, bundle string, frame long, offset long, length long"
_BATCHES_PER_READ = 16
_ROWS_PER_BATCH = 256


def _record_id(page: Column) -> Column:
    """Build a name-based UUID from the page id, URL and payload, so it is stable across retries."""
    digest = F.sha1(F.concat(F.to_json(page), "payload_key"))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "urn:uuid:$1-$2-5$3-8$4-$5"
    )


def _build_warc_records(pages_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    page, original = F.col("page"), F.col("original")
    url = F.make_valid_utf8("url").alias("url")
    payloads_df = pages_df.select(
        F.struct(F.col("page_id").cast("long").alias("page_id"), url).alias("page"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    ).withColumns(
        {"payload_key": F.sha2("payload", 256), "payload_bytes": F.length("payload")}
    )
    originals_df = (
        payloads_df.where(F.col("payload_bytes") >= min_revisit_bytes)
        .groupBy("payload_key")
        .agg(F.max(page).alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    is_revisit = original.isNotNull() & ~original["page_id"].eqNullSafe(page["page_id"])
    return join_lookup(payloads_df, originals_df, ["payload_key"], "left").select(
        _record_id(page).alias("record_id"),
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        "page.*",
        F.sha1("payload").alias("payload_digest"),
        F.when(is_revisit, _record_id(original)).alias("refers_to"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
        "payload_bytes",
    )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()


def _serialize_record_batches(
    records: Iterable[dict], date: str, target_bytes: int
) -> Iterator[tuple[list, list]]:
    """Yield (ids, serialized records) batches, flushing each once it reaches `target_bytes`."""
    ids, contents, batch_bytes = [], [], 0
    for record in records:
        ids.append(record["record_id"])
        contents.append(format_record(record, date))
        batch_bytes += len(contents[-1])
        if batch_bytes >= target_bytes:
            yield ids, contents
            ids, contents, batch_bytes = [], [], 0
    if ids:
        yield ids, contents


class WarcArchive:
    """Reads and writes an indexed WARC archive in the directory `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._index_path = f"{path}/index"
        self._bundles_uri = SharedPath(spark, f"{path}/bundles").uri()

    def write(
        self,
        pages_df: DataFrame,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = MIN_REVISIT_BYTES,
        frame_bytes: int = FRAME_BYTES,
        bundle_bytes: int = BUNDLE_BYTES,
    ) -> None:
        """Write a new archive with one record per (`page_id`, `url`, `html`) row.

        Identical payloads of at least `min_revisit_bytes` are deduplicated: the page
        with the largest id becomes a response, and the others become revisits that
        refer to it. Null ids sort lowest. Rows tied for the largest id are all
        responses, and duplicate rows share a record id.

        Null html becomes an empty payload, a missing URL becomes `about:blank`, and
        spaces and control characters in URLs are percent-encoded. Other columns are
        ignored. A record never spans two frames.
        """
        date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        uri = self._bundles_uri

        def write_bundles(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs, folder = FileSystem.from_uri(uri)
            frames = _serialize_record_batches(_rows(batches), date, frame_bytes)
            for first_frame in frames:
                fs.create_dir(folder)
                bundle = f"{uuid.uuid4().hex}.warc.zst"
                with fs.open_output_stream(
                    f"{folder}/{bundle}", compression=None
                ) as stream:
                    writer = FrameWriter(stream)
                    for ids, contents in chain([first_frame], frames):
                        frame_index, lengths = writer.append(b"".join(contents)), list(
                            map(len, contents)
                        )
                        yield pa.record_batch(
                            {
                                "record_id": ids,
                                "bundle": [bundle] * len(ids),
                                "frame": [frame_index] * len(ids),
                                "offset": lengths_to_offsets(lengths)[:-1],
                                "length": lengths,
                            }
                        )
                        if stream.tell() >= bundle_bytes:
                            break
                    writer.finish()

        index_df = _build_warc_records(pages_df, min_revisit_bytes).mapInArrow(
            write_bundles, _INDEX_SCHEMA
        )
        index_df.write.parquet(self._index_path)

    def index(self) -> DataFrame:
        return self._spark.read.schema(_INDEX_SCHEMA).parquet(self._index_path)

    def read(self, record_ids_df: DataFrame | None = None) -> DataFrame:
        """Read all records, or only those whose `record_id` is in `record_ids_df`.

        Only the required frames are read. The result has `RECORD_SCHEMA`. A revisit has
        no payload; its `refers_to` is the id of the response that contains it.
        """
        uri = self._bundles_uri
        schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

        def read_frames(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, folder = FileSystem.from_uri(uri)
            for bundle, bundle_entries in groupby(_rows(batches), itemgetter("bundle")):
                with fs.open_input_file(f"{folder}/{bundle}") as file:
                    reader = FrameReader(file)
                    for frame_index, frame_entries in groupby(
                        bundle_entries, itemgetter("frame")
                    ):
                        content = reader.read(frame_index)
                        byte_ranges = map(itemgetter("offset", "length"), frame_entries)
                        records = [
                            parse_record(content[offset : offset + length])
                            for offset, length in byte_ranges
                        ]
                        yield pa.RecordBatch.from_pylist(records, schema)

        index_df = self.index()
        if record_ids_df is not None:
            index_df = index_df.join(
                record_ids_df.select("record_id").distinct(), "record_id", "left_semi"
            )
        # Index rows are small but expensive to process, so AQE must not coalesce their partitions.
        num_partitions = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        return (
            index_df.drop("record_id")
            .repartition(
                num_partitions, "bundle", F.expr(f"frame div {_BATCHES_PER_READ}")
            )
            .sortWithinPartitions("bundle", "frame", "offset")
            .mapInArrow(read_frames, RECORD_SCHEMA)
        )

    def pages(self, record_ids_df: DataFrame | None = None) -> DataFrame:
        """Return `record_id`, `page_id`, `url` and `html` for the records selected by `read`.

        Revisits resolve to the html of their response, even if it was not requested. Each
        referenced response is fetched once and materialized, so AQE can split the skewed
        join when one response has many revisits.
        """
        records_df = stored(self.read(record_ids_df))
        is_revisit = F.col("record_type") == "revisit"
        revisits_df = records_df.where(is_revisit).drop("payload")
        originals_df = stored(
            self.read(revisits_df.selectExpr("refers_to AS record_id"))
            .selectExpr("record_id AS refers_to", "payload")
            .dropDuplicates(["refers_to"])
        )
        resolved_df = records_df.where(~is_revisit).unionByName(
            revisits_df.join(originals_df, "refers_to")
        )
        return resolved_df.selectExpr(
            "record_id", "page_id", "url", "string(payload) AS html"
        )
