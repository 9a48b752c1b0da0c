"""Predefined corpus jobs with the signature `(spark, data_dir)`.

Each job applies one operator to an entire table and reports on every row. Large
operator outputs are reported as digests so that two runs can be compared
cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.llm.bpe import BytePairCodec
from tilth.llm.chat import (
    INSTRUCTION_TEMPLATE,
    format_conversations,
    extract_loss_mask_text,
)
from tilth.llm.jaccard_join import jaccard_join
from tilth.llm.language_model import train_language_model
from tilth.llm.mixing import assign_schedules_round_robin, plan_curriculum
from tilth.llm.quality import BASE_RULES, quality
from tilth.llm.search import SearchIndex
from tilth.llm.secret_scan import SECRET_PATTERNS, RANDOM_KIND, SecretScanner
from tilth.llm.staging import stored
from tilth.llm.token_counts import compute_length_histogram
from tilth.llm.warc import WarcArchive
from tilth.operators.joins import join_lookup
from tilth.storage import estimate_size_bytes, create_workspace

# Weights at the start, middle and end of training, averaging 5, 2 and 1. The bulk
# sources dominate early, and weight shifts to the scarcer ones towards the end.
SCHEDULES = ((6, 5.5, 3), (1.5, 1.75, 3), (0.5, 0.75, 2))

_SMALL_FILE_BYTES_PER_CORE = 16 << 20


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table, repartitioning a single small file (often one row group) over cores."""
    df = spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")
    cores = spark.sparkContext.defaultParallelism
    is_small = estimate_size_bytes(df) < cores * _SMALL_FILE_BYTES_PER_CORE
    return df.repartition(cores) if is_small and len(df.inputFiles()) == 1 else df


def _sha256(value: Column | str) -> Column:
    return F.sha2(value, 256)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a hidden Markov model with 1/7 of the documents held out, then score all documents."""
    docs = read_table(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 7).eqNullSafe(2)
    scores = train_language_model(docs.where(~held_out)).score(docs)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least 0.85 on four-word shingles."""
    return jaccard_join(read_table(spark, data_dir), words=4, similarity=0.85).groups()


def related_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 search hits for every 20th document, using its full text as the query."""
    docs = read_table(spark, data_dir)
    queries = docs.where("doc_id % 20 = 0").selectExpr("doc_id AS query_id", "text")
    return SearchIndex.build(docs).search(queries)


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents by token length, with the tokens retained at each length as context limit."""
    return compute_length_histogram(
        read_table(spark, data_dir), BytePairCodec().length()
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secrets in each document as `kind:start:end`, and count them by kind."""

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.concat_ws(",", entries)

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")

    spans = SecretScanner().scan()["spans"].alias("spans")
    scanned = read_table(spark, data_dir).select("doc_id", spans)
    pattern_spans = F.filter("spans", lambda span: span["kind"] != RANDOM_KIND)
    return scanned.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in SECRET_PATTERNS),
        _sha256(format_spans(pattern_spans)).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        count_spans(RANDOM_KIND).alias("n_random"),
    )


def chat_report(turns: DataFrame) -> DataFrame:
    """Format conversations, parse them back, and report counts and digests for each."""
    examples = format_conversations(turns).withColumns(
        {
            "turns": INSTRUCTION_TEMPLATE.parse(F.col("formatted")),
            "learnt": extract_loss_mask_text(),
        }
    )
    lines = F.transform(
        "turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    )
    return examples.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        _sha256(F.concat_ws("", lines)).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        _sha256("learnt").alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "n_escaped",
        "round_trip",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the quality rules on each document and list the rules it fails."""
    evaluated = read_table(spark, data_dir).select("doc_id", quality().alias("quality"))
    count_fields = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    failed = F.col("quality.failed")
    return evaluated.select(
        "doc_id",
        *(f"quality.counts.{name}" for name in count_fields),
        F.arrays_overlap(failed, F.lit([rule.name for rule in BASE_RULES])).alias(
            "base_failed"
        ),
        (F.size(failed) == 0).alias("kept"),
        F.concat_ws(",", failed).alias("failed_rules"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, reporting digests of the token ids and decoded bytes."""
    encoded = read_table(spark, data_dir).select(
        "doc_id", BytePairCodec().round_trip().alias("coded")
    )
    return encoded.select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        _sha256(F.concat_ws(" ", F.col("coded.ids").cast("array<string>"))).alias(
            "ids_sha256"
        ),
        _sha256("coded.decoded").alias("decoded_sha256"),
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize a training order from `SCHEDULES` and report the words sampled per document."""
    docs = read_table(spark, data_dir)
    curriculum = plan_curriculum(docs, assign_schedules_round_robin(docs, SCHEDULES))
    usage = (
        stored(curriculum.order())
        .groupBy("row")
        .agg(
            F.sum("size").alias("taken"),
            F.min("position").alias("first_position"),
            F.max("position").alias("last_position"),
        )
    )
    return (
        curriculum.supply.join(usage, "row", "left")
        .fillna({"taken": 0})
        .select("doc_id", "size", "source_size", "target", *usage.columns[1:], "source")
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, read them back, and report each record's resolved payload."""
    archive = WarcArchive(spark, create_workspace(spark, "archive"))
    archive.write(read_table(spark, data_dir, "pages"))
    records = stored(
        archive.read().select(
            "page_id",
            "record_type",
            F.coalesce("refers_to", "record_id").alias("response_id"),
            F.length("payload").cast("long").alias("payload_bytes"),
            F.sha1("payload").alias("payload_digest"),
        )
    )
    is_revisit = F.col("record_type") == "revisit"
    responses = records.where(~is_revisit)
    originals = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    revisits = records.where(is_revisit).drop("payload_bytes", "payload_digest")
    return responses.unionByName(
        join_lookup(revisits, originals, ["response_id"], "left"),
        allowMissingColumns=True,
    ).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
