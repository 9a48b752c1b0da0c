"""Small synthetic corpora for tests."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = """row size score word count rank position document fingerprint digest node quality
    spans coded n_tokens target payload page parts formatted id _range dotted.name""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Éa ÉA éa joined too \x1c\x85 \x00 😀😀 漢字",
    "a\n\n \n \na\r\na\n",
    "x" * 3_000,
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return words((text or "").encode().lower().decode())


def generate_prose(num_words: int, seed: int) -> str:
    """Generate sentences that mix synthetic words with English stop words."""
    rng = random.Random(seed)

    def generate_word(position: int) -> str:
        if position % 3 == 0:
            return rng.choice(["the", "of", "and", "The", "to"])
        stem = "".join(rng.choices(["ka", "lo", "mi", "ren", "tu", "sé", "bar"], k=3))
        return stem + {13: ".", 28: ".\n"}.get(position % 30, "")

    return " ".join(map(generate_word, range(num_words)))


def make_edge_case_documents() -> list[tuple]:
    """Build (id, text) rows with nulls, a very long text, ties, and a duplicate row and id."""
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(30_000, 0),
        *(generate_prose(20 + 7 * i, i) for i in range(1, 34)),
    ]
    rows = list(enumerate([*texts, texts[9], texts[9].upper(), texts[30] + " more"]))
    return [
        *rows,
        rows[20],
        (21, generate_prose(60, 99)),
        (None, texts[12]),
        (None, None),
        (-5, texts[14]),
    ]


def write_table(data_dir: Path, name: str, table: pa.Table, num_files: int = 3) -> str:
    """Write a table as `num_files` Parquet files, adding columns to test name collisions."""
    for column in CONFLICTING_COLUMNS:
        table = table.append_column(
            column, pa.array(["extra"] * len(table), pa.string())
        )
    (data_dir / f"{name}.parquet").mkdir(parents=True)
    for i in range(num_files):
        part = table.take(pa.array(range(i, len(table), num_files), pa.int64()))
        pq.write_table(part, data_dir / f"{name}.parquet" / f"{i}.parquet")
    return str(data_dir)


def write_documents(data_dir: Path, rows: list[tuple], num_files: int = 3) -> str:
    """Write (id, text) or (id, text, source) rows to the `documents` table."""
    sources = ["web", "Web", "books", "é", None]
    records = [
        {
            "doc_id": doc_id,
            "text": text,
            "source": source[0] if source else sources[(doc_id or 0) % len(sources)],
            "n_chars": None if text is None else len(text),
        }
        for doc_id, text, *source in rows
    ]
    return write_table(
        data_dir,
        "documents",
        pa.Table.from_pylist(records, DOCUMENTS_SCHEMA),
        num_files,
    )


def read_documents(data_dir: str, *extra_columns: str) -> list[tuple]:
    table = pq.read_table(
        f"{data_dir}/documents.parquet", columns=["doc_id", "text", *extra_columns]
    )
    return [tuple(row.values()) for row in table.to_pylist()]
