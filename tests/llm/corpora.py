"""Builders for small test corpora. All texts are synthetic."""

import random
import re
import zlib
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from callworthy.runtime import create_local_df
from callworthy.sources.tables import table_path

SYLLABLES = {
    "north": "th er on an re he in ed nd ha".split(),
    "south": "ción as os ra ta ñ do mi ga ll".split(),
    "east": "да ко ли ст ра но ве ми ть за".split(),
}
# Names that operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "score kept held_out group term n label quality host path features size row position part words "
    "component fingerprint length piece ids lane _row n_words hash bits count item_id root node"
).split()


def make_prose(seed: int, n_words: int, language: str = "north") -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [40, 2, 2, 1])[0] for word in words
    ).strip()


def make_edge_case_texts() -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty, blank and very long texts, special characters, a duplicate and a null id."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\r\n\v\f "),
        (904, make_prose(904, 60_000)),
        (905, "x" * 300_000),
        (906, "ÉCOLE École K K İ \x00 \x1c 😀😀 漢字 end"),
        (907, make_prose(907, 80)),
        (907, make_prose(907, 80)),
        (None, make_prose(908, 70)),
    ]


def make_documents_df(
    spark: SparkSession, rows: list[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a DataFrame of ``doc_id``, ``text`` and ``extra_schema``, plus a dummy column for each conflicting name."""
    df = create_local_df(
        spark, rows, f"doc_id long, text string{extra_schema and ', ' + extra_schema}"
    )
    return df.coalesce(3).withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    )


def write_documents(data_dir: Path, rows: list[tuple]) -> str:
    """Write ``(doc_id, text)`` rows to the ``documents`` table and return the data directory."""
    doc_ids, texts = zip(*rows, strict=True)
    nulls = pa.nulls(len(rows), pa.string())
    table = pa.table({"doc_id": doc_ids, "text": texts, "lang": nulls, "source": nulls})
    pq.write_table(table, table_path(str(data_dir), "documents"))
    return str(data_dir)


def collect_by_id(df: DataFrame) -> dict[int | None, Row]:
    return {row["doc_id"]: row for row in df.collect()}


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def run_reference_sql(data_dir: str, statement: str) -> pa.Table:
    connection = duckdb.connect(config={"temp_directory": ""})
    connection.create_function(
        "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
    )
    connection.read_parquet(table_path(data_dir, "documents")).create_view("documents")
    return pa.table(connection.sql(statement))
