"""Builders for small test input tables. All records are synthetic."""

import json
import math
import random
import uuid
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from callworthy.campaign import (
    CONTACT_TYPES,
    HIGH_SEASON,
    MONTHS,
    REQUEST_TYPES,
    external_name,
)
from callworthy.sources.tables import TABLE_SCHEMAS, to_ddl, table_path

START_TIME = datetime(2025, 9, 1)

DEFAULT_CONTACT = {
    "contact_id": 1,
    "branch_id": 1,
    "age": 37,
    "job": "services",
    "marital": "single",
    "education": "tertiary",
    "credit_default": "no",
    "balance": 820.5,
    "housing": "no",
    "loan": "no",
    "contact": "telephone",
    "day": 9,
    "month": "jun",
    "duration": 120,
    "campaign": 3,
    "pdays": -1,
    "previous": 0,
    "poutcome": "unknown",
    "y": "no",
}

EDGE_CASE_VALUES = {
    "age": [0, 240],
    "job": ["", "OVERALL", "Services ", "régisseur", "会社員", "😀", "\uffee"],
    "marital": ["Single", "a=b"],
    "balance": [-0.0, 1e12, -1e9],
    "month": ["MAR", "may "],
    "campaign": [0],
    "pdays": [-2, 2**31 - 1],
    "previous": [-1, 180],
    "y": ["YES", "1", ""],
}


def make_contact(contact_id: int, **overrides: object) -> dict:
    return DEFAULT_CONTACT | {"contact_id": contact_id} | overrides


def make_random_contacts(n: int, seed: int = 0, odd_share: float = 0.01) -> list[dict]:
    """Generate random contacts, including edge-case values and duplicates.

    High season, a previous success and age over 60 raise the odds of conversion. The data is skewed: about 40% of
    rows belong to branch 1, and about 40% have a zero balance.
    """
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        pdays = rng.choice([-1, -1, -1, rng.randint(1, 300)])
        row = make_contact(
            3 * i + 1,
            branch_id=rng.choice([1, 1, 2, 3, 4]),
            age=rng.randint(18, 80),
            job=rng.choice(["services", "admin.", "retired", "unknown"]),
            marital=rng.choice(["single", "married", "divorced"]),
            education=rng.choice(["primary", "secondary", "tertiary"]),
            balance=(
                0.0
                if rng.random() < 0.4
                else round(rng.lognormvariate(6, 1.5) - 200, 2)
            ),
            housing=rng.choice(["yes", "no"]),
            contact=rng.choice(["cellular", "telephone"]),
            day=rng.randint(1, 31),
            month=rng.choice(MONTHS),
            duration=rng.randint(5, 900),
            campaign=rng.randint(1, 6),
            pdays=pdays,
            previous=0 if pdays < 0 else rng.randint(1, 5),
            poutcome="unknown" if pdays < 0 else rng.choice(["success", "failure"]),
        )
        log_odds = (
            -3.5
            + 2.5 * (row["month"] in HIGH_SEASON)
            + 3 * (row["poutcome"] == "success")
            + (row["age"] > 60)
        )
        row["y"] = "yes" if rng.random() < 1 / (1 + math.exp(-log_odds)) else "no"
        for name in list(CONTACT_TYPES)[1:]:
            if rng.random() < odd_share:
                row[name] = rng.choice([None, *EDGE_CASE_VALUES.get(name, [])])
        rows.append(row)
    duplicates = rng.sample(rows, int(n * odd_share))
    return (
        rows
        + duplicates
        + [row | {"contact_id": row["contact_id"] + 1} for row in duplicates[::2]]
    )


def make_random_prospects(n: int, seed: int = 1) -> list[dict]:
    return [
        row
        | {
            "prospect_id": i,
            "listed_at": START_TIME + timedelta(hours=5 * i) if i % 20 else None,
        }
        for i, row in enumerate(make_random_contacts(n, seed, odd_share=0.05)[:n])
    ]


def make_request_body(**overrides: object) -> str:
    return json.dumps(
        {external_name(name): DEFAULT_CONTACT[name] for name in REQUEST_TYPES}
        | overrides
    )


def make_request(
    request_id: int, body: str | None, prospect_id: int | None = 1, day: int = 0
) -> dict:
    sent_at = START_TIME + timedelta(days=day)
    timestamps = {"sent_at": sent_at, "received_at": sent_at + timedelta(minutes=1)}
    return {
        "request_id": request_id,
        "prospect_id": prospect_id,
        **timestamps,
        "body": body,
    }


def make_export_csv(
    contacts: Iterable[dict],
    columns: Iterable[str] = CONTACT_TYPES,
    line_end: str = "\n",
) -> str:
    def format_field(value: object) -> str:
        return (
            '"' + value.replace('"', '""') + '"'
            if isinstance(value, str)
            else "" if value is None else str(value)
        )

    lines = [
        map(external_name, columns),
        *([row[name] for name in columns] for row in contacts),
    ]
    return "".join(";".join(map(format_field, line)) + line_end for line in lines)


def make_landing_file(file_id: int, csv_text: str | None, day: int = 0) -> dict:
    exported_at = START_TIME + timedelta(days=day)
    timestamps = {"exported_at": exported_at, "landed_at": exported_at}
    return {
        "file_id": file_id,
        "file_name": "contacts.csv",
        **timestamps,
        "csv_text": csv_text,
    }


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(to_ddl(TABLE_SCHEMAS[name])))
    )


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(name, rows), to_ddl(TABLE_SCHEMAS[name])
    )


def append_rows(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Append one Parquet file to each named table in ``data_dir``."""
    for name, rows in tables.items():
        table_dir = Path(table_path(str(data_dir), name))
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(name, rows), table_dir / f"{uuid.uuid4().hex}.parquet"
        )
    return str(data_dir)


def read_sample_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def stored_models(data_dir: str) -> dict[str, list[dict]]:
    return {
        name: read_sample_rows(data_dir, name)
        for name in ("stored_lookups", "champion_trees", "challenger_weights")
    }
