"""Compute digests of formatted conversations to verify that formatting is lossless and the loss mask is correct."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, length, lit, transform
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from callworthy.llm.chat import ChatTemplate

_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_ROWS_PER_BATCH = 10_000


def digest_conversations(
    parts: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return one digest row per conversation, using only the text and loss mask from ``format_conversations``.

    ``turns_sha256`` hashes the newline-terminated role and text of each of the ``n_turns`` turns. ``loss_sha256``
    hashes the ``loss_chars`` code points selected by the mask. Parts are hashed incrementally, so memory use does not
    depend on conversation length.
    """
    formatted = col("formatted")
    lines = transform(
        template.parse(formatted),
        lambda turn: concat_ws("\n", turn.role, turn.text, lit("")),
    )
    parsed = parts.select(
        "conv_id",
        "part",
        lines.alias("turns"),
        template.masked_text(formatted, col("loss_spans")).alias("masked"),
        length(formatted).alias("n_chars"),
    )
    schema = StructType([parts.schema["conv_id"], *StructType.fromDDL(_DIGEST_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        digests = (
            {"conv_id": key} | _digest_conversation(group)
            for key, group in groupby(rows, itemgetter("conv_id"))
        )
        while chunk := list(islice(digests, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return (
        parsed.repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(digest_partition, schema)
    )


def _digest_conversation(parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        turns_hash.update("".join(part["turns"]).encode())
        loss_hash.update(part["masked"].encode())
        counts["n_turns"] += len(part["turns"])
        counts["loss_chars"] += len(part["masked"])
        counts["formatted_chars"] += part["n_chars"]
    return counts | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
