"""Streaming upserts of landed exports into the raw contact table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from callworthy.campaign import CONTACT_TYPES
from callworthy.runtime import run_concurrently
from callworthy.sources.landing import PROVENANCE, parse_exports
from callworthy.sources.tables import require_columns
from callworthy.sources.warehouse import Warehouse
from callworthy.streaming.sinks import UpsertTable, start_stream

CURRENT_CONTACTS_TABLE = "current_contacts"
REJECTED_FILE_LOG_TABLE = "rejected_file_log"
QUARANTINED_LINE_LOG_TABLE = "quarantined_line_log"


def upsert_contacts(
    warehouse: Warehouse,
    lines: DataFrame,
    history: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert a stream of export lines into the contact table, which is initialised from ``history``.

    The latest export wins for each contact, regardless of arrival order. Any export takes precedence over the history.
    """
    require_columns(history, CONTACT_TYPES, "The contact history")
    null_provenance = (
        lit(None).cast(dtype).alias(name) for name, dtype in PROVENANCE.items()
    )
    table = get_current_contacts_table(warehouse)
    table.create(
        history.select(*CONTACT_TYPES).distinct().select("*", *null_provenance)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        exports = parse_exports(batch_df)
        writes = [
            lambda: table.upsert(exports.contacts, batch_id),
            lambda: warehouse.append(
                QUARANTINED_LINE_LOG_TABLE, batch_id, exports.quarantined_lines
            ),
            lambda: warehouse.append(
                REJECTED_FILE_LOG_TABLE, batch_id, exports.rejected_files
            ),
        ]
        run_concurrently(batch_df.sparkSession, writes)

    return start_stream(
        warehouse, CURRENT_CONTACTS_TABLE, lines, process_batch, trigger_interval
    )


def get_current_contacts_table(warehouse: Warehouse) -> UpsertTable:
    return UpsertTable(
        warehouse, CURRENT_CONTACTS_TABLE, "contact_id", list(PROVENANCE)
    )
