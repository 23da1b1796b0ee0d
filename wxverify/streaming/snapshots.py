"""Continuous document ingest: every landed document appended to the history exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wxverify.plans.ingest import append_new_rows
from wxverify.sources import documents
from wxverify.sources.sinks import stage
from wxverify.streaming.common import start_batches


def start_snapshot_ingest(
    docs: DataFrame, history_path: str, rejects_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Parse each micro-batch of landed documents and append the new rows and rejects.

    Rows whose (location, snapshot, target hour) is already stored are left
    out, so a document landing twice, a replayed batch or a restart adds
    nothing.  A failed document only becomes a reject row.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = stage(documents.parse_documents(batch), "parsed-documents")
        append_new_rows(
            documents.document_rows(parsed), history_path, documents.document_rejects(parsed), rejects_path
        )

    return start_batches(docs, handle, checkpoint, available_now, "snapshot_ingest")
