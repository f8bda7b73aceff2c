"""Sources and sinks: topic logs, lake tables and warehouse connections."""

from wattlake.sources.batches import (
    append_batches, compact, read_batches, stream_batches,
)
from wattlake.sources.logs import (
    kafka_topic_stream, read_topic_log, stream_topic_log, table_path, unique_messages,
)
from wattlake.sources.tables import (
    append_stream, overwrite_table, read_table, stream_table,
)

__all__ = [
    "append_batches", "compact", "read_batches", "stream_batches",
    "kafka_topic_stream", "read_topic_log", "stream_topic_log", "table_path",
    "unique_messages", "append_stream", "overwrite_table", "read_table", "stream_table",
]
