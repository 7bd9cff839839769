"""Readers for the replicated ERP tables, and the keyed target they are loaded into."""

from granary.sources.keyed_target import KeyedTarget
from granary.sources.run_log import RunLog, StreamRuns
from granary.sources.tables import CODE_COLUMNS, SCHEMAS, Tables, read_table, table_path, trim_codes

__all__ = ["CODE_COLUMNS", "KeyedTarget", "RunLog", "SCHEMAS", "StreamRuns", "Tables", "read_table", "table_path", "trim_codes"]
