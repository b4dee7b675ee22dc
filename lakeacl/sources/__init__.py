"""Readers and writers: project tables, policy page files, CSV exports, the metastore and sinks."""

from lakeacl.sources.tables import SCHEMAS, Tables, table_path

__all__ = ["SCHEMAS", "Tables", "table_path"]
