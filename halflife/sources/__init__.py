"""Sources: the message bus, the product catalog and table folders."""

from halflife.sources.bus import (
    BUS_RECORD_SCHEMA,
    IDENTITY,
    bootstrap_from_connection_string,
    kafka_options,
    read_bus_records,
    stream_bus_records,
)
from halflife.sources.catalog import catalog_conflicts, category_index, load_catalog
from halflife.sources.tables import read_table, table_path

__all__ = [
    "BUS_RECORD_SCHEMA",
    "IDENTITY",
    "bootstrap_from_connection_string",
    "catalog_conflicts",
    "category_index",
    "kafka_options",
    "load_catalog",
    "read_bus_records",
    "read_table",
    "stream_bus_records",
    "table_path",
]
