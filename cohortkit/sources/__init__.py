"""Sources and sinks: sheet readers, snapshots, CSV and JSON exports, file manifests."""

from cohortkit.sources.manifest import file_manifest, list_files
from cohortkit.sources.sheet import (
    SheetColumn,
    dictionary_from_rows,
    load_dictionary,
    read_sheet_csv,
    read_sheet_parquet,
    type_cell,
    type_sheet,
)
from cohortkit.sources.sinks import (
    load_snapshot,
    save_snapshot,
    to_json_docs,
    unnest_child,
    write_csv,
    write_nested_json,
    write_split,
)

__all__ = [
    "SheetColumn",
    "dictionary_from_rows",
    "file_manifest",
    "list_files",
    "load_dictionary",
    "load_snapshot",
    "read_sheet_csv",
    "read_sheet_parquet",
    "save_snapshot",
    "to_json_docs",
    "type_cell",
    "type_sheet",
    "unnest_child",
    "write_csv",
    "write_nested_json",
    "write_split",
]
