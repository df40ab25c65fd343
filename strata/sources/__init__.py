"""Sources and sinks: CSV extracts in, parquet warehouse tables and views out."""

from strata.sources.csv import read_csv
from strata.sources.tables import BronzeFiles, read_table_files
from strata.sources.warehouse import Warehouse, WriteResult

__all__ = ["read_csv", "BronzeFiles", "read_table_files", "Warehouse", "WriteResult"]
