"""Reading the raw tables and writing the job tables."""

from loginlens.sources.tables import read_table
from loginlens.sources.warehouse import Warehouse, default_warehouse

__all__ = ["read_table", "Warehouse", "default_warehouse"]
