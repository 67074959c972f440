"""Readers of the raw inputs and extracts, and the writers of results."""

from dimsmith.sources.extracts import (
    SalesSources,
    load_sales_sources,
    read_table,
    scan_conformed,
    table_path,
)

__all__ = ["SalesSources", "load_sales_sources", "read_table", "scan_conformed", "table_path"]
