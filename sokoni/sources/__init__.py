"""Reading the exports (Parquet, CSV, workbook tabs) and publishing tables."""
