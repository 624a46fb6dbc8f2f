"""Ingestion jobs: the workbook inbox, its catalogue and headers, and links to published reports."""
