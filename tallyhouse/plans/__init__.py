"""ETL jobs that turn portal disclosures into published reports.

Each job takes DataFrames and an output folder, and writes only to its own subfolders of that folder.
"""
