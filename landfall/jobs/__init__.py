"""Ready-to-run jobs: each takes a SparkSession and the folder holding the tables.

The folder holds one Parquet file per table (load_entities, field_mappings, job_markers,
landing_files, landed_records, load_audit).  Every job reads the tables it needs and
returns a lazy DataFrame; jobs that load data write their targets first.
"""
