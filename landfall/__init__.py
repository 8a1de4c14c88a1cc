"""landfall: a metadata-driven loader for landed CSV files, built on Spark DataFrames.

Control tables (load entities and field mappings) say which landed files feed which
target tables and how every target column is derived and typed.  The package lists the
landing zone, matches files to rules, parses and converts records with built-in Spark
expressions, writes targets to table folders or JDBC databases, and keeps an audit log.
Analyses over the audit log, the inventory and the loaded targets live beside the loader.
"""

__all__ = ["session", "tables"]
