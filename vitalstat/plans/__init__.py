"""Batch analyses.

Each module holds pure ``DataFrame -> DataFrame`` analyses, the job functions that load the
survey tables from a folder and run them (``run_<analysis>(spark, tables_dir)``), and, where
a query's result can be stated in SQL, that statement as a reference for testing.
"""
