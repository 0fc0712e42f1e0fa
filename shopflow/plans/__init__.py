"""Whole queries over a folder of input tables.

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame; jobs
that maintain tables write them under a fresh folder of the session's checkpoint
root and return the table as read back.
"""
