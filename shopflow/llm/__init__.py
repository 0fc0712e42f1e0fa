"""Training-data operators: filtering, deduplication, mixing, scoring and tokenisation of text.

Each module holds one operator with its general interface, and a query of
``(spark, tables_dir)`` that applies it to a whole table.  Nothing outside this
package imports it.
"""
