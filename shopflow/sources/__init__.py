"""Readers of the input tables, the keyed-merge table store and JDBC scans."""
