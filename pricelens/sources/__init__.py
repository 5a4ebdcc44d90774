"""Readers and writers: CSV extracts, JDBC tables, report files and working folders."""
