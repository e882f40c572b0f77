"""Readers and writers: tables, delimited text, corpora, JDBC and layouts."""
