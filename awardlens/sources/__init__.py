"""Readers and writers: stored tables, CSV files, raw extract lines, archives, workbooks, the yearly store."""
