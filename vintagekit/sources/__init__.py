"""Readers and writers: declared table schemas, release grids, workbook decoding, atomic sinks."""
