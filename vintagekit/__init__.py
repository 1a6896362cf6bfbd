"""vintagekit: Spark jobs for revised quarterly statistics about organisations that change over time.

The library loads spreadsheet releases of staff figures (a new quarter plus a restatement of the
previous one), validates them, resolves organisation names against an effective-dated register,
keeps both vintages in one store, and reports the best available figure with the attributes that
were valid at the time and the organisation's present-day successor.

Layout:

* ``functions``  - column expressions (periods, text cleaning, labels, number parsing)
* ``operators``  - DataFrame-to-DataFrame building blocks (vintage preference, interval joins, checks, diffs)
* ``sources``    - table readers, release grids, workbook decoding, atomic sinks
* ``plans``      - the named jobs; each takes ``(spark, tables_dir)`` and returns a DataFrame
* ``streaming``  - Structured Streaming versions of the append-side jobs
"""

__version__ = "0.1.0"
