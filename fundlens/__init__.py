"""fundlens: company-fundamentals analytics on Apache Spark.

Reads regulatory filing dumps, company-facts documents and vendor statements,
normalises tagged facts into typed per-company, per-period tables, keeps those
tables current with keyed upserts, derives free cash flow, EBITDA and growth,
and screens whole markets -- all as DataFrame-to-DataFrame functions.

Sub-packages:

* ``sources``   -- readers for every input layout, and CSV export.
* ``functions`` -- column expressions for parsing, growth and formatting.
* ``operators`` -- reusable table operators: upserts, dedupes, panel windows.
* ``plans``     -- the pipelines and screens composed from the operators.
* ``streaming`` -- incremental loading of landed quarter folders.
* ``jobs``      -- one ``(spark, folder)`` entry point per published job.
"""

__version__ = "0.1.0"
