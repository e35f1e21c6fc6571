"""tillroll: retail catalog and sales analytics on Spark.

The package turns landed shop data (product feed pages, product HTML pages,
catalog snapshot rows and daily sales rows) into a ten-table dimensional
warehouse with content-hash keys and insert-only merges, and answers revenue
rankings over it.  Every job is a DataFrame plan; nothing is collected to the
Spark driver.

Layout:

* ``functions``  column expressions: keys, text cleaning, parsing, labels.
* ``sources``    reading landed tables and files, writing CSV/Parquet sinks.
* ``operators``  DataFrame -> DataFrame building blocks (catalog, warehouse,
                 reports, audits, sales generation, merges).
* ``plans``      runnable jobs over a folder of landed tables, each a function
                 of ``(spark, data_dir)``.
* ``streaming``  Structured Streaming maintenance of the fact and colour tables.
"""

__version__ = "0.1.0"
