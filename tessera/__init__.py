"""tessera: ETL, dimensional modelling, incremental maintenance, data quality and
reporting jobs expressed as Spark DataFrame functions.

Subpackages
-----------
functions   column expressions (date parsing, text cleaning, money formatting)
operators   reusable DataFrame -> DataFrame operators (keys, lookups, ties,
            quality checks, change application)
sources     readers and writers (Parquet tables, CSV, JDBC, binary files,
            document store, table lifecycle)
plans       domain jobs composed from the above: visits, warehouse, shop,
            documents, profiles, films, lessons
streaming   Structured Streaming jobs that keep results current
"""

__version__ = "0.1.0"
