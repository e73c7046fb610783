"""landlens: Vietnamese real-estate listings to appraisal-ready tables on Spark.

Sub-packages: ``sources`` (tables in and out), ``functions`` (column
expression building blocks), ``operators`` (DataFrame operators and column
rules), ``plans`` (end-to-end jobs, one per query) and ``streaming``
(Structured Streaming jobs).
"""
