"""quarry: Spark DataFrame jobs for text analytics and vehicle-marketplace clickstream analytics.

The library is a set of plain ``DataFrame -> DataFrame`` functions that chain with
``df.transform``. Sub-packages:

* ``quarry.functions``  column expressions (tokenising, parsing, hashing, moments)
* ``quarry.sources``    readers and writers for the text, CSV, TSV, Avro and Parquet inputs
* ``quarry.operators``  the data work: text statistics, indexes, event parsing, sessions,
  vehicle reports, sketches, graph components and models
* ``quarry.plans``      named jobs that read a folder of tables and return one DataFrame each
* ``quarry.streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
