"""larkspur: cleansing, profiling and publishing of landed tabular records on Spark.

The package is organised by what a piece of code works on:

* ``larkspur.functions`` -- ``Column -> Column`` expressions (text, dates, CSV text, hashing).
* ``larkspur.operators`` -- ``DataFrame -> DataFrame`` steps (cleansing, checks, profiles, ...).
* ``larkspur.sources`` -- readers and writers (CSV, Parquet, delivered-file bodies, dictionaries).
* ``larkspur.plans`` -- whole jobs over a folder of tables, one function per job.
* ``larkspur.streaming`` -- Structured Streaming versions of the recurring loads.

Everything is built from Spark's own expressions so that plans stay inside whole-stage
code generation; nothing here creates a session or changes its settings.
"""

__version__ = "0.1.0"
