"""ridelake: a Spark lakehouse for taxi trip records.

Monthly meter exports arrive as Parquet files whose schemas drift. The library lands them,
conforms every file to one trip contract, removes repeated trips into a day-partitioned silver
table, models silver as a star schema and a flat fact, publishes all of it as SQL tables, and
answers revenue, demand, duration and data-quality questions over them.

Layout:
    functions/   column expressions (surrogate keys, calendar parts, exact conversions)
    operators/   DataFrame -> DataFrame building blocks (conform, dimensions, z-order, graph)
    sources/     readers for delivered trip tables and landed Parquet files
    sinks/       table publishing with whole-table swap and partition-level overwrite
    plans/       the silver, gold and report transformations
    streaming/   Structured Streaming versions of the loading jobs
    jobs/        runnable jobs: each takes a SparkSession and the folder of delivered tables
"""

__version__ = "0.1.0"
