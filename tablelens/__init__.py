"""tablelens: order analytics, exploratory statistics and credit scoring as Spark DataFrame jobs.

Every operator takes DataFrames (and plain parameters) and returns a lazy DataFrame, so
Catalyst sees the whole plan: filters reach the Parquet scan, aggregations combine map-side
and AQE chooses join strategies from measured sizes.

Packages:
    sources    table schemas, readers and writers (Parquet, CSV, bucketed layouts)
    functions  column expressions shared by the operators
    operators  the analyses themselves (commerce, profiling, cleaning, statistics,
               distributions, credit features, modelling)
    plans      jobs of (spark, data_dir) that read the stored tables and run an operator
               or a whole report
    streaming  incremental versions of jobs over tables that arrive as files
"""

__version__ = "0.1.0"
