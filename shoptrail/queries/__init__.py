"""Predefined queries: each takes a SparkSession and an input directory and returns a DataFrame.

Queries that write outputs use a new directory under ``spark.checkpoint.dir``. To choose the
output directory, call the corresponding job in ``shoptrail.plans`` directly.

Queries that can be expressed in SQL have a matching ``*_SQL`` constant, written in DuckDB's
dialect over views named after the input tables. This reference SQL favours clarity over
scalability, and the tests check each query's result against it.
"""
