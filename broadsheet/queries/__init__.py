"""Predefined queries over a directory of site tables, each a function of ``(spark, data_dir)``.

Queries that write output use a new directory under ``spark.checkpoint.dir``; call the job in
``broadsheet.plans`` directly to choose the path. The ``*_sql`` modules compute the same results in
plain DuckDB SQL and serve as reference implementations for the tests.
"""
