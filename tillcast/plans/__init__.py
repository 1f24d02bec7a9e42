"""Predefined queries over the retail tables, each a function of ``(spark, data_dir)``.

A plan only connects tables to operators and jobs. Plans that write data use a new scratch folder;
call the underlying job to choose the output paths. Each module has a companion ``*_sql`` module
with independent DuckDB SQL implementations, which the tests use as a reference.
"""

BY_STORE = ("store_id",)
BY_SEGMENT = ("segment",)
