"""Jobs: each public function takes (spark, data_dir) and returns a DataFrame.

Modules ending in ``_sql`` hold DuckDB SQL stating the same results
naively, used by the tests."""
