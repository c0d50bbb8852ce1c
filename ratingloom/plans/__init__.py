"""Ready-made jobs over a folder of tables.

Every job is a function of a session and that folder, and returns a DataFrame. A job that writes
also takes `out_dir`; run again with the same folder, it resumes instead of starting over.

Beside each module, a `*_sql` module states the same results in DuckDB's SQL wherever they are
fixed. The tests hold the jobs to those statements.
"""
