"""Entry points for every table, report and job. Each takes (spark, data_dir) and returns a DataFrame.

`data_dir` contains the Bronze tables and the upload log; see `tillhouse.sources.extract`. Each query is
self-contained: it computes its inputs from the full tables and writes any stored data to a new folder
under `spark.checkpoint.dir`. Where a result can be expressed in plain SQL, `<query>.sql` next to the
function provides an independent implementation, loaded by `tillhouse.queries.plain_sql`.
"""
