"""Every job and report, exposed as a function of ``(spark, data_dir)`` that returns its result as a DataFrame.

``data_dir`` is the path of a :class:`~trendmart.sources.data_folder.DataFolder`. It is never modified: jobs that
write use a copy in the shared scratch folder, so these functions act as dry runs.
The files in ``sql/`` contain equivalent DuckDB queries, and the tests compare the results.
"""
