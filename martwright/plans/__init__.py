"""Reports and jobs, organized by business domain.

In each package, the topic modules transform DataFrames, `queries` holds the entry points that take
`(spark, data_dir)`, and `sql` provides equivalent reference SQL for the tests.
"""
