"""staffgrid: workforce and identity data jobs on Apache Spark.

The package turns the request-at-a-time work of a time-tracking back office
(user directory, roles and grants, projects and time entries, login and token
handling, request logs) into DataFrame, Spark SQL and Structured Streaming jobs
that process whole tables of requests at once.

Layout:

* ``schemas``    declared table schemas and column rules
* ``sources``    typed readers, JDBC loading, export/restore, exactly-once append
* ``functions``  Column-expression helpers (collation, hashing, token decoding)
* ``operators``  DataFrame -> DataFrame operators, one module per domain
* ``plans``      multi-step jobs that write and publish table snapshots
* ``streaming``  Structured Streaming jobs over the request and login logs
"""

__version__ = "0.1.0"
