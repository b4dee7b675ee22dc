"""Access-policy sync for a data lake, written as Spark DataFrame jobs.

The package turns table-level access policies on metastore databases and tables into
file-level ACL work, tracks that work to completion and audits the lake against the
policies. Layout:

- ``sources``: readers and writers for the project tables, page files and exports.
- ``functions``: column expressions shared by the operators (URLs, ACL text, list text).
- ``operators``: functions from DataFrames to DataFrames, one per piece of data work.
- ``plans``: jobs that read the tables of a folder, compose operators and write results.
- ``streaming``: Structured Streaming versions of the stateful jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
