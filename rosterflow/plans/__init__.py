"""Batch jobs, organized by domain.

Each job takes a SparkSession and a source directory and returns a DataFrame. Jobs that write data also take an
`output` directory, which defaults to scratch storage. Jobs are composed of DataFrame-to-DataFrame transformations.
A `.sql` file next to a job contains the equivalent query in plain DuckDB SQL.
"""
