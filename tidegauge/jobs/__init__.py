"""Entry points for scheduled jobs that read a source and write tables.

``source`` is a path to landed Parquet data, or a DataFrame with the same schema. ``destination``
is a directory of tables. Streaming jobs also take a ``checkpoint`` and return their running query;
batch jobs take an optional ``load_id`` that makes retries of the same run idempotent.
"""
