"""Structured Streaming jobs that update tables incrementally as files arrive.

Feed pages can arrive days late and must still be processed, so no job uses a watermark. Without
one, a state store would grow unbounded. Each job therefore keeps its state in Parquet tables
partitioned by day or year, and a micro-batch reads only the affected partitions.

Every job takes a ``state_dir`` for its checkpoint and tables. It processes all available files and
returns the stored result, or keeps running if ``every`` sets a trigger interval such as
``"30 minutes"``. Restarting with the same directory resumes without losing or duplicating rows.
"""
