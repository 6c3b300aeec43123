"""The analyses bound to a data folder: each function takes ``(spark, data_dir)``.

``data_dir`` holds one Parquet table per input (``ratings.parquet``, ``people.parquet`` ...).
Jobs that write (round trips, quarantine output, stored tables) write under the session's
checkpoint directory, in a new folder per run.
"""
