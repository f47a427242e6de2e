"""The social-care specification: cohort rules, document sections, the state
machine, deltas, delivery and pre-flight checks, composed from generic operators.

Every public query function takes ``(spark, base_dir, ...)``: ``base_dir`` holds
the extract tables as ``<name>.parquet``; other parameters have the feed's
defaults.
"""
