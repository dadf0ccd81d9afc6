"""Jobs, one module per subject.  Each job is ``job(spark, root) -> DataFrame``.

``root`` is the folder holding the raw tables (``<root>/<table>.parquet``).
Jobs that write (storage layouts, quarantines) write below the session's
checkpoint folder, in a fresh folder per run.
"""
