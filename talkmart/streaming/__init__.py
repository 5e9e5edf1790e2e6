"""Streaming jobs over the landing directories.

Each job takes ``(spark, data_dir, out_dir)``, processes the files that have arrived since its last
run in ``out_dir`` and returns the updated table. Run it as often as the table needs refreshing.
After an interruption, it resumes from its checkpoint without losing or duplicating rows.

Rows may be late, out of order or duplicated, and none may be dropped for lateness. A watermark
could therefore never evict state, so the jobs keep their state in tables on shared storage instead
of on the executors.
"""
