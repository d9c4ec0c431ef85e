"""Jobs: one function per job, taking ``(spark, folder)`` and returning its result."""
