"""Named queries over a log archive, each a function of ``(spark, data_dir)`` that returns a DataFrame.

A report composes operators over the archive's tables. A replay runs a real batch or streaming job against the
archive, writes its outputs to a scratch directory, and returns them.
"""
