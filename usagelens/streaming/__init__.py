"""Incremental loads as Structured Streaming queries over landed files.

Both streams read landed files as they arrive, apply each micro-batch with
``foreachBatch`` to versioned tables, and record every applied batch in a
commit log.  A restarted query resumes from its checkpoint; a replayed batch
whose id is already committed is skipped.  There is no watermark: a late or
corrected file is applied like any other, and the order in which files
arrive does not change the final tables.
"""
