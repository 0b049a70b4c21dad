"""Streaming jobs: event archive, rollup totals, running counts and catalog refresh.

Every job is exactly-once without deleting output: each micro-batch's writes
are appends whose rows are fully determined by the batch's input and by what
earlier, committed batches wrote, so a replayed batch adds nothing new and
readers drop repeated rows by key.
"""
