"""Continuous forms of the batch jobs, on Structured Streaming.

Each stream reads landed files with a file source, handles every
micro-batch with ``foreachBatch`` and writes with keyed, idempotent steps,
so a replayed batch or a restart from the checkpoint neither loses nor
repeats rows.  Run them with ``trigger(availableNow=True)`` from a scheduler,
or with a processing-time trigger as a service.
"""
