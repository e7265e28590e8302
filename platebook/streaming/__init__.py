"""Incremental versions of the chart tables with Structured Streaming.

Each stream writes a *changelog*: every micro-batch's updated rows go to
``<out>/batch=<id>`` through ``foreachBatch``, overwritten on replay so a
restart after a crash never double counts. The newest row of each key is the
maintained table. From time to time that table becomes the new base of the
changelog, so readers need not go through all earlier batches.
"""
