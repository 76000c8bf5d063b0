"""Structured Streaming jobs that incrementally update stored tables as exports arrive.

Exports can arrive weeks late and must still be counted, so no job sets a watermark. Running totals
are kept in streaming state. Order-dependent results, such as ranks and bursts, are recomputed from
stored rows for only the keys affected by a micro-batch.
"""
