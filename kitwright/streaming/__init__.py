"""Structured Streaming jobs that incrementally update a stored table as files arrive.

Rows can arrive days late and must not be dropped, so no job sets a watermark. State is stored in
tables next to the checkpoint, where regular joins can spread a hot key across many tasks, and each
micro-batch recomputes only the results that its rows can affect.
"""
