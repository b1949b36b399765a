"""Streaming jobs that incrementally update tables as new files arrive.

Rows can arrive weeks late and must still be included, so no job uses a watermark. State that grows
with the number of station-days is persisted in tables rather than held in executor memory.
"""
