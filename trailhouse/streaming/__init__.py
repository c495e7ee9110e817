"""Structured Streaming jobs that incrementally update tables as source files arrive.

Rows can arrive weeks late or be dated years in the future, so no job uses a watermark. Visitor
state is stored in tables partitioned by event date, and each micro-batch reads only the
partitions it affects.
"""
