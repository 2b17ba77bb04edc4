"""Streaming jobs that incrementally update stored tables as files arrive.

Data can arrive arbitrarily late, so a watermark would drop rows, and without one state would grow unbounded.
These jobs keep their history in date-partitioned tables instead. A micro-batch appends its changes where
merge-on-read is possible, and otherwise reads only the hours within its time range. Each commit records the ID
of the batch that made it, so a batch replayed after a restart is detected and applied exactly once.
"""
