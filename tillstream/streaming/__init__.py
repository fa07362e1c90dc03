"""Structured Streaming jobs over the transaction topic.

`start_NAME(feed, ...)` starts a job and returns a handle to it. `stream_NAME(spark, data_dir)` runs the
same job until all retained messages are processed, and returns its output table.

No job uses a watermark. Producers replay transactions of any age, so late data is never dropped.
"""
