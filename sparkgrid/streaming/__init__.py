"""Structured Streaming versions of the sensor jobs.

Sources are file streams of raw feed rows read with an explicit schema.  Each
job keeps its checkpoint under its output folder, so a stopped job resumes
where it left off; sinks are either Spark's exactly-once file sink or
``foreachBatch`` writers that replace the folder of their own micro-batch, so
a replayed batch never counts twice.
"""
