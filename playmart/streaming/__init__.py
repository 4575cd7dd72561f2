"""Structured Streaming jobs that update warehouse tables as data arrives.

Events can arrive weeks late and must still be counted, so no watermark could safely evict anything
from Spark's state store. The jobs keep their state in tables partitioned by month instead, and
each micro-batch reads only the affected partitions.
"""
