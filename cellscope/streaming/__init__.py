"""Incremental jobs over feeds that keep arriving as files.

Every job reads a landing folder with Structured Streaming, keeps its progress
in a checkpoint folder and can be stopped and restarted at any point:

* stateless splits and parses append to file sinks, which commit each
  micro-batch exactly once;
* deduplication and counts across micro-batches use Spark's state store;
* results that micro-batches add to are kept in tables of ``batch_table``, which
  merges small parts and shows readers each change whole;
* dwell statistics recompute the hours of the subscribers a micro-batch touches.
"""
