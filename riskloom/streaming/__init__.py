"""Structured Streaming jobs. Each keeps its output exact whatever the batch sizes and
arrival order, and survives restarts from its checkpoint:

* every micro-batch is first appended to a bucketed ledger under ``batch_id=<n>``
  (overwritten if the batch is replayed after a failure, so nothing doubles);
* outputs are partitioned by the same key bucket and only the buckets touched by the
  batch are recomputed from the ledger and replaced (dynamic partition overwrite).

A key's result depends only on the key's own rows, so recomputing touched buckets
gives exactly the batch result, and late or re-delivered rows are never dropped.
"""
