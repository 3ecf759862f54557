"""Structured Streaming loads over the server event log.

Every stream reads landed event files with the declared event schema, keeps
its progress in a checkpoint folder, and writes output that a restart from
that checkpoint neither loses nor repeats:

* ``login_events_stream`` appends through the file sink, whose commit log
  makes each micro-batch land exactly once;
* the de-duplicating streams use ``foreachBatch`` and make each batch
  idempotent: a batch's output goes to its own ``evnt_dt=…/batch_id=…``
  folders and is overwritten if the batch is replayed, and rows already stored
  by earlier batches of the same days are removed by an anti join;
* the token status stream upserts the hash buckets a batch touches.
"""
