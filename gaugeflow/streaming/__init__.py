"""Structured Streaming jobs over topic records and series files.

Every job reads a stream, and in ``foreachBatch`` writes each trigger's
output to its own ``batch=<id>`` folder with overwrite, so a trigger that is
replayed after a failure (Spark replays the same input for the same batch
id from its checkpoint) replaces its own files instead of adding to them.
The per-bucket work reuses the batch operators, so stream and batch share
one definition of every statistic and rule.

A bucket is closed once the latest arrival time seen, minus the allowed
lateness, has passed its end: records arrive in arrival order and later
records whose reading time falls before that point are dropped as late, so
a closed bucket can no longer change.  Closing depends only on the records
seen, never on trigger boundaries, which keeps the results identical
however the input is split into triggers.  Two inputs change what closes a
bucket: ticks of a clock close them while a topic is silent, and a backlog to
catch up with holds them open until its slowest partition has passed them.
"""
