"""Structured Streaming jobs: the change feed kept applied, live stock, a live
dashboard, refresh bursts, and checkout, refund and cart requests decided as
they arrive.

Micro-batch handlers write every output under a folder named by the batch id
and overwrite it on replay, so a replayed micro-batch writes the same output
and a restart from the checkpoint neither loses nor double-counts anything.
"""
