"""Structured Streaming jobs over landed kline messages.

Bars arrive already aggregated and finality is a flag on the message, so no
watermark is used: a late or backfilled bar is merged by key, never dropped.
Sinks are ``foreachBatch`` merges that are safe to replay, and every query
keeps its offsets (and any state) in a checkpoint, so a restart neither loses
nor repeats bars.
"""
