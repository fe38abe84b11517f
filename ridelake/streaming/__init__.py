"""Incremental jobs built on Structured Streaming.

Each run processes the data that has arrived since the previous run and then exits, so any scheduler can
trigger it. No job uses a watermark, so late-arriving data is never dropped.
"""
