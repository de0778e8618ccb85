"""Incremental and streaming incident ingestion.

``incidents`` keeps an upserted incident store matched to the registry;
``stream`` feeds it from Structured Streaming file sources; ``refresh``
brings a published panel up to date with new incident versions.
"""
