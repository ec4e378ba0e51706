"""Structured Streaming jobs over landed OAI records.

Each job reads ``oai_records`` as a file stream, removes exact repeats with
a streaming de-duplication on ``landing_id`` (its state lives in the
query's checkpoint), and hands every micro-batch to the batch operators.
Sinks are Parquet tables partitioned by ``batch_id``; a micro-batch
overwrites only its own partition, so a batch replayed after a failure
replaces what it wrote before and a restart adds no duplicates. No
watermark is set, so records with old datestamps are never dropped.
"""
