"""clickstar: a PySpark clickstream warehouse.

Raw product-view messages are decoded with a fixed event schema, enriched with
device, domain, country and time attributes, loaded idempotently into a star
schema of six dimensions and one fact table, and summarised by traffic reports.
Batch loads and Structured Streaming micro-batches share the same DataFrame code.
"""

__version__ = "0.1.0"
