"""tezgah: retail analytics on Spark.

Point-of-sale lines, supplier orders and store sensor events are loaded
into bronze tables, merged insert-only into silver tables and published as
gold marts and reports. Every job is a DataFrame plan; batch and streaming
share the same column expressions.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
