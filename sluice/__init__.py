"""sluice: incremental ELT on Spark.

Weekly petroleum series arrive as landed REST pages and append-only raw load
logs; shop records arrive as seed tables and a daily order change feed. The
package types and deduplicates them (latest load wins), builds monthly marts,
customer dimensions, incremental facts and type-2 history, and checks column
quality along the way. Every step is a DataFrame function that Spark plans as
a whole; stateful steps take the old table and return the new one.

Subpackages:

- ``functions``: column expressions (date and number parsing, money, JSON).
- ``operators``: relational building blocks, incremental maintenance, checks.
- ``sources``: landed payloads, seeds, the REST data source and the warehouse.
- ``plans``: the named models and end-to-end jobs composed from the above.
- ``streaming``: Structured Streaming refreshes over landed files.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
