"""squadlake: season-by-season football squad analytics on Spark.

The library turns landed squad-site pages and roster record batches into a
typed roster history, a star schema (nation, team, role and player
dimensions plus a season fact), quality-gate results and dashboard marts.
Every job is a DataFrame plan; see README.md for the module map.
"""

__all__ = ["config", "session"]
