"""DuckDB reference queries for the SQL-expressible results of :mod:`churnlab.plans.modelling`."""

from churnlab.plans.upkeep_sql import MERGE_LOG_DELIVERY, UPSERT_USER_TABLE

# Users on the risk list, with their event counts and downgrade labels.
CURRENT_USERS = f"""
SELECT user_id, count(first_name) AS events, downgrade
FROM ({UPSERT_USER_TABLE}) JOIN ({MERGE_LOG_DELIVERY}) USING (user_id)
WHERE churn = 0 GROUP BY user_id, downgrade
"""
