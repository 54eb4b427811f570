"""DuckDB reference SQL for the win rates in :mod:`modelyard.plans.agents`."""

EPISODE_WIN_RATES_SQL = """
SELECT run_id, count(*) AS n_episodes, count(*) FILTER (reward = 1) AS n_wins, n_wins / n_episodes AS win_rate
FROM (FROM transitions QUALIFY row_number() OVER (PARTITION BY run_id, episode ORDER BY step DESC) = 1)
GROUP BY run_id
"""
