"""DuckDB reference SQL for the queries in :mod:`modelyard.plans.dialogues`."""

from modelyard.plans.dialogues import DEFAULT_OBJECTIVE, OBJECTIVES

DEDUPLICATED_TURNS_SQL = """
SELECT *, chr(10) || role || ': ' || text AS line
FROM (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text
      FROM conversations WHERE turn IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY conv_id, turn ORDER BY role, text) = 1
"""

TRANSCRIPTS_SQL = f"""
SELECT conv_id, count(*) AS n_turns, string_agg(line, '' ORDER BY turn) AS transcript
FROM ({DEDUPLICATED_TURNS_SQL}) GROUP BY conv_id
"""

TURN_PROMPTS_SQL = f"""
SELECT conv_id, turn, role, context,
       'You are agent ' || role || '. Your objective is: ' || coalesce((MAP {OBJECTIVES})[role], '{DEFAULT_OBJECTIVE}')
           AS system_prompt,
       'Here is the context so far: ' || context || '\nRespond with your next action or message.' AS user_prompt
FROM (SELECT *, coalesce(string_agg(line, '') OVER earlier, '') AS context FROM ({DEDUPLICATED_TURNS_SQL})
      WINDOW earlier AS (PARTITION BY conv_id ORDER BY turn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
"""

SPEAKER_HISTORY_SQL = f"""
SELECT conv_id, turn, role, list(text) OVER (PARTITION BY conv_id, role ORDER BY turn) AS history
FROM ({DEDUPLICATED_TURNS_SQL})
"""
