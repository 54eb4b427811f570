"""DuckDB reference SQL for the query in :mod:`modelyard.plans.simulation`."""

from modelyard.plans.dialogues_sql import TRANSCRIPTS_SQL
from modelyard.plans.simulation import AGENTS

AGENT_MESSAGES_SQL = f"""
WITH RECURSIVE turns(conv_id, turn, agent, message, context) AS (
    SELECT conv_id, 0, '', '', transcript FROM ({TRANSCRIPTS_SQL})
    UNION ALL
    SELECT conv_id, turn + 1, {list(AGENTS)}[turn % 3 + 1] AS speaker,
           sha256('You are agent ' || speaker || '. Your objective is: ' || {list(AGENTS.values())}[turn % 3 + 1]
                  || '\nHere is the context so far: ' || context || '\nRespond with your next action or message.')
               AS said,
           context || '\n' || speaker || ': ' || said
    FROM turns WHERE turn < 9
)
SELECT conv_id, (turn + 2) // 3 AS round_no, agent, message FROM turns WHERE turn > 0
"""
