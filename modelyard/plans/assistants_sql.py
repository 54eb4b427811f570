"""DuckDB reference SQL for the dry-run queries in :mod:`modelyard.plans.assistants`."""

from string import Formatter

from modelyard.plans.assistants import (
    CODE_PROMPT,
    NO_RESULTS_MESSAGE,
    REPORT_PROMPT,
    SYSTEM_PROMPTS,
    SUMMARY_PROMPT,
    TEST_PROMPT,
)


def _template_to_sql(template: str) -> str:
    """Convert a format string to a SQL concatenation, replacing each placeholder with the column of that name."""
    parts = [
        f"'{text}' || {name}" if name else f"'{text}'"
        for text, name, _, _ in Formatter().parse(template)
    ]
    return " || ".join(parts)


RESEARCH_SUMMARIES_SQL = f"""
SELECT request_id, n_hits, digest, {_template_to_sql(SUMMARY_PROMPT)} AS prompt,
       coalesce(sha256(prompt), '{NO_RESULTS_MESSAGE}') AS answer
FROM (SELECT request_id, coalesce(text, '') AS text, coalesce(len(hits[1:5]), 0)::INT AS n_hits,
             list_aggregate([concat(h.title, ': ', h.body, ' (', h.href, ')') FOR h IN hits[1:5]], 'string_agg', '\n')
                 AS digest
      FROM tool_requests WHERE tool = 'search')
"""

PLAN_STEPS_SQL = r"""
SELECT request_id, plan_text AS plan,
       [line FOR line IN regexp_split_to_array(plan_text, '\r\n|[\n\r\v\f\x1c-\x1e\x85\x{2028}\x{2029}]')
        IF line[1] BETWEEN '0' AND '9'] AS steps
FROM tool_requests WHERE tool = 'dev' AND plan_text IS NOT NULL
"""

PLANNED_REQUESTS_SQL = f"""
WITH planned AS (
    SELECT request_id, tool, CASE WHEN plan_text NOTNULL THEN 'given' WHEN text <> '' THEN 'planned' ELSE 'failed' END
               AS status,
           coalesce(plan_text, 'Plan ' || sha256('{SYSTEM_PROMPTS["plan"]}\n' || nullif(text, ''))
                               || ':\n1. Design ' || text || '\n2. Implement ' || text) AS plan_text
    FROM tool_requests WHERE tool = 'dev'
)
SELECT request_id, status, plan_text, coalesce(len(steps), 0)::INT AS n_steps
FROM planned LEFT JOIN ({PLAN_STEPS_SQL.replace("tool_requests", "planned")}) USING (request_id)
"""

NUMBERED_STEPS_SQL = f"""
SELECT *, {_template_to_sql(CODE_PROMPT)} AS code_prompt
FROM (SELECT request_id, generate_subscripts(steps, 1)::INT AS step_no, unnest(steps) AS step_text
      FROM ({PLAN_STEPS_SQL}))
"""

PLAN_FILES_SQL = f"""
WITH plans AS (
    SELECT *, '[' || coalesce(array_to_string(['''step_' || n || '.py''' FOR n IN range(1, len(steps) + 1)], ', '), '')
                  || ']' AS modules,
           replace(modules, 'step_', 'test_step_') AS tests
    FROM ({PLAN_STEPS_SQL})
), prompted AS (
    SELECT request_id, 'step_' || step_no || '.py' AS file_name, 'code' AS kind, code_prompt AS prompt
    FROM ({NUMBERED_STEPS_SQL})
    UNION ALL
    SELECT request_id, 'test_step_' || step_no || '.py', 'test', {_template_to_sql(TEST_PROMPT)} FROM ({NUMBERED_STEPS_SQL})
    UNION ALL
    SELECT request_id, 'SUMMARY.txt', 'summary', {_template_to_sql(REPORT_PROMPT)} FROM plans
)
SELECT *, sha256(prompt) AS content FROM prompted
UNION ALL
SELECT request_id, 'PLAN.txt', 'plan', NULL, plan FROM plans
"""

REQUEST_COMPLETIONS_SQL = """
SELECT request_id, sha256(tool || chr(10) || nullif(text, '')) AS completion, completion IS NULL AS failed
FROM tool_requests
"""
