"""DuckDB reference SQL for the contents of the :mod:`modelyard.plans.mail` tables after a poll."""

POLLED_MAILBOX_SQL = """
SELECT DISTINCT msg_id, mailbox, received_at, [l FOR l IN m.label_ids IF l IS DISTINCT FROM 'UNREAD'] AS label_ids,
       coalesce(list_contains(m.label_ids, 'UNREAD'), false) AS has_task
FROM mail_messages m
"""

TASKS_SQL = """
SELECT DISTINCT msg_id, mailbox, received_at,
       coalesce([coalesce(h.value, '') FOR h IN payload.headers IF h.name = 'Subject'][1], 'No Subject') AS subject,
       'Not started' AS status,
       to_json({'parent': {'database_id': 'tasks'},
                'properties': {'Name': {'title': [{'text': {'content': subject}}]},
                               'Status Update': {'status': {'name': status}}}})::VARCHAR AS task_json
FROM mail_messages WHERE list_contains(label_ids, 'UNREAD')
"""
