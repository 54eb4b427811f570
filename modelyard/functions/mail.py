"""Column expressions for parsing email messages and building task payloads from them."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_remove,
    coalesce,
    get,
    lit,
    struct,
    to_json,
    when,
)

from modelyard.functions.text import null_to_empty

# Label for unread messages, fallback for a missing subject, and initial task status.
UNREAD = "UNREAD"
DEFAULT_SUBJECT = "No Subject"
NEW_TASK_STATUS = "Not started"


def is_unread(labels: Column | str) -> Column:
    """Check whether ``labels`` contains an exact match for the unread label. Never returns null."""
    return coalesce(array_contains(labels, UNREAD), lit(False))


def remove_unread_label(labels: Column | str) -> Column:
    """Remove all occurrences of the unread label, preserving the order of the remaining labels."""
    return array_remove(labels, UNREAD)


def get_header_value(headers: Column, name: str, default: str) -> Column:
    """Return the value of the first header matching ``name`` exactly, or ``default`` if there is none."""
    first_match = get(F.filter(headers, lambda header: header["name"] == name), 0)
    return when(first_match.isNull(), default).otherwise(
        null_to_empty(first_match["value"])
    )


def build_task_json(subject: Column, status: Column, database_id: str) -> Column:
    """Build the JSON payload that creates a task with the given subject and status in a task tracker."""
    title = array(struct(struct(subject.alias("content")).alias("text")))
    properties = struct(
        struct(title.alias("title")).alias("Name"),
        struct(struct(status.alias("name")).alias("status")).alias("Status Update"),
    )
    parent = struct(lit(database_id).alias("database_id"))
    return to_json(struct(parent.alias("parent"), properties.alias("properties")))
