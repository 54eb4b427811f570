"""Backward chaining implemented with joins: match statements to rule consequents and derive their subgoals."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_position,
    bool_and,
    bool_or,
    col,
    concat,
    element_at,
    explode,
    flatten,
    lit,
    posexplode_outer,
    replace,
    reverse,
    size,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from modelyard.functions.arrays import pushdown_barrier, collect_sorted_list, bind_once
from modelyard.functions.text import words
from modelyard.operators.joins import LookupTable
from modelyard.runtime import materialize, get_parallelism

MAX_DEPTH = 10


def _is_variable(word: Column) -> Column:
    return word.startswith("(?") & word.endswith(")")


def _constant_words_key() -> Column:
    """Build a string join key from ``_words``, blanking out the positions that ``_shape`` marks as variables."""
    return array_join(
        zip_with(
            "_words", "_shape", lambda word, is_var: when(is_var, "").otherwise(word)
        ),
        " ",
    )


def substitute(pattern: Column, variables: Column, values: Column) -> Column:
    """Replace all occurrences of each variable in turn, even inside words. Unbound variables are left unchanged."""
    bindings = zip_with(
        variables, values, lambda variable, value: array(variable, value)
    )
    return aggregate(
        bindings, pattern, lambda text, binding: replace(text, binding[0], binding[1])
    )


class RuleBase:
    """A table of rules (``rule_id``, ``consequent``, ``connective``, ``antecedents``), indexed for matching.

    A consequent's shape is a mask of which words are variables. Each statement is masked once per shape of the
    same length and then equi-joined to the rules, so it is never compared with rules that cannot match.
    """

    def __init__(self, rules: DataFrame):
        parsed = rules.withColumn("_words", words("consequent")).withColumns(
            {
                "antecedents": array_compact("antecedents"),
                "_length": size("_words"),
                "_shape": transform("_words", _is_variable),
                "_variables": array_distinct(F.filter("_words", _is_variable)),
            }
        )
        # Slots are indexed from the end, because a repeated variable binds to its last occurrence.
        slots = transform(
            "_variables",
            lambda name: -array_position(reverse("_words"), name).cast("int"),
        )
        self._fixed = _constant_words_key()
        self._rules = LookupTable(
            parsed.withColumns({"_fixed": self._fixed, "_slots": slots}).drop("_words"),
            ["_length", "_fixed"],
        )
        self._shapes = LookupTable(
            parsed.select("_length", "_shape").distinct(), ["_length"]
        )

        # A consequent identical to the statement matches without binding any variables.
        num_bindings = when(col("consequent") == col("statement"), 0).otherwise(
            size("_variables")
        )
        variables = F.slice("_variables", 1, num_bindings)
        values = transform(
            F.slice("_slots", 1, num_bindings), lambda slot: element_at("_words", slot)
        )
        subgoals = transform(
            "antecedents", lambda pattern: substitute(pattern, variables, values)
        )
        self._results = [
            variables.alias("variables"),
            values.alias("bound_words"),
            subgoals.alias("subgoals"),
        ]

    def match(self, statements: DataFrame) -> DataFrame:
        """Return one row for each input row and each rule whose consequent matches its ``statement``.

        Adds ``rule_id``, ``connective``, the ``variables`` with their ``bound_words``, and the ``subgoals``.
        """
        tokenized = statements.select("*", pushdown_barrier(_words=words("statement")))
        with_shapes = self._shapes.join(tokenized.withColumn("_length", size("_words")))
        masked = with_shapes.withColumn("_fixed", self._fixed).drop("_shape")
        return self._rules.join(masked).select(
            *statements.columns, "rule_id", "connective", *self._results
        )

    def reachable(self, goals: DataFrame, max_depth: int = MAX_DEPTH) -> DataFrame:
        """Return every ``statement`` reachable from each distinct ``goal``, its minimum ``depth`` and ``is_leaf``.

        Runs a breadth-first search over all goals at once. Each level is matched once and shuffled once, and the
        search stops when the frontier is empty or ``max_depth`` is reached.
        """
        frontier = _deduplicate_goals(goals).select(
            "goal", col("goal").alias("statement"), lit(0).alias("depth")
        )
        key_cols = ("goal", "statement")
        levels = []
        for depth in range(max_depth + 1):
            levels.append(materialize(frontier))
            if depth == max_depth or levels[-1].isEmpty():
                break
            children = self.match(levels[-1]).select(
                "goal", explode("subgoals"), col("depth") + 1
            )
            visited = (
                reduce(DataFrame.union, [*levels, children])
                .groupBy(*key_cols)
                .agg(F.min("depth").alias("depth"))
            )
            frontier = visited.filter(col("depth") > depth)
        nodes = reduce(DataFrame.union, levels).coalesce(
            get_parallelism(goals.sparkSession)
        )
        non_leaves = self.match(nodes).select(*nodes.columns, lit(False))
        leaf_flags = nodes.withColumn("is_leaf", lit(True)).union(non_leaves)
        return leaf_flags.groupBy(*nodes.columns).agg(
            bool_and("is_leaf").alias("is_leaf")
        )

    def expand(self, goals: DataFrame, max_depth: int = MAX_DEPTH) -> DataFrame:
        """Return the union of all :meth:`levels`."""
        return reduce(DataFrame.union, self.levels(goals, max_depth))

    def levels(self, goals: DataFrame, max_depth: int = MAX_DEPTH) -> list[DataFrame]:
        """Return one DataFrame per depth, with a row per ``statement`` in the tree of each distinct ``goal``.

        ``path`` lists the rule and subgoal number of every step from the root, so sorting by it gives a pre-order
        traversal. A statement at ``max_depth``, or equal to one of its ancestors, is flagged ``is_cut`` and is not
        expanded. A rule without antecedents produces a row with a null statement.
        """
        roots = _deduplicate_goals(goals).select(
            "goal",
            array()
            .cast("array<struct<rule_id: bigint, subgoal_no: int, is_and: boolean>>")
            .alias("path"),
            col("goal").alias("statement"),
            lit(False).alias("is_cut"),
            array("goal").alias("trail"),
        )
        subgoal = col("subgoal")
        step = struct(
            "rule_id", "subgoal_no", (col("connective") == "AND").alias("is_and")
        )
        is_cut = subgoal.isNotNull() & (
            (size("trail") >= max_depth) | array_contains("trail", subgoal)
        )
        child_cols = [
            "goal",
            array_append("path", step).alias("path"),
            subgoal.alias("statement"),
            is_cut.alias("is_cut"),
            array_append("trail", subgoal).alias("trail"),
        ]
        is_expandable = col("statement").isNotNull() & ~col("is_cut")
        levels = [materialize(roots)]
        while not (frontier := levels[-1].filter(is_expandable)).isEmpty():
            branches = self.match(frontier).select(
                "*", posexplode_outer("subgoals").alias("subgoal_no", "subgoal")
            )
            levels.append(materialize(branches.select(*child_cols)))
        return [level.drop("trail") for level in levels]


def _deduplicate_goals(goals: DataFrame) -> DataFrame:
    """Deduplicate the goals and repartition them so that they are expanded in parallel."""
    return (
        goals.select("goal")
        .distinct()
        .repartition(get_parallelism(goals.sparkSession), "goal")
    )


def _format_expression(connective: str, operands: Column) -> Column:
    return concat(
        lit(f"{connective}("), array_join(array_distinct(operands), ", "), lit(")")
    )


def _or_operands(parts: Column) -> Column:
    """Return the operands of a statement's OR node in order, combining each AND rule's items into one operand."""

    def merge_parts(rule_parts: Column) -> Column:
        items = flatten(rule_parts["items"])
        return when(
            rule_parts[0]["is_and"], array(_format_expression("AND", items))
        ).otherwise(items)

    def rule_operands(rule_id: Column) -> Column:
        return bind_once(
            F.filter(parts, lambda part: part["rule_id"].eqNullSafe(rule_id)),
            merge_parts,
        )

    return array_distinct(
        flatten(transform(array_distinct(parts["rule_id"]), rule_operands))
    )


def simplify_goal_trees(levels: Sequence[DataFrame]) -> DataFrame:
    """Reduce :meth:`RuleBase.levels` to one formatted ``goal_tree`` per goal, with ``was_cut`` set if truncated.

    Trees are simplified bottom-up. Each statement aggregates only its direct children, which are already
    simplified: under OR their operands are flattened into the parent, and under AND each child is formatted as an
    OR. Operands with identical text are deduplicated, keeping the first.
    """
    step = try_element_at("path", lit(-1))
    items = col("items")
    parent_cols = [
        "goal",
        F.slice("path", 1, size("path") - 1).alias("path"),
        "is_cut",
        when(step["is_and"] & (size(items) > 0), array(_format_expression("OR", items)))
        .otherwise(items)
        .alias("items"),
        step.alias("step"),
    ]
    part = struct("step.rule_id", "step.is_and", items)
    subtrees = levels[0].limit(0).withColumn("items", array("statement"))
    for level in reversed(levels):
        nodes = level.select(
            "goal", "path", "is_cut", array_compact(array("statement")).alias("items")
        )
        grouped = nodes.unionByName(
            subtrees.select(*parent_cols), allowMissingColumns=True
        ).groupBy("goal", "path")
        aggregated = grouped.agg(
            bool_or("is_cut").alias("is_cut"),
            collect_sorted_list(part, "step").alias("parts"),
        )
        subtrees = aggregated.withColumn("items", _or_operands(col("parts")))
    return subtrees.select(
        "goal",
        _format_expression("OR", items).alias("goal_tree"),
        col("is_cut").alias("was_cut"),
    )
