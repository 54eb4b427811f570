"""Tests for rule matching and goal expansion against a pure-Python reference implementation."""

import re
from functools import cache, reduce

import pytest

from modelyard.plans import goals
from tests.helpers import (
    assert_same_rows,
    make_raw_df,
    to_sorted_rows,
    read_raw_rows,
    write_tables,
)

EDGE_CASE_RULES = [
    (
        1,
        "(?x) likes (?x)",
        "AND",
        ["(?x) is (?x)ish", None, "(?y) waits", "(?x) is (?x)ish"],
    ),
    (2, "(?y) meets (?x)", "OR", ["(?x) meets (?y)", "(?x) likes (?y)"]),
    (3, " (?x)  waits ", "AND", []),
    (4, "(?x) waits", "OR", []),
    (5, "(?x) grows", "AND", ["(?x)+ grows", "(?x) waits"]),
    (6, "(?x) waits", "AND", []),
    (7, "(?)", "ATOM", ["AND()", "(?) waits"]),
    (8, "", "ATOM", ["all grows"]),
    (-9, "(?x) likes b", "MAYBE", [""]),
]
EDGE_CASE_GOALS = [
    "a likes b",
    "(?x) meets c",
    "(?y) meets (?x)",
    "a\tgrows\xa0",
    "A Grows",
    "solo",
    "",
    " ",
    None,
    "solo",
]


class ReferenceProver:
    """Reference backward chainer that matches rules by regex and expands one statement at a time."""

    def __init__(self, input_dir):
        self.rules = sorted(
            read_raw_rows(input_dir, "logic_rules"), key=lambda rule: rule["rule_id"]
        )
        for rule in self.rules:
            rule["names"] = re.findall(r"(?<!\S)\(\?\S*\)(?!\S)", rule["consequent"])
            words = [
                r"(\S+)" if word in rule["names"] else re.escape(word)
                for word in rule["consequent"].split()
            ]
            rule["pattern"] = re.compile(r"\s+".join(words))
        requests = [
            row
            for row in read_raw_rows(input_dir, "tool_requests")
            if row["tool"] == "goal"
        ]
        self.goals = {
            row["request_id"]: row["text"]
            for row in requests
            if row["text"] is not None
        }
        self.matches = cache(lambda statement: list(self._matches(statement)))

    def _matches(self, statement):
        for rule in self.rules:
            if match := rule["pattern"].fullmatch(statement.strip()):
                bindings = (
                    dict(zip(rule["names"], match.groups()))
                    if statement != rule["consequent"]
                    else {}
                )
                patterns = [
                    pattern for pattern in rule["antecedents"] if pattern is not None
                ]
                subgoals = [
                    reduce(lambda acc, pair: acc.replace(*pair), bindings.items(), text)
                    for text in patterns
                ]
                yield rule["rule_id"], rule["connective"], list(bindings), list(
                    bindings.values()
                ), subgoals

    def depths(self, goal):
        depths = {goal: 0}
        for depth in range(1, 11):
            depths = {
                sub: depth
                for parent in depths
                for *_, subs in self.matches(parent)
                for sub in subs
            } | depths
        return depths

    def alternatives(self, statement, ancestors, pruned):
        yield statement
        if statement in ancestors or len(ancestors) == 10:
            pruned.append(statement)
            return
        for _, connective, _, _, subgoals in self.matches(statement):
            children = [
                self.alternatives(subgoal, [*ancestors, statement], pruned)
                for subgoal in subgoals
            ]
            if connective == "AND":
                yield format_node(
                    "AND", [format_node("OR", options) for options in children]
                )
            else:
                yield from (option for options in children for option in options)


def format_node(connective, children):
    return f"{connective}({', '.join(dict.fromkeys(children))})"


@pytest.fixture(params=["sample", "odd"])
def folder(request, spark, data_dir, tmp_path):
    if request.param == "sample":
        return data_dir
    request.getfixturevalue("without_broadcasts")
    requests = [
        (request_id, "goal", None, text)
        for request_id, text in enumerate(EDGE_CASE_GOALS)
    ]
    return write_tables(
        spark,
        tmp_path,
        logic_rules=EDGE_CASE_RULES,
        tool_requests=[*requests, (99, "dev", None, "solo")],
    )


def test_rule_matches_equal_reference(spark, folder):
    prover = ReferenceProver(folder)
    expected = [
        (request_id, *match)
        for request_id, goal in prover.goals.items()
        for match in prover.matches(goal)
    ]
    assert_same_rows(goals.rule_matches(spark, folder), expected)


def test_reachable_subgoals_match_reference(spark, folder):
    prover = ReferenceProver(folder)
    expected = [
        (request_id, statement, depth, not prover.matches(statement))
        for request_id, goal in prover.goals.items()
        for statement, depth in prover.depths(goal).items()
    ]
    assert_same_rows(goals.reachable_subgoals(spark, folder), expected)


def test_goal_trees_match_reference(spark, folder):
    prover, expected = ReferenceProver(folder), []
    for request_id, goal in prover.goals.items():
        pruned = []
        expected.append(
            (
                request_id,
                format_node("OR", prover.alternatives(goal, [], pruned)),
                bool(pruned),
            )
        )
    assert_same_rows(goals.goal_tree_job(spark, folder), expected)


def test_goal_trees_match_known_values(spark, tmp_path):
    rules = [
        (1, "(?x) floats", "ATOM", ["(?x) is a boat"]),
        (2, "(?x) is a boat", "AND", ["(?x) has a hull", "(?x) floats"]),
        (3, "(?x) floats", "ATOM", ["(?x) is cork"]),
    ]
    requests_df = make_raw_df(
        spark,
        "tool_requests",
        [(1, "goal", None, "it floats"), (2, "goal", None, "it sinks")],
    )
    trees_df = goals.run_goal_trees(
        requests_df, make_raw_df(spark, "logic_rules", rules), str(tmp_path)
    )
    expected_tree = (
        "OR(it floats, it is a boat, AND(OR(it has a hull), OR(it floats)), it is cork)"
    )
    assert to_sorted_rows(trees_df) == [
        (1, expected_tree, True),
        (2, "OR(it sinks)", False),
    ]


def test_tree_nodes_match_known_values(spark, tmp_path):
    input_dir = write_tables(
        spark,
        tmp_path,
        logic_rules=EDGE_CASE_RULES[1:3],
        tool_requests=[(1, "goal", None, "a meets a")],
    )
    nodes = [
        (row.path, row.statement, row.is_cut)
        for row in sorted(goals.expand_goals(spark, input_dir).collect())
    ]
    expected = [
        ([], "a meets a", False),
        ([(2, 0, False)], "a meets a", True),
        ([(2, 1, False)], "a likes a", False),
    ]
    assert nodes == expected
