"""URL allowlists and blocklists, stored in a broadcast trie keyed by reversed host labels and then path segments.

A rule set that is too large to broadcast stays a DataFrame. URLs are then matched by two joins, on host and then on
path, so the cost per URL does not grow with the number of rules.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    least,
    left,
    lit,
    octet_length,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from modelyard.llm.frames import ascii_lower, null_to_empty, unwrap_rows, wrap_rows
from modelyard.operators.joins import lookup
from modelyard.runtime import materialize

RULE_SCHEMA = "host string, path string, verdict string"
VERDICTS = ("allow", "block")
# The host follows the first "://", and the path runs from there to the query or fragment.
URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"

# A trie uses up to 40x the size of its rule text in worker memory.
MAX_TRIE_RULE_BYTES = 4 << 20
# Trie nodes are dicts keyed by label or segment. These sentinel keys are integers, so no URL can collide with them.
PATHS, RULES = 0, 1

# Matches are compared field by field in this order, and the maximum takes precedence.
MATCH_SCHEMA = "length int, host_length int, verdict string, rule string"
RuleMatch = tuple[int, int, str, str]


def build_trie(rules: Iterable[tuple[str, str, str]]) -> dict:
    """Build a trie of ``(host, path, verdict)`` rules. The text after a path's last slash is stored for prefix matching."""
    root = {}
    for host, path, verdict in rules:
        *directories, prefix = path.split("/")
        node = root
        for key in (*reversed(host.split(".") if host else ()), PATHS, *directories):
            node = node.setdefault(key, {})
        prefixes = node.setdefault(RULES, {}).setdefault(len(prefix), {})
        match = (len(host) + len(path), len(host), verdict, host + path)
        prefixes[prefix] = max(match, prefixes.get(prefix, match))
    return root


def _descend(node: dict | None, keys: Iterable[str]) -> Iterator[dict]:
    """Yield the nodes visited while following ``keys``, starting with ``node`` itself."""
    keys = iter(keys)
    while node is not None:
        yield node
        node = node.get(next(keys, None))


def find_longest_match(trie: dict, host: str, path: str) -> RuleMatch | None:
    """Return the longest rule for the host or a parent domain whose path is a prefix of ``path``, if any."""
    segments = path.split("/")
    matches = (
        prefixes[segment[:length]]
        for domain_node in _descend(trie, reversed(host.split(".")))
        for path_node, segment in zip(
            _descend(domain_node.get(PATHS), segments), segments
        )
        for length, prefixes in path_node.get(RULES, {}).items()
        if segment[:length] in prefixes
    )
    return max(matches, default=None)


def _match_with_trie(trie: Broadcast) -> Column:
    schema = StructType.fromDDL(MATCH_SCHEMA)
    arrow_type = to_arrow_type(schema)

    def match_batch(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        root = trie.value
        return pa.array(
            [
                find_longest_match(root, *url)
                for url in zip(hosts.to_pylist(), paths.to_pylist())
            ],
            arrow_type,
        )

    return arrow_udf(match_batch, schema)("host", "path")


def _match_with_join(urls: DataFrame, rules: DataFrame, max_labels: int) -> DataFrame:
    """Return the ``best`` match, if any, per distinct ``host`` and ``path``. Rule hosts have at most ``max_labels`` labels."""
    rule_name = concat("host", "path")
    match = struct(F.length(rule_name), F.length("host"), "verdict", rule_name).cast(
        StructType.fromDDL(MATCH_SCHEMA)
    )
    best_rules = rules.groupBy(
        col("host").alias("domain"), col("path").alias("start")
    ).agg(F.max(match).alias("best"))
    # Probe once per distinct path length, not once per rule, so a domain's longest path bounds the fan-out.
    prefix_lengths = best_rules.groupBy("domain").agg(
        collect_set(F.length("start")).alias("lengths")
    )

    depths = sequence(lit(0), least(size(split("host", r"\.")), lit(max_labels)))
    host_suffixes = transform(
        depths,
        lambda depth: call_function("substring_index", col("host"), lit("."), -depth),
    )
    domain_matches = lookup(
        materialize(urls.distinct()).withColumn("domain", explode(host_suffixes)),
        prefix_lengths,
        ["domain"],
    )
    prefixes = domain_matches.select(
        "host", "path", "domain", explode("lengths").alias("length")
    )
    prefixes = prefixes.where(col("length") <= F.length("path")).withColumn(
        "start", left("path", "length")
    )
    return (
        lookup(prefixes, best_rules, ["domain", "start"])
        .groupBy("host", "path")
        .agg(F.max("best").alias("best"))
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow"
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, the matching ``rule``, and the ``verdict``.

    ``rules`` follows ``RULE_SCHEMA``. A rule matches its host and all subdomains if its path is a prefix of the URL's
    path. A null or empty rule host or path is a wildcard, and rules with a null verdict are ignored. The longest
    rule wins; ties go to the longer host and then to ``block``. If none matches, the rule is null and the verdict is
    ``default``. Hosts are ASCII-lowercased and keep any port. A null URL, or one without ``://``, has an empty
    host and path. Duplicate rows are preserved, and empty input gives empty output. A verdict other than ``allow``
    or ``block`` raises ``ValueError``.

    URLs may have any length. ``pages`` is not shuffled if the total rule size is within ``MAX_TRIE_RULE_BYTES``.
    """
    normalized_rules = rules.select(
        ascii_lower(null_to_empty("host")).alias("host"),
        null_to_empty("path").alias("path"),
        "verdict",
    )
    normalized_rules = normalized_rules.where("verdict IS NOT NULL").distinct()
    rule_bytes, max_labels, invalid_verdict = normalized_rules.agg(
        F.sum(octet_length(concat("host", "path", "verdict"))),
        F.max(size(split("host", r"\."))),
        F.max(when(~col("verdict").isin(*VERDICTS), col("verdict"))),
    ).first()
    if invalid_verdict is not None or default not in VERDICTS:
        raise ValueError(
            f"the verdict {default if invalid_verdict is None else invalid_verdict!r} is not one of {VERDICTS}"
        )

    host, path = (
        regexp_extract(null_to_empty(url), URL_PARTS_PATTERN, group) for group in (1, 2)
    )
    rows = wrap_rows(pages, host=ascii_lower(host), path=path)
    if (rule_bytes or 0) <= MAX_TRIE_RULE_BYTES:
        trie = rules.sparkSession.sparkContext.broadcast(
            build_trie(normalized_rules.collect())
        )
        rows = rows.withColumn("best", _match_with_trie(trie))
    else:
        rows = lookup(
            rows,
            _match_with_join(rows.select("host", "path"), normalized_rules, max_labels),
            ["host", "path"],
            "left",
        )
    verdict = coalesce("best.verdict", lit(default))
    return unwrap_rows(
        rows, host=col("host"), path=col("path"), rule=col("best.rule"), verdict=verdict
    )
