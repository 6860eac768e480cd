"""Allow or block URLs by longest-match rule lookup in a broadcast trie."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, regexp_extract, struct, translate

from tillroll.llm.side_tables import search_in_blocks
from tillroll.llm.texts import pack_row, make_text_udf, text_or_empty, unpack_row

RULES_SCHEMA = "verdict string, host string, path string"
# Field order defines rule precedence: matches are compared field by field and the greatest wins.
_MATCH_TYPE = "struct<length:int,host_length:int,verdict:string,rule:string>"
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_ROOT, _PATH_BEGINS = 0, None

RuleMatch = tuple[int, int, str, str]
# Edges keyed by (node, host label or path segment), and each node's rules keyed by the length and
# text of their last segment, which only needs to be a prefix of the URL's segment.
Trie = tuple[
    dict[tuple[int, str | None], int], dict[int, dict[int, dict[str, RuleMatch]]]
]


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, its best-matching ``rule`` and ``verdict``.

    ``rules`` has a ``verdict`` (allow or block), a ``host`` and a ``path``. A rule matches its host
    and all subdomains if its path is a prefix of the URL's; an empty or null part is a wildcard.
    The longest rule takes precedence, then the longer host, then block. If no rule matches,
    ``rule`` is null and the verdict is ``default``. An invalid verdict raises ``ValueError``.

    The host is the text between the first ``://`` and the next ``/``, ``?`` or ``#``, with ASCII
    letters lowercased. A URL that is null or has no ``://`` has an empty host and path.
    """
    _validate_verdict(default)
    spark = pages.sparkSession
    url = text_or_empty("url")

    def find_best_match(rule_block: pa.Table) -> Column:
        trie = spark.sparkContext.broadcast(
            build_trie(zip(*rule_block.to_pydict().values()))
        )

        def make_matcher() -> Callable[[pa.Array, pa.Array], list]:
            return lambda paths, hosts: [
                max(find_matching_rules(trie.value, host, path), default=None)
                for path, host in zip(paths.to_pylist(), hosts.to_pylist())
            ]

        return make_text_udf(spark, make_matcher, _MATCH_TYPE)("path", "host")

    host, path = (
        regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    rules_df = rules.select(
        "verdict", _lowered(text_or_empty("host")), text_or_empty("path")
    )
    rules_df = rules_df.toDF("verdict", "host", "path")
    packed = pack_row(pages, host=_lowered(host), path=path)
    return unpack_row(
        search_in_blocks(
            packed, rules_df, find_best_match, key=struct("host", "path"), merge=F.max
        ),
        host=col("host"),
        path=col("path"),
        rule=col("found.rule"),
        verdict=coalesce("found.verdict", lit(default)),
    )


def build_trie(rules: Iterable[tuple[str, str, str]]) -> Trie:
    """Index ``(verdict, host, path)`` rules by reversed host labels, then path segments."""
    edges, rules_by_node = {}, {}
    for verdict, host, path in rules:
        _validate_verdict(verdict)
        *segments, last_segment = path.split("/")
        node = _ROOT
        for token in (*_reversed_host_labels(host), _PATH_BEGINS, *segments):
            node = edges.setdefault((node, token), len(edges) + 1)
        match = len(host) + len(path), len(host), verdict, host + path
        rules_by_prefix = rules_by_node.setdefault(node, {}).setdefault(
            len(last_segment), {}
        )
        rules_by_prefix[last_segment] = max(
            match, rules_by_prefix.get(last_segment, match)
        )
    return edges, rules_by_node


def find_matching_rules(trie: Trie, host: str, path: str) -> Iterator[RuleMatch]:
    """Yield all matching rules. Lookup time depends on the URL, not on the number of rules."""
    edges, rules_by_node = trie
    segments = path.split("/")
    for host_node in _walk_trie(edges, _ROOT, _reversed_host_labels(host)):
        path_root = edges.get((host_node, _PATH_BEGINS))
        for node, segment in zip(_walk_trie(edges, path_root, segments), segments):
            for length, rules_by_prefix in rules_by_node.get(node, {}).items():
                if segment[:length] in rules_by_prefix:
                    yield rules_by_prefix[segment[:length]]


def _walk_trie(edges: dict, node: int | None, tokens: Iterable[str]) -> Iterator[int]:
    """Yield the start node and each node along ``tokens``, stopping at the first missing edge."""
    for token in tokens:
        if node is None:
            return
        yield node
        node = edges.get((node, token))
    if node is not None:
        yield node


def _reversed_host_labels(host: str) -> list[str]:
    return host.split(".")[::-1] if host else []


def _lowered(host: Column) -> Column:
    return translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _validate_verdict(verdict: str | None) -> None:
    if verdict not in ("allow", "block"):
        raise ValueError(f"a verdict is allow or block, not {verdict!r}")
