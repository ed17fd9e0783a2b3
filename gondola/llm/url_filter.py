"""Apply URL allow and block rules with a sort-merge range join, using only built-in functions.

With its labels reversed, a host is a prefix of all its subdomains, and the keys that share a prefix form an
interval of the sorted keys. These intervals nest, so a single sweep over the sorted rule bounds and URLs can
track the active rules on a stack. A rule has two prefixes, so hosts are matched first, then paths within each
host that has rules. Neither side is broadcast, and a skewed host with many URLs is spread across many tasks.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    bool_or,
    coalesce,
    col,
    concat,
    element_at,
    explode,
    inline,
    isnotnull,
    left,
    lit,
    max_by,
    regexp_extract,
    reverse,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from gondola.llm.frames import pack_row, unpack_row
from gondola.operators.batches import look_up, union_batches
from gondola.operators.ranking import with_running_totals
from gondola.workspace import stage

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# This byte never occurs in UTF-8, so a prefix followed by it sorts after all keys with that prefix.
_MAX_KEY_SENTINEL = b"\xff"


def _ascii_lower(text: Column | str) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _reversed_host_key(host: Column | str) -> Column:
    """Map ``www.example.org`` to ``org.example.www.``; the trailing dot stops ``org.example.`` matching ``org.examples.``."""
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _rule_key(host_key: Column | str, path: Column | str) -> Column:
    return concat(host_key, lit("/"), path)


def find_matching_prefixes(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add a ``stack`` column to ``points`` listing the ``prefixes`` that each key starts with, shortest first.

    Both DataFrames need a non-null string ``key``. Each stack level is a running total over the sorted bounds
    and points: a prefix is pushed by adding its length at its depth, and popped by subtracting it.
    """
    position = col("key").cast("binary")
    lower_bound = struct(position.alias("position"), lit(1).alias("step"))
    upper_bound = struct(
        concat(position, lit(_MAX_KEY_SENTINEL)).alias("position"),
        lit(-1).alias("step"),
    )
    distinct_prefixes = prefixes.select("key").distinct()
    bounds = distinct_prefixes.select(
        F.length("key").alias("length"), inline(array(lower_bound, upper_bound))
    )
    open_counts = with_running_totals(bounds, [], ["position"], open_now=col("step"))
    stack_ops = stage(
        open_counts.selectExpr(
            "position", "open_now + int(step < 0) AS depth", "step * length AS change"
        )
    )

    depths = range(1, (stack_ops.agg(F.max("depth")).first()[0] or 1) + 1)
    levels = {
        f"level_{depth}": when(col("depth") == depth, col("change")).otherwise(0)
        for depth in depths
    }
    events = union_batches(stack_ops, points.withColumn("position", position))
    # Bounds have a null key, so they sort before points at the same position.
    point_levels = with_running_totals(
        events, [], ["position", "key"], **levels
    ).filter(isnotnull("key"))
    stack = transform(
        array_remove(array(*levels), 0), lambda length: left("key", length.cast("int"))
    )
    return point_levels.select(*points.columns, stack.alias("stack"))


def _prepare_rules(rules: DataFrame) -> DataFrame:
    valid_rules = rules.filter(
        (col("host") != "")
        & ~col("host").contains("/")
        & col("verdict").isin(ALLOW, BLOCK)
    )
    host = _ascii_lower("host")
    path = coalesce("path", lit(""))
    return stage(
        valid_rules.groupBy(
            _reversed_host_key(host).alias("host_key"),
            _rule_key(_reversed_host_key(host), path).alias("key"),
            concat(host, path).alias("rule"),
        ).agg(
            when(bool_or(col("verdict") == BLOCK), BLOCK)
            .otherwise(ALLOW)
            .alias("verdict")
        )
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add host, path, rule and verdict to pages (url), given any number of rules (host, path, verdict).

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lowercased, and the path from there
    to ``?`` or ``#``. A rule matches its host and all subdomains if its path is a prefix of the URL's. The rule
    with the longest combined host and path wins; ties go to the longer host, then to a blocking rule.
    If no rule matches, ``rule`` is null and the verdict is ``default``.

    A null URL, or one without ``://``, has an empty host and path; long URLs are not truncated. A null rule path
    is treated as empty, and rules with an invalid host or verdict are ignored. Duplicate pages are kept, and
    either input may be empty. Other columns are kept; any named like one of the four outputs are replaced.
    """
    url = coalesce("url", lit(""))
    host = _ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1))
    path = regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)
    parsed_pages = pack_row(pages, host=host, path=path)
    rules = _prepare_rules(rules)

    distinct_urls = (
        parsed_pages.select("host", "path")
        .distinct()
        .withColumn("key", _reversed_host_key("host"))
    )
    host_matches = find_matching_prefixes(
        distinct_urls, rules.select(col("host_key").alias("key"))
    )
    candidates = host_matches.select("host", "path", explode("stack").alias("host_key"))
    path_matches = find_matching_prefixes(
        candidates.withColumn("key", _rule_key("host_key", "path")), rules
    )

    matched = path_matches.filter(size("stack") > 0).withColumn(
        "key", element_at("stack", -1)
    )
    longest_key = max_by("key", struct(F.length("key"), F.length("host_key")))
    best_rules = (
        matched.groupBy("host", "path").agg(longest_key.alias("key")).join(rules, "key")
    )
    with_verdicts = look_up(parsed_pages, best_rules, ["host", "path"], "left").fillna(
        {"verdict": default}
    )
    return unpack_row(with_verdicts, "host", "path", "rule", "verdict")
