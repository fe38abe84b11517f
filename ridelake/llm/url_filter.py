"""URL allowlist and blocklist filtering without a join.

Every rule that could match a URL can be derived from the URL itself: a host suffix, a path prefix
and a verdict. The candidates from all pages form the universe of a Bloom filter cascade, which gives
an exact membership test against the rule list. Pages are never shuffled, so host skew adds no cost.
"""

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm.bloom_cascade import BloomCascade
from ridelake.llm.documents import sanitize_text
from ridelake.llm.steps import store

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_MATCH_SCHEMA = "struct<length: int, host_length: int, verdict: string, rule: string>"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    url_col: str = "url",
    default: str = ALLOW,
    rules_per_cascade: int = 250_000,
) -> DataFrame:
    """Add each page's ``host``, ``path``, best matching ``rule`` (host and path, or null) and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches its host and all subdomains if the
    page's path starts with the rule's path. The longest rule wins, with ties broken by the longer host, then
    in favor of ``block``. If no rule matches, the verdict is ``default``. A null rule path is treated as empty.
    Rules are ignored if they have no host, have an invalid verdict, or could never match a URL.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased. The
    path runs from there to ``?`` or ``#``. Neither has a length limit, and both are empty if the URL is null
    or has no ``://``. Duplicate rows are preserved, existing columns with the four output names are replaced,
    and empty input gives empty output. ``pages`` is scanned more than once and must return the same URLs each time.

    The cascade is embedded in the query plan, at a few bytes per rule. Lists with more than
    ``rules_per_cascade`` rules are applied in multiple passes.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default verdict must be {ALLOW} or {BLOCK}")
    valid_rules = store(_normalize_and_filter_rules(rules))
    num_passes = math.ceil(valid_rules.count() / rules_per_cascade)
    num_pages = pages.count()
    host, path = (
        F.regexp_extract(sanitize_text(url_col), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    df = pages.withColumns({"host": _ascii_lower(host), "path": path}).select(
        F.struct("*").alias("row"),
        "host",
        "path",
        F.lit(None).cast(_MATCH_SCHEMA).alias("best"),
    )
    for pass_index in range(num_passes):
        rule_batch = valid_rules.where(
            F.pmod(F.xxhash64("host", "path"), num_passes) == pass_index
        )
        df = _update_best_match(store(df) if pass_index else df, rule_batch, num_pages)
    verdict = F.coalesce("best.verdict", F.lit(default))
    classified_row = (
        F.col("row").withField("rule", F.col("best.rule")).withField("verdict", verdict)
    )
    return df.select(classified_row.alias("row")).select("row.*")


def _normalize_and_filter_rules(rules: DataFrame) -> DataFrame:
    normalized = rules.select(
        _ascii_lower(F.col("host")).alias("host"),
        sanitize_text("path").alias("path"),
        "verdict",
    )
    is_well_formed = F.col("host").rlike(r"\A[^/]+\z") & F.col("path").rlike(
        r"\A(/|\z)"
    )
    return normalized.where(
        is_well_formed & F.col("verdict").isin(ALLOW, BLOCK)
    ).distinct()


def _update_best_match(df: DataFrame, rules: DataFrame, num_pages: int) -> DataFrame:
    """Update each row's ``best`` match if ``rules`` contains a match with higher precedence."""
    shape_cols = [
        F.size(F.split("host", r"\.")).alias("labels"),
        F.length("path").alias("path_length"),
        "verdict",
    ]
    shapes = [row.asDict() for row in rules.select(shape_cols).distinct().collect()]
    candidates = _build_candidate_rules(shapes)
    cascade = BloomCascade.of(
        listed=rules.select(F.concat("verdict", "host", "path").alias("key")),
        universe=df.select(F.explode(F.transform(candidates, _key)).alias("key")),
        universe_size=num_pages * len(shapes),
    )
    matches = F.filter(candidates, lambda candidate: cascade.contains(_key(candidate)))
    return df.withColumn("best", F.greatest("best", F.array_max(matches)))


def _build_candidate_rules(shapes: list[dict]) -> Column:
    """Build the row's candidate rule for each shape (host label count, path length, verdict). Better matches sort last."""

    def build_candidate(shape: Column) -> Column:
        suffix = F.call_function(
            "substring_index", F.col("host"), F.lit("."), -shape["labels"]
        )
        rule = F.concat(suffix, F.left("path", shape["path_length"]))
        return F.struct(F.length(rule), F.length(suffix), shape["verdict"], rule).cast(
            _MATCH_SCHEMA
        )

    shapes_literal = F.from_json(
        F.lit(json.dumps(shapes)),
        "array<struct<labels: int, path_length: int, verdict: string>>",
    )
    return F.transform(shapes_literal, build_candidate)


def _key(candidate: Column) -> Column:
    return F.concat(candidate["verdict"], candidate["rule"])


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
