"""Match URLs against an arbitrarily large list of allow and block rules, using only equi-joins.

A rule consists of a host, which also matches its subdomains, and a path prefix. Instead of testing
every rule against every URL, each URL is expanded into the few lookup keys that a matching rule could
have. The keys are prefiltered by a join on short prefixes of the rules' SHA-256 digests, a table that
stays small enough to broadcast when the rule list does not. The remaining candidates are then joined
on the full digest.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import null_to_empty
from tillhouse.llm.rows import pack_columns, unpack_columns
from tillhouse.storage.scratch import ScratchSpace, materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    url_col: str = "url",
    default: str = ALLOW,
    prefix_bytes: int = 4,
) -> DataFrame:
    """Add `host`, `path`, the matched `rule` and its `verdict` to every row. Unmatched rows get the `default` verdict.

    The host follows the first `://` and is ASCII-lowercased; the path ends before `?` or `#`. Both
    are empty if the URL is null or has no `://`. Duplicate rows get the same verdict.

    `rules` has the columns `host`, `path` and `verdict`. The longest matching rule takes precedence,
    with ties going to block rules and then to the longer host. A null or empty path matches every URL
    on the host. Rules without a host or a verdict are ignored, and duplicate rules are dropped.
    """
    url = null_to_empty(F.col(url_col))
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    packed = pack_columns(pages, host=_ascii_lower(host), path=path)
    prefix = (
        F.conv(F.left("digest", F.lit(2 * prefix_bytes)), 16, -10)
        .cast("long")
        .alias("prefix")
    )

    with ScratchSpace(pages.sparkSession) as scratch:
        rules = scratch.materialize(_compile_rules(rules))
        lookup_keys = _generate_lookup_keys(
            packed.select("host", "path").distinct(), rules
        )
        rule_prefixes = scratch.lookup(rules.select(prefix).distinct()).rows
        candidates = lookup_keys.select("*", prefix).join(
            rule_prefixes, "prefix", "left_semi"
        )
        matches = candidates.join(rules.select("digest", "precedence"), "digest")
        best_matches = matches.groupBy("host", "path").agg(
            F.max("precedence").alias("winner")
        )
        # Materialize so that adaptive query execution can split the join below if a frequent URL skews it.
        best_matches = materialize(
            best_matches.select("host", "path", "winner.rule", "winner.verdict")
        )
    classified = packed.join(best_matches, ["host", "path"], "left").fillna(
        default, ["verdict"]
    )
    return unpack_columns(classified, "host", "path", "rule", "verdict")


def _compile_rules(rules: DataFrame) -> DataFrame:
    path = F.regexp_replace(null_to_empty(F.col("path")), "^(?=[^/])", "/")
    rules = rules.select(
        _ascii_lower(F.col("host")).alias("host"), path.alias("path"), "verdict"
    )
    rules = (
        rules.filter("host != '' AND verdict IS NOT NULL")
        .distinct()
        .withColumn("rule", F.concat("host", "path"))
    )
    precedence = F.struct(
        F.length("rule"), F.col("verdict") == BLOCK, F.length("host"), "rule", "verdict"
    )
    return rules.select(
        "host",
        "path",
        F.sha2("rule", 256).alias("digest"),
        precedence.alias("precedence"),
    )


def _generate_lookup_keys(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the `digest` of every host suffix and path prefix combination for each `host` and `path`.

    Host suffixes are limited to label counts that occur in the rules. Path prefixes are limited to
    lengths that occur in the rules, and must end in a slash unless a rule of that length does not. No
    match is missed, and the number of keys per URL is bounded by the longest rule, not by the URL.
    """
    host_depths, path_lengths, non_slash_lengths = rules.agg(
        F.collect_set(F.size(F.split("host", r"\."))),
        F.collect_set(F.length("path")),
        F.collect_set(F.when(~F.col("path").endswith("/"), F.length("path"))),
    ).first()

    def to_sql_array(values: list[int]) -> str:
        return f"CAST(array({', '.join(map(str, sorted(values)))}) AS array<int>)"

    is_prefix_end = f"n <= length(path) AND (substr(path, n, 1) = '/' OR array_contains({to_sql_array(non_slash_lengths)}, n))"
    host_suffixes = f"array_distinct(transform({to_sql_array(host_depths)}, n -> substring_index(host, '.', -n)))"
    return (
        urls.withColumn(
            "cut",
            F.expr(
                f"explode(filter({to_sql_array(path_lengths)}, n -> {is_prefix_end}))"
            ),
        )
        .withColumn("suffix", F.expr(f"explode({host_suffixes})"))
        .selectExpr("host", "path", "sha2(suffix || left(path, cut), 256) AS digest")
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
