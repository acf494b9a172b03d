"""URL allowlists and blocklists, matched using an inverted index on each rule's rarest token.

A rule is a host followed by a path prefix, such as `example.org/ads/`, where `*` matches any characters within
the host or the path. Testing every rule's regex against every URL would require a cross join. Instead, each
rule is indexed by its literal token that appears in the fewest URLs, and each URL is tested only against the
rules indexed by one of its tokens.
"""

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.frames import Steps, join_on_key, store, text_or_empty

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_URL_TOKEN = r"\w+"
# A rule token next to a wildcard may match only part of a URL token, so it cannot be used as an index key.
_WHOLE_RULE_TOKEN = r"(?<![*\w])\w++(?!\*)"
# Added to every URL and every rule, so that rules without literal tokens still have a join key.
_UNIVERSAL_TOKEN = "*"


def rule_table(spark: SparkSession, verdicts: Mapping[str, str]) -> DataFrame:
    """Build the rules DataFrame for `classify_urls` from a small rule-to-verdict mapping."""
    rule_map = F.create_map(
        *(F.lit(text) for pair in verdicts.items() for text in pair)
    ).cast("map<string,string>")
    return spark.range(1, numPartitions=1).select(
        F.explode(rule_map).alias("rule", "verdict")
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, *, url_column: str = "url", default: str = ALLOW
) -> DataFrame:
    """Add `host`, `path`, the best matching `rule` and its `verdict` to every page.

    `rules` has the columns `rule` and `verdict`, and may be of any size. A rule matches URLs with its path prefix
    on its host and all subdomains, or on any host if it specifies none. Hosts are ASCII case-insensitive; paths
    are case-sensitive. The longest matching rule takes precedence. Ties prefer block over allow, then the rule
    that sorts last. If no rule matches, `rule` is null and the verdict is `default`.

    A URL that is null or lacks `://` has an empty host and path. Rules with a null field are ignored. Duplicate
    pages are preserved, and duplicate rules have no effect.
    """
    host, path = (
        F.regexp_extract(text_or_empty(url_column), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    pages = pages.withColumns({"host": _lower_ascii(host), "path": path})
    url_tokens = pages.select(
        "host", "path", _explode_tokens(F.col("host"), F.col("path"), _URL_TOKEN)
    )
    with Steps(pages.sparkSession, "url-rules") as workspace:
        matches = url_tokens.join(
            _index_rules(rules, url_tokens, workspace), "token"
        ).filter(F.regexp_like(F.concat("host", "path"), "regex"))
        precedence = F.struct(
            F.length("rule"), F.col("verdict") == BLOCK, "rule", "verdict"
        )
        best_matches = matches.groupBy("host", "path").agg(
            F.max(precedence).alias("winner")
        )
        join_key = F.struct("host", "path")
        verdicts = store(
            best_matches.select(join_key.alias("key"), "winner.rule", "winner.verdict"),
            "url-verdicts",
        )
    return join_on_key(pages, join_key, verdicts).withColumn(
        "verdict", F.coalesce("verdict", F.lit(default))
    )


def _index_rules(
    rules: DataFrame, url_tokens: DataFrame, workspace: Steps
) -> DataFrame:
    """Return each rule with its `regex` and its index key, the `token` that appears in the fewest URLs."""
    host = _lower_ascii(F.substring_index("rule", "/", 1))
    path = F.regexp_extract("rule", "(?s)/.*", 0)
    rule_tokens = workspace.save(
        rules.select("rule", "verdict")
        .dropna()
        .select(
            "*",
            _build_rule_regex(host, path).alias("regex"),
            _explode_tokens(host, F.concat(path, F.lit("*")), _WHOLE_RULE_TOKEN),
        )
    )
    token_counts = (
        url_tokens.groupBy("token").count().join(rule_tokens, "token", "left_semi")
    )
    sort_key = F.struct(
        F.coalesce("count", F.lit(0)), F.col("token") == _UNIVERSAL_TOKEN, "token"
    )
    rarest_token = F.min(sort_key)["token"].alias("token")
    return workspace.save(
        rule_tokens.join(token_counts, "token", "left")
        .groupBy("rule", "verdict", "regex")
        .agg(rarest_token)
    )


def _explode_tokens(host: Column, path: Column, pattern: str) -> Column:
    """Explode into one row per distinct `token`, prefixed with `.` for host tokens and `/` for path tokens."""

    def extract_tokens(text: Column, prefix: str) -> Column:
        return F.transform(
            F.regexp_extract_all(text, F.lit(pattern), 0),
            lambda token: F.concat(F.lit(prefix), token),
        )

    tokens = F.concat(
        extract_tokens(host, "."),
        extract_tokens(path, "/"),
        F.array(F.lit(_UNIVERSAL_TOKEN)),
    )
    return F.explode(F.array_distinct(tokens)).alias("token")


def _build_rule_regex(host: Column, path: Column) -> Column:
    """Build the regex that a URL's concatenated host and path must match."""

    def glob_to_regex(glob: Column, wildcard_regex: str) -> Column:
        escaped = F.regexp_replace(glob, r"[\\.\[\]{}()+?^$|]", r"\\$0")
        return F.regexp_replace(escaped, r"\*+", wildcard_regex)

    return F.concat(
        F.lit(r"(?s)\A(?:[^/]*\.)?"),
        F.when(host == "", "[^/]*").otherwise(glob_to_regex(host, "[^/]*")),
        F.when(path == "", r"(?:/|\z)").otherwise(glob_to_regex(path, ".*")),
    )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
