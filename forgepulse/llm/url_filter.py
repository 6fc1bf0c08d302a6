"""Allow or block URLs against large rule lists, using only built-in DataFrame functions.

Evaluating every rule against every URL would be a cross join. Instead, each rule is indexed by one
token that all of its matches must contain, choosing the least frequent among the input URLs. URLs
are joined to candidate rules on that token, and only the candidates' regexes are evaluated.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.llm.frames import unique_column_name
from forgepulse.scratch import frees_scratch, materialize

ALLOW, BLOCK = "allow", "block"
SITE, PATTERN = "site", "pattern"

# Sentinel token added to every URL, so rules with no tokens are evaluated against all URLs.
_ANY_URL = ""


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(
        F.coalesce(url, F.lit("")), r"(?s)://([^/?#]*)(([^?#]*).*)", group
    )


def extract_url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to ``/``, ``?``, ``#`` or the end."""
    return _ascii_lower(_extract_url_part(url, 1))


def extract_url_path(url: Column) -> Column:
    """Extract the path following the host, up to ``?``, ``#`` or the end of the URL."""
    return _extract_url_part(url, 3)


def _compile_rules(
    rules: DataFrame,
    kind: str,
    name: Column,
    priority: Column,
    regex: Column,
    literal: Column,
) -> DataFrame:
    # Only tokens delimited on both sides are guaranteed to be whole tokens of a matching URL.
    token_regex = F.lit(r"(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])")
    return rules.filter(name.isNotNull() & F.col("verdict").isin(ALLOW, BLOCK)).select(
        priority.alias("priority"),
        "verdict",
        name.alias("rule"),
        F.lit(kind).alias("rule_kind"),
        regex.alias("regex"),
        F.regexp_extract_all(_ascii_lower(literal), token_regex, 0).alias("tokens"),
    )


def compile_site_rules(rules: DataFrame) -> DataFrame:
    """Compile site rules from ``host``, ``path`` and ``verdict`` columns.

    A rule matches URLs on its host or any subdomain whose path starts with the rule's path. A null
    or empty path matches all paths. The longest rule takes precedence.
    """
    host = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    name = F.concat(host, path)
    host_regex, path_regex = (
        F.regexp_replace(p, r"\p{Punct}", r"\\$0") for p in (host, path)
    )
    regex = F.concat(
        F.lit(r"^(?:[^/?#]*\.)?"), host_regex, F.lit(r"(?![^/?#])"), path_regex
    )
    literal = F.concat(F.lit("."), host, F.lit("/"), path)
    return _compile_rules(rules, SITE, name, F.length(name), regex, literal)


def compile_pattern_rules(rules: DataFrame) -> DataFrame:
    """Compile pattern rules from ``pattern`` and ``verdict`` columns. Site rules take precedence.

    A pattern can match anywhere after ``://``, ignoring ASCII case. ``*`` matches any text. ``^``
    matches the start or end of the address, or one character other than an ASCII letter or digit.
    """
    pattern = F.col("pattern")
    body = F.regexp_replace(pattern, r"[\p{Punct}&&[^*^]]", r"\\$0")
    body = F.replace(body, F.lit("^"), F.lit(r"(?:\A|[^a-z0-9]|\z)"))
    # Atomic groups match each segment at its first occurrence to prevent backtracking.
    body = F.replace(body, F.lit("*"), F.lit(")(?>.*?"))
    regex = F.concat(F.lit(r"(?is)\A(?>.*?"), body, F.lit(")"))
    return _compile_rules(rules, PATTERN, pattern, F.lit(-1), regex, pattern)


def _explode_tokens(addresses: DataFrame) -> DataFrame:
    matches = F.regexp_extract_all(
        _ascii_lower(F.col("address")), F.lit("[a-z0-9]+"), 0
    )
    tokens = F.array_append(F.array_distinct(matches), _ANY_URL)
    return addresses.withColumn("token", F.explode(tokens))


def index_rules(rules: DataFrame, addresses: DataFrame) -> DataFrame:
    """Index each compiled rule by its ``token`` that occurs in the fewest ``addresses``."""
    rule_tokens = rules.withColumn("token", F.explode_outer("tokens")).fillna(
        {"token": _ANY_URL}
    )
    rule_tokens = materialize(rule_tokens.drop("tokens"))
    matched_tokens = (
        _explode_tokens(addresses).select("token").join(rule_tokens, "token", "semi")
    )
    frequency_key = F.struct(F.coalesce("count", F.lit(0)), "token")
    return (
        rule_tokens.join(matched_tokens.groupBy("token").count(), "token", "left")
        .groupBy(rules.drop("tokens").columns)
        .agg(F.min_by("token", frequency_key).alias("token"))
    )


@frees_scratch
def _select_winning_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    addresses = materialize(addresses.distinct())
    candidates = _explode_tokens(addresses).join(
        materialize(index_rules(rules, addresses)), "token"
    )
    # Unlike rlike, regexp_instr reuses the compiled pattern for consecutive rows with the same rule.
    matches = candidates.filter(F.regexp_instr("address", "regex") > 0)
    winning_rule = F.max(F.struct("priority", "verdict", "rule", "rule_kind")).alias(
        "winner"
    )
    return matches.groupBy("address").agg(winning_rule).select("address", "winner.*")


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, and the winning ``rule`` with its ``rule_kind`` and ``verdict``.

    ``rules`` is a union of the outputs of ``compile_site_rules`` and ``compile_pattern_rules``.
    Priority ties go to block rules, then to the name that sorts last. URLs that match no rule get
    the ``default`` verdict.

    A URL that is null or lacks ``://`` has an empty host and path. Rules with a null host or
    pattern, or an unknown verdict, are ignored. Duplicate rows are preserved, existing columns that
    share a name with an output column are overwritten, and either DataFrame may be empty.
    """
    url = F.col(url_col).cast("string")
    address = F.concat(extract_url_host(url), _extract_url_part(url, 2))
    decisions = _select_winning_rules(pages.select(address.alias("address")), rules)

    decision_col = unique_column_name(pages, "decision")
    decision = F.col(decision_col)
    output_columns = {
        "host": extract_url_host(url),
        "path": extract_url_path(url),
        "rule": decision["rule"],
        "rule_kind": decision["rule_kind"],
        "verdict": F.coalesce(decision["verdict"], F.lit(default)),
    }
    decisions = decisions.select(F.struct("*").alias(decision_col))
    joined = pages.join(decisions, address == decision["address"], "left")
    return joined.withColumns(output_columns).drop(decision_col)
