"""Allow and block lists for URLs, of any length, in built-in functions only.

Each URL expands into the "host suffix + path prefix" expressions that a rule could name. These
are joined first to the short hash prefixes of the rules, a list that stays small enough to
broadcast long after the rules themselves do not. Only the hits go on to meet the full digests.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    left,
    length,
    lit,
    regexp_extract,
    right,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    unhex,
)

from sheafmill.functions.text import ascii_lower
from sheafmill.llm.rows import attach
from sheafmill.operators.skew import join_by_key
from sheafmill.session import interim_tables, materialize

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Add the `host` and `path` of each `url`, the `rule` that decides and its `verdict`.

    `rules` has (host, path, verdict). A rule fits its host and all subdomains, if the URL's path
    starts with the rule's; a null or empty rule path fits every path. The longest rule wins, then
    the one with the longer host, then "block". Rules without a host or a verdict are ignored.

    Where no rule fits, `rule` is null and the verdict is `default`. That includes URLs that are
    null or lack "://", whose host and path are empty. Repeated rows are judged alike.
    """
    place = {"host": ascii_lower(_url_part(1)), "path": _url_part(2)}
    prefix = substring("digest", 1, prefix_bytes).alias("prefix")
    with interim_tables(pages.sparkSession) as store:
        rules = store(_deduplicate_rules(rules))
        expressions = _expand_url_expressions(
            pages.select(*place.values()).toDF(*place).distinct(), rules
        )
        prefixes = store(rules.select(prefix).distinct())
        hits = join_by_key(
            expressions.select("*", prefix), prefixes, ["prefix"], "semi"
        )
        confirmed = join_by_key(hits, rules.select("digest", _precedence()), ["digest"])
        best = confirmed.groupBy(*place).agg(F.max("precedence").alias("best"))
        decided = materialize(best.select(*place, "best.rule", "best.verdict"))
    judged = attach(
        pages.withColumns(place), decided, {name: col(name) for name in place}
    )
    return judged.withColumn("verdict", coalesce("verdict", lit(default)))


def _url_part(group: int) -> Column:
    return regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH, group)


def _digest(host: Column | str, path: Column | str) -> Column:
    return unhex(sha2(concat(host, path), 256)).alias("digest")


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    host = ascii_lower("host")
    path = coalesce("path", lit(""))
    can_fit = (host != "") & ~host.contains("/") & ((path == "") | path.startswith("/"))
    return (
        rules.filter(can_fit & col("verdict").isNotNull())
        .groupBy(host.alias("host"), path.alias("path"))
        .agg(F.max("verdict").alias("verdict"))
        .select("*", _digest("host", "path"))
    )


def _precedence() -> Column:
    rule = concat("host", "path")
    order = length(rule), length("host"), rule.alias("rule"), "verdict"
    return struct(*order).alias("precedence")


def _expand_url_expressions(places: DataFrame, rules: DataFrame) -> DataFrame:
    """Give each (host, path) the digests of its expressions.

    Only cuts that some rule has are made: as many host labels, or a path as long and with the
    same last character. So their number depends on the longest rule, never on the URL.
    """
    ending = struct(length("path").alias("length"), right("path", lit(1)).alias("last"))
    cuts = rules.agg(
        collect_set(size(split("host", r"\."))).alias("depths"),
        collect_set(ending).alias("endings"),
    )
    depths, endings = (cuts.select(name).scalar().alias(name) for name in cuts.columns)

    def ends_alike(cut: Column) -> Column:
        return left("path", cut["length"]).endswith(cut["last"])

    suffixes = transform(
        "depths", lambda n: call_function("substring_index", col("host"), lit("."), -n)
    )
    starts = transform(
        F.filter("endings", ends_alike), lambda cut: left("path", cut["length"])
    )
    return (
        places.select("host", "path", depths, endings)
        .select("host", "path", suffixes.alias("suffixes"), starts.alias("starts"))
        .withColumn("suffix", explode(array_distinct("suffixes")))
        .withColumn("start", explode(array_distinct("starts")))
        .select("host", "path", _digest("suffix", "start"))
    )
