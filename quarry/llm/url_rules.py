"""URL rules applied by a sorted sweep over reversed hosts.

``www.example.com`` becomes ``com.example.www.``, so a rule for a host and its subdomains
covers an interval of keys. Interval ends and distinct hosts are sorted together; at every
point of the sweep a stack of nested rules is active, and a url takes the longest rule of
its host's stack whose path fits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import ascii_lower
from quarry.operators.lineage import saved
from quarry.session import read_table

# Host, path and verdict of the default rules.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """The labels in reverse order, each closed by a dot; keys of subdomains begin with it."""
    return F.when(host == "", F.lit("")).otherwise(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(".")))


def _rule_stacks(rules: DataFrame) -> DataFrame:
    """``key, stack``: the rules active from each interval end on, as an array.

    An interval opens at its host's key and closes where the last dot turns into the next
    character, a slash, which no host contains. Active are the rules of the host itself (not
    at its close) and of the hosts above it, found by equality on their keys.
    """
    rule = F.struct(F.concat("host", "path").alias("rule"), "host", "path", "verdict")
    by_host = rules.groupBy(host_key(F.col("host")).alias("key")).agg(F.sort_array(F.collect_set(rule)).alias("rules"))
    labels = F.size(F.split("key", r"\.")) - 1
    above = by_host.select(
        "key",
        F.explode(F.sequence(F.lit(1), labels)).alias("depth"),
        labels.alias("labels"),
    ).select("key", "depth", "labels", F.expr("concat(substring_index(key, '.', depth), '.') AS upper"))
    nested = above.join(by_host.select(F.col("key").alias("upper"), "rules"), "upper")
    opened = nested.groupBy("key").agg(F.flatten(F.collect_list("rules")).alias("stack"))
    closed = nested.groupBy("key").agg(
        F.flatten(F.collect_list(F.when(F.col("depth") < F.col("labels"), F.col("rules")))).alias("stack")
    )
    after = F.concat(F.expr("left(key, length(key) - 1)"), F.lit("/"))
    return opened.unionByName(closed.select(after.alias("key"), "stack"))


def _sweep(hosts: DataFrame, stacks: DataFrame) -> DataFrame:
    """``host, stack``: the stack of the last interval end at or before each host's key.

    The keys are dealt into ranges. Each range is swept on its own, beginning with the stack
    that the ranges before it leave, which one row per range carries over.
    """
    events = stacks.select("key", F.lit(None).cast("string").alias("host"), "stack").unionByName(
        hosts.select(host_key(F.col("host")).alias("key"), "host", F.lit(None).cast(stacks.schema["stack"].dataType).alias("stack"))
    )
    dealt = saved(events.repartitionByRange("key").select("*", F.spark_partition_id().alias("part")), "url-events")
    # Rule events have no host and nulls come first, so a host sees the rule at its own key.
    order = Window.partitionBy("part").orderBy("key", F.col("host").asc_nulls_first())
    ends = dealt.groupBy("part").agg(F.max_by("stack", F.when(F.col("stack").isNotNull(), F.col("key"))).alias("end"))
    carried = ends.select(
        F.col("part").alias("of"),
        F.last("end", ignorenulls=True).over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)).alias("carried"),
    )
    swept = dealt.withColumn("own", F.last("stack", ignorenulls=True).over(order)).filter("host IS NOT NULL")
    return swept.join(carried, F.col("part") == F.col("of")).select("host", F.coalesce("own", "carried").alias("stack"))


def judge_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow", id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages``.

    ``rules`` has ``host, path, verdict``. A rule fits its host and all subdomains if the
    url's path begins with the rule's; the longest fitting rule wins, then the longer host,
    then ``block`` over ``allow``. Without one, ``rule`` is null and ``default`` holds. A null
    url, or one without ``://``, has an empty host and path, which no rule fits.
    """
    urls = pages.select(
        F.col(id_col).alias("page_id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path")
    )
    active = _sweep(urls.select("host").distinct(), saved(_rule_stacks(rules), "url-rules"))
    fitting = F.transform(
        F.filter("stack", lambda r: F.startswith(F.col("path"), r["path"])),
        lambda r: F.struct(
            F.length(r["rule"]).alias("length"), F.length(r["host"]).alias("host_length"),
            (r["verdict"] == "block").alias("blocks"), r["rule"].alias("rule"), r["verdict"].alias("verdict"),
        ),
    )
    best = urls.join(active, "host", "left").withColumn("best", F.array_max(fitting))
    return best.select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of the default rules on the url of every page."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, data_dir, "pages"), rules)
