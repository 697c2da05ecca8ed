"""Jobs over the social post feed: tag counts (windowed, per language, top-k, pairs),
author and mention summaries, word counts, a deduplicated partitioned copy, and a
report of late arrivals.

Input: ``posts`` in arrival order. Re-delivered copies share ``post_id`` and are equal
in every column; ``hashtags`` and ``mention_names`` are comma-joined lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from quarry.functions.arrays import ordered_pairs_within
from quarry.functions.strings import split_delimited, strip_all
from quarry.operators import graph, text, windows
from quarry.operators.relational import top_k
from quarry.session import read_table, table_location, utc_date, utc_instant
from quarry.sources.csv import read_csv_typed
from quarry.sources.parquet import read_partitioned, write_partitioned
from quarry.sources.schemas import POSTS_SCHEMA
from quarry.streaming import feed

POSTS_COLUMNS = tuple(f.name for f in POSTS_SCHEMA.fields)
CLEAN_POSTS_SCHEMA = StructType(list(POSTS_SCHEMA.fields) + [StructField("post_date", DateType())])


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posts")


def _one_per_post(posts: DataFrame, cols: list[str]) -> DataFrame:
    """One row per ``post_id`` over ``cols`` (copies are identical, so any row will do)."""
    return posts.select("post_id", *[c for c in cols if c != "post_id"]).dropDuplicates(["post_id"])


# Tag counts


def trending_tags(
    spark: SparkSession,
    data_dir: str,
    size: str = "60 minutes",
    slide: str = "30 minutes",
    above: int = 100,
) -> DataFrame:
    """Tag occurrences per sliding window, kept when strictly above ``above``."""
    return windows.trending_tags(_posts(spark, data_dir), size=size, slide=slide, above=above)


def hourly_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag occurrences per clock hour (tumbling, epoch-aligned): ``hour_start, tag, n``."""
    tags = windows.tag_rows(_posts(spark, data_dir))
    counts = windows.windowed_tag_counts(tags, "1 hour", "1 hour")
    return counts.select(F.col("window_start").alias("hour_start"), "tag", "n")


def rising_tags(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per clock hour, the ``k`` tags used most above their own hourly average of the day before.

    Returns ``hour_start, rank, tag, n, before``; ``before`` counts the uses in the 24 hours that
    precede the hour. Gains are compared as ``24 * n - before``, in whole numbers.
    """
    counts = hourly_tag_counts(spark, data_dir).filter(F.col("tag") != "")
    hour = F.unix_timestamp("hour_start")
    day_before = Window.partitionBy("tag").orderBy(hour).rangeBetween(-24 * 3600, -3600)
    gains = counts.withColumn("before", F.coalesce(F.sum("n").over(day_before), F.lit(0))).withColumn(
        "gain", 24 * F.col("n") - F.col("before")
    )
    best = Window.partitionBy("hour_start").orderBy(F.desc("gain"), "tag")
    ranked = gains.filter("gain > 0").withColumn("rank", F.row_number().over(best))
    return ranked.filter(F.col("rank") <= k).select("hour_start", "rank", "tag", "n", "before")


def tag_counts_by_lang(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag occurrences per language code (null language is its own group)."""
    tags = windows.tag_rows(_posts(spark, data_dir), keep=["lang"])
    return tags.groupBy("lang", "tag").agg(F.count(F.lit(1)).alias("n"))


def tag_totals(posts: DataFrame) -> DataFrame:
    """Tag occurrences over the whole feed: ``tag, n``."""
    return windows.tag_rows(posts).groupBy("tag").agg(F.count(F.lit(1)).alias("n"))


def top_tags(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most used tags, ties by tag: ``rank, tag, n``."""
    best = top_k(tag_totals(_posts(spark, data_dir)), [F.desc("n"), F.asc("tag")], k)
    return best.select(F.col("rank").cast("int").alias("rank"), "tag", "n")


def tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts carrying both tags of each unordered pair of different tags.

    Each post's distinct non-empty tags are sorted and paired inside the row (a post
    with t tags gives t(t-1)/2 pairs, bounded by its own length), then the pair counts
    are combined map-side. No join or grouping of posts by tag is needed, so a tag on
    a large share of the posts costs no more than any other.
    """
    posts = _posts(spark, data_dir).filter(F.col("post_id").isNotNull() & F.col("hashtags").isNotNull())
    one = _one_per_post(posts, ["hashtags"])
    tags = F.array_sort(F.array_distinct(F.filter(split_delimited("hashtags", ","), lambda t: t != F.lit(""))))
    pairs = one.select(F.explode(ordered_pairs_within(tags)).alias("p"))
    return pairs.groupBy(F.col("p.a").alias("tag_a"), F.col("p.b").alias("tag_b")).agg(
        F.count(F.lit(1)).alias("n")
    )


# Authors, mentions, words


def author_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author: distinct posts, likes and reposts summed over them, largest follower count."""
    posts = _posts(spark, data_dir).filter(F.col("author_name").isNotNull())
    one = _one_per_post(posts, ["author_name", "likes", "reposts", "followers"])
    return one.groupBy("author_name").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.sum(F.coalesce(F.col("likes"), F.lit(0))).cast("long").alias("likes"),
        F.sum(F.coalesce(F.col("reposts"), F.lit(0))).cast("long").alias("reposts"),
        F.max("followers").alias("max_followers"),
    )


def mention_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who mentions whom (``src`` author, ``dst`` name) and in how many distinct posts."""
    posts = _posts(spark, data_dir).filter(F.col("author_name").isNotNull() & F.col("mention_names").isNotNull())
    one = _one_per_post(posts, ["author_name", "mention_names"])
    names = F.array_distinct(F.filter(strip_all(split_delimited("mention_names", ",")), lambda n: n != F.lit("")))
    pairs = one.select(F.col("author_name").alias("src"), F.explode(names).alias("dst"))
    return pairs.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))


def mention_suggestions(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per author, up to ``k`` names they never mention but most people they mention do."""
    found = graph.suggested_links(mention_edges(spark, data_dir), k)
    return found.withColumnRenamed("src", "author_name")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts over post text split at single spaces."""
    return text.word_count(_posts(spark, data_dir).select("text"), "text", " ")


def distinct_authors_daily_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct authors per UTC day (HyperLogLog++, relative error about ``rsd``).

    Each task builds a small sketch per day and the sketches merge, so the cost does
    not depend on how many posts one author writes.
    """
    posts = _posts(spark, data_dir)
    kept = posts.filter(F.col("author_name").isNotNull() & F.col("posted_at").isNotNull())
    return kept.groupBy(utc_date(posts, "posted_at").alias("post_date")).agg(
        F.approx_count_distinct("author_name", rsd).cast("double").alias("n_authors")
    )


# Clean copy and late arrivals


def dedupe_posts(posts: DataFrame) -> DataFrame:
    """One row per ``post_id`` with ``posted_at`` as a TIMESTAMP and its UTC ``post_date``."""
    one = posts.dropDuplicates(["post_id"])
    cols = [utc_instant(one, c).alias(c) if c == "posted_at" else F.col(c) for c in POSTS_COLUMNS]
    return one.select(*cols, utc_date(one, "posted_at").alias("post_date"))


def write_clean_posts(posts: DataFrame, path: str) -> DataFrame:
    """Writes the deduplicated feed partitioned by ``post_date`` (replacing earlier output)
    and returns the written table."""
    write_partitioned(dedupe_posts(posts), path, "post_date")
    return read_partitioned(posts.sparkSession, path, CLEAN_POSTS_SCHEMA)


def posts_dedupe(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The feed with re-delivered copies removed, written partitioned by day."""
    return write_clean_posts(_posts(spark, data_dir), path or table_location(spark, "posts_clean", data_dir))


def read_posts_csv(spark: SparkSession, path: str) -> DataFrame:
    """Post exports in CSV read with the declared sixteen-column schema.

    Unparsable fields become null, short lines get nulls, header lines are skipped.
    """
    return read_csv_typed(spark, path, POSTS_SCHEMA)


def late_arrivals(
    posts: DataFrame, arrivals: DataFrame, delay_hours: float = 24.0, chunk_seconds: int = 60
) -> DataFrame:
    """Deliveries of posts more than ``delay_hours`` behind the latest event time seen before.

    ``arrivals`` logs each delivery (``arrival_id, post_id, arrived_at``); repeated entries count
    once, and those of posts that ``posts`` does not hold are left out. Deliveries are ordered by
    ``arrived_at``, then ``arrival_id``. The running maximum needs no global sort: each chunk of
    ``chunk_seconds`` has its own, and the chunks' maxima, one row each, are carried forward.
    """
    events = posts.select("post_id", utc_instant(posts, "posted_at").alias("posted_at"))
    events = events.groupBy("post_id").agg(F.max("posted_at").alias("posted_at"))
    seconds = F.unix_timestamp(utc_instant(arrivals, "arrived_at"))
    log = arrivals.dropDuplicates(["arrival_id"]).select(
        "arrival_id", "post_id", "arrived_at", F.floor(seconds / chunk_seconds).alias("chunk")
    )
    placed = log.join(events, "post_id")
    earlier = Window.orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = placed.groupBy("chunk").agg(F.max("posted_at").alias("latest")).select(
        "chunk", F.max("latest").over(earlier).alias("carried")
    )
    within = (
        Window.partitionBy("chunk").orderBy("arrived_at", "arrival_id").rowsBetween(Window.unboundedPreceding, -1)
    )
    seen = placed.withColumn("own", F.max("posted_at").over(within)).join(carried, "chunk")
    latest = seen.select("arrival_id", "post_id", "posted_at", F.greatest("carried", "own").alias("latest_seen"))
    behind = F.unix_micros("latest_seen") - F.unix_micros("posted_at")
    return latest.filter(behind > F.lit(round(delay_hours * 3_600_000_000)))


def late_posts(spark: SparkSession, data_dir: str, delay_hours: float = 24.0) -> DataFrame:
    """Deliveries that a watermark of ``delay_hours`` would drop."""
    return late_arrivals(_posts(spark, data_dir), read_table(spark, data_dir, "post_arrivals"), delay_hours)


# The feed while it arrives, and summaries of it


def clean_arriving_posts(posts: DataFrame, folder: str, delay: str = "24 hours") -> DataFrame:
    """Writes each post of a stream once, below ``folder``, and returns the table once all input is read.

    The checkpoint in ``folder`` lets a later call go on where this one ended.
    """
    spark = posts.sparkSession
    feed.write_each_once(posts, f"{folder}/clean", f"{folder}/clean-checkpoint", delay=delay, available_now=True).awaitTermination()
    return feed.read_written(spark, f"{folder}/clean")


def arriving_author_sessions(posts: DataFrame, folder: str, gap: str = "30 minutes") -> DataFrame:
    """Sessions of continuous posting: ``author_name, started_at, ended_at, n_posts``.

    The stream is cleaned of copies first; a second stream reads what the first has written.
    """
    spark, columns = posts.sparkSession, posts.select("post_id", "author_name", "posted_at")
    clean_arriving_posts(columns, folder)
    clean = spark.readStream.schema(columns.schema).parquet(f"{folder}/clean")
    feed.keep_sessions(clean, f"{folder}/sessions", f"{folder}/sessions-checkpoint", gap, available_now=True).awaitTermination()
    return feed.latest_sessions(spark, f"{folder}/sessions")


def summarize_daily_authors(posts: DataFrame, path: str, precision: int = 15) -> None:
    """Writes one mergeable sketch of the active authors for each UTC day: ``date, authors``."""
    known = posts.select(utc_date(posts, "posted_at").alias("date"), "author_name").filter(F.col("author_name").isNotNull())
    known.groupBy("date").agg(F.hll_sketch_agg("author_name", precision).alias("authors")).write.mode("overwrite").parquet(path)


def authors_by_range(summaries: DataFrame) -> DataFrame:
    """Distinct authors of every range of days, from the daily sketches: ``first_date, last_date, n_authors``.

    For each first day the sketches are merged day by day, so a range costs one merge.
    """
    dates = summaries.agg(F.array_sort(F.collect_list("date"))).scalar()
    begun = summaries.select(F.explode(dates).alias("first_date"), F.col("date").alias("last_date"), "authors").filter("first_date <= last_date")
    so_far = Window.partitionBy("first_date").orderBy("last_date")
    n_authors = F.hll_sketch_estimate(F.hll_union_agg("authors").over(so_far)).cast("double")
    return begun.select("first_date", "last_date", n_authors.alias("n_authors"))


def active_authors_by_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct authors active in every range of days, within a few percent."""
    path = table_location(spark, "daily-authors", data_dir)
    summarize_daily_authors(_posts(spark, data_dir), path)
    return authors_by_range(spark.read.parquet(path))


# Reference SQL (DuckDB).

_TAGS = """tags AS (
    SELECT posted_at, lang, unnest(string_split(hashtags, ',')) AS tag FROM posts
    WHERE post_id IS NOT NULL AND posted_at IS NOT NULL AND hashtags IS NOT NULL
)"""

TRENDING_TAGS_SQL = f"""WITH {_TAGS},
b AS (SELECT time_bucket(INTERVAL 30 MINUTES, posted_at) AS s, tag FROM tags),
w AS (SELECT s AS window_start, tag FROM b UNION ALL SELECT s - INTERVAL 30 MINUTES, tag FROM b)
SELECT window_start, window_start + INTERVAL 60 MINUTES AS window_end, tag, count(*) AS n
FROM w GROUP BY window_start, tag HAVING count(*) > 100"""

HOURLY_TAG_COUNTS_SQL = f"""WITH {_TAGS}
SELECT time_bucket(INTERVAL 1 HOUR, posted_at) AS hour_start, tag, count(*) AS n FROM tags GROUP BY 1, 2"""

RISING_TAGS_SQL = f"""WITH {_TAGS},
c AS (
    SELECT time_bucket(INTERVAL 1 HOUR, posted_at) AS hour_start, tag, count(*) AS n FROM tags WHERE tag <> '' GROUP BY 1, 2
),
g AS (
    SELECT c.hour_start, c.tag, c.n, CAST(coalesce(sum(p.n), 0) AS BIGINT) AS before
    FROM c LEFT JOIN c p ON p.tag = c.tag AND p.hour_start < c.hour_start AND p.hour_start >= c.hour_start - INTERVAL 24 HOUR
    GROUP BY c.hour_start, c.tag, c.n
)
SELECT hour_start, CAST(row_number() OVER (PARTITION BY hour_start ORDER BY 24 * n - before DESC, tag) AS INTEGER) AS rank,
       tag, n, before
FROM g WHERE 24 * n > before QUALIFY rank <= 10"""

TAG_COUNTS_BY_LANG_SQL = f"""WITH {_TAGS}
SELECT lang, tag, count(*) AS n FROM tags GROUP BY lang, tag"""

TOP_TAGS_SQL = f"""WITH {_TAGS},
c AS (SELECT tag, count(*) AS n FROM tags GROUP BY tag)
SELECT CAST(row_number() OVER (ORDER BY n DESC, tag) AS INTEGER) AS rank, tag, n FROM c ORDER BY n DESC, tag LIMIT 10"""

TAG_COOCCURRENCE_SQL = """WITH d AS (
    SELECT DISTINCT post_id, hashtags FROM posts WHERE post_id IS NOT NULL AND hashtags IS NOT NULL
),
t AS (
    SELECT DISTINCT post_id, tag FROM (SELECT post_id, unnest(string_split(hashtags, ',')) AS tag FROM d) WHERE tag <> ''
)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n
FROM t a JOIN t b ON a.post_id = b.post_id AND a.tag < b.tag GROUP BY 1, 2"""

AUTHOR_ACTIVITY_SQL = """WITH d AS (SELECT DISTINCT * FROM posts WHERE author_name IS NOT NULL)
SELECT author_name, count(DISTINCT post_id) AS n_posts, CAST(sum(coalesce(likes, 0)) AS BIGINT) AS likes,
       CAST(sum(coalesce(reposts, 0)) AS BIGINT) AS reposts, max(followers) AS max_followers
FROM d GROUP BY author_name"""

MENTION_EDGES_SQL = r"""WITH d AS (
    SELECT DISTINCT post_id, author_name, mention_names FROM posts
    WHERE author_name IS NOT NULL AND mention_names IS NOT NULL
),
m AS (
    SELECT DISTINCT post_id, src, regexp_replace(piece, '^\s+|\s+$', '', 'g') AS dst
    FROM (SELECT post_id, author_name AS src, unnest(string_split(mention_names, ',')) AS piece FROM d)
)
SELECT src, dst, count(*) AS n FROM m WHERE dst <> '' GROUP BY src, dst"""

MENTION_SUGGESTIONS_SQL = f"""WITH e AS (SELECT src, dst FROM ({MENTION_EDGES_SQL})),
s AS (
    SELECT a.src AS author_name, b.dst AS suggested, count(*) AS n_via FROM e a JOIN e b ON a.dst = b.src
    WHERE a.src <> b.dst AND (a.src, b.dst) NOT IN (SELECT (src, dst) FROM e) GROUP BY ALL
),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY author_name ORDER BY n_via DESC, suggested) AS INT) AS rank FROM s)
SELECT author_name, rank, suggested, n_via FROM r WHERE rank <= 10"""

WORD_COUNT_SQL = """SELECT word, count(*) AS n FROM (SELECT unnest(string_split(text, ' ')) AS word FROM posts) GROUP BY word"""

POSTS_DEDUPE_SQL = """SELECT DISTINCT *, CAST(posted_at AS DATE) AS post_date FROM posts"""

LATE_POSTS_SQL = """WITH p AS (SELECT post_id, max(posted_at) AS posted_at FROM posts GROUP BY post_id),
a AS (SELECT DISTINCT arrival_id, post_id, arrived_at FROM post_arrivals),
s AS (
    SELECT arrival_id, post_id, posted_at, max(posted_at) OVER (
        ORDER BY arrived_at, arrival_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_seen
    FROM a JOIN p USING (post_id)
)
SELECT * FROM s WHERE posted_at < latest_seen - INTERVAL 24 HOURS"""
