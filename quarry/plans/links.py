"""Jobs over page-link text lines: edge list, reverse index, link rank and graph stats.

Input: a ``link_lines`` table (``file_name, line_no, line``), each line a page id
followed by the ids it links to, separated by white space. All lines of a page, in
any file, are merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import graph, rank_store
from quarry.operators.relational import top_k
from quarry.session import read_table
from quarry.sources.text import link_edges_from_lines, link_tokens, read_lines


def _tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return link_tokens(read_table(spark, data_dir, "link_lines").select("line"))


def _sources(tokens: DataFrame) -> DataFrame:
    return tokens.select(F.col("src").alias("page")).distinct()


def link_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct directed ``(src, dst)`` links over all lines; self-loops kept."""
    return link_edges_from_lines(read_table(spark, data_dir, "link_lines").select("line"))


def reverse_link_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per linked ``page``: the sorted distinct pages linking to it (``sources``)."""
    return graph.reverse_index(link_edges(spark, data_dir)).orderBy("page")


def initial_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct source page with its distinct out-link count and rank 1/N."""
    tokens = _tokens(spark, data_dir)
    edges = tokens.select("src", F.explode("targets").alias("dst")).distinct()
    return graph.initial_ranks(_sources(tokens), edges)


def rank_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """One undamped round from the initial ranks: ``(page, rank)`` per receiving page."""
    tokens = _tokens(spark, data_dir)
    edges = tokens.select("src", F.explode("targets").alias("dst")).distinct()
    start = graph.initial_ranks(_sources(tokens), edges).select("page", "rank")
    return graph.rank_step(start, graph.with_out_degree(edges))


def pagerank(spark: SparkSession, data_dir: str, iterations: int = 10) -> DataFrame:
    """Undamped link rank after ``iterations`` rounds, by descending rank."""
    tokens = _tokens(spark, data_dir)
    edges = tokens.select("src", F.explode("targets").alias("dst")).distinct()
    return graph.pagerank(_sources(tokens), edges, iterations)


def link_graph_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: pages seen (``n_pages``), pages heading a line (``n_sources``), ``n_edges``."""
    tokens = _tokens(spark, data_dir)
    flat = tokens.select("src", F.posexplode(F.concat(F.array("src"), "targets")).alias("pos", "page"))
    return flat.agg(
        F.countDistinct("page").alias("n_pages"),
        F.countDistinct(F.when(F.col("pos") == 0, F.col("page"))).alias("n_sources"),
        F.countDistinct(F.when(F.col("pos") > 0, F.struct("src", "page"))).alias("n_edges"),
    )


def top_linked_pages(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` pages with most distinct referrers, ties by page; ``rank, page, n_referrers``."""
    counts = link_edges(spark, data_dir).groupBy(F.col("dst").alias("page")).agg(
        F.count(F.lit(1)).alias("n_referrers")
    )
    best = top_k(counts, [F.desc("n_referrers"), F.asc("page")], k)
    return best.select(F.col("rank").cast("int").alias("rank"), "page", "n_referrers")


def dead_end_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages with no out-link; ``listed`` when the page heads a line of its own."""
    return graph.dead_ends(_tokens(spark, data_dir))


def index_link_files(spark: SparkSession, files: str | list[str], index_path: str) -> None:
    """Writes the reverse link index of page-link text files to ``index_path``: ``page, sources``."""
    edges = link_edges_from_lines(read_lines(spark, files), "value")
    graph.reverse_index(edges).write.mode("overwrite").parquet(index_path)


def refresh_link_index(spark: SparkSession, index_path: str, files: str | list[str], merged_path: str) -> DataFrame:
    """Merges newly delivered link files into a stored index; returns the pages that gained referrers.

    Only the stored index and the new files are read. The merged index goes to ``merged_path``,
    where ``added`` keeps the referrers that this delivery brought. Returns ``page, is_new, added,
    n_sources``.
    """
    stored = spark.read.parquet(index_path).select("page", F.col("sources").alias("old"))
    arrived = graph.reverse_index(link_edges_from_lines(read_lines(spark, files), "value"))
    none = F.array().cast("array<string>")
    old, new = F.coalesce("old", none), F.coalesce("sources", none)
    merged = stored.join(arrived, "page", "full").select(
        "page", F.array_sort(F.array_union(old, new)).alias("sources"), F.array_sort(F.array_except(new, old)).alias("added")
    )
    merged.write.mode("overwrite").parquet(merged_path)
    return spark.read.parquet(merged_path).filter(F.size("added") > 0).select(
        "page", (F.size("added") == F.size("sources")).alias("is_new"), "added", F.size("sources").cast("long").alias("n_sources")
    )


def store_link_ranks(spark: SparkSession, files: str | list[str], path: str, iterations: int = 10) -> None:
    """Ranks the pages of page-link text files and keeps links and ranks at ``path``."""
    tokens = link_tokens(read_lines(spark, files), "value")
    edges = tokens.select("src", F.explode("targets").alias("dst")).distinct()
    rank_store.store_ranks(_sources(tokens), edges, path, iterations)


def refresh_link_ranks(
    spark: SparkSession, path: str, files: str | list[str], merged_path: str, iterations: int = 10
) -> DataFrame:
    """Merges newly delivered link files into stored ranks: ``page, old_rank, rank``.

    Only the stored table and the new files are read. The merged table goes to ``merged_path``.
    """
    tokens = link_tokens(read_lines(spark, files), "value")
    edges = tokens.select("src", F.explode("targets").alias("dst")).distinct()
    rank_store.refresh_ranks(spark, path, _sources(tokens), edges, merged_path, iterations)
    before = rank_store.read_ranks(spark, path, iterations).withColumnRenamed("rank", "old_rank")
    return rank_store.read_ranks(spark, merged_path, iterations).join(before, "page", "left").select("page", "old_rank", "rank")


# Reference SQL (DuckDB) for the jobs above, over a view ``link_lines``.

_LINK_TOKENS = r"""
tok AS (
    SELECT regexp_extract_all(line, '\S+') AS t FROM link_lines
),
lines AS (
    SELECT t[1] AS src, t[2:] AS targets FROM tok WHERE len(t) > 0
),
edges AS (
    SELECT DISTINCT src, dst FROM (SELECT src, unnest(targets) AS dst FROM lines)
),
sources AS (
    SELECT DISTINCT src AS page FROM lines
),
degree AS (
    SELECT src AS page, count(*) AS out_degree FROM edges GROUP BY src
)"""

LINK_EDGES_SQL = f"WITH {_LINK_TOKENS}\nSELECT src, dst FROM edges"

REVERSE_LINK_INDEX_SQL = f"""WITH {_LINK_TOKENS}
SELECT dst AS page, list_sort(list(src)) AS sources FROM edges GROUP BY dst ORDER BY page"""

INITIAL_RANKS_SQL = f"""WITH {_LINK_TOKENS}
SELECT page, coalesce(out_degree, 0) AS out_degree,
       1.0::DOUBLE / (SELECT count(*) FROM sources) AS rank
FROM sources LEFT JOIN degree USING (page)"""


def _rank_rounds_sql(iterations: int) -> str:
    """Undamped rank rounds unrolled as CTEs r0 .. r<iterations>."""
    parts = ["r0 AS (SELECT page, 1.0::DOUBLE / (SELECT count(*) FROM sources) AS rank FROM sources)"]
    for i in range(1, iterations + 1):
        parts.append(
            f"r{i} AS (SELECT e.dst AS page, sum(r.rank / d.out_degree) AS rank "
            f"FROM r{i - 1} r JOIN edges e ON r.page = e.src JOIN degree d ON d.page = e.src "
            f"GROUP BY e.dst)"
        )
    return ",\n".join(parts)


RANK_STEP_SQL = f"WITH {_LINK_TOKENS},\n{_rank_rounds_sql(1)}\nSELECT page, rank FROM r1"

PAGERANK_SQL = f"WITH {_LINK_TOKENS},\n{_rank_rounds_sql(10)}\nSELECT page, rank FROM r10 ORDER BY rank DESC"

LINK_GRAPH_SIZE_SQL = f"""WITH {_LINK_TOKENS}
SELECT
    (SELECT count(*) FROM (SELECT page FROM sources UNION SELECT dst FROM edges)) AS n_pages,
    (SELECT count(*) FROM sources) AS n_sources,
    (SELECT count(*) FROM edges) AS n_edges"""

TOP_LINKED_PAGES_SQL = f"""WITH {_LINK_TOKENS},
counts AS (SELECT dst AS page, count(*) AS n_referrers FROM edges GROUP BY dst)
SELECT CAST(row_number() OVER (ORDER BY n_referrers DESC, page) AS INTEGER) AS rank, page, n_referrers
FROM counts ORDER BY n_referrers DESC, page LIMIT 10"""

DEAD_END_PAGES_SQL = f"""WITH {_LINK_TOKENS},
pages AS (SELECT page FROM sources UNION SELECT dst FROM edges)
SELECT page, page IN (SELECT page FROM sources) AS listed
FROM pages WHERE page NOT IN (SELECT src FROM edges)"""
