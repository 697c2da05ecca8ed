import uuid

import pytest
from pyspark.sql import functions as F

from quarry.operators import graph, rank_store
from quarry.plans import links
from quarry.sources.text import link_tokens


def ranks(spark, lines):
    tokens = link_tokens(spark.createDataFrame([(line,) for line in lines], "line string"))
    edges = tokens.select("src", F.explode("targets").alias("dst")).distinct()
    return {r["page"]: r["rank"] for r in graph.pagerank(tokens.select(F.col("src").alias("page")).distinct(), edges).collect()}


FIRST = ["a b c", "b c", "c a", "d c", "x y", "y x", "lone"]


@pytest.mark.parametrize("second", [["a d", "e a"], ["x a"], ["c", "new"], []])
def test_refreshed_ranks_equal_ranking_from_the_start(spark, tmp_root, second):
    folder = f"{tmp_root}/ranks-{uuid.uuid4().hex[:8]}"
    for name, lines in (("first", FIRST), ("second", second)):
        spark.createDataFrame([(line,) for line in lines], "value string").repartition(2).write.text(f"{folder}/{name}")
    links.store_link_ranks(spark, f"{folder}/first", f"{folder}/ranks")
    rows = links.refresh_link_ranks(spark, f"{folder}/ranks", f"{folder}/second", f"{folder}/merged").collect()
    assert {r["page"]: r["rank"] for r in rows} == pytest.approx(ranks(spark, FIRST + second), rel=1e-12)
    assert {r["page"]: r["old_rank"] for r in rows if r["old_rank"] is not None} == pytest.approx(ranks(spark, FIRST))
    # The same delivery again changes nothing, to the last digit.
    links.refresh_link_ranks(spark, f"{folder}/merged", f"{folder}/second", f"{folder}/again")
    before, after = ({tuple(r) for r in rank_store.read_ranks(spark, f"{folder}/{name}").collect()} for name in ("merged", "again"))
    assert before == after
