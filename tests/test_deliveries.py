"""Work that goes on from stored results: link index merges, arriving records, folds."""

import os
from collections import Counter

from pyspark.sql import functions as F

from quarry.operators.ml import accuracy, split_rows
from quarry.plans import clinical, links
from quarry.session import read_table
from quarry.sources.csv import write_csv
from tests.oracle import data_dir


def _index(spark, path):
    return {r.page: r.sources for r in spark.read.parquet(path).collect()}


def test_merged_link_index_equals_one_built_from_all_files(spark, tmp_root):
    folder = os.path.join(tmp_root, "links")
    lines = read_table(spark, data_dir("odd"), "link_lines").select("line_no", F.translate("line", "\r\n", "  ").alias("line"))
    for part in (0, 1):
        lines.filter(F.col("line_no") % 2 == part).select("line").write.text(f"{folder}/part{part}")
    parts = [f"{folder}/part1", f"{folder}/part0"]
    links.index_link_files(spark, parts[0], f"{folder}/first")
    links.index_link_files(spark, parts, f"{folder}/all")
    report = links.refresh_link_index(spark, f"{folder}/first", parts[1], f"{folder}/merged").collect()
    before, after = _index(spark, f"{folder}/first"), _index(spark, f"{folder}/all")
    assert _index(spark, f"{folder}/merged") == after
    want = {p: (p not in before, sorted(set(s) - set(before.get(p, []))), len(s)) for p, s in after.items()}
    assert report and {r.page: (r.is_new, r.added, r.n_sources) for r in report} == {p: w for p, w in want.items() if w[1]}
    assert links.refresh_link_index(spark, f"{folder}/merged", parts[1], f"{folder}/again").count() == 0


def test_arriving_records_keep_their_values(spark, tmp_root):
    folder = os.path.join(tmp_root, "arrivals")
    rows = split_rows(read_table(spark, data_dir("odd"), "patients"), "patient_id")
    for name in ("train", "test"):
        write_csv(rows.filter(F.col("split") == name).select(*clinical.PATIENT_COLUMNS), f"{folder}/{name}", n_files=3)
    got = clinical.ingest_patients(spark, f"{folder}/train", f"{folder}/test")
    want = rows.filter("split = 'test'").select(*[F.nullif(c, F.lit("")).alias(c) if t == "string" else F.col(c)
                                                   for c, t in rows.dtypes if c in clinical.PATIENT_COLUMNS])
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))
    assert got.dtypes == want.dtypes


def test_each_fold_is_scored_by_the_other_folds(spark):
    folder = data_dir("sf0.01")
    got = {r.fold: r for r in clinical.heart_cross_validation(spark, folder).collect()}
    assert sorted(got) == [0, 1, 2, 3, 4]
    rows = split_rows(read_table(spark, folder, "patients"), "patient_id").withColumn("fold", F.col("bucket") % 5)
    train, test = rows.filter("fold <> 3"), rows.filter("fold = 3")
    scored = clinical.score_heart(clinical.fit_heart_model(train), test)
    n, right = scored.agg(F.count("*"), accuracy("heart_disease")).first()
    assert (got[3].n_train, got[3].n_test) == (clinical.prepare_heart(train).count(), n)
    assert abs(got[3].accuracy - right) < 1e-9
    assert all(r.auc > 0.8 for r in got.values())
