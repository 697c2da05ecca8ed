"""Jobs over clinical records: reproducible split, profiles, category codes, validation,
two logistic models, their evaluation, and scoring of records arriving as a stream.

Input: ``patients`` (thirteen columns, ``heart_disease`` the 0/1 label).
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from quarry.functions.bands import AGE_SPLITS, bin_index, label_bands
from quarry.functions.strings import strip
from quarry.operators import ml
from quarry.operators.relational import describe_numeric, group_rate, trim_columns
from quarry.session import read_table, work_path
from quarry.sources.csv import read_csv, read_csv_inferred, read_csv_typed, write_csv
from quarry.sources.schemas import PATIENTS_SCHEMA
from quarry.streaming.moments import keep_moments, latest_moments, ridge_from_moments
from quarry.streaming.sinks import sink_append, sink_complete
from quarry.streaming.sources import stream_csv

PATIENT_COLUMNS = tuple(f.name for f in PATIENTS_SCHEMA.fields)
CATEGORICAL = ("sex", "chest_pain_type", "resting_ecg", "exercise_angina", "st_slope")
NUMERIC_MEASURES = ("age", "resting_bp", "cholesterol", "max_hr", "oldpeak")
# Documented category values; sex is compared after upper-casing, the others exactly.
CATEGORY_SETS = {
    "sex": ("M", "F"),
    "chest_pain_type": ("ASY", "NAP", "ATA", "TA"),
    "resting_ecg": ("Normal", "LVH", "ST"),
    "exercise_angina": ("Y", "N"),
    "st_slope": ("Up", "Flat", "Down"),
}
# Features of the heart-disease model, in model order.
HEART_FEATURES = (
    "age_group", "sex", "chest_pain_type", "resting_bp", "cholesterol", "fasting_bs",
    "resting_ecg", "max_hr", "exercise_angina", "oldpeak", "st_slope",
)


def _patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "patients")


# Split and profiles


def patient_split(spark: SparkSession, data_dir: str, seed: int = 42, share: int = 70) -> DataFrame:
    """Per record: ``patient_id``, its MD5 ``bucket`` and its ``split`` (train below ``share``)."""
    return ml.split_rows(_patients(spark, data_dir).select("patient_id"), "patient_id", seed, share)


def patient_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of each numeric measure."""
    return describe_numeric(_patients(spark, data_dir), NUMERIC_MEASURES)


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per ``heart_disease`` value."""
    return (
        _patients(spark, data_dir)
        .groupBy("heart_disease")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy("heart_disease")
    )


def disease_rate_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and disease rate per model age bin (0.0 to 4.0; null age is its own row)."""
    return ml.rate_by_bucket(_patients(spark, data_dir), "age", AGE_SPLITS, "heart_disease", "age_group").orderBy(
        "age_group"
    )


def age_band_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and disease rate per labelled age band (``Below 40`` ... ``70 and above``)."""
    return ml.rate_by_band(_patients(spark, data_dir), "age", "heart_disease", "band")


def mean_cholesterol_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cholesterol per label, zeros included as values."""
    return (
        _patients(spark, data_dir)
        .groupBy("heart_disease")
        .agg(F.avg(F.col("cholesterol").cast("double")).alias("avg_cholesterol"))
    )


def disease_rate_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and disease rate per sex value exactly as stored."""
    return group_rate(_patients(spark, data_dir), ["sex"], "heart_disease")


def cholesterol_quantiles_approx(
    spark: SparkSession, data_dir: str, quantiles: tuple[float, ...] = (0.25, 0.5, 0.75), accuracy: int = 10000
) -> DataFrame:
    """Approximate quartiles of measured (non-zero) cholesterol per label.

    A mergeable quantile sketch per label is built map-side, so no group is sorted in
    one task; with ``accuracy`` 10000 the rank error is at most 1/10000 of the count.
    """
    measured = _patients(spark, data_dir).filter(F.col("cholesterol") > 0)
    sketch = measured.groupBy("heart_disease").agg(
        F.percentile_approx(F.col("cholesterol").cast("double"), list(quantiles), accuracy).alias("v")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("q"), F.col("v").alias("value"))
    return sketch.select("heart_disease", F.explode(pairs).alias("p")).select(
        "heart_disease", F.col("p.q").alias("q"), F.col("p.value").alias("value")
    )


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model code of each categorical value: frequency order, ties by value."""
    return ml.category_codes(_patients(spark, data_dir), CATEGORICAL)


# Validation


def read_padded_exports(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Clinical CSV exports read together, with the spaces around column names and text removed.

    The files have the same columns in the same order; how their names are padded may differ. Text with
    nothing left is null, as is a number that can't be read.
    """
    rows = trim_columns(read_csv(spark, paths, multiLine="true"), " ")
    return rows.select(*[F.nullif(F.col(f.name), F.lit("")).try_cast(f.dataType).alias(f.name) for f in PATIENTS_SCHEMA])


def _tidy(c: str) -> F.Column:
    if c == "sex":
        return F.upper(strip(F.col(c))).alias(c)
    if c in CATEGORICAL:
        return strip(F.col(c)).alias(c)
    return F.col(c)


def tidy_categories(df: DataFrame) -> DataFrame:
    """Category text stripped of white space; ``sex`` upper-cased."""
    return df.select(*[_tidy(c) for c in df.columns])


def first_failed_rule(tidy: DataFrame) -> F.Column:
    """The first rule a tidied record fails (``null:<col>`` or ``value:<col>``), else null."""
    rule = None
    checks = [(F.col(c).isNull(), f"null:{c}") for c in PATIENT_COLUMNS]
    checks += [(~F.col(c).isin(list(values)), f"value:{c}") for c, values in CATEGORY_SETS.items()]
    for cond, name in checks:
        rule = F.when(cond, F.lit(name)) if rule is None else rule.when(cond, F.lit(name))
    return rule


def normalize_patients(df: DataFrame, quarantine_path: str) -> DataFrame:
    """Valid, tidied records; invalid ones are written unchanged to ``quarantine_path``.

    Every input row goes to exactly one side. The quarantine table (Parquet, replaced
    on each run) carries the record as it came plus ``failed_rule``. Repeated records
    are kept on both sides.
    """
    raw = F.struct(*[F.col(c) for c in PATIENT_COLUMNS]).alias("raw")
    staged = df.select(raw, *[_tidy(c) for c in PATIENT_COLUMNS])
    staged = staged.withColumn("failed_rule", first_failed_rule(staged))
    staged.filter(F.col("failed_rule").isNotNull()).select("raw.*", "failed_rule").write.mode(
        "overwrite"
    ).parquet(quarantine_path)
    return staged.filter(F.col("failed_rule").isNull()).select(*PATIENT_COLUMNS)


def patients_normalize(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Valid records, tidied; invalid ones go to a quarantine table with the failed rule."""
    target = quarantine_path or work_path(spark, "patients_quarantine")
    return normalize_patients(_patients(spark, data_dir), target)


# Banded model: cholesterol, sex and age band


def prepare_banded(df: DataFrame) -> DataFrame:
    """Rows for the banded model: stripped sex, age band, label as text; incomplete rows out."""
    return df.filter(
        F.col("age").isNotNull() & F.col("cholesterol").isNotNull() & F.col("sex").isNotNull()
        & F.col("heart_disease").isNotNull()
    ).select(
        "*",
        strip(F.col("sex")).alias("sex_clean"),
        label_bands(F.col("age")).alias("band"),
        F.col("heart_disease").cast("string").alias("label_text"),
        F.col("cholesterol").cast("double").alias("cholesterol_value"),
    )


def fit_banded_classifier(train: DataFrame) -> PipelineModel:
    """Logistic model on cholesterol, sex code and band code; label coded by frequency.

    The label text is indexed like the categories, so code 1 is the rarer training class.
    """
    pipeline = ml.logistic_pipeline(
        categorical=("sex_clean", "band"),
        features=("cholesterol_value", "sex_clean_code", "band_code"),
        label="label_text",
        index_label=True,
    )
    return pipeline.fit(prepare_banded(train))


def banded_classifier(spark: SparkSession, data_dir: str, seed: int = 42, share: int = 70) -> DataFrame:
    """Probability of label code 1 and prediction for each usable test record."""
    split = ml.split_rows(_patients(spark, data_dir), "patient_id", seed, share)
    train = split.filter(F.col("split") == "train")
    test = split.filter(F.col("split") == "test")
    model = fit_banded_classifier(train)
    return ml.score(model, prepare_banded(test), ["patient_id"])


# Heart-disease model: eleven features


def prepare_heart(df: DataFrame) -> DataFrame:
    """Rows for the heart model: stripped categories, age bin, numeric label; rows with a
    null feature (or an age outside the bins) are left out. Works on tables and streams."""
    staged = df.select(
        "*",
        bin_index(F.col("age"), AGE_SPLITS).alias("age_group"),
        *[strip(F.col(c)).alias(f"{c}_clean") for c in CATEGORICAL],
        F.col("heart_disease").cast("double").alias("label"),
    )
    needed = ["age_group", "resting_bp", "cholesterol", "fasting_bs", "max_hr", "oldpeak", "label"]
    needed += [f"{c}_clean" for c in CATEGORICAL]
    cond = None
    for c in needed:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return staged.filter(cond)


def _heart_feature_columns() -> list[str]:
    return [f"{f}_clean_code" if f in CATEGORICAL else f for f in HEART_FEATURES]


def fit_heart_model(train: DataFrame) -> PipelineModel:
    """Indexers for the five categories, the eleven-feature assembler and the solver."""
    pipeline = ml.logistic_pipeline(
        categorical=[f"{c}_clean" for c in CATEGORICAL],
        features=_heart_feature_columns(),
        label="label",
    )
    rows = prepare_heart(train).persist()
    model = pipeline.fit(rows)
    rows.unpersist()
    return model


@dataclass(frozen=True)
class HeartRun:
    """Where one training run put its files, and the fitted model."""

    folder: str
    train_path: str
    test_path: str
    model_path: str
    model: PipelineModel


def train_heart_model(
    spark: SparkSession,
    data_dir: str,
    seed: int = 42,
    share: int = 70,
    test_files: int = 10,
    folder: str | None = None,
) -> HeartRun:
    """Splits the records, writes both splits as CSV, fits on the training CSV, saves the model.

    The test split goes out as ``test_files`` CSV files with headers: they are the
    input of the scoring stream. The model is fitted on the training rows only, read
    back with the declared schema, and saved for later scoring.
    """
    base = folder or work_path(spark, "heart_model")
    split = ml.split_rows(_patients(spark, data_dir), "patient_id", seed, share)
    write_csv(split.filter(F.col("split") == "train").select(*PATIENT_COLUMNS), f"{base}/train")
    write_csv(split.filter(F.col("split") == "test").select(*PATIENT_COLUMNS), f"{base}/test", n_files=test_files)
    train = read_csv_typed(spark, f"{base}/train", PATIENTS_SCHEMA)
    model = fit_heart_model(train)
    model.write().overwrite().save(f"{base}/model")
    return HeartRun(base, f"{base}/train", f"{base}/test", f"{base}/model", model)


def score_heart(model: PipelineModel, rows: DataFrame, keep=("patient_id", "heart_disease")) -> DataFrame:
    """``keep`` columns plus ``prob_1`` and ``prediction`` for each usable record."""
    return ml.score(model, prepare_heart(rows), list(keep))


def heart_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every usable test record: ``patient_id, heart_disease, prob_1, prediction``."""
    run = train_heart_model(spark, data_dir)
    test = read_csv_typed(spark, run.test_path, PATIENTS_SCHEMA)
    return score_heart(run.model, test)


def heart_model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per model feature, and one for the intercept: ``feature, coefficient``."""
    run = train_heart_model(spark, data_dir)
    rows = ml.coefficient_rows(run.model, HEART_FEATURES)
    return spark.createDataFrame(rows, "feature string, coefficient double")


def heart_eval_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: scored test records ``n``, ``accuracy`` and exact ROC ``auc``."""
    scored = heart_classifier(spark, data_dir).persist()
    auc = ml.roc_auc(scored, "heart_disease", "prob_1")
    return scored.agg(
        F.count(F.lit(1)).alias("n"), ml.accuracy("heart_disease").alias("accuracy")
    ).withColumn("auc", F.lit(auc))


def heart_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test records per ``(heart_disease, prediction)``."""
    return ml.confusion_matrix(heart_classifier(spark, data_dir), "heart_disease")



def heart_cross_validation(spark: SparkSession, data_dir: str, folds: int = 5, seed: int = 42) -> DataFrame:
    """Accuracy and ROC AUC of the heart model on each fold, fitted on the other folds.

    Copies of a record share a fold, so no record is scored by a model that has seen it. Folds
    without a scored record are left out; ``auc`` is null where all scored records have one label.
    """
    rows = ml.split_rows(_patients(spark, data_dir), "patient_id", seed).withColumn("fold", F.col("bucket") % folds)
    usable = prepare_heart(rows).select(*PATIENT_COLUMNS, "fold").persist()
    sizes = dict(usable.groupBy("fold").count().collect())
    results = []
    for fold in sorted(sizes):
        n_train = sum(sizes.values()) - sizes[fold]
        if not n_train:
            continue
        scored = score_heart(fit_heart_model(usable.filter(F.col("fold") != fold)), usable.filter(F.col("fold") == fold)).persist()
        n, right, labels = scored.agg(
            F.count(F.lit(1)), ml.accuracy("heart_disease"), F.countDistinct("heart_disease")
        ).first()
        if n:
            auc = ml.roc_auc(scored, "heart_disease") if labels > 1 else None
            results.append((fold, n_train, n, right, auc))
        scored.unpersist()
    usable.unpersist()
    return spark.createDataFrame(results, "fold int, n_train long, n_test long, accuracy double, auc double")


def start_patient_ingest(
    spark: SparkSession, train_path: str, source_path: str, output_path: str, checkpoint: str, name: str = "patients_arrived",
    max_files: int = 1, available_now: bool = True,
):
    """Appends clinical CSV files to a typed Parquet table as they arrive.

    Names and types are learnt from the training file; whole numbers get 64 bits, so later files
    may hold larger ones. The checkpoint lets a restart continue without losing or repeating rows.
    """
    learnt = read_csv_inferred(spark, train_path).schema
    whole = (IntegerType, LongType)
    schema = StructType([StructField(f.name, LongType() if isinstance(f.dataType, whole) else f.dataType) for f in learnt])
    rows = stream_csv(spark, source_path, schema, max_files=max_files)
    return sink_append(rows, name, checkpoint, path=output_path, available_now=available_now)


def ingest_patients(spark: SparkSession, train_path: str, source_path: str) -> DataFrame:
    """All records of the files in ``source_path``, taken in as a stream, in the declared column types."""
    out = work_path(spark, "patients_arrived")
    name = f"patients_arrived_{uuid.uuid4().hex[:8]}"
    query = start_patient_ingest(spark, train_path, source_path, f"{out}/table", f"{out}/checkpoint", name)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"ingest stream failed: {query.exception()}")
    return spark.read.parquet(f"{out}/table").select(*[F.col(f.name).cast(f.dataType) for f in PATIENTS_SCHEMA])


def fit_arriving_records(records: DataFrame, folder: str, penalty: float = 1.0) -> DataFrame:
    """``feature, coefficient`` of a linear heart-disease model over a stream of records, once all have arrived.

    Each batch is added to stored sums, so no record is read twice, and the model can be had after any
    batch. The sums and the checkpoint lie in ``folder``; a later run with it goes on where this one ends.
    """
    spark, categories = records.sparkSession, [f"{c}_clean" for c in CATEGORICAL]
    features = [f"{f}_clean" if f in CATEGORICAL else f for f in HEART_FEATURES]
    numbers = [f for f in features if f not in categories]
    path = f"{folder}/moments"
    query = keep_moments(prepare_heart(records), path, f"{folder}/checkpoint", categories, [*numbers, "label"], available_now=True)
    query.awaitTermination()
    fitted = ridge_from_moments(latest_moments(spark, path), categories, features, "label", penalty)
    return spark.createDataFrame([(name.removesuffix("_clean"), value) for name, value in fitted], "feature string, coefficient double")


HEART_STREAM_COLUMNS = ("patient_id", "age", "sex", "heart_disease")


def start_heart_scoring(
    spark: SparkSession,
    model: PipelineModel,
    source_path: str,
    output_path: str,
    checkpoint: str,
    name: str = "heart_scores",
    max_files: int = 1,
    available_now: bool = True,
):
    """Starts the scoring stream over CSV files landing in ``source_path``.

    Files are read with the training schema, at most ``max_files`` per batch; each
    record is scored on its own and appended to Parquet at ``output_path`` (exactly
    once, via the sink's commit log). Unusable records are left out without stopping
    the stream. Restarting with the same ``checkpoint`` continues where it stopped.
    """
    rows = stream_csv(spark, source_path, PATIENTS_SCHEMA, max_files=max_files)
    scored = ml.score(model, prepare_heart(rows), list(HEART_STREAM_COLUMNS))
    return sink_append(scored, name, checkpoint, path=output_path, available_now=available_now)


def start_heart_profile(
    spark: SparkSession, model: PipelineModel, source_path: str, checkpoint: str, name: str = "heart_profile",
    max_files: int = 1, available_now: bool = True,
):
    """Keeps scored count, positive rate and accuracy per age bin up to date in the table ``name``.

    The result has one row per bin, so it is held in memory and replaced on each trigger; the
    checkpoint lets a restart continue the counts.
    """
    rows = stream_csv(spark, source_path, PATIENTS_SCHEMA, max_files=max_files)
    scored = ml.score(model, prepare_heart(rows), ["age_group", "heart_disease"])
    profile = scored.groupBy("age_group").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("heart_disease").alias("positive_rate"),
        ml.accuracy("heart_disease").alias("accuracy"),
    )
    return sink_complete(profile, name, checkpoint, available_now=available_now)


def heart_stream_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the test records per age bin after all of them have arrived as a stream."""
    run = train_heart_model(spark, data_dir)
    name = f"heart_profile_{uuid.uuid4().hex[:8]}"
    query = start_heart_profile(spark, run.model, run.test_path, f"{work_path(spark, name)}/checkpoint", name)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"profile stream failed: {query.exception()}")
    return spark.table(name).select(F.col("age_group").cast("double"), "n", "positive_rate", "accuracy")


def heart_stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the scoring stream over the test files until drained; returns the appended rows."""
    run = train_heart_model(spark, data_dir)
    out = work_path(spark, "heart_scores")
    query = start_heart_scoring(spark, run.model, run.test_path, f"{out}/table", f"{out}/checkpoint")
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"scoring stream failed: {query.exception()}")
    return spark.read.parquet(f"{out}/table")


# Reference SQL (DuckDB).

PATIENT_SPLIT_SQL = """SELECT patient_id,
       CAST(CAST(('0x' || substr(md5('42:' || CAST(patient_id AS VARCHAR)), 1, 8)) AS BIGINT) % 100 AS INTEGER) AS bucket,
       CASE WHEN CAST(('0x' || substr(md5('42:' || CAST(patient_id AS VARCHAR)), 1, 8)) AS BIGINT) % 100 < 70
            THEN 'train' ELSE 'test' END AS split
FROM patients"""

PATIENT_NUMERIC_SUMMARY_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS measure, count({c}) AS n, avg({c}::DOUBLE) AS mean,
       CASE WHEN count({c}) >= 2 THEN stddev_samp({c}::DOUBLE) END AS stddev,
       min({c})::DOUBLE AS min_value, max({c})::DOUBLE AS max_value FROM patients"""
    for c in NUMERIC_MEASURES
)

CLASS_DISTRIBUTION_SQL = """SELECT heart_disease, count(*) AS n FROM patients GROUP BY heart_disease ORDER BY heart_disease"""

DISEASE_RATE_BY_AGE_GROUP_SQL = """SELECT CASE WHEN age >= 0 AND age < 40 THEN 0.0 WHEN age >= 40 AND age < 50 THEN 1.0
            WHEN age >= 50 AND age < 60 THEN 2.0 WHEN age >= 60 AND age < 70 THEN 3.0
            WHEN age >= 70 THEN 4.0 END::DOUBLE AS age_group,
       count(*) AS n, avg(heart_disease::DOUBLE) AS rate
FROM patients GROUP BY 1 ORDER BY 1"""

AGE_BAND_RATES_SQL = """SELECT CASE WHEN age IS NULL THEN NULL WHEN age < 40 THEN 'Below 40' WHEN age < 50 THEN '40-49'
            WHEN age < 60 THEN '50-59' WHEN age < 70 THEN '60-69' ELSE '70 and above' END AS band,
       count(*) AS n, avg(heart_disease::DOUBLE) AS rate
FROM patients GROUP BY 1"""

MEAN_CHOLESTEROL_BY_CLASS_SQL = """SELECT heart_disease, avg(cholesterol::DOUBLE) AS avg_cholesterol FROM patients GROUP BY heart_disease"""

DISEASE_RATE_BY_SEX_SQL = """SELECT sex, count(*) AS n, avg(heart_disease::DOUBLE) AS rate FROM patients GROUP BY sex"""

CATEGORY_CODES_SQL = """WITH v AS (
    """ + "\n    UNION ALL ".join(
    f"SELECT '{c}' AS column_name, regexp_replace({c}, '^\\s+|\\s+$', '', 'g') AS value FROM patients"
    for c in CATEGORICAL
) + """
),
c AS (SELECT column_name, value, count(*) AS n FROM v WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT column_name, value, n,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) - 1 AS INTEGER) AS code
FROM c"""

PATIENTS_NORMALIZE_SQL = """WITH t AS (
    SELECT patient_id, age, upper(regexp_replace(sex, '^\\s+|\\s+$', '', 'g')) AS sex,
           regexp_replace(chest_pain_type, '^\\s+|\\s+$', '', 'g') AS chest_pain_type,
           resting_bp, cholesterol, fasting_bs,
           regexp_replace(resting_ecg, '^\\s+|\\s+$', '', 'g') AS resting_ecg,
           max_hr, regexp_replace(exercise_angina, '^\\s+|\\s+$', '', 'g') AS exercise_angina,
           oldpeak, regexp_replace(st_slope, '^\\s+|\\s+$', '', 'g') AS st_slope, heart_disease
    FROM patients
)
SELECT * FROM t
WHERE COLUMNS(*) IS NOT NULL
  AND sex IN ('M', 'F') AND chest_pain_type IN ('ASY', 'NAP', 'ATA', 'TA')
  AND resting_ecg IN ('Normal', 'LVH', 'ST') AND exercise_angina IN ('Y', 'N')
  AND st_slope IN ('Up', 'Flat', 'Down')"""
