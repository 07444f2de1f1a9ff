"""Model jobs on the cell table: ridge tip model, scoring, encoders, gradient
descent and k-means clustering of pickups.

The cell table has at most one row per grid cell, so it is persisted once
and every fit reads the persisted rows; trips are never rescanned by a fit.
"""

from __future__ import annotations

import hashlib
import uuid
import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightcab.functions.grid import DEFAULT_GRID, Grid
from nightcab.functions.times import NIGHT_HOURS, file_month, in_hours, parse_wallclock
from nightcab.operators import cells
from nightcab.operators import models as m
from nightcab.operators.trips import PICKUP
from nightcab.plans.cell_stats import build_cell_stats, night_cell_stats, save_cell_stats
from nightcab.plans.cell_stats import cell_features as cell_features_of
from nightcab.session import setting, work_dir
from nightcab.sources import fs
from nightcab.sources.tables import read_table

# Penalties searched by the tip model (the iteration limits that accompany
# them do not change a direct solve and are not searched).
REG_GRID = [0.0001, 0.001, 0.01, 0.1, 1.0, 10.0]
FEATURES = cells.FEATURES


def is_test(grid_id: str = "grid_id"):
    """Held-out rows: cells whose id ends in 0 (a key-based, repeatable 10%)."""
    return F.pmod(F.col(grid_id), F.lit(10)) == 0


def fold_of(grid_id: str = "grid_id", folds: int = 5):
    return F.pmod(F.floor(F.col(grid_id) / 10), F.lit(folds)).cast("int")


def _features(spark: SparkSession, base_dir: str) -> DataFrame:
    return cell_features_of(spark, base_dir)


def tip_model_cv_fit(feats: DataFrame, grid: list[float] = REG_GRID, folds: int = 5, features: list[str] = FEATURES,
                     label: str = "label", key: str = "grid_id"):
    """Choose the penalty by k-fold CV on the training rows and refit on them all."""
    train = feats.where(~is_test(key))
    scores, per_fold, shift = m.cv_scores(train, features, label, fold_of(key, folds), grid)
    reg = m.choose(scores)
    total = m.Moments.zero(len(features))
    for mom in per_fold.values():
        total = total + mom
    if total.n:
        w, b = m.solve_ridge(total, reg)
        model = m.to_model(features, label, shift, w, b, {"reg_param": reg})
    else:
        model = m.LinearModel(list(features), [0.0] * len(features), 0.0, {"reg_param": reg})
    return model, scores, int(total.n)


def _model_report(spark: SparkSession, model: m.LinearModel, metrics: dict, n_train: int) -> DataFrame:
    """A model's terms, penalty, held-out quality and row counts: term and value."""
    quality = {k: v for k, v in metrics.items() if k != "n"}
    rows = [*model.terms(), ("reg_param", model.params["reg_param"]), *quality.items(), ("test_rows", metrics["n"]), ("train_rows", n_train)]
    return spark.createDataFrame([(k, None if v is None else float(v)) for k, v in rows], "term string, value double")


def tip_model_cv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cross-validated ridge tip model: weights, chosen penalty and held-out quality."""
    # One row per cell at most: cached once, read by every fit and metric.
    feats = _features(spark, base_dir).persist()
    try:
        out = work_dir(spark, "tip_model_cv")
        cells.summarize(feats, ["label", *FEATURES]).write.mode("errorifexists").parquet(f"{out}/summary")
        model, _, n_train = tip_model_cv_fit(feats)
        metrics = m.regression_metrics(model.transform(feats.where(is_test())))
        model.save(spark, f"{out}/model")
    finally:
        feats.unpersist()
    return _model_report(spark, model, metrics, n_train)


def tip_model_cv_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    feats = _features(spark, base_dir).where(~is_test())
    scores, _, _ = m.cv_scores(feats, FEATURES, "label", fold_of(), REG_GRID)
    rows = [(float(k), None if math.isnan(v) else float(v)) for k, v in scores.items()]
    return spark.createDataFrame(rows, "reg_param double, avg_rmse double")


def score_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every cell scored by the selected tip model, label kept on its own row."""
    feats = _features(spark, base_dir)
    model, _, _ = tip_model_cv_fit(feats)
    return model.transform(feats).select(
        "grid_id", F.when(is_test(), "test").otherwise("train").alias("split"), "label", "prediction"
    )


def ridge_fit(spark: SparkSession, base_dir: str, reg: float = 0.1) -> DataFrame:
    """One ridge fit on all cells at penalty ``reg``; the model is saved for later scoring."""
    feats = _features(spark, base_dir)
    model = m.fit_ridge(feats, FEATURES, "label", reg)
    model.save(spark, work_dir(spark, "ridge_fit"))
    return spark.createDataFrame(model.terms(), "term string, value double")


def split_cells(df: DataFrame, weights=(0.9, 0.1), seed: int = 11, key: str = "grid_id") -> DataFrame:
    """Random train/test assignment from a seeded hash of the key.

    Each row's side depends only on its key and the seed, so the split is
    the same whatever the partitioning and survives recomputation.
    """
    u = (F.xxhash64(F.lit(seed), F.col(key)).bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / F.lit(float(1 << 53))
    test_share = weights[1] / (weights[0] + weights[1])
    return df.select(key, F.when(u < F.lit(test_share), "test").otherwise("train").alias("split"))


def train_test_split_cells(spark: SparkSession, base_dir: str, seed: int = 11) -> DataFrame:
    return split_cells(_features(spark, base_dir), seed=seed)


# --- cell-id encoder -------------------------------------------------------

def encoder_pipeline() -> Pipeline:
    """Cell id as text, indexed by frequency (ties in text order), then one-hot
    with the last index dropped."""
    return Pipeline(stages=[
        StringIndexer(inputCol="grid_id_text", outputCol="grid_id_index", stringOrderType="frequencyDesc"),
        OneHotEncoder(inputCols=["grid_id_index"], outputCols=["grid_id_index_vec"], dropLast=True),
    ])


def encode(model: PipelineModel, stats: DataFrame) -> DataFrame:
    out = model.transform(stats.withColumn("grid_id_text", F.col("grid_id").cast("string")))
    return out.select("grid_id", "grid_id_index", vector_to_array("grid_id_index_vec").alias("grid_id_index_vect"))


def fit_or_load(stats: DataFrame, path: str) -> tuple[PipelineModel, bool]:
    """Reuse the encoder saved under ``path``; otherwise fit it and save it there.

    A marker written after the save names the finished encoder, so one whose
    save stopped halfway is fitted again.
    """
    spark = stats.sparkSession
    saved = fs.read_text(spark, f"{path}/_saved")
    if saved:
        return PipelineModel.load(f"{path}/{saved.strip()}"), False
    model = encoder_pipeline().fit(stats.withColumn("grid_id_text", F.col("grid_id").cast("string")))
    name = uuid.uuid4().hex
    model.write().save(f"{path}/{name}")
    fs.write_text(spark, f"{path}/_saved", name)
    return model, True


def cell_ids_key(stats: DataFrame) -> str:
    """A name for the cell ids and their counts, which are all that the encoder learns from."""
    cells = stats.groupBy("grid_id").agg(F.count(F.lit(1)).alias("n"))
    key = cells.agg(F.count(F.lit(1)).alias("cells"), F.bit_xor(F.xxhash64("grid_id", "n")).alias("ids")).first()
    return hashlib.sha1(f"{key.cells} {key.ids}".encode()).hexdigest()[:16]


def grid_one_hot(spark: SparkSession, base_dir: str) -> DataFrame:
    stats = night_cell_stats(spark, base_dir)
    model = encoder_pipeline().fit(stats.withColumn("grid_id_text", F.col("grid_id").cast("string")))
    return encode(model, stats)


def encoder_fit_or_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cell-id encoding with a saved encoder, reused by later runs on the same input."""
    stats = night_cell_stats(spark, base_dir)
    path = work_dir(spark, "encoder_fit_or_load", run_id=cell_ids_key(stats))
    model, _ = fit_or_load(stats, path)
    return encode(model, stats)


# --- gradient descent ------------------------------------------------------

def gradient_regression_job(spark: SparkSession, cell_table: str, out_path: str, iters: int,
                            label: str = "grid_id", features: tuple[str, ...] = ("dropoffs",),
                            step: float = 1e-8) -> DataFrame:
    """Gradient-descent least squares on a saved cell table; saves the weights."""
    rows = spark.read.parquet(cell_table)
    model, rounds = m.gradient_descent(rows, list(features), label, iters, step)
    model.save(spark, out_path)
    corr = rows.agg(F.corr(F.col(label).cast("double"), model.prediction()).alias("c")).first()["c"]
    if corr is not None and math.isnan(corr):
        corr = None
    out = [(f, w) for f, w in zip(model.features, model.weights)]
    out += [("iterations", float(rounds)), ("correlation", corr)]
    return spark.createDataFrame(out, "term string, value double")


def gradient_tip_regression(spark: SparkSession, base_dir: str, iters: int = 100) -> DataFrame:
    """Gradient-descent regression of the cell id on dropoffs (the original fields 0 and 1)."""
    stats_dir = work_dir(spark, "gradient_tip_regression")
    night_cell_stats(spark, base_dir).write.mode("errorifexists").parquet(f"{stats_dir}/cells")
    return gradient_regression_job(spark, f"{stats_dir}/cells", f"{stats_dir}/model", iters)


# --- k-means ---------------------------------------------------------------

#: Shuffled positions that one task of a k-means round reads; as vectors they take many times that room.
CLUSTER_TASK_BYTES = "8m"


def cluster_points(points: DataFrame, k: int, max_iter: int, seed: int, tol: float = 1e-6) -> list[tuple[int, float, float]]:
    """K-means centres (Euclidean on degrees) of (lat, lon) points.

    Repeated positions are collapsed first into one weighted point each; a
    weighted mean over distinct positions equals the plain mean over all
    points, so the centres are those of the full point set while each round
    reads only the distinct positions (coordinates are single-precision
    readings, so there are far fewer of those than trips).
    """
    weighted = points.groupBy("lat", "lon").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    # Left unpersisted: KMeans caches its own vectors (MEMORY_AND_DISK) for the rounds.
    vec = VectorAssembler(inputCols=["lat", "lon"], outputCol="features").transform(weighted)
    with setting(points.sparkSession, "spark.sql.adaptive.advisoryPartitionSizeInBytes", CLUSTER_TASK_BYTES):
        model = KMeans(k=k, maxIter=max_iter, seed=seed, tol=tol, featuresCol="features", weightCol="weight").fit(vec)
    return [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())]


def pickup_points(trips: DataFrame, grid: Grid | None = None) -> DataFrame:
    """Pickup positions, latitude first; inside the grid box when one is given."""
    pts = trips.where(F.col(PICKUP[0]).isNotNull() & F.col(PICKUP[1]).isNotNull())
    if grid is not None:
        pts = pts.where(grid.contains(*PICKUP))
    return pts.select(F.col(PICKUP[0]).alias("lat"), F.col(PICKUP[1]).alias("lon"))


def save_centres(spark: SparkSession, centres: list[tuple[int, float, float]], path: str) -> DataFrame:
    df = spark.createDataFrame(centres, "cluster int, lat double, lon double")
    df.coalesce(1).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def pickup_cluster_job(spark: SparkSession, trips_path: str, out_path: str, k: int, max_iter: int, seed: int = 1,
                       grid: Grid | None = None) -> DataFrame:
    """Cluster pickups of the trips at ``trips_path``; save the centres at ``out_path``."""
    trips = spark.read.parquet(trips_path)
    centres = cluster_points(pickup_points(trips, grid), k, max_iter, seed)
    return save_centres(spark, centres, out_path)


def pickup_clusters(spark: SparkSession, base_dir: str, k: int = 8, max_iter: int = 40, seed: int = 1) -> DataFrame:
    from nightcab.sources.tables import table_path

    return pickup_cluster_job(spark, table_path(base_dir, "taxi_trips"), work_dir(spark, "pickup_clusters"), k,
                              max_iter, seed)


def pickup_clusters_in_box(spark: SparkSession, base_dir: str, k: int = 8, max_iter: int = 40, seed: int = 1,
                           grid: Grid = DEFAULT_GRID) -> DataFrame:
    from nightcab.sources.tables import table_path

    return pickup_cluster_job(spark, table_path(base_dir, "taxi_trips"), work_dir(spark, "pickup_clusters_in_box"),
                              k, max_iter, seed, grid=grid)


def cluster_night_demand(spark: SparkSession, base_dir: str, k: int = 8, seed: int = 1, max_iter: int = 40,
                         grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Night pickups per nearest pickup cluster and hour."""
    centres_df = pickup_clusters_in_box(spark, base_dir, k=k, max_iter=max_iter, seed=seed, grid=grid)
    centres = [(r.cluster, r.lat, r.lon) for r in centres_df.collect()]
    trips = read_table(spark, base_dir, "taxi_trips").where(grid.contains(*PICKUP))
    hour = F.hour(parse_wallclock("tpep_pickup_datetime"))
    night = trips.withColumn("hour", hour).where(in_hours(F.col("hour"), *NIGHT_HOURS))
    assigned = night.select(
        m.nearest_centre(F.col(PICKUP[0]), F.col(PICKUP[1]), centres).alias("cluster"), F.col("hour").cast("int")
    )
    counts = assigned.groupBy("cluster", "hour").agg(F.count(F.lit(1)).alias("trips"))
    # At most k centre rows.
    return counts.join(F.broadcast(centres_df), "cluster").select("cluster", "hour", "lat", "lon", "trips")


# --- the source's own procedure -------------------------------------------

# Figures the original study published for its tip model (R^2, explained
# variance and mean absolute error on its 10% test split).
PUBLISHED = {"r2": 0.35535, "explained_variance": 0.37185, "mae": 0.28527}


def tip_model_published_split(spark: SparkSession, base_dir: str, seed: int = 11) -> DataFrame:
    """The original procedure with pyspark.ml: random 90/10 split (seed 11),
    5-fold CrossValidator over 3 iteration limits x 6 penalties, RMSE
    selection, then test metrics beside the published figures."""
    from pyspark.ml.evaluation import RegressionEvaluator
    from pyspark.ml.regression import LinearRegression
    from pyspark.ml.tuning import CrossValidator, ParamGridBuilder

    feats = _features(spark, base_dir).persist()
    try:
        data = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(feats)
        train, test = data.randomSplit([0.9, 0.1], seed=seed)
        lr = LinearRegression(featuresCol="features", labelCol="label")
        grid = (ParamGridBuilder().addGrid(lr.maxIter, [10, 100, 1000])
                .addGrid(lr.regParam, [0.1, 0.01, 0.001, 0.0001, 1.0, 10.0]).build())
        cv = CrossValidator(estimator=lr, estimatorParamMaps=grid, evaluator=RegressionEvaluator(metricName="rmse"),
                            numFolds=5, seed=seed, parallelism=4)
        best = cv.fit(train).bestModel
        scored = best.transform(test)
        metrics = m.regression_metrics(scored)
        metrics.pop("n", None)
        rows = [("intercept", float(best.intercept), None)]
        rows += [(f, float(w), None) for f, w in zip(FEATURES, best.coefficients.toArray())]
        rows += [("reg_param", float(best.getRegParam()), None)]
        for k2, v in metrics.items():
            rows.append((k2, None if v is None else float(v), PUBLISHED.get(k2)))
        rows += [("test_rows", float(test.count()), None), ("train_rows", float(train.count()), None)]
    finally:
        feats.unpersist()
    return spark.createDataFrame(rows, "term string, value double, published double")


TIP_INPUT_SQL = """
SELECT grid_id, tip / (pickups + dropoffs) AS tip,
       total_review_cnts * 1.0 / number_of_restaurants AS avg_review,
       sum_of_ratings / number_of_restaurants AS avg_ratings
FROM cell_stats
"""


def model_input_from_sql(spark: SparkSession, base_dir: str, sql: str) -> DataFrame:
    """The complete rows that the caller's SQL returns.

    It can read every table of the folder by its name, and the per-cell night
    statistics as ``cell_stats``.  The names are views of a session of their own,
    so they neither hide the caller's views nor outlive the call.
    """
    stats = save_cell_stats(spark, night_cell_stats(spark, base_dir), f"{work_dir(spark, 'model_input')}/cell_stats", view=None)
    session = spark.newSession()
    for name in fs.list_names(spark, base_dir):
        if name.endswith(".parquet"):
            read_table(session, base_dir, name.removesuffix(".parquet")).createOrReplaceTempView(name.removesuffix(".parquet"))
    session.read.schema(stats.schema).parquet(*stats.inputFiles()).createOrReplaceTempView("cell_stats")
    return session.sql(sql).na.drop()


def tip_model_from_sql(spark: SparkSession, base_dir: str, sql: str = TIP_INPUT_SQL, label: str = "tip", key: str = "grid_id",
                       features: list[str] | None = None) -> DataFrame:
    """The cross-validated tip model on the rows of the caller's SQL.

    ``key`` is an integer column that decides test rows and folds; ``features``
    are all other columns unless given.
    """
    rows = model_input_from_sql(spark, base_dir, sql)
    features = sorted(features or [c for c in rows.columns if c not in (label, key)])
    rows = rows.select(key, *[F.col(c).cast("double").alias(c) for c in [label, *features]]).persist()
    try:
        model, _, n_train = tip_model_cv_fit(rows, features=features, label=label, key=key)
        scored = rows.where(is_test(key)).select(F.col(label).alias("label"), model.prediction().alias("prediction"))
        metrics = m.regression_metrics(scored)
    finally:
        rows.unpersist()
    return _model_report(spark, model, metrics, n_train)


def score_rows(spark: SparkSession, model_path: str, rows: DataFrame) -> DataFrame:
    """``rows`` with the prediction of a saved model, and the residual; nothing is fitted."""
    return m.LinearModel.load(spark, model_path).transform(rows).withColumn("residual", F.col("label") - F.col("prediction"))


def score_new_cells(spark: SparkSession, base_dir: str, fitted_months: tuple[int, int] = (1, 6), new_months: tuple[int, int] = (7, 12)) -> DataFrame:
    """How the tip model of the first months fits the cells of later ones (first and last month of each)."""
    trips, points = read_table(spark, base_dir, "taxi_trips"), read_table(spark, base_dir, "venue_points")
    month = F.substring(file_month("source_file"), 6, 2).cast("int")
    fitted, new = (cells.cell_features(build_cell_stats(trips.where(month.between(*months)), points)) for months in (fitted_months, new_months))
    fitted = fitted.persist()
    try:
        model, _, _ = tip_model_cv_fit(fitted)
    finally:
        fitted.unpersist()
    path = f"{work_dir(spark, 'score_new_cells')}/model"
    model.save(spark, path)
    return score_rows(spark, path, new).select("grid_id", "label", "prediction", "residual")


def cell_tip_residuals(spark: SparkSession, base_dir: str, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Where the tip model is most wrong: each cell's residual beside its busiest
    night hour and its directory venue mix.

    residual = label - prediction of the selected tip model; rank 1 is the
    largest absolute residual.  Joined per cell with the busiest pickup hour
    (all hours) and the share of directory venues that are restaurants or
    nightlife; all three inputs hold at most one row per cell.
    """
    from pyspark.sql import Window

    from nightcab.operators.venues import has_alias
    from nightcab.plans.trip_reports import busiest_hour_per_cell

    scored = score_cells(spark, base_dir).withColumn("residual", F.col("label") - F.col("prediction"))
    busiest = busiest_hour_per_cell(spark, base_dir).select(
        "grid_id", F.col("hour").alias("busiest_hour"), F.col("share").alias("busiest_hour_share")
    )
    directory = read_table(spark, base_dir, "venue_directory").where(grid.contains("lat", "lon"))
    mix = directory.groupBy(grid.cell("lat", "lon").alias("grid_id")).agg(
        F.count(F.lit(1)).alias("directory_venues"),
        F.avg(F.when(has_alias("categories", ("restaurants",)), 1.0).otherwise(0.0)).alias("restaurant_share"),
        F.avg(F.when(has_alias("categories", ("nightlife",)), 1.0).otherwise(0.0)).alias("nightlife_share"),
    )
    joined = scored.join(cells.bounded_broadcast(busiest, grid.max_cells), "grid_id", "left").join(
        cells.bounded_broadcast(mix, grid.max_cells), "grid_id", "left"
    )
    rank = F.row_number().over(Window.orderBy(F.abs("residual").desc(), F.col("grid_id").asc()))
    # The scored table holds at most one row per grid cell, so one ordered window is small.
    return joined.withColumn("rank", rank.cast("int")).select(
        "rank", "grid_id", "split", "label", "prediction", "residual", "busiest_hour", "busiest_hour_share",
        F.coalesce("directory_venues", F.lit(0).cast("bigint")).alias("directory_venues"),
        "restaurant_share", "nightlife_share",
    )


def tip_model_card_only(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cross-validated tip model refitted on card trips only, beside the all-trips model.

    Cash tips are not recorded, so cash trips add zero tips and dilute the
    tip-rate label.  Both models use the same cells, folds and penalty grid;
    the result has one row per term with the value of each model.
    """
    trips = read_table(spark, base_dir, "taxi_trips")
    points = read_table(spark, base_dir, "venue_points")
    out = work_dir(spark, "tip_model_card_only")
    card_stats = save_cell_stats(spark, build_cell_stats(trips.where(F.col("payment_type") == 1), points),
                                 f"{out}/card_cells", view=None)
    rows = {}
    for label, feats in (("all_trips", _features(spark, base_dir)), ("card_trips", cells.cell_features(card_stats))):
        feats = feats.persist()
        try:
            model, _, n_train = tip_model_cv_fit(feats)
            metrics = m.regression_metrics(model.transform(feats.where(is_test())))
        finally:
            feats.unpersist()
        terms = model.terms() + [("reg_param", model.params["reg_param"]), ("train_rows", float(n_train))]
        terms += [(k, v) for k, v in metrics.items()]
        for term, value in terms:
            rows.setdefault(term, {})[label] = None if value is None else float(value)
    return spark.createDataFrame(
        [(t, v.get("all_trips"), v.get("card_trips")) for t, v in rows.items()],
        "term string, all_trips double, card_trips double",
    )
