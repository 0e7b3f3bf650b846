"""Statistical and machine learning models fitted on historical runs."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    greatest,
    lit,
    log1p,
    percentile_approx,
    regr_intercept,
    regr_slope,
    zeroifnull,
)

from tripflow.diagnostics.common import (
    GIB,
    STAGE_ATTEMPT_KEY,
    get_completed_runs,
    left_join_fill_zero,
    salted_join_by_app,
    find_large_runs,
    succeeded,
    get_successful_tasks,
    totals,
)
from tripflow.diagnostics.shapes import spilling_share, waiting_share
from tripflow.functions.columns import alias_columns
from tripflow.functions.numbers import safe_divide
from tripflow.functions.settings import parse_memory_bytes, setting_value
from tripflow.operators.ordered import with_row_number
from tripflow.runtime import materialize

# Operators that buffer rows in memory, as named in a stage's scopes.
BUFFERING_OPERATORS = ("Sort", "Aggregate", "Join", "Window", "Write", "Exchange")


def compute_workload_percentiles(
    runs: DataFrame, tasks: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate duration percentiles of each workload's successful tasks, with rank error at most 1 / ``accuracy``."""
    durations = get_successful_tasks(tasks).select("app_id", "duration_ms")
    workload_durations = salted_join_by_app(
        durations, runs.select("app_id", "name"), find_large_runs(durations)
    )
    quantiles = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}
    estimates = percentile_approx("duration_ms", list(quantiles.values()), accuracy)
    return workload_durations.groupBy("name").agg(
        count("*").alias("tasks"),
        *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        F.max("duration_ms").alias("max_ms"),
    )


def fit_runtime_growth(
    runs: DataFrame, tasks: DataFrame, min_runs: int = 3
) -> DataFrame:
    """Fit a linear regression of run time on input size per workload, and extrapolate to twice the largest input."""
    input_sizes = (
        get_successful_tasks(tasks).groupBy("app_id").agg(*totals("input_bytes"))
    )
    observations = left_join_fill_zero(
        get_completed_runs(runs).filter(succeeded()), input_sizes, ["app_id"]
    )
    seconds = col("duration_ms") / 1000
    gib = col("input_bytes") / GIB
    fits = observations.groupBy("name").agg(
        count("*").alias("run_count"),
        regr_slope(seconds, gib).alias("seconds_per_gib"),
        regr_intercept(seconds, gib).alias("base_seconds"),
        F.min(gib).alias("least_gib"),
        F.max(gib).alias("most_gib"),
    )
    valid_fits = fits.filter(
        (col("run_count") >= min_runs) & (col("least_gib") < col("most_gib"))
    )
    predicted_seconds = col("base_seconds") + col("seconds_per_gib") * 2 * col(
        "most_gib"
    )
    return valid_fits.withColumn("doubled_input_seconds", predicted_seconds).drop(
        "least_gib", "most_gib"
    )


def predict_spill_risk(
    runs: DataFrame, stages: DataFrame, tasks: DataFrame, training_percent: int = 70
) -> DataFrame:
    """Train on the earliest runs and predict the spill probability of each shuffle stage in the later runs.

    The logistic regression uses only data volumes, task counts, operators and memory settings. Its scores are
    rounded to six decimals to hide floating-point differences caused by distributed summation order.
    """
    examples = materialize(_build_spill_examples(runs, stages, tasks, training_percent))
    examples = examples.withColumns(
        {
            "label": col("spilled").cast("double"),
            "features": array_to_vector("features"),
        }
    )
    training = examples.filter("is_training")
    holdout = examples.filter(~col("is_training"))
    training_count, spill_count = training.agg(count("*"), count_if("spilled")).first()
    if 0 < spill_count < training_count:
        scored = (
            LogisticRegression(regParam=0.001, maxIter=30)
            .fit(training)
            .transform(holdout)
        )
        probability = F.round(vector_to_array("probability")[1], 6)
    else:
        scored = holdout
        probability = lit((spill_count + 1) / (training_count + 2))
    return scored.select(
        *STAGE_ATTEMPT_KEY, "spilled", probability.alias("spill_probability")
    )


def _build_spill_examples(
    runs: DataFrame, stages: DataFrame, tasks: DataFrame, training_percent: int
) -> DataFrame:
    # Fall back to Spark's defaults for settings that a run does not specify.
    memory = coalesce(
        parse_memory_bytes(setting_value("settings", "spark.executor.memory")), lit(GIB)
    )
    cores = greatest(
        setting_value("settings", "spark.executor.cores").try_cast("int"), lit(1)
    )
    run_resources = runs.select(
        "app_id", "start_ms", (memory / cores).alias("memory_per_core")
    )
    training_run_count = runs.agg(
        expr(f"count(*) * {training_percent:d} div 100")
    ).scalar()
    numbered_runs = with_row_number(
        run_resources, [], ["start_ms", "app_id"], "position", split=True
    )

    attempt_metrics = (
        get_successful_tasks(tasks)
        .groupBy(*STAGE_ATTEMPT_KEY)
        .agg(
            (F.max("disk_spill_bytes") > 0).alias("spilled"),
            avg("shuffle_read_bytes").alias("mean_bytes"),
            F.max("read_bytes").alias("most_bytes"),
            F.max("shuffle_read_rows").alias("most_rows"),
        )
    )
    stage_details = stages.select(*STAGE_ATTEMPT_KEY, "num_tasks", "scopes")
    shuffle_stages = attempt_metrics.filter(col("mean_bytes") > 0).join(
        stage_details, STAGE_ATTEMPT_KEY
    )
    numeric_columns = (
        "mean_bytes",
        "most_bytes",
        "most_rows",
        "num_tasks",
        "memory_per_core",
    )
    features = array(
        *[log1p(greatest(name, lit(0))) for name in numeric_columns],
        *[
            concat_ws(" ", "scopes").contains(operator).cast("double")
            for operator in BUFFERING_OPERATORS
        ],
    )
    return salted_join_by_app(
        shuffle_stages, numbered_runs, find_large_runs(stages)
    ).select(
        *STAGE_ATTEMPT_KEY,
        "spilled",
        features.alias("features"),
        (col("position") <= training_run_count).alias("is_training"),
    )


def cluster_stage_shapes(
    tasks: DataFrame, num_clusters: int = 4, seed: int = 1
) -> DataFrame:
    """Cluster stage attempts with k-means on four ratios: duration skew, data skew, spill share and wait share."""

    def compute_skew_score(metric: str) -> Column:
        return zeroifnull(1 - safe_divide(avg(metric), F.max(metric)))

    features = {
        "time_tail": compute_skew_score("duration_ms"),
        "data_tail": compute_skew_score("read_bytes"),
        "spilling_share": spilling_share(),
        "waiting_share": waiting_share(),
    }
    has_shape = ((count("*") > 1) & (F.sum("duration_ms") > 0)).alias("has_shape")
    attempts = (
        get_successful_tasks(tasks)
        .groupBy(*STAGE_ATTEMPT_KEY)
        .agg(*alias_columns(features), has_shape)
    )
    points = materialize(attempts.filter("has_shape").drop("has_shape"))
    if points.isEmpty():
        return points.withColumn("cluster_id", lit(0))
    points = points.withColumn("features", array_to_vector(array(*features)))
    # A k-means|| initialization step may find only one distant outlier, so run one step per cluster.
    model = KMeans(
        k=num_clusters,
        seed=seed,
        initSteps=num_clusters,
        maxIter=100,
        predictionCol="cluster_id",
    ).fit(points)
    return model.transform(points).drop("features")
