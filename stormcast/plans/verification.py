"""Forecast verification: contingency counts, skill scores and mean squared error.

Forecasts come from persistence (input frame ``12w + 12`` for every step)
and from external models (``model_forecasts``, exact repeats removed). Each
forecast frame is compared pixel by pixel with the true target frame of the
same (id, window, step), in stored units, for the samples of the nowcast
dataset. Only frames are read; the dataset itself is not materialized. Pixel comparisons run inside each row's arrays (``zip_with``); only
per-row counts reach the aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from stormcast.plans.nowcast import (BATCH, N_IN, N_WINDOWS, NOWCAST_DATASET_SQL, STRIDE, event_frames, nowcast_events,
                                     numbered_events, window_slots)
from stormcast.operators.sizing import broadcast_if_small
from stormcast.plans.samples import DEFAULT_AFTER
from stormcast.sources.tables import read_table

THRESHOLD = 74
PERSISTENCE = "persistence"


def forecast_pairs(catalog: DataFrame, frames: DataFrame, forecasts: DataFrame,
                   batch: int = BATCH, after: str | None = DEFAULT_AFTER) -> DataFrame:
    """Rows (model, id, window, step, height, width, truth, forecast) for every compared forecast.

    Samples are the nowcast dataset's (same selection and numbering, short
    batch tail dropped). ``forecasts`` has (model, id, window, step, height,
    width, pixels); persistence forecasts repeat input frame ``12w + 12``.

    Target frames, last input frames and model forecasts are brought together
    by event and window in one shuffle, in which exact repeats collapse where
    they are read. Only then is an input frame held against the window's
    twelve targets. A window has twelve of each kind, so its row is bounded.
    """
    events = broadcast_if_small(numbered_events(nowcast_events(catalog, frames, after), batch).select("id"))
    stored = event_frames(frames, events, distinct=False)
    frame = lambda model, step: F.struct(model.alias("model"), step.cast("int").alias("step"), "height", "width", "pixels").alias("frame")
    truth = (stored.select("*", F.explode(F.filter(window_slots(F.col("frame")), lambda s: s.role == "OUT")).alias("_s"))
             .select("id", F.col("_s.window").cast("int").alias("window"), frame(F.lit(None).cast("string"), F.col("_s.step"))))
    last_inputs = [STRIDE * w + N_IN - 1 for w in range(N_WINDOWS)]
    persistence = (stored.where(F.col("frame").isin(last_inputs))
                   .select("id", ((F.col("frame") - (N_IN - 1)) / STRIDE).cast("int").alias("window"),
                           frame(F.lit(PERSISTENCE), F.lit(None))))
    models = (forecasts.where(F.col("model").isNotNull() & F.col("step").isNotNull()).join(events, "id", "left_semi")
              .select("id", F.col("window").cast("int").alias("window"), frame(F.col("model"), F.col("step"))))
    together = (truth.unionByName(persistence).unionByName(models).groupBy("id", "window")
                .agg(F.collect_set("frame").alias("_all")))
    fits = lambda t: lambda f: f.model.isNotNull() & (f.step.isNull() | (f.step == t.step))
    pair = lambda t: lambda f: F.struct(f.model.alias("model"), t.step.alias("step"), t.height.alias("height"),
                                        t.width.alias("width"), t.pixels.alias("truth"), f.pixels.alias("forecast"))
    pairs = F.flatten(F.transform(F.filter("_all", lambda t: t.model.isNull()),
                                  lambda t: F.transform(F.filter("_all", fits(t)), pair(t))))
    return (together.select("id", "window", F.explode(pairs).alias("_p"))
            .select("_p.model", "id", "window", "_p.step", "_p.height", "_p.width", "_p.truth", "_p.forecast"))


def _count_class(classes: Column, code: int) -> Column:
    return F.size(F.filter(classes, lambda c: c == code))


def pixel_classes(truth: Column, forecast: Column, threshold: int = THRESHOLD) -> Column:
    """Per pixel 4 for a hit, 3 miss, 2 false alarm, 1 correct negative, 0 when either value is missing."""
    def classify(t: Column, f: Column) -> Column:
        yes_t, yes_f = t >= threshold, f >= threshold
        return (F.when(t.isNull() | f.isNull(), 0).when(yes_t & yes_f, 4).when(yes_t, 3)
                 .when(yes_f, 2).otherwise(1))
    return F.zip_with(truth, forecast, classify)


def contingency_counts(pairs: DataFrame, threshold: int = THRESHOLD, by: tuple[str, ...] = ()) -> DataFrame:
    """Per model and step: hits, misses, false alarms, correct negatives and compared samples.

    A pixel is 'yes' when ``>= threshold``.
    ``by`` adds grouping columns of ``pairs`` (placed after the model).
    """
    classes = pixel_classes(F.col("truth"), F.col("forecast"), threshold)
    per_row = pairs.select("model", *by, "step", classes.alias("_c")).select(
        "model", *by, "step", *[_count_class(F.col("_c"), k).alias(n) for k, n in
                                [(4, "_h"), (3, "_m"), (2, "_fa"), (1, "_cn")]])
    return per_row.groupBy("model", *by, "step").agg(
        (F.lit(5) * (F.col("step") + 1)).cast("int").alias("lead_minutes"),
        F.sum("_h").cast("bigint").alias("hits"), F.sum("_m").cast("bigint").alias("misses"),
        F.sum("_fa").cast("bigint").alias("false_alarms"),
        F.sum("_cn").cast("bigint").alias("correct_negatives"),
        F.count(F.lit(1)).alias("n_samples"))


def skill_scores(counts: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """POD, FAR, CSI and bias per model (and ``by``) and step; a zero denominator gives NULL."""
    h, m, fa = F.col("hits").cast("double"), F.col("misses").cast("double"), F.col("false_alarms").cast("double")
    return counts.select("model", *by, "step", "lead_minutes",
                         F.try_divide(h, h + m).alias("pod"), F.try_divide(fa, h + fa).alias("far"),
                         F.try_divide(h, h + m + fa).alias("csi"), F.try_divide(h + fa, h + m).alias("bias"))


def mse_by_lead(pairs: DataFrame) -> DataFrame:
    """Per model and step: compared pixels and mean squared error in stored units."""
    sq = F.zip_with("truth", "forecast", lambda t, f: F.pow(f.cast("double") - t.cast("double"), 2))
    per_row = pairs.select("model", "step", sq.alias("_sq")).select(
        "model", "step", F.size(F.filter("_sq", lambda v: v.isNotNull())).alias("_n"),
        F.aggregate("_sq", F.lit(0.0), lambda a, v: a + F.coalesce(v, F.lit(0.0))).alias("_s"))
    return per_row.groupBy("model", "step").agg(
        F.sum("_n").cast("bigint").alias("n_pixels"), (F.sum("_s") / F.sum("_n")).alias("mse"))


def _pairs(spark: SparkSession, root: str) -> DataFrame:
    return forecast_pairs(read_table(spark, root, "event_catalog"), read_table(spark, root, "sensor_frames"),
                          read_table(spark, root, "model_forecasts"))


def forecast_verification_job(spark: SparkSession, root: str) -> DataFrame:
    return contingency_counts(_pairs(spark, root))


def forecast_skill_scores_job(spark: SparkSession, root: str) -> DataFrame:
    return skill_scores(contingency_counts(_pairs(spark, root)))


def forecast_mse_by_lead_job(spark: SparkSession, root: str) -> DataFrame:
    return mse_by_lead(_pairs(spark, root))


def hit_miss_maps(spark: SparkSession, root: str) -> DataFrame:
    """One row per compared forecast: ``classes`` says for every pixel whether it was a hit, a miss, and so on.

    Codes are those of ``pixel_classes``, in the order of the frame's pixels;
    ``sample_idx`` is the forecast's sample in the nowcast dataset.
    """
    pairs = _pairs(spark, root)
    numbered = numbered_events(nowcast_events(read_table(spark, root, "event_catalog"), read_table(spark, root, "sensor_frames")))
    sample = F.lit(N_WINDOWS * BATCH) * F.col("b") + F.lit(BATCH) * F.col("window") + F.col("q")
    return pairs.join(broadcast_if_small(numbered.select("id", "b", "q")), "id").select(
        "model", sample.cast("bigint").alias("sample_idx"), "id", "window", "step", "height", "width",
        pixel_classes(F.col("truth"), F.col("forecast")).alias("classes"))


def skill_by_month(catalog: DataFrame, pairs: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Skill scores per model, month of the event ('yyyy-MM' of its radar row) and lead time.

    Pixels are reduced to counts per event first; the month table (one row
    per event) joins those counts.
    """
    months = (catalog.filter(F.col("img_type") == "vil").groupBy("id")
                     .agg(F.date_format(F.min("time_utc"), "yyyy-MM").alias("month"))
                     .withColumnRenamed("id", "_id"))
    dated = contingency_counts(pairs, threshold, by=("id",)).join(
        broadcast_if_small(months), F.col("id") == F.col("_id"))
    counts = dated.groupBy("model", "month", "step", "lead_minutes").agg(
        *[F.sum(name).alias(name) for name in ("hits", "misses", "false_alarms")])
    return skill_scores(counts, by=("month",))


def forecast_skill_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    """Skill of each model by month of the event and lead time."""
    return skill_by_month(read_table(spark, root, "event_catalog"), _pairs(spark, root))


# ------------------------------------------------------- reference SQL (DuckDB)

def _pairs_sql(by_month: bool = False) -> str:
    month_cte = ("mo AS (SELECT id, strftime(min(time_utc), '%Y-%m') AS month FROM event_catalog "
                 "WHERE img_type = 'vil' GROUP BY id),") if by_month else ""
    px = ("px AS (SELECT model, mo.month, step, unnest(truth) AS t, unnest(fc) AS f FROM pairs JOIN mo USING (id))"
          if by_month else "px AS (SELECT model, step, unnest(truth) AS t, unnest(fc) AS f FROM pairs)")
    return f"""
WITH ds AS ({NOWCAST_DATASET_SQL}),
truth AS (SELECT id, "window", step, pixels AS truth FROM ds WHERE role = 'OUT'),
last_in AS (SELECT DISTINCT id, "window", pixels AS fc FROM ds WHERE role = 'IN' AND step = 12),
mf AS (SELECT DISTINCT * FROM model_forecasts),
pairs AS (SELECT 'persistence' AS model, t.id, t.step, t.truth, l.fc FROM truth t JOIN last_in l USING (id, "window")
          UNION ALL
          SELECT m.model, t.id, t.step, t.truth, m.pixels FROM truth t JOIN mf m
          ON m.id = t.id AND m."window" = t."window" AND m.step = t.step),
{month_cte}
{px}"""


FORECAST_VERIFICATION_SQL = _pairs_sql() + """
SELECT model, step, CAST(5 * (step + 1) AS INTEGER) AS lead_minutes,
       count(CASE WHEN t >= 74 AND f >= 74 THEN 1 END) AS hits,
       count(CASE WHEN t >= 74 AND f < 74 THEN 1 END) AS misses,
       count(CASE WHEN t < 74 AND f >= 74 THEN 1 END) AS false_alarms,
       count(CASE WHEN t < 74 AND f < 74 THEN 1 END) AS correct_negatives,
       (SELECT count(*) FROM pairs p WHERE p.model = px.model AND p.step = px.step) AS n_samples
FROM px GROUP BY model, step"""

FORECAST_MSE_BY_LEAD_SQL = _pairs_sql() + """
SELECT model, step, count(*) AS n_pixels, avg((CAST(f AS DOUBLE) - t) * (CAST(f AS DOUBLE) - t)) AS mse
FROM px WHERE f IS NOT NULL AND t IS NOT NULL GROUP BY model, step"""

FORECAST_SKILL_SCORES_SQL = f"""
WITH c AS ({FORECAST_VERIFICATION_SQL})
SELECT model, step, lead_minutes,
       CASE WHEN hits + misses > 0 THEN hits / (hits + misses) END AS pod,
       CASE WHEN hits + false_alarms > 0 THEN false_alarms / (hits + false_alarms) END AS far,
       CASE WHEN hits + misses + false_alarms > 0 THEN hits / (hits + misses + false_alarms) END AS csi,
       CASE WHEN hits + misses > 0 THEN (hits + false_alarms) / (hits + misses) END AS bias
FROM c"""

FORECAST_SKILL_BY_MONTH_SQL = _pairs_sql(by_month=True) + """,
c AS (SELECT model, month, step, count(CASE WHEN t >= 74 AND f >= 74 THEN 1 END) AS h,
             count(CASE WHEN t >= 74 AND f < 74 THEN 1 END) AS m,
             count(CASE WHEN t < 74 AND f >= 74 THEN 1 END) AS fa FROM px GROUP BY 1, 2, 3)
SELECT model, month, step, CAST(5 * (step + 1) AS INTEGER) AS lead_minutes,
       CASE WHEN h + m > 0 THEN h / (h + m) END AS pod,
       CASE WHEN h + fa > 0 THEN fa / (h + fa) END AS far,
       CASE WHEN h + m + fa > 0 THEN h / (h + m + fa) END AS csi,
       CASE WHEN h + m > 0 THEN (h + fa) / (h + m) END AS bias
FROM c"""

# Every compared forecast with its pixels classed against the true frame.
HIT_MISS_MAPS_SQL = f"""
WITH ds AS ({NOWCAST_DATASET_SQL}),
truth AS (SELECT * FROM ds WHERE role = 'OUT'),
fc AS (SELECT t.*, 'persistence' AS model, l.pixels AS fc FROM truth t JOIN ds l
       ON l.sample_idx = t.sample_idx AND l.role = 'IN' AND l.step = 12
       UNION ALL
       SELECT t.*, m.model, m.pixels FROM truth t JOIN (SELECT DISTINCT * FROM model_forecasts) m
       ON m.id = t.id AND m."window" = t."window" AND m.step = t.step)
SELECT model, sample_idx, id, "window", step, height, width,
       list_transform(pixels, lambda t, i: CASE WHEN t >= 74 AND fc[i] >= 74 THEN 4 WHEN t >= 74 THEN 3
                                                WHEN fc[i] >= 74 THEN 2 ELSE 1 END) AS classes FROM fc"""
