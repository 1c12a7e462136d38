"""Learned expected prices: which listings are priced below what their specs suggest.

A linear model on log price is fitted with Spark ML over every priced
snapshot row.  Its inputs are the typed features (memory, disk, screen, CPU
and GPU scores, condition) plus one-hot brand, GPU class and CPU vendor.
Missing numbers are set to 0 and flagged by indicator columns.  Fitting is a
distributed L-BFGS over tree aggregates, so it scales with the rows, and
scoring is a plain projection.  Titles kept apart from the fit show how much of
the prices the model explains; where that is little, no listing is flagged.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsift.operators import features as FE
from shopsift.operators import scoring as SC
from shopsift.operators import snapshots as SN
from shopsift.sources.tables import listing_cards

NUMERIC_FEATURES = ("ram_gb", "disk_gb", "screen_in", "cpu_score", "gpu_score", "condition_factor")
CATEGORICAL_FEATURES = ("brand", "gpu_class", "cpu_vendor")

# A listing is flagged when its price is below this share of the expected price.
BELOW_EXPECTED_RATIO = 0.85
# The part of the variance of unseen log prices that a model explains at least before it may flag listings.
LEAST_EXPLAINED = 0.3


def model_frame(rows: DataFrame) -> DataFrame:
    """Feature rows with numeric inputs filled, NULL indicators and the log-price label."""
    comp = SC.with_component_scores(FE.card_features(rows))
    filled = {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in NUMERIC_FEATURES}
    flags = {f"{c}_missing": F.col(c).isNull().cast("double") for c in NUMERIC_FEATURES}
    cats = {c: F.coalesce(F.col(c), F.lit("(none)")) for c in CATEGORICAL_FEATURES}
    label = F.when(F.col("current_price") > 0, F.log(F.col("current_price").cast("double")))
    return comp.withColumns({**flags}).withColumns({**filled, **cats, "label": label})


def price_pipeline(reg_param: float = 0.01) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep")
                for c in CATEGORICAL_FEATURES]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL_FEATURES],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL_FEATURES], handleInvalid="keep")
    inputs = [*NUMERIC_FEATURES, *[f"{c}_missing" for c in NUMERIC_FEATURES],
              *[f"{c}_vec" for c in CATEGORICAL_FEATURES]]
    assembler = VectorAssembler(inputCols=inputs, outputCol="features")
    lr = LinearRegression(featuresCol="features", labelCol="label", predictionCol="log_expected",
                          regParam=reg_param, elasticNetParam=0.0, maxIter=100)
    return Pipeline(stages=[*indexers, encoder, assembler, lr])


def fit_price_model(frame: DataFrame, reg_param: float = 0.01) -> PipelineModel:
    """Fit on the rows of ``frame`` that have a positive price."""
    return price_pipeline(reg_param).fit(frame.where(F.col("label").isNotNull()))


def expected_prices(model: PipelineModel, frame: DataFrame,
                    ratio: float = BELOW_EXPECTED_RATIO) -> DataFrame:
    """Every row with its expected price, price ratio and below-expected flag."""
    scored = model.transform(frame)
    expected = F.round(F.exp("log_expected")).try_cast("bigint")
    return scored.select(
        "snapshot_file", "crawl_id", "page_url", "card_pos", "name", "brand", "current_price",
        expected.alias("expected_price"),
        (F.col("current_price") / F.exp("log_expected")).alias("price_ratio"),
        (F.col("current_price") < F.exp("log_expected") * ratio).alias("below_expected"))


def explained_part(model: PipelineModel, frame: DataFrame) -> float:
    """The part of the variance of the log prices in ``frame`` that ``model`` explains; below 0 if the mean price tells more."""
    priced = model.transform(frame.where(F.col("label").isNotNull()))
    error, spread = priced.agg(F.avg((F.col("label") - F.col("log_expected")) ** 2), F.var_pop("label")).first()
    return 1 - error / spread if spread else 0.0


def fair_prices(frame: DataFrame) -> DataFrame:
    """Rows of ``frame`` (:func:`model_frame`) with their expected prices, learned from four fifths of the titles.

    ``explained`` is what the model explains of the other titles' prices.  Under :data:`LEAST_EXPLAINED` nothing is flagged.
    """
    apart = F.pmod(F.xxhash64("name"), F.lit(5)) == 0
    if frame.where(~apart & F.col("label").isNotNull()).isEmpty():
        apart = F.lit(False)
    model = fit_price_model(frame.where(~apart))
    explained = explained_part(model, frame.where(apart))
    flag = F.col("below_expected") if explained >= LEAST_EXPLAINED else F.lit(False)
    return expected_prices(model, frame).withColumns({"below_expected": flag, "explained": F.lit(explained)})


def fair_price_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot rows with a learned expected price and whether they are priced below it."""
    return fair_prices(model_frame(SN.snapshot_rows(listing_cards(spark, tables_dir))))
