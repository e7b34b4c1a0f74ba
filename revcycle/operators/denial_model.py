"""Claim denial model: learn from settled claims, score pending ones.

Training and scoring run as Spark ML stages (distributed logistic regression
over assembled feature vectors). Features describe each claim's latest record
and its billed service lines: hospital, payer type, amount, days from service
to claim, number of lines and their billed total, and the lines' dominant
payment type and line of business. The label is whether a settled claim was
denied.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import dates as fd

CATEGORICAL = ("source_hospital", "payortype", "line_of_business", "amount_type")
NUMERIC = ("log_amount", "service_to_claim_days", "lines", "log_lines_billed")

SETTLED = ("approved", "denied", "paid", "partially paid")


def claim_features(latest_raw: DataFrame, transactions: DataFrame) -> DataFrame:
    """One feature row per latest claim record, with its status class.

    Service lines are aggregated per claim before the join, so the join sees one
    row per claim on each side.
    """
    lines = transactions.groupBy("source_hospital", "claimid").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("amount").alias("lines_billed"),
        F.mode("lineofbusiness").alias("line_of_business"),
        F.mode("amounttype").alias("amount_type"),
    )
    status = F.lower(F.trim(F.col("claimstatus")))
    claims = latest_raw.select(
        "source_hospital",
        "claimid",
        "payortype",
        F.col("claimamount").alias("amount"),
        F.datediff(fd.parse_date_text("claimdate"), fd.parse_date_text("servicedate")).alias(
            "service_to_claim_days"
        ),
        status.alias("status"),
    )
    feats = claims.join(lines, ["source_hospital", "claimid"], "left")
    label = F.when(F.col("status").isin(*SETTLED), (F.col("status") == "denied").cast("double"))

    def category(c):
        return F.coalesce(F.col(c), F.lit("unknown")).alias(c)

    def log_amount(c):
        return F.log1p(F.greatest(F.coalesce(F.col(c), F.lit(0.0)), F.lit(0.0)))

    return feats.select(
        "source_hospital",
        "claimid",
        "status",
        label.alias("label"),
        category("payortype"),
        category("line_of_business"),
        category("amount_type"),
        log_amount("amount").alias("log_amount"),
        F.coalesce("service_to_claim_days", F.lit(0)).cast("double").alias("service_to_claim_days"),
        F.coalesce("lines", F.lit(0)).cast("double").alias("lines"),
        log_amount("lines_billed").alias("log_lines_billed"),
    )


def _pipeline(categorical=CATEGORICAL, numeric=NUMERIC) -> Pipeline:
    idx = [
        StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in categorical
    ]
    enc = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in categorical],
        outputCols=[f"{c}_vec" for c in categorical],
        handleInvalid="keep",
    )
    asm = VectorAssembler(
        inputCols=[f"{c}_vec" for c in categorical] + list(numeric), outputCol="features"
    )
    lr = LogisticRegression(labelCol="label", featuresCol="features", maxIter=50, regParam=0.01)
    return Pipeline(stages=[*idx, enc, asm, lr])


@dataclass
class DenialModel:
    model: PipelineModel
    test_auc: float | None


def train(features: DataFrame, test_fraction: float = 0.2, seed: int = 7, model_dir: str | None = None, **kw) -> DenialModel:
    """Fit on settled claims; report the area under ROC on a held-out split.

    The fitted pipeline is saved to ``model_dir`` (a fresh folder under the
    checkpoint folder by default) and scoring uses the saved copy, which carries
    no training summary and so no reference back to the session.
    """
    settled = features.where(F.col("label").isNotNull())
    train_rows, test_rows = settled.randomSplit([1 - test_fraction, test_fraction], seed=seed)
    fitted = _pipeline(**kw).fit(train_rows)
    if model_dir is None:
        import uuid

        from ..session import work_path

        model_dir = work_path(features.sparkSession, "models", f"denial-{uuid.uuid4().hex}")
    fitted.write().save(model_dir)
    model = PipelineModel.load(model_dir)
    return DenialModel(model, area_under_roc(model.transform(test_rows)))


def area_under_roc(scored: DataFrame, buckets: int = 1000) -> float | None:
    """Area under the ROC curve from a histogram of scores per label.

    The histogram has at most ``buckets + 1`` rows per label, whatever the data
    size, so only that small table reaches the driver. Pairs within one bucket
    count as ties (half credit); the error is below one bucket width.
    """
    p = vector_to_array(F.col("probability"))[1]
    hist = (
        scored.select(F.floor(p * buckets).cast("int").alias("b"), F.col("label"))
        .groupBy("b")
        .agg(F.count_if(F.col("label") == 1.0).alias("pos"), F.count_if(F.col("label") == 0.0).alias("neg"))
        .collect()
    )
    n_pos = sum(r.pos for r in hist)
    n_neg = sum(r.neg for r in hist)
    if n_pos == 0 or n_neg == 0:
        return None
    wins, neg_below = 0.0, 0
    for r in sorted(hist, key=lambda r: r.b):
        wins += r.pos * (neg_below + 0.5 * r.neg)
        neg_below += r.neg
    return wins / (n_pos * n_neg)


def score(model: PipelineModel, features: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Denial probability for each row (pending claims, typically)."""
    scored = model.transform(features)
    p = vector_to_array(F.col("probability"))[1]
    return scored.select(
        "source_hospital",
        "claimid",
        p.alias("denial_probability"),
        (p >= threshold).alias("predicted_denial"),
    )
