"""Discrepancy classifier: predict the status a shipment settles with from both sides' attributes.

Training rows are matched shipments (a ledger snapshot row joined to the invoice snapshot row of
the same key) whose ledger status is known; the status text is normalised (trimmed, case folded)
into its category. Features: both amounts and their difference, weight, pieces, the months
between settlement and invoice, carrier and currency. Rows are split into training and held-out
sets by a hash of the key, so the split is stable across runs and partitions. Everything runs in
Spark ML; no data reaches the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUMERIC = ["ledger_amount", "invoice_amount", "amount_diff", "weight", "pieces", "month_lag"]
CATEGORICAL = ["carrier", "currency"]
HELD_OUT_PERCENT = 20


def shipment_features(ledger: DataFrame, invoice: DataFrame, ledger_key: str, invoice_key: str) -> DataFrame:
    """One row per matched key with model features, the normalised status and the split."""
    inv = invoice.select(
        F.col(invoice_key).alias("key"),
        F.col("amount").alias("invoice_amount"),
        F.col("pieces").cast("double").alias("pieces"),
        F.col("year").alias("_iy"),
        F.col("month").alias("_im"),
    )
    led = ledger.select(
        F.col(ledger_key).alias("key"),
        F.col("amount").alias("ledger_amount"),
        F.col("weight_kg").alias("weight"),
        F.coalesce(F.trim(F.col("carrier")), F.lit("unknown")).alias("carrier"),
        F.coalesce(F.upper(F.trim(F.col("currency"))), F.lit("unknown")).alias("currency"),
        F.initcap(F.trim(F.col("status"))).alias("status"),
        "year",
        "month",
    )
    joined = led.join(inv, "key")
    lag = (F.col("_iy") * 12 + F.col("_im")) - (F.col("year") * 12 + F.col("month"))
    held_out = F.pmod(F.xxhash64("key"), F.lit(100)) < HELD_OUT_PERCENT
    return joined.select(
        "key",
        "status",
        *[F.coalesce(F.col(c), F.lit(0.0)).cast("double").alias(c) for c in ("ledger_amount", "invoice_amount", "weight", "pieces")],
        (F.coalesce(F.col("ledger_amount"), F.lit(0.0)) - F.coalesce(F.col("invoice_amount"), F.lit(0.0))).alias("amount_diff"),
        lag.cast("double").alias("month_lag"),
        "carrier",
        "currency",
        F.when(held_out, F.lit("test")).otherwise(F.lit("train")).alias("split"),
    )


def fit(training: DataFrame) -> PipelineModel:
    """Fit indexers, encoders and a multinomial logistic regression on labelled rows."""
    label = StringIndexer(inputCol="status", outputCol="label", handleInvalid="skip")
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL])
    assembler = VectorAssembler(inputCols=NUMERIC + [f"{c}_vec" for c in CATEGORICAL], outputCol="features")
    model = LogisticRegression(family="multinomial", maxIter=50, regParam=0.01)
    pipeline = Pipeline(stages=[label, *indexers, encoder, assembler, model])
    return pipeline.fit(training.where(F.col("status").isNotNull()))


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Predicted status and its probability for each row, with or without a known status."""
    labels = model.stages[0].labels
    # The first stage only reads labels, and would drop rows that have none.
    scored = PipelineModel(model.stages[1:]).transform(rows)
    to_text = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)
    out = to_text.transform(scored)
    return out.select(
        "key",
        "split",
        "status",
        "predicted",
        F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
    )
