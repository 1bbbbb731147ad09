"""Loan default scoring, learned from loans whose outcome is already known.

Loans marked defaulted (1) or closed (0) train a logistic regression; every
active loan is then scored with its probability of default. Features describe
the loan (amount, rate, tenure, instalment burden, type) and its borrower
(accounts, balances, ledger activity, other loans, KYC state), each aggregated
per customer before joining, so no join fans out. Training and scoring run as
Spark ML stages on the executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from counterbook.functions import canon

NUMERIC = ["principal", "interest_rate", "tenure_months", "emi_amount", "emi_share", "accounts", "balance",
           "negative_accounts", "ledger_rows", "debit_share", "other_loans", "kyc_verified"]


def loan_features(loans: DataFrame, customers: DataFrame, accounts: DataFrame,
                  transactions: DataFrame) -> DataFrame:
    acc = accounts.groupBy("cust_id").agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("balance").cast("double").alias("balance"),
        F.count(F.when(F.col("balance") < 0, 1)).alias("negative_accounts"))
    owner = accounts.select("account_no", "cust_id")
    per_account = transactions.groupBy("account_no").agg(
        F.count(F.lit(1)).alias("_rows"), F.count(F.when(canon("type").isin("withdrawal", "transfer_out"), 1)).alias("_out"))
    ledger = (per_account.join(owner, "account_no").groupBy("cust_id")
              .agg(F.sum("_rows").alias("ledger_rows"), F.sum("_out").alias("_debits")))
    per_cust_loans = loans.groupBy("cust_id").agg(F.count(F.lit(1)).alias("_loans"))
    kyc = customers.select("cust_id", (canon("kyc_status") == "verified").cast("double").alias("kyc_verified"))
    return (loans.select("loan_id", "cust_id", canon("loan_type").alias("loan_type"), canon("status").alias("status"),
                         F.col("principal").cast("double").alias("principal"),
                         F.col("interest_rate").cast("double").alias("interest_rate"),
                         F.col("tenure_months").cast("double").alias("tenure_months"),
                         F.col("emi_amount").cast("double").alias("emi_amount"))
            .withColumn("emi_share", F.col("emi_amount") / F.nullif(F.col("principal"), F.lit(0.0)))
            .join(acc, "cust_id", "left").join(ledger, "cust_id", "left").join(per_cust_loans, "cust_id", "left")
            .join(kyc, "cust_id", "left")
            .withColumn("debit_share", F.col("_debits") / F.nullif(F.col("ledger_rows"), F.lit(0)))
            .withColumn("other_loans", (F.col("_loans") - 1).cast("double"))
            .select("loan_id", "cust_id", "loan_type", "status",
                    *[F.col(c).cast("double").alias(c) for c in NUMERIC]))


def _model_stages() -> Pipeline:
    imputed = [f"{c}_i" for c in NUMERIC]
    return Pipeline(stages=[
        Imputer(inputCols=NUMERIC, outputCols=imputed, strategy="median"),
        StringIndexer(inputCol="loan_type", outputCol="type_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["type_ix"], outputCols=["type_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=imputed + ["type_vec"], outputCol="raw", handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50),
    ])


def fit_default_model(features: DataFrame):
    labelled = (features.filter(F.col("status").isin("defaulted", "closed"))
                .withColumn("label", (F.col("status") == "defaulted").cast("double")))
    return _model_stages().fit(labelled)


def score_active_loans(features: DataFrame, model) -> DataFrame:
    active = features.filter(F.col("status") == "active")
    return (model.transform(active)
            .select("loan_id", "cust_id", "loan_type", "principal",
                    vector_to_array("probability")[1].alias("default_probability")))


def loan_default_scores(loans: DataFrame, customers: DataFrame, accounts: DataFrame,
                        transactions: DataFrame) -> DataFrame:
    features = loan_features(loans, customers, accounts, transactions).cache()
    return score_active_loans(features, fit_default_model(features))
