"""Profiles of the clean flow table (TCP rows unless noted)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import profile
from ..operators.columns import binarize_label, drop_columns, normalize_column_names, select_features
from ..operators.split import sample_rows, stratified_split
from ..schema import ADDRESS_FIELDS, ALL_FEATURES, EXPORT_HEADERS, NO_ADDRESS_FEATURES
from .flows import clean_flows

PROFILED = [*ALL_FEATURES, "Malware"]


def class_counts(spark: SparkSession, root: str, label: str = "Malware") -> DataFrame:
    return profile.class_counts(clean_flows(spark, root), label)


def class_list(spark: SparkSession, root: str) -> DataFrame:
    return profile.class_list(clean_flows(spark, root, protocol="TCP"), "App")


def describe_features(spark: SparkSession, root: str) -> DataFrame:
    return profile.describe_features(clean_flows(spark, root, protocol="TCP"), ALL_FEATURES)


def describe_features_by_class(spark: SparkSession, root: str) -> DataFrame:
    out = profile.describe_features(clean_flows(spark, root, protocol="TCP"), ALL_FEATURES, by=["Malware"])
    return out.select(F.col("Malware").cast("int"), *[c for c in out.columns if c != "Malware"])


def feature_histograms(spark: SparkSession, root: str, bins: int = 15) -> DataFrame:
    return profile.feature_histograms(clean_flows(spark, root, protocol="TCP"), ALL_FEATURES, bins)


def label_histogram(spark: SparkSession, root: str, bins: int = 10) -> DataFrame:
    return profile.label_histogram(clean_flows(spark, root), "Malware", bins)


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    return profile.correlation_matrix(clean_flows(spark, root, protocol="TCP"), PROFILED)


def collinear_pairs(spark: SparkSession, root: str, threshold: float = 0.9) -> DataFrame:
    corr = profile.correlation_matrix(clean_flows(spark, root, protocol="TCP"), ALL_FEATURES)
    return profile.collinear_pairs(corr, ALL_FEATURES, threshold)


def remove_collinear_features(spark: SparkSession, root: str, threshold: float = 0.9) -> DataFrame:
    corr = profile.correlation_matrix(clean_flows(spark, root, protocol="TCP"), ALL_FEATURES)
    return profile.remove_collinear_features(corr, ALL_FEATURES, threshold)


def flow_profile_report(spark: SparkSession, root: str) -> DataFrame:
    """Summary statistics, 15-bin histograms, the label histogram and correlations in one table."""
    flows = clean_flows(spark, root, protocol="TCP")
    rows = []
    desc = profile.describe_features(flows, PROFILED).collect()
    for r in desc:
        for stat in profile.STATS:
            v = r[stat]
            rows.append(("describe", r["feature"], None, stat, None, None, None, None if v is None else float(v)))
    for r in profile.feature_histograms(flows, ALL_FEATURES, 15).collect():
        rows.append(("histogram", r["feature"], None, None, r["bin"], r["lo"], r["hi"], float(r["n"])))
    for r in profile.label_histogram(flows, "Malware", 10).collect():
        rows.append(("label", "Malware", None, None, r["bin"], r["lo"], r["hi"], float(r["n"])))
    for r in profile.correlation_matrix(flows, PROFILED).collect():
        rows.append(("corr", r["feature_a"], r["feature_b"], None, None, None, None, r["corr"]))
    schema = T.StructType([
        T.StructField("section", T.StringType()), T.StructField("feature", T.StringType()),
        T.StructField("feature_b", T.StringType()), T.StructField("stat", T.StringType()),
        T.StructField("bin", T.IntegerType()), T.StructField("lo", T.DoubleType()),
        T.StructField("hi", T.DoubleType()), T.StructField("value", T.DoubleType()),
    ])
    return spark.createDataFrame(rows, schema)


def approx_feature_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return profile.approx_feature_quantiles(clean_flows(spark, root), ALL_FEATURES)


def approx_endpoint_counts(spark: SparkSession, root: str) -> DataFrame:
    return profile.approx_endpoint_counts(clean_flows(spark, root))


def top_talkers_by_app(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return profile.top_talkers(clean_flows(spark, root), k)


def head_rows(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    return profile.head_rows(clean_flows(spark, root), n)


def tail_rows(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    return profile.tail_rows(clean_flows(spark, root), n)


def take_rows(spark: SparkSession, root: str, row_ids=(40, 86, 297, 135, 73)) -> DataFrame:
    flows = clean_flows(spark, root)
    return profile.take_rows(flows, row_ids).select("request_pos", *flows.columns)


def assemble_features(spark: SparkSession, root: str, label: str = "Malware", names=ALL_FEATURES) -> DataFrame:
    return profile.assemble_features(clean_flows(spark, root), list(names), label)


def tcp_train_rows(spark: SparkSession, root: str) -> DataFrame:
    flows = clean_flows(spark, root, protocol="TCP")
    split = stratified_split(flows, "Malware", 0.2, 42)
    return split.where(F.col("split") == "train")


def sample_rows_report(spark: SparkSession, root: str, n: int = 60, seed: int = 0) -> DataFrame:
    return sample_rows(tcp_train_rows(spark, root), n, seed)


def port_service_profile(spark: SparkSession, root: str) -> DataFrame:
    """Flows, bytes and malware share of every server port (endpoint A starts a conversation, so B serves)."""
    return clean_flows(spark, root).groupBy("PortB").agg(
        F.first(F.col("PortB").between(0, 1023)).alias("well_known"),
        F.count("*").alias("n_flows"), F.sum("Bytes").alias("total_bytes"),
        F.sum(F.col("Malware").cast("bigint")).alias("n_malware"), F.avg(F.col("Malware").cast("double")).alias("malware_share"),
    )


def model_table(exported: DataFrame, label: str = "Malware", features: list[str] | None = None) -> DataFrame:
    """The table a model learns from, made from a table with export headers.

    Headers get their ASCII names, the label becomes 0 or 1, and of the other columns
    only the wanted features stay, in the order of the table.
    """
    named = binarize_label(normalize_column_names(exported, ascii_names=True), label)
    kept = select_features(named, ["row_id", label, *(features or NO_ADDRESS_FEATURES)])
    return drop_columns(kept, [c for c in ADDRESS_FIELDS if c in kept.columns])


def prepared_model_table(spark: SparkSession, root: str) -> DataFrame:
    """The clean flows as they come with export headers, prepared for the malware tree."""
    headers = {ascii_name: header for header, ascii_name in EXPORT_HEADERS}
    flows = clean_flows(spark, root)
    return model_table(flows.select(*[F.col(c).alias(headers.get(c, c)) for c in flows.columns]))
