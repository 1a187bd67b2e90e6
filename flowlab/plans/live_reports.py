"""Live sensor flows: cleaning, scoring with models trained on capture flows, and evaluation.

Live flows carry the conversation fields of a capture line without RelStart.
They are cleaned by the capture quarantine rules (RelStart aside), one row per
flow_id, and scored by models trained on the whole clean flow table.  Analyst
verdicts are merged into one current label per flow, the latest decision
winning, and predictions are evaluated against those labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import contacts
from ..operators.ingest import clean_fields, encode_flow_addresses, field_reason
from ..operators.knn import knn_join
from ..operators.metrics import binary_counts, with_overall, with_rates
from ..operators.metrics import accuracy as accuracy_table
from ..operators.scale import apply_minmax, fit_minmax
from ..operators.tree import TreeModel, predict_leaves, with_class_labels
from ..operators.tree_table import TreeTable, grow_trees
from ..schema import FIELDS, LIVE_FEATURES
from ..session import shared_dir, work_dir
from ..sources.results import load_result, save_result
from ..sources.tables import load_table
from .flows import clean_flows

LIVE_COLUMNS = ["flow_id", "sensor", "observed_at", "received_at", *[c for c in FIELDS if c != "RelStart"]]


def screen_live_flows(live: DataFrame) -> DataFrame:
    """One row per flow_id with ``reason`` (null when the flow passes) and cleaned rates.

    Resent flows are identical rows, so any one stands for the flow.  The
    capture quarantine rules apply, RelStart aside, with the zero-rate rule.
    """
    one = live.select(*LIVE_COLUMNS).dropDuplicates(["flow_id"])
    one = encode_flow_addresses(one).withColumn("reason", field_reason(relstart=False))
    return clean_fields(one)


def clean_live_flows(live: DataFrame) -> DataFrame:
    """The flows that pass the screening.

    They are checkpointed first: the filter would otherwise be pushed into the
    address parser, which would then run many times a row.
    """
    shared_dir(live.sparkSession)
    return screen_live_flows(live).checkpoint().where(F.col("reason").isNull()).drop("reason")


def merge_verdicts(verdicts: DataFrame) -> DataFrame:
    """One current label per flow: the latest decided_at, ties to the higher verdict_id.

    A partial aggregation per flow_id (max_by over the ordering key) keeps the
    work bounded however many verdicts a flow collects.
    """
    distinct = verdicts.dropDuplicates(["verdict_id"])
    order = F.struct("decided_at", "verdict_id")
    latest = distinct.groupBy("flow_id").agg(
        F.max_by(F.struct("verdict_id", "analyst", "decided_at", "malware", "app"), order).alias("v"),
        F.count("*").alias("n_verdicts"),
    )
    app = F.lower(F.regexp_replace(F.col("v.app"), r"^\s+|\s+$", ""))
    return latest.select(
        "flow_id", F.col("v.verdict_id").alias("verdict_id"), F.col("v.analyst").alias("analyst"),
        F.col("v.decided_at").alias("decided_at"), F.col("v.malware").cast("int").alias("malware"),
        F.when(app == "", F.lit(None)).otherwise(app).alias("app"), F.col("n_verdicts").cast("bigint"),
    )


# Reference SQL (DuckDB dialect) for the merged labels: the latest verdict of
# each flow (ties to the higher verdict_id) and the flow's verdict count.
VERDICT_MERGE_SQL = """
WITH ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY flow_id ORDER BY decided_at DESC, verdict_id DESC) AS pos,
         count(*) OVER (PARTITION BY flow_id) AS n_verdicts
  FROM flow_verdicts
)
SELECT flow_id, verdict_id, analyst, decided_at, CAST(malware AS INTEGER) AS malware,
       nullif(lower(trim(app)), '') AS app, CAST(n_verdicts AS BIGINT) AS n_verdicts
FROM ranked WHERE pos = 1
"""


def verdict_merge_job(spark: SparkSession, root: str, labels_dir: str | None = None) -> DataFrame:
    """Upsert verdicts into the table ``live_labels`` (keyed by flow_id) and return it.

    All verdicts seen so far are kept beside it and merged by verdict_id, so running
    again on the same verdicts changes nothing, and a late verdict finds the earlier ones.
    Without `labels_dir`, the table begins anew in a folder of its own.
    """
    labels_dir = labels_dir or work_dir(spark, "labels")
    verdicts = load_table(spark, root, "flow_verdicts")
    known = load_result(spark, "seen_verdicts", labels_dir)
    if known is not None:
        verdicts = known.unionByName(verdicts)
    seen = save_result(verdicts.dropDuplicates(["verdict_id"]), "seen_verdicts", labels_dir)
    return save_result(merge_verdicts(seen), "live_labels", labels_dir)


def malware_model(flows: DataFrame, **kw) -> TreeTable:
    """The live malware tree: fit_tree rules on all clean capture flows, 11 live features."""
    return grow_trees(flows, list(LIVE_FEATURES), "Malware", **kw)


def app_model(flows: DataFrame, **kw) -> TreeTable:
    return grow_trees(flows, list(LIVE_FEATURES), "App", **kw)


def score_live(model: TreeModel | TreeTable, live_clean: DataFrame) -> DataFrame:
    """(flow_id, sensor, observed_at, prediction) for cleaned live flows."""
    keep = ["flow_id", "sensor", "observed_at"]
    routed = model.predict(live_clean, keep) if isinstance(model, TreeTable) else predict_leaves({0: model}, live_clean, keep=keep)
    return with_class_labels(routed, model.classes).select(
        "flow_id", "sensor", "observed_at", F.col("prediction").cast("int")
    )


def live_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Malware predictions of every clean live flow (the final table of the scoring stream)."""
    flows = clean_flows(spark, root)
    model = malware_model(flows)
    live = clean_live_flows(load_table(spark, root, "live_flows"))
    return score_live(model, live)


def live_labels(spark: SparkSession, root: str) -> DataFrame:
    return merge_verdicts(load_table(spark, root, "flow_verdicts"))


def _scored_and_labelled(spark: SparkSession, root: str) -> DataFrame:
    pred = live_predictions(spark, root)
    labels = live_labels(spark, root).where(F.col("malware").isNotNull()).select("flow_id", "malware")
    return pred.join(labels, "flow_id")


def live_detection_evaluation(spark: SparkSession, root: str) -> DataFrame:
    counts = with_rates(binary_counts(_scored_and_labelled(spark, root), "malware", "prediction"))
    return counts.select("n", "tp", "fp", "fn", "tn", "accuracy", "recall", "precision")


def live_recall_by_sensor(spark: SparkSession, root: str) -> DataFrame:
    def metric(df, by):
        c = binary_counts(df, "malware", "prediction", by)
        return c.select(*(by or []), "tp", "fn", F.when(F.col("tp") + F.col("fn") == 0, 0.0)
                        .otherwise(F.col("tp") / (F.col("tp") + F.col("fn"))).alias("recall"))

    return with_overall(_scored_and_labelled(spark, root), metric, "sensor").select("sensor", "tp", "fn", "recall")


def live_precision_by_sensor(spark: SparkSession, root: str) -> DataFrame:
    def metric(df, by):
        c = binary_counts(df, "malware", "prediction", by)
        return c.select(*(by or []), "tp", "fp", F.when(F.col("tp") + F.col("fp") == 0, 0.0)
                        .otherwise(F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"))

    return with_overall(_scored_and_labelled(spark, root), metric, "sensor").select(
        "sensor", "tp", "fp", "precision")


def suspect_clients(spark: SparkSession, root: str) -> DataFrame:
    """Client addresses with at least one flagged live flow, with counts and flag times."""
    pred = live_predictions(spark, root)
    live = clean_live_flows(load_table(spark, root, "live_flows")).select("flow_id", "AddressA")
    scored = pred.join(live, "flow_id")
    flagged = F.col("prediction") == 1
    per = scored.groupBy("AddressA").agg(
        F.count("*").cast("bigint").alias("n_flows"),
        F.count_if(flagged).cast("bigint").alias("n_flagged"),
        F.min(F.when(flagged, F.col("observed_at"))).alias("first_flagged_at"),
        F.max(F.when(flagged, F.col("observed_at"))).alias("last_flagged_at"),
    )
    return per.where(F.col("n_flagged") > 0)


def tree_classify_live_apps(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The application behind each live flow, also written as a table keyed by flow_id."""
    flows = clean_flows(spark, root)
    model = app_model(flows)
    live = clean_live_flows(load_table(spark, root, "live_flows"))
    routed = model.predict(live, ["flow_id"])
    found = with_class_labels(routed, model.classes, out="predicted_app").select("flow_id", "predicted_app")
    return save_result(found, "live_apps", out_dir)


def live_app_accuracy(spark: SparkSession, root: str) -> DataFrame:
    pred = tree_classify_live_apps(spark, root)
    labels = live_labels(spark, root).where(F.col("app").isNotNull()).select("flow_id", "app")
    joined = pred.join(labels, "flow_id").withColumn(
        "_match", F.lower(F.regexp_replace("predicted_app", r"^\s+|\s+$", "")) == F.col("app")
    ).withColumn("_one", F.lit(True))
    return with_overall(joined, lambda d, by: accuracy_table(d, "_match", "_one", by), "predicted_app").select(
        "predicted_app", "n", "n_correct", "accuracy"
    )


def knn_classify_live_flows(spark: SparkSession, root: str, k: int = 5, out_dir: str | None = None) -> DataFrame:
    """Malware by 5-NN over all clean capture flows, 11 live features, min-max scaled on the candidates.

    The predictions are also written as a table keyed by flow_id.
    """
    feats = list(LIVE_FEATURES)
    flows = clean_flows(spark, root).select("row_id", "Malware", *feats)
    ranges = fit_minmax(flows, feats)
    train = apply_minmax(flows, ranges)
    live = apply_minmax(clean_live_flows(load_table(spark, root, "live_flows")).select("flow_id", *feats), ranges)
    votes = malware_votes(knn_join(live, train, feats, k, query_id="flow_id", label="Malware"))
    return save_result(votes, "live_malware", out_dir)


def malware_votes(neighbours: DataFrame) -> DataFrame:
    """(flow_id, prediction, p_malware): the share of malware among each flow's neighbours; a tie is benign."""
    share = F.count_if(F.col("label") == 1) / F.count("*")
    return neighbours.groupBy(F.col("query_id").alias("flow_id")).agg(share.alias("p_malware")).select(
        "flow_id", (F.col("p_malware") > 0.5).cast("int").alias("prediction"), "p_malware")


def watchlist_hits(spark: SparkSession, root: str) -> DataFrame:
    """Live flows to servers that only malware contacted in the captures, with the applications that did."""
    return contacts.watchlist_hits(clean_flows(spark, root), load_table(spark, root, "live_flows"))


def beacon_report(spark: SparkSession, root: str) -> DataFrame:
    """How regularly each client contacts each server; malware often calls home at fixed intervals."""
    return contacts.contact_rhythm(load_table(spark, root, "live_flows"))
