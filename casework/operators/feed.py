"""The change feed as delivered: de-duplication, lateness, authorization and activity.

The feed may redeliver a change (identical rows) and may deliver one late
(stamped earlier than a change with a smaller id).  Everything downstream works
on :func:`dedupe_feed`'s output, one row per ``change_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casework.operators.scan import max_before

# Role permissions per change target: which operations each role may submit.
# Targets not listed (the two append-only logs) permit nothing, nor does role legal.
PERMISSIONS: dict[str, dict[str, list[str]]] = {
    "cases": {"dba": ["add", "edit", "delete"], "supervisor": ["add", "edit", "delete"],
              "investigator": ["add", "edit"]},
    "suspects": {"dba": ["add", "edit", "delete"], "supervisor": ["add", "edit", "delete"],
                 "investigator": ["add", "edit"]},
    "evidence": {"dba": ["add", "edit", "delete"], "supervisor": ["add", "edit", "delete"],
                 "investigator": ["add", "edit"], "lab_tech": ["edit"]},
    "custody_log": {"dba": ["add"], "supervisor": ["add"], "investigator": ["add"]},
    "lab_requests": {"dba": ["add", "edit"], "supervisor": ["add", "edit"],
                     "investigator": ["add", "edit"], "lab_tech": ["edit"]},
}

# The same for the targets of the administrative feed.
ADMIN_PERMISSIONS: dict[str, dict[str, list[str]]] = {
    "investigators": {"dba": ["add", "edit", "delete"], "supervisor": ["add", "edit", "delete"]},
    "clues": {"dba": ["add", "delete"], "supervisor": ["add", "delete"], "investigator": ["add"]},
    "case_records": {"dba": ["add", "edit", "delete"], "supervisor": ["add", "edit", "delete"],
                     "investigator": ["add", "edit"]},
    "nominations": {"dba": ["add", "edit"], "supervisor": ["add", "edit"],
                    "investigator": ["add", "edit"]},
    "users": {"dba": ["add", "edit"]},
}

VALID_OPS = ["add", "edit", "delete"]

# Error codes of the append-only logs and of the custody lock.
APPEND_ONLY_CODES = {"case_status_log": -20001, "evidence_audit_log": -20002}
LOCKED_TRANSFER_CODE = -20003


def dedupe_feed(feed: DataFrame) -> DataFrame:
    """One row per ``change_id``; redelivered copies are dropped, nothing else is."""
    return feed.dropDuplicates(["change_id"])


def late_changes(feed: DataFrame) -> DataFrame:
    """Changes stamped earlier than some change with a smaller id.

    The running maximum of ``changed_at`` in change order is computed by the
    bucketed prefix scan, never by one global window.
    """
    d = dedupe_feed(feed).select("change_id", "changed_at")
    d = max_before(d, None, {"prior_max": F.col("changed_at")})
    lag = F.timestamp_diff("MICROSECOND", F.col("changed_at"), F.col("prior_max")) / 1e6
    return (d.where(F.col("changed_at") < F.col("prior_max"))
            .select("change_id", "changed_at", "prior_max", lag.alias("lag_seconds")))


def permission_table(spark: SparkSession, permissions: dict[str, dict[str, list[str]]]) -> DataFrame:
    rows = [(target, role, op) for target, roles in permissions.items()
            for role, ops in roles.items() for op in ops]
    return spark.createDataFrame(rows, "target string, role string, op string")


def with_permission(changes: DataFrame, users: DataFrame,
                    permissions: dict[str, dict[str, list[str]]] = PERMISSIONS) -> DataFrame:
    """``changes`` with ``role``, ``allowed`` and ``reason``, by account state and role; the first reason counts.

    The actor must equal a username exactly; the account must be active; the
    operation must be add, edit or delete; the role must permit it on the target.
    """
    spark = changes.sparkSession
    first_account = Window.partitionBy("username").orderBy("user_id")
    u = (users.select("username", "role", "is_active", "user_id")
         .withColumn("_rn", F.row_number().over(first_account)).where("_rn = 1")
         .select(F.col("username").alias("actor"), "role", "is_active",
                 F.lit(True).alias("_known")))
    allowed = F.broadcast(permission_table(spark, permissions).withColumn("_permitted", F.lit(True)))
    d = changes.join(u, "actor", "left").join(allowed, ["target", "role", "op"], "left")
    reason = (F.when(F.col("_known").isNull(), "unknown_user")
              .when(~F.coalesce(F.col("is_active") == 1, F.lit(False)), "inactive_user")
              .when(~F.coalesce(F.col("op").isin(VALID_OPS), F.lit(False)), "invalid_op")
              .when(F.col("_permitted").isNull(), "not_permitted")
              .otherwise("allowed"))
    return d.select(*changes.columns, "role", (reason == "allowed").alias("allowed"), reason.alias("reason"))


def authorize_requests(changes: DataFrame, users: DataFrame,
                       permissions: dict[str, dict[str, list[str]]] = PERMISSIONS) -> DataFrame:
    """Each change's actor and role, and whether it is allowed, as :func:`with_permission` decides."""
    return (with_permission(changes.select("change_id", "actor", "op", "target"), users, permissions)
            .select("change_id", "actor", "role", "allowed", "reason"))


def actor_activity(feed: DataFrame, users: DataFrame) -> DataFrame:
    """Daily change counts per actor (as given) by operation, with how many were allowed."""
    changes = dedupe_feed(feed)
    auth = authorize_requests(changes, users).select("change_id", "allowed")
    return (changes.select("change_id", "actor", "op", F.to_date("changed_at").alias("day"))
            .join(auth, "change_id")
            .groupBy("actor", "day")
            .agg(F.count(F.lit(1)).alias("n_changes"),
                 F.count_if(F.col("op") == "add").alias("n_add"),
                 F.count_if(F.col("op") == "edit").alias("n_edit"),
                 F.count_if(F.col("op") == "delete").alias("n_delete"),
                 F.count_if("allowed").alias("n_allowed")))


def guard_append_only(changes: DataFrame) -> DataFrame:
    """Changes aimed at the append-only logs: only inserts are accepted."""
    code = F.when(F.col("target") == "case_status_log", APPEND_ONLY_CODES["case_status_log"]) \
        .otherwise(APPEND_ONLY_CODES["evidence_audit_log"])
    accepted = F.coalesce(F.col("op") == "add", F.lit(False))
    return (changes.where(F.col("target").isin(list(APPEND_ONLY_CODES)))
            .dropDuplicates(["change_id"])
            .select("change_id", "target", "op", accepted.alias("accepted"),
                    F.when(~accepted, code).cast("int").alias("code")))
