"""How the dashboard is used, by session and user."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlens.operators.dimensions import number_rows
from examlens.plans.requests import validate_requests


def session_usage(
    sessions: DataFrame, session_requests: DataFrame, requests: DataFrame, facts: DataFrame, scopes: DataFrame
) -> DataFrame:
    """What each session asked for, in order, how much of it was rejected, and the
    how-manieth visit of its user it was.

    Sessions without requests are listed, too; those without a user have no visit
    number. A user's sessions are numbered by one sort of all sessions, less the
    user's first number, so that no single user's sessions meet in one task.
    """
    checked = validate_requests(requests, facts, scopes).select("request_id", "requested_at", "view", "status")
    asked = checked.join(session_requests.select("request_id", "session_id").distinct(), "request_id")
    in_order = F.array_sort(F.collect_list(F.struct("requested_at", "request_id", "view")))
    per_session = asked.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("requests"), in_order["view"].alias("views"),
        F.count_if(F.col("status") == "rejected").alias("rejected"), F.max("requested_at").alias("last_request_at"))
    rows = sessions.select("session_id", "user_id", "opened_at").join(per_session, "session_id", "left").withColumns({
        "requests": F.coalesce("requests", F.lit(0)), "rejected": F.coalesce("rejected", F.lit(0)),
        "views": F.coalesce("views", F.array().cast("array<string>"))})
    numbered = number_rows(rows, ["user_id", "opened_at", "session_id"], "_place", "long")
    users = numbered.where("user_id IS NOT NULL").groupBy("user_id").agg(
        F.min("_place").alias("_first"), F.sum("requests").alias("user_requests"))
    return numbered.join(users, "user_id", "left").select(
        "session_id", "user_id", "opened_at", "requests", "views", "rejected", "last_request_at",
        (F.col("_place") - F.col("_first") + 1).cast("int").alias("visit"), "user_requests")
