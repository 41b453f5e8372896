"""Ban policy for source IPs with repeated login failures."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    sort_array,
    when,
)

from opsloom.functions.clock import MINUTE, period_start, add_duration
from opsloom.operators.bursts import detect_bursts
from opsloom.operators.joins import join_null_safe
from opsloom.operators.ranking import top_k
from opsloom.plans.security.logins import SOURCE_KEY
from opsloom.session import checkpoint
from opsloom.streaming.in_order import OrderedAlertRule

DEFAULT_FAILURE_THRESHOLD = 3
DEFAULT_FAILURE_WINDOW = 10 * MINUTE
DEFAULT_BAN_DURATION = 10 * MINUTE


@dataclass(frozen=True)
class BanPolicy:
    """Ban a source IP from a host after `threshold` failures in a sliding window of length `within`.

    Failures during a ban are ignored, and the failure count resets when the ban expires.
    """

    threshold: int = DEFAULT_FAILURE_THRESHOLD
    within: timedelta = DEFAULT_FAILURE_WINDOW
    ban_for: timedelta = DEFAULT_BAN_DURATION

    def bans(self, failures: DataFrame) -> DataFrame:
        """Return one row per ban, keyed by the `line_id` of the failure that triggered it."""
        triggering_failures = detect_bursts(
            failures, SOURCE_KEY, "line_id", self.threshold, self.within, self.ban_for
        )
        ban_end = add_duration("ts", self.ban_for)
        return triggering_failures.select(
            "line_id",
            *SOURCE_KEY,
            col("ts").alias("ban_start"),
            ban_end.alias("ban_end")
        )

    def summary(self, failures: DataFrame) -> DataFrame:
        """Aggregate failures and bans per source IP across all hosts."""
        # Bucket the range join by ban duration. A ban spans at most two buckets, so each failure has at most two candidate bans.
        ban_buckets = array(
            period_start("ban_start", self.ban_for),
            period_start("ban_end", self.ban_for),
        )
        bans = (
            self.bans(failures)
            .withColumnRenamed("line_id", "ban_id")
            .withColumn("period", explode(ban_buckets))
        )
        is_during_ban = expr(
            "(ts > ban_start OR (ts = ban_start AND line_id >= ban_id)) AND ts < ban_end"
        )
        bucketed_failures = failures.withColumn(
            "period", period_start("ts", self.ban_for)
        )
        return (
            join_null_safe(
                bucketed_failures, bans, [*SOURCE_KEY, "period"], where=is_during_ban
            )
            .groupBy("source_ip")
            .agg(
                expr("count(*) AS failures"),
                expr("count_if(line_id != ban_id) AS ignored_failures"),
                expr("count_if(line_id = ban_id) AS bans"),
                expr(
                    "count(DISTINCT if(line_id = ban_id, struct(host), NULL)) AS banned_hosts"
                ),
                expr("max(ban_end) AS last_ban_end"),
            )
        )

    def status(self, failures: DataFrame, hosts: DataFrame, now: datetime) -> DataFrame:
        """Return each host's active failure count, total bans and currently banned IPs as of `now`."""
        failures = failures.where(col("ts") <= now)
        bans_per_source = checkpoint(
            self.bans(failures)
            .groupBy(SOURCE_KEY)
            .agg(count("*").alias("bans"), F.max("ban_end").alias("ban_end"))
        )
        active_failures = _filter_after_last_ban(
            failures.where(col("ts") >= now - self.within), bans_per_source
        )
        banned_ip = when(col("ban_end") > now, col("source_ip"))
        return (
            hosts.unionByName(
                active_failures.select("host", "ts"), allowMissingColumns=True
            )
            .unionByName(bans_per_source, allowMissingColumns=True)
            .groupBy("host")
            .agg(
                count("ts").alias("currently_failed"),
                expr("coalesce(sum(bans), 0) AS total_banned"),
                count(banned_ip).alias("currently_banned"),
                array_join(sort_array(collect_list(banned_ip)), " ").alias(
                    "banned_ips"
                ),
            )
        )

    def as_rule(self) -> OrderedAlertRule:
        """Return the policy as a streaming rule whose state holds each source's last ban and most recent failures."""
        return OrderedAlertRule(
            keys=SOURCE_KEY,
            event_id="line_id",
            memory=self.threshold - 1,
            alert_time="ban_start",
            alert_columns="line_id bigint, host string, source_ip string, ban_start timestamp, ban_end timestamp",
            state_columns="""
                host string, source_ip string, ban_end timestamp, recent array<struct<ts timestamp, line_id bigint>>""",
            advance=self._advance,
            replay=self._bans_after,
        )

    def _bans_after(self, failures: DataFrame, last_bans: DataFrame) -> DataFrame:
        return self.bans(_filter_after_last_ban(failures, last_bans))

    def _advance(
        self, failures: DataFrame, state: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        history = failures.unionByName(state.selectExpr(*SOURCE_KEY, "inline(recent)"))
        last_bans = state.drop("recent")
        bans = checkpoint(self._bans_after(history, last_bans))

        recent_failures = top_k(
            history, SOURCE_KEY, [desc("ts"), desc("line_id")], self.threshold - 1
        )
        new_state = (
            recent_failures.selectExpr(*SOURCE_KEY, "struct(ts, line_id) AS failure")
            .unionByName(
                last_bans.unionByName(bans.select(last_bans.columns)),
                allowMissingColumns=True,
            )
            .groupBy(SOURCE_KEY)
            .agg(
                F.max("ban_end").alias("ban_end"),
                collect_list("failure").alias("recent"),
            )
        )
        return bans, new_state


def _filter_after_last_ban(failures: DataFrame, last_bans: DataFrame) -> DataFrame:
    """Drop failures that occurred before their source's last ban expired."""
    return join_null_safe(
        failures,
        last_bans.select(*SOURCE_KEY, "ban_end"),
        SOURCE_KEY,
        "left_anti",
        expr("ts < ban_end"),
    )
