import random
from datetime import timedelta

from opsloom.functions.clock import MINUTE
from opsloom.plans.registry import load_expected_sql
from opsloom.plans.security import jobs
from opsloom.session import settings
from opsloom.sources.tables import Table
from tests.support import (
    EPOCH,
    FAR_FUTURE,
    assert_matches_sql,
    at,
    get_executed_plan,
    make_log_rows,
    rows,
)

SOURCE_IP = "203.0.113.9"


# All login attempts and connections in these tests are synthetic.
def make_login_attempt(
    line_id, minute, message="Failed password for root", source=SOURCE_IP, host=None
):
    return (
        line_id,
        at(minute),
        "sshd",
        host,
        "/var/log/auth.log",
        f"box sshd[7]: {message} from {source} port 22 ssh2",
    )


def failures(*minutes):
    return [make_login_attempt(minute, minute) for minute in minutes]


def test_bursts_count_every_failure_but_bans_reset_the_count(spark, inputs):
    inputs.add(
        "log_lines",
        failures(0, 4, 10, 12, 20, 21, 22) * 2
        + [make_login_attempt(99, 5, host="other")],
    )
    bursts_df = jobs.ssh_failure_bursts(spark, inputs.dir)
    assert rows(bursts_df.where("flagged"), "line_id", "recent_failures") == [
        (10, 3),
        (12, 3),
        (20, 3),
        (21, 3),
        (22, 4),
    ]
    assert rows(jobs.ssh_ban_summary(spark, inputs.dir)) == [
        (SOURCE_IP, 8, 1, 2, 1, at(32))
    ]


def test_log_injection_in_username_cannot_spoof_source_ip(spark, inputs):
    injected_message = "Failed password for x from 192.0.2.1 port 1 ssh2\nbox sshd[1]: Accepted password for root"
    inputs.add(
        "log_lines", [make_login_attempt(n, 0, injected_message) for n in range(4)]
    )
    assert rows(jobs.ssh_ban_summary(spark, inputs.dir)) == [
        (SOURCE_IP, 4, 1, 1, 1, at(10))
    ]
    assert rows(jobs.ssh_logins_after_failures(spark, inputs.dir)) == []


def test_login_counts_failures_in_inclusive_ten_minute_lookback(spark, inputs):
    logins = [
        make_login_attempt(-n, minute, "Accepted publickey for ops")
        for n, minute in enumerate((9, 10, 10.01), 1)
    ]
    inputs.add("log_lines", failures(0, 5, 10) + logins)
    assert rows(jobs.ssh_logins_after_failures(spark, inputs.dir)) == [
        (-2, None, SOURCE_IP, at(10), "ops", 3)
    ]


def test_recent_failures_and_active_bans_persist_across_restarts(spark, inputs, out):
    for minutes in ([0, 4], [10], [12, 20], [21, 22]):
        inputs.add("log_lines", failures(*minutes))
        bans_df = jobs.ssh_bans_stream(
            spark, inputs.dir, output_dir=out, lateness=timedelta(0)
        )
    assert rows(bans_df) == [
        (10, None, SOURCE_IP, at(10), at(20)),
        (22, None, SOURCE_IP, at(22), at(32)),
    ]


def test_bans_ignore_arrival_order_within_allowed_lateness(spark, inputs, out):
    rng = random.Random(2)
    lines = [
        make_login_attempt(
            n, rng.randrange(300), source=rng.choice("ab"), host=rng.choice([None, "h"])
        )
        for n in range(400)
    ]
    lines.sort(key=lambda line: line[1] + rng.randrange(30) * MINUTE)
    for batch in (lines[:150], lines[130:300], lines[280:]):
        jobs.ssh_bans_stream(
            spark, inputs.add("log_lines", batch), output_dir=out, lateness=30 * MINUTE
        )
    assert_matches_sql(
        jobs.ssh_bans_stream(spark, inputs.dir, output_dir=out),
        load_expected_sql(jobs.ssh_bans_stream),
        inputs.dir,
    )


def test_late_failures_and_outlier_timestamps_trigger_bans_by_default(
    spark, inputs, out
):
    def process_batch(lines):
        bans_df = jobs.ssh_bans_stream(
            spark, inputs.add("log_lines", lines), output_dir=out
        )
        return [start for (start,) in rows(bans_df, "ban_start")]

    outlier_attempts = [
        make_login_attempt(100 + n, (ts - at()) / MINUTE)
        for n, ts in enumerate([EPOCH, FAR_FUTURE] * 3)
    ]
    assert process_batch(failures(10, 0) + outlier_attempts) == [EPOCH, FAR_FUTURE]
    assert process_batch(failures(4, 0)) == [EPOCH, at(10), FAR_FUTURE]
    # A ban starting before midnight now covers the failures at minutes 0 and 4, even when the day is reprocessed.
    assert process_batch(failures(-3, -1, -2)) == [EPOCH, at(-1), FAR_FUTURE]
    assert process_batch(failures(12, 11)) == [EPOCH, at(-1), at(12), FAR_FUTURE]


def test_ban_status_as_of_timestamp(spark, inputs):
    minutes_by_source = {
        "9": [11, 12, 13, 14],
        "10": [20, 20, 20],
        "over": [8, 9, 10, 19, 20],
        "few": [9.9, 10, 21, 22, 23],
    }
    attempts = [
        (minute, source)
        for source in minutes_by_source
        for minute in minutes_by_source[source]
    ]
    lines = [
        make_login_attempt(n, minute, source=source)
        for n, (minute, source) in enumerate(attempts)
    ]
    inputs.add(
        "log_lines",
        lines * 2
        + [
            make_login_attempt(90, 0, "Closed", host="quiet"),
            make_login_attempt(91, 21, host="later"),
        ],
    )
    assert rows(jobs.ssh_ban_status(spark, inputs.dir, now=at(20))) == [
        (None, 2, 3, 2, "10 9"),
        ("quiet", 0, 0, 0, ""),
    ]


def test_exposure_counts_addresses_allowed_by_first_matching_rule(spark, inputs):
    rules = [
        (2, "allow", "TCP", 80, 443, "0.0.0.0/0"),
        (1, "deny", "any", 443, None, "10.1.0.0/16"),
        (3, "allow", "tcp", 22, 22, "10.0.0.0/24"),
        (3, "deny", "tcp", 22, 22, "10.0.0.0/8"),
        (0, "allow", "udp", None, None, "0.0.0.0/0"),
        (0, "allow", "tcp", None, None, "10.0.0.1/8"),
    ]
    instances = [
        {"resource_id": name, "side": "actual", "kind": "instance"}
        for name in ("bare", "web")
    ]
    inputs.add("cloud_resources", [instances[0], instances[1] | {"rules": rules}] * 2)
    assert rows(
        jobs.firewall_port_exposure(spark, inputs.dir, ports=[22, 80, 443])
    ) == [
        *(("bare", port, 0, 0, "closed") for port in (22, 80, 443)),
        ("web", 22, 256, 0, "internal"),
        ("web", 80, 2**32, 2**32 - 2**24, "external"),
        ("web", 443, 2**32 - 2**16, 2**32 - 2**24, "external"),
    ]


def test_audit_explodes_flows_but_not_log_rows(spark, sample_data):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(
            jobs.firewall_connection_audit(spark, str(sample_data / "sf0.001"))
        )
    explode_nodes = [
        line for line in plan.splitlines() if "Generate" in line and "explode" in line
    ]
    assert explode_nodes
    assert not any("line_id" in line for line in explode_nodes)


def test_first_matching_valid_rule_determines_action(spark, inputs, out):
    rules = [
        (20, "deny", "tcp", 22, 22, "0.0.0.0/0"),
        (10, "allow", "TCP", 22, 22, "203.0.113.9/32"),
        (20, "allow", "any", None, 80, "0.0.0.0/0"),
        (30, "allow", "icmp", None, None, "203.0.113.0/24"),
        (1, "allow", "any", None, None, "203.0.113.9/24"),
        (None, "allow", "any", None, None, "0.0.0.0/0"),
        None,
    ]
    inputs.add(
        "cloud_resources",
        [{"resource_id": "web-1", "side": "actual", "kind": "instance", "rules": rules}]
        * 2,
    )
    cases = {
        f"x SRC={SOURCE_IP} DST=d PROTO=TCP SPT=1 DPT=22": (10, "allow"),
        "x SRC=192.0.2.1 DST=d PROTO=TCP SPT=1 DPT=22": (20, "deny"),
        "x SRC=192.0.2.1 DST=d PROTO=UDP SPT=1 DPT=80": (20, "allow"),
        "x SRC=192.0.2.1 DST=d PROTO=UDP SPT=1 DPT=81": (None, "deny"),
        f"x SRC={SOURCE_IP} DST=d PROTO=ICMP TYPE=8 CODE=0": (30, "allow"),
        "x SRC=::1 DST=d PROTO=TCP SPT=1 DPT=80": (None, "deny"),
    }
    inputs.add("log_lines", make_log_rows("firewall", [*cases, "x SRC=cut off"]) * 2)
    inputs.add("log_lines", make_log_rows("firewall", cases, host=None, first_id=100))

    audit = rows(
        jobs.firewall_connection_audit(spark, inputs.dir, output_dir=out),
        "line_id",
        "rule_order",
        "action",
    )
    assert [row[1:] for row in audit] == [
        *cases.values(),
        *[(None, "deny")] * len(cases),
    ]
    assert rows(Table(spark, f"{out}/unusable_rules").read(), "position") == [
        (5,),
        (6,),
        (7,),
    ]
    usage = rows(jobs.firewall_rule_usage(spark, inputs.dir))
    assert [row[2:] for row in usage] == [
        (True, 2, 1),
        (True, 1, 1),
        (True, 3, 1),
        (True, 1, 1),
        *[(False, 0, 0)] * 3,
    ]
