import calendar
from datetime import date, timedelta

from opsloom.plans.web import access, jobs
from opsloom.sources.inputs import read_table
from opsloom.sources.tables import ValidatedTable, Table
from tests.support import at, make_log_rows, rows


# All log lines in these tests, including the malformed ones, are synthetic.
def line(
    client="10.0.0.1",
    time="20/Mar/2024:02:00:00 +0200",
    request="GET /a?b=1 HTTP/1.1",
    rest='200 5 "-" "-"',
    user="-",
):
    return f'{client} - {user} [{time}] "{request}" {rest}'


def add_access_log_lines(inputs, lines):
    return inputs.add(
        "log_lines", make_log_rows("nginx", lines, path=access.ACCESS_LOG_PATH) * 2
    )


def test_parses_fields_verbatim_and_quarantines_malformed_lines(spark, inputs, out):
    valid_lines = [
        line(),
        line(
            'a"b', request="GET  /two-spaces", rest='404 000 "" "x [y] \\z"', user='"u"'
        ),
        line(request=""),
    ]
    malformed_lines = [
        "",
        line() + "\n",
        line() + line(),
        line(rest='200 - "-" "-"'),
        line(rest=f'200 {"9" * 19} "-" "-"'),
    ]
    malformed_lines += [
        line(time=f"20/Mar/2024:{time}")
        for time in (
            "24:00:00 +0000",
            "00:00:60 +0000",
            "00:00:00 +1801",
            "00:00:00 +0060",
        )
    ]
    jobs.access_log_table(
        spark,
        add_access_log_lines(inputs, valid_lines + malformed_lines),
        output_dir=out,
    )

    table = ValidatedTable(spark, f"{out}/access_log")
    assert rows(table.accepted().drop("host", "well_formed", "raw_line")) == [
        (
            1,
            "10.0.0.1",
            None,
            at(),
            "GET",
            "/a?b=1",
            "HTTP/1.1",
            200,
            5,
            None,
            None,
            date(2024, 3, 20),
        ),
        (
            2,
            'a"b',
            '"u"',
            at(),
            None,
            None,
            None,
            404,
            0,
            "",
            "x [y] \\z",
            date(2024, 3, 20),
        ),
        (
            3,
            "10.0.0.1",
            None,
            at(),
            None,
            None,
            None,
            200,
            5,
            None,
            None,
            date(2024, 3, 20),
        ),
    ]
    assert rows(table.quarantined(), "raw_line", "client") == sorted(
        (text, None) for text in malformed_lines
    )


def test_accepts_only_valid_calendar_dates(spark, inputs):
    years = (1900, 1996, 2000, 2023, 2024, 2100)
    days = [
        (year, month, day)
        for year in years
        for month in range(1, 13)
        for day in (0, 1, 28, 29, 30, 31, 32)
    ]
    add_access_log_lines(
        inputs,
        [
            line(time=f"{day:02}/{calendar.month_abbr[month]}/{year}:00:00:00 -1800")
            for year, month, day in days
        ],
    )
    actual = rows(
        access.requests(read_table(spark, inputs.dir, "log_lines")).distinct(),
        "requested_at",
    )
    assert [ts.timetuple()[:4] for (ts,) in actual] == [
        (*day, 18) for day in days if 1 <= day[2] <= calendar.monthrange(*day[:2])[1]
    ]


def test_network_labels_use_longest_prefix_match(spark, inputs, out):
    networks = {
        "vpc": "10.0.0.0/16",
        "net-b": "10.0.1.0/24",
        "net-a": "10.0.01.0/24",
        "askew": "10.0.1.32/26",
        "typo": "10.0.0.0/33",
    }
    inputs.add(
        "cloud_resources",
        [
            {"resource_id": name, "side": "actual", "kind": "subnet", "cidr": cidr}
            for name, cidr in networks.items()
        ]
        * 2,
    )
    add_access_log_lines(
        inputs, map(line, ["10.0.1.0", "10.0.1.40", "10.0.255.255", "10.1.0.0", "::1"])
    )
    assert rows(
        jobs.access_network_labels(spark, inputs.dir, output_dir=out),
        "line_id",
        "cidr",
        "resource_id",
    ) == [
        (1, "10.0.01.0/24", "net-a"),
        (2, "10.0.01.0/24", "net-a"),
        (3, "10.0.0.0/16", "vpc"),
        (4, "0.0.0.0/0", None),
        (5, None, None),
    ]
    assert rows(
        Table(spark, f"{out}/rejected_networks").read(), "resource_id", "problem"
    ) == [
        ("askew", "unaligned"),
        ("typo", "invalid"),
    ]


def test_approximate_distinct_client_counts_are_within_tolerance(spark, inputs):
    clients_by_day = {
        0: range(20_000),
        1: range(15_000, 25_000),
        6: range(3),
        7: range(24_000, 26_000),
        30: range(1),
    }
    visits = [
        (day, client) for day, clients in clients_by_day.items() for client in clients
    ]
    inputs.add(
        "log_lines",
        [
            (n, at(days=day), "nginx", "a", access.ACCESS_LOG_PATH, line(f"c{client}"))
            for n, (day, client) in enumerate(visits)
        ],
    )
    actual = rows(jobs.access_distinct_clients(spark, inputs.dir))
    for (report_date, daily_count, weekly_count), (day, clients) in zip(
        actual, clients_by_day.items(), strict=True
    ):
        weekly_clients = {
            client for visit_day, client in visits if day - 6 <= visit_day <= day
        }
        assert report_date == date(2024, 3, 20) + timedelta(day)
        assert abs(daily_count - len(clients)) <= 0.02 * len(clients)
        assert abs(weekly_count - len(weekly_clients)) <= 0.02 * len(weekly_clients)


def test_heavy_paths_ignore_query_strings_and_malformed_requests(spark, inputs):
    requests = ["GET /a?1 H", "GET /a?2?3 H", "GET /A H", "GET /b H"] + ["junk"] * 9
    add_access_log_lines(inputs, [line(request=request) for request in requests])
    assert rows(jobs.access_heavy_paths(spark, inputs.dir, min_percent=50)) == [
        ("/a", 2)
    ]


def test_hourly_traffic_counts_each_well_formed_line_once(spark, inputs):
    status_codes = [399, 400, 499, 500, 599, 600]
    add_access_log_lines(
        inputs,
        [line(f"c{code % 2}", rest=f'{code} 10 "-" "-"') for code in status_codes]
        + ["x"],
    )
    max_bytes_line = line(request="junk", rest=f'200 {"9" * 18} "-" "-"')
    inputs.add(
        "log_lines",
        [
            (
                50 + n,
                at(60, seconds=-n),
                "nginx",
                None,
                access.ACCESS_LOG_PATH,
                max_bytes_line,
            )
            for n in range(11)
        ],
    )
    assert rows(jobs.access_traffic_hourly(spark, inputs.dir)) == [
        (None, at(0), 10, 0, 0, 0.0, None, 1),
        (None, at(60), 1, 0, 0, 0.0, 10**18 - 1, 1),
        ("web-1", at(0), 6, 2, 2, 2 / 6, 60, 2),
    ]


def test_each_request_is_counted_once_under_host_role_or_null(spark, inputs):
    tags = {"Environment": "prod", "Role": "web"}
    instances = [
        ("a", "actual", tags),
        ("b", "actual", tags),
        ("c", "expected", tags),
        ("d", "actual", {"Role": "Web"}),
    ]
    columns = ["resource_id", "side", "tags"]
    inputs.add(
        "cloud_resources",
        [dict(zip(columns, instance), kind="instance") for instance in instances * 2],
    )
    responses = enumerate(
        [
            ("a", 500),
            ("a", 200),
            ("b", 599),
            ("b", 600),
            ("c", 500),
            (None, 499),
            ("d", 200),
        ]
    )
    lines = [
        (n, at(), "nginx", host, access.ACCESS_LOG_PATH, line(rest=f'{code} 5 "-" "-"'))
        for n, (host, code) in responses
    ]
    assert rows(jobs.role_error_rates(spark, inputs.add("log_lines", lines * 2))) == [
        (at().date(), None, None, 1, 2, 1, 0.5),
        (at().date(), None, "Web", 1, 1, 0, 0.0),
        (at().date(), "prod", "web", 2, 4, 2, 0.5),
    ]
