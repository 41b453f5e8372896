from opsloom.plans.cloud import jobs
from opsloom.sources.tables import Table
from tests.support import at, rows


def make_resource(resource_id, kind="instance", side="actual", **columns):
    return {"resource_id": resource_id, "kind": kind, "side": side, **columns}


def add(inputs, resources):
    """Add each resource twice, since resource listings can contain duplicates."""
    return inputs.add("cloud_resources", resources * 2)


def test_inventory_groups_running_managed_instances_by_role(spark, inputs, out):
    def make_host(name, state="running", **tags):
        return make_resource(
            name, region="eu-central-1", state=state, tags={"Ansible": "true", **tags}
        )

    managed_hosts = [
        make_host("a", Role="web"),
        make_host("b", Role="web"),
        make_host("c", Role="Web"),
        make_host("d", Role=""),
        make_host("e"),
    ]
    add(
        inputs,
        [
            *managed_hosts,
            make_host("f", Ansible="True"),
            make_host("g", "stopped"),
            make_resource("h"),
        ],
    )
    inventory_df = jobs.inventory_role_groups(spark, inputs.dir, output_dir=out)
    assert rows(inventory_df, "resource_id", "group_name", "group_size") == [
        ("a", "role_web", 2),
        ("b", "role_web", 2),
        ("c", "role_Web", 1),
        ("d", "ungrouped", 2),
        ("e", "ungrouped", 2),
    ]
    assert (
        rows(Table(spark, f"{out}/inventory").read(), "tags.Ansible") == [("true",)] * 5
    )


def test_drift_is_reported_per_property_resource_and_stack(spark, inputs, out):
    def make_expected_resource(resource_id, stack_name, **columns):
        return make_resource(
            resource_id, side="expected", stack_name=stack_name, **columns
        )

    resources = [
        make_expected_resource("same", "calm", tags={"a": "1", "b": None}),
        make_resource(
            "same",
            stack_name="calm",
            tags={"a": "1"},
            settings={},
            state="not compared",
        ),
        make_expected_resource("edited", "busy", name="n", tags={"Name": "old"}),
        make_resource(
            "edited", stack_name="busy", name="n", tags={"Name": "new"}, cidr=""
        ),
        make_expected_resource("user", "busy"),
        make_resource(
            "user",
            stack_name="busy",
            depends_on=["edited", "moved", None, "nowhere", "user"],
        ),
        make_expected_resource("moved", "busy"),
        make_resource("moved", stack_name="other"),
        make_resource("loose", depends_on=["user"]),
    ]
    add(inputs, resources)

    assert rows(jobs.stack_drift_report(spark, inputs.dir, output_dir=out)) == [
        ("busy", "edited", "MODIFIED", 2, "DRIFTED"),
        ("busy", "moved", "DELETED", None, "DRIFTED"),
        ("busy", "user", "IN_SYNC", 0, "DRIFTED"),
        ("calm", "same", "IN_SYNC", 0, "IN_SYNC"),
        ("other", "moved", "ADDED", None, "DRIFTED"),
    ]
    assert rows(Table(spark, f"{out}/properties").read()) == [
        ("edited", "cidr", "busy", None, ""),
        ("edited", "tags.Name", "busy", "old", "new"),
    ]
    assert rows(jobs.drift_impact(spark, inputs.dir)) == [
        ("edited", 0, "edited"),
        ("loose", 2, "edited"),
        ("moved", 0, "moved"),
        ("user", 1, "edited"),
    ]


def test_resource_tags_override_defaults_per_key(spark, inputs):
    add(
        inputs,
        [
            make_resource(
                "a",
                side="expected",
                name="n",
                tags={"Name": None, "ManagedBy": "", "project": "p"},
            )
        ],
    )
    assert rows(jobs.resource_effective_tags(spark, inputs.dir)) == [
        ("a", "ManagedBy", "", "own"),
        ("a", "Name", "n", "default"),
        ("a", "project", "p", "own"),
    ]


def test_selects_latest_matching_image_and_breaks_ties_by_lowest_id(spark, inputs):
    def make_image(
        image_id, minute, name="al2023-ami--kernel-6-x86_64", owner="amazon"
    ):
        return make_resource(
            image_id,
            "image",
            name=name,
            created_at=at(minute),
            settings={"owner": owner, "virtualization": "hvm"},
        )

    add(
        inputs,
        [
            make_image("a", 0),
            make_image("c", 1),
            make_image("b", 1),
            make_image("d", 2, owner="Amazon"),
            make_image("e", 2, "al2023-ami-1-kernel-6-x86-64"),
        ],
    )
    assert rows(
        jobs.newest_machine_image(spark, inputs.dir), "region", "resource_id"
    ) == [(None, "b")]


def test_service_selects_pods_matching_namespace_and_all_selector_labels(spark, inputs):
    def make_pod(name, namespace="shop", **tags):
        return make_resource(name, "pod", settings={"namespace": namespace}, tags=tags)

    def make_service(name, selector, namespace="shop"):
        return make_resource(
            name, "service", settings={"namespace": namespace}, selector=selector
        )

    add(
        inputs,
        [
            make_pod("p1", app="a", tier="web"),
            make_pod("p2", app="a"),
            make_pod("p3", tier="web", app=None),
            make_pod("p4", None, app="a"),
        ],
    )
    selectors = {
        "both": {"tier": "web", "app": "a"},
        "one": {"app": "a"},
        "empty": {},
        "none": None,
        "null": {"tier": "web", "app": None},
    }
    add(
        inputs,
        [
            *(make_service(*entry) for entry in selectors.items()),
            make_service("nowhere", {"app": "a"}, None),
        ],
    )
    assert rows(
        jobs.service_pod_selection(spark, inputs.dir), "service_id", "pod_id"
    ) == [
        ("both", "p1"),
        ("empty", None),
        ("none", None),
        ("nowhere", None),
        ("null", None),
        ("one", "p1"),
        ("one", "p2"),
    ]


def test_unaligned_subnet_range_starts_at_declared_address(spark, inputs):
    cidrs = {
        "a": "0.0.0.32/26",
        "b": "0.0.0.95/31",
        "c": "0.0.0.96/32",
        "adjacent": "0.0.0.97/32",
        "bad": "0.0.0.0/33",
    }
    add(
        inputs,
        [make_resource(name, "subnet", cidr=cidr) for name, cidr in cidrs.items()],
    )
    add(
        inputs,
        [
            make_resource(cidr, "vpc", cidr=cidr)
            for cidr in ("0.0.0.0/14", "0.0.0.8/24", "0.0.0.0/29", "0.0.0.0/7")
        ],
    )

    assert rows(jobs.subnet_overlaps(spark, inputs.dir)) == [
        ("a", "b", 95, 1),
        ("b", "c", 96, 1),
    ]
    assert rows(jobs.subnet_conflict_groups(spark, inputs.dir)) == [
        (name, "a", 3, 32, 96) for name in "abc"
    ]
    blocks = rows(jobs.subnet_free_blocks(spark, inputs.dir))
    assert len(set(blocks)) == len(blocks) == 2**14
    assert {
        cidr: subnet_count for _, cidr, subnet_count, is_free in blocks if not is_free
    } == {
        "0.0.0.32/28": 1,
        "0.0.0.48/28": 1,
        "0.0.0.64/28": 1,
        "0.0.0.80/28": 2,
        "0.0.0.96/28": 3,
    }


def test_host_page_escapes_html_in_host_name(spark, inputs):
    add(
        inputs,
        [
            make_resource(
                "a",
                name="<b>&",
                state="running",
                tags={"Ansible": "true", "Role": "webserver"},
            )
        ],
    )
    [(_, page)] = rows(jobs.inventory_host_pages(spark, inputs.dir))
    assert "Served by &lt;b&gt;&amp; (a)" in page


def test_creation_waves_follow_longest_dependency_chain_and_cycles_block_dependents(
    spark, inputs
):
    resolvable_deps = {
        "net": None,
        "sub": ["net", "net", None, "real"],
        "vm": ["net", "sub"],
    }
    unresolvable_deps = {
        "a": ["b", "net"],
        "b": ["a", "between"],
        "between": ["self"],
        "self": ["self"],
        "user": ["a"],
    }
    expected_resources = [
        make_resource(name, side="expected", depends_on=deps)
        for name, deps in (resolvable_deps | unresolvable_deps).items()
    ]
    creation_order_df = jobs.stack_creation_order(
        spark,
        add(inputs, [*expected_resources, make_resource("real", depends_on=["vm"])]),
    )
    assert rows(creation_order_df, "status", "wave", "resource_id") == [
        *(("blocked", None, name) for name in ("between", "user")),
        *(("cyclic", None, name) for name in ("a", "b", "self")),
        *(("ready", wave, name) for wave, name in enumerate(resolvable_deps, 1)),
    ]
