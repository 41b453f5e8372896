from opsloom.sources.daily import DailyPartitionedTable
from opsloom.sources.files import Folder
from opsloom.sources.tables import read_output
from tests.support import at, crashing, create_df, rows

SCHEMA = "ts timestamp, value int"
FIRST = "2024-03-20"
SECOND = "2024-03-21"
THIRD = "2024-03-22"


def test_daily_partitions_are_overwritten_emptied_and_dropped_independently(spark, out):
    table = DailyPartitionedTable(spark, out)
    table.create(SCHEMA)
    initial_df = create_df(spark, SCHEMA, [(at(days=n), n) for n in range(3)])
    table.replace_days(initial_df, {FIRST: "a", SECOND: "b", THIRD: "c"})
    replace_args = create_df(spark, SCHEMA, [(at(days=1), 9)]), {
        SECOND: "d",
        THIRD: "e",
    }
    with crashing(Folder, "publish_text"):
        table.replace_days(*replace_args)
    assert rows(read_output(spark, out, compact=True), "value") == [(0,), (1,), (2,)]

    table.replace_days(*replace_args)
    assert rows(table.read(), "value") == [(0,), (9,)]
    assert rows(table.read_days([SECOND, THIRD]), "value") == [(9,)]
    assert table.outdated({FIRST: "a", SECOND: "b"}) == {SECOND: "b"}

    table.keep_days([SECOND])
    assert (rows(table.read(), "value"), table.notes()) == ([(9,)], {SECOND: "d"})
