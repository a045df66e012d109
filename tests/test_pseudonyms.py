"""Flow files with pseudonyms: same values as the events, names that last and tell nothing."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from logvec.plans import firewall, pseudonyms
from logvec.sources.flows import flow_csv_scan
from logvec.specs import FLOW_COLUMNS
from tests.compare import assert_same, duck


@pytest.mark.parametrize("table", ["sf001", "odd"])
def test_files_hold_the_events_under_lasting_names(spark, request, scratch, table):
    data = request.getfixturevalue(table)
    out, private = f"{scratch}/files", f"{scratch}/private"
    records = pseudonyms.pseudonymised_flow_files(spark, data, out, private)
    plain = [c for c in records.columns if c not in ("source_ip", "dest_ip")]
    assert_same(records, duck(data), pseudonyms.FLOW_RECORDS_SQL, plain)

    rows = records.collect()
    lines = pseudonyms.read_flow_files(spark, out)
    back = flow_csv_scan(lines, carry=("file_name",)).collect()
    assert (Counter((f"v6/flows_v6_{r.day:%m-%d}.log", *[r[c] for c in FLOW_COLUMNS]) for r in rows)
            == Counter((r.file_name, *[r[c] for c in FLOW_COLUMNS]) for r in back))

    events = {r.line_id: r for r in firewall.traffic_events(spark, data).collect()}
    pairs = {pair for r in rows for pair in ((events[r.line_id].source_address, r.source_ip),
                                             (events[r.line_id].destination_address, r.dest_ip))}
    assert len(pairs) == len({a for a, _ in pairs}) == len({n for _, n in pairs})
    for address, name in pairs - {(None, None)}:
        assert name.startswith("lan_ip_" if address.startswith("10.20.") else "wan_") and address not in name
    untimed = spark.read.parquet(f"{private}/untimed")
    assert untimed.count() + len(rows) == len(events)

    again = pseudonyms.pseudonymised_flow_files(spark, data, f"{scratch}/more", private)
    columns = ["line_id", "source_ip", "dest_ip"]
    assert Counter(again.select(*columns).collect()) == Counter(records.select(*columns).collect())
    assert spark.read.parquet(f"{private}/names").groupBy("address").count().where(F.col("count") > 1).isEmpty()
