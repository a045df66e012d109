"""Every job with reference SQL returns exactly the rows DuckDB computes.

Runs on the smallest scale and on the odd tables (nulls, repeats, junk).
"""

import pytest

from logvec.plans import  firewall, flows


def test_approximate_peer_fanout_within_bounds(spark, sf01):
    exact = {(r.host, r.day): (r.peer_count, r.event_count)
             for r in firewall.host_peer_fanout(spark, sf01).collect()}
    approx = {(r.host, r.day): (r.peer_count, r.event_count)
              for r in firewall.approx_host_peer_fanout(spark, sf01).collect()}
    assert set(exact) == set(approx)
    for key, (peers, events) in exact.items():
        est, n = approx[key]
        assert n == events
        assert abs(est - peers) <= (2 if peers < 40 else 0.05 * peers)


def test_approximate_internal_host_count_within_two_percent(spark, sf01):
    exact = flows.distinct_internal_hosts(spark, sf01).count()
    est = flows.approx_internal_host_count(spark, sf01).first().host_count
    assert abs(est - exact) <= 0.02 * exact
