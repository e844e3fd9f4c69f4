"""Gold rankings, profiles and audit rules on the golden fixture, against hand-worked answers."""

from decimal import Decimal

from golden import golden_raw

from viaduct.travel import audit, rankings
from viaduct.travel.model import ALL
from viaduct.travel.silver import Silver, quarantine


def _silver(spark):
    q = quarantine(golden_raw(spark))
    return Silver(*(q.accepted(s) for s in ALL))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_net_total_and_duration(spark):
    s = _silver(spark)
    got = sorted(rows(s.trips.select("trip_id", "total_cost", "duration_days")))
    assert got == [("001", Decimal("3100.50"), 4), ("002", Decimal("200.00"), 0), ("003", Decimal("-50.00"), 3),
                   ("004", Decimal("6000.00"), 30), ("005", None, 180)]


def test_gold_rankings(spark):
    s = _silver(spark)
    assert rows(rankings.top_agencies_by_cost(s.trips)) == [
        (1, "Educação", Decimal("5950.00")), (2, "Saúde", Decimal("3300.50")), (3, "Defesa", None)]
    assert rows(rankings.top_destinations_by_avg_cost(s.trips, s.legs)) == [
        (1, "Óbidos/Pará", Decimal("6000.000000")), (2, "Paris/", Decimal("3100.500000")),
        (3, "Recife/Pernambuco", Decimal("3100.250000"))]
    assert rows(rankings.longest_trip(s.trips, s.legs)) == [("004", "Duda", "Recife/Pernambuco", 30, Decimal("6000.00"))]
    assert rows(rankings.avg_payment_by_type(s.payments)) == [
        (1, "DIÁRIAS", Decimal("2066.666667")), (2, "PASSAGEM", Decimal("2000.500000")), (3, "RESTITUIÇÃO", Decimal("50.000000"))]
    assert rows(rankings.legs_by_transport(s.legs)) == [(1, "Aéreo", 4), (2, "Rodoviário", 2), (3, "Fluvial", 1)]
    assert rows(rankings.top_destination_states(s.legs)) == [(1, "Pernambuco", 4), (2, "Pará", 2), (3, "", 1)]
    assert rows(rankings.top_agencies_by_payment(s.payments, s.trips)) == [
        (1, "Educação", Decimal("5050.00")), (2, "Saúde", Decimal("3200.50")), (3, "Defesa", None)]


def test_per_trip_destination_variant(spark):
    s = _silver(spark)
    got = rows(rankings.top_destinations_by_avg_cost_per_trip(s.trips, s.legs))
    # Recife: trips 001 (3100.50), 002 (200.00), 004 (6000.00), each once.
    assert (3, "Recife/Pernambuco", Decimal("3100.166667")) in got


def test_profiles_and_rules(spark):
    s = _silver(spark)
    assert rows(audit.profile_status(s.trips)) == [(1, "Realizada", 4), (2, "Não realizada", 1)]
    assert rows(audit.profile_redactions(s.trips)) == [(1, "Informações protegidas por sigilo", 1)]
    assert rows(audit.profile_bad_dates(golden_raw(spark).trips)) == []
    fired = {r.rule: r.n for r in audit.audit_trip_quality(s.trips).collect()}
    fired.update({r.rule: r.n for r in audit.audit_raw_formats(golden_raw(spark).trips).collect()})
    fired.update({r.rule: r.n for r in audit.audit_child_quality(s).collect()})
    assert len(fired) == 27
    assert {k for k, v in fired.items() if v} == {"R04", "R05", "R10", "R11", "R21", "R27"}
    assert all(v == 1 for k, v in fired.items() if v)


def test_quarantine_accepts_everything_and_numbers_tickets(spark):
    q = quarantine(golden_raw(spark))
    counts = {(r.table_name, r.reason): r.rows for r in q.counts().collect()}
    assert counts[("raw_trips", "accepted")] == 5 and counts[("raw_legs", "accepted")] == 7
    assert sum(v for (t, r), v in counts.items() if r == "rejected") == 0
    ids = sorted(r.ticket_id for r in q.accepted(ALL[1]).collect())
    assert ids == [1, 2, 3]
