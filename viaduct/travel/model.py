"""The official-travel spending model: four raw exports and their silver forms.

Trips are the parent; tickets, payments and legs point to a trip by
``trip_id``. Columns are listed in the positional order of the source files.
Each entry is (name, maximum width in characters, silver conversion); the
widths are the declared column sizes of the published data model.
"""

from __future__ import annotations

from viaduct.spec import CLEAN, COPY, DATE, DECIMAL, DROP, INT, ColumnSpec, TableSpec


def _cols(*entries: tuple[str, int, str]) -> tuple[ColumnSpec, ...]:
    return tuple(ColumnSpec(n, w, k) for n, w, k in entries)


# Trips (one row per trip): 22 raw columns, all carried; silver appends
# total_cost and duration_days.
TRIPS = TableSpec(
    raw_name="raw_trips",
    silver_name="silver_trips",
    entity="trips",
    member="Viagem",
    columns=_cols(
        ("trip_id", 20, COPY),
        ("proposal_no", 20, COPY),
        ("status", 50, COPY),
        ("urgent", 5, COPY),
        ("justification", 1000, COPY),
        ("agency_code", 20, COPY),
        ("agency", 255, COPY),
        ("requester_code", 20, COPY),
        ("requester", 255, COPY),
        ("tax_id", 15, COPY),
        ("traveler", 255, COPY),
        ("job_title", 255, COPY),
        ("duty", 255, COPY),
        ("duty_desc", 255, COPY),
        ("start_date", 10, DATE),
        ("end_date", 10, DATE),
        ("destinations", 4000, COPY),
        ("purpose", 4000, COPY),
        ("per_diem", 15, DECIMAL),
        ("fares", 15, DECIMAL),
        ("refund", 15, DECIMAL),
        ("other_costs", 15, DECIMAL),
    ),
    primary_key="trip_id",
    not_null=("agency",),
    non_negative=("per_diem",),
    derived=("total_cost", "duration_days"),
)

# Tickets (zero or more per trip): outbound places cleaned, return route,
# proposal and issue time dropped; silver prepends a generated ticket_id.
TICKETS = TableSpec(
    raw_name="raw_tickets",
    silver_name="silver_tickets",
    entity="tickets",
    member="Passagem",
    columns=_cols(
        ("trip_id", 20, COPY),
        ("proposal_no", 20, DROP),
        ("transport", 50, COPY),
        ("out_from_country", 60, CLEAN),
        ("out_from_state", 40, CLEAN),
        ("out_from_city", 80, CLEAN),
        ("out_to_country", 60, CLEAN),
        ("out_to_state", 40, CLEAN),
        ("out_to_city", 80, CLEAN),
        ("back_from_country", 60, DROP),
        ("back_from_state", 40, DROP),
        ("back_from_city", 80, DROP),
        ("back_to_country", 60, DROP),
        ("back_to_state", 40, DROP),
        ("back_to_city", 80, DROP),
        ("fare", 15, DECIMAL),
        ("service_fee", 15, DECIMAL),
        ("issue_date", 10, DATE),
        ("issue_time", 10, DROP),
    ),
    id_column="ticket_id",
    id_generated=True,
    parent_key="trip_id",
    not_null=("trip_id",),
    non_negative=("fare", "service_fee"),
)

# Payments (zero or more per trip): payer, unit and type cleaned; silver
# prepends payment_id, which is always NULL.
PAYMENTS = TableSpec(
    raw_name="raw_payments",
    silver_name="silver_payments",
    entity="payments",
    member="Pagamento",
    columns=_cols(
        ("trip_id", 20, COPY),
        ("proposal_no", 20, COPY),
        ("agency_code", 20, DROP),
        ("agency", 255, DROP),
        ("payer_code", 20, DROP),
        ("payer", 255, CLEAN),
        ("payer_unit_code", 20, DROP),
        ("payer_unit", 255, CLEAN),
        ("payment_type", 50, CLEAN),
        ("amount", 15, DECIMAL),
    ),
    id_column="payment_id",
    parent_key="trip_id",
    not_null=("payment_type",),
    non_negative=("amount",),
)

# Legs (one row per leg of a trip): place text copied uncleaned, countries and
# mission dropped; silver prepends leg_id, which is always NULL. The day count
# check and the (trip_id, leg_no) uniqueness are documented, not enforced.
LEGS = TableSpec(
    raw_name="raw_legs",
    silver_name="silver_legs",
    entity="legs",
    member="Trecho",
    columns=_cols(
        ("trip_id", 20, COPY),
        ("proposal_no", 20, DROP),
        ("leg_no", 2, INT),
        ("from_date", 10, DATE),
        ("from_country", 60, DROP),
        ("from_state", 40, COPY),
        ("from_city", 80, COPY),
        ("to_date", 10, DATE),
        ("to_country", 60, DROP),
        ("to_state", 40, COPY),
        ("to_city", 80, COPY),
        ("transport", 50, COPY),
        ("per_diem_days", 15, DECIMAL),
        ("mission", 3, DROP),
    ),
    id_column="leg_id",
    parent_key="trip_id",
    not_null=("leg_no",),
    documented_non_negative=("per_diem_days",),
    documented_unique=("trip_id", "leg_no"),
)

SPECS = {"trips": TRIPS, "tickets": TICKETS, "payments": PAYMENTS, "legs": LEGS}
CHILDREN = (TICKETS, PAYMENTS, LEGS)
ALL = (TRIPS, TICKETS, PAYMENTS, LEGS)

# Status of a trip that took place.
COMPLETED = "Realizada"
# Redaction marker the export writes in place of a confidential traveler name.
REDACTION_MARKER = "Informações protegidas por sigilo"
# Substrings that identify redacted traveler names in any wording.
REDACTION_TERMS = ("sigilo", "protegid")


def member_name(spec: TableSpec, year: int | str) -> str:
    """Archive member of a table, e.g. '2025_Viagem.csv'."""
    return f"{year}_{spec.member}.csv"
