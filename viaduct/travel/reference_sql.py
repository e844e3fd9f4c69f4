"""Reference SQL (DuckDB dialect) for the travel queries, used to test them.

Each constant states what one query returns, over views named ``raw_trips``,
``raw_tickets``, ``raw_payments`` and ``raw_legs``. The accepted-silver logic
is written once as SQL fragments and shared, independently of the Spark code:
the same rules, expressed in another engine, must give the same rows.
"""

from __future__ import annotations


# Scalar fragments -----------------------------------------------------------

def _fold(x: str) -> str:
    return f"lower(strip_accents({x}))"


def _trim(x: str) -> str:
    return f"trim({x}, ' ')"


def _blank(x: str) -> str:
    return f"(coalesce({_trim(x)}, '') = '')"


def _clean(x: str) -> str:
    return f"nullif({_trim(x)}, '')"


def _money(x: str) -> str:
    n = f"replace(replace({_trim(x)}, '.', ''), ',', '.')"
    shaped = f"(regexp_full_match({n}, '-?[0-9]*[.]?[0-9]*') AND regexp_matches({n}, '[0-9]'))"
    r = f"round(TRY_CAST({n} AS DECIMAL(38,10)), 2)"
    return f"(CASE WHEN {shaped} AND abs({r}) < 100000000 THEN CAST({r} AS DECIMAL(10,2)) END)"


def _date(x: str) -> str:
    t = _trim(x)
    padded = f"lpad(split_part({t}, '/', 1), 2, '0') || '/' || lpad(split_part({t}, '/', 2), 2, '0') || '/' || split_part({t}, '/', 3)"
    ok = f"(regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') AND split_part({t}, '/', 3) <> '0000')"
    return f"(CASE WHEN {ok} THEN CAST(try_strptime({padded}, '%d/%m/%Y') AS DATE) END)"


def _int(x: str) -> str:
    t = _trim(x)
    return f"(CASE WHEN regexp_full_match({t}, '-?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END)"


def _bad(raw: str, value: str) -> str:
    return f"(NOT {_blank(raw)} AND {value} IS NULL)"


def _long(x: str, width: int) -> str:
    return f"coalesce(length({x}) > {width}, false)"


def _neg(x: str) -> str:
    return f"coalesce({x} < 0, false)"


def _label(city: str, state: str) -> str:
    return f"({city} || '/' || {state})"


def _mean(sum_expr: str, n_expr: str, scale: int = 6) -> str:
    """Exact sum / n rounded half away from zero, as DECIMAL(14,6), via integer cents."""
    cents = f"CAST(({sum_expr}) * 100 AS HUGEINT)"
    n = f"CAST({n_expr} AS HUGEINT)"
    q = f"((abs({cents}) * {10 ** (scale - 2)} * 2 + {n}) // (2 * {n}))"
    units = f"(sign({cents}) * {q})"
    return f"(CASE WHEN {n} > 0 THEN CAST(CAST({units} AS DECIMAL(30,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(14,6)) END)"


_P = ["per_diem", "fares", "refund", "other_costs"]
_TRIP_TEXT = [
    ("trip_id", 20), ("proposal_no", 20), ("status", 50), ("urgent", 5), ("justification", 1000),
    ("agency_code", 20), ("agency", 255), ("requester_code", 20), ("requester", 255), ("tax_id", 15),
    ("traveler", 255), ("job_title", 255), ("duty", 255), ("duty_desc", 255),
    ("destinations", 4000), ("purpose", 4000),
]
_TICKET_CLEAN = [("out_from_country", 60), ("out_from_state", 40), ("out_from_city", 80),
                 ("out_to_country", 60), ("out_to_state", 40), ("out_to_city", 80)]
_LEG_COPY = [("from_state", 40), ("from_city", 80), ("to_state", 40), ("to_city", 80), ("transport", 50)]


def _or(parts: list[str]) -> str:
    return "(" + " OR ".join(parts) + ")"


# Silver projections of every raw row ------------------------------------------

_TRIPS_PROJ = f"""
trips_p AS (
  SELECT *,
    {_money('per_diem')} AS s_per_diem, {_money('fares')} AS s_fares,
    {_money('refund')} AS s_refund, {_money('other_costs')} AS s_other_costs,
    {_date('start_date')} AS s_start_date, {_date('end_date')} AS s_end_date
  FROM raw_trips
),
trips_q AS (
  SELECT *,
    TRY_CAST(s_per_diem + s_fares + s_other_costs - s_refund AS DECIMAL(10,2)) AS s_total_cost,
    CAST(date_diff('day', s_start_date, s_end_date) AS INTEGER) AS s_duration_days
  FROM trips_p
)"""

_TRIP_SILVER_COLS = ", ".join(
    [c for c, _ in _TRIP_TEXT[:14]]
    + ["s_start_date AS start_date", "s_end_date AS end_date", "destinations", "purpose"]
    + [f"s_{p} AS {p}" for p in ["per_diem", "fares", "refund", "other_costs"]]
    + ["s_total_cost AS total_cost", "s_duration_days AS duration_days"]
)

_TICKETS_PROJ = f"""
tickets_p AS (
  SELECT *,
    {', '.join(f'{_clean(c)} AS s_{c}' for c, _ in _TICKET_CLEAN)},
    {_money('fare')} AS s_fare, {_money('service_fee')} AS s_service_fee, {_date('issue_date')} AS s_issue_date
  FROM raw_tickets
)"""

_PAYMENTS_PROJ = f"""
payments_p AS (
  SELECT *, {_clean('payer')} AS s_payer, {_clean('payer_unit')} AS s_payer_unit,
    {_clean('payment_type')} AS s_payment_type, {_money('amount')} AS s_amount
  FROM raw_payments
)"""

_LEGS_PROJ = f"""
legs_p AS (
  SELECT *, {_int('leg_no')} AS s_leg_no, {_date('from_date')} AS s_from_date, {_date('to_date')} AS s_to_date,
    {_money('per_diem_days')} AS s_per_diem_days
  FROM raw_legs
)"""

# Quarantine flags and accepted rows --------------------------------------------

_TRIP_TYPE = _or(
    [_bad(p, f"s_{p}") for p in _P]
    + [_bad(d, f"s_{d}") for d in ("start_date", "end_date")]
    + ["(s_per_diem IS NOT NULL AND s_fares IS NOT NULL AND s_other_costs IS NOT NULL AND s_refund IS NOT NULL AND s_total_cost IS NULL)"]
)
_TRIP_WIDTH = _or([_long(c, w) for c, w in _TRIP_TEXT])

_FLAGS = f"""
dup_ids AS (SELECT trip_id FROM raw_trips WHERE trip_id IS NOT NULL GROUP BY trip_id HAVING count(*) > 1),
trips_f AS (
  SELECT *, {_TRIP_TYPE} AS r_type, {_TRIP_WIDTH} AS r_width, (agency IS NULL) AS r_not_null,
    {_neg('s_per_diem')} AS r_check,
    (trip_id IS NULL OR trip_id IN (SELECT trip_id FROM dup_ids)) AS r_key
  FROM trips_q
),
trips_a AS (SELECT * FROM trips_f WHERE NOT (r_type OR r_width OR r_not_null OR r_check OR r_key)),
tickets_f AS (
  SELECT *,
    {_or([_bad(c, f's_{c}') for c in ('fare', 'service_fee', 'issue_date')])} AS r_type,
    {_or([_long('trip_id', 20), _long('transport', 50)] + [_long(f's_{c}', w) for c, w in _TICKET_CLEAN])} AS r_width,
    (trip_id IS NULL) AS r_not_null,
    ({_neg('s_fare')} OR {_neg('s_service_fee')}) AS r_check,
    (trip_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM trips_a a WHERE a.trip_id = tickets_p.trip_id)) AS r_parent
  FROM tickets_p
),
payments_f AS (
  SELECT *,
    {_bad('amount', 's_amount')} AS r_type,
    {_or([_long('trip_id', 20), _long('proposal_no', 20), _long('s_payer', 255), _long('s_payer_unit', 255), _long('s_payment_type', 50)])} AS r_width,
    (s_payment_type IS NULL) AS r_not_null,
    {_neg('s_amount')} AS r_check,
    (trip_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM trips_a a WHERE a.trip_id = payments_p.trip_id)) AS r_parent
  FROM payments_p
),
legs_f AS (
  SELECT *,
    {_or([_bad(c, f's_{c}') for c in ('leg_no', 'from_date', 'to_date', 'per_diem_days')])} AS r_type,
    {_or([_long('trip_id', 20)] + [_long(c, w) for c, w in _LEG_COPY])} AS r_width,
    (s_leg_no IS NULL) AS r_not_null,
    (trip_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM trips_a a WHERE a.trip_id = legs_p.trip_id)) AS r_parent
  FROM legs_p
),
acc_trips AS (SELECT {_TRIP_SILVER_COLS} FROM trips_a),
acc_tickets AS (
  SELECT trip_id, transport, {', '.join(f's_{c} AS {c}' for c, _ in _TICKET_CLEAN)},
    s_fare AS fare, s_service_fee AS service_fee, s_issue_date AS issue_date
  FROM tickets_f WHERE NOT (r_type OR r_width OR r_not_null OR r_check OR r_parent)
),
acc_payments AS (
  SELECT CAST(NULL AS INTEGER) AS payment_id, trip_id, proposal_no, s_payer AS payer, s_payer_unit AS payer_unit,
    s_payment_type AS payment_type, s_amount AS amount
  FROM payments_f WHERE NOT (r_type OR r_width OR r_not_null OR r_check OR r_parent)
),
acc_legs AS (
  SELECT CAST(NULL AS INTEGER) AS leg_id, trip_id, s_leg_no AS leg_no, s_from_date AS from_date, from_state, from_city,
    s_to_date AS to_date, to_state, to_city, transport, s_per_diem_days AS per_diem_days
  FROM legs_f WHERE NOT (r_type OR r_width OR r_not_null OR r_parent)
)"""

ACCEPTED_PREFIX = "WITH " + ",".join([_TRIPS_PROJ, _TICKETS_PROJ, _PAYMENTS_PROJ, _LEGS_PROJ, _FLAGS])


def _with(body: str) -> str:
    return ACCEPTED_PREFIX + "\n" + body


def _ranked(inner: str, order: str, k: int | None = None) -> str:
    limit = f" LIMIT {k}" if k else ""
    return f"SELECT CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS rank, * FROM ({inner}) g ORDER BY {order}{limit}"


# Silver projections ----------------------------------------------------------------

SILVER_TRIPS = "WITH " + _TRIPS_PROJ + f"\nSELECT {_TRIP_SILVER_COLS} FROM trips_q"

SILVER_PAYMENTS = "WITH " + _PAYMENTS_PROJ + """
SELECT CAST(NULL AS INTEGER) AS payment_id, trip_id, proposal_no, s_payer AS payer, s_payer_unit AS payer_unit,
  s_payment_type AS payment_type, s_amount AS amount FROM payments_p"""

SILVER_LEGS = "WITH " + _LEGS_PROJ + """
SELECT CAST(NULL AS INTEGER) AS leg_id, trip_id, s_leg_no AS leg_no, s_from_date AS from_date, from_state, from_city,
  s_to_date AS to_date, to_state, to_city, transport, s_per_diem_days AS per_diem_days FROM legs_p"""


def _reason_rows(table: str, cte: str, reasons: list[str]) -> str:
    parts = [f"SELECT '{table}' AS table_name, '{r}' AS reason, CAST(count_if(r_{r}) AS BIGINT) AS rows FROM {cte}" for r in reasons]
    any_r = " OR ".join(f"r_{r}" for r in reasons)
    parts.append(f"SELECT '{table}', 'accepted', CAST(count_if(NOT ({any_r})) AS BIGINT) FROM {cte}")
    parts.append(f"SELECT '{table}', 'rejected', CAST(count_if({any_r}) AS BIGINT) FROM {cte}")
    return " UNION ALL ".join(parts)


QUARANTINE_COUNTS = _with(" UNION ALL ".join([
    _reason_rows("raw_trips", "trips_f", ["type", "width", "not_null", "check", "key"]),
    _reason_rows("raw_tickets", "tickets_f", ["type", "width", "not_null", "check", "parent"]),
    _reason_rows("raw_payments", "payments_f", ["type", "width", "not_null", "check", "parent"]),
    _reason_rows("raw_legs", "legs_f", ["type", "width", "not_null", "parent"]),
]))

# Gold rankings and variants -------------------------------------------------------

TOP_AGENCIES_BY_COST = _with(_ranked(
    f"SELECT min(agency) AS agency, CAST(sum(total_cost) AS DECIMAL(20,2)) AS total_cost FROM acc_trips GROUP BY {_fold('agency')}",
    "total_cost DESC NULLS LAST, agency ASC NULLS LAST", 5))

_DEST_GROUP = f"GROUP BY {_fold('to_city')}, {_fold('to_state')}"

TOP_DESTINATIONS_BY_AVG_COST = _with(_ranked(
    f"""SELECT {_label('min(l.to_city)', 'min(l.to_state)')} AS destination, {_mean('sum(t.total_cost)', 'count(t.total_cost)')} AS avg_cost
        FROM acc_trips t JOIN acc_legs l ON t.trip_id = l.trip_id {_DEST_GROUP.replace('to_', 'l.to_')}""",
    "avg_cost DESC NULLS LAST, destination ASC NULLS LAST", 3))

TOP_DESTINATIONS_BY_AVG_COST_PER_TRIP = _with(_ranked(
    f"""SELECT {_label('min(c)', 'min(s)')} AS destination, {_mean('sum(total_cost)', 'count(total_cost)')} AS avg_cost FROM (
          SELECT l.trip_id, {_fold('l.to_city')} AS fc, {_fold('l.to_state')} AS fs, min(l.to_city) AS c, min(l.to_state) AS s,
                 any_value(t.total_cost) AS total_cost
          FROM acc_trips t JOIN acc_legs l ON t.trip_id = l.trip_id GROUP BY l.trip_id, fc, fs) x GROUP BY fc, fs""",
    "avg_cost DESC NULLS LAST, destination ASC NULLS LAST", 3))

LONGEST_TRIP = _with(f"""
SELECT w.trip_id, w.traveler,
  (SELECT lbl FROM (SELECT {_label('to_city', 'to_state')} AS lbl FROM acc_legs l WHERE l.trip_id = w.trip_id) x
   WHERE lbl IS NOT NULL ORDER BY {_fold('lbl')} DESC, lbl DESC LIMIT 1) AS destination,
  w.duration_days, w.total_cost
FROM (SELECT * FROM acc_trips t WHERE EXISTS (SELECT 1 FROM acc_legs l WHERE l.trip_id = t.trip_id)
      ORDER BY duration_days DESC NULLS LAST, trip_id ASC LIMIT 1) w""")

AVG_PAYMENT_BY_TYPE = _with(_ranked(
    f"SELECT min(payment_type) AS payment_type, {_mean('sum(amount)', 'count(amount)')} AS avg_amount FROM acc_payments GROUP BY {_fold('payment_type')}",
    "avg_amount DESC NULLS LAST, payment_type ASC NULLS LAST"))

LEGS_BY_TRANSPORT = _with(_ranked(
    f"SELECT min(transport) AS transport, CAST(count(*) AS BIGINT) AS legs FROM acc_legs GROUP BY {_fold('transport')}",
    "legs DESC, transport ASC NULLS LAST"))

TOP_DESTINATION_STATES = _with(_ranked(
    f"SELECT min(to_state) AS to_state, CAST(count(*) AS BIGINT) AS legs FROM acc_legs GROUP BY {_fold('to_state')}",
    "legs DESC, to_state ASC NULLS LAST", 10))

TOP_AGENCIES_BY_PAYMENT = _with(_ranked(
    f"""SELECT min(t.agency) AS agency, CAST(sum(p.amount) AS DECIMAL(20,2)) AS total_paid
        FROM acc_payments p JOIN acc_trips t ON p.trip_id = t.trip_id GROUP BY {_fold('t.agency')}""",
    "total_paid DESC NULLS LAST, agency ASC NULLS LAST", 10))

TOP_PAYERS_BY_PAYMENT = _with(_ranked(
    f"SELECT min(payer) AS payer, CAST(sum(amount) AS DECIMAL(20,2)) AS total_paid FROM acc_payments GROUP BY {_fold('payer')}",
    "total_paid DESC NULLS LAST, payer ASC NULLS LAST", 10))

TOP_TRIPS_BY_COST = _with(_ranked(
    "SELECT trip_id, agency, total_cost FROM acc_trips", "total_cost DESC NULLS LAST, trip_id ASC", 10))

# Audit -------------------------------------------------------------------------------

_COUNTS8 = " UNION ALL ".join(
    [f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM {t}" for t in ("raw_trips", "raw_tickets", "raw_payments", "raw_legs")]
    + [f"SELECT 'silver_{e}', CAST(count(*) AS BIGINT) FROM acc_{e}" for e in ("trips", "tickets", "payments", "legs")]
)
AUDIT_ROW_COUNTS = _with(_COUNTS8)

_REDACTED = f"coalesce({_fold(_trim('traveler'))} = {_fold(chr(39) + 'Informações protegidas por sigilo' + chr(39))}, false)"


def _rules(src: str, rules: list[tuple[str, str]], table: str | None = None) -> str:
    tcol = f"'{table}' AS table_name, " if table else ""
    return " UNION ALL ".join(
        f"SELECT '{r}' AS rule, {tcol}CAST({expr} AS BIGINT) AS n, CAST({expr} AS BIGINT) > 0 AS alert FROM {src}" for r, expr in rules
    )


AUDIT_TRIP_QUALITY = _with(_rules("acc_trips", [
    ("R01", f"count_if({_blank('trip_id')})"),
    ("R02", "count(*) - count(DISTINCT trip_id)"),
    ("R03", "count_if(agency IS NULL)"),
    ("R04", f"count_if({_REDACTED})"),
    ("R05", f"count_if({_blank('tax_id')})"),
    ("R06", "count_if(start_date IS NULL)"),
    ("R07", "count_if(end_date IS NULL)"),
    ("R08", "count_if(coalesce(end_date < start_date, false))"),
    ("R09", f"count_if({_neg('duration_days')})"),
    ("R10", "count_if(total_cost IS NULL)"),
    ("R11", f"count_if({_neg('total_cost')})"),
    ("R12", f"count_if({_neg('per_diem')})"),
]))

def _shape_bad(c: str) -> str:
    return f"coalesce(NOT {_blank(c)} AND NOT regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}'), false)"


AUDIT_RAW_FORMATS = _rules("raw_trips", [
    ("R13", f"count_if({_blank('start_date')})"),
    ("R14", f"count_if({_blank('end_date')})"),
    ("R15", f"count_if({_shape_bad('start_date')})"),
    ("R16", f"count_if({_shape_bad('end_date')})"),
    ("R17", "count_if(coalesce(strlen(tax_id) > 15, false))"),
    ("R18", "count_if(coalesce(strlen(traveler) > 255, false))"),
    ("R19", "count_if(coalesce(strlen(justification) > 1000, false))"),
])

AUDIT_RECONCILE = _with(" UNION ALL ".join(
    f"""SELECT '{e}' AS entity, r AS raw_rows, s AS silver_rows, r - s AS diff, r <> s AS alert FROM
        (SELECT CAST(count(*) AS BIGINT) AS r FROM raw_{e}) a, (SELECT CAST(count(*) AS BIGINT) AS s FROM acc_{e}) b"""
    for e in ("trips", "tickets", "payments", "legs")))

AUDIT_ORPHANS = _with(" UNION ALL ".join(
    f"""SELECT 'silver_{e}' AS table_name, CAST(count(*) AS BIGINT) AS n, count(*) > 0 AS alert FROM acc_{e} c
        WHERE c.trip_id IS NULL OR NOT EXISTS (SELECT 1 FROM acc_trips t WHERE t.trip_id = c.trip_id)"""
    for e in ("tickets", "payments", "legs")))

AUDIT_CHILD_QUALITY = _with(" UNION ALL ".join([
    _rules("acc_payments", [("R20", "count_if(payment_type IS NULL)"), ("R21", "count_if(amount IS NULL)"),
                            ("R22", f"count_if({_neg('amount')})")], "silver_payments"),
    _rules("acc_tickets", [("R23", "count_if(trip_id IS NULL)"), ("R24", f"count_if({_neg('fare')})")], "silver_tickets"),
    _rules("acc_legs", [("R25", "count_if(leg_no IS NULL)"), ("R26", "count_if(from_date IS NULL)"),
                        ("R27", "count_if(to_date IS NULL)")], "silver_legs"),
]))

PROFILE_STATUS = _with(_ranked(
    f"SELECT min(status) AS status, CAST(count(*) AS BIGINT) AS n FROM acc_trips GROUP BY {_fold('status')}",
    "n DESC, status ASC NULLS LAST", 5))

PROFILE_REDACTIONS = _with(_ranked(
    f"""SELECT min(traveler) AS traveler, CAST(count(*) AS BIGINT) AS n FROM acc_trips
        WHERE {_fold('traveler')} LIKE '%sigilo%' OR {_fold('traveler')} LIKE '%protegid%' GROUP BY {_fold('traveler')}""",
    "n DESC, traveler ASC NULLS LAST", 10))

PROFILE_BAD_DATES = _ranked(
    f"""SELECT start_date, end_date, CAST(count(*) AS BIGINT) AS n FROM raw_trips
        WHERE {_shape_bad('start_date')} OR {_shape_bad('end_date')} GROUP BY start_date, end_date""",
    "n DESC, start_date ASC NULLS LAST, end_date ASC NULLS LAST", 5)

# Constraints --------------------------------------------------------------------------

CHECK_PRIMARY_KEY = "SELECT trip_id, CAST(count(*) AS BIGINT) AS copies FROM raw_trips GROUP BY trip_id HAVING trip_id IS NULL OR count(*) > 1"

CHECK_NOT_NULL = "WITH " + _PAYMENTS_PROJ + """
SELECT 'silver_trips' AS table_name, 'agency' AS column_name, CAST(count_if(agency IS NULL) AS BIGINT) AS violations FROM raw_trips
UNION ALL SELECT 'silver_tickets', 'trip_id', CAST(count_if(trip_id IS NULL) AS BIGINT) FROM raw_tickets
UNION ALL SELECT 'silver_payments', 'payment_type', CAST(count_if(s_payment_type IS NULL) AS BIGINT) FROM payments_p"""

CHECK_CONDITION = "WITH " + ",".join([_TRIPS_PROJ, _TICKETS_PROJ, _PAYMENTS_PROJ, _LEGS_PROJ]) + """
SELECT 'silver_trips' AS table_name, 'per_diem' AS column_name, CAST(count_if(s_per_diem < 0) AS BIGINT) AS violations, true AS enforced FROM trips_q
UNION ALL SELECT 'silver_tickets', 'fare', CAST(count_if(s_fare < 0) AS BIGINT), true FROM tickets_p
UNION ALL SELECT 'silver_tickets', 'service_fee', CAST(count_if(s_service_fee < 0) AS BIGINT), true FROM tickets_p
UNION ALL SELECT 'silver_payments', 'amount', CAST(count_if(s_amount < 0) AS BIGINT), true FROM payments_p
UNION ALL SELECT 'silver_legs', 'per_diem_days', CAST(count_if(s_per_diem_days < 0) AS BIGINT), false FROM legs_p"""

CHECK_FOREIGN_KEY = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS violations FROM {t} c
        WHERE c.trip_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_trips t WHERE t.trip_id = c.trip_id)"""
    for t in ("raw_tickets", "raw_payments", "raw_legs"))

CHECK_UNIQUE = f"""SELECT trip_id, leg_no, CAST(count(*) AS BIGINT) AS copies FROM
  (SELECT trip_id, {_int('leg_no')} AS leg_no FROM raw_legs) x
  WHERE trip_id IS NOT NULL AND leg_no IS NOT NULL GROUP BY trip_id, leg_no HAVING count(*) > 1"""

# Field-level views -----------------------------------------------------------------------

BLANK_TO_NULL = f"SELECT raw, {_clean('raw')} AS clean FROM (SELECT DISTINCT payment_type AS raw FROM raw_payments)"

_MONEY_VALUES = " UNION ".join(
    [f"SELECT {c} AS raw FROM raw_trips" for c in _P]
    + ["SELECT fare FROM raw_tickets", "SELECT service_fee FROM raw_tickets", "SELECT amount FROM raw_payments",
       "SELECT per_diem_days FROM raw_legs"])
PARSE_LOCALE_DECIMAL = f"""SELECT raw, {_money('raw')} AS value, ({_blank('raw')} OR {_money('raw')} IS NOT NULL) AS valid
  FROM ({_MONEY_VALUES})"""

_DATE_VALUES = " UNION ".join([
    "SELECT start_date AS raw FROM raw_trips", "SELECT end_date FROM raw_trips", "SELECT issue_date FROM raw_tickets",
    "SELECT from_date FROM raw_legs", "SELECT to_date FROM raw_legs"])
PARSE_DAYFIRST_DATE = f"""SELECT raw, {_date('raw')} AS value, ({_blank('raw')} OR {_date('raw')} IS NOT NULL) AS valid
  FROM ({_DATE_VALUES})"""

PARSE_INT = f"SELECT raw, {_int('raw')} AS value, {_int('raw')} IS NOT NULL AS valid FROM (SELECT DISTINCT leg_no AS raw FROM raw_legs)"

NET_TOTAL = "WITH " + _TRIPS_PROJ + "\nSELECT trip_id, s_total_cost AS total_cost FROM trips_q"
DURATION_DAYS = "WITH " + _TRIPS_PROJ + "\nSELECT trip_id, s_duration_days AS duration_days FROM trips_q"
PLACE_LABEL = f"SELECT trip_id, leg_no, {_label('to_city', 'to_state')} AS destination FROM raw_legs"
BYTE_LENGTH = """SELECT trip_id, CAST(strlen(tax_id) AS INTEGER) AS tax_id_bytes, CAST(strlen(traveler) AS INTEGER) AS traveler_bytes,
  CAST(strlen(justification) AS INTEGER) AS justification_bytes, CAST(length(justification) AS INTEGER) AS justification_chars FROM raw_trips"""

_TICKET_COLS = ["trip_id", "proposal_no", "transport", "out_from_country", "out_from_state", "out_from_city", "out_to_country",
                "out_to_state", "out_to_city", "back_from_country", "back_from_state", "back_from_city", "back_to_country",
                "back_to_state", "back_to_city", "fare", "service_fee", "issue_date", "issue_time"]
FILTER_MISSING = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count_if({c} IS NULL) AS BIGINT) AS null_rows, CAST(count_if({_blank(c)}) AS BIGINT) AS missing_rows FROM raw_tickets"
    for c in _TICKET_COLS)

FILTER_COMPARE = "WITH " + _TRIPS_PROJ + """
SELECT trip_id, s_start_date AS start_date, s_end_date AS end_date FROM trips_q WHERE s_end_date < s_start_date"""

FILTER_SENTINEL = f"SELECT trip_id, traveler FROM raw_trips WHERE {_REDACTED}"

FILTER_BAD_SHAPE = " UNION ALL ".join(
    f"SELECT trip_id, '{c}' AS column_name, {c} AS value FROM raw_trips WHERE {_shape_bad(c)}" for c in ("start_date", "end_date"))

FILTER_CONTAINS_ANY = f"""SELECT trip_id, traveler FROM raw_trips
  WHERE coalesce({_fold('traveler')} LIKE '%sigilo%' OR {_fold('traveler')} LIKE '%protegid%', false)"""

JOIN_PARENT_CHILD = "WITH " + _TRIPS_PROJ + """
SELECT t.trip_id, t.agency, t.s_total_cost AS total_cost, l.leg_no, l.to_city, l.to_state
FROM trips_q t JOIN raw_legs l ON t.trip_id = l.trip_id"""

JOIN_ORPHANS = """SELECT trip_id, leg_no, from_date FROM raw_legs l
  WHERE l.trip_id IS NULL OR NOT EXISTS (SELECT 1 FROM raw_trips t WHERE t.trip_id = l.trip_id)"""

COUNT_WHERE = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if({_blank('trip_id')}) AS BIGINT) AS blank_id_rows FROM {t}"
    for t in ("raw_trips", "raw_tickets", "raw_payments", "raw_legs"))

DUPLICATE_COUNT = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT trip_id) AS BIGINT) AS distinct_ids,
        CAST(count(*) - count(DISTINCT trip_id) AS BIGINT) AS surplus FROM {t}"""
    for t in ("raw_trips", "raw_tickets", "raw_payments", "raw_legs"))

GROUP_COUNT = "SELECT transport, mission, CAST(count(*) AS BIGINT) AS legs FROM raw_legs GROUP BY transport, mission"

GROUP_SUM = f"""SELECT payer, CAST(count(*) AS BIGINT) AS payments, CAST(sum(amount) AS DECIMAL(20,2)) AS total_amount FROM
  (SELECT {_clean('payer')} AS payer, {_money('amount')} AS amount FROM raw_payments) x GROUP BY payer"""

GROUP_AVG = f"""SELECT transport, CAST(count(days) AS BIGINT) AS counted, {_mean('sum(days)', 'count(days)')} AS avg_days FROM
  (SELECT transport, {_money('per_diem_days')} AS days FROM raw_legs) x GROUP BY transport"""

GROUP_MAX_TEXT = f"""SELECT trip_id, arg_max(to_city, struct_pack(k := {_fold('to_city')}, v := to_city)) FILTER (WHERE to_city IS NOT NULL) AS last_city
  FROM raw_legs GROUP BY trip_id"""

RANK_ALL = _ranked("SELECT requester, CAST(count(*) AS BIGINT) AS trips FROM raw_trips GROUP BY requester",
                   "trips DESC, requester ASC NULLS LAST")

# Further analyses -----------------------------------------------------------------------

MONTHLY_SPEND_TREND = _with(f"""
SELECT month, min(agency) AS agency, CAST(count(*) AS BIGINT) AS trips, CAST(sum(total_cost) AS DECIMAL(20,2)) AS total_cost
FROM (SELECT CAST(date_trunc('month', start_date) AS DATE) AS month, agency, total_cost FROM acc_trips) x
GROUP BY month, {_fold('agency')}""")

PAYMENTS_VS_TRIP_TOTAL = _with("""
SELECT t.trip_id, t.total_cost, CAST(coalesce(p.n, 0) AS BIGINT) AS payments, CAST(p.paid AS DECIMAL(20,2)) AS paid,
  CAST(t.total_cost - p.paid AS DECIMAL(21,2)) AS difference
FROM acc_trips t LEFT JOIN (SELECT trip_id, count(*) AS n, sum(amount) AS paid FROM acc_payments GROUP BY trip_id) p
  ON t.trip_id = p.trip_id""")

DUPLICATE_PAYMENT_CANDIDATES = _with("""
SELECT trip_id, payment_type, amount, CAST(count(*) AS BIGINT) AS copies FROM acc_payments
WHERE trip_id IS NOT NULL AND amount IS NOT NULL GROUP BY trip_id, payment_type, amount HAVING count(*) > 1""")

ROUTE_PAIRS_RANKING = _with(_ranked(
    f"""SELECT {_label('min(from_city)', 'min(from_state)')} AS origin, {_label('min(to_city)', 'min(to_state)')} AS destination,
        CAST(count(*) AS BIGINT) AS legs FROM acc_legs
        GROUP BY {_fold('from_city')}, {_fold('from_state')}, {_fold('to_city')}, {_fold('to_state')}""",
    "legs DESC, origin ASC NULLS LAST, destination ASC NULLS LAST", 20))

AGENCY_TRANSPORT_MATRIX = _with(f"""
SELECT min(t.agency) AS agency, min(l.transport) AS transport, CAST(count(*) AS BIGINT) AS legs
FROM acc_legs l JOIN acc_trips t ON l.trip_id = t.trip_id GROUP BY {_fold('t.agency')}, {_fold('l.transport')}""")

AGENCY_PAYMENT_TYPE_TOTALS = _with(f"""
SELECT min(t.agency) AS agency, min(p.payment_type) AS payment_type, CAST(count(*) AS BIGINT) AS payments,
  CAST(sum(p.amount) AS DECIMAL(20,2)) AS total_amount
FROM acc_payments p JOIN acc_trips t ON p.trip_id = t.trip_id GROUP BY {_fold('t.agency')}, {_fold('p.payment_type')}""")

REDACTION_SHARE_BY_AGENCY = _with(f"""
SELECT min(agency) AS agency, CAST(count(*) AS BIGINT) AS trips, CAST(count_if({_REDACTED}) AS BIGINT) AS redacted,
  CAST(count_if({_REDACTED}) AS DOUBLE) / count(*) AS share
FROM acc_trips GROUP BY {_fold('agency')}""")

LEGS_OUTSIDE_TRIP_DATES = _with("""
SELECT l.trip_id, l.leg_no, l.from_date, t.start_date, t.end_date FROM acc_legs l JOIN acc_trips t ON l.trip_id = t.trip_id
WHERE coalesce(l.from_date < t.start_date, false) OR coalesce(l.from_date > t.end_date, false)""")

TICKETS_ISSUED_AFTER_TRIP = _with("""
SELECT k.trip_id, k.issue_date, t.end_date, CAST(date_diff('day', t.end_date, k.issue_date) AS INTEGER) AS days_late, k.fare
FROM acc_tickets k JOIN acc_trips t ON k.trip_id = t.trip_id WHERE k.issue_date > t.end_date""")

# Table jobs --------------------------------------------------------------------------

_PAYMENT_COLS = "trip_id, proposal_no, agency_code, agency, payer_code, payer, payer_unit_code, payer_unit, payment_type, amount"
_LEG_COLS = ("trip_id, proposal_no, leg_no, from_date, from_country, from_state, from_city, to_date, to_country, "
             "to_state, to_city, transport, per_diem_days, mission")

TABLE_APPEND = f"SELECT {_PAYMENT_COLS}, CAST(2 * count(*) AS BIGINT) AS copies FROM raw_payments GROUP BY ALL"
RAW_RELOAD = f"SELECT {_LEG_COLS}, CAST(count(*) AS BIGINT) AS copies FROM raw_legs GROUP BY ALL"

SILVER_PARTITIONED_WRITE = _with("""
SELECT CAST(year(start_date) AS INTEGER) AS start_year, CAST(month(start_date) AS INTEGER) AS start_month,
  CAST(count(*) AS BIGINT) AS trips, CAST(sum(total_cost) AS DECIMAL(20,2)) AS total_cost
FROM acc_trips GROUP BY ALL""")

_GOLD = {
    "top_agencies_by_cost": "TOP_AGENCIES_BY_COST",
    "top_destinations_by_avg_cost": "TOP_DESTINATIONS_BY_AVG_COST",
    "longest_trip": "LONGEST_TRIP",
    "avg_payment_by_type": "AVG_PAYMENT_BY_TYPE",
    "legs_by_transport": "LEGS_BY_TRANSPORT",
    "top_destination_states": "TOP_DESTINATION_STATES",
    "top_agencies_by_payment": "TOP_AGENCIES_BY_PAYMENT",
}
GOLD_PUBLISH = " UNION ALL ".join(
    f"SELECT '{name}' AS name, CAST(count(*) AS BIGINT) AS rows FROM ({globals()[const]})" for name, const in _GOLD.items())

URGENT_TRIP_SHARE_BY_AGENCY = _with(f"""
SELECT min(agency) AS agency, CAST(count(*) AS BIGINT) AS trips,
  CAST(count_if(coalesce({_fold(_trim('urgent'))} = 'sim', false)) AS BIGINT) AS urgent_trips,
  CAST(count_if(coalesce({_fold(_trim('urgent'))} = 'sim', false)) AS DOUBLE) / count(*) AS urgent_share,
  CAST(count_if(coalesce({_fold(_trim('urgent'))} = 'sim', false) AND {_blank('justification')}) AS BIGINT)
    AS urgent_without_justification
FROM acc_trips GROUP BY {_fold('agency')}""")


def _report_part(section: str, table: str, name: str, value: str, alert: str, source: str) -> str:
    return (f"SELECT '{section}' AS section, CAST({table} AS VARCHAR) AS table_name, CAST({name} AS VARCHAR) AS name, "
            f"CAST({value} AS BIGINT) AS value, CAST({alert} AS BOOLEAN) AS alert, CAST(NULL AS VARCHAR) AS error "
            f"FROM ({source})")


AUDIT_REPORT = " UNION ALL ".join([
    _report_part("row_counts", "table_name", "table_name", "rows", "NULL", AUDIT_ROW_COUNTS),
    _report_part("trip_quality", "'silver_trips'", "rule", "n", "alert", AUDIT_TRIP_QUALITY),
    _report_part("raw_formats", "'raw_trips'", "rule", "n", "alert", AUDIT_RAW_FORMATS),
    _report_part("child_quality", "table_name", "rule", "n", "alert", AUDIT_CHILD_QUALITY),
    _report_part("reconcile", "'silver_' || entity", "entity", "diff", "alert", AUDIT_RECONCILE),
    _report_part("orphans", "table_name", "table_name", "n", "alert", AUDIT_ORPHANS),
    _report_part("profile_status", "'silver_trips'", "status", "n", "NULL", PROFILE_STATUS),
    _report_part("profile_redactions", "'silver_trips'", "traveler", "n", "NULL", PROFILE_REDACTIONS),
    _report_part("profile_bad_dates", "'raw_trips'", "coalesce(start_date, '') || ' | ' || coalesce(end_date, '')", "n",
                 "NULL", PROFILE_BAD_DATES),
])

# One archive: its tables stand for the raw tables -------------------------------------

ACCEPTED_TRIPS = _with("SELECT * FROM acc_trips")

TRIP_OVERVIEW = _with("""
SELECT trip_id, total_cost,
  (SELECT count(*) FROM acc_tickets x WHERE x.trip_id = t.trip_id) AS tickets,
  (SELECT count(*) FROM acc_payments x WHERE x.trip_id = t.trip_id) AS payments,
  (SELECT count(*) FROM acc_legs x WHERE x.trip_id = t.trip_id) AS legs
FROM acc_trips t""")
