"""Reference SQL (DuckDB dialect) for the queries whose result SQL can state.

Each constant is one SELECT over the raw input tables, registered as views
under their own names (``reg_active``, ``reg_dereg``, ``acft_models``,
``engine_models``, ``occurrences``, ``occurrence_aircraft``). They restate
each query's definition independently of the Spark code, so the tests can
compare the two engines. The study window is 2008-01-01 to 2019-12-31.
Model fits, approximate statistics and other open-valued results have no
entry here.
"""

from __future__ import annotations

# -- expression helpers (they return SQL text) ----------------------------------


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _clean(x: str) -> str:
    return f"NULLIF({_strip(x)}, '')"


def _canon(x: str) -> str:
    body = f"regexp_replace(upper({_strip(x)}), '^N', '')"
    return f"CASE WHEN {body} <> '' THEN 'N' || {body} END"


def _date(x: str) -> str:
    s = _strip(x)
    return f"CASE WHEN regexp_full_match({s}, '[0-9]{{8}}') THEN CAST(try_strptime({s}, '%Y%m%d') AS DATE) END"


def _year(x: str) -> str:
    s = _strip(x)
    return f"CASE WHEN regexp_full_match({s}, '[0-9]{{4}}') THEN CAST({s} AS INTEGER) END"


def _digits(x: str) -> str:
    s = _strip(x)
    return f"CASE WHEN regexp_full_match({s}, '[0-9]{{1,9}}') THEN TRY_CAST({s} AS INTEGER) END"


def _digest(*parts: str) -> str:
    joined = " || chr(31) || ".join(f"coalesce(CAST({p} AS VARCHAR), '')" for p in parts)
    return f"CAST('0x' || substr(md5({joined}), 1, 15) AS BIGINT)"


def _label(x: str, mapping: dict[str, str]) -> str:
    whens = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in mapping.items())
    return f"CASE {x} {whens} END"


_OWNERS = ", ".join(f"{_clean(f'other_names_{i}')} AS other_names_{i}" for i in range(1, 6))


def _typed(source: str, mapping: dict[str, str], table: str, extra: str = "") -> str:
    m = mapping
    return f"""SELECT '{source}' AS source, {_canon('n_number')} AS n_number, {_clean('serial_number')} AS serial_number,
  {_clean('mfr_mdl_code')} AS mfr_mdl_code, {_clean('eng_mfr_mdl')} AS eng_mfr_mdl, {_year('year_mfr')} AS year_mfr,
  {_clean('type_registrant')} AS type_registrant, {_clean('name')} AS name, {_clean(m['street'])} AS street,
  {_clean(m['street2'])} AS street2, {_clean(m['city'])} AS city, {_clean(m['state'])} AS state,
  {_clean(m['zip_code'])} AS zip_code, {_clean('region')} AS region, {_clean(m['county'])} AS county,
  {_clean(m['country'])} AS country, {_date(m['last_action_date'])} AS last_action_date,
  {_date('cert_issue_date')} AS cert_issue_date, {_clean('certification')} AS certification,
  {_date('air_worth_date')} AS air_worth_date, {_OWNERS},
  {_date(m['expiration_date'])} AS expiration_date{extra}, {_clean('kit_mfr')} AS kit_mfr, {_clean('kit_model')} AS kit_model
FROM {table}"""


_ACTIVE_NAMES = {k: k for k in ["street", "street2", "city", "state", "zip_code", "county", "country",
                                "last_action_date", "expiration_date"]}
_DEREG_NAMES = {
    "street": "street_mail", "street2": "street2_mail", "city": "city_mail", "state": "state_abbrev_mail",
    "zip_code": "zip_code_mail", "county": "county_mail", "country": "country_mail",
    "last_action_date": "last_act_date", "expiration_date": "cancel_date",
}

ACTIVE_TYPED = _typed("master", _ACTIVE_NAMES, "reg_active", ", unique_id")
DEREG_TYPED = _typed("dereg", _DEREG_NAMES, "reg_dereg")
_REG_COLS = (
    "source, n_number, serial_number, mfr_mdl_code, eng_mfr_mdl, year_mfr, type_registrant, name, street, "
    "street2, city, state, zip_code, region, county, country, last_action_date, cert_issue_date, certification, "
    "air_worth_date, other_names_1, other_names_2, other_names_3, other_names_4, other_names_5, expiration_date, "
    "kit_mfr, kit_model"
)

_KEPT = (
    "source, mfr_mdl_code, eng_mfr_mdl, year_mfr, type_registrant, name, street2, city, state, zip_code, region, "
    "county, country, last_action_date, cert_issue_date, certification, air_worth_date, expiration_date, kit_mfr, "
    "other_names_1, other_names_2, other_names_3, other_names_4, other_names_5"
)
_TIE_ORDER = ", ".join(f"{c.strip()} ASC NULLS FIRST" for c in _KEPT.split(","))



def _bucket(x: str, low: int, digits: int, top: int) -> str:
    return (
        f"CASE WHEN {x} IS NULL THEN NULL WHEN {x} = 0 THEN 0 WHEN {x} <= {low} THEN {10 ** digits} "
        f"WHEN {x} > {top} THEN {top} ELSE CAST(round_even(CAST({x} AS DOUBLE), -{digits}) AS INTEGER) END"
    )


def _hp_band(b: str) -> str:
    return (
        f"CASE WHEN {b} IS NULL THEN 'X' WHEN {b} = 0 THEN 'Y' WHEN {b} = 100 THEN 'A' WHEN {b} = 200 THEN 'B' "
        f"WHEN {b} = 300 THEN 'C' WHEN {b} BETWEEN 400 AND 800 THEN 'D' WHEN {b} BETWEEN 900 AND 1400 THEN 'E' "
        f"WHEN {b} >= 1500 THEN 'F' END"
    )


def _thrust_band(b: str) -> str:
    return (
        f"CASE WHEN {b} IS NULL THEN 'X' WHEN {b} = 0 THEN 'Y' WHEN {b} = 10000 THEN 'A' "
        f"WHEN {b} BETWEEN 20000 AND 40000 THEN 'B' WHEN {b} >= 50000 THEN 'C' END"
    )


def _certification(c: str) -> tuple[str, str]:
    cls = f"CASE WHEN regexp_full_match(substr({c}, 1, 1), '[1-9]') THEN substr({c}, 1, 1) END"
    op = f"CASE WHEN length({c}) >= 2 THEN substr({c}, 2, 1) END"
    keep = (
        f"(({cls}) = '1' AND ({op}) IN ('N','U','A','T','G','B','C')) OR (({cls}) IN ('3','6') AND ({op}) IN "
        f"('0','1','2','3','4','5','6','7')) OR (({cls}) = '9' AND ({op}) = 'A')"
    )
    return cls, f"CASE WHEN coalesce({keep}, false) THEN {op} ELSE 'X' END"


_AIRWORTHINESS, _OPERATION = _certification("certification")

# The chain of named steps from the raw tables to the panel, as a WITH list.
STEPS = f"""
act AS ({ACTIVE_TYPED}),
der AS ({DEREG_TYPED}),
comb AS (SELECT {_REG_COLS} FROM act UNION ALL SELECT {_REG_COLS} FROM der),
acc AS (SELECT * FROM comb WHERE n_number IS NOT NULL AND cert_issue_date IS NOT NULL),
ac AS (
  SELECT {_digest('n_number', 'serial_number')} AS unique_id_ac, * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY n_number, serial_number
      ORDER BY CASE WHEN source = 'master' THEN 0 ELSE 1 END, last_action_date DESC NULLS LAST, {_TIE_ORDER}) AS rn
    FROM acc) WHERE rn = 1),
sp AS (
  SELECT *, greatest(cert_issue_date, DATE '2008-01-01') AS span_start,
    CASE WHEN expiration_date IS NULL THEN CASE WHEN source = 'master' THEN DATE '2019-12-31' END
         ELSE least(expiration_date, DATE '2019-12-31') END AS span_end
  FROM ac),
spans AS (SELECT * FROM sp WHERE span_start <= span_end),
acft_typed AS (
  SELECT {_clean('code')} AS code, {_clean('mfr')} AS make, {_clean('model')} AS model,
    {_clean('type_acft')} AS type_acft, {_clean('type_eng')} AS type_eng, {_clean('ac_cat')} AS ac_cat,
    {_clean('build_cert_ind')} AS build_cert_ind, {_digits('no_eng')} AS no_eng, {_digits('no_seats')} AS no_seats,
    {_clean('ac_weight')} AS ac_weight, {_digits('speed')} AS speed
  FROM acft_models),
acft AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY code ORDER BY type_acft NULLS FIRST, type_eng NULLS FIRST,
      ac_cat NULLS FIRST, build_cert_ind NULLS FIRST, no_eng NULLS FIRST, no_seats NULLS FIRST,
      ac_weight NULLS FIRST, speed NULLS FIRST, make NULLS FIRST, model NULLS FIRST) AS rn
    FROM acft_typed WHERE code IS NOT NULL) WHERE rn = 1),
eng_typed AS (
  SELECT {_clean('code')} AS code, {_clean('mfr')} AS make, {_clean('model')} AS model, {_clean('type')} AS type,
    {_digits('horsepower')} AS hp, {_digits('thrust')} AS thrust
  FROM engine_models),
eng AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY code ORDER BY type NULLS FIRST, hp NULLS FIRST, thrust NULLS FIRST,
      make NULLS FIRST, model NULLS FIRST) AS rn
    FROM eng_typed WHERE code IS NOT NULL) WHERE rn = 1),
eng_b AS (
  SELECT code, make, model, type, hp, {_bucket('hp', 150, 2, 1500)} AS hp_bucket, thrust,
    {_bucket('thrust', 15000, 4, 50000)} AS thrust_bucket
  FROM eng),
scoped AS (
  SELECT s.*, a.make AS a_make, a.model AS a_model, a.type_acft, a.type_eng, a.ac_cat, a.build_cert_ind,
    a.no_eng, a.no_seats, a.ac_weight, a.speed
  FROM spans s JOIN acft a ON s.mfr_mdl_code = a.code
  WHERE a.type_acft IN ('4', '5', '6') AND (a.no_eng IS NULL OR a.no_eng <= 4)
    AND (a.ac_weight IS NULL OR a.ac_weight <> 'CLASS 4')),
fleet AS (
  SELECT regexp_replace(name, '\\s+', ' ', 'g') AS owner, count(*) AS nu_registered
  FROM ac WHERE name IS NOT NULL GROUP BY 1),
nums AS (SELECT n_number, count(*) AS nu_n_number FROM ac GROUP BY 1),
ev AS (
  SELECT ev_id, ev_date, ev_type, ev_highest_injury, received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY ev_id ORDER BY received_at DESC) AS rn FROM occurrences)
  WHERE rn = 1),
oa AS (SELECT DISTINCT ev_id, aircraft_key, regis_no, acft_serial_no FROM occurrence_aircraft),
inc AS (
  SELECT oa.ev_id, oa.aircraft_key, {_canon('oa.regis_no')} AS n_number, {_clean('oa.acft_serial_no')} AS serial_number,
    ev.ev_date AS event_date, ev.ev_type, {_clean('ev.ev_highest_injury')} AS highest_injury,
    ev.received_at
  FROM oa JOIN ev ON oa.ev_id = ev.ev_id),
ins AS (
  SELECT ev_id, aircraft_key, n_number, serial_number, event_date FROM inc
  WHERE event_date BETWEEN DATE '2008-01-01' AND DATE '2019-12-31'),
cand AS (
  SELECT i.ev_id, i.aircraft_key, i.n_number, i.event_date, s.serial_number AS aircraft_serial, s.cert_issue_date,
    coalesce(upper({_strip('i.serial_number')}) = upper({_strip('s.serial_number')}), false) AS serial_equal
  FROM ins i JOIN spans s ON i.n_number = s.n_number AND i.event_date BETWEEN s.span_start AND s.span_end),
best AS (
  SELECT ev_id, aircraft_key, n_number, aircraft_serial, event_date, CAST(year(event_date) AS INTEGER) AS match_year
  FROM (SELECT *, row_number() OVER (PARTITION BY ev_id, aircraft_key
          ORDER BY serial_equal DESC, cert_issue_date DESC, aircraft_serial ASC NULLS FIRST) AS rn FROM cand)
  WHERE rn = 1),
counts AS (
  SELECT n_number, aircraft_serial AS serial_number, match_year AS year, count(*) AS nu_cl FROM best GROUP BY ALL),
yrs AS (
  SELECT sc.*, CAST(unnest(generate_series(year(span_start), year(span_end))) AS INTEGER) AS year FROM scoped sc),
win AS (
  SELECT *, greatest(span_start, make_date(year, 1, 1)) AS start_date, least(span_end, make_date(year, 12, 31)) AS end_date
  FROM yrs),
panel AS (
  SELECT {_digest('w.n_number', 'w.serial_number', 'w.year')} AS unique_id_line, w.unique_id_ac, w.n_number,
    w.serial_number, w.source, w.mfr_mdl_code, e.code AS eng_mfr_mdl, w.type_registrant,
    CAST(w.street2 IS NOT NULL AS INTEGER) AS street2_ind, w.city, w.state, w.zip_code,
    coalesce(w.region, 'X') AS region, w.county, w.country, coalesce(f.nu_registered, 1) AS nu_registered,
    CAST((w.other_names_1 IS NOT NULL)::INT + (w.other_names_2 IS NOT NULL)::INT + (w.other_names_3 IS NOT NULL)::INT
      + (w.other_names_4 IS NOT NULL)::INT + (w.other_names_5 IS NOT NULL)::INT AS INTEGER) AS co_owners_num,
    CASE WHEN coalesce(w.other_names_1, w.other_names_2, w.other_names_3, w.other_names_4, w.other_names_5) IS NOT NULL
      THEN 'Y' ELSE 'N' END AS co_ownership,
    nm.nu_n_number, w.cert_issue_date, w.air_worth_date, w.expiration_date, w.last_action_date,
    {_certification('w.certification')[0]} AS airworthiness, {_certification('w.certification')[1]} AS operation,
    w.year_mfr, w.a_make AS faa_acft_make, w.a_model AS faa_acft_model, w.type_acft AS faa_acft_type_acft,
    w.type_eng AS faa_acft_type_eng, w.ac_cat AS faa_acft_ac_cat, w.build_cert_ind AS faa_acft_build_cert_ind,
    w.no_eng AS faa_acft_no_eng, CASE WHEN w.no_seats > 400 THEN 400 ELSE w.no_seats END AS faa_acft_no_seats,
    w.ac_weight AS faa_acft_ac_weight, least(coalesce(w.speed, 0), 400) AS faa_acft_speed,
    e.make AS faa_eng_make, e.model AS faa_eng_model, coalesce(e.type, 'X') AS faa_eng_type,
    e.hp_bucket AS faa_eng_hp, {_hp_band('e.hp_bucket')} AS faa_eng_hp_char,
    e.thrust_bucket AS faa_eng_thrust, {_thrust_band('e.thrust_bucket')} AS faa_eng_thrust_char,
    CASE WHEN w.kit_mfr IS NOT NULL THEN 'Y' ELSE 'N' END AS kit_indyn,
    CAST(least(w.year - year(w.cert_issue_date), 50) AS INTEGER) AS veh_age, w.start_date, w.end_date,
    least((date_diff('day', w.start_date, w.end_date) + 1) / 365.25::DOUBLE, 1.0::DOUBLE) AS ex,
    coalesce(c.nu_cl, 0) AS nu_cl
  FROM win w
  LEFT JOIN eng_b e ON w.eng_mfr_mdl = e.code
  LEFT JOIN fleet f ON regexp_replace(w.name, '\\s+', ' ', 'g') = f.owner
  LEFT JOIN nums nm ON w.n_number = nm.n_number
  LEFT JOIN counts c ON w.n_number = c.n_number AND w.serial_number IS NOT DISTINCT FROM c.serial_number
    AND w.year = c.year),
unmatched AS (
  SELECT i.ev_id, i.aircraft_key, i.n_number, i.event_date,
    CASE WHEN i.n_number IS NULL OR i.n_number NOT IN (SELECT n_number FROM ac) THEN 'unknown_number'
         WHEN b.ev_id IS NULL THEN 'outside_registration'
         ELSE 'excluded_aircraft' END AS reason
  FROM ins i
  LEFT JOIN best b ON i.ev_id = b.ev_id AND i.aircraft_key = b.aircraft_key
  LEFT JOIN scoped s ON b.n_number = s.n_number AND b.aircraft_serial IS NOT DISTINCT FROM s.serial_number
  WHERE s.n_number IS NULL)
"""


def _with(select: str) -> str:
    return f"WITH {STEPS}\n{select}"


def _measures(keys: str, select_keys: str | None = None, source: str = "panel") -> str:
    sel = select_keys or keys
    return _with(
        f"""SELECT {sel}, count(DISTINCT unique_id_ac) AS aircraft, count(*) AS line_count, sum(ex) AS exposure,
  CAST(sum(nu_cl) AS BIGINT) AS incidents, CAST(sum(nu_cl) AS DOUBLE) / sum(ex) AS frequency
FROM {source} GROUP BY {keys}"""
    )


_PANEL_NAMES = (
    "unique_id_line, unique_id_ac, n_number, serial_number, source, mfr_mdl_code, eng_mfr_mdl, type_registrant, "
    "street2_ind, city, state, zip_code, region, county, country, nu_registered, co_owners_num, co_ownership, "
    "nu_n_number, cert_issue_date, air_worth_date, expiration_date, last_action_date, airworthiness, operation, "
    "year_mfr, faa_acft_make, faa_acft_model, faa_acft_type_acft, faa_acft_type_eng, faa_acft_ac_cat, "
    "faa_acft_build_cert_ind, faa_acft_no_eng, faa_acft_no_seats, faa_acft_ac_weight, faa_acft_speed, faa_eng_make, "
    "faa_eng_model, faa_eng_type, faa_eng_hp, faa_eng_hp_char, faa_eng_thrust, faa_eng_thrust_char, kit_indyn, "
    "veh_age, start_date, end_date, ex, nu_cl"
)

# -- registry and lookups -------------------------------------------------------

NORMALISED_NUMBERS = f"""SELECT raw, {_canon('raw')} AS n_number FROM (
  SELECT n_number AS raw FROM reg_active UNION SELECT n_number FROM reg_dereg
  UNION SELECT regis_no FROM occurrence_aircraft)"""

ACTIVE_REGISTRATIONS = f"SELECT * FROM ({ACTIVE_TYPED})"
DEREGISTERED_REGISTRATIONS = f"SELECT * FROM ({DEREG_TYPED})"
COMBINED_REGISTRY = _with(f"SELECT {_REG_COLS} FROM comb")
ACCEPTED_REGISTRY = _with(f"SELECT {_REG_COLS} FROM acc")

REJECTED_LINES_PER_REASON = _with(
    f"""SELECT source, reason, count(*) AS lines FROM (
  SELECT source, CASE WHEN n_number IS NULL THEN 'no_number'
    WHEN raw_start IS NOT NULL AND cert_issue_date IS NULL THEN 'bad_start_date'
    WHEN cert_issue_date IS NULL THEN 'no_start' END AS reason
  FROM (SELECT source, n_number, cert_issue_date, {_clean('raw_start')} AS raw_start FROM (
    SELECT 'master' AS source, {_canon('n_number')} AS n_number, {_date('cert_issue_date')} AS cert_issue_date,
      cert_issue_date AS raw_start FROM reg_active
    UNION ALL
    SELECT 'dereg', {_canon('n_number')}, {_date('cert_issue_date')}, cert_issue_date FROM reg_dereg)))
WHERE reason IS NOT NULL GROUP BY ALL"""
)

AIRCRAFT_KEPT = _with(
    "SELECT unique_id_ac, n_number, serial_number, source, mfr_mdl_code, eng_mfr_mdl, year_mfr, type_registrant, "
    "name, street2, city, state, zip_code, region, county, country, last_action_date, cert_issue_date, "
    "certification, air_worth_date, expiration_date, kit_mfr FROM ac"
)

DUPLICATED_AIRCRAFT = _with(
    """SELECT n_number, serial_number, count(*) AS lines, count(*) FILTER (WHERE source = 'master') AS master_lines,
  count(*) FILTER (WHERE source = 'dereg') AS dereg_lines,
  CASE WHEN count(*) FILTER (WHERE source = 'master') >= 1 THEN 'master' ELSE 'dereg' END AS kept_source
FROM acc GROUP BY n_number, serial_number HAVING count(*) >= 2"""
)

AIRCRAFT_PER_OWNER = _with("SELECT owner AS name, nu_registered FROM fleet")
AIRCRAFT_PER_NUMBER = _with("SELECT n_number, nu_n_number FROM nums")

CERTIFICATION_CLASSES = _with(
    f"SELECT certification, {_AIRWORTHINESS} AS airworthiness, {_OPERATION} AS operation "
    "FROM (SELECT DISTINCT certification FROM comb)"
)

AIRCRAFT_FEATURES = _with(
    f"""SELECT a.unique_id_ac, a.n_number, a.serial_number, CAST(a.street2 IS NOT NULL AS INTEGER) AS street2_ind,
  coalesce(a.region, 'X') AS region,
  CAST((a.other_names_1 IS NOT NULL)::INT + (a.other_names_2 IS NOT NULL)::INT + (a.other_names_3 IS NOT NULL)::INT
    + (a.other_names_4 IS NOT NULL)::INT + (a.other_names_5 IS NOT NULL)::INT AS INTEGER) AS co_owners_num,
  CASE WHEN coalesce(a.other_names_1, a.other_names_2, a.other_names_3, a.other_names_4, a.other_names_5) IS NOT NULL
    THEN 'Y' ELSE 'N' END AS co_ownership,
  {_AIRWORTHINESS.replace('certification', 'a.certification')} AS airworthiness,
  {_OPERATION.replace('certification', 'a.certification')} AS operation,
  CASE WHEN a.kit_mfr IS NOT NULL THEN 'Y' ELSE 'N' END AS kit_indyn,
  coalesce(f.nu_registered, 1) AS nu_registered, nm.nu_n_number
FROM ac a LEFT JOIN fleet f ON regexp_replace(a.name, '\\s+', ' ', 'g') = f.owner
LEFT JOIN nums nm ON a.n_number = nm.n_number"""
)

SPANS = _with(
    "SELECT unique_id_ac, n_number, serial_number, source, cert_issue_date, expiration_date, span_start, span_end "
    "FROM spans"
)

OVERLAPPING_HOLDER_PAIRS = _with(
    """SELECT a.n_number, a.serial_number AS serial_a, b.serial_number AS serial_b,
  greatest(a.span_start, b.span_start) AS overlap_start, least(a.span_end, b.span_end) AS overlap_end,
  CAST(date_diff('day', greatest(a.span_start, b.span_start), least(a.span_end, b.span_end)) + 1 AS INTEGER)
    AS overlap_days
FROM spans a JOIN spans b ON a.n_number = b.n_number
  AND ((a.serial_number IS NULL AND b.serial_number IS NOT NULL) OR a.serial_number < b.serial_number)
WHERE greatest(a.span_start, b.span_start) <= least(a.span_end, b.span_end)"""
)

NUMBER_HOLDER_HISTORY = _with(
    """SELECT n_number, serial_number, CAST(holder_rank AS INTEGER) AS holder_rank, cert_issue_date, expiration_date,
  prev_serial, CAST(date_diff('day', prev_end, cert_issue_date) AS INTEGER) AS gap_days
FROM (SELECT n_number, serial_number, cert_issue_date, expiration_date,
  row_number() OVER w AS holder_rank, lag(serial_number) OVER w AS prev_serial, lag(expiration_date) OVER w AS prev_end
  FROM ac WINDOW w AS (PARTITION BY n_number ORDER BY cert_issue_date, serial_number ASC NULLS FIRST))"""
)

FLEET_ON_2015_07_01 = _with(
    """SELECT t.type_acft, t.source, count(*) AS aircraft FROM (
  SELECT a.source, l.type_acft FROM ac a LEFT JOIN acft l ON a.mfr_mdl_code = l.code
  WHERE a.cert_issue_date <= DATE '2015-07-01'
    AND (a.expiration_date >= DATE '2015-07-01' OR (a.expiration_date IS NULL AND a.source = 'master'))) t
GROUP BY ALL"""
)

AIRCRAFT_LOOKUP = _with(
    "SELECT code, make, model, type_acft, type_eng, ac_cat, build_cert_ind, no_eng, no_seats, ac_weight, speed FROM acft"
)
ENGINE_LOOKUP = _with("SELECT code, make, model, type, hp, thrust FROM eng")

DUPLICATED_LOOKUP_CODES = f"""SELECT 'aircraft' AS lookup, code, count(*) AS copies FROM (
  SELECT {_clean('code')} AS code FROM acft_models) WHERE code IS NOT NULL GROUP BY code HAVING count(*) > 1
UNION ALL
SELECT 'engine', code, count(*) FROM (SELECT {_clean('code')} AS code FROM engine_models)
WHERE code IS NOT NULL GROUP BY code HAVING count(*) > 1"""

ENGINE_BUCKETS = _with(
    f"SELECT code, hp, hp_bucket, {_hp_band('hp_bucket')} AS hp_band, thrust, thrust_bucket, "
    f"{_thrust_band('thrust_bucket')} AS thrust_band FROM eng_b"
)

AIRCRAFT_IN_SCOPE = _with(
    "SELECT unique_id_ac, n_number, serial_number, mfr_mdl_code, type_acft, no_eng, ac_weight FROM scoped"
)

AIRCRAFT_ATTRIBUTES = _with(
    "SELECT n_number, serial_number, faa_acft_make, faa_acft_model, faa_acft_type_acft, faa_acft_type_eng, "
    "faa_acft_ac_cat, faa_acft_build_cert_ind, faa_acft_no_eng, faa_acft_no_seats, faa_acft_ac_weight, "
    "faa_acft_speed FROM (SELECT DISTINCT ON (n_number, serial_number) * FROM panel)"
)

AIRCRAFT_ENGINES = _with(
    "SELECT n_number, serial_number, eng_mfr_mdl, faa_eng_make, faa_eng_model, faa_eng_type, faa_eng_hp, "
    "faa_eng_hp_char, faa_eng_thrust, faa_eng_thrust_char FROM (SELECT DISTINCT ON (n_number, serial_number) * FROM panel)"
)

YEAR_WINDOWS = _with(
    "SELECT n_number, serial_number, CAST(year(start_date) AS INTEGER) AS year, start_date, end_date, ex, veh_age "
    "FROM panel"
)

# -- incidents ------------------------------------------------------------------

TYPED_INCIDENTS = _with(
    "SELECT ev_id, aircraft_key, n_number, serial_number, event_date, ev_type, highest_injury, received_at FROM inc"
)
INCIDENTS_IN_STUDY = _with("SELECT * FROM ins")
INCIDENT_CANDIDATES = _with("SELECT * FROM cand")
INCIDENT_BEST_MATCH = _with("SELECT * FROM best")
INCIDENT_COUNTS = _with("SELECT * FROM counts")
UNMATCHED_INCIDENTS = _with("SELECT * FROM unmatched")

INCIDENT_OUTCOMES = _with(
    """SELECT o.outcome, coalesce(n.incidents, 0) AS incidents FROM
  (VALUES ('counted'), ('unknown_number'), ('outside_registration'), ('excluded_aircraft')) o(outcome)
LEFT JOIN (SELECT 'counted' AS outcome, CAST(sum(nu_cl) AS BIGINT) AS incidents FROM panel
  UNION ALL SELECT reason, count(*) FROM unmatched GROUP BY reason) n ON o.outcome = n.outcome"""
)

MATCH_RATE_PER_YEAR = _with(
    """SELECT CAST(year(i.event_date) AS INTEGER) AS year, count(*) AS incidents, count(*) - count(u.ev_id) AS counted,
  (count(*) - count(u.ev_id)) / count(*) AS match_rate
FROM ins i LEFT JOIN unmatched u ON i.ev_id = u.ev_id AND i.aircraft_key = u.aircraft_key GROUP BY 1"""
)

REPORTING_LAGS = """SELECT CAST(year(ev_date) AS INTEGER) AS year, count(*) AS events,
  count(*) FILTER (WHERE first_lag > 365) AS late_events, count(*) FILTER (WHERE versions > 1) AS revised_events,
  CAST(max(last_lag) AS INTEGER) AS max_lag_days
FROM (SELECT ev_id, arg_max(ev_date, received_at) AS ev_date,
  date_diff('day', arg_max(ev_date, received_at), CAST(min(received_at) AS DATE)) AS first_lag,
  date_diff('day', arg_max(ev_date, received_at), CAST(max(received_at) AS DATE)) AS last_lag,
  count(DISTINCT received_at) AS versions
  FROM occurrences GROUP BY ev_id) GROUP BY 1"""

# -- the panel and its views ----------------------------------------------------

PANEL = _with(f"SELECT {_PANEL_NAMES} FROM panel")

PANEL_MODEL_VIEW = _with(
    "SELECT n_number, serial_number, start_date, ex, ln(ex) AS \"offset\", nu_cl, "
    "CAST(nu_cl > 0 AS INTEGER) AS has_incident FROM panel"
)

_REGIONS = {
    "1": "Eastern", "2": "Southwestern", "3": "Central", "4": "Western-Pacific", "5": "Alaskan", "7": "Southern",
    "8": "European", "C": "Great Lakes", "E": "New England", "S": "Northwest Mountain", "X": "Unknown",
}
_REGISTRANTS = {
    "1": "Individual", "2": "Partnership", "3": "Corporation", "4": "Co-Owned", "5": "Government", "7": "LLC",
    "8": "Non Citizen Corporation", "9": "Non Citizen Co-Owned",
}
_AIRWORTHINESS_NAMES = {
    "1": "Standard", "2": "Limited", "3": "Restricted", "4": "Experimental", "5": "Provisional", "6": "Multiple",
    "7": "Primary", "8": "Special Flight Permit", "9": "Light Sport",
}
_TYPES = {"4": "Fixed wing single engine", "5": "Fixed wing multi engine", "6": "Rotorcraft"}
_ENGINE_TYPES = {
    "0": "None", "1": "Reciprocating", "2": "Turbo-prop", "3": "Turbo-shaft", "4": "Turbo-jet", "5": "Turbo-fan",
    "6": "Ramjet", "7": "2 Cycle", "8": "4 Cycle", "9": "Unknown", "10": "Electric", "11": "Rotary", "X": "Missing",
}

PANEL_LABELS = _with(
    f"""SELECT n_number, serial_number, start_date,
  {_label('type_registrant', _REGISTRANTS)} AS type_registrant_label, {_label('region', _REGIONS)} AS region_label,
  {_label('airworthiness', _AIRWORTHINESS_NAMES)} AS airworthiness_label,
  {_label('faa_acft_type_acft', _TYPES)} AS type_acft_label, {_label('faa_eng_type', _ENGINE_TYPES)} AS eng_type_label
FROM panel"""
)

_OPS_1 = {"N": "Normal", "U": "Utility", "A": "Acrobatic", "T": "Transport", "G": "Glider", "B": "Balloon",
          "C": "Commuter", "X": "Other"}
_OPS_36 = {"0": "Other", "1": "Agriculture and Pest Control", "2": "Aerial Surveying", "3": "Aerial Advertising",
           "4": "Forest", "5": "Patrolling", "6": "Weather Control", "7": "Carriage of Cargo", "X": "Other"}
_OPS_9 = {"A": "Airplane", "X": "Other"}

OPERATION_LABELS = _with(
    f"""SELECT airworthiness, operation, CASE
    WHEN airworthiness = '1' THEN {_label('operation', _OPS_1)}
    WHEN airworthiness IN ('3', '6') THEN {_label('operation', _OPS_36)}
    WHEN airworthiness = '9' THEN {_label('operation', _OPS_9)}
    WHEN airworthiness IS NOT NULL AND operation = 'X' THEN 'No detail' END AS label,
  count(*) AS line_count
FROM panel GROUP BY airworthiness, operation"""
)

_PANEL_COLUMN_LIST = [c.strip() for c in _PANEL_NAMES.split(",")]
COLUMN_PROFILE = _with(
    "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, count(*) AS row_count, count(*) - count({c}) AS nulls, "
        f"(count(*) - count({c})) / count(*) AS null_share, count(DISTINCT {c}) AS distinct_values FROM panel"
        for c in _PANEL_COLUMN_LIST
    )
)

# Code lists of the panel columns; NULL is allowed where a column may be empty.
_CODE_LISTS = {
    "source": ["master", "dereg"],
    "type_registrant": ["1", "2", "3", "4", "5", "7", "8", "9"],
    "region": ["1", "2", "3", "4", "5", "7", "8", "C", "E", "S", "X"],
    "co_ownership": ["Y", "N"],
    "kit_indyn": ["Y", "N"],
    "airworthiness": ["1", "2", "3", "4", "5", "6", "7", "8", "9"],
    "faa_acft_type_acft": ["4", "5", "6"],
    "faa_acft_ac_cat": ["1", "2", "3"],
    "faa_acft_build_cert_ind": ["0", "1", "2"],
    "faa_acft_ac_weight": ["CLASS 1", "CLASS 2", "CLASS 3"],
    "faa_eng_type": ["0", "1", "2", "3", "4", "5", "6", "7", "8", "9", "10", "11", "X"],
    "faa_eng_hp_char": ["X", "Y", "A", "B", "C", "D", "E", "F"],
    "faa_eng_thrust_char": ["X", "Y", "A", "B", "C"],
}
_CODES_LISTED = " AND ".join(
    f"coalesce({c} IN ({', '.join(repr(v) for v in vs)}), true)" for c, vs in _CODE_LISTS.items()
)

PANEL_CHECKS = _with(
    f"""SELECT check_name, CAST(violations AS BIGINT) AS violations FROM (
  SELECT (SELECT count(*) - count(DISTINCT unique_id_line) FROM panel) AS line_id_unique,
    (SELECT count(*) FROM panel) - (SELECT count(*) FROM (SELECT DISTINCT n_number, serial_number, year(start_date) FROM panel))
      AS aircraft_year_unique,
    count(*) FILTER (WHERE NOT coalesce(starts_with(n_number, 'N'), false)) AS n_number_prefix,
    count(*) FILTER (WHERE NOT coalesce(length(mfr_mdl_code) = 7, false)) AS model_code_length,
    count(*) FILTER (WHERE region IS NULL) AS region_filled,
    count(*) FILTER (WHERE faa_eng_type IS NULL) AS eng_type_filled,
    count(*) FILTER (WHERE NOT ({_CODES_LISTED})) AS codes_listed,
    count(*) FILTER (WHERE NOT coalesce(co_owners_num BETWEEN 0 AND 5, false)) AS co_owners_range,
    count(*) FILTER (WHERE NOT coalesce((co_ownership = 'Y') = (co_owners_num >= 1), false)) AS co_ownership_consistent,
    count(*) FILTER (WHERE NOT coalesce(faa_acft_type_acft IN ('4', '5', '6'), false)) AS scope_type,
    count(*) FILTER (WHERE faa_acft_no_eng > 4) AS scope_engines,
    count(*) FILTER (WHERE faa_acft_ac_weight = 'CLASS 4') AS scope_weight,
    count(*) FILTER (WHERE faa_acft_no_seats > 400 OR faa_acft_speed > 400 OR faa_eng_hp > 1500
      OR faa_eng_thrust > 50000 OR veh_age > 50) AS caps,
    count(*) FILTER (WHERE eng_mfr_mdl IS NULL AND NOT (faa_eng_hp IS NULL AND faa_eng_thrust IS NULL
      AND faa_eng_type = 'X' AND faa_eng_hp_char = 'X' AND faa_eng_thrust_char = 'X')) AS unmatched_engine,
    count(*) FILTER (WHERE NOT (start_date >= DATE '2008-01-01' AND end_date <= DATE '2019-12-31')) AS window_in_study,
    count(*) FILTER (WHERE NOT start_date <= end_date) AS window_order,
    count(*) FILTER (WHERE abs(ex - least((date_diff('day', start_date, end_date) + 1) / 365.25::DOUBLE, 1.0)) > 1e-9)
      AS ex_formula,
    count(*) FILTER (WHERE NOT (ex > 0 AND ex <= 1)) AS ex_range,
    count(*) FILTER (WHERE nu_cl < 0) AS nu_cl_nonnegative
  FROM panel) UNPIVOT (violations FOR check_name IN (line_id_unique, aircraft_year_unique, n_number_prefix,
    model_code_length, region_filled, eng_type_filled, codes_listed, co_owners_range, co_ownership_consistent,
    scope_type, scope_engines, scope_weight, caps, unmatched_engine, window_in_study, window_order, ex_formula,
    ex_range, nu_cl_nonnegative))"""
)

UNMATCHED_ENGINE_SHARE = _with(
    """SELECT CAST(year(start_date) AS INTEGER) AS year, count(*) AS line_count,
  count(*) FILTER (WHERE eng_mfr_mdl IS NULL) AS unmatched,
  count(*) FILTER (WHERE eng_mfr_mdl IS NULL) / count(*) AS unmatched_share
FROM panel GROUP BY 1"""
)

# -- frequencies ----------------------------------------------------------------

_AGE_BAND = (
    "CASE WHEN veh_age BETWEEN 0 AND 4 THEN '0-4' WHEN veh_age BETWEEN 5 AND 9 THEN '5-9' "
    "WHEN veh_age BETWEEN 10 AND 19 THEN '10-19' WHEN veh_age BETWEEN 20 AND 29 THEN '20-29' "
    "WHEN veh_age BETWEEN 30 AND 49 THEN '30-49' WHEN veh_age >= 50 THEN '50' END"
)
_FLEET_BAND = (
    "CASE WHEN nu_registered <= 1 THEN '1' WHEN nu_registered BETWEEN 2 AND 4 THEN '2-4' "
    "WHEN nu_registered BETWEEN 5 AND 19 THEN '5-19' WHEN nu_registered BETWEEN 20 AND 99 THEN '20-99' "
    "WHEN nu_registered >= 100 THEN '100+' END"
)

FREQUENCY_BY_AIRCRAFT_TYPE = _measures("faa_acft_type_acft")
FREQUENCY_BY_WEIGHT_AND_KIT = _measures("faa_acft_ac_weight, kit_indyn")
FREQUENCY_BY_MODEL = _measures("mfr_mdl_code, faa_acft_make, faa_acft_model")
FREQUENCY_BY_YEAR = _measures("1", "CAST(year(start_date) AS INTEGER) AS year")
FREQUENCY_BY_REGION = _measures("region", f"region, {_label('region', _REGIONS)} AS region_name")
FREQUENCY_BY_ENGINE_BANDS = _measures("faa_eng_hp_char, faa_eng_thrust_char")
FREQUENCY_BY_AGE_BAND = _measures("1", f"{_AGE_BAND} AS age_band")
FREQUENCY_BY_REGISTRANT_TYPE = _measures(
    "type_registrant", f"type_registrant, {_label('type_registrant', _REGISTRANTS)} AS label"
)
FREQUENCY_BY_SOURCE = _measures("source")
FREQUENCY_BY_FLEET_BAND = _measures("1", f"{_FLEET_BAND} AS fleet_band")
FREQUENCY_BY_NUMBER_REUSE = _measures("nu_n_number")
FREQUENCY_BY_STATE_AND_YEAR = _measures("1, 2", "state, CAST(year(start_date) AS INTEGER) AS year")

FREQUENCY_ROLLUP = _with(
    """SELECT faa_acft_type_acft, faa_acft_ac_weight,
  CAST(grouping(faa_acft_type_acft) + grouping(faa_acft_ac_weight) AS INTEGER) AS level,
  count(DISTINCT unique_id_ac) AS aircraft, count(*) AS line_count, sum(ex) AS exposure,
  CAST(sum(nu_cl) AS BIGINT) AS incidents, CAST(sum(nu_cl) AS DOUBLE) / sum(ex) AS frequency
FROM panel GROUP BY ROLLUP (faa_acft_type_acft, faa_acft_ac_weight)"""
)

KIT_RATE_RATIO = _with(
    """SELECT kit_exposure, kit_incidents, other_exposure, other_incidents, kit_frequency, other_frequency,
  CASE WHEN other_frequency <> 0 THEN kit_frequency / other_frequency END AS rate_ratio
FROM (SELECT *, kit_incidents / kit_exposure AS kit_frequency, other_incidents / other_exposure AS other_frequency
  FROM (SELECT sum(ex) FILTER (WHERE kit_indyn = 'Y') AS kit_exposure,
    CAST(sum(nu_cl) FILTER (WHERE kit_indyn = 'Y') AS BIGINT) AS kit_incidents,
    sum(ex) FILTER (WHERE kit_indyn = 'N') AS other_exposure,
    CAST(sum(nu_cl) FILTER (WHERE kit_indyn = 'N') AS BIGINT) AS other_incidents FROM panel))"""
)

TOP_20_MAKES_BY_INCIDENTS = _with(
    """SELECT CAST(rank AS INTEGER) AS rank, faa_acft_make, aircraft, exposure, incidents, frequency FROM (
  SELECT faa_acft_make, count(DISTINCT unique_id_ac) AS aircraft, sum(ex) AS exposure,
    CAST(sum(nu_cl) AS BIGINT) AS incidents, CAST(sum(nu_cl) AS DOUBLE) / sum(ex) AS frequency,
    row_number() OVER (ORDER BY sum(nu_cl) DESC, sum(ex) DESC, faa_acft_make ASC NULLS LAST) AS rank
  FROM panel GROUP BY faa_acft_make) WHERE rank <= 20"""
)

TOP_10_OWNER_FLEETS = _with(
    """SELECT CAST(t.rank AS INTEGER) AS rank, t.owner AS name, t.nu_registered,
  coalesce(sum(p.ex), 0.0) AS exposure, CAST(coalesce(sum(p.nu_cl), 0) AS BIGINT) AS incidents,
  CASE WHEN sum(p.ex) > 0 THEN sum(p.nu_cl) / sum(p.ex) END AS frequency
FROM (SELECT owner, nu_registered, row_number() OVER (ORDER BY nu_registered DESC, owner) AS rank FROM fleet) t
LEFT JOIN ac a ON regexp_replace(a.name, '\\s+', ' ', 'g') = t.owner
LEFT JOIN panel p ON p.n_number = a.n_number AND p.serial_number IS NOT DISTINCT FROM a.serial_number
WHERE t.rank <= 10 GROUP BY t.rank, t.owner, t.nu_registered"""
)

# -- model inputs ---------------------------------------------------------------

_TOP_MAKES = """top_makes AS (
  SELECT faa_acft_make FROM panel WHERE faa_acft_make IS NOT NULL GROUP BY 1
  ORDER BY count(*) DESC, faa_acft_make LIMIT 50)"""

POOLED_MAKES = f"""WITH {STEPS}, {_TOP_MAKES}
SELECT p.faa_acft_make AS level, count(*) AS line_count,
  CASE WHEN p.faa_acft_make IN (SELECT faa_acft_make FROM top_makes) THEN p.faa_acft_make ELSE 'OTHER' END AS pooled
FROM panel p GROUP BY p.faa_acft_make"""

_FRAME = f"""frame AS (
  SELECT n_number, serial_number, start_date, faa_acft_type_acft, coalesce(faa_acft_ac_weight, 'NONE') AS faa_acft_ac_weight,
    faa_eng_hp_char, faa_eng_thrust_char, kit_indyn, co_ownership, region, coalesce(airworthiness, 'NONE') AS airworthiness,
    {_AGE_BAND} AS age_band,
    CASE WHEN faa_acft_make IN (SELECT faa_acft_make FROM top_makes) THEN faa_acft_make ELSE 'OTHER' END AS make_pooled,
    ln(ex) AS "offset", nu_cl AS label
  FROM panel)"""

MODEL_FEATURE_FRAME = f"WITH {STEPS}, {_TOP_MAKES}, {_FRAME}\nSELECT * FROM frame"

GLM_INPUT = f"""WITH {STEPS}, {_TOP_MAKES}, {_FRAME}
SELECT faa_acft_type_acft, faa_eng_hp_char, kit_indyn, age_band, count(*) AS line_count, sum(exp("offset")) AS exposure,
  CAST(sum(label) AS BIGINT) AS incidents
FROM frame GROUP BY ALL"""

ONE_FACTOR_RATES_BY_TYPE = _with(
    """SELECT level, exposure, incidents, rate, rate / ref_rate AS rate_ratio,
  CASE WHEN rate > 0 THEN ln(rate / ref_rate) END AS coefficient, level = ref_level AS is_reference
FROM (SELECT *, first(level ORDER BY exposure DESC, level) OVER () AS ref_level,
  first(rate ORDER BY exposure DESC, level) OVER () AS ref_rate
  FROM (SELECT faa_acft_type_acft AS level, sum(ex) AS exposure, CAST(sum(nu_cl) AS BIGINT) AS incidents,
    sum(nu_cl) / sum(ex) AS rate FROM panel GROUP BY 1))"""
)

INCIDENTS_BY_TYPE_AND_INJURY = _with(
    """SELECT s.type_acft AS faa_acft_type_acft, i.highest_injury, count(*) AS incidents, e.exposure,
  count(*) / e.exposure AS frequency
FROM best b
JOIN scoped s ON b.n_number = s.n_number AND b.aircraft_serial IS NOT DISTINCT FROM s.serial_number
JOIN inc i ON b.ev_id = i.ev_id AND b.aircraft_key = i.aircraft_key
JOIN (SELECT faa_acft_type_acft, sum(ex) AS exposure FROM panel GROUP BY 1) e ON e.faa_acft_type_acft = s.type_acft
GROUP BY s.type_acft, i.highest_injury, e.exposure"""
)

REGISTRATIONS_STARTED = _with(
    """SELECT CAST(year(cert_issue_date) AS INTEGER) AS year, source, count(*) AS aircraft FROM ac
WHERE cert_issue_date BETWEEN DATE '2008-01-01' AND DATE '2019-12-31' GROUP BY ALL"""
)

EXPECTED_INCIDENTS_BY_AGE = _with(
    """SELECT type_acft AS faa_acft_type_acft, CAST(age AS INTEGER) AS age_days, incidents, at_risk, incidents / at_risk AS hazard,
  sum(incidents / at_risk) OVER (PARTITION BY type_acft ORDER BY age) AS expected_incidents
FROM (
  SELECT e.type_acft, e.age, e.incidents, count(*) AS at_risk
  FROM (SELECT s.type_acft, b.event_date - s.cert_issue_date AS age, count(*) AS incidents
        FROM best b JOIN scoped s ON b.n_number = s.n_number AND b.aircraft_serial IS NOT DISTINCT FROM s.serial_number GROUP BY ALL) e
  JOIN scoped s ON s.type_acft = e.type_acft AND s.cert_issue_date + CAST(e.age AS INTEGER) BETWEEN s.span_start AND s.span_end
  GROUP BY ALL)"""
)

_NINE_FACTORS = (
    "faa_acft_type_acft, faa_acft_ac_weight, faa_eng_hp_char, faa_eng_thrust_char, kit_indyn, co_ownership, region, "
    "airworthiness, age_band"
)
SEGMENTS_WITH_EXCESS = f"""WITH {STEPS}, {_TOP_MAKES}, {_FRAME},
whole AS (SELECT sum(exp("offset")) AS e, sum(label) AS n FROM frame),
cube AS (
  SELECT {_NINE_FACTORS}, CAST(9 - bit_count(GROUPING({_NINE_FACTORS})) AS INTEGER) AS factors, sum(exp("offset")) AS exposure,
    CAST(sum(label) AS BIGINT) AS incidents FROM frame GROUP BY CUBE ({_NINE_FACTORS}))
SELECT *, (incidents - expected) / sqrt(expected) AS excess
FROM (SELECT cube.*, exposure * n / e AS expected FROM cube, whole WHERE factors > 0 AND exposure >= 0.01 * e AND n > 0)
WHERE (incidents - expected) / sqrt(expected) >= 3"""

# Each registered day is a row here; runs of days without a gap are then counted.
REGISTERED_PERIODS = _with(
    """SELECT n_number, serial_number, min(day) AS period_start, max(day) AS period_end, CAST(count(*) AS INTEGER) AS days,
  CAST(count(*) FILTER (WHERE outside) AS INTEGER) AS days_outside_span
FROM (
  SELECT d.n_number, d.serial_number, d.day, coalesce(d.day NOT BETWEEN s.span_start AND s.span_end, true) AS outside,
    date_diff('day', DATE '2000-01-01', d.day) - row_number() OVER (PARTITION BY d.n_number, d.serial_number ORDER BY d.day) AS run
  FROM (
    SELECT DISTINCT n_number, serial_number, CAST(unnest(generate_series(greatest(cert_issue_date, DATE '2008-01-01'),
      CASE WHEN expiration_date IS NOT NULL THEN least(expiration_date, DATE '2019-12-31')
           WHEN source = 'master' THEN DATE '2019-12-31' END, INTERVAL 1 DAY)) AS DATE) AS day
    FROM acc) d
  LEFT JOIN spans s ON d.n_number = s.n_number AND d.serial_number IS NOT DISTINCT FROM s.serial_number)
GROUP BY n_number, serial_number, run"""
)

_COUNTED = """best b JOIN scoped s ON b.n_number = s.n_number AND b.aircraft_serial IS NOT DISTINCT FROM s.serial_number"""

INCIDENTS_TO_COME = f"""WITH {STEPS},
reports AS (
  SELECT b.match_year AS i, greatest(b.match_year, year(f.at)) AS r FROM {_COUNTED}
  JOIN (SELECT ev_id, min(received_at) AS at FROM occurrences GROUP BY 1) f ON b.ev_id = f.ev_id),
cells AS (
  SELECT y, i, d, (SELECT count(*) FROM reports WHERE reports.i = g.i AND r <= g.i + g.d) AS c
  FROM (SELECT y, i, unnest(range(0, y - i + 1)) AS d FROM (
    SELECT y, unnest(range(2008, y + 1)) AS i FROM (SELECT unnest([2016, 2019]) AS y))) g),
growth AS (
  SELECT a.y, a.d, coalesce(sum(b.c) / nullif(sum(a.c), 0), 1) AS f
  FROM cells a JOIN cells b ON a.y = b.y AND a.i = b.i AND b.d = a.d + 1 GROUP BY 1, 2),
years AS (SELECT year(start_date) AS i, sum(ex) AS exposure FROM panel GROUP BY 1),
latest AS (
  SELECT c.*, coalesce((SELECT product(f) FROM growth g WHERE g.y = c.y AND g.d >= c.d), 1) AS factor,
    (SELECT count(*) FROM reports WHERE reports.i = c.i) AS to_date
  FROM cells c WHERE d = y - i)
SELECT CAST(y AS INTEGER) AS closing_year, CAST(l.i AS INTEGER) AS event_year, coalesce(exposure, 0) AS exposure, c AS reported, factor,
  c * factor AS expected, c * factor / exposure AS frequency, to_date AS reported_to_date
FROM latest l LEFT JOIN years ON l.i = years.i"""

ORACLE: dict[str, str] = {
    "normalise_registration_number": NORMALISED_NUMBERS,
    "active_registrations_typed": ACTIVE_REGISTRATIONS,
    "deregistered_registrations_typed": DEREGISTERED_REGISTRATIONS,
    "combined_registry": COMBINED_REGISTRY,
    "registry_rejects": REJECTED_LINES_PER_REASON,
    "one_row_per_aircraft": AIRCRAFT_KEPT,
    "duplicate_registrations": DUPLICATED_AIRCRAFT,
    "owner_fleet_size": AIRCRAFT_PER_OWNER,
    "number_reuse_count": AIRCRAFT_PER_NUMBER,
    "certification_codes": CERTIFICATION_CLASSES,
    "registry_features": AIRCRAFT_FEATURES,
    "registration_spans": SPANS,
    "overlapping_holders": OVERLAPPING_HOLDER_PAIRS,
    "registry_number_history": NUMBER_HOLDER_HISTORY,
    "fleet_on_date": FLEET_ON_2015_07_01,
    "aircraft_lookup_clean": AIRCRAFT_LOOKUP,
    "engine_lookup_clean": ENGINE_LOOKUP,
    "engine_buckets": ENGINE_BUCKETS,
    "aircraft_in_scope": AIRCRAFT_IN_SCOPE,
    "aircraft_attributes": AIRCRAFT_ATTRIBUTES,
    "aircraft_with_engine": AIRCRAFT_ENGINES,
    "aircraft_year_windows": YEAR_WINDOWS,
    "incidents_typed": TYPED_INCIDENTS,
    "ingest_incidents": TYPED_INCIDENTS,
    "incidents_in_study": INCIDENTS_IN_STUDY,
    "incident_candidates": INCIDENT_CANDIDATES,
    "incident_best_match": INCIDENT_BEST_MATCH,
    "incident_counts": INCIDENT_COUNTS,
    "unmatched_incidents": UNMATCHED_INCIDENTS,
    "incident_match_rate_by_year": MATCH_RATE_PER_YEAR,
    "late_incident_reports": REPORTING_LAGS,
    "panel_model_view": PANEL_MODEL_VIEW,
    "engine_match_rate": UNMATCHED_ENGINE_SHARE,
    "frequency_by_aircraft_type": FREQUENCY_BY_AIRCRAFT_TYPE,
    "frequency_by_factors": FREQUENCY_BY_WEIGHT_AND_KIT,
    "frequency_rollup": FREQUENCY_ROLLUP,
    "frequency_by_model": FREQUENCY_BY_MODEL,
    "frequency_by_year": FREQUENCY_BY_YEAR,
    "frequency_by_engine_bands": FREQUENCY_BY_ENGINE_BANDS,
    "frequency_by_age": FREQUENCY_BY_AGE_BAND,
    "frequency_by_source": FREQUENCY_BY_SOURCE,
    "fleet_size_band_frequency": FREQUENCY_BY_FLEET_BAND,
    "number_reuse_frequency": FREQUENCY_BY_NUMBER_REUSE,
    "state_exposure_summary": FREQUENCY_BY_STATE_AND_YEAR,
    "kit_built_rate_ratio": KIT_RATE_RATIO,
    "top_makes_by_incidents": TOP_20_MAKES_BY_INCIDENTS,
    "largest_owner_fleets": TOP_10_OWNER_FLEETS,
    "one_factor_glm_closed_form": ONE_FACTOR_RATES_BY_TYPE,
    "incident_severity_by_type": INCIDENTS_BY_TYPE_AND_INJURY,
    "registrations_started_per_year": REGISTRATIONS_STARTED,
    "aircraft_registered_periods": REGISTERED_PERIODS,
    "expected_incidents_by_age": EXPECTED_INCIDENTS_BY_AGE,
    "incidents_still_to_come": INCIDENTS_TO_COME,
}
