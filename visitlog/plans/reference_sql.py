"""Independent DuckDB statements of what the jobs compute, used by the tests.

Each constant is one SQL query over the stored tables registered as views
under their own names (``log_lines``, ``count_lines``, ``lineitem``).  They
restate the record rules without Spark: one final ``\\r`` removed, blank lines
and each file's line 0 skipped, ``string_split`` after trimming trailing
commas (DuckDB lists are one-based, so field 20 is ``f[21]``).

DuckDB's ``lower`` maps ``İ`` to a plain ``i`` and every ``Σ`` to ``σ``;
:data:`_LOWER` first rewrites those two letters the way full Unicode case
mapping does, so keys agree with Spark's ``lower``.
"""

from __future__ import annotations

# Records of log_lines with their fields; width = len(f).
_RECORDS = r"""
records AS (
  SELECT file_name, line_no, line,
         CASE WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ','), ',') END AS f
  FROM (
    SELECT file_name, line_no,
           CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS line
    FROM log_lines WHERE line_no > 0
  ) WHERE line <> ''
)"""

_DATE = r"'^(\d{1,2})/(\d{1,2})/(\d{4})\s'"


def _lower(expr: str) -> str:
    return (
        "lower(regexp_replace(replace(" + expr + ", 'İ', 'i' || chr(775)), "
        "'(\\pL)Σ(\\PL|$)', '\\1ς\\2', 'g'))"
    )


_VISITOR = _lower("f[1] || '_' || f[2] || '_' || f[3]")
_VISITEE = _lower("f[20] || '_' || f[21]")
_PAIR = _lower("f[1] || '_' || f[2] || '_' || f[3] || '_&&_' || f[20] || '_' || f[21]")
_LOCATION = _lower("f[22]")
_MONTH = (
    f"CASE WHEN regexp_matches(f[12], {_DATE}) THEN regexp_extract(f[12], {_DATE}, 1) || '-' || "
    f"regexp_extract(f[12], {_DATE}, 3) ELSE 'NULL-NULL' END"
)
_CAL_MONTH = f"CASE WHEN regexp_matches(f[12], {_DATE}) THEN CAST(regexp_extract(f[12], {_DATE}, 1) AS INTEGER) END"
_CAL_YEAR = f"CAST(regexp_extract(f[12], {_DATE}, 3) AS INTEGER)"


def _counts(key: str, where: str) -> str:
    return (
        f"WITH {_RECORDS}\n"
        f"SELECT {key} AS key, count(*)::BIGINT AS n FROM records WHERE {where} GROUP BY 1"
    )


def _top(key: str, where: str, blank: bool = True) -> str:
    keep = "" if blank else " WHERE key <> ''"
    return f"SELECT key, n FROM ({_counts(key, where)}){keep} ORDER BY n DESC, key LIMIT 10"


def _top_per_group(grp: str, key: str, where: str) -> str:
    return (
        f"WITH {_RECORDS}, c AS (SELECT {grp} AS grp, {key} AS key, count(*)::BIGINT AS n "
        f"FROM records WHERE {where} GROUP BY 1, 2) "
        "SELECT grp, key, n FROM c QUALIFY row_number() OVER (PARTITION BY grp ORDER BY n DESC, key) <= 10"
    )


VISITOR_COUNTS = _counts(_VISITOR, "len(f) >= 3")
VISITEE_COUNTS = _counts(_VISITEE, "len(f) >= 21")
PAIR_COUNTS = _counts(_PAIR, "len(f) >= 21")
LOCATION_COUNTS = _counts(_LOCATION, "len(f) >= 22")

TOP_VISITORS = _top(_VISITOR, "len(f) >= 3")
TOP_VISITEES = _top(_VISITEE, "len(f) >= 21")
TOP_PAIRS = _top(_PAIR, "len(f) >= 21")
TOP_LOCATIONS = _top(_LOCATION, "len(f) >= 22", blank=False)
MONTHLY_VISITS = _counts(_MONTH, "len(f) >= 12")
MONTHLY_VISITS_TO = _counts(_MONTH, "len(f) >= 21 AND f[21] = 'POTUS'")

TOP_VISITORS_OF_POTUS = _top(_VISITOR, "len(f) >= 21 AND f[21] = 'POTUS'")
TOP_LOCATIONS_OF_POTUS = _top(_LOCATION, "len(f) >= 22 AND f[21] = 'POTUS'", blank=False)

TOP_VISITORS_PER_MONTH = _top_per_group(_MONTH, _VISITOR, "len(f) >= 12")
TOP_VISITEES_PER_MONTH = _top_per_group(_MONTH, _VISITEE, "len(f) >= 21")
TOP_LOCATIONS_PER_MONTH = _top_per_group(_MONTH, _LOCATION, "len(f) >= 22 AND f[22] <> ''")
TOP_VISITEES_PER_LOCATION = _top_per_group(_LOCATION, _VISITEE, "len(f) >= 22 AND f[22] <> ''")
TOP_VISITORS_PER_VISITEE = _top_per_group(_VISITEE, _VISITOR, "len(f) >= 21")
TOP_HOSTS_PER_VISITOR = _top_per_group(_VISITOR, _VISITEE, "len(f) >= 21")

MONTHLY_VISITS_BY_VISITEE = (
    f"WITH {_RECORDS} SELECT {_VISITEE} AS visitee, {_MONTH} AS month, count(*)::BIGINT AS n "
    "FROM records WHERE len(f) >= 21 GROUP BY 1, 2"
)
MONTHLY_VISITS_BY_LOCATION = (
    f"WITH {_RECORDS} SELECT {_LOCATION} AS location, {_MONTH} AS month, count(*)::BIGINT AS n "
    "FROM records WHERE len(f) >= 22 GROUP BY 1, 2"
)

SCAN_LINES = (
    "SELECT file_name, CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS line "
    "FROM log_lines"
)
SCAN_LOGS = f"WITH {_RECORDS} SELECT file_name, line_no, line FROM records"
COUNT_RECORDS = "SELECT count(*)::BIGINT AS n FROM log_lines WHERE line_no > 0"
PARSE_VISITS = (
    f"WITH {_RECORDS} SELECT file_name, line_no, f[1] AS visitor_last, f[2] AS visitor_first, "
    "f[3] AS visitor_mid, f[12] AS appt_start, f[20] AS visitee_last, f[21] AS visitee_first, "
    "f[22] AS location, len(f)::INTEGER AS n_fields FROM records"
)

LINE_WIDTH_PROFILE = (
    f"WITH {_RECORDS} SELECT len(f)::INTEGER AS width, count(*)::BIGINT AS n FROM records GROUP BY 1"
)
RELEASE_FILE_PROFILE = f"""
WITH {_RECORDS},
lines AS (
  SELECT file_name, line_no,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text,
         suffix(line, chr(13)) AS cr
  FROM log_lines
),
per_file AS (
  SELECT file_name, count(*)::BIGINT AS n_lines,
         count(*) FILTER (WHERE line_no > 0 AND text = '')::BIGINT AS n_blank,
         bool_or(cr) AS crlf
  FROM lines GROUP BY 1
),
per_rec AS (
  SELECT file_name, count(*)::BIGINT AS n_records,
         count(*) FILTER (WHERE len(f) >= 3)::BIGINT AS n_w3,
         count(*) FILTER (WHERE len(f) >= 12)::BIGINT AS n_w12,
         count(*) FILTER (WHERE len(f) >= 21)::BIGINT AS n_w21,
         count(*) FILTER (WHERE len(f) >= 22)::BIGINT AS n_w22
  FROM records GROUP BY 1
)
SELECT p.file_name, n_lines, n_blank, coalesce(n_records, 0)::BIGINT AS n_records,
       coalesce(n_w3, 0)::BIGINT AS n_w3, coalesce(n_w12, 0)::BIGINT AS n_w12,
       coalesce(n_w21, 0)::BIGINT AS n_w21, coalesce(n_w22, 0)::BIGINT AS n_w22, crlf
FROM per_file p LEFT JOIN per_rec r USING (file_name)
"""
QUARANTINE_SHORT_RECORDS = (
    f"WITH {_RECORDS} SELECT file_name, line_no, line, len(f)::INTEGER AS width FROM records WHERE len(f) < 3"
)
UNMATCHED_APPOINTMENT_STARTS = (
    f"WITH {_RECORDS} SELECT f[12] AS appt_start, count(*)::BIGINT AS n FROM records "
    f"WHERE len(f) >= 12 AND NOT regexp_matches(f[12], {_DATE}) GROUP BY 1"
)
DUPLICATE_RECORDS = (
    f"WITH {_RECORDS} SELECT line, count(*)::BIGINT AS n, count(DISTINCT file_name)::BIGINT AS n_files "
    "FROM records GROUP BY 1 HAVING count(*) >= 2"
)
RELEASE_OVERLAP = f"""
WITH {_RECORDS}, d AS (SELECT DISTINCT file_name, line FROM records)
SELECT a.file_name AS file_a, b.file_name AS file_b, count(*)::BIGINT AS n_shared
FROM d a JOIN d b ON a.line = b.line AND a.file_name < b.file_name
GROUP BY 1, 2
"""
VISITOR_KEY_VARIANTS = f"""
WITH {_RECORDS}, k AS (
  SELECT f[1] || '_' || f[2] || '_' || f[3] AS raw_key,
         {_lower("trim(f[1], ' ' || chr(9)) || '_' || trim(f[2], ' ' || chr(9)) || '_' || trim(f[3], ' ' || chr(9))")}
           AS norm_key
  FROM records WHERE len(f) >= 3
)
SELECT norm_key, count(DISTINCT raw_key)::BIGINT AS n_variants, count(*)::BIGINT AS n
FROM k GROUP BY 1 HAVING count(DISTINCT raw_key) >= 2
"""
HOST_FILTER_NEAR_MISSES = f"""
WITH {_RECORDS}
SELECT f[20] AS visitee_last, f[21] AS visitee_first, count(*)::BIGINT AS n
FROM records
WHERE len(f) >= 21 AND f[21] <> 'POTUS'
  AND (upper(trim(f[20], ' ')) = 'POTUS' OR upper(trim(f[21], ' ')) = 'POTUS')
GROUP BY 1, 2
"""

_VALID_MONTHS = f"""
WITH {_RECORDS}, m AS (
  SELECT {_CAL_YEAR} AS year, {_CAL_MONTH} AS month, {_VISITOR} AS key
  FROM records WHERE len(f) >= 12 AND regexp_matches(f[12], {_DATE})
), v AS (SELECT * FROM m WHERE month BETWEEN 1 AND 12)"""

MONTHLY_SERIES = f"""
{_VALID_MONTHS},
c AS (SELECT year * 12 + month - 1 AS idx, count(*)::BIGINT AS n FROM v GROUP BY 1),
r AS (SELECT range AS idx FROM range((SELECT min(idx) FROM c), (SELECT max(idx) FROM c) + 1))
SELECT (r.idx // 12)::INTEGER AS year, (r.idx % 12 + 1)::INTEGER AS month, coalesce(c.n, 0)::BIGINT AS n
FROM r LEFT JOIN c USING (idx)
"""
ROLLING_QUARTER_VISITS = f"""
{_VALID_MONTHS},
c AS (SELECT year * 12 + month - 1 AS idx, count(*)::BIGINT AS n FROM v GROUP BY 1),
r AS (SELECT range AS idx FROM range((SELECT min(idx) FROM c), (SELECT max(idx) FROM c) + 1)),
s AS (SELECT r.idx, coalesce(c.n, 0)::BIGINT AS n FROM r LEFT JOIN c USING (idx))
SELECT (idx // 12)::INTEGER AS year, (idx % 12 + 1)::INTEGER AS month, n,
       (sum(n) OVER (ORDER BY idx RANGE BETWEEN 2 PRECEDING AND CURRENT ROW))::BIGINT AS n_3m
FROM s
"""
VISITOR_ACTIVITY_SPAN = f"""
{_VALID_MONTHS}
SELECT key,
       strftime(make_date(min(year * 12 + month - 1) // 12, min(year * 12 + month - 1) % 12 + 1, 1), '%Y-%m')
         AS first_month,
       strftime(make_date(max(year * 12 + month - 1) // 12, max(year * 12 + month - 1) % 12 + 1, 1), '%Y-%m')
         AS last_month,
       count(*)::BIGINT AS n, count(DISTINCT year * 12 + month)::BIGINT AS n_months
FROM v GROUP BY 1
"""
VISITS_PER_VISITOR_HISTOGRAM = (
    f"SELECT n, count(*)::BIGINT AS n_visitors FROM ({VISITOR_COUNTS}) GROUP BY 1"
)
DISTINCT_VISITORS_PER_MONTH = (
    f"WITH {_RECORDS} SELECT {_MONTH} AS key, count(DISTINCT {_VISITOR})::BIGINT AS n_visitors "
    "FROM records WHERE len(f) >= 12 GROUP BY 1"
)
MONTHLY_VISITS_DEDUPLICATED = (
    f"WITH {_RECORDS} SELECT {_MONTH} AS key, count(DISTINCT line)::BIGINT AS n "
    "FROM records WHERE len(f) >= 12 GROUP BY 1"
)
LATE_RECORD_PROFILE = f"""
WITH {_RECORDS},
landed AS (SELECT file_name, max(landed_at) AS landed_at FROM log_lines GROUP BY 1),
dated AS (
  SELECT r.file_name,
         try_strptime(regexp_extract(f[12], {_DATE}, 3) || '-' || regexp_extract(f[12], {_DATE}, 1) || '-' ||
                      regexp_extract(f[12], {_DATE}, 2), '%Y-%m-%d')::DATE AS d
  FROM records r WHERE len(f) >= 12 AND regexp_matches(f[12], {_DATE})
)
SELECT l.file_name,
       count(d.d)::BIGINT AS n_dated,
       count(d.d) FILTER (WHERE (timezone('UTC', l.landed_at))::DATE - d.d > 120)::BIGINT AS n_late
FROM landed l LEFT JOIN dated d USING (file_name)
WHERE l.landed_at IS NOT NULL
GROUP BY 1
"""

_SAVED = r"""
saved AS (SELECT DISTINCT run_id, report, shard, line_no, line, written_at FROM count_lines),
checked AS (
  SELECT *,
    CASE WHEN line = '' THEN 'blank'
         WHEN strpos(line, chr(9)) = 0 THEN 'no_tab'
         WHEN length(line) - length(replace(line, chr(9), '')) >= 2 THEN 'extra_tab'
         WHEN NOT regexp_full_match(split_part(line, chr(9), 2), '-?[0-9]+')
              OR try_cast(split_part(line, chr(9), 2) AS BIGINT) IS NULL THEN 'bad_count'
    END AS reason
  FROM saved
)"""

VALIDATE_SAVED_COUNTS = (
    f"WITH {_SAVED} SELECT run_id, report, shard, line_no, line, reason FROM checked WHERE reason IS NOT NULL"
)
LOAD_SAVED_COUNTS = f"""
WITH {_SAVED}
SELECT run_id, report, shard, line_no, split_part(line, chr(9), 1) AS key,
       CAST(split_part(line, chr(9), 2) AS BIGINT) AS n
FROM checked
WHERE run_id NOT IN (SELECT run_id FROM checked WHERE reason IS NOT NULL)
"""
RANK_SAVED_COUNTS = f"""
SELECT run_id, report, key, n FROM ({LOAD_SAVED_COUNTS}) WHERE key <> ''
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY n DESC, key) <= 10
"""
MERGE_VISITOR_TOTALS = f"""
SELECT key, sum(n)::BIGINT AS n FROM (
  SELECT key, n FROM ({LOAD_SAVED_COUNTS}) WHERE report = 'visitor'
  UNION ALL
  SELECT key, n FROM ({VISITOR_COUNTS})
) GROUP BY 1
"""
EXPORT_RELEASE_FILES = (
    "SELECT file_name, count(*)::BIGINT AS n_lines, sum(strlen(line) + 1)::BIGINT AS n_bytes "
    "FROM log_lines GROUP BY 1"
)
STREAMING_RELEASE_INGEST = f"""
WITH {_RECORDS}, landed AS (SELECT file_name, max(landed_at) AS landed_at FROM log_lines GROUP BY 1)
SELECT r.file_name, r.line_no, r.line, l.landed_at FROM records r JOIN landed l USING (file_name)
"""

VISITS_BY_WEEKDAY = f"""
WITH {_RECORDS}, d AS (
  SELECT try_strptime(regexp_extract(f[12], {_DATE}, 3) || '-' || regexp_extract(f[12], {_DATE}, 1) || '-' ||
                      regexp_extract(f[12], {_DATE}, 2), '%Y-%m-%d')::DATE AS d
  FROM records WHERE len(f) >= 12 AND regexp_matches(f[12], {_DATE})
)
SELECT isodow(d)::INTEGER AS weekday, count(*)::BIGINT AS n FROM d WHERE d IS NOT NULL GROUP BY 1
"""
VISITS_BY_HOUR = rf"""
WITH {_RECORDS}, h AS (
  SELECT CAST(regexp_extract(f[12], '^\d{{1,2}}/\d{{1,2}}/\d{{4}}\s+(\d{{1,2}}):\d{{2}}', 1) AS INTEGER) AS hour
  FROM records WHERE len(f) >= 12 AND regexp_matches(f[12], '^\d{{1,2}}/\d{{1,2}}/\d{{4}}\s+(\d{{1,2}}):\d{{2}}')
)
SELECT hour, count(*)::BIGINT AS n FROM h WHERE hour BETWEEN 0 AND 23 GROUP BY 1
"""
HOST_VISITOR_CONCENTRATION = f"""
WITH {_RECORDS}, p AS (
  SELECT {_VISITEE} AS visitee, {_VISITOR} AS visitor, count(*)::BIGINT AS c
  FROM records WHERE len(f) >= 21 GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY visitee ORDER BY c DESC, visitor) AS rk,
         sum(c) OVER (PARTITION BY visitee) AS n, count(*) OVER (PARTITION BY visitee) AS n_visitors
  FROM p
)
SELECT visitee, n::BIGINT AS n, n_visitors::BIGINT AS n_visitors, visitor AS top_visitor, c AS top_n,
       c / n AS top_share
FROM r WHERE rk = 1
"""

VISITOR_RETURN_INTERVALS = f"""
WITH {_RECORDS}, d AS (
  SELECT DISTINCT {_VISITOR} AS key,
         try_strptime(regexp_extract(f[12], {_DATE}, 3) || '-' || regexp_extract(f[12], {_DATE}, 1) || '-' ||
                      regexp_extract(f[12], {_DATE}, 2), '%Y-%m-%d')::DATE AS d
  FROM records WHERE len(f) >= 12 AND regexp_matches(f[12], {_DATE})
), g AS (
  SELECT key, d - lag(d) OVER (PARTITION BY key ORDER BY d) AS gap FROM d WHERE d IS NOT NULL
)
SELECT key, count(*)::BIGINT AS n_dates, min(gap)::INTEGER AS min_gap, avg(gap)::DOUBLE AS avg_gap,
       max(gap)::INTEGER AS max_gap
FROM g GROUP BY 1 HAVING count(*) >= 2
"""

CANCELLED_APPOINTMENTS_BY_MONTH = (
    f"WITH {_RECORDS} SELECT {_MONTH} AS key, count(*)::BIGINT AS n FROM records "
    "WHERE len(f) >= 14 AND f[14] <> '' GROUP BY 1"
)

_PERSON = _lower("f[1] || '_' || f[2]")
_FIRST_MONTH = f"""CASE WHEN regexp_matches(f[12], {_DATE}) AND regexp_extract(f[12], {_DATE}, 1)::INT BETWEEN 1 AND 12
  THEN regexp_extract(f[12], {_DATE}, 3) || '-' || lpad(regexp_extract(f[12], {_DATE}, 1), 2, '0') END"""
VISITORS_WHO_HOST = f"""
WITH {_RECORDS},
named AS (SELECT {_PERSON} AS visitor, {_VISITEE} AS host, {_FIRST_MONTH} AS month FROM records WHERE len(f) >= 21),
visiting AS (SELECT visitor AS person, count(*)::BIGINT AS n_visits, min(month) AS first_visit FROM named GROUP BY 1),
hosting AS (SELECT host AS person, count(*)::BIGINT AS n_hosted, min(month) AS first_hosted FROM named GROUP BY 1)
SELECT person, n_visits, n_hosted, first_visit, first_hosted FROM visiting JOIN hosting USING (person) WHERE person <> '_'
"""
RELATED_HOSTS = f"""
WITH {_RECORDS},
links AS (SELECT DISTINCT {_VISITEE} AS host, {_VISITOR} AS visitor FROM records WHERE len(f) >= 21),
sizes AS (SELECT host, count(*) AS size FROM links GROUP BY 1),
shared AS (SELECT a.host, b.host AS other, count(*)::BIGINT AS n_shared
           FROM links a JOIN links b ON a.visitor = b.visitor AND a.host <> b.host GROUP BY 1, 2)
SELECT s.host, s.other, n_shared, n_shared / (x.size + y.size - n_shared)::DOUBLE AS similarity
FROM shared s JOIN sizes x ON s.host = x.host JOIN sizes y ON s.other = y.host
QUALIFY row_number() OVER (PARTITION BY s.host ORDER BY similarity DESC, s.other) <= 10
"""


def _minute(field: str) -> str:
    return (
        f"CASE WHEN regexp_matches({field}, '^\\d{{1,2}}/\\d{{1,2}}/\\d{{4}} \\d{{1,2}}:\\d{{2}}$') "
        f"THEN try_strptime({field}, '%m/%d/%Y %H:%M') END"
    )


DAILY_PEAK_OCCUPANCY = f"""
WITH {_RECORDS},
stays AS (SELECT DISTINCT line, {_minute('f[7]')} AS since, {_minute('f[9]')} AS until FROM records),
real AS (SELECT since, until FROM stays WHERE until > since),
days AS (SELECT since::DATE AS day, count(*)::BIGINT AS n_arrivals FROM real GROUP BY 1),
moments AS (SELECT since AS moment FROM real UNION SELECT day::TIMESTAMP FROM days),
inside AS (SELECT moment, count(since)::BIGINT AS n FROM moments LEFT JOIN real ON since <= moment AND until > moment GROUP BY 1)
SELECT day, n_arrivals, max(n) AS peak, arg_min(moment, (-n, moment)) AS peak_at
FROM days JOIN inside ON moment::DATE = day GROUP BY 1, 2
"""


def _time(field: str) -> str:
    text = f"trim({field})"
    day, clock = r"^\d{1,2}/\d{1,2}/", r"( \d{1,2}:\d{2})"
    return (
        f"CASE WHEN regexp_matches({text}, '{day}\\d{{4}}{clock}$') THEN try_strptime({text}, '%m/%d/%Y %H:%M') "
        f"WHEN regexp_matches({text}, '{day}\\d{{4}}$') THEN try_strptime({text}, '%m/%d/%Y') "
        f"WHEN regexp_matches({text}, '{day}\\d{{2}}{clock}?$') "
        f"THEN try_strptime(regexp_replace({text}, '^(.*/)(\\d\\d)( .*)?$', '\\1' || '20' || '\\2\\3'), ['%m/%d/%Y %H:%M', '%m/%d/%Y']) "
        f"WHEN regexp_matches({text}, '^\\d{{4}}-\\d\\d-\\d\\dT\\d\\d:\\d\\d:\\d\\d$') THEN try_strptime({text}, '%Y-%m-%dT%H:%M:%S') END"
    )


TYPED_VISITS = f"""
WITH {_RECORDS},
headers AS (SELECT DISTINCT file_name, regexp_replace(line, '\\r$', '') AS line FROM log_lines WHERE line_no = 0),
quoted AS (
  SELECT file_name, line_no,
         list_transform(regexp_extract_all(',' || line, ',((?:[^",]|"[^"]*(?:"|$))*)', 1), lambda x: replace(x, '"', '')) AS q
  FROM records ANTI JOIN headers USING (file_name, line)
)
SELECT file_name, line_no, q[1] AS visitor_last, q[2] AS visitor_first, q[3] AS visitor_mid, q[20] AS visitee_last,
       q[21] AS visitee_first, q[22] AS location, {_time('q[7]')} AS arrived_at, {_time('q[9]')} AS departed_at, {_time('q[12]')} AS appt_start
FROM quoted WHERE len(q) = 28 AND array_to_string(q, '') <> ''
"""
