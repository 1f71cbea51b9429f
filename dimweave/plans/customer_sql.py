"""Reference SQL (DuckDB dialect) for the customer jobs, used by the tests as an independent check.

Each constant reads the landed tables as views named after them (``customer_dim``,
``cust_extract``) and states what the job of the same purpose returns.
"""

AS_OF = "TIMESTAMPTZ '2024-04-01 00:00:00+00'"
OPEN_END = "TIMESTAMPTZ '9999-12-31 23:59:59+00'"


def date_text(col: str, century_start: int = 1944) -> str:
    """dd-MMM-yy text (also d-MMM-yy, d-MMM-yyyy, any case) to DATE, two-digit years windowed."""
    day = f"lpad(split_part({col}, '-', 1), 2, '0')"
    month = f"upper(substr(split_part({col}, '-', 2), 1, 1)) || lower(substr(split_part({col}, '-', 2), 2))"
    year = f"split_part({col}, '-', 3)"
    full_year = (f"CASE WHEN length({year}) = 2 THEN CAST(CASE WHEN 1900 + CAST({year} AS INTEGER) >= {century_start} "
                 f"THEN 1900 + CAST({year} AS INTEGER) ELSE 2000 + CAST({year} AS INTEGER) END AS VARCHAR) ELSE {year} END")
    return (f"CASE WHEN regexp_full_match({col}, '[0-9]{{1,2}}-[A-Za-z]{{3}}-([0-9]{{2}}|[0-9]{{4}})') "
            f"THEN CAST(try_strptime({day} || '-' || {month} || '-' || {full_year}, '%d-%b-%Y') AS DATE) END")


def timestamp_text(col: str) -> str:
    """yyyy-MM-dd HH:mm:ss text, read in UTC; anything else is NULL."""
    return (f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN timezone('UTC', try_strptime({col}, '%Y-%m-%d %H:%M:%S')) END")


def part(text: str) -> str:
    return f"CASE WHEN ({text}) IS NULL THEN '~' ELSE CAST(length({text}) AS VARCHAR) || ':' || ({text}) END"


def customer_fingerprint(prefix: str = "") -> str:
    p = prefix
    parts = [
        part(f"CAST({p}cust_id AS VARCHAR)"), part(f"{p}full_name"), part(f"{p}city"), part(f"{p}segment"),
        part(f"CAST({p}credit_limit AS VARCHAR)"), part(f"strftime({p}signup_date, '%Y-%m-%d')"),
        part(f"strftime(timezone('UTC', {p}last_seen), '%Y-%m-%d %H:%M:%S.%f')"), part(f"{p}branch_code"),
    ]
    return f"md5(concat_ws('|', {', '.join(parts)}))"


BUSINESS = ["cust_id", "full_name", "city", "segment", "credit_limit", "signup_date", "last_seen", "branch_code"]
AUDIT = ["md5value", "batchid", "currind", "startdate", "enddate", "updatedate"]


def same(a: str, b: str, cols=BUSINESS) -> str:
    return " AND ".join(f"{a}.{c} IS NOT DISTINCT FROM {b}.{c}" for c in cols)


CONVERTED_EXTRACT = f"""
SELECT CAST(cust_id AS BIGINT) AS cust_id, full_name, city, segment,
       CAST(credit_limit AS DECIMAL(12,2)) AS credit_limit,
       {date_text('signup_date')} AS signup_date,
       {timestamp_text('last_seen')} AS last_seen,
       branch_code
FROM cust_extract
"""

CURRENT_VERSIONS = "SELECT * FROM customer_dim WHERE currind = 'Y'"

HISTORY_VERSIONS = "SELECT * FROM customer_dim WHERE currind IS DISTINCT FROM 'Y'"

BUSINESS_COLUMNS = f"SELECT {', '.join(BUSINESS)} FROM customer_dim"

VERSION_FINGERPRINTS = f"SELECT cust_id, startdate, {customer_fingerprint()} AS fingerprint FROM customer_dim"

DECIMAL_CREDIT_LIMITS = """
SELECT cust_id, credit_limit AS credit_limit_text, CAST(credit_limit AS DECIMAL(12,2)) AS credit_limit FROM cust_extract
"""

WINDOWED_SIGNUP_DATES = f"SELECT cust_id, signup_date AS signup_text, {date_text('signup_date')} AS signup_date FROM cust_extract"

LAST_SEEN_TIMESTAMPS = f"SELECT cust_id, last_seen AS last_seen_text, {timestamp_text('last_seen')} AS last_seen FROM cust_extract"

CURRENT_AS_TEXT = """
SELECT CAST(cust_id AS VARCHAR) AS cust_id, full_name, city, segment, CAST(credit_limit AS VARCHAR) AS credit_limit,
       strftime(signup_date, '%Y-%m-%d') AS signup_date,
       strftime(timezone('UTC', last_seen), '%Y-%m-%d %H:%M:%S') AS last_seen, branch_code
FROM customer_dim WHERE currind = 'Y'
"""

DISTINCT_CONVERTED = f"SELECT DISTINCT * FROM ({CONVERTED_EXTRACT})"

NEW_OPEN_VERSIONS = f"""
SELECT b.*, '100' AS batchid, 'Y' AS currind, {AS_OF} AS startdate, {OPEN_END} AS enddate, {AS_OF} AS updatedate
FROM ({CONVERTED_EXTRACT}) b
"""

KEY_MATCHED_CURRENT = f"""
SELECT c.* FROM ({CURRENT_VERSIONS}) c
WHERE EXISTS (SELECT 1 FROM ({CONVERTED_EXTRACT}) b WHERE b.cust_id IS NOT DISTINCT FROM c.cust_id)
"""

UNTOUCHED_CURRENT = f"""
SELECT c.* FROM ({CURRENT_VERSIONS}) c
WHERE NOT EXISTS (SELECT 1 FROM ({CONVERTED_EXTRACT}) b WHERE b.cust_id IS NOT DISTINCT FROM c.cust_id)
"""

UNCHANGED_BATCH_ROWS = f"""
SELECT b.* FROM ({CONVERTED_EXTRACT}) b
WHERE EXISTS (SELECT 1 FROM ({CURRENT_VERSIONS}) c WHERE {same('b', 'c')})
"""

CHANGED_BATCH_ROWS = f"""
SELECT b.* FROM ({CONVERTED_EXTRACT}) b
WHERE NOT EXISTS (SELECT 1 FROM ({CURRENT_VERSIONS}) c WHERE {same('b', 'c')})
"""

DUPLICATE_BATCH_KEYS = f"""
SELECT cust_id, CAST(count(*) AS BIGINT) AS copies,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM ({CONVERTED_EXTRACT}) d WHERE d.cust_id IS NOT DISTINCT FROM b.cust_id)) AS BIGINT) AS versions
FROM ({CONVERTED_EXTRACT}) b GROUP BY cust_id HAVING count(*) > 1
"""

TYPE2_CHANGED = f"""
WITH b AS ({DISTINCT_CONVERTED}),
     cur AS ({CURRENT_VERSIONS}),
     unchanged_keys AS (SELECT DISTINCT b.cust_id FROM b JOIN cur ON {same('b', 'cur')})
SELECT b.* FROM b WHERE NOT EXISTS (SELECT 1 FROM unchanged_keys u WHERE u.cust_id IS NOT DISTINCT FROM b.cust_id)
"""

TYPE2_MERGE = f"""
WITH chg AS ({TYPE2_CHANGED}),
     cur AS ({CURRENT_VERSIONS})
SELECT * FROM ({HISTORY_VERSIONS})
UNION ALL
SELECT c.* FROM cur c WHERE NOT EXISTS (SELECT 1 FROM chg WHERE chg.cust_id IS NOT DISTINCT FROM c.cust_id)
UNION ALL
SELECT {', '.join('c.' + x for x in BUSINESS)}, c.md5value, c.batchid, 'N', c.startdate, {AS_OF}, {AS_OF}
FROM cur c WHERE EXISTS (SELECT 1 FROM chg WHERE chg.cust_id IS NOT DISTINCT FROM c.cust_id)
UNION ALL
SELECT {', '.join('chg.' + x for x in BUSINESS)}, {customer_fingerprint('chg.')}, '100', 'Y', {AS_OF}, {OPEN_END}, {AS_OF}
FROM chg
"""

TYPE2_FULL_SNAPSHOT = f"""
WITH merged AS ({TYPE2_MERGE}),
     b AS ({DISTINCT_CONVERTED})
SELECT {', '.join('m.' + x for x in BUSINESS)}, m.md5value, m.batchid,
       CASE WHEN m.currind = 'Y' AND NOT EXISTS (SELECT 1 FROM b WHERE b.cust_id IS NOT DISTINCT FROM m.cust_id) THEN 'N' ELSE m.currind END,
       m.startdate,
       CASE WHEN m.currind = 'Y' AND NOT EXISTS (SELECT 1 FROM b WHERE b.cust_id IS NOT DISTINCT FROM m.cust_id) THEN {AS_OF} ELSE m.enddate END,
       CASE WHEN m.currind = 'Y' AND NOT EXISTS (SELECT 1 FROM b WHERE b.cust_id IS NOT DISTINCT FROM m.cust_id) THEN {AS_OF} ELSE m.updatedate END
FROM merged m
"""

TYPE2_INITIAL_LOAD = f"""
SELECT b.*, {customer_fingerprint('b.')} AS md5value, '100' AS batchid, 'Y' AS currind,
       {AS_OF} AS startdate, {OPEN_END} AS enddate, {AS_OF} AS updatedate
FROM ({DISTINCT_CONVERTED}) b
"""

TYPE2_WITH_CURRENT_SEGMENT = f"""
WITH merged AS ({TYPE2_MERGE})
SELECT m.*, max(CASE WHEN m.currind = 'Y' THEN m.segment END) OVER (PARTITION BY m.cust_id) AS current_segment
FROM merged m
"""

TYPE1_UPSERT = f"""
WITH b AS ({CONVERTED_EXTRACT}),
     t AS (SELECT {', '.join(BUSINESS)} FROM customer_dim WHERE currind = 'Y')
SELECT t.* FROM t WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.cust_id IS NOT DISTINCT FROM t.cust_id)
UNION ALL SELECT * FROM b
"""

TRACKED_CITY_SEGMENT = f"""
WITH b AS ({DISTINCT_CONVERTED}),
     cur AS ({CURRENT_VERSIONS}),
     unchanged_keys AS (SELECT DISTINCT b.cust_id FROM b JOIN cur ON {same('b', 'cur')}),
     changed AS (SELECT b.* FROM b WHERE NOT EXISTS (SELECT 1 FROM unchanged_keys u WHERE u.cust_id IS NOT DISTINCT FROM b.cust_id)),
     soft AS (SELECT DISTINCT chg.cust_id FROM changed chg JOIN cur ON {same('chg', 'cur', ['cust_id', 'city', 'segment'])}),
     hard AS (SELECT chg.* FROM changed chg WHERE NOT EXISTS (SELECT 1 FROM soft s WHERE s.cust_id IS NOT DISTINCT FROM chg.cust_id))
SELECT * FROM ({HISTORY_VERSIONS})
UNION ALL
SELECT c.* FROM cur c WHERE NOT EXISTS (SELECT 1 FROM changed x WHERE x.cust_id IS NOT DISTINCT FROM c.cust_id)
UNION ALL
SELECT {', '.join('x.' + v for v in BUSINESS)}, {customer_fingerprint('x.')}, c.batchid, c.currind, c.startdate, c.enddate, {AS_OF}
FROM cur c JOIN changed x ON x.cust_id IS NOT DISTINCT FROM c.cust_id
WHERE EXISTS (SELECT 1 FROM soft s WHERE s.cust_id IS NOT DISTINCT FROM c.cust_id)
UNION ALL
SELECT {', '.join('c.' + x for x in BUSINESS)}, c.md5value, c.batchid, 'N', c.startdate, {AS_OF}, {AS_OF}
FROM cur c WHERE EXISTS (SELECT 1 FROM hard h WHERE h.cust_id IS NOT DISTINCT FROM c.cust_id)
UNION ALL
SELECT {', '.join('h.' + x for x in BUSINESS)}, {customer_fingerprint('h.')}, '100', 'Y', {AS_OF}, {OPEN_END}, {AS_OF}
FROM hard h
"""

MERGE_COUNTS = f"""
WITH b AS ({CONVERTED_EXTRACT}),
     d AS (SELECT DISTINCT * FROM b),
     cur AS ({CURRENT_VERSIONS}),
     bk AS (SELECT DISTINCT cust_id FROM b),
     ck AS (SELECT DISTINCT cust_id FROM cur),
     same_keys AS (SELECT DISTINCT d.cust_id FROM d JOIN cur ON {same('d', 'cur')})
SELECT
  CAST((SELECT count(*) FROM b) AS BIGINT) AS batch_rows,
  CAST((SELECT count(*) FROM d) AS BIGINT) AS distinct_rows,
  CAST((SELECT count(*) FROM bk WHERE NOT EXISTS (SELECT 1 FROM ck WHERE ck.cust_id IS NOT DISTINCT FROM bk.cust_id)) AS BIGINT) AS new_keys,
  CAST((SELECT count(*) FROM bk WHERE EXISTS (SELECT 1 FROM ck WHERE ck.cust_id IS NOT DISTINCT FROM bk.cust_id)
        AND NOT EXISTS (SELECT 1 FROM same_keys s WHERE s.cust_id IS NOT DISTINCT FROM bk.cust_id)) AS BIGINT) AS changed_keys,
  CAST((SELECT count(*) FROM same_keys) AS BIGINT) AS unchanged_keys,
  CAST((SELECT count(*) FROM ck WHERE NOT EXISTS (SELECT 1 FROM bk WHERE bk.cust_id IS NOT DISTINCT FROM ck.cust_id)) AS BIGINT) AS absent_keys
"""

KEY_INTEGRITY = """
WITH o AS (
  SELECT cust_id, currind, startdate, enddate,
         lag(enddate) OVER (PARTITION BY cust_id ORDER BY startdate, enddate) AS prev_end
  FROM customer_dim)
SELECT cust_id, CAST(count(*) AS BIGINT) AS versions,
       CAST(count(*) FILTER (WHERE currind = 'Y') AS BIGINT) AS current_rows,
       CAST(count(*) FILTER (WHERE prev_end > startdate) AS BIGINT) AS overlaps,
       CAST(count(*) FILTER (WHERE prev_end < startdate) AS BIGINT) AS gaps,
       CAST(count(*) FILTER (WHERE CAST(timezone('UTC', enddate) AS DATE) = DATE '9999-12-31') AS BIGINT) AS open_rows
FROM o GROUP BY cust_id
"""

LOADS_BY_BATCH = """
SELECT batchid, CAST(count(*) AS BIGINT) AS versions,
       CAST(count(*) FILTER (WHERE currind = 'Y') AS BIGINT) AS current_rows,
       min(startdate) AS first_start, max(startdate) AS last_start,
       CAST(count(*) FILTER (WHERE CAST(timezone('UTC', enddate) AS DATE) = DATE '9999-12-31') AS BIGINT) AS open_rows
FROM customer_dim GROUP BY batchid
"""

VALID_AT_MID_2023 = """
SELECT * FROM customer_dim
WHERE startdate <= TIMESTAMPTZ '2023-06-30 00:00:00+00' AND TIMESTAMPTZ '2023-06-30 00:00:00+00' < enddate
"""

PREVIOUS_SEGMENT = f"""
WITH b AS ({DISTINCT_CONVERTED}),
     t AS (SELECT {', '.join(BUSINESS)}, CAST(NULL AS VARCHAR) AS prev_segment FROM customer_dim WHERE currind = 'Y')
SELECT t.* FROM t WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.cust_id IS NOT DISTINCT FROM t.cust_id)
UNION ALL
SELECT b.*, CASE WHEN t.cust_id IS NULL AND t.full_name IS NULL AND t.segment IS NULL AND t.city IS NULL THEN NULL
                 WHEN t.segment IS DISTINCT FROM b.segment THEN t.segment ELSE t.prev_segment END
FROM b LEFT JOIN t ON b.cust_id IS NOT DISTINCT FROM t.cust_id
"""

RECONCILE_AFTER_MERGE = f"""
WITH merged AS ({TYPE2_MERGE}),
     b AS ({DISTINCT_CONVERTED}),
     per_key AS (
       SELECT b.cust_id,
              (SELECT count(*) FROM merged m WHERE m.currind = 'Y' AND m.cust_id IS NOT DISTINCT FROM b.cust_id) AS n,
              EXISTS (SELECT 1 FROM merged m WHERE m.currind = 'Y' AND {same('m', 'b')}) AS eq
       FROM b)
SELECT CASE WHEN n = 0 THEN 'missing' WHEN n > 1 THEN 'multiple' WHEN eq THEN 'ok' ELSE 'different' END AS status,
       CAST(count(DISTINCT cust_id) AS BIGINT) AS keys
FROM per_key GROUP BY 1
"""

CURRENT_BUSINESS_ROWS = f"SELECT {', '.join(BUSINESS)} FROM customer_dim WHERE currind = 'Y'"

STORED_DIMENSION = "SELECT * FROM customer_dim"


def profile_key(prefix: str = "") -> str:
    return f"md5(concat_ws('|', {part(f'{prefix}segment')}, {part(f'CAST({prefix}credit_limit AS VARCHAR)')}))"


PROFILE_MINI_DIMENSION = f"""
WITH pairs AS (
  SELECT segment, credit_limit FROM customer_dim WHERE currind = 'Y'
  UNION SELECT segment, credit_limit FROM ({CONVERTED_EXTRACT}))
SELECT {profile_key()} AS profile_key, segment, credit_limit FROM pairs
"""

CURRENT_PROFILE_BASE = f"""
WITH b AS ({DISTINCT_CONVERTED}),
     t AS (SELECT {', '.join(BUSINESS)} FROM customer_dim WHERE currind = 'Y'),
     latest AS (SELECT * FROM t WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.cust_id IS NOT DISTINCT FROM t.cust_id)
                UNION ALL SELECT * FROM b)
SELECT cust_id, full_name, city, signup_date, last_seen, branch_code, {profile_key()} AS current_profile_key
FROM latest
"""

CHANGED_COLUMNS = """
WITH o AS (
  SELECT *, lag(struct_pack(full_name, city, segment, credit_limit, signup_date, last_seen, branch_code))
            OVER (PARTITION BY cust_id ORDER BY startdate, enddate, full_name, city, segment, credit_limit,
                                             signup_date, last_seen, branch_code) AS p
  FROM customer_dim)
SELECT cust_id, startdate, list_filter([
    CASE WHEN full_name IS DISTINCT FROM p.full_name THEN 'full_name' END,
    CASE WHEN city IS DISTINCT FROM p.city THEN 'city' END,
    CASE WHEN segment IS DISTINCT FROM p.segment THEN 'segment' END,
    CASE WHEN credit_limit IS DISTINCT FROM p.credit_limit THEN 'credit_limit' END,
    CASE WHEN signup_date IS DISTINCT FROM p.signup_date THEN 'signup_date' END,
    CASE WHEN last_seen IS DISTINCT FROM p.last_seen THEN 'last_seen' END,
    CASE WHEN branch_code IS DISTINCT FROM p.branch_code THEN 'branch_code' END], lambda x: x IS NOT NULL) AS changed
FROM o WHERE p IS NOT NULL
"""

_VALUES = ["full_name", "city", "segment", "credit_limit", "signup_date", "last_seen", "branch_code"]
_ORDER = f"startdate, enddate, {', '.join(_VALUES)}"

COMPACTED_VERSIONS = f"""
WITH o AS (
  SELECT *, lag(struct_pack({', '.join(_VALUES)})) OVER w AS pv, lag(enddate) OVER w AS pe
  FROM customer_dim WINDOW w AS (PARTITION BY cust_id ORDER BY {_ORDER})),
r AS (
  SELECT *, sum(CASE WHEN pv IS NOT DISTINCT FROM struct_pack({', '.join(_VALUES)}) AND pe = startdate THEN 0 ELSE 1 END)
              OVER (PARTITION BY cust_id ORDER BY {_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM o)
SELECT cust_id, {', '.join(f'arg_max_null({c}, (startdate, enddate)) AS {c}' for c in _VALUES)},
       arg_max_null(md5value, (startdate, enddate)) AS md5value, arg_max_null(batchid, (startdate, enddate)) AS batchid,
       arg_max_null(currind, (startdate, enddate)) AS currind, min(startdate) AS startdate,
       arg_max_null(enddate, (startdate, enddate)) AS enddate, arg_max_null(updatedate, (startdate, enddate)) AS updatedate
FROM r GROUP BY cust_id, run
"""

REPAIRED_OVERLAPS = f"""
SELECT {', '.join(BUSINESS)}, md5value, batchid, currind, startdate,
       CASE WHEN lead(startdate) OVER w IS NOT NULL AND enddate > lead(startdate) OVER w THEN lead(startdate) OVER w
            ELSE enddate END AS enddate, updatedate
FROM customer_dim WINDOW w AS (PARTITION BY cust_id ORDER BY {_ORDER})
"""

FAULTY_LOAD_UNDONE = f"""
WITH kept AS (SELECT *, row_number() OVER () AS n FROM customer_dim WHERE batchid IS DISTINCT FROM '55'),
gone AS (SELECT DISTINCT cust_id, startdate FROM customer_dim WHERE batchid = '55'),
closed AS (SELECT k.n, min(o.startdate) AS following FROM kept k JOIN gone g ON g.cust_id = k.cust_id AND g.startdate = k.enddate
           LEFT JOIN kept o ON o.cust_id = k.cust_id AND o.n <> k.n AND o.startdate >= k.enddate GROUP BY k.n)
SELECT {', '.join(f'k.{c}' for c in BUSINESS)}, k.md5value, k.batchid,
       CASE WHEN c.n IS NOT NULL AND c.following IS NULL THEN 'Y' ELSE k.currind END AS currind, k.startdate,
       CASE WHEN c.n IS NULL THEN k.enddate ELSE coalesce(c.following, {OPEN_END}) END AS enddate,
       CASE WHEN c.n IS NULL THEN k.updatedate ELSE {AS_OF} END AS updatedate
FROM kept k LEFT JOIN closed c ON c.n = k.n
"""

_ERASED = "CAST(NULL AS VARCHAR) AS full_name, CAST(NULL AS VARCHAR) AS city, segment, credit_limit, CAST(NULL AS DATE) AS signup_date, " \
          "CAST(NULL AS TIMESTAMPTZ) AS last_seen, branch_code"

DEPARTED_ERASED = f"""
WITH gone AS (SELECT cust_id, {_ERASED}, batchid, currind, startdate, enddate FROM customer_dim
              WHERE cust_id NOT IN (SELECT CAST(cust_id AS BIGINT) FROM cust_extract))
SELECT * FROM customer_dim WHERE cust_id IN (SELECT CAST(cust_id AS BIGINT) FROM cust_extract)
UNION ALL
SELECT {', '.join(BUSINESS)}, {customer_fingerprint()}, batchid, currind, startdate, enddate, {AS_OF} FROM gone
"""
