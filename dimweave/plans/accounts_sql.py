"""Reference SQL (DuckDB dialect) for the account and feed jobs, used by the tests as an independent check."""

from dimweave.plans.customer_sql import AS_OF, OPEN_END, part
from dimweave.plans.ledger_sql import CONVERTED_POSTINGS


def account_fingerprint(prefix: str = "") -> str:
    p = prefix
    return (f"md5(concat_ws('|', {part(f'CAST({p}acct_id AS VARCHAR)')}, {part(f'{p}status')}, "
            f"{part(f'{p}status_reason')}))")


UNIQUE_FEED = "SELECT DISTINCT * FROM acct_status_feed"

EXPIRED_CURRENT = f"""
SELECT acct_id, status, status_reason, md5value, batchid, 'N' AS currind, startdate, {AS_OF} AS enddate, {AS_OF} AS updatedate
FROM account_dim WHERE currind = 'Y'
"""


def _sequenced(effective: bool) -> str:
    """Survivors of the feed per account: late rows (with an effective date) and repeats dropped."""
    late = ("WHERE cs.cur_start IS NULL OR f.event_ts > cs.cur_start" if effective else "")
    return f"""
    f AS (SELECT DISTINCT acct_id, status, status_reason, event_ts, feed_id FROM acct_status_feed),
    cur AS (SELECT * FROM account_dim WHERE currind = 'Y'),
    cs AS (SELECT acct_id, max(startdate) AS cur_start FROM cur GROUP BY acct_id),
    live AS (SELECT f.* FROM f LEFT JOIN cs ON f.acct_id = cs.acct_id {late}),
    seq AS (SELECT 0 AS role, acct_id, status, status_reason, startdate AS s0, CAST(NULL AS TIMESTAMPTZ) AS t,
                   CAST(NULL AS BIGINT) AS fid, md5value, batchid, currind, enddate, updatedate FROM cur
            UNION ALL
            SELECT 1, acct_id, status, status_reason, NULL, event_ts, feed_id, NULL, NULL, NULL, NULL, NULL
            FROM live),
    o AS (SELECT *, lag(status) OVER w AS ps, lag(status_reason) OVER w AS pr, lag(role) OVER w AS prole
          FROM seq WINDOW w AS (PARTITION BY acct_id ORDER BY role, s0 NULLS FIRST, t, fid)),
    surv AS (SELECT * FROM o WHERE role = 1 AND NOT (prole IS NOT NULL AND status IS NOT DISTINCT FROM ps
                                                    AND status_reason IS NOT DISTINCT FROM pr))
    """


TRANSACTIONAL_LOAD = f"""
WITH {_sequenced(True)},
sv AS (SELECT acct_id, status, status_reason, t AS start,
              lead(t) OVER (PARTITION BY acct_id ORDER BY t, fid) AS nxt FROM surv),
first_s AS (SELECT acct_id, min(t) AS first_start FROM surv GROUP BY acct_id)
SELECT * FROM account_dim WHERE currind IS DISTINCT FROM 'Y'
UNION ALL
SELECT c.* FROM cur c WHERE c.acct_id NOT IN (SELECT acct_id FROM first_s)
UNION ALL
SELECT c.acct_id, c.status, c.status_reason, c.md5value, c.batchid, 'N', c.startdate, fs.first_start, {AS_OF}
FROM cur c JOIN first_s fs ON c.acct_id = fs.acct_id
UNION ALL
SELECT acct_id, status, status_reason, {account_fingerprint()}, '100', CASE WHEN nxt IS NULL THEN 'Y' ELSE 'N' END,
       start, coalesce(nxt, {OPEN_END}), {AS_OF}
FROM sv
"""

TRANSACTIONAL_LOAD_AT_LOAD_TIME = f"""
WITH {_sequenced(False)},
sv AS (SELECT acct_id, status, status_reason,
              lead(t) OVER (PARTITION BY acct_id ORDER BY t, fid) AS nxt FROM surv),
keys AS (SELECT DISTINCT acct_id FROM surv)
SELECT * FROM account_dim WHERE currind IS DISTINCT FROM 'Y'
UNION ALL
SELECT c.* FROM cur c WHERE c.acct_id NOT IN (SELECT acct_id FROM keys)
UNION ALL
SELECT c.acct_id, c.status, c.status_reason, c.md5value, c.batchid, 'N', c.startdate, {AS_OF}, {AS_OF}
FROM cur c WHERE c.acct_id IN (SELECT acct_id FROM keys)
UNION ALL
SELECT acct_id, status, status_reason, {account_fingerprint()}, '100', CASE WHEN nxt IS NULL THEN 'Y' ELSE 'N' END,
       {AS_OF}, CASE WHEN nxt IS NULL THEN {OPEN_END} ELSE {AS_OF} END, {AS_OF}
FROM sv
"""

FEED_VERSION_CHAIN = f"""
WITH f AS (SELECT DISTINCT acct_id, feed_id, status, status_reason, event_ts FROM acct_status_feed)
SELECT acct_id, feed_id, status, status_reason, event_ts,
       CASE WHEN lead(event_ts) OVER w IS NULL THEN 'Y' ELSE 'N' END AS currind,
       event_ts AS startdate, coalesce(lead(event_ts) OVER w, {OPEN_END}) AS enddate
FROM f WINDOW w AS (PARTITION BY acct_id ORDER BY event_ts, feed_id)
"""

LATEST_STATUS = """
SELECT acct_id, feed_id, status, status_reason, event_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY acct_id ORDER BY event_ts DESC, feed_id DESC) AS rn FROM acct_status_feed)
WHERE rn = 1
"""

LATE_EVENTS = """
WITH f AS (SELECT DISTINCT * FROM acct_status_feed),
     cs AS (SELECT acct_id, max(startdate) AS current_start FROM account_dim WHERE currind = 'Y' GROUP BY acct_id)
SELECT f.feed_id, f.acct_id, f.event_ts, f.ingest_ts, cs.current_start
FROM f JOIN cs ON f.acct_id = cs.acct_id WHERE f.event_ts <= cs.current_start
"""

DWELL_BY_STATUS = """
SELECT status, CAST(count(*) AS BIGINT) AS closed_versions,
       avg((epoch_us(enddate) - epoch_us(startdate)) / 86400000000.0) AS avg_days,
       max((epoch_us(enddate) - epoch_us(startdate)) / 86400000000.0) AS max_days
FROM account_dim WHERE enddate < TIMESTAMPTZ '9999-12-31 00:00:00+00' GROUP BY status
"""

HOT_ACCOUNTS = """
WITH f AS (SELECT DISTINCT feed_id, acct_id FROM acct_status_feed),
     c AS (SELECT acct_id, count(*) AS events FROM f GROUP BY acct_id)
SELECT acct_id, CAST(events AS BIGINT) AS events, events / (SELECT count(*) FROM f) AS share
FROM c ORDER BY events DESC, acct_id LIMIT 10
"""

ORPHAN_POSTINGS = """
SELECT posting_id, acct_id, CAST(acct_id AS BIGINT) AS acct_num, batch_file FROM ledger_extract
WHERE CAST(acct_id AS BIGINT) NOT IN (SELECT acct_id FROM account_dim)
"""

REPAIRED_AUDIT = """
SELECT acct_id, status, status_reason, md5value, batchid,
       CASE WHEN currind = 'Y' THEN 'Y' ELSE 'N' END AS currind, startdate,
       CASE WHEN enddate = TIMESTAMPTZ '9999-12-31 11:59:59+00' THEN TIMESTAMPTZ '9999-12-31 23:59:59+00' ELSE enddate END AS enddate,
       updatedate
FROM account_dim
"""

REHASHED = f"""
SELECT acct_id, status, status_reason, {account_fingerprint()} AS md5value, batchid, currind, startdate, enddate, updatedate
FROM account_dim
"""

SETTLED_FLAGS = """
SELECT acct_id, status, status_reason, md5value, batchid,
       CASE WHEN currind IS NULL OR currind = 'y' THEN 'N' ELSE currind END AS currind, startdate, enddate, updatedate
FROM account_dim
"""

POSTING_STATUS_AS_OF = f"""
WITH dim AS ({TRANSACTIONAL_LOAD}),
     p AS (SELECT posting_id, acct_id, posted_at, amount FROM ({CONVERTED_POSTINGS}))
SELECT p.posting_id, p.acct_id, p.posted_at, p.amount, d.status, d.startdate
FROM p LEFT JOIN dim d ON d.acct_id = p.acct_id AND d.startdate <= p.posted_at AND p.posted_at < d.enddate
"""

TRANSACTIONAL_TRACKED_STATUS = f"""
WITH {_sequenced(True)},
seq2 AS (
  SELECT role, acct_id, status, status_reason, s0 AS st, s0, t, fid, md5value, batchid, currind, enddate, updatedate
  FROM o WHERE role = 0
  UNION ALL
  SELECT role, acct_id, status, status_reason, t, s0, t, fid, NULL, NULL, NULL, NULL, NULL FROM surv),
numbered AS (
  SELECT *, row_number() OVER w AS rn, lag(status) OVER w AS prev_status
  FROM seq2 WINDOW w AS (PARTITION BY acct_id ORDER BY role, s0 NULLS FIRST, t, fid)),
r AS (
  SELECT *, sum(CASE WHEN role = 0 OR status IS DISTINCT FROM prev_status THEN 1 ELSE 0 END)
              OVER (PARTITION BY acct_id ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM numbered),
runs AS (
  SELECT acct_id, run, arg_min_null(role, rn) AS first_role, arg_min_null(st, rn) AS run_start,
         arg_max_null(status, rn) AS status, arg_max_null(status_reason, rn) AS status_reason, count(*) AS n,
         arg_min_null(md5value, rn) AS md5value, arg_min_null(batchid, rn) AS batchid,
         arg_min_null(currind, rn) AS currind, arg_min_null(enddate, rn) AS enddate,
         arg_min_null(updatedate, rn) AS updatedate
  FROM r GROUP BY acct_id, run),
k AS (SELECT acct_id, count(*) FILTER (WHERE role = 1) AS survivors FROM r GROUP BY acct_id),
nx AS (SELECT runs.*, k.survivors, lead(run_start) OVER (PARTITION BY runs.acct_id ORDER BY run) AS next_start
       FROM runs JOIN k ON k.acct_id = runs.acct_id)
SELECT * FROM account_dim WHERE currind IS DISTINCT FROM 'Y'
UNION ALL
SELECT acct_id, status, status_reason, md5value, batchid, currind, run_start, enddate, updatedate
FROM nx WHERE first_role = 0 AND survivors = 0
UNION ALL
SELECT acct_id, status, status_reason,
       {account_fingerprint()},
       batchid, CASE WHEN next_start IS NULL THEN 'Y' ELSE 'N' END, run_start,
       coalesce(next_start, {OPEN_END}), {AS_OF}
FROM nx WHERE first_role = 0 AND survivors > 0
UNION ALL
SELECT acct_id, status, status_reason, {account_fingerprint()}, '100', CASE WHEN next_start IS NULL THEN 'Y' ELSE 'N' END,
       run_start, coalesce(next_start, {OPEN_END}), {AS_OF}
FROM nx WHERE first_role = 1
"""

EVENTS_IN_HISTORY = f"""
WITH d AS (SELECT *, count(*) AS copies FROM account_dim GROUP BY ALL),
f AS (SELECT DISTINCT acct_id, status, status_reason, event_ts, feed_id FROM acct_status_feed e
      WHERE NOT EXISTS (SELECT 1 FROM account_dim a WHERE a.acct_id = e.acct_id AND a.startdate = e.event_ts)),
line AS (SELECT acct_id, status, status_reason, startdate AS t, NULL AS feed_id, md5value, batchid, currind, enddate, updatedate, copies
         FROM d UNION ALL
         SELECT acct_id, status, status_reason, event_ts, feed_id, NULL, NULL, NULL, NULL, NULL, 1 FROM f),
o AS (SELECT *, row_number() OVER w AS place, lag(status) OVER w AS ps, lag(status_reason) OVER w AS pr
      FROM line WINDOW w AS (PARTITION BY acct_id ORDER BY t, enddate, feed_id, status, status_reason, md5value, batchid, currind, updatedate)),
kept AS (SELECT * FROM o WHERE feed_id IS NULL OR place = 1 OR status IS DISTINCT FROM ps OR status_reason IS DISTINCT FROM pr),
n AS (SELECT *, lead(t) OVER w AS nt, lead(feed_id) OVER w AS nf FROM kept WINDOW w AS (PARTITION BY acct_id ORDER BY place))
SELECT acct_id, status, status_reason,
       CASE WHEN feed_id IS NULL THEN md5value ELSE {account_fingerprint()} END AS md5value,
       CASE WHEN feed_id IS NULL THEN batchid ELSE '100' END AS batchid,
       CASE WHEN feed_id IS NOT NULL AND nt IS NULL THEN 'Y' WHEN feed_id IS NOT NULL OR nf IS NOT NULL THEN 'N' ELSE currind END AS currind,
       t AS startdate,
       CASE WHEN feed_id IS NOT NULL THEN coalesce(nt, {OPEN_END}) WHEN nf IS NOT NULL THEN least(enddate, nt) ELSE enddate END AS enddate,
       CASE WHEN feed_id IS NULL AND nf IS NULL THEN updatedate ELSE {AS_OF} END AS updatedate
FROM n, range(n.copies)
"""


def postings_with_version(history: str) -> str:
    """Each posting with the start of the version of ``history`` valid at its time, without the surrogate key."""
    return f"""
WITH p AS (SELECT DISTINCT posting_id, acct_id, posted_at, amount FROM ({CONVERTED_POSTINGS})), h AS ({history})
SELECT p.posting_id, p.acct_id, max_by(a.startdate, (a.startdate, a.enddate)) AS version_start,
       p.acct_id NOT IN (SELECT acct_id FROM h) AS inferred, p.posted_at, p.amount
FROM p LEFT JOIN h a ON a.acct_id = p.acct_id AND a.startdate <= p.posted_at AND p.posted_at < a.enddate
GROUP BY ALL
"""


POSTINGS_WITH_VERSION = postings_with_version("SELECT * FROM account_dim")

RESTATED_POSTINGS = f"""
SELECT o.posting_id, o.acct_id, o.posted_at, o.version_start AS old_start, n.version_start AS new_start, o.inferred AND NOT n.inferred AS resolved
FROM ({POSTINGS_WITH_VERSION}) o JOIN ({postings_with_version(EVENTS_IN_HISTORY)}) n USING (posting_id)
WHERE o.version_start IS DISTINCT FROM n.version_start OR o.inferred <> n.inferred
"""

MONTH_END_BALANCES = f"""
WITH p AS (SELECT DISTINCT posting_id, acct_id, upper(currency) AS currency, posted_at, amount FROM ({CONVERTED_POSTINGS})),
e AS (SELECT m AS month_end, timezone('UTC', date_trunc('month', m)::TIMESTAMP) AS first, timezone('UTC', (m + 1)::TIMESTAMP) AS next
      FROM (VALUES (DATE '2024-01-31'), (DATE '2024-02-29'), (DATE '2024-03-31')) v(m)),
b AS (SELECT month_end, next, acct_id, currency, count(*) FILTER (posted_at >= first) AS postings,
             CAST(coalesce(sum(amount) FILTER (posted_at >= first), 0) AS DECIMAL(24,2)) AS turnover, CAST(sum(amount) AS DECIMAL(24,2)) AS balance
      FROM e JOIN p ON posted_at < next GROUP BY month_end, next, acct_id, currency),
s AS (SELECT acct_id, month_end, max_by(status, (startdate, enddate, status)) AS status
      FROM e JOIN account_dim ON startdate < next AND next <= enddate GROUP BY acct_id, month_end)
SELECT month_end, b.acct_id, currency, postings, turnover, balance, status FROM b LEFT JOIN s USING (acct_id, month_end)
"""

# Every later event of the account is tried as the next one: it is while no event between them is known.
STATUS_AS_KNOWN = f"""
WITH f AS (SELECT DISTINCT feed_id, acct_id, status, status_reason, event_ts, ingest_ts FROM acct_status_feed),
o AS (SELECT *, row_number() OVER (PARTITION BY acct_id ORDER BY event_ts, feed_id) AS place FROM f),
n AS (SELECT acct_id, place, event_ts AS valid_to, ingest_ts AS since FROM o
      UNION ALL SELECT acct_id, max(place) + 1, {OPEN_END}, min(ingest_ts) FROM o GROUP BY acct_id),
p AS (SELECT o.*, n.valid_to, greatest(n.since, o.ingest_ts) AS known_from,
             coalesce(min(n.since) OVER (PARTITION BY o.feed_id ORDER BY n.place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                      {OPEN_END}) AS known_to
      FROM o JOIN n ON o.acct_id = n.acct_id AND o.place < n.place)
SELECT feed_id, acct_id, status, status_reason, event_ts AS valid_from, valid_to, min(known_from) AS known_from, max(known_to) AS known_to
FROM p WHERE known_from < known_to AND event_ts < valid_to
GROUP BY feed_id, acct_id, status, status_reason, event_ts, valid_to
"""
