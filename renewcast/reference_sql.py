"""Reference SQL (DuckDB dialect) stating what the jobs return, for testing.

Each constant is one self-contained SELECT over the source tables registered
as views under their own names, with the jobs' default parameters. The SQL
is deliberately written the naive way: it materialises the fan-out of
orders x distinct detail rows x distinct rating rows that the training
features are weighted by, picks top rows with ``row_number``, and pairs
last orders with every issue and rating row, so it checks the jobs'
aggregated formulas rather than repeating them.
"""

from __future__ import annotations


def _days(a: str, b: str) -> str:
    """Whole 24-hour days from a to b, floored."""
    return f"CAST(floor((epoch_us({b}) - epoch_us({a})) / 86400000000.0) AS BIGINT)"


def _months(a: str, b: str) -> str:
    """Whole average months of 2,629,746 s from a to b, floored."""
    return f"CAST(floor((epoch_us({b}) - epoch_us({a})) / 2629746000000.0) AS BIGINT)"


def _late(expected: str, created: str) -> str:
    return f"(abs(epoch_us({expected}) - epoch_us({created})) > 900000000)"


NOW = "TIMESTAMP '2022-01-01 00:00:00'"
LO = "TIMESTAMP '2021-01-01 00:00:00'"
HI = "TIMESTAMP '2021-10-31 00:00:00'"
AS_OF = "TIMESTAMP '2021-06-15 00:00:00'"

_BY_START = "PARTITION BY user_id ORDER BY start_date ASC NULLS LAST, user_subscription_id"
_BY_END = "PARTITION BY user_id ORDER BY end_date ASC NULLS LAST, start_date ASC NULLS LAST, user_subscription_id"


def _typed(source: str) -> str:
    return f"""
  SELECT *,
    lead(start_date) OVER (w) AS next_start,
    CASE WHEN row_number() OVER (w) = 1 THEN 'new'
         WHEN {_months('start_date', 'lead(start_date) OVER (w)')} > 2 THEN 'new'
         ELSE 'renew' END AS subscription_type
  FROM {source}
  WINDOW w AS ({_BY_START})"""


# Training profile -------------------------------------------------------------------------------

_TRAIN_TERMS = f"""
eligible AS (
  SELECT us.id AS user_subscription_id, us.user_id, us.subscription_id, us.start_date, us.end_date,
         us.cancelled_at, s.fee
  FROM user_subscriptions us JOIN subscriptions s ON s.id = us.subscription_id
  WHERE us.promo_id IS NULL AND us.is_trial = 0 AND us.subscription_id IN (2, 6)
),
typed AS ({_typed('eligible')}
),
lapse AS (
  SELECT user_subscription_id, user_id, end_date, {_days('end_date', NOW)} AS days_since_end,
    (lead(user_subscription_id) OVER ({_BY_START}) IS NULL) AND cancelled_at IS NULL
      AND coalesce({_days('end_date', NOW)} > 10, false) AS lapsed
  FROM eligible
),
nextc AS (
  SELECT user_subscription_id, end_date, lead(cancelled_at) OVER ({_BY_END}) AS next_cancelled_at
  FROM eligible
),
labelled AS (
  SELECT t.user_subscription_id, t.user_id, t.subscription_id, t.start_date, t.end_date, t.cancelled_at, t.fee,
    t.subscription_type,
    CASE WHEN coalesce({_days('t.end_date', 'n.next_cancelled_at')} < 10, false) THEN 'cancel'
         WHEN t.cancelled_at IS NOT NULL THEN 'cancel'
         WHEN l.lapsed THEN NULL
         ELSE 'renew' END AS actual_Y
  FROM typed t JOIN lapse l USING (user_subscription_id) JOIN nextc n USING (user_subscription_id)
),
sublabels AS (SELECT * FROM labelled WHERE actual_Y IS NOT NULL),
cohort AS (
  SELECT * FROM sublabels
  WHERE start_date BETWEEN {LO} AND {HI}
    AND NOT coalesce({_days('start_date', 'end_date')} > 31, false)
)"""

_TOP = """
top AS (
  SELECT order_id, status AS history_status, expected_time, created_at FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id
      ORDER BY status DESC NULLS LAST, created_at DESC NULLS LAST, expected_time DESC NULLS LAST) AS rn
    FROM order_histories) WHERE rn = 1
),
dd AS (SELECT DISTINCT order_id, user_delivery_time, total_saving FROM order_details),
dr AS (SELECT DISTINCT order_id, rating FROM meal_ratings),
di AS (SELECT DISTINCT order_id, issue_id FROM order_issue),
first_issue AS (SELECT order_id, min(issue_id) AS issue_id FROM di GROUP BY order_id)"""

_TRAIN_ORDERS = f"""
oit AS (
  SELECT o.id AS order_id, o.user_subscription_id, o.schedule_on, o.status, c.user_id, c.start_date, c.end_date,
         c.cancelled_at, c.fee, c.subscription_type, c.actual_Y
  FROM meal_orders o JOIN cohort c
    ON o.user_subscription_id = c.user_subscription_id AND o.schedule_on >= c.start_date AND o.schedule_on <= c.end_date
),
{_TOP.strip()},
od AS (SELECT oit.*, dd.user_delivery_time, dd.total_saving FROM oit LEFT JOIN dd USING (order_id)),
odi AS (SELECT od.*, fi.issue_id FROM od LEFT JOIN first_issue fi USING (order_id)),
odr AS (SELECT odi.*, dr.rating FROM odi LEFT JOIN dr USING (order_id)),
daily AS (
  SELECT user_subscription_id, schedule_on,
    CAST(count(*) FILTER (WHERE status = 8) AS BIGINT) AS total_cancel,
    CAST(count(*) FILTER (WHERE status IN (6, 7)) AS BIGINT) AS payment_declined_orders,
    CAST(count(issue_id) AS BIGINT) AS total_order_issues
  FROM odi GROUP BY user_subscription_id, schedule_on
),
totals AS (
  SELECT d.user_subscription_id, x.delivered_orders,
    CAST(sum(total_cancel) AS BIGINT) AS total_cancel,
    CAST(sum(payment_declined_orders) AS BIGINT) AS payment_declined_orders,
    CAST(sum(total_order_issues) AS BIGINT) AS total_order_issues,
    CAST(count(*) FILTER (WHERE total_cancel > 0) AS BIGINT) AS order_cancel,
    CAST(count(*) FILTER (WHERE payment_declined_orders > 0) AS BIGINT) AS payment_fail,
    CAST(count(*) FILTER (WHERE total_order_issues > 0) AS BIGINT) AS issue_count
  FROM daily d JOIN (
    SELECT user_subscription_id, CAST(count(*) FILTER (WHERE status IN (5, 10)) AS BIGINT) AS delivered_orders
    FROM od GROUP BY user_subscription_id) x USING (user_subscription_id)
  GROUP BY d.user_subscription_id, x.delivered_orders
),
saving AS (
  SELECT user_subscription_id, coalesce(sum(total_saving), 0) - any_value(fee) AS saving
  FROM od WHERE status = 5 GROUP BY user_subscription_id
),
term_rating AS (
  SELECT user_subscription_id, avg(CASE WHEN rating <> -1 THEN rating END) AS r
  FROM odr GROUP BY user_subscription_id
),
avg_rating AS (
  SELECT user_subscription_id, coalesce(r, (SELECT avg(r) FROM term_rating)) AS avg_rating FROM term_rating
),
late AS (
  SELECT odr.user_subscription_id,
    count(*) FILTER (WHERE t.history_status = 5 AND coalesce({_late('t.expected_time', 't.created_at')}, false))
      / count(*) AS otif_late
  FROM odr LEFT JOIN top t USING (order_id) GROUP BY odr.user_subscription_id
),
last_o AS (
  SELECT * FROM (SELECT oit.*, row_number() OVER (PARTITION BY user_subscription_id
    ORDER BY schedule_on DESC, order_id DESC) AS rn FROM oit) WHERE rn = 1
),
pairs AS (
  SELECT l.user_subscription_id, l.schedule_on, l.end_date, l.order_id, i.issue_id, r.rating,
    CASE WHEN r.rating = -1 THEN NULL ELSE r.rating END AS valid_rating
  FROM last_o l LEFT JOIN di i ON i.order_id = l.order_id LEFT JOIN dr r ON r.order_id = l.order_id
),
kept AS (
  SELECT * FROM (SELECT pairs.*, row_number() OVER (PARTITION BY user_subscription_id
    ORDER BY issue_id ASC NULLS LAST, rating DESC NULLS LAST) AS rn FROM pairs) WHERE rn = 1
),
last_features AS (
  SELECT k.user_subscription_id, k.schedule_on AS last_order_sub,
    NOT coalesce(t.history_status = 5, false) AS last_failed_order,
    t.expected_time IS NOT NULL AND NOT coalesce({_late('t.expected_time', 't.created_at')}, false) AS last_order_OTIF,
    k.issue_id IS NOT NULL AS last_order_issue,
    coalesce(k.valid_rating, (SELECT avg(valid_rating) FROM pairs)) AS last_order_rating,
    {_days('k.schedule_on', 'k.end_date')} AS no_order_days,
    {_days('k.schedule_on', 'k.end_date')} AS remaining_days_sub
  FROM kept k LEFT JOIN top t USING (order_id)
),
training AS (
  SELECT c.user_subscription_id, lf.last_order_rating, lf.last_failed_order, lf.last_order_OTIF, lf.last_order_issue,
    c.subscription_type, s.saving, tt.delivered_orders, ar.avg_rating, tt.total_order_issues,
    tt.payment_declined_orders, tt.total_cancel, lf.no_order_days, lf.remaining_days_sub, lt.otif_late,
    tt.order_cancel, tt.payment_fail, tt.issue_count, c.actual_Y
  FROM cohort c JOIN last_features lf USING (user_subscription_id) JOIN saving s USING (user_subscription_id)
    JOIN totals tt USING (user_subscription_id) JOIN avg_rating ar USING (user_subscription_id)
    JOIN late lt USING (user_subscription_id)
)"""

_TRAIN = "WITH " + _TRAIN_TERMS.strip() + "," + _TRAIN_ORDERS

ELIGIBLE_SUBSCRIPTIONS = "WITH " + _TRAIN_TERMS.strip() + "\nSELECT * FROM eligible"
SUBSCRIPTION_TYPE = (
    "WITH " + _TRAIN_TERMS.strip()
    + "\nSELECT user_subscription_id, user_id, start_date, next_start, subscription_type FROM typed"
)
LAPSED_SUBSCRIPTIONS = (
    "WITH " + _TRAIN_TERMS.strip() + "\nSELECT user_subscription_id, user_id, end_date, days_since_end FROM lapse WHERE lapsed"
)
NEXT_CANCELLATION = (
    "WITH " + _TRAIN_TERMS.strip()
    + f"\nSELECT user_subscription_id, end_date, next_cancelled_at, {_days('end_date', 'next_cancelled_at')} AS days_to_next_cancel FROM nextc"
)
SUBSCRIPTION_LABELS = "WITH " + _TRAIN_TERMS.strip() + "\nSELECT * FROM sublabels"
TRAINING_COHORT = "WITH " + _TRAIN_TERMS.strip() + "\nSELECT * FROM cohort"
LABEL_DISTRIBUTION = (
    "WITH " + _TRAIN_TERMS.strip()
    + f"\nSELECT actual_Y, count(*) AS subscriptions FROM sublabels WHERE start_date BETWEEN {LO} AND {HI} GROUP BY actual_Y"
)
RENEWALS_BY_PLAN = "WITH " + _TRAIN_TERMS.strip() + """
SELECT subscription_id, max(fee) AS fee,
  count(*) FILTER (WHERE actual_Y = 'renew') AS renewed,
  count(*) FILTER (WHERE actual_Y = 'cancel') AS cancelled,
  (count(*) FILTER (WHERE actual_Y = 'cancel')) / (count(*) FILTER (WHERE actual_Y IN ('renew', 'cancel'))) AS cancel_rate
FROM cohort GROUP BY subscription_id"""
ORDERS_IN_TERM = _TRAIN + "\nSELECT * FROM oit"
TOP_HISTORY_STATUS = "WITH " + _TOP.strip() + "\nSELECT * FROM top"
LAST_ORDER = _TRAIN + "\nSELECT user_subscription_id, order_id, schedule_on AS last_order_sub, status FROM last_o"
LAST_ORDER_FEATURES = _TRAIN + "\nSELECT * FROM last_features"
NET_SAVING = _TRAIN + "\nSELECT * FROM saving"
DAILY_ORDER_COUNTS = _TRAIN + """
SELECT *, total_cancel > 0 AS order_cancel, payment_declined_orders > 0 AS payment_fail,
  total_order_issues > 0 AS issue_count FROM daily"""
SUBSCRIPTION_TOTALS = _TRAIN + "\nSELECT * FROM totals"
AVERAGE_RATING = _TRAIN + "\nSELECT * FROM avg_rating"
LATE_RATE = _TRAIN + "\nSELECT * FROM late"
TRAINING_SET = _TRAIN + "\nSELECT * FROM training"
FEATURE_PROFILE_BY_LABEL = _TRAIN + """
SELECT actual_Y, count(*) AS terms, avg(saving) AS mean_saving, avg(delivered_orders) AS mean_delivered_orders,
  avg(avg_rating) AS mean_avg_rating, avg(otif_late) AS mean_otif_late, avg(no_order_days) AS mean_no_order_days,
  (count(*) FILTER (WHERE last_failed_order)) / count(*) AS share_last_failed,
  (count(*) FILTER (WHERE last_order_issue)) / count(*) AS share_last_issue
FROM training GROUP BY actual_Y"""
MODEL_INPUT = _TRAIN + """,
rounded AS (
  SELECT user_subscription_id, last_failed_order, last_order_OTIF, last_order_issue,
    CAST(CASE subscription_type WHEN 'new' THEN 0 ELSE 1 END AS INTEGER) AS subscription_type,
    delivered_orders, round_even(avg_rating * 10, 0) / 10 AS avg_rating, total_order_issues,
    payment_declined_orders, total_cancel, no_order_days, round_even(otif_late * 10, 0) / 10 * 100 AS otif_late, actual_Y
  FROM training
)
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY last_failed_order, last_order_OTIF, last_order_issue, subscription_type,
    delivered_orders, avg_rating, total_order_issues, payment_declined_orders, total_cancel, no_order_days, otif_late
    ORDER BY user_subscription_id) AS rn FROM rounded) WHERE rn = 1"""

# Scoring profile --------------------------------------------------------------------------------

_SCORE_TERMS_TEMPLATE = f"""
paid AS (
  SELECT id AS user_subscription_id, user_id, subscription_id, start_date, end_date, cancelled_at
  FROM user_subscriptions WHERE is_trial = 0
),
ptyped AS ({_typed('paid')}
),
active AS (
  SELECT p.user_subscription_id, p.user_id, p.start_date, p.end_date, p.cancelled_at, s.fee, p.subscription_type
  FROM ptyped p JOIN subscriptions s ON s.id = p.subscription_id
  WHERE p.end_date >= {AS_OF} AND p.subscription_id = 2
),
amarked AS (
  SELECT *,
    (lead(user_subscription_id) OVER ({_BY_START}) IS NULL) AND cancelled_at IS NULL
      AND coalesce({_days('end_date', AS_OF)} > 10, false) AS lapsed,
    lead(cancelled_at) OVER ({_BY_END}) AS next_cancelled_at
  FROM active
),
alabelled AS (
  SELECT user_subscription_id, user_id, start_date, end_date, cancelled_at, fee, subscription_type,
    CASE WHEN coalesce({_days('end_date', 'next_cancelled_at')} < 5, false) THEN 'cancel'
         WHEN cancelled_at IS NOT NULL THEN 'cancel'
         WHEN lapsed THEN NULL
         ELSE 'renew' END AS actual_Y
  FROM amarked
  WHERE NOT coalesce(abs(epoch_us(cancelled_at) - epoch_us(start_date)) < 345600000000, false)
),
scored AS (
  SELECT * FROM alabelled
  WHERE actual_Y IS NOT NULL AND NOT coalesce({_days('start_date', 'end_date')} > 31, false)
)"""

_SCORE_ORDERS_TEMPLATE = f"""
otd AS (
  SELECT o.id AS order_id, o.user_subscription_id, o.schedule_on, o.status, c.user_id, c.start_date, c.end_date,
         c.cancelled_at, c.fee, c.subscription_type, c.actual_Y
  FROM meal_orders o JOIN scored c
    ON o.user_subscription_id = c.user_subscription_id AND o.schedule_on >= c.start_date AND o.schedule_on <= {AS_OF}
),
{_TOP.strip()},
s_last AS (
  SELECT * FROM (SELECT otd.*, row_number() OVER (PARTITION BY user_subscription_id
    ORDER BY schedule_on DESC, order_id DESC) AS rn FROM otd) WHERE rn = 1
),
s_pairs AS (
  SELECT l.user_subscription_id, l.schedule_on, l.end_date, l.order_id, i.issue_id,
    CASE WHEN r.rating = -1 THEN NULL ELSE r.rating END AS valid_rating
  FROM s_last l LEFT JOIN di i ON i.order_id = l.order_id LEFT JOIN dr r ON r.order_id = l.order_id
),
s_last_features AS (
  SELECT DISTINCT p.user_subscription_id,
    NOT coalesce(t.history_status = 5, false) AS last_failed_order,
    t.expected_time IS NOT NULL AND NOT coalesce({_late('t.expected_time', 't.created_at')}, false) AS last_order_OTIF,
    p.issue_id IS NOT NULL AS last_order_issue,
    coalesce(p.valid_rating, (SELECT avg(valid_rating) FROM s_pairs)) AS last_order_rating,
    {_days('p.schedule_on', AS_OF)} AS no_order_days,
    {_days(AS_OF, 'p.end_date')} AS remaining_days_sub
  FROM s_pairs p LEFT JOIN top t USING (order_id)
),
s_saving AS (
  SELECT otd.user_subscription_id, coalesce(sum(dd.total_saving), 0) - any_value(otd.fee) AS saving
  FROM otd JOIN dd USING (order_id) WHERE otd.status = 5 GROUP BY otd.user_subscription_id
),
s_daily AS (
  SELECT otd.user_subscription_id, otd.schedule_on,
    count(*) FILTER (WHERE status = 8) AS c, count(*) FILTER (WHERE status IN (6, 7)) AS p,
    count(fi.issue_id) AS i
  FROM otd LEFT JOIN first_issue fi USING (order_id) GROUP BY otd.user_subscription_id, otd.schedule_on
),
s_totals AS (
  SELECT d.user_subscription_id, x.delivered_orders,
    CAST(sum(c) AS BIGINT) AS total_cancel, CAST(sum(p) AS BIGINT) AS payment_declined_orders,
    CAST(sum(i) AS BIGINT) AS total_order_issues,
    CAST(count(*) FILTER (WHERE c > 0) AS BIGINT) AS order_cancel,
    CAST(count(*) FILTER (WHERE p > 0) AS BIGINT) AS payment_fail,
    CAST(count(*) FILTER (WHERE i > 0) AS BIGINT) AS issue_count
  FROM s_daily d JOIN (
    SELECT user_subscription_id, CAST(count(*) FILTER (WHERE status IN (5, 10)) AS BIGINT) AS delivered_orders
    FROM otd GROUP BY user_subscription_id) x USING (user_subscription_id)
  GROUP BY d.user_subscription_id, x.delivered_orders
),
s_term_rating AS (
  SELECT otd.user_subscription_id, avg(CASE WHEN dr.rating <> -1 THEN dr.rating END) AS r
  FROM otd LEFT JOIN dr USING (order_id) GROUP BY otd.user_subscription_id
),
s_avg_rating AS (
  SELECT user_subscription_id, coalesce(r, (SELECT avg(r) FROM s_term_rating)) AS avg_rating FROM s_term_rating
),
s_late AS (
  SELECT otd.user_subscription_id,
    count(*) FILTER (WHERE t.history_status = 5 AND coalesce({_late('t.expected_time', 't.created_at')}, false))
      / count(*) AS otif_late
  FROM otd LEFT JOIN top t USING (order_id) GROUP BY otd.user_subscription_id
),
scoring AS (
  SELECT DISTINCT c.user_subscription_id, round_even(lf.last_order_rating * 10, 0) / 10 AS last_order_rating,
    lf.last_failed_order, lf.last_order_OTIF, lf.last_order_issue, c.subscription_type,
    round_even(s.saving * 10, 0) / 10 AS saving, tt.delivered_orders,
    round_even(ar.avg_rating * 10, 0) / 10 AS avg_rating, tt.total_order_issues, tt.payment_declined_orders,
    tt.total_cancel, lf.no_order_days, lf.remaining_days_sub, round_even(lt.otif_late * 100 * 10, 0) / 10 AS otif_late,
    tt.order_cancel, tt.payment_fail, tt.issue_count, c.cancelled_at, c.actual_Y
  FROM scored c JOIN s_last_features lf USING (user_subscription_id) JOIN s_saving s USING (user_subscription_id)
    JOIN s_totals tt USING (user_subscription_id) JOIN s_avg_rating ar USING (user_subscription_id)
    JOIN s_late lt USING (user_subscription_id)
)"""



def _score_terms(as_of: str = AS_OF) -> str:
    return _SCORE_TERMS_TEMPLATE.replace(AS_OF, as_of)


def _score(as_of: str = AS_OF) -> str:
    return "WITH " + _score_terms(as_of).strip() + "," + _SCORE_ORDERS_TEMPLATE.replace(AS_OF, as_of)


def _watchlist(as_of: str, label: str) -> str:
    return f"""
  SELECT DISTINCT user_subscription_id, remaining_days_sub, '{label}' AS date, cancelled_at,
    CASE WHEN actual_Y = 'renew' AND {as_of} < {as_of} + remaining_days_sub * INTERVAL 1 DAY THEN 'InProgress'
         ELSE actual_Y END AS actual_Y
  FROM scoring WHERE remaining_days_sub BETWEEN 5 AND 15"""


_SCORE_TERMS = _score_terms()
_SCORE = _score()

ACTIVE_SUBSCRIPTIONS = "WITH " + _SCORE_TERMS.strip() + "\nSELECT * FROM active"
SCORING_LABELS = "WITH " + _SCORE_TERMS.strip() + "\nSELECT * FROM scored"
QUICK_CANCELLATIONS = """
SELECT id AS user_subscription_id, user_id, subscription_id, start_date, cancelled_at,
  (epoch_us(cancelled_at) - epoch_us(start_date)) / 3600000000.0 AS hours_to_cancel,
  epoch_us(cancelled_at) < epoch_us(start_date) AS before_start
FROM user_subscriptions
WHERE is_trial = 0 AND abs(epoch_us(cancelled_at) - epoch_us(start_date)) < 345600000000"""
ORDERS_TO_DATE = _SCORE + "\nSELECT * FROM otd"
LAST_ORDER_FEATURES_AS_OF = _SCORE + "\nSELECT * FROM s_last_features"
NET_SAVING_AS_OF = _SCORE + "\nSELECT * FROM s_saving"
SUBSCRIPTION_TOTALS_AS_OF = _SCORE + "\nSELECT * FROM s_totals"
AVERAGE_RATING_AS_OF = _SCORE + "\nSELECT * FROM s_avg_rating"
LATE_RATE_AS_OF = _SCORE + "\nSELECT * FROM s_late"
SCORING_SET = _SCORE + "\nSELECT * FROM scoring"
RENEWAL_WATCHLIST = _SCORE + _watchlist(AS_OF, "2021-6-15")


def _snapshot(as_of: str, label: str, run_id: str) -> str:
    return f"""(
{_score(as_of)}
SELECT *, 'UAE' AS region, '{run_id}' AS run_id FROM ({_watchlist(as_of, label)}))"""


RUN_SNAPSHOT = (
    "SELECT * FROM "
    + _snapshot("TIMESTAMP '2021-06-14 00:00:00'", "2021-6-14", "scheduled__2021-06-14T15.00.00")
    + " UNION ALL SELECT * FROM "
    + _snapshot(AS_OF, "2021-6-15", "scheduled__2021-06-15T15.00.00")
)
CLASSIFICATION_METRICS = _SCORE + """,
pred AS (SELECT actual_Y, CASE WHEN total_cancel > 0 OR last_failed_order THEN 'cancel' ELSE 'renew' END AS p FROM scoring),
labels_ AS (SELECT * FROM (VALUES ('cancel'), ('renew')) v(positive_label)),
counts AS (
  SELECT l.positive_label, count(*) AS rows, count(*) FILTER (WHERE p = actual_Y) AS correct,
    count(*) FILTER (WHERE p = l.positive_label AND actual_Y = l.positive_label) AS tp,
    count(*) FILTER (WHERE p = l.positive_label AND actual_Y <> l.positive_label) AS fp,
    count(*) FILTER (WHERE p <> l.positive_label AND actual_Y = l.positive_label) AS fn
  FROM labels_ l, pred GROUP BY l.positive_label
),
pct AS (
  SELECT positive_label, rows, coalesce(100.0 * correct / nullif(rows, 0), 0) AS accuracy,
    coalesce(100.0 * tp / nullif(tp + fp, 0), 0) AS precision, coalesce(100.0 * tp / nullif(tp + fn, 0), 0) AS recall
  FROM counts
)
SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1 FROM pct"""
LABEL_BACKTEST = "WITH " + _SCORE_TERMS.strip() + "," + _TRAIN_TERMS + """
SELECT s.actual_Y AS label_then, coalesce(l.actual_Y, 'absent') AS label_final, count(*) AS terms
FROM scored s LEFT JOIN sublabels l USING (user_subscription_id) GROUP BY 1, 2"""

# Monitoring -------------------------------------------------------------------------------------

CHURN_BY_START_MONTH = "WITH " + _TRAIN_TERMS.strip() + """
SELECT subscription_id, CAST(date_trunc('month', start_date) AS DATE) AS start_month, count(*) AS terms,
  count(*) FILTER (WHERE actual_Y = 'cancel') AS cancelled, count(*) FILTER (WHERE actual_Y = 'renew') AS renewed,
  (count(*) FILTER (WHERE actual_Y = 'cancel')) / count(*) AS cancel_rate
FROM sublabels WHERE start_date IS NOT NULL GROUP BY 1, 2"""
CHURN_BY_TYPE = "WITH " + _TRAIN_TERMS.strip() + """
SELECT subscription_id, subscription_type, CAST(date_trunc('month', start_date) AS DATE) AS start_month,
  count(*) AS terms, count(*) FILTER (WHERE actual_Y = 'cancel') AS cancelled,
  (count(*) FILTER (WHERE actual_Y = 'cancel')) / count(*) AS cancel_rate
FROM sublabels WHERE start_date IS NOT NULL GROUP BY 1, 2, 3"""
USER_TENURE = "WITH " + _SCORE_TERMS.strip() + """
SELECT user_id, count(*) AS terms, min(start_date) AS first_start, max(end_date) AS last_end,
  count(cancelled_at) AS cancelled_terms, count(DISTINCT subscription_id) AS plans,
  count(*) FILTER (WHERE subscription_type = 'new') AS new_terms
FROM ptyped GROUP BY user_id"""
RETENTION_CURVE = """
WITH paid AS (SELECT user_id, start_date, end_date FROM user_subscriptions WHERE is_trial = 0 AND start_date IS NOT NULL),
firsts AS (SELECT user_id, min(start_date) AS f FROM paid GROUP BY user_id),
ks AS (SELECT CAST(k AS INTEGER) AS k FROM range(0, 13) t(k)),
grid AS (SELECT f.user_id, CAST(date_trunc('month', f.f) AS DATE) AS cohort_month, f.f, ks.k FROM firsts f, ks),
hit AS (
  SELECT g.cohort_month, g.k, g.user_id, bool_or(p.start_date <= g.f + g.k * INTERVAL 30 DAY
                                             AND g.f + g.k * INTERVAL 30 DAY <= p.end_date) AS kept
  FROM grid g JOIN paid p USING (user_id) GROUP BY 1, 2, 3
)
SELECT cohort_month, k, count(*) AS users, count(*) FILTER (WHERE kept) AS retained,
  (count(*) FILTER (WHERE kept)) / count(*) AS share
FROM hit GROUP BY cohort_month, k"""
RETENTION_BY_PLAN = """
WITH paid AS (SELECT id, user_id, subscription_id, start_date, end_date FROM user_subscriptions
              WHERE is_trial = 0 AND start_date IS NOT NULL AND user_id IS NOT NULL),
firsts AS (SELECT user_id, min(start_date) AS f, arg_min_null(subscription_id, (start_date, id)) AS first_plan
           FROM paid GROUP BY user_id),
ks AS (SELECT CAST(k AS INTEGER) AS k FROM range(0, 13) t(k)),
grid AS (SELECT f.user_id, CAST(date_trunc('month', f.f) AS DATE) AS cohort_month, f.first_plan, f.f, ks.k
         FROM firsts f, ks),
hit AS (
  SELECT g.cohort_month, g.first_plan, g.k, g.user_id,
    bool_or(p.start_date <= g.f + g.k * INTERVAL 30 DAY AND g.f + g.k * INTERVAL 30 DAY <= p.end_date) AS kept
  FROM grid g JOIN paid p USING (user_id) GROUP BY 1, 2, 3, 4
)
SELECT cohort_month, first_plan, k, count(*) AS users, count(*) FILTER (WHERE kept) AS retained,
  (count(*) FILTER (WHERE kept)) / count(*) AS share
FROM hit GROUP BY cohort_month, first_plan, k"""
DAILY_OTIF = "WITH " + _TOP.strip() + f"""
SELECT CAST(o.schedule_on AS DATE) AS delivery_date, count(*) AS delivered,
  count(*) FILTER (WHERE t.expected_time IS NOT NULL AND t.created_at IS NOT NULL) AS timed,
  count(*) FILTER (WHERE {_late('t.expected_time', 't.created_at')}) AS late,
  (count(*) FILTER (WHERE {_late('t.expected_time', 't.created_at')})) / count(*) AS late_share
FROM meal_orders o JOIN top t ON t.order_id = o.id
WHERE t.history_status = 5 AND o.schedule_on IS NOT NULL GROUP BY 1"""
ISSUE_BREAKDOWN = """
WITH pairs AS (SELECT DISTINCT order_id, issue_id FROM order_issue WHERE issue_id IS NOT NULL),
o AS (SELECT id, user_subscription_id, CAST(date_trunc('month', schedule_on) AS DATE) AS month FROM meal_orders),
totals AS (SELECT month, count(*) AS n FROM o WHERE month IS NOT NULL GROUP BY month)
SELECT o.month, p.issue_id, count(*) AS orders, count(DISTINCT o.user_subscription_id) AS terms,
  count(*) / any_value(t.n) AS share_of_orders
FROM pairs p JOIN o ON o.id = p.order_id JOIN totals t ON t.month = o.month GROUP BY o.month, p.issue_id"""
MEAL_RATING_SUMMARY = """
WITH r AS (SELECT DISTINCT order_id, meal_id, rating FROM meal_ratings)
SELECT meal_id, count(*) FILTER (WHERE rating IS NOT NULL AND rating <> -1) AS ratings,
  avg(rating) FILTER (WHERE rating IS NOT NULL AND rating <> -1) AS avg_rating,
  count(*) FILTER (WHERE rating IS NULL OR rating = -1) AS unrated, count(DISTINCT order_id) AS orders
FROM r GROUP BY meal_id"""
RENEWAL_GAPS = f"""
WITH paid AS (SELECT id, user_id, subscription_id, start_date, end_date FROM user_subscriptions
              WHERE is_trial = 0 AND start_date IS NOT NULL),
pairs AS (SELECT *, lead(start_date) OVER (PARTITION BY user_id ORDER BY start_date, id) AS next_start FROM paid)
SELECT subscription_id, {_days('end_date', 'next_start')} AS gap_days, count(*) AS pairs,
  count(*) FILTER (WHERE {_months('start_date', 'next_start')} > 2) AS typed_new
FROM pairs WHERE next_start IS NOT NULL GROUP BY 1, 2"""
STATUS_MIX_BY_MONTH = """
WITH o AS (SELECT CAST(date_trunc('month', schedule_on) AS DATE) AS month, status, user_subscription_id
           FROM meal_orders WHERE schedule_on IS NOT NULL)
SELECT month, status, count(*) AS orders, count(DISTINCT user_subscription_id) AS terms,
  count(*) / sum(count(*)) OVER (PARTITION BY month) AS share
FROM o GROUP BY month, status"""
EXPORT_TABLES = """
SELECT 'subscriptions' AS table_name, count(*) AS rows, 8 AS columns FROM subscriptions
UNION ALL SELECT 'user_subscriptions', count(*), 10 FROM user_subscriptions
UNION ALL SELECT 'meal_orders', count(*), 8 FROM meal_orders
UNION ALL SELECT 'order_details', count(*), 4 FROM order_details
UNION ALL SELECT 'order_histories', count(*), 6 FROM order_histories
UNION ALL SELECT 'order_issue', count(*), 4 FROM order_issue
UNION ALL SELECT 'meal_ratings', count(*), 5 FROM meal_ratings"""
INPUT_QUALITY_REPORT = """
WITH o AS (SELECT o.*, u.id AS uid, u.start_date AS us_start, u.end_date AS us_end
           FROM meal_orders o LEFT JOIN user_subscriptions u ON u.id = o.user_subscription_id),
checks AS (
  SELECT 'subscriptions' AS table_name, 'rows' AS check_name, count(*) AS value FROM subscriptions
  UNION ALL SELECT 'meal_orders', 'rows', count(*) FROM meal_orders
  UNION ALL SELECT 'meal_orders', 'null_subscription', count(*) FILTER (WHERE user_subscription_id IS NULL) FROM o
  UNION ALL SELECT 'meal_orders', 'orphan_subscription', count(*) FILTER (WHERE user_subscription_id IS NOT NULL AND uid IS NULL) FROM o
  UNION ALL SELECT 'meal_orders', 'outside_term', count(*) FILTER (WHERE schedule_on < us_start OR schedule_on > us_end) FROM o
  UNION ALL SELECT 'user_subscriptions', 'rows', count(*) FROM user_subscriptions
  UNION ALL SELECT 'user_subscriptions', 'unknown_plan', count(*) FILTER (WHERE subscription_id IS NOT NULL
      AND subscription_id NOT IN (SELECT id FROM subscriptions)) FROM user_subscriptions
  UNION ALL SELECT 'user_subscriptions', 'end_before_start', count(*) FILTER (WHERE end_date < start_date) FROM user_subscriptions
  UNION ALL SELECT 'user_subscriptions', 'cancel_before_start', count(*) FILTER (WHERE cancelled_at < start_date) FROM user_subscriptions
  UNION ALL SELECT 'user_subscriptions', 'null_end', count(*) FILTER (WHERE end_date IS NULL) FROM user_subscriptions
  UNION ALL SELECT 'user_subscriptions', 'null_is_trial', count(*) FILTER (WHERE is_trial IS NULL) FROM user_subscriptions
  UNION ALL SELECT 'order_details', 'rows', count(*) FROM order_details
  UNION ALL SELECT 'order_details', 'orphan_order', count(*) FILTER (WHERE order_id NOT IN (SELECT id FROM meal_orders)) FROM order_details
  UNION ALL SELECT 'order_histories', 'rows', count(*) FROM order_histories
  UNION ALL SELECT 'order_histories', 'orphan_order', count(*) FILTER (WHERE order_id NOT IN (SELECT id FROM meal_orders)) FROM order_histories
  UNION ALL SELECT 'order_issue', 'rows', count(*) FROM order_issue
  UNION ALL SELECT 'order_issue', 'orphan_order', count(*) FILTER (WHERE order_id NOT IN (SELECT id FROM meal_orders)) FROM order_issue
  UNION ALL SELECT 'meal_ratings', 'rows', count(*) FROM meal_ratings
  UNION ALL SELECT 'meal_ratings', 'orphan_order', count(*) FILTER (WHERE order_id NOT IN (SELECT id FROM meal_orders)) FROM meal_ratings
  UNION ALL SELECT 'meal_ratings', 'unrated', count(*) FILTER (WHERE rating IS NULL OR rating = -1) FROM meal_ratings
  UNION ALL SELECT 'subscriptions', 'exact_duplicates', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM subscriptions)) FROM subscriptions
  UNION ALL SELECT 'user_subscriptions', 'exact_duplicates', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_subscriptions)) FROM user_subscriptions
  UNION ALL SELECT 'meal_orders', 'exact_duplicates', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM meal_orders)) FROM meal_orders
  UNION ALL SELECT 'order_details', 'exact_duplicates', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_details)) FROM order_details
  UNION ALL SELECT 'order_histories', 'exact_duplicates', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_histories)) FROM order_histories
  UNION ALL SELECT 'order_issue', 'exact_duplicates', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_issue)) FROM order_issue
  UNION ALL SELECT 'meal_ratings', 'exact_duplicates', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM meal_ratings)) FROM meal_ratings
)
SELECT table_name, check_name, CAST(value AS BIGINT) AS value FROM checks"""
MEMBERSHIPS = f"""
WITH t AS (
  SELECT us.*, coalesce(s.fee, 0) AS fee FROM user_subscriptions us LEFT JOIN subscriptions s ON s.id = us.subscription_id
  WHERE is_trial = 0 AND user_id IS NOT NULL AND start_date <= end_date
),
-- A term begins a membership when no other term that started before it reaches to within 10 days of it.
firsts AS (
  SELECT DISTINCT user_id, start_date AS f FROM t a
  WHERE NOT EXISTS (SELECT 1 FROM t b WHERE b.user_id = a.user_id AND b.start_date < a.start_date
                    AND {_days('b.end_date', 'a.start_date')} <= 10)
),
placed AS (SELECT t.*, (SELECT count(*) FROM firsts x WHERE x.user_id = t.user_id AND x.f <= t.start_date) AS no FROM t),
ended AS (SELECT *, row_number() OVER (PARTITION BY user_id, no ORDER BY end_date DESC, id DESC) AS rn FROM placed)
SELECT user_id, CAST(no AS INTEGER) AS membership_no, min(start_date) AS start_date, max(end_date) AS end_date, count(*) AS terms,
  sum(fee) AS fees,
  max(CASE WHEN rn > 1 THEN NULL WHEN cancelled_at IS NOT NULL THEN 'cancelled'
           WHEN {_days('end_date', NOW)} > 10 THEN 'lapsed' ELSE 'running' END) AS outcome
FROM ended GROUP BY user_id, no"""
REVENUE_BRIDGE = """
WITH t AS (
  SELECT user_id, start_date AS a, end_date AS b, fee FROM user_subscriptions us JOIN subscriptions s ON s.id = us.subscription_id
  WHERE is_trial = 0 AND user_id IS NOT NULL AND start_date < end_date AND fee IS NOT NULL
),
months AS (SELECT unnest(generate_series((SELECT date_trunc('month', min(a)) FROM t),
                                         (SELECT max(b) + INTERVAL 1 MONTH FROM t), INTERVAL 1 MONTH)) AS m),
cm AS (
  SELECT m, user_id, sum(fee * (epoch_us(least(b, m + INTERVAL 1 MONTH)) - epoch_us(greatest(a, m))) / (epoch_us(b) - epoch_us(a))) AS r
  FROM t JOIN months ON a < m + INTERVAL 1 MONTH AND b > m GROUP BY m, user_id
),
kinds AS (
  SELECT c.*, CASE WHEN p.user_id IS NOT NULL THEN 'c' WHEN f.f < c.m THEN 'r' ELSE 'n' END AS kind
  FROM cm c JOIN (SELECT user_id, min(m) AS f FROM cm GROUP BY user_id) f USING (user_id)
  LEFT JOIN cm p ON p.user_id = c.user_id AND p.m + INTERVAL 1 MONTH = c.m
  UNION ALL
  SELECT c.m + INTERVAL 1 MONTH, c.user_id, c.r, 'l' FROM cm c
  WHERE NOT EXISTS (SELECT 1 FROM cm x WHERE x.user_id = c.user_id AND x.m = c.m + INTERVAL 1 MONTH)
)
SELECT CAST(m AS DATE) AS month,
  count(*) FILTER (WHERE kind <> 'l') AS customers, coalesce(sum(r) FILTER (WHERE kind <> 'l'), 0) AS revenue,
  count(*) FILTER (WHERE kind = 'n') AS new_customers, coalesce(sum(r) FILTER (WHERE kind = 'n'), 0) AS new_revenue,
  count(*) FILTER (WHERE kind = 'r') AS returning_customers, coalesce(sum(r) FILTER (WHERE kind = 'r'), 0) AS returning_revenue,
  count(*) FILTER (WHERE kind = 'c') AS continuing_customers, coalesce(sum(r) FILTER (WHERE kind = 'c'), 0) AS continuing_revenue,
  count(*) FILTER (WHERE kind = 'l') AS lost_customers, coalesce(sum(r) FILTER (WHERE kind = 'l'), 0) AS lost_revenue
FROM kinds GROUP BY m"""
ORDER_STATUS_STEPS = """
WITH reached AS (
  SELECT order_id, status, min(created_at) AS t FROM order_histories
  WHERE status IS NOT NULL AND created_at IS NOT NULL GROUP BY order_id, status
),
steps AS (
  SELECT order_id, status AS from_status, lead(status) OVER w AS to_status, epoch_us(lead(t) OVER w) - epoch_us(t) AS micros
  FROM reached WINDOW w AS (PARTITION BY order_id ORDER BY t, status)
)
SELECT CAST(date_trunc('month', schedule_on) AS DATE) AS month, from_status, to_status, count(*) AS orders,
  avg(micros) / 6e7 AS mean_minutes, median(micros) / 6e7 AS median_minutes, quantile_disc(micros, 0.9) / 6e7 AS p90_minutes
FROM steps JOIN meal_orders o ON o.id = order_id WHERE to_status IS NOT NULL AND schedule_on IS NOT NULL GROUP BY 1, 2, 3"""
ISSUE_TO_CANCEL_LAG = f"""
WITH firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY created_at, issue_id) AS rn FROM order_issue
                 WHERE issue_id IS NOT NULL AND created_at IS NOT NULL) WHERE rn = 1
),
c AS (
  SELECT f.issue_id, f.created_at AS t, us.cancelled_at AS x, {_days('f.created_at', 'us.cancelled_at')} AS lag
  FROM firsts f JOIN meal_orders o ON o.id = f.order_id JOIN user_subscriptions us ON us.id = o.user_subscription_id
)
SELECT issue_id, count(*) AS complaints, count(*) FILTER (WHERE x >= t) AS cancelled_after,
  count(*) FILTER (WHERE x < t) AS cancelled_before, (count(*) FILTER (WHERE x >= t)) / count(*) AS cancel_share,
  avg(lag) FILTER (WHERE x >= t) AS mean_lag_days, median(lag) FILTER (WHERE x >= t) AS median_lag_days
FROM c GROUP BY issue_id"""
EARLY_WARNING_SET = "WITH " + _TRAIN_TERMS.strip() + f""",
w AS (
  SELECT *, end_date - INTERVAL 10 DAY AS cutoff FROM cohort
  WHERE user_id IS NOT NULL AND start_date < end_date - INTERVAL 10 DAY
    AND (cancelled_at IS NULL OR cancelled_at > end_date - INTERVAL 10 DAY)
),
o AS (SELECT w.user_subscription_id, w.cutoff, m.id AS order_id, m.schedule_on
      FROM w JOIN meal_orders m ON m.user_subscription_id = w.user_subscription_id AND m.schedule_on BETWEEN w.start_date AND w.cutoff),
h AS (
  SELECT * FROM (
    SELECT o.order_id, h.status, h.expected_time, h.created_at, row_number() OVER (
      PARTITION BY o.order_id ORDER BY h.status DESC NULLS LAST, h.created_at DESC, h.expected_time DESC NULLS LAST) AS rn
    FROM o JOIN order_histories h ON h.order_id = o.order_id AND h.created_at <= o.cutoff) WHERE rn = 1
),
i AS (SELECT DISTINCT o.order_id FROM o JOIN order_issue i ON i.order_id = o.order_id AND i.created_at <= o.cutoff AND i.issue_id IS NOT NULL),
r AS (
  SELECT user_subscription_id, avg(rating) AS avg_rating FROM (
    SELECT DISTINCT o.user_subscription_id, o.order_id, r.rating FROM o JOIN meal_ratings r ON r.order_id = o.order_id
    WHERE r.created_at <= o.cutoff AND r.rating <> -1) GROUP BY 1
),
a AS (
  SELECT o.user_subscription_id, count(*) AS orders, count(*) FILTER (WHERE h.status IN (5, 10)) AS delivered_orders,
    count(*) FILTER (WHERE h.status = 5 AND {_late('h.expected_time', 'h.created_at')}) AS late_orders,
    count(*) FILTER (WHERE h.status = 8) AS total_cancel, count(*) FILTER (WHERE h.status IN (6, 7)) AS payment_declined_orders,
    count(i.order_id) AS total_order_issues, max(o.schedule_on) AS last_order
  FROM o LEFT JOIN h ON h.order_id = o.order_id LEFT JOIN i ON i.order_id = o.order_id GROUP BY 1
)
SELECT w.user_subscription_id, w.cutoff, coalesce(a.orders, 0) AS orders, coalesce(a.delivered_orders, 0) AS delivered_orders,
  coalesce(a.late_orders, 0) AS late_orders, coalesce(a.total_cancel, 0) AS total_cancel,
  coalesce(a.payment_declined_orders, 0) AS payment_declined_orders, coalesce(a.total_order_issues, 0) AS total_order_issues,
  r.avg_rating, {_days('a.last_order', 'w.cutoff')} AS no_order_days,
  (SELECT count(*) FROM eligible e WHERE e.user_id = w.user_id AND e.start_date < w.start_date) AS earlier_terms, w.actual_Y
FROM w LEFT JOIN a USING (user_subscription_id) LEFT JOIN r USING (user_subscription_id)"""
AVOIDABLE_CHURN = "WITH e AS (" + EARLY_WARNING_SET + """),
t AS (
  SELECT e.*, actual_Y = 'cancel' AS c, earlier_terms = 0 AS first, k.trouble, CASE k.trouble WHEN 'late' THEN late_orders > 0
    WHEN 'cancelled' THEN total_cancel > 0 WHEN 'declined' THEN payment_declined_orders > 0 ELSE total_order_issues > 0 END AS hit
  FROM e, (VALUES ('late'), ('cancelled'), ('declined'), ('issue')) k(trouble)
),
m AS (
  SELECT t.*, (SELECT avg(CASE WHEN o.c THEN 1.0 ELSE 0 END) FROM t o WHERE o.trouble = t.trouble AND NOT o.hit
               AND o.orders = t.orders AND o.first = t.first) AS rate
  FROM t
)
SELECT trouble, count(*) FILTER (WHERE hit) AS affected, count(*) FILTER (WHERE hit AND rate IS NOT NULL) AS matched,
  count(*) FILTER (WHERE hit AND c AND rate IS NOT NULL) AS cancelled, coalesce(sum(rate) FILTER (WHERE hit), 0) AS expected,
  count(*) FILTER (WHERE hit AND c AND rate IS NOT NULL) - coalesce(sum(rate) FILTER (WHERE hit), 0) AS avoidable,
  (count(*) FILTER (WHERE hit AND c AND rate IS NOT NULL) - coalesce(sum(rate) FILTER (WHERE hit), 0)) / nullif(count(*) FILTER (WHERE c), 0) AS share
FROM m GROUP BY trouble"""
CUSTOMER_LIFETIME_VALUE = "WITH known AS (SELECT * REPLACE (CASE WHEN cancelled_at < " + NOW + " THEN cancelled_at END AS cancelled_at) " + f"""
  FROM main.user_subscriptions WHERE start_date < {NOW}),
ms AS (""" + MEMBERSHIPS.replace("FROM user_subscriptions us", "FROM known us") + f"""),
lives AS (
  SELECT *, CASE WHEN outcome = 'running' THEN {_days('start_date', NOW)} ELSE {_days('start_date', 'end_date')} END AS age FROM ms
),
hazard AS (
  SELECT age AS u, 1 - count(*) FILTER (WHERE outcome <> 'running') / (SELECT count(*) FROM lives o WHERE o.age >= lives.age) AS kept
  FROM lives GROUP BY age
),
grid AS (SELECT unnest(range(0, (SELECT max(age) + 366 FROM lives))) AS t),
alive AS (SELECT t, coalesce((SELECT product(kept) FROM hazard WHERE u <= t), 1) AS s FROM grid),
ahead AS (
  SELECT l.user_id, (SELECT sum(b.s) FROM alive b WHERE b.t > l.age AND b.t <= l.age + 365) / a.s AS days,
    (SELECT s.fee / s.term_days FROM known k LEFT JOIN subscriptions s ON s.id = k.subscription_id
     WHERE k.user_id = l.user_id AND is_trial = 0 AND start_date <= end_date ORDER BY k.end_date DESC, k.id DESC LIMIT 1) AS fee
  FROM lives l JOIN alive a ON a.t = l.age WHERE outcome = 'running'
),
paid AS (SELECT user_id, sum(fees) AS past_fees FROM ms GROUP BY user_id)
SELECT p.user_id, past_fees, coalesce(days, 0) AS expected_days, coalesce(days * fee, 0) AS expected_fees,
  past_fees + coalesce(days * fee, 0) AS lifetime_value
FROM paid p LEFT JOIN ahead USING (user_id)"""
ERASE_INACTIVE_USERS = f"""
WITH u AS (SELECT user_id FROM user_subscriptions WHERE user_id IS NOT NULL GROUP BY user_id
           HAVING count(*) = count(*) FILTER (WHERE end_date < {NOW} - INTERVAL 365 DAY)),
t AS (SELECT id FROM user_subscriptions WHERE user_id IN (SELECT user_id FROM u)),
o AS (SELECT id FROM meal_orders WHERE user_subscription_id IN (SELECT id FROM t)),
c AS (
  SELECT 'subscriptions' AS table_name, false AS gone FROM subscriptions
  UNION ALL SELECT 'user_subscriptions', coalesce(user_id IN (SELECT user_id FROM u), false) FROM user_subscriptions
  UNION ALL SELECT 'meal_orders', coalesce(user_subscription_id IN (SELECT id FROM t), false) FROM meal_orders
  UNION ALL SELECT 'order_details', order_id IN (SELECT id FROM o) FROM order_details
  UNION ALL SELECT 'order_histories', order_id IN (SELECT id FROM o) FROM order_histories
  UNION ALL SELECT 'order_issue', order_id IN (SELECT id FROM o) FROM order_issue
  UNION ALL SELECT 'meal_ratings', order_id IN (SELECT id FROM o) FROM meal_ratings
)
SELECT table_name, count(*) AS rows, count(*) FILTER (WHERE gone) AS erased, count(*) FILTER (WHERE NOT gone) AS kept
FROM c GROUP BY table_name"""
ORDER_STATUS_STREAM = TOP_HISTORY_STATUS
DAILY_ORDER_COUNTS_STREAM = """
WITH o AS (SELECT DISTINCT ON (id) * FROM meal_orders)
SELECT user_subscription_id, CAST(schedule_on AS DATE) AS delivery_date, count(*) AS orders,
  count(*) FILTER (WHERE status IN (5, 10)) AS delivered, count(*) FILTER (WHERE status = 8) AS cancelled,
  count(*) FILTER (WHERE status IN (6, 7)) AS payment_declined
FROM o WHERE user_subscription_id IS NOT NULL AND schedule_on IS NOT NULL GROUP BY 1, 2"""
TROUBLE_ALERTS = """
WITH trouble AS (
  SELECT order_id, created_at AS t FROM order_histories
  WHERE status IN (6, 7, 8) OR (status = 5 AND abs(epoch_us(expected_time) - epoch_us(created_at)) > 900000000)
  UNION ALL SELECT order_id, created_at FROM order_issue WHERE issue_id IS NOT NULL
),
turned AS (
  SELECT o.user_subscription_id, o.id, min(t) AS t
  FROM trouble JOIN meal_orders o ON o.id = order_id JOIN user_subscriptions u ON u.id = o.user_subscription_id
  WHERE (u.cancelled_at IS NULL OR t < u.cancelled_at) AND (u.end_date IS NULL OR t < u.end_date) GROUP BY ALL
),
counted AS (
  SELECT a.user_subscription_id, a.id, a.t, count(*) AS n
  FROM turned a JOIN turned b ON b.user_subscription_id = a.user_subscription_id AND b.t BETWEEN a.t - INTERVAL 168 HOUR AND a.t
  WHERE a.t IS NOT NULL GROUP BY ALL
)
SELECT user_subscription_id, min(t) AS alerted_at, arg_min(n, t) AS troubled_orders
FROM counted WHERE n >= 4 GROUP BY user_subscription_id"""


def reference_sql() -> dict[str, str]:
    """Reference SQL by query name."""
    return {
        name.lower(): value
        for name, value in globals().items()
        if name.isupper() and not name.startswith("_") and isinstance(value, str) and value.lstrip().upper().startswith(("WITH", "SELECT"))
    }
