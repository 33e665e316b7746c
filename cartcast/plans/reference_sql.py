"""Reference SQL (DuckDB dialect) stating what the deterministic jobs return.

Each statement runs over the raw tables registered as views under their own
names and uses the jobs' default parameters (category 8, days counted from
2016-01-01 as day 1, cutoff 101, 50-day lookback, 5-day horizon).  The test
suite runs the matching job on Spark and compares the rows.  Statements are
assembled from a few shared fragments; the recency columns come from the same
feature configuration the jobs use.
"""

from __future__ import annotations

from cartcast.config import DEFAULT_CONFIG as _CFG
from cartcast.operators.sampling import poisson_thresholds

_TYPES = _CFG.action_types

# Target-category events, as every feature job sees them.
_EVENTS = """events AS (
  SELECT CAST(split_part(user_id, '.', 1) AS BIGINT) AS user_id,
         CAST(sku_id AS BIGINT) AS product_id,
         CAST(time AS TIMESTAMP) AS time,
         CAST(date_diff('day', DATE '2016-01-01', CAST(CAST(time AS TIMESTAMP) AS DATE)) + 1 AS INTEGER) AS day,
         CAST(COALESCE(CAST(NULLIF(model_id, '') AS INTEGER), -2) AS INTEGER) AS model_id,
         CAST(type AS INTEGER) AS utype,
         CAST(cate AS INTEGER) AS cate,
         CAST(brand AS INTEGER) AS brand
  FROM action_log WHERE cate = '8')"""

_AGE_BUCKET = (
    "CASE substr(age, 1, 2) WHEN '15' THEN 1 WHEN '16' THEN 2 WHEN '26' THEN 3 WHEN '36' THEN 4 "
    "WHEN '46' THEN 5 WHEN '56' THEN 6 WHEN '-1' THEN -1 ELSE -2 END"
)

_USERS = f"""users AS (
  SELECT user_id, age,
         CAST(CASE WHEN sex = '0' THEN 1 ELSE 0 END AS INTEGER) AS sex_0,
         CAST(CASE WHEN sex = '1' THEN 1 ELSE 0 END AS INTEGER) AS sex_1,
         CAST(CASE WHEN sex IN ('0', '1') THEN 0 ELSE 1 END AS INTEGER) AS sex_2,
         CAST(CASE WHEN age = -1 THEN 1 ELSE 0 END AS INTEGER) AS age_d1,
         {", ".join(f"CAST(CASE WHEN age = {k} THEN 1 ELSE 0 END AS INTEGER) AS age_{k}" for k in range(1, 7))},
         user_lv_cd, user_reg_tm
  FROM (SELECT user_id, CAST({_AGE_BUCKET} AS INTEGER) AS age, sex,
               CAST(user_lv_cd AS INTEGER) AS user_lv_cd, CAST(NULLIF(user_reg_tm, 'NULL') AS DATE) AS user_reg_tm
        FROM shoppers WHERE age <> 'NULL') u)"""

_PRODUCTS = """products AS (
  SELECT sku_id AS product_id, CAST(a1 AS INTEGER) AS a1, CAST(a2 AS INTEGER) AS a2,
         CAST(a3 AS INTEGER) AS a3, CAST(brand AS INTEGER) AS brand
  FROM catalogue)"""

_SUMMARY = """summary AS (
  SELECT sku_id AS product_id,
         CAST(SUM(CAST(comment_num AS INTEGER)) AS BIGINT) AS comment_num,
         CAST(SUM(CAST(has_bad_comment AS INTEGER)) AS BIGINT) AS has_bad_comment,
         CAST(SUM(CAST(bad_comment_rate AS DECIMAL(30, 12))) AS DOUBLE) / COUNT(bad_comment_rate) AS bad_comment_rate
  FROM review_snapshots GROUP BY sku_id)"""

_STATIC = [
    "p.a1", "p.a2", "p.a3", "p.brand",
    "u.sex_0", "u.sex_1", "u.sex_2", "u.age_d1", *[f"u.age_{k}" for k in range(1, 7)], "u.user_lv_cd",
    "CAST(COALESCE(s.comment_num, 0) AS BIGINT) AS comment_num",
    "CAST(COALESCE(s.has_bad_comment, 0) AS BIGINT) AS has_bad_comment",
    "CAST(COALESCE(s.bad_comment_rate, 0.0) AS DOUBLE) AS bad_comment_rate",
]


def _count_if(cond: str, alias: str) -> str:
    return f"CAST(COUNT(*) FILTER (WHERE {cond}) AS BIGINT) AS {alias}"


def _lag_cols(c: int) -> list[str]:
    return [_count_if(f"utype = {k} AND day = {c - j + 1}", f"t{k}_{j}") for j in _CFG.lags for k in _TYPES]


def _span_cols(c: int) -> list[str]:
    return [_count_if(f"utype = {k} AND day BETWEEN {c - n} AND {c}", f"t{k}_l_{n}") for n in _CFG.spans for k in _TYPES]


def _type_cols(where: str = "TRUE") -> list[str]:
    return [_count_if(f"utype = {k} AND {where}", f"utype_{k}") for k in _TYPES]


def _window_pairs(c: int, cols: list[str]) -> str:
    lo = c - _CFG.lookback
    return (f"WITH {_EVENTS}\nSELECT user_id, product_id, {', '.join(cols)}\n"
            f"FROM events WHERE day BETWEEN {lo} AND {c} GROUP BY user_id, product_id")


def _labelled_pairs(c: int, cols: list[str], labelled: bool = True) -> str:
    """Pairs active on days c-50..c with the given aggregates and, optionally, the 5-day label."""
    lo, hi = c - _CFG.lookback, c + (_CFG.horizon if labelled else 0)
    label = (f", CAST(MAX(CASE WHEN utype = {_CFG.order_type} AND day > {c} THEN 1 ELSE 0 END) AS INTEGER) AS label"
             if labelled else "")
    return (f"pairs AS (SELECT user_id, product_id, {', '.join(cols)}{label}\n"
            f"  FROM events WHERE day BETWEEN {lo} AND {hi} GROUP BY user_id, product_id\n"
            f"  HAVING COUNT(*) FILTER (WHERE day <= {c}) > 0)")


def _recency_lists() -> list[str]:
    lags = [f"[{', '.join(f'x.t{k}_{j}' for k in _TYPES)}] AS t_{j}" for j in _CFG.lags]
    spans = [f"[{', '.join(f'x.t{k}_l_{n}' for k in _TYPES)}] AS t_l_{n}" for n in _CFG.spans]
    return lags + spans


def _wide(c: int, labelled: bool = True, cutoff_column: bool = False) -> str:
    """The body of the wide set at cutoff c as a SELECT over CTEs ``pairs_<c>``."""
    head = [f"CAST({c} AS INTEGER) AS cutoff"] if cutoff_column else []
    tail = ["x.label"] if labelled else []
    cols = head + ["x.user_id", "x.product_id"] + _STATIC + _recency_lists() + tail
    return (f"SELECT {', '.join(cols)}\nFROM pairs_{c} x\n"
            f"LEFT JOIN products p ON p.product_id = x.product_id\n"
            f"LEFT JOIN summary s ON s.product_id = x.product_id\n"
            f"JOIN users u ON u.user_id = x.user_id")


def _wide_sql(cutoffs: list[int], labelled: bool = True, cutoff_column: bool = False) -> str:
    ctes = [_EVENTS, _USERS, _PRODUCTS, _SUMMARY]
    for c in cutoffs:
        ctes.append(_labelled_pairs(c, _lag_cols(c) + _span_cols(c), labelled).replace("pairs AS", f"pairs_{c} AS", 1))
    body = "\nUNION ALL\n".join(_wide(c, labelled, cutoff_column) for c in cutoffs)
    return "WITH " + ",\n".join(ctes) + "\n" + body


def _from_wide(select: str, c: int = 101) -> str:
    return f"WITH wide AS ({_wide_sql([c])})\n{select}"


def _first_module(where: str) -> str:
    return f"CAST(arg_min(model_id, (time, model_id)) FILTER (WHERE {where}) AS INTEGER) AS model_id"


def _basic_sql(c: int = 101) -> str:
    seen = f"day <= {c}"
    ctes = [_EVENTS, _USERS, _PRODUCTS, _SUMMARY, _labelled_pairs(c, [_first_module(seen)] + _type_cols(seen))]
    cols = ["x.user_id", "x.product_id", "x.model_id"] + [f"x.utype_{k}" for k in _TYPES] + _STATIC + ["x.label"]
    return ("WITH " + ",\n".join(ctes) + f"\nSELECT {', '.join(cols)}\nFROM pairs x\n"
            "LEFT JOIN products p ON p.product_id = x.product_id\n"
            "LEFT JOIN summary s ON s.product_id = x.product_id\n"
            "JOIN users u ON u.user_id = x.user_id")


def _ranked(table: str, column: str, direction: str, k: int = 20) -> str:
    return (f"SELECT CAST(row_number() OVER (ORDER BY n {direction}, {column} ASC NULLS FIRST) AS INTEGER) AS rank, "
            f"{column}, n FROM (SELECT {column}, CAST(COUNT(*) AS BIGINT) AS n FROM {table} GROUP BY {column}) t "
            f"ORDER BY n {direction}, {column} ASC NULLS FIRST LIMIT {k}")


_VALUE_COLUMNS = {
    "shoppers": ["age", "sex", "user_lv_cd"],
    "catalogue": ["a1", "a2", "a3", "cate", "brand"],
    "review_snapshots": ["dt", "sku_id", "comment_num", "has_bad_comment"],
    "action_log": ["type", "model_id"],
}


def _value_counts(columns: dict[str, list[str]]) -> str:
    parts = [
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, CAST(COUNT(*) AS BIGINT) AS n "
        f"FROM {t} GROUP BY {c}"
        for t, cols in columns.items() for c in cols
    ]
    return "\nUNION ALL\n".join(parts)


_COVERAGE = """SELECT 'action_log' AS fact_table, 'shoppers' AS dim_table, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE CAST(split_part(a.user_id, '.', 1) AS BIGINT) IN (SELECT user_id FROM shoppers)) AS BIGINT) AS matched,
       CAST(COUNT(*) FILTER (WHERE CAST(split_part(a.user_id, '.', 1) AS BIGINT) NOT IN (SELECT user_id FROM shoppers)) AS BIGINT) AS orphans
FROM action_log a
UNION ALL
SELECT 'review_snapshots', 'catalogue', CAST(COUNT(*) AS BIGINT),
       CAST(COUNT(*) FILTER (WHERE r.sku_id IN (SELECT sku_id FROM catalogue)) AS BIGINT),
       CAST(COUNT(*) FILTER (WHERE r.sku_id NOT IN (SELECT sku_id FROM catalogue)) AS BIGINT)
FROM review_snapshots r"""

_ROW_COUNTS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows FROM {t}"
    for t in ("action_log", "shoppers", "catalogue", "review_snapshots")
)

_PROFILE = f"""WITH sizes AS ({_ROW_COUNTS}),
values_ AS ({_value_counts({**_VALUE_COLUMNS, "action_log": ["type"]})}),
coverage AS ({_COVERAGE})
SELECT table_name, 'rows' AS metric, CAST(NULL AS VARCHAR) AS column_name, CAST(NULL AS VARCHAR) AS value, rows AS n FROM sizes
UNION ALL SELECT table_name, 'value_count', column_name, value, n FROM values_
UNION ALL SELECT fact_table, 'join_rows', CASE fact_table WHEN 'action_log' THEN 'user_id' ELSE 'sku_id' END, NULL, rows FROM coverage
UNION ALL SELECT fact_table, 'join_matched', CASE fact_table WHEN 'action_log' THEN 'user_id' ELSE 'sku_id' END, NULL, matched FROM coverage
UNION ALL SELECT fact_table, 'join_orphans', CASE fact_table WHEN 'action_log' THEN 'user_id' ELSE 'sku_id' END, NULL, orphans FROM coverage
UNION ALL SELECT 'action_log', 'catalogue_actions', 'sku_id', NULL,
  CAST(COUNT(*) AS BIGINT) FROM action_log WHERE sku_id IN (SELECT sku_id FROM catalogue)"""

_WIDE_COLUMNS = (["user_id", "product_id", "a1", "a2", "a3", "brand", "sex_0", "sex_1", "sex_2", "age_d1"]
                 + [f"age_{k}" for k in range(1, 7)]
                 + ["user_lv_cd", "comment_num", "has_bad_comment", "bad_comment_rate"]
                 + _CFG.recency_list_columns() + ["label"])

_AUDIT = _from_wide(
    "SELECT 'nulls' AS check, column_name, value FROM (SELECT "
    + ", ".join(f"CAST(COUNT(*) FILTER (WHERE {c} IS NULL) AS DOUBLE) AS {c}" for c in _WIDE_COLUMNS)
    + f" FROM wide) UNPIVOT (value FOR column_name IN ({', '.join(_WIDE_COLUMNS)}))\n"
    "UNION ALL SELECT 'positives', NULL, CAST(COUNT(*) FILTER (WHERE label = 1) AS DOUBLE) FROM wide\n"
    "UNION ALL SELECT 'negatives', NULL, CAST(COUNT(*) FILTER (WHERE label = 0) AS DOUBLE) FROM wide\n"
    "UNION ALL SELECT 'positive_rate', NULL, CAST(COUNT(*) FILTER (WHERE label = 1) AS DOUBLE) / NULLIF(COUNT(*), 0) FROM wide"
)

_NULL_ROWS = _from_wide(" UNION ALL ".join(
    f"SELECT user_id, product_id, '{c}' AS column_name FROM wide WHERE {c} IS NULL"
    for c in _WIDE_COLUMNS if c not in ("user_id", "product_id")
))

_CLEAN_ACTIONS = f"WITH {_EVENTS}\nSELECT * FROM events"

_DAILY_MATRIX = f"WITH {_EVENTS}\nSELECT day, {', '.join(_type_cols())} FROM events GROUP BY day"

_PAIR_DAILY = f"WITH {_EVENTS}\nSELECT user_id, product_id, day, {', '.join(_type_cols())} FROM events GROUP BY user_id, product_id, day"

_STAND_IN = "t_l_3[2]"

_CONFUSION = _from_wide(f"""SELECT positives, true_positives, false_negatives, false_positives, true_negatives,
  CAST(true_positives AS DOUBLE) / NULLIF(positives, 0) AS recall,
  CAST(false_positives + false_negatives AS DOUBLE) / NULLIF(n, 0) AS error_rate
FROM (SELECT CAST(COUNT(*) FILTER (WHERE label = 1) AS BIGINT) AS positives,
             CAST(COUNT(*) FILTER (WHERE label = 1 AND {_STAND_IN} > 0) AS BIGINT) AS true_positives,
             CAST(COUNT(*) FILTER (WHERE label = 1 AND NOT {_STAND_IN} > 0) AS BIGINT) AS false_negatives,
             CAST(COUNT(*) FILTER (WHERE label = 0 AND {_STAND_IN} > 0) AS BIGINT) AS false_positives,
             CAST(COUNT(*) FILTER (WHERE label = 0 AND NOT {_STAND_IN} > 0) AS BIGINT) AS true_negatives,
             COUNT(*) AS n FROM wide) t""")

def _score(picks: str, truth: str) -> str:
    """Score columns of the pick relation ``picks`` against the order relation ``truth``."""
    return f"""(WITH counts AS (SELECT
  (SELECT COUNT(DISTINCT user_id) FROM {picks}) AS picked_users,
  (SELECT COUNT(DISTINCT user_id) FROM {truth}) AS buyers,
  (SELECT COUNT(DISTINCT user_id) FROM {picks} WHERE user_id IN (SELECT user_id FROM {truth})) AS users_hit,
  (SELECT COUNT(*) FROM {picks}) AS picked_pairs,
  (SELECT COUNT(*) FROM {picks} p JOIN {truth} t USING (user_id, product_id)) AS pairs_hit,
  (SELECT COUNT(DISTINCT p.user_id) FROM {picks} p JOIN {truth} t USING (user_id, product_id)) AS buyers_hit),
ratios AS (SELECT CAST(users_hit AS DOUBLE) / NULLIF(picked_users, 0) AS precision_user,
                  CAST(users_hit AS DOUBLE) / NULLIF(buyers, 0) AS recall_user,
                  CAST(pairs_hit AS DOUBLE) / NULLIF(picked_pairs, 0) AS precision_pair,
                  CAST(buyers_hit AS DOUBLE) / NULLIF(buyers, 0) AS recall_pair FROM counts),
fs AS (SELECT *,
  CASE WHEN precision_user IS NULL OR recall_user IS NULL THEN NULL
       WHEN precision_user = 0 AND recall_user = 0 THEN 0.0
       ELSE 2 * precision_user * recall_user / (precision_user + recall_user) END AS f_user,
  CASE WHEN precision_pair IS NULL OR recall_pair IS NULL THEN NULL
       WHEN precision_pair = 0 AND recall_pair = 0 THEN 0.0
       ELSE 2 * precision_pair * recall_pair / (precision_pair + recall_pair) END AS f_pair FROM ratios)
SELECT precision_user, recall_user, f_user, precision_pair, recall_pair, f_pair, 0.5 * f_user + 0.5 * f_pair AS score FROM fs)"""


_TRUTH_AND_PICKS = f"""{_EVENTS},
truth AS (SELECT DISTINCT user_id, product_id FROM events WHERE utype = 4 AND day BETWEEN 102 AND 106),
picks AS (SELECT DISTINCT user_id, sku_id AS product_id FROM submitted_picks)"""

_SUBMISSION_SCORE = f"WITH {_TRUTH_AND_PICKS}\nSELECT * FROM {_score('picks', 'truth')}"


def _uniform(seed: int, keys: str) -> str:
    """The sampling draw: first 52 bits of MD5(seed:keys) over 2^52."""
    return f"CAST(('0x' || substr(md5(concat_ws(':', '{seed}', {keys})), 1, 13)) AS BIGINT) / 4503599627370496.0"


def _poisson_copies(u: str, mean: float) -> str:
    return " + ".join(f"CASE WHEN {u} >= CAST('{t!r}' AS DOUBLE) THEN 1 ELSE 0 END" for t in poisson_thresholds(mean))


_SAMPLED = (f"sampled AS (SELECT * EXCLUDE (k, r) FROM (SELECT *, unnest(range(k)) AS r FROM "
            f"(SELECT *, {_poisson_copies(_uniform(2, 'user_id, product_id'), 0.01)} AS k FROM wide WHERE label = 0) d "
            f"WHERE k > 0) e)")

_BOARDS = f"""WITH {_EVENTS}
SELECT user_id, CASE WHEN {_uniform(2, 'user_id')} < 0.5 THEN 'A' ELSE 'B' END AS board
FROM (SELECT DISTINCT user_id FROM events WHERE utype = 4 AND day BETWEEN 102 AND 106) b"""

_BOARD_SCORES = f"""WITH {_TRUTH_AND_PICKS},
boards AS (SELECT user_id, CASE WHEN {_uniform(2, 'user_id')} < 0.5 THEN 'A' ELSE 'B' END AS board
           FROM (SELECT DISTINCT user_id FROM truth) b),
truth_a AS (SELECT * FROM truth WHERE user_id IN (SELECT user_id FROM boards WHERE board = 'A')),
truth_b AS (SELECT * FROM truth WHERE user_id IN (SELECT user_id FROM boards WHERE board = 'B')),
picks_b AS (SELECT * FROM picks WHERE user_id NOT IN (SELECT user_id FROM boards WHERE board = 'A'))
SELECT 'A' AS board, * FROM {_score('picks', 'truth_a')}
UNION ALL
SELECT 'B' AS board, * FROM {_score('picks_b', 'truth_b')}"""

CLEAN_ACTIONS_SQL = _CLEAN_ACTIONS

INCREMENTAL_ACTION_INGEST_SQL = _CLEAN_ACTIONS

CLEAN_USERS_SQL = f"WITH {_USERS}\nSELECT * FROM users"

CLEAN_PRODUCTS_SQL = f"WITH {_PRODUCTS}\nSELECT * FROM products"

CLEAN_COMMENTS_SQL = """SELECT CAST(dt AS DATE) AS dt, sku_id AS product_id, CAST(comment_num AS INTEGER) AS comment_num,
  CAST(has_bad_comment AS INTEGER) AS has_bad_comment, CAST(bad_comment_rate AS DOUBLE) AS bad_comment_rate
FROM review_snapshots"""

ENCODE_ACTION_TYPES_SQL = (
    f"WITH {_EVENTS}\nSELECT user_id, product_id, day, model_id, "
    + ", ".join(f"CAST(CASE WHEN utype = {k} THEN 1 ELSE 0 END AS INTEGER) AS utype_{k}" for k in _TYPES)
    + ", cate, brand FROM events"
)

RESTRICT_TO_CATALOGUE_SQL = f"WITH {_EVENTS}\nSELECT * FROM events WHERE product_id IN (SELECT sku_id FROM catalogue)"

DUPLICATE_EVENTS_SQL = (
    "SELECT user_id, sku_id, time, model_id, type, cate, brand, CAST(COUNT(*) AS BIGINT) AS copies\n"
    "FROM action_log GROUP BY ALL HAVING COUNT(*) > 1"
)

NULL_PROFILE_USERS_SQL = "SELECT * FROM shoppers WHERE age = 'NULL'"

COMMENT_SUMMARY_SQL = f"WITH {_SUMMARY}\nSELECT * FROM summary"

PAIR_TOTALS_SQL = _window_pairs(101, _type_cols())

PAIR_DAILY_TOTALS_SQL = _PAIR_DAILY

STREAMING_PAIR_DAILY_TOTALS_SQL = _PAIR_DAILY

STREAMING_PAIR_TOTALS_SQL = f"WITH {_EVENTS}\nSELECT user_id, product_id, {', '.join(_type_cols())} FROM events GROUP BY user_id, product_id"

FIRST_ATTRIBUTES_SQL = (
    _window_pairs(101, [_first_module("TRUE"), "CAST(MIN(cate) AS INTEGER) AS cate",
                                            "CAST(MIN(brand) AS INTEGER) AS brand"])
)

PURCHASE_LABELS_SQL = (
    f"WITH {_EVENTS}\nSELECT DISTINCT user_id, product_id, CAST(1 AS INTEGER) AS label FROM events "
    "WHERE utype = 4 AND day BETWEEN 102 AND 106"
)

LAG_DAY_COUNTS_SQL = _window_pairs(101, _lag_cols(101))

TRAILING_COUNTS_SQL = _window_pairs(101, _span_cols(101))

RECENCY_FEATURES_SQL = _window_pairs(101, _lag_cols(101) + _span_cols(101))

LABELLED_RECENCY_PAIRS_SQL = f"WITH {_EVENTS}, {_labelled_pairs(101, _lag_cols(101) + _span_cols(101))}\nSELECT * FROM pairs"

UNSEEN_BUYER_PAIRS_SQL = f"""WITH {_EVENTS}
SELECT user_id, product_id FROM events WHERE day BETWEEN 51 AND 106 GROUP BY user_id, product_id
HAVING COUNT(*) FILTER (WHERE utype = 4 AND day > 101) > 0 AND COUNT(*) FILTER (WHERE day <= 101) = 0"""

WIDE_TRAINING_SET_SQL = _wide_sql([101])

FORECAST_FEATURE_SET_SQL = _wide_sql([106], labelled=False)

OUT_OF_TIME_SPLIT_SQL = _wide_sql([96, 101], cutoff_column=True)

BASIC_TRAINING_SET_SQL = _basic_sql(101)

TRAINING_SET_AUDIT_SQL = _AUDIT

LABEL_BALANCE_SQL = (
    _from_wide("SELECT CAST(COUNT(*) FILTER (WHERE label = 1) AS BIGINT) AS positives, "
                                "CAST(COUNT(*) FILTER (WHERE label = 0) AS BIGINT) AS negatives, "
                                "CAST(COUNT(*) FILTER (WHERE label = 1) AS DOUBLE) / NULLIF(COUNT(*), 0) AS positive_rate FROM wide")
)

NULL_ROWS_IN_TRAINING_SET_SQL = _NULL_ROWS

ASSEMBLE_FEATURES_SQL = (
    _from_wide(
        "SELECT user_id, product_id, [" + ", ".join(
            [f"CAST(COALESCE({c}, -1) AS DOUBLE)" for c in _WIDE_COLUMNS[2:20]]
            + [f"CAST({c}[{i + 1}] AS DOUBLE)" for c in _CFG.recency_list_columns() for i in range(len(_TYPES))]
        ) + "] AS features, label FROM wide")
)

PREDICTED_PURCHASES_SQL = _from_wide(f"SELECT user_id, product_id, label FROM wide WHERE {_STAND_IN} > 0")

BEST_PRODUCT_PER_USER_SQL = (
    _from_wide(f"""SELECT user_id, product_id, score FROM (
  SELECT user_id, product_id, {_STAND_IN} AS score,
         row_number() OVER (PARTITION BY user_id ORDER BY {_STAND_IN} DESC, product_id ASC) AS r
  FROM wide WHERE {_STAND_IN} > 0 AND product_id IN (SELECT sku_id FROM catalogue)) t WHERE r = 1""")
)

PURCHASE_RECALL_SQL = _CONFUSION

VALIDATE_SUBMISSION_SQL = """WITH per_pair AS (SELECT user_id, sku_id, CAST(COUNT(*) AS BIGINT) AS rows FROM submitted_picks GROUP BY ALL),
per_user AS (SELECT user_id, SUM(rows) AS user_rows FROM per_pair GROUP BY user_id)
SELECT p.user_id, p.sku_id, 'repeated_user' AS problem, p.rows FROM per_pair p JOIN per_user u USING (user_id) WHERE u.user_rows >= 2
UNION ALL
SELECT user_id, sku_id, 'not_candidate', rows FROM per_pair WHERE sku_id NOT IN (SELECT sku_id FROM catalogue)"""

SUBMISSION_SCORE_SQL = _SUBMISSION_SCORE

ROW_COUNTS_SQL = _ROW_COUNTS

VALUE_COUNTS_SQL = _value_counts(_VALUE_COLUMNS)

PROFILE_RAW_TABLES_SQL = _PROFILE

JOIN_COVERAGE_SQL = _COVERAGE

MATCHED_ACTION_COUNT_SQL = "SELECT CAST(COUNT(*) AS BIGINT) AS matched FROM action_log WHERE sku_id IN (SELECT sku_id FROM catalogue)"

DAILY_ACTIVITY_SQL = f"WITH {_EVENTS}\nSELECT day, CAST(COUNT(*) AS BIGINT) AS events FROM events GROUP BY day"

DAILY_TYPE_MATRIX_SQL = _DAILY_MATRIX

STREAMING_DAILY_TYPE_MATRIX_SQL = _DAILY_MATRIX

ACTIVITY_SERIES_SQL = f"""WITH {_EVENTS},
daily AS (SELECT day, CAST(COUNT(*) AS BIGINT) AS "all", {', '.join(_count_if(f'utype = {k}', f'"{k}"') for k in _TYPES)}
          FROM events WHERE day BETWEEN 31 AND 106 GROUP BY day)
SELECT day, series, n FROM daily UNPIVOT (n FOR series IN ("all", {', '.join(f'"{k}"' for k in _TYPES)}))"""

TOP_MODEL_IDS_SQL = _ranked("action_log", "model_id", "DESC")

RAREST_BAD_COMMENT_RATES_SQL = _ranked("review_snapshots", "bad_comment_rate", "ASC")

PREVIEW_CLEAN_ACTIONS_SQL = f"""WITH {_EVENTS}
SELECT CAST(row_number() OVER (ORDER BY user_id, product_id, time, utype, model_id) AS INTEGER) AS row_number, *
FROM events ORDER BY user_id, product_id, time, utype, model_id LIMIT 20"""

SAMPLE_NEGATIVES_SQL = f"WITH wide AS ({_wide_sql([101])}),\n{_SAMPLED}\nSELECT * FROM sampled"

REBALANCE_SQL = (
    f"WITH wide AS ({_wide_sql([101])}),\n{_SAMPLED}\n"
                 "SELECT * FROM wide WHERE label = 1 UNION ALL SELECT * FROM sampled"
)

LEADERBOARD_SPLIT_SQL = _BOARDS

LEADERBOARD_SCORES_SQL = _BOARD_SCORES

APPROX_TOP_PRODUCTS_SQL = f"""WITH {_EVENTS}
SELECT product_id, CAST(COUNT(*) AS BIGINT) AS events FROM events GROUP BY product_id
ORDER BY events DESC, product_id ASC LIMIT 20"""

# Query name -> the statement of what it returns.

_ATTRIBUTES = ("age", "sex", "user_lv_cd", "a1", "a2", "a3", "brand")

CONVERSION_BY_ATTRIBUTE_SQL = f"""WITH {_EVENTS}, {_PRODUCTS},
people AS (SELECT user_id, {_AGE_BUCKET} AS age, CASE WHEN sex IN ('0', '1') THEN sex ELSE '2' END AS sex, user_lv_cd
  FROM shoppers WHERE age <> 'NULL'),
pairs AS (SELECT user_id, product_id, MAX(CAST(utype = 2 AS INTEGER)) AS carted, MAX(CAST(utype = 4 AS INTEGER)) AS ordered
  FROM events GROUP BY user_id, product_id),
known AS (SELECT * FROM pairs LEFT JOIN people USING (user_id) LEFT JOIN products USING (product_id))
{" UNION ALL ".join(f"""SELECT '{a}' AS attribute, CAST({a} AS VARCHAR) AS value, COUNT(*) AS pairs,
  CAST(SUM(carted) AS BIGINT) AS carted, CAST(SUM(ordered) AS BIGINT) AS ordered, SUM(ordered) / COUNT(*) AS order_rate
  FROM known GROUP BY {a}""" for a in _ATTRIBUTES)}"""

ORDER_JOURNEYS_SQL = f"""WITH {_EVENTS},
orders AS (SELECT DISTINCT user_id, product_id, time FROM events WHERE utype = 4),
activity AS (SELECT o.user_id, o.product_id, o.time, MIN(e.time) AS first_seen,
    MAX(e.time) FILTER (WHERE e.utype = 2) AS last_cart, COUNT(*) FILTER (WHERE e.time < o.time) AS events_before
  FROM orders o JOIN events e ON e.user_id = o.user_id AND e.product_id = o.product_id AND e.time <= o.time
  GROUP BY o.user_id, o.product_id, o.time),
snapshots AS (SELECT DISTINCT sku_id AS product_id, CAST(dt AS DATE) AS review_dt, CAST(comment_num AS INTEGER) AS comment_num,
    CAST(has_bad_comment AS INTEGER) AS has_bad_comment, CAST(bad_comment_rate AS DOUBLE) AS bad_comment_rate
  FROM review_snapshots)
SELECT a.*, s.review_dt, s.comment_num, s.has_bad_comment, s.bad_comment_rate
FROM activity a LEFT JOIN snapshots s ON s.product_id = a.product_id AND s.review_dt =
  (SELECT MAX(review_dt) FROM snapshots t WHERE t.product_id = a.product_id AND t.review_dt <= CAST(a.time AS DATE))"""

_FEATURES = {c: c for c in ("a1", "a2", "a3", "brand", "sex_0", "sex_1", "sex_2", "age_d1", *[f"age_{k}" for k in range(1, 7)],
                            "user_lv_cd", "comment_num", "has_bad_comment")}
_FEATURES |= {"bad_comment_rate": "round(bad_comment_rate, 8)"}
_FEATURES |= {f"t{k}_{x}": f"t_{x}[{k}]" for x in ("1", "2", "3", "l_3", "l_5", "l_7", "l_10", "l_14", "l_50") for k in range(1, 7)}

# Every couple of a buyer and a non-buyer is counted through the non-buyers at or below each value.
FEATURE_SCREENING_SQL = f"""WITH sets AS ({_wide_sql([96, 101], cutoff_column=True)}),
flat AS (SELECT cutoff, label, unnest([{", ".join(
    f"{{'feature': '{name}', 'v': COALESCE(CAST({value} AS DOUBLE), -1)}}" for name, value in _FEATURES.items())}]) AS f FROM sets),
cells AS (SELECT f.feature AS feature, f.v AS v,
    {", ".join(f"COUNT(*) FILTER (WHERE cutoff = {c} AND label = {y}) AS n{y}_{c}" for c in (96, 101) for y in (0, 1))}
  FROM flat GROUP BY f.feature, f.v),
summed AS (SELECT *, {", ".join(
    f"SUM(n0_{c}) OVER upto AS below_{c}, SUM(n0_{c} + n1_{c}) OVER upto / NULLIF(SUM(n0_{c} + n1_{c}) OVER (PARTITION BY feature), 0)"
    f" AS share_{c}" for c in (96, 101))} FROM cells WINDOW upto AS (PARTITION BY feature ORDER BY v))
SELECT feature, {", ".join(
    f"CAST(SUM(n1_{c} * (below_{c} - n0_{c} / 2)) / NULLIF(SUM(n0_{c}) * SUM(n1_{c}), 0) AS DOUBLE) AS auc_{c}" for c in (96, 101))},
  MAX(ABS(share_96 - share_101)) AS drift FROM summed GROUP BY feature"""

EVERY_CUTOFF_TRAINING_SETS_SQL = _wide_sql(list(range(81, 102)), cutoff_column=True)

STREAMING_OPEN_CARTS_SQL = f"""WITH {_EVENTS}
SELECT user_id, product_id, MIN(time) AS in_cart_since, MAX(time) AS last_added FROM events a
WHERE utype = 2 AND NOT EXISTS (SELECT 1 FROM events b WHERE b.user_id = a.user_id AND b.product_id = a.product_id
                                AND b.utype IN (3, 4) AND b.time >= a.time)
GROUP BY user_id, product_id"""

BROWSING_SESSIONS_SQL = """WITH log AS (
  SELECT CAST(split_part(user_id, '.', 1) AS BIGINT) AS user_id, CAST(time AS TIMESTAMP) AS time, sku_id, cate, type FROM action_log),
marked AS (SELECT *, CASE WHEN time - LAG(time) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
           FROM log WINDOW w AS (PARTITION BY user_id ORDER BY time)),
visits AS (SELECT *, SUM(opens) OVER (PARTITION BY user_id ORDER BY time) AS visit FROM marked)
SELECT user_id, MIN(time) AS session_start, MAX(time) AS session_end, COUNT(*) AS events, COUNT(DISTINCT sku_id) AS products,
  COUNT(*) FILTER (WHERE cate = '8') AS target_events, COUNT(*) FILTER (WHERE cate = '8' AND type = '2') AS cart_adds,
  COUNT(*) FILTER (WHERE cate = '8' AND type = '4') AS orders
FROM visits GROUP BY user_id, visit"""

DAILY_PURCHASE_FUNNEL_SQL = f"""WITH {_EVENTS},
leads AS (
  SELECT DISTINCT a.user_id, a.product_id, a.time, EXISTS (
    SELECT 1 FROM events o WHERE o.user_id = a.user_id AND o.product_id = a.product_id AND o.utype = 4
      AND o.time > a.time AND o.time <= a.time + INTERVAL 120 HOUR AND NOT EXISTS (
        SELECT 1 FROM events r WHERE r.user_id = a.user_id AND r.product_id = a.product_id AND r.utype = 3
          AND r.time >= a.time AND r.time < o.time)) AS ordered
  FROM events a WHERE a.utype = 2),
starts AS (
  SELECT b.user_id, b.product_id, b.day, BOOL_OR(l.time IS NOT NULL) AS carted, BOOL_OR(COALESCE(l.ordered, FALSE)) AS ordered
  FROM events b LEFT JOIN leads l ON l.user_id = b.user_id AND l.product_id = b.product_id
    AND l.time > b.time AND l.time <= b.time + INTERVAL 24 HOUR
  WHERE b.utype = 1 GROUP BY ALL)
SELECT day, COUNT(*) AS browsed, COUNT(*) FILTER (WHERE carted) AS carted, COUNT(*) FILTER (WHERE ordered) AS ordered
FROM starts GROUP BY day"""

CART_TO_ORDER_WAIT_SQL = f"""WITH {_EVENTS},
carts AS (SELECT user_id, product_id, MIN(time) AS time, MIN(day) AS day FROM events WHERE utype = 2 GROUP BY ALL),
waits AS (
  SELECT c.user_id, c.product_id, MIN(o.day) IS NOT NULL AS done,
         COALESCE(MIN(o.day), (SELECT MAX(day) FROM events)) - MIN(c.day) AS wait
  FROM carts c LEFT JOIN events o ON o.user_id = c.user_id AND o.product_id = c.product_id AND o.utype = 4 AND o.time >= c.time
  GROUP BY c.user_id, c.product_id),
days AS (SELECT CAST(UNNEST(range(0, (SELECT MAX(wait) FROM waits) + 1)) AS INTEGER) AS wait_days),
counts AS (SELECT wait_days, (SELECT COUNT(*) FROM waits WHERE wait >= wait_days) AS waiting,
                  (SELECT COUNT(*) FROM waits WHERE wait = wait_days AND done) AS ordered FROM days)
SELECT wait_days, waiting, ordered, PRODUCT(1 - ordered / waiting) OVER (ORDER BY wait_days) AS still_waiting FROM counts"""

PAIR_CONTEXT_FEATURES_SQL = f"""WITH {_EVENTS}, {_PRODUCTS},
pairs AS (SELECT e.user_id, e.product_id, ANY_VALUE(p.brand) AS brand, COUNT(*) AS events, MAX(e.day) AS latest,
                 BOOL_OR(e.utype = 4) AS bought
          FROM events e LEFT JOIN products p ON p.product_id = e.product_id WHERE e.day BETWEEN 51 AND 101 GROUP BY ALL)
SELECT user_id, product_id, events,
  CAST(SUM(events) OVER (PARTITION BY user_id) AS BIGINT) AS user_events, COUNT(*) OVER (PARTITION BY user_id) AS user_products,
  RANK() OVER (PARTITION BY user_id ORDER BY events DESC) AS position,
  CAST(CASE WHEN brand IS NOT NULL THEN SUM(events) OVER (PARTITION BY user_id, brand) END AS BIGINT) AS brand_events,
  COUNT(*) OVER (PARTITION BY product_id) AS product_users,
  COUNT(*) FILTER (WHERE bought) OVER (PARTITION BY product_id) AS product_buyers,
  CAST(101 - latest AS INTEGER) AS idle_days,
  CAST((user_id, product_id) IN (SELECT (user_id, product_id) FROM events WHERE utype = 4 AND day BETWEEN 102 AND 106) AS INTEGER) AS label
FROM pairs"""

SUGGESTED_PRODUCTS_SQL = f"""WITH {_EVENTS},
touches AS (SELECT DISTINCT user_id, product_id FROM events WHERE day BETWEEN 51 AND 101),
users AS (SELECT product_id, COUNT(*) AS n FROM touches GROUP BY ALL),
alike AS (
  SELECT a.product_id AS p, b.product_id AS q, ANY_VALUE(v.n) AS n, COUNT(*) / (ANY_VALUE(u.n) + ANY_VALUE(v.n) - COUNT(*)) AS likeness
  FROM touches a JOIN touches b ON a.user_id = b.user_id AND a.product_id <> b.product_id
  JOIN users u ON u.product_id = a.product_id JOIN users v ON v.product_id = b.product_id
  GROUP BY a.product_id, b.product_id HAVING COUNT(*) >= 2),
scored AS (
  SELECT t.user_id, a.q AS product_id, MAX(a.likeness) AS score, ANY_VALUE(a.n) AS n FROM touches t JOIN alike a ON a.p = t.product_id
  WHERE a.q IN (SELECT sku_id FROM catalogue) GROUP BY ALL),
ranked AS (
  SELECT s.*, CAST(ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY score DESC, n DESC, product_id) AS INTEGER) AS position
  FROM scored s ANTI JOIN touches t ON t.user_id = s.user_id AND t.product_id = s.product_id)
SELECT user_id, product_id, position, score,
  CAST((user_id, product_id) IN (SELECT (user_id, product_id) FROM events WHERE utype = 4 AND day BETWEEN 102 AND 106) AS INTEGER) AS label
FROM ranked WHERE position <= 10"""

REFERENCE_SQL: dict[str, str] = {
    "clean_actions": CLEAN_ACTIONS_SQL,
    "incremental_action_ingest": INCREMENTAL_ACTION_INGEST_SQL,
    "clean_users": CLEAN_USERS_SQL,
    "clean_products": CLEAN_PRODUCTS_SQL,
    "clean_comments": CLEAN_COMMENTS_SQL,
    "encode_action_types": ENCODE_ACTION_TYPES_SQL,
    "restrict_to_catalogue": RESTRICT_TO_CATALOGUE_SQL,
    "duplicate_events": DUPLICATE_EVENTS_SQL,
    "null_profile_users": NULL_PROFILE_USERS_SQL,
    "comment_summary": COMMENT_SUMMARY_SQL,
    "pair_totals": PAIR_TOTALS_SQL,
    "pair_daily_totals": PAIR_DAILY_TOTALS_SQL,
    "streaming_pair_daily_totals": STREAMING_PAIR_DAILY_TOTALS_SQL,
    "streaming_pair_totals": STREAMING_PAIR_TOTALS_SQL,
    "first_attributes": FIRST_ATTRIBUTES_SQL,
    "purchase_labels": PURCHASE_LABELS_SQL,
    "lag_day_counts": LAG_DAY_COUNTS_SQL,
    "trailing_counts": TRAILING_COUNTS_SQL,
    "recency_features": RECENCY_FEATURES_SQL,
    "labelled_recency_pairs": LABELLED_RECENCY_PAIRS_SQL,
    "unseen_buyer_pairs": UNSEEN_BUYER_PAIRS_SQL,
    "wide_training_set": WIDE_TRAINING_SET_SQL,
    "forecast_feature_set": FORECAST_FEATURE_SET_SQL,
    "out_of_time_split": OUT_OF_TIME_SPLIT_SQL,
    "basic_training_set": BASIC_TRAINING_SET_SQL,
    "training_set_audit": TRAINING_SET_AUDIT_SQL,
    "label_balance": LABEL_BALANCE_SQL,
    "null_rows_in_training_set": NULL_ROWS_IN_TRAINING_SET_SQL,
    "assemble_features": ASSEMBLE_FEATURES_SQL,
    "predicted_purchases": PREDICTED_PURCHASES_SQL,
    "best_product_per_user": BEST_PRODUCT_PER_USER_SQL,
    "purchase_recall": PURCHASE_RECALL_SQL,
    "validate_submission": VALIDATE_SUBMISSION_SQL,
    "submission_score": SUBMISSION_SCORE_SQL,
    "row_counts": ROW_COUNTS_SQL,
    "value_counts": VALUE_COUNTS_SQL,
    "profile_raw_tables": PROFILE_RAW_TABLES_SQL,
    "join_coverage": JOIN_COVERAGE_SQL,
    "matched_action_count": MATCHED_ACTION_COUNT_SQL,
    "daily_activity": DAILY_ACTIVITY_SQL,
    "daily_type_matrix": DAILY_TYPE_MATRIX_SQL,
    "streaming_daily_type_matrix": STREAMING_DAILY_TYPE_MATRIX_SQL,
    "activity_series": ACTIVITY_SERIES_SQL,
    "top_model_ids": TOP_MODEL_IDS_SQL,
    "rarest_bad_comment_rates": RAREST_BAD_COMMENT_RATES_SQL,
    "preview_clean_actions": PREVIEW_CLEAN_ACTIONS_SQL,
    "sample_negatives": SAMPLE_NEGATIVES_SQL,
    "rebalance": REBALANCE_SQL,
    "leaderboard_split": LEADERBOARD_SPLIT_SQL,
    "leaderboard_scores": LEADERBOARD_SCORES_SQL,
    "approx_top_products": APPROX_TOP_PRODUCTS_SQL,
    "conversion_by_attribute": CONVERSION_BY_ATTRIBUTE_SQL,
    "order_journeys": ORDER_JOURNEYS_SQL,
    "feature_screening": FEATURE_SCREENING_SQL,
    "every_cutoff_training_sets": EVERY_CUTOFF_TRAINING_SETS_SQL,
    "streaming_open_carts": STREAMING_OPEN_CARTS_SQL,
    "browsing_sessions": BROWSING_SESSIONS_SQL,
    "daily_purchase_funnel": DAILY_PURCHASE_FUNNEL_SQL,
    "cart_to_order_wait": CART_TO_ORDER_WAIT_SQL,
    "pair_context_features": PAIR_CONTEXT_FEATURES_SQL,
    "suggested_products": SUGGESTED_PRODUCTS_SQL,
}
