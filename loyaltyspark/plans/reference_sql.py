"""Reference SQL (DuckDB dialect) for the cleaning jobs and reports.

An independent statement of what each job returns, used by the tests to check
the Spark plans. Views named after the landing tables (``loyalty_history``,
``flight_activity``, ``calendar_days``, ``field_dictionary``) must exist.
Medians are taken with window ranks, means and percentages in exact integer
arithmetic on millionths, and labels are folded with ``lower(strip_accents())``.
"""

from __future__ import annotations

from loyaltyspark.functions.dates import ISO_DATE_PATTERN
from loyaltyspark.functions.numbers import NUMBER_PATTERN
from loyaltyspark.functions.text import READER_NULL_TOKENS, TRIMMED_NULL_TOKENS, WHITE_SPACE_CHARS


def _lit(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _clean(c: str) -> str:
    tokens = ", ".join(_lit(t) for t in READER_NULL_TOKENS)
    trimmed = f"trim({c}, {_lit(WHITE_SPACE_CHARS)})"
    late = ", ".join(_lit(t) for t in TRIMMED_NULL_TOKENS)
    return f"(CASE WHEN {c} IN ({tokens}) OR {trimmed} IN ({late}) THEN NULL ELSE {trimmed} END)"


def _num(e: str) -> str:
    pattern = NUMBER_PATTERN.strip("^$")
    return (
        f"TRY_CAST(round_even(CASE WHEN regexp_full_match({e}, {_lit(pattern)}) "
        f"THEN TRY_CAST({e} AS DECIMAL(38,18)) END, 6) AS DECIMAL(38,6))"
    )


def _dec(e: str) -> str:
    return f"TRY_CAST({_num(e)} AS DECIMAL(24,6))"


def _whole(e: str) -> str:
    return f"(CASE WHEN {_num(e)} = floor({_num(e)}) THEN TRY_CAST({_num(e)} AS BIGINT) END)"


def _month(y: str, m: str) -> str:
    return (
        f"(CASE WHEN {y} = floor({y}) AND {y} BETWEEN 1000 AND 9999 AND {m} = floor({m}) "
        f"AND {m} BETWEEN 1 AND 12 THEN make_date(CAST({y} AS INT), CAST({m} AS INT), 1) END)"
    )


def _iso(e: str) -> str:
    pattern = ISO_DATE_PATTERN.strip("^$")
    return (
        f"(CASE WHEN regexp_full_match({e}, {_lit(pattern)}) "
        f"THEN CAST(try_strptime(substr({e}, 1, 10), '%Y-%m-%d') AS DATE) END)"
    )


def _ratio(num: str, den: str, factor: int = 1, scale: int = 2) -> str:
    """``factor*num/den`` exactly, half away from zero, via integer millionths."""
    n = f"CAST(round(({num}) * {factor} * 1000000) AS HUGEINT)"
    d = f"CAST(round(({den}) * 1000000) AS HUGEINT)"
    unit = 10 ** scale
    q = f"((abs({n}) * {2 * unit} + abs({d})) // (2 * abs({d})))"
    signed = f"(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -{q} ELSE {q} END)"
    return f"(CASE WHEN {d} <> 0 THEN CAST(CAST({signed} AS DECIMAL(38,0)) * {1 / unit} AS DECIMAL(38,{scale})) END)"


def _spelling(column: str) -> str:
    """The smallest spelling of a folded value over all groups."""
    return f"min(min({column})) OVER (PARTITION BY {_fold(column)})"


def _fold(c: str) -> str:
    return f"lower(strip_accents({c}))"


_TEXT = ("country", "province", "city", "postal_code", "gender", "education",
         "marital_status", "loyalty_card", "enrollment_type")
_MEASURES = ("total_flights", "distance", "points_accumulated", "points_redeemed",
             "dollar_cost_points_redeemed")


def _median_cte(name: str, source: str, value: str, group: str | None) -> str:
    part = f"PARTITION BY {group}" if group else ""
    gsel = f"{group}, " if group else ""
    gwhere = f"AND {group} IS NOT NULL" if group else ""
    return f"""{name} AS (
    SELECT {gsel}CAST(round_even((max(CASE WHEN rn = (cnt + 1) // 2 THEN {value} END)
                 + max(CASE WHEN rn = cnt // 2 + 1 THEN {value} END)) * 0.5, 6) AS DECIMAL(24,6)) AS med
    FROM (SELECT {gsel}{value}, row_number() OVER ({part} ORDER BY {value}) AS rn,
                 count(*) OVER ({part}) AS cnt
          FROM {source} WHERE {value} IS NOT NULL {gwhere})
    {"GROUP BY " + group if group else ""})"""


MEMBER_CTES = f"""
member_text AS (
    SELECT line_no, {", ".join(f"{_clean(c)} AS {c}" for c in (
        "loyalty_number", "country", "province", "city", "postal_code", "gender", "education",
        "salary", "marital_status", "loyalty_card", "clv", "enrollment_type", "enrollment_year",
        "enrollment_month", "cancellation_year", "cancellation_month"))}
    FROM loyalty_history),
member_typed AS (
    SELECT line_no, {_whole("loyalty_number")} AS loyalty_number, {", ".join(_TEXT)},
           {_dec("salary")} AS salary0, {_dec("clv")} AS clv0,
           {_dec("cancellation_year")} AS cancel_year,
           {_month(_dec("enrollment_year"), _dec("enrollment_month"))} AS enrollment_date,
           {_month(_dec("cancellation_year"), _dec("cancellation_month"))} AS cancelled0
    FROM member_text),
member_lines AS (
    SELECT *, CASE WHEN salary0 >= 0 THEN salary0 END AS salary,
           CASE WHEN clv0 >= 0 THEN clv0 END AS clv,
           CASE WHEN cancelled0 < enrollment_date THEN NULL ELSE cancelled0 END AS cancellation_date
    FROM member_typed),
{_median_cte("edu_median", "member_lines", "salary", "education")},
fill_education AS (
    SELECT l.*, coalesce(l.salary, e.med) AS salary1,
           CASE WHEN l.salary IS NOT NULL THEN 'original' WHEN e.med IS NOT NULL THEN 'education' END AS source1
    FROM member_lines l LEFT JOIN edu_median e ON l.education = e.education),
{_median_cte("tier_median", "fill_education", "salary1", "loyalty_card")},
fill_tier AS (
    SELECT f.*, coalesce(f.salary1, t.med) AS salary2,
           CASE WHEN f.salary1 IS NOT NULL THEN f.source1 WHEN t.med IS NOT NULL THEN 'loyalty_card' END AS source2
    FROM fill_education f LEFT JOIN tier_median t ON f.loyalty_card = t.loyalty_card),
{_median_cte("global_median", "fill_tier", "salary2", None)},
imputed AS (
    SELECT f.*, coalesce(f.salary2, (SELECT med FROM global_median)) AS salary3,
           CASE WHEN f.salary2 IS NOT NULL THEN f.source2
                WHEN (SELECT med FROM global_median) IS NOT NULL THEN 'global' END AS salary_source
    FROM fill_tier f),
first_valid AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY loyalty_number ORDER BY line_no) AS pick
        FROM imputed
        WHERE loyalty_number IS NOT NULL AND enrollment_date IS NOT NULL
          AND {" AND ".join(f"{c} IS NOT NULL" for c in _TEXT)})
    WHERE pick = 1),
members AS (
    SELECT loyalty_number, country, province, city, postal_code, gender, education,
           TRY_CAST(round_even(salary3, 2) AS DECIMAL(12,2)) AS salary, marital_status, loyalty_card,
           TRY_CAST(round_even(clv, 2) AS DECIMAL(12,2)) AS clv, enrollment_type, enrollment_date,
           cancellation_date
    FROM first_valid)"""

ACTIVITY_CTES = f"""
feed_typed AS (
    SELECT source_file, line_no, received_at, {_whole(_clean("loyalty_number"))} AS loyalty_number,
           {_month(_dec(_clean("year")), _dec(_clean("month")))} AS activity_date,
           {", ".join(f"{_dec(_clean(m))} AS raw_{m}" for m in _MEASURES)}
    FROM flight_activity),
feed AS (
    SELECT *, {", ".join(f"CASE WHEN raw_{m} >= 0 THEN raw_{m} END AS {m}" for m in _MEASURES)}
    FROM feed_typed),
merged AS (
    SELECT loyalty_number, activity_date, count(*) AS source_rows,
           {", ".join(f"CAST(sum({m}) AS DECIMAL(38,6)) AS {m}" for m in _MEASURES)}
    FROM feed WHERE loyalty_number IS NOT NULL AND activity_date IS NOT NULL
    GROUP BY loyalty_number, activity_date),
activity AS (
    SELECT loyalty_number, activity_date,
           CAST(round_even(total_flights, 0) AS BIGINT) AS total_flights,
           CAST(round_even(distance, 0) AS BIGINT) AS distance,
           CAST(round_even(points_accumulated, 2) AS DECIMAL(18,2)) AS points_accumulated,
           CAST(round_even(points_redeemed, 0) AS BIGINT) AS points_redeemed,
           CAST(round_even(dollar_cost_points_redeemed, 2) AS DECIMAL(18,2)) AS dollar_cost_points_redeemed
    FROM merged WHERE loyalty_number IN (SELECT loyalty_number FROM members))"""

CALENDAR_CTES = f"""
calendar_typed AS (
    SELECT line_no, {", ".join(f"{_iso(_clean(c))} AS {c}" for c in (
        "date", "start_of_year", "start_of_quarter", "start_of_month"))}
    FROM calendar_days),
calendar AS (
    SELECT date, start_of_year, start_of_quarter, start_of_month FROM (
        SELECT *, row_number() OVER (PARTITION BY date ORDER BY line_no) AS pick
        FROM calendar_typed WHERE date IS NOT NULL)
    WHERE pick = 1)"""

DICTIONARY_CTES = f"""
dictionary_lines AS (
    SELECT line_no, {_clean("table_label")} AS table_label, {_clean("field")} AS field,
           {_clean("description")} AS description
    FROM field_dictionary),
dictionary_named AS (
    SELECT line_no, last_value(table_label IGNORE NULLS) OVER (
               ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS table_name,
           field, description
    FROM dictionary_lines),
dictionary AS (SELECT DISTINCT table_name, field, description FROM dictionary_named)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


_MA = _with(MEMBER_CTES, ACTIVITY_CTES)

CLEAN_MEMBERS_SQL = _with(MEMBER_CTES) + "\nSELECT * FROM members"
CLEAN_ACTIVITY_SQL = _MA + "\nSELECT * FROM activity"
CLEAN_CALENDAR_SQL = _with(CALENDAR_CTES) + "\nSELECT * FROM calendar"
CLEAN_DICTIONARY_SQL = _with(DICTIONARY_CTES) + "\nSELECT * FROM dictionary"
FORWARD_FILL_TABLE_NAMES_SQL = _with(DICTIONARY_CTES) + "\nSELECT line_no, table_name FROM dictionary_named"
CLEAN_STRINGS_SQL = _with(MEMBER_CTES) + "\nSELECT * FROM member_text"
PARSE_MEMBER_FIELDS_SQL = _with(MEMBER_CTES) + f"""
SELECT line_no, {_whole("loyalty_number")} AS loyalty_number,
       {", ".join(f"{_dec(c)} AS {c}" for c in ("salary", "clv", "enrollment_year", "enrollment_month",
                                               "cancellation_year", "cancellation_month"))}
FROM member_text"""
MEMBER_MONTH_DATES_SQL = _with(MEMBER_CTES) + """
SELECT line_no, enrollment_date, cancelled0 AS cancellation_date FROM member_typed"""
SALARY_MEDIANS_SQL = _with(MEMBER_CTES) + """
SELECT 'education' AS level, education AS group_value, med AS median_salary
FROM (SELECT DISTINCT education FROM member_lines WHERE education IS NOT NULL) LEFT JOIN edu_median USING (education)
UNION ALL SELECT 'loyalty_card', loyalty_card, med
FROM (SELECT DISTINCT loyalty_card FROM member_lines WHERE loyalty_card IS NOT NULL) LEFT JOIN tier_median USING (loyalty_card)
UNION ALL SELECT 'global', NULL, med FROM global_median"""
IMPUTE_SALARY_SQL = _with(MEMBER_CTES) + """
SELECT line_no, TRY_CAST(round_even(salary3, 2) AS DECIMAL(12,2)) AS salary, salary_source FROM imputed"""
KEEP_FIRST_VALID_MEMBER_SQL = _with(MEMBER_CTES) + "\nSELECT loyalty_number, line_no FROM first_valid"
MERGE_MEMBER_MONTHS_SQL = _MA + "\nSELECT * FROM merged"
COUNT_DUPLICATE_KEYS_SQL = _with(MEMBER_CTES) + """
SELECT loyalty_number, count(*) AS copies, min(line_no) AS first_line_no
FROM member_typed GROUP BY loyalty_number HAVING count(*) > 1"""
FIND_ORPHAN_ACTIVITY_SQL = _MA + """
SELECT source_file, line_no, loyalty_number, activity_date FROM feed
WHERE loyalty_number IS NOT NULL AND activity_date IS NOT NULL
  AND loyalty_number NOT IN (SELECT loyalty_number FROM members)"""

CLEANING_AUDIT_SQL = _with(MEMBER_CTES, ACTIVITY_CTES, CALENDAR_CTES) + f"""
SELECT table_name, "check", CAST(count AS BIGINT) AS count FROM (
    SELECT 0 AS pos, 'loyalty' AS table_name, 'duplicate_loyalty_number_rows_before' AS "check",
           (SELECT count(*) - count(DISTINCT loyalty_number)
                   - CASE WHEN count(*) > count(loyalty_number) THEN 1 ELSE 0 END FROM member_lines) AS count
    UNION ALL SELECT 1, 'loyalty', 'missing_loyalty_number_rows', (SELECT count(*) FILTER (WHERE loyalty_number IS NULL) FROM member_lines)
    UNION ALL SELECT 2, 'loyalty', 'negative_salary_values', (SELECT count(*) FILTER (WHERE salary0 < 0) FROM member_lines)
    UNION ALL SELECT 3, 'loyalty', 'negative_clv_values', (SELECT count(*) FILTER (WHERE clv0 < 0) FROM member_lines)
    UNION ALL SELECT 4, 'loyalty', 'invalid_enrollment_dates', (SELECT count(*) FILTER (WHERE enrollment_date IS NULL) FROM member_lines)
    UNION ALL SELECT 5, 'loyalty', 'invalid_cancellation_dates', (SELECT count(*) FILTER (WHERE cancel_year IS NOT NULL AND cancelled0 IS NULL) FROM member_lines)
    UNION ALL SELECT 6, 'loyalty', 'salary_values_imputed', (SELECT count(*) FILTER (WHERE salary IS NULL) FROM member_lines)
    UNION ALL SELECT 7, 'loyalty', 'cancellation_before_enrollment_rows', (SELECT count(*) FILTER (WHERE cancelled0 < enrollment_date) FROM member_lines)
    UNION ALL SELECT 8, 'activity', 'invalid_activity_dates', (SELECT count(*) FILTER (WHERE activity_date IS NULL) FROM feed)
    {" ".join(f"UNION ALL SELECT {9 + i}, 'activity', 'negative_{m}_values', (SELECT count(*) FILTER (WHERE raw_{m} < 0) FROM feed)" for i, m in enumerate(_MEASURES))}
    UNION ALL SELECT 14, 'activity', 'orphan_loyalty_number_rows',
        (SELECT coalesce(sum(source_rows), 0) FROM merged WHERE loyalty_number NOT IN (SELECT loyalty_number FROM members))
    UNION ALL SELECT 15, 'activity', 'duplicate_customer_month_rows_aggregated',
        (SELECT coalesce(sum(source_rows - 1), 0) FROM merged WHERE loyalty_number IN (SELECT loyalty_number FROM members))
    {" ".join(f"UNION ALL SELECT {16 + i}, 'calendar', 'invalid_{c}', (SELECT count(*) FILTER (WHERE {c} IS NULL) FROM calendar_typed)" for i, c in enumerate(("date", "start_of_year", "start_of_quarter", "start_of_month")))}
) ORDER BY pos"""

ACTIVITY_AUDIT_SQL = (
    "SELECT table_name, \"check\", count FROM ("
    + CLEANING_AUDIT_SQL
    + ") WHERE table_name = 'activity'"
)

TIER_VALUE_SQL = _with(MEMBER_CTES) + f"""
SELECT min(loyalty_card) AS loyalty_card, count(*) AS total_members,
       CAST({_ratio("sum(clv)", "count(clv)")} AS DECIMAL(14,2)) AS avg_clv,
       CAST({_ratio("sum(salary)", "count(salary)")} AS DECIMAL(14,2)) AS avg_salary,
       min(salary) AS min_salary, max(salary) AS max_salary
FROM members GROUP BY {_fold("loyalty_card")}
ORDER BY avg_clv DESC NULLS LAST, loyalty_card"""

MEMBER_DISTRIBUTION_SQL = _with(MEMBER_CTES) + f"""
SELECT {_spelling("province")} AS province, {_spelling("gender")} AS gender, count(*) AS member_count,
       CAST({_ratio("sum(clv)", "count(clv)")} AS DECIMAL(14,2)) AS avg_clv
FROM members GROUP BY {_fold("province")}, {_fold("gender")}
ORDER BY member_count DESC, province, gender"""

TIER_ACTIVITY_SQL = _MA + f"""
SELECT min(m.loyalty_card) AS loyalty_card, CAST(sum(a.total_flights) AS BIGINT) AS aggregate_flights,
       CAST(sum(a.distance) AS BIGINT) AS total_distance_miles,
       CAST({_ratio("sum(a.distance)", "count(a.distance)")} AS DECIMAL(24,2)) AS avg_distance_per_period
FROM activity a JOIN members m USING (loyalty_number)
GROUP BY {_fold("m.loyalty_card")} ORDER BY total_distance_miles DESC NULLS LAST, loyalty_card"""

MONTHLY_TREND_SQL = _MA + """
SELECT CAST(year(activity_date) AS INT) AS activity_year, CAST(month(activity_date) AS INT) AS activity_month,
       CAST(sum(total_flights) AS BIGINT) AS total_flights_booked,
       CAST(sum(distance) AS BIGINT) AS total_flight_distance
FROM activity GROUP BY 1, 2 ORDER BY 1, 2"""


def _redemption_sql(label: str) -> str:
    return _MA + f"""
SELECT min(m.{label}) AS {label}, CAST(sum(a.points_accumulated) AS DECIMAL(38,2)) AS total_points_earned,
       CAST(sum(a.points_redeemed) AS BIGINT) AS total_points_redeemed,
       CAST(sum(a.dollar_cost_points_redeemed) AS DECIMAL(38,2)) AS total_redemption_cost_usd,
       CAST({_ratio("sum(a.points_redeemed)", "sum(a.points_accumulated)", factor=100)} AS DECIMAL(38,2))
           AS redemption_rate_pct
FROM activity a JOIN members m USING (loyalty_number)
GROUP BY {_fold("m." + label)} ORDER BY total_points_earned DESC NULLS LAST, {label}"""


REDEMPTION_BY_EDUCATION_SQL = _redemption_sql("education")
REDEMPTION_BY_TIER_SQL = _redemption_sql("loyalty_card")

COHORT_CHURN_SQL = _with(MEMBER_CTES) + f"""
SELECT CAST(year(enrollment_date) AS INT) AS enrollment_cohort_year, count(*) AS total_enrolled,
       count(cancellation_date) AS total_cancelled,
       CAST({_ratio("count(cancellation_date)", "count(*)", factor=100)} AS DECIMAL(10,2)) AS churn_rate_pct
FROM members GROUP BY 1 ORDER BY 1"""

STATUS_BEHAVIOR_SQL = _MA + f"""
SELECT CASE WHEN m.cancellation_date IS NOT NULL THEN 'Churned' ELSE 'Active' END AS member_status,
       count(DISTINCT m.loyalty_number) AS member_count,
       CAST({_ratio("sum(a.total_flights)", "count(a.total_flights)")} AS DECIMAL(24,2)) AS avg_monthly_flights,
       CAST({_ratio("sum(a.points_accumulated)", "count(a.points_accumulated)")} AS DECIMAL(24,2))
           AS avg_points_earned
FROM members m LEFT JOIN activity a USING (loyalty_number) GROUP BY 1"""

TOP_MEMBERS_SQL = _MA + """
SELECT m.loyalty_number, m.city, m.province, m.loyalty_card, m.clv,
       CAST(sum(a.total_flights) AS BIGINT) AS total_flights, CAST(sum(a.distance) AS BIGINT) AS total_distance
FROM members m JOIN activity a USING (loyalty_number)
GROUP BY m.loyalty_number, m.city, m.province, m.loyalty_card, m.clv
ORDER BY total_distance DESC NULLS LAST, m.loyalty_number LIMIT 10"""

TIER_MONTHLY_TREND_SQL = _MA + f"""
SELECT {_spelling("m.loyalty_card")} AS loyalty_card, a.activity_date AS activity_month,
       CAST(sum(a.total_flights) AS BIGINT) AS total_flights, CAST(sum(a.distance) AS BIGINT) AS total_distance,
       count(DISTINCT CASE WHEN a.total_flights > 0 THEN a.loyalty_number END) AS flying_members
FROM activity a JOIN members m USING (loyalty_number)
GROUP BY {_fold("m.loyalty_card")}, a.activity_date ORDER BY 1, 2"""



_MAC = _with(MEMBER_CTES, ACTIVITY_CTES, CALENDAR_CTES)
_ALL = _with(MEMBER_CTES, ACTIVITY_CTES, CALENDAR_CTES, DICTIONARY_CTES)

MEMBER_LIFETIME_SUMMARY_SQL = _MA + """
SELECT m.loyalty_number, m.loyalty_card,
       CASE WHEN m.cancellation_date IS NOT NULL THEN 'Churned' ELSE 'Active' END AS member_status,
       count(a.loyalty_number) AS months_reported,
       CAST(coalesce(sum(a.total_flights), 0) AS BIGINT) AS total_flights,
       CAST(coalesce(sum(a.distance), 0) AS BIGINT) AS total_distance,
       CAST(coalesce(sum(a.points_accumulated), 0) AS DECIMAL(38,2)) AS total_points_earned,
       CAST(coalesce(sum(a.points_redeemed), 0) AS BIGINT) AS total_points_redeemed,
       min(CASE WHEN a.total_flights > 0 THEN a.activity_date END) AS first_flight_month,
       max(CASE WHEN a.total_flights > 0 THEN a.activity_date END) AS last_flight_month
FROM members m LEFT JOIN activity a USING (loyalty_number)
GROUP BY m.loyalty_number, m.loyalty_card, m.cancellation_date"""

MEMBERS_WITHOUT_ACTIVITY_SQL = _MA + """
SELECT loyalty_number, loyalty_card, enrollment_date, cancellation_date FROM members
WHERE loyalty_number NOT IN (SELECT loyalty_number FROM activity)"""

ACTIVITY_AFTER_CANCELLATION_SQL = _MA + """
SELECT m.loyalty_number, m.cancellation_date, count(*) AS months_after,
       CAST(sum(a.total_flights) AS BIGINT) AS flights_after, CAST(sum(a.distance) AS BIGINT) AS distance_after
FROM members m JOIN activity a USING (loyalty_number)
WHERE m.cancellation_date IS NOT NULL AND a.activity_date > m.cancellation_date AND a.total_flights > 0
GROUP BY m.loyalty_number, m.cancellation_date"""

COHORT_ACTIVITY_RETENTION_SQL = _MA + f"""
, sizes AS (SELECT year(enrollment_date) AS cohort_year, count(*) AS cohort_size FROM members GROUP BY 1)
SELECT CAST(c.cohort_year AS INT) AS cohort_year, f.activity_date AS activity_month, c.cohort_size,
       count(DISTINCT f.loyalty_number) AS flying_members,
       CAST({_ratio("count(DISTINCT f.loyalty_number)", "c.cohort_size", factor=100)} AS DECIMAL(10,2))
           AS retention_pct
FROM activity f JOIN members m USING (loyalty_number) JOIN sizes c ON year(m.enrollment_date) = c.cohort_year
WHERE f.total_flights > 0
GROUP BY c.cohort_year, f.activity_date, c.cohort_size"""

MONTHLY_ACTIVE_MEMBERS_SQL = _MA + """
SELECT activity_date AS activity_month, count(DISTINCT loyalty_number) AS reported_members,
       count(DISTINCT CASE WHEN total_flights > 0 THEN loyalty_number END) AS flying_members
FROM activity GROUP BY activity_date"""

ENROLLMENT_BY_MONTH_TYPE_SQL = _with(MEMBER_CTES) + f"""
SELECT enrollment_date AS enrollment_month, {_spelling("enrollment_type")} AS enrollment_type, count(*) AS enrolled,
       count(cancellation_date) AS cancelled
FROM members GROUP BY enrollment_date, {_fold("enrollment_type")}"""

CHURN_BY_ENROLLMENT_TYPE_SQL = _with(MEMBER_CTES) + f"""
SELECT {_spelling("enrollment_type")} AS enrollment_type, {_spelling("loyalty_card")} AS loyalty_card, count(*) AS members,
       count(cancellation_date) AS cancelled,
       CAST({_ratio("count(cancellation_date)", "count(*)", factor=100)} AS DECIMAL(10,2)) AS churn_rate_pct,
       CAST({_ratio("sum(clv)", "count(clv)")} AS DECIMAL(14,2)) AS avg_clv
FROM members GROUP BY {_fold("enrollment_type")}, {_fold("loyalty_card")}"""

CHURN_BY_PROVINCE_SQL = _with(MEMBER_CTES) + f"""
SELECT min(province) AS province, count(*) AS members, count(cancellation_date) AS cancelled,
       CAST({_ratio("count(cancellation_date)", "count(*)", factor=100)} AS DECIMAL(10,2)) AS churn_rate_pct
FROM members GROUP BY {_fold("province")}"""

PROVINCE_LABEL_VARIANTS_SQL = _with(MEMBER_CTES) + f"""
SELECT min(province) AS province, list_sort(list(DISTINCT province)) AS spellings, count(*) AS member_count
FROM members GROUP BY {_fold("province")}"""

POINTS_RUNNING_BALANCE_SQL = _MA + """
SELECT loyalty_number, activity_date,
       CAST(sum(coalesce(points_accumulated, 0)) OVER w AS DECIMAL(38,2)) AS points_earned_to_date,
       CAST(sum(coalesce(points_redeemed, 0)) OVER w AS BIGINT) AS points_redeemed_to_date,
       CAST(sum(coalesce(points_accumulated, 0)) OVER w - sum(coalesce(points_redeemed, 0)) OVER w
            AS DECIMAL(38,2)) AS balance
FROM activity
WINDOW w AS (PARTITION BY loyalty_number ORDER BY activity_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

MONTHLY_TREND_CHANGE_SQL = _MA + f"""
, months AS (SELECT activity_date AS m, CAST(sum(total_flights) AS BIGINT) AS f, CAST(sum(distance) AS BIGINT) AS d
             FROM activity GROUP BY activity_date)
SELECT a.m AS activity_month, a.f AS total_flights, a.d AS total_distance, a.f - p.f AS flights_change_prev,
       a.f - y.f AS flights_change_yoy,
       CAST({_ratio("a.d - y.d", "y.d", factor=100)} AS DECIMAL(38,2)) AS distance_change_pct_yoy
FROM months a LEFT JOIN months p ON p.m = a.m - INTERVAL 1 MONTH
LEFT JOIN months y ON y.m = a.m - INTERVAL 12 MONTH"""

MEMBER_MONTH_GAPS_SQL = _MA + """
SELECT * FROM (
    SELECT loyalty_number, min(activity_date) AS first_month, max(activity_date) AS last_month,
           CAST(date_diff('month', min(activity_date), max(activity_date)) + 1 AS BIGINT) AS expected_months,
           count(DISTINCT activity_date) AS reported_months,
           CAST(date_diff('month', min(activity_date), max(activity_date)) + 1 - count(DISTINCT activity_date)
                AS BIGINT) AS missing_months
    FROM activity GROUP BY loyalty_number)
WHERE missing_months > 0"""

QUARTERLY_ACTIVITY_SQL = _MAC + """
SELECT c.start_of_quarter AS quarter_start, count(*) AS activity_rows,
       CAST(sum(a.total_flights) AS BIGINT) AS total_flights, CAST(sum(a.distance) AS BIGINT) AS total_distance,
       CAST(sum(a.points_accumulated) AS DECIMAL(38,2)) AS total_points_earned,
       count(DISTINCT a.loyalty_number) AS members
FROM activity a LEFT JOIN calendar c ON c.date = a.activity_date
GROUP BY c.start_of_quarter"""

LATE_ARRIVALS_BY_MONTH_SQL = _MA + """
SELECT activity_date, count(*) AS rows,
       count(*) FILTER (WHERE date_diff('day', activity_date + INTERVAL 1 MONTH,
                                        CAST(timezone('UTC', received_at) AS DATE)) > 14) AS late_rows,
       CAST(max(date_diff('day', activity_date + INTERVAL 1 MONTH, CAST(timezone('UTC', received_at) AS DATE)))
            AS INT) AS max_lateness_days,
       max(received_at) AS last_received_at
FROM feed WHERE activity_date IS NOT NULL GROUP BY activity_date"""

REDELIVERED_FEED_ROWS_SQL = """
SELECT source_file, CAST(sum(copies) AS BIGINT) AS total_rows, count(*) AS distinct_rows,
       CAST(sum(copies) - count(*) AS BIGINT) AS repeated_rows, max(received_at) AS received_at
FROM (SELECT *, count(*) AS copies FROM flight_activity GROUP BY ALL) GROUP BY source_file
HAVING sum(copies) > count(*)"""

_REQ_MEMBER = [c for c in ("loyalty_number", "country", "province", "city", "postal_code", "gender", "education",
                           "salary", "marital_status", "loyalty_card", "clv", "enrollment_type", "enrollment_date")]
_ACT_COLS = ("loyalty_number", "activity_date") + _MEASURES

CHECK_NOT_NULL_SQL = _ALL + "\nSELECT * FROM (" + "\nUNION ALL ".join(
    [f"SELECT 'members' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS violations "
     f"FROM members" for c in _REQ_MEMBER]
    + [f"SELECT 'activity', '{c}', count(*) FILTER (WHERE {c} IS NULL) FROM activity" for c in _ACT_COLS]
    + [f"SELECT 'calendar', '{c}', count(*) FILTER (WHERE {c} IS NULL) FROM calendar"
       for c in ("date", "start_of_year", "start_of_quarter", "start_of_month")]
    + [f"SELECT 'dictionary', '{c}', count(*) FILTER (WHERE {c} IS NULL) FROM dictionary"
       for c in ("table_name", "field", "description")]
) + ")"


def _key_check(table: str, keys: str) -> str:
    return (f"SELECT '{table}' AS table_name, count(*) FILTER (WHERE n > 1) AS duplicate_keys, "
            f"CAST(coalesce(sum(n - 1) FILTER (WHERE n > 1), 0) AS BIGINT) AS extra_rows "
            f"FROM (SELECT count(*) AS n FROM {table} GROUP BY {keys})")


CHECK_UNIQUE_KEYS_SQL = _ALL + "\n" + "\nUNION ALL ".join([
    _key_check("members", "loyalty_number"),
    _key_check("activity", "loyalty_number, activity_date"),
    _key_check("calendar", "date"),
    _key_check("dictionary", f"{_fold('table_name')}, {_fold('field')}"),
])

CHECK_RULES_SQL = _MA + "\n" + "\nUNION ALL ".join(
    ["SELECT 'members' AS table_name, 'salary' AS rule, count(*) FILTER (WHERE salary < 0) AS violations FROM members",
     "SELECT 'members', 'clv', count(*) FILTER (WHERE clv < 0) FROM members",
     "SELECT 'members', 'cancellation_order', count(*) FILTER (WHERE cancellation_date < enrollment_date) FROM members"]
    + [f"SELECT 'activity', '{m}', count(*) FILTER (WHERE {m} < 0) FROM activity" for m in _MEASURES]
)

CHECK_FOREIGN_KEY_SQL = _MA + """
SELECT loyalty_number, count(*) AS orphan_rows FROM activity
WHERE loyalty_number IS NOT NULL AND loyalty_number NOT IN (SELECT loyalty_number FROM members)
GROUP BY loyalty_number"""

_LIMITS = (("members", "country", 100), ("members", "province", 100), ("members", "city", 100),
           ("members", "postal_code", 20), ("members", "gender", 20), ("members", "education", 50),
           ("members", "marital_status", 30), ("members", "loyalty_card", 30), ("members", "enrollment_type", 50),
           ("dictionary", "table_name", 100), ("dictionary", "field", 100))
_RANGES = (("members", "salary", "dec"), ("members", "clv", "dec"), ("activity", "total_flights", "int"),
           ("activity", "distance", "int"), ("activity", "points_accumulated", "dec"),
           ("activity", "points_redeemed", "int"), ("activity", "dollar_cost_points_redeemed", "dec"))


def _range_sql(c: str, kind: str) -> str:
    if kind == "int":
        return f"{c} NOT BETWEEN -2147483648 AND 2147483647"
    return f"{c} NOT BETWEEN -9999999999.99 AND 9999999999.99"


CHECK_TEXT_LENGTHS_SQL = _ALL + "\n" + "\nUNION ALL ".join(
    [f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'length' AS \"check\", "
     f"count(*) FILTER (WHERE length({c}) > {n}) AS violations FROM {t}" for t, c, n in _LIMITS]
    + [f"SELECT '{t}', '{c}', 'range', count(*) FILTER (WHERE {_range_sql(c, k)}) FROM {t}" for t, c, k in _RANGES]
)

ROW_COUNT_RECONCILIATION_SQL = _ALL + f"""
SELECT 'members' AS table_name, (SELECT count(*) FROM member_lines) AS raw_rows,
       (SELECT count(*) FROM member_lines WHERE NOT (loyalty_number IS NOT NULL AND enrollment_date IS NOT NULL
            AND {" AND ".join(f"{c} IS NOT NULL" for c in _TEXT)})) AS dropped_incomplete,
       0 AS dropped_orphan,
       (SELECT count(*) FROM member_lines WHERE loyalty_number IS NOT NULL AND enrollment_date IS NOT NULL
            AND {" AND ".join(f"{c} IS NOT NULL" for c in _TEXT)}) - (SELECT count(*) FROM members) AS merged_repeats,
       (SELECT count(*) FROM members) AS clean_rows
UNION ALL SELECT 'activity', (SELECT count(*) FROM feed),
       (SELECT count(*) FROM feed WHERE loyalty_number IS NULL OR activity_date IS NULL),
       (SELECT coalesce(sum(source_rows), 0) FROM merged WHERE loyalty_number NOT IN (SELECT loyalty_number FROM members)),
       (SELECT coalesce(sum(source_rows - 1), 0) FROM merged WHERE loyalty_number IN (SELECT loyalty_number FROM members)),
       (SELECT count(*) FROM activity)
UNION ALL SELECT 'calendar', (SELECT count(*) FROM calendar_typed),
       (SELECT count(*) FROM calendar_typed WHERE date IS NULL), 0,
       (SELECT count(*) FROM calendar_typed WHERE date IS NOT NULL) - (SELECT count(*) FROM calendar),
       (SELECT count(*) FROM calendar)
UNION ALL SELECT 'dictionary', (SELECT count(*) FROM dictionary_lines), 0, 0,
       (SELECT count(*) FROM dictionary_lines) - (SELECT count(*) FROM dictionary), (SELECT count(*) FROM dictionary)"""

DELETE_RESTRICTED_SQL = _MA + f"""
, reqs AS (
    SELECT request_id, requested_at, {_whole(_clean("loyalty_number"))} AS k
    FROM member_requests WHERE lower(trim(action, {_lit(WHITE_SPACE_CHARS)})) = 'delete'),
ranked AS (
    SELECT r.*, row_number() OVER (PARTITION BY k ORDER BY requested_at, request_id) AS nth,
           k IN (SELECT loyalty_number FROM members) AS is_member,
           k IN (SELECT loyalty_number FROM activity) AS has_activity
    FROM reqs r)
SELECT request_id, k AS loyalty_number,
       CASE WHEN k IS NULL OR NOT coalesce(is_member, false) THEN 'not_found'
            WHEN has_activity THEN 'refused_has_activity'
            WHEN nth = 1 THEN 'deleted' ELSE 'not_found' END AS status
FROM ranked"""

POINTS_LIABILITY_SQL = _MA + f"""
, monthly AS (
    SELECT min(m.loyalty_card) AS loyalty_card, a.activity_date,
           sum(coalesce(a.points_accumulated, 0)) AS earned, sum(coalesce(a.points_redeemed, 0)) AS redeemed,
           sum(coalesce(a.dollar_cost_points_redeemed, 0)) AS cost
    FROM activity a JOIN members m USING (loyalty_number)
    GROUP BY {_fold("m.loyalty_card")}, a.activity_date),
priced AS (
    SELECT loyalty_card, activity_date, earned, redeemed,
           sum(earned - redeemed) OVER (PARTITION BY loyalty_card ORDER BY activity_date
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS outstanding,
           sum(cost) OVER (PARTITION BY loyalty_card) AS tier_cost,
           sum(redeemed) OVER (PARTITION BY loyalty_card) AS tier_redeemed
    FROM monthly)
SELECT loyalty_card, activity_date AS activity_month, CAST(earned AS DECIMAL(38,2)) AS points_earned,
       CAST(redeemed AS BIGINT) AS points_redeemed, CAST(outstanding AS DECIMAL(38,2)) AS outstanding_points,
       CAST({_ratio("tier_cost", "tier_redeemed", scale=6)} AS DECIMAL(38,6)) AS value_per_point,
       CAST({_ratio("outstanding * tier_cost", "tier_redeemed")} AS DECIMAL(38,2)) AS outstanding_value_cad
FROM priced"""

MEMBER_TENURE_VALUE_SQL = _MA + f"""
, as_of AS (SELECT max(activity_date) AS d FROM activity)
SELECT CAST(floor(date_diff('month', m.enrollment_date, as_of.d) / 12) AS INT) AS tenure_years,
       min(m.loyalty_card) AS loyalty_card, count(*) AS members,
       CAST({_ratio("sum(m.clv)", "count(m.clv)")} AS DECIMAL(14,2)) AS avg_clv,
       CAST({_ratio("count(m.cancellation_date)", "count(*)", factor=100)} AS DECIMAL(10,2)) AS churn_rate_pct
FROM members m, as_of
GROUP BY 1, {_fold("m.loyalty_card")}"""

_COMPARED = sorted(("country", "province", "city", "postal_code", "gender", "education", "salary", "marital_status",
                    "loyalty_card", "clv", "enrollment_type", "enrollment_year", "enrollment_month",
                    "cancellation_year", "cancellation_month"))

DUPLICATE_MEMBER_CONFLICTS_SQL = _with(MEMBER_CTES) + f"""
, keyed AS (SELECT t.*, {_whole("t.loyalty_number")} AS k FROM member_text t)
SELECT d.k AS loyalty_number, d.copies, d.conflicting_fields, f.line_no AS kept_line_no
FROM (
    SELECT k, count(*) AS copies,
           list_filter([{", ".join(
               f"CASE WHEN count(DISTINCT {c}) > 1 OR (count({c}) > 0 AND count({c}) < count(*)) THEN '{c}' END"
               for c in _COMPARED)}],
                       lambda x: x IS NOT NULL) AS conflicting_fields
    FROM keyed WHERE k IS NOT NULL GROUP BY k HAVING count(*) > 1) d
LEFT JOIN first_valid f ON f.loyalty_number = d.k"""

EXPORT_CLEAN_CSV_SQL = _with(MEMBER_CTES) + """
SELECT CAST(loyalty_number AS VARCHAR) AS loyalty_number,
       """ + ",\n       ".join(
    f"coalesce(CAST({c} AS VARCHAR), '\\N') AS {c}"
    for c in ("country", "province", "city", "postal_code", "gender", "education", "salary", "marital_status",
              "loyalty_card", "clv", "enrollment_type", "enrollment_date", "cancellation_date")
) + "\nFROM members"

def _labels(column: str) -> str:
    """A lookup from each folded value to its smallest spelling among all clean members."""
    return f"(SELECT {_fold(column)} AS k, min({column}) AS label FROM members GROUP BY 1)"


MEMBERSHIP_BALANCE_SQL = _with(MEMBER_CTES) + f"""
, typed AS (SELECT m.*, t.label FROM members m JOIN {_labels("enrollment_type")} t ON t.k = {_fold("m.enrollment_type")})
, months AS (SELECT enrollment_date AS month FROM members UNION SELECT cancellation_date FROM members WHERE cancellation_date IS NOT NULL)
SELECT month, label AS enrollment_type,
       count(*) FILTER (WHERE enrollment_date < month AND (cancellation_date IS NULL OR cancellation_date >= month)) AS opening_members,
       count(*) FILTER (WHERE enrollment_date = month) AS enrolled,
       count(*) FILTER (WHERE cancellation_date = month) AS cancelled,
       count(*) FILTER (WHERE enrollment_date <= month AND (cancellation_date IS NULL OR cancellation_date > month)) AS closing_members
FROM months, typed GROUP BY month, label"""

MEMBERSHIP_SURVIVAL_SQL = _with(MEMBER_CTES) + f"""
, last AS (SELECT greatest(max(enrollment_date), max(cancellation_date)) AS d FROM members)
, lasting AS (
    SELECT {_fold("loyalty_card")} AS k, cancellation_date IS NOT NULL AS gone,
           CAST(date_diff('month', enrollment_date, coalesce(cancellation_date, last.d)) AS INT) AS months
    FROM members, last)
, steps AS (
    SELECT c.k, c.months, (SELECT count(*) FROM lasting r WHERE r.k = c.k AND r.months >= c.months) AS at_risk, count(*) AS cancelled
    FROM lasting c WHERE c.gone GROUP BY c.k, c.months)
SELECT t.label AS loyalty_card, months AS membership_months, at_risk, cancelled,
       product(1 - cancelled / at_risk) OVER (PARTITION BY steps.k ORDER BY months) AS survival
FROM steps JOIN {_labels("loyalty_card")} t USING (k)"""

CAMPAIGN_ADOPTION_SQL = _with(MEMBER_CTES) + "\n" + "\nUNION ALL ".join(
    f"""SELECT '{c}' AS attribute, min({c}) AS value,
       count(*) FILTER (WHERE lower(enrollment_type) = '2018 promotion') AS promotion_members,
       count(*) FILTER (WHERE lower(enrollment_type) = 'standard') AS standard_members,
       CAST({_ratio("count(*) FILTER (WHERE lower(enrollment_type) = '2018 promotion')",
                    "(SELECT count(*) FROM members WHERE lower(enrollment_type) = '2018 promotion')", factor=100)} AS DECIMAL(10,2)) AS promotion_share_pct,
       CAST({_ratio("count(*) FILTER (WHERE lower(enrollment_type) = 'standard')",
                    "(SELECT count(*) FROM members WHERE lower(enrollment_type) = 'standard')", factor=100)} AS DECIMAL(10,2)) AS standard_share_pct
FROM members GROUP BY {_fold(c)}""" for c in ("province", "gender", "education", "marital_status", "loyalty_card"))

CAMPAIGN_RECRUIT_ACTIVITY_SQL = _MA + f"""
SELECT t.label AS enrollment_type, CAST(date_diff('month', m.enrollment_date, a.activity_date) AS INT) AS months_since_enrollment,
       count(DISTINCT a.loyalty_number) AS reported_members,
       count(DISTINCT a.loyalty_number) FILTER (WHERE a.total_flights > 0) AS flying_members,
       CAST({_ratio("sum(a.total_flights)", "count(a.total_flights)")} AS DECIMAL(24,2)) AS avg_flights,
       CAST({_ratio("sum(a.distance)", "count(a.distance)")} AS DECIMAL(24,2)) AS avg_distance
FROM activity a JOIN members m USING (loyalty_number) JOIN {_labels("enrollment_type")} t ON t.k = {_fold("m.enrollment_type")}
GROUP BY 1, 2"""

DASHBOARD_CUBE_SQL = _MA + f"""
SELECT a.activity_date AS activity_month, t.label AS loyalty_card, p.label AS province,
       count(DISTINCT CASE WHEN a.total_flights > 0 THEN a.loyalty_number END) AS active_members,
       CAST(sum(a.total_flights) AS BIGINT) AS total_flights, CAST(sum(a.distance) AS BIGINT) AS total_distance,
       CAST(sum(a.points_accumulated) AS DECIMAL(38,2)) AS points_earned, CAST(sum(a.points_redeemed) AS BIGINT) AS points_redeemed
FROM activity a JOIN members m USING (loyalty_number)
JOIN {_labels("loyalty_card")} t ON t.k = {_fold("m.loyalty_card")} JOIN {_labels("province")} p ON p.k = {_fold("m.province")}
GROUP BY CUBE (a.activity_date, t.label, p.label)"""

CHURN_SNAPSHOTS_SQL = _MA + """
, months AS (SELECT DISTINCT activity_date AS month FROM activity)
, shots AS (
    SELECT loyalty_number, month, enrollment_date, cancellation_date FROM members, months
    WHERE month >= enrollment_date AND (cancellation_date IS NULL OR month < cancellation_date))
SELECT s.loyalty_number, s.month AS snapshot_month, CAST(date_diff('month', s.enrollment_date, s.month) AS INT) AS tenure_months,
       CAST(coalesce(sum(a.total_flights) FILTER (WHERE date_diff('month', a.activity_date, s.month) < 3), 0) AS BIGINT) AS flights_3m,
       CAST(coalesce(sum(a.total_flights) FILTER (WHERE date_diff('month', a.activity_date, s.month) < 12), 0) AS BIGINT) AS flights_12m,
       CAST(coalesce(sum(a.distance) FILTER (WHERE date_diff('month', a.activity_date, s.month) < 12), 0) AS BIGINT) AS distance_12m,
       CAST(min(date_diff('month', a.activity_date, s.month)) FILTER (WHERE a.total_flights > 0) AS INT) AS months_since_flight,
       CASE WHEN date_diff('month', s.month, (SELECT max(month) FROM months)) >= 3
            THEN coalesce(date_diff('month', s.month, s.cancellation_date) <= 3, false) END AS cancels_within_3m
FROM shots s LEFT JOIN activity a ON a.loyalty_number = s.loyalty_number AND a.activity_date <= s.month
GROUP BY s.loyalty_number, s.month, s.enrollment_date, s.cancellation_date"""

SEASONAL_DISTANCE_INDEX_SQL = _MA + """
, usual AS (SELECT loyalty_number, year(activity_date) AS y, avg(distance) AS mean FROM activity GROUP BY 1, 2)
SELECT CAST(month(a.activity_date) AS INT) AS calendar_month, count(*) AS member_months, avg(a.distance / u.mean) AS seasonal_index
FROM activity a JOIN usual u ON u.loyalty_number = a.loyalty_number AND u.y = year(a.activity_date)
WHERE a.distance IS NOT NULL AND u.mean > 0 GROUP BY 1"""

ACTIVITY_MONTH_COVERAGE_SQL = _MA + """
SELECT f.source_file, f.activity_date AS activity_month, count(*) AS rows, count(DISTINCT f.line_no) AS lines,
       (SELECT count(DISTINCT g.source_file) FROM feed g WHERE g.activity_date IS NOT DISTINCT FROM f.activity_date) AS month_files,
       max(f.received_at) AS last_received_at,
       CAST(date_diff('day', f.activity_date + INTERVAL 1 MONTH, CAST(timezone('UTC', max(f.received_at)) AS DATE)) AS INT) AS lateness_days
FROM feed f GROUP BY f.source_file, f.activity_date"""

REPAIR_DOUBLE_LOADS_SQL = _MA + """
, lines AS (
    SELECT loyalty_number, activity_date, source_file, line_no, count(*) - 1 AS surplus, any_value(total_flights) AS flights,
           any_value(distance) AS distance, any_value(points_accumulated) AS points
    FROM feed GROUP BY ALL)
SELECT l.loyalty_number, l.activity_date, CAST(sum(surplus) AS BIGINT) AS surplus_rows,
       any_value(a.total_flights) AS loaded_flights, CAST(round_even(sum(l.flights), 0) AS BIGINT) AS repaired_flights,
       any_value(a.distance) AS loaded_distance, CAST(round_even(sum(l.distance), 0) AS BIGINT) AS repaired_distance,
       any_value(a.points_accumulated) AS loaded_points, CAST(round_even(sum(l.points), 2) AS DECIMAL(18,2)) AS repaired_points
FROM lines l JOIN activity a USING (loyalty_number, activity_date)
GROUP BY l.loyalty_number, l.activity_date HAVING sum(surplus) > 0"""

CHECK_DOCUMENTED_VALUES_SQL = _with(MEMBER_CTES) + """
, listed(column_name, value) AS (VALUES
    ('education', 'High school or lower'), ('education', 'College'), ('education', 'Bachelor'), ('education', 'Master'),
    ('education', 'Doctor'), ('marital_status', 'Single'), ('marital_status', 'Married'), ('marital_status', 'Divorced'),
    ('loyalty_card', 'Star'), ('loyalty_card', 'Nova'), ('loyalty_card', 'Aurora'),
    ('enrollment_type', 'Standard'), ('enrollment_type', '2018 Promotion'))
, found AS (""" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {_fold(c)} AS k, min({c}) AS value, count(*) AS n FROM members GROUP BY 2"
    for c in ("education", "marital_status", "loyalty_card", "enrollment_type")) + f""")
SELECT coalesce(l.column_name, f.column_name) AS column_name, coalesce(l.value, f.value) AS value,
       l.value IS NOT NULL AS documented, coalesce(f.n, 0) AS member_count
FROM listed l FULL JOIN found f ON f.column_name = l.column_name AND f.k = {_fold("l.value")}"""

ORPHAN_ACTIVITY_CAUSES_SQL = _MA + f"""
, lacking AS (
    SELECT loyalty_number, list_filter([{", ".join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in sorted((*_TEXT, "enrollment_date")))}],
                                       lambda x: x IS NOT NULL) AS missing
    FROM member_lines WHERE loyalty_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY loyalty_number ORDER BY len(missing), line_no) = 1)
SELECT coalesce(array_to_string(l.missing, ','), 'not_exported') AS cause, count(DISTINCT f.loyalty_number) AS orphan_keys, count(*) AS orphan_rows,
       CAST(coalesce(sum(f.total_flights), 0) AS DECIMAL(38,6)) AS lost_flights, CAST(coalesce(sum(f.distance), 0) AS DECIMAL(38,6)) AS lost_distance
FROM feed f LEFT JOIN lacking l USING (loyalty_number)
WHERE f.loyalty_number IS NOT NULL AND f.activity_date IS NOT NULL AND f.loyalty_number NOT IN (SELECT loyalty_number FROM members)
GROUP BY 1"""

RETURN_AFTER_SILENCE_SQL = _MA + f"""
, flown AS (
    SELECT loyalty_number, activity_date AS month, least((SELECT max(activity_date) FROM activity), cancellation_date) AS until
    FROM activity JOIN members USING (loyalty_number)
    WHERE total_flights > 0 AND (cancellation_date IS NULL OR activity_date <= cancellation_date))
, followed AS (
    SELECT n, EXISTS (FROM flown g WHERE g.loyalty_number = f.loyalty_number AND date_diff('month', f.month, g.month) = n + 1) AS returned
    FROM flown f, range((SELECT date_diff('month', min(month), max(until)) FROM flown)) lengths(n)
    WHERE date_diff('month', f.month, f.until) > n
      AND NOT EXISTS (FROM flown g WHERE g.loyalty_number = f.loyalty_number AND date_diff('month', f.month, g.month) BETWEEN 1 AND n))
SELECT CAST(n AS INT) AS silent_months, count(*) AS at_risk, count(*) FILTER (WHERE returned) AS returned,
       CAST({_ratio("count(*) FILTER (WHERE returned)", "count(*)", factor=100)} AS DECIMAL(10,2)) AS return_pct
FROM followed GROUP BY n"""

POINTS_REDEMPTION_LAG_SQL = _MA + """
, earned AS (
    SELECT loyalty_number, activity_date AS month, points_accumulated AS points,
           sum(points_accumulated) OVER (PARTITION BY loyalty_number ORDER BY activity_date) AS upto
    FROM activity WHERE points_accumulated > 0)
, redeemed AS (
    SELECT loyalty_number, activity_date AS month, points_redeemed AS points,
           sum(points_redeemed) OVER (PARTITION BY loyalty_number ORDER BY activity_date) AS upto
    FROM activity WHERE points_redeemed > 0)
, both_months AS (
    SELECT loyalty_number, e.month AS earned_month, r.month AS redeemed_month,
           least(e.upto, r.upto) - greatest(e.upto - e.points, r.upto - r.points) AS points
    FROM earned e JOIN redeemed r USING (loyalty_number))
, matched AS (SELECT * FROM both_months WHERE points > 0)
, parts AS (
    SELECT * FROM matched
    UNION ALL
    SELECT loyalty_number, month, NULL, points - coalesce((SELECT sum(m.points) FROM matched m WHERE m.loyalty_number = e.loyalty_number AND m.earned_month = e.month), 0)
    FROM earned e
    UNION ALL
    SELECT loyalty_number, NULL, month, points - coalesce((SELECT sum(m.points) FROM matched m WHERE m.loyalty_number = r.loyalty_number AND m.redeemed_month = r.month), 0)
    FROM redeemed r)
SELECT earned_month, redeemed_month, CAST(sum(points) AS DECIMAL(38,2)) AS points, count(*) AS members FROM parts WHERE points > 0 GROUP BY 1, 2"""

TREND_RESTATEMENTS_SQL = _MA + """
, arrived AS (
    SELECT loyalty_number, activity_date AS month, CAST(timezone('UTC', received_at) AS DATE) AS day, total_flights, distance
    FROM feed WHERE activity_date IS NOT NULL AND loyalty_number IN (SELECT loyalty_number FROM members))
, known AS (
    SELECT month, d.day AS known_on, loyalty_number, CAST(round_even(sum(total_flights), 0) AS BIGINT) AS flights, CAST(round_even(sum(distance), 0) AS BIGINT) AS distance
    FROM (SELECT DISTINCT month, day FROM arrived) d JOIN arrived a USING (month) WHERE a.day <= d.day GROUP BY ALL)
, totals AS (
    SELECT month AS activity_month, known_on, count(*) AS member_months, CAST(sum(flights) AS BIGINT) AS total_flights, CAST(sum(distance) AS BIGINT) AS total_distance
    FROM known GROUP BY ALL)
SELECT *, coalesce(total_flights, 0) - coalesce(lag(total_flights) OVER (PARTITION BY activity_month ORDER BY known_on), 0) AS flights_change
FROM totals"""

CAMPAIGN_EFFECT_SQL = _MA + f"""
, kinds AS (SELECT *, lower(enrollment_type) AS kind, {_fold("loyalty_card")} AS card, {_fold("education")} AS degree FROM members)
, pairs AS (
    SELECT p.loyalty_number AS recruit, s.loyalty_number AS other, p.enrollment_date
    FROM kinds p JOIN kinds s USING (enrollment_date, card, degree) WHERE p.kind = '2018 promotion' AND s.kind = 'standard')
, months AS (SELECT DISTINCT activity_date AS month FROM activity)
, compared AS (
    SELECT month, recruit, coalesce(any_value(a.total_flights), 0) AS flights, avg(coalesce(b.total_flights, 0)) AS comparable
    FROM pairs JOIN months ON month > enrollment_date
    LEFT JOIN activity a ON a.loyalty_number = recruit AND a.activity_date = month
    LEFT JOIN activity b ON b.loyalty_number = other AND b.activity_date = month
    GROUP BY month, recruit)
SELECT month AS activity_month, count(*) AS promotion_members,
       (SELECT count(DISTINCT other) FROM pairs WHERE enrollment_date < month) AS standard_members,
       avg(flights) AS promotion_flights, avg(comparable) AS comparable_flights
FROM compared GROUP BY month"""

_PROFILE = ("province", "enrollment_year", "education", "marital_status", "gender", "loyalty_card")
SHARE_MEMBERS_ANONYMOUSLY_SQL = _with(MEMBER_CTES) + f"""
, left0 AS (
    SELECT {", ".join(f"{c}_labels.label AS {c}" for c in _PROFILE if c != "enrollment_year")}, CAST(year(enrollment_date) AS INT) AS enrollment_year, clv
    FROM members m {" ".join(f"JOIN {_labels(c)} {c}_labels ON {c}_labels.k = {_fold('m.' + c)}" for c in _PROFILE if c != "enrollment_year")})
""" + "".join(f"""
, counted{n} AS (SELECT *, count(*) OVER ({"PARTITION BY " + ", ".join(_PROFILE[n:]) if _PROFILE[n:] else ""}) AS alike FROM left{n})
, left{n + 1} AS (SELECT * EXCLUDE (alike) FROM counted{n} WHERE alike < 10)""" for n in range(len(_PROFILE) + 1)) + "\n" + "\nUNION ALL ".join(
    f"""SELECT {", ".join(f"NULL AS {c}" if place < n else c for place, c in enumerate(_PROFILE))}, count(*) AS members,
       CAST({_ratio("sum(clv)", "count(clv)")} AS DECIMAL(14,2)) AS avg_clv
FROM counted{n} WHERE alike >= 10 GROUP BY {", ".join(_PROFILE[n:]) or "()"} HAVING count(*) > 0""" for n in range(len(_PROFILE) + 1))

QUERIES = {
    "clean_members": CLEAN_MEMBERS_SQL,
    "clean_activity": CLEAN_ACTIVITY_SQL,
    "clean_calendar": CLEAN_CALENDAR_SQL,
    "clean_dictionary": CLEAN_DICTIONARY_SQL,
    "clean_strings": CLEAN_STRINGS_SQL,
    "parse_member_fields": PARSE_MEMBER_FIELDS_SQL,
    "member_month_dates": MEMBER_MONTH_DATES_SQL,
    "salary_medians": SALARY_MEDIANS_SQL,
    "impute_salary": IMPUTE_SALARY_SQL,
    "keep_first_valid_member": KEEP_FIRST_VALID_MEMBER_SQL,
    "forward_fill_table_names": FORWARD_FILL_TABLE_NAMES_SQL,
    "merge_member_months": MERGE_MEMBER_MONTHS_SQL,
    "count_duplicate_keys": COUNT_DUPLICATE_KEYS_SQL,
    "find_orphan_activity": FIND_ORPHAN_ACTIVITY_SQL,
    "cleaning_audit": CLEANING_AUDIT_SQL,
    "tier_value": TIER_VALUE_SQL,
    "member_distribution": MEMBER_DISTRIBUTION_SQL,
    "tier_activity": TIER_ACTIVITY_SQL,
    "monthly_trend": MONTHLY_TREND_SQL,
    "redemption_by_education": REDEMPTION_BY_EDUCATION_SQL,
    "redemption_by_tier": REDEMPTION_BY_TIER_SQL,
    "cohort_churn": COHORT_CHURN_SQL,
    "status_behavior": STATUS_BEHAVIOR_SQL,
    "top_members": TOP_MEMBERS_SQL,
    "tier_monthly_trend": TIER_MONTHLY_TREND_SQL,
    "member_lifetime_summary": MEMBER_LIFETIME_SUMMARY_SQL,
    "members_without_activity": MEMBERS_WITHOUT_ACTIVITY_SQL,
    "activity_after_cancellation": ACTIVITY_AFTER_CANCELLATION_SQL,
    "cohort_activity_retention": COHORT_ACTIVITY_RETENTION_SQL,
    "monthly_active_members": MONTHLY_ACTIVE_MEMBERS_SQL,
    "enrollment_by_month_type": ENROLLMENT_BY_MONTH_TYPE_SQL,
    "churn_by_enrollment_type": CHURN_BY_ENROLLMENT_TYPE_SQL,
    "churn_by_province": CHURN_BY_PROVINCE_SQL,
    "province_label_variants": PROVINCE_LABEL_VARIANTS_SQL,
    "points_running_balance": POINTS_RUNNING_BALANCE_SQL,
    "monthly_trend_change": MONTHLY_TREND_CHANGE_SQL,
    "member_month_gaps": MEMBER_MONTH_GAPS_SQL,
    "quarterly_activity": QUARTERLY_ACTIVITY_SQL,
    "late_arrivals_by_month": LATE_ARRIVALS_BY_MONTH_SQL,
    "redelivered_feed_rows": REDELIVERED_FEED_ROWS_SQL,
    "check_not_null": CHECK_NOT_NULL_SQL,
    "check_unique_keys": CHECK_UNIQUE_KEYS_SQL,
    "check_rules": CHECK_RULES_SQL,
    "check_foreign_key": CHECK_FOREIGN_KEY_SQL,
    "check_text_lengths": CHECK_TEXT_LENGTHS_SQL,
    "row_count_reconciliation": ROW_COUNT_RECONCILIATION_SQL,
    "delete_restricted": DELETE_RESTRICTED_SQL,
    "points_liability": POINTS_LIABILITY_SQL,
    "member_tenure_value": MEMBER_TENURE_VALUE_SQL,
    "duplicate_member_conflicts": DUPLICATE_MEMBER_CONFLICTS_SQL,
    "export_clean_csv": EXPORT_CLEAN_CSV_SQL,
    "membership_balance": MEMBERSHIP_BALANCE_SQL,
    "membership_survival": MEMBERSHIP_SURVIVAL_SQL,
    "campaign_adoption": CAMPAIGN_ADOPTION_SQL,
    "campaign_recruit_activity": CAMPAIGN_RECRUIT_ACTIVITY_SQL,
    "dashboard_cube": DASHBOARD_CUBE_SQL,
    "churn_snapshots": CHURN_SNAPSHOTS_SQL,
    "seasonal_distance_index": SEASONAL_DISTANCE_INDEX_SQL,
    "activity_month_coverage": ACTIVITY_MONTH_COVERAGE_SQL,
    "repair_double_loads": REPAIR_DOUBLE_LOADS_SQL,
    "check_documented_values": CHECK_DOCUMENTED_VALUES_SQL,
    "orphan_activity_causes": ORPHAN_ACTIVITY_CAUSES_SQL,
    "return_after_silence": RETURN_AFTER_SILENCE_SQL,
    "points_redemption_lag": POINTS_REDEMPTION_LAG_SQL,
    "trend_restatements": TREND_RESTATEMENTS_SQL,
    "campaign_effect": CAMPAIGN_EFFECT_SQL,
    "share_members_anonymously": SHARE_MEMBERS_ANONYMOUSLY_SQL,
}


def all_queries() -> dict[str, str]:
    return dict(QUERIES)
