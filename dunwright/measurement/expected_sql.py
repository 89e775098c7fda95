"""DuckDB reference queries that define the expected measurement results."""

from dunwright.functions.expected_sql import PAY_DATE, pad_root_sql, with_check_digits
from dunwright.plans.expected_sql import (
    COHORT_ASSIGNMENTS,
    PORTFOLIO_WITH_ELIGIBILITY,
    WITH_DEFAULT_RUN,
)
from dunwright.reports.expected_sql import LETTERS

DISTINCT_PAYMENTS = (
    f"SELECT DISTINCT ON (payment_id) *, {PAY_DATE} AS pay_date FROM payments"
)

_WITH_OUTCOMES = f"""
    {WITH_DEFAULT_RUN},
    ledger AS (SELECT *, pay_date BETWEEN '2026-01-16' AND '2026-03-16' AS responds FROM ({DISTINCT_PAYMENTS})),
    outcomes AS (
        SELECT person_root, account_no, treated, current_balance AS debt, phone, email,
            DATE '2026-01-16' - last_overdue_date AS age_days,
            (count(*) FILTER (responds AND amount > 0) > 0)::INT AS paid,
            (count(*) FILTER (pay_date < '2026-01-16' AND amount > 0) > 0)::INT AS paid_before,
            coalesce(sum(amount) FILTER (responds), 0) AS recovered
        FROM members LEFT JOIN ledger USING (account_no) GROUP BY ALL
    )
"""

MEMBER_OUTCOMES = (
    f"{_WITH_OUTCOMES} SELECT treated, debt, paid, paid_before, recovered FROM outcomes"
)

_COHORT_MEANS = """
    count(value) FILTER (treated = 1) AS n_treatment, count(value) FILTER (treated = 0) AS n_control,
    avg(value) FILTER (treated = 1) AS mean_treatment, avg(value) FILTER (treated = 0) AS mean_control
"""

CAMPAIGN_UPLIFT = _WITH_OUTCOMES + " UNION ALL ".join(f"""
        SELECT '{metric}' AS metric, {_COHORT_MEANS}, mean_treatment - mean_control AS uplift,
            sqrt(var_samp(value) FILTER (treated = 1) / n_treatment + var_samp(value) FILTER (treated = 0) / n_control)
                AS std_error
        FROM (SELECT treated, {metric}::DOUBLE AS value FROM outcomes)
    """ for metric in ("paid", "recovered"))

COHORT_BALANCE = _WITH_OUTCOMES + " UNION ALL ".join(
    f"""
        SELECT '{feature}' AS feature, {_COHORT_MEANS}, (mean_treatment - mean_control)
            / nullif(sqrt((var_samp(value) FILTER (treated = 1) + var_samp(value) FILTER (treated = 0)) / 2), 0)
            AS std_difference
        FROM (SELECT treated, ({value})::DOUBLE AS value FROM outcomes)
    """
    for feature, value in (
        ("debt", "debt"),
        ("age_days", "age_days"),
        ("has_phone", "phone IS NOT NULL"),
        ("has_email", "email IS NOT NULL"),
    )
)

UPLIFT_BY_SEGMENT = f"""
    {_WITH_OUTCOMES},
    by_age AS (
        SELECT *, unnest(['all', CASE WHEN age_days < 180 THEN 'recent' WHEN age_days >= 180 THEN 'old'
            ELSE 'unknown' END]) AS debt_age
        FROM outcomes
    ),
    by_contact AS (
        SELECT *, unnest(['all', if(phone IS NULL, if(email IS NULL, 'none', 'email'),
            if(email IS NULL, 'phone', 'both'))]) AS contact
        FROM by_age
    )
    SELECT debt_age, contact, count(*) FILTER (treated = 1) AS n_treatment, count(*) FILTER (treated = 0) AS n_control,
        sum(paid * treated)::BIGINT AS payers_treatment, sum(paid * (1 - treated))::BIGINT AS payers_control,
        avg(paid) FILTER (treated = 1) - avg(paid) FILTER (treated = 0) AS uplift
    FROM by_contact GROUP BY debt_age, contact
"""

RECOVERY_CURVE = f"""
    {_WITH_OUTCOMES}
    SELECT if(treated = 1, 'treatment', 'control') AS cohort, day AS pay_date, count(DISTINCT person_root) AS members,
        count(DISTINCT person_root) FILTER (amount > 0) AS payers, coalesce(sum(amount), 0) AS recovered,
        payers / count(DISTINCT person_root) AS payer_share
    FROM (SELECT person_root, account_no, treated, DATE '2026-01-16' + unnest(range(60))::INT AS day FROM members) m
    LEFT JOIN (FROM ledger WHERE responds) p ON p.account_no = m.account_no AND p.pay_date <= day
    GROUP BY treated, day
"""

ARREARS_EXIT_UPLIFT = f"""
    {WITH_DEFAULT_RUN},
    member_days AS (
        SELECT account_no, treated,
            unnest((SELECT list(DISTINCT snapshot_day) FROM portfolio WHERE snapshot_day > 20260116)) AS snapshot_day
        FROM members
    ),
    exits AS (
        SELECT *, NOT EXISTS (FROM portfolio WHERE account_no = m.account_no AND snapshot_day = m.snapshot_day) AS gone
        FROM member_days m
    )
    SELECT snapshot_day, count(*) FILTER (treated = 1) AS n_treatment, count(*) FILTER (treated = 0) AS n_control,
        count(*) FILTER (gone AND treated = 1) AS exits_treatment,
        count(*) FILTER (gone AND treated = 0) AS exits_control,
        avg(gone::INT) FILTER (treated = 1) - avg(gone::INT) FILTER (treated = 0) AS uplift
    FROM exits GROUP BY snapshot_day
"""

# The two constants are the 97.5th and 80th percentiles of the standard normal distribution.
DETECTABLE_UPLIFT = f"""
    {WITH_DEFAULT_RUN},
    earlier AS (
        FROM ({DISTINCT_PAYMENTS})
        WHERE pay_date BETWEEN '2025-11-17' AND '2026-01-15' AND make_timestamp(epoch_us(booked_at)) < '2026-01-16'
    ),
    comparable AS (
        SELECT DISTINCT ON (person_root) person_root, account_no FROM ({PORTFOLIO_WITH_ELIGIBILITY})
        WHERE snapshot_day = (SELECT max(snapshot_day) FROM portfolio WHERE snapshot_day < 20251117)
            AND reason = 'eligible' AND person_root IS NOT NULL AND account_no IS NOT NULL
        ORDER BY round(book_balance, 2) DESC, account_no
    ),
    outcomes AS (
        SELECT coalesce(max(amount) > 0, false)::DOUBLE AS paid, coalesce(sum(amount), 0)::DOUBLE AS recovered
        FROM comparable LEFT JOIN earlier USING (account_no) GROUP BY person_root
    )
    SELECT metric, treated_pct, max(size) AS members, avg(value) AS baseline,
        (1.959963984540054 + 0.841621233572914) * stddev_samp(value)
            * sqrt((100 / treated_pct + 100 / (100 - treated_pct)) / nullif(max(size), 0)) AS detectable_uplift
    FROM (
        SELECT *, (SELECT count(*) FROM members) AS size, unnest([10, 20, 30, 40, 50]) AS treated_pct
        FROM outcomes UNPIVOT (value FOR metric IN (paid, recovered))
    )
    GROUP BY metric, treated_pct
"""

CONTROL_CONTAMINATION = f"""
    {WITH_DEFAULT_RUN},
    channels AS (
        SELECT {with_check_digits(pad_root_sql("person_root"))} AS tax_id, treated, account_no AS account,
            if(len(digits) IN (10, 11) AND list_unique(digits) > 1, digits, NULL) AS phone,
            if(address LIKE '%@%' AND address NOT LIKE '%.invalid', address, NULL) AS email
        FROM (SELECT *, regexp_extract_all(phone, '[0-9]') AS digits, lower(trim(email, ' ')) AS address FROM members)
    )
""" + " UNION ALL ".join(
    f"""
        SELECT * FROM (
            SELECT tax_id, account AS account_no, '{channel}' AS shares,
                (SELECT count(*) FROM channels WHERE treated = 1 AND {channel} = control.{channel}) AS treated_members
            FROM channels control WHERE treated = 0
        )
        WHERE treated_members > 0
    """ for channel in ("account", "phone", "email")
)

BUCKET_UNIFORMITY = f"""
    WITH assigned AS ({COHORT_ASSIGNMENTS}),
    every_bucket AS (
        SELECT salt, people, treated, unnest(range(10000)) AS bucket
        FROM (SELECT salt, count(*) AS people, sum(treated)::BIGINT AS treated FROM assigned GROUP BY salt)
    )
    SELECT salt, people, treated, (treated - 0.2 * people) / sqrt(0.16 * people) AS z_score,
        (count(*) - count(size))::INT AS empty_buckets,
        sum((coalesce(size, 0) - people / 10000) ** 2 / (people / 10000)) AS chi_square
    FROM every_bucket LEFT JOIN (SELECT salt, bucket, count(*) AS size FROM assigned GROUP BY ALL) USING (salt, bucket)
    GROUP BY salt, people, treated
"""

PAYMENT_ATTRIBUTION = f"""
    SELECT payment_id, p.account_no, amount, pay_date, max(sent_date) AS letter_date,
        (pay_date - max(sent_date))::INT AS days_after
    FROM ({DISTINCT_PAYMENTS}) p
    LEFT JOIN ({LETTERS}) l ON l.account_no = p.account_no AND pay_date BETWEEN sent_date AND sent_date + 30
    GROUP BY payment_id, p.account_no, amount, pay_date
"""
