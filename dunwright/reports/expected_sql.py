"""DuckDB reference queries that define the expected output of each report."""

from dunwright.functions.expected_sql import VQ_BREACH_FLAG, try_cast_integer
from dunwright.plans.expected_sql import (
    BEST_EMAIL,
    BEST_PHONE,
    EXCLUSION_REASONS,
    PHONE_CANDIDATES,
    WITH_ALL_RUNS,
    WITH_DEFAULT_RUN,
)

AUDIENCE_FUNNEL = f"""
    {WITH_DEFAULT_RUN},
    stages (stage_no, stage, people) AS (
        SELECT 1, 'snapshot', count(DISTINCT person_root) FROM portfolio WHERE snapshot_day = 20260109
        UNION ALL SELECT 2, 'eligible', count(DISTINCT person_root) FROM eligible
        UNION ALL SELECT 3, 'ranked', count(*) FROM base
        UNION ALL SELECT 4, 'notified', count(*) FROM base WHERE notified = 1
        UNION ALL SELECT 5, 'under_caps', count(*) FROM base WHERE notified = 1 AND vq_breach + npc_breach = 0
        UNION ALL SELECT 6, 'audience', count(*) FROM members
        UNION ALL SELECT 7, 'treatment', count(*) FROM members WHERE treated = 1
    )
    SELECT *, lag(people) OVER (ORDER BY stage_no) - people AS lost FROM stages
"""

PERSON_OUTCOMES = f"""
    {WITH_DEFAULT_RUN}
    SELECT person_root, CASE
        WHEN treated IS NOT NULL THEN if(treated = 1, 'treatment', 'control')
        WHEN notified = 0 THEN 'not_notified'
        WHEN vq_breach + npc_breach > 0 THEN 'over_interest_cap'
        WHEN notified = 1 THEN if(person_root < 0, 'no_tax_id', 'already_sent')
        WHEN person_root IN (SELECT person_root FROM after_account_caps) THEN 'no_contact'
        WHEN person_root IN (SELECT person_root FROM eligible) THEN 'joint_holder_preferred'
        WHEN person_root IN (SELECT person_root FROM accounts JOIN open_contracts USING (account_no, product_code))
            THEN 'no_customer'
        WHEN person_root IN (SELECT person_root FROM accounts) THEN 'no_active_contract'
        ELSE 'no_eligible_account' END AS outcome
    FROM (SELECT DISTINCT person_root FROM portfolio WHERE snapshot_day = 20260109 AND person_root IS NOT NULL)
    LEFT JOIN base USING (person_root) LEFT JOIN (SELECT person_root, treated FROM members) USING (person_root)
"""

PASSED_OVER_CONTRACTS = f"""
    {WITH_DEFAULT_RUN},
    failed AS (
        SELECT person_root, account_no AS top_account_no,
            CASE WHEN notified = 0 THEN 'not_notified' WHEN vq_breach = 1 THEN 'cap'
                WHEN account_no::VARCHAR IN (SELECT document_no FROM sent_letters) THEN 'already_sent' END AS reason
        FROM base WHERE npc_breach = 0
    )
    SELECT person_root, account_no, max(book_balance) AS book_balance, top_account_no, reason
    FROM failed JOIN matches USING (person_root) ANTI JOIN sent_letters ON document_no = account_no::VARCHAR
    WHERE reason IS NOT NULL AND notified = 1 AND account_no <> top_account_no GROUP BY ALL
"""

AUDIENCE_CHANGES = f"""
    {WITH_ALL_RUNS},
    states AS (
        SELECT turn, person_root, account_no, if(treated = 1, 'treatment', 'control') AS state
        FROM members JOIN runs USING (run_id)
    )
    SELECT run_id, coalesce(was.state, 'absent') AS state_before, coalesce(now.state, 'absent') AS state_after,
        count(*) AS people, count(*) FILTER (was.account_no <> now.account_no) AS account_changed
    FROM (SELECT * REPLACE (turn + 1 AS turn) FROM states) was FULL JOIN states now USING (turn, person_root)
    JOIN runs USING (turn) WHERE turn > 1 GROUP BY ALL
"""

THRESHOLD_SENSITIVITY = f"""
    WITH tried AS (
        SELECT *, book_balance::DECIMAL(38, 4) * 100 >= min_balance * pct AS qualifies,
            1 = row_number() OVER (PARTITION BY pct, franchise, channel, account_no ORDER BY book_balance DESC)
                AS is_top
        FROM (SELECT *, unnest([50, 75, 100, 125, 150, 200]) AS pct FROM ({EXCLUSION_REASONS}))
        WHERE reason IN ('eligible', 'balance') AND account_no IS NOT NULL
    )
    SELECT pct, franchise, channel, count(DISTINCT account_no) FILTER (qualifies) AS accounts,
        count(DISTINCT person_root) FILTER (qualifies) AS people,
        coalesce(sum(book_balance) FILTER (qualifies AND is_top), 0) AS balance
    FROM tried GROUP BY ALL
"""

SNAPSHOT_DIFF = """
    WITH daily AS (
        SELECT account_no, snapshot_day, max(days_overdue) AS days, max(book_balance) AS balance,
            dense_rank() OVER (ORDER BY snapshot_day) AS turn
        FROM portfolio WHERE account_no IS NOT NULL AND snapshot_day IS NOT NULL GROUP BY account_no, snapshot_day
    )
    SELECT account_no, calendar.snapshot_day,
        CASE WHEN was.snapshot_day IS NULL THEN 'entered' WHEN now.snapshot_day IS NULL THEN 'left'
            WHEN now.days < was.days OR now.balance < was.balance THEN 'improved' END AS change_kind,
        was.days AS days_before, now.days AS days_after, was.balance AS balance_before, now.balance AS balance_after
    FROM (SELECT * REPLACE (turn + 1 AS turn) FROM daily) was FULL JOIN daily now USING (account_no, turn)
    JOIN (SELECT DISTINCT turn, snapshot_day FROM daily) calendar USING (turn)
    WHERE turn > 1 AND change_kind IS NOT NULL
"""

AGING_ROLLUP = """
    SELECT snapshot_day, ['channel', 'franchise', NULL, 'total'][grouping(franchise, channel) + 1] AS grain,
        franchise, channel, count(*) AS accounts,
        coalesce(sum(book_balance) FILTER (days_overdue < 90), 0) AS balance_early,
        coalesce(sum(book_balance) FILTER (days_overdue BETWEEN 90 AND 364), 0) AS balance_campaign,
        coalesce(sum(book_balance) FILTER (days_overdue >= 365), 0) AS balance_late,
        coalesce(sum(book_balance) FILTER (days_overdue IS NULL), 0) AS balance_unknown
    FROM (
        SELECT DISTINCT ON (account_no, snapshot_day) * FROM portfolio
        WHERE account_no IS NOT NULL AND snapshot_day IS NOT NULL
        ORDER BY book_balance DESC, days_overdue DESC, franchise, channel
    )
    GROUP BY snapshot_day, ROLLUP (franchise, channel)
"""

PERSON_EXPOSURE = """
    SELECT person_root, snapshot_day, count(*) AS accounts, sum(balance)::DECIMAL(28, 4) AS total_balance,
        first(account_no ORDER BY balance DESC, account_no) AS largest_account, max(days) AS worst_days,
        (sum(balance) - lag(sum(balance)) OVER (PARTITION BY person_root ORDER BY snapshot_day))::DECIMAL(29, 4)
            AS balance_change
    FROM (
        SELECT person_root, snapshot_day, account_no, coalesce(max(book_balance), 0) AS balance,
            max(days_overdue) AS days
        FROM portfolio WHERE person_root IS NOT NULL AND account_no IS NOT NULL AND snapshot_day IS NOT NULL
        GROUP BY ALL
    )
    GROUP BY person_root, snapshot_day
"""

TOP_DEBTORS = """
    WITH debts AS (
        SELECT franchise, channel, person_root, sum(balance)::DECIMAL(28, 4) AS debt
        FROM (
            SELECT franchise, channel, person_root, account_no, max(book_balance) AS balance FROM portfolio
            WHERE snapshot_day = 20260109 AND person_type = 'F' AND book_balance > 0
                AND person_root IS NOT NULL AND account_no IS NOT NULL
            GROUP BY ALL
        )
        GROUP BY ALL
    )
    SELECT franchise, channel, (row_number() OVER ranked)::INT AS place, person_root, debt,
        sum(debt) OVER ranked / sum(debt) OVER (PARTITION BY franchise, channel) AS cumulative_share
    FROM debts WINDOW ranked AS (PARTITION BY franchise, channel ORDER BY debt DESC, person_root) QUALIFY place <= 100
"""

AUDIT_SAMPLE = """
    SELECT *, stratum_accounts / count(*) OVER (PARTITION BY franchise, channel) AS weight
    FROM (
        SELECT *, count(*) OVER (PARTITION BY franchise, channel) AS stratum_accounts
        FROM (
            SELECT DISTINCT franchise, channel, account_no FROM portfolio
            WHERE snapshot_day = 20260109 AND account_no IS NOT NULL
        )
        QUALIFY 25 >= row_number() OVER (
            PARTITION BY franchise, channel ORDER BY md5(account_no || 'audit'), account_no
        )
    )
"""

_MONTHLY_TRANSITIONS = """
    monthly AS (
        SELECT account_no, snapshot_day, max(book_balance) AS balance,
            dense_rank() OVER (ORDER BY snapshot_day) AS turn,
            CASE WHEN max(days_overdue) < 90 THEN 'early' WHEN max(days_overdue) < 365 THEN 'campaign' ELSE 'late' END
                AS band
        FROM portfolio WHERE account_no IS NOT NULL AND days_overdue IS NOT NULL AND snapshot_day::VARCHAR LIKE '%09'
        GROUP BY account_no, snapshot_day
    ),
    moves AS (
        SELECT was.snapshot_day, was.band AS band_from, coalesce(now.band, 'out') AS band_to, was.balance
        FROM monthly was LEFT JOIN monthly now ON now.account_no = was.account_no AND now.turn = was.turn + 1
        WHERE was.turn < (SELECT max(turn) FROM monthly)
    )
"""

ROLL_RATES = f"""
    WITH {_MONTHLY_TRANSITIONS}
    SELECT snapshot_day, band_from, band_to, count(*) AS accounts, coalesce(sum(balance), 0) AS balance,
        count(*) / sum(count(*)) OVER (PARTITION BY snapshot_day, band_from) AS roll_rate
    FROM moves GROUP BY snapshot_day, band_from, band_to
"""

ARREARS_VINTAGES = """
    WITH monthly AS (
        SELECT account_no, snapshot_day, max(days_overdue) AS days, max(book_balance) AS balance
        FROM portfolio WHERE account_no IS NOT NULL AND abs(snapshot_day % 100) = 9 GROUP BY ALL
    ),
    vintages AS (
        SELECT *, count(*) OVER (PARTITION BY vintage) AS size
        FROM (SELECT account_no, min(snapshot_day) AS vintage FROM monthly GROUP BY account_no)
    )
    SELECT vintage, snapshot_day, count(*) AS accounts, count(*) FILTER (days BETWEEN 90 AND 364) AS in_campaign_range,
        coalesce(sum(balance), 0) AS balance, count(*) / size AS remaining_share
    FROM monthly JOIN vintages USING (account_no) GROUP BY vintage, size, snapshot_day
"""

ARREARS_FORECAST = f"""
    WITH RECURSIVE {_MONTHLY_TRANSITIONS},
    rates AS (
        SELECT band_from, band_to, count(*) / sum(count(*)) OVER (PARTITION BY band_from) AS rate
        FROM moves GROUP BY band_from, band_to
    ),
    chain (months_ahead, band, expected) AS (
        SELECT 0, band, count(*)::DOUBLE FROM monthly WHERE turn = (SELECT max(turn) FROM monthly) GROUP BY band
        UNION ALL
        SELECT months_ahead + 1, coalesce(band_to, band), sum(expected * coalesce(rate, 1))
        FROM chain LEFT JOIN rates ON band_from = band WHERE months_ahead < 12 GROUP BY ALL
    )
    SELECT months_ahead, band, coalesce(expected, 0) AS expected_accounts
    FROM (SELECT range::INT AS months_ahead, unnest(['early', 'campaign', 'late', 'out']) AS band FROM range(1, 13))
    LEFT JOIN chain USING (months_ahead, band)
"""

PHONE_CHOICE_AUDIT = f"""
    SELECT customer_key, used.phone AS used_phone, used.score AS used_score,
        best.phone AS top_phone, best.score AS top_score
    FROM ({BEST_PHONE}) used
    JOIN (SELECT DISTINCT ON (customer_key) * FROM ({PHONE_CANDIDATES}) ORDER BY score DESC, ref_date, phone) best
        USING (customer_key)
    WHERE used.phone <> best.phone
"""

SHARED_CONTACTS = """
    SELECT kind, contact, count(DISTINCT customer_key) AS customer_count, min(customer_key) AS least_customer,
        count(DISTINCT spelling) AS spellings
    FROM (
        SELECT 'phone' AS kind, regexp_replace(phone, '[^0-9]', '', 'g') AS contact, phone AS spelling, customer_key
        FROM phones
        UNION ALL
        SELECT 'email', lower(trim(email, ' ')), email, customer_key FROM emails
    )
    WHERE contact <> '' AND customer_key IS NOT NULL GROUP BY ALL HAVING customer_count >= 2
"""

CONTACT_COVERAGE = f"""
    SELECT billing_state, segment_code, count(*) AS customer_count, count(phone) AS with_phone,
        count(email) AS with_email, count(*) - count(coalesce(phone, email)) AS with_neither,
        1 - with_neither / customer_count AS reach
    FROM (
        SELECT DISTINCT billing_state, segment_code, customer_key FROM contracts
        WHERE snapshot_day = '20260115' AND in_litigation = 'N' AND writeoff_reason = '00' AND customer_key IS NOT NULL
    )
    LEFT JOIN ({BEST_PHONE}) USING (customer_key)
    LEFT JOIN (SELECT customer_key, min(email) AS email FROM ({BEST_EMAIL}) GROUP BY ALL) USING (customer_key)
    GROUP BY billing_state, segment_code
"""

NOTICE_FEED_OVERLAP = f"""
    WITH sent AS (
        SELECT 'bpf' AS feed, {try_cast_integer("contract_key")} AS key, notice_month FROM notices_bpf WHERE actioned = 1
        UNION
        SELECT 'ncor', {try_cast_integer("contract_key")}, notice_month FROM notices_ncor WHERE product_code <> 'codigoproduto'
    ),
    monthly AS (
        SELECT notice_month, string_agg(feed, '+' ORDER BY feed) AS feeds,
            rank() OVER (PARTITION BY key ORDER BY notice_month) AS nth
        FROM sent WHERE key IS NOT NULL AND notice_month IS NOT NULL GROUP BY key, notice_month
    )
    SELECT notice_month, count(*) FILTER (feeds = 'bpf') AS bpf_only, count(*) FILTER (feeds = 'ncor') AS ncor_only,
        count(*) FILTER (feeds = 'bpf+ncor') AS both_feeds, count(*) FILTER (nth = 1) AS first_time,
        (SELECT count(DISTINCT key) FROM sent WHERE sent.notice_month <= monthly.notice_month) AS reached
    FROM monthly GROUP BY notice_month
"""

LETTERS = f"""
    SELECT DISTINCT {try_cast_integer("document_no")} AS account_no, sent_date FROM sent_letters
    WHERE account_no IS NOT NULL AND sent_date IS NOT NULL
"""

COOLDOWN_VIOLATIONS = f"""
    WITH letters AS ({LETTERS}),
    notices AS (
        SELECT {try_cast_integer("contract_key")} AS key, try_strptime(notice_month || '20', '%Y%m%d')::DATE AS issued
        FROM notices_ncor WHERE notice_month BETWEEN 100001 AND 999912
    ),
    earlier AS (
        SELECT account_no, sent_date, issued AS previous_date, 'notice' AS previous_kind
        FROM (SELECT *, unnest([1, 10000]) * account_no::HUGEINT AS key FROM letters) JOIN notices USING (key)
        WHERE issued <= sent_date
        UNION ALL
        SELECT account_no, this.sent_date, other.sent_date, 'letter'
        FROM letters this JOIN letters other USING (account_no) WHERE other.sent_date < this.sent_date
    )
    SELECT *, (sent_date - previous_date)::INT AS gap_days
    FROM (SELECT DISTINCT ON (account_no, sent_date) * FROM earlier ORDER BY previous_date DESC, previous_kind)
    WHERE gap_days < 30
"""

_DAILY_CAP_STATUS = f"""
    SELECT account_no, load_date, max({VQ_BREACH_FLAG}) AS breach FROM cap_vq
    WHERE account_no IS NOT NULL AND load_date IS NOT NULL GROUP BY ALL
"""

CAP_STATUS_AS_OF = f"""
    SELECT account_no, snapshot_day, max(load_date) FILTER (load_date <= day) AS load_date,
        coalesce(arg_max(breach, load_date) FILTER (load_date <= day), 0) AS breach_then,
        coalesce(arg_max(breach, load_date), 0) AS breach_latest
    FROM (
        SELECT DISTINCT account_no, snapshot_day, try_strptime(snapshot_day::VARCHAR, '%Y%m%d')::DATE AS day
        FROM portfolio WHERE account_no IS NOT NULL AND snapshot_day >= 10000101 AND day IS NOT NULL
    )
    LEFT JOIN ({_DAILY_CAP_STATUS}) USING (account_no)
    GROUP BY account_no, snapshot_day
"""

CAP_STATUS_PERIODS = f"""
    WITH verdicts AS ({_DAILY_CAP_STATUS})
    SELECT account_no, min(load_date) AS first_load, max(load_date) AS last_load, breach, count(*) AS loads, ended_on
    FROM (
        SELECT *, (
            SELECT min(load_date) FROM verdicts later
            WHERE later.account_no = this.account_no AND later.load_date > this.load_date
                AND later.breach <> this.breach
        ) AS ended_on
        FROM verdicts this
    )
    GROUP BY account_no, breach, ended_on
"""

ELIGIBLE_BY_LOCATION = f"""
    {WITH_DEFAULT_RUN},
    located AS (
        SELECT DISTINCT ON (account_no) account_no, round(c.current_balance, 2) AS balance,
            billing_state, billing_city, segment_code,
            (SELECT count(*) FROM members m WHERE m.account_no = e.account_no AND treated = 1) AS treated,
            (SELECT count(*) FROM members m WHERE m.account_no = e.account_no AND treated = 0) AS control
        FROM eligible e JOIN contracts c ON account_no = {try_cast_integer("contract_no")} // 10000
            AND e.product_code = {try_cast_integer("c.product_code")} AND e.customer_key = c.customer_key
        WHERE snapshot_day = '20260115' AND in_litigation = 'N' AND writeoff_reason = '00'
        ORDER BY balance DESC, billing_state, billing_city, segment_code
    )
    SELECT MAP {{0: 'segment', 1: 'city', 3: 'state', 7: 'total'}}[grouping(billing_state, billing_city, segment_code)]
            AS grain,
        billing_state, billing_city, segment_code, count(*) AS accounts, coalesce(sum(balance), 0) AS debt,
        coalesce(sum(treated), 0)::BIGINT AS n_treatment, coalesce(sum(control), 0)::BIGINT AS n_control
    FROM located GROUP BY ROLLUP (billing_state, billing_city, segment_code)
"""

LETTER_WITHDRAWALS = f"""
    {WITH_DEFAULT_RUN},
    mailed AS (SELECT DISTINCT account_no FROM members WHERE treated = 1),
    arrears AS (SELECT account_no, snapshot_day::BIGINT AS day, block_code FROM portfolio WHERE day > 20260116),
    masters AS (
        SELECT {try_cast_integer("contract_no")} // 10000 AS account_no, {try_cast_integer("snapshot_day")} AS day, *
        FROM contracts WHERE day > 20260116
    ),
    findings (account_no, day, reason, last) AS (
        SELECT *, 'left_arrears', (SELECT max(day) FROM arrears)
        FROM (FROM mailed, (SELECT DISTINCT day FROM arrears) EXCEPT SELECT account_no, day FROM arrears)
        UNION ALL
        SELECT account_no, day, 'blocked', (SELECT max(day) FROM arrears) FROM arrears GROUP BY 1, 2
        HAVING count(*) = count_if(block_code IN ('H', 'T', 'C', 'Y'))
        UNION ALL
        SELECT account_no, day, 'litigation', (SELECT max(day) FROM masters) FROM masters GROUP BY 1, 2
        HAVING count(*) = count_if(in_litigation = 'S')
        UNION ALL
        SELECT account_no, day, 'closed', (SELECT max(day) FROM masters) FROM masters GROUP BY 1, 2
        HAVING count(*) = count_if(writeoff_reason <> '00')
    )
    SELECT account_no, reason, min(day) AS first_day, max(day) AS last_day, max(day) = max(last) AS still_holds
    FROM findings SEMI JOIN mailed USING (account_no) GROUP BY ALL
"""
