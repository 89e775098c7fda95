"""DuckDB reference queries that define the expected results of the data quality checks."""

from dunwright.functions.expected_sql import (
    CONTRACT_KEY,
    normalize_tax_id_sql,
    try_cast_integer,
    number,
    with_check_digits,
)
from dunwright.plans.expected_sql import WITH_DEFAULT_RUN

NUMERIC_TEXT_FINDINGS = " UNION ALL ".join(
    f"""(
        WITH bad AS (SELECT {column} AS value FROM {table} WHERE {column} IS NOT NULL AND {parse_expr} IS NULL)
        SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS total_rows,
            count(*) - count({column}) AS null_rows, (SELECT count(*) FROM bad) AS bad_rows,
            (SELECT value FROM bad GROUP BY value ORDER BY count(*) DESC, value LIMIT 1) AS commonest_bad
        FROM {table}
    )"""
    for table, column, parse_expr in (
        ("contracts", "contract_no", try_cast_integer("contract_no")),
        ("contracts", "product_code", try_cast_integer("product_code")),
        ("customers", "holder_code", try_cast_integer("holder_code")),
        ("phones", "ref_date", try_cast_integer("ref_date")),
        ("phones", "score", number("score")),
        ("notices_bpf", "contract_key", try_cast_integer("contract_key")),
        ("notices_bpf", "product_code", try_cast_integer("product_code")),
        ("notices_bpf", "person_root", try_cast_integer("person_root")),
        ("notices_ncor", "contract_key", try_cast_integer("contract_key")),
        ("cap_npc", "tax_id", try_cast_integer("left(tax_id, 9)")),
    )
)

SNAPSHOT_READINESS = " UNION ALL ".join(
    f"""
        SELECT run_id, '{table}' AS table_name, {pinned_col}::VARCHAR AS pinned_day, pinned_rows,
            previous::VARCHAR AS previous_day,
            (SELECT nullif(count(*), 0) FROM {table} WHERE snapshot_day = previous) AS previous_rows,
            newest::VARCHAR AS latest_day,
            CASE WHEN pinned_rows = 0 THEN 'missing' WHEN newest > {pinned_col} THEN 'stale' ELSE 'current' END AS verdict
        FROM (
            SELECT *, (SELECT count(*) FROM {table} WHERE snapshot_day = {pinned_col}) AS pinned_rows,
                (SELECT max(snapshot_day) FROM {table} WHERE snapshot_day < {pinned_col}) AS previous,
                (SELECT max(snapshot_day) FROM {table}) AS newest
            FROM campaign_runs
        )
    """
    for table, pinned_col in (
        ("portfolio", "portfolio_snapshot"),
        ("contracts", "master_snapshot"),
        ("customers", "master_snapshot"),
    )
)

TAX_ID_VALIDATION_RESULTS = f"""
    SELECT table_name, tax_id, normal_id,
        CASE WHEN normal_id IS NULL THEN 'malformed'
            WHEN normal_id = {with_check_digits("left(normal_id, 9)")} THEN 'valid' ELSE 'wrong_digits' END AS verdict,
        row_count
    FROM (
        SELECT table_name, tax_id, {normalize_tax_id_sql("tax_id")} AS normal_id, count(*) AS row_count
        FROM (
            SELECT 'notices_ncor' AS table_name, tax_id FROM notices_ncor
            UNION ALL SELECT 'cap_npc', tax_id FROM cap_npc
        )
        WHERE tax_id IS NOT NULL GROUP BY ALL
    )
"""

_PORTFOLIO = "FROM portfolio WHERE snapshot_day = 20260109"
_CONTRACTS = "FROM contracts WHERE snapshot_day = '20260115'"

JOIN_KEY_COVERAGE = " UNION ALL ".join(
    f"""(
        WITH l (k) AS (SELECT {left_sql}), r (k) AS (SELECT {right_sql})
        SELECT '{join_name}' AS link, (SELECT count(DISTINCT k) FROM l) AS left_keys,
            (SELECT count(DISTINCT k) FROM l SEMI JOIN r USING (k)) AS matched_keys,
            (SELECT count(DISTINCT k) FROM r ANTI JOIN l USING (k)) AS orphan_keys,
            (SELECT coalesce(max(n), 0) FROM (SELECT count(*) AS n FROM r SEMI JOIN l USING (k) GROUP BY k))
                AS max_fanout,
            (SELECT count(*) FROM l JOIN r USING (k)) AS joined_rows
    )"""
    for join_name, left_sql, right_sql in (
        (
            "contracts",
            f"account_no {_PORTFOLIO}",
            f"{try_cast_integer('contract_no')} // 10000 {_CONTRACTS}",
        ),
        ("cap_vq", f"account_no {_PORTFOLIO}", "account_no FROM cap_vq"),
        (
            "cap_npc",
            f"person_root {_PORTFOLIO}",
            f"{try_cast_integer('left(tax_id, 9)')} FROM cap_npc",
        ),
        (
            "customers",
            f"customer_key {_CONTRACTS}",
            "customer_key FROM customers WHERE snapshot_day = '20260115'",
        ),
        ("phones", f"customer_key {_CONTRACTS}", "customer_key FROM phones"),
        ("emails", f"customer_key {_CONTRACTS}", "customer_key FROM emails"),
    )
)

BALANCE_RECONCILIATION = f"""
    WITH booked AS (SELECT account_no, product_code, max(book_balance) AS book_balance {_PORTFOLIO} GROUP BY ALL),
    per_contract AS (
        SELECT {try_cast_integer("contract_no")} AS number, {try_cast_integer("product_code")} AS product, max(current_balance) AS balance
        {_CONTRACTS} GROUP BY ALL
    ),
    owed AS (
        SELECT number // 10000 AS account_no, product AS product_code, sum(balance) AS balance, count(*) AS contracts
        FROM per_contract GROUP BY ALL
    )
    SELECT account_no, product_code, book_balance, balance::DECIMAL(28, 4) AS current_balance,
        coalesce(contracts, 0) AS contract_count, (balance - book_balance)::DECIMAL(29, 4) AS difference,
        CASE WHEN owed.account_no IS NULL THEN 'portfolio_only' WHEN booked.account_no IS NULL THEN 'contracts_only'
            WHEN difference IS NULL THEN 'unknown' WHEN abs(difference) * 20 <= abs(book_balance) THEN 'agree'
            ELSE 'differ' END AS verdict
    FROM booked FULL JOIN owed USING (account_no, product_code)
    WHERE account_no IS NOT NULL AND product_code IS NOT NULL
"""

NOTICE_IDENTITY_MISMATCHES = f"""
    WITH held AS (
        SELECT {CONTRACT_KEY} AS key, list(DISTINCT person_root) AS roots
        FROM portfolio WHERE person_root IS NOT NULL GROUP BY ALL
    ),
    named AS (
        SELECT {try_cast_integer("contract_key")} AS key, {normalize_tax_id_sql("tax_id")}::BIGINT // 100 AS notice_root,
            count(*) AS notices
        FROM notices_ncor GROUP BY ALL
    )
    SELECT key AS contract_key, notice_root, len(roots) AS holders, list_min(roots) AS least_holder, notices
    FROM named JOIN held USING (key) WHERE NOT list_contains(roots, notice_root)
"""

MAILING_PROBLEMS = f"""
    {WITH_DEFAULT_RUN},
    records AS (
        SELECT *, regexp_extract_all(phone, '[0-9]') AS digits, lower(trim(email, ' ')) AS address FROM members
    )
""" + " UNION ALL ".join(
    f"SELECT person_root, account_no, treated, '{problem}' AS problem FROM records WHERE {condition}"
    for problem, condition in (
        ("placeholder_id", "person_root = 999999999"),
        ("id_was_cut", "person_root > 999999999"),
        ("no_name", "trim(coalesce(bpf_name, ncor_name, ''), ' ') = ''"),
        ("unusable_phone", "len(digits) NOT IN (10, 11) OR list_unique(digits) = 1"),
        ("unusable_email", "address NOT LIKE '%@%' OR address LIKE '%.invalid'"),
        (
            "no_real_contact",
            """(len(digits) IN (10, 11) AND list_unique(digits) > 1) IS NOT TRUE
                AND (address LIKE '%@%' AND address NOT LIKE '%.invalid') IS NOT TRUE""",
        ),
        ("nothing_owed", "coalesce(current_balance, 0) <= 0"),
        ("no_overdue_date", "last_overdue_date IS NULL"),
        (
            "mailed_under_padded_number",
            f"account_no IN (SELECT {try_cast_integer('document_no')} FROM sent_letters)",
        ),
    )
)

# DuckDB has no Unicode decomposition, but strip_accents gives the same result for Latin letters.
_NORMALIZED_NAME = r"trim(regexp_replace(upper(strip_accents(debtor_name)), '[ \t\r\n]+', ' ', 'g'), ' ')"

NOTICE_NAME_AGREEMENT = f"""
    SELECT key AS contract_key, bpf_name, ncor_name, levenshtein(bpf_name, ncor_name)::INT AS distance,
        1 - distance / greatest(length(bpf_name), length(ncor_name)) AS similarity
    FROM (SELECT DISTINCT {try_cast_integer("contract_key")} AS key, {_NORMALIZED_NAME} AS bpf_name FROM notices_bpf)
    JOIN (SELECT DISTINCT {try_cast_integer("contract_key")} AS key, {_NORMALIZED_NAME} AS ncor_name FROM notices_ncor) USING (key)
    WHERE bpf_name <> '' AND ncor_name <> ''
"""

STABILITY_INDEXES = " UNION ALL ".join(
    f"""(
        WITH pairs AS (
            SELECT snapshot_day AS later, lag(snapshot_day) OVER in_time AS earlier, lag(cuts) OVER in_time AS cuts
            FROM (
                SELECT snapshot_day, [ordered[(len(ordered) * k + 9) // 10] FOR k IN range(1, 10)] AS cuts
                FROM (
                    SELECT snapshot_day, list({column} ORDER BY {column}) FILTER ({column} IS NOT NULL) AS ordered
                    FROM portfolio WHERE snapshot_day IS NOT NULL GROUP BY snapshot_day
                )
            )
            WINDOW in_time AS (ORDER BY snapshot_day) QUALIFY earlier IS NOT NULL
        ),
        bins AS (
            SELECT later, {bin_expr} AS bin, count(*) FILTER (snapshot_day = later) AS new,
                count(*) FILTER (snapshot_day = earlier) AS old
            FROM pairs JOIN portfolio ON snapshot_day IN (earlier, later) GROUP BY later, bin
        ),
        shares AS (
            SELECT *, (new + 0.5) / (sum(new) OVER pair + count(*) OVER pair / 2) AS a,
                (old + 0.5) / (sum(old) OVER pair + count(*) OVER pair / 2) AS b
            FROM bins WINDOW pair AS (PARTITION BY later)
        )
        SELECT later AS snapshot_day, '{column}' AS column_name, count(*) AS bins,
            sum((a - b) * ln(a / b)) AS stability_index, coalesce(sum(new) FILTER (old = 0), 0)::BIGINT AS unseen_rows
        FROM shares GROUP BY later
    )"""
    for column, bin_expr in (
        *(
            (text_col, text_col)
            for text_col in (
                "person_type",
                "managing_area",
                "product",
                "franchise",
                "channel",
                "block_code",
            )
        ),
        *(
            (
                numeric_col,
                f"if({numeric_col} IS NULL, NULL, len([cut FOR cut IN cuts IF cut < {numeric_col}]))",
            )
            for numeric_col in ("days_overdue", "book_balance")
        ),
    )
)
