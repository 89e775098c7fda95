"""DuckDB reference queries for the expected output of the load jobs."""

from dunwright.functions.expected_sql import try_cast_integer, number

ACTIONED_NOTICES = f"""
    SELECT typed[1] AS contract_key, typed[2] AS product_code, typed[3] AS person_root, debtor_name, notice_month,
        list_count(typed) < list_count(texts) AS malformed
    FROM (
        SELECT *, [{try_cast_integer("text")} FOR text IN texts] AS typed
        FROM (SELECT *, [contract_key, product_code, person_root] AS texts FROM notices_bpf)
    )
    WHERE actioned = 1 AND notice_month >= 202501
"""

PORTFOLIO_CONTROL_TOTALS = """
    WITH judged AS (
        SELECT *, snapshot_day IS NULL OR account_no IS NULL OR person_root IS NULL AS rejected,
            row_number() OVER (PARTITION BY p) > 1 AS repeated
        FROM portfolio p
    )
    SELECT snapshot_day, count(*) AS rows_read, count(*) FILTER (repeated) AS rows_repeated,
        count(*) FILTER (rejected AND NOT repeated) AS rows_rejected,
        count(*) FILTER (NOT rejected AND NOT repeated) AS rows_loaded,
        coalesce(sum(book_balance) FILTER (NOT rejected AND NOT repeated), 0) AS balance_loaded
    FROM judged GROUP BY snapshot_day
"""

CONTRACT_VERSIONS = f"""
    WITH states AS (
        SELECT DISTINCT ON (number, snapshot_day) {try_cast_integer("contract_no")} AS number, snapshot_day,
            customer_key, in_litigation, writeoff_reason
        FROM contracts WHERE number IS NOT NULL AND snapshot_day IS NOT NULL
        ORDER BY customer_key, in_litigation, writeoff_reason
    ),
    changes AS (
        SELECT * FROM states
        QUALIFY [customer_key, in_litigation, writeoff_reason] IS DISTINCT FROM
            lag([customer_key, in_litigation, writeoff_reason]) OVER (PARTITION BY number ORDER BY snapshot_day)
    )
    SELECT number AS contract_no, (row_number() OVER in_time)::INT AS version_no, customer_key, in_litigation,
        writeoff_reason, snapshot_day AS valid_from, lead(snapshot_day) OVER in_time AS valid_to
    FROM changes WINDOW in_time AS (PARTITION BY number ORDER BY snapshot_day)
"""

DELIVERY_VERDICTS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, delivery, count(*) AS rows_read, count(*) FILTER (is_bad) AS bad_rows,
        if(bad_rows = 0, 'loaded', 'refused') AS verdict, if(bad_rows = 0, rows_read, 0) AS rows_loaded,
        if(bad_rows = 0, coalesce(sum(list_sum(typed)), 0), 0)::DECIMAL(38, 0) AS checksum
    FROM (
        SELECT {delivery_expr} AS delivery, [{try_cast_integer("text")} FOR text IN [{columns}]] AS typed,
            list_count(typed) < list_count([{columns}]) OR {extra_reject_condition} AS is_bad
        FROM {table} WHERE {row_filter}
    )
    GROUP BY delivery
    """
    for table, delivery_expr, row_filter, columns, extra_reject_condition in (
        ("contracts", "snapshot_day", "true", "contract_no, product_code", "false"),
        ("customers", "snapshot_day", "true", "holder_code", "false"),
        (
            "notices_bpf",
            "notice_month::VARCHAR",
            "actioned = 1 AND notice_month >= 202501",
            "contract_key, product_code, person_root",
            "false",
        ),
        (
            "phones",
            "'all'",
            "phone IS NOT NULL",
            "ref_date",
            f"(score IS NOT NULL AND {number('score')} IS NULL)",
        ),
    )
)
