"""DuckDB reference queries that define the expected output of the campaign and its stages.

These queries join all matching rows first and rank afterwards. The Spark jobs reduce each table
before joining it, and must produce the same results.
"""

from dunwright.functions.expected_sql import (
    CONTRACT_KEY,
    NPC_BREACH_FLAG,
    VQ_BREACH_FLAG,
    bucket,
    try_cast_integer,
    pad_root_sql,
    number,
    with_check_digits,
)

_MINIMUM_BALANCE = """
    if(channel IS NULL, NULL, CASE franchise
        WHEN 'INTERNOS' THEN MAP {'CH0': 50000, 'CH1': 100000, 'CH2': 100000, 'CH3': 500000, 'CH4': 500000}[channel]
        WHEN 'EXTERNOS' THEN if(channel IN ('CH5', 'CH6'), 200000, 50000)
        WHEN 'FINANCEIRAS' THEN 50000
    END)
"""

PORTFOLIO_WITH_ELIGIBILITY = f"""
    SELECT *, {_MINIMUM_BALANCE} AS min_balance,
        CASE
            WHEN (person_type = 'F') IS NOT TRUE THEN 'person_type'
            WHEN (managing_area IN ('BANCO PF', 'CARTAO')) IS NOT TRUE THEN 'area'
            WHEN (days_overdue BETWEEN 90 AND 364) IS NOT TRUE THEN 'days_overdue'
            WHEN block_code IN ('H', 'T', 'C', 'Y') THEN 'blocked'
            WHEN (product IN ('CARTAO', 'COMPOSICAO')) IS NOT TRUE THEN 'product'
            WHEN min_balance IS NULL THEN 'no_rule'
            WHEN (book_balance >= min_balance) IS NOT TRUE THEN 'balance'
            ELSE 'eligible'
        END AS reason
    FROM portfolio
"""

EXCLUSION_REASONS = f"""
    SELECT person_root, account_no, franchise, channel, book_balance, min_balance, reason
    FROM ({PORTFOLIO_WITH_ELIGIBILITY}) WHERE snapshot_day = 20260109
"""

PHONE_CANDIDATES = f"""
    SELECT customer_key, phone, {try_cast_integer("p.ref_date")} AS ref_date, {number("p.score")} AS score
    FROM phones p WHERE customer_key IS NOT NULL AND phone IS NOT NULL
"""

BEST_PHONE = f"""
    SELECT DISTINCT ON (customer_key) * FROM ({PHONE_CANDIDATES}) ORDER BY ref_date, score DESC, phone
"""

LOWEST_EMAIL_RANKS = """
    SELECT customer_key, min(email_rank) AS email_rank FROM emails WHERE customer_key IS NOT NULL GROUP BY ALL
"""

BEST_EMAIL = f"""
    SELECT customer_key, email_rank, email FROM emails WHERE customer_key IS NOT NULL
    QUALIFY email_rank = min(email_rank) OVER (PARTITION BY customer_key)
    UNION ALL
    SELECT *, NULL FROM ({LOWEST_EMAIL_RANKS}) WHERE email_rank IS NULL
"""

CONTACT_BOOK = f"""
    SELECT customer_key, phone, email, coalesce(phone, email) IS NOT NULL AS contactable
    FROM (SELECT DISTINCT customer_key FROM customers WHERE snapshot_day = '20260115' AND customer_key IS NOT NULL)
    LEFT JOIN ({BEST_PHONE}) USING (customer_key)
    LEFT JOIN (SELECT customer_key, min(email) AS email FROM ({BEST_EMAIL}) GROUP BY ALL) USING (customer_key)
"""

_DEBT = """
    person_root, account_no, product_code, contract_key, customer_key, book_balance, current_balance, last_overdue_date
"""

_RANKING = """
    book_balance DESC, account_no, product_code, contract_key, customer_key, current_balance DESC,
    last_overdue_date DESC, email, bpf_name, ncor_name, vq_breach DESC
"""

# CTEs for the pipeline stages, evaluated for every run in a relation named `runs`.
_STAGES = f"""
    accounts AS (
        SELECT run_id, person_root, account_no, product_code, {CONTRACT_KEY} AS contract_key,
            round(p.book_balance, 2)::DECIMAL(18, 2) AS book_balance,
            if(product = 'CARTAO', 'CARTAO', 'RENEG') AS product_group, franchise, channel, days_overdue
        FROM runs JOIN ({PORTFOLIO_WITH_ELIGIBILITY}) p ON snapshot_day = portfolio_snapshot
        WHERE reason = 'eligible'
    ),
    open_contracts AS (
        SELECT run_id, {try_cast_integer("contract_no")} // 10000 AS account_no, {try_cast_integer("c.product_code")} AS product_code,
            customer_key, round(c.current_balance, 2)::DECIMAL(18, 2) AS current_balance, last_overdue_date
        FROM runs JOIN contracts c ON snapshot_day = master_snapshot
        WHERE in_litigation = 'N' AND writeoff_reason = '00'
    ),
    holders AS (
        SELECT DISTINCT run_id, customer_key,
            coalesce(MAP {{1: 'Correntista', 2: 'Nao Correntista', 3: 'Ex Correntista'}}[{try_cast_integer("holder_code")}],
                'Não Correntista') AS holder_type
        FROM runs JOIN customers ON snapshot_day = master_snapshot
    ),
    eligible AS (
        SELECT DISTINCT * FROM accounts
        JOIN open_contracts USING (run_id, account_no, product_code)
        JOIN holders USING (run_id, customer_key)
    ),
    bpf AS (
        SELECT run_id, {try_cast_integer("n.person_root")} AS person_root, {try_cast_integer("n.contract_key")} AS contract_key,
            debtor_name AS bpf_name, 1 AS in_bpf
        FROM runs JOIN notices_bpf n ON notice_month >= notices_since WHERE actioned = 1
    ),
    ncor AS (
        SELECT run_id, {try_cast_integer("n.contract_key")} AS contract_key, debtor_name AS ncor_name, 1 AS in_ncor
        FROM runs JOIN notices_ncor n ON notice_month <> cooldown_month WHERE product_code <> 'codigoproduto'
    ),
    matches AS (
        SELECT DISTINCT run_id, {_DEBT}, email, phone, bpf_name, ncor_name, in_bpf, in_ncor,
            coalesce(in_bpf, in_ncor, 0) AS notified
        FROM eligible
        LEFT JOIN ({BEST_PHONE}) USING (customer_key)
        LEFT JOIN ({BEST_EMAIL}) USING (customer_key)
        LEFT JOIN bpf USING (run_id, person_root, contract_key)
        LEFT JOIN ncor USING (run_id, contract_key)
    ),
    after_account_caps AS (
        SELECT matches.*, {VQ_BREACH_FLAG} AS vq_breach
        FROM matches LEFT JOIN cap_vq USING (account_no)
        QUALIFY load_date IS NULL OR 1 = row_number() OVER (
            PARTITION BY run_id, account_no, client_id ORDER BY load_date DESC, {_RANKING}, person_root)
    ),
    person_pairs AS (
        SELECT after_account_caps.*, {NPC_BREACH_FLAG} AS npc_breach, load_date, tax_id IS NOT NULL AS has_history,
            coalesce(phone, email) IS NOT NULL AS contactable,
            has_history AND 1 = row_number() OVER (
                PARTITION BY run_id, tax_id, client_id ORDER BY load_date DESC, {_RANKING}, npc_breach DESC
            ) AS is_latest
        FROM after_account_caps LEFT JOIN cap_npc ON person_root = {try_cast_integer("left(tax_id, 9)")}
        WHERE person_root IS NOT NULL
    ),
    base AS (
        SELECT DISTINCT ON (run_id, person_root) * FROM person_pairs
        WHERE is_latest OR (load_date IS NULL AND contactable)
        ORDER BY {_RANKING}, npc_breach DESC
    ),
    members AS (
        SELECT base.*, {bucket("salt")} AS bucket, (bucket BETWEEN 1 AND 2000)::INT AS treated
        FROM base JOIN runs USING (run_id)
        ANTI JOIN sent_letters ON document_no = account_no::VARCHAR
        WHERE notified = 1 AND vq_breach + npc_breach = 0 AND person_root >= 0
    )
"""

# WITH clauses that expose the stage CTEs to a query, for the default run and for all runs.
WITH_DEFAULT_RUN = f"""
    WITH runs (run_id, portfolio_snapshot, master_snapshot, cooldown_month, notices_since, salt) AS (
        VALUES (1, 20260109, '20260115', 202512, 202501, 'campaign_a')
    ), {_STAGES}
"""
WITH_ALL_RUNS = f"""
    WITH RECURSIVE runs AS (SELECT *, rank() OVER (ORDER BY run_id) AS turn FROM campaign_runs), {_STAGES}
"""

ELIGIBLE_CONTRACTS = f"""
    {WITH_DEFAULT_RUN} SELECT {_DEBT}, product_group, franchise, channel, days_overdue, holder_type FROM eligible
"""

NOTICE_MATCHES = f"{WITH_DEFAULT_RUN} SELECT * EXCLUDE (run_id) FROM matches"

LARGEST_PER_PERSON = f"""
    {WITH_DEFAULT_RUN} SELECT {_DEBT}, email, phone, bpf_name, ncor_name, notified, vq_breach, npc_breach FROM base
"""

CAMPAIGN_AUDIENCE = f"""
    {WITH_DEFAULT_RUN}
    SELECT '1-SOCIO MAJORITARIO' AS RELACIONAMENTO, coalesce(bpf_name, ncor_name) AS RAZAO_SOCIAL,
        last_overdue_date AS DTA_ATU, {with_check_digits(pad_root_sql("person_root"))} AS NUM_CPF,
        'S' AS REPRESENTANTE_LEGAL, 'S' AS AVALISTA, RAZAO_SOCIAL AS NOME_COMPLETO, NUM_CPF AS CGCCPF,
        email AS EMAIL_CLIENTE, phone AS TELEFONE_COMPLET, NUM_CPF AS NUM_CNPJ_RAIZ, account_no AS DOCUMENTO_DE_ORIGEM,
        current_balance AS VALOR_DIVIDA, '31 - 40' AS NOTIFICA, last_overdue_date AS DATA_VALOR, treated AS JA_RECEBEU,
        bucket::DOUBLE AS HDG_APROX_AVAP, 2 AS grupo_APROX_AVAP
    FROM members
"""

EXPORTED_COHORTS = f"SELECT *, if(JA_RECEBEU = 1, 'treatment', 'control') AS cohort FROM ({CAMPAIGN_AUDIENCE})"

MERGED_SENT_LETTERS = f"""
    {WITH_DEFAULT_RUN}
    SELECT document_no, min(sent_date) AS sent_date, false AS added
    FROM sent_letters WHERE document_no IS NOT NULL GROUP BY document_no
    UNION
    SELECT account_no::VARCHAR, DATE '2026-01-16', true FROM members WHERE treated = 1
"""

CAMPAIGN_BACKFILL = f"""
    {WITH_ALL_RUNS} SELECT run_id, person_root, account_no, current_balance AS debt, bucket, treated FROM members
"""

CAMPAIGN_WAVES = f"""
    {WITH_ALL_RUNS},
    mailed_before (turn, accounts, people) AS (
        SELECT 1::BIGINT, []::BIGINT[], []::BIGINT[]
        UNION ALL
        SELECT turn + 1,
            list_concat(accounts, list(account_no) FILTER (account_no IS NOT NULL)),
            list_concat(people, list(person_root) FILTER (account_no IS NOT NULL))
        FROM mailed_before JOIN runs USING (turn)
        LEFT JOIN members ON members.run_id = runs.run_id AND treated = 1 AND NOT list_contains(accounts, account_no)
        GROUP BY turn, accounts, people
    )
    SELECT run_id, person_root, account_no, current_balance AS debt, treated,
        len([person FOR person IN people IF person = person_root])::INT AS earlier_letters
    FROM members JOIN runs USING (run_id) JOIN mailed_before USING (turn)
    WHERE NOT list_contains(accounts, account_no)
"""

LATEST_CAP_BY_PERSON = f"""
    SELECT DISTINCT ON (tax_id, client_id) tax_id, client_id, {try_cast_integer("left(tax_id, 9)")} AS person_root, load_date,
        {NPC_BREACH_FLAG} AS breach, count(*) OVER (PARTITION BY tax_id, client_id) AS history_rows
    FROM cap_npc WHERE tax_id IS NOT NULL ORDER BY load_date DESC, breach DESC
"""

UNSUPPRESSED_ACCOUNTS = f"""
    SELECT account_no, round(max(book_balance), 2)::DECIMAL(18, 2) AS book_balance,
        EXISTS (FROM sent_letters WHERE {try_cast_integer("document_no")} = account_no) AS near_miss
    FROM portfolio ANTI JOIN sent_letters ON document_no = account_no::VARCHAR
    WHERE snapshot_day = 20260109 AND account_no IS NOT NULL GROUP BY account_no
"""

_DEBTORS = "(SELECT DISTINCT person_root FROM portfolio WHERE person_root IS NOT NULL)"
_TAX_ID = f"{pad_root_sql('person_root')} AS padded_root, {with_check_digits(pad_root_sql('person_root'))} AS tax_id"

COMPLETED_TAX_IDS = f"SELECT person_root, {_TAX_ID} FROM {_DEBTORS}"

COHORT_ASSIGNMENTS = f"""
    SELECT person_root, salt, {bucket("salt")}::DOUBLE AS bucket, (bucket BETWEEN 1 AND 2000)::INT AS treated
    FROM (SELECT person_root, unnest((SELECT list(DISTINCT salt) FROM campaign_runs)) AS salt FROM {_DEBTORS})
"""

# Reference queries for the individual steps.

_HOLDING = "person_root, account_no, snapshot_day"

CUSTOMER_TABLE = "SELECT customer_key, holder_code, snapshot_day FROM customers"

PORTFOLIO_SNAPSHOT = "SELECT * FROM portfolio WHERE snapshot_day = 20260109"

TARGET_POPULATION = f"""
    SELECT {_HOLDING}, managing_area, days_overdue FROM ({PORTFOLIO_WITH_ELIGIBILITY})
    WHERE reason NOT IN ('person_type', 'area', 'days_overdue')
"""

UNBLOCKED_HOLDINGS = f"""
    SELECT {_HOLDING}, block_code FROM portfolio WHERE (block_code IN ('H', 'T', 'C', 'Y')) IS NOT TRUE
"""

HOLDINGS_AT_MINIMUM = f"""
    SELECT {_HOLDING}, franchise, channel, book_balance, min_balance FROM ({PORTFOLIO_WITH_ELIGIBILITY})
    WHERE book_balance >= min_balance
"""

PRODUCT_GROUPS = f"""
    SELECT {_HOLDING}, if(product = 'CARTAO', 'CARTAO', 'RENEG') AS product_group
    FROM portfolio WHERE product IN ('CARTAO', 'COMPOSICAO')
"""

ELIGIBLE_ACCOUNTS = f"{WITH_DEFAULT_RUN} SELECT * EXCLUDE (run_id) FROM accounts"

ROUNDED_BALANCES = f"""
    SELECT {_HOLDING}, book_balance, round(book_balance, 2)::DECIMAL(18, 2) AS rounded_balance FROM portfolio
"""

NOTICE_KEYS = (
    f"SELECT {_HOLDING}, product, {CONTRACT_KEY} AS contract_key FROM portfolio"
)

CONTRACT_ACCOUNTS = f"""
    SELECT {try_cast_integer("c.contract_no")} AS contract_no, {try_cast_integer("c.contract_no")} // 10000 AS account_no,
        {try_cast_integer("c.product_code")} AS product_code, snapshot_day
    FROM contracts c
"""

ACTIVE_CONTRACTS = """
    SELECT contract_no, customer_key, current_balance, snapshot_day FROM contracts
    WHERE in_litigation = 'N' AND writeoff_reason = '00'
"""

HOLDER_TYPES = f"{WITH_DEFAULT_RUN} SELECT customer_key, holder_type FROM holders"

ACCOUNTS_WITH_CONTRACTS = f"""
    {WITH_DEFAULT_RUN}
    SELECT DISTINCT * EXCLUDE (run_id) FROM accounts JOIN open_contracts USING (run_id, account_no, product_code)
"""

CONTRACTS_WITH_CUSTOMERS = f"""
    {WITH_DEFAULT_RUN} SELECT DISTINCT * EXCLUDE (run_id) FROM open_contracts JOIN holders USING (run_id, customer_key)
"""

FEED_WITHOUT_HEADERS = (
    "SELECT * FROM notices_ncor WHERE product_code <> 'codigoproduto'"
)

FEED_OUTSIDE_COOLDOWN = "SELECT * FROM notices_ncor WHERE notice_month <> 202512"

DEDUPLICATED_FEED = "SELECT DISTINCT * FROM notices_ncor"

FEED_KEYS_AS_INTEGERS = f"SELECT contract_key, notice_month, {try_cast_integer('contract_key')} AS contract_id FROM notices_ncor"

STRICT_CONTRACT_KEYS = f"""
    SELECT {try_cast_integer("c.contract_no")} AS contract_no, {try_cast_integer("c.contract_no")} // 10000 AS account_no,
        {try_cast_integer("c.product_code")} AS product_code, customer_key
    FROM contracts c WHERE snapshot_day = '20260115' AND in_litigation = 'N' AND writeoff_reason = '00'
"""

_DEDUPLICATED_ACCOUNTS = """
    (SELECT person_root, account_no, product_code, contract_key, max(book_balance) AS book_balance
    FROM accounts GROUP BY ALL) a
"""

BPF_MATCHES = f"""
    {WITH_DEFAULT_RUN}
    SELECT DISTINCT a.*, bpf_name, in_bpf FROM {_DEDUPLICATED_ACCOUNTS} LEFT JOIN bpf USING (person_root, contract_key)
"""

NCOR_MATCHES = f"""
    {WITH_DEFAULT_RUN}
    SELECT DISTINCT a.*, ncor_name, in_ncor FROM {_DEDUPLICATED_ACCOUNTS} LEFT JOIN ncor USING (contract_key)
"""

_BOTH_FEEDS = f"""
    {_DEDUPLICATED_ACCOUNTS} LEFT JOIN bpf USING (person_root, contract_key) LEFT JOIN ncor USING (contract_key)
    GROUP BY person_root, account_no, product_code, contract_key
"""

NOTIFIED_FLAGS = f"""
    {WITH_DEFAULT_RUN}
    SELECT person_root, account_no, contract_key, max(in_bpf) AS in_bpf, max(in_ncor) AS in_ncor,
        coalesce(max(in_bpf), max(in_ncor), 0) AS notified
    FROM {_BOTH_FEEDS}
"""

PRINTED_NAMES = f"""
    {WITH_DEFAULT_RUN}
    SELECT person_root, account_no, min(bpf_name) AS bpf_name, min(ncor_name) AS ncor_name,
        coalesce(min(bpf_name), min(ncor_name)) AS debtor_name
    FROM {_BOTH_FEEDS}
"""

BREACH_FLAGS = f"SELECT *, {VQ_BREACH_FLAG} AS breach FROM cap_vq"

RANKED_LOADS = f"""
    SELECT account_no, client_id, load_date, max({VQ_BREACH_FLAG}) AS breach,
        (rank() OVER (PARTITION BY account_no, client_id ORDER BY load_date DESC))::INT AS recency
    FROM cap_vq WHERE account_no IS NOT NULL GROUP BY account_no, client_id, load_date
"""

RECOMPLETED_TAX_IDS = f"""
    SELECT *, {_TAX_ID}
    FROM (SELECT DISTINCT tax_id AS stated_id, {try_cast_integer("left(tax_id, 9)")} AS person_root FROM cap_npc)
"""

HOLDINGS_AFTER_ACCOUNT_CAPS = f"""
    {WITH_DEFAULT_RUN} SELECT person_root, account_no, max(vq_breach) AS vq_breach FROM after_account_caps GROUP BY ALL
"""

_CHOSEN_DEBT = (
    "person_root, account_no, book_balance, contactable, has_history, npc_breach"
)

PEOPLE_BEFORE_CONTACT_FILTER = f"""
    {WITH_DEFAULT_RUN}
    SELECT DISTINCT ON (person_root) {_CHOSEN_DEBT} FROM person_pairs
    ORDER BY (is_latest OR (load_date IS NULL AND contactable)) DESC, {_RANKING}, npc_breach DESC
"""

PEOPLE_AFTER_CONTACT_FILTER = f"{WITH_DEFAULT_RUN} SELECT {_CHOSEN_DEBT} FROM base"

CLEARED_PEOPLE = f"SELECT * FROM ({LARGEST_PER_PERSON}) WHERE notified = 1 AND vq_breach + npc_breach = 0"

PADDED_ROOTS = f"""
    SELECT person_root, {pad_root_sql("person_root")} AS padded_root, person_root > 999999999 AS was_cut FROM {_DEBTORS}
"""

HOLDINGS_WITH_TAX_ID = f"""
    SELECT {_HOLDING}, tax_id FROM portfolio JOIN ({COMPLETED_TAX_IDS}) USING (person_root) WHERE tax_id IS NOT NULL
"""

HASH_BUCKETS = (
    f"""SELECT person_root, {bucket("'campaign_a'")} AS bucket FROM {_DEBTORS}"""
)

TREATMENT_RECORDS = f"SELECT * FROM ({CAMPAIGN_AUDIENCE}) WHERE JA_RECEBEU = 1"

# Maps each scenario to a predicate in the stage SQL and its replacement when the rule is waived.
_WAIVERS = {
    "days": ("days_overdue BETWEEN 90 AND 364", "true"),
    "block": ("block_code IN ('H', 'T', 'C', 'Y')", "false"),
    "litigation": ("in_litigation = 'N'", "true"),
    "writeoff": ("writeoff_reason = '00'", "true"),
    "cooldown": ("notice_month <> cooldown_month", "true"),
}

AUDIENCE_UNDER_WAIVERS = " UNION ALL ".join(f"""(
    WITH b AS ({WITH_DEFAULT_RUN} FROM members), a AS ({WITH_DEFAULT_RUN.replace(*waiver)} FROM members)
    SELECT '{scenario}' AS scenario, person_root,
        if(b.treated IS NULL, 'entered', if(a.treated IS NULL, 'left', 'switched')) AS change_kind,
        b.account_no AS account_before, a.account_no AS account_after,
        b.current_balance AS debt_before, a.current_balance AS debt_after, coalesce(b.treated, a.treated) AS treated
    FROM b FULL JOIN a USING (person_root)
    WHERE a.account_no IS DISTINCT FROM b.account_no
    )""" for scenario, waiver in _WAIVERS.items())
