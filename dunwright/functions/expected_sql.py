"""DuckDB SQL fragments for the `expected_sql` modules.

Those modules define the expected result of each query under the default configuration. They favor
readability over performance and share no logic with the Spark code. The tests compare the two implementations.
"""

VQ_BREACH_FLAG = "coalesce(status <> 'Cliente nao atingira o CAP', false)::INT"
NPC_BREACH_FLAG = "coalesce(status <> 'Cliente nao vai estourar o CAP', false)::INT"
PAY_DATE = "make_timestamp(epoch_us(paid_at))::DATE"
CONTRACT_KEY = (
    "TRY_CAST(account_no::HUGEINT * if(product = 'CARTAO', 10000, 1) AS BIGINT)"
)


def try_cast_integer(expr: str) -> str:
    """Return SQL that parses a string as an integer, yielding null if it is invalid."""
    return f"if(regexp_full_match({expr}, ' *[+-]?[0-9]+ *'), TRY_CAST(trim({expr}) AS BIGINT), NULL)"


def number(expr: str) -> str:
    """Return SQL that parses a decimal string as a double, yielding null if it is invalid."""
    return f"if(regexp_full_match({expr}, ' *[+-]?[0-9]+([.][0-9]+)? *'), TRY_CAST(trim({expr}) AS DOUBLE), NULL)"


def bucket(salt: str) -> str:
    """Return SQL that computes the hash bucket of `person_root`."""
    return f"(('0x' || right(md5(person_root::VARCHAR || {salt}), 8))::BIGINT % 10000)::INT"


def pad_root_sql(root: str) -> str:
    """Return SQL that zero-pads or truncates a tax id root to nine digits."""
    return f"if({root} >= 0, left(printf('%09d', {root}), 9), NULL)"


def with_check_digits(digits: str) -> str:
    """Return SQL that appends the two check digits to a nine-digit root."""
    for length in (9, 10):
        weighted_sum = f"list_sum([({digits})[i]::INT * ({length + 2} - i) FOR i IN range(1, {length + 1})])"
        digits = f"{digits} || '00987654321'[({weighted_sum} % 11 + 1)::INT]"
    return digits


def normalize_tax_id_sql(expr: str) -> str:
    """Return SQL that normalizes a full tax id, yielding null if it is malformed."""
    stripped = f"regexp_replace({expr}, '[-. ]', '', 'g')"
    return f"if(regexp_full_match({stripped}, '[0-9]{{1,11}}'), lpad({stripped}, 11, '0'), NULL)"
