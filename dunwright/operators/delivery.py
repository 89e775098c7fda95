"""Convert the selected audience to the mailing vendor's record format."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunwright.config import DEFAULT, CampaignConfig
from dunwright.functions.cohorts import hash_bucket, treated_flag
from dunwright.functions.tax_ids import complete_tax_id, pad_root

# The mailing vendor's record layout: 18 fields in order, each mapped to its source column or literal.
VENDOR_LAYOUT = {
    "RELACIONAMENTO": "'1-SOCIO MAJORITARIO'",
    "RAZAO_SOCIAL": "debtor_name",
    "DTA_ATU": "last_overdue_date",
    "NUM_CPF": "tax_id",
    "REPRESENTANTE_LEGAL": "'S'",
    "AVALISTA": "'S'",
    "NOME_COMPLETO": "debtor_name",
    "CGCCPF": "tax_id",
    "EMAIL_CLIENTE": "email",
    "TELEFONE_COMPLET": "phone",
    "NUM_CNPJ_RAIZ": "tax_id",
    "DOCUMENTO_DE_ORIGEM": "account_no",
    "VALOR_DIVIDA": "current_balance",
    "NOTIFICA": "notice_band",
    "DATA_VALOR": "last_overdue_date",
    "JA_RECEBEU": "treated",
    "HDG_APROX_AVAP": "double(bucket)",
    "grupo_APROX_AVAP": "vendor_group",
}


def debtors(portfolio: DataFrame) -> DataFrame:
    """Return the distinct non-null `person_root` values in the portfolio."""
    return portfolio.filter("person_root IS NOT NULL").select("person_root").distinct()


def has_tax_id() -> Column:
    """Check whether a full tax ID can be derived from `person_root`."""
    return F.col("person_root") >= 0


def with_tax_id(people: DataFrame) -> DataFrame:
    """Add `padded_root` and the eleven-digit `tax_id`."""
    padded = people.withColumn("padded_root", pad_root(F.col("person_root")))
    return padded.withColumn("tax_id", complete_tax_id(F.col("padded_root")))


def with_debtor_name(people: DataFrame) -> DataFrame:
    """Add `debtor_name`, using the BPF name (even if empty) and falling back to the NCOR name on null."""
    return people.withColumn("debtor_name", F.coalesce("bpf_name", "ncor_name"))


def with_cohort(
    people: DataFrame, salt: Column, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Add each person's hash `bucket` and `treated` flag."""
    bucketed = people.withColumn("bucket", hash_bucket(F.col("person_root"), salt))
    return bucketed.withColumn("treated", treated_flag(F.col("bucket"), config))


def assign_cohorts(
    people: DataFrame, salts: Sequence[str], config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Assign each person a `bucket` and `treated` flag per salt. Expects a small number of salts."""
    salted = people.withColumn(
        "salt", F.explode(F.array(*map(F.lit, salts)).cast("array<string>"))
    )
    return with_cohort(salted, F.col("salt"), config)


def format_vendor_records(
    members: DataFrame, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Format audience members as vendor records. Cohorts must already be assigned."""
    literal_columns = {
        "notice_band": F.lit(config.notice_band),
        "vendor_group": F.lit(config.vendor_group),
    }
    enriched = with_tax_id(with_debtor_name(members)).withColumns(literal_columns)
    return enriched.selectExpr(
        *(f"{expression} AS {field}" for field, expression in VENDOR_LAYOUT.items())
    )
