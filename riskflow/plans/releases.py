"""Working off the quarantine.

Curation keeps one landed copy per id, so a record whose kept copy fails a rule
is missing although another copy of it may be valid. A release adds the first
valid copy of each such record to the curated tables; records without one stay
in quarantine.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.operators import curate, quarantine
from riskflow.plans import runs, sql
from riskflow.session import new_run_dir
from riskflow.sources import tables
from riskflow.sources.landed import read_landed


def release(spark: SparkSession, landed: dict[str, DataFrame], warehouse: str) -> DataFrame:
    """Release valid copies into the curated tables and keep the other records in quarantine; one row per open record.

    Ids that are curated already are never added, so a second release without
    newly landed rows writes no curated row.
    """
    stamp = F.lit(runs.run_clock(spark)).cast("timestamp")
    reports, kept = [], []
    for dataset, raw in landed.items():
        key, path = curate.KEYS[dataset], f"{warehouse}/silver_{dataset}"
        doubtful = quarantine.doubtful_copies(raw, dataset).persist()
        records = quarantine.open_records(doubtful, dataset).persist()
        copies = quarantine.valid_copies(doubtful, dataset, records).persist()
        added = copies.join(tables.read_current(spark, path).select(key), key, "left_anti").select(*raw.columns)
        if not added.isEmpty():
            tables.add_rows(curate.CLEANSERS[dataset](added).select(*curate.COLUMNS[dataset]), path)
        reports.append(records.select(F.lit(dataset).alias("fuente_origen"), F.col(key).alias("registro_id"), "motivo_rechazo").join(
            copies.select(F.col(key).alias("registro_id"), "source_file", "_ingestion_date"), "registro_id", "left").select(
            "fuente_origen", "registro_id", "motivo_rechazo", "source_file", "_ingestion_date"))
        kept.append(quarantine.envelope(records.join(copies.select(key), key, "left_anti"), dataset, F.col("motivo_rechazo"), stamp, raw.columns))
    tables.replace_table(reduce(DataFrame.union, kept), f"{warehouse}/quarantine")
    tables.replace_table(reduce(DataFrame.union, reports), f"{warehouse}/quarantine_release")
    return tables.read_snapshot(spark, f"{warehouse}/quarantine_release")


def quarantine_release(spark: SparkSession, root: str) -> DataFrame:
    """Curate the landed tables, then release what can be released."""
    warehouse = new_run_dir(spark, "release-run")
    landed = {dataset: read_landed(spark, root, dataset) for dataset in runs.DATASETS}
    for dataset, raw in landed.items():
        runs.write_curated(raw, dataset, warehouse)
    return release(spark, landed, warehouse)


# --- reference SQL (DuckDB) ----------------------------------------------------------------

def _release_sql(dataset: str, key: str, raw: list[str], rules: dict[str, str]) -> str:
    table = f"landed_{dataset}"
    failed = ", ".join(f"CASE WHEN NOT coalesce({rule}, false) THEN '{name}' END" for name, rule in rules.items())
    valid = " AND ".join(f"coalesce({rule}, false)" for rule in rules.values())
    return f"""
SELECT '{dataset}' AS fuente_origen, s.{key} AS registro_id, concat_ws(', ', {failed}) AS motivo_rechazo, v.valid_file, v.valid_date
FROM ({sql.survivor_sql(table, key, raw)}) s
LEFT JOIN (SELECT {key} AS valid_id, source_file AS valid_file, _ingestion_date AS valid_date
           FROM ({sql.survivor_sql(f"(SELECT * FROM {table} WHERE {valid})", key, raw)})) v ON v.valid_id = s.{key}
WHERE s.{key} IS NOT NULL AND NOT ({valid})"""


QUARANTINE_RELEASE_SQL = "UNION ALL".join([
    _release_sql("transactions", "transaction_id", sql.TX_RAW, {
        "transaction_id_valido": "transaction_id IS NOT NULL", "user_id_valido": "user_id IS NOT NULL",
        "merchant_id_valido": "merchant_id IS NOT NULL", "monto_positivo": f"{sql.amount_sql('amount')} > 0",
        "fecha_valida": f"({sql.date_sql('transaction_date')}) IS NOT NULL"}),
    _release_sql("merchants", "merchant_id", sql.MERCHANT_RAW, {
        "merchant_id_valido": "merchant_id IS NOT NULL", "nombre_valido": "merchant_name IS NOT NULL"}),
    _release_sql("users", "user_id", sql.USER_RAW, {"user_id_valido": "user_id IS NOT NULL", "email_valido": "email IS NOT NULL"}),
])
