"""The nightly batch run.

1. Load: parse every CSV drop, quarantine bad lines, merge valid rows into
   the four tables (restartable, see ``ingest``).
2. Validate: key, reference, domain and length checks on the merged tables.
3. Report: every fraud, segment and business report over the merged tables.
4. Register the five report views.

Every report is written under one run folder; the result lists each written
table with its row count.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import approx, fraud, ledger, quality, reports, segments
from ledgerlens.plans import ingest as I
from ledgerlens.plans.store import write_table
from ledgerlens.plans.views import register_views
from ledgerlens.session import job_dir, state_dir
from ledgerlens.sources.tables import bank_tables, write_by_account


def merged_tables(state: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {"customers": I.current_rows(state["customers"], "customers"),
            "accounts": I.current_rows(state["accounts"], "accounts"),
            "txns": I.current_rows(state["transactions"], "transactions"),
            "loans": I.current_rows(state["loans"], "loans")}


def report_set(t: dict[str, DataFrame], flags: DataFrame) -> dict[str, DataFrame]:
    """Every report by name. ``flags`` is the combined fraud view of the transactions, see ``fraud.flagged``."""
    c, a, x, lo = t["customers"], t["accounts"], t["txns"], t["loans"]
    return {
        "primary_key_violations": quality.primary_key_violations(t),
        "foreign_key_violations": quality.foreign_key_violations(t),
        "domain_violations": quality.domain_violations(t),
        "size_violations": quality.size_violations(t),
        "fraud_flags": flags.drop("loaded_at"),
        "latest_fraud_flags": fraud.latest_fraud_flags(x, flags=flags),
        "amount_outliers": fraud.amount_outliers(x, sort=False),
        "odd_hour_purchases": fraud.odd_hour_purchases(x, sort=False),
        "rapid_fire_debits": fraud.rapid_fire_debits(x, sort=False),
        "burst_clusters": fraud.burst_clusters(x),
        "fraud_flag_monthly_summary": fraud.fraud_flag_monthly_summary(x, flags),
        "fraud_flags_by_segment": fraud.fraud_flags_by_segment(x, a, c, flags),
        "running_balance": ledger.running_balance(x),
        "credit_limit_breaches": ledger.credit_limit_breaches(a, x),
        "daily_account_balances": ledger.daily_account_balances(x),
        "monthly_spend_change": ledger.monthly_spend_change(x, a, sort=False),
        "regional_spend_rank": ledger.regional_spend_rank(c, a, x, sort=False),
        "income_tiers": segments.income_tiers(c),
        "segment_activity": segments.segment_activity(c, a, x, sort=False),
        "frequency_recency": segments.frequency_recency(a, x, sort=False),
        "recency_segment_moves": segments.recency_segment_moves(a, x),
        "customer_segments": segments.customer_segments(c, a, x),
        "customer_profile": segments.customer_profile(c, a, x, lo),
        "loan_default_rates": reports.loan_default_rates(lo, c, sort=False),
        "credit_utilization": reports.credit_utilization(a, x, sort=False),
        "credit_risk_by_segment": reports.credit_risk_by_segment(a, x, c),
        "monthly_cash_flow": reports.monthly_cash_flow(x, sort=False),
        "regional_cash_flow": reports.regional_cash_flow(x, a, c, sort=False),
        "regional_net_cash_flow": reports.regional_net_cash_flow(x, a, c),
        "monthly_category_spend": reports.monthly_category_spend(x),
        "txn_type_mix_by_month": reports.txn_type_mix_by_month(x),
        "loan_portfolio_by_status": reports.loan_portfolio_by_status(lo),
        "account_balances": reports.account_balances(x),
        "approx_active_customers_by_month": approx.approx_active_customers_by_month(x, a),
        "approx_debit_amount_percentiles": approx.approx_debit_amount_percentiles(x),
        "approx_heavy_accounts": approx.approx_heavy_accounts(x),
        "approx_spend_quantiles_by_segment": approx.approx_spend_quantiles_by_segment(c, a, x),
    }


def nightly_bank_reports(spark: SparkSession, tables: dict[str, DataFrame], csv_drops: DataFrame,
                         out: str, load: str | None = None) -> DataFrame:
    """Reports go to the new folder ``out``. ``load`` is where the merged tables are kept from night to
    night, so that only new drop files are read; without it they start afresh under ``out``."""
    state = I.ingest(spark, load or f"{out}/load", tables, csv_drops, ("customers", "accounts", "transactions", "loans"))
    merged = merged_tables(state)
    # Most reports add up an account's rows. Where these lie together, little is left to send between tasks.
    merged["txns"] = write_by_account(merged["txns"], f"{out}/txns")
    flags = write_table(spark, fraud.flagged(merged["txns"]), "flagged", f"{out}/flagged")
    written = {}
    for name, df in report_set(merged, flags).items():
        path = f"{out}/reports/{name}"
        df.write.mode("error").parquet(path)
        written[name] = spark.read.parquet(path)
    register_views(merged)
    counts = [df.agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("report_name"), F.lit(f"{out}/reports/{name}").alias("path"), "row_count")
              for name, df in written.items()]
    return reduce(DataFrame.unionByName, counts)


def nightly_bank_reports_job(spark: SparkSession, base: str) -> DataFrame:
    t = bank_tables(spark, base)
    tables = {"customers": t.customers, "accounts": t.accounts, "txns": t.txns, "loans": t.loans}
    return nightly_bank_reports(spark, tables, t.csv_drops, job_dir(spark, "nightly_bank_reports"),
                                state_dir(spark, "nightly_bank_reports", base))
