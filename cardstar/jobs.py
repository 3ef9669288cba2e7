"""Runnable jobs over a data root.

A root holds the landing tables (``statement_files``, ``statement_lines``)
and a stored warehouse (``dim_*``, ``fato_transacao``), one Parquet table
each, as ``<root>/<name>.parquet`` or ``<root>/<name>/``.  Every job takes
``(spark, root)`` and returns a DataFrame; only the loads write.
"""

from __future__ import annotations

import os
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from cardstar.operators import (
    activity,
    analytics,
    cleaning,
    extras,
    foreign_tax,
    formats,
    graph,
    inference,
    installments,
    quality,
    reports,
    sharing,
    sketches,
    star,
    statements,
)
from cardstar.plans import full_load as full_load_plan
from cardstar.plans import incremental, repair, totals_refresh
from cardstar.plans import report_pack as packs
from cardstar.schema import LINES_SCHEMA, MANIFEST_SCHEMA, RAW_COLUMNS
from cardstar.session import shared_scratch
from cardstar.sources import landing, store, versions
from cardstar.streaming import deliveries as stream
from cardstar.streaming import missing
from cardstar.sources.warehouse import Warehouse, read_table, read_warehouse
from cardstar.sources.versions import table_path


def statement_tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    files = spark.read.schema(MANIFEST_SCHEMA).parquet(table_path(spark, root, "statement_files"))
    lines = spark.read.schema(LINES_SCHEMA).parquet(table_path(spark, root, "statement_lines"))
    return files, lines


def current_lines(spark: SparkSession, root: str) -> DataFrame:
    files, lines = statement_tables(spark, root)
    return landing.current_lines(files, lines)


def stored_warehouse(spark: SparkSession, root: str) -> Warehouse:
    return read_warehouse(spark, root)


def staging(spark: SparkSession, root: str, keep: list[str] | None = None) -> DataFrame:
    return cleaning.staging(current_lines(spark, root), keep=keep)


# Landing zone and cleaning -------------------------------------------------


def statement_csv_scan(spark: SparkSession, root: str) -> DataFrame:
    """Current lines of every landed statement, raw, tagged with their file."""
    files, lines = statement_tables(spark, root)
    return landing.statement_scan(files, lines)


def source_file_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Each current line with the base name of its source file."""
    scan = statement_csv_scan(spark, root)
    return scan.select("id_entrega", "linha", landing.base_name(scan["caminho"]).alias("arquivo_origem"))


def header_layout_check(spark: SparkSession, root: str) -> DataFrame:
    """Header layout and missing standard columns of every delivery."""
    files, _ = statement_tables(spark, root)
    return landing.header_layouts(files)


def null_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Current lines with missing-value markers turned into NULL."""
    scan = current_lines(spark, root)
    return cleaning.with_null_tokens(scan).select(*cleaning.KEY, *RAW_COLUMNS)


def trim_text(spark: SparkSession, root: str) -> DataFrame:
    """Current lines after null tokens, with outer white space removed."""
    scan = current_lines(spark, root)
    return cleaning.with_trimmed_text(scan).select(*cleaning.KEY, *RAW_COLUMNS)


def _clean_columns(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    return cleaning.clean_lines(current_lines(spark, root)).select(*cleaning.KEY, *columns)


def parse_purchase_date(spark: SparkSession, root: str) -> DataFrame:
    """Day-first purchase date of every current line; invalid text gives NULL."""
    return _clean_columns(spark, root, "data_compra")


def reject_invalid_dates(spark: SparkSession, root: str) -> DataFrame:
    """Current lines without a valid purchase date, with the date text as stored; the load skips them."""
    return cleaning.rejected_lines(current_lines(spark, root))


def calendar_parts(spark: SparkSession, root: str) -> DataFrame:
    """Day, month, quarter, year and weekday of each distinct valid purchase date."""
    dates = cleaning.distinct_dates(current_lines(spark, root))
    return star.with_calendar(dates).select("data_compra", "dia", "mes", "trimestre", "ano", "dia_semana")


def calendar_names(spark: SparkSession, root: str) -> DataFrame:
    """Portuguese weekday and month names of each distinct valid purchase date."""
    dates = cleaning.distinct_dates(current_lines(spark, root))
    return star.with_calendar(dates).select("data_compra", "nome_dia", "nome_mes")


def clean_holder(spark: SparkSession, root: str) -> DataFrame:
    """Holder name of every current line, defaulted when missing and trimmed."""
    return _clean_columns(spark, root, "nome_titular")


def clean_card(spark: SparkSession, root: str) -> DataFrame:
    """Card suffix of every current line, defaulted when missing and trimmed, never padded."""
    return _clean_columns(spark, root, "final_cartao")


def clean_category(spark: SparkSession, root: str) -> DataFrame:
    """Category of every current line; missing, empty or '-' becomes the default category."""
    return _clean_columns(spark, root, "nome_categoria")


def clean_merchant(spark: SparkSession, root: str) -> DataFrame:
    """Merchant of every current line, trimmed and unquoted; missing, empty or '-' becomes the default."""
    return _clean_columns(spark, root, "nome_estabelecimento")


def parse_amounts(spark: SparkSession, root: str) -> DataFrame:
    """BRL amount, USD amount and rate of every current line as exact decimals."""
    return _clean_columns(spark, root, "valor_brl", "valor_usd", "cotacao")


def default_installment(spark: SparkSession, root: str) -> DataFrame:
    """Instalment text of every current line; a missing value reads as a single payment."""
    return _clean_columns(spark, root, "parcela_texto")


def parse_installment(spark: SparkSession, root: str) -> DataFrame:
    """Instalment number and plan length of every current line."""
    return _clean_columns(spark, root, "num_parcela", "total_parcelas")


def clean_statements(spark: SparkSession, root: str) -> DataFrame:
    """Staging table: current lines with a valid purchase date, cleaned and typed."""
    return staging(spark, root)


def line_quality_flags(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine list: current lines with an invalid or defaulted field, and why."""
    return cleaning.line_flags(current_lines(spark, root))


# Star schema of a new load --------------------------------------------------


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """Date dimension of a new load: observed purchase dates with dense ids and calendar attributes."""
    return star.dim_date(staging(spark, root))


def dim_card(spark: SparkSession, root: str) -> DataFrame:
    """Card dimension of a new load: distinct holder name and suffix pairs with dense ids."""
    return star.dim_card(staging(spark, root))


def dim_category(spark: SparkSession, root: str) -> DataFrame:
    """Category dimension of a new load: distinct category names with dense ids."""
    return star.dim_category(staging(spark, root))


def dim_merchant(spark: SparkSession, root: str) -> DataFrame:
    """Merchant dimension of a new load: distinct merchant names with dense ids."""
    return star.dim_merchant(staging(spark, root))


def resolve_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Staging rows looked up in the stored dimensions; misses give NULL ids."""
    return star.resolve_foreign_keys(staging(spark, root), stored_warehouse(spark, root))


def unresolved_key_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many staging rows miss each stored dimension, and any of them."""
    return star.unresolved_key_counts(resolve_foreign_keys(spark, root))


def drop_unresolved(spark: SparkSession, root: str) -> DataFrame:
    """Staging rows whose four keys all resolve in the stored dimensions."""
    return star.drop_unresolved(resolve_foreign_keys(spark, root))


def fact_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Fact of a full load built from the current deliveries, ids in file and line order.

    The cleaned lines are materialized once and feed the four dimensions and the fact.
    """
    files, lines = statement_tables(spark, root)
    cleaned = full_load_plan.cleaned_lines(files, lines)
    staged = cleaned.where(cleaned["data_compra"].isNotNull())
    return full_load_plan.build_warehouse(staged).fato_transacao


def warehouse_full_load(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Reload the warehouse from the current deliveries and return the new fact.

    Publishes the five tables as a new version of the warehouse under
    ``output_root``, by default a new folder under the session's shared
    checkpoint folder.
    """
    files, lines = statement_tables(spark, root)
    output_root = output_root or shared_scratch(spark, "warehouse")
    full_load_plan.full_load(files, lines, output_root)
    return read_table(spark, output_root, "fato_transacao")


def statement_folder_load(spark: SparkSession, folder: str, output_root: str | None = None) -> DataFrame:
    """Load the statement CSV files below ``folder`` into a warehouse and return the report of the load.

    Writes as ``warehouse_full_load`` does.
    """
    output_root = output_root or shared_scratch(spark, "warehouse")
    return full_load_plan.load_report(full_load_plan.folder_load(spark, folder, output_root))


# Default cutoff of the incremental merge: every landed delivery counts as new.
DEFAULT_SINCE = "1970-01-01 00:00:00"


def warehouse_incremental_merge(spark: SparkSession, root: str, since: str = DEFAULT_SINCE, output_root: str | None = None) -> DataFrame:
    """Merge the deliveries received after ``since`` and return the appended fact rows.

    They become part of a new version of the warehouse under ``output_root``, by
    default a new folder under the shared checkpoint folder.  Pass a warehouse's
    own folder as both roots to append in place.
    """
    files, lines = statement_tables(spark, root)
    output_root = output_root or shared_scratch(spark, "merge")
    return incremental.merge_into(spark, files, lines, root, since, output_root).fato_transacao


def warehouse_versions(spark: SparkSession, root: str, output_root: str | None = None, return_to: int | None = None) -> DataFrame:
    """Publish a full load beside the stored warehouse and compare the versions.

    Version 1 is the warehouse at ``root``, version 2 the load.  ``return_to``
    makes one of them current afterwards.  The versions are kept under
    ``output_root``, by default a new folder under the shared checkpoint folder.
    """
    output_root = output_root or shared_scratch(spark, "versions")
    if output_root != root and versions.read_version(spark, output_root) is None:
        versions.publish(spark, output_root, versions.begin(spark, output_root), versions.stored_tables(spark, root))
    full_load_plan.full_load(*statement_tables(spark, root), output_root)
    if return_to:
        versions.make_current(spark, output_root, return_to)
    return quality.version_totals(spark, output_root)


def warehouse_repair(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Merge dimension rows stored twice, repoint the fact, and put orphaned fact rows in quarantine; returns the repaired fact.

    The repaired warehouse is a new version under ``output_root``, by default a
    new folder under the shared checkpoint folder.
    """
    output_root = output_root or shared_scratch(spark, "repair")
    repair.repair_warehouse(spark, root, None if output_root == root else output_root)
    return read_table(spark, output_root, "fato_transacao")


# Checks of the stored warehouse ---------------------------------------------


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows stored in each of the five warehouse tables."""
    return quality.table_row_counts(stored_warehouse(spark, root))


def control_totals(spark: SparkSession, root: str) -> DataFrame:
    """Net, debit and credit sums and the row count of the stored fact."""
    return quality.control_totals(read_table(spark, root, "fato_transacao"))


def rows_per_file(spark: SparkSession, root: str) -> DataFrame:
    """Stored fact rows per source file name."""
    return quality.rows_per_file(read_table(spark, root, "fato_transacao"))


def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    """Surrogate and natural key values stored more than once."""
    return quality.check_unique_keys(stored_warehouse(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Stored fact rows whose dimension ids have no dimension row."""
    return quality.check_foreign_keys(stored_warehouse(spark, root))


def check_column_rules(spark: SparkSession, root: str) -> DataFrame:
    """NOT NULL and length violations per column of the stored tables."""
    return quality.check_column_rules(stored_warehouse(spark, root))


def report_control_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Whether card, holder-month and monthly report totals add up to the control totals."""
    return quality.report_control_reconciliation(stored_warehouse(spark, root))


# Reports over the stored warehouse ------------------------------------------


def spend_by_card(spark: SparkSession, root: str) -> DataFrame:
    """Net, debit and credit totals and mean per card."""
    return reports.spend_by_card(stored_warehouse(spark, root))


def holder_monthly_spend(spark: SparkSession, root: str) -> DataFrame:
    """Net spend per holder name and purchase month."""
    return reports.holder_monthly_spend(stored_warehouse(spark, root))


def top_categories(spark: SparkSession, root: str) -> DataFrame:
    """The ten categories with the largest debit totals."""
    return reports.top_categories(stored_warehouse(spark, root))


def monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Net, debit and credit totals per purchase month."""
    return reports.monthly_trend(stored_warehouse(spark, root))


def holder_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Debit statistics per holder name, with the number of cards that have debits."""
    return reports.holder_comparison(stored_warehouse(spark, root))


def top_merchants(spark: SparkSession, root: str) -> DataFrame:
    """The fifteen merchants with the largest debit totals."""
    return reports.top_merchants(stored_warehouse(spark, root))


def payment_type_split(spark: SparkSession, root: str) -> DataFrame:
    """Debits split into single payments, instalment plans and unidentified."""
    return reports.payment_type_split(stored_warehouse(spark, root))


def installment_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Debit counts and totals per plan length and instalment text."""
    return reports.installment_distribution(stored_warehouse(spark, root))


def weekday_activity(spark: SparkSession, root: str) -> DataFrame:
    """Debit activity per weekday, busiest first."""
    return reports.weekday_activity(stored_warehouse(spark, root))


def refunds_by_holder(spark: SparkSession, root: str) -> DataFrame:
    """Credits per holder name, bill payments included."""
    return reports.refunds_by_holder(stored_warehouse(spark, root))


def refunds_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Credits per category, bill payments included."""
    return reports.refunds_by_category(stored_warehouse(spark, root))


def foreign_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Every foreign-currency transaction with holder, month and merchant."""
    return reports.foreign_transactions(stored_warehouse(spark, root))


def category_rank_by_holder(spark: SparkSession, root: str) -> DataFrame:
    """Each holder's categories ranked by debit total; ties share a rank."""
    return reports.category_rank_by_holder(stored_warehouse(spark, root))


def quarterly_category_spend(spark: SparkSession, root: str) -> DataFrame:
    """Debit totals per year, quarter and category."""
    return reports.quarterly_category_spend(stored_warehouse(spark, root))


def report_pack(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """All reports of one version of the warehouse, written as tables and returned as one table of figures."""
    return packs.report_pack(stored_warehouse(spark, root), folder or shared_scratch(spark, "reports"))


def report_totals_refresh(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Monthly, holder and category totals brought up to date with the deliveries that have arrived since the last run.

    The totals are stored in ``folder``, by default a new one under the shared
    checkpoint folder; pass the same folder again to continue from them.
    """
    files, lines = statement_tables(spark, root)
    return totals_refresh.refresh_totals(spark, files, lines, lambda: stored_warehouse(spark, root), folder or shared_scratch(spark, "totals"))


def warehouse_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-row summary of the warehouse: counts, totals, mean debit and date range."""
    return reports.warehouse_summary(stored_warehouse(spark, root))


# Further analyses of the stored warehouse ------------------------------------


def statement_month_totals(spark: SparkSession, root: str) -> DataFrame:
    """Totals per statement month, taken from the source file name."""
    return analytics.statement_month_totals(read_table(spark, root, "fato_transacao"))


def merchant_category_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Merchants that appear under more than one category."""
    return analytics.merchant_category_conflicts(stored_warehouse(spark, root))


def card_rolling_spend(spark: SparkSession, root: str) -> DataFrame:
    """Per card and month: the month's debits and the three-month total."""
    return analytics.card_rolling_spend(stored_warehouse(spark, root))


def category_month_over_month(spark: SparkSession, root: str) -> DataFrame:
    """Debits per category and month beside the previous month's."""
    return analytics.category_month_over_month(stored_warehouse(spark, root))


def top_merchants_per_holder(spark: SparkSession, root: str) -> DataFrame:
    """Each holder's five merchants with the largest debit totals."""
    return analytics.top_merchants_per_holder(stored_warehouse(spark, root))


def category_monthly_share(spark: SparkSession, root: str) -> DataFrame:
    """Each category's share of the month's debits."""
    return analytics.category_monthly_share(stored_warehouse(spark, root))


def foreign_spend_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Foreign-currency spending per holder and purchase month."""
    return analytics.foreign_spend_monthly(stored_warehouse(spark, root))


def monthly_fx_rates(spark: SparkSession, root: str) -> DataFrame:
    """Exchange-rate range and exact mean per purchase month."""
    return analytics.monthly_fx_rates(stored_warehouse(spark, root))


def fx_amount_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Foreign rows whose BRL amount is more than five centavos off USD times the rate."""
    return analytics.fx_amount_mismatch(read_table(spark, root, "fato_transacao"))


def installment_plan_progress(spark: SparkSession, root: str) -> DataFrame:
    """Instalments seen per plan and the balance still to be billed."""
    return analytics.installment_plan_progress(read_table(spark, root, "fato_transacao"))


def recurring_charges(spark: SparkSession, root: str) -> DataFrame:
    """Likely subscriptions: the same charge in three or more consecutive months."""
    return analytics.recurring_charges(stored_warehouse(spark, root))


def subscription_price_changes(spark: SparkSession, root: str) -> DataFrame:
    """Subscriptions whose monthly price changed, with both prices and the first month of the new one."""
    international = spark.read.parquet(table_path(spark, root, "fato_internacional"))
    return analytics.subscription_price_changes(replace(stored_warehouse(spark, root), fato_transacao=international))


def refund_purchase_match(spark: SparkSession, root: str) -> DataFrame:
    """For each credit, the earlier debits on the same card and merchant with its amount."""
    return analytics.refund_purchase_match(stored_warehouse(spark, root))


def new_merchants_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Merchants first seen in each month, beside the merchants active then."""
    return analytics.new_merchants_by_month(stored_warehouse(spark, root))


def card_activity_span(spark: SparkSession, root: str) -> DataFrame:
    """Per card: first and last purchase, statements and transactions."""
    return analytics.card_activity_span(stored_warehouse(spark, root))


def approx_merchant_counts(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct merchants and cards per purchase month."""
    return sketches.approx_merchant_counts(stored_warehouse(spark, root))


def active_cards_by_range(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Approximate active and returning cards for every range of purchase months.

    Stores monthly summaries of the fact in ``folder``, by default a new one under
    the shared checkpoint folder, and answers from these.
    """
    folder = folder or shared_scratch(spark, "activity")
    warehouse = stored_warehouse(spark, root)
    activity.store_month_summaries(warehouse.fato_transacao, warehouse.dim_data, folder)
    return activity.active_cards_by_range(spark, folder)


def category_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of debits per category."""
    return sketches.category_amount_quantiles(stored_warehouse(spark, root))


def frequent_merchants_sketch(spark: SparkSession, root: str) -> DataFrame:
    """Merchants holding at least 1% of debit rows, with their counts."""
    return sketches.frequent_merchants_sketch(stored_warehouse(spark, root))


# Analyses of the statement lines ---------------------------------------------


def _cleaned_staging(spark: SparkSession, root: str) -> DataFrame:
    files, lines = statement_tables(spark, root)
    return statements.cleaned_staging(files, lines)


def statement_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per current statement: lines read, rejected and loaded, and loaded totals."""
    files, lines = statement_tables(spark, root)
    return statements.statement_totals(statements.cleaned_current_lines(files, lines))


def installment_commitments(spark: SparkSession, root: str) -> DataFrame:
    """Instalments still to be billed: per account and coming month, how many and how much."""
    files, _ = statement_tables(spark, root)
    return installments.installment_commitments(files, _cleaned_staging(spark, root))


def installment_chains(spark: SparkSession, root: str) -> DataFrame:
    """Each instalment line with its plan, the instalment before it and how many were skipped."""
    return installments.installment_chains(_cleaned_staging(spark, root))


def field_formats(spark: SparkSession, root: str) -> DataFrame:
    """Text formats of each raw statement field, with an example, to find those that the cleaning rules don't know."""
    return formats.field_formats(current_lines(spark, root))


def anonymized_statements(spark: SparkSession, root: str, key: str = "chave-de-teste") -> DataFrame:
    """Cleaned statement lines with holders and cards under pseudonyms; use a secret ``key`` of your own."""
    return sharing.anonymized_statements(staging(spark, root), key)


def statement_balance(spark: SparkSession, root: str) -> DataFrame:
    """Per current statement: purchases, refunds, bill payments and the amount due."""
    return statements.statement_balance(_cleaned_staging(spark, root))


def redelivery_changes(spark: SparkSession, root: str) -> DataFrame:
    """Lines removed and added between consecutive deliveries of a path."""
    files, lines = statement_tables(spark, root)
    return statements.redelivery_changes(files, lines)


def identical_line_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of identical cleaned lines within one statement file."""
    files, lines = statement_tables(spark, root)
    return statements.identical_line_groups(files, statements.cleaned_staging(files, lines))


def cross_statement_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Purchases of one account repeated across its statement files."""
    return statements.cross_statement_repeats(_cleaned_staging(spark, root))


def late_line_report(spark: SparkSession, root: str) -> DataFrame:
    """Lines dated more than 400 days before their statement."""
    return statements.late_line_report(_cleaned_staging(spark, root))


def statement_line_sample(spark: SparkSession, root: str) -> DataFrame:
    """A 1% sample of current lines, independent per line, for review."""
    return statements.statement_line_sample(current_lines(spark, root))


def holder_card_components(spark: SparkSession, root: str) -> DataFrame:
    """Holder names connected through shared cards of an account."""
    return graph.holder_card_components(_cleaned_staging(spark, root))


def category_inference(spark: SparkSession, root: str) -> DataFrame:
    """Predicted category of every uncategorized staging line."""
    return inference.category_inference(_cleaned_staging(spark, root))


# Streams of deliveries ---------------------------------------------------------


def manifest_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The delivery manifest under ``root`` read as a stream."""
    return table_stream(spark, root, "statement_files", max_files_per_trigger)


def table_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landing table under ``root`` read as a stream of its files."""
    path = table_path(spark, root, name)
    if store.is_file(spark, path):
        folder, pattern = os.path.split(path)
    else:
        folder, pattern = path, "*.parquet"
    return stream.delivery_stream(spark, folder, pattern, max_files_per_trigger)


def _stream_dirs(spark: SparkSession, name: str, output: str | None) -> tuple[str, str]:
    output = output or shared_scratch(spark, name)
    return os.path.join(output, "dados"), os.path.join(output, "checkpoint")


def missing_statement_alert(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Monthly statements that were missing between others of their account, when that showed, and when they came."""
    data, checkpoint = _stream_dirs(spark, "missing", output)
    missing.watch(manifest_stream(spark, root), table_stream(spark, root, "statement_lines"), data, checkpoint)
    return missing.missing_statements(missing.recorded_arrivals(spark, data))


def statement_stream_ingest(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Stream deliveries into a cleaned line table; later deliveries replace earlier ones."""
    data, checkpoint = _stream_dirs(spark, "ingest", output)
    _, lines = statement_tables(spark, root)
    stream.run_ingest(manifest_stream(spark, root), lines, data, checkpoint)
    return stream.ingested_lines(spark, data)


def stream_card_month_totals(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Per card and purchase month totals maintained as deliveries stream in."""
    data, checkpoint = _stream_dirs(spark, "card-month", output)
    _, lines = statement_tables(spark, root)
    stream.run_ingest(manifest_stream(spark, root), lines, data, checkpoint, stream.total_batch)
    return stream.card_month_totals(spark, data)


def stream_late_statement_detection(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Deliveries that arrive more than 30 days behind the stream's watermark."""
    data, checkpoint = _stream_dirs(spark, "late", output)
    stream.run_late_detection(manifest_stream(spark, root), data, checkpoint)
    return stream.late_output(spark, data)


# Open-ended analyses ------------------------------------------------------------


def bill_payment_split(spark: SparkSession, root: str) -> DataFrame:
    """Every credit labelled as a bill payment or a merchant refund."""
    return extras.bill_payment_split(stored_warehouse(spark, root))


def foreign_tax_pairing(spark: SparkSession, root: str) -> DataFrame:
    """Each foreign purchase paired with its tax line in the same statement."""
    return extras.foreign_tax_pairing(_cleaned_staging(spark, root), tax_rates(spark, root))


def tax_rates(spark: SparkSession, root: str) -> DataFrame:
    """Tax rates on foreign purchases, each with the first purchase date it applies to."""
    return spark.read.parquet(table_path(spark, root, "aliquota_imposto"))


def foreign_tax_audit(spark: SparkSession, root: str) -> DataFrame:
    """Each foreign purchase of the international cards with the tax due on its date, its tax line and the difference."""
    international = spark.read.parquet(table_path(spark, root, "fato_internacional"))
    return foreign_tax.foreign_tax_audit(international, read_table(spark, root, "dim_data"), tax_rates(spark, root))


def merchant_alias_groups(spark: SparkSession, root: str) -> DataFrame:
    """Stored merchant names grouped into one merchant per normalized name."""
    return extras.merchant_alias_groups(read_table(spark, root, "dim_estabelecimento"))


def spend_anomaly_flags(spark: SparkSession, root: str) -> DataFrame:
    """Each debit scored by its distance from the card's usual amounts."""
    return extras.spend_anomaly_flags(stored_warehouse(spark, root))


def spend_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Next month's debit total per category from its recent trend."""
    return extras.spend_forecast(stored_warehouse(spark, root))


def card_segmentation(spark: SparkSession, root: str) -> DataFrame:
    """Cards clustered by their category spending mix."""
    return extras.card_segmentation(stored_warehouse(spark, root))
