"""Scheduled jobs: one function per result, each taking a session and the input folder.

Every job reads the replica tables it needs from ``data_dir`` with their declared schemas, applies
the default business rules of ``panelflow.config`` and the replica day as reporting date, and
returns the result as a DataFrame. Jobs whose result is a published table also write it under the
shared output folder (see ``panelflow.sources.sinks.output_root``) and return what was written.
"""

from __future__ import annotations

import hashlib
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow.config import REPLICA_DAY, CompanyProfile, ExportRules, SalesRules, StockReportRules
from panelflow.functions.cleaning import to_number
from panelflow.functions.measures import thickness_mm, width_in
from panelflow.operators import allocation, analytics, backlog, document_graph, estimation, exporters, forecast, quality, risk
from panelflow.operators import customs as cus
from panelflow.operators import documents as docs
from panelflow.operators import exports as exp
from panelflow.operators import fulfilment as ful
from panelflow.operators import inventory as inv
from panelflow.operators import materials as mat
from panelflow.operators import orders as ord_
from panelflow.operators import packing as pack
from panelflow.plans import customs as customs_plan
from panelflow.plans import daily, fulfilment_dates
from panelflow.plans.exports import ExportPlan
from panelflow.plans import sales as sales_plan
from panelflow.plans.sales import LINE_KEY, SalesPlan
from panelflow.plans import stock as stock_plan
from panelflow.sources.sinks import output_root, write_partition, write_table
from panelflow.sources.tables import SCHEMAS, Tables, table_path
from panelflow.streaming import jobs as streams
from panelflow.streaming import upsert

FIRST_BACKLOG_MONDAY = date(2026, 1, 5)


def _tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


# Materials


def material_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit volume in m3 and unit gross and net weight in kg per material, by the lenient unit rules."""
    return mat.material_dimensions(_tables(spark, data_dir).material)


def pack_size_by_material(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces per pack of each material with a pack unit entry."""
    return mat.pack_size_by_material(_tables(spark, data_dir).material)


def min_order_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum order quantity per material for the configured sales organisation and channel."""
    return mat.min_order_quantity(_tables(spark, data_dir).material)


def plant_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stocking policy and ABC class of each material at the configured plant."""
    return mat.plant_policy(_tables(spark, data_dir).material)


def characteristic_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greatest value of the configured classification characteristic per material, with its text."""
    return mat.characteristic_level(_tables(spark, data_dir).material)


def modal_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent whole classification tuple (levels 2 to 5) per material key."""
    return mat.modal_classification(_tables(spark, data_dir).material_class)


def classification_conflict_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct level tuples and conflicting levels 2 and 3 per material key."""
    return mat.classification_conflict_profile(_tables(spark, data_dir).material_class)


def material_master_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cleaned row per material with every attribute the reports reuse."""
    t = _tables(spark, data_dir)
    return mat.material_master_dimension(t.material, t.material_class)


def export_volume_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """m3 per base unit of each material through four ordered fallbacks, with the method used."""
    return mat.export_volume_cascade(_tables(spark, data_dir).material)


# Stock by family


def stock_family_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the stock-by-family list, in report order, and returns the written table."""
    t = _tables(spark, data_dir)
    report = stock_plan.stock_family_report(t.material, t.material_class, t.stock, StockReportRules())
    path = f"{output_root(spark)}/stock_family_report"
    write_table(report.orderBy(*stock_plan.stock_report_order()), path)
    return spark.read.parquet(path).orderBy(*stock_plan.stock_report_order())


# Sales fulfilment


def _sales(spark: SparkSession, data_dir: str, as_of: date = REPLICA_DAY) -> SalesPlan:
    return SalesPlan(_tables(spark, data_dir), as_of, SalesRules())


def scoped_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domestic order lines in the reporting scope with credit status and restored net value."""
    t = _tables(spark, data_dir)
    return ord_.scoped_order_lines(t.order_header, t.order_item, REPLICA_DAY)


def order_deadlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per in-scope order: repaired guarantee, key account, validity and preferred dates, days left and late."""
    return ord_.order_deadlines(_tables(spark, data_dir).order_header, REPLICA_DAY)


def ship_to_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per in-scope order and ship-to: region, logistics zone, supplying centre and truck."""
    return _sales(spark, data_dir).routing.select(
        "order_id",
        "ship_to",
        "ship_to_name",
        "region",
        "zone",
        "centre",
        "truck_class",
        "max_m3",
        "max_kg",
    )


def line_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per in-scope line: base quantity, m3 and gross and net kg."""
    return _sales(spark, data_dir).measured_lines.select(
        "order_id", "line_no", "base_quantity", "line_m3", "gross_kg", "net_kg"
    )


def code_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per in-scope order: sales group, channel, division and delivery block with their texts."""
    t = _tables(spark, data_dir)
    scoped = ord_.scope_orders(t.order_header, REPLICA_DAY)
    return ord_.code_descriptions(scoped, t.code_text).select(
        "order_id",
        "sales_group",
        "sales_group_text",
        "channel",
        "channel_text",
        "division",
        "division_text",
        "delivery_block",
        "delivery_block_text",
    )


def line_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per in-scope line: header PO, line PO with header fallback, and Incoterm."""
    return ord_.line_terms(_sales(spark, data_dir).lines)


def first_schedule_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order line, the date of its lowest-numbered schedule entry."""
    return docs.first_schedule_date(_tables(spark, data_dir).order_item)


def delivery_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order line: first delivery creation, last real goods issue and delivered quantity."""
    t = _tables(spark, data_dir)
    return docs.delivery_rollup(t.doc_flow, t.delivery)


def invoice_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order line: invoice numbers and types, latest billing date and invoiced flag."""
    t = _tables(spark, data_dir)
    return docs.invoice_rollup(t.doc_flow, t.billing_header)


def credit_note_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order line: credit notes reached through any document edge."""
    t = _tables(spark, data_dir)
    return docs.credit_note_rollup(t.doc_flow, t.billing_header)


def return_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order line: physical returns reached through any document edge."""
    t = _tables(spark, data_dir)
    return docs.return_rollup(t.doc_flow, t.billing_header)


def shipped_not_billed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines that left the warehouse but have no invoice that stands."""
    t = _tables(spark, data_dir)
    return docs.shipped_not_billed(
        t.order_item, t.doc_flow, t.delivery, t.billing_header, t.billing_cancellation, REPLICA_DAY
    )


def line_document_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries, invoices, credit notes and returns of each order line in one row."""
    t = _tables(spark, data_dir)
    return docs.line_document_summary(t.doc_flow, t.delivery, t.billing_header)


def line_status_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per in-scope line: rejection code with closure flag, credit status with its text."""
    lines = _sales(spark, data_dir).lines
    return lines.withColumns(ord_.status_columns()).select(
        "order_id", "line_no", "rejection_code", "is_closure", "credit_status", "credit_text"
    )


def line_shipment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per in-scope line: shipping state and days from delivery creation to dispatch."""
    p = _sales(spark, data_dir)
    lines = p.lines.join(p.deliveries, "order_id line_no".split(), "left")
    return lines.select(
        "order_id",
        "line_no",
        ful.shipment_status_col().alias("shipment_status"),
        ful.days_to_dispatch_col().alias("days_to_dispatch"),
    )


def on_time_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per in-scope line: whether dispatch met the preferred delivery date."""
    return _sales(spark, data_dir).classified_lines.select("order_id", "line_no", "on_time")


def line_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per in-scope line: on-time-in-full category, key accounts judged against validity."""
    return _sales(spark, data_dir).classified_lines.select("order_id", "line_no", "fulfilment")


def closure_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per in-scope line closed by a closure code: whether it closed unshipped, fully or partly shipped."""
    return _sales(spark, data_dir).classified_lines.select("order_id", "line_no", "closure")


def ageing_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per in-scope line late in progress or pending: band of days late or left, with rank."""
    return _sales(spark, data_dir).classified_lines.select(
        "order_id", "line_no", "band", "band_rank"
    )


def order_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per in-scope order: units ordered and delivered, fulfilment category and shipment state."""
    return _sales(spark, data_dir).order_results


def truck_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per in-scope order and ship-to: volume and weight against the truck's capacity."""
    p = _sales(spark, data_dir)
    return ful.truck_utilisation(ful.order_load(p.measured_lines), p.routing)


def stock_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per material with stock: units and m3 in five location buckets and the logistics total."""
    return _sales(spark, data_dir).stock


def open_demand_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per in-scope line: open m3 and units spread over six urgency segments."""
    return _sales(spark, data_dir).open_lines.select(
        "order_id",
        "line_no",
        "material_id",
        "is_open",
        "open_units",
        "open_m3",
        *[f"seg{i}_m3" for i in range(1, 7)],
    )


def demand_by_material(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per material: distinct open orders, open m3 and open units."""
    return _sales(spark, data_dir).demand_by_material


def demand_by_centre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per material and supplying centre: open m3 of the lines the centre serves."""
    return _sales(spark, data_dir).demand_by_centre


def stock_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per in-scope line: whether the material's network logistics stock covers the line volume."""
    return _sales(spark, data_dir).stocked_lines.select(
        "order_id", "line_no", "logistics_m3", inv.coverage_col().alias("coverage")
    )


def stock_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promises logistics stock to open lines, earliest preferred date first and no unit twice."""
    p = _sales(spark, data_dir)
    lines = inv.open_demand(p.sized_lines.join(p.deliveries, LINE_KEY, "left"), p.as_of, p.rules)
    return allocation.allocate_stock(allocation.competing_lines(lines), inv.stock_units(p.t.stock, p.rules.stock))


def open_backlog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open and late backlog per logistics zone as it stood on every Monday of the year so far."""
    p = SalesPlan(_tables(spark, data_dir), REPLICA_DAY, replace(SalesRules(), start=date(1900, 1, 1)))
    issued = docs.first_goods_issue(p.t.doc_flow, p.t.delivery, p.rules)
    lines = p.sized_lines.join(issued, LINE_KEY, "left")
    return backlog.backlog_history(lines, p.routing, FIRST_BACKLOG_MONDAY, REPLICA_DAY)


def fulfilment_changes(
    spark: SparkSession, data_dir: str, report_date: date | None = None, prior_date: date | None = None
) -> DataFrame:
    """Lines whose fulfilment category moved between two reporting dates, by default the last week."""
    return fulfilment_dates.fulfilment_changes(_tables(spark, data_dir), report_date, prior_date)


def stock_positioning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per in-scope line and ship-to: whether stock sits at the serving centre or is missing."""
    p = _sales(spark, data_dir)
    return p.positioned(p.measured_lines).select(
        "order_id",
        "line_no",
        "ship_to",
        "local_stock_m3",
        "local_demand_m3",
        "material_demand_m3",
        "positioning",
    )


def stock_vs_demand_by_material(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per material: network logistics stock against open demand, with a cover ratio."""
    p = _sales(spark, data_dir)
    return inv.stock_vs_demand(p.stock, p.demand_by_material)


def line_repack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per in-scope line: whether the quantity breaks the pack, quantity type, full packs and pieces."""
    return _sales(spark, data_dir).repack_lines.select(
        "order_id",
        "line_no",
        "in_scope",
        "repack_flag",
        "repack_num",
        "quantity_type",
        "full_packs",
        "loose_pieces",
    )


def order_repack_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per in-scope order: share of all lines needing repacking, with band and rank."""
    return pack.order_repack_rate(_sales(spark, data_dir).repack_lines)


def pack_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per material in the repack universe: lines evaluated and share of multiples of the pack."""
    return pack.pack_profile(_sales(spark, data_dir).histogram)


def most_frequent_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per material in the repack universe: most ordered quantity and its share of lines."""
    return pack.most_frequent_quantity(_sales(spark, data_dir).histogram)


def suggest_pack_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per material in the repack universe: largest pack size dividing enough of its lines."""
    return pack.suggest_pack_size(_sales(spark, data_dir).histogram)


# Export tracking


def _exports(spark: SparkSession, data_dir: str) -> ExportPlan:
    return ExportPlan(_tables(spark, data_dir), REPLICA_DAY, ExportRules())


def export_lines_in_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines committed within the window, with padded keys, flags, dates and shipment key."""
    return _exports(spark, data_dir).window.select(
        "order_key",
        "line_key",
        "is_blocked",
        "is_truck",
        "has_booking",
        "shipment_key",
        "ordered_m3",
        "to_produce_m3",
        "committed_date",
        "window_start_date",
        "voyage_start_date",
        "production_state",
        "goods_issued",
        "destination",
    )


def blocked_line_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export line in the window: volume restored for credit-blocked lines and its origin."""
    return _exports(spark, data_dir).restored.select(
        "order_key", "line_key", "is_blocked", "restored_m3", "origin"
    )


def first_sea_transport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order line with sea transport: earliest creation date and first transport id."""
    return _exports(spark, data_dir).transports


def export_line_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export line in the window: production and shipping stage with its number."""
    return _exports(spark, data_dir).staged.select("order_key", "line_key", "stage", "stage_no")


def export_order_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export order in the window: stage, distinct shipments and shipped share of volume."""
    return exp.export_order_stage(_exports(spark, data_dir).staged)


def planning_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export line in the window: transport creation against its shipping window."""
    return _exports(spark, data_dir).planned.select(
        "order_key", "line_key", "planning", "deviation_days", "transport_id"
    )


def last_voyage_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export order in the window: latest parsed voyage start over all its lines."""
    return exp.last_voyage_start(_exports(spark, data_dir).window)


def export_volume_by_destination_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restored export volume by destination, committed month and line stage."""
    return exp.volume_by_destination_month(_exports(spark, data_dir).staged)


def planning_compliance_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines per committed month and planning category, with mean deviation."""
    return exp.planning_by_month(_exports(spark, data_dir).planned)


def export_date_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, parsed and unparsed values per date column of the export table."""
    return exp.date_quality(_tables(spark, data_dir).export_line)


def export_tracking_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export tracking report: window lines with line and order results."""
    return _exports(spark, data_dir).report()


# Customs analysis


def _customs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tables(spark, data_dir).customs_line


def customs_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the company's detail table sorted by period and destination and returns it."""
    detail = cus.customs_detail(cus.in_detail_order(_customs(spark, data_dir)), CompanyProfile())
    path = f"{output_root(spark)}/customs_detail"
    write_table(detail, path)
    return spark.read.parquet(path).orderBy(*cus.detail_order())


def _summary(spark: SparkSession, data_dir: str, grain: str) -> DataFrame:
    detail = cus.customs_detail(_customs(spark, data_dir), CompanyProfile())
    return cus.trade_summary(detail, cus.SUMMARY_GRAINS[grain])


def customs_summary_destination_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The company's customs exports by destination and year."""
    return _summary(spark, data_dir, "by_destination_year")


def customs_summary_destination_family_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The company's customs exports by destination, product family and year."""
    return _summary(spark, data_dir, "by_destination_family_year")


def customs_summary_month_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """The company's customs exports by raw month code and destination."""
    return _summary(spark, data_dir, "by_month_destination")


def customs_summary_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The company's customs exports by year."""
    return _summary(spark, data_dir, "by_year")


def customs_volume_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, the company's geometric volume against reported volume, with density."""
    return cus.volume_validation(cus.customs_detail(_customs(spark, data_dir), CompanyProfile()))


def customs_run_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provenance of a customs run: date, matched rows, period range and method notes."""
    detail = cus.customs_detail(_customs(spark, data_dir), CompanyProfile())
    return cus.run_notes(detail, REPLICA_DAY, CompanyProfile())


def measure_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thickness in mm and width in inches read from each customs description."""
    return _customs(spark, data_dir).select(
        "description",
        thickness_mm("description").alias("thickness_mm"),
        width_in("description").alias("width_in"),
    )


def geometric_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounding-box m3 of customs rows declared in linear feet."""
    rows = _customs(spark, data_dir).withColumn("quantity", to_number("quantity"))
    return cus.with_geometric_volume(rows).select(
        "unit", "quantity", "is_linear_feet", "geometric_m3"
    )


def customs_implied_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market-wide kg per reported m3 by product family and year."""
    return cus.implied_density(_customs(spark, data_dir))


def customs_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of FOB per kg by destination and year, all exporters."""
    return cus.price_quantiles(_customs(spark, data_dir))


def customs_top_exporters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten largest exporters by FOB per destination and year."""
    return cus.top_exporters(_customs(spark, data_dir))


def customs_exporter_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """One entry per exporter of the customs table, rows without a tax id assigned by name."""
    return exporters.exporter_registry(_customs(spark, data_dir))


def company_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched customs rows per attribution, split by the rule that matched them."""
    return cus.match_audit(_customs(spark, data_dir), CompanyProfile())


def customs_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes unreadable rows to their own table and the good rows, unchanged, to another;
    returns the quarantined rows as written."""
    bad, good = cus.split_quarantine(_customs(spark, data_dir))
    root = output_root(spark)
    write_table(bad, f"{root}/customs_quarantine")
    write_table(good, f"{root}/customs_clean")
    return spark.read.parquet(f"{root}/customs_quarantine")


def customs_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the seven customs tables and returns the detail table as written."""
    folder = f"{output_root(spark)}/customs_report"
    customs_plan.publish_customs_report(
        spark, _customs(spark, data_dir), folder, REPLICA_DAY, CompanyProfile()
    ).collect()
    return spark.read.parquet(f"{folder}/detail").orderBy(*cus.detail_order())


def report_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the seven customs tables, replacing the previous run, and counts them back."""
    folder = f"{output_root(spark)}/customs_report"
    return customs_plan.publish_customs_report(
        spark, _customs(spark, data_dir), folder, REPLICA_DAY, CompanyProfile()
    )


def customs_company_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes every company's customs tables as CSV and returns the written destination summaries."""
    folder = f"{output_root(spark)}/customs_csv"
    return customs_plan.publish_company_csv(spark, _customs(spark, data_dir), folder, REPLICA_DAY)


# Sales fulfilment reports

HISTORY_DATES = (date(2026, 3, 1), date(2026, 4, 1), date(2026, 5, 1), REPLICA_DAY)


def _staged_sales(spark: SparkSession, data_dir: str, name: str) -> SalesPlan:
    stage_dir = f"{output_root(spark)}/_staging/{name}/{REPLICA_DAY.isoformat()}"
    return SalesPlan(_tables(spark, data_dir), REPLICA_DAY, SalesRules(), stage_dir)


def sales_fulfilment_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the compact line fulfilment table, replacing the previous run, and returns it."""
    path = f"{output_root(spark)}/sales_fulfilment_core"
    write_table(_staged_sales(spark, data_dir, "sales_fulfilment_core").core(), path)
    return spark.read.parquet(path)


def sales_fulfilment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the daily order-line report, replacing the previous run, and returns it."""
    path = f"{output_root(spark)}/sales_fulfilment_report"
    write_table(_staged_sales(spark, data_dir, "sales_fulfilment_report").report(), path)
    return spark.read.parquet(path)


def fulfilment_by_customer_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill-rate view: lines by bill-to customer, creation month and fulfilment category."""
    return sales_plan.fulfilment_by_customer_month(_sales(spark, data_dir))


def fulfilment_history_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recomputes line fulfilment for each reporting date and replaces only those dates'
    partitions of the history table; returns the history rows of those dates."""
    path = f"{output_root(spark)}/fulfilment_history"
    staged = f"{output_root(spark)}/_staging/fulfilment_history"
    write_table(fulfilment_dates.fulfilment_on(_tables(spark, data_dir), HISTORY_DATES), staged)
    for i, day in enumerate(HISTORY_DATES):
        rows = spark.read.parquet(staged).select(F.lit(day).alias("as_of"), *LINE_KEY, F.col(f"on_{i}").alias("fulfilment"))
        write_partition(rows.where(F.col("fulfilment").isNotNull()), path, "as_of", day.isoformat())
    dates = [F.lit(d).cast("date") for d in HISTORY_DATES]
    return spark.read.parquet(path).where(F.col("as_of").isin(dates)).select(
        "as_of", "order_id", "line_no", "fulfilment"
    )


def daily_reports(
    spark: SparkSession, data_dir: str, report_date: date = REPLICA_DAY, company: str = "VETALCO"
) -> DataFrame:
    """Runs all four reports for one date and company and returns their headline figures."""
    return daily.run_reports(_tables(spark, data_dir), report_date, company, f"{output_root(spark)}/daily")


def daily_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of this month's run for one company and last month's for the other."""
    runs = [(REPLICA_DAY, "VETALCO"), (date(2026, 5, 15), "BRUMAL")]
    return daily.run_all(_tables(spark, data_dir), runs, f"{output_root(spark)}/daily")


# Audits and distribution views


def replica_key_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan rows per referential check across the replica tables."""
    t = _tables(spark, data_dir)
    return quality.replica_key_integrity(
        t.order_header, t.order_item, t.doc_flow, t.delivery, t.billing_header, t.export_line, t.material
    )


def stock_classification_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join coverage of one material type: classified, stocked, both, leading zeros."""
    t = _tables(spark, data_dir)
    return quality.stock_classification_coverage(t.material, t.material_class, t.stock)


def approx_customers_by_material_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and approximate distinct ship-to customers per material and month."""
    t = _tables(spark, data_dir)
    return analytics.approx_customers_by_material_month(t.order_header, t.order_item)


def dispatch_lead_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of days to goods issue by plant and month."""
    t = _tables(spark, data_dir)
    deliveries = docs.delivery_rollup(t.doc_flow, t.delivery)
    return analytics.dispatch_lead_time_quantiles(t.order_header, t.order_item, deliveries)


def document_chain_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every follow-on document reachable from each root order line, with the fewest hops."""
    return document_graph.document_chain_closure(_tables(spark, data_dir).doc_flow)


# Estimates and models


def customs_volume_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated volume of customs rows whose reported volume is missing."""
    return estimation.customs_volume_imputation(_customs(spark, data_dir))


def risk_lines(spark: SparkSession, data_dir: str, stage_dir: str | None = None) -> DataFrame:
    """Every domestic line created before the reporting date, with the model's features."""
    rules = replace(SalesRules(), start=date(1900, 1, 1))
    plan = SalesPlan(_tables(spark, data_dir), REPLICA_DAY, rules, stage_dir)
    zone = plan.routing.groupBy("order_id").agg(F.min("zone").alias("zone"))
    stock = plan.stock.select("material_id", "logistics_m3")
    lines = (
        plan.line_results.join(zone, "order_id", "left")
        .join(stock, "material_id", "left")
        .withColumn("logistics_m3", F.coalesce(F.col("logistics_m3"), F.lit(0.0)))
        .withColumn("coverage", inv.coverage_col())
    )
    return risk.risk_features(lines)


def lost_sale_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fits the lost-sale model on settled lines and scores the open ones."""
    stage = f"{output_root(spark)}/_staging/lost_sale_risk_model/{REPLICA_DAY.isoformat()}"
    return risk.lost_sale_risk(risk_lines(spark, data_dir, stage))


# Incremental jobs


def _stream_root(spark: SparkSession, name: str, data_dir: str, table: str) -> str:
    """Table and checkpoint folder of one incremental job over one input table.

    A table stored as a folder grows by new files, which the job takes up where it stopped. A table
    stored as one file changes only when that file is replaced; the stream would take the new file
    for one already read, so the file's time and length are part of the folder's name.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, table))
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    version = ""
    if fs.exists(path) and fs.getFileStatus(path).isFile():
        status = fs.getFileStatus(path)
        version = f"|{status.getModificationTime()}|{status.getLen()}"
    source = hashlib.sha1((data_dir.rstrip("/") + version).encode()).hexdigest()[:12]
    return f"{output_root(spark)}/streams/{name}/{source}"


def order_line_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges the order item rows, read as a stream, into the current-state table."""
    root = _stream_root(spark, "order_line_current_state", data_dir, "order_item")
    source = streams.stream_table(spark, data_dir, "order_item")
    streams.start_current_state(source, f"{root}/table", f"{root}/checkpoint").awaitTermination()
    return upsert.read(spark, f"{root}/table", SCHEMAS["order_item"])


def line_documents_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental rollup of document edges per order line, robust to late and repeated edges."""
    root = _stream_root(spark, "line_documents_stream", data_dir, "doc_flow")
    source = streams.stream_table(spark, data_dir, "doc_flow")
    streams.start_line_documents(source, f"{root}/table", f"{root}/checkpoint").awaitTermination()
    return streams.read_line_documents(spark, f"{root}/table")


def hourly_document_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental count of edges and documents per hour of creation and type."""
    root = _stream_root(spark, "hourly_document_counts_stream", data_dir, "doc_flow")
    source = streams.stream_table(spark, data_dir, "doc_flow")
    streams.start_hourly_documents(source, f"{root}/table", f"{root}/checkpoint").awaitTermination()
    return streams.read_hourly_documents(spark, f"{root}/table")


# Planning views


def open_demand_by_zone_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open volume and weight per logistics zone and preferred week, in trucks."""
    p = _sales(spark, data_dir)
    return inv.open_demand_by_zone_week(p.open_lines, p.routing)


def export_shipment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booked and shipped export lines per shipment key: lines, orders, m3 and dates."""
    return exp.shipment_summary(_exports(spark, data_dir).staged)


def export_shipment_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """How full the containers, trucks and vessel slots of each export shipment are."""
    p = _exports(spark, data_dir)
    return exp.shipment_load(p.staged, p.t.shipment_equipment, p.rules)


def repack_savings_by_material(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and loose pieces breaking the current pack against the suggested pack."""
    hist = _sales(spark, data_dir).histogram
    return pack.repack_savings(hist, pack.suggest_pack_size(hist))


def material_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast of each material's ordered quantity for the next four weeks, with a holdout."""
    t = _tables(spark, data_dir)
    lines = t.order_item.join(t.order_header.select("order_id", "created"), "order_id")
    lines = lines.join(t.material.select("material_id", "units"), "material_id", "left")
    lines = lines.withColumn("base_quantity", ord_.base_quantity_col())
    path = f"{output_root(spark)}/_staging/material_demand/{REPLICA_DAY.isoformat()}"
    write_table(forecast.demand_by_period(lines, REPLICA_DAY), path)
    return forecast.demand_forecast(spark.read.parquet(path))


def customs_company_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """The company's share of FOB and m3 per destination and year, with its FOB rank."""
    return cus.company_market_share(_customs(spark, data_dir), CompanyProfile())
