"""Sales fulfilment: the domestic order-line report and its building blocks.

``SalesPlan`` builds each intermediate result once, as a DataFrame, and every result that needs
it reuses the same object. The line grain is (order, line); results that depend on the ship-to
(routing, positioning, truck) are at (order, line, ship-to), one row per header ship-to entry.

Exchanges fall on three keys: the order (header to lines, order rollups), the order line
(document rollups) and the material (material attributes, stock, demand, pack analysis).
Per-material figures are aggregated first and joined back, so a hot material is combined map-side
instead of being sorted in one window partition. The report sums orders, which have few lines each,
with windows over lines that already lie by order.

The full report first brings each line together with its order, documents and measures
(``stored_lines``) and, when a staging folder is given, writes that table there and reads it back:
the material and centre aggregations and the final join then start from it instead of repeating the
line joins on every branch, and a lost executor only costs the stage it was running. Statuses and
other results that a line's own columns determine are derived wherever they are read
(``line_results``), so exchanges don't carry them. With a staging folder, the classified,
open-demand and repack views all come from that one table.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelflow.config import SalesRules
from panelflow.operators import documents as docs
from panelflow.operators import fulfilment as ful
from panelflow.operators import inventory as inv
from panelflow.operators import materials as mat
from panelflow.operators import orders as ord_
from panelflow.operators import packing as pack
from panelflow.sources.sinks import write_table
from panelflow.sources.tables import Tables

LINE_KEY = ["order_id", "line_no"]
HEADER_COLUMNS = (
    "order_id",
    "created",
    "credit_status",
    "channel",
    "customer_po",
    "terms_po",
    "incoterm",
    "sales_group",
    "division",
    "delivery_block",
    "requested_date",
    "is_key_account",
    "guarantee_repaired",
    "valid_until",
    "preferred",
    "days_left",
    "days_late",
    "ship_to_ids",
    "bill_to_ids",
)
ITEM_COLUMNS = (
    *LINE_KEY,
    "material_id",
    "quantity",
    "sales_unit",
    "net_value",
    "rejection_code",
    "plant",
    "line_po",
)
#: Material attributes that the sums by order and by material need.
SIZE_COLUMNS = ("units", "unit_m3", "unit_gross_kg", "unit_net_kg", "pack_size", "level_2", "level_3")
FIGURE_COLUMNS = (
    "order_fulfilment",
    "order_shipment",
    "order_m3",
    "order_kg",
    "order_repack_lines",
    "order_lines",
)
ROUTE_COLUMNS = ("ship_to", "ship_to_name", "region", "ship_to_search_term", "ship_to_search_term_2")
TEXT_COLUMNS = ("sales_group_text", "channel_text", "division_text", "delivery_block_text", "bill_to_name")


class SalesPlan:
    """Every result of the sales report for one reporting date, built lazily and shared.

    ``stage_dir``, when given, is a shared folder where the report's line-level table is
    written once per run and read back. ``earlier`` names further reporting dates, none after
    ``as_of``: the orders they see are among those of ``as_of``, so the plans in ``self.earlier``
    start from the same line table.
    """

    def __init__(
        self,
        tables: Tables,
        as_of: date,
        rules: SalesRules = SalesRules(),
        stage_dir: str | None = None,
        earlier: Sequence[date] = (),
    ):
        self.t = tables
        self.as_of = as_of
        self.rules = rules
        self.stage_dir = stage_dir
        self.later: SalesPlan | None = None
        self.earlier = {day: SalesPlan(tables, day, rules, stage_dir) for day in earlier}
        for plan in self.earlier.values():
            if plan.as_of > as_of:
                raise ValueError(f"{plan.as_of} is after {as_of}")
            plan.later = self

    # Orders and lines

    @cached_property
    def headers(self) -> DataFrame:
        """In-scope headers with deadlines and partner ids."""
        scoped = ord_.scope_orders(self.t.order_header, self.as_of, self.rules)
        with_dates = ord_.with_deadlines(scoped, self.as_of, self.rules)
        return ord_.with_partners(with_dates, self.rules).select(*HEADER_COLUMNS)

    @cached_property
    def lines(self) -> DataFrame:
        """In-scope lines with their header's columns."""
        return self.t.order_item.join(self.headers, "order_id")

    @cached_property
    def routing(self) -> DataFrame:
        scoped = ord_.scope_orders(self.t.order_header, self.as_of, self.rules)
        return ord_.ship_to_routing(scoped, self.t.customer_master, self.rules)

    # Materials

    @cached_property
    def material_attrs(self) -> DataFrame:
        """Per material: every reused attribute plus the unit list for unit conversion."""
        return mat.material_master_dimension(
            self.t.material, self.t.material_class, self.rules.materials, keep=("units",)
        )

    @cached_property
    def dimensions(self) -> DataFrame:
        return mat.material_dimensions(self.t.material, self.rules.materials)

    @cached_property
    def measured_lines(self) -> DataFrame:
        """Lines with base quantity, m3, weights, pack size and classification."""
        joined = self.lines.join(self.material_attrs, "material_id", "left")
        return joined.withColumns(ord_.measure_columns(self.rules)).drop("units")

    @cached_property
    def sized_lines(self) -> DataFrame:
        """Lines with base quantity and m3 only, for results that need no other attribute."""
        return self._sized(self.material_sizes)

    @cached_property
    def stocked_lines(self) -> DataFrame:
        """``sized_lines`` with the network stock of their material, which joins the material first."""
        sizes = self.material_sizes.join(self.stock.select("material_id", "logistics_m3"), "material_id", "left")
        return self._sized(sizes).withColumn("logistics_m3", F.coalesce(F.col("logistics_m3"), F.lit(0.0)))

    @cached_property
    def material_sizes(self) -> DataFrame:
        return self.t.material.select("material_id", "units", mat.unit_m3(self.rules.materials).alias("unit_m3"))

    def _sized(self, sizes: DataFrame) -> DataFrame:
        measures = ord_.measure_columns(self.rules)
        joined = self.lines.join(sizes, "material_id", "left")
        return joined.withColumns({name: measures[name] for name in ("base_quantity", "line_m3")}).drop("units")

    # Documents

    @cached_property
    def flow(self) -> DataFrame:
        """Document edges of the orders in scope, a part of the whole history."""
        scoped = ord_.scope_orders(self.t.order_header, self.as_of, self.rules)
        return self.t.doc_flow.join(scoped.select("order_id"), "order_id", "left_semi")

    @cached_property
    def deliveries(self) -> DataFrame:
        return docs.delivery_rollup(self.flow, self.t.delivery, self.rules)

    @cached_property
    def billing(self) -> DataFrame:
        return docs.billing_rollups(self.flow, self.t.billing_header, self.rules)

    @cached_property
    def document_summary(self) -> DataFrame:
        return docs.line_document_summary(
            self.flow, self.t.delivery, self.t.billing_header, self.rules
        )

    # Line classification

    def _classify(self, lines: DataFrame) -> DataFrame:
        cols = {
            "shipment_status": ful.shipment_status_col(self.rules),
            "days_to_dispatch": ful.days_to_dispatch_col(),
            "on_time": ful.on_time_col(self.as_of),
            "fulfilment": ful.line_fulfilment_col(self.as_of),
            **ord_.status_columns(self.rules),
        }
        out = lines.withColumns(cols).withColumn("closure", ful.closure_col())
        return out.withColumns(ful.ageing_band_cols(self.rules))

    @cached_property
    def classified_lines(self) -> DataFrame:
        """Lines with delivery and invoice rollups and every line-level status."""
        if self.stage_dir:
            return self.line_results
        b = self.billing.where("has_invoice_edge").select(
            *LINE_KEY, "invoice_ids", "invoice_types", "last_invoiced", "invoiced"
        )
        joined = self.lines.join(self.deliveries, LINE_KEY, "left").join(b, LINE_KEY, "left")
        return self._classify(joined)

    # Demand and stock

    @cached_property
    def stock(self) -> DataFrame:
        return inv.stock_buckets(self.t.stock, self.dimensions, self.rules.stock)

    @cached_property
    def open_lines(self) -> DataFrame:
        """Measured lines with delivery rollup and open demand split into segments."""
        if self.stage_dir:
            return self.line_results
        joined = self.measured_lines.join(self.deliveries, LINE_KEY, "left")
        return inv.open_demand(joined, self.as_of, self.rules)

    @cached_property
    def demand_by_material(self) -> DataFrame:
        return inv.demand_by_material(self.open_lines)

    @cached_property
    def demand_by_centre(self) -> DataFrame:
        return self._demand_by_centre(self.open_lines)

    def _demand_by_centre(self, open_lines: DataFrame) -> DataFrame:
        routed = open_lines.where("is_open").join(
            self.routing.select("order_id", "centre"), "order_id"
        )
        return inv.demand_by_centre(routed)

    @property
    def centres(self) -> list[str]:
        return sorted({z.centre for z in self.rules.zones if z.centre})

    def material_view(self, demand_lines: DataFrame, extra: DataFrame | None = None) -> DataFrame:
        """One row per material: stock buckets, open demand, open demand per supplying centre
        (one column per configured centre) and any ``extra`` per-material columns.

        Every input is already one row per material, so the line table later meets all of
        them in a single join on the material.
        """
        per_centre = self.routed(demand_lines.where("is_open")).groupBy("material_id").agg(
            *[
                F.round(F.sum(F.when(F.col("centre") == c, F.col("open_m3"))), 3).alias(f"demand_at_{i}")
                for i, c in enumerate(self.centres)
            ]
        )
        demand = inv.demand_by_material(demand_lines).select(
            "material_id",
            F.col("open_orders").alias("material_open_orders"),
            F.col("open_m3").alias("material_demand_m3"),
        )
        view = self.stock.join(demand, "material_id", "full").join(per_centre, "material_id", "full")
        return view if extra is None else view.join(extra, "material_id", "full")

    def with_material_view(self, routed_lines: DataFrame, view: DataFrame) -> DataFrame:
        """Lines x routing rows joined to the material view: stock, local and material demand,
        coverage and positioning."""
        return self._with_positions(routed_lines.join(view, "material_id", "left"))

    def _with_positions(self, joined: DataFrame) -> DataFrame:
        zero = F.lit(0.0)
        stock_cols = [*inv.M3_COLUMNS, "logistics_m3"]
        out = joined.withColumns({c: F.coalesce(F.col(c), zero) for c in stock_cols})
        local_demand = None
        for i, centre in enumerate(self.centres):
            value = F.col(f"demand_at_{i}")
            cond = F.col("centre") == centre
            local_demand = F.when(cond, value) if local_demand is None else local_demand.when(cond, value)
        out = out.withColumns(
            {"local_stock_m3": inv.local_stock_col(self.rules), "local_demand_m3": local_demand}
        ).drop(*[f"demand_at_{i}" for i in range(len(self.centres))])
        return out.withColumns(
            {
                "coverage": inv.coverage_col(),
                "positioning": inv.positioning_col(self.rules.positioning_threshold),
            }
        )

    def positioned(self, lines: DataFrame, demand_lines: DataFrame | None = None) -> DataFrame:
        """Lines x routing rows with network and local stock, demand and positioning."""
        demand_lines = self.open_lines if demand_lines is None else demand_lines
        routed = lines.join(self.routing, "order_id", "left")
        return self.with_material_view(routed, self.material_view(demand_lines))

    # Packing

    @cached_property
    def repack_lines(self) -> DataFrame:
        if self.stage_dir:
            return self.line_results
        return pack.with_repack(self.measured_lines, self.rules.repack)

    @cached_property
    def histogram(self) -> DataFrame:
        """In-scope lines per material and quantity."""
        if self.stage_dir:
            return pack.quantity_histogram(self.line_results)
        return pack.material_histogram(self.lines, self.material_attrs, self.rules.repack)

    # Orders

    @cached_property
    def order_results(self) -> DataFrame:
        return ful.order_rollup(self.classified_lines, self.as_of)

    # Whole report

    def _stage(self, df: DataFrame, name: str) -> DataFrame:
        if not self.stage_dir:
            return df
        path = f"{self.stage_dir}/{name}"
        write_table(df, path)
        return self.t.spark.read.parquet(path)

    @cached_property
    def material_versions(self) -> DataFrame:
        """One row per material with the attributes of each of its master rows, in a fixed order."""
        attributes = [c for c in self.material_attrs.columns if c != "material_id"]
        return self.material_attrs.groupBy("material_id").agg(
            F.sort_array(F.collect_list(F.struct(*attributes))).alias("versions")
        )

    @cached_property
    def staged_lines(self) -> DataFrame:
        """The stored lines in the scope of this reporting date, with its order figures."""
        stored = (self.later or self).stored_lines
        own = stored.where(F.col("created") < F.lit(self.as_of))
        return own.select(*[c for c in stored.columns if not c.startswith("figures_")], f"{self._figures}.*")

    @property
    def _figures(self) -> str:
        return f"figures_{self.as_of:%Y%m%d}"

    @cached_property
    def stored_lines(self) -> DataFrame:
        """In-scope lines with their own, their order's and their documents' columns and measures.

        The table holds what the line-level results derive from, not those results. Lines meet
        their material first and carry only what orders are summed from; everything kept by order
        then joins them in one layout by order. Texts and routing come as lists, one entry per
        row that the order has there, so that a line stays one row.
        """
        scoped = ord_.scope_orders(self.t.order_header, self.as_of, self.rules).select("order_id")
        items = self.t.order_item.select(*ITEM_COLUMNS, docs.first_scheduled_col().alias("first_scheduled"))
        versions = self.material_versions.select("material_id", F.posexplode("versions").alias("version", "m"))
        sizes = versions.select("material_id", "version", *[f"m.{c}" for c in SIZE_COLUMNS])
        lines = items.join(scoped, "order_id", "left_semi").join(sizes, "material_id", "left")
        lines = lines.withColumns(ord_.measure_columns(self.rules)).drop("units", "unit_gross_kg", "unit_net_kg")
        found = [c for c in docs.SUMMARY_COLUMNS if c not in (*LINE_KEY, *docs.FLAG_COLUMNS)]
        documents = self.document_summary.groupBy("order_id").agg(
            F.collect_list(F.struct("line_no", *found)).alias("documents")
        )
        headers = self.headers.withColumn("bill_to", F.array_min("bill_to_ids")).drop("ship_to_ids", "days_left", "days_late")
        lines = lines.join(headers, "order_id").join(documents, "order_id", "left")
        own = F.get(F.filter("documents", lambda d: d["line_no"] == F.col("line_no")), 0)
        lines = lines.withColumn("document", own).drop("documents")
        lines = lines.select(*[c for c in lines.columns if c != "document"], *[F.col("document")[c].alias(c) for c in found])
        for plan in (self, *self.earlier.values()):
            lines = plan._with_order_figures(lines)
        routes = self.routing.groupBy("order_id").agg(F.collect_list(F.struct(*ROUTE_COLUMNS)).alias("routes"))
        texts = self.order_texts.groupBy("order_id").agg(F.collect_list(F.struct(*TEXT_COLUMNS)).alias("texts"))
        return self._stage(lines.join(texts, "order_id", "left").join(routes, "order_id", "left"), "lines")

    def _with_order_figures(self, lines: DataFrame) -> DataFrame:
        """Adds one column with the order's fulfilment, shipment, load and repack lines.

        The sums are windows over lines that already lie by order, so they move nothing.
        """
        order = Window.partitionBy("order_id")
        sums = (ful.order_aggregates, ful.order_load_aggregates, pack.order_repack_aggregates)
        summed = self._line_level(lines).select(
            *lines.columns, *[c for aggregates in sums for c in aggregates(lambda a: a.over(order))]
        )
        figures = F.struct(
            *[c.alias(n) for n, c in ful.order_categories(self.as_of).items()],
            "order_m3",
            "order_kg",
            F.col("repack_lines").alias("order_repack_lines"),
            F.col("all_lines").alias("order_lines"),
        )
        return summed.select(*lines.columns, figures.alias(self._figures))

    def _line_level(self, lines: DataFrame) -> DataFrame:
        """Every line-level result, from columns of the line itself."""
        out = self._classify(lines.withColumns({**docs.flag_columns(), **ord_.day_counts(self.as_of)}))
        out = pack.with_repack(out, self.rules.repack)
        out = inv.open_demand(out, self.as_of, self.rules)
        return out.withColumns(
            {
                "line_po_effective": F.coalesce(F.col("line_po"), F.col("terms_po")),
                "net_value_clp": ord_.net_value_clp(self.rules),
            }
        )

    @cached_property
    def line_results(self) -> DataFrame:
        """Every line-level column of the report, derived from the staged lines as they are read."""
        return self._line_level(self.staged_lines.drop("texts", *FIGURE_COLUMNS))

    def routed(self, lines: DataFrame) -> DataFrame:
        """Lines x routing rows, from the lines' own routes where they carry them."""
        if "routes" not in lines.columns:
            return lines.join(self.routing, "order_id", "left")
        out = lines.select(*[c for c in lines.columns if c != "routes"], F.inline_outer("routes"))
        return out.withColumns(ord_.zone_columns(F.col("region"), self.rules))

    @cached_property
    def order_texts(self) -> DataFrame:
        """Code texts and bill-to name of each header."""
        headers = self.headers.select(
            "order_id", "sales_group", "channel", "division", "delivery_block", F.array_min("bill_to_ids").alias("bill_to")
        )
        bill_to = self.t.customer_master.select(
            F.col("customer_id").alias("bill_to"), F.col("name").alias("bill_to_name")
        )
        described = ord_.code_descriptions(headers, self.t.code_text, self.rules)
        return described.join(bill_to, "bill_to", "left").select("order_id", *TEXT_COLUMNS)

    def core(self) -> DataFrame:
        """The compact line-level fulfilment table."""
        lines = self.line_results
        report_lines = self.with_material_view(self.routed(lines), self.material_view(lines))
        return report_lines.select(
            "order_id",
            "line_no",
            "ship_to",
            "material_id",
            "quantity",
            "valid_until",
            "preferred",
            "zone",
            "shipment_status",
            "on_time",
            "fulfilment",
            "closure",
            "band",
            "line_m3",
            "coverage",
            "positioning",
            "repack_flag",
            "invoiced",
        )

    def report(self) -> DataFrame:
        """The full order-line report: line results, order rollups repeated per line, stock,
        demand and pack analysis of the material.

        The staged lines, which already hold everything about their order, meet one per-material
        table on the material: one exchange of the line table whatever the number of attached
        columns. What a line's own columns determine is derived after it.
        """
        lines = self.line_results
        hist = pack.quantity_histogram(lines)
        profile = pack.material_pack_profile(hist).join(
            pack.suggest_pack_size(hist, self.rules.repack), "material_id", "left"
        )
        view = self.material_view(lines, profile.join(self.material_versions, "material_id", "full"))

        staged = self.staged_lines.drop("bill_to_ids", *SIZE_COLUMNS, *ord_.measure_columns(self.rules))
        rows = staged.select(*[c for c in staged.columns if c not in ("texts", "routes")], "routes", F.inline_outer("texts"))
        rows = rows.select(*[c for c in rows.columns if c != "routes"], F.inline_outer("routes"))
        joined = rows.join(view, "material_id", "left")
        master = F.get("versions", F.col("version"))
        attributes = [c for c in self.material_attrs.columns if c != "material_id"]
        joined = joined.withColumns({c: master[c] for c in attributes}).drop("versions")
        measured = joined.withColumns(ord_.measure_columns(self.rules))
        out = self._line_level(measured).withColumns(ord_.zone_columns(F.col("region"), self.rules))
        out = self._with_positions(out).withColumn("rate", F.col("order_repack_lines") / F.col("order_lines"))
        bands = pack.repack_band_cols(self.rules.repack)
        scoped = {c: F.when(F.col("in_scope"), F.col(c)) for c in PACK_PROFILE_COLUMNS}
        out = out.withColumns(scoped).withColumns(
            {
                "m3_utilisation": F.round(F.col("order_m3") / F.col("max_m3"), 4),
                "kg_utilisation": F.round(F.col("order_kg") / F.col("max_kg"), 4),
                "order_repack_rate": F.round("rate", 4),
                "order_repack_band": bands["band"],
                "order_repack_rank": bands["band_rank"],
            }
        )
        return out.select(*REPORT_COLUMNS)


def fulfilment_by_customer_month(plan: SalesPlan) -> DataFrame:
    """Fill-rate view: lines per bill-to customer, creation month and fulfilment category.

    A line counts once per bill-to entry of its header, and once under NULL without one.
    """
    lines = plan.classified_lines.select(
        F.explode_outer("bill_to_ids").alias("bill_to"),
        F.trunc("created", "month").alias("month"),
        "fulfilment",
        "quantity",
        ord_.net_value_clp(plan.rules).alias("net_value_clp"),
    )
    return lines.groupBy("bill_to", "month", "fulfilment").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("decimal(28,3)").alias("ordered_units"),
        F.sum("net_value_clp").cast("decimal(28,2)").alias("net_value_clp"),
    )


PACK_PROFILE_COLUMNS = (
    "lines_evaluated",
    "multiple_share",
    "top_quantity",
    "top_share",
    "suggested_pack",
    "suggested_share",
)

REPORT_COLUMNS = (
    # Order and dates
    "order_id", "customer_po", "line_po_effective", "incoterm", "created", "guarantee_repaired",
    "requested_date", "preferred", "valid_until", "days_left", "days_late", "first_scheduled",
    # Delivery and fulfilment
    "first_delivery_created", "last_goods_issue", "delivered_qty", "shipment_status",
    "days_to_dispatch", "on_time", "fulfilment",
    # Billing
    "invoice_ids", "invoice_types", "last_invoiced", "invoiced", "credit_note_ids",
    "last_credit_note", "has_credit_note", "return_ids", "last_return", "has_return",
    # Codes
    "sales_group", "sales_group_text", "channel", "channel_text", "division", "division_text",
    "delivery_block", "delivery_block_text", "credit_status", "credit_text",
    # Line
    "line_no", "rejection_code", "rejection_text", "is_closure", "closure",
    # Partners
    "ship_to", "ship_to_name", "ship_to_search_term", "ship_to_search_term_2", "bill_to",
    "bill_to_name", "is_key_account",
    # Material
    "material_id", "description", "material_type", "level_2", "level_3", "level_4", "level_6",
    "stock_policy", "abc_class", "min_order_qty",
    # Routing
    "region", "zone", "centre", "plant", "truck_class", "max_m3", "max_kg",
    # Measures
    "quantity", "sales_unit", "pack_size", "base_quantity", "line_m3", "gross_kg", "net_kg",
    "net_value_clp",
    # Stock
    "transfer_m3", "operations_m3", "tcds_m3", "tcdc_m3", "tcd4_m3", "transfer_units",
    "operations_units", "tcds_units", "tcdc_units", "tcd4_units", "logistics_m3",
    # Demand
    "is_open", "open_units", "open_m3", "seg1_m3", "seg2_m3", "seg3_m3", "seg4_m3", "seg5_m3",
    "seg6_m3", "material_open_orders", "material_demand_m3", "local_stock_m3", "local_demand_m3",
    # Order rollups
    "order_fulfilment", "order_shipment", "order_m3", "order_kg", "m3_utilisation",
    "kg_utilisation",
    # Ageing, coverage and positioning
    "band", "band_rank", "coverage", "positioning",
    # Packing
    "in_scope", "repack_flag", "repack_num", "quantity_type", "full_packs", "loose_pieces",
    "lines_evaluated", "multiple_share", "top_quantity", "top_share", "suggested_pack",
    "suggested_share", "order_repack_lines", "order_lines", "order_repack_rate",
    "order_repack_band", "order_repack_rank",
)
