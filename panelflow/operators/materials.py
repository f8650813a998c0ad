"""Material attributes: dimensions, pack size, minimum order, plant policy and classification.

``material`` holds one row per material with its alternative units, plants, sales data,
characteristics and texts as nested lists. Attributes that depend on one material only are read
with higher-order array functions on that row, so they need neither an explode nor a shuffle.
Only the repeated classification report is aggregated, with partial aggregation so that a
material with very many rows is combined map-side before the exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelflow.config import ExportRules, MaterialRules
from panelflow.functions.cleaning import blank_to_null, lookup, strip_key

LEVELS = ("level_2", "level_3", "level_4", "level_5")


def _entries(list_col: str, cond) -> Column:
    return F.filter(F.col(list_col), cond)


def _max_field(entries: Column, field: str) -> Column:
    return F.array_max(F.transform(entries, lambda e: e[field]))


def unit_m3(rules: MaterialRules = MaterialRules()) -> Column:
    """m3 of one base unit by the lenient rule: listed units are scaled, others taken as m3."""
    factor = F.coalesce(lookup("volume_unit", rules.volume_to_m3), F.lit(1.0))
    return F.coalesce(F.col("volume").cast("double") * factor, F.lit(0.0))


def material_dimensions(material: DataFrame, rules: MaterialRules = MaterialRules()) -> DataFrame:
    """Unit volume in m3 and gross and net unit weight in kg, per material row."""
    kg = lookup("weight_unit", rules.weight_to_kg)
    return material.select(
        "material_id",
        unit_m3(rules).alias("unit_m3"),
        (F.col("gross_weight").cast("double") * kg).alias("unit_gross_kg"),
        (F.col("net_weight").cast("double") * kg).alias("unit_net_kg"),
    )


def pack_size_col(rules: MaterialRules = MaterialRules()) -> Column:
    """Pieces per pack: the greatest numerator of the material's pack unit entries."""
    return _max_field(_entries("units", lambda u: u["unit"] == rules.pack_unit), "numerator")


def pack_size_by_material(material: DataFrame, rules: MaterialRules = MaterialRules()) -> DataFrame:
    """Materials with a pack unit entry and their pack size."""
    has_pack = F.exists("units", lambda u: u["unit"] == rules.pack_unit)
    return material.where(has_pack).select("material_id", pack_size_col(rules).alias("pack_size"))


def _sales_entries(rules: MaterialRules) -> Column:
    return _entries(
        "sales", lambda s: (s["sales_org"] == rules.sales_org) & (s["channel"] == rules.channel)
    )


def min_order_col(rules: MaterialRules = MaterialRules()) -> Column:
    return _max_field(_sales_entries(rules), "min_order_qty")


def min_order_quantity(material: DataFrame, rules: MaterialRules = MaterialRules()) -> DataFrame:
    """Minimum order quantity for one sales organisation and channel; repeats collapse."""
    return material.where(F.size(_sales_entries(rules)) > 0).select(
        "material_id", min_order_col(rules).alias("min_order_qty")
    )


def plant_policy(material: DataFrame, rules: MaterialRules = MaterialRules()) -> DataFrame:
    """Stocking policy and ABC class of each material at one plant, from its first entry for it."""
    return material.select("material_id", plant_policy_col(rules).alias("entry")).where("entry IS NOT NULL").select(
        "material_id", "entry.stock_policy", "entry.abc_class"
    )


def plant_policy_col(rules: MaterialRules = MaterialRules()) -> Column:
    """The plant entry of a material as a struct, NULL when it has none."""
    return F.get(_entries("plants", lambda p: p["plant"] == rules.plant), 0)


def description_col(rules: MaterialRules = MaterialRules()) -> Column:
    """Text of the material in the report language, the greatest if there are several."""
    return _max_field(_entries("texts", lambda t: t["language"] == rules.language), "text")


def _characteristic_entries(rules: MaterialRules) -> Column:
    return _entries(
        "characteristics",
        lambda c: (c["characteristic"] == rules.characteristic)
        & (c["class_type"] == rules.class_type),
    )


def characteristic_code_col(rules: MaterialRules = MaterialRules()) -> Column:
    return _max_field(_characteristic_entries(rules), "code")


def characteristic_text_col(rules: MaterialRules = MaterialRules()) -> Column:
    """Text of the greatest code of one characteristic, else the code itself."""
    entries = _characteristic_entries(rules)
    code = _max_field(entries, "code")
    text = F.array_max(
        F.transform(F.filter(entries, lambda c: c["code"] == code), lambda c: c["code_text"])
    )
    return F.coalesce(text, code)


def characteristic_level(material: DataFrame, rules: MaterialRules = MaterialRules()) -> DataFrame:
    """Greatest value of one classification characteristic per material, with its text."""
    return material.where(F.size(_characteristic_entries(rules)) > 0).select(
        "material_id",
        characteristic_code_col(rules).alias("code"),
        characteristic_text_col(rules).alias("text"),
    )


def normalised_classification(material_class: DataFrame) -> DataFrame:
    """Classification rows keyed by the stripped material id, with blank levels as NULL."""
    return material_class.select(
        strip_key("material_id").alias("material_key"),
        *[blank_to_null(c).alias(c) for c in LEVELS],
    )


def modal_classification(material_class: DataFrame) -> DataFrame:
    """The most frequent whole tuple of levels 2 to 5 per material.

    Ties go to the smallest tuple in ascending order with NULLs first. Both steps are
    aggregations with a map-side partial phase; a material with millions of rows is reduced to
    its distinct tuples before anything is shuffled.
    """
    return modal_from_normalised(normalised_classification(material_class))


def modal_from_normalised(rows: DataFrame) -> DataFrame:
    """Modal classification of rows already keyed by ``material_key`` with clean levels."""
    counted = rows.groupBy("material_key", *LEVELS).agg(F.count(F.lit(1)).alias("rows_for_tuple"))
    best = F.min(F.struct((-F.col("rows_for_tuple")).alias("neg"), *LEVELS))
    return counted.groupBy("material_key").agg(best.alias("m")).select(
        "material_key",
        *[F.col("m")[c].alias(c) for c in LEVELS],
        (-F.col("m.neg")).alias("rows_for_tuple"),
    )


def classification_conflict_profile(material_class: DataFrame) -> DataFrame:
    """Rows, distinct level tuples and conflicting levels 2 and 3 per material."""
    counted = normalised_classification(material_class).groupBy("material_key", *LEVELS).agg(
        F.count(F.lit(1)).alias("n")
    )
    return counted.groupBy("material_key").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("tuples"),
        (F.size(F.collect_set(F.struct("level_2", "level_3"))) > 1).alias("conflict_2_3"),
    )


def m3_per_base_cascade(rules: ExportRules = ExportRules()) -> tuple[Column, Column]:
    """m3 per base unit through four ordered fallbacks, and the name of the one used.

    Unit entries give denominator / numerator (the inverse ratio), the greatest if several
    qualify; the master volume is the last resort.
    """

    def from_units(units: tuple[tuple[str, float], ...]) -> Column:
        codes = [u for u, _ in units]
        entries = F.filter("units", lambda u: u["unit"].isin(codes))
        ratios = F.transform(
            entries,
            lambda u: F.when(
                u["numerator"] != 0,
                u["denominator"].cast("double") / u["numerator"].cast("double"),
            )
            * lookup(u["unit"], units),
        )
        return F.array_max(ratios)

    all_units = rules.m3_units + rules.dm3_units + rules.cm3_units
    master = F.when(
        F.col("volume") != 0, F.col("volume").cast("double") * lookup("volume_unit", all_units)
    )
    steps = [
        ("MARM_M3", from_units(rules.m3_units)),
        ("MARM_DM3", from_units(rules.dm3_units)),
        ("MARM_CM3", from_units(rules.cm3_units)),
        ("MARA_VOLUM", master),
    ]
    value = F.coalesce(*[v for _, v in steps])
    method = None
    for name, v in steps:
        method = F.when(v.isNotNull(), name) if method is None else method.when(v.isNotNull(), name)
    return value, method


def export_volume_cascade(material: DataFrame, rules: ExportRules = ExportRules()) -> DataFrame:
    """Per material, m3 per base unit and the method that gave it."""
    value, method = m3_per_base_cascade(rules)
    return material.select("material_id", value.alias("m3_per_base"), method.alias("method"))


def material_master_dimension(
    material: DataFrame,
    material_class: DataFrame,
    rules: MaterialRules = MaterialRules(),
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """One cleaned row per material with every attribute the reports reuse.

    Everything but the classification comes from the material row itself; the modal
    classification is joined on the stripped key, one row per material on each side.
    ``keep`` names raw material columns to carry along (such as the unit list).
    """
    kg = lookup("weight_unit", rules.weight_to_kg)
    policy = plant_policy_col(rules)
    base = material.select(
        "material_id",
        "material_type",
        "base_unit",
        description_col(rules).alias("description"),
        unit_m3(rules).alias("unit_m3"),
        (F.col("gross_weight").cast("double") * kg).alias("unit_gross_kg"),
        (F.col("net_weight").cast("double") * kg).alias("unit_net_kg"),
        pack_size_col(rules).alias("pack_size"),
        min_order_col(rules).alias("min_order_qty"),
        policy["stock_policy"].alias("stock_policy"),
        policy["abc_class"].alias("abc_class"),
        F.when(F.size(_characteristic_entries(rules)) > 0, characteristic_text_col(rules)).alias(
            "level_6"
        ),
        strip_key("material_id").alias("material_key"),
        *keep,
    )
    modal = modal_classification(material_class).drop("rows_for_tuple")
    return base.join(modal, "material_key", "left").select(
        "material_id",
        "material_type",
        "base_unit",
        "description",
        "unit_m3",
        "unit_gross_kg",
        "unit_net_kg",
        "pack_size",
        "min_order_qty",
        "stock_policy",
        "abc_class",
        *LEVELS,
        "level_6",
        *keep,
    )
