"""Business rules as configuration.

Every code, label and threshold the reports use lives here, in frozen dataclasses, so a team can
change a plant, a zone or a cut-off without touching the operators. The defaults describe the
domestic and export business of one wood-panel company; the reporting date (``as_of``) is never a
default of the rules and is always passed by the caller.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

# The day the ERP replica was taken; the default reporting date of the scheduled jobs.
REPLICA_DAY = date(2026, 6, 15)


@dataclass(frozen=True)
class Zone:
    name: str
    regions: tuple[str, ...]
    centre: str | None
    truck_class: str | None
    max_m3: int | None
    max_kg: int | None


# Logistics zones by ship-to region, the centre that supplies them and its truck class.
DEFAULT_ZONES: tuple[Zone, ...] = (
    Zone("Zona Metropolitana", ("13", "SA"), "TCDS", "21", 17, 16000),
    Zone("Zona Centro Norte", ("05", "06", "18"), "TCDS", "21", 17, 16000),
    Zone("Zona Norte Chico", ("03", "04"), "TCDC_TCD4", "20", 44, 28000),
    Zone("Zona Norte Grande", ("01", "02", "15", "17"), "TCDC_TCD4", "20", 44, 28000),
    Zone("Zona Centro Sur", ("07", "08", "19", "20", "21"), "TCDC_TCD4", "20", 44, 28000),
    Zone("Zona Sur", ("09", "10", "14", "22", "23"), "TCDC_TCD4", "20", 44, 28000),
    Zone("Zona Austral", ("11", "12", "16", "24"), "TCDC_TCD4", "20", 44, 28000),
)
UNCONFIGURED_ZONE = "Región No Configurada"

# Rejection reasons of order lines: code, description and whether the code is an automatic
# closure. Single-character codes are matched exactly, so '01' is not '1'.
REJECTION_REASONS: tuple[tuple[str, str, bool], ...] = (
    ("70", "Cierre", True),
    ("24", "Cliente no recibe por contingencia", False),
    ("12", "Precio erróneo", False),
    ("17", "Eliminado por cliente", False),
    ("ZD", "Bloqueo posición pedido", False),
    ("50", "Operación por aclarar", False),
    ("22", "Documento ilegible", False),
    ("20", "Orden vencida", True),
    ("13", "Flete erróneo", False),
    ("55", "Falta stock", False),
    ("18", "Embalaje no corresponde", False),
    ("57", "Documento muy antiguo", True),
    ("15", "Producto discontinuado", False),
    ("23", "Documento duplicado", False),
    ("11", "Envío de reemplazo para el cliente", False),
    ("19", "Error en condición de pago", False),
    ("0", "Asignado internamente por el sistema", False),
    ("10", "Pedido de cliente improcedente", False),
    ("14", "Producto sin stock", False),
    ("ZN", "Cambio de material por otro", False),
    ("ZE", "Administrativo", False),
    ("26", "No consolidable", False),
    ("1", "Fecha de entrega demasiado tarde", True),
    ("ZH", "Pedido test", False),
)

# Header credit status codes and their descriptions.
CREDIT_TEXTS: tuple[tuple[str, str], ...] = (("A", "OK"), ("B", "Bloqueado"), ("D", "Liberado"))


@dataclass(frozen=True)
class MaterialRules:
    """Which entries of the nested material lists the reports read."""

    pack_unit: str = "PAK"
    sales_org: str = "CL11"
    channel: str = "84"
    plant: str = "TCDS"
    characteristic: str = "RG_NIVELRG"
    class_type: str = "001"
    language: str = "S"
    # Lenient unit factors of the sales report: volume to m3, weight to kg. Any other volume
    # unit is taken as m3 as it stands; any other weight unit gives no weight.
    volume_to_m3: tuple[tuple[str, float], ...] = (("CDM", 0.001), ("CM3", 0.000001))
    weight_to_kg: tuple[tuple[str, float], ...] = (
        ("KG", 1.0),
        ("G", 0.001),
        ("TO", 1000.0),
        ("TON", 1000.0),
    )


@dataclass(frozen=True)
class StockRules:
    """Location buckets of stock (plant and storage location)."""

    transfer_plants: tuple[str, ...] = ("TCP1", "TCP5", "TCP7")
    transfer_prefix: str = "PPT"
    operations_prefix: str = "PAP"
    damage_locations: tuple[str, ...] = ("V111", "V112")
    tcds_plant: str = "TCDS"
    tcdc_plant: str = "TCDC"
    tcd4_plant: str = "TCD4"
    tcdc_extra_plant: str = "TCP7"
    tcdc_extra_locations: tuple[str, ...] = ("V001", "V004")


@dataclass(frozen=True)
class RepackRules:
    """Which order lines are checked against the pack size, and how orders are banded."""

    families: tuple[str, ...] = ("AGLOMERADO", "MDF")
    subfamilies: tuple[str, ...] = ("RECUBIERTO", "DESNUDO")
    sales_unit: str = "ST"
    excluded_channels: tuple[str, ...] = ("15", "19")
    coverage: float = 0.8
    # Order repack-rate bands: inclusive upper bound of the rate, label; the last has no bound.
    rate_bands: tuple[tuple[float | None, str], ...] = (
        (0.0, "0%"),
        (0.2, "Hasta 20%"),
        (0.4, "20-40%"),
        (0.6, "40-60%"),
        (0.8, "60-80%"),
        (None, "Sobre 80%"),
    )


@dataclass(frozen=True)
class SalesRules:
    """Scope, deadlines, routing and classification rules of the domestic sales report."""

    order_type: str = "ZPN"
    sales_org: str = "CL11"
    start: date = date(2026, 1, 1)
    key_accounts: tuple[str, ...] = ("0001000000",)
    typo_year: int | None = 2027
    sentinel_dates: tuple[date, ...] = (date(1, 1, 1), date(9999, 12, 31))
    default_validity_days: int = 60
    max_guarantee_days: int = 360
    header_line: str = "000000"
    ship_to_role: str = "WE"
    bill_to_role: str = "RE"
    language: str = "S"
    pickup_incoterms: tuple[str, ...] = ("CCR", "CIR")
    delivery_edge: str = "J"
    invoice_edge: str = "M"
    credit_note_types: tuple[str, ...] = ("ZNC",)
    return_types: tuple[str, ...] = ("ZDEV", "ZDV1")
    cancellation_types: tuple[str, ...] = ("S1",)
    # Inclusive upper cuts, in days, of the ageing bands and the open-demand segments.
    day_cuts: tuple[int, ...] = (7, 15, 30, 45, 60)
    positioning_threshold: float = 0.5
    # Stock buckets that each supplying centre ships from.
    centre_buckets: tuple[tuple[str, tuple[str, ...]], ...] = (
        ("TCDS", ("tcds",)),
        ("TCDC_TCD4", ("tcdc", "tcd4")),
    )
    currency_factor: int = 100
    zones: tuple[Zone, ...] = DEFAULT_ZONES
    rejection_reasons: tuple[tuple[str, str, bool], ...] = REJECTION_REASONS
    credit_texts: tuple[tuple[str, str], ...] = CREDIT_TEXTS
    materials: MaterialRules = field(default_factory=MaterialRules)
    stock: StockRules = field(default_factory=StockRules)
    repack: RepackRules = field(default_factory=RepackRules)

    @property
    def closure_codes(self) -> tuple[str, ...]:
        return tuple(code for code, _, closes in self.rejection_reasons if closes)


@dataclass(frozen=True)
class StockReportRules:
    """The stock-by-family report: one material type and its sellable stock."""

    material_type: str = "Z903"
    obsolete_policy: str = "D"
    always_listed_policies: tuple[str, ...] = ("P", "S")
    materials: MaterialRules = field(default_factory=MaterialRules)
    stock: StockRules = field(default_factory=StockRules)


@dataclass(frozen=True)
class ExportRules:
    """The export-order tracking report."""

    window_months: int = 6
    order_key_width: int = 10
    line_key_width: int = 6
    blocked_code: str = "B"
    truck_vessel: str = "CAMION"
    no_booking_marker: str = "SIN_BOOKING"
    sea_transport_type: str = "ZCL1"
    sea_transport_mode: str = "32"
    delivery_edge: str = "J"
    # m3 per unit of each volume unit when the strict cascade reads unit entries or the master.
    m3_units: tuple[tuple[str, float], ...] = (("M3", 1.0),)
    dm3_units: tuple[tuple[str, float], ...] = (("DM3", 0.001), ("CDM", 0.001), ("L", 0.001))
    cm3_units: tuple[tuple[str, float], ...] = (("CM3", 0.000001),)


@dataclass(frozen=True)
class CompanyProfile:
    """How customs lines are attributed to one exporting company."""

    tax_ids: tuple[str, ...] = ("76512348",)
    name: str = "VETALCO"
    brand: str = "VETALCO"
    method_notes: tuple[str, ...] = (
        "Source: national customs export declarations, all product families.",
        "Tax ids lose a trailing '.0' before attribution; the raw id is kept in tax_id_raw.",
        "Rows match on the tax id prefix, the party name or the brand and variety.",
        "FOB per m3 uses only rows that report a volume; FOB per kg uses all rows.",
        "Geometric m3 is the bounding box of linear-feet rows: feet x 0.3048 x mm / 1000 x "
        "inches x 0.0254; it is an upper bound of the real volume.",
    )


# Companies that the customs analysis is run for, by name.
COMPANIES: dict[str, CompanyProfile] = {
    "VETALCO": CompanyProfile(),
    "BRUMAL": CompanyProfile(tax_ids=("70000000", "70009973"), name="BRUMAL", brand="BRUMAL"),
}


@dataclass(frozen=True)
class CustomsRules:
    """Reading of the free-text measures and units of customs lines."""

    linear_feet_units: tuple[str, ...] = ("LF", "PLF")
    linear_feet_pattern: str = r"P[IE]{2}L?\s*LIN|PIE LI"
    foot_m: float = 0.3048
    inch_m: float = 0.0254
