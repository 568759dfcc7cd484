"""Product dimension with reporting categories, excise tax and seasonality."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratemart.functions.text import recode
from cratemart.operators.checks import require_unique
from cratemart.operators.lookup import enrich
from cratemart.operators.weights import with_share
from cratemart.plans.staging.masters import get_list_entries
from cratemart.sources.raw import RawTables
from cratemart.sources.sink import MartTable

DIM_PRODUCT = MartTable(
    "dim_product",
    """
    sku string, name string, brand string, category string, global_category string,
    list_price decimal(12,2), unit_cost decimal(12,2), isc_applies boolean,
    isc_rate decimal(5,4), season_factor float, weight_share float
    """,
)

# Maps each catalogue category to (tax group, reporting category).
CATEGORY_MAP = {
    "Refrescos": ("CSD", "CSD (Gaseosas)"),
    "Refrescos_Lig": ("CSD", "CSD (Gaseosas)"),
    "Agua": ("AGUA", "Agua Purificada"),
    "Agua_Embotellada": ("AGUA", "Agua Purificada"),
    "Jugos": ("JUGO", "Jugos/Néctares"),
    "Energizantes": ("ENERGIZANTE", "Energizantes"),
    "Isotónicos": ("ISOTÓNICO", "Isotónicos"),
    "Té": ("TÉ LISTO PARA BEBER", "Té y RTD Té"),
    "Lácteos": ("BEBIDA VEGETAL", "Lácteos y Bebida Vegetal RTD"),
    "Bebida Vegetal RTD": ("BEBIDA VEGETAL", "Lácteos y Bebida Vegetal RTD"),
    "Malta": ("MALTA", "Malta"),
    "Agua Saborizada": ("AGUA SABORIZADA", "Agua Saborizada"),
}
TAX_GROUPS = {category: group for category, (group, _) in CATEGORY_MAP.items()}
GLOBAL_CATEGORIES = {
    category: global_category for category, (_, global_category) in CATEGORY_MAP.items()
}

# Seasonality multipliers by reporting category; unlisted categories default to 1.0.
CATEGORY_SEASON_FACTORS = {"Energizantes": 1.15, "Isotónicos": 1.10, "RTD Café": 0.85}

EXCISE_KEY = ("brand", "tax_group")


def _map_category(mapping: dict[str, str], null_default: str) -> Column:
    return F.coalesce(
        recode("category", mapping, F.col("category")), F.lit(null_default)
    )


def with_excise_key(products: DataFrame) -> DataFrame:
    """Uppercase `brand` and add `tax_group` to form the join key for excise rates."""
    return products.withColumns(
        {"brand": F.upper("brand"), "tax_group": _map_category(TAX_GROUPS, "OTRO")}
    )


def get_excise_rates(master_lists: DataFrame) -> DataFrame:
    """Return excise rates keyed by `brand` and `tax_group`. Keys may be duplicated."""
    return get_list_entries(master_lists, "excise").select(
        F.upper("name").alias("brand"),
        F.upper("parent").alias("tax_group"),
        "entry_id",
        F.col("flag").alias("isc_applies"),
        F.col("rate").alias("isc_rate"),
    )


def build_products(products: DataFrame, master_lists: DataFrame) -> DataFrame:
    """Build one row per product. Unmapped categories keep their name; null ones become 'Otros'.

    If several excise entries match a product, the first is used. Joining all of them would
    duplicate the product and inflate its share of the sales weights.
    """
    with_excise = enrich(
        with_excise_key(with_share(products)),
        get_excise_rates(master_lists),
        EXCISE_KEY,
        on_duplicate="first",
        first_by="entry_id",
        defaults={"isc_applies": False, "isc_rate": 0},
    )
    categorised = with_excise.withColumn(
        "global_category", _map_category(GLOBAL_CATEGORIES, "Otros")
    )
    return categorised.withColumn(
        "season_factor", recode("global_category", CATEGORY_SEASON_FACTORS, 1.0)
    )


def dim_product(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the product dimension with reporting category, excise tax, seasonality and sales share.

    Raises `DataError` if the catalogue has a duplicate SKU, which would double-count its sales.
    """
    raw = RawTables(spark, data_dir)
    require_unique(raw.products, "sku")
    return DIM_PRODUCT.publish(
        build_products(raw.products, raw.master_lists), output_dir
    )
