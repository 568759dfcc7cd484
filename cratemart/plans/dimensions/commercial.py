"""Sales channel, promotion and strategic customer cluster dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratemart.operators.weights import with_share
from cratemart.plans.staging.masters import get_list_entries, entry_code
from cratemart.policy import ACTIVE, NO_PROMOTION
from cratemart.sources.literal import create_literal_df
from cratemart.sources.raw import RawTables
from cratemart.sources.sink import MartTable

DIM_CHANNEL = MartTable(
    "dim_channel",
    """
    channel_id bigint, channel_code string, name string, weight float, weight_share float,
    target_segments string, low_ticket boolean, status string
    """,
)
DIM_PROMOTION = MartTable(
    "dim_promotion",
    """
    promo_code string, promo_id bigint, name string, description string, uplift_factor float,
    use_probability float, active boolean
    """,
)
DIM_CLUSTER = MartTable(
    "dim_cluster",
    "cluster_id tinyint, name string, description string, priority tinyint",
)

# Strategic clusters as (id, name, description). The id is also the priority.
CLUSTERS = (
    (1, "VIP - Estratégico", "Alto volumen, alta frecuencia, alta rentabilidad"),
    (2, "Desarrollo", "Volumen medio, potencial de crecimiento"),
    (3, "Estándar", "Compra recurrente promedio, mantenimiento"),
    (4, "Ocasional / Riesgo", "Baja frecuencia, bajo volumen o riesgo de churn"),
)

NO_PROMOTION_DESCRIPTION = "Venta regular sin descuento ni incentivo promocional"


def build_channels(master_lists: DataFrame) -> DataFrame:
    """Build one row per channel, with its market share and comma-separated target segments."""
    return with_share(get_list_entries(master_lists, "channel")).select(
        F.col("entry_id").alias("channel_id"),
        entry_code("CAN", 2).alias("channel_code"),
        "name",
        "weight",
        "weight_share",
        F.array_join("segments", ",").alias("target_segments"),
        F.col("flag").alias("low_ticket"),
        F.lit(ACTIVE).alias("status"),
    )


def build_promotions(master_lists: DataFrame) -> DataFrame:
    """Build one row per promotion, plus the default row PROM-000 for unpromoted sales."""
    description = F.concat(
        F.lit("Promoción '"),
        "name",
        F.lit("' con impacto estimado de "),
        F.col("pct").cast("decimal(11,1)").cast("string"),
        F.lit("% sobre la venta base"),
    )
    promotions = get_list_entries(master_lists, "promotion").select(
        entry_code("PROM", 3).alias("promo_code"),
        F.col("entry_id").alias("promo_id"),
        "name",
        description.alias("description"),
        (1 + F.col("rate")).alias("uplift_factor"),
        (F.col("pct") / 100).alias("use_probability"),
        F.lit(True).alias("active"),
    )
    default_row = (
        "PROM-000",
        None,
        NO_PROMOTION,
        NO_PROMOTION_DESCRIPTION,
        1.0,
        0.0,
        True,
    )
    default_df = create_literal_df(
        master_lists.sparkSession, [default_row], DIM_PROMOTION.columns
    )
    return default_df.unionByName(promotions)


def build_clusters(spark: SparkSession) -> DataFrame:
    """Build one row for each of the four strategic clusters."""
    clusters = create_literal_df(
        spark, CLUSTERS, "cluster_id int, name string, description string"
    )
    return clusters.withColumn("priority", F.col("cluster_id"))


def dim_channel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the sales channel dimension with market shares and target segments."""
    return DIM_CHANNEL.publish(
        build_channels(RawTables(spark, data_dir).master_lists), output_dir
    )


def dim_promotion(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the promotion dimension with planned uplift and a default row for unpromoted sales."""
    promotions = build_promotions(RawTables(spark, data_dir).master_lists)
    return DIM_PROMOTION.publish(promotions, output_dir)
