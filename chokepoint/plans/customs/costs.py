"""Year-over-year price and volume variance analysis of import costs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from chokepoint.functions.numbers import read_number, sum_columns
from chokepoint.operators.cleaning import with_non_null_column
from chokepoint.plans.customs.lines import get_positive_imports
from chokepoint.sources.raw import read_tables

TAX_COLUMNS = ("generalcustomstax", "purchasetax", "vat")
COST_GROUP_KEYS = ("commodity", "currencycode")
SUPPLY_LINE_KEYS = (
    *COST_GROUP_KEYS,
    "customsitem_8_digits",
    "origin_country",
    "quantity_measurementunitid",
)


def build_cost_bridge(
    customs_lines_df: DataFrame, code_maps_df: DataFrame
) -> DataFrame:
    """Decompose the year-over-year change in tax-inclusive cost per commodity, currency and month.

    For supply lines present in both months, the change is split into a volume effect (at the prior-year price) and
    a price effect. All other supply lines count as new or lost.
    """
    priced_df = with_non_null_column(
        get_positive_imports(customs_lines_df, code_maps_df),
        "amount",
        read_number(col("currencyamount")),
    )
    cost = sum(
        (coalesce(read_number(col(tax)), lit(0.0)) for tax in TAX_COLUMNS),
        col("amount"),
    )
    # Emit each row for its own month and as the prior-year value 12 months later, to avoid a self-join.
    stacked_df = (
        priced_df.filter("amount > 0")
        .withColumn("cost", cost)
        .selectExpr(
            *SUPPLY_LINE_KEYS,
            """stack(2, report_date, quantity, cost, NULL, NULL, add_months(report_date, 12), NULL, NULL, quantity, cost)
        AS (report_date, quantity, cost, prev_quantity, prev_cost)""",
        )
    )
    supply_lines_df = stacked_df.groupBy(*SUPPLY_LINE_KEYS, "report_date").agg(
        *sum_columns("quantity", "cost", "prev_quantity", "prev_cost")
    )
    effects = {
        "volume_effect": "(quantity - prev_quantity) * prev_cost / prev_quantity",
        "price_effect": "cost - quantity * prev_cost / prev_quantity",
        "new_cost": "if(prev_cost IS NULL, cost, 0)",
        "lost_cost": "if(cost IS NULL, prev_cost, 0)",
    }
    bridge_df = supply_lines_df.groupBy(*COST_GROUP_KEYS, "report_date").agg(
        *sum_columns("cost", "prev_cost"),
        *(
            F.expr(f"coalesce(sum({expr}), 0) AS {name}")
            for name, expr in effects.items()
        ),
    )
    return bridge_df.dropna(subset=["cost", "prev_cost"])


def import_cost_bridge(spark: SparkSession, input_dir: str) -> DataFrame:
    """Attribute the year-over-year change in monthly import costs to volume, price, and new and lost supply lines."""
    return build_cost_bridge(
        *read_tables(spark, input_dir, "customs_lines", "code_maps")
    )
