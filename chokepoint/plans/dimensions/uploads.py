"""Load uploaded CSV files using a declared layout.

Columns are read by position, because headers in manually created sheets contain spaces, trailing blanks and typos.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from chokepoint.functions.dates import MONTH_FIRST, YEAR_FIRST_PADDED, DatePattern
from chokepoint.operators.cleaning import conform_to_schema
from chokepoint.plans.dimensions.crosswalk import CROSSWALK
from chokepoint.sources.csv_files import read_positional_csv
from chokepoint.sources.datasets import STATE, Dataset


@dataclass(frozen=True)
class UploadLayout:
    """Layout of an uploaded file: the target dataset, which defines the column order, and the date format."""

    dataset: Dataset
    dates: DatePattern = MONTH_FIRST


CROSSWALK_SHEET = UploadLayout(CROSSWALK)

TRANSPORT_MODES = UploadLayout(
    Dataset(
        "transport_modes",
        """commodity string, baltic_dry string, containerized_freight string, baltic_clean_tanker string,
        baltic_dirty_tanker string, commodity_domain string""",
    )
)

BILLING = UploadLayout(
    Dataset(
        "billing",
        """date date, customer_id string, customer_name string, customer_region string, segment string,
        service_line string, revenue_goal decimal(18,4), billed_amount decimal(18,4), cost decimal(18,4),
        channel string, distinct_id bigint""",
        roles={"customer_region": STATE},
    )
)

PEOPLE = UploadLayout(
    Dataset(
        "people",
        """date date, employee_name string, employee_id string, tenure bigint,
        monthly_compensation decimal(18,4), date_of_birth date, gender string, education string,
        event_type string, region string, business_function string, job_family string, job_level string,
        notes string, is_unique string""",
        roles={"region": STATE},
    ),
    dates=YEAR_FIRST_PADDED,
)

OPPORTUNITIES = UploadLayout(
    Dataset(
        "opportunities",
        """date date, salesperson string, lead_name string, segment string, region string, target_close date,
        forecasted_monthly_revenue bigint, opportunity_stage string, weighted_revenue bigint,
        is_closed string, active_item string, is_latest bigint""",
        roles={"region": STATE},
    )
)

WEB_TRAFFIC = UploadLayout(
    Dataset(
        "web_traffic",
        """date date, new_visitors_seo bigint, new_visitors_cpc bigint, new_visitors_social_media bigint,
        return_visitors bigint, twitter_mentions bigint, twitter_followers_adds bigint,
        twitter_followers_cumulative bigint, mailing_list_adds bigint, mailing_list_cumulative bigint,
        website_pageviews bigint, website_visits bigint, website_unique_visits bigint, mobile_uniques bigint,
        tablet_uniques bigint, desktop_uniques bigint, free_sign_up bigint, paid_conversion bigint,
        events string""",
    )
)

LAYOUTS = {
    layout.dataset.name: layout
    for layout in (
        CROSSWALK_SHEET,
        TRANSPORT_MODES,
        BILLING,
        PEOPLE,
        OPPORTUNITIES,
        WEB_TRAFFIC,
    )
}


def load_upload(
    spark: SparkSession,
    path: str,
    layout: UploadLayout,
    output_dir: str | None = None,
    strict: bool = False,
    multiline: bool = True,
) -> DataFrame:
    """Read the CSV files at `path`, apply the layout's schema and column roles, and overwrite its table.

    Unparseable values become null and their rows are kept; with `strict` they fail the load instead.
    """
    dataset = layout.dataset
    raw_df = read_positional_csv(
        spark, path, dataset.schema().names, multiline=multiline
    )
    return dataset.publish(
        conform_to_schema(raw_df, dataset.columns, dates=[layout.dates], strict=strict),
        output_dir,
    )
