"""Registry of the jobs that run on a directory of raw tables, indexed by subject and by name."""

from chokepoint.plans.commentary.notes import (
    agri_outlook,
    commodity_summaries,
    digital_summaries,
    freight_outlook,
    freight_summaries,
)
from chokepoint.plans.customs.costs import import_cost_bridge
from chokepoint.plans.customs.forecast import import_quantity_forecast
from chokepoint.plans.customs.origins import (
    customs_rollup,
    import_event_exposure,
    import_origin_concentration,
)
from chokepoint.plans.customs.score import import_origin_shortfall, import_score
from chokepoint.plans.customs.tables import customs_detail, customs_month_reload
from chokepoint.plans.dimensions.crosswalk import crosswalk_fanout_audit
from chokepoint.plans.dimensions.goods import goods_map_conflicts
from chokepoint.plans.events.activity import event_activity_change, event_map_cells
from chokepoint.plans.events.actors import event_actor_groups, frequent_event_actors
from chokepoint.plans.events.regions import event_actor_regions
from chokepoint.plans.events.tables import geo_events_archive, geo_events_live
from chokepoint.plans.freight.quotes import freight_history, freight_index_normalized
from chokepoint.plans.freight.score import shipping_score, shipping_score_backtest
from chokepoint.plans.freight.sensitivity import freight_price_sensitivity
from chokepoint.plans.freight.validation import freight_quote_validation
from chokepoint.plans.news.classifier import bad_news_classifier
from chokepoint.plans.news.reaction import news_price_reaction
from chokepoint.plans.news.score import (
    mining_news_score,
    news_score,
    news_score_backtest,
)
from chokepoint.plans.news.tables import commodity_name_audit, mining_news, news_feed
from chokepoint.plans.overview.audit import (
    date_format_audit,
    feed_freshness,
    repeated_row_audit,
)
from chokepoint.plans.overview.board import risk_board, risk_board_changes
from chokepoint.plans.overview.hit_rates import import_warning_hit_rate
from chokepoint.plans.overview.panel import (
    commodity_month_panel,
    origin_country_profile,
)
from chokepoint.plans.overview.refresh import dataset_refresh, score_refresh
from chokepoint.plans.overview.rules import score_rule_changes
from chokepoint.plans.overview.versions import dataset_version_diff
from chokepoint.plans.prices.forecasts import (
    digital_forecasts,
    forecast_accuracy,
    freight_forecasts,
    price_forecasts,
)
from chokepoint.plans.prices.history import (
    digital_prices,
    enriched_prices,
    monthly_price_bars,
    price_history,
)
from chokepoint.plans.prices.movements import (
    latest_prices,
    price_alert_episodes,
    price_return_correlation,
    price_volatility,
)
from chokepoint.plans.prices.score import digital_price_score, price_score
from chokepoint.plans.prices.upkeep import price_bar_upsert, price_bar_validation
from chokepoint.plans.supply.changes import (
    agri_supply_changes,
    industrial_supply_changes,
    oil_supply_changes,
    supply_detail,
)
from chokepoint.plans.supply.farm import (
    agri_balance,
    agri_balance_sheet,
    supply_revision_history,
)
from chokepoint.plans.supply.previous import agri_previous_reports
from chokepoint.plans.supply.score import (
    country_supply_score,
    supply_balance,
    supply_score,
)
from chokepoint.plans.trade.markets import (
    approx_trade_lanes,
    approx_unit_value_quantiles,
    exporter_profile_clusters,
    top_exporters,
)
from chokepoint.plans.trade.network import (
    exporter_network_rank,
    upstream_supplier_tiers,
)
from chokepoint.plans.trade.nowcast import export_nowcast
from chokepoint.plans.trade.quality import (
    export_unit_value_outliers,
    import_unit_mix,
    reporting_gaps,
    unmapped_trade_codes,
)
from chokepoint.plans.trade.score import (
    export_lane_change,
    export_score,
    export_score_restatement,
)
from chokepoint.plans.trade.tables import (
    export_detail,
    export_totals_merge,
    trade_availability,
)
from chokepoint.streaming.corroboration import stream_news_corroboration
from chokepoint.streaming.events import stream_event_bursts
from chokepoint.streaming.markets import (
    stream_freight_ingest,
    stream_news_windows,
    stream_weekly_price_bars,
)
from chokepoint.streaming.supplies import stream_import_totals, stream_oil_latest

JOBS_BY_SUBJECT = {
    "overview": (
        score_refresh,
        dataset_refresh,
        risk_board,
        risk_board_changes,
        date_format_audit,
        feed_freshness,
        repeated_row_audit,
        score_rule_changes,
        commodity_month_panel,
        origin_country_profile,
        import_warning_hit_rate,
        dataset_version_diff,
    ),
    "prices": (
        price_score,
        digital_price_score,
        price_history,
        enriched_prices,
        digital_prices,
        price_forecasts,
        digital_forecasts,
        freight_forecasts,
        monthly_price_bars,
        latest_prices,
        price_bar_validation,
        price_alert_episodes,
        forecast_accuracy,
        price_return_correlation,
        price_volatility,
        price_bar_upsert,
    ),
    "news": (
        news_score,
        mining_news_score,
        news_feed,
        mining_news,
        commodity_name_audit,
        news_score_backtest,
        news_price_reaction,
        bad_news_classifier,
    ),
    "freight": (
        shipping_score,
        freight_history,
        freight_quote_validation,
        freight_index_normalized,
        shipping_score_backtest,
        freight_price_sensitivity,
    ),
    "customs": (
        import_score,
        customs_detail,
        import_origin_shortfall,
        import_origin_concentration,
        customs_rollup,
        import_event_exposure,
        customs_month_reload,
        import_quantity_forecast,
        import_cost_bridge,
    ),
    "trade": (
        export_score,
        trade_availability,
        export_detail,
        unmapped_trade_codes,
        import_unit_mix,
        reporting_gaps,
        export_lane_change,
        export_score_restatement,
        top_exporters,
        export_unit_value_outliers,
        export_totals_merge,
        approx_trade_lanes,
        approx_unit_value_quantiles,
        exporter_network_rank,
        upstream_supplier_tiers,
        exporter_profile_clusters,
        export_nowcast,
    ),
    "supply": (
        supply_balance,
        supply_score,
        agri_balance,
        agri_supply_changes,
        oil_supply_changes,
        industrial_supply_changes,
        supply_detail,
        agri_balance_sheet,
        country_supply_score,
        supply_revision_history,
        agri_previous_reports,
    ),
    "events": (
        geo_events_live,
        geo_events_archive,
        event_activity_change,
        event_map_cells,
        frequent_event_actors,
        event_actor_groups,
        event_actor_regions,
    ),
    "commentary": (
        freight_summaries,
        freight_outlook,
        commodity_summaries,
        digital_summaries,
        agri_outlook,
    ),
    "dimensions": (
        crosswalk_fanout_audit,
        goods_map_conflicts,
    ),
    "streaming": (
        stream_weekly_price_bars,
        stream_news_windows,
        stream_import_totals,
        stream_oil_latest,
        stream_freight_ingest,
        stream_event_bursts,
        stream_news_corroboration,
    ),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_SUBJECT.values() for job in jobs}

# Jobs that publish a view over the raw tables. Their results must not be materialized.
VIEWS = (price_history, geo_events_live)
