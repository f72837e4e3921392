"""Job registry. Each job is called as ``job(spark, data_dir, ...)`` and returns a DataFrame."""

from shelfloom.ml.baselines import (
    classifier_metrics,
    regression_metrics,
    residual_histogram,
    roc_curve_points,
)
from shelfloom.ml.bundling import bundle_cluster_profiles, bundle_recommendations
from shelfloom.ml.horizons import product_horizon_forecast
from shelfloom.ml.hotness import hotness_model_train, inventory_hotness_scoring
from shelfloom.ml.market_potential import (
    blank_market_heatmap,
    expansion_shortlist,
    market_potential_scan,
)
from shelfloom.ml.payments import (
    payment_features,
    payment_model_train,
    payment_reminder_queue,
)
from shelfloom.ml.product_clusters import product_hotness_clusters
from shelfloom.ml.refund_factors import (
    refund_driver_coefficients,
    refund_factor_scoring,
)
from shelfloom.ml.subcategories import subcategory_clusters, subcategory_map
from shelfloom.plans.baskets.affinity import (
    product_purchase_stats,
    subcategory_cooccurrence,
)
from shelfloom.plans.baskets.bundles import bundle_candidates
from shelfloom.plans.customers.habits import (
    new_customers_by_month,
    purchase_frequency_bands,
)
from shelfloom.plans.customers.value import (
    customer_segment_summary,
    customer_value_scores,
    high_value_churn_alerts,
)
from shelfloom.plans.discounts.advice import (
    discount_bundle_match,
    discount_strategy_sheet,
)
from shelfloom.plans.discounts.planning import (
    discount_category_risk,
    discount_plan,
    discount_rate_scenarios,
)
from shelfloom.plans.inventory.adjustment import (
    inventory_adjustment_plan,
    inventory_category_strategy,
    top_demand_forecasts,
)
from shelfloom.plans.inventory.items import inventory_table_build, price_list_build
from shelfloom.plans.inventory.replenishment import stock_status_plan
from shelfloom.plans.marketplace.brands import brand_scorecard, top_brand_profiles
from shelfloom.plans.preparation.audit import cleaning_audit
from shelfloom.plans.preparation.cleaning import (
    clean_channel_lines,
    clean_listings,
    clean_products,
    clean_retail_orders,
)
from shelfloom.plans.preparation.overview import source_overview
from shelfloom.plans.products.hotness import product_hotness_profile
from shelfloom.plans.regions.estimates import (
    approx_market_reach,
    approx_quartile_thresholds,
)
from shelfloom.plans.regions.markets import (
    blank_markets,
    category_market_stats,
    market_month_features,
    province_category_matrix,
    province_market_stats,
)
from shelfloom.plans.retail.abandonment import (
    abandoned_order_losses,
    top_abandoned_orders,
)
from shelfloom.plans.retail.payments import (
    ad_hour_advice,
    order_value_diagnosis,
    payment_delay_classes,
)
from shelfloom.plans.retail.refunds import (
    daily_refund_trend,
    province_refund_ranking,
    refund_by_amount_band,
)
from shelfloom.streaming.merges import apply_line_load, apply_stock_load
from shelfloom.streaming.orders import stream_hourly_payments, stream_order_ingest
from shelfloom.streaming.uploads import stream_upload_scoring

__all__ = [name for name, job in globals().items() if callable(job)]
