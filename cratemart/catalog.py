"""Registry of all jobs, indexed by subject area and by name."""

from cratemart.models.churn import churn_model
from cratemart.models.clustering import outlet_clustering
from cratemart.models.demand import demand_forecast
from cratemart.models.elasticity import price_elasticity
from cratemart.models.seasonality import calendar_factor_fit
from cratemart.models.suggestions import outlet_product_suggestions
from cratemart.plans.customers.alerts import action_center_alerts
from cratemart.plans.customers.churn import churn_risk, seller_call_list
from cratemart.plans.customers.interactions import outlet_interaction_fact
from cratemart.plans.customers.reach import outlet_reach_approx
from cratemart.plans.customers.retention import outlet_flag_refresh, outlet_retention
from cratemart.plans.customers.value import (
    outlet_abc_ranking,
    outlet_average_ticket,
    ticket_percentiles_approx,
)
from cratemart.plans.dimensions.attributes import star_attribute_build
from cratemart.plans.dimensions.calendar import dim_calendar
from cratemart.plans.dimensions.commercial import dim_channel, dim_promotion
from cratemart.plans.dimensions.fleet import dim_vehicle
from cratemart.plans.dimensions.geography import dim_geography
from cratemart.plans.dimensions.outlet import dim_outlet
from cratemart.plans.dimensions.product import dim_product
from cratemart.plans.dimensions.routes import dim_route, route_capacity
from cratemart.plans.dimensions.sellers import dim_seller
from cratemart.plans.dimensions.sites import dim_depot
from cratemart.plans.dimensions.workforce import (
    dim_department,
    dim_employee,
    dim_job,
    headcount_plan,
)
from cratemart.plans.finance.assets import asset_depreciation, dim_fixed_asset
from cratemart.plans.finance.ledger import (
    depreciation_postings,
    expense_postings,
    ledger_postings,
    ledger_trial_balance,
)
from cratemart.plans.finance.payroll import fact_payroll
from cratemart.plans.finance.profit import depot_pnl
from cratemart.plans.finance.purchases import (
    dim_supplier,
    fact_purchases,
    supplier_payables,
    supplier_spend,
)
from cratemart.plans.finance.receivables import invoice_ageing, receivables_month_end
from cratemart.plans.finance.taxes import tax_statement
from cratemart.plans.mart import demo_mart_build, dimension_mart_build, fact_mart_build
from cratemart.plans.operations.deliveries import invoice_delivery_match
from cratemart.plans.operations.fleet import fleet_utilisation
from cratemart.plans.operations.incidents import fact_incidents, incident_summary
from cratemart.plans.operations.inventory import (
    fact_inventory,
    inventory_moving_cost,
    stockout_spells,
)
from cratemart.plans.operations.logistics import (
    delivery_kpi,
    fact_trips,
    route_profitability,
    stockout_pareto,
)
from cratemart.plans.operations.sustainability import site_consumption
from cratemart.plans.planning.balancing import projection_balancing
from cratemart.plans.planning.goals import goal_probability, yearly_target_attainment
from cratemart.plans.planning.growth import (
    case_volume_attainment,
    outlet_acquisition_plan,
)
from cratemart.plans.planning.projection import (
    production_plan,
    sales_projection,
    scenario_pnl,
)
from cratemart.plans.planning.schedule import route_schedule
from cratemart.plans.planning.territory import (
    delivery_distance,
    outlet_segment_allocation,
    outlet_weighted_allocation,
)
from cratemart.plans.quality.audits import (
    discount_policy_audit,
    excise_match_audit,
    invoice_audit_sample,
)
from cratemart.plans.quality.gate import strict_cast_gate
from cratemart.plans.quality.keys import foreign_key_report, key_uniqueness_report
from cratemart.plans.quality.latency import feed_latency
from cratemart.plans.quality.links import mart_link_check
from cratemart.plans.quality.rules import data_quality_report
from cratemart.plans.quality.weights import master_weight_check
from cratemart.plans.sales.competitors import competitor_price_fact
from cratemart.plans.sales.cube import sales_cube
from cratemart.plans.sales.facts import fact_sales, sales_fact_basic, sales_star_extract
from cratemart.plans.sales.force import org_sales_rollup, seller_commission
from cratemart.plans.sales.invoices import (
    dim_invoice,
    invoice_schema_conform,
    invoice_status_merge,
)
from cratemart.plans.sales.mix import market_share_vs_weight, price_volume_mix
from cratemart.plans.sales.payments import sales_payment_mix
from cratemart.plans.sales.promotions import (
    promotion_budget_allocation,
    promotion_uplift,
)
from cratemart.plans.sales.refresh import sales_late_refresh
from cratemart.plans.sales.trends import (
    fiscal_revenue_deseasonalized,
    sales_time_intelligence,
)
from cratemart.plans.staging.snapshot import feed_staging
from cratemart.streaming.invoices import stream_open_invoices
from cratemart.streaming.matching import stream_line_header_match
from cratemart.streaming.sales import (
    stream_daily_region_sales,
    stream_outlet_silence,
    stream_sales_ingest,
)
from cratemart.streaming.stock import stream_stock_alerts

SUBJECTS = {
    "Whole marts": (
        demo_mart_build,
        dimension_mart_build,
        fact_mart_build,
        feed_staging,
    ),
    "Dimensions": (
        dim_calendar,
        dim_channel,
        dim_promotion,
        dim_vehicle,
        dim_geography,
        dim_outlet,
        dim_product,
        dim_route,
        route_capacity,
        dim_seller,
        dim_depot,
        dim_department,
        dim_job,
        dim_employee,
        headcount_plan,
        star_attribute_build,
    ),
    "Sales": (
        competitor_price_fact,
        sales_cube,
        sales_fact_basic,
        fact_sales,
        sales_star_extract,
        seller_commission,
        org_sales_rollup,
        dim_invoice,
        invoice_status_merge,
        invoice_schema_conform,
        price_volume_mix,
        market_share_vs_weight,
        promotion_budget_allocation,
        promotion_uplift,
        sales_late_refresh,
        fiscal_revenue_deseasonalized,
        sales_time_intelligence,
        sales_payment_mix,
    ),
    "Finance": (
        asset_depreciation,
        dim_fixed_asset,
        ledger_postings,
        expense_postings,
        ledger_trial_balance,
        fact_payroll,
        depot_pnl,
        supplier_spend,
        supplier_payables,
        dim_supplier,
        fact_purchases,
        invoice_ageing,
        receivables_month_end,
        depreciation_postings,
        tax_statement,
    ),
    "Operations": (
        incident_summary,
        fact_incidents,
        fact_inventory,
        stockout_spells,
        inventory_moving_cost,
        delivery_kpi,
        fact_trips,
        fleet_utilisation,
        route_profitability,
        stockout_pareto,
        site_consumption,
        invoice_delivery_match,
    ),
    "Planning": (
        projection_balancing,
        yearly_target_attainment,
        goal_probability,
        outlet_acquisition_plan,
        case_volume_attainment,
        sales_projection,
        production_plan,
        scenario_pnl,
        delivery_distance,
        route_schedule,
        outlet_weighted_allocation,
        outlet_segment_allocation,
    ),
    "Customers": (
        action_center_alerts,
        churn_risk,
        seller_call_list,
        outlet_interaction_fact,
        outlet_reach_approx,
        outlet_retention,
        outlet_flag_refresh,
        outlet_average_ticket,
        outlet_abc_ranking,
        ticket_percentiles_approx,
    ),
    "Data quality": (
        excise_match_audit,
        discount_policy_audit,
        invoice_audit_sample,
        strict_cast_gate,
        key_uniqueness_report,
        foreign_key_report,
        mart_link_check,
        feed_latency,
        data_quality_report,
        master_weight_check,
    ),
    "Streams": (
        stream_open_invoices,
        stream_line_header_match,
        stream_sales_ingest,
        stream_daily_region_sales,
        stream_outlet_silence,
        stream_stock_alerts,
    ),
    "Models": (
        churn_model,
        outlet_clustering,
        demand_forecast,
        price_elasticity,
        calendar_factor_fit,
        outlet_product_suggestions,
    ),
}

JOBS = {job.__name__: job for jobs in SUBJECTS.values() for job in jobs}
