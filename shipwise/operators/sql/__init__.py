"""Reference SQL (DuckDB dialect) stating what each model and report returns.

Each ``<name>.sql`` file is one SELECT over the models it reads, named by
the model it computes. ``compose(name)`` chains a file with everything it
depends on as common table expressions, so the result runs over the three
extract tables (``order_lines``, ``order_updates``, ``access_log``)
registered as views. The tests compare each Spark job with its SQL.
"""

from __future__ import annotations

from importlib import resources

# What each SQL model reads besides the extract tables.
DEPENDS_ON = {
    "raw_orders": (),
    "raw_web": (),
    "stg_orders": ("raw_orders",),
    "stg_customers": ("raw_orders",),
    "stg_products": ("raw_orders",),
    "stg_web_traffic": ("raw_web",),
    "fct_orders": ("stg_orders",),
    "dim_customers": ("stg_customers", "fct_orders"),
    "dim_products": ("stg_products", "fct_orders"),
    "dim_geography": ("fct_orders",),
    "rpt_delivery_kpis": ("fct_orders",),
    "rpt_revenue_analysis": ("fct_orders",),
    "rpt_risk_prediction": ("fct_orders",),
    "rpt_web_traffic": ("stg_web_traffic",),
    "check_order_required": ("stg_orders",),
    "check_web_required": ("stg_web_traffic",),
    "check_accepted_values": ("stg_orders", "stg_customers"),
    "check_order_item_unique": ("stg_orders",),
    "check_customer_unique": ("stg_customers",),
    "check_product_unique": ("stg_products",),
    "check_fact_relationships": ("fct_orders", "stg_customers", "stg_products"),
    "check_late_flag": ("stg_orders",),
    "check_shipping_days": ("stg_orders",),
    "reconcile_row_counts": ("raw_orders", "stg_orders", "raw_web"),
    "sliced_kpis": ("rpt_delivery_kpis",),
    "sliced_revenue": ("rpt_revenue_analysis",),
    "sliced_risk": ("rpt_risk_prediction",),
    "slice_report": ("sliced_kpis",),
    "headline_kpis": ("rpt_delivery_kpis", "rpt_revenue_analysis", "rpt_web_traffic"),
    "filter_options": ("rpt_delivery_kpis",),
    "late_by_market": ("sliced_kpis",),
    "volume_by_shipping_mode": ("sliced_kpis",),
    "monthly_trend": ("sliced_kpis",),
    "top_late_regions": ("sliced_kpis",),
    "revenue_by_market": ("sliced_revenue",),
    "revenue_by_department": ("sliced_revenue",),
    "discount_vs_profit": ("sliced_revenue",),
    "revenue_by_payment_type": ("sliced_revenue",),
    "risk_heatmap": ("sliced_risk",),
    "risk_by_segment": ("sliced_risk",),
    "risk_by_department": ("sliced_risk",),
    "traffic_by_hour": ("rpt_web_traffic",),
    "traffic_by_time_of_day": ("rpt_web_traffic",),
    "top_products_by_traffic": ("rpt_web_traffic",),
    "traffic_to_sales_by_product": ("raw_orders", "stg_web_traffic"),
    "days_late_distribution": ("fct_orders",),
    "customer_tier_late_profile": ("dim_customers",),
    "merge_order_updates": (),
    "order_item_history": (),
    "web_sessions": ("stg_web_traffic",),
    "training_features": ("fct_orders",),
    "candidate_features": ("fct_orders", "stg_products"),
    "label_profile": ("fct_orders",),
    "label_encode": ("training_features",),
    "drop_unusable_features": ("candidate_features",),
    "late_rate_by_route": ("fct_orders",),
    "late_rate_drivers": ("fct_orders",),
    "kpi_restatements": (),
}

# Queries whose SQL is another model's file under a different name.
ALIASES = {"slice_report": "sliced_kpis"}


def load(name: str) -> str:
    name = ALIASES.get(name, name)
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    return text.strip().rstrip(";")


def _order(name: str, seen: list[str]) -> None:
    for dep in DEPENDS_ON.get(name, ()):
        _order(dep, seen)
    if name not in seen:
        seen.append(name)


def compose(name: str) -> str:
    """The SQL of ``name`` with its dependencies inlined as a WITH chain."""
    chain: list[str] = []
    if name in ALIASES:
        name = ALIASES[name]
    _order(name, chain)
    deps = chain[:-1]
    if not deps:
        return load(name)
    ctes = ",\n".join(f"{d} AS (\n{load(d)}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{load(name)}\n) AS {name}_result"
