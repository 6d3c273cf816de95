"""Declared schemas of the input tables; reads never infer types."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _I, _D, _B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()
_TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SHOP_ORDERS = _struct(
    ("order_id", _S), ("user_id", _S), ("order_session_id", _S), ("order_date", _TS),
    ("city_tier", _S), ("pincode", _I), ("order_value_inr", _L), ("cart_value", _L),
    ("discount_amount", _L), ("shipping_fee", _L), ("item_category", _S), ("payment_method", _S),
    ("time_of_day", _S), ("device_os", _S), ("app_version", _S), ("seller_type", _S),
    ("warehouse_zone", _S), ("delivery_distance_km", _D), ("delivery_attempts", _I),
    ("user_tenure_days", _I), ("historical_orders", _I), ("historical_rto_count", _I),
    ("historical_rto_rate", _D), ("customer_lifetime_value", _L), ("previous_cod_orders", _I),
    ("previous_cod_rtos", _I), ("is_first_order", _B), ("new_vs_returning_user", _S),
    ("rto_status", _B), ("ingested_at", _TS),
)

EVENT_PROPS = _struct(
    ("model_version", _S), ("latency_ms", _L), ("top_risk_factors", T.ArrayType(_S)),
    ("intervention_type", _S), ("fee_amount", _L), ("guardrail_triggered", _B),
    ("expected_profit_delta", _D), ("payment_options_shown", T.ArrayType(_S)),
    ("interaction_type", _S), ("payment_method", _S), ("switched_from_default", _B),
    ("order_id", _S), ("order_value_inr", _L), ("fee_charged_inr", _L),
    ("final_payment_method", _S), ("abandonment_step", _S), ("time_on_step_ms", _L),
    ("outcome", _S), ("rto_reason_code", _S), ("delivery_attempts", _I),
    ("courier_remark", _S), ("refund_reason", _S), ("refund_amount_inr", _L),
)

CHECKOUT_EVENTS = _struct(
    ("event_id", _L), ("event_type", _S), ("event_time", _TS), ("received_at", _TS),
    ("order_session_id", _S), ("user_hash", _S), ("risk_score", _D), ("risk_band", _S),
    ("experiment_variant", _S), ("app_version", _S), ("props", EVENT_PROPS),
)

SHOPPERS = _struct(
    ("user_id", _S), ("user_hash", _S), ("signup_at", _TS), ("home_city_tier", _S),
    ("home_pincode", _I), ("device_os", _S), ("marketing_opt_in", _B), ("account_status", _S),
    ("updated_at", _TS),
)

CUSTOMER_SIGNALS = _struct(
    ("signal_id", _L), ("user_hash", _S), ("order_session_id", _S), ("signal_type", _S),
    ("topic", _S), ("rating", _I), ("comment", _S), ("signal_time", _TS),
)

INTERVENTION_CATALOGUE = _struct(
    ("action_ordinal", _I), ("action", _S), ("fee_inr", _L), ("conversion_drop", _D),
    ("rto_reduction", _D), ("harsh", _B),
)

TIER_CATEGORY_PARAMS = _struct(
    ("city_tier", _S), ("item_category", _S), ("base_value_inr", _L), ("cod_propensity", _D),
)

APP_RELEASES = _struct(("app_version", _S), ("released_on", T.DateType()), ("supports_fee_ui", _B))

TABLE_SCHEMAS = {
    "shop_orders": SHOP_ORDERS,
    "checkout_events": CHECKOUT_EVENTS,
    "shoppers": SHOPPERS,
    "customer_signals": CUSTOMER_SIGNALS,
    "intervention_catalogue": INTERVENTION_CATALOGUE,
    "tier_category_params": TIER_CATEGORY_PARAMS,
    "app_releases": APP_RELEASES,
}
