"""A/B test of checkout friction: assignment, readout, power and guardrails.

Users are randomised but sessions are measured, so sessions of one user are
correlated.  The readout sums each user's profit and sessions and applies the
delta method to the ratio of sums (Deng, Knoblich and Lu, KDD 2018).  Every
statistic is a partial aggregate by user, then by arm, so a reseller with a
tenth of all sessions is combined map-side like any other user.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime, timedelta
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from codshield.functions.columns import ratio
from codshield.functions.economics import Action, best_candidate, candidate_array
from codshield.operators.profiles import normalize_home_tier
from codshield.operators.telemetry import realized_value

ARMS = ("Control", "Variant")
Z_95 = 1.959964
DEFAULT_START = datetime(2024, 7, 1)
DEFAULT_END = datetime(2024, 12, 16)
DEFAULT_SALT = "rto-friction-v1"


def hash_bucket(salt: str, key: str | Column, buckets: int = 100) -> Column:
    """(integer of the first 8 hex digits of md5(salt:key)) mod buckets."""
    digest = F.md5(F.concat(F.lit(f"{salt}:"), F.col(key) if isinstance(key, str) else key))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("long"), F.lit(buckets)).cast("int")


def experiment_assignment(sessions: DataFrame, start: datetime = DEFAULT_START, end: datetime = DEFAULT_END,
                          salt: str = DEFAULT_SALT, ramp_hours: int = 48, ramp_pct: int = 5,
                          full_pct: int = 50) -> DataFrame:
    """Sticky salted arm per user for eligible High and Very High checkouts, with a ramp."""
    eligible = sessions.filter(F.col("risk_band").isin("High", "Very High")
                               & (F.col("started_at") >= F.lit(start).cast("timestamp_ntz"))
                               & (F.col("started_at") < F.lit(end).cast("timestamp_ntz")))
    ramp_end = F.lit(start + timedelta(hours=ramp_hours)).cast("timestamp_ntz")
    phase = F.when(F.col("started_at") < ramp_end, "ramp").otherwise("full")
    staged = eligible.select("order_session_id", "user_hash", "started_at", hash_bucket(salt, "user_hash").alias("bucket"))
    staged = staged.withColumn("phase", phase)
    cut = F.when(F.col("phase") == "ramp", F.lit(ramp_pct)).otherwise(F.lit(full_pct))
    return staged.select("order_session_id", "user_hash", "bucket", "phase",
                         F.when(F.col("bucket") < cut, "Variant").otherwise("Control").alias("arm"))


def mixed_users(sessions: DataFrame) -> DataFrame:
    """user_hash values whose experiment sessions show both arms."""
    exp = sessions.filter(F.col("experiment_variant").isNotNull())
    return exp.groupBy("user_hash").agg(F.min("experiment_variant").alias("_lo"), F.max("experiment_variant").alias("_hi")) \
        .filter(F.col("_lo") != F.col("_hi")).select("user_hash")


def experiment_sessions(sessions: DataFrame) -> DataFrame:
    """Experiment sessions with ``arm``, users seen in both arms dropped."""
    exp = sessions.filter(F.col("experiment_variant").isNotNull())
    return exp.join(mixed_users(sessions), "user_hash", "left_anti").withColumn("arm", F.col("experiment_variant"))


def session_profit() -> Column:
    """Realised profit, 0 when abandoned or open, null when completed without an outcome yet."""
    return (F.when((F.col("status") == "completed") & F.col("outcome").isNotNull(), realized_value())
            .when(F.col("status").isin("abandoned", "open"), F.lit(0.0)))


def with_session_profit(exp: DataFrame) -> DataFrame:
    """Adds ``y``, the session's profit; completed sessions without outcome are dropped."""
    return exp.withColumn("y", session_profit()).filter(F.col("y").isNotNull())


def clustered_effect(sessions_y: DataFrame, group_cols: Sequence[str], z: float = Z_95) -> DataFrame:
    """Variant minus Control mean profit per session, with a user-clustered interval, per group."""
    g = list(group_cols)
    per_user = sessions_y.groupBy(*g, "arm", "user_hash").agg(F.sum("y").alias("Y"), F.count(F.lit(1)).alias("N"))
    per_arm = per_user.groupBy(*g, "arm").agg(
        F.count(F.lit(1)).alias("users"), F.sum("N").alias("sessions"), F.sum("Y").alias("sum_y"),
        F.var_samp("Y").alias("var_y"), F.var_samp("N").alias("var_n"), F.covar_samp("Y", "N").alias("cov_yn"),
        F.avg("N").alias("mean_n"),
    )
    m = F.col("sum_y") / F.col("sessions")
    var_m = (F.col("var_y") - 2 * m * F.col("cov_yn") + m * m * F.col("var_n")) / (
        F.col("users") * F.col("mean_n") * F.col("mean_n"))
    per_arm = per_arm.withColumn("mean", m).withColumn("var_m", F.when(F.col("users") >= 2, var_m))

    def pick(arm: str, c: str) -> Column:
        return F.max(F.when(F.col("arm") == arm, F.col(c)))

    wide = per_arm.groupBy(*g).agg(
        F.coalesce(pick("Control", "users"), F.lit(0)).cast("long").alias("control_users"),
        F.coalesce(pick("Variant", "users"), F.lit(0)).cast("long").alias("variant_users"),
        F.coalesce(pick("Control", "sessions"), F.lit(0)).cast("long").alias("control_sessions"),
        F.coalesce(pick("Variant", "sessions"), F.lit(0)).cast("long").alias("variant_sessions"),
        pick("Control", "mean").alias("control_mean"), pick("Variant", "mean").alias("variant_mean"),
        pick("Control", "var_m").alias("_vc"), pick("Variant", "var_m").alias("_vv"),
    )
    effect = F.col("variant_mean") - F.col("control_mean")
    se = F.when((F.col("control_users") >= 2) & (F.col("variant_users") >= 2), F.sqrt(F.col("_vc") + F.col("_vv")))
    return wide.withColumn("effect", effect).withColumn("se", se).withColumn(
        "ci_low", F.col("effect") - F.lit(z) * F.col("se")).withColumn(
        "ci_high", F.col("effect") + F.lit(z) * F.col("se")).drop("_vc", "_vv")


READOUT_COLUMNS = ["control_users", "variant_users", "control_sessions", "variant_sessions", "control_mean",
                   "variant_mean", "effect", "se", "ci_low", "ci_high"]


def experiment_readout(sessions: DataFrame, late_days: int = 7) -> DataFrame:
    """Effect for the full window and for sessions from day ``late_days + 1`` on."""
    exp = experiment_sessions(sessions)
    first = exp.agg(F.min("started_at")).first()[0]
    windows = F.array(F.lit("full"))
    if first is not None:
        late = F.col("started_at") >= F.lit(first + timedelta(days=late_days)).cast("timestamp_ntz")
        windows = F.when(late, F.array(F.lit("full"), F.lit("day8_plus"))).otherwise(F.array(F.lit("full")))
    staged = with_session_profit(exp).select(F.explode(windows).alias("readout_window"), "arm", "user_hash", "y")
    out = clustered_effect(staged, ["readout_window"])
    return out.select("readout_window", *READOUT_COLUMNS)


def normal_quantile(p: float) -> float:
    """Standard normal quantile, rounded to 6 decimals as in published sample-size tables."""
    return round(NormalDist().inv_cdf(p), 6)


def required_sessions_per_arm(sd: float, mde_abs: float, alpha: float = 0.05, power: float = 0.8) -> int:
    """ceil(2 (z_(1-alpha/2) + z_power)^2 sd^2 / mde_abs^2)."""
    za, zb = normal_quantile(1 - alpha / 2), normal_quantile(power)
    return math.ceil(2 * (za + zb) ** 2 * sd * sd / (mde_abs * mde_abs))


def experiment_days(n_per_arm: int, eligible_per_day: float) -> int:
    """Days until each arm has ``n_per_arm`` sessions when the eligible volume is split in two."""
    return math.ceil(n_per_arm / (eligible_per_day / 2))


def power_analysis(sessions: DataFrame, mde: float = 0.05, alpha: float = 0.05, power: float = 0.8) -> DataFrame:
    """Sessions per arm for a relative lift ``mde``, and days at the observed eligible volume.

    The control mean and deviation and the eligible volume are one aggregate; the
    sample size is arithmetic on those three numbers.
    """
    exp = experiment_sessions(sessions).withColumn("y", session_profit())
    r = exp.agg(
        F.avg(F.when(F.col("arm") == "Control", F.col("y"))).alias("mean_profit"),
        F.stddev_samp(F.when(F.col("arm") == "Control", F.col("y"))).alias("sd_profit"),
        F.count(F.lit(1)).alias("sessions"),
        (F.datediff(F.max(F.to_date("started_at")), F.min(F.to_date("started_at"))) + 1).alias("days_span"),
    ).first()
    mean, sd = r.mean_profit, r.sd_profit
    mde_abs = None if mean is None else mde * mean
    per_day = None if not r.days_span else r.sessions / r.days_span
    n = None
    if sd is not None and mde_abs:
        n = required_sessions_per_arm(sd, mde_abs, alpha, power)
    days = experiment_days(n, per_day) if n is not None and per_day else None
    schema = ("mean_profit double, sd_profit double, mde_abs double, n_per_arm bigint, eligible_per_day double, "
              "days bigint")
    return sessions.sparkSession.createDataFrame([(mean, sd, mde_abs, n, per_day, days)], schema)


def _arm_rate(arm: str, num: Column, den: Column) -> Column:
    a = F.col("arm") == arm
    return ratio(F.count(F.when(a & num & den, F.lit(1))), F.count(F.when(a & den, F.lit(1))))


def _metric_rows(agg: DataFrame, names: Sequence[str]) -> DataFrame:
    rows = F.array(*[F.struct(F.lit(n).alias("metric"), F.col(f"c_{n}").alias("control_value"),
                              F.col(f"v_{n}").alias("variant_value")) for n in names])
    return agg.select(F.inline(rows)).withColumn("difference", F.col("variant_value") - F.col("control_value"))


def secondary_metrics(sessions: DataFrame) -> DataFrame:
    """Conversion, RTO, prepaid share and refund rate by arm, one row per metric."""
    exp = experiment_sessions(sessions)
    done, ended = F.col("status") == "completed", F.col("status").isin("completed", "abandoned")
    defs = {
        "conversion_rate": (done, ended),
        "rto_rate": (F.col("outcome") == "RTO", done & F.col("outcome").isNotNull()),
        "prepaid_share": (F.col("final_payment_method") == "Prepaid", done),
        "refund_rate": (F.col("refund_amount_inr") > 0, done & (F.col("fee_charged_inr") > 0)),
    }
    aggs = []
    for name, (num, den) in defs.items():
        num = F.coalesce(num, F.lit(False))
        den = F.coalesce(den, F.lit(False))
        aggs += [_arm_rate("Control", num, den).alias(f"c_{name}"), _arm_rate("Variant", num, den).alias(f"v_{name}")]
    return _metric_rows(exp.agg(*aggs), list(defs))


def experiment_guardrails(sessions: DataFrame, signals: DataFrame, uninstall_days: int = 7,
                          flag_pp: float = 0.02, stop_pp: float = 0.05, z: float = Z_95) -> DataFrame:
    """Abandonment, 7-day uninstalls, support contacts and ratings by arm, with a status."""
    exp = experiment_sessions(sessions).select("order_session_id", "user_hash", "started_at", "status", "arm")
    sig = signals.dropDuplicates(["signal_id"])
    # A session meets one row for each day of its period, however often its user uninstalls the app.
    uninstalls = sig.filter(F.col("signal_type") == "app_uninstall").groupBy("user_hash", F.to_date("signal_time").alias("day")).agg(
        F.min("signal_time").alias("first"), F.max("signal_time").alias("last"))
    until = F.col("started_at") + F.expr(f"INTERVAL {uninstall_days} DAYS")
    days = exp.select("order_session_id", "user_hash", "started_at", until.alias("until"),
                      F.explode(F.sequence(F.to_date("started_at"), F.to_date(until))).alias("day"))
    flagged = days.join(uninstalls, ["user_hash", "day"]).filter("last >= started_at AND first <= until") \
        .select("order_session_id").distinct().withColumn("_uninstall", F.lit(True))
    support = sig.filter((F.col("signal_type") == "support_contact") & F.col("order_session_id").isNotNull()) \
        .select("order_session_id").distinct().withColumn("_support", F.lit(True))
    staged = (exp.join(flagged, "order_session_id", "left").join(support, "order_session_id", "left")
              .withColumn("_uninstall", F.coalesce("_uninstall", F.lit(False)))
              .withColumn("_support", F.coalesce("_support", F.lit(False))))
    ratings = sig.filter((F.col("signal_type") == "app_rating") & F.col("order_session_id").isNotNull()).select(
        "order_session_id", "rating").join(exp.select("order_session_id", "arm"), "order_session_id")
    ended = F.col("status").isin("completed", "abandoned")
    agg = staged.agg(
        _arm_rate("Control", F.col("status") == "abandoned", ended).alias("c_abandonment_rate"),
        _arm_rate("Variant", F.col("status") == "abandoned", ended).alias("v_abandonment_rate"),
        _arm_rate("Control", F.col("_uninstall"), F.lit(True)).alias("c_uninstall_7d_rate"),
        _arm_rate("Variant", F.col("_uninstall"), F.lit(True)).alias("v_uninstall_7d_rate"),
        _arm_rate("Control", F.col("_support"), F.lit(True)).alias("c_support_contact_rate"),
        _arm_rate("Variant", F.col("_support"), F.lit(True)).alias("v_support_contact_rate"),
        F.count(F.when(F.col("arm") == "Control", F.lit(1))).alias("_n0"),
        F.count(F.when(F.col("arm") == "Variant", F.lit(1))).alias("_n1"),
        F.count(F.when((F.col("arm") == "Control") & F.col("_uninstall"), F.lit(1))).alias("_x0"),
        F.count(F.when((F.col("arm") == "Variant") & F.col("_uninstall"), F.lit(1))).alias("_x1"),
    )
    rating = ratings.agg(F.avg(F.when(F.col("arm") == "Control", F.col("rating").cast("double"))).alias("c_avg_rating"),
                         F.avg(F.when(F.col("arm") == "Variant", F.col("rating").cast("double"))).alias("v_avg_rating"))
    names = ["abandonment_rate", "uninstall_7d_rate", "support_contact_rate"]
    z_value = _pooled_z(agg)
    uninstall_status = "flag" if z_value is not None and z_value > z else "ok"
    abandonment_status = (F.when(F.col("difference") > stop_pp, "stop")
                          .when(F.col("difference") > flag_pp, "flag").otherwise("ok"))
    status = (F.when(F.col("metric") == "abandonment_rate", abandonment_status)
              .when(F.col("metric") == "uninstall_7d_rate", F.lit(uninstall_status))
              .otherwise("tracked"))
    rows = _metric_rows(agg, names).withColumn("status", status)
    rating_rows = _metric_rows(rating, ["avg_rating"]).withColumn("status", F.lit("tracked"))
    return rows.unionByName(rating_rows)


def _pooled_z(agg: DataFrame) -> float | None:
    """Pooled two-proportion z of Variant minus Control uninstall rates (a one-row statistic)."""
    r = agg.select("_n0", "_n1", "_x0", "_x1").first()
    n0, n1, x0, x1 = r._n0, r._n1, r._x0, r._x1
    if not n0 or not n1:
        return None
    p = (x0 + x1) / (n0 + n1)
    var = p * (1 - p) * (1 / n0 + 1 / n1)
    if var <= 0:
        return None
    return (x1 / n1 - x0 / n0) / var ** 0.5


def arm_consistency_audit(sessions: DataFrame) -> DataFrame:
    exp = sessions.filter(F.col("experiment_variant").isNotNull())
    agg = exp.groupBy("user_hash").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count(F.when(F.col("experiment_variant") == "Control", F.lit(1))).alias("control_sessions"),
        F.count(F.when(F.col("experiment_variant") == "Variant", F.lit(1))).alias("variant_sessions"),
    )
    return agg.withColumn("mixed", (F.col("control_sessions") > 0) & (F.col("variant_sessions") > 0))


def novelty_trend(sessions: DataFrame, interacted_sessions: DataFrame, start: datetime = DEFAULT_START) -> DataFrame:
    """Abandonment and friction-UI interaction by experiment day and arm."""
    exp = sessions.filter(F.col("experiment_variant").isNotNull())
    staged = exp.join(interacted_sessions.withColumn("_int", F.lit(True)), "order_session_id", "left")
    secs = (F.unix_micros(F.col("started_at").cast("timestamp"))
            - F.lit(int((start - datetime(1970, 1, 1)).total_seconds() * 1_000_000))) / F.lit(86_400_000_000)
    staged = staged.withColumn("day_index", F.floor(secs).cast("int")).withColumn("arm", F.col("experiment_variant"))
    ended = F.col("status").isin("completed", "abandoned")
    agg = staged.groupBy("day_index", "arm").agg(
        F.count(F.when(ended, F.lit(1))).alias("ended"),
        F.count(F.when(F.col("status") == "abandoned", F.lit(1))).alias("_ab"),
        F.count(F.when(F.col("ui_shown"), F.lit(1))).alias("shown"),
        F.count(F.when(F.coalesce(F.col("_int"), F.lit(False)), F.lit(1))).alias("_inter"),
    )
    return agg.select("day_index", "arm", "ended", ratio("_ab", "ended").alias("abandonment_rate"), "shown",
                      ratio("_inter", "shown").alias("interaction_rate"))


def user_hashes(shoppers: DataFrame) -> DataFrame:
    """user_id to user_hash, one row per user."""
    return shoppers.select("user_id", "user_hash").dropDuplicates(["user_id"])


def repeat_purchase(sessions: DataFrame, orders: DataFrame, shoppers: DataFrame,
                    horizons: Sequence[int] = (30, 60)) -> DataFrame:
    """Share of exposed users per arm who order again within each horizon of first exposure.

    Orders are first reduced to (user, day) with the day's first and last order
    time, which is enough to decide whether an order falls inside an interval
    of whole days; a heavy buyer then contributes one row per day, not per order.
    """
    exp = experiment_sessions(sessions)
    exposed = exp.groupBy("user_hash").agg(F.min("started_at").alias("first_exposure"), F.first("arm").alias("arm"))
    exp_ids = exp.select("order_session_id").distinct()
    o = orders.select("user_id", "order_session_id", "order_date").join(exp_ids, "order_session_id", "left_anti")
    o = o.join(user_hashes(shoppers), "user_id")
    days = o.groupBy("user_hash", F.to_date("order_date").alias("_d")).agg(
        F.min("order_date").alias("_tmin"), F.max("order_date").alias("_tmax"))
    joined = exposed.join(days, "user_hash", "left")
    fe, d = F.col("first_exposure"), F.col("_d")
    flags = []
    for n in horizons:
        end = fe + F.expr(f"INTERVAL {n} DAYS")
        hit = ((d > F.to_date(fe)) & (d < F.to_date(end))) \
            | ((d == F.to_date(fe)) & (F.col("_tmax") > fe) & (F.col("_tmax") <= end)) \
            | ((d == F.to_date(end)) & (d > F.to_date(fe)) & (F.col("_tmin") <= end)) \
            | ((d == F.to_date(end)) & (d == F.to_date(fe)) & (F.col("_tmin") > fe) & (F.col("_tmin") <= end))
        flags.append(F.max(F.coalesce(hit, F.lit(False))).alias(f"_r{n}"))
    per_user = joined.groupBy("user_hash", "arm").agg(*flags)
    return per_user.groupBy("arm").agg(
        F.count(F.lit(1)).alias("users"),
        *[F.avg(F.col(f"_r{n}").cast("double")).alias(f"repeat_{n}d_rate") for n in horizons])


def segment_effects(sessions: DataFrame, orders: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Exploratory effects by risk band and by new versus returning shopper (full window)."""
    exp = with_session_profit(experiment_sessions(sessions))
    first_order = orders.groupBy("user_id").agg(F.min("order_date").alias("_first")).join(user_hashes(shoppers), "user_id")
    first_order = first_order.groupBy("user_hash").agg(F.min("_first").alias("_first"))
    staged = exp.join(first_order, "user_hash", "left")
    user_type = F.when(F.col("_first").isNotNull() & (F.col("_first") < F.col("started_at")), "returning").otherwise("new")
    cuts = F.array(
        F.struct(F.lit("risk_band").alias("cut"), F.col("risk_band").alias("cut_value")),
        F.struct(F.lit("user_type").alias("cut"), user_type.alias("cut_value")),
    )
    long = staged.select(F.inline(cuts), "arm", "user_hash", "y").filter(
        (F.col("cut") != "risk_band") | F.col("cut_value").isin("High", "Very High"))
    return clustered_effect(long, ["cut", "cut_value"]).select("cut", "cut_value", *READOUT_COLUMNS)


def effects_by_action(sessions: DataFrame, orders: DataFrame, actions: list[Action], is_high_ltv: Column, supported_versions: Sequence[str]) -> DataFrame:
    """What each checkout action adds to the experiment's effect (exploratory, full window).

    A Variant session has the action that it was given; a completed Control session
    the one that the policy would have chosen with what checkout knew.  Each action is
    read out over all sessions, with no profit for those of other actions, so the
    effects add up to the whole one.  ``sessions`` has app_version; ``is_high_ltv``
    is a condition on the columns of ``orders``.
    """
    exp = with_session_profit(experiment_sessions(sessions)).join(orders.select("order_id", is_high_ltv.alias("_high")), "order_id", "left")
    offered = candidate_array(actions, "order_value_inr", F.col("risk_score") / 100, "_high", exclude=("COD_Restriction",))
    chosen = F.when(F.col("app_version").isin(*supported_versions), best_candidate(offered)["action"])
    given = F.when(F.col("intervention_type").isin(*[a.name for a in actions]), F.col("intervention_type"))
    done = F.col("status") == "completed"
    action = F.coalesce(F.when(F.col("arm") == "Variant", given).when(done, chosen), F.lit("No_Friction"))
    staged = exp.select("arm", "user_hash", "y", action.alias("_own"), done.alias("_done")).withColumn("action", F.explode(F.array(*[F.lit(a.name) for a in actions])))
    own = F.col("_own") == F.col("action")
    count = lambda arm: F.count(F.when(own & F.col("_done") & (F.col("arm") == arm), 1))
    counts = staged.groupBy("action").agg(count("Control").alias("control_orders"), count("Variant").alias("variant_orders"))
    effects = clustered_effect(staged.withColumn("y", F.when(own, F.col("y")).otherwise(0.0)), ["action"])
    every = sessions.sparkSession.createDataFrame([(a.name,) for a in actions], "action string")
    return every.join(counts.join(effects, "action"), "action", "left").fillna(0, ["control_orders", "variant_orders"]) \
        .select("action", "control_orders", "variant_orders", *READOUT_COLUMNS[4:])


def tier_at(sessions: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Adds ``city_tier``: the home tier of the profile version valid at the session's start, else of the earliest one."""
    versions = normalize_home_tier(shoppers).groupBy("user_hash", "updated_at").agg(F.max(F.struct("user_id", "home_city_tier")).alias("_p"))
    order = Window.partitionBy("user_hash").orderBy("updated_at")  # a shopper has few versions
    valid = versions.select("user_hash", F.col("_p.home_city_tier").alias("city_tier"), F.lead("updated_at").over(order).alias("_to"),
                            F.when(F.row_number().over(order) > 1, F.col("updated_at")).alias("_from"))
    s, v = sessions.alias("s"), valid.alias("v")
    during = (F.col("v._from").isNull() | (F.col("v._from") <= F.col("s.started_at"))) & (F.col("v._to").isNull() | (F.col("s.started_at") < F.col("v._to")))
    return s.join(v, (F.col("s.user_hash") == F.col("v.user_hash")) & during, "left").select("s.*", "v.city_tier")


def effects_by_city_tier(sessions: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Effect on profit beside conversion and return rate of each arm, by the shopper's home tier (exploratory, full window)."""
    exp = tier_at(experiment_sessions(sessions), shoppers).checkpoint()
    done, known = F.col("status") == "completed", F.col("outcome").isNotNull()
    rate = lambda name, num, den: [_arm_rate(arm, num, den).alias(f"{arm.lower()}_{name}") for arm in ARMS]
    rates = exp.groupBy("city_tier").agg(*rate("conversion", done, F.col("status").isin("completed", "abandoned")),
                                         *rate("rto_rate", F.col("outcome") == "RTO", done & known)).withColumnRenamed("city_tier", "_tier")
    effects = clustered_effect(with_session_profit(exp), ["city_tier"])
    counts = READOUT_COLUMNS[:4]
    return rates.join(effects, F.col("_tier").eqNullSafe(F.col("city_tier")), "left").fillna(0, counts).select(
        F.col("_tier").alias("city_tier"), *READOUT_COLUMNS, *[f"{arm.lower()}_{name}" for name in ("conversion", "rto_rate") for arm in ARMS])
