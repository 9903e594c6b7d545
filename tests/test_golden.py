"""The golden ledger: every figure checked against values worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import anomalies as AN
from ledgerlens.operators import breakdowns as B
from ledgerlens.operators import budgets as BU
from ledgerlens.operators import insights as IN
from ledgerlens.operators import metrics as M
from ledgerlens.operators import prepare as P
from ledgerlens.operators import reports as R
from ledgerlens.operators import timeseries as TS
from ledgerlens.schema import LEDGER_COLUMNS
from tests import golden as G

D = dt.date


@pytest.fixture(scope="module")
def ledger(spark):
    return G.ledger(spark)


@pytest.fixture(scope="module")
def df(ledger):
    return P.filter_date_range(ledger, G.START, G.END)


def by_key(df, *cols, key=("account_id", "expense_date")):
    return {tuple(r[k] for k in key): tuple(r[c] for c in cols) for r in df.collect()}


def one(df, account=1):
    return [r for r in df.collect() if r["account_id"] == account]


DAYS = [D(2024, 1, 1), D(2024, 1, 2), D(2024, 1, 6), D(2024, 1, 7), D(2024, 1, 16), D(2024, 1, 22),
        D(2024, 1, 29), D(2024, 1, 31)]


def test_daily_cumulative_moving(df):
    daily = TS.daily_totals(df)
    totals = by_key(daily, "total")
    assert [totals[(1, d)][0] for d in DAYS] == [Decimal(x) for x in (25, 20, 300, 40, 0, 40, 60, 90)]
    cum = by_key(TS.cumulative_spend(daily), "cumulative")
    assert [cum[(1, d)][0] for d in DAYS] == [Decimal(x) for x in (25, 45, 345, 385, 385, 425, 485, 575)]
    ma = by_key(TS.moving_average(daily, 7), "moving_avg")
    want = [25, 22.5, 115, 96.25, 77, 70.833333, 69.285714, 78.571429]
    assert [round(ma[(1, d)][0], 6) for d in DAYS] == want


def test_zscores_histogram_and_gaps(df):
    z = AN.daily_zscores(df)
    rows = {r["expense_date"]: r for r in one(z)}
    assert len(rows) == 31
    assert round(rows[D(2024, 1, 1)]["mean"], 6) == 18.548387
    assert round(rows[D(2024, 1, 1)]["sd"], 6) == 56.350001
    assert [round(rows[d]["z"], 2) for d in DAYS] == [0.11, 0.03, 4.99, 0.38, -0.33, 0.38, 0.74, 1.27]
    hist = {r["bin"]: r["days"] for r in one(B.daily_spend_histogram(df))}
    assert hist == {0: 1, 1: 2, 2: 2, 4: 1, 6: 1, 19: 1}
    two = one(z, 2)
    assert [(r["z"], r["sd"]) for r in two] == [(0.0, 1.0)]
    assert [r["days"] for r in one(B.daily_spend_histogram(df), 2)] == [1]
    gaps = one(TS.fill_daily_gaps(TS.daily_totals(df)))
    assert len(gaps) == 31 and sum(r["observed"] for r in gaps) == 8


def test_weekly_totals_and_trend(df):
    weekly = {r["week_end"]: (r["transport"], r["food"], r["data"], r["other"], r["total"])
              for r in one(TS.weekly_category_totals(df))}
    assert weekly == {
        D(2024, 1, 7): tuple(Decimal(x) for x in (70, 230, 15, 70, 385)),
        D(2024, 1, 14): (Decimal(0),) * 5,
        D(2024, 1, 21): (Decimal(0),) * 5,
        D(2024, 1, 28): tuple(Decimal(x) for x in (10, 20, 10, 0, 40)),
        D(2024, 2, 4): tuple(Decimal(x) for x in (25, 75, 20, 30, 150)),
    }
    wow = one(TS.week_over_week(df))
    assert len(wow) == 1 and wow[0]["change_pct"] == 275.0
    assert one(TS.week_over_week(df), 2) == []
    trend = one(IN.trend_insight(df))
    assert trend[0]["direction"] == "increased"
    assert trend[0]["message"] == "Spending increased 275% week over week"
    assert len(one(TS.weekly_category_trend(df))) == 20


def test_weekday_profile_and_heatmap(df):
    prof = {r["day_name"]: (r["total"], r["entries"], r["mean"]) for r in one(B.weekday_profile(df))}
    assert prof == {"Monday": (Decimal(125), 4, 31.25), "Tuesday": (Decimal(20), 2, 10.0),
                    "Wednesday": (Decimal(90), 1, 90.0), "Saturday": (Decimal(300), 5, 60.0),
                    "Sunday": (Decimal(40), 1, 40.0)}
    cells = {(r["day_of_week"], r["week_number"]): r["total"] for r in one(B.calendar_heatmap(df))}
    assert len(cells) == 28
    assert [cells[(0, w)] for w in (1, 3, 4, 5)] == [Decimal(x) for x in (25, 0, 40, 60)]
    assert [cells[(2, w)] for w in (1, 3, 4, 5)] == [Decimal(x) for x in (0, 0, 0, 90)]
    assert all(cells[(d, w)] is None for d in (3, 4) for w in (1, 3, 4, 5))
    assert [cells[(5, w)] for w in (1, 3, 4, 5)] == [Decimal(x) for x in (300, 0, 0, 0)]
    wide = {r["day_of_week"]: r for r in one(B.calendar_heatmap_wide(df))}
    assert len(wide) == 7 and wide[0]["week_05"] == Decimal(60) and wide[0]["week_02"] is None
    assert wide[3]["week_01"] is None


def test_kpis_categories_and_shares(df):
    k = one(M.spend_kpis(df, G.START, G.END))[0]
    assert (k["total_spend"], k["transactions_count"], k["total_days"]) == (Decimal(575), 13, 8)
    assert round(k["volatility"], 6) == 52.593019
    s = one(M.daily_spend_stats(df, G.START, G.END))[0]
    assert (s["avg_daily"], s["max_daily"], s["min_daily"]) == (71.875, Decimal(300), Decimal(0))
    shares = {r["category"]: (r["amount"], r["share_rounded"]) for r in one(B.category_share(df))}
    assert shares == {"transport": (Decimal(105), 18.3), "food": (Decimal(325), 56.5),
                      "data": (Decimal(45), 7.8), "other": (Decimal(100), 17.4)}
    totals = [(r["category"], r["position"]) for r in sorted(one(B.category_totals(df)), key=lambda r: r["position"])]
    assert totals == [("transport", 1), ("food", 2), ("data", 3), ("other", 4)]
    k2 = one(M.spend_kpis(df, G.START, G.END), 2)[0]
    assert k2["total_spend"] == Decimal(8) and k2["volatility"] is None


def test_burn_profile_period_and_alert(ledger, df):
    over = one(M.dashboard_overview(ledger, G.START, G.END, G.AS_OF, weekly_budget=G.BUDGET))[0]
    assert over["weekly_spend"] == Decimal(150) and over["burn_rate"] == 125.0
    assert over["profile"] == "Overspending"
    assert (over["previous_spend"], over["spend_change"], over["spend_change_pct"]) == (Decimal(200), Decimal(375), 187.5)
    two = one(M.dashboard_overview(ledger, G.START, G.END, G.AS_OF, weekly_budget=G.BUDGET), 2)[0]
    assert (two["burn_rate"], two["profile"], two["volatility"]) == (0.0, "Frugal", None)
    assert (two["spend_change"], two["spend_change_pct"]) == (Decimal(8), 0.0)
    cmp_ = one(M.period_comparison(ledger, G.START, G.END))[0]
    assert (cmp_["previous_start"], cmp_["previous_end"]) == (D(2023, 12, 2), D(2023, 12, 31))
    alert = one(IN.budget_alert(df, G.START, G.END, G.AS_OF, weekly_budget=G.BUDGET))
    assert [(a["days_left"], a["daily_limit"], a["overspend"]) for a in alert] == [(5, -91.0, Decimal(30))]
    assert alert[0]["message"] == "125% of the weekly budget is spent"
    assert alert[0]["suggestion"] == "Over by ₵30.00 with 5 days left"
    assert one(IN.budget_alert(df, G.START, G.END, G.AS_OF, weekly_budget=G.BUDGET), 2) == []


def test_rules(df):
    dom = one(IN.dominant_category(df))[0]
    assert dom["category"] == "food" and round(dom["share"], 6) == 56.521739
    assert dom["message"] == "Food is 57% of spending" and dom["suggestion"] == "Set a budget for food"
    dom2 = one(IN.dominant_category(df), 2)[0]
    assert (dom2["category"], dom2["share"]) == ("transport", 50.0)
    peak = one(IN.peak_weekday(df))[0]
    assert (peak["day_name"], peak["uplift"]) == ("Wednesday", 800.0)
    assert peak["message"] == "Wednesday is the peak day (+800%)"
    assert one(IN.peak_weekday(df), 2) == []
    wr = one(IN.weekend_ratio(df))[0]
    assert round(wr["ratio"], 6) == 1.446809 and not wr["flagged"] and wr["message"] is None
    found = sorted(one(IN.insights(df, G.START, G.END, G.AS_OF, weekly_budget=G.BUDGET)), key=lambda r: r["position"])
    assert [(r["position"], r["type"]) for r in found] == [(1, "category"), (2, "budget"), (3, "trend")]


def test_anomaly_drilldowns(df):
    flags = AN.flag_anomalies(df, sensitivity=G.SENSITIVITY)
    anomalies = AN.anomalous_days(flags)
    details = sorted(one(AN.anomaly_details(anomalies)), key=lambda r: r["rank"])
    assert [(r["expense_date"], r["z_rounded"], r["severity"], r["rank"]) for r in details] == [
        (D(2024, 1, 6), 4.99, "High", 1), (D(2024, 1, 31), 1.27, "Low", 2)]
    entries = sorted(r["entry_id"] for r in one(AN.anomaly_entries(df, anomalies)))
    assert entries == [7, 8, 9, 10, 11, 16]
    tops = {r["expense_date"]: r["label"] for r in one(AN.anomaly_top_categories(anomalies))}
    assert tops == {D(2024, 1, 6): "food: ₵170.00, transport: ₵60.00",
                    D(2024, 1, 31): "food: ₵45.00, other: ₵30.00"}
    descs = {r["expense_date"]: r["descriptions"] for r in one(AN.anomaly_descriptions(df, anomalies))}
    assert descs == {D(2024, 1, 6): ["party", "taxi", "airtime"]}
    report = {r["expense_date"]: r for r in one(AN.anomaly_report(df, anomalies))}
    assert report[D(2024, 1, 31)]["descriptions"] == [] and report[D(2024, 1, 6)]["entries"] == 5
    assert one(anomalies, 2) == []


def test_latest_entries_and_summaries(ledger, df):
    latest = sorted(one(BU.latest_entries(ledger, 7, LEDGER_COLUMNS)), key=lambda r: r["position"])
    assert [r["entry_id"] for r in latest] == [17, 16, 15, 14, 13, 12, 11]
    figures = M.dashboard_figures(ledger, G.START, G.END, G.AS_OF, weekly_budget=G.BUDGET)
    summary = [r["value"] for r in sorted(one(R.summary_statistics(figures)), key=lambda r: r["position"])]
    assert summary == ["₵575.00", "₵71.88", "13", "8", "₵300.00", "125.0%"]
    period = [r["value"] for r in sorted(one(R.period_summary(figures, G.START, G.END)), key=lambda r: r["position"])]
    assert period == ["2024-01-01 to 2024-01-31", "₵575.00", "₵71.88", "125.0%"]


def test_properties_sums_agree(df):
    total = one(M.spend_kpis(df, G.START, G.END))[0]["total_spend"]
    assert sum(r["amount"] for r in one(B.category_totals(df))) == total
    assert sum(r["total"] for r in one(TS.daily_totals(df))) == total
    assert sum(r["total"] for r in one(TS.weekly_totals(df))) == total
    assert sum(r["total"] or 0 for r in one(B.calendar_heatmap(df))) == total
    cum = max(one(TS.cumulative_spend(TS.daily_totals(df))), key=lambda r: r["expense_date"])
    assert cum["cumulative"] == total


def test_results_do_not_depend_on_partitioning_or_other_accounts(ledger):
    base = M.dashboard_overview(ledger, G.START, G.END, G.AS_OF, weekly_budget=G.BUDGET)
    spread = M.dashboard_overview(ledger.repartition(7), G.START, G.END, G.AS_OF, weekly_budget=G.BUDGET)
    assert sorted(base.collect()) == sorted(spread.collect())
    alone = M.dashboard_overview(ledger.filter(F.col("account_id") == 1), G.START, G.END, G.AS_OF,
                                 weekly_budget=G.BUDGET)
    assert one(alone) == one(base)
