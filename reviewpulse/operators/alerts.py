"""Sustained-threshold alerts over resampled series: runs, states and transitions."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewpulse.operators.series import LOOKBACK_S, STEP_S, resample, series_key

_US = 1_000_000
_PLACEHOLDER = re.compile(r"\{\{\s*\$labels\.([A-Za-z_][A-Za-z0-9_]*)\s*\}\}")


@dataclass(frozen=True)
class AlertRule:
    alert: str
    metric: str
    op: str
    threshold: float
    hold_s: int
    severity: str | None = None
    summary: str | None = None
    description: str | None = None


def rules_from_rows(rows) -> list[AlertRule]:
    return [AlertRule(r["alert"], r["metric"], r["op"], float(r["threshold"]), int(r["hold_s"]),
                      r["severity"], r["summary"], r["description"]) for r in rows]


def render(template: str | None, labels: str = "labels") -> Column:
    """A ``{{ $labels.X }}`` template as a column: label X, or '' when absent."""
    if template is None:
        return F.lit(None).cast("string")
    parts, pos = [], 0
    for m in _PLACEHOLDER.finditer(template):
        parts.append(F.lit(template[pos:m.start()]))
        parts.append(F.coalesce(F.try_element_at(F.col(labels), F.lit(m.group(1))), F.lit("")))
        pos = m.end()
    parts.append(F.lit(template[pos:]))
    return F.concat(*parts)


def _condition(rule: AlertRule) -> Column:
    v = F.col("value")
    ops = {"==": v == F.lit(rule.threshold), ">": v > F.lit(rule.threshold),
           ">=": v >= F.lit(rule.threshold), "<": v < F.lit(rule.threshold),
           "<=": v <= F.lit(rule.threshold), "!=": v != F.lit(rule.threshold)}
    return ops[rule.op] & ~F.isnan(v)


def true_instants(samples: DataFrame, rules: list[AlertRule], step_s: int = STEP_S,
                  lookback_s: int = LOOKBACK_S, end_us: int | None = None) -> DataFrame:
    """``alert, sid, k`` for every grid instant (k = instant / step) where a rule's condition holds."""
    if not rules:
        sid = samples.select(series_key().alias("sid")).schema["sid"].dataType.simpleString()
        return samples.sparkSession.createDataFrame([], f"alert string, sid {sid}, k long")
    metrics = sorted({r.metric for r in rules})
    grid = resample(samples.where(F.col("metric").isin(metrics)), step_s, lookback_s, end_us)
    alerts = F.array_compact(F.array(*[
        F.when((F.col("metric") == r.metric) & _condition(r), F.lit(r.alert)) for r in rules]))
    return grid.select(F.explode(alerts).alias("alert"), series_key().alias("sid"),
                       F.expr(f"unix_micros(ts) div {step_s * _US}").alias("k"))


def joined_runs(trues: DataFrame) -> DataFrame:
    """Maximal runs of consecutive instants: ``alert, sid, start_k, end_k``.

    Run edges are true instants whose grid neighbour is not true, found by
    anti-joins; starts and ends of one series pair up in order, and only those
    edges (not every instant) pass through a per-series window.
    """
    before = trues.select("alert", "sid", (F.col("k") + 1).alias("k"))
    after = trues.select("alert", "sid", (F.col("k") - 1).alias("k"))
    starts = trues.join(before, ["alert", "sid", "k"], "left_anti")
    ends = trues.join(after, ["alert", "sid", "k"], "left_anti")
    w = Window.partitionBy("alert", "sid").orderBy("k")
    starts = starts.withColumn("n", F.row_number().over(w)).withColumnRenamed("k", "start_k")
    ends = ends.withColumn("n", F.row_number().over(w)).withColumnRenamed("k", "end_k")
    return starts.join(ends, ["alert", "sid", "n"]).drop("n")


def alert_runs(samples: DataFrame, rules: list[AlertRule], step_s: int = STEP_S,
               lookback_s: int = LOOKBACK_S, end_us: int | None = None) -> DataFrame:
    """Maximal runs of consecutive grid instants where a rule's condition holds."""
    return joined_runs(true_instants(samples, rules, step_s, lookback_s, end_us))


def rule_columns(rules: list[AlertRule]) -> tuple[Column, Column, Column, Column]:
    """The hold time, severity, summary and description of each row's rule; null without rules."""
    hold, sev, summ, desc = (None,) * 4 if rules else (F.lit(None).cast(t) for t in ("int", *["string"] * 3))
    for r in rules:
        is_r = F.col("alert") == F.lit(r.alert)
        hold = (F.when(is_r, F.lit(r.hold_s)) if hold is None else hold.when(is_r, F.lit(r.hold_s)))
        sev = (F.when(is_r, F.lit(r.severity)) if sev is None else sev.when(is_r, F.lit(r.severity)))
        summ = (F.when(is_r, render(r.summary)) if summ is None else summ.when(is_r, render(r.summary)))
        desc = (F.when(is_r, render(r.description)) if desc is None
                else desc.when(is_r, render(r.description)))
    return hold, sev, summ, desc


def run_states(runs: DataFrame, rules: list[AlertRule], step_s: int = STEP_S) -> DataFrame:
    """One row per instant of each run, with its state and the rule's texts."""
    step_us = step_s * _US
    inst = runs.select("alert", "sid", "start_k",
                       F.explode(F.sequence("start_k", "end_k")).alias("k"))
    inst = inst.select("alert", F.map_from_entries("sid").alias("labels"),
                       F.timestamp_micros(F.col("k") * step_us).alias("ts"),
                       F.timestamp_micros(F.col("start_k") * step_us).alias("active_since"),
                       ((F.col("k") - F.col("start_k")) * step_s).alias("_held"))
    hold, sev, summ, desc = rule_columns(rules)
    state = F.when(F.col("_held") < hold, "pending").otherwise("firing")
    return inst.select("alert", "labels", "ts", "active_since", state.alias("state"),
                       sev.alias("severity"), summ.alias("summary"), desc.alias("description"))


def evaluate(samples: DataFrame, rules: list[AlertRule], step_s: int = STEP_S,
             lookback_s: int = LOOKBACK_S, end_us: int | None = None) -> DataFrame:
    """One row per rule, series and instant inside a run, with its state and texts."""
    return run_states(alert_runs(samples, rules, step_s, lookback_s, end_us), rules, step_s)


def transitions(samples: DataFrame, rules: list[AlertRule], step_s: int = STEP_S,
                lookback_s: int = LOOKBACK_S, end_us: int | None = None) -> DataFrame:
    """Notifier events per run: pending at its start, firing once held, resolved after it ends."""
    from reviewpulse.operators.series import default_end
    if end_us is None:
        end_us = default_end(samples, step_s)
    runs = alert_runs(samples, rules, step_s, lookback_s, end_us)
    hold, _, _, _ = rule_columns(rules)
    step_us = step_s * _US
    fire_k = F.col("start_k") + F.ceil(hold / F.lit(step_s)).cast("long")
    fires = fire_k <= F.col("end_k")
    end_k = F.lit(end_us // step_us)
    events = F.array(
        F.when(hold > 0, F.struct(F.col("start_k").alias("k"), F.lit("pending").alias("state"))),
        F.when(fires, F.struct(fire_k.alias("k"), F.lit("firing").alias("state"))),
        F.when(fires & (F.col("end_k") + 1 <= end_k),
               F.struct((F.col("end_k") + 1).alias("k"), F.lit("resolved").alias("state"))),
    )
    e = runs.select("alert", "sid", F.explode(F.array_compact(events)).alias("e"))
    return e.select("alert", F.map_from_entries("sid").alias("labels"),
                    F.timestamp_micros(F.col("e.k") * step_us).alias("ts"),
                    F.col("e.state").alias("state"))
