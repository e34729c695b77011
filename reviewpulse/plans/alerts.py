"""Alert jobs: states per instant and the transitions a notifier would send."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewpulse.operators import alerts as A
from reviewpulse.operators.series import default_end
from reviewpulse.storage import collect_config
from reviewpulse.tables import read_table


def rules(spark: SparkSession, tables_dir: str) -> list[A.AlertRule]:
    return A.rules_from_rows(collect_config(read_table(spark, tables_dir, "alert_rules")))


def evaluate_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending and firing states of every rule, series and instant inside a run."""
    s = read_table(spark, tables_dir, "metric_samples")
    return A.evaluate(s, rules(spark, tables_dir), end_us=default_end(s))


def alert_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending, firing and resolved events per rule, series and run."""
    s = read_table(spark, tables_dir, "metric_samples")
    return A.transitions(s, rules(spark, tables_dir), end_us=default_end(s))


# Reference SQL (DuckDB) for the same results, used by the test suite.  Runs are
# found by the gaps-and-islands rule: consecutive instants share k - row_number.
def _runs_sql() -> str:
    from reviewpulse.plans.series import RESAMPLED_SQL
    return r"""
WITH r AS (""" + RESAMPLED_SQL + r"""),
rr AS (SELECT *, array_to_string(list_sort(list_transform(map_entries(labels),
              lambda e: e.key || '=' || e.value)), ',') AS sid, epoch_us(ts) // 15000000 AS k FROM r),
t AS (SELECT a.alert, a.hold_s, a.severity, a.summary, a.description, rr.labels, rr.sid, rr.k
      FROM rr JOIN alert_rules a ON a.metric = rr.metric
      WHERE rr.value::VARCHAR NOT ILIKE '%nan'
        AND CASE a.op WHEN '==' THEN rr.value = a.threshold WHEN '>' THEN rr.value > a.threshold END),
g AS (SELECT *, k - row_number() OVER (PARTITION BY alert, sid ORDER BY k) AS grp FROM t),
s AS (SELECT *, min(k) OVER (PARTITION BY alert, sid, grp) AS start_k,
                max(k) OVER (PARTITION BY alert, sid, grp) AS end_k FROM g)
"""


def _render_sql(col: str) -> str:
    return (f"replace(replace({col}, '{{{{ $labels.instance }}}}', coalesce(labels['instance'], '')), "
            f"'{{{{ $labels.job }}}}', coalesce(labels['job'], ''))")


EVALUATE_ALERTS_SQL = _runs_sql() + f"""
SELECT alert, labels, make_timestamp(k * 15000000) AS ts,
       make_timestamp(start_k * 15000000) AS active_since,
       CASE WHEN (k - start_k) * 15 < hold_s THEN 'pending' ELSE 'firing' END AS state,
       severity, {_render_sql('summary')} AS summary, {_render_sql('description')} AS description
FROM s
"""

ALERT_TRANSITIONS_SQL = _runs_sql() + r""",
runs AS (SELECT DISTINCT alert, labels, sid, hold_s, start_k, end_k,
                start_k + CAST(ceil(hold_s / 15) AS BIGINT) AS fire_k FROM s),
e AS (SELECT (max(epoch_us(ts)) // 15000000) AS e FROM metric_samples)
SELECT alert, labels, make_timestamp(start_k * 15000000) AS ts, 'pending' AS state FROM runs WHERE hold_s > 0
UNION ALL
SELECT alert, labels, make_timestamp(fire_k * 15000000), 'firing' FROM runs WHERE fire_k <= end_k
UNION ALL
SELECT alert, labels, make_timestamp((end_k + 1) * 15000000), 'resolved' FROM runs, e
WHERE fire_k <= end_k AND end_k + 1 <= e.e
"""
