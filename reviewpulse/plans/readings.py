"""Broker reading jobs: filter, relabel and ingest into the metric sample store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewpulse.operators import readings as RD
from reviewpulse.storage import collect_config
from reviewpulse.tables import read_table


def object_filters(spark: SparkSession, tables_dir: str) -> list[tuple[str, str]]:
    rows = collect_config(read_table(spark, tables_dir, "object_filters"))
    return [(r["kind"], r["pattern"]) for r in sorted(rows, key=lambda r: r["filter_no"])]


def relabel_rules(spark: SparkSession, tables_dir: str) -> list[tuple[int, str, str, dict]]:
    rows = collect_config(read_table(spark, tables_dir, "relabel_rules"))
    return [(r["rule_no"], r["pattern"], r["name"], dict(r["labels"] or {})) for r in rows]


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "jmx_readings")


def filter_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose object name passes the allow and deny patterns."""
    return RD.filter_readings(readings(spark, tables_dir), object_filters(spark, tables_dir))


def relabel_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings rewritten into metric names and labels by the first matching rule."""
    r = RD.relabel(readings(spark, tables_dir), relabel_rules(spark, tables_dir))
    return r.select("ts", "broker", "metric", "labels", "value")


def ingest_frame(spark: SparkSession, tables_dir: str, raw: DataFrame) -> DataFrame:
    """Filter, relabel and label ``raw`` readings as stored samples."""
    kept = RD.filter_readings(raw, object_filters(spark, tables_dir))
    named = RD.relabel(kept, relabel_rules(spark, tables_dir))
    return RD.to_samples(named, read_table(spark, tables_dir, "scrape_targets"))


def ingest_jmx_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broker readings as metric samples, ready for the sample store."""
    return ingest_frame(spark, tables_dir, readings(spark, tables_dir))


def store_jmx_readings(spark: SparkSession, tables_dir: str, store_path: str) -> str:
    """Append ingested broker samples to the sample store; re-running adds no second copy."""
    from reviewpulse.sources.store import SampleStore
    return SampleStore(store_path).append(ingest_jmx_readings(spark, tables_dir))


# Reference SQL (DuckDB) for the same results, used by the test suite.
_FILTERED = r"""
  WITH rd AS (SELECT *, split_part(object_name, ':', 1) AS dom,
                     list_filter(string_split(substr(object_name, strpos(object_name, ':') + 1), ','),
                                 lambda p: p <> '') AS props
              FROM jmx_readings),
  pt AS (SELECT kind, split_part(pattern, ':', 1) AS dom,
                substr(pattern, strpos(pattern, ':') + 1) AS rest FROM object_filters),
  pw AS (SELECT kind, dom, rest = '*' AS any_props,
                list_filter(string_split(rest, ','), lambda p: p <> '' AND p <> '*') AS wanted,
                ends_with(rest, ',*') AS open_ended FROM pt),
  m AS (SELECT rd.*, list_bool_or(list_transform(
            (SELECT list(pw) FROM pw WHERE kind = 'allow'),
            lambda w: w.dom = rd.dom AND (w.any_props OR (list_has_all(rd.props, w.wanted)
                      AND (w.open_ended OR len(list_distinct(rd.props)) = len(list_distinct(w.wanted))))))) AS allowed,
          list_bool_or(list_transform(
            (SELECT list(pw) FROM pw WHERE kind = 'deny'),
            lambda w: w.dom = rd.dom AND (w.any_props OR (list_has_all(rd.props, w.wanted)
                      AND (w.open_ended OR len(list_distinct(rd.props)) = len(list_distinct(w.wanted))))))) AS denied
        FROM rd)
  SELECT ts, broker, object_name, reading, value FROM m
  WHERE (coalesce(allowed, false) OR (SELECT count(*) FROM object_filters WHERE kind = 'allow') = 0)
    AND NOT coalesce(denied, false)
"""

FILTERED_READINGS_SQL = _FILTERED

_RELABELLED = r"""
  WITH hit AS (
    SELECT f.*, r.rule_no, r.pattern, r.name, r.labels AS tmpl,
           row_number() OVER (PARTITION BY f.rid ORDER BY r.rule_no) AS rn
    FROM (SELECT *, row_number() OVER () AS rid FROM (%s)) f
    JOIN relabel_rules r ON regexp_full_match(f.reading, '(?s:' || r.pattern || ')'))
  SELECT ts, broker,
         regexp_replace(lower(regexp_replace(reading, '^(?s:' || pattern || ')$',
                                             regexp_replace(name, '\$(\d)', '\\\1', 'g'))),
                        '[^a-z0-9_:]', '_', 'g') AS metric,
         map_from_entries(list_transform(map_entries(tmpl), lambda e: {'key': lower(e.key),
             'value': regexp_replace(reading, '^(?s:' || pattern || ')$',
                                     regexp_replace(e.value, '\$(\d)', '\\\1', 'g'))})) AS labels,
         value
  FROM hit WHERE rn = 1
"""

RELABELLED_READINGS_SQL = _RELABELLED % "SELECT * FROM jmx_readings"

INGESTED_SAMPLES_SQL = r"""
WITH x AS (""" + (_RELABELLED % _FILTERED) + r"""),
t AS (SELECT static_labels FROM scrape_targets WHERE job = 'kafka')
SELECT metric,
       map_concat(map_from_entries(list_filter(map_entries(labels),
                                               lambda e: e.key NOT IN ('job', 'instance'))),
                  MAP {'job': 'kafka', 'instance': broker},
                  coalesce((SELECT static_labels FROM t), MAP {})) AS labels,
       ts, value
FROM x
"""
