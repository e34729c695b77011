"""Raw broker management readings: object-name filters and regex relabelling.

Filter patterns and relabel rules are configuration tables; they are compiled
on the driver into one column expression each, so readings are filtered and
rewritten in a single JVM-side projection with no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewpulse.operators.series import add_static_labels


def _object_parts(col: str = "object_name") -> tuple[Column, Column]:
    name = F.col(col)
    domain = F.substring_index(name, ":", 1)
    rest = F.substring(name, F.length(domain) + 2, 1 << 30)
    props = F.filter(F.split(rest, ","), lambda p: p != F.lit(""))
    return domain, props


def pattern_predicate(pattern: str, col: str = "object_name") -> Column:
    """``domain:*``, or ``domain:k=v,...`` (exact property set) with an optional final ``,*``."""
    domain, props = _object_parts(col)
    dom, _, rest = pattern.partition(":")
    cond = domain == F.lit(dom)
    if rest == "*":
        return cond
    wanted = [p for p in rest.split(",") if p]
    open_ended = bool(wanted) and wanted[-1] == "*"
    if open_ended:
        wanted = wanted[:-1]
    for p in wanted:
        cond &= F.array_contains(props, F.lit(p))
    if not open_ended:
        cond &= F.size(F.array_distinct(props)) == F.lit(len(set(wanted)))
    return cond


def filter_readings(readings: DataFrame, filters: list[tuple[str, str]]) -> DataFrame:
    """Keep readings matching an allow pattern (all, if none) and no deny pattern."""
    allow = [p for k, p in filters if k == "allow"]
    deny = [p for k, p in filters if k == "deny"]
    keep = F.lit(True)
    if allow:
        keep = F.lit(False)
        for p in allow:
            keep = keep | pattern_predicate(p)
    for p in deny:
        keep = keep & ~pattern_predicate(p)
    return readings.where(keep)


def _anchored(pattern: str) -> str:
    # Whole-string match; '.' also matches line breaks.
    return f"^(?s:{pattern})\\z"


def _template(t: str) -> str:
    # Only $n references are special in a template; backslashes are literal.
    return t.replace("\\", "\\\\")


def relabel(readings: DataFrame, rules: list[tuple[int, str, str, dict]],
            reading_col: str = "reading") -> DataFrame:
    """Rewrite readings into ``metric`` and ``labels`` by the first matching rule.

    Rules are ``(rule_no, pattern, name_template, label_templates)``; ``$n`` is
    capture group n.  Names are lower-cased and every character outside
    ``a-z 0-9 _ :`` becomes ``_``; label names are lower-cased.  Readings no
    rule matches are dropped, so without rules there are no rows.
    """
    rules = sorted(rules, key=lambda r: r[0])
    r = F.col(reading_col)
    if not rules:
        return readings.where(F.lit(False)).select(
            *[c for c in readings.columns if c != reading_col], r.alias("metric"),
            F.create_map().cast("map<string,string>").alias("labels"))
    which = None
    for no, pat, _, _ in rules:
        hit = r.rlike(_anchored(pat))
        which = F.when(hit, F.lit(no)) if which is None else which.when(hit, F.lit(no))
    d = readings.withColumn("_rule", which).where(F.col("_rule").isNotNull())
    name = labels = None
    for no, pat, tmpl, lab in rules:
        is_r = F.col("_rule") == F.lit(no)
        n = F.regexp_replace(r, _anchored(pat), _template(tmpl))
        entries = [(F.lit(k.lower()), F.regexp_replace(r, _anchored(pat), _template(v)))
                   for k, v in sorted((lab or {}).items())]
        m = (F.map_from_arrays(F.array(*[k for k, _ in entries]), F.array(*[v for _, v in entries]))
             if entries else F.create_map().cast("map<string,string>"))
        name = F.when(is_r, n) if name is None else name.when(is_r, n)
        labels = F.when(is_r, m) if labels is None else labels.when(is_r, m)
    metric = F.regexp_replace(F.lower(name), "[^a-z0-9_:]", "_")
    return d.select(*[c for c in readings.columns if c != reading_col],
                    metric.alias("metric"), labels.alias("labels")).drop("_rule")


def to_samples(relabelled: DataFrame, targets: DataFrame, job: str = "kafka") -> DataFrame:
    """Stored samples: rule labels plus job and instance, then the target's static labels."""
    own = F.map_filter("labels", lambda k, v: ~k.isin("job", "instance"))
    labels = F.map_concat(own, F.create_map(F.lit("job"), F.lit(job),
                                            F.lit("instance"), F.col("broker")))
    s = relabelled.select("metric", labels.alias("labels"), "ts", "value")
    return add_static_labels(s, targets)
